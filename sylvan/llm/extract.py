"""Main text of web pages by tag-path ratios.

Blocks of text are grouped by their path of tags from the root.  A path whose
blocks are long, punctuated and free of links carries the article; menus and
notices sit on paths of short, linked blocks.  Names such as "sidebar" make a path
of its own and lower its score, but a path that scores well all the same stays.
The scores of paths are smoothed along the page and fused, and the container that
holds the title and all blocks above the threshold is taken, so that short
paragraphs and headings stay.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>"""
    r"""|<(/?)([a-z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td"
    " tfoot th thead title tr ul".split())
CLOSES_P = BLOCKS - frozenset("body caption head html legend option tbody td tfoot th thead title tr".split())
SAME_LEVEL = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
              "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("article aside body div footer header main nav ol section table ul dl".split())
CONTAINERS = frozenset("article body div html main section".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that never hold article text.
FURNITURE = frozenset(
    "head title nav footer aside form button select option textarea noscript template iframe svg canvas object menu"
    " dialog".split())
# Words in class, id or role that name the furniture of a page, if only such or neutral words surround them.
FURNITURE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice"
    " notices pager pagination popup promo promoted promotion related replies respond search share sharing sidebar"
    " signup social sponsor sponsored subscribe toolbar widget widgets".split())
NEUTRAL_NAMES = frozenset(
    "area article articles bar block body bottom box button buttons column container content entry form group icon icons inner item"
    " items label layout left link links list main outer page panel post posts right row section site slot story text top"
    " unit wrap wrapper".split())
# Furniture names that article text can carry too, and neutral words that can name the whole page.
DOUBTFUL_NAMES = frozenset(
    "article banner body complementary content layout main page post promotion related respond search share sharing social"
    " story toolbar widget widgets".split())
NEVER_ARTICLE = frozenset("ad ads advert advertisement adverts advertising comment comments cookie cookies disqus replies".split())
NAMED_SCORES = {"furniture": 0.0, "doubtful": 0.1}  # what such a name leaves of a path's score
PUNCTUATION = re.compile(r"[.,;:!?،。、！？]")


def _named(tag: str, attributes: str, in_article: bool) -> str:
    """'furniture' or 'doubtful' if class, id or role name page furniture, else empty.

    "share-buttons" is doubtful; "market-share" and "has-sidebar" aren't furniture.
    """
    if not attributes or tag in ("html", "body", "main", "article"):
        return ""
    furniture = FURNITURE_NAMES | ({"header"} if not in_article and tag not in HEADINGS else set())
    found = ""
    for _, value in ATTRIBUTE.findall(attributes):
        for name in value.strip("\"'").split():
            words = {w.lower() for w in NAME_PART.findall(name) if not w.isdigit()}
            if words & furniture and words <= furniture | NEUTRAL_NAMES:
                if words & NEVER_ARTICLE or not words & DOUBTFUL_NAMES:
                    return "furniture"
                found = "doubtful"
    return found


def text_blocks(page: str) -> list[tuple[tuple[str, ...], tuple[tuple[int, str], ...], str, int]]:
    """(tag path, containers, text, linked characters) of each block outside elements for page furniture, in page order.

    A path ends with a key of NAMED_SCORES where an element around the block is
    named like furniture.  A container is named by its number, which rises as elements open,
    and its tag.
    """
    blocks, parts, linked = [], [], 0
    stack: list[tuple[str, int, bool, bool, str]] = []  # tag, number, furniture, inside an article, named like furniture
    number = at = 0

    def flush():
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                named = (stack[-1][4],) if stack and stack[-1][4] else ()
                blocks.append((tuple(x[0] for x in stack if x[0] in BLOCKS) + named, tuple((x[1], x[0]) for x in stack if x[0] in CONTAINERS), text, linked))
            parts.clear()
        linked = 0

    def add(text):
        nonlocal linked
        if text and not (stack and stack[-1][2]):
            parts.append(text)
            if any(x[0] == "a" for x in stack):
                linked += len(text)

    for token in TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        tag = (token[3] or token[6] or "").lower()
        if not tag:
            continue
        if tag == "br" or tag == "hr":
            add(" ")
        if tag in BLOCKS:
            flush()
        if token[2] or token[5]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None and (tag in SCOPES or not any(x[0] in SCOPES for x in stack[depth + 1 :])):
                del stack[depth:]
            continue
        if tag in VOID:
            continue
        ends = {"p"} if tag in CLOSES_P else set()
        ends |= SAME_LEVEL.get(tag, set())
        for i in range(len(stack) - 1, -1, -1) if ends else ():
            if stack[i][0] in ends:
                del stack[i:]
                break
            if stack[i][0] in SCOPES:
                break
        attributes = token[4] or token[7] or ""
        _, _, out, inside, named = stack[-1] if stack else ("", 0, False, False, "")
        number += 1
        out = out or tag in FURNITURE or tag == "header" and not inside or bool(HIDDEN.search(attributes) and tag not in ("html", "body"))
        stack.append((tag, number, out, inside or tag in ("article", "main"), named if named == "furniture" else _named(tag, attributes, inside) or named))
    add(page[at:])
    flush()
    return blocks


def main_text(page: str | None, share: float = 0.15) -> str:
    """The article of one page; see :func:`extract_text`."""
    blocks = text_blocks(page) if page else []
    if not blocks:
        return ""
    paths: dict[tuple[str, ...], list[float]] = {}
    for path, _, text, linked in blocks:
        total = paths.setdefault(path, [0, 0, 0, 0])
        total[0] += max(0, len(text) - linked)
        total[1] += len(PUNCTUATION.findall(text))
        total[2] += 1
        total[3] += min(linked, len(text))
    named = {p for p in paths if p and p[-1] in NAMED_SCORES}
    plain = {p: (chars / n) * (1 + marks / n) for p, (chars, marks, n, _) in paths.items()}
    ratio = {p: r * (NAMED_SCORES[p[-1]] if p in named else 1.0) for p, r in plain.items()}
    if max(ratio, key=ratio.get) in named:  # the best path has a doubtful name, so such names mean nothing here
        ratio = {p: r if ratio[p] else 0.0 for p, r in plain.items()}
    menus = {p for p, (chars, _, _, linked) in paths.items() if linked > chars}
    raw = [ratio[b[0]] for b in blocks]
    smooth = [sum(raw[max(0, i - 1) : i + 2]) / len(raw[max(0, i - 1) : i + 2]) for i in range(len(raw))]
    fused = [(a * b) ** 0.5 for a, b in zip(raw, smooth)]
    least = share * max(fused)
    # A path that is named like furniture needs the score by itself, whatever surrounds it.
    high = [r >= least if b[0] in named else f >= least for r, f, b in zip(raw, fused, blocks)]
    title = min((b[0][-1] for b in blocks if b[0][-1:] and b[0][-1] in HEADINGS and b[0] not in menus), default="")
    chosen = [b[1] for b, h in zip(blocks, high) if b[0] not in menus and (h or b[0][-1:] == (title,))]
    if not chosen:
        return " ".join(b[2] for b in blocks)
    around = sorted(set(chosen[0]).intersection(*chosen[1:]))
    # Of the elements around all chosen blocks, one marked as the article is taken, else the innermost container.
    home = next((c for tag in ("article", "main") for c in around if c[1] == tag), around[-1] if around else None)
    inside = lambda b: (home is None or home in b[1]) and (b[0] not in menus or home is not None and home[1] == "article")
    return " ".join(b[2] for b, h in zip(blocks, high) if inside(b) and (h or b[0] not in named))


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` without the markup column, with text: the article of each whole page.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts
    and reader comments are left out.  Character references are decoded, white
    space within a block becomes one space, and blocks are joined in page
    order by one space.  A null or empty page, or one without article text,
    gives an empty string.
    """
    @F.pandas_udf("string")
    def extract(markup: pd.Series) -> pd.Series:
        return markup.map(main_text, na_action=None)

    columns = [pages[c] for c in pages.columns if c not in (column, "text")]
    return pages.select(*columns, extract(pages[column]).alias("text"))
