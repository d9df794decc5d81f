"""Quality rules whose cutoffs limit false rejection.

Each text is described by counts.  Fixed base rules reject the plainly bad.
Further measures get cutoffs for each stratum (language), as strict as can be
while, by an exact binomial bound on labelled holdouts, all of them together
reject good documents no more often than allowed.  The error probability is
shared out over all strata and all combinations of cutoffs, so the guarantee
holds for whichever is chosen.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\r\x0b\x0c"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
BINS = 100
MEASURES = ("symbols", "repeats", "duplicate_lines", "long_words", "short_words")  # the first ones need the fewest labels


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of one text."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
    chars = len(text) - sum(map(text.count, BLANKS))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    repeated = 0
    if len(words) > 3:
        number: dict[bytes, int] = {}
        ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
        pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
        _, at, n = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
        start = np.zeros(len(words) + 3, np.int64)
        again = np.flatnonzero(n[at] > 1)
        start[again] += 1
        start[again + 3] -= 1
        repeated = int((np.cumsum(start) > 0).sum())
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated


def describe_texts(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` without the text, with the five counts of each whole text; null counts as empty."""
    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=list(COUNTS))

    columns = [documents[c] for c in documents.columns if c != text and c not in COUNTS]
    return documents.select(*columns, count(documents[text]).alias("_counts")).select("*", "_counts.*").drop("_counts")


def base_failed() -> Column:
    """Too short, or mostly repeated phrases."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def measures() -> dict[str, Column]:
    """Measures from 0 to 1 that rise as texts get worse."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    length = F.col("word_chars") / words
    return {
        "symbols": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
        "repeats": F.col("n_repeat_words") / words,
        "duplicate_lines": F.least(F.col("n_dup_lines") / 20, F.lit(1.0)),
        "long_words": F.least(F.greatest(length - 4, F.lit(0.0)) / 12, F.lit(1.0)),
        "short_words": F.least(F.greatest(6 - length, F.lit(0.0)) / 6, F.lit(1.0)),
    }


def upper_bound(rejected: int, n: int, error: float) -> float:
    """Exact (Clopper-Pearson) upper bound on a rate after ``rejected`` of ``n``."""
    if rejected >= n:
        return 1.0

    def tail(p):  # P(at most `rejected` of n)
        k = np.arange(rejected + 1)
        choose = np.array([math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) for i in k])
        return float(np.exp(choose + k * math.log(p) + (n - k) * math.log1p(-p)).sum())

    low, high = 0.0, 1.0
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (mid, high) if tail(mid) > error else (low, mid)
    return high


def choose_cutoffs(good: list[tuple[str | None, str, int, int]], most_rejected: float, error: float) -> dict[tuple[str | None, str], int]:
    """Strict bins for each stratum and measure that are safe together.

    ``good`` has (stratum, measure, bin, good documents).  A document is
    rejected if its bin is above the cutoff of any measure.  Cutoffs start where
    they reject nothing, and the one whose next step rejects the fewest good
    documents is lowered until no step is safe.  A document that two measures
    reject counts twice, so the true share is never higher.

    More measures mean more combinations to vouch for: a stratum with few
    labels uses the first measures only, or none, and what is left out rejects
    nothing.
    """
    strata: dict = {}
    for stratum, measure, at, n in good:
        strata.setdefault(stratum, {}).setdefault(measure, np.zeros(BINS + 1, np.int64))[at] += n
    cutoffs = {}
    for stratum, tables in strata.items():
        names = sorted(tables, key=MEASURES.index)
        n = int(tables[names[0]].sum())
        each = lambda k: error / len(strata) / (BINS + 1) ** k
        while names and upper_bound(0, n, each(len(names))) > most_rejected:
            names.pop()
        if not names:
            continue
        left, over = 0, n  # the most rejections that are safe lie from left to below over
        while over - left > 1:
            mid = (left + over) // 2
            left, over = (mid, over) if upper_bound(mid, n, each(len(names))) <= most_rejected else (left, mid)
        cut = dict.fromkeys(names, BINS)
        while open_ := [m for m in names if cut[m] > 0 and tables[m][cut[m]] <= left]:
            m = min(open_, key=lambda m: tables[m][cut[m]])
            left -= int(tables[m][cut[m]])
            cut[m] -= 1
        cutoffs |= {(stratum, m): at for m, at in cut.items() if at < BINS}
    return cutoffs


def _bin(value: Column) -> Column:
    return F.least(F.greatest(F.ceil(value * BINS), F.lit(0)), F.lit(BINS)).cast("int")


def keep_by_risk(
    described: DataFrame, labels: DataFrame, stratum: str = "lang", most_rejected: float = 0.05, error: float = 0.05
) -> DataFrame:
    """``described`` with base_failed and kept.

    ``labels`` holds doc_id and quality (1: good).  With probability
    1 - ``error``, in no stratum do the measures together reject more than
    ``most_rejected`` of the good documents that pass the base rules.  Strata
    are few, as languages are; a null stratum is one of its own.  Without
    enough labels a stratum rejects nothing beyond the base rules.
    """
    good = labels.where(F.col("quality") == 1).select("doc_id").distinct()
    names = measures()
    binned = F.explode(F.array(*[F.struct(F.lit(k).alias("measure"), _bin(v).alias("at")) for k, v in names.items()]))
    held = described.where(~base_failed()).join(good, "doc_id", "left_semi").select(F.col(stratum).alias("stratum"), binned.alias("m"))
    counts = held.groupBy("stratum", "m.measure", "m.at").agg(F.count("*").alias("n")).collect()
    cutoffs = choose_cutoffs([(r["stratum"], r["measure"], r["at"], r["n"]) for r in counts], most_rejected, error)
    rejected = F.lit(False)
    for (value, measure), cut in sorted(cutoffs.items(), key=str):
        rejected = rejected | (F.col(stratum).eqNullSafe(F.lit(value)) & (_bin(names[measure]) > cut))
    return described.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~rejected)
