"""Contaminated words against a search that tries every window."""

import hashlib
import re

from sylvan.llm.decontaminate import find_contamination
from tests.llm.rows import documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_force(texts, items, window=10):
    split = lambda t: WORD.findall((t or "").translate(FOLD))
    windows = {}
    for item, text in items:
        w = split(text)
        for i in range(max(1, len(w) - window + 1)) if w else ():
            windows.setdefault(tuple(w[i : i + window]), set()).add(item)
    sizes = {len(w) for w in windows}
    out = []
    for doc, text in texts:
        w, hit, found = split(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (of := windows.get(tuple(w[i : i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= of
        ids = sorted(str(i) for i in found if i is not None)
        out.append((doc, len(w), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


def test_equals_the_search_of_every_window(spark):
    items = [(1, prose(1, 40)), (2, prose(2, 10)), (3, "Only Four Words Here"), (4, "Übermäßig"), (5, None), (6, ""), (7, "--"),
             (8, prose(1, 25)), (None, prose(3, 12)), (2, prose(4, 11)), (9, "ΌΣ.Α and then")]
    texts = [(0, None), (1, ""), (2, prose(1, 40)), (3, prose(9, 3000) + " " + prose(2, 10).upper() + ". " + prose(10, 50)),
             (4, "x only, four WORDS here; only four"), (5, "übermäßig"), (6, "Übermäßig!"), (7, prose(1, 9)), (8, prose(3, 12)),
             (9, prose(4, 11)), (9, prose(5, 30)), (9, prose(4, 11)), (None, prose(2, 10)), (10, "ΌΣ Α and then"), (11, "word " * 500)]
    docs = documents(spark, texts, extra=("start", "length", "mark", "n_hit"))
    bench = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, n_words long")
    got = find_contamination(spark, docs, bench).drop("text_key").collect()
    assert sorted(map(tuple, got), key=str) == by_force(texts, items)


def test_empty_tables(spark):
    some, none = documents(spark, [(1, "a b c")]), documents(spark, [])
    bench = spark.createDataFrame([], "item_id long, text string")
    assert [r["contaminated"] for r in find_contamination(spark, some, bench).collect()] == [False]
    assert find_contamination(spark, none, bench.union(spark.createDataFrame([(1, "a b")], bench.schema))).count() == 0
