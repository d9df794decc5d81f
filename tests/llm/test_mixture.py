"""Targets against repeated resharing, and budgets that are met exactly."""

import math
from collections import defaultdict

from sylvan.llm.mixture import mix_sources
from tests.llm.rows import DOCUMENTS, prose


def reshare(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        share = left / max(1, sum(weight[s] for s in names if s not in full))
        over = {s for s in names if s not in full and share * weight[s] > 3 * sizes[s] + 1e-9}
        if not over:
            return {s: 3 * sizes[s] if s in full else share * weight[s] for s in names}
        full |= over


def test_targets_and_budgets(spark):
    sources = {"a": 300, "b": 4, "c": 3, "É": 40, None: 25, "z": 1}
    rows = [(k * 1000 + i, prose(k * 1000 + i, 5 + i % 40), "en", s, 1) for k, (s, n) in enumerate(sources.items()) for i in range(n)]
    rows += [(1, None, "en", "a", 0), (2, "", "en", "nothing", 0)] + [(77, "five words of one text", "en", "a", 1)] * 50
    docs = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 as size", "2 as target", "3 as key", "4 as range")
    got = mix_sources(docs, range_docs=20).collect()
    assert len(got) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    want = reshare(dict(sizes))
    for s in want:
        assert math.isclose(target[s], want[s], abs_tol=1e-6), s
        assert abs(taken[s] - target[s]) <= 1, s
    again = mix_sources(docs.repartition(7), range_docs=20).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], DOCUMENTS)).count() == 0
