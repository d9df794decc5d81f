"""The hash tree against one that is built node by node."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sylvan.llm.manifest import build_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, place long, hash string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i : i + 16]) for i in range(0, len(out[-1]), 16)])
    return out


def path(tree, i):
    steps = []
    for level in tree[:-1]:
        run = i // 16 * 16
        steps.append(("".join(level[run:i]), "".join(level[i + 1 : run + 16])))
        i //= 16
    return steps


def by_hand(rows, altered):
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    for rows_ in sources.values():
        rows_.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    trees = [levels([leaf(r) for r in sources[n]]) for n in names]
    top = levels([t[-1][0] for t in trees])
    for at, (name, tree) in enumerate(zip(names, trees)):
        for i, row in enumerate(sources[name]):
            steps = path(tree, i) + path(top, at)
            changed = row[:4] + (row[4] and "".join(c.lower() if c < "\x7f" else c for c in row[4]),)
            folded = leaf(changed if row[0] is not None and altered(row[0]) else row)
            for left, right in steps:
                folded = digest(left, folded, right)
            root = top[-1][0]
            yield row[0], name, leaf(row), tree[-1][0], root, digest(*(a + b for a, b in steps)), folded, folded == root


def compare(spark, rows):
    table = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA)
    found = build_manifest(spark, table, F.col("doc_id") % 3 == 0).collect()
    plain = lambda rs: sorted(tuple(map(str, r)) for r in rs)
    assert plain(found) == plain(by_hand(rows, lambda i: i % 3 == 0))


def test_large_and_small_trees(spark):
    rows = [(i * 7 - 40_000, "large", "en", i, "Text É") for i in range(4500)]
    rows += [(i, "run", None, None, "A") for i in range(16)] + [(1, f"s{i}", "en", 1, None) for i in range(20)]
    compare(spark, rows)


def test_odd_rows(spark):
    pick = random.Random(2)
    ids = [None, 5, 5, 6, -1, 40_000, 2**62]
    rows = [(pick.choice(ids), pick.choice([None, "", "a", "Z", "é"]), pick.choice([None, "en"]), pick.choice([None, 3]),
             pick.choice([None, "", "a", "Ä B", "long " * 9000])) for _ in range(300)]
    compare(spark, rows)


@pytest.mark.parametrize("rows", [[], [(3, None, None, None, "Alone")]])
def test_no_row_and_one_row(spark, rows):
    compare(spark, rows)
