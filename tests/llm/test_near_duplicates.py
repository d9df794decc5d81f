"""Groups against a comparison of every pair."""

import random

import numpy as np

from sylvan.llm.near_duplicates import link_family, near_duplicates, signature
from sylvan.llm.shingles import shingle_set
from tests.llm.rows import documents, prose


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def by_force(texts):
    sets = [shingles(t) for _, t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (d, _), g in zip(texts, group):
        least[g] = min(least.get(g, d), d)
    return sorted((d, len(s), least[g], d == least[g]) for (d, _), s, g in zip(texts, sets, group))


def edited(text, seed, share):
    pick = random.Random(seed)
    return " ".join(w if pick.random() > share else f"new{pick.randrange(10**6)}" for w in text.split())


def corpus():
    base = prose(1, 300)
    texts = [(i, edited(base, i, 0.004 * (i % 9))) for i in range(120)]  # some are near the first text only through others
    texts += [(200 + i, prose(i, 60)) for i in range(2, 40)] + [(300 + i, prose(5, 60).upper()) for i in range(20)]
    texts += [(400, None), (401, ""), (402, " \n"), (403, "one two"), (404, "One  TWO"), (405, prose(6, 30_000)), (406, prose(6, 30_000) + " end")]
    return texts + [(403, "one two"), (407, "É one"), (408, "é one")]


def test_equals_the_comparison_of_every_pair(spark):
    texts = corpus()
    docs = documents(spark, texts, extra=("node", "family", "n_shingles", "kept"))
    assert sorted(map(tuple, near_duplicates(spark, docs).drop("text_key").collect())) == by_force(texts)


def test_large_families_are_compared_in_blocks(spark):
    texts = corpus()[:120]
    got = near_duplicates(spark, documents(spark, texts), block_shingles=5_000).drop("text_key").collect()
    assert sorted(map(tuple, got)) == by_force(texts)


def test_pruning_loses_no_link():
    base = prose(3, 400)
    sets = [shingle_set(edited(base, i, 0.02)) for i in range(60)]
    signs = np.array([signature(s) for s in sets])
    assert (link_family(sets, signs, 70, 1e-6) == link_family(sets, np.zeros_like(signs), 70, 1e-6)).all()


def test_empty_table(spark):
    assert near_duplicates(spark, documents(spark, [])).count() == 0
