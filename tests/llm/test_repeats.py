"""Removed bytes against a count of every window."""

import random
from collections import Counter

import pytest

from sylvan.llm.repeats import find_repeats, remove_repeats
from tests.llm.rows import documents

LENGTH = 40


def by_force(texts):
    data = [(t or "").encode() for _, t in texts]
    seen = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for (doc, _), d in zip(texts, data):
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        spans = sum(bool(g) and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return sorted(out, key=str)


def corpus():
    pick = random.Random(4)
    noise = lambda n: "".join(pick.choice("abcdefgh é") for _ in range(n))
    passage, other = noise(150), noise(90)
    texts = [(i, noise(pick.randrange(0, 120)) + passage[pick.randrange(0, 60) : pick.randrange(70, 150)] + noise(pick.randrange(0, 80))) for i in range(60)]
    texts += [(100, other), (101, other), (102, other[1:]), (103, "x" + other + other[:39]), (104, other[:39]), (105, None), (106, "")]
    texts += [(107, "a" * 300), (108, "ab" * 20 + "c"), (109, noise(5000) + passage), (110, "é" * 25), (111, noise(20) + "é" * 25), (100, other), (None, passage)]
    return texts


@pytest.mark.parametrize("most", [100_000, 3])
def test_equals_the_count_of_every_window(spark, most, monkeypatch):
    texts = corpus()
    monkeypatch.setattr("sylvan.llm.repeats.find_repeats", lambda s, d, n: find_repeats(s, d, n, 50, most))
    got = remove_repeats(spark, documents(spark, texts, extra=("begin", "end", "n_bytes")), LENGTH)
    rows = [(r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["remaining"])) for r in got.collect()]
    assert sorted(rows, key=str) == by_force(texts)


def test_runs_of_words_go_whatever_their_bytes(spark):
    run = [f"{chr(97 + i)}" for i in range(12)]
    texts = [(1, "one " + " ".join(run) + " two"), (2, "three\n" + "\n ".join(run) + " four"), (3, "five " + " ".join(run[:11]) + " six"),
             (4, " ".join(run[:6]) + " x " + " ".join(run[6:])), (5, None), (6, " ".join(run).upper()), (None, "é " * 12 + "end")]
    got = {r["doc_id"]: bytes(r["remaining"]).decode().split() for r in remove_repeats(spark, documents(spark, texts), words=12).collect()}
    assert got[1] == ["one", "two"] and got[2] == ["three", "four"]
    assert all(got[i] == (t or "").split() for i, t in texts if i not in (1, 2))


def test_empty_table(spark):
    assert remove_repeats(spark, documents(spark, [])).count() == 0
    assert remove_repeats(spark, documents(spark, []), words=51).count() == 0
