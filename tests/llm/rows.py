"""Small tables that the tests build."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, lang="en", source="a", extra=()):
    """A documents table of (doc_id, text) pairs, with further columns whose names may clash with results."""
    rows = [(i, t, lang, source, len(t or ""), *[7] * len(extra)) for i, t in texts]
    return spark.createDataFrame(rows, DOCUMENTS + "".join(f", {c} long" for c in extra))


def prose(seed, n, words="the of and tree stand hex plot crown stem height cover pine spruce birch soil slope".split()):
    pick = random.Random(seed)
    return " ".join(pick.choice(words) + pick.choice(["", "", "s", "x", "y"]) for _ in range(n))
