"""Forests and boosted trees: what they fit, how they are compared, stored, applied and used to choose predictors."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from sylvan.operators.ranking import ranked
from sylvan.plans import training

LONG = "MODEL_NAME string, PLOT_ID string, FOLD int, y double, x array<double>"


@pytest.fixture(scope="module")
def crossed(spark):
    """A made-up label that depends on two predictors together, and on neither alone; the third is noise."""
    random = np.random.default_rng(7)
    x = random.uniform(-1, 1, size=(400, 3))
    y = 10 * np.sign(x[:, 0]) * np.sign(x[:, 1]) + random.normal(scale=0.5, size=400)
    rows = [("T", f"p{i:03d}", i % 5, float(v), [float(a) for a in r]) for i, (v, r) in enumerate(zip(y, x))]
    return spark.createDataFrame(rows, LONG).coalesce(1).cache()


def test_ranks_count_within_groups(spark):
    random = np.random.default_rng(0)
    rows = pd.DataFrame({"g": random.integers(0, 3, 500), "v": random.permutation(500)})
    found = ranked(spark.createDataFrame(rows).repartition(7), ["g"], "v").toPandas().sort_values("v")
    assert (found["rank"] == found.groupby("g").cumcount()).all()
    assert (found["size"] == found.groupby("g")["v"].transform("size")).all()


def test_all_comparisons_use_one_split(spark, sf001):
    split = training.stratified_split(spark, sf001).toPandas().set_index(["PLOT_ID", "MODEL_NAME"])["SPLIT"]
    used = training.stacked_ensemble(spark, sf001).toPandas().set_index(["PLOT_ID", "MODEL_NAME"])["SPLIT"]
    assert (split.loc[used.index] == used).all() and len(used) < len(split)
