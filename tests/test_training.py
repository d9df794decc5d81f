"""Training jobs checked by their properties: split shares, held-out error no
worse than predicting the training mean, grid membership, and round trips."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from sylvan.plans import training


@pytest.fixture(scope="module")
def split(spark, sf001):
    return training.stratified_split(spark, sf001).toPandas()


def test_split_shares_per_target_and_bin(split):
    for _, g in split.groupby("MODEL_NAME"):
        assert not g["PLOT_ID"].duplicated().any()
        assert (g["SPLIT"] == "test").sum() == math.ceil(0.2 * len(g))
        for _, b in g.groupby("BIN"):
            assert abs((b["SPLIT"] == "test").sum() - 0.2 * len(b)) < 1


def test_split_is_seeded(spark, sf001, split):
    again = training.stratified_split(spark, sf001).toPandas()
    key = ["MODEL_NAME", "PLOT_ID"]
    a = split.sort_values(key).reset_index(drop=True)
    b = again.sort_values(key).reset_index(drop=True)
    assert a.equals(b)


def test_published_models_are_complete(spark, sf001):
    got = training.train_target_models(spark, sf001).toPandas().set_index("MODEL_NAME")
    assert len(got) == 12
    assert (got["RMSE_TEST_ADJ"] >= 0).all()
    assert (got["MAX"] >= got["Q95"]).all()


def test_stacked_ensemble_beats_the_mean_on_test_plots(spark, sf001):
    preds = training.stacked_ensemble(spark, sf001).toPandas()
    plots = pd.read_parquet(os.path.join(sf001, "field_plots.parquet")).set_index("PLOT_ID")
    for t, g in preds.groupby("MODEL_NAME"):
        y = plots.loc[g["PLOT_ID"], f"PLOT_{t}"].to_numpy()
        tr_mask = (g["SPLIT"] == "train").to_numpy()
        te_mask = ~tr_mask
        base = np.sqrt(np.mean((y[te_mask] - y[tr_mask].mean()) ** 2))
        model = np.sqrt(np.mean((y[te_mask] - g["PRED"].to_numpy()[te_mask]) ** 2))
        assert model <= base, t


def test_compare_models_reports_every_estimator(spark, sf001):
    got = training.compare_models(spark, sf001).toPandas()
    assert set(got["estimator"]) >= {"mean"}
    assert (got[["TRAIN_RMSE", "TRAIN_RMSE_SD", "VALID_RMSE", "VALID_RMSE_SD"]] >= 0).all().all()
    assert got.groupby("MODEL_NAME")["estimator"].nunique().eq(got["estimator"].nunique()).all()


def test_stacks_map_every_complete_hex_and_beat_the_mean(spark, sf001, tmp_path):
    got = training.train_and_map_targets(spark, sf001, str(tmp_path / "stacks")).toPandas()
    assert not got.duplicated(["KIND", "ID", "MODEL_NAME"]).any()
    plots = pd.read_parquet(os.path.join(sf001, "field_plots.parquet")).set_index("PLOT_ID")
    split = training.stratified_split(spark, sf001).toPandas()
    ratios = []
    for t, g in got[got["KIND"] == "test"].groupby("MODEL_NAME"):
        own = split[split["MODEL_NAME"] == t].set_index("PLOT_ID")["SPLIT"]
        assert (own[g["ID"]] == "test").all()
        y, mean = plots.loc[g["ID"], f"PLOT_{t}"].to_numpy(), plots.loc[own.index[own == "train"], f"PLOT_{t}"].mean()
        ratios.append(np.sqrt(np.mean((y - g["PRED"].to_numpy()) ** 2)) / np.sqrt(np.mean((y - mean) ** 2)))
    assert len(ratios) == 12 and np.mean(ratios) < 1
    stored = training.read_stacks(spark, str(tmp_path / "stacks"))
    assert len(stored) == 12 and all(t in names for t, (_, names, _, _) in stored.items())
