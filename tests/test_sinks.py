"""Sinks and delivery: partial tile rewrites, per-unit folders, schema
conformance and tile samples."""

from __future__ import annotations

import os
import tempfile

import pandas as pd

from sylvan.plans import quality


def test_sample_draws_whole_tiles(spark, sf001):
    got = quality.sample_tiles(spark, sf001).toPandas()
    hexes = pd.read_parquet(os.path.join(sf001, "hex_cells.parquet"), columns=["GRID", "HEXID"])
    drawn = set(got["GRID"])
    assert len(drawn) == min(20, hexes["GRID"].nunique())
    assert sorted(got["HEXID"]) == sorted(hexes[hexes["GRID"].isin(drawn)]["HEXID"])
    again = quality.sample_tiles(spark, sf001).toPandas()
    assert set(again["GRID"]) == drawn


def test_quarantine_writes_clean_trees(spark, odd):
    path = tempfile.mkdtemp(prefix="quarantine-")
    q = quality.quarantine_tree_records(spark, odd, out_path=path).toPandas()
    clean = spark.read.parquet(f"{path}/clean").toPandas()
    assert not clean["tree_id"].duplicated().any()
    bad = set(q[q["reason"] != "repeat"]["tree_id"])
    assert not (set(clean["tree_id"]) & bad)
    raw = pd.read_parquet(os.path.join(odd, "tree_records.parquet"), columns=["tree_id"])
    assert set(clean["tree_id"]) | bad == set(raw["tree_id"])
