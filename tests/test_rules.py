"""Rules on small hand-built rows: each case states an input and the value the
rule must give, on both sides of every threshold."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sylvan.functions.columns import height_class_index, height_class_label, rnd
from sylvan.operators import inventory as inv, treelist as tl, trees as tr


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_top_height_uses_four_largest_diameters(spark):
    trees = spark.createDataFrame(
        [(i, "G1", "h1", "sw", float(h), float(d)) for i, (d, h) in enumerate([(30, 20), (28, 22), (26, 18), (24, 16), (10, 40)])],
        "tree_id long, GRID string, HEXID string, species string, HEIGHT double, DBH double",
    )
    out = tr.top_height(trees).filter(F.col("grp") == "all").collect()
    assert out[0]["TOP_HEIGHT"] == pytest.approx(19.0)


def test_top_height_ties_go_to_smaller_tree_id(spark):
    trees = spark.createDataFrame(
        [(5, "G1", "h1", "sw", 10.0, 20.0), (1, "G1", "h1", "sw", 30.0, 20.0), (2, "G1", "h1", "sw", 20.0, 20.0),
         (3, "G1", "h1", "sw", 40.0, 20.0), (4, "G1", "h1", "sw", 50.0, 20.0)],
        "tree_id long, GRID string, HEXID string, species string, HEIGHT double, DBH double",
    )
    out = tr.top_height(trees).filter(F.col("grp") == "all").collect()
    assert out[0]["TOP_HEIGHT"] == pytest.approx((30 + 20 + 40 + 50) / 4)


def _shares(spark, values: dict):
    cols = {f"{sp}_cc_percent": 0.0 for sp in ("aw", "bw", "pb", "lt", "sb", "sw", "pl", "fb", "dp", "sn")}
    cols.update({f"{k}_cc_percent": v for k, v in values.items()})
    names = ["HEXID", *cols]
    return spark.createDataFrame([("h1", *cols.values())], names)


def _repair_row(spark, gross, merch, gvph, mvph):
    return spark.createDataFrame(
        [("h1", "con", gross, merch, 100.0, 10.0, 10.0, 1.0, gvph, mvph, 100.0, 10.0, 10.0, 1.0, 4.0)],
        "HEXID string, grp string, gross double, mvol double, density double, mdens double, ba double, mba double, "
        "GVPH double, MVPH double, SPH double, MSPH double, BPH double, MBPH double, stems double",
    )


def test_volume_repair_caps_the_gap(spark):
    out = inv.enforce_consistency(_repair_row(spark, 300.0, 400.0, 200.0, 100.0)).collect()[0]
    assert out["gross"] == pytest.approx(550.0)


def test_volume_repair_needs_observed_merch_and_a_deficit(spark):
    assert inv.enforce_consistency(_repair_row(spark, 300.0, 400.0, 200.0, 0.0)).collect()[0]["gross"] == 300.0
    assert inv.enforce_consistency(_repair_row(spark, 400.0, 400.0, 200.0, 100.0)).collect()[0]["gross"] == 400.0
    out = inv.enforce_consistency(_repair_row(spark, 300.0, 400.0, 120.0, 100.0)).collect()[0]
    assert out["gross"] == pytest.approx(480.0)


@pytest.mark.parametrize("d,want", [(20, 252.5), (0, 0.0), (50, 1010.0), (51, 7.0)])
def test_dead_component(spark, d, want):
    pcts = spark.createDataFrame([("h1", d, 0)], "HEXID string, dp_pct int, sn_pct int")
    live = spark.createDataFrame(
        [("h1", 10.0, 1010.0, 100.0, 1.0, 7.0, 5.0)],
        "HEXID string, BA double, SPH double, VOL double, BPHD double, SPHD double, GVPHD double",
    )
    assert inv.dead_component(pcts, live).collect()[0]["DEAD_SPH"] == pytest.approx(want)


@pytest.mark.parametrize(
    "n_obs,n_pred,want", [(5, 10, "observed"), (6, 10, "predicted"), (6, 301, "observed"), (6, 0, "observed")]
)
def test_choose_treelist_counts(spark, n_obs, n_pred, want):
    observed = spark.createDataFrame(
        [("h1", "G1", "con", "SW", 12.0, 20.0)] * n_obs,
        "HEXID string, GRID string, grp string, SPP string, HEIGHT double, DBH double",
    )
    listed = spark.createDataFrame(
        [("h1", "G1", "con", "sw", 15.0, 22.0)] * n_pred or [("h9", "G1", "con", "sw", 15.0, 22.0)],
        "HEXID string, GRID string, grp string, SPECIES string, HT double, DBH double",
    )
    out = tl.choose_treelist(observed, listed).filter(F.col("HEXID") == "h1").collect()
    assert {r["source"] for r in out} == {want}


def test_choose_treelist_drops_pairs_without_observed_trees(spark):
    observed = spark.createDataFrame(
        [("h1", "G1", "con", "SW", 12.0, 20.0)] * 6,
        "HEXID string, GRID string, grp string, SPP string, HEIGHT double, DBH double",
    )
    listed = spark.createDataFrame(
        [("h2", "G1", "con", "sw", 15.0, 22.0)] * 10 + [("h1", "G1", "dec", "aw", 15.0, 22.0)] * 10,
        "HEXID string, GRID string, grp string, SPECIES string, HT double, DBH double",
    )
    out = tl.choose_treelist(observed, listed)
    assert rows(out, "HEXID", "grp", "source") == [("h1", "con", "observed")]


def test_rescale_and_lorey_example(spark):
    classes = spark.createDataFrame(
        [("h1", "con", "HT_10_12", 4, 10.0), ("h1", "con", "HT_20_22", 1, 20.0)],
        "HEXID string, grp string, ht_bin string, count long, avg_dbh double",
    )
    ba = spark.createDataFrame([("h1", "con", 2 * math.pi)], "HEXID string, grp string, BA_HA double")
    scaled = tl.rescale_diameters(classes, ba)
    assert sorted(rows(scaled, "ht_bin", "avg_dbh")) == [("HT_10_12", 20.0), ("HT_20_22", 40.0)]
    lorey = tl.group_lorey_height(scaled).collect()[0]
    assert (lorey["AV_DIAM"], lorey["LOREY_HT"]) == (24.0, 16.0)


def test_reconcile_stems_example(spark):
    live = spark.createDataFrame([("h1", "con", 500)], "HEXID string, grp string, SPH_LIVE long")
    inputs = spark.createDataFrame(
        [("h1", "con", 600.0, 1000.0, 120.0, 20.0)],
        "HEXID string, grp string, MERCH_SPH double, SPH double, GMVOL double, BA double",
    )
    out = tl.reconcile_stems(live, inputs).collect()[0]
    assert (out["MERCH_SPH"], out["MERCH_STEM"], out["NET_VOL_TREE"], out["STEM_PER_M3"]) == (300.0, 12.0, 0.4, 2.5)
    assert out["SPH_GT_5m"] == 500.0 and out["STEM_GT_5m"] == 20.0


def test_reconcile_stems_keeps_merch_when_list_is_denser(spark):
    live = spark.createDataFrame([("h1", "con", 700)], "HEXID string, grp string, SPH_LIVE long")
    inputs = spark.createDataFrame(
        [("h1", "con", 600.0, 1000.0, 120.0, 20.0)],
        "HEXID string, grp string, MERCH_SPH double, SPH double, GMVOL double, BA double",
    )
    out = tl.reconcile_stems(live, inputs).collect()[0]
    assert (out["MERCH_SPH"], out["MERCH_STEM"], out["NET_VOL_TREE"], out["STEM_PER_M3"]) == (600.0, 24.0, None, None)


@pytest.mark.parametrize(
    "h,label",
    [(4.99, None), (5.0, "HT_5_6"), (6.0, "HT_5_6"), (6.01, "HT_6_8"), (8.0, "HT_6_8"), (49.99, "HT_48_50"),
     (50.0, "HT_48_50"), (50.01, None), (None, None)],
)
def test_height_classes_are_right_closed(spark, h, label):
    df = spark.createDataFrame([(h,)], "h double")
    got = df.select(height_class_label(height_class_index(F.col("h")))).collect()[0][0]
    assert got == label


def test_mix_label_orders_by_count_then_code(spark):
    trees = spark.createDataFrame(
        [("h1", "con", "SW", 12.0, 20.0)] * 2 + [("h1", "con", "PL", 12.0, 20.0)]
        + [("h2", "con", "SW", 12.0, 20.0), ("h2", "con", "PL", 12.0, None), ("h2", "con", "FB", 12.0, 30.0)],
        "HEXID string, grp string, SPP string, HEIGHT double, DBH double",
    )
    out = dict(rows(tl.height_class_summary(trees), "HEXID", "sp_proportion"))
    assert out == {"h1": "SW67PL33", "h2": "FB34PL33SW33"}
    avg = dict(rows(tl.height_class_summary(trees), "HEXID", "avg_dbh"))
    assert avg["h2"] == pytest.approx(25.0)


@pytest.mark.parametrize("x,digits,want", [(2.5, 0, 2.0), (3.5, 0, 4.0), (-2.5, 0, -2.0), (0.125, 2, 0.12)])
def test_half_even_rounding(spark, x, digits, want):
    df = spark.createDataFrame([(x,)], "x double")
    assert df.select(rnd(F.col("x"), digits)).collect()[0][0] == want
