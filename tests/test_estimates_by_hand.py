"""Estimate selection worked by hand: both sides of every gate, and every cap."""

from __future__ import annotations

import pytest

from sylvan.operators import inventory, scoring

ROW = {
    "nTrees_g": 10, "TOP_HEIGHT": 15.0, "DWB_FACTOR": 0.1, "P_GVOL": 200.0, "P_GMVOL": 100.0, "P_SPH": 1000.0, "P_BA": 30.0, "P_MBA": 20.0,
    "P_SPM3": 4.0, "GVPH": 180.0, "SPH": 900.0, "BPH": 28.0, "MVPH": 90.0, "NMVPH": 80.0, "MSPH": 400.0, "MBPH": 18.0,
}
MODELLED = {"gross": 200.0, "density": 1000.0, "stems": 40.0, "ba": 30.0}
MERCHANTABLE = {"mvol": 100.0, "nvol": 90.0, "mdens": 400.0, "mstems": 16.0, "mba": 20.0, "spm3": 4.0}
OBSERVED = {"gross": 180.0, "density": 900.0, "stems": 10.0, "ba": 28.0}
OBSERVED_MERCHANTABLE = {"mvol": 90.0, "nvol": 80.0, "mdens": 400.0, "mstems": 16.0, "mba": 18.0, "spm3": 400 / 90}
FULL, MODEL, NEITHER = MODELLED | MERCHANTABLE, MODELLED | OBSERVED_MERCHANTABLE, OBSERVED | OBSERVED_MERCHANTABLE

CASES = {  # name: (changed inputs, expected estimates)
    "every gate open": ({}, FULL),
    "6 trees": ({"nTrees_g": 6}, FULL),
    "5 trees": ({"nTrees_g": 5}, NEITHER | {"stems": 5.0}),
    "7 m high": ({"TOP_HEIGHT": 7.0}, FULL),
    "below 7 m": ({"TOP_HEIGHT": 6.99}, NEITHER),
    "5.5 stems round to 6": ({"P_SPH": 137.5}, FULL | {"density": 137.5, "stems": 5.5}),
    "5.48 stems round to 5": ({"P_SPH": 137.0}, NEITHER),
    "over 5 merchantable stems": ({"MSPH": 126.0}, FULL),
    "5 merchantable stems": ({"MSPH": 125.0}, MODEL | {"mdens": 125.0, "mstems": 5.0, "spm3": 125 / 90}),
    "0.5 stems a cubic metre": ({"P_SPM3": 0.5}, FULL | {"spm3": 0.5, "mdens": 50.0, "mstems": 2.0}),
    "fewer than 0.5": ({"P_SPM3": 0.49}, MODEL),
    "20 stems a cubic metre": ({"P_SPM3": 20.0}, FULL | {"spm3": 20.0, "mdens": 2000.0, "mstems": 80.0}),
    "more than 20": ({"P_SPM3": 20.01, "P_GMVOL": 10.0}, MODEL),
    "more than 2000 stems in all": ({"P_SPM3": 20.0, "P_GMVOL": 100.1}, MODEL),
    "caps of the model": (
        {"P_GVOL": 851.0, "P_SPH": 8001.0, "P_BA": 86.0, "P_GMVOL": 801.0, "P_MBA": 81.0, "P_SPM3": 2.0},
        {"gross": 850.0, "density": 8000.0, "stems": 320.0, "ba": 85.0, "mvol": 800.0, "nvol": 720.0, "mdens": 1600.0, "mstems": 64.0,
         "mba": 80.0, "spm3": 2.0}),
    "cap of the merchantable density": ({"P_SPM3": 21.0, "MSPH": 2001.0}, MODEL | {"mdens": 2000.0, "mstems": 80.04, "spm3": 2000 / 90}),
    "caps of the observed values": (
        {"nTrees_g": 5, "GVPH": 851.0, "SPH": 8001.0, "BPH": 86.0, "MVPH": 801.0, "NMVPH": 751.0, "MSPH": 2001.0, "MBPH": 81.0},
        {"gross": 850.0, "density": 8001.0, "stems": 5.0, "ba": 85.0, "mvol": 800.0, "nvol": 750.0, "mdens": 2001.0, "mstems": 80.04,
         "mba": 80.0, "spm3": 2001 / 800}),
    "at least 0.2 stems a cubic metre": ({"nTrees_g": 5, "MSPH": 9.0}, NEITHER | {"stems": 5.0, "mdens": 9.0, "mstems": 0.36, "spm3": 0.2}),
    "no trees": ({"nTrees_g": 0}, dict.fromkeys(FULL)),
}


@pytest.fixture(scope="module")
def chosen(spark):
    rows = [(name, *(ROW | changed).values()) for name, (changed, _) in CASES.items()]
    schema = "name string, " + ", ".join(f"{k} {'long' if k == 'nTrees_g' else 'double'}" for k in ROW)
    return {r["name"]: r.asDict() for r in inventory.select_estimates(spark.createDataFrame(rows, schema)).collect()}


@pytest.mark.parametrize("name", CASES)
def test_estimates(chosen, name):
    want = CASES[name][1]
    assert {k: chosen[name][k] for k in want} == {k: v if v is None else pytest.approx(v) for k, v in want.items()}


def test_scoring_report_names_the_first_reason_and_counts_outcomes(spark):
    features = spark.createDataFrame(
        [(1.0, 5.0, "x"), (-9.0, 5.0, "x"), (-9.0, 500.0, "x"), (100.0, 5.0, "x"), (None, 5.0, "x")], "v double, CON_BA_HA double, words string")
    cal = lambda n: scoring.Calibration(n, None, 10.0, None, 0.0, 0.0)
    model = lambda n, *terms: scoring.LinearModel(n, 2.0, tuple((t, 1.0) for t in terms))
    models = {m.target: m for m in (
        model("CON_BA_HA", "v"), model("uncalibrated", "gone"), model("v", "words", "zzz", "Gone"), model("unseen", "v"))}
    calibrations = {n: cal(n) for n in ("CON_BA_HA", "termless", "v", "unseen")}
    got = {r[0]: tuple(r)[1:] for r in scoring.scoring_report(features, models, calibrations).collect()}
    none = (None,) * 4
    assert got == {
        "CON_BA_HA": ("scored", None, 4, 1, 2, 2),  # 3, 5 for -7, 500 for -7 cut to 12, 102 cut to 12, none
        "uncalibrated": ("skipped", "missing calibration", *none),
        "termless": ("skipped", "missing model terms", *none),
        "v": ("skipped", "missing column Gone", *none),
        "unseen": ("skipped", "missing column unseen", *none),
    }


def test_stand_totals(spark):
    live = {f"{g}_{m}": v * k for g, k in (("CON", 1.0), ("DEC", 2.0)) for m, v in (
        ("GVOL_PRED_HA", 10.0), ("GMVOL_PRED_HA", 8.0), ("NMVOL_PRED_HA", 7.0), ("SPH_GT_5m", 100.0), ("STEM_GT_5m", 4.0),
        ("MERCH_STEM", 2.0), ("MERCH_SPH", 50.0), ("BA_HA", 5.0), ("MBA_HA", 4.0))}
    row = live | {"DEAD_VOL": 1.2345, "DEAD_BA": 0.5, "DEAD_SPH": 25.5, "TOP_HEIGHT": 12.345, "MaxHt": 14.0}
    schema = "HEXID string, in_summary boolean, " + ", ".join(f"{k} double" for k in row)
    alive = row | dict.fromkeys(("DEAD_VOL", "DEAD_BA", "DEAD_SPH"))
    wide = spark.createDataFrame([("in", True, *row.values()), ("out", False, *row.values()), ("alive", True, *alive.values())], schema)
    got = {r["HEXID"]: r for r in inventory.stand_totals(wide).collect()}
    want = {"GVOL_PRED_HA": 31.234, "GMVOL_PRED_HA": 24.0, "NMVOL_PRED_HA": 21.0, "SPH_GT_5m": 326.0, "STEM_GT_5m": 14.0,  # 25.5 dead a hectare: 2 here
            "MERCH_STEM": 6.0, "MERCH_SPH": 150.0, "BA_HA": 15.5, "MBA_HA": 12.0}
    assert {k: got["in"][f"TOTAL_{k}"] for k in want} == pytest.approx(want)
    assert not any(got["out"][f"TOTAL_{k}"] for k in want) and got["out"]["TOP_HEIGHT"] == 0
    assert got["alive"]["TOTAL_GVOL_PRED_HA"] == 30.0 and got["alive"]["TOTAL_STEM_GT_5m"] == 12.0
    refreshed = {r["HEXID"]: r for r in inventory.refresh_totals(wide).collect()}
    assert refreshed["in"]["TOTAL_SPH_GT_5m"] == 326.0 and refreshed["in"]["TOTAL_STEM_GT_5m"] == 14.0
