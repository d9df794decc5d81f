"""Choice between modelled and observed estimates, on rows worked out by hand.

The base row passes every gate; each case changes a few values of it.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sylvan.operators import inventory as inv

BASE = {
    "nTrees_g": 6.0, "TOP_HEIGHT": 7.0, "DWB_FACTOR": 0.1,
    "P_GVOL": 300.0, "P_GMVOL": 100.0, "P_SPH": 150.0, "P_BA": 30.0, "P_MBA": 20.0, "P_SPM3": 2.0,
    "GVPH": 200.0, "MVPH": 50.0, "NMVPH": 40.0, "SPH": 500.0, "MSPH": 126.0, "BPH": 25.0, "MBPH": 10.0,
}
MODELLED = {"gross": 300.0, "density": 150.0, "stems": 6.0, "ba": 30.0, "mvol": 100.0, "nvol": 90.0, "mdens": 200.0, "mstems": 8.0, "mba": 20.0, "spm3": 2.0}
OBSERVED_MERCH = {"mvol": 50.0, "nvol": 40.0, "mdens": 126.0, "mstems": 5.04, "mba": 10.0, "spm3": 2.52}
OBSERVED = OBSERVED_MERCH | {"gross": 200.0, "density": 500.0, "stems": 6.0, "ba": 25.0}

CASES = [
    ("all gates pass", {}, MODELLED),
    ("five trees are too few", {"nTrees_g": 5.0}, OBSERVED | {"stems": 5.0}),
    ("below seven metres", {"TOP_HEIGHT": 6.99}, OBSERVED),
    ("five modelled stems are too few", {"P_SPH": 137.0}, OBSERVED),
    ("just over five modelled stems", {"P_SPH": 138.0}, MODELLED | {"density": 138.0, "stems": 5.52}),
    ("five merchantable stems are too few", {"MSPH": 125.0}, MODELLED | OBSERVED_MERCH | {"mdens": 125.0, "mstems": 5.0, "spm3": 2.5}),
    ("lowest stems per volume", {"P_SPM3": 0.5}, MODELLED | {"mdens": 50.0, "mstems": 2.0, "spm3": 0.5}),
    ("too few stems per volume", {"P_SPM3": 0.49}, MODELLED | OBSERVED_MERCH),
    ("most stems per volume", {"P_SPM3": 20.0}, MODELLED | {"mdens": 2000.0, "mstems": 80.0, "spm3": 20.0}),
    ("too many stems per volume", {"P_SPM3": 20.01, "P_GMVOL": 1.0}, MODELLED | OBSERVED_MERCH),
    ("too dense for its volume", {"P_GMVOL": 1000.5}, MODELLED | {"mvol": 800.0, "nvol": 720.0, "mdens": 1600.0, "mstems": 64.0}),
    ("product over the limit", {"P_SPM3": 20.0, "P_GMVOL": 100.1}, MODELLED | OBSERVED_MERCH),
    ("modelled caps", {"P_GVOL": 851.0, "P_SPH": 8001.0, "P_BA": 86.0, "P_MBA": 81.0},
     MODELLED | {"gross": 850.0, "density": 8000.0, "stems": 320.0, "ba": 85.0, "mba": 80.0}),
    ("observed caps", {"nTrees_g": 1.0, "GVPH": 851.0, "BPH": 86.0, "MVPH": 801.0, "NMVPH": 751.0, "MBPH": 81.0, "MSPH": 2001.0},
     {"gross": 850.0, "density": 500.0, "stems": 1.0, "ba": 85.0, "mvol": 800.0, "nvol": 750.0, "mdens": 2001.0, "mstems": 80.04, "mba": 80.0, "spm3": 2.50125}),
    ("merchantable density is capped under a model", {"P_SPM3": 0.1, "MSPH": 2001.0},
     MODELLED | OBSERVED_MERCH | {"mdens": 2000.0, "mstems": 80.04, "spm3": 40.0}),
    ("fewest stems per volume", {"nTrees_g": 1.0, "MVPH": 700.0, "MSPH": 125.0},
     OBSERVED | {"stems": 1.0, "mvol": 700.0, "mdens": 125.0, "mstems": 5.0, "spm3": 0.2}),
    ("no trees, no estimate", {"nTrees_g": 0.0}, dict.fromkeys(MODELLED)),
]


@pytest.fixture(scope="module")
def chosen(spark):
    rows = [(name, *(BASE | change).values()) for name, change, _ in CASES]
    frame = spark.createDataFrame(rows, "name string, " + ", ".join(f"{c} double" for c in BASE))
    return {r["name"]: r for r in inv.select_estimates(frame).collect()}


@pytest.mark.parametrize("name, want", [(n, w) for n, _, w in CASES])
def test_estimates(chosen, name, want):
    got = {c: chosen[name][c] for c in want}
    assert got == {c: v if v is None else pytest.approx(v) for c, v in want.items()}


def test_a_zero_divisor_is_recorded(spark):
    row = BASE | {"nTrees_g": 1.0, "MVPH": 0.0}
    frame = spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} double" for c in row))
    got = inv.select_estimates(frame.union(frame.withColumn("nTrees_g", F.lit(0.0)))).collect()
    assert [r["zero_divisor"] for r in got] == [True, False]
