"""The per-tile quality report on a small inventory made for the test."""

from __future__ import annotations

import pytest

from sylvan.plans import quality


def test_report_of_a_small_inventory(spark):
    fields = sorted({*quality.MAPPED_FIELDS, *(f for pair in quality.INVENTORY_PAIRS for f in pair)})
    zero = dict.fromkeys(fields, 0.0)

    def hex_(key, grid, height, volume, **other):
        return {**zero, "HEXID": key, "GRID": grid, "in_summary": True, "STAND_TYPE": "CON", "LOREY_HT": 0.0, "CON_ZERO_DIVISOR": "",
                "DEC_ZERO_DIVISOR": "", "sw_pct": 100.0, "TOP_HEIGHT": height, "TOTAL_GVOL_PRED_HA": volume, **other}

    rows = [hex_("1", "a", 0.0, 0.0), hex_("2", "a", 10.0, 100.0), hex_("3", "a", 20.0, 200.0),
            hex_("4", "b", 20.0, 50.0, sw_pct=90.0, STAND_TYPE=None)]
    schema = ", ".join(
        f"{k} {'boolean' if k == 'in_summary' else 'double' if isinstance(v, float) else 'string'}" for k, v in rows[0].items())
    wide = spark.createDataFrame([tuple(r.values()) for r in rows], schema)
    for p in [c for c in wide.columns if c.endswith("_pct")]:
        wide = wide.withColumn(p, wide[p].cast("long"))
    coverage = spark.createDataFrame([("a", "con", 2, 3)], "GRID string, grp string, N_OBSERVED long, N_CHOSEN long")
    got = {(r["GRID"], r["section"], r["item"], r["step"]): (r["at"], r["value"]) for r in quality.inventory_report(wide, coverage).collect()}

    assert got["a", "hexes", "all", None] == (None, 3.0)
    assert {k[2]: v[1] for k, v in got.items() if k[1] == "violation"} == {"pct_sum": 1.0, "no_stand_type": 1.0}
    assert got["a", "coverage", "con_chosen", None] == (None, 3.0)
    heights = [got["a", "histogram", "TOP_HEIGHT", b] for b in range(10)]
    assert heights == [(2.0 * b, float(b in (0, 5, 9))) for b in range(10)]
    density = [got["a", "density", "TOP_HEIGHT", p] for p in range(50)]
    assert density[0][0] == 0.0 and density[-1][0] == 20.0 and max(density, key=lambda d: d[1])[0] == pytest.approx(10, abs=0.5)
    assert got["a", "correlation", "TOP_HEIGHT~TOTAL_GVOL_PRED_HA", None] == (None, pytest.approx(1.0))
    assert got["a", "pairs", "TOP_HEIGHT~TOTAL_GVOL_PRED_HA", None] == (None, 3.0)
    # Map classes span the whole layer: 50 of 200 is in the second fifth.
    assert got["b", "map", "TOTAL_GVOL_PRED_HA", 1] == (None, 1.0)
