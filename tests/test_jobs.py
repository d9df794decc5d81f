"""Rules of single jobs that tables of the given kind bring out."""

from __future__ import annotations

from pyspark.sql import functions as F
from sylvan.plans import inventory, quality, scoring, trees
from sylvan.settings import HEX_TARGETS
from sylvan.sources.tables import clean_trees, read_table


def test_predictions_take_the_place_of_observed_columns(spark):
    features = spark.createDataFrame([("1", 5.0, 6.0, 7.0)], "HEXID string, SPH_con double, CON_BA_HA double, elev double")
    scored = spark.createDataFrame([("1", *map(float, range(12)))], "HEXID string, " + ", ".join(f"PRED_{t} double" for t in HEX_TARGETS))
    got = scoring.align_predictions(features, scored).first().asDict()
    assert {t: got[t] for t in HEX_TARGETS} == {t: float(i) for i, t in enumerate(HEX_TARGETS)}
    assert got["elev"] == 7.0 and got["SPH_con"] == got["CON_SPH_GT_5m"] and got["BPH_dec"] == got["DEC_BA_HA"]


def test_hexes_without_trees_are_listed(spark, sf0001):
    got = trees.tallest_trees(spark, sf0001)
    hexes = read_table(spark, sf0001, "hex_cells").select("HEXID").distinct()
    empty = hexes.join(clean_trees(read_table(spark, sf0001, "tree_records")), "HEXID", "left_anti").count()
    assert got.filter(F.col("tree_id").isNull()).count() == empty > 0


def test_reconciled_inventory_keeps_merchantable_stems_under_denser_lists(spark, sf001):
    parts = inventory.reconcile_tables(spark, sf001)
    before = parts["before"].select("HEXID", "grp", "MERCH_SPH", "MERCH_STEM")
    wide = parts["wide"]
    after = wide.select("HEXID", F.explode(F.array(*[
        F.struct(F.lit(g).alias("grp"), F.col(f"{p}_SPH_GT_5m").alias("SPH"), F.col(f"{p}_MERCH_STEM").alias("STEM")) for g, p in (("con", "CON"), ("dec", "DEC"))])).alias("a"))
    both = before.join(after.select("HEXID", "a.*"), ["HEXID", "grp"])
    denser = both.filter(F.col("SPH") > F.col("MERCH_SPH"))
    assert denser.count() > 0 and denser.filter(~F.col("STEM").eqNullSafe(F.col("MERCH_STEM"))).count() == 0
    # The flagged rules are those of rows that met a zero divisor, a bad sum or an outlying height.
    rules = {r["rule"] for r in quality.violation_flags(wide).select("rule").distinct().collect()}
    assert rules <= {"pct_sum", "no_stand_type", "lorey_outside", "CON_zero_divisor", "DEC_zero_divisor"}


def test_trees_move_once_for_all_summaries_of_a_hex(spark, sf0001):
    from sylvan.operators import trees as ops

    summary = ops.stem_counts(ops.expand_trees(clean_trees(read_table(spark, sf0001, "tree_records"))))
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
