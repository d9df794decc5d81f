"""Validation of raw tree records before any rollup.

Each distinct ``tree_id`` is checked once; a tree may fail several checks and
gets one quarantine row per failed check.  Trees that fail nothing but being
repeated are kept once as clean records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylvan.settings import SPECIES_ORDER


def _missing_number(c: str) -> Column:
    v = F.col(c).cast("double")
    return v.isNull() | F.isnan(v)


def spread_null_key(key: Column, salt: Column) -> Column:
    """A join key in which NULLs are replaced by distinct values that match
    nothing, so rows without a key do not all land in one shuffle partition."""
    return F.coalesce(key, F.concat(F.lit("\u0000"), salt.cast("string")))


def check_trees(raw: DataFrame, hexes: DataFrame, species=SPECIES_ORDER) -> DataFrame:
    """One row per ``tree_id``: the tree's columns, ``ROWS`` (rows sharing the
    id) and ``reasons`` (failed checks, possibly empty).

    Copies are collapsed by a partial-then-final aggregation, so a tree id with
    many copies never gathers them in one task.  Whether a hex exists is a left
    join to the hex keys.
    """
    cols = raw.columns
    per_tree = raw.groupBy("tree_id").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.any_value(F.struct(*[F.col(c) for c in cols if c != "tree_id"])).alias("t"),
    ).select("tree_id", "ROWS", "t.*")
    known = hexes.select(F.col("HEXID").alias("_hex")).distinct().withColumn("_known", F.lit(True))
    key = spread_null_key(F.col("HEXID"), F.col("tree_id"))
    joined = per_tree.join(known, key == F.col("_hex"), "left").drop("_hex")
    code = F.lower(F.trim(F.col("SPECIES")))
    checks = [
        ("repeat", F.col("ROWS") > 1),
        ("no_hex", F.col("HEXID").isNull()),
        ("unknown_hex", F.col("HEXID").isNotNull() & F.col("_known").isNull()),
        ("bad_species", F.col("SPECIES").isNull() | ~code.isin(*species)),
        ("no_height", _missing_number("HEIGHT")),
        ("no_dbh", _missing_number("DBH")),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull()
    )
    return joined.withColumn("reasons", reasons).drop("_known")


def quarantined(checked: DataFrame) -> DataFrame:
    """``tree_id, reason, ROWS``: extra rows for repeats, 1 for other reasons."""
    return checked.select("tree_id", "ROWS", F.explode("reasons").alias("reason")).select(
        "tree_id",
        "reason",
        F.when(F.col("reason") == "repeat", F.col("ROWS") - 1).otherwise(F.lit(1)).cast("long").alias("ROWS"),
    )


def clean_records(checked: DataFrame) -> DataFrame:
    """Trees failing no check other than being repeated, once each."""
    ok = F.forall("reasons", lambda r: r == F.lit("repeat"))
    return checked.filter(ok).drop("ROWS", "reasons")
