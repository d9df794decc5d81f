"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.session import run_dir


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component): for every node of ``edges`` (a, b: numbers or text) the smallest node it reaches.

    Alternating star operations: each node first links its larger neighbours,
    then itself and its smaller ones, to its smallest neighbour.  Components
    shrink to stars in about log(n) rounds.  Every round is written to the
    shared folder, which cuts its lineage; nothing is collected but counts.
    Loops and repeated edges do no harm.
    """
    out = run_dir(spark, "components")
    state = F.struct(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum"))

    def settle(frame: DataFrame, name: str):
        frame.distinct().write.parquet(f"{out}/{name}")
        kept = spark.read.parquet(f"{out}/{name}")
        return kept, tuple(kept.agg(state.alias("s")).first()["s"])

    # An edge runs from its larger node a to its smaller node b.
    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, before = settle(ordered, "start")
    turn = 0
    while before[0]:
        turn += 1
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        stars, after = settle(small.union(least.select("a", F.col("least").alias("b"))), f"turn{turn}")
        if after == before:
            break
        before = after
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
