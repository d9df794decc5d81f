"""Numbering rows in order without a task that holds them all.

A window without partitions, or over one large group, sorts all its rows in one
task.  Here the rows are sorted by ranges and stored; each row's number is then
its place within its task's range plus the rows of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylvan.session import run_dir


def numbered(rows: DataFrame, *order: Column | str) -> DataFrame:
    """``rows`` with position, counted from 0 in ``order``."""
    path = run_dir(rows.sparkSession, "numbered")
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path).withColumn("_task", F.shiftright("_at", 33))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = stored.groupBy("_task").agg(F.count("*").alias("_n"))  # a row for each task that wrote
    tasks = tasks.select("_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    position = F.col("_earlier") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return stored.join(tasks, "_task").withColumn("position", position).drop("_at", "_task", "_earlier")


def ranked(rows: DataFrame, groups: list[str], *order: Column | str) -> DataFrame:
    """``rows`` with rank, counted from 0 in ``order`` within each group, and size, the group's rows.

    ``groups`` names columns without nulls.
    """
    placed = numbered(rows, *groups, *order)
    starts = placed.groupBy(*groups).agg(F.min("position").alias("_start"), F.count("*").alias("size"))
    return placed.join(starts, groups).withColumn("rank", F.col("position") - F.col("_start")).drop("position", "_start")
