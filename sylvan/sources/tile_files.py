"""Reading a folder of per-tile text files whose columns differ.

Every tile has its own folder, ``<folder>/GRID=<tile>/``, with comma-separated
files that start with a header.  Columns are matched by name: files that share a
header are read together, and a column that a tile lacks is null there.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

LINE = "_line"
FORMAT = {"escape": '"', "multiLine": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": LINE}


def _files_by_header(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The paths of all files under ``folder`` by their first line."""
    lines = spark.read.text(folder).select(
        "value", F.monotonically_increasing_id().alias("at"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"))
    first = lines.where("start = 0").groupBy("path").agg(F.min_by("value", "at").alias("header"))
    return {r["header"]: [unquote(p) for p in r["paths"]] for r in first.groupBy("header").agg(F.collect_list("path").alias("paths")).collect()}


def _reason(names: list[str], schema: StructType) -> Column:
    """Why a line of a file with the columns ``names`` is broken."""
    text = ", ".join(f"{c} string" for c in [*(f"c{i}" for i in range(len(names))), LINE])
    fields = F.from_csv(F.col(LINE), text, FORMAT)
    tests = [
        F.when(fields[f"c{i}"].isNotNull() & fields[f"c{i}"].try_cast(schema[n].dataType).isNull(), F.lit(f"{n} is no {schema[n].dataType.simpleString()}"))
        for i, n in enumerate(names) if n in schema.names]
    return F.when(fields[LINE].isNotNull(), F.lit(f"not {len(names)} fields")).otherwise(F.coalesce(*tests, F.lit("not readable")))


def read_tile_files(spark: SparkSession, folder: str, schema: StructType, stored: str, tile: str = "GRID") -> tuple[DataFrame, DataFrame]:
    """Read the files of all tiles into one table with ``schema``, and the broken lines.

    ``tile`` is the column of ``schema`` that the folders' names give.  Columns of
    the files that ``schema`` lacks are left out.  A line with too few or too many
    fields, or with a value that isn't of its column's type, is broken: it stays out
    of the table and is returned as (tile, line, reason).  Both results are kept
    under ``stored``, so the files are parsed once.
    """
    def parsed(header: str, paths: list[str]) -> DataFrame:
        names = next(csv.reader([header.removeprefix("﻿")]), [])
        known = [n for n in schema.names if n in names and n != tile]
        columns = [StructField(n, schema[n].dataType if n in known else StringType()) for n in names]
        columns = [StructField(f"_other{i}", StringType()) if f.name not in known else f for i, f in enumerate(columns)]
        read = spark.read.schema(StructType([*columns, StructField(LINE, StringType()), StructField(tile, StringType())]))
        rows = read.options(header="true", basePath=folder, **FORMAT).csv(paths)
        values = [F.col(f"`{f.name}`") if f.name in known or f.name == tile else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
        return rows.select(*values, LINE, F.when(F.col(LINE).isNotNull(), _reason(names, schema)).alias("_reason"))

    files = _files_by_header(spark, folder)
    nothing = spark.createDataFrame([], StructType([*schema, StructField(LINE, StringType()), StructField("_reason", StringType())]))
    reduce(DataFrame.unionByName, [parsed(h, paths) for h, paths in sorted(files.items())], nothing).write.parquet(stored)
    rows = spark.read.parquet(stored)
    good = rows.where(F.col(LINE).isNull()).select(*schema.names)
    return good, rows.where(F.col(LINE).isNotNull()).select(F.col(tile).alias("tile"), F.col(LINE).alias("line"), F.col("_reason").alias("reason"))
