"""Reading the input tables.

Every table is one Parquet dataset ``<root>/<name>.parquet``.  Reads are lazy and
column selection happens in the operators, so Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.functions.columns import zero_if_null
from sylvan.session import run_dir

TREE_MEASURES = (
    "HEIGHT",
    "DBH",
    "BASAL_AREA",
    "GROSS_VOL",
    "GROSS_MVOL",
    "NETMERCHVO",
    "DWB_FACTOR",
    "LOC_DENSTY",
    "CANOPYAREA",
    "AVG_TR_HGT",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


ROWS_PER_TASK = 250_000


def tasks_for(*tables: DataFrame) -> int:
    """Tasks for work on all rows of ``tables``: the session's shuffle partitions,
    or more where a task would get over ``ROWS_PER_TASK`` rows.

    Sorts and hash tables of a task then stay as small on large tables.  Counting
    a stored table reads no column of it.
    """
    least = int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-sum(t.count() for t in tables) // ROWS_PER_TASK))


def stored_by_hex(rows: DataFrame, name: str, tasks: int) -> DataFrame:
    """``rows`` written once to the shared folder in ``tasks`` buckets of hexes, and read back.

    Later summaries of a hex and joins on it read only the columns they need and
    move no rows.  The table's name is only needed to read it and is given up then.
    """
    spark = rows.sparkSession
    path = run_dir(spark, name)
    table = f"sylvan_{name}_{path.rsplit('/', 1)[-1]}"
    rows.repartition(tasks, "HEXID").write.bucketBy(tasks, "HEXID").option("path", path).saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return stored.select("*")


def unique_trees(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per ``tree_id`` inside the area: rows sharing a tree id are exact copies.

    Copies lie in one hex, so they are dropped within the partitioning by hex,
    which every later summary of a hex uses again.  Texts are compared as well:
    they agree in copies, and numbers alone are dropped without sorting the trees.
    """
    inside = raw.filter(F.col("HEXID").isNotNull())
    texts = [c for c, kind in raw.dtypes if kind == "string" and c != "HEXID"]
    return inside.repartition(tasks or tasks_for(raw), "HEXID").dropDuplicates(["HEXID", "tree_id", *texts])


def clean_trees(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Detected trees ready for rollups: :func:`tidy_trees` of :func:`unique_trees`."""
    return tidy_trees(unique_trees(raw, tasks))


def tidy_trees(trees: DataFrame) -> DataFrame:
    """``species`` trimmed and lower-cased, NULL or NaN measures read as 0."""
    cols = [
        F.col("tree_id"),
        F.col("GRID"),
        F.col("HEXID"),
        F.lower(F.trim(F.col("SPECIES"))).alias("species"),
    ]
    cols += [zero_if_null(m).alias(m) for m in TREE_MEASURES if m in trees.columns]
    return trees.select(*cols)

