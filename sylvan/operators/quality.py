"""Review tables for finished tiles: histograms, density curves, field-pair
summaries, map classes, tile samples, key checks and rule violations.

Every statistic is an aggregation keyed by tile and field over a long
``(GRID, field, v)`` table.  Per-tile ranges are aggregated first (a small
table of tiles x fields) and joined back, so no window ever holds a whole tile
in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Compiled per-hex fields reviewed per tile.
REVIEW_FIELDS = (
    "GVPH_con", "GVPH_dec", "MVPH_con", "MVPH_dec", "BPH_con", "BPH_dec",
    "SPH_con", "SPH_dec", "nTrees", "P95_HT", "CC_2M",
)
# Field pairs summarised in place of the review scatter plots.
REVIEW_PAIRS = (
    ("GVPH_con", "BPH_con"),
    ("GVPH_dec", "BPH_dec"),
    ("MVPH_con", "MSPH_con"),
    ("SPH_con", "BPH_con"),
    ("SPH_dec", "BPH_dec"),
    ("P95_HT", "GVPH_con"),
    ("CC_2M", "nTrees"),
)


def _clean(c: str) -> Column:
    v = F.col(f"`{c}`").cast("double")
    return F.nanvl(v, F.lit(None).cast("double"))


def long_fields(df: DataFrame, fields=REVIEW_FIELDS, keys=("GRID",)) -> DataFrame:
    """``keys..., field, v`` for every non-null value of the given fields."""
    present = [f for f in fields if f in df.columns]
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), _clean(f).alias("v")) for f in present])
    return (
        df.select(*keys, F.inline(pairs))
        .filter(F.col("v").isNotNull())
    )


def histograms(values: DataFrame, bins: int = 10, keys=("GRID",)) -> DataFrame:
    """Equal-width histograms per key and field; the maximum falls in the last
    bin, a constant field puts every value in bin 0, empty bins count 0."""
    k = [*keys, "field"]
    stats = values.groupBy(*k).agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    binned = values.join(stats, k).select(
        *k,
        F.when(F.col("hi") == F.col("lo"), F.lit(0))
        .otherwise(F.least(F.floor((F.col("v") - F.col("lo")) / width), F.lit(bins - 1)))
        .cast("int")
        .alias("BIN"),
    )
    counts = binned.groupBy(*k, "BIN").agg(F.count(F.lit(1)).alias("N"))
    grid = stats.select(*k, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("BIN"))
    out = grid.join(counts, [*k, "BIN"], "left")
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return out.select(
        *k,
        "BIN",
        (F.col("lo") + F.col("BIN") * w).alias("LO"),
        (F.col("lo") + (F.col("BIN") + 1) * w).alias("HI"),
        F.coalesce(F.col("N"), F.lit(0)).cast("long").alias("N"),
    )


def kernel_density(values: DataFrame, points: int = 50, keys=("GRID",)) -> DataFrame:
    """Gaussian kernel density on an even grid from minimum to maximum, with
    bandwidth ``s * n^(-1/5)``; groups with fewer than two values or no spread
    give no rows.  Each value contributes to every grid point through a
    generated array, and the mean is a partial-then-final aggregation."""
    k = [*keys, "field"]
    stats = (
        values.groupBy(*k)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.stddev_samp("v").alias("s"),
            F.min("v").alias("lo"),
            F.max("v").alias("hi"),
        )
        .filter((F.col("n") >= 2) & (F.col("s") > 0))
        .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    )
    step = (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    norm = F.lit(1.0 / math.sqrt(2.0 * math.pi))
    per_value = values.join(stats, k).select(
        *k, "v", "h", "lo", step.alias("step"),
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("POINT"),
    )
    x = F.col("lo") + F.col("POINT") * F.col("step")
    z = (x - F.col("v")) / F.col("h")
    kern = F.exp(-(z * z) / F.lit(2.0)) * norm / F.col("h")
    dens = per_value.groupBy(*k, "POINT", "lo", "step").agg(F.avg(kern).alias("DENSITY"))
    return dens.select(*k, F.col("POINT").cast("int").alias("POINT"), x.alias("X"), "DENSITY")


def pair_summaries(df: DataFrame, pairs=REVIEW_PAIRS, keys=("GRID",)) -> DataFrame:
    """Per key and field pair: the number of rows with both values, and their
    Pearson correlation (NULL below two rows or without spread)."""
    present = [(x, y) for x, y in pairs if x in df.columns and y in df.columns]
    structs = F.array(
        *[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), _clean(x).alias("xv"), _clean(y).alias("yv"))
          for x, y in present]
    )
    long = df.select(*keys, F.inline(structs)).filter(F.col("xv").isNotNull() & F.col("yv").isNotNull())
    agg = long.groupBy(*keys, "x", "y").agg(
        F.count(F.lit(1)).alias("N"),
        F.covar_pop("xv", "yv").alias("c"),
        F.var_pop("xv").alias("vx"),
        F.var_pop("yv").alias("vy"),
    )
    ok = (F.col("N") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return agg.select(
        *keys, "x", "y", F.col("N").cast("long").alias("N"),
        F.when(ok, F.col("c") / F.sqrt("vx") / F.sqrt("vy")).alias("R"),  # corr() would divide by a spread of 0
    )


def map_classes(df: DataFrame, fields=REVIEW_FIELDS, classes: int = 5, key: str = "HEXID") -> DataFrame:
    """Equal-interval class per row and field over the whole layer's range, named by ``key``.

    The range table has one row per field, so it is broadcast.
    """
    values = long_fields(df, fields, keys=(key,))
    ranges = values.groupBy("field").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    cls = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.floor(F.lit(float(classes)) * (F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo"))),
                F.lit(classes - 1))
    )
    return values.join(F.broadcast(ranges), "field").select(key, "field", cls.cast("int").alias("CLASS"))


def sample_tiles(hexes: DataFrame, n: int = 20, seed: int = 7) -> DataFrame:
    """Every hex of ``min(n, tiles)`` tiles drawn without replacement.

    The draw ranks distinct tiles by a seeded hash of their id, so every tile is
    equally likely and the same seed draws the same tiles.  At most ``n`` tiles
    come back, so the drawn list is broadcast to the semi join.
    """
    tiles = hexes.select("GRID").distinct()
    drawn = tiles.orderBy(F.xxhash64(F.lit(seed), F.col("GRID")), F.col("GRID")).limit(n)
    return hexes.join(F.broadcast(drawn), "GRID", "left_semi")


def repeated_keys(df: DataFrame, table_name: str, key: str = "HEXID") -> DataFrame:
    """Key values on more than one row (NULL counts as one key)."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("N"))
        .filter(F.col("N") > 1)
        .select(F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("HEXID"), "N")
    )
