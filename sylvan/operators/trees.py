"""Per-tree expansion and per-hex rollups of detected trees.

Input is the output of :func:`sylvan.sources.tables.clean_trees` (each tree once,
inside the area, species normalised, missing measures 0).  Every rollup is one
``groupBy(HEXID)`` with partial aggregation, or one window partitioned by the hex;
trees per 400 m² hex are physically bounded, so no per-hex group can grow with the
data even where a tile is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylvan.settings import CONIFER, DEAD, DECIDUOUS, LIVE_SPECIES, RULES, SPECIES_ORDER


def species_group(species: Column) -> Column:
    """'con', 'dec' or 'dead' for a normalised species code, NULL otherwise."""
    return (
        F.when(species.isin(*CONIFER), F.lit("con"))
        .when(species.isin(*DECIDUOUS), F.lit("dec"))
        .when(species.isin(*DEAD), F.lit("dead"))
    )


def expand_trees(trees: DataFrame, merch_species=LIVE_SPECIES, multiplier: int = RULES.multiplier) -> DataFrame:
    """Hectare expansion of each tree.

    ``MERCH_TREES`` is 1 for a listed species with net merchantable volume; the
    merchantable per-hectare columns are 0 for other trees.
    """
    m = F.lit(float(multiplier))
    merch = (F.col("NETMERCHVO") > 0) & F.col("species").isin(*merch_species)
    return trees.withColumns(
        {
            "grp": species_group(F.col("species")),
            "MERCH_TREES": F.when(merch, F.lit(1)).otherwise(F.lit(0)),
            "TOTAL_TREES": F.lit(1),
            "GVOL_ha": F.col("GROSS_VOL") * m,
            "BA_ha": F.col("BASAL_AREA") * m,
        }
    ).withColumns(
        {
            "GMVOL_ha": F.when(F.col("MERCH_TREES") == 1, F.col("GROSS_MVOL") * m).otherwise(0.0),
            "NMVOL_ha": F.when(F.col("MERCH_TREES") == 1, F.col("NETMERCHVO") * m).otherwise(0.0),
            "MBA_ha": F.when(F.col("MERCH_TREES") == 1, F.col("BASAL_AREA") * m).otherwise(0.0),
            "TOTAL_SPH": F.lit(int(round(multiplier))),
            "MERCH_SPH": F.col("MERCH_TREES") * F.lit(int(round(multiplier))),
        }
    )


GROUP_SUM_COLUMNS = (
    ("GROSS_VOL_HA", "GVOL_ha"),
    ("GROSS_MVOL_HA", "GMVOL_ha"),
    ("NETMVOL_HA", "NMVOL_ha"),
    ("BA_ha", "BA_ha"),
    ("MBA_ha", "MBA_ha"),
    ("TOTAL_TREES", "TOTAL_TREES"),
    ("MERCH_TREES", "MERCH_TREES"),
    ("TOTAL_SPH", "TOTAL_SPH"),
    ("MERCH_SPH", "MERCH_SPH"),
)


def group_sums(expanded: DataFrame) -> DataFrame:
    """Nine per-hectare sums per hex and group over trees with gross volume."""
    aggs = [F.sum(src).alias(out) for out, src in GROUP_SUM_COLUMNS]
    return (
        expanded.filter((F.col("GROSS_VOL") > 0) & F.col("grp").isNotNull())
        .groupBy("HEXID", "grp")
        .agg(F.max("GRID").alias("GRID"), *aggs)
    )


def stem_count_aggs() -> list[Column]:
    """``TOTAL_TREES`` and ``MERCH_TREES`` over trees with gross volume, NULL
    for a hex without such a tree (for use in a fused per-hex aggregation)."""
    has = F.col("GROSS_VOL") > 0
    n = F.count(F.when(has, F.lit(1)))
    return [
        F.when(n > 0, n).alias("TOTAL_TREES"),
        F.when(n > 0, F.sum(F.when(has, F.col("MERCH_TREES"))).cast("long")).alias("MERCH_TREES"),
    ]


def stem_counts(expanded: DataFrame) -> DataFrame:
    """Counts of all and of merchantable trees with gross volume, any species."""
    return (
        expanded.filter(F.col("GROSS_VOL") > 0)
        .groupBy("HEXID")
        .agg(
            F.max("GRID").alias("GRID"),
            F.count(F.lit(1)).alias("TOTAL_TREES"),
            F.sum("MERCH_TREES").cast("long").alias("MERCH_TREES"),
        )
    )


def tree_average_aggs(prefix: str = "") -> list[Column]:
    return [
        F.avg("LOC_DENSTY").alias(f"{prefix}LOC_DENSTY"),
        F.avg("AVG_TR_HGT").alias(f"{prefix}AVG_TR_HGT"),
        F.avg("DBH").alias(f"{prefix}DBH"),
    ]


def tree_averages(trees: DataFrame) -> DataFrame:
    """Means of local density, neighbourhood height and diameter over all trees."""
    return trees.groupBy("HEXID").agg(*tree_average_aggs())


# Exact decimal type for order-independent sums of small fractions.
EXACT = "decimal(30,15)"


def mean_loss_factor(expanded: DataFrame) -> DataFrame:
    """Mean DWB_FACTOR of a hex's merchantable trees per live group.

    Where a whole tile has no merchantable tree of the group, the mean over all
    of the hex's trees of that group is used instead.  The per-tile flag is a
    small aggregate joined back; adaptive execution broadcasts it when small and
    splits a hot tile otherwise.
    """
    live = expanded.filter(F.col("grp").isin("con", "dec"))
    # Means are summed in exact decimal, so the result (and its later
    # rounding) does not depend on the order in which partitions are added.
    dwb = F.col("DWB_FACTOR").cast(EXACT)
    per_hex = live.groupBy("GRID", "HEXID", "grp").agg(
        F.avg(F.when(F.col("MERCH_TREES") == 1, dwb)).cast("double").alias("merch_mean"),
        F.avg(dwb).cast("double").alias("all_mean"),
        F.max("MERCH_TREES").alias("hex_has_merch"),
    )
    per_tile = per_hex.groupBy("GRID", "grp").agg(F.max("hex_has_merch").alias("tile_has_merch"))
    out = per_hex.join(per_tile, ["GRID", "grp"]).select(
        "HEXID",
        "GRID",
        "grp",
        F.when(F.col("tile_has_merch") == 1, F.col("merch_mean"))
        .otherwise(F.col("all_mean"))
        .alias("DWB_FACTOR"),
    )
    return out.filter(F.col("DWB_FACTOR").isNotNull())


def top_height(trees: DataFrame, hex_area: float = RULES.hex_area, by_group: bool = True) -> DataFrame:
    """Mean height of the ``int(hex_area / 100)`` trees of largest diameter.

    Rows for ``grp = 'all'`` use every tree of the hex; with ``by_group`` also
    one row per live group.  The rank filter is planned as a window group limit,
    which trims each map partition to k rows per key before the shuffle.
    """
    k = int(hex_area / 100)
    grp = species_group(F.col("species"))
    groups = F.array(F.lit("all"))
    if by_group:
        groups = F.when(grp.isin("con", "dec"), F.array(F.lit("all"), grp)).otherwise(groups)
    rows = trees.select("HEXID", "GRID", "tree_id", "HEIGHT", "DBH", F.explode(groups).alias("grp"))
    w = Window.partitionBy("HEXID", "grp").orderBy(F.col("DBH").desc(), F.col("tree_id").asc())
    top = rows.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= k)
    return top.groupBy("HEXID", "grp").agg(
        F.max("GRID").alias("GRID"), F.avg("HEIGHT").alias("TOP_HEIGHT")
    )


def top_fraction_mean(trees: DataFrame, fraction: float = 0.2, order_col: str = "HEIGHT",
                      columns=("HEIGHT", "DBH", "BASAL_AREA")) -> DataFrame:
    """Means of ``columns`` over the first ``max(1, int(n * fraction))`` trees by
    descending ``order_col`` (ties to the smaller tree id)."""
    w_all = Window.partitionBy("HEXID")
    w = w_all.orderBy(F.col(order_col).desc(), F.col("tree_id").asc())
    ranked = trees.select("HEXID", "tree_id", *set((order_col,) + tuple(columns))).withColumns(
        {"rn": F.row_number().over(w), "n": F.count(F.lit(1)).over(w_all)}
    )
    keep = F.greatest(F.lit(1), F.floor(F.col("n") * F.lit(fraction)).cast("long"))
    return (
        ranked.filter(F.col("rn") <= keep)
        .groupBy("HEXID")
        .agg(F.count(F.lit(1)).alias("N_TOP"), *[F.avg(c).alias(c) for c in columns])
    )


def tallest_trees(trees: DataFrame, summary: DataFrame, n: int, min_height: float) -> DataFrame:
    """Trees kept for tree-list export.

    ``ORDER`` is the 0-based rank by descending height.  A hex keeps all its trees
    where the stand is short (``TOP_HEIGHT <= min_height``) or sparse
    (``TOTAL_TREES < n`` or ``ADJ_TOTAL_SPH / 25 < n``), otherwise its ``n``
    tallest.  ``summary`` holds ``HEXID, TOP_HEIGHT, TOTAL_TREES, ADJ_TOTAL_SPH``;
    a qualifying hex without trees yields one row without a tree (outer join).
    """
    w = Window.partitionBy("HEXID").orderBy(F.col("HEIGHT").desc(), F.col("tree_id").asc())
    ranked = trees.withColumn("ORDER", F.row_number().over(w) - 1)
    joined = ranked.join(summary, "HEXID", "full")
    keep = (
        (F.col("TOP_HEIGHT") <= min_height)
        | (F.col("TOTAL_TREES") < n)
        | (F.col("ADJ_TOTAL_SPH") / RULES.multiplier < n)
        | (F.col("ORDER") < n)
    )
    return joined.filter(keep)


def height_stats(expanded: DataFrame) -> DataFrame:
    """Max and mean height over all trees; min and range over trees with volume."""
    return expanded.groupBy("HEXID").agg(*height_stat_aggs())


def height_stat_aggs() -> list[Column]:
    vol_h = F.when(F.col("GROSS_VOL") > 0, F.col("HEIGHT"))
    return [
        F.max("HEIGHT").alias("MaxHt"),
        F.avg("HEIGHT").alias("AvgHt"),
        F.min(vol_h).alias("MinHt"),
        (F.max(vol_h) - F.min(vol_h)).alias("Height_Range"),
    ]


def height_quantiles(trees: DataFrame) -> DataFrame:
    """Exact, linearly interpolated 0.33 and 0.66 height quantiles per hex.

    The exact percentile keeps one counter per distinct height, so its state is
    bounded by the measurement resolution, not the number of trees.
    """
    return trees.groupBy("HEXID").agg(*height_quantile_aggs())


def height_quantile_aggs() -> list[Column]:
    q = F.percentile(F.col("HEIGHT"), F.array(F.lit(0.33), F.lit(0.66)))
    return [q[0].alias("QT_3"), q[1].alias("QT_6")]


def layer_leading_species(trees: DataFrame) -> DataFrame:
    """Species of the largest tree by basal area in each of three height layers.

    The quantiles are computed as a window over the hex, and the layer leaders by
    ``max_by`` in an aggregation on the same partitioning, so the trees are
    shuffled once.
    """
    w = Window.partitionBy("HEXID")
    q = F.percentile(F.col("HEIGHT"), F.array(F.lit(0.33), F.lit(0.66))).over(w)
    t = trees.select("HEXID", "tree_id", "species", "HEIGHT", "BASAL_AREA").withColumn("q", q)
    layer = (
        F.when(F.col("HEIGHT") < F.col("q")[0], F.lit("S"))
        .when(F.col("HEIGHT") < F.col("q")[1], F.lit("M"))
        .otherwise(F.lit("T"))
    )
    t = t.withColumn("layer", layer)
    order = F.struct(F.col("BASAL_AREA"), (-F.col("tree_id")).alias("neg_id"))

    def leader(name):
        hit = F.col("layer") == name
        return F.max_by(F.when(hit, F.col("species")), F.when(hit, order)).alias(f"{name}_SPP")

    return t.groupBy("HEXID").agg(leader("S"), leader("M"), leader("T"))


def _share(part: Column, total: Column) -> Column:
    return F.when(total != 0, part / total).otherwise(F.lit(0.0))


def species_cover_share(trees: DataFrame, species=SPECIES_ORDER) -> DataFrame:
    """``{sp}_cc_percent``: each species' fraction of the hex's summed crown area."""
    return trees.groupBy("HEXID").agg(*cover_share_aggs(species))


def cover_share_aggs(species=SPECIES_ORDER) -> list[Column]:
    total = F.sum("CANOPYAREA")
    parts = {
        sp: F.sum(F.when(F.col("species") == sp, F.col("CANOPYAREA")).otherwise(0.0)) for sp in species
    }
    return [_share(p, total).alias(f"{sp}_cc_percent") for sp, p in parts.items()]


def merch_cover_share(expanded: DataFrame, species=LIVE_SPECIES) -> DataFrame:
    """``{sp}_merch_cc_percent`` over merchantable trees; all NULL without any."""
    return expanded.groupBy("HEXID").agg(*merch_cover_aggs(species))


def merch_cover_aggs(species=LIVE_SPECIES) -> list[Column]:
    is_m = F.col("MERCH_TREES") == 1
    total = F.sum(F.when(is_m, F.col("CANOPYAREA")).otherwise(0.0))
    n_merch = F.sum(F.col("MERCH_TREES"))
    cols = []
    for sp in species:
        part = F.sum(F.when(is_m & (F.col("species") == sp), F.col("CANOPYAREA")).otherwise(0.0))
        cols.append(F.when(n_merch > 0, _share(part, total)).alias(f"{sp}_merch_cc_percent"))
    return cols


def species_loss_factor(expanded: DataFrame, species=LIVE_SPECIES) -> DataFrame:
    """``{sp}_DWB = 1 - sum(NMVOL_ha) / sum(GMVOL_ha)`` over merchantable trees."""
    return expanded.groupBy("HEXID").agg(*loss_factor_aggs(species))


def loss_factor_aggs(species=LIVE_SPECIES) -> list[Column]:
    is_m = F.col("MERCH_TREES") == 1
    n_merch = F.sum(F.col("MERCH_TREES"))
    cols = []
    for sp in species:
        hit = is_m & (F.col("species") == sp)
        n_sp = F.sum(F.when(hit, 1).otherwise(0))
        net = F.sum(F.when(hit, F.col("NMVOL_ha")).otherwise(0.0))
        gross = F.sum(F.when(hit, F.col("GMVOL_ha")).otherwise(0.0))
        dwb = F.when(n_sp == 0, F.lit(0.0)).when(gross != 0, F.lit(1.0) - net / gross)
        cols.append(F.when(n_merch > 0, dwb).alias(f"{sp}_DWB"))
    return cols
