"""Per-tree and per-hex tree rollups read from ``tree_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.functions.columns import clean_double, height_class_index, height_class_label
from sylvan.operators import composition, trees as ops
from sylvan.sources.tables import clean_trees, read_table


def load_trees(spark: SparkSession, root: str) -> DataFrame:
    return clean_trees(read_table(spark, root, "tree_records"))


def load_expanded(spark: SparkSession, root: str) -> DataFrame:
    return ops.expand_trees(load_trees(spark, root))


def expand_trees(spark: SparkSession, root: str) -> DataFrame:
    return load_expanded(spark, root).select(
        "tree_id", "HEXID", "GRID", "species", "MERCH_TREES", "TOTAL_TREES", "GVOL_ha",
        "GMVOL_ha", "NMVOL_ha", "BA_ha", "MBA_ha", "TOTAL_SPH", "MERCH_SPH",
    )


def group_sums(spark: SparkSession, root: str) -> DataFrame:
    return ops.group_sums(load_expanded(spark, root)).drop("GRID")


def hex_stem_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.stem_counts(load_expanded(spark, root)).drop("GRID")


def tree_averages(spark: SparkSession, root: str) -> DataFrame:
    return ops.tree_averages(load_trees(spark, root))


def mean_loss_factor(spark: SparkSession, root: str) -> DataFrame:
    return ops.mean_loss_factor(load_expanded(spark, root))


def top_height(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_height(load_trees(spark, root)).select("HEXID", "grp", "TOP_HEIGHT")


def top_fraction_mean(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_fraction_mean(load_trees(spark, root)).select(
        "HEXID", "N_TOP", "HEIGHT", "DBH", "BASAL_AREA"
    )


TALLEST_COUNT = 30
SHORT_STAND_HEIGHT = 10.0


def tallest_trees(spark: SparkSession, root: str) -> DataFrame:
    """Trees kept for tree-list export: per hex the 30 tallest, or every tree
    where the stand is short (top height at most 10 m) or sparse (fewer than 30
    trees with volume, or a modelled density below 30 stems per hex).

    The modelled density is the sum of the two live groups' calibrated density
    predictions; a hex a rule keeps but that has no tree gives one row without
    a tree.  A hex covers 400 m², so its trees are few and one window partition
    per hex stays small.
    """
    from sylvan.plans.scoring import hex_predictions

    trees = load_trees(spark, root)
    expanded = ops.expand_trees(trees)
    scored, _ = hex_predictions(spark, root)
    density = scored.select(
        "HEXID",
        (F.coalesce("PRED_CON_SPH_GT_5m", F.lit(0.0)) + F.coalesce("PRED_DEC_SPH_GT_5m", F.lit(0.0))).alias(
            "ADJ_TOTAL_SPH"
        ),
    )
    summary = (
        read_table(spark, root, "hex_cells").select("HEXID").distinct()
        .join(ops.top_height(trees, by_group=False).select("HEXID", "TOP_HEIGHT"), "HEXID", "left")
        .join(ops.stem_counts(expanded).select("HEXID", "TOTAL_TREES"), "HEXID", "left")
        .join(density, "HEXID", "left")
        .fillna(0, subset=["TOTAL_TREES"])
    )
    kept = ops.tallest_trees(
        trees.select("tree_id", "HEXID", "GRID", "species", "HEIGHT", "DBH"), summary,
        TALLEST_COUNT, SHORT_STAND_HEIGHT,
    )
    return kept.select("HEXID", "tree_id", "GRID", "species", "HEIGHT", "DBH", "ORDER", "TOP_HEIGHT",
                       "TOTAL_TREES", "ADJ_TOTAL_SPH")


def hex_height_stats(spark: SparkSession, root: str) -> DataFrame:
    return ops.height_stats(load_trees(spark, root))


def hex_height_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.height_quantiles(load_trees(spark, root))


def layer_leading_species(spark: SparkSession, root: str) -> DataFrame:
    return ops.layer_leading_species(load_trees(spark, root))


def species_cover_share(spark: SparkSession, root: str) -> DataFrame:
    return ops.species_cover_share(load_trees(spark, root))


def merch_cover_share(spark: SparkSession, root: str) -> DataFrame:
    return ops.merch_cover_share(load_expanded(spark, root))


def species_loss_factor(spark: SparkSession, root: str) -> DataFrame:
    return ops.species_loss_factor(load_expanded(spark, root))


def percentages_from_trees(trees: DataFrame) -> DataFrame:
    """Species percentages of hexes that have a tree with gross volume."""
    expanded = ops.expand_trees(trees)
    shares = ops.species_cover_share(trees)
    counted = ops.stem_counts(expanded).select("HEXID")
    return composition.species_percentages(shares.join(counted, "HEXID", "left_semi"))


def species_percentages(spark: SparkSession, root: str) -> DataFrame:
    return percentages_from_trees(load_trees(spark, root))


def stand_type(spark: SparkSession, root: str) -> DataFrame:
    return composition.stand_type(percentages_from_trees(load_trees(spark, root)))


def height_class(spark: SparkSession, root: str) -> DataFrame:
    trees = read_table(spark, root, "tree_records").dropDuplicates(["tree_id"])
    h = clean_double("HEIGHT")
    return trees.select(
        "tree_id",
        h.alias("HEIGHT"),
        height_class_label(height_class_index(h)).alias("ht_bin"),
        height_class_index(h).alias("CLASS_INDEX"),
    )


def hex_tree_rollup(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per hex with every tree rollup.

    The cleaned trees are materialised once (a checkpoint in the shared
    folder).  Every per-hex statistic that is a plain aggregate (heights,
    quantiles, crown shares, loss factors, counts, means) is one fused
    partial-then-final aggregation, so the trees are shuffled once for all of
    them; the group sums, top heights and layer leaders, which need another
    grouping or a window, are joined to it on the hex key.
    """
    from sylvan.session import shared_dir

    shared_dir(spark)
    trees = load_trees(spark, root).checkpoint()
    expanded = ops.expand_trees(trees)
    fused = expanded.groupBy("HEXID").agg(
        F.max("GRID").alias("GRID"),
        F.count(F.lit(1)).alias("N_TREES"),
        *ops.height_stat_aggs(),
        *ops.height_quantile_aggs(),
        *ops.cover_share_aggs(),
        *ops.merch_cover_aggs(),
        *ops.loss_factor_aggs(),
        *ops.stem_count_aggs(),
        *ops.tree_average_aggs(prefix="AVG_"),
    )
    sums = ops.group_sums(expanded)
    wide_sums = sums.groupBy("HEXID").pivot("grp", ["con", "dec", "dead"]).agg(
        *[F.first(out).alias(out) for out, _ in ops.GROUP_SUM_COLUMNS]
    )
    tops = ops.top_height(trees).groupBy("HEXID").pivot("grp", ["all", "con", "dec"]).agg(
        F.first("TOP_HEIGHT")
    ).withColumnsRenamed({"all": "TOP_HEIGHT", "con": "CON_TOP_HEIGHT", "dec": "DEC_TOP_HEIGHT"})
    out = fused.select(
        "HEXID", "GRID", "N_TREES", "MaxHt", "AvgHt", "MinHt", "Height_Range", "QT_3", "QT_6",
        *[c for c in fused.columns if c.endswith(("_cc_percent", "_DWB"))],
        "TOTAL_TREES", "MERCH_TREES", "AVG_LOC_DENSTY", "AVG_AVG_TR_HGT", "AVG_DBH",
    )
    out = out.join(ops.layer_leading_species(trees), "HEXID", "left")
    for p in (wide_sums, tops):
        out = out.join(p, "HEXID", "left")
    return out


# DuckDB statements of what the jobs above return, over views named after the
# tables.  CLEAN_TREES_SQL is the common cleaned tree set.
CLEAN_TREES_SQL = """
WITH raw AS (SELECT DISTINCT ON (tree_id) * FROM tree_records WHERE HEXID IS NOT NULL),
t AS (
  SELECT tree_id, GRID, HEXID, lower(trim(SPECIES)) AS species,
    coalesce(CASE WHEN CAST(HEIGHT AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE HEIGHT END, 0) AS HEIGHT,
    coalesce(CASE WHEN CAST(DBH AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE DBH END, 0) AS DBH,
    coalesce(CASE WHEN CAST(BASAL_AREA AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE BASAL_AREA END, 0) AS BASAL_AREA,
    coalesce(CASE WHEN CAST(GROSS_VOL AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE GROSS_VOL END, 0) AS GROSS_VOL,
    coalesce(CASE WHEN CAST(GROSS_MVOL AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE GROSS_MVOL END, 0) AS GROSS_MVOL,
    coalesce(CASE WHEN CAST(NETMERCHVO AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE NETMERCHVO END, 0) AS NETMERCHVO,
    coalesce(CASE WHEN CAST(DWB_FACTOR AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE DWB_FACTOR END, 0) AS DWB_FACTOR,
    coalesce(CASE WHEN CAST(LOC_DENSTY AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE LOC_DENSTY END, 0) AS LOC_DENSTY,
    coalesce(CASE WHEN CAST(CANOPYAREA AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE CANOPYAREA END, 0) AS CANOPYAREA,
    coalesce(CASE WHEN CAST(AVG_TR_HGT AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE AVG_TR_HGT END, 0) AS AVG_TR_HGT
  FROM raw
),
e AS (
  SELECT *,
    CASE WHEN species IN ('lt','sb','sw','pl','fb') THEN 'con'
         WHEN species IN ('aw','pb','bw') THEN 'dec'
         WHEN species IN ('dp','sn') THEN 'dead' END AS grp,
    CASE WHEN NETMERCHVO > 0 AND species IN ('aw','bw','pb','lt','sb','sw','pl','fb') THEN 1 ELSE 0 END AS MERCH_TREES,
    1 AS TOTAL_TREES, 25 * GROSS_VOL AS GVOL_ha, 25 * BASAL_AREA AS BA_ha
  FROM t
),
x AS (
  SELECT *,
    CASE WHEN MERCH_TREES = 1 THEN 25 * GROSS_MVOL ELSE 0 END AS GMVOL_ha,
    CASE WHEN MERCH_TREES = 1 THEN 25 * NETMERCHVO ELSE 0 END AS NMVOL_ha,
    CASE WHEN MERCH_TREES = 1 THEN 25 * BASAL_AREA ELSE 0 END AS MBA_ha,
    25 AS TOTAL_SPH, 25 * MERCH_TREES AS MERCH_SPH
  FROM e
)
"""

EXPANDED_TREES_SQL = CLEAN_TREES_SQL + """
SELECT tree_id, HEXID, GRID, species, MERCH_TREES, TOTAL_TREES, GVOL_ha, GMVOL_ha, NMVOL_ha,
  BA_ha, MBA_ha, TOTAL_SPH, MERCH_SPH FROM x
"""

GROUP_SUMS_SQL = CLEAN_TREES_SQL + """
SELECT HEXID, grp, sum(GVOL_ha) AS GROSS_VOL_HA, sum(GMVOL_ha) AS GROSS_MVOL_HA,
  sum(NMVOL_ha) AS NETMVOL_HA, sum(BA_ha) AS BA_ha, sum(MBA_ha) AS MBA_ha,
  sum(TOTAL_TREES) AS TOTAL_TREES, sum(MERCH_TREES) AS MERCH_TREES,
  sum(TOTAL_SPH) AS TOTAL_SPH, sum(MERCH_SPH) AS MERCH_SPH
FROM x WHERE GROSS_VOL > 0 AND grp IS NOT NULL GROUP BY HEXID, grp
"""

HEX_STEM_COUNTS_SQL = CLEAN_TREES_SQL + """
SELECT HEXID, count(*) AS TOTAL_TREES, sum(MERCH_TREES) AS MERCH_TREES
FROM x WHERE GROSS_VOL > 0 GROUP BY HEXID
"""

TREE_AVERAGES_SQL = CLEAN_TREES_SQL + """
SELECT HEXID, avg(LOC_DENSTY) AS LOC_DENSTY, avg(AVG_TR_HGT) AS AVG_TR_HGT, avg(DBH) AS DBH
FROM t GROUP BY HEXID
"""

HEX_HEIGHT_STATS_SQL = CLEAN_TREES_SQL + """
SELECT HEXID, max(HEIGHT) AS MaxHt, avg(HEIGHT) AS AvgHt,
  min(CASE WHEN GROSS_VOL > 0 THEN HEIGHT END) AS MinHt,
  max(CASE WHEN GROSS_VOL > 0 THEN HEIGHT END) - min(CASE WHEN GROSS_VOL > 0 THEN HEIGHT END) AS Height_Range
FROM t GROUP BY HEXID
"""

HEX_HEIGHT_QUANTILES_SQL = CLEAN_TREES_SQL + """
SELECT HEXID, quantile_cont(HEIGHT, 0.33) AS QT_3, quantile_cont(HEIGHT, 0.66) AS QT_6
FROM t GROUP BY HEXID
"""

TOP_HEIGHT_SQL = CLEAN_TREES_SQL + """
, g AS (
  SELECT HEXID, 'all' AS grp, tree_id, HEIGHT, DBH FROM e
  UNION ALL SELECT HEXID, grp, tree_id, HEIGHT, DBH FROM e WHERE grp IN ('con', 'dec')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY HEXID, grp ORDER BY DBH DESC, tree_id) AS rn FROM g
)
SELECT HEXID, grp, avg(HEIGHT) AS TOP_HEIGHT FROM r WHERE rn <= 4 GROUP BY HEXID, grp
"""

TOP_FRACTION_MEAN_SQL = CLEAN_TREES_SQL + """
, r AS (
  SELECT *, row_number() OVER (PARTITION BY HEXID ORDER BY HEIGHT DESC, tree_id) AS rn,
    count(*) OVER (PARTITION BY HEXID) AS n FROM t
)
SELECT HEXID, count(*) AS N_TOP, avg(HEIGHT) AS HEIGHT, avg(DBH) AS DBH, avg(BASAL_AREA) AS BASAL_AREA
FROM r WHERE rn <= greatest(1, floor(n * 0.2)) GROUP BY HEXID
"""

LAYER_LEADING_SPECIES_SQL = CLEAN_TREES_SQL + """
, q AS (SELECT HEXID, quantile_cont(HEIGHT, 0.33) AS q3, quantile_cont(HEIGHT, 0.66) AS q6 FROM t GROUP BY HEXID),
l AS (
  SELECT t.*, CASE WHEN HEIGHT < q3 THEN 'S' WHEN HEIGHT < q6 THEN 'M' ELSE 'T' END AS layer
  FROM t JOIN q USING (HEXID)
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY HEXID, layer ORDER BY BASAL_AREA DESC, tree_id) AS rn FROM l
)
SELECT h.HEXID,
  max(CASE WHEN layer = 'S' THEN species END) AS S_SPP,
  max(CASE WHEN layer = 'M' THEN species END) AS M_SPP,
  max(CASE WHEN layer = 'T' THEN species END) AS T_SPP
FROM (SELECT DISTINCT HEXID FROM t) h LEFT JOIN r ON h.HEXID = r.HEXID AND r.rn = 1
GROUP BY h.HEXID
"""


def _cover_sql() -> str:
    codes = ["aw", "bw", "pb", "lt", "sb", "sw", "pl", "fb", "dp", "sn"]
    cols = ",\n  ".join(
        f"CASE WHEN sum(CANOPYAREA) <> 0 THEN sum(CASE WHEN species = '{sp}' THEN CANOPYAREA ELSE 0 END)"
        f" / sum(CANOPYAREA) ELSE 0 END AS {sp}_cc_percent"
        for sp in codes
    )
    return CLEAN_TREES_SQL + f"SELECT HEXID,\n  {cols}\nFROM t GROUP BY HEXID"


SPECIES_COVER_SHARE_SQL = _cover_sql()


def _merch_cover_sql() -> str:
    codes = ["aw", "bw", "pb", "lt", "sb", "sw", "pl", "fb"]
    tot = "sum(CASE WHEN MERCH_TREES = 1 THEN CANOPYAREA ELSE 0 END)"
    cols = ",\n  ".join(
        f"CASE WHEN sum(MERCH_TREES) = 0 THEN NULL WHEN {tot} <> 0 THEN "
        f"sum(CASE WHEN MERCH_TREES = 1 AND species = '{sp}' THEN CANOPYAREA ELSE 0 END) / {tot} "
        f"ELSE 0 END AS {sp}_merch_cc_percent"
        for sp in codes
    )
    return CLEAN_TREES_SQL + f"SELECT HEXID,\n  {cols}\nFROM x GROUP BY HEXID"


MERCH_COVER_SHARE_SQL = _merch_cover_sql()


def _loss_sql() -> str:
    codes = ["aw", "bw", "pb", "lt", "sb", "sw", "pl", "fb"]
    cols = []
    for sp in codes:
        hit = f"MERCH_TREES = 1 AND species = '{sp}'"
        cols.append(
            f"CASE WHEN sum(MERCH_TREES) = 0 THEN NULL "
            f"WHEN sum(CASE WHEN {hit} THEN 1 ELSE 0 END) = 0 THEN 0 "
            f"ELSE 1 - sum(CASE WHEN {hit} THEN NMVOL_ha ELSE 0 END) / "
            f"sum(CASE WHEN {hit} THEN GMVOL_ha ELSE 0 END) END AS {sp}_DWB"
        )
    return CLEAN_TREES_SQL + "SELECT HEXID,\n  " + ",\n  ".join(cols) + "\nFROM x GROUP BY HEXID"


SPECIES_LOSS_FACTOR_SQL = _loss_sql()

MEAN_LOSS_FACTOR_SQL = CLEAN_TREES_SQL + """
, h AS (
  SELECT GRID, HEXID, grp, CAST(avg(CASE WHEN MERCH_TREES = 1 THEN CAST(CAST(DWB_FACTOR AS VARCHAR) AS DECIMAL(30,15)) END) AS DOUBLE) AS m,
    CAST(avg(CAST(CAST(DWB_FACTOR AS VARCHAR) AS DECIMAL(30,15))) AS DOUBLE) AS a,
    max(MERCH_TREES) AS hm
  FROM x WHERE grp IN ('con', 'dec') GROUP BY GRID, HEXID, grp
), tile AS (SELECT GRID, grp, max(hm) AS tm FROM h GROUP BY GRID, grp)
SELECT HEXID, h.GRID, h.grp, CASE WHEN tm = 1 THEN m ELSE a END AS DWB_FACTOR
FROM h JOIN tile USING (GRID, grp)
WHERE (CASE WHEN tm = 1 THEN m ELSE a END) IS NOT NULL
"""

HEIGHT_CLASS_SQL = """
WITH t AS (SELECT DISTINCT ON (tree_id) tree_id, CASE WHEN CAST(HEIGHT AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE HEIGHT END AS HEIGHT FROM tree_records),
c AS (
  SELECT tree_id, HEIGHT,
    CASE WHEN HEIGHT >= 5 AND HEIGHT <= 6 THEN 0
         WHEN HEIGHT > 6 AND HEIGHT <= 50 THEN CAST(ceil((HEIGHT - 6) / 2) AS INTEGER) END AS CLASS_INDEX
  FROM t
)
SELECT tree_id, HEIGHT,
  CASE WHEN CLASS_INDEX = 0 THEN 'HT_5_6'
       WHEN CLASS_INDEX IS NOT NULL THEN 'HT_' || CAST(4 + 2 * CLASS_INDEX AS VARCHAR) || '_' || CAST(6 + 2 * CLASS_INDEX AS VARCHAR) END AS ht_bin,
  CLASS_INDEX
FROM c
"""


def _percentages_ctes() -> str:
    """CTEs ``pct`` (integer percentages and leader) over the cleaned trees."""
    codes = ["aw", "bw", "pb", "lt", "sb", "sw", "pl", "fb", "dp", "sn"]
    shares = ",\n  ".join(
        f"CASE WHEN sum(CANOPYAREA) <> 0 THEN sum(CASE WHEN species = '{sp}' THEN CANOPYAREA ELSE 0 END)"
        f" / sum(CANOPYAREA) ELSE 0 END AS s_{sp}"
        for sp in codes
    )
    rounded = ",\n  ".join(
        f"CASE WHEN s_{sp} * 100 > 0 AND s_{sp} * 100 < 1 THEN 1 ELSE round_even(s_{sp} * 100, 0) END AS r_{sp}"
        for sp in codes
    )
    top = "greatest(" + ", ".join(f"r_{sp}" for sp in codes) + ")"
    leader = "CASE WHEN " + top + " = 0 THEN '' " + " ".join(
        f"WHEN r_{sp} = {top} THEN '{sp}'" for sp in codes
    ) + " END"
    total = " + ".join(f"r_{sp}" for sp in codes)
    adjusted = ",\n  ".join(
        f"CAST(r_{sp} + CASE WHEN LEADING_SPP = '{sp}' THEN 100 - tot ELSE 0 END AS INTEGER) AS {sp}_pct"
        for sp in codes
    )
    return CLEAN_TREES_SQL + f"""
, sh AS (SELECT HEXID,
  {shares}
  FROM t GROUP BY HEXID),
cnt AS (SELECT DISTINCT HEXID FROM x WHERE GROSS_VOL > 0),
r AS (SELECT sh.HEXID,
  {rounded}
  FROM sh JOIN cnt USING (HEXID)),
ld AS (SELECT *, {leader} AS LEADING_SPP, {total} AS tot FROM r),
pct AS (SELECT HEXID,
  {adjusted},
  LEADING_SPP FROM ld)
"""


SPECIES_PERCENTAGES_SQL = _percentages_ctes() + "SELECT * FROM pct"

STAND_TYPE_SQL = _percentages_ctes() + """
, dd AS (SELECT HEXID, dp_pct + sn_pct AS d, aw_pct + bw_pct + pb_pct AS dec,
           lt_pct + sb_pct + sw_pct + pl_pct + fb_pct AS con FROM pct)
SELECT HEXID,
  CASE WHEN d > 98 THEN 'DEAD'
       WHEN dec / (100 - d) * 100 >= 80 THEN 'D'
       WHEN con / (100 - d) * 100 >= 80 THEN 'C'
       WHEN dec / (100 - d) * 100 >= 50 THEN 'DC'
       WHEN con / (100 - d) * 100 >= 50 THEN 'CD' END AS STAND_TYPE
FROM dd
"""
