"""Tree-list jobs: height-class summaries, the observed-or-predicted choice and
the reconciliation of density, diameters and Lorey heights to the chosen list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.operators import treelist as ops
from sylvan.sources.tables import read_table, tasks_for


def metrics_by_group(metrics: DataFrame, stems=("GVPH", "MVPH", "NMVPH", "BPH", "MBPH", "SPH", "MSPH", "MTPM")) -> DataFrame:
    """Compiled per-hex metrics in long form: one row per hex and live group."""
    def group(g):
        fields = [F.lit(g).alias("grp"), F.col(f"nTrees_{g}").alias("nTrees_g")]
        fields += [F.col(f"{s}_{g}").alias(s) for s in stems]
        return F.struct(*fields)

    return metrics.select("HEXID", "GRID", F.inline(F.array(group("con"), group("dec"))))


def metrics_by_hex(metrics: DataFrame, **stems: str) -> DataFrame:
    """One row per hex with the structs ``con`` and ``dec``; ``stems`` names a metric for each of their fields."""
    groups = [F.struct(*[F.col(f"{s}_{g}").alias(name) for name, s in stems.items()]).alias(g) for g in ("con", "dec")]
    return metrics.select("HEXID", *groups)


def observed_trees(spark: SparkSession, root: str) -> DataFrame:
    return ops.assign_species_group(read_table(spark, root, "tree_records"))


def chosen_classes(spark: SparkSession, root: str) -> DataFrame:
    trees, listed = (read_table(spark, root, name) for name in ("tree_records", "listed_trees"))
    tasks = tasks_for(trees, listed)
    return ops.choose_treelist(ops.assign_species_group(trees, tasks), listed, tasks=tasks)


def assign_species_group(spark: SparkSession, root: str) -> DataFrame:
    return observed_trees(spark, root)


def height_class_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.height_class_summary(observed_trees(spark, root))


def species_mix_label(spark: SparkSession, root: str) -> DataFrame:
    return height_class_summary(spark, root).select("HEXID", "grp", "ht_bin", "sp_proportion")


def choose_treelist(spark: SparkSession, root: str) -> DataFrame:
    return chosen_classes(spark, root).select(
        "HEXID", "grp", "ht_bin", "count", "avg_dbh", "sp_proportion", "source"
    )


def live_stem_density(spark: SparkSession, root: str) -> DataFrame:
    return ops.live_stem_density(chosen_classes(spark, root))


def _ba_stand_in(spark: SparkSession, root: str) -> DataFrame:
    return metrics_by_hex(read_table(spark, root, "hex_metrics"), BA_HA="BPH")


def rescale_diameters(spark: SparkSession, root: str) -> DataFrame:
    classes = chosen_classes(spark, root)
    return ops.rescale_diameters(classes, _ba_stand_in(spark, root)).select(
        "HEXID", "grp", "ht_bin", "count", "avg_dbh"
    )


def group_lorey_height(spark: SparkSession, root: str) -> DataFrame:
    scaled = ops.rescale_diameters(chosen_classes(spark, root), _ba_stand_in(spark, root))
    return ops.group_lorey_height(scaled).select("HEXID", "grp", "AV_DIAM", "LOREY_HT")


def reconcile_stems(spark: SparkSession, root: str) -> DataFrame:
    live = ops.live_stem_density(chosen_classes(spark, root))
    metrics = read_table(spark, root, "hex_metrics")
    inputs = metrics_by_hex(metrics, MERCH_SPH="MSPH", SPH="SPH", GMVOL="MVPH", BA="BPH")
    return ops.reconcile_stems(live, inputs)


def treelist_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per tile and group, hexes with observed trees against hexes given a list."""
    return coverage(observed_trees(spark, root), chosen_classes(spark, root))


def coverage(observed_trees: DataFrame, chosen: DataFrame) -> DataFrame:
    observed = observed_trees.select("HEXID", "GRID", "grp").distinct()
    chosen = chosen.select("HEXID", "grp").distinct().withColumn("_c", F.lit(1))
    return (
        observed.join(chosen, ["HEXID", "grp"], "left")
        .groupBy("GRID", "grp")
        .agg(
            F.count(F.lit(1)).alias("N_OBSERVED"),
            F.count("_c").alias("N_CHOSEN"),
        )
    )


def pivot_height_classes(spark: SparkSession, root: str) -> DataFrame:
    return ops.pivot_height_classes(chosen_classes(spark, root))


ASSIGN_SPECIES_GROUP_SQL = """
SELECT DISTINCT ON (tree_id) tree_id, HEXID, GRID,
  CASE WHEN SPECIES IN ('lt','sb','sw','pl','fb') THEN 'con' ELSE 'dec' END AS grp,
  upper(SPECIES) AS SPP, HEIGHT, DBH
FROM tree_records
WHERE HEXID IS NOT NULL AND SPECIES IN ('lt','sb','sw','pl','fb','aw','pb','bw')
"""

_CLASSED_OBSERVED = """
WITH o AS (""" + ASSIGN_SPECIES_GROUP_SQL + """),
c AS (
  SELECT *, CASE WHEN HEIGHT >= 5 AND HEIGHT <= 6 THEN 'HT_5_6'
    WHEN HEIGHT > 6 AND HEIGHT <= 50 THEN 'HT_' || CAST(4 + 2 * ceil((HEIGHT - 6) / 2) AS BIGINT) || '_' ||
      CAST(6 + 2 * ceil((HEIGHT - 6) / 2) AS BIGINT) END AS ht_bin
  FROM o
),
k AS (SELECT * FROM c WHERE ht_bin IS NOT NULL),
per_sp AS (SELECT HEXID, grp, ht_bin, SPP, count(*) AS n FROM k GROUP BY ALL),
ranked AS (
  SELECT *, sum(n) OVER w AS total, row_number() OVER (PARTITION BY HEXID, grp, ht_bin ORDER BY n DESC, SPP) AS r
  FROM per_sp WINDOW w AS (PARTITION BY HEXID, grp, ht_bin)
),
sh AS (SELECT *, CAST(round_even(n / total * 100, 0) AS INTEGER) AS share FROM ranked),
adj AS (
  SELECT *, CASE WHEN r = 1 THEN share + 100 - sum(share) OVER (PARTITION BY HEXID, grp, ht_bin) ELSE share END AS s2
  FROM sh
),
lab AS (
  SELECT HEXID, grp, ht_bin, string_agg(SPP || CAST(s2 AS VARCHAR), '' ORDER BY r) AS sp_proportion
  FROM adj GROUP BY ALL
)
"""

SPECIES_MIX_LABEL_SQL = _CLASSED_OBSERVED + "SELECT * FROM lab"

HEIGHT_CLASS_SUMMARY_SQL = _CLASSED_OBSERVED + """
SELECT k.HEXID, k.grp, k.ht_bin, count(*) AS count, CAST(sum(CAST(CAST(DBH AS VARCHAR) AS DECIMAL(30,15))) AS DOUBLE) / count(DBH) AS avg_dbh, any_value(lab.sp_proportion) AS sp_proportion
FROM k JOIN lab USING (HEXID, grp, ht_bin) GROUP BY ALL
"""


_CHOSEN_CTES = """
WITH o AS (""" + ASSIGN_SPECIES_GROUP_SQL + """),
p AS (
  SELECT HEXID, GRID, grp, upper(SPECIES) AS SPP, CASE WHEN isnan(HT) THEN NULL ELSE HT END AS HEIGHT,
    CASE WHEN isnan(DBH) THEN NULL ELSE DBH END AS DBH
  FROM listed_trees
  WHERE (grp = 'con' AND SPECIES IN ('lt','sb','sw','pl','fb')) OR (grp = 'dec' AND SPECIES IN ('aw','pb','bw'))
),
allt AS (
  SELECT 'observed' AS source, HEXID, grp, SPP, HEIGHT, DBH FROM o
  UNION ALL SELECT 'predicted', HEXID, grp, SPP, HEIGHT, DBH FROM p
),
c AS (
  SELECT *, CASE WHEN HEIGHT >= 5 AND HEIGHT <= 6 THEN 'HT_5_6'
    WHEN HEIGHT > 6 AND HEIGHT <= 50 THEN 'HT_' || CAST(4 + 2 * ceil((HEIGHT - 6) / 2) AS BIGINT) || '_' ||
      CAST(6 + 2 * ceil((HEIGHT - 6) / 2) AS BIGINT) END AS ht_bin
  FROM allt
),
per_sp AS (
  SELECT source, HEXID, grp, ht_bin, SPP, count(*) AS n, sum(CAST(CAST(DBH AS VARCHAR) AS DECIMAL(30,15))) AS ds, count(DBH) AS dn
  FROM c WHERE ht_bin IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, sum(n) OVER w AS total, row_number() OVER (PARTITION BY source, HEXID, grp, ht_bin ORDER BY n DESC, SPP) AS r
  FROM per_sp WINDOW w AS (PARTITION BY source, HEXID, grp, ht_bin)
),
sh AS (SELECT *, CAST(round_even(n / total * 100, 0) AS INTEGER) AS share FROM ranked),
adj AS (
  SELECT *, CASE WHEN r = 1 THEN share + 100 - sum(share) OVER (PARTITION BY source, HEXID, grp, ht_bin)
    ELSE share END AS s2
  FROM sh
),
summ AS (
  SELECT source, HEXID, grp, ht_bin, sum(n) AS count,
    CASE WHEN sum(dn) > 0 THEN CAST(sum(ds) AS DOUBLE) / sum(dn) END AS avg_dbh,
    string_agg(SPP || CAST(s2 AS VARCHAR), '' ORDER BY r) AS sp_proportion
  FROM adj GROUP BY ALL
),
decide AS (
  SELECT oc.HEXID, oc.grp,
    CASE WHEN oc.obs_dbh <= 5 OR coalesce(lc.ls, 0) > 300 OR coalesce(pc.pcl, 0) = 0 THEN 'observed'
      ELSE 'predicted' END AS source
  FROM (SELECT HEXID, grp, count(DBH) AS obs_dbh FROM o GROUP BY ALL) oc
  LEFT JOIN (SELECT HEXID, grp, count(SPECIES) AS ls FROM listed_trees GROUP BY ALL) lc USING (HEXID, grp)
  LEFT JOIN (SELECT HEXID, grp, sum(count) AS pcl FROM summ WHERE source = 'predicted' GROUP BY ALL) pc
    USING (HEXID, grp)
),
chosen AS (SELECT s.* FROM summ s JOIN decide d USING (HEXID, grp, source)),
ba AS (
  SELECT HEXID, 'con' AS grp, BPH_con AS BA_HA FROM hex_metrics
  UNION ALL SELECT HEXID, 'dec', BPH_dec FROM hex_metrics
),
lsum AS (
  SELECT HEXID, grp, 25 * sum(pi() * pow(coalesce(avg_dbh, 0) / 200, 2) * count) AS L FROM chosen GROUP BY ALL
),
scaled AS (
  SELECT ch.HEXID, ch.grp, ch.ht_bin, ch.count,
    CASE WHEN L > 0 AND BA_HA IS NOT NULL THEN round_even(avg_dbh * sqrt(BA_HA / L) * 1000, 0) / 1000
      ELSE avg_dbh END AS avg_dbh
  FROM chosen ch JOIN lsum USING (HEXID, grp) LEFT JOIN ba USING (HEXID, grp)
)
"""

CHOOSE_TREELIST_SQL = _CHOSEN_CTES + "SELECT HEXID, grp, ht_bin, count, avg_dbh, sp_proportion, source FROM chosen"

LIVE_STEM_DENSITY_SQL = _CHOSEN_CTES + "SELECT HEXID, grp, 25 * sum(count) AS SPH_LIVE FROM chosen GROUP BY ALL"

RESCALE_DIAMETERS_SQL = _CHOSEN_CTES + "SELECT * FROM scaled"

GROUP_LOREY_HEIGHT_SQL = _CHOSEN_CTES + """
, m AS (
  SELECT *, CASE WHEN ht_bin = 'HT_5_6' THEN 5.5
    ELSE (CAST(split_part(ht_bin, '_', 2) AS DOUBLE) + CAST(split_part(ht_bin, '_', 3) AS DOUBLE)) / 2 END AS mid,
    pi() * pow(coalesce(avg_dbh, 0) / 200, 2) * count AS b
  FROM scaled
), a AS (
  SELECT HEXID, grp, CAST(sum(count * CAST(CAST(coalesce(avg_dbh, 0) AS VARCHAR) AS DECIMAL(30,15))) AS DOUBLE) AS dn, sum(count) AS n,
    sum(mid * b) AS hb, sum(b) AS bs
  FROM m GROUP BY ALL
)
SELECT HEXID, grp,
  CASE WHEN n <> 0 THEN round_even(dn / n * 1000, 0) / 1000 ELSE 0 END AS AV_DIAM,
  CASE WHEN bs <> 0 THEN round_even(hb / bs * 1000, 0) / 1000 ELSE 0 END AS LOREY_HT
FROM a
"""

RECONCILE_STEMS_SQL = _CHOSEN_CTES + """
, live AS (SELECT HEXID, grp, 25 * sum(count) AS SPH_LIVE FROM chosen GROUP BY ALL),
mg AS (
  SELECT HEXID, 'con' AS grp, MSPH_con AS MSPH, SPH_con AS S, MVPH_con AS GMVOL, BPH_con AS BA FROM hex_metrics
  UNION ALL SELECT HEXID, 'dec', MSPH_dec, SPH_dec, MVPH_dec, BPH_dec FROM hex_metrics
),
j AS (
  SELECT live.*, MSPH, S, GMVOL, BA, MSPH > 0 AND SPH_LIVE <= MSPH AS reset,
    CASE WHEN S <> 0 THEN SPH_LIVE * MSPH / S ELSE 0 END AS m
  FROM live JOIN mg USING (HEXID, grp)
),
k AS (
  SELECT *, CASE WHEN reset THEN round_even(m, 0) ELSE MSPH END AS MERCH_SPH,
    CASE WHEN reset THEN round_even(m / 25, 0) ELSE round_even(MSPH / 25, 0) END AS MERCH_STEM
  FROM j
),
v AS (
  SELECT *, CASE WHEN reset AND GMVOL > 0 THEN
      CASE WHEN MERCH_SPH <> 0 THEN round_even(GMVOL / MERCH_SPH * 1000, 0) / 1000 ELSE 0 END END AS NET_VOL_TREE
  FROM k
)
SELECT HEXID, grp, CAST(SPH_LIVE AS DOUBLE) AS SPH_GT_5m, SPH_LIVE / 25 AS STEM_GT_5m, MERCH_SPH, MERCH_STEM,
  NET_VOL_TREE,
  CASE WHEN NET_VOL_TREE IS NOT NULL THEN
    CASE WHEN NET_VOL_TREE <> 0 THEN round_even(1 / NET_VOL_TREE * 1000, 0) / 1000 ELSE 0 END END AS STEM_PER_M3,
  CASE WHEN SPH_LIVE > 0 THEN round_even(sqrt(BA / (0.0000785 * SPH_LIVE)) * 1000, 0) / 1000 ELSE 0 END AS QMD
FROM v
"""

TREELIST_COVERAGE_SQL = _CHOSEN_CTES + """
, og AS (SELECT DISTINCT HEXID, GRID, grp FROM o),
cg AS (SELECT DISTINCT HEXID, grp FROM chosen)
SELECT og.GRID, og.grp, count(*) AS N_OBSERVED, count(cg.HEXID) AS N_CHOSEN
FROM og LEFT JOIN cg USING (HEXID, grp) GROUP BY og.GRID, og.grp
"""
