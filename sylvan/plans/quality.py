"""Quality jobs: per-tile review tables of compiled metrics, tile samples, key
checks, tree-record quarantine, inventory rule violations and the per-tile
report that gathers them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.operators import quality as qa
from sylvan.operators import validation as va
from sylvan.session import run_dir, shared_dir
from sylvan.settings import SPECIES_ORDER
from sylvan.sources.tables import read_table

SAMPLE_SEED = 7
SAMPLE_TILES = 20


def field_histograms(spark: SparkSession, root: str) -> DataFrame:
    values = qa.long_fields(read_table(spark, root, "hex_metrics"))
    return qa.histograms(values)


def field_density(spark: SparkSession, root: str) -> DataFrame:
    values = qa.long_fields(read_table(spark, root, "hex_metrics"))
    return qa.kernel_density(values)


def field_pairs(spark: SparkSession, root: str) -> DataFrame:
    return qa.pair_summaries(read_table(spark, root, "hex_metrics"))


def map_layers(spark: SparkSession, root: str) -> DataFrame:
    return qa.map_classes(read_table(spark, root, "hex_metrics"))


def sample_tiles(spark: SparkSession, root: str) -> DataFrame:
    hexes = read_table(spark, root, "hex_cells").select("GRID", "HEXID")
    return qa.sample_tiles(hexes, SAMPLE_TILES, SAMPLE_SEED)


def check_hex_keys(spark: SparkSession, root: str) -> DataFrame:
    parts = [
        qa.repeated_keys(read_table(spark, root, name).select("HEXID"), name)
        for name in ("hex_cells", "hex_metrics", "hex_covariates")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def quarantine_tree_records(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Check every raw tree record; write the clean trees and the quarantined
    ones with their reasons, and return the quarantine table read back."""
    shared_dir(spark)
    checked = va.check_trees(read_table(spark, root, "tree_records"), read_table(spark, root, "hex_cells"))
    checked = checked.checkpoint()
    path = out_path or run_dir(spark, "tree_quarantine")
    va.clean_records(checked).write.mode("overwrite").parquet(f"{path}/clean")
    va.quarantined(checked).write.mode("overwrite").parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/quarantine").select("tree_id", "reason", "ROWS")


# ------------------------------------------------------------ inventory checks


def violation_flags(wide: DataFrame) -> DataFrame:
    """``HEXID, GRID, rule, detail`` for every broken inventory rule.

    ``wide`` is the reconciled inventory with ``in_summary``.  Rules: species
    percentages that do not sum to 100, a missing stand type, a stand Lorey
    height outside the two groups' values, and values left at 0 because their
    divisor was 0; the detail names the divisors, as the jobs that met them
    recorded.
    """
    pct_sum = sum((F.coalesce(F.col(f"{sp}_pct"), F.lit(0)) for sp in SPECIES_ORDER), F.lit(0))
    inside = F.coalesce(F.col("in_summary"), F.lit(False))
    con, dec, stand = F.col("CON_LOREY_HT"), F.col("DEC_LOREY_HT"), F.col("LOREY_HT")
    both = (con > 0) & (dec > 0)
    lo, hi = F.least(con, dec), F.greatest(con, dec)

    rules = [
        ("pct_sum", inside & (pct_sum != 100), F.format_string("sum=%d", pct_sum)),
        ("no_stand_type", inside & F.col("STAND_TYPE").isNull(), F.lit("")),
        ("lorey_outside", both & ((stand < lo) | (stand > hi)),
         F.format_string("stand=%s con=%s dec=%s", stand, con, dec)),
        *[(f"{g}_zero_divisor", F.col(f"{g}_ZERO_DIVISOR") != "", F.col(f"{g}_ZERO_DIVISOR")) for g in ("CON", "DEC")],
    ]
    flags = F.filter(
        F.array(*[F.when(cond, F.struct(F.lit(n).alias("rule"), d.cast("string").alias("detail")))
                  for n, cond, d in rules]),
        lambda r: r.isNotNull(),
    )
    return wide.select("HEXID", "GRID", F.inline(flags))


def inventory_violations(spark: SparkSession, root: str) -> DataFrame:
    from sylvan.plans.inventory import reconcile_tables

    return violation_flags(reconcile_tables(spark, root)["wide"])


# Inventory fields reviewed with a histogram and a density curve.
INVENTORY_FIELDS = tuple(
    f"{part}_{measure}"
    for measure in ("GVOL_PRED_HA", "GMVOL_PRED_HA", "NMVOL_PRED_HA", "BA_HA", "MBA_HA", "SPH_GT_5m", "MERCH_SPH")
    for part in ("TOTAL", "CON", "DEC")
) + ("CON_LOREY_HT", "DEC_LOREY_HT", "TOP_HEIGHT", "MAX_HT_ITI")
INVENTORY_PAIRS = (("TOP_HEIGHT", "TOTAL_GVOL_PRED_HA"),) + tuple(
    (f"{g}_QMD", f"{g}_{measure}") for g in ("DEC", "CON") for measure in ("GVOL_PRED_HA", "GMVOL_PRED_HA", "NMVOL_PRED_HA"))
MAPPED_FIELDS = INVENTORY_FIELDS + tuple(
    f"{g}_{c}" for g in ("CON", "DEC") for c in ("AV_DIAM", "DWB_FACTOR", "NET_VOL_TREE", "STEM_PER_M3", "QMD")
) + tuple(f"{sp}_pct" for sp in SPECIES_ORDER)


def inventory_report(wide: DataFrame, coverage: DataFrame) -> DataFrame:
    """What a reviewer checks of each tile: ``GRID, section, item, step, at, value``.

    ``wide`` is the reconciled inventory and ``coverage`` the tree-list coverage
    per tile and group.

    ======================  =================================================
    hexes                   hexes in all, and with trees
    violation               hexes per broken rule
    coverage                hexes with observed trees and with a chosen list
    histogram               hexes (value) in bin ``step``, which begins at ``at``
    density                 density (value) at point ``step``, which lies at ``at``
    correlation, pairs      of two fields: correlation, and hexes with both
    map                     hexes in class ``step`` of the whole layer's range
    ======================  =================================================
    """
    def part(df: DataFrame, section: str, item, value, step=None, at=None) -> DataFrame:
        text = F.lit(item) if isinstance(item, str) else item
        return df.select(
            "GRID", F.lit(section).alias("section"), text.alias("item"), F.lit(step).cast("int").alias("step"),
            F.lit(at).cast("double").alias("at"), F.col(value).cast("double").alias("value"))

    hexes = wide.groupBy("GRID").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce("in_summary", F.lit(False))).alias("t"))
    rules = violation_flags(wide).groupBy("GRID", "rule").agg(F.count(F.lit(1)).alias("n"))
    values = qa.long_fields(wide, INVENTORY_FIELDS)
    pairs = qa.pair_summaries(wide, INVENTORY_PAIRS)
    names = F.concat_ws("~", "x", "y")
    classes = qa.map_classes(wide, MAPPED_FIELDS, key="GRID").groupBy("GRID", "field", "CLASS").agg(F.count(F.lit(1)).alias("n"))
    parts = [
        part(hexes, "hexes", "all", "n"),
        part(hexes, "hexes", "with_trees", "t"),
        part(rules, "violation", F.col("rule"), "n"),
        part(coverage, "coverage", F.concat("grp", F.lit("_observed")), "N_OBSERVED"),
        part(coverage, "coverage", F.concat("grp", F.lit("_chosen")), "N_CHOSEN"),
        part(qa.histograms(values), "histogram", F.col("field"), "N", F.col("BIN"), F.col("LO")),
        part(qa.kernel_density(values), "density", F.col("field"), "DENSITY", F.col("POINT"), F.col("X")),
        part(pairs, "correlation", names, "R"),
        part(pairs, "pairs", names, "N"),
        part(classes, "map", F.col("field"), "n", F.col("CLASS")),
    ]
    return reduce(DataFrame.unionByName, parts)


def tile_qc_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-tile quality report of the finished inventory; see :func:`inventory_report`."""
    from sylvan.plans.inventory import reconcile_tables
    from sylvan.plans.treelists import coverage

    tables = reconcile_tables(spark, root)
    reviewed = {*MAPPED_FIELDS, *(f for pair in INVENTORY_PAIRS for f in pair)}
    columns = ["HEXID", "GRID", "in_summary", "STAND_TYPE", "LOREY_HT", "CON_ZERO_DIVISOR", "DEC_ZERO_DIVISOR", *sorted(reviewed)]
    path = run_dir(spark, "reviewed_inventory")
    tables["wide"].select(*columns).write.parquet(path)
    return inventory_report(spark.read.parquet(path), coverage(tables["observed"], tables["chosen"]))


# DuckDB statements of what the jobs above return.
_FIELDS = ("GVPH_con", "GVPH_dec", "MVPH_con", "MVPH_dec", "BPH_con", "BPH_dec",
           "SPH_con", "SPH_dec", "nTrees", "P95_HT", "CC_2M")
_LONG_FIELDS = " UNION ALL ".join(
    f"SELECT HEXID, GRID, '{f}' AS field, CAST({f} AS DOUBLE) AS v FROM hex_metrics "
    f"WHERE {f} IS NOT NULL AND NOT isnan(CAST({f} AS DOUBLE))"
    for f in _FIELDS
)

CHECK_HEX_KEYS_SQL = """
SELECT 'hex_cells' AS table_name, HEXID, count(*) AS N FROM hex_cells GROUP BY HEXID HAVING count(*) > 1
UNION ALL
SELECT 'hex_metrics', HEXID, count(*) FROM hex_metrics GROUP BY HEXID HAVING count(*) > 1
UNION ALL
SELECT 'hex_covariates', HEXID, count(*) FROM hex_covariates GROUP BY HEXID HAVING count(*) > 1
"""

QUARANTINE_TREE_RECORDS_SQL = """
WITH g AS (
  SELECT tree_id, count(*) AS n, any_value(HEXID) AS HEXID, any_value(SPECIES) AS SPECIES,
    any_value(HEIGHT) AS HEIGHT, any_value(DBH) AS DBH
  FROM tree_records GROUP BY tree_id
), c AS (
  SELECT g.*, h.HEXID IS NOT NULL AS known
  FROM g LEFT JOIN (SELECT DISTINCT HEXID FROM hex_cells) h ON g.HEXID = h.HEXID
)
SELECT tree_id, 'repeat' AS reason, n - 1 AS ROWS FROM c WHERE n > 1
UNION ALL SELECT tree_id, 'no_hex', 1 FROM c WHERE HEXID IS NULL
UNION ALL SELECT tree_id, 'unknown_hex', 1 FROM c WHERE HEXID IS NOT NULL AND NOT known
UNION ALL SELECT tree_id, 'bad_species', 1 FROM c
  WHERE SPECIES IS NULL OR lower(trim(SPECIES)) NOT IN ('aw','bw','pb','lt','sb','sw','pl','fb','dp','sn')
UNION ALL SELECT tree_id, 'no_height', 1 FROM c WHERE HEIGHT IS NULL OR isnan(HEIGHT)
UNION ALL SELECT tree_id, 'no_dbh', 1 FROM c WHERE DBH IS NULL OR isnan(DBH)
"""

FIELD_HISTOGRAMS_SQL = f"""
WITH v AS ({_LONG_FIELDS}),
s AS (SELECT GRID, field, min(v) AS lo, max(v) AS hi FROM v GROUP BY GRID, field),
b AS (
  SELECT v.GRID, v.field,
    CASE WHEN hi = lo THEN 0 ELSE least(CAST(floor((v - lo) / ((hi - lo) / 10)) AS INTEGER), 9) END AS BIN
  FROM v JOIN s USING (GRID, field)
),
c AS (SELECT GRID, field, BIN, count(*) AS N FROM b GROUP BY ALL),
g AS (SELECT GRID, field, lo, hi, CAST(unnest(range(0, 10)) AS INTEGER) AS BIN FROM s)
SELECT g.GRID, g.field, g.BIN, lo + g.BIN * (hi - lo) / 10 AS LO, lo + (g.BIN + 1) * (hi - lo) / 10 AS HI,
  coalesce(N, 0) AS N
FROM g LEFT JOIN c USING (GRID, field, BIN)
"""

FIELD_DENSITY_SQL = f"""
WITH v AS ({_LONG_FIELDS}),
s AS (
  SELECT GRID, field, count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi
  FROM v GROUP BY GRID, field HAVING count(*) >= 2 AND stddev_samp(v) > 0
),
p AS (SELECT *, sd * pow(n, -0.2) AS h, CAST(unnest(range(0, 50)) AS INTEGER) AS POINT FROM s),
x AS (SELECT *, lo + POINT * (hi - lo) / 49 AS X FROM p)
SELECT x.GRID, x.field, POINT, X,
  avg(exp(-((X - v.v) / h) * ((X - v.v) / h) / 2) / (h * sqrt(2 * pi()))) AS DENSITY
FROM x JOIN v USING (GRID, field)
GROUP BY x.GRID, x.field, POINT, X
"""

_PAIRS = (("GVPH_con", "BPH_con"), ("GVPH_dec", "BPH_dec"), ("MVPH_con", "MSPH_con"), ("SPH_con", "BPH_con"),
          ("SPH_dec", "BPH_dec"), ("P95_HT", "GVPH_con"), ("CC_2M", "nTrees"))

FIELD_PAIRS_SQL = "WITH p AS (" + " UNION ALL ".join(
    f"SELECT GRID, '{x}' AS x, '{y}' AS y, CAST({x} AS DOUBLE) AS xv, CAST({y} AS DOUBLE) AS yv "
    f"FROM hex_metrics WHERE {x} IS NOT NULL AND {y} IS NOT NULL "
    f"AND NOT isnan(CAST({x} AS DOUBLE)) AND NOT isnan(CAST({y} AS DOUBLE))"
    for x, y in _PAIRS
) + """)
SELECT GRID, x, y, count(*) AS N,
  CASE WHEN count(*) >= 2 AND var_pop(xv) > 0 AND var_pop(yv) > 0 THEN corr(xv, yv) END AS R
FROM p GROUP BY GRID, x, y
"""

MAP_LAYERS_SQL = f"""
WITH v AS ({_LONG_FIELDS}),
s AS (SELECT field, min(v) AS lo, max(v) AS hi FROM v GROUP BY field)
SELECT HEXID, field,
  CASE WHEN hi = lo THEN 0 ELSE least(4, CAST(floor(5 * (v - lo) / (hi - lo)) AS INTEGER)) END AS CLASS
FROM v JOIN s USING (field)
"""
