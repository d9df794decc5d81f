"""Feature preparation and scoring jobs: hex targets, field plots, calibration,
error and importance reports, predictor lists and input checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.functions.columns import qmd
from sylvan.operators import features as fe
from sylvan.operators import scoring as sc
from sylvan.plans.treelists import metrics_by_group
from sylvan.session import run_dir
from sylvan.settings import FEATURE_ALIASES, HEX_TARGETS
from sylvan.sources import sinks
from sylvan.sources.tables import read_table
from sylvan.sources.tiles import manifest_tiles

PRED_COLUMNS = [f"PRED_{t}" for t in HEX_TARGETS]


def prepare_features(spark: SparkSession, root: str) -> DataFrame:
    return fe.prepare_features(read_table(spark, root, "hex_metrics"), read_table(spark, root, "hex_covariates"))


def hex_predictions(spark: SparkSession, root: str, metrics: DataFrame | None = None):
    """Scored hexes and the skipped targets, from (optionally pre-filtered) metrics."""
    metrics = metrics if metrics is not None else read_table(spark, root, "hex_metrics")
    features = fe.scoring_features(metrics, read_table(spark, root, "hex_covariates"))
    models = sc.load_models(read_table(spark, root, "model_terms"))
    cals = sc.load_calibrations(read_table(spark, root, "model_calibration"))
    return sc.score_targets(features, models, cals, HEX_TARGETS)


def score_hex_targets(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Score every hex for the 12 targets and write the result partitioned by tile.

    Only the tiles present in this run are replaced in ``out_path``; the
    returned frame is the written dataset read back, which also cuts the lineage.
    """
    scored, _ = hex_predictions(spark, root)
    path = out_path or run_dir(spark, "hex_predictions")
    sinks.write_tiles(scored, path)
    schema = "HEXID string, " + ", ".join(f"{c} double" for c in PRED_COLUMNS) + ", GRID string"
    return sinks.read_tiles(spark, path, schema=schema).select("HEXID", "GRID", *PRED_COLUMNS)


def scoring_report(spark: SparkSession, root: str) -> DataFrame:
    """Every published model: scored or skipped and why, with counts of its predictions."""
    features = fe.scoring_features(read_table(spark, root, "hex_metrics"), read_table(spark, root, "hex_covariates"))
    models = sc.load_models(read_table(spark, root, "model_terms"))
    return sc.scoring_report(features, models, sc.load_calibrations(read_table(spark, root, "model_calibration")))


TREELIST_INPUTS = {
    "SPH_con": "CON_SPH_GT_5m",
    "BPH_con": "CON_BA_HA",
    "SPH_dec": "DEC_SPH_GT_5m",
    "BPH_dec": "DEC_BA_HA",
}


def align_predictions(features: DataFrame, scored: DataFrame) -> DataFrame:
    """``features`` with every prediction of ``scored`` under its target's name.

    A prediction takes the place of an observed column of the same name, and
    the densities and basal areas of :data:`TREELIST_INPUTS` take the place of
    the compiled ones.
    """
    predicted = scored.select("HEXID", *[F.col(c).alias(c.removeprefix("PRED_")) for c in PRED_COLUMNS])
    kept = [c for c in features.columns if c == "HEXID" or c not in TREELIST_INPUTS and c not in predicted.columns]
    joined = features.select(*[F.col(f"`{c}`") for c in kept]).join(predicted, "HEXID")
    return joined.withColumns({name: F.col(target) for name, target in TREELIST_INPUTS.items()})


def align_treelist_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Inputs of the tree-list models: the hex features with the hex models' predictions in place."""
    return align_predictions(prepare_features(spark, root), hex_predictions(spark, root)[0])


def quadratic_mean_diameter(spark: SparkSession, root: str) -> DataFrame:
    m = metrics_by_group(read_table(spark, root, "hex_metrics"), stems=("BPH", "SPH"))
    return m.select("HEXID", "grp", qmd(F.col("BPH"), F.col("SPH")).alias("QMD"))


def select_predictors(spark: SparkSession, root: str) -> DataFrame:
    return fe.select_predictors(read_table(spark, root, "predictor_sheet"))


def null_audit(spark: SparkSession, root: str) -> DataFrame:
    feats = fe.join_features(read_table(spark, root, "hex_metrics"), read_table(spark, root, "hex_covariates"))
    sheet = read_table(spark, root, "predictor_sheet")
    chosen = sheet.filter(F.col("IO") == "X").select("target", "varName").distinct()
    cols = [c for c in feats.columns if c not in ("HEXID", "GRID")]
    chosen = chosen.filter(F.col("varName").isin(*cols))
    return fe.null_audit(feats, chosen, cols)


def _plot_scores(spark: SparkSession, root: str) -> DataFrame:
    plots = read_table(spark, root, "field_plots")
    models = sc.load_models(read_table(spark, root, "model_terms"))
    cals = sc.load_calibrations(read_table(spark, root, "model_calibration"))
    return sc.score_plots(plots, models, cals)


def score_field_plots(spark: SparkSession, root: str) -> DataFrame:
    return _plot_scores(spark, root)


def residual_calibration(spark: SparkSession, root: str) -> DataFrame:
    return sc.residual_calibration(_plot_scores(spark, root))


def error_report(spark: SparkSession, root: str) -> DataFrame:
    return sc.error_report(_plot_scores(spark, root))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    return sc.feature_importance(read_table(spark, root, "model_terms"))


def input_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Tiles lacking an input table, models lacking terms, predictors lacking a column."""
    tiles = manifest_tiles(read_table(spark, root, "tile_manifest"))
    missing = []
    for name in ("tree_records", "hex_cells", "hex_metrics", "hex_covariates"):
        present = read_table(spark, root, name).select(F.lower("GRID").alias("tile")).distinct()
        missing.append(
            tiles.join(present, "tile", "left_anti").select(
                F.col("tile").alias("subject"), F.lit(f"missing {name}").alias("reason")
            )
        )
    terms = read_table(spark, root, "model_terms").select(F.col("target").alias("MODEL_NAME")).distinct()
    cal = read_table(spark, root, "model_calibration").select("MODEL_NAME")
    missing.append(
        cal.join(terms, "MODEL_NAME", "left_anti").select(
            F.col("MODEL_NAME").alias("subject"), F.lit("missing model terms").alias("reason")
        )
    )
    cols = set(read_table(spark, root, "hex_metrics").columns) | set(read_table(spark, root, "hex_covariates").columns)
    sheet = read_table(spark, root, "predictor_sheet").filter(F.col("IO") == "X")
    missing.append(
        sheet.filter(~F.col("varName").isin(*sorted(cols)) | F.col("varName").isNull()).select(
            F.col("target").alias("subject"), F.concat(F.lit("missing column "), F.col("varName")).alias("reason")
        )
    )
    out = missing[0]
    for m in missing[1:]:
        out = out.unionByName(m)
    return out.filter(F.col("subject").isNotNull() & F.col("reason").isNotNull()).distinct()


FEATURE_IMPORTANCE_SQL = """
WITH t AS (SELECT DISTINCT target, term, coefficient FROM model_terms
           WHERE term <> '(intercept)' AND coefficient <> 0)
SELECT target, term, abs(coefficient) AS IMPORTANCE,
  CAST(row_number() OVER (PARTITION BY target ORDER BY abs(coefficient) DESC, term) AS INTEGER) AS RANK,
  row_number() OVER (PARTITION BY target ORDER BY abs(coefficient) DESC, term) <= 5 AS TOP5
FROM t
"""

QUADRATIC_MEAN_DIAMETER_SQL = """
SELECT HEXID, 'con' AS grp, CASE WHEN SPH_con > 0 THEN sqrt(BPH_con / (0.0000785 * SPH_con)) ELSE 0 END AS QMD FROM hex_metrics
UNION ALL
SELECT HEXID, 'dec' AS grp, CASE WHEN SPH_dec > 0 THEN sqrt(BPH_dec / (0.0000785 * SPH_dec)) ELSE 0 END AS QMD FROM hex_metrics
"""

SELECT_PREDICTORS_SQL = """
WITH c AS (SELECT DISTINCT target, varName FROM predictor_sheet WHERE IO = 'X'),
m AS (SELECT * FROM (VALUES ('train'), ('score')) v(mode)),
r AS (
  SELECT target, mode, varName FROM c, m
  WHERE NOT ((mode = 'train' AND starts_with(varName, 'PLOT')) OR (mode = 'score' AND starts_with(varName, 'G_')))
  UNION
  SELECT DISTINCT target, mode, regexp_replace(target, '^PLOT_', '') FROM predictor_sheet, m
)
SELECT DISTINCT * FROM r
"""

def _null_audit_sql() -> str:
    cols = ["P95_HT", "CC_2M", "RUMPLE", "elev", "slope", "twi", "G_soil_ph", "decid_pct", "TPMD"]
    parts = " UNION ALL ".join(
        f"SELECT GRID, '{c}' AS varName, count(*) FILTER (WHERE {c} IS NULL OR CAST({c} AS VARCHAR) ILIKE '%nan%') AS N_NULL FROM f GROUP BY GRID"
        for c in cols
    )
    return f"""
WITH f AS (SELECT m.*, c.elev, c.slope, c.twi, c.G_soil_ph, c.decid_pct
           FROM hex_metrics m JOIN hex_covariates c USING (HEXID)),
n AS ({parts}),
p AS (SELECT DISTINCT target, varName FROM predictor_sheet WHERE IO = 'X')
SELECT GRID, target, varName, N_NULL FROM n JOIN p USING (varName) WHERE N_NULL > 0
"""


NULL_AUDIT_SQL = _null_audit_sql()

SCORED_PLOTS_CTES = r"""
WITH u AS (UNPIVOT field_plots ON COLUMNS(* EXCLUDE (PLOT_ID)) INTO NAME name VALUE value),
terms AS (SELECT DISTINCT target, term, coefficient FROM model_terms),
ic AS (
  SELECT target, coalesce(max(CASE WHEN term = '(intercept)' THEN coefficient END), 0) AS b0,
    count(*) FILTER (WHERE term <> '(intercept)') AS k
  FROM terms GROUP BY target
),
m AS (SELECT ic.*, c.B0_ERROR, c.B1_ERROR FROM ic JOIN model_calibration c ON c.MODEL_NAME = ic.target),
pm AS (SELECT p.PLOT_ID, m.* FROM (SELECT DISTINCT PLOT_ID FROM field_plots) p CROSS JOIN m),
s AS (
  SELECT u.PLOT_ID, t.target, sum(t.coefficient * u.value) AS sv,
    count(u.value) FILTER (WHERE NOT isnan(u.value)) AS nv
  FROM terms t JOIN u ON u.name = t.term WHERE t.term <> '(intercept)' GROUP BY ALL
),
pred AS (
  SELECT pm.PLOT_ID, pm.target AS MODEL_NAME,
    CASE WHEN pm.k = 0 THEN pm.b0 WHEN s.nv = pm.k THEN pm.b0 + s.sv END AS PRED, B0_ERROR, B1_ERROR
  FROM pm LEFT JOIN s ON s.PLOT_ID = pm.PLOT_ID AND s.target = pm.target
),
scored AS (
  SELECT pred.PLOT_ID, MODEL_NAME, CASE WHEN isnan(u.value) THEN NULL ELSE u.value END AS ACTUAL, PRED,
    B0_ERROR + (1 + B1_ERROR) * PRED AS ADJ
  FROM pred LEFT JOIN u ON u.PLOT_ID = pred.PLOT_ID AND u.name = 'PLOT_' || MODEL_NAME
)
"""

SCORE_FIELD_PLOTS_SQL = SCORED_PLOTS_CTES + "SELECT * FROM scored"

RESIDUAL_CALIBRATION_SQL = SCORED_PLOTS_CTES + """
, ok AS (SELECT MODEL_NAME, ACTUAL - PRED AS r, PRED FROM scored WHERE ACTUAL IS NOT NULL AND PRED IS NOT NULL),
a AS (
  SELECT MODEL_NAME, count(*) AS N, var_pop(PRED) AS v, covar_pop(r, PRED) AS c, avg(r) AS my, avg(PRED) AS mx
  FROM ok GROUP BY MODEL_NAME
),
b AS (SELECT *, CASE WHEN N >= 2 AND v > 0 THEN c / v END AS slope FROM a)
SELECT MODEL_NAME, N, my - slope * mx AS B0_ERROR, slope AS B1_ERROR FROM b
"""

ERROR_REPORT_SQL = SCORED_PLOTS_CTES + """
, a AS (
  SELECT MODEL_NAME,
    count(*) FILTER (WHERE ACTUAL IS NOT NULL AND PRED IS NOT NULL) AS N,
    sqrt(avg((ACTUAL - PRED) * (ACTUAL - PRED)) FILTER (WHERE ACTUAL IS NOT NULL AND PRED IS NOT NULL)) AS RMSE,
    sqrt(avg((ACTUAL - ADJ) * (ACTUAL - ADJ)) FILTER (WHERE ACTUAL IS NOT NULL AND ADJ IS NOT NULL)) AS RMSE_ADJ,
    avg(ACTUAL) AS mean_actual
  FROM scored GROUP BY MODEL_NAME
)
SELECT MODEL_NAME, N, RMSE, CASE WHEN mean_actual <> 0 THEN RMSE / mean_actual * 100 END AS RMSE_PCT,
  RMSE_ADJ, CASE WHEN mean_actual <> 0 THEN RMSE_ADJ / mean_actual * 100 END AS RMSE_ADJ_PCT
FROM a
"""

INPUT_COMPLETENESS_SQL = """
WITH tiles AS (
  SELECT DISTINCT regexp_replace(lower(GRID), '^grid_', '') AS tile FROM tile_manifest
  WHERE GRID IS NOT NULL AND regexp_replace(lower(GRID), '^grid_', '') <> '0'
), have AS (
  SELECT DISTINCT 'tree_records' AS name, lower(GRID) AS tile FROM tree_records
  UNION ALL SELECT DISTINCT 'hex_cells', lower(GRID) FROM hex_cells
  UNION ALL SELECT DISTINCT 'hex_metrics', lower(GRID) FROM hex_metrics
  UNION ALL SELECT DISTINCT 'hex_covariates', lower(GRID) FROM hex_covariates
), need AS (
  SELECT tile, name FROM tiles CROSS JOIN (VALUES ('tree_records'), ('hex_cells'), ('hex_metrics'),
    ('hex_covariates')) v(name)
), cols AS (
  SELECT DISTINCT column_name FROM information_schema.columns WHERE table_name IN ('hex_metrics', 'hex_covariates')
)
SELECT need.tile AS subject, 'missing ' || need.name AS reason
FROM need LEFT JOIN have ON have.tile = need.tile AND have.name = need.name WHERE have.tile IS NULL
UNION
SELECT MODEL_NAME, 'missing model terms' FROM model_calibration
WHERE MODEL_NAME NOT IN (SELECT target FROM model_terms)
UNION
SELECT target, 'missing column ' || varName FROM predictor_sheet
WHERE IO = 'X' AND varName NOT IN (SELECT column_name FROM cols)
"""


def _scored_hex_ctes() -> str:
    """CTE ``wide``: calibrated, capped predictions per joined hex."""
    aliases = ", ".join(
        f"m.{stem}{suffix} AS {prefix}{alias}"
        for stem, alias in (("GVPH", "GVOL_PRED_HA"), ("MVPH", "GMVOL_PRED_HA"), ("SPH", "SPH_GT_5m"),
                            ("MSPH", "MERCH_SPH"), ("MTPM", "STEM_PER_M3"), ("BPH", "BA_HA"), ("MBPH", "MBA_HA"))
        for suffix, prefix in (("_con", "CON_"), ("_dec", "DEC_"))
    )
    pivot = ",\n  ".join(f"max(CASE WHEN target = '{t}' THEN p END) AS PRED_{t}" for t in HEX_TARGETS)
    return f"""
WITH f AS (
  SELECT m.* EXCLUDE (HEXID, GRID), c.* EXCLUDE (HEXID, GRID, TPMD, site_class, landcover), {aliases},
    m.HEXID, m.GRID
  FROM hex_metrics m JOIN hex_covariates c USING (HEXID)
),
u AS (UNPIVOT (SELECT * EXCLUDE (GRID) FROM f) ON COLUMNS(* EXCLUDE (HEXID)) INTO NAME name VALUE value),
terms AS (SELECT DISTINCT target, term, coefficient FROM model_terms),
ic AS (
  SELECT target, coalesce(max(CASE WHEN term = '(intercept)' THEN coefficient END), 0) AS b0,
    count(*) FILTER (WHERE term <> '(intercept)') AS k
  FROM terms GROUP BY target
),
mc AS (SELECT ic.*, c.B0_ERROR, c.B1_ERROR, c."MAX" AS mx FROM ic JOIN model_calibration c ON c.MODEL_NAME = ic.target),
hm AS (SELECT f.HEXID, f.GRID, mc.* FROM f CROSS JOIN mc),
s AS (
  SELECT u.HEXID, t.target, sum(t.coefficient * u.value) AS sv,
    count(u.value) FILTER (WHERE NOT isnan(u.value)) AS nv
  FROM terms t JOIN u ON u.name = t.term WHERE t.term <> '(intercept)' GROUP BY ALL
),
y AS (
  SELECT hm.*, CASE WHEN hm.k = 0 THEN hm.b0 WHEN s.nv = hm.k THEN hm.b0 + s.sv END AS y
  FROM hm LEFT JOIN s ON s.HEXID = hm.HEXID AND s.target = hm.target
),
p0 AS (
  SELECT y.HEXID, y.GRID, y.target, B0_ERROR + B1_ERROR * y.y + y.y AS p0, o.value AS obs,
    CASE WHEN contains(y.target, 'CON') THEN 1.2 * mx ELSE 2 * mx END AS cap
  FROM y LEFT JOIN u o ON o.HEXID = y.HEXID AND o.name = y.target
),
p AS (
  SELECT HEXID, GRID, target,
    CASE WHEN (CASE WHEN p0 < 0 THEN obs ELSE p0 END) > cap THEN cap ELSE (CASE WHEN p0 < 0 THEN obs ELSE p0 END) END AS p
  FROM p0
),
wide AS (
  SELECT HEXID, GRID,
  {pivot}
  FROM p GROUP BY HEXID, GRID HAVING count(p) > 0
)
"""


SCORE_HEX_TARGETS_SQL = _scored_hex_ctes() + "SELECT * FROM wide"

_ALIASES = ", ".join(f"('{g}_{alias}')" for _, alias in FEATURE_ALIASES for g in ("CON", "DEC"))
SCORING_REPORT_SQL = _scored_hex_ctes() + f"""
, names AS (SELECT MODEL_NAME AS n FROM model_calibration UNION SELECT target FROM model_terms),
have AS (
  SELECT column_name AS c FROM information_schema.columns
  WHERE table_name IN ('hex_metrics', 'hex_covariates') AND data_type IN ('DOUBLE', 'FLOAT', 'BIGINT', 'INTEGER', 'SMALLINT')
  UNION SELECT * FROM (VALUES {_ALIASES})
),
lack AS (
  SELECT n, min(c) AS c FROM (
    SELECT n, n AS c FROM names UNION ALL SELECT target, term FROM model_terms WHERE term <> '(intercept)')
  WHERE c NOT IN (SELECT c FROM have) GROUP BY n
),
why AS (
  SELECT names.n, CASE
    WHEN names.n NOT IN (SELECT MODEL_NAME FROM model_calibration WHERE MODEL_NAME IS NOT NULL) THEN 'missing calibration'
    WHEN names.n NOT IN (SELECT target FROM model_terms WHERE target IS NOT NULL) THEN 'missing model terms'
    WHEN lack.c IS NOT NULL THEN 'missing column ' || lack.c END AS REASON
  FROM names LEFT JOIN lack USING (n) WHERE names.n IS NOT NULL
),
counted AS (
  SELECT target, count(v) AS a, count(*) - count(v) AS b, count(*) FILTER (WHERE p0 < 0) AS c, count(*) FILTER (WHERE v > cap) AS d
  FROM (SELECT *, CASE WHEN p0 < 0 THEN obs ELSE p0 END AS v FROM p0) GROUP BY target
)
SELECT n AS MODEL_NAME, CASE WHEN REASON IS NULL THEN 'scored' ELSE 'skipped' END AS STATUS, REASON,
  CASE WHEN REASON IS NULL THEN coalesce(a, 0) END AS N_PREDICTED, CASE WHEN REASON IS NULL THEN coalesce(b, 0) END AS N_NULL,
  CASE WHEN REASON IS NULL THEN coalesce(c, 0) END AS N_OBSERVED, CASE WHEN REASON IS NULL THEN coalesce(d, 0) END AS N_CAPPED
FROM why LEFT JOIN counted ON counted.target = why.n
"""

ENFORCE_CONSISTENCY_SQL = _scored_hex_ctes() + """
, g AS (
  SELECT w.HEXID, 'con' AS grp, PRED_CON_GVOL_PRED_HA AS gt, PRED_CON_GMVOL_PRED_HA AS gm,
    PRED_CON_SPH_GT_5m AS st, MSPH_con AS sm, PRED_CON_BA_HA AS bt, PRED_CON_MBA_HA AS bm,
    GVPH_con AS GVPH, MVPH_con AS MVPH, SPH_con AS SPH, MSPH_con AS MSPH, BPH_con AS BPH, MBPH_con AS MBPH
  FROM wide w JOIN hex_metrics m USING (HEXID)
  UNION ALL
  SELECT w.HEXID, 'dec', PRED_DEC_GVOL_PRED_HA, PRED_DEC_GMVOL_PRED_HA, PRED_DEC_SPH_GT_5m, MSPH_dec,
    PRED_DEC_BA_HA, PRED_DEC_MBA_HA, GVPH_dec, MVPH_dec, SPH_dec, MSPH_dec, BPH_dec, MBPH_dec
  FROM wide w JOIN hex_metrics m USING (HEXID)
), r AS (
  SELECT HEXID, grp,
    CASE WHEN MVPH > 0 AND gt IS NOT NULL AND gm IS NOT NULL AND gm > gt THEN
      CASE WHEN least(gm * GVPH / MVPH, 850) - gm > 150 THEN least(gm + 150, 850) ELSE least(gm * GVPH / MVPH, 850) END
      ELSE gt END AS GVOL_PRED_HA,
    CASE WHEN MSPH > 0 AND st IS NOT NULL AND sm IS NOT NULL AND sm > st THEN
      CASE WHEN least(sm * SPH / MSPH, 8000) - sm > 2000 THEN least(sm + 2000, 8000) ELSE least(sm * SPH / MSPH, 8000) END
      ELSE st END AS SPH_GT_5m,
    CASE WHEN MBPH > 0 AND bt IS NOT NULL AND bm IS NOT NULL AND bm > bt THEN
      CASE WHEN least(bm * BPH / MBPH, 80) - bm > 25 THEN least(bm + 25, 80) ELSE least(bm * BPH / MBPH, 80) END
      ELSE bt END AS BA_HA
  FROM g
)
SELECT HEXID, grp, GVOL_PRED_HA, SPH_GT_5m, round_even(SPH_GT_5m / 25, 0) AS STEM_GT_5m, BA_HA FROM r
"""
