"""Training jobs on field plots: target profiles, quantile bins, stratified
splits, model comparison, elastic-net search, calibrated publication and a
stacked ensemble."""

from __future__ import annotations


import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from sylvan.operators import features as fe
from sylvan.operators import scoring as sc
from sylvan.operators import training as tr
from sylvan.session import run_dir
from sylvan.settings import HEX_TARGETS
from sylvan.sources.tables import read_table

SPLIT_SEED = 123
FOLD_SEED = 42
RIDGE_GRID = (0.0, 0.01, 0.1, 1.0, 10.0, 100.0)


def _prepared(spark: SparkSession, root: str):
    plots = read_table(spark, root, "field_plots")
    sheet = read_table(spark, root, "predictor_sheet").select("target", "varName", "IO").distinct()
    rows = sheet.limit(100_001).collect()
    if len(rows) > 100_000:
        raise ValueError("predictor sheet is larger than a predictor list can be")
    numeric = {f.name for f in plots.schema.fields if isinstance(f.dataType, NumericType)}
    preds = tr.predictor_lists(rows, set(plots.columns), numeric)
    return plots, preds, tr.long_plots(plots, preds)


def split_plots(spark: SparkSession, long: DataFrame, complete_first: bool = False) -> DataFrame:
    """The train/test split of the plots, of which those with every predictor are returned.

    It is the one of :func:`stratified_split`, over all labelled plots, unless
    ``complete_first``: then incomplete plots go before the split, so that bins and
    shares are those of the plots that are used.  The split is written once, as
    every fit and error reads it.
    """
    split = tr.stratified_split(tr.quantile_bins(long.filter("complete") if complete_first else long), seed=SPLIT_SEED)
    path = run_dir(spark, "plot_split")
    split.write.parquet(path)
    return spark.read.parquet(path).filter("complete")


def _split(spark: SparkSession, root: str, complete_first: bool = False):
    plots, preds, long = _prepared(spark, root)
    return plots, preds, split_plots(spark, long, complete_first)


def target_profile(spark: SparkSession, root: str) -> DataFrame:
    _, _, long = _prepared(spark, root)
    agg = long.groupBy("MODEL_NAME").agg(
        F.count(F.lit(1)).alias("N"),
        F.percentile("y", F.lit(0.95)).alias("Q95"),
        F.max("y").alias("MAX"),
        F.max("obs").alias("_omax"),
        F.sum(F.col("y") * F.col("obs")).alias("_sxy"),
        F.sum(F.col("obs") * F.col("obs")).alias("_sxx"),
    )
    axis = F.ceil(F.greatest(F.col("MAX"), F.coalesce("_omax", "MAX")) / 10.0) * 10.0
    return agg.select(
        "MODEL_NAME",
        "N",
        "Q95",
        "MAX",
        axis.cast("double").alias("AXIS_MAX"),
        F.when(F.col("_sxx") != 0, F.col("_sxy") / F.col("_sxx")).alias("B1"),
    )


def quantile_bins(spark: SparkSession, root: str) -> DataFrame:
    _, _, long = _prepared(spark, root)
    return tr.quantile_bins(long).select("PLOT_ID", "MODEL_NAME", "BIN")


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    _, _, long = _prepared(spark, root)
    split = tr.stratified_split(tr.quantile_bins(long), seed=SPLIT_SEED)
    return split.select("PLOT_ID", "MODEL_NAME", "BIN", "SPLIT")


def _fold_stats(split: DataFrame):
    """Gram matrices per target: train folds 0..4 and the test split (-1)."""
    train = tr.assign_folds(split, seed=FOLD_SEED, where=F.col("SPLIT") == "train")
    test = split.filter(F.col("SPLIT") == "test").withColumn("FOLD", F.lit(-1))
    stats = tr.gram_stats(train.unionByName(test), ["MODEL_NAME", "FOLD"])
    by_target: dict = {}
    for (t, fold), m in stats.items():
        by_target.setdefault(t, {})[fold] = m
    return train, test, by_target


def _train_total(folds: dict) -> np.ndarray:
    return sum(m for k, m in folds.items() if k >= 0)


def _cv(folds: dict, fit):
    """(train RMSE, validation RMSE) per fold for a fit function of a Gram matrix."""
    total = _train_total(folds)
    out = []
    for k in sorted(f for f in folds if f >= 0):
        tr_m = total - folds[k]
        model = fit(tr_m)
        out.append((tr.rmse(model, tr_m), tr.rmse(model, folds[k])))
    return out


def _bent(split: DataFrame):
    """The split plots with the bends of their predictors, and the bends by target."""
    bends = tr.knots(split.filter(F.col("SPLIT") == "train"))
    return tr.with_bends(split, bends), bends


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    split, _ = _bent(_split(spark, root)[2])
    _, _, stats = _fold_stats(split)
    rows = []
    for t, folds in sorted(stats.items()):
        for name, fit in tr.ESTIMATORS.items():
            res = np.array(_cv(folds, fit))
            if len(res) == 0:
                continue
            sd = lambda v: float(np.std(v, ddof=1)) if len(v) > 1 else 0.0
            rows.append((t, name, float(res[:, 0].mean()), sd(res[:, 0]), float(res[:, 1].mean()), sd(res[:, 1])))
    return spark.createDataFrame(
        rows,
        "MODEL_NAME string, estimator string, TRAIN_RMSE double, TRAIN_RMSE_SD double, "
        "VALID_RMSE double, VALID_RMSE_SD double",
    )


def _terms_rows(t: str, names: list[str], model: tr.Linear):
    rows = [(t, "(intercept)", float(model.b0))]
    rows += [(t, n, float(b)) for n, b in zip(names, model.b)]
    return rows


def tune_elastic_net(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Six penalties x 100 mixing ratios, 5-fold CV on standardised predictors;
    the refit of the best setting is stored as a coefficient table."""
    _, preds, split = _split(spark, root)
    _, _, stats = _fold_stats(split)
    alphas = np.repeat(np.array(tr.PENALTIES), len(tr.L1_RATIOS))
    ratios = np.tile(np.array(tr.L1_RATIOS), len(tr.PENALTIES))
    rows, terms = [], []
    for t, folds in sorted(stats.items()):
        total = _train_total(folds)
        scores = np.zeros(alphas.size)
        ks = sorted(f for f in folds if f >= 0)
        for k in ks:
            models = tr.fit_elastic_net(total - folds[k], alphas, ratios)
            scores += np.array([tr.rmse(m, folds[k]) for m in models])
        scores /= len(ks)
        best = int(np.argmin(scores))
        refit = tr.fit_elastic_net(total, alphas[best], ratios[best])[0]
        test_rmse = tr.rmse(refit, folds[-1]) if -1 in folds else None
        rows.append((t, float(alphas[best]), float(ratios[best]), float(scores[best]), test_rmse))
        terms += _terms_rows(t, preds[t], refit)
    path = out_path or run_dir(spark, "elastic_net_models")
    spark.createDataFrame(terms, "target string, term string, coefficient double").write.mode("overwrite").parquet(path)
    return spark.createDataFrame(rows, "MODEL_NAME string, ALPHA double, L1_RATIO double, CV_RMSE double, TEST_RMSE double")


def _with_model(df: DataFrame, models: dict, calib: dict | None = None, out: str = "PRED") -> DataFrame:
    """Add each row's prediction from its target's linear model, and with
    ``calib`` (``b0, b1, mean`` per target) the calibrated ``ADJ`` and the
    training mean ``MEAN``.  The model table has one row per target, so it is
    broadcast."""
    spark = df.sparkSession
    rows = [(t, float(m.b0), [float(v) for v in m.b]) for t, m in models.items()]
    coefs = spark.createDataFrame(rows, "MODEL_NAME string, _b0 double, _b array<double>")
    dot = F.aggregate(F.zip_with("x", "_b", lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)
    scored = df.join(F.broadcast(coefs), "MODEL_NAME").withColumn(out, F.col("_b0") + dot).drop("_b0", "_b")
    if calib is None:
        return scored
    cal = spark.createDataFrame(
        [(t, float(c[0]), float(c[1]), float(c[2])) for t, c in calib.items()],
        "MODEL_NAME string, _c0 double, _c1 double, MEAN double",
    )
    return (
        scored.join(F.broadcast(cal), "MODEL_NAME", "left")
        .withColumn("ADJ", F.col("_c0") + (F.lit(1.0) + F.col("_c1")) * F.col(out))
        .drop("_c0", "_c1")
    )


def train_target_models(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Fit, calibrate and publish one ridge model per target.

    The penalty comes from 5-fold CV on the training plots; the residual line of
    ``label - prediction`` on prediction over the training plots gives the
    calibration.  A target whose predictors don't beat the training mean in that
    cross-validation is published as the mean model; test plots decide nothing,
    so the reported error is a held-out one.  Coefficients (in the
    published term format), calibration rows and calibrated predictions for all
    used plots are written under ``out_path``.
    """
    _, preds, split = _split(spark, root, complete_first=True)
    train, test, stats = _fold_stats(split)
    models = {}
    for t, folds in stats.items():
        cv = [(a, sum(v for _, v in _cv(folds, lambda m, a=a: tr.fit_elastic_net(m, a, 0.0)[0]))) for a in RIDGE_GRID]
        alpha, error = min(cv, key=lambda r: r[1])
        of_mean = sum(v for _, v in _cv(folds, tr.fit_mean))
        total = _train_total(folds)
        models[t] = tr.fit_elastic_net(total, alpha, 0.0)[0] if error < of_mean else tr.fit_mean(total)
    used = train.unionByName(test)
    scored = _with_model(used, models)
    resid = F.col("y") - F.col("PRED")
    tr_rows = scored.filter(F.col("SPLIT") == "train")
    cal = tr_rows.groupBy("MODEL_NAME").agg(
        F.var_pop("PRED").alias("v"), F.covar_pop(resid, F.col("PRED")).alias("c"),
        F.avg(resid).alias("mr"), F.avg("PRED").alias("mp"), F.avg("y").alias("ybar"),
    ).collect()
    calib = {}
    for r in cal:
        b1 = r["c"] / r["v"] if r["v"] and r["v"] > 0 else 0.0
        calib[r["MODEL_NAME"]] = (r["mr"] - b1 * r["mp"], b1, r["ybar"])
    scored = _with_model(used, models, calib).drop("MEAN")
    summary = scored.groupBy("MODEL_NAME").agg(
        F.count(F.lit(1)).alias("N_PLOTS"),
        F.percentile("y", F.lit(0.95)).alias("Q95"),
        F.max("y").alias("MAX"),
        (F.sum(F.col("y") * F.col("obs")) / F.sum(F.col("obs") * F.col("obs"))).alias("B1"),
        F.sqrt(F.avg(F.when(F.col("SPLIT") == "test", (F.col("y") - F.col("ADJ")) ** 2))).alias("RMSE_TEST_ADJ"),
    )
    cal_df = spark.createDataFrame(
        [(t, float(c[0]), float(c[1])) for t, c in calib.items()], "MODEL_NAME string, B0_ERROR double, B1_ERROR double"
    )
    out = summary.join(cal_df, "MODEL_NAME").select(
        "MODEL_NAME", "N_PLOTS", "Q95", "MAX", "B1", "B0_ERROR", "B1_ERROR", "RMSE_TEST_ADJ"
    )
    path = out_path or run_dir(spark, "published_models")
    terms = [row for t, m in models.items() for row in _terms_rows(t, preds[t], m)]
    spark.createDataFrame(terms, "target string, term string, coefficient double").write.mode("overwrite").parquet(
        f"{path}/model_terms"
    )
    out.write.mode("overwrite").parquet(f"{path}/model_calibration")
    scored.select("PLOT_ID", "MODEL_NAME", "SPLIT", "PRED", "ADJ").write.mode("overwrite").parquet(
        f"{path}/plot_predictions"
    )
    return spark.read.parquet(f"{path}/model_calibration")


def stacked_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """Stacked regressor per target, one of its base models piecewise linear.

    Five base models are fitted on the complement of each of 5 folds (seed 42),
    25 copies kept; a meta-model is fitted on the out-of-fold base predictions.
    A plot's prediction is the meta-model applied to each base model's average
    over its fold copies.
    """
    split, _ = _bent(_split(spark, root)[2])
    _, _, stats = _fold_stats(split)
    stacks = {t: tr.fit_stack({k: m for k, m in folds.items() if k >= 0}).combined() for t, folds in stats.items()}
    return _with_model(split, stacks).select("PLOT_ID", "MODEL_NAME", "SPLIT", "PRED")


STACK_SCHEMA = (
    "target string, predictors array<string>, knots array<array<double>>, "
    "base array<struct<estimator: string, fold: int, intercept: double, coefficients: array<double>>>, "
    "meta_intercept double, meta array<double>, B0_ERROR double, B1_ERROR double, MAX double"
)


def read_stacks(spark: SparkSession, path: str) -> dict:
    """By target: (model, predictors, knots, calibration) of the stacks stored in ``path``, one row each."""
    stored = {}
    for r in spark.read.schema(STACK_SCHEMA).parquet(path).collect():
        copies: dict = {}
        for c in r["base"]:
            copies.setdefault(c["estimator"], []).append(tr.Linear(c["intercept"], tuple(c["coefficients"])))
        model = tr.Stack(copies, tr.Linear(r["meta_intercept"], tuple(r["meta"]))).combined()
        cal = sc.Calibration(r["target"], None, r["MAX"], None, r["B0_ERROR"], r["B1_ERROR"])
        stored[r["target"]] = model, r["predictors"], r["knots"], cal
    return stored


def apply_stacks(df: DataFrame, stacks: dict, key: str) -> DataFrame:
    """``ID, MODEL_NAME, PRED`` of every row and target without a null predictor.

    Predictions are calibrated, replaced by the observed value if negative, and
    capped as those of the published linear models are.  Every row is spread
    over the targets where it lies; nothing is shuffled.
    """
    number = lambda n: F.nanvl(F.col(f"`{n}`").cast("double"), F.lit(None).cast("double"))
    inputs = F.array(*[
        F.struct(F.lit(t).alias("MODEL_NAME"), F.array(*map(number, names)).alias("x"), number(t).alias("observed"))
        for t, (_, names, _, _) in sorted(stacks.items())])
    rows = df.select(F.col(key).alias("ID"), F.inline(inputs)).filter(F.forall("x", lambda v: v.isNotNull()))
    raw = _with_model(tr.with_bends(rows, {t: knots for t, (_, _, knots, _) in stacks.items()}), {t: s[0] for t, s in stacks.items()})
    cals = [(t, c.b0_error, c.b1_error, sc.value_cap(c, t)) for t, (_, _, _, c) in stacks.items()]
    table = df.sparkSession.createDataFrame(cals, "MODEL_NAME string, b0 double, b1 double, cap double")
    fixed = raw.join(F.broadcast(table), "MODEL_NAME").withColumn("p", F.col("b0") + (1 + F.col("b1")) * F.col("PRED"))
    value = F.when(F.col("p") < 0, F.col("observed")).otherwise(F.col("p"))
    return fixed.withColumn("value", value).select("ID", "MODEL_NAME", F.when(F.col("value") > F.col("cap"), F.col("cap")).otherwise(F.col("value")).alias("PRED"))


def train_and_map_targets(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Fit a stack per target on the field plots and predict every hex with it.

    Predictors are those chosen for scoring that plots and hexes both have.
    The stacks are stored with predictors and calibration under ``out_path``,
    and the stored ones are applied.  Returns ``KIND, ID, MODEL_NAME, PRED``:
    'hex' rows for the hexes and 'test' rows for the plots that no fit has seen.
    """
    plots = read_table(spark, root, "field_plots")
    features = fe.scoring_features(read_table(spark, root, "hex_metrics"), read_table(spark, root, "hex_covariates"))
    shared = set.intersection(*({f.name for f in d.schema.fields if isinstance(f.dataType, NumericType)} for d in (plots, features)))
    chosen = fe.select_predictors(read_table(spark, root, "predictor_sheet")).filter(
        (F.col("mode") == "score") & F.col("varName").isin(*shared) & F.col("target").isin(*(f"PLOT_{t}" for t in HEX_TARGETS)))
    preds: dict = {}
    for r in sorted(chosen.collect()):
        preds.setdefault(r["target"].removeprefix("PLOT_"), []).append(r["varName"])

    labelled = tr.long_plots(plots, preds)
    path = run_dir(spark, "plot_split")
    tr.stratified_split(tr.quantile_bins(labelled), seed=SPLIT_SEED).write.parquet(path)
    every = spark.read.parquet(path)
    most = {r["MODEL_NAME"]: r["most"] for r in every.groupBy("MODEL_NAME").agg(F.max("y").alias("most")).collect()}
    split, bends = _bent(every.filter("complete"))
    _, _, stats = _fold_stats(split)

    rows = []
    for t, folds in sorted(stats.items()):
        train = {k: m for k, m in folds.items() if k >= 0}
        stack = tr.fit_stack(train)
        base = [(n, k, f.b0, list(f.b)) for n, fits in stack.copies.items() for k, f in enumerate(fits)]
        line = tr.residual_line(stack.combined(), sum(train.values()))
        rows.append((t, preds[t], bends[t], base, stack.meta.b0, list(stack.meta.b), *line, most[t]))
    path = out_path or run_dir(spark, "stacks")
    spark.createDataFrame(rows, STACK_SCHEMA).write.parquet(path)

    stacks = read_stacks(spark, path)
    unseen = every.filter(F.col("SPLIT") == "test").select(F.col("PLOT_ID").alias("ID"), "MODEL_NAME")
    tested = apply_stacks(plots, stacks, "PLOT_ID").join(unseen, ["ID", "MODEL_NAME"], "left_semi")
    mapped = apply_stacks(features, stacks, "HEXID").withColumn("KIND", F.lit("hex"))
    return mapped.unionByName(tested.withColumn("KIND", F.lit("test"))).select("KIND", "ID", "MODEL_NAME", "PRED")


def _labels_sql() -> str:
    return "WITH l AS (" + " UNION ALL ".join(
        f"SELECT PLOT_ID, '{t}' AS MODEL_NAME, PLOT_{t} AS y, {t} AS obs FROM field_plots WHERE PLOT_{t} IS NOT NULL"
        for t in HEX_TARGETS
    ) + ")\n"


TARGET_PROFILE_SQL = _labels_sql() + """
SELECT MODEL_NAME, count(*) AS N, quantile_cont(y, 0.95) AS Q95, max(y) AS MAX,
  ceil(greatest(max(y), coalesce(max(obs), max(y))) / 10) * 10 AS AXIS_MAX,
  CASE WHEN sum(obs * obs) <> 0 THEN sum(y * obs) / sum(obs * obs) END AS B1
FROM l GROUP BY MODEL_NAME
"""

QUANTILE_BINS_SQL = _labels_sql() + """
, e AS (
  SELECT MODEL_NAME, list_sort(list_distinct(quantile_cont(y, [0, 0.2, 0.4, 0.6, 0.8, 1]))) AS edges
  FROM l GROUP BY MODEL_NAME
)
SELECT PLOT_ID, MODEL_NAME,
  CAST(greatest(len(list_filter(edges, lambda v: v < y)) - 1, 0) AS INTEGER) AS BIN
FROM l JOIN e USING (MODEL_NAME)
"""
