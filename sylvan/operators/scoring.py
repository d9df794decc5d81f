"""Scoring with published linear models.

A model is a list of ``(term, coefficient)`` with an ``(intercept)`` term; the
coefficient and calibration tables are small and fixed, so they are read to the
driver once (after a size check) and turned into Column arithmetic.  Scoring
all targets is then a single projection over the feature table: no Python
worker, no shuffle.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

log = logging.getLogger(__name__)

INTERCEPT = "(intercept)"
MAX_MODEL_ROWS = 100_000


@dataclass(frozen=True)
class LinearModel:
    target: str
    intercept: float
    terms: tuple  # ((column, coefficient), ...)


@dataclass(frozen=True)
class Calibration:
    name: str
    q95: float
    max: float
    b1: float
    b0_error: float
    b1_error: float


def _bounded_collect(df: DataFrame, limit: int = MAX_MODEL_ROWS):
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"model table has more than {limit} rows; it is not a model parameter table")
    return rows


def load_models(terms: DataFrame) -> dict[str, LinearModel]:
    """Linear models by target from ``target, term, coefficient`` rows."""
    rows = _bounded_collect(terms.select("target", "term", "coefficient").distinct())
    by_target: dict[str, dict] = {}
    for r in rows:
        by_target.setdefault(r["target"], {})[r["term"]] = float(r["coefficient"])
    models = {}
    for t, coefs in by_target.items():
        intercept = coefs.pop(INTERCEPT, 0.0)
        models[t] = LinearModel(t, intercept, tuple(sorted(coefs.items())))
    return models


def load_calibrations(calibration: DataFrame) -> dict[str, Calibration]:
    rows = _bounded_collect(calibration)
    return {
        r["MODEL_NAME"]: Calibration(
            r["MODEL_NAME"], r["Q95"], r["MAX"], r["B1"], r["B0_ERROR"], r["B1_ERROR"]
        )
        for r in rows
    }


def linear_prediction(model: LinearModel, columns) -> Column | None:
    """``intercept + sum(coefficient * column)``; NULL if any input is NULL or
    NaN.  None when a term names a column that does not exist."""
    cols = set(columns)
    if any(c not in cols for c, _ in model.terms):
        return None
    expr = F.lit(model.intercept)
    for c, coef in model.terms:
        v = F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double"))
        expr = expr + F.lit(coef) * v
    return expr


def calibrate_and_cap(raw: Column, observed: Column, cal: Calibration, target: str,
                      con_factor: float = 1.2, other_factor: float = 2.0) -> Column:
    """``p = b0 + b1*y + y``; negative ``p`` falls back to the observed value;
    then capped at ``1.2*MAX`` for names containing upper-case ``CON``, else
    ``2*MAX``.  A NULL stays NULL (a cap is not a value)."""
    p = _observed_if_negative(_calibrated(raw, cal), observed)
    cap = F.lit(value_cap(cal, target, con_factor, other_factor))
    return F.when(p > cap, cap).otherwise(p)


def _calibrated(raw: Column, cal: Calibration) -> Column:
    return F.lit(cal.b0_error) + F.lit(cal.b1_error) * raw + raw


def _observed_if_negative(p: Column, observed: Column) -> Column:
    return F.when(p < 0, observed).otherwise(p)


def value_cap(cal: Calibration, target: str, con_factor: float = 1.2, other_factor: float = 2.0) -> float:
    """The largest value a prediction of ``target`` may take."""
    return (con_factor if "CON" in target else other_factor) * cal.max


def skip_reason(name: str, models: dict, calibrations: dict, numeric: set) -> str | None:
    """Why the model ``name`` cannot score features whose numeric columns are ``numeric``; None if it can."""
    if name not in calibrations:
        return "missing calibration"
    if name not in models:
        return "missing model terms"
    missing = {name, *(c for c, _ in models[name].terms)} - numeric
    return f"missing column {min(missing)}" if missing else None


def scoring_report(features: DataFrame, models: dict, calibrations: dict) -> DataFrame:
    """One row per published model: whether it scores, why not, and what became of its predictions.

    A scored model counts the hexes with a prediction and without one, those
    whose negative value gave way to the observed one, and those cut to the
    cap.  All models are counted in one aggregation of the features.
    """
    numeric = {f.name for f in features.schema.fields if isinstance(f.dataType, NumericType)}
    rows, counts = [], []
    for i, name in enumerate(sorted({*models, *calibrations} - {None})):
        reason = skip_reason(name, models, calibrations, numeric)
        found = [F.lit(None).cast("long")] * 4
        if reason is None:
            p = _calibrated(linear_prediction(models[name], features.columns), calibrations[name])
            value = _observed_if_negative(p, F.col(f"`{name}`"))
            tests = [value.isNotNull(), value.isNull(), p < 0, value > F.lit(value_cap(calibrations[name], name))]
            counts += [F.count_if(t).alias(f"n{i}_{j}") for j, t in enumerate(tests)]
            found = [F.col(f"n{i}_{j}") for j in range(4)]
        rows.append(F.struct(
            F.lit(name).alias("MODEL_NAME"), F.lit("skipped" if reason else "scored").alias("STATUS"),
            F.lit(reason).cast("string").alias("REASON"),
            *[c.alias(n) for c, n in zip(found, ("N_PREDICTED", "N_NULL", "N_OBSERVED", "N_CAPPED"))]))
    if not rows:
        return features.sparkSession.createDataFrame([], (
            "MODEL_NAME string, STATUS string, REASON string, N_PREDICTED long, N_NULL long, N_OBSERVED long, N_CAPPED long"))
    return features.agg(F.count(F.lit(1)).alias("hexes"), *counts).select(F.inline(F.array(*rows)))


def score_targets(features: DataFrame, models: dict, calibrations: dict, targets, keys=("HEXID", "GRID")):
    """One projection with ``PRED_<target>`` for every target.

    Returns the scored frame (hexes with at least one prediction) and the list of
    ``(target, reason)`` for skipped targets, whose columns are NULL.
    """
    skipped = []
    preds = {}
    for t in targets:
        if t not in models:
            skipped.append((t, "missing model terms"))
            continue
        if t not in calibrations:
            skipped.append((t, "missing calibration"))
            continue
        raw = linear_prediction(models[t], features.columns)
        if raw is None:
            missing = [c for c, _ in models[t].terms if c not in features.columns]
            skipped.append((t, "missing column " + ",".join(missing)))
            continue
        observed = F.col(f"`{t}`") if t in features.columns else F.lit(None).cast("double")
        preds[t] = calibrate_and_cap(raw, observed, calibrations[t], t)
    for t, why in skipped:
        log.warning("target %s not scored: %s", t, why)
    out = features.select(
        *[F.col(k) for k in keys],
        *[(preds[t] if t in preds else F.lit(None).cast("double")).alias(f"PRED_{t}") for t in targets],
    )
    any_pred = F.lit(False)
    for t in preds:
        any_pred = any_pred | F.col(f"PRED_{t}").isNotNull()
    return out.filter(any_pred), skipped


def score_plots(plots: DataFrame, models: dict, calibrations: dict, id_col: str = "PLOT_ID") -> DataFrame:
    """Raw and residual-calibrated predictions of every published model for every
    plot, in long form ``PLOT_ID, MODEL_NAME, ACTUAL, PRED, ADJ``."""
    rows = []
    null = F.lit(None).cast("double")
    for t in sorted(models):
        if t not in calibrations:
            continue
        cal = calibrations[t]
        raw = linear_prediction(models[t], plots.columns)
        pred = raw if raw is not None else null
        actual = F.col(f"PLOT_{t}").cast("double") if f"PLOT_{t}" in plots.columns else null
        adj = F.lit(cal.b0_error) + (F.lit(1.0) + F.lit(cal.b1_error)) * pred
        rows.append(F.struct(F.lit(t).alias("MODEL_NAME"), actual.alias("ACTUAL"), pred.alias("PRED"), adj.alias("ADJ")))
    if not rows:
        return plots.sparkSession.createDataFrame(
            [], "PLOT_ID string, MODEL_NAME string, ACTUAL double, PRED double, ADJ double"
        )
    return plots.select(F.col(id_col).alias("PLOT_ID"), F.inline(F.array(*rows)))


def residual_calibration(scored: DataFrame) -> DataFrame:
    """OLS line of ``ACTUAL - PRED`` on ``PRED`` per model."""
    ok = scored.filter(F.col("ACTUAL").isNotNull() & F.col("PRED").isNotNull())
    resid = F.col("ACTUAL") - F.col("PRED")
    agg = ok.groupBy("MODEL_NAME").agg(
        F.count(F.lit(1)).alias("N"),
        F.var_pop("PRED").alias("_v"),
        F.covar_pop(resid, F.col("PRED")).alias("_c"),
        F.avg(resid).alias("_my"),
        F.avg("PRED").alias("_mx"),
    )
    slope = F.when((F.col("N") >= 2) & (F.col("_v") > 0), F.col("_c") / F.col("_v"))
    return agg.select(
        "MODEL_NAME",
        "N",
        (F.col("_my") - slope * F.col("_mx")).alias("B0_ERROR"),
        slope.alias("B1_ERROR"),
    )


def error_report(scored: DataFrame) -> DataFrame:
    """RMSE and RMSE percent of raw and calibrated predictions per model.

    The percentage divides by the mean ACTUAL over all plots with an ACTUAL.
    """
    both = F.col("ACTUAL").isNotNull() & F.col("PRED").isNotNull()
    e = F.when(both, F.col("ACTUAL") - F.col("PRED"))
    ea = F.when(both & F.col("ADJ").isNotNull(), F.col("ACTUAL") - F.col("ADJ"))
    agg = scored.groupBy("MODEL_NAME").agg(
        F.count(e).alias("N"),
        F.sqrt(F.avg(e * e)).alias("RMSE"),
        F.sqrt(F.avg(ea * ea)).alias("RMSE_ADJ"),
        F.avg("ACTUAL").alias("_mean"),
    )
    pct = lambda c: F.when(F.col("_mean") != 0, F.col(c) / F.col("_mean") * F.lit(100.0))
    return agg.select(
        "MODEL_NAME", "N", "RMSE", pct("RMSE").alias("RMSE_PCT"), "RMSE_ADJ", pct("RMSE_ADJ").alias("RMSE_ADJ_PCT")
    )


def feature_importance(terms: DataFrame) -> DataFrame:
    """Non-zero terms per model by descending absolute coefficient; top 5 flagged."""
    from pyspark.sql import Window

    t = terms.select("target", "term", "coefficient").distinct()
    t = t.filter((F.col("term") != INTERCEPT) & (F.col("coefficient") != 0))
    w = Window.partitionBy("target").orderBy(F.col("IMPORTANCE").desc(), F.col("term").asc())
    return (
        t.select("target", "term", F.abs("coefficient").alias("IMPORTANCE"))
        .withColumn("RANK", F.row_number().over(w).cast("int"))
        .withColumn("TOP5", F.col("RANK") <= 5)
    )
