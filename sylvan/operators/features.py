"""Per-hex feature tables and predictor lists.

The feature table joins compiled metrics to covariates on the hex key; group
aliases make the observed counterpart of each target available under the
target's own name (``CON_BA_HA`` from ``BPH_con``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from sylvan.settings import FEATURE_ALIASES

KEYS = ("HEXID", "GRID")


def join_features(metrics: DataFrame, covariates: DataFrame) -> DataFrame:
    """Inner join on the hex; a column present on both sides is taken from metrics."""
    cov_cols = [c for c in covariates.columns if c not in metrics.columns or c == "HEXID"]
    return metrics.join(covariates.select(*cov_cols), "HEXID", "inner")


def add_group_aliases(df: DataFrame) -> DataFrame:
    """Copy ``<input>_con`` / ``<input>_dec`` to ``CON_<alias>`` / ``DEC_<alias>``."""
    new = {}
    for stem, alias in FEATURE_ALIASES:
        for suffix, prefix in (("_con", "CON_"), ("_dec", "DEC_")):
            if f"{stem}{suffix}" in df.columns:
                new[f"{prefix}{alias}"] = F.col(f"{stem}{suffix}")
    return df.withColumns(new)


def prepare_features(metrics: DataFrame, covariates: DataFrame) -> DataFrame:
    """Numeric per-hex feature table.

    In order: rename ``TPMD`` to ``TPM_D`` and ``GVPHD`` to ``GVPH_D``; drop text
    and category columns except the keys; drop names containing ``class`` or
    ``_pct``; remove spaces from names; add the group aliases.
    """
    df = join_features(metrics, covariates)
    df = df.withColumnsRenamed({k: v for k, v in (("TPMD", "TPM_D"), ("GVPHD", "GVPH_D")) if k in df.columns})
    keep = []
    for f in df.schema.fields:
        if f.name in KEYS:
            keep.append(F.col(f"`{f.name}`"))
            continue
        if not isinstance(f.dataType, NumericType):
            continue
        if "class" in f.name or "_pct" in f.name:
            continue
        keep.append(F.col(f"`{f.name}`").alias(f.name.replace(" ", "")))
    return add_group_aliases(df.select(*keep))


def scoring_features(metrics: DataFrame, covariates: DataFrame) -> DataFrame:
    """Features as the published models read them: the join plus group aliases,
    every column kept under its own name."""
    return add_group_aliases(join_features(metrics, covariates))


def select_predictors(sheet: DataFrame) -> DataFrame:
    """Predictor list per target and mode ('train' or 'score').

    Chosen are ``IO`` exactly ``'X'``.  Training drops ``PLOT*`` names, scoring
    drops ``G_*`` names; both add the observed counterpart (the target without
    its ``PLOT_`` prefix).
    """
    chosen = sheet.filter(F.col("IO") == "X").select("target", "varName").distinct()
    modes = F.explode(F.array(F.lit("train"), F.lit("score"))).alias("mode")
    rows = chosen.select("target", "varName", modes)
    rows = rows.filter(
        ~(((F.col("mode") == "train") & F.col("varName").startswith("PLOT"))
          | ((F.col("mode") == "score") & F.col("varName").startswith("G_")))
    )
    targets = sheet.select("target").distinct().select("target", modes)
    observed = targets.select(
        "target", "mode", F.regexp_replace("target", r"^PLOT_", "").alias("varName")
    )
    return rows.select("target", "mode", "varName").unionByName(observed).distinct()


def null_audit(features: DataFrame, predictors: DataFrame, feature_columns) -> DataFrame:
    """Per tile, target and chosen predictor, how many joined hexes hold NULL/NaN.

    ``predictors`` holds ``target, varName`` (fixed, small).  The audit is one
    aggregation of ``count_if`` per feature column by tile, then a join to the
    predictor list on the column name.
    """
    numeric = [c for c in feature_columns if c not in KEYS]
    kinds = {f.name: f.dataType for f in features.schema.fields}

    def missing(c):
        col = F.col(f"`{c}`")
        if kinds[c].typeName() in ("double", "float"):
            return col.isNull() | F.isnan(col)
        return col.isNull()

    per_tile = features.groupBy("GRID").agg(*[F.count_if(missing(c)).alias(c) for c in numeric])
    long = per_tile.select(
        "GRID",
        F.explode(F.array(*[F.struct(F.lit(c).alias("varName"), F.col(f"`{c}`").alias("N_NULL")) for c in numeric]))
        .alias("e"),
    ).select("GRID", "e.varName", "e.N_NULL")
    return (
        long.join(predictors, "varName")
        .filter(F.col("N_NULL") > 0)
        .select("GRID", "target", "varName", F.col("N_NULL").cast("long").alias("N_NULL"))
    )
