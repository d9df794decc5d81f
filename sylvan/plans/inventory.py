"""Inventory jobs: from compiled metrics, predictions and tree summaries to one
inventory row per hex, then reconciliation to the chosen tree lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.functions.columns import rnd
from sylvan.operators import composition, inventory as inv, treelist as tl, trees as tr
from sylvan.operators import features as fe
from sylvan.operators import scoring as sc
from sylvan.plans.treelists import metrics_by_group
from sylvan.settings import HEX_TARGETS, SPECIES_ORDER
from sylvan.sources.tables import TREE_MEASURES, clean_trees, read_table, stored_by_hex, tasks_for, tidy_trees, unique_trees

COMPILED_STEMS = ("GVPH", "MVPH", "NMVPH", "BPH", "MBPH", "SPH", "MSPH", "MTPM")


def group_summary(trees: DataFrame) -> DataFrame:
    """Per hex and live group with trees: the group's top height and mean loss factor."""
    expanded = tr.expand_trees(trees)
    tops = tr.top_height(trees).filter(F.col("grp").isin("con", "dec"))
    dwb = tr.mean_loss_factor(expanded).select("HEXID", "grp", "DWB_FACTOR")
    return tops.select("HEXID", "GRID", "grp", "TOP_HEIGHT").join(dwb, ["HEXID", "grp"], "left").fillna(
        0.0, subset=["DWB_FACTOR"]
    )


def total_summary(trees: DataFrame) -> DataFrame:
    """Per hex with trees carrying volume: top height, maximum height and
    species percentages with the leading species and stand type."""
    expanded = tr.expand_trees(trees)
    counted = tr.stem_counts(expanded).select("HEXID")
    shares = tr.species_cover_share(trees).join(counted, "HEXID", "left_semi")
    pcts = composition.species_percentages(shares)
    pcts = pcts.withColumn("STAND_TYPE", composition.stand_type_column())
    heights = tr.height_stats(expanded).select("HEXID", "MaxHt")
    top = tr.top_height(trees, by_group=False).select("HEXID", "TOP_HEIGHT")
    return pcts.join(heights, "HEXID", "left").join(top, "HEXID", "left").withColumn("in_summary", F.lit(True))


def group_estimates(spark: SparkSession, root: str, trees: DataFrame, metrics: DataFrame):
    """Long table of chosen, repaired and rounded estimates per hex and group."""
    features = fe.scoring_features(metrics, read_table(spark, root, "hex_covariates"))
    models = sc.load_models(read_table(spark, root, "model_terms"))
    cals = sc.load_calibrations(read_table(spark, root, "model_calibration"))
    scored, _ = sc.score_targets(features, models, cals, HEX_TARGETS)
    inputs = inv.assemble_group_inputs(
        group_summary(trees), inv.predictions_by_group(scored), metrics_by_group(metrics, COMPILED_STEMS)
    )
    return inputs, inv.finalize_group_attributes(inv.enforce_consistency(inv.select_estimates(inputs)))


def inventory_tables(spark: SparkSession, root: str) -> dict:
    """The inventory and its parts: ``long`` (hex x group estimates), ``wide`` (one
    row per hex of the hex layer) and ``dead`` (the dead side table)."""
    raw = read_table(spark, root, "tree_records")
    tasks = tasks_for(raw, read_table(spark, root, "listed_trees"))
    used = [c for c in ("tree_id", "GRID", "HEXID", "SPECIES", *TREE_MEASURES) if c in raw.columns]
    unique = stored_by_hex(unique_trees(raw.select(*used), tasks), "trees", tasks)
    trees = tidy_trees(unique)
    metrics = read_table(spark, root, "hex_metrics")
    hexes = read_table(spark, root, "hex_cells").select("HEXID", "GRID")
    inputs, long = group_estimates(spark, root, trees, metrics)
    groups = hexes.select("HEXID", F.explode(F.array(F.lit("con"), F.lit("dec"))).alias("grp"))
    # The long group table feeds the wide layout, the dead component and the
    # tree-list reconciliation; it is materialised once in the shared folder.
    long_all = stored_by_hex(
        inv.finalize_group_attributes(groups.join(long.drop("GRID"), ["HEXID", "grp"], "left")), "groups", tasks
    )
    wide = inv.widen_groups(long_all)
    totals = stored_by_hex(total_summary(trees), "totals", tasks)
    observed_dead = metrics.select("HEXID", "BPHD", "SPHD", "GVPHD")
    live = wide.select(
        "HEXID",
        (F.col("CON_BA_HA") + F.col("DEC_BA_HA")).alias("BA"),
        (F.col("CON_SPH_GT_5m") + F.col("DEC_SPH_GT_5m")).alias("SPH"),
        (F.col("CON_GVOL_PRED_HA") + F.col("DEC_GVOL_PRED_HA")).alias("VOL"),
    ).join(observed_dead, "HEXID", "left")
    dead = inv.dead_component(totals.select("HEXID", "dp_pct", "sn_pct"), live)
    out = (
        hexes.join(wide, "HEXID", "left")
        .join(totals, "HEXID", "left")
        .join(dead, "HEXID", "left")
        .fillna(False, subset=["in_summary"])
    )
    out = stored_by_hex(inv.default_composition(inv.stand_totals(out)), "inventory", tasks)
    dead = dead.join(
        wide.select("HEXID", "CON_SPH_GT_5m", "DEC_SPH_GT_5m", "CON_BA_HA", "DEC_BA_HA"), "HEXID", "left"
    )
    return {"long": long_all, "inputs": inputs, "wide": out, "dead": dead, "unique": unique, "trees": trees, "tasks": tasks}


INVENTORY_COLUMNS = (
    ["HEXID", "GRID"]
    + [f"{p}{c}" for p in ("CON_", "DEC_") for c in inv.GROUP_ATTRIBUTES]
    + [f"{sp}_pct" for sp in SPECIES_ORDER]
    + ["LEADING_SPP", "STAND_TYPE", "Con_u_Dec"]
    + list(inv.TOTAL_COLUMNS)
    + ["TOP_HEIGHT", "MAX_HT_ITI", "DEAD_BA", "DEAD_SPH", "DEAD_VOL"]
)


def build_hex_inventory(spark: SparkSession, root: str) -> DataFrame:
    return inventory_tables(spark, root)["wide"].select(*INVENTORY_COLUMNS)


def assemble_group_inputs(spark: SparkSession, root: str) -> DataFrame:
    trees = clean_trees(read_table(spark, root, "tree_records"))
    inputs, _ = group_estimates(spark, root, trees, read_table(spark, root, "hex_metrics"))
    return inputs


def select_estimates(spark: SparkSession, root: str) -> DataFrame:
    trees = clean_trees(read_table(spark, root, "tree_records"))
    inputs, _ = group_estimates(spark, root, trees, read_table(spark, root, "hex_metrics"))
    est = inv.select_estimates(inputs)
    return est.select(
        "HEXID", "grp", "is_model", "is_merch", "is_plausible", "gross", "density", "stems", "ba",
        "mvol", "nvol", "mdens", "mstems", "mba", "spm3",
    )


def stand_totals(spark: SparkSession, root: str) -> DataFrame:
    w = inventory_tables(spark, root)["wide"]
    return w.select("HEXID", *inv.TOTAL_COLUMNS, "TOP_HEIGHT", "MAX_HT_ITI")


def enforce_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Predicted totals repaired against their predicted merchantable part."""
    metrics = read_table(spark, root, "hex_metrics")
    features = fe.scoring_features(metrics, read_table(spark, root, "hex_covariates"))
    models = sc.load_models(read_table(spark, root, "model_terms"))
    cals = sc.load_calibrations(read_table(spark, root, "model_calibration"))
    scored, _ = sc.score_targets(features, models, cals, HEX_TARGETS)
    preds = inv.predictions_by_group(scored)
    df = preds.join(metrics_by_group(metrics, COMPILED_STEMS), ["HEXID", "grp"])
    df = df.select(
        "HEXID", "grp", "GVPH", "MVPH", "SPH", "MSPH", "BPH", "MBPH",
        F.col("P_GVOL").alias("gross"), F.col("P_GMVOL").alias("mvol"),
        F.col("P_SPH").alias("density"), F.col("MSPH").alias("mdens"),
        F.col("P_BA").alias("ba"), F.col("P_MBA").alias("mba"),
    ).withColumn("stems", F.lit(None).cast("double"))
    fixed = inv.enforce_consistency(df)
    return fixed.select(
        "HEXID",
        "grp",
        F.col("gross").alias("GVOL_PRED_HA"),
        F.col("density").alias("SPH_GT_5m"),
        rnd(F.col("density") / 25.0).alias("STEM_GT_5m"),
        F.col("ba").alias("BA_HA"),
    )


def finalize_group_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Group attributes from the observed stand-ins of the compiled metrics."""
    metrics = read_table(spark, root, "hex_metrics")
    trees = clean_trees(read_table(spark, root, "tree_records"))
    dwb = tr.mean_loss_factor(tr.expand_trees(trees)).select("HEXID", "grp", "DWB_FACTOR")
    long = metrics_by_group(metrics, COMPILED_STEMS).join(dwb, ["HEXID", "grp"], "left")
    null = F.lit(None).cast("double")
    long = long.fillna(0.0, subset=["DWB_FACTOR"]).withColumns(
        {p: null for p, _ in inv.PRED_MEASURES} | {"TOP_HEIGHT": F.lit(0.0)}
    )
    out = inv.finalize_group_attributes(inv.select_estimates(long))
    return out.select("HEXID", "grp", *inv.GROUP_ATTRIBUTES)


def dead_component(spark: SparkSession, root: str) -> DataFrame:
    from sylvan.plans.trees import percentages_from_trees

    trees = clean_trees(read_table(spark, root, "tree_records"))
    pcts = percentages_from_trees(trees).select("HEXID", "dp_pct", "sn_pct")
    m = read_table(spark, root, "hex_metrics")
    live = m.select(
        "HEXID",
        (rnd(F.col("BPH_con"), 3) + rnd(F.col("BPH_dec"), 3)).alias("BA"),
        (rnd(F.col("SPH_con")) + rnd(F.col("SPH_dec"))).alias("SPH"),
        (rnd(F.col("GVPH_con"), 3) + rnd(F.col("GVPH_dec"), 3)).alias("VOL"),
        "BPHD", "SPHD", "GVPHD",
    )
    return inv.dead_component(pcts, live)


# ---------------------------------------------------------------- tree lists


def reconcile_tables(spark: SparkSession, root: str) -> dict:
    """Inventory reconciled to the chosen tree lists (rule set G)."""
    parts = inventory_tables(spark, root)
    long, wide, tasks = parts["long"], parts["wide"], parts["tasks"]
    # A union does not keep buckets: read as plain files, the trees are spread by hex like the listed ones.
    unique = spark.read.schema(parts["unique"].schema).parquet(*parts["unique"].inputFiles())
    observed = tl.group_trees(unique.repartition(tasks, "HEXID"))
    chosen = tl.choose_treelist(observed, read_table(spark, root, "listed_trees"), tasks=tasks)
    classes = stored_by_hex(chosen, "classes", tasks)
    live = tl.live_stem_density(classes)
    inputs = long.select(
        "HEXID", "grp", "MERCH_SPH", F.col("SPH_GT_5m").alias("SPH"),
        F.col("GMVOL_PRED_HA").alias("GMVOL"), F.col("BA_HA").alias("BA"),
    )
    stems = tl.reconcile_stems(live, inputs)
    upd = stems.select(
        "HEXID", "grp",
        *[F.col(c).alias(f"new_{c}") for c in ("SPH_GT_5m", "STEM_GT_5m", "MERCH_SPH", "MERCH_STEM", "NET_VOL_TREE", "STEM_PER_M3", "QMD")],
    ).withColumn("_listed", F.lit(True))
    long2 = long.join(upd, ["HEXID", "grp"], "left")
    changes = {}
    for c in ("SPH_GT_5m", "STEM_GT_5m", "MERCH_SPH", "QMD"):
        changes[c] = F.when(F.col("_listed"), F.col(f"new_{c}")).otherwise(F.col(c))
    # A list denser than the merchantable density leaves the merchantable stems alone.
    reset = F.col("_listed") & (F.col("MERCH_SPH") > 0) & (F.col("new_SPH_GT_5m") <= F.col("MERCH_SPH"))
    changes["MERCH_STEM"] = F.when(reset, F.col("new_MERCH_STEM")).otherwise(F.col("MERCH_STEM"))
    changes["ZERO_DIVISOR"] = F.concat_ws(
        ", ",
        F.when(F.col("zero_divisor"), "merchantable volume"),
        F.when(reset & (F.col("SPH_GT_5m") == 0), "density before the tree list"),
        F.when((F.col("BA_HA") > 0) & (F.when(F.col("_listed"), F.col("new_SPH_GT_5m")).otherwise(F.col("SPH_GT_5m")) == 0), "density"),
    )
    for c in ("NET_VOL_TREE", "STEM_PER_M3"):
        changes[c] = F.coalesce(F.col(f"new_{c}"), F.col(c))
    long2 = long2.withColumns(changes)
    scaled = stored_by_hex(tl.rescale_diameters(classes, long.select("HEXID", "grp", "BA_HA")), "scaled", tasks)
    lorey = tl.group_lorey_height(scaled)
    long2 = long2.join(lorey.select("HEXID", "grp", "AV_DIAM", "LOREY_HT"), ["HEXID", "grp"], "left").fillna(
        0.0, subset=["AV_DIAM", "LOREY_HT"]
    )
    attrs = list(inv.GROUP_ATTRIBUTES) + ["AV_DIAM", "LOREY_HT", "ZERO_DIVISOR"]
    new_wide = inv.widen_groups(long2, attrs)
    base = wide.drop(*[c for c in new_wide.columns if c != "HEXID"])
    out = inv.refresh_totals(base.join(new_wide, "HEXID", "left"))
    stand = tl.stand_lorey_height(lorey, out.select("HEXID", "TOTAL_SPH_GT_5m"))
    out = out.join(stand.select("HEXID", "LOREY_HT"), "HEXID", "left")
    wide_classes = tl.pivot_height_classes(scaled)
    return {"before": long, "wide": out, "classes": wide_classes, "scaled": scaled, "lorey": lorey, "stand": stand,
            "chosen": classes, "observed": observed, "trees": parts["trees"]}


RECONCILED_COLUMNS = (
    ["HEXID", "GRID"]
    + [f"{p}{c}" for p in ("CON_", "DEC_") for c in list(inv.GROUP_ATTRIBUTES) + ["AV_DIAM", "LOREY_HT"]]
    + [f"{sp}_pct" for sp in SPECIES_ORDER]
    + ["LEADING_SPP", "STAND_TYPE", "Con_u_Dec"]
    + list(inv.TOTAL_COLUMNS)
    + ["TOP_HEIGHT", "MAX_HT_ITI", "LOREY_HT"]
)


def reconcile_treelists(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled inventory with the 138 height-class columns appended."""
    t = reconcile_tables(spark, root)
    wide = t["wide"].select(*RECONCILED_COLUMNS)
    return wide.join(t["classes"], "HEXID", "left")


def refresh_totals(spark: SparkSession, root: str) -> DataFrame:
    w = reconcile_tables(spark, root)["wide"]
    return w.select("HEXID", "TOTAL_SPH_GT_5m", "TOTAL_STEM_GT_5m", "TOTAL_MERCH_SPH", "TOTAL_MERCH_STEM")


def stand_lorey_height(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_tables(spark, root)["stand"]


def _dead_component_sql() -> str:
    from sylvan.plans.trees import _percentages_ctes

    return _percentages_ctes() + """
, live AS (
  SELECT HEXID, round_even((BPH_con) * 1000, 0) / 1000 + round_even((BPH_dec) * 1000, 0) / 1000 AS BA,
    round_even(SPH_con, 0) + round_even(SPH_dec, 0) AS SPH,
    round_even((GVPH_con) * 1000, 0) / 1000 + round_even((GVPH_dec) * 1000, 0) / 1000 AS VOL, BPHD, SPHD, GVPHD
  FROM hex_metrics
), j AS (SELECT live.*, dp_pct + sn_pct AS d FROM pct JOIN live USING (HEXID))
SELECT HEXID,
  CASE WHEN d > 50 THEN BPHD WHEN d > 0 THEN BA / (100 - d) * d ELSE 0 END AS DEAD_BA,
  CASE WHEN d > 50 THEN SPHD WHEN d > 0 THEN SPH / (100 - d) * d ELSE 0 END AS DEAD_SPH,
  CASE WHEN d > 50 THEN GVPHD WHEN d > 0 THEN VOL / (100 - d) * d ELSE 0 END AS DEAD_VOL
FROM j
"""


DEAD_COMPONENT_SQL = _dead_component_sql()


def _finalize_group_attributes_sql() -> str:
    from sylvan.plans.trees import MEAN_LOSS_FACTOR_SQL

    body = MEAN_LOSS_FACTOR_SQL.split("SELECT HEXID, h.GRID, h.grp")[0]
    return body + """
, mlf AS (
  SELECT HEXID, h.grp, CASE WHEN tm = 1 THEN m ELSE a END AS DWB_FACTOR
  FROM h JOIN tile USING (GRID, grp)
), g AS (
  SELECT HEXID, 'con' AS grp, nTrees_con AS n, GVPH_con AS GVPH, SPH_con AS SPH, BPH_con AS BPH, MVPH_con AS MVPH,
    NMVPH_con AS NMVPH, MSPH_con AS MSPH, MBPH_con AS MBPH FROM hex_metrics
  UNION ALL
  SELECT HEXID, 'dec', nTrees_dec, GVPH_dec, SPH_dec, BPH_dec, MVPH_dec, NMVPH_dec, MSPH_dec, MBPH_dec FROM hex_metrics
), v AS (
  SELECT g.HEXID, g.grp, n, least(GVPH, 850) AS G, SPH AS S, least(BPH, 85) AS B, least(MVPH, 800) AS M,
    least(NMVPH, 750) AS NET, MSPH AS D, least(MBPH, 80) AS MB,
    CASE WHEN least(MVPH, 800) = 0 THEN 0 ELSE greatest(MSPH / least(MVPH, 800), 0.2) END AS P,
    coalesce(mlf.DWB_FACTOR, 0) AS DWB
  FROM g LEFT JOIN mlf ON mlf.HEXID = g.HEXID AND mlf.grp = g.grp
)
SELECT HEXID, grp,
  CASE WHEN n > 0 THEN round_even((G) * 1000, 0) / 1000 ELSE 0 END AS GVOL_PRED_HA,
  CASE WHEN n > 0 THEN round_even((M) * 1000, 0) / 1000 ELSE 0 END AS GMVOL_PRED_HA,
  CASE WHEN n > 0 THEN round_even((NET) * 1000, 0) / 1000 ELSE 0 END AS NMVOL_PRED_HA,
  CASE WHEN n > 0 THEN round_even((B) * 1000, 0) / 1000 ELSE 0 END AS BA_HA,
  CASE WHEN n > 0 THEN round_even((DWB) * 1000, 0) / 1000 ELSE 0 END AS DWB_FACTOR,
  CASE WHEN n > 0 THEN CAST(n AS DOUBLE) ELSE 0 END AS STEM_GT_5m,
  CASE WHEN n > 0 THEN round_even(S, 0) ELSE 0 END AS SPH_GT_5m,
  CASE WHEN n > 0 AND S > 0 THEN round_even(sqrt(B / (0.0000785 * S)) * 100, 0) / 100 ELSE 0 END AS QMD,
  CASE WHEN n > 0 AND D > 0 AND P <> 0 THEN round_even((1 / P) * 1000, 0) / 1000 ELSE 0 END AS NET_VOL_TREE,
  CASE WHEN n > 0 THEN CASE WHEN D > 0 THEN round_even((P) * 100, 0) / 100 ELSE 0 END END AS STEM_PER_M3,
  CASE WHEN n > 0 AND D > 0 THEN round_even((MB) * 1000, 0) / 1000 ELSE 0 END AS MBA_HA,
  CASE WHEN n > 0 AND D > 0 THEN round_even(D / 25, 0) ELSE 0 END AS MERCH_STEM,
  CASE WHEN n > 0 AND D > 0 THEN round_even(D, 0) ELSE 0 END AS MERCH_SPH
FROM v
"""


FINALIZE_GROUP_ATTRIBUTES_SQL = _finalize_group_attributes_sql()
