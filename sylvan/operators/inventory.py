"""Inventory rules: choose modelled or observed estimates per hex and live
group, repair inconsistent totals, round and derive group attributes, and build
whole-stand composition, dead share and totals.

All rules are Column expressions over long tables (one row per hex and group)
staged in a few ``withColumns`` steps; the wide ``CON_*`` / ``DEC_*`` layout is
produced once by conditional aggregation on the hex key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylvan.functions.columns import qmd, rnd
from sylvan.settings import RULES, SPECIES_ORDER

GROUP_ATTRIBUTES = (
    "GVOL_PRED_HA",
    "GMVOL_PRED_HA",
    "NMVOL_PRED_HA",
    "BA_HA",
    "DWB_FACTOR",
    "STEM_GT_5m",
    "SPH_GT_5m",
    "QMD",
    "NET_VOL_TREE",
    "STEM_PER_M3",
    "MBA_HA",
    "MERCH_STEM",
    "MERCH_SPH",
)

PRED_MEASURES = (
    ("P_GVOL", "GVOL_PRED_HA"),
    ("P_GMVOL", "GMVOL_PRED_HA"),
    ("P_SPH", "SPH_GT_5m"),
    ("P_BA", "BA_HA"),
    ("P_MBA", "MBA_HA"),
    ("P_SPM3", "STEM_PER_M3"),
)


def _least(a: Column, cap: float) -> Column:
    """``min(a, cap)`` that keeps NULL as NULL."""
    return F.when(a > F.lit(cap), F.lit(cap)).otherwise(a)


def predictions_by_group(scored: DataFrame) -> DataFrame:
    """Scored hexes (``PRED_CON_*``, ``PRED_DEC_*``) in long form by group."""
    def group(g, prefix):
        return F.struct(
            F.lit(g).alias("grp"),
            *[F.col(f"PRED_{prefix}_{m}").alias(p) for p, m in PRED_MEASURES],
        )

    return scored.select("HEXID", F.inline(F.array(group("con", "CON"), group("dec", "DEC"))))


def assemble_group_inputs(group_summary: DataFrame, predictions: DataFrame, compiled: DataFrame,
                          multiplier: int = RULES.multiplier) -> DataFrame:
    """Per live group: the group summary left-joined to predictions and compiled
    metrics, NULLs set to 0, and ``MERCH_TREES = MSPH / 25``.

    ``group_summary`` holds ``HEXID, GRID, grp, TOP_HEIGHT, DWB_FACTOR`` and
    decides which hexes exist; ``predictions`` is long by group
    (:func:`predictions_by_group`); ``compiled`` is long by group with
    ``nTrees_g`` and the per-hectare metrics.
    """
    df = group_summary.join(predictions, ["HEXID", "grp"], "left").join(
        compiled.drop("GRID"), ["HEXID", "grp"], "left"
    )
    numeric = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "long", "integer", "float")]
    df = df.fillna(0, subset=numeric)
    return df.withColumn("MERCH_TREES", F.col("MSPH") / F.lit(float(multiplier)))


ESTIMATES = ("gross", "density", "stems", "ba", "mvol", "nvol", "mdens", "mstems", "mba", "spm3")


def select_estimates(inputs: DataFrame, rules=RULES) -> DataFrame:
    """Modelled or observed estimates through three gates (model, merch, plausible).

    Adds unrounded ``gross, density, stems, ba, mvol, nvol, mdens, mstems, mba,
    spm3`` and the gate flags.  Rows with ``nTrees_g = 0`` get no estimate.
    """
    m = float(rules.multiplier)
    model = (
        (F.col("nTrees_g") > rules.min_trees_model)
        & (F.col("TOP_HEIGHT") >= rules.min_top_height_model)
        & (rnd(F.col("P_SPH") / m) > rules.min_stems_model)
    )
    df = inputs.withColumn("is_model", model).withColumn(
        "is_merch", F.col("is_model") & (F.col("MSPH") / m > rules.min_merch_stems)
    ).withColumn(
        "is_plausible",
        (F.col("P_SPM3") >= rules.stem_per_m3_low)
        & (F.col("P_SPM3") <= rules.stem_per_m3_high)
        & (F.col("P_SPM3") * _least(F.col("P_GMVOL"), rules.cap_merch_volume) <= rules.stem_volume_product_cap),
    )
    full = F.col("is_merch") & F.col("is_plausible")
    mod = F.col("is_model")
    df = df.withColumns(
        {
            "gross": F.when(mod, _least(F.col("P_GVOL"), rules.cap_gross_volume)).otherwise(
                _least(F.col("GVPH"), rules.cap_gross_volume)
            ),
            "density": F.when(mod, _least(F.col("P_SPH"), rules.cap_density)).otherwise(F.col("SPH")),
            "ba": F.when(mod, _least(F.col("P_BA"), rules.cap_basal_area)).otherwise(
                _least(F.col("BPH"), rules.cap_basal_area)
            ),
            "mvol": F.when(full, _least(F.col("P_GMVOL"), rules.cap_merch_volume)).otherwise(
                _least(F.col("MVPH"), rules.cap_merch_volume)
            ),
            "mba": F.when(full, _least(F.col("P_MBA"), rules.cap_merch_basal_area)).otherwise(
                _least(F.col("MBPH"), rules.cap_merch_basal_area)
            ),
        }
    )
    df = df.withColumns(
        {
            "stems": F.when(mod, F.col("density") / m).otherwise(F.col("nTrees_g").cast("double")),
            "nvol": F.when(full, F.col("mvol") * (F.lit(1.0) - F.col("DWB_FACTOR"))).otherwise(
                _least(F.col("NMVPH"), rules.cap_net_volume)
            ),
            "mdens": F.when(full, F.col("P_SPM3") * F.col("mvol"))
            .when(mod, _least(F.col("MSPH"), rules.cap_merch_density))
            .otherwise(F.col("MSPH")),
        }
    )
    return df.withColumns(
        {
            "mstems": F.when(full, F.col("mdens") / m).otherwise(F.col("MSPH") / m),
            "spm3": F.when(full, F.col("P_SPM3")).otherwise(
                F.when(F.col("mvol") != 0, F.greatest(F.col("mdens") / F.col("mvol"), F.lit(rules.min_stem_per_m3)))
                .otherwise(F.lit(0.0))
            ),
        }
    ).withColumns(
        {c: F.when(F.col("nTrees_g") > 0, F.col(c)) for c in ESTIMATES}
        | {"zero_divisor": F.coalesce((F.col("nTrees_g") > 0) & ~full & (F.col("mvol") == 0) & (F.col("mdens") != 0), F.lit(False))}
    )


def repair_total(total: Column, merch: Column, observed_merch: Column, ratio: Column, cap: float, gap: float) -> Column:
    """Rule for a total that came out below its merchantable part.

    When the observed merchantable value is positive and ``merch > total``:
    ``total = min(merch * ratio, cap)``, then if ``total - merch > gap``,
    ``total = min(merch + gap, cap)``.  Otherwise the total is unchanged.
    """
    first = F.least(merch * ratio, F.lit(cap))
    fixed = F.when(first - merch > gap, F.least(merch + F.lit(gap), F.lit(cap))).otherwise(first)
    hit = (observed_merch > 0) & total.isNotNull() & merch.isNotNull() & (merch > total)
    return F.when(hit, fixed).otherwise(total)


def _ratio(num: str, den: str) -> Column:
    return F.when(F.col(den) != 0, F.col(num) / F.col(den))


def enforce_consistency(est: DataFrame, rules=RULES, multiplier: int = RULES.multiplier) -> DataFrame:
    """Repair gross volume, density and basal area below their merchantable part.

    Works on ``gross, mvol, density, mdens, ba, mba`` against the observed
    ``GVPH/MVPH``, ``SPH/MSPH``, ``BPH/MBPH``; stems follow the repaired density.
    """
    m = float(multiplier)
    vol_n, vol_d, vol_cap, vol_gap = rules.repair_volume
    den_n, den_d, den_cap, den_gap = rules.repair_density
    ba_n, ba_d, ba_cap, ba_gap = rules.repair_basal_area
    new_density = repair_total(F.col("density"), F.col("mdens"), F.col(den_d), _ratio(den_n, den_d), den_cap, den_gap)
    density_hit = (F.col(den_d) > 0) & (F.col("mdens") > F.col("density"))
    return est.withColumns(
        {
            "gross": repair_total(F.col("gross"), F.col("mvol"), F.col(vol_d), _ratio(vol_n, vol_d), vol_cap, vol_gap),
            "density_repaired": F.coalesce(density_hit, F.lit(False)),
            "density": new_density,
            "ba": repair_total(F.col("ba"), F.col("mba"), F.col(ba_d), _ratio(ba_n, ba_d), ba_cap, ba_gap),
        }
    ).withColumn(
        "stems", F.when(F.col("density_repaired"), rnd(F.col("density") / m)).otherwise(F.col("stems"))
    ).drop("density_repaired")


def finalize_group_attributes(est: DataFrame) -> DataFrame:
    """The 13 rounded group attributes from unrounded estimates.

    Groups without trees (``nTrees_g = 0`` or no estimate) are 0 everywhere except
    ``STEM_PER_M3``, which stays NULL.
    """
    has_merch = F.col("mdens") > 0
    vals = {
        "GVOL_PRED_HA": rnd(F.col("gross"), 3),
        "GMVOL_PRED_HA": rnd(F.col("mvol"), 3),
        "NMVOL_PRED_HA": rnd(F.col("nvol"), 3),
        "BA_HA": rnd(F.col("ba"), 3),
        "DWB_FACTOR": rnd(F.col("DWB_FACTOR"), 3),
        "STEM_GT_5m": rnd(F.col("stems")),
        "SPH_GT_5m": rnd(F.col("density")),
        "QMD": rnd(qmd(F.col("ba"), F.col("density")), 2),
        "NET_VOL_TREE": F.when(
            has_merch, F.when(F.col("spm3") != 0, rnd(F.lit(1.0) / F.col("spm3"), 3)).otherwise(0.0)
        ).otherwise(0.0),
        "STEM_PER_M3": F.when(has_merch, rnd(F.col("spm3"), 2)).otherwise(0.0),
        "MBA_HA": F.when(has_merch, rnd(F.col("mba"), 3)).otherwise(0.0),
        "MERCH_STEM": F.when(has_merch, rnd(F.col("mstems"))).otherwise(0.0),
        "MERCH_SPH": F.when(has_merch, rnd(F.col("mdens"))).otherwise(0.0),
    }
    treeless = ~(F.coalesce(F.col("nTrees_g"), F.lit(0)) > 0)
    out = {}
    for name, expr in vals.items():
        if name == "STEM_PER_M3":
            out[name] = F.when(treeless, F.lit(None).cast("double")).otherwise(expr.cast("double"))
        else:
            out[name] = F.when(treeless, F.lit(0.0)).otherwise(expr.cast("double"))
    return est.withColumns(out)


def widen_groups(long: DataFrame, columns=GROUP_ATTRIBUTES, key: str = "HEXID") -> DataFrame:
    """``CON_<col>`` and ``DEC_<col>`` from a long table, one aggregation on the key."""
    aggs = []
    for g, prefix in (("con", "CON_"), ("dec", "DEC_")):
        for c in columns:
            aggs.append(F.max(F.when(F.col("grp") == g, F.col(c))).alias(f"{prefix}{c}"))
    return long.groupBy(key).agg(*aggs)


def dead_component(pcts: DataFrame, live: DataFrame) -> DataFrame:
    """Dead basal area, density and volume per hex.

    ``pcts`` holds ``HEXID, dp_pct, sn_pct``; ``live`` holds ``HEXID, BA, SPH,
    VOL`` (the live stand-ins) and the observed ``BPHD, SPHD, GVPHD``.  Mostly
    dead (d > 50) uses the observed values; 0 < d <= 50 scales the live values by
    ``d / (100 - d)``; otherwise 0.
    """
    d = F.coalesce(F.col("dp_pct"), F.lit(0)) + F.coalesce(F.col("sn_pct"), F.lit(0))
    df = pcts.select("HEXID", d.alias("_d")).join(live, "HEXID")

    def dead(live_col, obs_col):
        return (
            F.when(F.col("_d") > 50, F.col(obs_col))
            .when(F.col("_d") > 0, F.col(live_col) / (F.lit(100.0) - F.col("_d")) * F.col("_d"))
            .otherwise(F.lit(0.0))
        )

    return df.select(
        "HEXID",
        dead("BA", "BPHD").alias("DEAD_BA"),
        dead("SPH", "SPHD").alias("DEAD_SPH"),
        dead("VOL", "GVPHD").alias("DEAD_VOL"),
    )


TOTAL_COLUMNS = (
    "TOTAL_GVOL_PRED_HA",
    "TOTAL_GMVOL_PRED_HA",
    "TOTAL_NMVOL_PRED_HA",
    "TOTAL_SPH_GT_5m",
    "TOTAL_STEM_GT_5m",
    "TOTAL_MERCH_STEM",
    "TOTAL_MERCH_SPH",
    "TOTAL_BA_HA",
    "TOTAL_MBA_HA",
)


def stand_totals(wide: DataFrame, multiplier: int = RULES.multiplier) -> DataFrame:
    """Nine stand totals, top height and maximum height, with defaults.

    ``wide`` holds the ``CON_*``/``DEC_*`` attributes, ``DEAD_*`` (NULL for no
    dead row), ``TOP_HEIGHT``, ``MaxHt`` and ``in_summary`` (the hex has trees
    with volume).  Other hexes get zero totals and heights.
    """
    z = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    dv, dba, dsph = z("DEAD_VOL"), z("DEAD_BA"), z("DEAD_SPH")
    vals = {
        "TOTAL_GVOL_PRED_HA": z("CON_GVOL_PRED_HA") + z("DEC_GVOL_PRED_HA") + rnd(dv, 3),
        "TOTAL_GMVOL_PRED_HA": z("CON_GMVOL_PRED_HA") + z("DEC_GMVOL_PRED_HA"),
        "TOTAL_NMVOL_PRED_HA": z("CON_NMVOL_PRED_HA") + z("DEC_NMVOL_PRED_HA"),
        "TOTAL_SPH_GT_5m": z("CON_SPH_GT_5m") + z("DEC_SPH_GT_5m") + rnd(dsph),
        "TOTAL_STEM_GT_5m": z("CON_STEM_GT_5m") + z("DEC_STEM_GT_5m") + F.ceil(dsph / multiplier).cast("double"),
        "TOTAL_MERCH_STEM": z("CON_MERCH_STEM") + z("DEC_MERCH_STEM"),
        "TOTAL_MERCH_SPH": z("CON_MERCH_SPH") + z("DEC_MERCH_SPH"),
        "TOTAL_BA_HA": z("CON_BA_HA") + z("DEC_BA_HA") + rnd(dba, 3),
        "TOTAL_MBA_HA": z("CON_MBA_HA") + z("DEC_MBA_HA"),
        "TOP_HEIGHT": rnd(z("TOP_HEIGHT"), 2),
        "MAX_HT_ITI": rnd(z("MaxHt"), 2),
    }
    inside = F.col("in_summary")
    return wide.withColumns({k: F.when(inside, v).otherwise(F.lit(0.0)) for k, v in vals.items()})


def refresh_totals(wide: DataFrame, multiplier: int = RULES.multiplier) -> DataFrame:
    """Recompute the four stem and density totals after tree-list reconciliation;
    a hex without a dead row counts 0 dead."""
    z = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    dsph = z("DEAD_SPH")
    return wide.withColumns(
        {
            "TOTAL_SPH_GT_5m": z("CON_SPH_GT_5m") + z("DEC_SPH_GT_5m") + rnd(dsph),
            "TOTAL_STEM_GT_5m": z("CON_STEM_GT_5m") + z("DEC_STEM_GT_5m") + F.ceil(dsph / multiplier).cast("double"),
            "TOTAL_MERCH_STEM": z("CON_MERCH_STEM") + z("DEC_MERCH_STEM"),
            "TOTAL_MERCH_SPH": z("CON_MERCH_SPH") + z("DEC_MERCH_SPH"),
        }
    )


def default_composition(wide: DataFrame, species=SPECIES_ORDER) -> DataFrame:
    """Hexes outside the total summary: zero percentages, empty leader and
    ``Con_u_Dec``, NULL stand type."""
    inside = F.col("in_summary")
    cols = {f"{sp}_pct": F.when(inside, F.col(f"{sp}_pct")).otherwise(F.lit(0)) for sp in species}
    cols["LEADING_SPP"] = F.when(inside, F.col("LEADING_SPP")).otherwise(F.lit(""))
    cols["STAND_TYPE"] = F.when(inside, F.col("STAND_TYPE"))
    cols["Con_u_Dec"] = F.when(inside, F.lit(None).cast("string")).otherwise(F.lit(""))
    return wide.withColumns(cols)
