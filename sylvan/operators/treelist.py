"""Tree lists: species groups, height classes, class summaries, the choice
between observed and predicted lists, and reconciliation of the inventory to
the chosen list.

Tables stay long (hex x group x class); :func:`pivot_height_classes` widens
them only at the end.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylvan.functions.columns import clean_double, height_class_index, height_class_label, qmd, rnd
from sylvan.settings import (
    CONIFER,
    DECIDUOUS,
    LIVE_SPECIES,
    RULES,
    height_class_bounds,
    height_class_labels,
    height_class_midpoints,
)
from sylvan.sources.tables import unique_trees


def exact_group(species: Column) -> Column:
    """'con' or 'dec' by exact lower-case code; anything else NULL."""
    return F.when(species.isin(*CONIFER), F.lit("con")).when(species.isin(*DECIDUOUS), F.lit("dec"))


def assign_species_group(raw_trees: DataFrame, tasks: int | None = None) -> DataFrame:
    """Detected conifer and deciduous trees with ``grp`` and upper-case ``SPP``.

    Matching is exact, so upper-case codes, padded codes, dead and unknown codes
    drop out.
    """
    return group_trees(unique_trees(raw_trees, tasks))


def group_trees(trees: DataFrame) -> DataFrame:
    """:func:`assign_species_group` of trees that are there once each."""
    return (
        trees.withColumn("grp", exact_group(F.col("SPECIES")))
        .filter(F.col("grp").isNotNull())
        .select(
            "tree_id",
            "HEXID",
            "GRID",
            "grp",
            F.upper("SPECIES").alias("SPP"),
            clean_double("HEIGHT").alias("HEIGHT"),
            clean_double("DBH").alias("DBH"),
        )
    )


def listed_group_trees(listed: DataFrame) -> DataFrame:
    """Listed trees with a species; ``own`` marks those whose species is exactly a lower-case code of the row's group.

    Identical rows are separate trees and all count.
    """
    return listed.filter(F.col("SPECIES").isNotNull()).select(
        "HEXID",
        "GRID",
        "grp",
        F.upper("SPECIES").alias("SPP"),
        clean_double("HT").alias("HEIGHT"),
        clean_double("DBH").alias("DBH"),
        F.coalesce(exact_group(F.col("SPECIES")) == F.col("grp"), F.lit(False)).alias("own"),
    )


def with_height_class(df: DataFrame, height: str = "HEIGHT") -> DataFrame:
    idx = height_class_index(F.col(height))
    return df.withColumn("CLASS_INDEX", idx).withColumn("ht_bin", height_class_label(F.col("CLASS_INDEX")))


SPECIES_CODES = tuple(sp.upper() for sp in LIVE_SPECIES)


def _count_classes(classed: DataFrame, *keys: str) -> DataFrame:
    """Per key and class: ``count``, the exact sum ``dbh_sum`` and number ``dbh_n`` of known diameters, ``n_<SPP>``.

    A counter for each live species makes one pass over the trees enough.
    """
    return classed.groupBy(*keys, "ht_bin").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(F.col("DBH").cast("decimal(30,15)")).alias("dbh_sum"),
        F.count("DBH").alias("dbh_n"),
        *[F.count_if(F.col("SPP") == sp).alias(f"n_{sp}") for sp in SPECIES_CODES],
    )


def _describe_classes(counted: DataFrame, *keys: str) -> DataFrame:
    """``count``, ``avg_dbh`` and ``sp_proportion`` from :func:`_count_classes`."""
    return counted.withColumn("mix", species_mix(F.col("count"))).select(
        *keys,
        "ht_bin",
        "count",
        # The diameter sum is exact, so the mean does not depend on row order.
        F.when(F.col("dbh_n") > 0, F.col("dbh_sum").cast("double") / F.col("dbh_n")).alias("avg_dbh"),
        mix_label(F.col("mix")).alias("sp_proportion"),
    )


def height_class_summary(trees: DataFrame) -> DataFrame:
    """Per hex, group and class: ``count``, ``avg_dbh`` and ``sp_proportion``."""
    classed = with_height_class(trees).filter(F.col("ht_bin").isNotNull())
    return _describe_classes(_count_classes(classed, "HEXID", "grp"), "HEXID", "grp")


def species_mix(total: Column) -> Column:
    """Every live species with its negative count and rounded share of ``total``,
    by descending count, ties by code; halves round to even."""
    return F.sort_array(F.array(*[
        F.struct(
            (-F.col(f"n_{sp}")).alias("minus_n"),
            F.lit(sp).alias("SPP"),
            F.rint(F.col(f"n_{sp}") / total * F.lit(100.0)).cast("int").alias("share"),
        )
        for sp in SPECIES_CODES
    ]))


def mix_label(mix: Column) -> Column:
    """Label like ``SW67PL33`` from :func:`species_mix`.

    The first species takes what the others leave of 100; species without trees
    are left out, shares of 0 are printed.
    """
    entries = [mix[i] for i in range(len(SPECIES_CODES))]
    first = F.lit(100)
    for e in entries[1:]:
        first = first - e["share"]
    shares = [first, *[e["share"] for e in entries[1:]]]
    return F.concat_ws("", *[F.when(e["minus_n"] < 0, F.concat(e["SPP"], s.cast("string"))) for e, s in zip(entries, shares)])


def choose_treelist(observed: DataFrame, listed: DataFrame, rules=RULES, tasks: int | None = None) -> DataFrame:
    """Pick the observed or the predicted class summary per hex and group.

    ``observed`` is :func:`assign_species_group` output, ``listed`` the raw
    predicted tree lists.  A pair without observed trees is dropped.  The observed
    summary wins when it has at most 5 non-NULL diameters, when the pair's list has
    more than 300 non-NULL species, or when no predicted tree has a class.  With
    the number of ``tasks`` that ``observed`` is spread over by hex, the listed
    trees join them there and all later steps stay in these tasks.
    """
    if tasks:
        listed = listed.repartition(tasks, "HEXID")
    # Both kinds of trees are summarised in one pass.  Those without a class, and
    # listed ones of a species outside their group, only count towards the choice.
    tree = ["HEXID", "grp", "SPP", "HEIGHT", "DBH"]
    both = observed.select(*tree, F.lit("observed").alias("source")).unionByName(
        listed_group_trees(listed).select(*tree, F.when(F.col("own"), "predicted").otherwise("other").alias("source"))
    )
    classes = _count_classes(with_height_class(both), "HEXID", "grp", "source")
    pair = Window.partitionBy("HEXID", "grp")

    def total(of: str, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col(of))).over(pair), F.lit(0))

    is_observed, classed = F.col("source") == "observed", F.col("ht_bin").isNotNull()
    wins = (
        (total("dbh_n", is_observed) <= rules.min_observed_dbh)
        | (total("count", ~is_observed) > rules.max_listed_species)
        | (total("count", (F.col("source") == "predicted") & classed) == 0)
    )
    chosen = (
        classes.withColumn("chosen", F.when(wins, "observed").otherwise("predicted"))
        .withColumn("seen", total("count", is_observed))
        .filter((F.col("seen") > 0) & classed & (F.col("source") == F.col("chosen")))
    )
    return _describe_classes(chosen, "HEXID", "grp", "source")


def live_stem_density(classes: DataFrame, multiplier: int = RULES.multiplier) -> DataFrame:
    """``SPH_LIVE = 25 * sum(count)`` per hex and group."""
    return classes.groupBy("HEXID", "grp").agg(
        (F.sum("count") * F.lit(multiplier)).cast("long").alias("SPH_LIVE")
    )


def _class_ba(dbh: Column, count: Column) -> Column:
    return F.lit(math.pi) * F.pow(F.coalesce(dbh, F.lit(0.0)) / F.lit(200.0), 2) * count


def join_measures(rows: DataFrame, measures: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` (HEXID, grp, ...) with the measures of their group.

    ``measures`` has a row for each hex and group, or one for each hex that holds
    those of its groups as the structs ``con`` and ``dec``.  The latter is joined
    on the hex alone, so that rows stay in the tasks where their hex lies.
    """
    if "grp" in measures.columns:
        return rows.join(measures, ["HEXID", "grp"], how)
    own = F.when(F.col("grp") == "con", F.col("con")).when(F.col("grp") == "dec", F.col("dec"))
    return rows.join(measures, "HEXID", how).withColumn("_own", own).select(*rows.columns, "_own.*")


def rescale_diameters(classes: DataFrame, basal_area: DataFrame, multiplier: int = RULES.multiplier) -> DataFrame:
    """Scale class diameters so the list's basal area matches ``BA_HA``.

    ``basal_area`` holds ``BA_HA`` as in :func:`join_measures`.  The per-group list basal area is
    a window sum over at most 23 classes.
    """
    w = Window.partitionBy("HEXID", "grp")
    df = join_measures(classes, basal_area, "left").withColumn(
        "_L", F.sum(_class_ba(F.col("avg_dbh"), F.col("count"))).over(w) * F.lit(float(multiplier))
    )
    scaled = F.when(
        (F.col("_L") > 0) & F.col("BA_HA").isNotNull(),
        rnd(F.col("avg_dbh") * F.sqrt(F.col("BA_HA") / F.col("_L")), 3),
    ).otherwise(F.col("avg_dbh"))
    return df.withColumn("avg_dbh", scaled).drop("_L", "BA_HA")


def class_midpoint(ht_bin: Column) -> Column:
    labels = height_class_labels()
    mids = height_class_midpoints()
    expr = None
    for lab, mid in zip(labels, mids):
        expr = (F.when(ht_bin == lab, F.lit(mid)) if expr is None else expr.when(ht_bin == lab, F.lit(mid)))
    return expr


def group_lorey_height(classes: DataFrame) -> DataFrame:
    """Count-weighted ``AV_DIAM`` and basal-area-weighted ``LOREY_HT`` per group."""
    b = _class_ba(F.col("avg_dbh"), F.col("count"))
    agg = classes.groupBy("HEXID", "grp").agg(
        # Diameters carry three decimals: their weighted sum is exact in
        # decimal, so the rounded mean does not depend on summation order.
        F.sum(F.col("count") * F.coalesce("avg_dbh", F.lit(0.0)).cast("decimal(30,15)")).cast("double").alias("_dn"),
        F.sum("count").alias("_n"),
        F.sum(class_midpoint(F.col("ht_bin")) * b).alias("_hb"),
        F.sum(b).alias("_b"),
    )
    return agg.select(
        "HEXID",
        "grp",
        F.when(F.col("_n") != 0, rnd(F.col("_dn") / F.col("_n"), 3)).otherwise(0.0).alias("AV_DIAM"),
        F.when(F.col("_b") != 0, rnd(F.col("_hb") / F.col("_b"), 3)).otherwise(0.0).alias("LOREY_HT"),
        F.col("_hb").alias("LOREY_HB"),
        F.col("_b").alias("LOREY_B"),
    )


def stand_lorey_height(groups: DataFrame, totals: DataFrame) -> DataFrame:
    """Whole-stand Lorey height across both live groups.

    ``groups`` is :func:`group_lorey_height` output, ``totals`` holds ``HEXID,
    TOTAL_SPH_GT_5m``.  The result is 0 unless the stand density is positive; it
    is the basal-area-weighted mean over both groups, or the one group's value
    when the other's is 0.
    """
    g = groups.groupBy("HEXID").agg(
        F.sum("LOREY_HB").alias("_hb"),
        F.sum("LOREY_B").alias("_b"),
        F.max(F.when(F.col("grp") == "con", F.col("LOREY_HT"))).alias("CON_LOREY_HT"),
        F.max(F.when(F.col("grp") == "dec", F.col("LOREY_HT"))).alias("DEC_LOREY_HT"),
    )
    con = F.coalesce("CON_LOREY_HT", F.lit(0.0))
    dec = F.coalesce("DEC_LOREY_HT", F.lit(0.0))
    both = F.when(F.col("_b") != 0, rnd(F.col("_hb") / F.col("_b"), 3)).otherwise(0.0)
    stand = (
        F.when(~(F.coalesce("TOTAL_SPH_GT_5m", F.lit(0.0)) > 0), F.lit(0.0))
        .when(dec == 0, con)
        .when(con == 0, dec)
        .otherwise(both)
    )
    return totals.select("HEXID", "TOTAL_SPH_GT_5m").join(g, "HEXID", "left").select(
        "HEXID", con.alias("CON_LOREY_HT"), dec.alias("DEC_LOREY_HT"), stand.alias("LOREY_HT")
    )


def reconcile_stems(live: DataFrame, inputs: DataFrame, multiplier: int = RULES.multiplier) -> DataFrame:
    """Reset live-group density to the tree list's and rescale merchantable figures.

    ``live`` is :func:`live_stem_density` output; ``inputs`` holds ``MERCH_SPH,
    SPH, GMVOL, BA`` (the inventory's merchantable density, old density,
    merchantable volume and basal area) as in :func:`join_measures`.
    """
    m = float(multiplier)
    df = join_measures(live, inputs)
    live_sph = F.col("SPH_LIVE").cast("double")
    reset = (F.col("MERCH_SPH") > 0) & (live_sph <= F.col("MERCH_SPH"))
    new_m = F.when(F.col("SPH") != 0, live_sph * F.col("MERCH_SPH") / F.col("SPH")).otherwise(0.0)
    df = df.withColumns({"_reset": reset, "_m": new_m})
    df = df.withColumns(
        {
            "MERCH_SPH_NEW": F.when(F.col("_reset"), rnd(F.col("_m"))).otherwise(F.col("MERCH_SPH")),
            "MERCH_STEM": F.when(F.col("_reset"), rnd(F.col("_m") / m)).otherwise(
                rnd(F.col("MERCH_SPH") / m)
            ),
        }
    )
    nvt = F.when(
        F.col("_reset") & (F.col("GMVOL") > 0),
        F.when(F.col("MERCH_SPH_NEW") != 0, rnd(F.col("GMVOL") / F.col("MERCH_SPH_NEW"), 3)).otherwise(0.0),
    )
    df = df.withColumn("NET_VOL_TREE", nvt).withColumn(
        "STEM_PER_M3",
        F.when(
            F.col("NET_VOL_TREE").isNotNull(),
            F.when(F.col("NET_VOL_TREE") != 0, rnd(F.lit(1.0) / F.col("NET_VOL_TREE"), 3)).otherwise(0.0),
        ),
    )
    return df.select(
        "HEXID",
        "grp",
        live_sph.alias("SPH_GT_5m"),
        (live_sph / m).alias("STEM_GT_5m"),
        F.col("MERCH_SPH_NEW").alias("MERCH_SPH"),
        "MERCH_STEM",
        "NET_VOL_TREE",
        "STEM_PER_M3",
        F.when(live_sph > 0, rnd(qmd(F.col("BA"), live_sph), 3)).otherwise(0.0).alias("QMD"),
    )


def pivot_height_classes(classes: DataFrame, groups=("con", "dec")) -> DataFrame:
    """Widen classes to ``{CON,DEC}_HT_{lo}_{hi}_{COUNT,DBH,SP}`` (138 columns).

    Within a listed group a missing class is ``(0, 0, NULL)``; a group without a
    list stays all NULL.  ``classes`` has one row per hex, group and class; a
    hex's few rows are gathered into a map, which the columns are read from.
    """
    labels = height_class_labels()
    entry = F.struct(
        F.concat_ws(" ", "grp", "ht_bin").alias("key"), F.struct("count", "avg_dbh", "sp_proportion").alias("value")
    )
    wide = classes.groupBy("HEXID").agg(
        F.map_from_entries(F.collect_list(entry)).alias("_classes"),
        *[F.max(F.when(F.col("grp") == g, F.lit(1))).alias(f"_has_{g}") for g in groups],
    )
    out = [F.col("HEXID")]
    for g in groups:
        has = F.col(f"_has_{g}") == 1
        for lab in labels:
            p, found = f"{g.upper()}_{lab}", F.col("_classes")[f"{g} {lab}"]
            out += [
                F.when(has, F.coalesce(found["count"], F.lit(0))).cast("short").alias(f"{p}_COUNT"),
                F.when(has, F.coalesce(found["avg_dbh"], F.lit(0.0))).cast("float").alias(f"{p}_DBH"),
                F.when(has, found["sp_proportion"]).cast("string").alias(f"{p}_SP"),
            ]
    return wide.select(*out)


def class_column_names(groups=("CON", "DEC")) -> list[str]:
    names = []
    for g in groups:
        for lo, hi in height_class_bounds():
            for part in ("COUNT", "DBH", "SP"):
                names.append(f"{g}_HT_{lo}_{hi}_{part}")
    return names
