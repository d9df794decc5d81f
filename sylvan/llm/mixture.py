"""Mix sources to target weights.

Every document gets a random key from a hash.  Keys order the documents of a
source; a prefix sum of sizes over that order places each document on the
source's line of words, and the source's budget is cut from that line exactly,
going round it again when the budget is larger than the source.

The prefix sum is distributed: keys fall into ranges of bounded size, range
totals are summed first, and each range is then summed by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources in order of code points, null last, take the weights in turn and
    share the sum of all sizes.  No target exceeds ``most_epochs`` times its
    source's size; what is over goes to the other sources by weight.  Sources
    are capped in order of size to weight, so one pass finds the shares that
    repeated resharing would end with.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight).withColumn("most", (F.col("source_size") * most_epochs).cast("double"))
    order = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ranked = ranked.withColumn("level", level).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    # The first source that isn't full sets the level for the rest.
    shared = F.min(F.when(~F.col("full"), F.struct((F.col("most") / F.col("weight")).alias("at"), "rank", "level"))).over(everything)["level"]
    target = F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * shared)
    return ranked.select("source", "source_size", F.least(target, F.col("most")).alias("target"))


def mix_sources(
    documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3,
    seed: int = 17, range_docs: int = 50_000,
) -> DataFrame:
    """How many words of each document the mix takes.

    ``documents`` needs doc_id, text and source; other columns are ignored.
    Returns doc_id, source, size (words of the text; null: 0), source_size,
    target (words wanted from its source) and taken.  ``taken`` is size times
    the whole passes over the source, and the document at the cut gives just
    the words that are missing, so a source's sum is its target rounded down.
    Rows that agree in doc_id, source and size are interchangeable: they are
    placed as one and share what it takes.  The order depends on doc_id, size
    and seed only, so reruns agree.  An empty table gives no rows.

    ``range_docs`` bounds the rows that one task sums, about.
    """
    rows = documents.select("doc_id", "source", count_words(F.col("text")).alias("size")).groupBy("doc_id", "source", "size").agg(F.count("*").alias("copies"))
    rows = rows.withColumn("key", F.xxhash64(F.lit(seed), "doc_id", "size"))

    totals = rows.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(totals.select("source", "source_size"), weights, most_epochs).withColumnRenamed("source", "name")
    targets = targets.join(totals.select(F.col("source").alias("other"), "n"), F.col("name").eqNullSafe(F.col("other"))).drop("other")

    # Ranges of equal width over the signed 64-bit keys hold about as many documents each.
    ranges = F.ceil(F.col("n") / range_docs)
    share = F.col("key").cast("double") / F.lit(2.0**64) + 0.5
    placed = rows.join(targets, rows["source"].eqNullSafe(F.col("name"))).withColumn("range", F.floor(share * ranges))

    by_range = placed.groupBy("name", "range").agg(F.sum(F.col("size") * F.col("copies")).alias("range_size"))
    earlier = Window.partitionBy("name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_range.select(
        F.col("name").alias("of"), F.col("range").alias("at"), F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("offset"),
    )
    placed = placed.join(offsets, F.col("name").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
    before = Window.partitionBy("name", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum(F.col("size") * F.col("copies")).over(before), F.lit(0))

    budget = F.floor("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - rounds * F.col("source_size")
    placed = placed.withColumn("rounds", rounds).withColumn("rest", rest - start)
    each = placed.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
    part = F.greatest(F.least(F.col("rest") - F.col("copy") * F.col("size"), F.col("size")), F.lit(0))
    return each.select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("rounds") * F.col("size") + part).cast("long").alias("taken"),
    )
