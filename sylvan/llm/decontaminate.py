"""Benchmark decontamination by winnowing.

Of every window of consecutive word k-grams the smallest hash is kept as a
fingerprint.  With ``k`` words to a gram and ``length - k + 1`` grams to a
window, two texts that share ``length`` consecutive words always keep a common
fingerprint, so joining fingerprints finds every text that can hold a
contaminated span.  Those texts are then compared window by window, which
extends each hit to the exact words it covers.

Everything is built-in Spark functions; the planner broadcasts the benchmark
side only when its size on disk is under the session's threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylvan.session import run_dir

NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _bind(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """Words are runs of ASCII letters, digits and non-ASCII characters; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NOT_WORD), "")


def _hashed(text: Column) -> Column:
    """One hash a word, equal for words that differ in case only.

    Upper-casing is many to one, so this never separates equal words; the
    exact comparison later folds A-Z alone.
    """
    return F.transform(split_words(F.upper(text)), lambda w: F.xxhash64(w))


def fingerprints(words: Column, length: int) -> Column:
    """The distinct winnowed hashes of an array of word hashes.

    Any ``length`` consecutive words keep at least one of them.
    """
    k = (length + 1) // 2
    span = length - k + 1

    def grams(h):
        gram = F.transform(h, lambda x, i: F.xxhash64(F.lit(length), x, *[F.get(h, i + j) for j in range(1, k)]))
        return F.slice(gram, F.lit(1), F.greatest(F.size(h) - (k - 1), F.lit(0)))

    def minima(g):
        low = F.transform(g, lambda x, i: F.least(x, *[F.get(g, i + j) for j in range(1, span)])) if span > 1 else g
        return F.slice(low, F.lit(1), F.greatest(F.size(g) - (span - 1), F.lit(0)))

    return F.array_distinct(_bind(_bind(words, grams), minima))


def _windows(words: Column, length: int) -> Column:
    """(start, length, h1, h2) of every window of ``length`` words, hashed to 128 bits."""

    def each(w):
        def window(i):
            part = [F.get(w, i + j) for j in range(length)]
            return F.struct(
                i.alias("start"), F.lit(length).alias("length"),
                F.xxhash64(F.lit(1), *part).alias("h1"), F.xxhash64(F.lit(2), *part).alias("h2"),
            )

        last = F.size(w) - length
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), window))

    return _bind(words, each)


def find_contamination(
    spark: SparkSession, documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Words of each document that lie in a window of a benchmark item.

    ``documents`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored.  A window is ``window`` consecutive words of an item;
    an item with fewer words, but not none, is one window.  A-Z match a-z.

    Returns one row for each input row: doc_id, n_words, n_hit (words inside an
    occurrence), n_items, items_sha256 (of the sorted, comma-joined item ids),
    contaminated and text_key (xxhash64 of the text).  Null and empty texts have
    no words.  Rows that repeat a doc_id are judged by their own text.  An item without an id marks words but
    is not counted or listed.  An empty benchmark leaves every document clean.
    """
    out = run_dir(spark, "decontaminate")
    folded = F.translate("text", UPPER_LETTERS, UPPER_LETTERS.lower())
    items = benchmark.select("item_id", F.col("text")).where(F.size(split_words(F.col("text"))) > 0)
    items = items.withColumn("length", F.least(F.size(split_words(F.col("text"))), F.lit(window)))
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect())  # at most `window` numbers

    docs = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    counted = docs.select("doc_id", "text_key", F.size(split_words(F.col("text"))).cast("long").alias("n_words"))
    if not lengths:
        return counted.select(
            "doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.lit(0).cast("long").alias("n_items"),
            F.sha2(F.lit(""), 256).alias("items_sha256"), F.lit(False).alias("contaminated"), "text_key",
        )

    def of_length(make, column):
        """The item's own window length decides; one branch for each length there is."""
        pick = F.when(F.lit(False), None)
        for n in lengths:
            pick = pick.when(F.col("length") == n, make(column, n))
        return pick

    marks = items.select(F.explode(of_length(fingerprints, _hashed(F.col("text")))).alias("mark")).distinct()
    marks.write.parquet(f"{out}/fingerprints")
    places = items.select("item_id", F.explode(of_length(_windows, split_words(folded))).alias("w"))
    places = places.select("item_id", "w.length", "w.h1", "w.h2").distinct()
    places.write.parquet(f"{out}/windows")

    found = docs.where(F.length("text") > 0).select(
        "doc_id", "text_key",
        F.explode(_bind(_hashed(F.col("text")), lambda h: F.concat(*[fingerprints(h, n) for n in lengths]))).alias("mark"),
    )
    found.join(spark.read.parquet(f"{out}/fingerprints"), "mark", "left_semi").select("doc_id", "text_key").distinct() \
        .write.parquet(f"{out}/candidates")

    # Candidates in full: every window of theirs against every window of the benchmark.
    key = ["doc_id", "text_key"]
    candidates = spark.read.parquet(f"{out}/candidates")
    texts = docs.join(candidates.withColumnRenamed("doc_id", "id"), (F.col("id").eqNullSafe(docs["doc_id"])) & (candidates["text_key"] == docs["text_key"]), "left_semi")
    starts = texts.select(
        *key, F.explode(_bind(split_words(folded), lambda w: F.concat(*[F.coalesce(_windows(w, n), F.array()) for n in lengths]))).alias("w"),
    ).select(*key, "w.*")
    known = spark.read.parquet(f"{out}/windows")
    hits = starts.join(known.select("length", "h1", "h2").distinct(), ["length", "h1", "h2"], "left_semi").distinct()
    hits.write.parquet(f"{out}/hits")
    hits = spark.read.parquet(f"{out}/hits")

    before = Window.partitionBy(*key).orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    covered = (
        hits.withColumn("reached", F.coalesce(F.max(end).over(before), F.lit(0)))
        .groupBy(*key)
        .agg(F.sum(F.greatest(end - F.greatest("reached", "start"), F.lit(0))).cast("long").alias("n_hit"))
    )
    listed = (
        hits.select(*key, "length", "h1", "h2").distinct()
        .join(known.where(F.col("item_id").isNotNull()), ["length", "h1", "h2"])
        .groupBy(*key)
        .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & a["text_key"].eqNullSafe(b["text_key"])
    found = covered.join(listed, same(covered, listed), "left").select(covered["doc_id"], covered["text_key"], "n_hit", "items")
    none = F.array().cast("array<string>")
    return counted.join(found, same(counted, found), "left").select(
        counted["doc_id"], "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.coalesce("items", none), ","), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
        counted["text_key"],
    )
