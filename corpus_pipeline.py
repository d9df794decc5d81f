"""Turn raw documents into a training mixture, one stage after another.

``STAGES`` lists (name, function).  Each function takes (spark, docs, sf_dir),
where ``sf_dir`` is the folder of the other tables, and returns the documents it
keeps; the last adds how many words the mixture takes of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylvan.llm.decontaminate import find_contamination
from sylvan.llm.mixture import count_words, mix_sources
from sylvan.llm.near_duplicates import near_duplicates
from sylvan.llm.repeats import remove_repeats
from sylvan.llm.toxicity import fit_toxicity, labelled_texts, score_toxicity
from sylvan.session import run_dir
from sylvan.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected rows, named by doc_id and text_key."""
    out = rejected.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    return docs.join(out, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_key")), "left_anti")


def _ids_repeat(docs: DataFrame) -> bool:
    return docs.groupBy("doc_id").count().where("count > 1").limit(1).count() > 0


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic."""
    model = fit_toxicity(labelled_texts(docs, read_table(spark, sf_dir, "labels"), "toxic"))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its shingles; rows that repeat a doc_id and its text count as one."""
    groups = near_duplicates(spark, docs, percent=80)
    kept = _without(docs, groups.where(~F.col("kept")))
    return kept.dropDuplicates(["doc_id", "text"]) if _ids_repeat(docs) else kept


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of over 50 words or of 400 bytes that repeat; documents of which nothing is left go."""
    cut = remove_repeats(spark, docs, words=51)
    whole = F.regexp_replace(F.make_valid_utf8(F.col("remaining").cast("string")), "�", "")  # halves of characters at a cut
    text = F.when(F.col("n_removed") > 0, whole).otherwise(F.col("text"))
    left = cut.withColumn("text", text).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten consecutive words with a benchmark item."""
    found = find_contamination(spark, docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mixture uses, each with its text and the number of words to take from it."""
    sized, taken = docs.withColumn("size", count_words(F.col("text"))), mix_sources(docs)
    key = ["doc_id", "source", "size"]
    if _ids_repeat(docs):  # rows that agree in the key are told apart by number
        number = lambda order: F.row_number().over(Window.partitionBy("doc_id", "source", "size").orderBy(order))
        sized, taken = sized.withColumn("number", number("text")), taken.withColumn("number", number(F.desc("taken")))
        key.append("number")
    taken = taken.where("taken > 0").withColumnsRenamed({k: f"_{k}" for k in key})
    same = [sized[k].eqNullSafe(taken[f"_{k}"]) for k in key]
    return sized.join(taken, same).select(*docs.columns, "size", "source_size", "target", "taken")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark contamination", drop_contaminated),
    ("source mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents table; each result is written and read again."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
