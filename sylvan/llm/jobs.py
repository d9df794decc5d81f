"""The operators of this package applied to whole tables.

Every job takes (spark, root), where ``root`` is the folder that holds
``<table>.parquet``, and returns one row for each row of its table.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm.clustering import cluster_vectors, describe_clusters
from sylvan.llm.decontaminate import find_contamination
from sylvan.llm.extract import extract_text
from sylvan.llm.language import fit_languages, identify_language
from sylvan.llm.manifest import build_manifest
from sylvan.llm.mixture import mix_sources
from sylvan.llm.near_duplicates import near_duplicates
from sylvan.llm.quality import describe_texts, keep_by_risk
from sylvan.llm.repeats import remove_repeats
from sylvan.llm.tokens import count_tokens, zipf_scores
from sylvan.llm.toxicity import fit_toxicity, fold, labelled_texts, score_toxicity
from sylvan.llm.warc import read_archives, write_archives
from sylvan.llm.wavelet import read_token_shards, write_token_shards
from sylvan.session import run_dir
from sylvan.sources.tables import read_table


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page, with its length in code points."""
    text = extract_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item."""
    return find_contamination(spark, read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page as a WARC record, read the archives back and list the records."""
    folder = run_dir(spark, "warc")
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_archives(read_table(spark, root, "pages"), f"{folder}/archives", now).write.parquet(f"{folder}/listing")
    listing = spark.read.parquet(f"{folder}/listing")
    tasks = max(1, min(listing.count(), 10_000))
    return read_archives(listing.repartition(tasks), payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model learned outside the held-out fifth of ids."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(fold(F.col("doc_id"), 5) != 0)
    scored = score_toxicity(documents, fit_toxicity(labelled_texts(documents, labels, "toxic")))
    return scored.select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_sentence")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document when sources are mixed at weights 1, 2, 3 in turn."""
    return mix_sources(read_table(spark, root, "documents"))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language with a model learned outside the held-out quarter of ids."""
    documents = read_table(spark, root, "documents")
    model = fit_languages(documents.where(fold(F.col("doc_id"), 4) != 2).select("text", "lang"))
    named = identify_language(documents.select("doc_id", "text"), model)
    return named.select("doc_id", F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Unigram tokens of every document, with the SentencePiece file in the folder that TOKENIZER_DIR names."""
    vocabulary = zipf_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(read_table(spark, root, "documents").select("doc_id", "text"), vocabulary).drop("text")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates(spark, read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document, with cutoffs chosen by language."""
    described = describe_texts(read_table(spark, root, "documents").select("doc_id", "lang", "text"))
    folder = run_dir(spark, "quality")
    described.write.parquet(f"{folder}/described")
    return keep_by_risk(spark.read.parquet(f"{folder}/described"), read_table(spark, root, "labels")).drop("lang")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without strings of 400 bytes that repeat in the corpus."""
    cut = remove_repeats(spark, read_table(spark, root, "documents").select("doc_id", "text"))
    text = F.regexp_replace(F.make_valid_utf8(F.col("remaining").cast("string")), "�", "")  # halves of characters at a cut
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("remaining", 256).alias("kept_sha256"),
                      F.when(F.col("n_removed") > 0, text).otherwise(F.coalesce("text", F.lit(""))).alias("text"))


def token_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's byte-level token ids to shards and list the documents that the shards hold."""
    folder = run_dir(spark, "token_shards")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_shards(read_table(spark, root, "documents"), f"{folder}/shards", tokenizer).write.parquet(f"{folder}/listing")
    return read_token_shards(spark.read.parquet(f"{folder}/listing"))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The hash tree of all documents, with proofs checked against texts of which a fifth are altered."""
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return build_manifest(spark, read_table(spark, root, "documents"), altered)


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every whole embedding, with the spread and the centroid of its cluster."""
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    return describe_clusters(*cluster_vectors(spark, read_table(spark, root, "embeddings"), order))
