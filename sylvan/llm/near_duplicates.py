"""Near-duplicate documents: MinHash candidates, sequential Bayesian verification.

Documents with equal shingle sets form a class, and one member stands for it.
Classes whose signatures agree in a band are gathered in families.  Within a
family, signatures are compared batch by batch; a pair is dropped once the
posterior chance that its similarity reaches the threshold is below the chosen
miss probability.  Survivors are verified on their full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm.shingles import mix, shingle_set
from sylvan.operators.graphs import connected_components
from sylvan.session import run_dir

BAND_ROWS, BANDS = 4, 20  # two sets of similarity 0.85 share no band once in 2.6 million times, of 0.8 once in 30,000
HASHES = BAND_ROWS * BANDS
_SALT = np.random.default_rng(7).integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32)
_FACTOR = np.random.default_rng(8).integers(0, 1 << 31, (HASHES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a set under ``HASHES`` hash functions."""
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 4096):
        x = (short[None, i : i + 4096] ^ _SALT) * _FACTOR
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x2C1B3C6D)
        np.minimum(low, x.min(axis=1), out=low)
    return low


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    bands = signatures.reshape(len(signatures), BANDS, BAND_ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2]).copy()
    for j in range(BAND_ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, j])
    return key.view(np.int64)


def least_agreements(threshold: float, miss: float, batch: int = 10) -> list[tuple[int, int]]:
    """(hashes compared, agreements needed to go on) after each batch.

    With a uniform prior, the posterior chance of a similarity of at least
    ``threshold`` after m of n agreements is P(Binomial(n + 1, threshold) <= m).
    """
    steps = []
    for n in range(batch, HASHES + 1, batch):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        steps.append((n, m))
    return steps


def link_family(
    sets: list[np.ndarray], signatures: np.ndarray, percent: int, miss: float, apart: np.ndarray | None = None
) -> np.ndarray:
    """The first member that each member is linked to, directly or through others.

    Members are linked if 100 * shared >= percent * united shingles.  Pairs
    that are connected already are not compared again.  If ``apart`` is given,
    only members that differ in it are compared.
    """
    n = len(sets)
    group, size = np.arange(n), np.array([len(s) for s in sets])
    number, ids = np.unique(np.concatenate(sets), return_inverse=True)
    begin = np.concatenate([[0], np.cumsum(size)])
    marked = np.zeros(len(number), bool)
    steps = least_agreements(percent / 100, miss)
    for i in range(n - 1):
        j = np.arange(i + 1, n)
        small, big = np.minimum(size[i], size[j]), np.maximum(size[i], size[j])
        open_ = (group[j] != group[i]) & (100 * small >= percent * big)
        if apart is not None:
            open_ &= apart[j] != apart[i]
        j, done, agreed = j[open_], 0, 0
        for upto, least in steps:
            if not len(j):
                break
            agreed = agreed + (signatures[j, done:upto] == signatures[i, done:upto]).sum(axis=1)
            stay = agreed >= least
            j, agreed, done = j[stay], agreed[stay], upto
        if not len(j):
            continue
        marked[ids[begin[i] : begin[i + 1]]] = True
        shared = np.array([np.count_nonzero(marked[ids[begin[k] : begin[k + 1]]]) for k in j])
        marked[ids[begin[i] : begin[i + 1]]] = False
        for k in j[100 * shared >= percent * (size[i] + size[j] - shared)]:
            a, b = sorted((group[i], group[k]))
            if a != b:
                group[group == b] = a
    return group


def near_duplicates(
    spark: SparkSession, documents: DataFrame, percent: int = 85, words: int = 5, miss: float = 1e-6, block_shingles: int = 2_000_000
) -> DataFrame:
    """doc_id, n_shingles, component_id, kept and text_key for each row of ``documents`` (doc_id, text).

    Words are split at ASCII white space, A-Z count as a-z, and the set of a
    text is its distinct runs of ``words`` words; a shorter text is one run.
    Documents are linked if they share at least ``percent`` % of their united
    sets.  component_id is the smallest doc_id that can be reached, and kept
    marks that document.  Null and empty texts have no set and stand alone.
    Rows that repeat a doc_id are compared by their own texts; text_key, xxhash64
    of the text, tells them apart.

    Families of more than ``block_shingles`` shingles are compared in pairs of
    blocks, so a task's memory is bounded while every pair is still compared.
    """
    out = run_dir(spark, "near_duplicates")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signs = [], [], []
            for text in batch.column(1).to_pylist():
                s = shingle_set(text, words)
                sizes.append(len(s))
                keys.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                signs.append(signature(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signs, pa.binary())],
                ["doc_id", "text_key", "n_shingles", "set_key", "signature"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    keyed.mapInArrow(sketch, "doc_id long, text_key long, n_shingles long, set_key binary, signature binary").write.parquet(f"{out}/sketches")
    sketches = spark.read.parquet(f"{out}/sketches")

    # One class for each distinct set; its number is stable once written.
    classes = sketches.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("signature").alias("signature"))
    classes.withColumn("node", F.monotonically_increasing_id()).write.parquet(f"{out}/classes")
    classes = spark.read.parquet(f"{out}/classes")

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, HASHES)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(), BANDS)), pa.array(band_keys(signs).ravel())], ["node", "band"])

    banded = classes.select("node", "signature").mapInArrow(bands, "node long, band long")
    shared = banded.groupBy("band").agg(F.min("node").alias("lead"), F.count("*").alias("n")).where("n > 1")
    close = banded.join(shared, "band").where("node <> lead").select(F.col("node").alias("a"), F.col("lead").alias("b"))
    connected_components(spark, close).write.parquet(f"{out}/families")
    families = spark.read.parquet(f"{out}/families").withColumnRenamed("component", "family")

    # Full sets of the members, from their texts.
    members = classes.join(families, "node")
    blocks = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    members = members.join(blocks, "family").select("doc_id", "set_key", "node", "family", "blocks", "signature")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t, words).tobytes() for t in batch.column("text").to_pylist()]
            same = [hashlib.blake2b(s, digest_size=16).digest() == k for s, k in zip(found, batch.column("set_key").to_pylist())]
            full = pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("node", "family", "blocks", "signature")] + [pa.array(found, pa.binary())],
                ["node", "family", "blocks", "signature", "shingles"])
            yield full.filter(pa.array(same, pa.bool_()))

    full = texts.join(members, texts["doc_id"].eqNullSafe(members["doc_id"])).select("text", "set_key", "node", "family", "blocks", "signature")
    full = full.mapInArrow(sets, "node long, family long, blocks int, signature binary, shingles binary")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    paired = full.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "signature", "shingles")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").sort_values("node")
        node = rows["node"].to_numpy()
        across = rows["own"].to_numpy() if rows["i"].iat[0] != rows["j"].iat[0] else None
        signs = np.frombuffer(b"".join(rows["signature"]), np.uint32).reshape(-1, HASHES)
        group = link_family([np.frombuffer(s, np.uint64) for s in rows["shingles"]], signs, percent, miss, across)
        moved = group != np.arange(len(group))
        return pd.DataFrame({"a": node[moved], "b": node[group[moved]]})

    links = paired.groupBy("family", "i", "j").applyInPandas(link, "a long, b long")
    linked = connected_components(spark, links).withColumnRenamed("component", "root")
    named = classes.join(linked, "node", "left").select("set_key", "doc_id", "copies", "node", F.coalesce("root", "node").alias("root"), F.col("root").isNotNull().alias("linked"))
    least = named.where("linked").groupBy("root").agg(F.min("doc_id").alias("least"))
    named = named.where("linked or copies > 1").join(least, "root", "left").select("set_key", F.coalesce("least", "doc_id").alias("least"))
    return sketches.select("doc_id", "text_key", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"),
        F.coalesce("least", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"), "text_key")
