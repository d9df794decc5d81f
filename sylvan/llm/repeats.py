"""Remove long byte strings that repeat anywhere in a corpus.

Each window of ``length`` bytes is represented by its anchor, the smallest k-gram
hash in it; equal windows have equal anchors at equal offsets.  So only the
suffixes at anchors that occur twice are sorted, and each anchor's suffixes by
themselves:

* Spark brings the suffixes of an anchor together from all tasks.  They are
  sorted there, eight bytes at a time, until they differ or the window's length
  is reached.
* Common prefixes of neighbours give, for every length, the intervals of
  suffixes that repeat.
* Windows that begin before the anchor follow from this order by stepping one
  byte to the left at a time, without another sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm.shingles import POWERS, hash_words, mix
from sylvan.session import run_dir

_BYTE = np.random.default_rng(99).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = np.uint64((1 << 28) - 1)  # the low bits of a key hold the position: the leftmost of equal hashes wins


def run_hashes(symbols: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` symbols, which are 64-bit numbers."""
    up, down = POWERS(len(symbols) + 1)
    total = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * up[:-1], out=total[1:])
    return mix((total[n:] - total[:-n]) * down[: len(symbols) - n + 1])


def window_anchors(symbols: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, position, first window, last window) of each anchor; windows are numbered by their first symbol."""
    n = len(symbols)
    if n < length:
        return (np.zeros(0, np.int64),) * 4
    hashes = run_hashes(symbols, gram)
    span = length - gram + 1
    count = len(hashes)
    keys = np.full(-(-count // span) * span, ~np.uint64(0))
    keys[:count] = (hashes & ~_PLACE) | np.arange(count, dtype=np.uint64)
    rows = keys.reshape(-1, span)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = n - length + 1
    at = (np.minimum(behind[:windows], ahead[span - 1 : span - 1 + windows]) & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    last = np.concatenate([first[1:], [windows]]) - 1
    return hashes[at[first]].view(np.int64), at[first], first, last


def sort_suffixes(anchor: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes, and each one's common prefix with the one before.

    ``suffixes`` holds a row of bytes for each suffix.  The prefix is -1 where
    another anchor begins.
    """
    n, width = suffixes.shape
    symbols = suffixes.view(">u8")
    place = np.zeros(n, np.int64)  # where the block of suffixes that are equal so far begins
    columns = [anchor, *(symbols[:, k] for k in range(symbols.shape[1]))]
    for symbol in columns:
        open_ = np.flatnonzero(np.bincount(place, minlength=n)[place] > 1)
        if not len(open_):
            break
        open_ = open_[np.lexsort((symbol[open_], place[open_]))]
        new_block = np.concatenate([[True], np.diff(place[open_]) != 0])
        new_part = new_block | np.concatenate([[True], symbol[open_][1:] != symbol[open_][:-1]])
        i = np.arange(len(open_))
        place[open_] += np.maximum.accumulate(np.where(new_part, i, 0)) - np.maximum.accumulate(np.where(new_block, i, 0))
    order = np.argsort(place, kind="stable")
    differ = suffixes[order[1:]] != suffixes[order[:-1]]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    common[anchor[order[1:]] != anchor[order[:-1]]] = -1
    return order, np.concatenate([[-1], common])


def repeated_windows(
    anchor: np.ndarray, bodies: list[bytes], low: np.ndarray, high: np.ndarray, copies: np.ndarray, length: int
) -> np.ndarray:
    """For each context and offset, whether its window occurs more than once.

    A context is the bytes around an anchor: ``high`` bytes lie before it, and
    its windows begin ``low`` to ``high`` bytes before the anchor.
    """
    n = len(bodies)
    width = -(-length // 8) * 8
    right = np.zeros((n, width), np.uint8)
    left = np.zeros((n, int(high.max()) + 1), np.uint8)  # column o: the byte o before the anchor
    for i, (body, h) in enumerate(zip(bodies, high.tolist())):
        data = np.frombuffer(body, np.uint8)
        right[i, : len(data) - h] = data[h:]
        left[i, 1 : h + 1] = data[:h][::-1]
    order, common = sort_suffixes(anchor, right)
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    repeated = np.zeros((n, left.shape[1]), bool)
    before = np.zeros(n, np.int64)  # numbers the strings between the window's start and the anchor
    for o in range(left.shape[1]):
        live = np.flatnonzero(high >= o)
        if o:
            before[live] = np.unique(before[live] * 256 + left[live, o], return_inverse=True)[1]
        live = live[low[live] <= o]
        if not len(live):
            continue
        interval = np.cumsum(common < length - o)[rank[live]]
        key = np.unique(interval * n + before[live], return_inverse=True)[1]
        repeated[live, o] = np.bincount(key, copies[live])[key] > 1
    return repeated


def covered_ranges(repeated: np.ndarray, high: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(context, begin, end) of the bytes that runs of repeated windows cover, counted from each context's first byte."""
    edge = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    context, nearest = np.nonzero(edge == 1)
    farthest = np.nonzero(edge == -1)[1] - 1
    return context, high[context] - farthest, high[context] - nearest + length


def find_repeats(
    spark: SparkSession, documents: DataFrame, length: int = 400, bucket_contexts: int = 20_000, most_in_group: int = 100_000
) -> DataFrame:
    """(doc_id, text_key, begin, end): byte ranges covered by repeated strings of ``length`` bytes.

    text_key is xxhash64 of the text; rows that agree in doc_id and text share
    their ranges.  Ranges may overlap.  Texts are compared as UTF-8 and matches
    never cross documents; a string that occurs twice in one document repeats.

    An anchor with more than ``most_in_group`` contexts is not ordered in one
    task: its windows are counted by their hashes instead, which Spark adds up
    before it shuffles them.
    """
    gram = max(1, length // 4)
    out = run_dir(spark, "repeats")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text").where(F.octet_length("text") >= length)
    mark = "gram long, at int, first int, last int"

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [window_anchors(_BYTE[np.frombuffer(t.encode(), np.uint8)], length, gram) for t in batch.column(2).to_pylist()]
            row = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            joined = [np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in range(4)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(joined[0], pa.int64())]
                + [pa.array(j.astype(np.int32)) for j in joined[1:]],
                ["doc_id", "text_key", "gram", "at", "first", "last"])

    texts.mapInArrow(anchors, f"doc_id long, text_key long, {mark}").write.parquet(f"{out}/anchors")
    found = spark.read.parquet(f"{out}/anchors")
    again = found.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    marks = found.join(again, "gram").groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("gram", "at", "first", "last", (F.col("n") > most_in_group).alias("hot"))).alias("marks"))
    marks = marks.withColumnsRenamed({"doc_id": "id", "text_key": "key"})

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("gram", pa.int64()), ("hot", pa.bool_()), ("low", pa.int32()), ("high", pa.int32()), ("body", pa.binary()),
                            ("places", pa.list_(pa.struct([("doc_id", pa.int64()), ("text_key", pa.int64()), ("at", pa.int32())])))])
        for batch in batches:
            same: dict = {}  # equal contexts of a batch go on as one
            for doc_id, key, text, own in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode()
                for m in own:
                    body = data[m["first"] : m["last"] + length]
                    name = (m["gram"], m["hot"], m["at"] - m["last"], m["at"] - m["first"], body)
                    same.setdefault(name, []).append({"doc_id": doc_id, "text_key": key, "at": m["first"]})
                if len(same) > 20_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip([*zip(*same), same.values()], schema)], schema=schema)
                    same = {}
            if same:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip([*zip(*same), same.values()], schema)], schema=schema)

    joined = texts.join(marks, texts["doc_id"].eqNullSafe(marks["id"]) & (texts["text_key"] == marks["key"])).select("doc_id", "text_key", "text", "marks")
    place = "places array<struct<doc_id: long, text_key: long, at: int>>"
    joined = joined.mapInArrow(contexts, f"gram long, hot boolean, low int, high int, body binary, {place}")
    joined.withColumn("context", F.monotonically_increasing_id()).write.parquet(f"{out}/contexts")
    around = spark.read.parquet(f"{out}/contexts")
    buckets = around.count() // bucket_contexts + 1

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        high = rows["high"].to_numpy(np.int64)
        repeated = repeated_windows(
            rows["gram"].to_numpy(), list(rows["body"]), rows["low"].to_numpy(np.int64), high, rows["copies"].to_numpy(), length)
        at, begin, end = covered_ranges(repeated, high, length)
        return pd.DataFrame({"context": rows["context"].to_numpy()[at], "begin": begin, "end": end})

    bucket = F.pmod(F.xxhash64("gram"), F.lit(buckets)).alias("bucket")
    ordered = around.where("not hot").select("context", "gram", "low", "high", "body", F.size("places").alias("copies"), bucket)
    ordered = ordered.groupBy("bucket").applyInPandas(compare, "context long, begin int, end int")
    places = around.where("not hot").select("context", F.explode("places").alias("p"))
    ranges = ordered.join(places, "context").select(
        "p.doc_id", "p.text_key", (F.col("p.at") + F.col("begin")).alias("begin"), (F.col("p.at") + F.col("end")).alias("end"))

    # Windows of the commonest anchors, one row each.
    start = F.explode(F.sequence(F.lit(0), F.col("high") - F.col("low"))).alias("start")
    single = around.where("hot").select("gram", "high", "body", "places", start)
    window = F.expr(f"substring(body, start + 1, {length})")
    single = single.select("places", "start", F.xxhash64("gram", F.lit(1), window).alias("h1"), F.xxhash64(F.lit(2), window).alias("h2"))
    twice = single.groupBy("h1", "h2").agg(F.sum(F.size("places")).alias("n")).where("n > 1").select("h1", "h2")
    counted = single.join(twice, ["h1", "h2"], "left_semi").select(F.explode("places").alias("p"), "start").select(
        "p.doc_id", "p.text_key", (F.col("p.at") + F.col("start")).alias("begin"), (F.col("p.at") + F.col("start") + length).alias("end"))
    return ranges.union(counted)


def find_repeated_words(spark: SparkSession, documents: DataFrame, words: int) -> DataFrame:
    """(doc_id, text_key, begin, end): byte ranges of runs of ``words`` words that repeat, however many bytes they have.

    Words are split at ASCII white space, of which any amount may lie between
    them.  As with strings, only windows at anchors that occur twice are
    compared, here by their hashes.  See :func:`find_repeats`.
    """
    gram = (words + 1) // 2
    out = run_dir(spark, "repeated_words")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    texts = texts.where(F.octet_length("text") >= 2 * words - 1)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [window_anchors(hash_words(np.frombuffer(t.encode(), np.uint8), _BYTE)[0], words, gram) for t in batch.column(2).to_pylist()]
            row = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            gram_, _, first, last = ([np.concatenate([f[k] for f in found]) for k in range(4)]) if found else [np.zeros(0, np.int64)] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), batch.column(1).take(row), pa.array(gram_), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                ["doc_id", "text_key", "gram", "first", "last"])

    texts.mapInArrow(anchors, "doc_id long, text_key long, gram long, first int, last int").write.parquet(f"{out}/anchors")
    found = spark.read.parquet(f"{out}/anchors")
    again = found.groupBy("gram").count().where("count > 1").select("gram")
    marks = found.join(again, "gram").groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.collect_set(F.struct("gram", "first", "last")).alias("marks"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, key, text, own in zip(*(c.to_pylist() for c in batch.columns)):
                hashes, begin, end = hash_words(np.frombuffer(text.encode(), np.uint8), _BYTE)
                at = np.concatenate([np.arange(m["first"], m["last"] + 1) for m in own])
                grams = np.repeat([m["gram"] for m in own], [m["last"] - m["first"] + 1 for m in own])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id] * len(at), pa.int64()), pa.array([key] * len(at), pa.int64()), pa.array(grams),
                     pa.array(run_hashes(hashes, words)[at].view(np.int64)), pa.array(begin[at].astype(np.int32)), pa.array(end[at + words - 1].astype(np.int32))],
                    ["doc_id", "text_key", "gram", "window", "begin", "end"])

    marked = texts.join(marks, texts["doc_id"].eqNullSafe(marks["id"]) & (texts["text_key"] == marks["key"])).select("doc_id", "text_key", "text", "marks")
    marked.mapInArrow(windows, "doc_id long, text_key long, gram long, window long, begin int, end int").write.parquet(f"{out}/windows")
    single = spark.read.parquet(f"{out}/windows")
    twice = single.groupBy("gram", "window").count().where("count > 1")
    return single.join(twice, ["gram", "window"], "left_semi").select("doc_id", "text_key", "begin", "end")


def remove_repeats(spark: SparkSession, documents: DataFrame, length: int = 400, words: int | None = None) -> DataFrame:
    """``documents`` with what is left of each text when all repeated strings of ``length`` bytes are gone.

    With ``words``, repeated runs of so many words go too, if they are shorter.
    Adds n_bytes, n_removed, n_spans (maximal removed runs) and remaining (the
    bytes that are left, in order; a cut may fall within a character).  Every
    occurrence is removed, the first included, as judged on the whole input.  A
    null text counts as empty.  See :func:`find_repeats`.
    """
    added = ["n_bytes", "n_removed", "n_spans", "remaining"]
    ranges = find_repeats(spark, documents, length)
    if words:
        ranges = ranges.union(find_repeated_words(spark, documents, words))
    ranges = ranges.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("begin", "end")).alias("_ranges"))
    ranges = ranges.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    rows = documents.select(*[documents[c] for c in documents.columns if c not in added])
    rows = rows.join(ranges, F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key")), "left")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, remaining binary")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        done = []
        for text, own in zip(texts, ranges):
            data = text.encode() if text else b""
            left, upto, spans = [], 0, 0
            for begin, end in sorted((r["begin"], r["end"]) for r in own) if own is not None else ():
                if begin > upto or not spans:
                    left.append(data[upto:begin])
                    spans += 1
                upto = max(upto, end)
            left.append(data[upto:])
            rest = b"".join(left)
            done.append((len(data), len(data) - len(rest), spans, rest))
        return pd.DataFrame(done, columns=added)

    cut = cut.asNondeterministic()  # or a filter on its columns would cut every text a second time
    return rows.withColumn("_cut", cut("text", "_ranges")).select("*", "_cut.*").drop("_cut", "_ranges", "_id", "_key")
