"""Token ids in wavelet matrices: one compressed file for each shard of documents.

A wavelet matrix keeps one plane of bits for each bit of an id.  At every plane
the ids with a 0 go before those with a 1, both in their old order, so a count of
the ones in front of a place (its rank) leads from plane to plane.  That gives
the id at a place, the number of times an id occurs in a range and the places
where it does, without unpacking the file.

Layout, little-endian: a header, the documents' ids and places, then for each
plane its bits, padded to blocks of 512, and the ones before each block.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

HEADER = struct.Struct("<4sBxxxQQ")  # magic, planes, ids, documents
MAGIC = b"WVM1"
BLOCK = 512
WORDS = BLOCK // 64
SHARDS = "shard string, part long, number long, n_documents long, n_tokens long, bytes long"
SPACE = "Ġ"  # how byte-level vocabularies write a space
MARKS = b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'  # not the apostrophe, which some tokenizers join with the letters around it


STEP = 1 << 16  # values moved at once: few enough to stay in the processor's cache


def _part(values: np.ndarray, bit: np.ndarray, zeros: int) -> np.ndarray:
    """The values without the bit, then those with it, both in order; ``zeros`` of them lack it."""
    out, at = np.empty_like(values), [0, zeros]
    for i in range(0, len(values), STEP):
        for side, mask in enumerate((~bit[i : i + STEP], bit[i : i + STEP])):
            found = np.compress(mask, values[i : i + STEP])
            out[at[side] : at[side] + len(found)] = found
            at[side] += len(found)
    return out


def _unpart(values: np.ndarray, bit: np.ndarray, zeros: int) -> np.ndarray:
    """Undo :func:`_part`."""
    out, at = np.empty_like(values), [0, zeros]
    for i in range(0, len(values), STEP):
        for side, mask in enumerate((~bit[i : i + STEP], bit[i : i + STEP])):
            places = np.flatnonzero(mask)
            out[i + places] = values[at[side] : at[side] + len(places)]
            at[side] += len(places)
    return out


@dataclass
class WaveletMatrix:
    """``size`` ids; ``planes`` hold 64-bit words, ``ones`` the set bits before each block and in all."""

    size: int
    planes: list[np.ndarray]
    ones: list[np.ndarray]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, ones = [], []
        blocks = -(-len(ids) // BLOCK)
        for shift in reversed(range(bits)):
            bit = (ids & ids.dtype.type(1 << shift)).astype(bool)
            packed = np.zeros(blocks * WORDS * 8, np.uint8)
            packed[: -(-len(ids) // 8)] = np.packbits(bit, bitorder="little")
            planes.append(packed.view("<u8"))
            counts = np.bitwise_count(planes[-1]).reshape(blocks, WORDS).sum(axis=1, dtype=np.int64)
            ones.append(np.concatenate([[0], np.cumsum(counts)]))
            ids = _part(ids, bit, len(ids) - int(counts.sum()))
        return cls(len(ids), planes, ones)

    def _rank(self, plane: int, at: np.ndarray) -> np.ndarray:
        """Ones in front of each place."""
        block, word = at // BLOCK, at // 64
        total = self.ones[plane][block].copy()
        words = self.planes[plane]
        for j in range(WORDS - 1):
            w = block * WORDS + j
            inside = w < word
            total[inside] += np.bitwise_count(words[w[inside]])
        cut = at % 64 > 0
        low = words[word[cut]] & ((np.uint64(1) << (at[cut] % 64).astype(np.uint64)) - np.uint64(1))
        total[cut] += np.bitwise_count(low)
        return total

    def _select(self, plane: int, bit: int, nth: np.ndarray) -> np.ndarray:
        """Places of the ``nth`` bits (from 0) that equal ``bit``."""
        before = self.ones[plane] if bit else np.arange(len(self.ones[plane])) * BLOCK - self.ones[plane]
        block = np.searchsorted(before, nth, side="right") - 1
        words = self.planes[plane].reshape(-1, WORDS)[block]
        inside = np.unpackbits(np.ascontiguousarray(words).view(np.uint8), axis=1, bitorder="little") == bit
        return block * BLOCK + (np.cumsum(inside, axis=1, dtype=np.int64) > (nth - before[block])[:, None]).argmax(axis=1)

    def _zeros(self, plane: int) -> int:
        return self.size - int(self.ones[plane][-1])

    def access(self, places) -> np.ndarray:
        """The ids at ``places``."""
        at = np.asarray(places, np.int64)
        ids = np.zeros(len(at), np.int64)
        for p, words in enumerate(self.planes):
            bit = (words[at // 64] >> (at % 64).astype(np.uint64)) & np.uint64(1) == 1
            rank = self._rank(p, at)
            at = np.where(bit, self._zeros(p) + rank, at - rank)
            ids = ids * 2 + bit
        return ids

    def _span(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` in [start, end) lie below the last plane."""
        if token < 0 or token >> len(self.planes):
            return 0, 0
        at = np.array([start, max(start, end)], np.int64)
        for p in range(len(self.planes)):
            rank = self._rank(p, at)
            at = self._zeros(p) + rank if token >> (len(self.planes) - 1 - p) & 1 else at - rank
        return int(at[0]), int(at[1])

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of ``token`` in [start, end)."""
        first, last = self._span(token, start, self.size if end is None else end)
        return last - first

    def find(self, token: int, start: int = 0, end: int | None = None) -> np.ndarray:
        """The places of ``token`` in [start, end), ascending."""
        at = np.arange(*self._span(token, start, self.size if end is None else end))
        for p in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - p) & 1
            at = self._select(p, bit, at - self._zeros(p) * bit)
        return at

    def ids(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.size, np.uint32)
        for p in reversed(range(len(self.planes))):
            bit = np.unpackbits(self.planes[p].view(np.uint8), count=self.size, bitorder="little").view(bool)
            ids[self._zeros(p) :] |= np.uint32(1 << (len(self.planes) - 1 - p))
            ids = _unpart(ids, bit, self._zeros(p))
        return ids


@dataclass
class Shard:
    """Documents in order; ``starts`` has one place more than there are documents."""

    doc_ids: list[int | None]
    starts: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        known = np.array([i is not None for i in self.doc_ids], np.uint8)
        named = np.array([i or 0 for i in self.doc_ids], "<i8")
        parts = [HEADER.pack(MAGIC, len(self.tokens.planes), self.tokens.size, len(known)), known, named, self.starts.astype("<i8")]
        for words, ones in zip(self.tokens.planes, self.tokens.ones):
            parts += [words, ones.astype("<u4")]
        return b"".join(p if isinstance(p, bytes) else p.tobytes() for p in parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard:
        if len(data) < HEADER.size:
            raise ValueError("a shard is shorter than its header")
        magic, bits, size, documents = HEADER.unpack_from(data)
        blocks = -(-size // BLOCK)
        if magic != MAGIC or len(data) != HEADER.size + 17 * documents + 8 + bits * (68 * blocks + 4):
            raise ValueError("not a whole token shard")
        at = HEADER.size

        def take(kind, n):
            nonlocal at
            at += n * np.dtype(kind).itemsize
            return np.frombuffer(data, kind, n, at - n * np.dtype(kind).itemsize)

        known, named, starts = take(np.uint8, documents), take("<i8", documents), take("<i8", documents + 1)
        planes, ones = [], []
        for _ in range(bits):
            planes.append(take("<u8", blocks * WORDS))
            ones.append(take("<u4", blocks + 1).astype(np.int64))
        return cls([int(i) if k else None for i, k in zip(named, known)], starts, WaveletMatrix(size, planes, ones))


class PieceEncoder:
    """Ids of texts, encoding every distinct piece once.

    A byte-level tokenizer never joins a visible character with the white space
    behind it, so a text can be cut there.  If the tokenizer parts words from the
    marks behind them, it is cut there too: a word is then one piece, whatever
    mark follows it.  Pieces are told apart by a hash of
    64 bits, one random number for each byte and place; those of over
    ``LONGEST`` bytes are encoded each time.  Up to about ``most_pieces`` are
    remembered; then those that came only once are forgotten.
    """

    LONGEST = 64
    STEP = 1 << 19  # bytes of text cut at once

    def __init__(self, tokenizer: Tokenizer, most_pieces: int = 500_000):
        self.tokenizer, self.most = tokenizer, most_pieces
        self.spaced = np.zeros(tokenizer.get_vocab_size(), bool)  # ids that start with a space
        self.spaced[[i for token, i in tokenizer.get_vocab().items() if token.startswith(SPACE)]] = True
        self.marks = np.zeros(256, bool)  # bytes that a text is cut before if they follow a letter
        if tokenizer.pre_tokenizer and len(tokenizer.pre_tokenizer.pre_tokenize_str("a.")) == 2:
            self.marks[list(MARKS)] = True
        for token in tokenizer.get_added_tokens_decoder().values():  # these are found in the text as they are
            self.marks[list(token.content.encode())] = False
        self.codes = np.random.default_rng(11).integers(0, 1 << 63, self.LONGEST * 256, dtype=np.uint64) * np.uint64(2)
        self.keys = np.zeros(0, np.uint64)  # in order
        self.begins = np.zeros(0, np.int64)  # where each key's ids begin
        self.sizes = np.zeros(0, np.int32)
        self.again = np.zeros(0, bool)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``pieces`` in one array, and the number of each one's ids."""
        # Pieces with one space, at their start, are encoded joined, which is faster; only their first ids start with a space.
        plain = np.fromiter((p[:1] == b" " and p.count(b" ") == 1 for p in pieces), bool, len(pieces))
        texts = [p.decode("utf-8", "surrogatepass") for p in pieces]
        spaced = [t for t, joins in zip(texts, plain) if joins]
        joined = ["".join(spaced[i : i + 100]) for i in range(0, len(spaced), 100)]
        single = [t for t, joins in zip(texts, plain) if not joins]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(joined + single, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum()))
        in_joined = int(counts[: len(joined)].sum())
        begins, sizes = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        begins[plain] = np.flatnonzero(self.spaced[ids[:in_joined]])
        sizes[plain] = np.diff(begins[plain], append=in_joined)
        sizes[~plain] = counts[len(joined) :]
        begins[~plain] = in_joined + np.cumsum(counts[len(joined) :]) - counts[len(joined) :]
        return ids[_spans(begins, sizes)], sizes

    def _keep(self, chosen: np.ndarray):
        """Forget all pieces but the ``chosen`` ones."""
        self.ids = self.ids[_spans(self.begins[chosen], self.sizes[chosen])]
        self.keys, self.sizes = self.keys[chosen], self.sizes[chosen]
        self.begins, self.again = np.cumsum(self.sizes, dtype=np.int64) - self.sizes, np.zeros(len(self.keys), bool)

    def _remember(self, keys: np.ndarray, pieces: list[bytes]):
        """Add ``pieces``, whose ``keys`` ascend and aren't known."""
        ids, sizes = zip(*(self._learn(pieces[i : i + 10_000]) for i in range(0, len(pieces), 10_000)))  # the tokenizer's own results take much memory
        sizes = np.concatenate(sizes)
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        at = np.searchsorted(self.keys, keys)
        self.keys, self.again = np.insert(self.keys, at, keys), np.insert(self.again, at, False)
        self.begins, self.sizes = np.insert(self.begins, at, begins), np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate([self.ids, *ids])

    def _encode(self, data: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of UTF-8 ``data`` and the number of ids from each of ``firsts``, where its texts begin, to the next."""
        cut = np.zeros(len(data), bool)
        before = data[:-1]
        seen = (before > 32) & (before != 127)
        # White space outside ASCII is c2 85, c2 a0 or three bytes from e1, e2 or e3 on; no cut follows any such character.
        seen[1:] &= (data[:-2] != 0xC2) | (before[1:] > 0xA0)
        seen[2:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
        cut[1:] = (data[1:] == 32) & seen
        mark = np.flatnonzero(self.marks[data[1:]])
        last, lead = before[mark], before[mark - 1]  # of two bytes, those from c3 to ca lead letters, but for two signs
        letter = (last | 32) - np.uint8(97) < 26
        letter |= (last >= 0x80) & (lead >= 0xC3) & (lead <= 0xCA) & ~((lead == 0xC3) & ((last == 0x97) | (last == 0xB7)))
        cut[mark[letter] + 1] = True
        cut[firsts] = True
        starts = np.flatnonzero(cut)
        lengths = np.diff(starts, append=len(data))

        place = np.arange(len(data)) - np.repeat(starts, lengths)
        keys = np.add.reduceat(self.codes[np.minimum(place, self.LONGEST - 1) * 256 + data], starts) + lengths.astype(np.uint64)
        long = np.flatnonzero(lengths > self.LONGEST)
        short = np.flatnonzero(lengths <= self.LONGEST)
        whole = data.tobytes()
        pieces = lambda at: [whole[a:b] for a, b in zip(starts[at].tolist(), (starts[at] + lengths[at]).tolist())]

        different, example, which = np.unique(keys[short], return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, different)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == different[known]
        self.again[at[known]] = True
        if not known.all():
            self._remember(different[~known], pieces(short[example[~known]]))
        at = np.searchsorted(self.keys, different)
        begins, sizes, ids = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64), self.ids
        begins[short], sizes[short] = self.begins[at][which], self.sizes[at][which]
        if len(long):
            found, sizes[long] = self._learn(pieces(long))
            begins[long] = len(ids) + np.cumsum(sizes[long]) - sizes[long]
            ids = np.concatenate([ids, found])
        if len(self.keys) > self.most:
            self._keep(self.again)
        return ids[_spans(begins, sizes)], np.add.reduceat(sizes, np.searchsorted(starts, firsts))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of each text's ids."""
        counts, found, waiting, size = np.zeros(len(texts), np.int64), [], [], 0
        for i, text in enumerate(texts):
            if text:
                waiting.append((i, text.encode("utf-8", "surrogatepass")))
                size += len(waiting[-1][1])
            if waiting and (size >= self.STEP or i == len(texts) - 1):
                rows, parts = zip(*waiting)
                firsts = np.cumsum([0, *map(len, parts[:-1])])
                ids, counts[list(rows)] = self._encode(np.frombuffer(b"".join(parts), np.uint8), firsts)
                found.append(ids)
                waiting, size = [], 0
        return np.concatenate([np.zeros(0, np.uint32), *found]), counts


@lru_cache(maxsize=1)
def shared_encoder(described: str) -> PieceEncoder:
    """The encoder of a tokenizer's JSON text; tasks that follow each other in one process go on with its pieces."""
    return PieceEncoder(Tokenizer.from_str(described))


def _spans(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places from each begin on, ``sizes`` of them, one span after the other."""
    ends = np.cumsum(sizes, dtype=np.int64)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + sizes, sizes)


def write_token_shards(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int = 0, shard_tokens: int = 1 << 21
) -> DataFrame:
    """Write the ids of every text, each followed by ``end_id``, to shards under ``folder``.

    ``tokenizer`` is the path of a byte-level tokenizer's JSON file.  Documents
    (doc_id, text) are written in ascending order of doc_id, null first; rows
    that repeat an id follow a hash of their text.  A null text is empty.  A
    shard is closed when it has ``shard_tokens`` ids; a document is never split.

    Returns one row for each shard when read: shard, part and number (its place
    in the order of all shards), n_documents, n_tokens and bytes.  Shards of
    failed attempts are not listed.  ``folder`` can be any URI that pyarrow's
    file systems open.
    """
    model = Tokenizer.from_file(tokenizer)
    described, bits = model.to_str(), max(model.get_vocab_size() - 1, end_id, 1).bit_length()
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.asc_nulls_first("doc_id"), F.xxhash64("text").asc()]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, and every further thread keeps memory
        encoder = shared_encoder(described)
        store, root = fs.FileSystem.from_uri(folder)
        part, number = TaskContext.get().partitionId(), 0
        doc_ids, ids, sizes, waiting = [], [], [], 0

        def close():
            nonlocal number, waiting
            name = f"{part:06d}-{number:06d}-{uuid.uuid4().hex}.wvm"
            tokens = np.concatenate(ids).astype(np.uint16 if bits <= 16 else np.uint32)
            data = Shard(list(doc_ids), np.concatenate([[0], np.cumsum(sizes)]), WaveletMatrix.build(tokens, bits)).to_bytes()
            store.create_dir(root, recursive=True)
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(data)
            row = {"shard": f"{folder}/{name}", "part": part, "number": number, "n_documents": len(doc_ids),
                   "n_tokens": len(tokens), "bytes": len(data)}
            number, waiting = number + 1, 0
            for held in (doc_ids, ids, sizes):
                held.clear()
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for few in (batch.slice(i, 300) for i in range(0, len(batch), 300)):
                found, counts = encoder.encode(few.column(1).to_pylist())
                for doc_id, count, end in zip(few.column(0).to_pylist(), counts.tolist(), np.cumsum(counts).tolist()):
                    doc_ids.append(doc_id)
                    ids += [found[end - count : end], np.array([end_id], np.uint32)]
                    sizes.append(count + 1)
                    waiting += count + 1
                    if waiting >= shard_tokens:
                        yield close()
        if doc_ids:
            yield close()

    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # given, so that small parts aren't put together
    return rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInArrow(write, SHARDS)


def _open(shard: str) -> Shard:
    store, path = fs.FileSystem.from_uri(shard)
    with store.open_input_file(path) as file:
        return Shard.from_bytes(file.read())


def _placed(shards: DataFrame) -> DataFrame:
    """``shards`` with first, the number of ids in all shards before."""
    before = lambda w: F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))  # a row for each task that wrote
    parts = parts.select("part", before(Window.orderBy("part")).alias("earlier"))
    inside = shards.withColumn("inside", before(Window.partitionBy("part").orderBy("number")))
    return inside.join(parts, "part").select("shard", (F.col("earlier") + F.col("inside")).alias("first"), "n_tokens")


def _spread(rows: DataFrame) -> DataFrame:
    """One shard for each task, up to 10,000 tasks."""
    return rows.repartition(max(1, min(rows.count(), 10_000)), "shard")


def read_token_shards(shards: DataFrame) -> DataFrame:
    """Read the documents of ``shards``, a stored listing of :func:`write_token_shards`.

    Returns doc_id, start (ids of all documents before it), n_tokens (its own,
    with the end id) and ids_crc32, the CRC-32 of its ids as little-endian
    unsigned 32-bit integers.
    """
    def read(batches):
        for batch in batches:
            for name, first in zip(batch.column("shard").to_pylist(), batch.column("first").to_pylist()):
                shard = _open(name)
                ids = memoryview(shard.tokens.ids().astype("<u4").tobytes())
                bounds = shard.starts.tolist()
                yield pa.RecordBatch.from_arrays([
                    pa.array(shard.doc_ids, pa.int64()), pa.array(shard.starts[:-1] + first), pa.array(np.diff(shard.starts)),
                    pa.array([zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(bounds, bounds[1:])], pa.int64()),
                ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _spread(_placed(shards)).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def find_token(shards: DataFrame, token: int) -> DataFrame:
    """Every occurrence of the id ``token``: doc_id and position, counted from 0 within the document."""
    def find(batches):
        for batch in batches:
            for name in batch.column("shard").to_pylist():
                shard = _open(name)
                at = shard.tokens.find(token)
                doc = np.searchsorted(shard.starts, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard.doc_ids[d] for d in doc], pa.int64()), pa.array(at - shard.starts[doc])], ["doc_id", "position"])

    return _spread(shards.select("shard")).mapInArrow(find, "doc_id long, position long")
