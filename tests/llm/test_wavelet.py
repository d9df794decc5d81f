"""Token shards: bits against plain arrays, and whole files against the tokenizer."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sylvan.llm.wavelet import (
    PieceEncoder, Shard, WaveletMatrix, find_token, read_token_shards, shared_encoder, write_token_shards)
from tests.llm.rows import documents

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.parametrize("size", [0, 1, 63, 64, 512, 513, 3000])
def test_matrix_answers_like_the_array_it_holds(size):
    ids = np.random.default_rng(size).integers(0, 300, size).astype(np.uint16)
    shard = Shard([5, None], np.array([0, size // 2, size]), WaveletMatrix.build(ids, 9))
    back = Shard.from_bytes(shard.to_bytes())
    assert back.doc_ids == [5, None] and back.starts.tolist() == [0, size // 2, size]
    held = back.tokens
    assert (held.ids() == ids).all() and (held.access(np.arange(size)) == ids).all()
    for token in {*ids[:3].tolist(), 7, 299, 511, 900}:
        for a, b in ((0, size), (size // 5, size - size // 7)):
            assert held.count(token, a, b) == (ids[a:b] == token).sum()
            assert (held.find(token, a, b) == np.flatnonzero(ids[a:b] == token) + a).all()


def test_cut_off_shards_are_refused():
    data = Shard([1], np.array([0, 3]), WaveletMatrix.build(np.array([1, 2, 3]), 2)).to_bytes()
    for broken in (b"", data[:-1], data + b"x", b"XXXX" + data[4:]):
        with pytest.raises(ValueError):
            Shard.from_bytes(broken)


def test_pieces_encode_like_whole_texts():
    pick = random.Random(4)
    signs = [" ", "  ", "\n", "a", "b1", "'s", " the", "\x1c", " ", "é", "<|endoftext|>", ".", "\t", "12", "語"]
    texts = ["".join(pick.choice(signs) for _ in range(pick.randint(0, 14))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(PATH)
    encoder = PieceEncoder(tokenizer, most_pieces=500)
    want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    for i in range(0, len(texts), 700):
        ids, sizes = encoder.encode(texts[i : i + 700])
        assert [len(w) for w in want[i : i + 700]] == sizes.tolist()
        assert [t for w in want[i : i + 700] for t in w] == ids.tolist()


def test_words_are_encoded_once_whatever_mark_follows():
    pick = random.Random(5)
    signs = [" pine", " Épicéa", "é", "×", "÷", "z", "Z", "ʼ", "9", "'s", "'", ".", "###", "_", "|>", "<|endoftext|>", "…", "\n", " "]
    texts = ["".join(pick.choice(signs) for _ in range(pick.randint(0, 14))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(PATH)
    ids, _ = PieceEncoder(tokenizer).encode(texts)
    assert ids.tolist() == [t for e in tokenizer.encode_batch(texts, add_special_tokens=False) for t in e.ids]
    encoder = PieceEncoder(tokenizer)
    encoder.encode([f" {word}{mark}" for word in ("pine", "forêt", "épicéa") for mark in (".", ",", "###", "!", "")])
    assert len(encoder.keys) == 3 + 4


def test_tasks_of_a_process_share_their_pieces():
    described = Tokenizer.from_file(PATH).to_str()
    shared_encoder(described).encode([" larch"])
    assert len(shared_encoder(described).keys) >= 1


def test_shards_return_every_document(spark, tmp_path):
    texts = [(9, "a stand of pine"), (-3, None), (4, ""), (4, "pine " * 400), (None, "no id"), (7, "!"), (8, "!")]
    rows = documents(spark, texts, extra=("start", "n_tokens", "part")).repartition(3)
    write_token_shards(rows, str(tmp_path / "shards"), PATH, shard_tokens=20).write.parquet(str(tmp_path / "listing"))
    listing = spark.read.parquet(str(tmp_path / "listing"))
    found = sorted(map(tuple, read_token_shards(listing).collect()), key=lambda r: r[1])
    assert [r[0] for r in found] == [None, -3, 4, 4, 7, 8, 9]
    tokenizer, start, want = Tokenizer.from_file(PATH), 0, []
    by_size = lambda t: len(t[1] or "")
    own = {(i, len(ids)): ids for i, ids in ((i, tokenizer.encode(t or "", add_special_tokens=False).ids + [0]) for i, t in sorted(texts, key=by_size))}
    for doc_id, _, n, _ in found:
        want.append((doc_id, start, n, zlib.crc32(np.array(own[doc_id, n], "<u4").tobytes())))
        start += n
    assert found == want and start == sum(len(ids) for ids in own.values())
    mark = tokenizer.encode("!").ids[0]
    places = sorted((str(i), p) for (i, _), ids in own.items() for p, t in enumerate(ids) if t == mark)
    assert sorted((str(r["doc_id"]), r["position"]) for r in find_token(listing, mark).collect()) == places


def test_an_empty_table_gives_no_shards(spark, tmp_path):
    write_token_shards(documents(spark, []), str(tmp_path / "shards"), PATH).write.parquet(str(tmp_path / "listing"))
    assert read_token_shards(spark.read.parquet(str(tmp_path / "listing"))).count() == 0
