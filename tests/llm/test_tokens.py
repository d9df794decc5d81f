"""Counts against the encodings of the tokenizers library."""

import os
import random

from tokenizers import Tokenizer, models

from sylvan.llm.tokens import SPACE, UnigramCounter, count_tokens, zipf_scores
from tests.llm.rows import documents, prose


def encoded(vocabulary, text, by_bytes):
    model = Tokenizer(models.Unigram(vocabulary, 0, by_bytes))
    return len(model.encode(SPACE + text.replace(" ", SPACE), add_special_tokens=False).ids) if text else 0


def test_ties_and_unknown_characters():
    pick = random.Random(2)
    pieces = {"<unk>": -9.0, SPACE: -3.0}
    for _ in range(60):
        pieces["".join(pick.choice("abc") for _ in range(pick.randrange(1, 5)))] = -float(pick.randrange(1, 5))
    vocabulary = list(pieces.items())
    counter = UnigramCounter(vocabulary)
    for _ in range(500):
        text = "".join(pick.choice("abcabcabc xyé") for _ in range(pick.randrange(1, 40)))
        assert counter.count_run(SPACE + text.replace(" ", SPACE)) == encoded(vocabulary, text, False), text


def test_whole_texts_of_a_public_vocabulary(spark):
    vocabulary = zipf_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [None, "", " ", "   a  b ", "Grün, 東京 🙂\n\tx", f"a{SPACE}b", prose(1, 500), prose(2, 20_000), "ab" * 3000, "the", "the"]
    got = count_tokens(documents(spark, list(enumerate(texts)), extra=("n_tokens",)), vocabulary).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in got} == {i: encoded(vocabulary, t or "", True) for i, t in enumerate(texts)}
