"""Count the tokens of a unigram tokenizer without building them.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character; dynamic programming carries the best score and its number of
pieces.  Ties go to the piece that starts first, as in the ``tokenizers``
library, so counts equal the length of its encodings.

No piece spans the start of a word, so texts are cut there and each distinct
word is counted once.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from collections.abc import Iterator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0  # a character outside the vocabulary scores this much below the worst piece
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def zipf_scores(path: str) -> list[tuple[str, float]]:
    """(piece, log-probability) of a SentencePiece file's pieces, in order of their ids.

    A file without unigram probabilities gives only an order; Zipf's law turns
    ranks into log-probabilities.  They are rounded to 1/1024, so that sums are
    exact and ties are real.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    return [(model.id_to_piece(i), -round(1024 * math.log((i + 2) * math.log(size))) / 1024) for i in range(size)]


@dataclass
class UnigramCounter:
    """Counts pieces under ``vocabulary``; bytes of unknown characters count one each if it has byte pieces."""

    vocabulary: list[tuple[str, float]]
    automaton: ahocorasick.Automaton = field(init=False, repr=False)

    def __post_init__(self):
        self.automaton = ahocorasick.Automaton()
        for piece, score in self.vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {p for p, _ in self.vocabulary if len(p) == 1}
        self.unknown = min(s for _, s in self.vocabulary) - UNKNOWN_PENALTY
        self.by_bytes = {f"<0x{b:02X}>" for b in range(256)} <= {p for p, _ in self.vocabulary}
        self.spans_words = any(SPACE in p.lstrip(SPACE) for p, _ in self.vocabulary)

    def count_run(self, run: str) -> int:
        """Pieces of the best segmentation of ``run``."""
        n = len(run)
        best, pieces, odd = [-math.inf] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        best[0] = 0.0
        done = 0

        def unknown(end):  # after the pieces that end here, as a tie keeps those
            c = run[end - 1]
            if c not in self.single and best[end - 1] + self.unknown > best[end]:
                best[end] = best[end - 1] + self.unknown
                more = len(c.encode("utf-8", "surrogatepass")) if self.by_bytes else int(not odd[end - 1])
                pieces[end], odd[end] = pieces[end - 1] + more, True

        for last, (length, score) in self.automaton.iter(run):  # longest first at each end
            end = last + 1
            while done < end - 1:
                done += 1
                unknown(done)
            total = best[end - length] + score
            if total > best[end]:
                best[end], pieces[end], odd[end] = total, pieces[end - length] + 1, False
        while done < n:
            done += 1
            unknown(done)
        return pieces[n]


class _Counts(dict):
    """Counts by word, filled when first asked for."""

    def __init__(self, counter: UnigramCounter, lead: str):
        self.counter, self.lead = counter, lead

    def __missing__(self, word: str) -> int:
        n = self[word] = self.counter.count_run(self.lead + word)
        return n


def count_tokens(documents: DataFrame, vocabulary: list[tuple[str, float]], text: str = "text", max_cached: int = 1_000_000) -> DataFrame:
    """``documents`` with n_tokens of each whole text.

    A text is encoded as SentencePiece does without normalising: a space goes
    before it and spaces become ``SPACE``.  Null and empty texts have no tokens.
    """
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = UnigramCounter(vocabulary)
        words, runs = _Counts(counter, SPACE), _Counts(counter, "")

        def one(t):
            if not t:
                return 0
            if counter.spans_words:
                return counter.count_run(SPACE + t.replace(" ", SPACE))
            if "  " in t or SPACE in t or t[0] == " ":
                return sum(map(runs.__getitem__, WORD.findall(SPACE + t.replace(" ", SPACE))))
            return sum(map(words.__getitem__, t.split(" ")))

        for texts in batches:
            if len(words) + len(runs) > max_cached:
                words.clear()
                runs.clear()
            yield pd.Series(np.fromiter((one(t) for t in texts), np.int64, len(texts)))

    columns = [documents[c] for c in documents.columns if c != "n_tokens"]
    return documents.select(*columns, count(documents[text]).alias("n_tokens"))
