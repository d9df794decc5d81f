"""Language identification: known words first, character n-grams for the rest.

A word seen in training scores by its log frequency in each language.  An
unseen word backs off to its character n-grams, from the longest length at
which any of them is known down to single letters.

What a language gains by a word or n-gram is counted in Spark and kept in a
table that the tasks read; the driver only learns the languages' names and sizes.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import regex
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.llm.sampling import sample_classes
from sylvan.session import run_dir

WORD = regex.compile(r"\p{L}+")
UNKNOWN = "und"
WORD_MARK, GRAM_MARK = "=", "~"  # keep words and n-grams apart
SEED = 42  # of Spark's xxhash64


@dataclass
class LanguageModel:
    """``path`` holds (key, languages, gains): the hash of a marked word or n-gram, and what it adds to each language that has it."""

    languages: list[str]
    path: str
    longest: int


class Gains:
    """A model's table in memory, in order of its keys."""

    def __init__(self, model: LanguageModel):
        self.width, self.longest = len(model.languages), model.longest
        store, root = fs.FileSystem.from_uri(model.path)
        table = pq.read_table(root, filesystem=store).combine_chunks()
        keys, names, gains = (table.column(c).combine_chunks() if table.num_rows else None for c in ("key", "languages", "gains"))
        if keys is None:
            self.keys = np.zeros(0, np.int64)
            return
        order = np.argsort(keys := keys.to_numpy())
        self.keys, offsets = keys[order], names.offsets.to_numpy()
        self.begins, self.ends = offsets[:-1][order], offsets[1:][order]
        self.names, self.gains = names.values.to_numpy(), gains.values.to_numpy()

    def _rows(self, marked: list[str]) -> np.ndarray:
        """The row of each name, -1 if it is unknown."""
        hashes = np.fromiter((xxhash.xxh64_intdigest(m.encode("utf-8", "surrogatepass"), SEED) for m in marked), np.uint64, len(marked)).view(np.int64)
        at = np.searchsorted(self.keys, hashes)
        found = at < len(self.keys)
        found[found] = self.keys[at[found]] == hashes[found]
        return np.where(found, at, -1)

    def _add(self, out: np.ndarray, to: np.ndarray, rows: np.ndarray) -> None:
        """Add to each line in ``to`` the gains of its row."""
        sizes = self.ends[rows] - self.begins[rows]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.begins[rows] - ends + sizes, sizes)
        np.add.at(out, (np.repeat(to, sizes), self.names[at]), self.gains[at])

    def of(self, words: list[str]) -> np.ndarray:
        """What each word adds to each language: its own gains, or the mean of those of its longest known n-grams."""
        out = np.zeros((len(words), self.width))
        if not len(self.keys):
            return out
        rows = self._rows([WORD_MARK + w for w in words])
        self._add(out, np.flatnonzero(rows >= 0), rows[rows >= 0])
        left = np.flatnonzero(rows < 0)
        for n in range(self.longest, 0, -1):
            grams = [(i, GRAM_MARK + m[j : j + n]) for i in left.tolist() for m in (f"<{words[i]}>",) for j in range(len(m) - n + 1)]
            if not grams:
                continue
            rows, to = self._rows([g for _, g in grams]), np.array([i for i, _ in grams])
            rows, to = rows[rows >= 0], to[rows >= 0]
            self._add(out, to, rows)
            known, counts = np.unique(to, return_counts=True)
            out[known] /= counts[:, None]
            left = np.setdiff1d(left, known)
        return out


def _count_words(rows: DataFrame) -> DataFrame:
    """(lang, word, n) of ``rows`` (text, lang)."""
    def count(batches):
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, len(b), 1000)):
            by = defaultdict(Counter)
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by[lang].update(WORD.findall(text.lower()))
            flat = [(lang, w, k) for lang, words in by.items() for w, k in words.items()]
            langs, words, counts = zip(*flat) if flat else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(words, pa.string()), pa.array(counts, pa.int64())], ["lang", "word", "n"])

    return rows.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def fit_languages(labelled: DataFrame, max_docs: int = 20_000, least_seen: int = 2, longest: int = 4) -> LanguageModel:
    """Learn from ``labelled`` (text, lang).

    Of each language it reads about ``max_docs`` rows, drawn evenly by a hash of
    the text.  Every word seen ``least_seen`` times is kept; rarer ones count by
    their n-grams.  Rows with a null text or language teach nothing.
    """
    spark, folder = labelled.sparkSession, run_dir(labelled.sparkSession, "language")
    rows = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    _count_words(sample_classes(rows, "lang", "text", max_docs).select("text", "lang")).write.parquet(f"{folder}/words")
    counted = spark.read.parquet(f"{folder}/words")

    # Of each length, a language has as many n-grams as its words have places for them.
    places = [F.sum(F.col("n") * F.greatest(F.length("word") + 3 - k, F.lit(0))).alias(f"t{k}") for k in range(1, longest + 1)]
    totals = sorted(counted.groupBy("lang").agg(F.sum("n").alias("t0"), *places).collect())  # a row for each language
    least = [0.1 / (max((r[f"t{k}"] for r in totals), default=0) + 1.0) for k in range(longest + 1)]
    sizes = spark.createDataFrame(
        [(r["lang"], i, k, float(max(r[f"t{k}"], 1)), least[k]) for i, r in enumerate(totals) for k in range(longest + 1)],
        "lang string, number int, k int, total double, least double")

    marked = F.concat(F.lit("<"), "word", F.lit(">"))
    grams = lambda k: F.transform(
        F.sequence(F.lit(1), F.length(marked) - k + 1), lambda i: F.struct(F.lit(k).alias("k"), F.concat(F.lit(GRAM_MARK), F.substring(marked, i, F.lit(k))).alias("name")))
    own = F.array(F.struct(F.lit(0).alias("k"), F.concat(F.lit(WORD_MARK), "word").alias("name")))
    names = F.concat(own, *[F.when(F.length(marked) >= k, grams(k)).otherwise(F.slice(own, 1, 0)) for k in range(1, longest + 1)])
    found = counted.select("lang", "n", F.inline(names)).groupBy("lang", "k", "name").agg(F.sum("n").alias("n"))
    # The same small share goes to every language that lacks a name, so only what is above it needs keeping.
    gain = F.log(F.col("n") / F.col("total") + F.col("least")) - F.log("least")
    table = found.join(F.broadcast(sizes), ["lang", "k"]).groupBy("k", "name").agg(
        F.sum("n").alias("n"), F.collect_list(F.struct("number", gain.cast("float").alias("gain"))).alias("found"))
    table = table.where((F.col("k") > 0) | (F.col("n") >= least_seen))
    table.select(F.xxhash64("name").alias("key"), F.col("found.number").alias("languages"), F.col("found.gain").alias("gains")).write.parquet(f"{folder}/gains")
    return LanguageModel([r["lang"] for r in totals], f"{folder}/gains", longest)


def identify_language(documents: DataFrame, model: LanguageModel, text: str = "text", max_cached: int = 1_000_000) -> DataFrame:
    """``documents`` with lang_pred and score, its probability among the learned languages.

    Whole texts are read.  A null text, or one without a letter, is ``und``
    with score 0.  Ties go to the language that sorts first.  A task remembers
    the gains of words, up to ``max_cached`` numbers.
    """
    @F.pandas_udf("lang_pred string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        gains = Gains(model)
        index: dict[str, int] = {}
        table = np.zeros((0, gains.width))
        for texts in batches:
            names, scores = [], []
            for few in (texts[i : i + 200] for i in range(0, len(texts), 200)):  # the words of a whole batch take much memory
                if table.size > max_cached:
                    index, table = {}, table[:0]
                found = [WORD.findall(t.lower()) if t else [] for t in few]
                new = list(set().union(*found) - index.keys())
                index.update(zip(new, range(len(index), len(index) + len(new))))
                table = np.concatenate([table, gains.of(new)])
                for words in found:
                    if not words or not model.languages:
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    total = table[np.fromiter(map(index.__getitem__, words), np.int64, len(words))].sum(axis=0)
                    best = int(total.argmax())
                    names.append(model.languages[best])
                    scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    columns = [documents[c] for c in documents.columns if c not in ("lang_pred", "score")]
    return documents.select(*columns, judge(documents[text]).alias("_judged")).select("*", "_judged.*").drop("_judged")
