"""Toxicity from document labels by multiple-instance learning.

A label says that a document is toxic, not which sentence is.  Every sentence
gets a probability from the telling words in it, and a document is toxic if any
sentence is: ``1 - product(1 - p)``, the noisy-or.  The weights are fitted to
the document labels through that product, so blame settles on the sentences
that explain them, and the scorer can point at the sentence.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylvan.llm.sampling import sample_classes
from sylvan.session import run_dir

WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"[.!?\n]+")


@dataclass
class SentenceModel:
    """Weights of telling words, the sentence bias, and the chance without any evidence."""

    weights: dict[str, float]
    bias: float
    background: float

    def sentences(self, text: str) -> list[tuple[str, float]]:
        """The sentences with a telling word, each with its probability."""
        found = []
        for sentence in SENTENCE_END.split(text):
            z = [self.weights[w] for w in set(WORD.findall(sentence.lower())) if w in self.weights]
            if z:
                found.append((sentence.strip(), 1 / (1 + np.exp(-(self.bias + sum(z))))))
        return found

    def score(self, text: str | None) -> tuple[float, str | None]:
        """Probability of the document and its most toxic sentence, if one has evidence."""
        if not text or self.weights.keys().isdisjoint(WORD.findall(text.lower())):
            return self.background, None
        found = self.sentences(text)
        clean = (1 - self.background) * float(np.prod([1 - p for _, p in found]))
        return 1 - clean, max(found, key=lambda x: x[1])[0] if found else None


def _words_of(batches):
    for batch in batches:
        words, labels = [], []
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            own = set(WORD.findall(text.lower()))
            words.extend(own)
            labels.extend([label] * len(own))
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(labels, pa.int32())], ["word", "label"])


def _fit(bags: pa.ListArray, y: np.ndarray, weight: np.ndarray, n_words: int, steps: int) -> tuple[np.ndarray, float]:
    """Weights and bias that maximise the weighted likelihood of the labels under the noisy-or."""
    sentences = bags.flatten()
    doc = np.repeat(np.arange(len(bags), dtype=np.int32), bags.value_lengths())
    of = np.repeat(np.arange(len(doc), dtype=np.int32), sentences.value_lengths())
    word = sentences.flatten().to_numpy()
    theta, bias = np.full(n_words, 1.0), -2.0
    m, v = np.zeros(n_words + 1), np.zeros(n_words + 1)
    for step in range(1, steps + 1):
        z = bias + np.bincount(of, theta[word], len(doc))
        p = np.clip(1 / (1 + np.exp(-z)), 1e-9, 1 - 1e-9)
        log_clean = np.bincount(doc, np.log1p(-p), len(y)) - 1e-4
        toxic = -np.expm1(log_clean)
        pull = np.where(y[doc] == 1, -(1 - toxic[doc]) / toxic[doc], 1.0) * p * weight[doc]
        grad = np.append(np.bincount(word, pull[of], n_words) + 0.05 * theta, pull.sum() + 0.05 * bias)
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        move = 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        theta, bias = np.maximum(theta - move[:-1], 0), bias - move[-1]
    return theta, float(bias)


def fit_toxicity(
    labelled: DataFrame, max_docs: int = 20_000, max_words: int = 2_000, min_evidence: float = 20.0, steps: int = 300
) -> SentenceModel:
    """Fit the sentence model to ``labelled`` (text, toxic 0/1, and weight if rows stand for several).

    It learns from ``max_docs`` rows of each label, about, drawn evenly by hash,
    and weighs them so that both labels keep their shares.
    Words enter by a likelihood-ratio test of documents with against documents
    without them (``min_evidence``), at most ``max_words``.  Rows with a null
    text or label teach nothing; without labels of both kinds the model has no
    words and scores every text alike, at the share of toxic labels.
    """
    stands_for = F.col("weight") if "weight" in labelled.columns else F.lit(1.0)
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic"), stands_for.alias("for")).where(F.col("text").isNotNull() & F.col("toxic").isin(0, 1))
    rows = sample_classes(rows, "toxic", "text", max_docs)
    rows = rows.select("text", "toxic", (F.col("weight") * F.col("for")).alias("weight"))
    count = {r["toxic"]: (r["n"], r["w"]) for r in rows.groupBy("toxic").agg(F.count("*").alias("n"), F.sum("weight").alias("w")).collect()}
    (bad, all_bad), (good, all_good) = count.get(1, (0, 0.0)), count.get(0, (0, 0.0))
    if not bad or not good:
        return SentenceModel({}, 0.0, min(bad, 1) * 0.999 if bad + good else 0.0)

    seen = rows.mapInArrow(_words_of, "word string, label int").groupBy("word").agg(
        F.sum("label").cast("double").alias("a"), F.sum(1 - F.col("label")).cast("double").alias("b"))
    share = (F.col("a") + F.col("b")) / (bad + good)
    part = lambda x, expected: F.when(x > 0, x * F.log(x / expected)).otherwise(0.0)
    gain = 2 * (part(F.col("a"), share * bad) + part(F.col("b"), share * good)
                + part(bad - F.col("a"), (1 - share) * bad) + part(good - F.col("b"), (1 - share) * good))
    telling = seen.where(F.col("a") * good > F.col("b") * bad).withColumn("gain", gain).where(F.col("gain") >= min_evidence)
    vocabulary = [r["word"] for r in telling.orderBy(F.desc("gain"), "word").limit(max_words).collect()]
    if not vocabulary:
        return SentenceModel({}, 0.0, min(0.49, all_bad / (all_bad + all_good)))
    index = {w: i for i, w in enumerate(vocabulary)}

    def evidence(batches):
        for batch in batches:
            bags = [[ids for s in SENTENCE_END.split(t) if (ids := sorted({index[w] for w in WORD.findall(s.lower()) if w in index}))]
                    for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(bags, pa.list_(pa.list_(pa.int32()))), batch.column(1), batch.column(2)], ["bag", "toxic", "weight"])

    got = rows.mapInArrow(evidence, "bag array<array<int>>, toxic int, weight double").where(F.size("bag") > 0).toArrow()
    bags, y, weight = (pa.concat_arrays(c.chunks) for c in got.columns)
    y, weight = y.to_numpy(), weight.to_numpy()
    theta, bias = _fit(bags, y, weight, len(vocabulary), steps)
    silent = all_bad - float(weight[y == 1].sum())
    background = min(0.49, (silent + 0.5) / (all_bad + all_good - float(weight.sum()) + 1))
    return SentenceModel({w: float(t) for w, t in zip(vocabulary, theta) if t > 1e-3}, bias, background)


def score_toxicity(documents: DataFrame, model: SentenceModel, text: str = "text") -> DataFrame:
    """``documents`` with toxicity (0 to 1) and toxic_sentence (the likeliest, or null).

    Whole texts are read.  Null and empty texts get the chance of a text without evidence.
    """
    @F.pandas_udf("toxicity double, toxic_sentence string")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.score(t) for t in texts], columns=["toxicity", "toxic_sentence"])

    columns = [documents[c] for c in documents.columns if c not in ("toxicity", "toxic_sentence")]
    return documents.select(*columns, judge(documents[text]).alias("_judged")).select("*", "_judged.*").drop("_judged")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, max_docs: int = 20_000) -> DataFrame:
    """(doc_id, text, label, weight) of about ``max_docs`` documents for each value of the label, drawn by a hash of their ids.

    A row's weight is the number of labelled documents that it stands for.

    Ids with conflicting labels are left out.  As the ids drawn are few, they
    are broadcast to the documents, whose texts stay where they are; the texts
    found are written once, since a fit reads them several times.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(
        F.min(label).alias(label), F.max(label).alias("other")).where(F.col(label) == F.col("other")).select("doc_id", label)
    known = sample_classes(known, label, "doc_id", max_docs)
    path = run_dir(documents.sparkSession, "labelled_texts")
    documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").write.parquet(path)
    return documents.sparkSession.read.parquet(path)
