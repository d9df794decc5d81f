"""Learned operators on rows whose answer is known: held-out accuracy and limits."""

import random
from collections import Counter

import numpy as np
import pytest

from sylvan.llm.language import Gains, fit_languages, identify_language
from sylvan.llm.quality import MEASURES, choose_cutoffs, describe_texts, keep_by_risk, text_counts, upper_bound
from sylvan.llm.toxicity import fit_toxicity, labelled_texts, score_toxicity
from tests.llm.rows import documents, prose

INSULTS = ("fool", "scum", "trash")  # made-up toxic texts are prose with one of these


def texts_with_insults(n, seed):
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        sentences = [prose(pick.random(), 12).capitalize() + "." for _ in range(pick.randrange(1, 12))]
        toxic = i % 4 == 0
        if toxic:
            sentences[pick.randrange(len(sentences))] = f"You are {pick.choice(INSULTS)} of the plot."
        rows.append((" ".join(sentences), int(toxic)))
    return rows


def test_toxic_sentences_are_found_in_unseen_documents(spark):
    kind = "text string, toxic int, toxicity int"
    known = [(t, y, 0) for t, y in texts_with_insults(800, 1)] + [(None, 1, 0), ("x", None, 0), ("", 0, 0)]
    model = fit_toxicity(spark.createDataFrame(known, kind))
    unseen = texts_with_insults(400, 2) + [(prose(7, 40_000), 0), ("", 0), (None, 0)]
    got = score_toxicity(spark.createDataFrame([(t, y, 0) for t, y in unseen], kind), model).collect()
    assert all((r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in got)
    assert all(any(w in r["toxic_sentence"] for w in INSULTS) for r in got if r["toxic"])


def test_rare_toxic_texts_are_learned_from_a_large_table(spark):
    clean = [(prose(i, 30), 0) for i in range(6000)]
    toxic = [(prose(-i, 20) + f". You {INSULTS[0]}. " + prose(i + 9000, 5), 1) for i in range(1, 41)]
    model = fit_toxicity(spark.createDataFrame(clean + toxic, "text string, toxic int"), max_docs=300)
    assert model.score(f"{prose(-99, 20)}. Such a {INSULTS[0]}.")[0] >= 0.5
    assert model.score(prose(-98, 30))[0] < 0.02


def test_labels_are_drawn_by_class(spark):
    docs = documents(spark, [(i, f"text {i}") for i in range(3000)])
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(3000)], "doc_id long, toxic int")
    got = labelled_texts(docs, labels, "toxic", max_docs=100).collect()
    assert sum(r["toxic"] for r in got) == 20 and 60 < len(got) - 20 < 140
    assert {(r["toxic"], round(r["weight"], 6)) for r in got} == {(1, 1.0), (0, 29.8)}


@pytest.mark.parametrize("labels", [[], [("good text", 0)], [("bad text", 1)]])
def test_toxicity_without_both_labels(spark, labels):
    model = fit_toxicity(spark.createDataFrame(labels, "text string, toxic int"))
    assert 0 <= model.score("any text")[0] <= 1


def test_languages_of_unseen_texts(spark):
    words = {"en": "the tree and of stand with forest grows".split(), "de": "der baum und von wald mit wächst über".split(), "fr": "le arbre et de forêt avec pousse où".split()}
    known = [(prose(f"{k}{i}", 30, w), k) for k, w in words.items() for i in range(60)] + [(None, "en"), ("text", None)]
    model = fit_languages(spark.createDataFrame(known, "text string, lang string"))
    texts = [(i, prose(f"{i}", 5, w)) for i, w in enumerate(words.values())]
    texts += [(3, "Wäldern"), (4, None), (5, "12 -- ½ ② Ⅷ"), (6, ""), (7, prose(1, 50_000, words["fr"]))]
    got = identify_language(documents(spark, texts, extra=("score",)), model).collect()
    assert [r["lang_pred"] for r in sorted(got)] == ["en", "de", "fr", "de", "und", "und", "und", "fr"]
    assert all(0 <= r["score"] <= 1 for r in got)


def test_gains_equal_those_counted_by_hand(spark):
    """Made-up texts: every word and n-gram is counted in plain Python."""
    texts = {"x": ["aba ab aba", "abc ab", "zz"], "y": ["ab bcd bcd", "éa éa q"]}
    model = fit_languages(spark.createDataFrame([(t, k) for k, ts in texts.items() for t in ts], "text string, lang string"), longest=3)
    assert model.languages == ["x", "y"]
    words = {k: Counter(" ".join(ts).split()) for k, ts in texts.items()}
    grams = {n: {k: Counter() for k in texts} for n in (1, 2, 3)}
    for k, seen in words.items():
        for w, times in seen.items():
            for n in grams:
                for j in range(len(w) + 3 - n):
                    grams[n][k][f"<{w}>"[j : j + n]] += times

    def gain(counts, name):
        least = 0.1 / (max(sum(c.values()) for c in counts.values()) + 1)
        return np.array([np.log(c[name] / sum(c.values()) + least) - np.log(least) for c in counts.values()])

    def by_hand(word):
        if sum(c[word] for c in words.values()) > 1:
            return gain(words, word)
        for n in (3, 2, 1):
            own = [f"<{word}>"[j : j + n] for j in range(len(word) + 3 - n)]
            known = [gain(grams[n], g) for g in own if any(c[g] for c in grams[n].values())]
            if known:
                return np.mean(known, axis=0)
        return np.zeros(2)

    asked = ["ab", "aba", "bcd", "éa", "abc", "zz", "q", "abcd", "bbb", "é", "ñ", "xyz"]
    assert np.allclose(Gains(model).of(asked), [by_hand(w) for w in asked], atol=1e-5)


def test_without_labelled_texts_no_language_is_known(spark):
    model = fit_languages(spark.createDataFrame([(None, "en"), ("a", None)], "text string, lang string"))
    assert [r["lang_pred"] for r in identify_language(documents(spark, [(1, "word")]), model).collect()] == ["und"]
    assert identify_language(documents(spark, []), model).count() == 0


def test_rare_languages_are_learned_from_a_large_table(spark):
    rare = "tréð og skógur með vex fjall".split()
    known = [(prose(i, 30), "en") for i in range(6000)] + [(prose(i, 12, rare), "is") for i in range(5)]
    model = fit_languages(spark.createDataFrame(known, "text string, lang string"), max_docs=200)
    texts = [(0, prose(-1, 12, rare)), (1, prose(-2, 12)), (2, prose(-3, 200))]
    assert [r["lang_pred"] for r in sorted(identify_language(documents(spark, texts), model).collect())] == ["is", "en", "en"]


def counts_by_force(text):
    text = text or ""
    words = text.encode().split()
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(triples)
    covered = {i + k for i, t in enumerate(triples) if seen[t] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.encode().split()]
    return len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_counts_of_texts():
    pick = random.Random(3)
    texts = [None, "", " \n ", "a a a", "a a a a", "é b # *", "x\n\nx\nx y\nx"] + [
        "".join(pick.choice("ab é#\n  ") for _ in range(pick.randrange(200))) for _ in range(300)]
    for t in texts:
        assert text_counts(t) == counts_by_force(t), repr(t)


def test_exact_bound():
    assert upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** (1 / 100), abs=1e-9)
    assert upper_bound(3, 10, 0.05) == pytest.approx(0.6066242, abs=1e-6)
    assert upper_bound(5, 5, 0.05) == 1.0


def test_cutoffs_need_enough_labels():
    good = [("en", "symbols", 0, 2000), ("en", "symbols", 3, 5), ("xx", "symbols", 0, 20), (None, "symbols", 1, 3000)]
    assert choose_cutoffs(good, 0.05, 0.05) == {("en", "symbols"): 0, (None, "symbols"): 1}


def test_all_measures_together_reject_few_good_documents():
    rows = [("en", m, at, n) for m in MEASURES for at, n in ((10, 95_500), (50, 4_500))]  # each measure finds others too high
    cutoffs = choose_cutoffs(rows, 0.05, 0.05)
    assert sum(n for _, m, at, n in rows if at > cutoffs["en", m]) <= 5_000
    assert min(cutoffs.values()) == 10


def test_bad_texts_go_and_good_ones_stay(spark):
    good = [(i, prose(i, 80)) for i in range(600)]
    bad = [(1000 + i, " ".join(f"{w}###" for w in prose(i + 5000, 80).split())) for i in range(50)]
    other = [(2000, None), (2001, "too short"), (2002, "again and again " * 50), (2003, prose(9, 30_000))]
    docs = documents(spark, good + bad + other, extra=("n_words", "kept"))
    labels = spark.createDataFrame([(i, 1) for i, _ in good[::2]] + [(i, 0) for i, _ in bad] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in keep_by_risk(describe_texts(docs), labels).collect()}
    assert len(got) == 654
    assert sum(not got[i]["kept"] for i, _ in good) <= 0.05 * len(good)
    assert not any(got[i]["kept"] for i, _ in bad)
    assert [got[i]["base_failed"] for i in (2000, 2001, 2002)] == [True] * 3
    assert all(r["kept"] != r["base_failed"] for r in keep_by_risk(describe_texts(docs), labels.limit(0)).collect())
