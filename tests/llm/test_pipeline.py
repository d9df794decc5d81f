"""The stages on documents with planted cases."""

import corpus_pipeline
from tests.llm.rows import documents, prose


def test_planted_documents_go_and_clean_ones_stay(spark, tmp_path):
    clean = {i: prose(i, 120) for i in range(60)}
    passage, item = prose("passage", 80), prose("item", 30)
    texts = clean | {100: clean[3], 101: clean[4] + " more", 102: f"{prose(102, 90)} {passage} {prose(103, 90)}", 103: f"{prose(104, 90)} {passage} {prose(105, 90)}",
                     104: f"{prose(106, 60)} {item} {prose(107, 60)}", 105: None, 106: ""}
    toxic = {200 + i: prose(200 + i, 60) + " you scum. " + prose(300 + i, 20) for i in range(40)}  # made-up insults
    rows = [(i, t, "en", f"s{i % 4}", len(t or "")) for i, t in (texts | toxic).items()]
    rows.append(rows[5])
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 0, 1) for i in clean] + [(i, 1, 1) for i in list(toxic)[:30]]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        after = spark.read.parquet(f"{tmp_path}/{i}")
        if i < 4:
            assert after.columns == docs.columns
            seen.append({r["doc_id"]: r["text"] for r in after.collect()})
            assert len(seen[-1]) == after.count() or i == 0
        docs = after
    assert set(seen[0]) == set(texts)
    assert set(seen[1]) == set(texts) - {100, 101}
    assert set(seen[2]) == set(seen[1]) and passage[5:-5] not in seen[2][102] and seen[2][102].startswith(prose(102, 90)[:-8])
    assert all(seen[2][i] == t for i, t in clean.items())
    assert set(seen[3]) == set(seen[2]) - {104}
    assert set(docs.columns) >= {"doc_id", "taken"} and docs.count() > 30
    assert all(r["text"] == seen[3][r["doc_id"]] and r["taken"] > 0 for r in docs.collect())


def test_the_mixture_has_every_text_once(spark):
    texts = [(1, "a b"), (1, "c d"), (1, "c d"), (2, "e f g"), (None, "h")]
    got = corpus_pipeline.mix(spark, documents(spark, texts), "").collect()
    assert sorted((r["text"], r["taken"]) for r in got) == [("a b", 2), ("c d", 2), ("c d", 2), ("e f g", 3), ("h", 1)]


def test_near_copies_from_80_percent_on_go(spark):
    words = [f"w{i}" for i in range(104)]  # 100 shingles, of which a new ending of n words changes n
    texts = [(1, " ".join(words)), (2, " ".join(words[:94] + [f"x{i}" for i in range(10)])), (3, " ".join(words[:60] + [f"y{i}" for i in range(44)]))]
    got = corpus_pipeline.drop_near_duplicates(spark, documents(spark, texts), "").collect()
    assert sorted(r["doc_id"] for r in got) == [1, 3]


def test_repeated_passages_of_over_50_words_are_cut(spark):
    over, under = "a b c d e f g h i j ".split() * 5 + ["k"], [f"w{i}" for i in range(50)]
    texts = [(i, " ".join([f"start{i}", *passage, f"end{i}"])) for i, passage in enumerate([over, over, under, under])]
    got = {r["doc_id"]: r["text"].split() for r in corpus_pipeline.cut_repeated_passages(spark, documents(spark, texts), "").collect()}
    assert got == {0: ["start0", "end0"], 1: ["start1", "end1"], 2: texts[2][1].split(), 3: texts[3][1].split()}


def test_each_text_is_cut_once(spark):
    cut = corpus_pipeline.cut_repeated_passages(spark, documents(spark, [(1, "a b c")]), "")
    assert cut._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_run_equals_the_stages(spark, tmp_path):
    spark.createDataFrame([(1, "a b c", "en", "s", 5)], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert [(r["doc_id"], r["taken"]) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()] == [(1, 3)]
