"""The pipeline end to end: every stage keeps the documents' columns and drops what it should."""

import corpus_pipeline


def test_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    left = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.dtypes == docs.dtypes, name
        docs = spark.createDataFrame(kept.collect(), kept.schema)
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[-1] > left[0] / 3
    packed = corpus_pipeline.pack_documents(spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == left[-1]


def test_run_on_no_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0


def test_one_copy_stays_whole(spark, small_dir):
    # made-up documents: repeated rows and copies without an id
    texts = [" ".join(f"{name}{i}" for i in range(100)) for name in ("apple", "stone", "river")]
    rows = [(7, texts[0]), (7, texts[0]), (None, texts[0]), (9, texts[0]), (None, texts[1]), (None, texts[1]), (3, texts[2])]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    for stage in (corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.cut_repeated_passages):
        docs = stage(spark, docs, small_dir)
        assert sorted(((r.doc_id or 0), r.text) for r in docs.collect()) == [(0, texts[1]), (3, texts[2]), (7, texts[0])]


def test_shared_passages_of_over_fifty_words_go(spark, small_dir):
    # made-up documents: two share 51 words, which take 330 bytes; two others share 20
    def words(name, n):
        return " ".join(f"{name}{i:02}" for i in range(n))

    shared, few = words("bird", 51), words("fish", 20)
    texts = [f"{words('oak', 60)} {shared} {words('elm', 40)}", f"{words('ash', 50)} {shared}",
             f"{few} {words('fir', 60)}", f"{words('yew', 60)} {few}"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    kept = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, small_dir).collect()}
    assert "bird" not in kept[0].text + kept[1].text and "oak58" in kept[0].text and "elm00" in kept[0].text
    assert [kept[2].text, kept[3].text] == texts[2:] and kept[0].n_chars == len(kept[0].text)


def test_packing_takes_no_sample(spark, monkeypatch):
    # made-up documents
    docs = spark.createDataFrame([(i, f"tree {i} " * 9) for i in range(30)], "doc_id long, text string")
    monkeypatch.setattr(type(docs), "sample", None)
    packed = corpus_pipeline.pack_documents(spark, docs, "").collect()
    assert sorted(r.doc_id for r in packed) == list(range(30))
