import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string"
PASSAGE = "alpha beta gamma delta epsilon zeta eta theta iota kappa"


def test_unlabelled_documents_with_a_letter_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None, "s"), (2, "12 !", None, "s"), (3, None, None, "s")], SCHEMA)
    assert [r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()] == [1]


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    texts = ["the first text is about ships", "a second one tells of mountains", "cooking rice takes some water", "numbers and their many uses"]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (9, texts[3]), (None, texts[3])]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted(zip(texts, [None, None, 7, 7]))


def test_only_contaminated_documents_go_whatever_their_id(spark, scratch):
    spark.createDataFrame([(1, PASSAGE)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, f"x {PASSAGE}"), (None, "clean"), (5, PASSAGE), (5, "also clean"), (6, None)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_benchmark_text(spark, docs, scratch).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(None, "clean"), (5, "also clean"), (6, None)}
