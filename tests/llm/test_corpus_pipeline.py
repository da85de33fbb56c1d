import corpus_pipeline


def test_stages_hand_on_what_they_keep(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    seen, columns = {r[0] for r in docs.select("doc_id").collect()}, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small).checkpoint()
        kept = {r[0] for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and kept <= seen and len(kept) == docs.count() > 0.5 * len(seen), name
        seen = kept
    tokens = corpus_pipeline.run(spark, small)
    assert {r.doc_id for r in tokens.select("doc_id").collect()} == seen


def test_stages_take_an_empty_table(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small).count() == 0
