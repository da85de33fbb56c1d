from pyspark.sql import functions as F

from strata.llm import language, sampling

# Made-up texts in the letters of two languages.
LEFT, RIGHT = "baba dada gaga bada gaba", "όλο μέρα νερό φως ήλιος"


def test_texts_go_to_the_nearest_language(spark):
    labelled = spark.createDataFrame([(1, LEFT, "x"), (2, LEFT * 3, "x"), (3, RIGHT, "y"), (4, None, "y"), (5, LEFT, None)], "doc_id long, text string, lang string")
    known = language.language_vectors(labelled)
    assert known[0] == ["x", "y"]
    docs = spark.createDataFrame([(1, "GABA dada", 0), (2, "νερό", 0), (3, None, 0), (4, "", 0), (5, "12 !?", 0), (6, "gada " * 30_000, 0)], "doc_id long, text string, score int")
    got = {r.doc_id: r.language for r in language.identify_language(docs, known).collect()}
    assert [got[k].lang_pred for k in range(1, 7)] == ["x", "y", "und", "und", "und", "x"]
    assert all(0 <= r.score <= 1 for r in got.values()) and got[3].score == 0


def test_without_labels_nothing_is_known(spark):
    labelled = spark.createDataFrame([], "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, LEFT)], "doc_id long, text string")
    assert language.identify_language(docs, language.language_vectors(labelled)).first().language.lang_pred == "und"


def test_held_out_documents_are_recognised(spark, small):
    got = language.document_languages(spark, small)
    truth = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang")
    assert got.count() == truth.count()
    right = got.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_samples_keep_near_their_bound(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    assert sampling.about(rows, "doc_id", 30_000).count() == 20_000
    assert 4_000 < sampling.about(rows, "doc_id", 5_000).count() < 6_000
