import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from strata.llm import toxicity


def test_stems_count_at_word_starts():
    stems = toxicity.Stems(["idiot", "crétin", "idiotic"])
    counts, words = stems.count(pa.array(["IDIOT idiots, nonidiot", "Crétine! idiotic", None, "", "id"]))
    assert dict(zip(stems.stems, counts[0])) == {"idiot": 2, "idiotic": 0, "crétin": 0}
    assert dict(zip(stems.stems, counts[1])) == {"idiot": 1, "idiotic": 1, "crétin": 1}
    assert words.tolist() == [3, 2, 0, 0, 1] and not counts[2:].any()


def test_label_model_counts_repeated_evidence_once():
    rng = np.random.default_rng(4)
    toxic = rng.random(3000) < 0.2
    good = [np.where(toxic, rng.random(3000) < 0.7, rng.random(3000) < 0.02) for _ in range(4)]
    noise = rng.random(3000) < 0.1
    fired = np.stack([*good, *[noise] * 6], axis=1).astype(float)
    found = toxicity.label_model(fired, np.full(3000, np.nan)) > 0.5
    assert (found == toxic).mean() > 0.97


def test_scores_of_odd_rows(spark):
    # Made-up insults serve as toxic texts.
    docs = spark.createDataFrame([
        *[(k, "you stupid idiot and loser " + "fine words here " * 5, 0.0) for k in range(20)], *[(k, "quite fine words here " * 6, 0.0) for k in range(20, 60)],
        (60, None, 0.0), (61, "", 0.0), (62, "fine " * 40_000, 0.0), (63, "idiot stupid moron", 0.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(k, int(k < 20)) for k in range(60)] + [(61, None)], "doc_id long, toxic int")
    classifier = toxicity.fit(docs, labels)
    got = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, classifier).collect()}
    assert len(got) == 64 and got[60] == got[61] < 0.5 and got[62] < 0.5 and got[63] > 0.5 and got[0] > 0.5 > got[30]
    unlabelled = toxicity.fit(docs, labels.limit(0))
    got = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, unlabelled).collect()}
    assert got[63] > 0.5 > got[30]
    assert toxicity.score_toxicity(docs.limit(0), classifier).count() == 0


def test_held_out_labels_are_met(spark, data_root):
    tables = f"{data_root}/sf0.1"
    got = toxicity.document_toxicity(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out")
    hits = {(r.toxic, r.predicted): r["count"] for r in got.groupBy("toxic", "predicted").count().collect()}
    assert hits[1, 1] > 0.85 * (hits[1, 1] + hits.get((1, 0), 0))
    assert hits.get((0, 1), 0) < 0.01 * hits[0, 0]
    assert got.where(~F.col("score").between(0, 1)).count() == 0


def test_words_begin_after_signs_beyond_ascii():
    stems = toxicity.Stems(["idiot", "crétin"])
    counts, words = stems.count(pa.array(["\u201cidiot\u201d", "\u00abcr\u00e9tin\u00bb", "\u2026idiot", "\u00a1IDIOT!", "\u00bf\u201cidiot", "nonidiot", None]))
    assert counts.sum(axis=1).tolist() == [1, 1, 1, 1, 1, 0, 0]


def test_silent_voters_change_nothing():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.1
    fired = (rng.random((4000, 12)) < np.where(truth, 0.4, 0.005)[:, None]).astype(float)
    labels = np.where(rng.random(4000) < 0.5, truth.astype(float), np.nan)
    alone = toxicity.label_model(fired, labels)
    assert ((alone > 0.5) == truth).mean() > 0.98
    assert np.allclose(alone, toxicity.label_model(np.hstack([fired, np.zeros((4000, 60))]), labels))
