import re
from collections import Counter

from pyspark.sql import functions as F

from strata.llm import quality

WORD = re.compile("[^\x20\x09-\x0d]+")
TEXTS = [None, "", " \n ", "a b c a b c a b", "a b\na b\n\n \na b", "x" * 70_000, "a " * 9000, "#1 *2* $|<>& é É", "a b c d", "ab c d x abc d x", "one\r\ntwo\tone\x0btwo\none\r"]


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_ones(spark):
    docs = spark.createDataFrame([(k, t, 9) for k, t in enumerate(TEXTS)], "doc_id long, text string, n_words int")
    for r in quality.text_counts(docs).collect():
        assert tuple(r.counts) == expected(TEXTS[r.doc_id])


def test_query_counts_whole_texts_natively(spark, small):
    got = quality.document_quality(spark, small)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()}
    rows = got.collect()
    assert len(rows) == len(texts)
    for r in rows:
        counts = expected(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0]) and not (r.base_failed and r.kept)


def test_rules_are_grown_and_pruned():
    rows = [{"bad": int(a > 5 and b <= 2), "part": (a + b) % 3, "n": 2, "a": float(a), "b": float(b)} for a in range(10) for b in range(6)]
    rules = quality.learn_rules(rows, {"a": [float(x) for x in range(10)], "b": [float(x) for x in range(6)]})
    assert len(rules) == 1 and {(c.measure, c.above, c.threshold) for c in rules[0]} == {("a", True, 5.5), ("b", False, 2.5)}
    assert quality.learn_rules([], {}) == []


def test_without_labels_only_the_base_rules_hold(spark):
    docs = spark.createDataFrame([(1, " ".join(f"w{k}" for k in range(60))), (2, "short")], "doc_id long, text string")
    rules = quality.fit_rules(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int"))
    assert rules == [] and {r.doc_id: r.kept for r in quality.judge(docs, rules).collect()} == {1: True, 2: False}


def test_held_out_junk_is_rejected(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod("doc_id", F.lit(3)) == 0
    rules = quality.fit_rules(docs, labels.where(~held_out))
    judged = quality.judge(docs.join(labels.where(held_out), "doc_id"), rules).where("not base_failed")
    assert judged.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.98
