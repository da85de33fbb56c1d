import re
from collections import Counter
from itertools import permutations

from strata.llm import filter_audit


def failures(rows):
    """The filters that each (doc_id, text) row fails, by plain Python."""
    out = []
    for doc_id, text in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        failed = "A" * (len(words) < 100) + "B" * (100 * len(set(words)) < 80 * len(words))
        failed += "C" * (100 * len(re.findall("[A-Z]", text)) > 10 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))
        copy = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t in rows)
        out.append(failed + "E" * copy)
    return out


def brute_force(rows):
    """rows: (part, failed letters, good, toxic)."""
    out = {}
    for part in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == part]
        removed_by = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                redundant = sum(name in r[1] for r in mine) - len(gone)
                left = [r for r in left if name not in r[1]]
                removed_by[name] += len(gone)
                out[part, order, step] = [len(left), len(gone), redundant, sum(r[1] == name for r in mine), sum(r[2] for r in gone), sum(r[3] for r in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return out


def collected(df):
    return {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley] for r in df.collect()}


LONG = " ".join(f"w{k}" for k in range(150))
TEXTS = [(1, LONG), (2, LONG), (2, LONG), (3, None), (4, ""), (None, LONG), (None, "#"), (5, LONG + " #"), (6, "A B " * 80), (7, "a\x0bb\x1cc " * 90), (8, "é" * 70_000), (9, LONG.upper())]


def test_failures_equal_plain_ones(spark):
    docs = spark.createDataFrame([(i, t, k, 0) for k, (i, t) in enumerate(TEXTS)], "doc_id long, text string, at int, failed int")
    got = {r.at: "".join(x for k, x in enumerate("ABCDE") if r.failed >> k & 1) for r in filter_audit.failed_filters(docs.drop("failed")).collect()}
    assert [got[k] for k in range(len(TEXTS))] == failures(TEXTS)


def test_packed_counts_do_not_run_over():
    many = (1 << 63) + 5
    total = many * filter_audit.packed_outcomes(0b10010, "ABCDE")
    fields = [total >> 64 * k & (1 << 64) - 1 for k in range(2400)]
    assert set(fields) == {0, many}


def test_query_equals_replaying_every_order(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text", "lang").collect()
    labels = {r.doc_id: r for r in spark.read.parquet(f"{tiny}/labels.parquet").collect()}
    failed = failures([(r.doc_id, r.text) for r in docs])
    rows = [(r.lang or "", f, r.doc_id in labels and labels[r.doc_id].quality == 1, r.doc_id in labels and labels[r.doc_id].toxic == 1) for r, f in zip(docs, failed)]
    assert collected(filter_audit.filter_interactions(spark, tiny)) == brute_force(rows)


def test_unlabelled_and_missing_rows(spark):
    schema = "part string, failed int, good boolean, toxic boolean"
    assert filter_audit.audit_orders(spark.createDataFrame([], schema)).count() == 0
    got = collected(filter_audit.audit_orders(spark.createDataFrame([("", 3, None, None), ("", 3, None, None), ("", 0, True, None)], schema)))
    assert got == brute_force([("", "AB", False, False), ("", "AB", False, False), ("", "", True, False)])
