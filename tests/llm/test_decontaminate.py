import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.llm import decontaminate, spans

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, benchmark, width):
    found, inside, items = words(text), set(), set()
    for item, sample in benchmark:
        known = words(sample)
        n = min(width, len(known))
        windows = {tuple(known[i : i + n]) for i in range(len(known) - n + 1)} if n else set()
        for i in range(len(found) - n + 1):
            if n and tuple(found[i : i + n]) in windows:
                inside |= set(range(i, i + n))
                items.add(str(item))
    return len(found), len(inside), sorted(items)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text("ab É,", max_size=30), max_size=4), st.lists(st.text("aB é,", max_size=12), max_size=3))
def test_hits_equal_a_plain_search(texts, samples):
    benchmark = list(enumerate(samples))
    known = decontaminate.window_set(benchmark, 3)
    block = spans.words(pa.array([*texts, None], pa.string()), spans.ALPHANUMERIC)
    inside, items = decontaminate.hits(block, known)
    for k, text in enumerate([*texts, None]):
        a, b = block.first[k], block.first[k + 1]
        assert (b - a, inside[a:b].sum(), sorted(items.get(k, ()))) == expected(text, benchmark, 3)


def test_a_window_set_stays_near_the_size_of_its_text():
    # Made-up items: all words differ, but for one passage in every item and one item that repeats a word.
    shared = " ".join(f"same{k}" for k in range(13))
    rows = [(k, f"{shared} " + " ".join(f"w{k}x{j}" for j in range(400))) for k in range(500)] + [(500, "again " * 5000), (501, None), (502, "!")]
    known = decontaminate.window_set(rows)
    arrays = [known.text, *(a for w in known.windows.values() for a in vars(w).values())]
    assert sum(a.nbytes for a in arrays) < 9 * sum(len(text or "") for _, text in rows)
    assert max(np.diff(known.windows[13].first)) == 500 and len(known.windows[13].members) == 500 * 401 + 1
    block = spans.words(pa.array([shared, "again " * 14]), spans.ALPHANUMERIC)
    inside, items = decontaminate.hits(block, known)
    assert inside.all() and items == {0: {str(k) for k in range(500)}, 1: {"500"}}


def test_documents_and_spans_are_removed(spark):
    copied = " ".join(f"item{k}" for k in range(13))
    benchmark = spark.createDataFrame([(7, copied.upper()), (10, copied), (None, "x y"), (8, None), (9, "")], "item_id long, text string")
    long = " ".join(f"own{k}" for k in range(400))
    docs = spark.createDataFrame(
        [(1, f"before, {copied}! after", 5), (2, f"{long} {copied}", 5), (3, None, 5), (4, "", 5), (3, None, 5)], "doc_id long, text string, n_words int")
    found = {r.doc_id: r.benchmark_hits for r in decontaminate.find_benchmark_text(docs, benchmark).collect()}
    assert (found[1].n_words, found[1].n_hit, found[1]["items"], found[1].contaminated) == (15, 13, ["10", "7"], True)
    assert (found[2].n_hit, found[2].contaminated, found[3].n_words, found[4].n_hit) == (13, False, 0, 0)
    assert sorted(r.doc_id for r in decontaminate.remove_contaminated(docs, benchmark).collect()) == [2, 3, 3, 4]
    cut = decontaminate.remove_copied_spans(docs, benchmark)
    assert cut.columns == docs.columns and cut.where("doc_id = 1").first().text == "before, ! after"
    assert decontaminate.find_benchmark_text(docs, benchmark.limit(0)).where("benchmark_hits.n_hit > 0").count() == 0


def test_a_benchmark_in_several_sets_gives_the_same(spark, small, monkeypatch):
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    once = sorted(map(tuple, decontaminate.benchmark_contamination(spark, small).select(*columns).collect()))
    monkeypatch.setattr(decontaminate, "SET_BYTES", 4000)
    assert sorted(map(tuple, decontaminate.benchmark_contamination(spark, small).select(*columns).collect())) == once
    assert sum(r[2] > 0 for r in once) > 0


def test_every_document_is_scanned(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    benchmark = [tuple(r) for r in spark.read.parquet(f"{small}/benchmark.parquet").select("item_id", "text").collect()]
    got = {r.doc_id: r for r in decontaminate.benchmark_contamination(spark, small).collect()}
    assert len(got) == docs.count()
    for r in docs.where(F.col("doc_id") % 40 == 0).collect():
        assert (got[r.doc_id].n_words, got[r.doc_id].n_hit, got[r.doc_id].n_items) == (lambda n, h, i: (n, h, len(i)))(*expected(r.text, benchmark, 13))
