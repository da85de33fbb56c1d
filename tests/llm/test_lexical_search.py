import math
import re
from collections import Counter

import numpy as np
import pytest

from strata.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, k=20):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(n for _, _, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in queries:
        asked = Counter(terms(text))
        scored = []
        for doc_id, c, n in counted:
            m = 100 - 25 + 25 * n * n_docs // n_terms
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t, times in asked.items() if t in c)
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_query_equals_scoring_every_document(spark, small, monkeypatch):
    docs = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    queries = [tuple(r) for r in spark.read.parquet(f"{small}/benchmark.parquet").select("item_id", "text").collect()]
    expected = brute_force(docs, queries)
    assert sorted(map(tuple, lexical_search.benchmark_neighbours(spark, small).collect())) == expected
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 4000)
    assert sorted(map(tuple, lexical_search.benchmark_neighbours(spark, small).collect())) == expected


def test_odd_rows(spark):
    docs = [(1, "red Fox"), (2, "red fox"), (2, "red fox"), (3, None), (4, ""), (5, "-- ' --"), (None, "red red"), (6, "été red-hot " * 9000), (7, "blue"), (8, "fox " * 30)]
    queries = [("a", "RED fox fox"), ("b", None), ("c", ""), ("d", "nothing here"), ("e", "été"), (None, "red")]
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, score int, item_id string")
    asked = spark.createDataFrame(queries + queries[:1], "item_id string, text string")
    for k in (1, 2, 20):
        got = sorted(map(tuple, lexical_search.best_documents(frame, asked, k).collect()))
        assert got == brute_force(docs, [q for q in queries if q[0]], k)
    assert lexical_search.best_documents(frame.limit(0), asked).count() == 0
    assert lexical_search.best_documents(frame, asked.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_pair_bounds_skip_no_result_and_are_tighter(seed):
    rng = np.random.default_rng(seed)
    postings = [(t, r, int(c)) for t in range(12) for r in range(400) if (c := rng.integers(0, 6) * (rng.random() < 0.1 + t / 15))]
    t, r, c = map(np.array, zip(*postings))
    weights = np.arange(12, 0, -1) * 400
    block = lexical_search.Block(np.arange(400), rng.integers(5, 900, 400), t, r, c, weights, 400, 180_000)
    query = lexical_search.paired("q", Counter({k: 1 + k % 2 for k in range(11)}), weights)
    rows, scores = block.search(query, 1)
    least = int(np.sort(scores)[-20])
    top, best = block.search(query, least)
    assert dict(zip(top.tolist(), best.tolist())) == {a: b for a, b in zip(rows.tolist(), scores.tolist()) if b >= least}
    alone = sum(times * int(block.postings(term)[1].max()) for pair in query.pairs for term, times in pair)
    assert scores.max() <= sum(map(block.bound, query.pairs)) < alone
