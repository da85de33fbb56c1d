import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import near_duplicates

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingles(text, width):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def expected(rows, width, percent):
    sets, group = {i: shingles(t, width) for i, t in rows}, {i: i for i, _ in rows}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {i: (len(s), top(i)) for i, s in sets.items()}


def edited(words, vocabulary, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(vocabulary)
    return words


def corpus(seed):
    """Made-up texts: families of edited copies, a hub with many near copies
    and short texts that share a line."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(300)]
    texts = []
    for _ in range(30):
        base = rng.choices(vocabulary, k=int(2 ** rng.uniform(0, 8)))
        texts += [edited(base, vocabulary, rng.choice([0, 1, 2, len(base) // 25]), rng) for _ in range(rng.choice([1, 2, 5]))]
    hub = rng.choices(vocabulary, k=120)
    texts += [edited(hub, vocabulary, rng.randint(1, 5), rng) for _ in range(60)]
    texts += [["all", "rights", "reserved", "by", "us", *rng.choices(vocabulary, k=rng.choice([1, 2, 3]))] for _ in range(40)]
    rng.shuffle(texts)
    return [(k, " ".join(t)) for k, t in enumerate(texts)] + [(1000, None), (1001, ""), (1002, " \n\t")]


def test_groups_equal_those_of_all_pairs(spark):
    for seed, width, percent in ((1, 4, 85), (2, 5, 80)):
        rows = corpus(seed)
        got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), width, percent)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == expected(rows, width, percent)


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 400), st.floats(0, 0.2), st.integers(0, 2**32), st.sampled_from([80, 85, 90]))
def test_similar_sets_share_a_key(size, change, seed, percent):
    rng = np.random.default_rng(seed)
    one = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
    other = np.unique(np.concatenate([one[rng.random(len(one)) >= change / 2], rng.integers(0, 2**64, int(change * size / 2), dtype=np.uint64)]))
    both = len(np.intersect1d(one, other))
    apart = len(one) + len(other) - 2 * both
    assert near_duplicates.least_difference(near_duplicates.parity_bits(one), near_duplicates.parity_bits(other)) <= apart if len(other) else True
    if apart and 100 * both >= percent * (apart + both):
        assert len(np.intersect1d(near_duplicates.range_keys(one, percent), near_duplicates.range_keys(other, percent)))


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(5, text, "a"), (3, text.upper(), "b"), (9, text + " more", "c"), (4, "other words here", "d"), (None, text, "e"), (6, None, "f"), (7, "", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.node for r in kept.collect()) == ["b", "d", "e", "f", "g"]
    assert near_duplicates.keep_one_of_each_group(docs.limit(0)).count() == 0


def test_short_texts_are_one_shingle():
    sets = near_duplicates.shingle_sets(pa.array(["a b", "A  b", "a b c d e", None]), 4)
    assert [len(s) for s in sets] == [1, 1, 2, 0] and sets[0] == sets[1]


def test_similar_sets_of_very_different_sizes_share_a_key():
    rng = np.random.default_rng(5)
    for percent in (20, 50, 60, 80):
        for size in (10, 100, 777):
            one = np.unique(rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2))
            part = np.sort(rng.permutation(one)[: -(-len(one) * percent // 100)])
            assert len(np.intersect1d(near_duplicates.range_keys(one, percent), near_duplicates.range_keys(part, percent)))


@pytest.mark.parametrize("size", [6, 12, 25, 40, 100, 200])
def test_unrelated_texts_share_no_key(size):
    rng = np.random.default_rng(size)
    sets = np.sort(rng.integers(0, 1 << 63, (10_000, size), dtype=np.uint64) << np.uint64(1), axis=1)
    keys, times = np.unique(np.concatenate([np.unique(near_duplicates.range_keys(s, 80)) for s in sets]), return_counts=True)
    assert len(keys) and times.max() == 1


def test_pairs_grow_with_the_classes_and_not_with_their_ranges(spark, monkeypatch):
    """Made-up classes that share 40 ranges: two groups and some classes outside them."""
    rng = np.random.default_rng(3)
    shared = spark.createDataFrame([(key, node, 60) for key in range(40) for node in range(60)], "key long, node long, size long")
    assert near_duplicates._first_pairs(shared).count() <= 2 * 60
    groups = spark.createDataFrame([(node, 0 if node < 40 else 40) for node in range(55)], "node long, label long")
    base = np.unique(rng.integers(0, 2**64, 300, dtype=np.uint64))
    sketches = spark.createDataFrame([(node, 300, near_duplicates.parity_bits(base)) for node in range(60)], "node long, n long, bits binary")
    apart = 40 * 20 + 15 * 5 + 5 * 4 // 2
    assert near_duplicates._stray_pairs(shared, groups, sketches, 80).count() == apart
    monkeypatch.setattr(near_duplicates, "_ordered", lambda pairs: pairs)
    assert near_duplicates._stray_pairs(shared, groups, sketches, 80).count() <= 2 * apart


def test_sketches_of_a_block_keep_their_length():
    rng = np.random.default_rng(4)
    one, other = (np.unique(rng.integers(0, 2**64, size, dtype=np.uint64)) for size in (300, 20))
    near = np.sort(np.concatenate([one[:262], rng.integers(0, 2**64, 38, dtype=np.uint64)]))
    sets = [one, near, other]
    block = pa.table({"node": [1, 2, 3], "group": [1, 2, 3], "n": [len(s) for s in sets], "stray": [True, False, False], "bits": [near_duplicates.parity_bits(s) for s in sets]})
    assert near_duplicates._block_pairs(block, 80).num_rows == 0
