import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from strata.llm import language_model


def tokens(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall("[^\x20\x09-\x0d]+", text), None]


class Plain:
    """The same model with dictionaries."""

    def __init__(self, texts):
        self.pairs, self.words = Counter(), Counter()
        for text in texts:
            line = tokens(text)
            self.words.update(line)
            self.pairs.update(zip([0, *line], line))
        self.n = self.words.total()
        self.before = Counter(w for _, w in self.pairs)
        self.after = defaultdict(list)
        for (v, _), n in self.pairs.items():
            self.after[v].append(n)
        self.d, self.dw = self.discounts(self.pairs), self.discounts(self.before)
        self.rest = sum(self.dw[min(3, n)] for n in self.before.values())
        self.totals = {v: (sum(n), sum(self.d[min(3, k)] for k in n)) for v, n in self.after.items()}

    @staticmethod
    def discounts(counts):
        n = [sum(c == k for c in counts.values()) for k in range(5)]
        if not all(n[1:]):
            return [0, 0.5, 1, 1.5]
        y = n[1] / (n[1] + 2 * n[2])
        return [0, 1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3]]

    def alone(self, w):
        return (self.before[w] - self.dw[min(3, self.before[w])] + self.rest / (len(self.words) + 1)) / len(self.pairs)

    def given(self, v, w):
        if v not in self.totals:
            return self.alone(w)
        total, rest = self.totals[v]
        return (self.pairs[v, w] - self.d[min(3, self.pairs[v, w])] + rest * self.alone(w)) / total

    def row(self, text):
        line = tokens(text)
        base = sum(math.log10((self.words[w] + 0.1) / (self.n + 0.1 * (len(self.words) + 1))) for w in line)
        return len(line), sum(w in self.words for w in line), base, sum(math.log10(self.given(v, w)) for v, w in zip([0, *line], line))


TEXTS = ["the cat sat on the mat", "The dog sat on\tthe cat", None, "", "the " * 3000, "ünïcode ünïcode the END", "a b a b a c a b d", "a b a b a c a b d", "x" * 90_000]


@pytest.mark.parametrize("part_bytes", [language_model.PART_BYTES, 2000])
def test_scores_equal_those_of_dictionaries(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(language_model, "PART_BYTES", part_bytes)
    docs = spark.createDataFrame([(t, "x", 1.0) for t in TEXTS], "text string, part string, score double")
    model, plain = language_model.fit(docs), Plain(TEXTS)
    assert (model.tokens, model.vocabulary, model.pairs) == (plain.words.total(), len(plain.words), len(plain.pairs))
    assert (len(model.layout.spread) > 0) and (model.layout.bits > 3) == (part_bytes == 2000)
    asked = [*TEXTS, "the unseen mat", "never before", "start end"]
    got = language_model.score_texts(spark.createDataFrame([(t,) for t in asked], "text string"), model).collect()
    for row, text in zip(got, asked):
        assert tuple(row.likelihood) == pytest.approx(plain.row(text), rel=1e-6)


def test_probabilities_add_up_to_one():
    plain = Plain(TEXTS)
    for v in (0, "the", "a", "never"):
        assert sum(plain.given(v, w) for w in [*plain.words, "unseen"]) == pytest.approx(1)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([("a b",)], "text string")
    model = language_model.fit(docs.limit(0))
    assert tuple(language_model.score_texts(docs, model).first().likelihood) == (3, 0, 0.0, 0.0)


def test_held_out_documents_are_more_likely_than_by_words_alone(spark, small):
    rows = language_model.document_likelihood(spark, small).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()}
    held_out = {i for i in texts if zlib.crc32(str(i).encode()) % 10 == 0}
    assert len(rows) == len(texts) and {r.doc_id for r in rows if r.held_out} == held_out
    plain = Plain([t for i, t in texts.items() if i not in held_out])
    for r in rows[::20]:
        assert (r.n_tokens, r.n_known, r.base_score, r.score) == pytest.approx(plain.row(texts[r.doc_id]), rel=1e-5)
        assert r.train_tokens == plain.words.total()
    assert sum(r.score for r in rows if r.held_out) > 0.95 * sum(r.base_score for r in rows if r.held_out)
