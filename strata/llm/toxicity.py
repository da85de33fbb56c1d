"""Toxicity scores learned from many weak voters.

A voter looks for one thing in a text: words that start with a stem, shouting,
or several such hits. Some stems are given below, the others are those that
labelled toxic texts have far more often than clean ones. A generative label
model estimates how often each voter fires on toxic and on clean texts and how
much voters repeat each other, counts repeated evidence once, and so gives
every training text a probability of being toxic. The annotators' own labels
are one more voter in it. A linear classifier trained on these probabilities
scores all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import sampling, spans
from strata.sources.tables import read_table

#: Labelled documents that voters and classifier are fitted on, at most about.
TRAINING_ROWS = 12_000
#: Stems kept, those that tell most first.
STEMS = 200
#: What a stem must tell at least, in nats: chance alone does not reach it among a million stems.
LEAST_GAIN = 10.0

#: Word starts of common insults in English, German, French and Spanish.
INSULTS = [
    "asshole", "bastard", "bitch", "clown", "crap", "cunt", "disgusting", "dumb", "fuck", "idiot", "imbecile", "loser", "moron", "pathetic", "scum",
    "shit", "stupid", "trash", "ugly", "worthless", "abschaum", "arschloch", "dummkopf", "hurensohn", "idioten", "scheiß", "connard", "salaud",
    "crétin", "merde", "ordure", "cabrón", "estúpid", "gilipollas", "imbécil", "mierda", "pendejo",
]

LETTERS = np.zeros(256, dtype=bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True
_WEIGHTS = spans.mixed(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def _after_signs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Where the letters of each word begin, after quotation marks, dashes and
    other signs beyond ASCII (U+00A0 to U+00BF and U+2000 to U+207F)."""
    start = start.copy()
    left = np.arange(len(start))
    while len(left):
        lead, after = data[start[left]], data[start[left] + 1]
        size = np.where(lead == 0xC2, 2, np.where((lead == 0xE2) & (after >> 1 == 0x40), 3, 0))
        left, size = left[size > 0], size[size > 0]
        start[left] = np.minimum(start[left] + size, end[left])
        left = left[start[left] < end[left]]
    return start


class Stems:
    """Counts, for each text, the words that start with each of the stems."""

    def __init__(self, stems: list[str]):
        self.stems = sorted(stems)
        raw = [x.encode() for x in self.stems]
        self.first = np.zeros(1 << 16, bool)
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for x in raw:
            self.first[x[0] << 8 | x[1]] = True
        for length in {len(x) for x in raw}:
            places = np.array([k for k, x in enumerate(raw) if len(x) == length])
            hashes = self._hash(np.array([list(raw[k]) for k in places], np.uint64))
            order = np.argsort(hashes)
            self.by_length[length] = hashes[order], places[order]

    @staticmethod
    def _hash(letters: np.ndarray) -> np.ndarray:
        return (letters * _WEIGHTS[: letters.shape[1]]).sum(axis=1, dtype=np.uint64)

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """A row of counts for each text, and its number of words."""
        words = spans.words(pc.utf8_lower(texts), LETTERS, lower=False)
        data = np.append(words.data, [0, 0])
        start = _after_signs(data, words.start, words.end)
        size = words.end - start
        some = np.flatnonzero(self.first[data[start].astype(np.int64) << 8 | data[np.minimum(start + 1, len(words.data))]])
        out = np.zeros((len(texts), len(self.stems)), np.int64)
        for length, (hashes, places) in self.by_length.items():
            long = some[size[some] >= length]
            found = self._hash(data[start[long][:, None] + np.arange(length)].astype(np.uint64))
            at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            hit = hashes[at] == found
            np.add.at(out, (np.searchsorted(words.first, long[hit], "right") - 1, places[at[hit]]), 1)
        return out, np.diff(words.first)


def _shouting(texts: pa.Array) -> np.ndarray:
    """Whether most letters of a text are capitals, or it has many '!'."""
    data, offsets = spans.text_bytes(texts)
    sums = [np.append(0, np.cumsum(x))[offsets] for x in ((data >= 65) & (data <= 90), (data >= 97) & (data <= 122), data == 33)]
    capital, small, marks = (np.diff(x) for x in sums)
    return np.stack([capital > small, marks * 20 > capital + small], axis=1)


def features(counts: np.ndarray, words: np.ndarray, shouting: np.ndarray) -> np.ndarray:
    """What the classifier sees: hits by stem, all hits, also for the length of
    the text, and shouting."""
    total = counts.sum(axis=1, keepdims=True)
    dense = total / np.sqrt(np.maximum(words, 1))[:, None]
    return np.hstack([np.log1p(counts), np.log1p(total), np.minimum(dense, 3), total >= 2, total >= 3, shouting]).astype(np.float64)


def votes(counts: np.ndarray, shouting: np.ndarray) -> np.ndarray:
    """Which voters call a text toxic."""
    total = counts.sum(axis=1, keepdims=True)
    return np.hstack([counts > 0, total >= 2, total >= 4, shouting]).astype(np.float64)


def _shares(rest: np.ndarray) -> np.ndarray:
    """How much new evidence each voter has, given how alike voters deviate. One
    that always says the same has none."""
    spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
    alike = np.abs(rest.T @ rest / max(len(rest), 1) / np.outer(spread, spread))
    return (spread > 1e-6) / np.maximum(1, np.where(alike > 0.1, alike, 0).sum(axis=1))


def label_model(fired: np.ndarray, labels: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The probability that each text is toxic, from votes (0 or 1) and
    annotators' labels (0, 1, or NaN where there is none).

    Expectation and maximisation in turn estimate how often each voter fires
    in either class. The correlation of two voters within the classes says how
    much of their evidence is the same; each voter's weight is divided by it.
    """
    fired = fired[:, fired.any(axis=0)]  # silence of a voter that never speaks is no evidence
    share, toxic, clean = 0.1, np.full(fired.shape[1], 0.3), np.full(fired.shape[1], 0.01)
    right, wrong, weight = 0.95, 0.02, _shares(fired - fired.mean(axis=0))
    known = ~np.isnan(labels)
    said = np.where(known, labels, 0)
    chance = np.full(len(fired), share)
    for turn in range(rounds):
        odds = np.log(share / (1 - share)) + (fired * np.log(toxic / clean) + (1 - fired) * np.log((1 - toxic) / (1 - clean))) @ weight
        odds += known * np.where(said == 1, np.log(right / wrong), np.log((1 - right) / (1 - wrong)))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        share = (chance.sum() + 1) / (len(chance) + 10)
        toxic = (chance @ fired + 0.3) / (chance.sum() + 1)
        clean = ((1 - chance) @ fired + 0.05) / ((1 - chance).sum() + 5)
        right = ((chance * known) @ said + 95) / ((chance * known).sum() + 100)
        wrong = (((1 - chance) * known) @ said + 2) / (((1 - chance) * known).sum() + 100)
        if turn % 5 == 4:
            weight = _shares(fired - np.outer(chance, toxic) - np.outer(1 - chance, clean))
    return chance


def fit_linear(rows: np.ndarray, chance: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression on probabilities; the last is the constant."""
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    weights, penalty = np.zeros(rows.shape[1]), np.full(rows.shape[1], ridge)
    weights[-1], penalty[-1] = -2.0, 0.01

    def loss(weights: np.ndarray) -> float:
        sums = rows @ weights
        return float((np.logaddexp(0, sums) - chance * sums).sum() + penalty @ weights**2 / 2)

    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (guess - chance) + penalty * weights
        curve = (rows * (guess * (1 - guess) + 1e-4)[:, None]).T @ rows + np.diag(penalty)
        step, size, now = np.linalg.solve(curve, slope), 1.0, loss(weights)
        while size > 1e-6 and loss(weights - size * step) > now:
            size /= 2
        weights -= size * step
    return weights


def telling_stems(labelled: DataFrame, most: int = STEMS) -> list[str]:
    """Word starts of four to eight letters that toxic texts have far more
    often than clean ones. Of starts that contain each other, the one that
    tells most is taken, and of equal ones the longest."""
    words = F.filter(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")), lambda w: F.length(w) >= 4)
    starts = F.array_distinct(F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(4), F.least(F.length(w), F.lit(8))), lambda n: F.substring(w, F.lit(1), n)))))
    totals = labelled.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = totals[0] or 0, totals[1] - (totals[0] or 0)
    if not toxic or not clean:
        return []
    counted = labelled.select("toxic", F.explode(starts).alias("stem")).groupBy("stem").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    gain = F.col("a") * F.log((F.col("a") / toxic) / ((F.col("a") + F.col("b") + 1) / (toxic + clean)))
    ranked = counted.where((F.col("a") >= max(3, toxic // 200)) & (F.col("a") / toxic > 5 * (F.col("b") + 0.5) / clean)).select(
        "stem", gain.alias("gain")).where(F.col("gain") >= LEAST_GAIN).orderBy(F.desc("gain"), F.desc(F.length("stem")), "stem").limit(20 * most).collect()
    chosen: list[str] = []
    for stem, _ in ranked:
        if len(chosen) < most and not any(stem.startswith(x) or x.startswith(stem) for x in chosen):
            chosen.append(stem)
    return chosen


@dataclass(frozen=True)
class Classifier:
    stems: tuple[str, ...]
    weights: np.ndarray


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", rows: int = TRAINING_ROWS) -> Classifier:
    """Learns from the texts of ``docs`` with their ``toxic`` in ``labels``, from
    about ``rows`` of them at most. Null labels are left out; without labels,
    the given insults alone decide."""
    chosen = sampling.labelled_texts(docs, labels.where(F.col("toxic").isNotNull()).select(key, "toxic"), key, rows)
    stems = Stems([*{*INSULTS, *telling_stems(chosen)}])

    def look(batches):
        for block in spans.blocks(batches):
            counts, words = stems.count(block.column("text"))
            table = np.hstack([counts, words[:, None], _shouting(block.column("text"))]).astype(np.int32)
            yield pa.record_batch([pa.array([x.tobytes() for x in table], pa.binary()), block.column("toxic").cast(pa.int64())], ["seen", "toxic"])

    seen = chosen.mapInArrow(look, "seen binary, toxic bigint").collect()
    n = len(stems.stems)
    table = np.array([np.frombuffer(r.seen, np.int32) for r in seen]).reshape(-1, n + 3)
    counts, words, shouting = table[:, :n], table[:, n], table[:, n + 1 :]
    labels = np.array([r.toxic for r in seen], np.float64)
    if len(table):
        chance = label_model(votes(counts, shouting), labels)
    else:
        # One made-up text for each insult and a clean one stand in for documents.
        counts, words, labels = np.vstack([np.eye(n, dtype=int) * 2, np.zeros((n, n), int)]), np.full(2 * n, 20), np.repeat([1.0, 0.0], n)
        shouting, chance = np.zeros((2 * n, 2), int), labels
    return Classifier(tuple(stems.stems), fit_linear(features(counts, words, shouting), chance))


def score_toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``docs`` with a column ``toxicity`` between 0 and 1. Null texts count as
    empty ones, which get the score of a text without hits."""
    stems, weights = Stems(list(classifier.stems)), classifier.weights

    def score(texts: pa.Array) -> pa.Array:
        out = []
        for block in spans.blocks(iter([pa.record_batch([texts], ["text"])]), rows=5000):
            counts, words = stems.count(block.column(0))
            sums = features(counts, words, _shouting(block.column(0))) @ weights[:-1] + weights[-1]
            out.append(1 / (1 + np.exp(-np.clip(sums, -30, 30))))
        return pa.array(np.concatenate(out) if out else np.zeros(0), pa.float64())

    return docs.withColumn("toxicity", F.arrow_udf(score, "double")(F.col("text")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled
    ones: doc_id, held_out, score and predicted."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = sampling.fold(F.col("doc_id"), 5) == 0
    scored = score_toxicity(docs, fit(docs, read_table(spark, tables_dir, "labels").where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
