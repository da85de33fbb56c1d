"""Language identification with hyperdimensional profiles.

Each letter has a random vector of signs. Three letters in a row are bound
into one vector: the first is rotated twice, the second once, and all are
multiplied. A document is the sum of its letter triples, and a language the
sum of its documents. The language of a text is the one whose vector has the
largest cosine with the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import sampling, spans
from strata.sources.tables import read_table

DIMENSIONS = 1024
#: Documents that the language vectors are made from, at most about.
TRAINING_ROWS = 20_000
UNKNOWN = "und"
_CODES = 0x110000
_AT_ONCE = 4096
_ROWS = 1000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(_CODES)), bool, _CODES)


def letter_vectors(codes: np.ndarray) -> np.ndarray:
    """The signs of each character, the same in every process."""
    seeds = codes.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS // 64) + np.arange(DIMENSIONS // 64, dtype=np.uint64)
    bits = np.unpackbits(spans.mixed(spans.mixed(seeds + np.uint64(1))).view(np.uint8), axis=1)
    return bits.astype(np.int8) * 2 - 1


def _distinct(values: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, and the place of each value among them."""
    if bound > 1 << 24:
        return np.unique(values, return_inverse=True)
    seen = np.zeros(bound, bool)
    seen[values] = True
    return np.flatnonzero(seen), (np.cumsum(seen) - 1)[values]


def document_vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A vector for each text, and whether it has a letter. Runs of other
    characters count as one separator."""
    data, offsets = spans.text_bytes(pc.utf8_lower(texts))
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    first = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
    letter = _letters()[codes]
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    seen = np.bincount(owner[letter], minlength=len(texts)) > 0
    keep = letter | np.append(True, letter[:-1])[: len(letter)]
    codes, owner = np.where(letter, codes, 32)[keep], owner[keep]
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    if len(codes) < 3:
        return out, seen
    alphabet, signs = _distinct(codes, _CODES)
    n = len(alphabet)
    triples, places = _distinct((signs[:-2] * n + signs[1:-1]) * n + signs[2:], n**3)
    whole = owner[:-2] == owner[2:]
    places, owner = places[whole], owner[:-2][whole]
    vectors = letter_vectors(alphabet)
    one, two = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
    for low in range(0, len(triples), _AT_ONCE):
        part = triples[low : low + _AT_ONCE]
        bound = one[part // (n * n)] * two[part // n % n] * vectors[part % n]
        inside = (places >= low) & (places < low + len(part))
        counts = np.bincount(owner[inside] * len(part) + places[inside] - low, minlength=len(texts) * len(part))
        out += counts.reshape(len(texts), -1).astype(np.float32) @ bound.astype(np.float32)
    return out, seen


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for block in spans.blocks(batches, rows=_ROWS):
        vectors, seen = document_vectors(block.column("text"))
        vectors, names = _unit(vectors), np.array(block.column("lang").to_pylist(), object)
        for name in set(names[seen]):
            sums[name] = sums.get(name, 0) + vectors[seen & (names == name)].sum(axis=0)
    if sums:
        yield pa.record_batch([list(sums), pa.array([x.tolist() for x in sums.values()], pa.list_(pa.float64()))], ["lang", "vector"])


def language_vectors(labelled: DataFrame, key: str = "doc_id", rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """The languages of ``labelled`` (text, lang) and a unit vector for each,
    from about ``rows`` of its documents at most. Rows without text or lang
    are left out; every document counts alike, however long it is."""
    chosen = sampling.about(labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()), key, rows)
    sums: dict[str, np.ndarray] = {}
    for name, vector in chosen.select("text", "lang").repartition(8).mapInArrow(_sums, "lang string, vector array<double>").collect():
        sums[name] = sums.get(name, 0) + np.array(vector)
    names = sorted(sums)
    return names, _unit(np.array([sums[x] for x in names]).reshape(len(names), DIMENSIONS)).astype(np.float32)


def identify_language(docs: DataFrame, languages: tuple[list[str], np.ndarray]) -> DataFrame:
    """``docs`` with a column ``language``: lang_pred and score.

    The score lies between 0 and 1 and says how far the best cosine is ahead
    of the others. Texts that are null or have no letter are ``und`` with
    score 0, and so is every text if there are no languages. Of languages that
    fit equally, the first by name is taken.
    """
    names, known = languages

    def predict(texts: pa.Array) -> pa.Array:
        best, scores = [], []
        for block in spans.blocks(iter([pa.record_batch([texts], ["text"])]), rows=_ROWS):
            vectors, seen = document_vectors(block.column(0))
            if not names:
                seen[:] = False
            cosines = _unit(vectors) @ known.T if names else np.zeros((len(seen), 1))
            odds = np.exp(20 * (cosines - cosines.max(axis=1, keepdims=True)))
            best += [names[k] if ok else UNKNOWN for k, ok in zip(cosines.argmax(axis=1), seen)]
            scores += np.where(seen, 1 / odds.sum(axis=1), 0.0).tolist()
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return docs.withColumn("language", F.arrow_udf(predict, "struct<lang_pred: string, score: double>")(F.col("text")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of
    them: doc_id, held_out, lang_pred and score."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = sampling.fold(F.col("doc_id"), 3) == 1
    languages = language_vectors(docs.where(~held_out))
    found = identify_language(docs.select("doc_id", "text"), languages)
    return found.select("doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score")
