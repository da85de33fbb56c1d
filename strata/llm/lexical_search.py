"""Ranked search: the best documents of a corpus for each of many queries.

Spark tasks turn blocks of documents into an inverted index of the terms that
queries ask for. A block is then searched by upper bounds. Each of its posting
lists has a maximum impact, and the terms of a query are paired: for the
documents that hold both terms of a pair, the block also stores the maximum of
their joint impact. Since rarely a document is the best one for both, these
bounds lie well below the sum of the terms' own. Pairs that together cannot lift
a document into the results so far are not searched but looked up, and only for
documents that the other pairs leave in the race.

Each task keeps the best documents by query, so what Spark ranks in the end does
not depend on how many documents match.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import spans
from strata.sources.layers import scratch_dir
from strata.sources.tables import read_table

#: Bytes of query text that are searched for in one pass over the documents.
QUERY_BYTES = 4 << 20
#: Bytes of text in an index block.
BLOCK_BYTES = 16 << 20

_INDEX = "docs binary, lengths binary, terms binary, rows binary, counts binary"
_EMPTY = np.zeros(0, np.int64)
#: Stands for the doc_id of documents without one, which count but are no results.
NO_ID = np.iinfo(np.int64).min


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = spans.words(texts, spans.ALPHANUMERIC)
    return words.hashes(), words.first


def index_block(doc_ids: pa.Array, texts: pa.Array, wanted: np.ndarray) -> dict[str, np.ndarray]:
    """The documents with a term, their numbers of terms, and the postings of
    the ``wanted`` terms (a sorted array): term, row of the document and number
    of occurrences, in this order."""
    hashes, first = _terms(texts)
    lengths = np.diff(first)
    found = np.minimum(np.searchsorted(wanted, hashes), max(0, len(wanted) - 1))
    hit = np.flatnonzero(wanted[found] == hashes) if len(wanted) else _EMPTY
    kept = np.flatnonzero(lengths)
    rows = np.searchsorted(first[kept], hit, "right") - 1
    keys, counts = np.unique(found[hit] * max(1, len(kept)) + rows, return_counts=True)
    return {
        "docs": doc_ids.take(pa.array(kept)).fill_null(NO_ID).to_numpy(), "lengths": lengths[kept], "terms": keys // max(1, len(kept)),
        "rows": keys % max(1, len(kept)), "counts": counts}


@dataclass
class Query:
    """The pairs of a query's terms, heaviest first: ((term, times), ...) with
    one or two terms each."""

    name: str
    pairs: list[tuple[tuple[int, int], ...]]


def paired(name: str, terms: Counter, weights: np.ndarray) -> Query:
    """Pairs neighbours by weight, as terms of like weight bound each other best."""
    ordered = sorted(terms.items(), key=lambda x: (-weights[x[0]] * x[1], x[0]))
    return Query(name, [tuple(ordered[k : k + 2]) for k in range(0, len(ordered), 2)])


class Block:
    """An index block with the impact of each posting."""

    def __init__(self, docs: np.ndarray, lengths: np.ndarray, terms: np.ndarray, rows: np.ndarray, counts: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int):
        self.docs = docs
        self.cuts = np.searchsorted(terms, np.arange(len(weights) + 1))
        norm = 75 + 25 * lengths * n_docs // max(1, n_terms)
        self.rows, self.impacts = rows, weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * norm[rows]))
        self.joint: dict[tuple, int] = {}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.cuts[term], self.cuts[term + 1])
        return self.rows[part], self.impacts[part]

    def bound(self, pair: tuple[tuple[int, int], ...]) -> int:
        """The most that the terms of a pair add to any document's score."""
        if pair not in self.joint:
            lists = [(rows, times * impacts) for term, times in pair for rows, impacts in [self.postings(term)]]
            most = max((int(impacts.max()) for _, impacts in lists if len(impacts)), default=0)
            if len(lists) == 2:
                _, one, other = np.intersect1d(lists[0][0], lists[1][0], assume_unique=True, return_indices=True)
                if len(one):
                    most = max(most, int((lists[0][1][one] + lists[1][1][other]).max()))
            self.joint[pair] = most
        return self.joint[pair]

    def search(self, query: Query, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the documents that score ``least`` or more."""
        bounds = np.array([self.bound(pair) for pair in query.pairs], np.int64)
        rest = np.append(np.cumsum(bounds[::-1])[::-1], 0)
        scores = np.zeros(len(self.docs), np.int64)
        left = None
        for k, pair in enumerate(query.pairs):
            if rest[k] < least and left is None:
                left = np.flatnonzero(scores)
            if left is not None:
                left = left[scores[left] + rest[k] >= least]
                if not len(left):
                    return _EMPTY, _EMPTY
            for term, times in pair:
                rows, impacts = self.postings(term)
                if left is not None and 8 * len(left) < len(rows):
                    at = np.minimum(np.searchsorted(rows, left), len(rows) - 1)
                    same = rows[at] == left
                    rows, impacts = left[same], impacts[at[same]]
                scores[rows] += times * impacts
        left = np.flatnonzero(scores) if left is None else left
        left = left[scores[left] >= max(1, least)]
        return left, scores[left]


def _best(docs: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((docs, -scores))[:k]
    return docs[order], scores[order]


def _queries(items: list[tuple[str, str]]) -> tuple[np.ndarray, dict[str, Counter]]:
    """The terms of all queries, sorted, and how often each query has which."""
    hashed = {}
    for name, text in items:
        hashed.setdefault(name, []).append(_terms(pa.array([text], pa.string()))[0])
    wanted = np.unique(np.concatenate([np.zeros(0, np.uint64), *[h for part in hashed.values() for h in part]]))
    return wanted, {name: Counter(np.searchsorted(wanted, np.concatenate(part)).tolist()) for name, part in hashed.items()}


def _search(docs: DataFrame, items: list[tuple[str, str]], k: int) -> DataFrame:
    spark = docs.sparkSession
    wanted, terms_of = _queries(items)
    shared = spark.sparkContext.broadcast(wanted)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in spans.blocks(batches, size=BLOCK_BYTES):
            made = index_block(block.column("doc_id"), block.column("text"), shared.value)
            if len(made["docs"]):
                yield pa.record_batch([pa.array([x.astype(np.int64 if name == "docs" else np.int32).tobytes()], pa.binary()) for name, x in made.items()], list(made))

    def arrays(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
        for row in zip(*[column.to_pylist() for column in batch.columns]):
            yield [np.frombuffer(x, np.int64 if i == 0 else np.int32).astype(np.int64) for i, x in enumerate(row)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df, n_docs, n_terms = np.zeros(len(shared.value), np.int64), 0, 0
        for batch in batches:
            for _, lengths, terms, _, _ in arrays(batch):
                df += np.bincount(terms, minlength=len(df))
                n_docs, n_terms = n_docs + len(lengths), n_terms + int(lengths.sum())
        seen = np.flatnonzero(df)
        yield pa.record_batch([pa.array(np.append(seen, [-1, -2])), pa.array(np.append(df[seen], [n_docs, n_terms]))], ["term", "n"])

    scratch_dir(spark)
    blocks = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(index, _INDEX).checkpoint()
    totals = {r.term: r.n for r in blocks.mapInArrow(measure, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    n_docs, n_terms = totals.get(-1, 0), totals.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * totals.get(t, 0) + 1))) for t in range(len(wanted))], np.int64)
    plan = spark.sparkContext.broadcast(([paired(name, terms, weights) for name, terms in terms_of.items()], weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = plan.value
        best = [(_EMPTY, _EMPTY)] * len(queries)
        for batch in batches:
            for ids, lengths, terms, rows, counts in arrays(batch):
                named = ids[rows] != NO_ID
                block = Block(ids, lengths, terms[named], rows[named], counts[named], weights, n_docs, n_terms)
                for i, query in enumerate(queries):
                    found, scores = block.search(query, int(best[i][1][-1]) if len(best[i][1]) == k else 1)
                    if len(found):
                        best[i] = _best(np.append(best[i][0], ids[found]), np.append(best[i][1], scores), k)
        names = [q.name for q, (found, _) in zip(queries, best) for _ in found]
        yield pa.record_batch([pa.array(names, pa.string()), pa.array(np.concatenate([_EMPTY, *[b[0] for b in best]])), pa.array(np.concatenate([_EMPTY, *[b[1] for b in best]]))], ["item_id", "doc_id", "score"])

    return blocks.mapInArrow(search, "item_id string, doc_id bigint, score bigint")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores for each query, fewer if
    fewer have a term of it: item_id, rank (from 1), doc_id and score.

    ``docs`` has doc_id and text, ``queries`` item_id and text. Terms are runs of
    letters, digits and characters beyond ASCII, lower-cased from A to Z. Rare
    terms weigh more, and each further occurrence and each longer document adds
    less. Equal scores rank by doc_id.

    Null and empty texts have no terms and match nothing. A query in several
    rows has the terms of all of them, identical rows counted once; one without
    an item_id is left out. Documents without a doc_id count in the statistics
    but are no results; rows with equal doc_id are ranked one by one. Queries of
    more than ``QUERY_BYTES`` are searched in several passes.
    """
    asked = queries.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    passes = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    found = None
    for p in range(passes):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == p) if passes > 1 else asked
        one = _search(docs, [tuple(r) for r in part.collect()], k)
        found = one if found is None else found.unionByName(one)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id"))
    item = F.col("item_id").cast(queries.schema["item_id"].dataType).alias("item_id")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(item, "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that rank highest for the text of each benchmark item."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
