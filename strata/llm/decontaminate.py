"""Finding and removing benchmark texts in a corpus.

The word windows of all benchmark items form a hash set that every task gets.
A scan slides over the words of each document, looks each window up by its
hash and compares the words themselves before it counts as a hit. Documents
are read once and never shuffled.

A benchmark larger than ``SET_BYTES`` is dealt into sets of that size at most,
which pass over the documents one after the other; the result is the same.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import spans
from strata.sources.layers import scratch_dir
from strata.sources.tables import read_table

#: Consecutive words that count as copied.
WINDOW = 13
#: Bytes of benchmark text in one broadcast set.
SET_BYTES = 32 << 20


@dataclass
class Windows:
    """Windows of one width, by ascending hash. The words of window g are
    ``text[start[g]:end[g]]`` of the set, its items ``members[first[g]:first[g + 1]]``.
    ``seen`` tells which low bits occur among the hashes."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    members: np.ndarray
    seen: np.ndarray

    def low(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(len(self.seen) - 1)).astype(np.int64)


@dataclass
class WindowSet:
    """Windows of a benchmark by width, in arrays over one copy of its words."""

    text: np.ndarray
    items: list[str]
    windows: dict[int, Windows]


def _joined(words: spans.Words) -> tuple[np.ndarray, np.ndarray]:
    """The words with one space after each, and where each one starts."""
    sizes = words.end - words.start + 1
    ends = np.cumsum(sizes)
    start = ends - sizes
    text = words.data[np.minimum(np.repeat(words.start - start, sizes) + np.arange(sizes.sum()), max(0, len(words.data) - 1))]
    text[ends - 1] = 32
    return text, np.append(start, len(text))


def window_set(rows: list[tuple[object, str | None]], width: int = WINDOW) -> WindowSet:
    """The windows of (item_id, text) rows. An item with fewer than ``width``
    words is one window; one without words has none. Items without an id are
    told apart from others as the id ''. Texts may have 2 GB together."""
    codes: dict[str, int] = {}
    owners = np.array([codes.setdefault("" if item is None else str(item), len(codes)) for item, _ in rows], dtype=np.int32)
    texts, found, size, row = [], {}, 0, 0
    for block in spans.blocks(iter([pa.record_batch([pa.array([text for _, text in rows], pa.large_string())], ["text"])])):
        words = spans.words(block.column(0), spans.ALPHANUMERIC)
        text, start = _joined(words)
        hashes, counts = words.hashes(), np.diff(words.first)
        for wide in np.unique(np.minimum(counts[counts > 0], width)).tolist():
            windows, at = spans.window_hashes(hashes, words.first, wide)
            if wide < width:
                whole = np.isin(at, words.first[:-1][counts == wide])
                windows, at = windows[whole], at[whole]
            owner = owners[row + np.searchsorted(words.first, at, "right") - 1]
            found.setdefault(wide, []).append((windows, owner, (size + start[at]).astype(np.int32), (size + start[at + wide] - 1).astype(np.int32)))
        texts.append(text)
        size += len(text)
        row += block.num_rows
    sets = {wide: _by_hash(*map(np.concatenate, zip(*parts))) for wide, parts in found.items()}
    return WindowSet(np.concatenate(texts) if texts else np.zeros(0, np.uint8), list(codes), sets)


def _by_hash(hashes: np.ndarray, owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> Windows:
    order = np.lexsort((owner, hashes))
    hashes, owner = hashes[order], owner[order]
    new = np.append(True, hashes[1:] != hashes[:-1])
    other = new | np.append(True, owner[1:] != owner[:-1])  # an item counts once for a window
    one = order[new]
    first = np.append(np.flatnonzero(new[other]), np.count_nonzero(other)).astype(np.int32)
    # About one slot in sixteen is taken, unless the set is very large.
    out = Windows(hashes[new], start[one], end[one], first, owner[other], np.zeros(1 << min(26, (16 * len(one)).bit_length()), dtype=bool))
    out.seen[out.low(out.hashes)] = True
    return out


def _phrase(words: spans.Words, at: int, width: int) -> bytes:
    return b" ".join(words.data[s:e].tobytes() for s, e in zip(words.start[at : at + width], words.end[at : at + width]))


def hits(words: spans.Words, known: WindowSet) -> tuple[np.ndarray, dict[int, set[str]]]:
    """Which words lie in an occurrence of a window, and the items that occur
    in each text that has any."""
    hashes = words.hashes()
    inside = np.zeros(len(hashes) + 1, dtype=np.int64)
    items: dict[int, set[str]] = {}
    for width, wanted in known.windows.items():
        windows, at = spans.window_hashes(hashes, words.first, width)
        maybe = np.flatnonzero(wanted.seen[wanted.low(windows)])
        place = np.minimum(np.searchsorted(wanted.hashes, windows[maybe]), len(wanted.hashes) - 1)
        equal = wanted.hashes[place] == windows[maybe]
        for i, g in zip(at[maybe[equal]].tolist(), place[equal].tolist()):
            if known.text[wanted.start[g] : wanted.end[g]].tobytes() == _phrase(words, i, width):
                inside[i] += 1
                inside[i + width] -= 1
                members = wanted.members[wanted.first[g] : wanted.first[g + 1]].tolist()
                items.setdefault(int(np.searchsorted(words.first, i, "right")) - 1, set()).update(known.items[m] for m in members)
    return np.cumsum(inside[:-1]) > 0, items


_RUNS = pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64())]))
_FOUND = pa.struct([("n_words", pa.int64()), ("runs", _RUNS), ("items", pa.list_(pa.string()))])


def _scan(known) -> Column:
    """An expression that gives n_words, the runs of hit words and the items
    found in a text."""

    @F.arrow_udf("struct<n_words: bigint, runs: array<struct<first: bigint, after: bigint>>, items: array<string>>")
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for block in spans.blocks(iter([pa.record_batch([texts], ["text"])])):
            words = spans.words(block.column(0), spans.ALPHANUMERIC)
            inside, items = hits(words, known.value)
            for k, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                runs = []
                if k in items:
                    edges = np.flatnonzero(np.diff(inside[a:b].astype(np.int8), prepend=0, append=0)).tolist()
                    runs = [{"first": x, "after": y} for x, y in zip(edges[::2], edges[1::2])]
                out.append({"n_words": b - a, "runs": runs, "items": sorted(items.get(k, ()))})
        return pa.array(out, _FOUND)

    return scan


def _cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """The texts without the words of their runs and what lies between them."""
    out = []
    for text, cuts in zip(texts, runs.to_pylist()):
        text = text.as_py()
        if cuts:
            raw, kept, at = text.encode(), [], 0
            words = spans.words(pa.array([text], pa.string()), spans.ALPHANUMERIC)
            for cut in cuts:
                kept.append(raw[at : max(at, int(words.start[cut["first"]]))])
                at = max(at, int(words.end[cut["after"] - 1]))
            text = b"".join([*kept, raw[at:]]).decode()
        out.append(text)
    return pa.array(out, pa.string())


def _covered(runs: Column) -> Column:
    """Words in the runs, which are in order and may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("done"))
    return F.aggregate(runs, start, lambda acc, run: F.struct(
        (acc["n"] + F.greatest(F.lit(0), run["after"] - F.greatest(run["first"], acc["done"]))).alias("n"),
        F.greatest(acc["done"], run["after"]).alias("done")), lambda acc: acc["n"])


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """``docs`` with a column ``benchmark_hits``: n_words, n_hit (words inside
    any copied window), items (ids of the items found, ascending as text),
    contaminated (a twentieth of the words or more are hit) and clean_text (the
    text without the copied spans).

    Texts that are null or have no words have no hits. An item that occurs in
    several benchmark rows counts once. An empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sets = size // SET_BYTES + 1
    found = []
    for k in range(sets):
        part = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(sets)) == k) if sets > 1 else benchmark
        known = spark.sparkContext.broadcast(window_set([tuple(r) for r in part.select("item_id", "text").collect()], width))
        found.append(f"_hits{k}")
        docs = docs.withColumn(found[-1], _scan(known)(F.col("text")))
        if sets > 1:
            scratch_dir(spark)
            docs = docs.checkpoint()
    runs = F.sort_array(F.flatten(F.array(*[F.col(c)["runs"] for c in found])))
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(c)["items"] for c in found]))))
    n_words = F.col(found[0])["n_words"]
    n_hit = _covered(runs)
    return docs.withColumn("benchmark_hits", F.struct(
        n_words.alias("n_words"), n_hit.alias("n_hit"), items.alias("items"),
        ((n_hit > 0) & (20 * n_hit >= n_words)).alias("contaminated"),
        F.arrow_udf(_cut, "string")(F.col("text"), runs).alias("clean_text"))).drop(*found)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones; the others stay as they are."""
    found = find_benchmark_text(docs, benchmark)
    return found.where(~F.col("benchmark_hits.contaminated")).select(*[found[f"`{c}`"] for c in docs.columns])


def remove_copied_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with every copied window cut out of its text."""
    found = find_benchmark_text(docs, benchmark)
    return found.withColumn("text", F.col("benchmark_hits.clean_text")).select(*docs.columns)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is copied from the benchmark, and from which
    items: doc_id, n_words, n_hit, n_items, items_sha256 (of the comma-joined
    ids) and contaminated."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"))
    hit = F.col("benchmark_hits")
    return found.select(
        "doc_id", hit["n_words"].alias("n_words"), hit["n_hit"].alias("n_hit"),
        F.size(hit["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hit["items"], ","), 256).alias("items_sha256"), hit["contaminated"].alias("contaminated"))
