"""An interpolated, modified Kneser-Ney word bigram model of a whole corpus.

Spark counts every pair of neighbouring words and deals the pairs out in parts
by their first word, or by their second one where the first is so frequent that
its pairs would overload a part. Each part becomes a file with the sorted 64-bit
hashes of its pairs and their counts. What a pair tells about its words (how many
words each follows, and how often it is followed by rare ones) is summed by word
and stored in the same way.

Workers map these files into memory, so a model may be larger than a worker, and
processes on one machine share its pages. Texts are scored in blocks whose hashes
are sorted first, so that files are read from front to back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import sampling, spans
from strata.llm.token_files import _put as put_file
from strata.sources.layers import new_scratch_path
from strata.sources.tables import read_table

#: Bytes of text whose pairs are counted in one part, about.
PART_BYTES = 12 << 20
#: Bytes of text that are counted or scored together.
BLOCK_BYTES = 12 << 20

#: The hashes of what stands before the first word of a text and after its last.
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)

#: Counts of a word: its tokens, the distinct words before it, and those after
#: it that follow it once, twice, three times, four times and more often.
_COUNTS = 7
#: Columns of the stored files. Counts beyond 16 million are rounded to seven digits.
_FILES = {"pairs": ("<u8", "<f4"), "words": ("<u8", "<i8", "<f4", "<f4", "<f4", "<f4")}


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as hashes, between START and END for each text,
    and where each text begins. Null texts are empty."""
    words = spans.words(texts, spans.NOT_SPACE)
    hashes, n = words.hashes(), np.diff(words.first)
    first = words.first + 2 * np.arange(len(words.first))
    out = np.empty(len(hashes) + 2 * len(n), np.uint64)
    out[first[:-1]], out[first[1:] - 1] = START, END
    out[np.arange(len(hashes)) + np.repeat(2 * np.arange(len(n)) + 1, n)] = hashes
    return out, first


def _summed(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The distinct ``keys`` in order and, for each, the sum of its values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return [keys[starts], *[np.add.reduceat(v[order], starts, axis=0) if len(starts) else v for v in values], order[starts]]


@dataclass
class Layout:
    """How pairs and words are dealt into ``1 << bits`` parts each. ``spread``
    has the words that are too frequent as a first word for one part."""

    bits: int
    spread: np.ndarray

    def word_parts(self, words: np.ndarray) -> np.ndarray:
        return (words >> np.uint64(63 - self.bits) >> np.uint64(1)).astype(np.int64)

    def pair_parts(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.spread, left), max(0, len(self.spread) - 1))
        return self.word_parts(np.where(self.spread[place] == left, right, left) if len(self.spread) else left)

    def keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Hashes of pairs that sort by part first."""
        parts = self.pair_parts(left, right).astype(np.uint64)
        return parts << np.uint64(63 - self.bits) << np.uint64(1) | spans.mixed(left * _PAIR ^ right) >> np.uint64(self.bits)


@dataclass
class Discounts:
    """What is taken off counts of one, two and more, from the numbers of
    entries that have the counts one to four."""

    one: float
    two: float
    more: float

    @classmethod
    def of(cls, n: list[int]) -> Discounts:
        if not all(n[:4]):
            return cls(0.5, 1.0, 1.5)  # too little text to estimate them
        y = n[0] / (n[0] + 2 * n[1])
        return cls(*[min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.0), float(k)) for k in (1, 2, 3)])

    def off(self, counts: np.ndarray) -> np.ndarray:
        return np.array([0, self.one, self.two, self.more])[np.minimum(counts, 3).astype(np.int64)]


@dataclass
class Model:
    """A fitted model: where its files are, and the totals of the corpus."""

    folder: str
    files: frozenset[str]
    layout: Layout
    texts: int
    tokens: int
    vocabulary: int
    pairs: int
    discounts: Discounts
    word_discounts: Discounts
    word_rest: float

    def lookup(self, kind: str, keys: np.ndarray) -> list[np.ndarray]:
        """The stored columns for sorted ``keys``; 0 where there is no entry."""
        out = [np.zeros(len(keys), np.int64 if t == "<i8" else np.float64) for t in _FILES[kind][1:]]
        parts = self.layout.word_parts(keys)
        cuts = np.flatnonzero(np.diff(parts, prepend=-1, append=-1))
        for a, b in zip(cuts[:-1], cuts[1:]):
            name = f"{kind}-{parts[a]}-{self.folder.rpartition('/')[2]}"
            if name in self.files:
                known, *columns = _mapped(self.folder, name)
                at = np.minimum(np.searchsorted(known, keys[a:b]), len(known) - 1)
                same = np.flatnonzero(known[at] == keys[a:b])
                for column, values in zip(out, columns):
                    column[a + same] = values[at[same]]
        return out

    def score(self, texts: pa.Array) -> pa.Array:
        """For each text, n_tokens, n_known (those seen in training), base_score
        (by the smoothed shares of its words alone) and score, both log10."""
        line, first = sequences(texts)
        names, ids = np.unique(line, return_inverse=True)
        tokens, before, once, twice, more = self.lookup("words", names)
        left, right = ids[:-1][line[:-1] != END], ids[1:][line[:-1] != END]
        base = np.log10((tokens + 0.1) / (self.tokens + 0.1 * (self.vocabulary + 1)))
        alone = (before - self.word_discounts.off(before) + self.word_rest / (self.vocabulary + 1)) / self.pairs if self.pairs else np.full(len(names), 1.0)
        keys = self.layout.keys(names[left], names[right])
        order = np.argsort(keys)
        n = np.zeros(len(keys))
        n[order] = self.lookup("pairs", keys[order])[0]
        followed = np.where(names == START, self.texts, tokens)
        rest = self.discounts.one * once + self.discounts.two * twice + self.discounts.more * more
        backed = (n - self.discounts.off(n) + rest[left] * alone[right]) / np.maximum(followed[left], 1)
        each = np.log10(np.where(followed[left] > 0, backed, alone[right]))
        starts = (first - np.arange(len(first)))[:-1]
        sums = [np.add.reduceat(x, starts) if len(starts) else x for x in ((tokens > 0)[right].astype(np.int64), base[right], each)]
        return pa.StructArray.from_arrays([pa.array(np.diff(first) - 1), *map(pa.array, sums)], ["n_tokens", "n_known", "base_score", "score"])


def _mounted(folder: str) -> bool:
    return urlparse(folder).scheme in ("", "file")


@lru_cache(maxsize=4096)
def _mapped(folder: str, name: str) -> list[np.ndarray]:
    """The columns of a file, mapped into memory."""
    data = np.memmap(f"{urlparse(folder).path}/{name}" if _mounted(folder) else SparkFiles.get(name), np.uint8, "r")
    kinds = [np.dtype(t) for t in _FILES[name.partition("-")[0]]]
    cuts = np.cumsum([0, *[k.itemsize for k in kinds]]) * (len(data) // sum(k.itemsize for k in kinds))
    return [data[a:b].view(k) for a, b, k in zip(cuts[:-1], cuts[1:], kinds)]


def _frequent_words(docs: DataFrame, bits: int) -> np.ndarray:
    """All words that make up more than ``1 / parts`` of the tokens, and perhaps
    some half as frequent. Such a word has at least half that share of some
    block's tokens even if blocks differ, so each block reports few words."""
    most = 2 << bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in spans.blocks(batches, size=BLOCK_BYTES):
            line, _ = sequences(block.column("text"))
            words, n = np.unique(line, return_counts=True)
            often = n * most >= len(line)
            yield pa.record_batch([pa.array([None, *words[often].view(np.int64).tolist()], pa.int64()), pa.array(np.append(len(line), n[often]))], ["word", "n"])

    found = docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total = found.where("word is null").agg(F.max("n")).first()[0] or 0
    often = found.where(F.col("word").isNotNull() & (F.col("n") * most >= total)).select("word").collect()
    return np.sort(np.array([r.word for r in often], np.int64).view(np.uint64))


def _block_pairs(texts: pa.Array, layout: Layout) -> tuple[np.ndarray, ...]:
    """The distinct pairs of some texts: part, left and right word, number; the
    parts in order."""
    line, _ = sequences(texts)
    words, ids = np.unique(line, return_inverse=True)
    pairs, n = np.unique((ids[:-1] << 32 | ids[1:])[line[:-1] != END], return_counts=True)
    left, right = words[pairs >> 32], words[pairs & 0xFFFFFFFF]
    parts = layout.pair_parts(left, right)
    order = np.argsort(parts, kind="stable")
    return parts[order], left[order], right[order], n[order]


def _dealt(parts: np.ndarray, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each of the sorted ``parts`` with its share of the columns."""
    cuts = np.flatnonzero(np.diff(parts, prepend=-1, append=-1))
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield pa.record_batch([pa.array([parts[a]]), *[pa.array([c[a:b].tobytes()], pa.binary()) for c in columns]], ["part", *"abc"[: len(columns)]])


def _counts_before(right: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The second words of distinct pairs, with their tokens and words before."""
    words, tokens, before, _ = _summed(right, n, np.ones(len(n), np.int64))
    counts = np.zeros((len(words), _COUNTS), np.int64)
    counts[:, 0], counts[:, 1] = tokens, before
    return words, counts


def _counts_after(left: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first words of distinct pairs, with the words after, by how often."""
    words, ids = np.unique(left, return_inverse=True)
    counts = np.zeros((len(words), _COUNTS), np.int64)
    counts[:, 2:] = np.bincount(ids * 5 + np.minimum(n, 5) - 1, minlength=5 * len(words)).reshape(-1, 5)
    return words, counts


def _by_part(batches: Iterator[pa.RecordBatch], merge) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The merged columns of each part, whose rows come one after the other.
    Rows are merged as they come, so that memory follows the distinct entries."""
    part, held, size = None, [], 0
    for batch in batches:
        for row in range(batch.num_rows):
            number, *columns = [c[row].as_py() for c in batch.columns]
            if number != part or size > 1 << 26:
                held = [merge(held)] if held else []
                if number != part and held:
                    yield part, held.pop()
                part, size = number, sum(len(c) for columns_held in held for c in columns_held)
            held.append([np.frombuffer(c, np.int64) for c in columns])
            size += sum(map(len, columns))
    if held:
        yield part, merge(held)


def fit(docs: DataFrame) -> Model:
    """Counts all texts of ``docs`` and stores their model in a scratch folder.

    Words are runs of anything but white space, lower-cased from A to Z. Null
    texts are empty and have only their end to learn from. Repeated rows count
    each time. Without rows, the model finds every word equally likely. Only the
    column ``text`` is looked at.
    """
    spark = docs.sparkSession
    folder = new_scratch_path(spark, "language-model")
    texts, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    bits = ((size or 0) // PART_BYTES).bit_length()
    layout = Layout(bits, _frequent_words(docs, bits))
    title = folder.rpartition("/")[2]
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(jvm_path)

    def merged_pairs(rows: list[list[np.ndarray]]) -> list[np.ndarray]:
        left, right, n = map(np.concatenate, zip(*rows))
        _, n, at = _summed(layout.keys(left.view(np.uint64), right.view(np.uint64)), n)
        return [left[at], right[at], n]

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in spans.blocks(batches, size=BLOCK_BYTES):
            yield from _dealt(*_block_pairs(block.column("text"), layout))

    def store_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (left, right, n) in _by_part(batches, merged_pairs):
            left, right = left.view(np.uint64), right.view(np.uint64)
            put_file(folder, f"pairs-{part}-{title}", layout.keys(left, right).tobytes() + n.astype("<f4").tobytes())
            for names, counts in (_counts_before(right, n), _counts_after(left, n)):
                yield from _dealt(layout.word_parts(names), names, counts)

    def merged_words(rows: list[list[np.ndarray]]) -> list[np.ndarray]:
        names = np.concatenate([r[0] for r in rows]).view(np.uint64)
        names, counts, _ = _summed(names, np.concatenate([r[1].reshape(-1, _COUNTS) for r in rows]))
        return [names.view(np.int64), counts]

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (names, counts) in _by_part(batches, merged_words):
            tokens, before, after = counts[:, 0], counts[:, 1], counts[:, 2:]
            columns = [before, after[:, 0], after[:, 1], after[:, 2:].sum(axis=1)]
            put_file(folder, f"words-{part}-{title}", names.tobytes() + tokens.tobytes() + b"".join(c.astype("<f4").tobytes() for c in columns))
            totals = [tokens.sum(), (tokens > 0).sum(), before.sum(), *np.bincount(np.minimum(before, 5), minlength=6)[1:], *after.sum(axis=0)]
            yield pa.record_batch([pa.array([[int(x) for x in totals]], pa.list_(pa.int64()))], ["totals"])

    def together(rows: DataFrame) -> DataFrame:
        return rows.repartition(1 << bits, "part").sortWithinPartitions("part")

    pairs = docs.select("text").mapInArrow(count_pairs, "part bigint, a binary, b binary, c binary")
    words = together(pairs).mapInArrow(store_pairs, "part bigint, a binary, b binary")
    sums = together(words).mapInArrow(store_words, "totals array<bigint>").agg(*[F.sum(F.col("totals")[k]) for k in range(13)]).first()
    tokens, vocabulary, types, *counts = [x or 0 for x in sums]
    files = frozenset(f.getPath().getName() for f in store.listStatus(jvm_path))
    if not _mounted(folder):
        for name in files:
            spark.sparkContext.addFile(f"{folder}/{name}")
    off = Discounts.of(counts[:5])
    rest = off.one * counts[0] + off.two * counts[1] + off.more * sum(counts[2:5])
    return Model(folder, files, layout, texts, tokens, vocabulary, types, Discounts.of(counts[5:]), off, rest)


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a column ``likelihood``: n_tokens, n_known, base_score and
    score, the model's log10 probability of the whole text and its end.

    A null text is empty. The perplexity of a text is 10 to the power of
    -score / n_tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double>")
    def score(texts: pa.Array) -> pa.Array:
        blocks = spans.blocks(iter([pa.record_batch([texts], ["text"])]), size=BLOCK_BYTES // 3)
        return pa.chunked_array([shared.value.score(block.column(0)) for block in blocks]).combine_chunks()

    return docs.withColumn("likelihood", score(F.col("text")))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document, learned from nine tenths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = sampling.fold(F.col("doc_id"), 10) == 0
    model = fit(docs.where(~held_out))
    scored = score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "likelihood.*")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
