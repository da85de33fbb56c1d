"""Groups of near-duplicate documents by exact Jaccard similarity of shingles.

A document is the set of its word shingles, as 64-bit hashes. Hash values are
dealt into ranges, and the shingles of a range are folded by exclusive or into
one number, a parity sketch: every shingle that only one of two documents has
can upset one range at most. Documents as similar as asked for differ in few
shingles for their size, so with one range more than that, some range must
agree. Documents of a size band that share a range are candidates. A second,
finer parity sketch bounds the number of differing shingles from below and
drops most false candidates; the rest are compared shingle by shingle.

Documents with equal sets are one class and count once in all of this. In a
range shared by many classes only a few pairs of each are compared at first;
pairs that still lie in different groups afterwards are then compared in
blocks, so that no link between groups is missed and no hot group is expanded
into all its pairs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import spans
from strata.operators.components import connected_components
from strata.sources.layers import scratch_dir
from strata.sources.tables import read_table

#: Ranges shared by up to this many classes have all their pairs compared.
FEW = 3
#: Classes of one side of a block comparison.
BLOCK = 1000
#: Orders in which the classes of larger ranges are paired at first.
ORDERS = 2

#: Ids up to this number go to every task, 16 MB of them; more meet their table in a shuffle.
SENT_IDS = 1 << 21

_SKETCH = pa.struct([("n", pa.int64()), ("hi", pa.int64()), ("lo", pa.int64()), ("bits", pa.binary()), ("keys", pa.list_(pa.int64()))])
_SALT = np.uint64(0xD1B54A32D192ED03)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles: ``width``
    consecutive words, or all words of a shorter text."""
    words = spans.words(texts, spans.NOT_SPACE)
    hashes = words.hashes()
    shingles, at = spans.window_hashes(hashes, words.first, width)
    cuts = np.searchsorted(at, words.first)
    out = []
    for k, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        if 0 < b - a < width:
            out.append(spans.window_hashes(hashes[a:b], np.array([0, b - a]), b - a)[0])
        else:
            out.append(np.unique(shingles[cuts[k] : cuts[k + 1]]))
    return out


@lru_cache(maxsize=None)
def _bands(percent: int) -> list[tuple[int, int, int]]:
    """Size bands: the least size, the spare ranges and the number of ranges."""
    out, low = [], 1
    while low < 1 << 40:
        high = max(low + 1, -(-low * 8 // 5))
        most = (100 - percent) * (high - 1) // percent
        spare = most // 12 + 1
        n = most + 1 + spare if most else 0
        out.append((low, spare, n))
        low = high
    return out


@lru_cache(maxsize=64)
def _ends(n: int) -> np.ndarray:
    return np.array([(i << 64) // n for i in range(n)], dtype=np.uint64)


def range_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """A key for each range that another document must share with this one to
    reach ``percent`` similarity. Two documents that reach it have a key in
    common, unless their sets are equal."""
    size, bands, sparse = len(shingles), _bands(percent), False
    own = next(k for k in range(len(bands)) if bands[k + 1][0] > size)
    out = []
    for k in range(own, -1, -1):
        if k < own and size * percent >= 100 * bands[k + 1][0]:
            break
        _, spare, ranges = bands[k]
        if not ranges:
            continue
        used = min(ranges, (100 - percent) * size // percent + 1 + spare)
        ends = _ends(ranges)
        cuts = np.searchsorted(shingles, ends[: used + 1])
        if used == ranges:
            cuts = np.append(cuts, size)
        names = spans.mixed(np.arange(1, used + 1, dtype=np.uint64) + np.uint64(k << 32))
        empty = np.diff(cuts) == 0
        folded = np.zeros(used, np.uint64)
        folded[~empty] = np.bitwise_xor.reduceat(shingles[: cuts[-1]], cuts[:-1][~empty]) if not empty.all() else 0
        out.append(spans.mixed(folded[~empty] ^ names[~empty]))
        sparse |= int(empty.sum()) > spare
    if sparse:
        # With so many empty ranges, two documents could agree in nothing else. But
        # they then have one of their first shingles in common.
        out.append(spans.mixed(shingles[: size - -(-size * percent // 100) + 1] ^ _SALT))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def parity_bits(shingles: np.ndarray) -> bytes:
    """A bit sketch in which every shingle flips one bit. It has at least two
    bits for each shingle, and a power of two in all, so that the sketches of
    two documents can be folded to one length."""
    size = max(64, 1 << int(2 * len(shingles) - 1).bit_length())
    places = (shingles & np.uint64(size - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=size) & 1).astype(np.uint8), bitorder="little").tobytes()


def _folded(bits: bytes, size: int) -> np.ndarray:
    words = np.frombuffer(bits, dtype=np.uint64)
    return np.bitwise_xor.reduce(words.reshape(-1, size), axis=0) if len(words) > size else words


def least_difference(one: bytes, other: bytes) -> int:
    """A lower bound of the number of shingles that only one of two documents
    has: the bits in which their sketches differ."""
    size = min(len(one), len(other)) // 8
    return int(np.bitwise_count(_folded(one, size) ^ _folded(other, size)).sum())


def _sketches(texts: pa.Array, width: int, percent: int) -> pa.Array:
    out = []
    for block in spans.blocks(iter([pa.record_batch([texts], ["text"])])):
        for s in shingle_sets(block.column(0), width):
            if not len(s):
                out.append({"n": 0})
                continue
            hi, lo = np.bitwise_xor.reduce(s), np.add.reduce(spans.mixed(s ^ _SALT))
            out.append({"n": len(s), "hi": int(hi.astype(np.int64)), "lo": int(lo.astype(np.int64)),
                        "bits": parity_bits(s), "keys": range_keys(s, percent).view(np.int64)})
    return pa.array(out, _SKETCH)


def _least_differences(one: pa.Array, other: pa.Array) -> pa.Array:
    return pa.array([least_difference(a.as_py(), b.as_py()) for a, b in zip(one, other)], pa.int64())


def _similar(one: pa.Array, other: pa.Array, width: int, percent: int) -> pa.Array:
    out = []
    for a, b in zip(one, other):
        a, b = shingle_sets(pa.array([a.as_py(), b.as_py()], pa.string()), width)
        both = len(np.intersect1d(a, b, assume_unique=True))
        out.append(100 * both >= percent * (len(a) + len(b) - both))
    return pa.array(out, pa.bool_())


def _close(n_one, n_other, differences, percent: int):
    """Whether sets of these sizes with so few differences can be similar."""
    return (100 + percent) * differences <= (100 - percent) * (n_one + n_other)


def _block_pairs(table: pa.Table, percent: int) -> pa.Table:
    """Likely pairs between the stray classes of a block and its other ones. Two
    sketches are compared at the length of the shorter one."""
    bits = table.column("bits").to_pylist()
    sizes = np.array([len(x) // 8 for x in bits])
    n, group, node = (table.column(c).to_numpy() for c in ("n", "group", "node"))
    stray = table.column("stray").to_numpy(zero_copy_only=False)
    one, other = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size in np.unique(sizes):
        folded = np.stack([_folded(x, size) if len(x) >= 8 * size else np.zeros(size, np.uint64) for x in bits])
        longer, equal = np.flatnonzero(~stray & (sizes >= size)), np.flatnonzero(~stray & (sizes == size))
        for k in np.flatnonzero(stray & (sizes >= size)):
            rest = longer if sizes[k] == size else equal
            apart = np.bitwise_count(folded[rest] ^ folded[k]).sum(axis=1, dtype=np.int64)
            found = rest[_close(n[k], n[rest], np.maximum(apart, np.abs(n[rest] - n[k])), percent) & (group[rest] != group[k])]
            one.append(np.full(len(found), node[k]))
            other.append(node[found])
    return pa.table({"a": pa.array(np.concatenate(one), pa.int64()), "b": pa.array(np.concatenate(other), pa.int64())})


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _with(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """``pairs`` with the columns of ``table`` for both ends."""
    for end in ("a", "b"):
        pairs = pairs.join(table.select(*[F.col(c).alias(end if c == "node" else f"{end}_{c}") for c in table.columns]), end)
    return pairs


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sketches leave it open that they are similar."""
    sized = _with(pairs, sketches).where(100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n"))
    apart = F.arrow_udf(_least_differences, "bigint")(F.col("a_bits"), F.col("b_bits"))
    return sized.where(_close(F.col("a_n"), F.col("b_n"), apart, percent)).select("a", "b")


def _links(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs that are similar, as (src, dst)."""
    similar = F.arrow_udf(lambda one, other: _similar(one, other, width, percent), "boolean")
    return _with(pairs, texts).where(similar(F.col("a_text"), F.col("b_text"))).select(F.col("a").alias("src"), F.col("b").alias("dst"))


def _grouped(table: DataFrame, groups: DataFrame, node: str, group: str) -> DataFrame:
    """``table`` with the group of its column ``node``, which is alone if it has none."""
    named = groups.select(F.col("node").alias(node), F.col("label").alias("_label"))
    return table.join(named, node, "left").withColumn(group, F.coalesce("_label", node)).drop("_label")


def _first_pairs(shared: DataFrame) -> DataFrame:
    """All pairs of ranges with few classes; in others, each class with the
    one before it. Few orders serve all ranges, so classes that share many
    ranges mostly meet the same neighbours in them."""
    order = Window.partitionBy("key").orderBy(F.xxhash64(F.pmod("key", F.lit(ORDERS)), "node"), "node")
    before = F.collect_list("node").over(order.rowsBetween(-FEW, -1))
    others = shared.select(F.col("node").alias("a"), F.when(F.col("size") <= FEW + 1, before).otherwise(F.slice(before, -1, 1)).alias("_b"))
    return _ordered(others.where(F.size("_b") > 0).select("a", F.explode("_b").alias("b")))


def _stray_pairs(many: DataFrame, groups: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Likely pairs in ranges that hold several groups: every class outside a
    range's largest group with all classes of other groups, in blocks. Ranges with
    the same largest group hold much the same classes and are taken together, so
    that a pair is not compared again in each of them."""
    rows = _grouped(many.select("key", "node"), groups, "node", "group")
    sizes = rows.groupBy("key", "group").agg(F.count("*").alias("_n"))
    keys = sizes.groupBy("key").agg(F.max_by("group", F.struct("_n", "group")).alias("top"), F.count("*").alias("_groups")).where(F.col("_groups") > 1)
    rows = rows.join(keys, "key").select("top", "node", "group").distinct().checkpoint()
    is_stray = F.col("group") != F.col("top")
    counts = rows.groupBy("top").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("_blocks"), F.ceil(F.count_if(is_stray) / BLOCK).cast("int").alias("_parts"))
    rows = rows.join(counts, "top")
    own = F.pmod(F.xxhash64("node"), "_parts").cast("int"), F.pmod(F.xxhash64("node"), "_blocks").cast("int")
    stray = rows.where(is_stray).select(
        "top", "node", "group", F.lit(True).alias("stray"), own[0].alias("part"), F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("block"))
    every = rows.select(
        "top", "node", "group", F.lit(False).alias("stray"), F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("part"), own[1].alias("block"))

    def compare(block: pa.Table) -> pa.Table:
        return _block_pairs(block, percent)

    sides = stray.unionByName(every).join(sketches, "node")
    return _ordered(sides.groupBy("top", "part", "block").applyInArrow(compare, "a bigint, b bigint"))


def _of_ids(table: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``table`` joined to a table of distinct ids; long texts stay where they are
    as long as the ids are few enough to be sent to them."""
    ids = ids.checkpoint()
    return table.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, ids.columns[0], how)


def _all_groups(shared: DataFrame, sketches: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, label) of every class that is linked to another one."""
    pairs = _likely(_first_pairs(shared), sketches, percent).checkpoint()
    many = shared.where(F.col("size") > FEW + 1)
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).unionByName(many.select("node")).distinct()
    texts = _of_ids(docs.select(F.col("doc_id").alias("node"), "text"), needed, "left_semi").checkpoint()
    groups = connected_components(_links(pairs, texts, width, percent))
    more = _links(_stray_pairs(many, groups, sketches, percent), texts, width, percent)
    joined = connected_components(_grouped(_grouped(more, groups, "src", "_a"), groups, "dst", "_b").select(F.col("_a").alias("src"), F.col("_b").alias("dst")))
    alone = joined.join(groups, "node", "left_anti").select("node", F.col("node").alias("label"))
    return _grouped(groups.unionByName(alone), joined, "label", "_last").select("node", F.col("_last").alias("label"))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Words are runs of anything but white space, lower-cased from A to Z.
    Documents are linked when at least ``percent`` of the shingles (``width``
    consecutive words; all words of a shorter text) that either has are in
    both. component_id is the smallest doc_id reachable by links.

    Documents without words, or with null text, have no shingles and stand
    alone. Rows without a doc_id have no component. Rows with equal doc_id
    count as one document. Other columns are not looked at.
    """
    scratch_dir(docs.sparkSession)
    sketch = F.arrow_udf(lambda texts: _sketches(texts, width, percent),
                         "struct<n: bigint, hi: bigint, lo: bigint, bits: binary, keys: array<bigint>>")
    rows = docs.select("doc_id", sketch(F.col("text")).alias("_s")).select("doc_id", "_s.*").checkpoint()
    same = rows.where((F.col("n") > 0) & F.col("doc_id").isNotNull()).groupBy("n", "hi", "lo").agg(F.min("doc_id").alias("node")).checkpoint()
    classes = rows.join(same.select("node"), F.col("doc_id") == F.col("node"), "left_semi").withColumnRenamed("doc_id", "node")
    keyed = classes.select(F.explode("keys").alias("key"), "node")
    shared = keyed.withColumn("size", F.count("*").over(Window.partitionBy("key"))).where(F.col("size") > 1).checkpoint()
    groups = _all_groups(shared, classes.select("node", "n", "bits"), docs, width, percent)
    grouped = _grouped(same, groups, "node", "component_id").select("n", "hi", "lo", "component_id")
    return rows.join(grouped, ["n", "hi", "lo"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one
    with the smallest doc_id. Rows without a doc_id all stay."""
    groups = near_duplicate_groups(docs, width, percent)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return _of_ids(docs, copies, "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"), width=4, percent=85)
