"""How text filters act together: what each one removes, in every order.

A document is described by the set of filters that it fails. What happens to it
at each step of each order follows from that set alone, so every set is mapped
once to a packed counter: a single big integer with a 64-bit field for each
outcome of each step. Adding such integers counts all outcomes of all orders at
once. A field holds at most the number of documents, so none runs over into the
next one.

Spark counts the documents of each set by part first. What reaches the packed
counters is a few rows for each part, however large it is.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

#: The filters by name: few words, repetitive words, capitals, symbols, copies.
FILTERS = "ABCDE"
#: Outcomes of a step, in the order of their fields.
_OUTCOMES = ("kept", "removed", "redundant", "unique_fails")
_SPACE = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions on a text alone under which it fails: A, fewer than 100
    words; B, under four fifths of them distinct; C, more than a tenth of its
    characters capitals from A to Z; D, any of #$%&*|."""
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    return {
        "A": F.size(words) < 100, "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.char_length(text), "D": text.rlike(r"[#$%&*|]")}


def failed_filters(docs: DataFrame) -> DataFrame:
    """``docs`` without their text and with ``failed``, the sum of 1, 2, 4, 8
    and 16 for each of the filters A to E that fails.

    E fails if a row with a smaller doc_id has the same text. Null texts are
    empty. A row without a doc_id is nobody's copy and has none; rows with equal
    doc_id are not copies of each other.
    """
    text = F.coalesce("text", F.lit(""))
    alone = sum(F.when(fails, 1 << FILTERS.index(name)).otherwise(0) for name, fails in text_failures(text).items())
    rows = docs.select(*[c for c in docs.columns if c != "text"], alone.alias("_alone"), F.unhex(F.sha2(text, 256)).alias("_text"))
    firsts = rows.groupBy("_text").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")).where(F.col("_first") < F.col("_last"))
    copy = F.when(F.col("doc_id") > F.col("_first"), 1 << FILTERS.index("E")).otherwise(0)
    return rows.join(firsts.drop("_last"), "_text", "left").withColumn("failed", F.col("_alone") + copy).drop("_text", "_alone", "_first")


@lru_cache(maxsize=None)
def orders(names: str) -> list[str]:
    return ["".join(order) for order in permutations(names)]


@lru_cache(maxsize=None)
def packed_outcomes(failed: int, names: str) -> int:
    """What happens to one document at every step of every order, as a packed
    counter."""
    fields = np.zeros((len(orders(names)), len(names), len(_OUTCOMES)), "<u8")
    for k, order in enumerate(orders(names)):
        gone = False
        for step, name in enumerate(order):
            fails = failed >> names.index(name) & 1
            fields[k, step] = not (gone or fails), fails and not gone, fails and gone, failed == 1 << names.index(name)
            gone = gone or bool(fails)
    return int.from_bytes(fields.tobytes(), "little")


def unpacked(total: int, names: str) -> np.ndarray:
    """The counts in a sum of packed counters, by order, step and outcome."""
    shape = len(orders(names)), len(names), len(_OUTCOMES)
    return np.frombuffer(total.to_bytes(8 * int(np.prod(shape)), "little"), "<u8").reshape(shape).astype(np.int64)


_AUDIT = "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"


def audit_orders(rows: DataFrame, names: str = FILTERS) -> DataFrame:
    """For each ``part``, what every step of every order of the filters does.

    ``rows`` has part, failed (a bit for each filter in ``names``), good and
    toxic, for one document each. The result has filter_order, step (from 1)
    and how many documents of the part are kept after it, removed by it,
    redundant (they fail its filter but went before), unique_fails (they fail
    nothing else), good_lost and toxic_lost (removed ones that are good, or
    toxic) and shapley, what its filter removes in all orders together. Nulls
    in good and toxic are false; an empty table gives no rows.
    """
    counted = rows.groupBy("part", "failed", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")).agg(F.count("*").alias("n"))

    def unpack(table: pa.Table) -> pa.Table:
        every = good = toxic = 0
        for r in table.to_pylist():
            packed = r["n"] * packed_outcomes(r["failed"], names)
            every, good, toxic = every + packed, good + r["good"] * packed, toxic + r["toxic"] * packed
        counts, removed = unpacked(every, names), _OUTCOMES.index("removed")
        lost = [unpacked(x, names)[..., removed].ravel() for x in (good, toxic)]
        letters = np.array([[names.index(x) for x in order] for order in orders(names)])
        shapley = np.array([counts[..., removed][letters == k].sum() for k in range(len(names))])
        steps, n = len(names), letters.size
        return pa.table([
            pa.array([table.column("part")[0].as_py()] * n, pa.string()), [x for x in orders(names) for _ in range(steps)],
            pa.array(np.tile(np.arange(1, steps + 1, dtype=np.int32), n // steps)), *[pa.array(counts[..., k].ravel()) for k in range(len(_OUTCOMES))],
            *map(pa.array, lost), pa.array(shapley[letters.ravel()])], names=[x.split()[0] for x in _AUDIT.split(", ")])

    return counted.groupBy("part").applyInArrow(unpack, _AUDIT)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from the documents of each language, in
    all 120 orders, and what good and toxic documents they take along."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = failed_filters(docs).join(labels, "doc_id", "left")
    return audit_orders(rows.select(F.coalesce("lang", F.lit("")).alias("part"), "failed", "good", "toxic"))
