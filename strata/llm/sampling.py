"""Bounded samples of labelled rows, for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.layers import scratch_dir

_PARTS = 1 << 30


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def about(rows: DataFrame, key: str, size: int) -> DataFrame:
    """All of ``rows`` if they are no more than ``size``, else about so many,
    chosen by a hash of ``key``; the same table gives the same rows."""
    total = rows.count()
    if total <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(key), F.lit(_PARTS)) < int(_PARTS * size / total))


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str, size: int) -> DataFrame:
    """``docs`` (with ``text``) joined to about ``size`` of ``labels`` at most.
    The chosen labels are few enough to go to every task, so documents are
    read once and not shuffled."""
    scratch_dir(docs.sparkSession)
    return docs.select(key, "text").join(F.broadcast(about(labels, key, size)), key).checkpoint()
