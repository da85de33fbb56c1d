"""Texts cut into short pieces that tokenizers treat alike wherever they stand.

A cut lies before each space that follows a character other than white space.
No token of a word-wise tokenizer reaches over such a place, so each distinct
piece of a block of texts needs encoding only once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from strata.llm import spans


#: No pair of tokens has this rank.
NEVER = np.int64(1 << 38)
_SLOTS = 1 << 20
#: Tokens merged together, besides the last word; places must stay below 2^24.
SLICE = 1 << 22


class PairTable:
    """The merges of a tokenizer: which pairs of tokens join, in which order."""

    def __init__(self, pairs: np.ndarray, made: np.ndarray):
        self.made = made
        self.keys = np.full(_SLOTS, -1, np.int64)
        self.values = np.full(_SLOTS, NEVER, np.int64)
        keys, ranks, self.probes = pairs[:, 0] << 32 | pairs[:, 1], np.arange(len(pairs)), 0
        while len(keys):
            slots = self._slots(keys, self.probes)
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            put = self.keys[slots] == keys
            self.values[slots[put]] = ranks[put]
            keys, ranks, self.probes = keys[~put], ranks[~put], self.probes + 1

    def _slots(self, keys: np.ndarray, probe: int) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64) + probe & _SLOTS - 1

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, ``NEVER`` where the two don't join."""
        keys = left << 32 | right
        slots = self._slots(keys, 0)
        out, found = self.values[slots], self.keys[slots]
        rest = np.flatnonzero(found != keys)
        out[rest] = NEVER
        rest = rest[found[rest] != -1]
        for probe in range(1, self.probes):
            slots = self._slots(keys[rest], probe)
            hit = self.keys[slots] == keys[rest]
            out[rest[hit]] = self.values[slots[hit]]
            rest = rest[~hit]
        return out

    def merge(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Joins pairs in many words at once. ``ids`` has their first tokens in
        a row, ``sizes`` how many each word has (one at least, and far fewer
        than 2^24). In each turn every word joins its first pair of the lowest
        rank. Returns the tokens left and how many each word has of them."""
        ends = np.cumsum(sizes)
        cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, len(ids), SLICE)), len(sizes)))
        parts = [self._merge(ids[ends[a] - sizes[a] : ends[b - 1]], sizes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        return np.concatenate([x for x, _ in parts]), np.concatenate([n for _, n in parts])

    def _merge(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        final = sizes.copy()
        ids = ids.astype(np.int64)
        words, over = np.arange(len(sizes)), []
        ranks = np.full(len(ids), NEVER)
        ends = np.cumsum(sizes)
        pair = np.ones(len(ids), bool)
        pair[ends - 1] = False
        at = np.flatnonzero(pair)
        ranks[at] = self.ranks(ids[at], ids[at + 1])
        while len(words):
            least = np.minimum.reduceat(ranks << 24 | np.arange(len(ids)), ends - sizes)
            going = least >> 24 < NEVER
            keep = np.repeat(going, sizes)
            final[words[~going]] = sizes[~going]
            over.append((words[~going], ids[~keep]))
            at, rank = least[going] & (1 << 24) - 1, least[going] >> 24
            ids[at] = self.made[rank]
            ranks[at] = ranks[at + 1]
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            words, sizes, ids, ranks, at = words[going], sizes[going] - 1, ids[keep], ranks[keep], place[at]
            ends = np.cumsum(sizes)
            for near in (at[at < ends - 1], at[at > ends - sizes] - 1):
                ranks[near] = self.ranks(ids[near], ids[near + 1])
            ranks[ends - 1] = NEVER
        done = np.concatenate([w for w, _ in over])
        return ranges(np.concatenate([x for _, x in over]), _starts(final[done])[np.argsort(done)], final), final


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def ranges(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[start : start + size]`` of every range, one after the other."""
    return values[np.arange(sizes.sum()) + np.repeat(starts - _starts(sizes), sizes)]


def visible(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Whether two bytes end in a visible ASCII character or in a two-byte one
    that is not white space."""
    return ((last > 32) & (last < 127)) | ((last >= 128) & (before >= 0xC3) & (before <= 0xDF))


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start: at each text's start and before spaces that follow
    a visible character."""
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[2:-1] = (data[2:] == 32) & visible(data[1:-1], data[:-2])
    cut[offsets[:-1]] = True
    cut[-1] = False
    return np.flatnonzero(cut)


def encode_all(texts: pa.Array, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts in one array, and where those of each text
    start in it. ``encode`` gives the ids of distinct pieces in a row, and how
    many each piece has."""
    data, offsets = spans.text_bytes(texts)
    starts = _cuts(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    bounds = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
    pieces = pa.StringArray.from_buffers(len(starts), bounds, pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
    ids, sizes = encode(pieces.dictionary)
    codes = pieces.indices.to_numpy()
    first = np.append(0, np.cumsum(sizes[codes]))[np.searchsorted(starts, offsets)]
    return ranges(ids, _starts(sizes)[codes], sizes[codes]).astype(np.uint32), first


def put_together(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and sizes in the order of the pieces, from parts that have the
    pieces' places, their ids in a row and how many each has."""
    places, ids, sizes = (np.concatenate([p[k] for p in parts]) for k in range(3))
    order = np.argsort(places)
    return ranges(ids, _starts(sizes)[order], sizes[order]), sizes[order]


def tokenizer_text(spark: SparkSession, name: str, folder: str | None) -> Broadcast:
    """The contents of a tokenizer's JSON file, a few MB, for every executor.
    ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
