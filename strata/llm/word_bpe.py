"""Token ids of a tokenizer that lower-cases, drops white space and marks the
ends of words.

Distinct pieces of plain Latin text are encoded together, with the merges of
the tokenizer's file. Any other piece goes through the tokenizers library.
"""

from __future__ import annotations

import json
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from strata.llm import pieces, spans
from strata.llm.bpe import byte_characters

WORDS = regex.compile(r"\s+|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordEncoder:
    """A tokenizer file, ready to encode pieces of text."""

    def __init__(self, text: str):
        file = json.loads(text)
        self.text, names = text, file["model"]["vocab"]
        self.special = [x["content"] for x in file["added_tokens"]]
        self.bytes, self.last = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for name, byte in byte_characters().items():
            self.bytes[byte], self.last[byte] = names[name], names[name + file["model"]["end_of_word_suffix"]]
        pairs = [x if isinstance(x, list) else x.split(" ") for x in file["model"]["merges"]]
        self.pairs = pieces.PairTable(np.array([(names[a], names[b]) for a, b in pairs], np.int64), np.array([names[a + b] for a, b in pairs], np.int64))

    @cached_property
    def library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.text)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_pieces(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct pieces in a row, and how many each has."""
        data, offsets = spans.text_bytes(column)
        # Up to U+024F, letters are composed already and lower-case one by one; U+0130 does not.
        plain = (np.maximum.reduceat(data, offsets[:-1]) <= 0xC8) & (np.diff(offsets) < 1000)
        for name in ["İ", *self.special]:
            plain &= ~pc.match_substring(column, name).to_numpy(zero_copy_only=False)
        parts = []
        if plain.any():
            lowered = pc.binary_join_element_wise("", pc.utf8_lower(column.filter(pa.array(plain))), " ")
            parts.append((np.flatnonzero(plain), *self._plain(lowered)))
        for k in np.flatnonzero(~plain):
            ids = self.library.encode(column[k].as_py(), add_special_tokens=False).ids
            parts.append((np.array([k]), np.array(ids, np.int64), np.array([len(ids)])))
        return pieces.put_together(parts)

    def _plain(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        raw, offsets = spans.text_bytes(column)
        letters = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
        ends = letters[np.cumsum(np.fromiter(map(len, WORDS.findall(raw.tobytes().decode())), np.int64))]
        starts = np.append(0, ends[:-1])
        second = raw[np.minimum(starts + 1, len(raw) - 1)]
        word = spans.NOT_SPACE[raw[starts]] & ~((raw[starts] == 0xC2) & ((second == 0x85) | (second == 0xA0)))
        starts, ends = starts[word], ends[word]
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(len(column), np.int64)
        ids = self.bytes[raw]
        ids[ends - 1] = self.last[raw[ends - 1]]
        ids, counts = self.pairs.merge(pieces.ranges(ids, starts, ends - starts), ends - starts)
        return ids, np.diff(np.append(0, np.cumsum(counts))[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=2)
def word_encoder(text: str) -> WordEncoder:
    return WordEncoder(text)
