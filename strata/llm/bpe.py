"""Byte-pair encoding and decoding, with transducers for words of any length.

Words that fit in a short buffer, nearly all, are merged whole, many at once.
Longer ones are streamed.

Merging pairs by rank seems to need a whole word at once, but a merge can only
be upset from the right by a chain of earlier ones, each of which starts in
the last part of the one before. The merge list bounds the length of such
chains. The encoder computes this bound, and emits a token as soon as so many
bytes after it are known; a word of any length passes through a short buffer.
The decoder turns ids into bytes and holds back only an unfinished character.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import pieces, spans
from strata.sources.tables import read_table

#: Byte-level tokenizers first cut texts into contractions, words, numbers,
#: signs and white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_NEVER = 1 << 60
#: Texts encoded together; the longer, the fewer pieces are encoded twice.
BLOCK_BYTES = 2 << 20


def byte_characters() -> dict[str, int]:
    """The printable character that vocabulary files write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Merges:
    """A byte-level tokenizer file: its tokens as bytes, its merges by rank and
    its special tokens."""

    def __init__(self, text: str):
        file = json.loads(text)
        byte_of = byte_characters()
        names = file["model"]["vocab"]
        special = {x["content"]: x["id"] for x in file["added_tokens"]}
        self.tokens = [b""] * (1 + max([*names.values(), *special.values()]))
        for name, i in names.items():
            self.tokens[i] = bytes(byte_of[c] for c in name) if name not in special else name.encode()
        for name, i in special.items():
            self.tokens[i] = name.encode()
        self.special = special
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.bytes = [0] * 256
        for name, b in byte_of.items():
            self.bytes[b] = names[name]
        pairs = [tuple(x) if isinstance(x, list) else tuple(x.split(" ")) for x in file["model"]["merges"]]
        self.ranks = {(names[a], names[b]): k for k, (a, b) in enumerate(pairs)}
        self.made = [names[a + b] for a, b in pairs]

    @cached_property
    def lookahead(self) -> int:
        """Bytes after a token that settle it.

        A merge that joins the end of a token to what follows happens only if
        its right part is whole by then. What can break that part is an earlier
        merge that starts with one of the part's own last pieces. ``reach`` has,
        for each such piece, how far the merges seen so far look to the right.
        """
        reach: dict[int, int] = {}
        last = {}
        for (left, right), made in zip(self.ranks, self.made):
            last.setdefault(made, right)
            part, far = right, 0
            while part is not None:
                far = max(far, reach.get(part, 0))
                part = last.get(part)
            reach[left] = max(reach.get(left, 0), len(self.tokens[right]) + far)
        return max(reach.values(), default=0)

    def merge(self, ids: list[int]) -> list[int]:
        """Joins pairs of tokens, those of the lowest rank first."""
        while len(ids) > 1:
            ranks = list(map(self.ranks.get, zip(ids, ids[1:]), repeat(_NEVER)))
            best = min(ranks)
            if best == _NEVER:
                break
            made, out, at = self.made[best], [], 0
            while True:
                try:
                    k = ranks.index(best, at)
                except ValueError:
                    break
                out += ids[at:k]
                out.append(made)
                at = k + 2
            ids = out + ids[at:]
        return ids

    def stream(self, chunks: Iterable[bytes]) -> Iterator[list[int]]:
        """The tokens of one word that arrives in chunks, each as soon as the
        bytes known after it settle it."""
        held = b""
        for chunk in chunks:
            held += chunk
            if len(held) <= 2 * self.lookahead:
                continue
            out, at = [], 0
            for i in self.merge([self.bytes[b] for b in held]):
                if at + len(self.tokens[i]) > len(held) - self.lookahead:
                    break
                at += len(self.tokens[i])
                out.append(i)
            held = held[at:]
            yield out
        yield self.merge([self.bytes[b] for b in held])

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        out: list[int] = []
        for part in self.cut_special.split(text) if self.cut_special and any(s in text for s in self.special) else (text,):
            if part in self.special:
                out.append(self.special[part])
                continue
            for word in WORDS.findall(part):
                raw = word.encode()
                if len(raw) <= 2 * self.lookahead:
                    out += self.merge([self.bytes[b] for b in raw])
                else:
                    step = self.lookahead + 1
                    for ids in self.stream(raw[k : k + step] for k in range(0, len(raw), step)):
                        out += ids
        return np.array(out, np.uint32)

    @cached_property
    def pairs(self) -> pieces.PairTable:
        return pieces.PairTable(np.array(list(self.ranks), np.int64).reshape(-1, 2), np.array(self.made, np.int64))

    def encode_pieces(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct pieces in a row, and how many each has. Those
        that start with a space, end visibly and fit in the buffer are cut into
        words and merged together."""
        data, offsets = spans.text_bytes(column)
        sizes, last = np.diff(offsets), offsets[1:] - 1
        plain = (data[offsets[:-1]] == 32) & (sizes > 1) & (sizes <= 2 * self.lookahead) & pieces.visible(data[last], data[last - 1])
        for name in self.special:
            plain &= ~pc.match_substring(column, name).to_numpy(zero_copy_only=False)
        parts = []
        if plain.any():
            chosen = np.flatnonzero(plain)
            raw = pieces.ranges(data, offsets[chosen], sizes[chosen])
            letters = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
            words = np.fromiter(map(len, WORDS.findall(raw.tobytes().decode())), np.int64)
            ends = letters[np.cumsum(words)]
            ids, counts = self.pairs.merge(np.array(self.bytes)[raw], np.diff(ends, prepend=0))
            firsts = np.searchsorted(ends, np.cumsum(sizes[chosen]) - sizes[chosen], "right")
            parts.append((chosen, ids, np.add.reduceat(counts, firsts)))
        for k in np.flatnonzero(~plain):
            ids = self.encode(column[k].as_py())
            parts.append((np.array([k]), ids, np.array([len(ids)])))
        return pieces.put_together(parts)

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All tokens' bytes in a row, and each one's start and length."""
        sizes = np.array([len(x) for x in self.tokens])
        return np.frombuffer(b"".join(self.tokens), np.uint8), np.cumsum(sizes) - sizes, sizes


class TextDecoder:
    """Turns ids into text, however they are dealt out."""

    def __init__(self, merges: Merges):
        self.table = merges.table
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray, last: bool = False) -> str:
        """The text that the ids so far make certain; an unfinished character
        waits for its other bytes, or ends as U+FFFD."""
        raw, starts, sizes = self.table
        return self.state.decode(pieces.ranges(raw, starts[ids], sizes[ids]).tobytes(), last)


@lru_cache(maxsize=2)
def _loaded(text: str) -> Merges:
    return Merges(text)


def _decoded(merges: Merges, ids: np.ndarray, step: int = 1 << 16) -> str:
    state = TextDecoder(merges)
    return "".join([state.feed(ids[k : k + step]) for k in range(0, len(ids), step)]) + state.feed(ids[:0], last=True)


def round_trips(merges: Merges, columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The ids of each text as little-endian 32-bit numbers, and the text that
    they give. A null text counts as an empty one.

    Results leave block by block: those of a whole column, ids and texts, would
    take several times its own memory."""
    batches = (pa.record_batch([texts], ["text"]) for texts in columns)
    for block in spans.blocks(batches, size=BLOCK_BYTES):
        ids, first = pieces.encode_all(block.column(0), merges.encode_pieces)
        ids = ids.astype("<u4", copy=False)
        coded = pa.array([ids[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())
        texts = pa.array([_decoded(merges, ids[a:b]) for a, b in zip(first[:-1], first[1:])], pa.string())
        yield pa.StructArray.from_arrays([coded, texts], ["token_ids", "decoded_text"])


def coder(tokenizer: Broadcast) -> Callable[..., Column]:
    """``round_trips`` as a function of a text column."""

    def code(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return round_trips(_loaded(tokenizer.value), columns)

    return F.arrow_udf(code, "struct<token_ids: binary, decoded_text: string>")


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json") -> DataFrame:
    """``docs`` with token_ids (little-endian 32-bit numbers in a binary value),
    n_tokens and decoded_text, the text made from these ids again.

    Null texts count as empty and have no tokens. Columns of these names are
    replaced; all others stay.
    """
    tokenizer = pieces.tokenizer_text(docs.sparkSession, name, tokenizer_dir)
    coded = docs.withColumn("_coded", coder(tokenizer)(F.col("text")))
    return coded.withColumns({
        "token_ids": F.col("_coded.token_ids"), "n_tokens": (F.octet_length("_coded.token_ids") / 4).cast("long"),
        "decoded_text": F.col("_coded.decoded_text")}).drop("_coded")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes and decodes every document: doc_id, n_tokens, and digests of its
    ids and of the text they give back."""
    coded = encode_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256"))
