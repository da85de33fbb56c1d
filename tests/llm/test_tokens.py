import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strata.llm import bpe, pieces, token_files, word_bpe

TEXTS = [
    "", None, " ", "a  b   c\n\n  d \n e", "x <|endoftext|>  y<|endoftext|>", "<|endoftext|", "é ü  z q \x85 \x1c w", "it's I'LL don't", "İstanbul Σίσυφος É",
    "日本語 テスト", "\x00 \x1f ", "a\x85b\xa0c", "x" * 5000, " lead", "trail ", "12345 6,7"]


def read(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def byte_level():
    text = read("byte_bpe_50k.json")
    return bpe.Merges(text), Tokenizer.from_str(text)


@pytest.fixture(scope="module")
def word_level():
    text = read("word_bpe_49k.json")
    return word_bpe.WordEncoder(text), Tokenizer.from_str(text)


def test_streamed_words_equal_whole_ones(byte_level):
    merges, library = byte_level
    rng = random.Random(3)
    parts = [t for t in library.get_vocab() if t.isascii() and t.isalpha()]
    for _ in range(60):
        word = "".join(rng.choices(rng.choice([parts, "ab", "aaab", "=-"]), k=rng.choice([30, 900])))
        raw, step = word.encode(), rng.randint(1, 700)
        streamed = [i for ids in merges.stream(raw[k : k + step] for k in range(0, len(raw), step)) for i in ids]
        assert streamed == merges.merge([merges.bytes[b] for b in raw])
        assert merges.encode(word).tolist() == library.encode(word, add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from(" \n\tabzé'sLL12,.Σ日\x85\xa0\x1c"), max_size=40), min_size=1, max_size=5))
def test_blocks_equal_the_library(byte_level, word_level, texts):
    for (own, library) in (byte_level, word_level):
        ids, first = pieces.encode_all(pa.array(texts, pa.string()), own.encode_pieces)
        for text, a, b in zip(texts, first[:-1], first[1:]):
            assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids


def test_merges_reach_every_word_of_a_very_long_text():
    table = pieces.PairTable(np.array([[1, 2], [3, 1]]), np.array([3, 4]))
    rows = (1 << 24) // 5 + 9
    ids, sizes = table.merge(np.tile(np.array([1, 2, 1, 2, 2]), rows), np.tile([3, 2], rows))
    assert (sizes.reshape(-1, 2) == [1, 2]).all() and (ids.reshape(-1, 3) == [4, 2, 2]).all()


def test_decoder_waits_for_whole_characters(byte_level):
    merges, _ = byte_level
    text = "naïve 日本語 🎈 end"
    for size in (1, 2, 7):
        ids, decoder = merges.encode(text), bpe.TextDecoder(merges)
        assert "".join(decoder.feed(ids[k : k + size]) for k in range(0, len(ids), size)) + decoder.feed(ids[:0], last=True) == text
    decoder = bpe.TextDecoder(merges)
    assert decoder.feed(merges.encode("é")[:0]) == "" and decoder.feed(np.array([merges.bytes[0xC3]], np.uint32), last=True) == "�"


def test_documents_round_trip(spark, byte_level):
    _, library = byte_level
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r for r in bpe.encode_documents(docs).collect()}
    for k, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[k].token_ids, "<u4").tolist() == ids and got[k].n_tokens == len(ids)
        assert got[k].decoded_text == library.decode(ids, skip_special_tokens=False) == (text or "")
    assert bpe.encode_documents(docs.limit(0)).count() == 0


def test_results_leave_block_by_block(byte_level, monkeypatch):
    merges, _ = byte_level
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 100)
    texts = [f"text number {k}" for k in range(50)]
    parts = list(bpe.round_trips(merges, iter([pa.array(texts[:30]), pa.array(texts[30:])])))
    assert max(map(len, parts)) < 10
    got = [row for part in parts for row in part.to_pylist()]
    assert [row["decoded_text"] for row in got] == texts
    assert [row["token_ids"] for row in got] == [merges.encode(t).astype("<u4").tobytes() for t in texts]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 1 << 40), max_size=700).map(sorted))
def test_elias_fano_gives_back_every_number(values):
    kept, _ = token_files.EliasFano.from_bytes(memoryview(token_files.EliasFano.of(np.array(values, np.int64)).to_bytes()))
    assert kept.all().tolist() == values
    assert [kept.select(k) for k in range(0, len(values), 3)] == values[::3]


def test_document_bounds_take_little_space():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 10_000))
    assert len(token_files.EliasFano.of(ends).to_bytes()) * 8 < 14 * len(ends)


def test_token_files_hold_all_documents(spark, word_level, tmp_path, monkeypatch):
    _, library = word_level
    monkeypatch.setattr(token_files, "FILE_IDS", 50)
    rows = [(3 * k - 5, t) for k, t in enumerate(TEXTS)] + [(None, "no id"), (1, "a"), (1, "b")]
    folder = f"{tmp_path}/tokens"
    files = token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), folder).cache()
    got = sorted(token_files.read_token_files(files, folder).collect(), key=lambda r: r.start)
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    start = 0
    for row, (doc_id, text) in zip(got, rows, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, np.frombuffer(row.token_ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)
    name = files.orderBy("start").first().name
    with open(f"{folder}/{name}", "rb") as data:
        file = token_files.TokenFile(data.read())
    assert file.doc_ids()[0] is None and file.document(0).tolist() == [*library.encode("no id", add_special_tokens=False).ids, 1]


def test_queries_cover_all_documents(spark, small, byte_level, word_level):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()}
    coded = {r.doc_id: r for r in bpe.token_round_trip(spark, small).collect()}
    filed = {r.doc_id: r for r in token_files.token_file_documents(spark, small).collect()}
    assert set(coded) == set(filed) == set(docs)
    start = 0
    for doc_id in sorted(docs):
        assert filed[doc_id].start == start
        start += filed[doc_id].n_tokens
        if doc_id % 25 == 0:
            ids = np.array(byte_level[1].encode(docs[doc_id], add_special_tokens=False).ids, "<u4")
            assert coded[doc_id].ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
            assert coded[doc_id].decoded_sha256 == hashlib.sha256(docs[doc_id].encode()).hexdigest()
            ids = np.array([*word_level[1].encode(docs[doc_id], add_special_tokens=False).ids, 1], "<u4")
            assert filed[doc_id].ids_crc32 == zlib.crc32(ids.tobytes())
