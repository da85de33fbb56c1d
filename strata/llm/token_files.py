"""Token ids of a corpus as binary files that give out any document.

A file holds the ids of consecutive documents in one array. Where documents
start is a rising sequence, kept in Elias-Fano form: the low bits of each
number in a packed row, the high bits as gaps in a bit vector, about two bits
and the low ones for each document. Positions of every few hundredth set bit
let ``select`` find the k-th number without a scan.

Files are written by Spark tasks in the order of doc_id, each as soon as it is
full, and named by what they hold, so a task that runs again writes the same
files again. A file appears under its name only when it is complete.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import pieces, spans
from strata.llm.word_bpe import word_encoder
from strata.sources.layers import new_scratch_path
from strata.sources.tables import read_table

#: Ids in a file, unless one document alone has more.
FILE_IDS = 8 << 20
#: Set bits between two noted positions.
STEP = 256
#: Texts encoded together; the longer, the fewer pieces are encoded twice.
BLOCK_BYTES = 6 << 20
_MAGIC = b"TOKIDS01"


class EliasFano:
    """A rising sequence of whole numbers in little space."""

    def __init__(self, size: int, width: int, low: np.ndarray, high: np.ndarray, marks: np.ndarray):
        self.size, self.width, self.low, self.high, self.marks = size, width, low, high, marks

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values, n = np.asarray(values, np.uint64), len(values)
        top = int(values[-1]) if n else 0
        width = max(0, (top // max(n, 1)).bit_length() - 1)
        shifts = np.arange(width, dtype=np.uint64)
        low = np.packbits((values[:, None] >> shifts & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        bits = np.zeros((top >> width) + n + 1, np.uint8)
        bits[ones] = 1
        return cls(n, width, low, np.packbits(bits, bitorder="little"), ones[::STEP].astype(np.uint32))

    def select(self, k: int) -> int:
        """The k-th number, from 0."""
        at, left = int(self.marks[k // STEP]), k % STEP
        byte, skip = at // 8, at % 8
        left += int(np.bitwise_count(self.high[byte] & np.uint8((1 << skip) - 1)))
        while True:
            part = self.high[byte : byte + STEP // 8]
            found = np.cumsum(np.bitwise_count(part), dtype=np.int64)
            if found[-1] > left:
                break
            left -= int(found[-1])
            byte += len(part)
        k_byte = int(np.searchsorted(found, left, "right"))
        left -= int(found[k_byte - 1]) if k_byte else 0
        bit = int(np.flatnonzero(np.unpackbits(part[k_byte : k_byte + 1], bitorder="little"))[left])
        high = 8 * (byte + k_byte) + bit - k
        return high << self.width | self._low(k)

    def _low(self, k: int) -> int:
        first, last = k * self.width, (k + 1) * self.width
        part = int.from_bytes(self.low[first // 8 : (last + 7) // 8].tobytes(), "little")
        return part >> first % 8 & (1 << self.width) - 1

    def all(self) -> np.ndarray:
        """Every number in order."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.size] - np.arange(self.size)
        bits = np.unpackbits(self.low, bitorder="little", count=self.size * self.width).reshape(self.size, self.width)
        return (high << self.width) + bits.astype(np.int64) @ (np.int64(1) << np.arange(self.width, dtype=np.int64))

    def to_bytes(self) -> bytes:
        parts = [x.tobytes() for x in (self.low, self.high, self.marks)]
        return struct.pack("<5Q", self.size, self.width, *map(len, parts)) + b"".join(parts)

    @classmethod
    def from_bytes(cls, data: memoryview) -> tuple[EliasFano, int]:
        """The sequence at the start of ``data``, and how many bytes it takes."""
        size, width, *lengths = struct.unpack_from("<5Q", data)
        at, parts = 40, []
        for length, kind in zip(lengths, (np.uint8, np.uint8, np.uint32)):
            parts.append(np.frombuffer(data[at : at + length], kind))
            at += length
        return cls(size, width, *parts), at


class TokenFile:
    """The documents of one file."""

    def __init__(self, data: bytes):
        if data[:8] != _MAGIC:
            raise ValueError("not a token file")
        view = memoryview(data)
        self.unnamed, self.least, self.id_bytes = struct.unpack_from("<QqQ", view, 8)
        self.names, used = EliasFano.from_bytes(view[32:])
        self.bounds, more = EliasFano.from_bytes(view[32 + used :])
        self.ids = np.frombuffer(view[32 + used + more :], "<u2" if self.id_bytes == 2 else "<u4")

    def __len__(self) -> int:
        return self.bounds.size - 1

    def document(self, k: int) -> np.ndarray:
        """The ids of the k-th document of the file."""
        return self.ids[self.bounds.select(k) : self.bounds.select(k + 1)]

    def doc_ids(self) -> list[int | None]:
        return [None] * self.unnamed + (self.names.all() + self.least).tolist()


def file_bytes(doc_ids: list[int | None], sizes: list[int], ids: np.ndarray, id_bytes: int) -> bytes:
    """A file of documents in the order of doc_id, those without one first."""
    named = np.array([x for x in doc_ids if x is not None], np.int64)
    least = int(named[0]) if len(named) else 0
    return b"".join([
        _MAGIC, struct.pack("<QqQ", len(doc_ids) - len(named), least, id_bytes), EliasFano.of(named - least).to_bytes(),
        EliasFano.of(np.append(0, np.cumsum(sizes))).to_bytes(), ids.astype("<u2" if id_bytes == 2 else "<u4").tobytes()])


def _put(folder: str, name: str, data: bytes) -> None:
    at = urlparse(folder)
    store, path = fs.FileSystem.from_uri(folder) if at.scheme else (fs.LocalFileSystem(), folder)
    part = f"{path}/_{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(data)
    store.move(part, f"{path}/{name}")


_WRITTEN = "name string, first_doc bigint, part bigint, n_docs bigint, n_ids bigint"


def write_token_files(docs: DataFrame, folder: str, end_id: int = 1, tokenizer_dir: str | None = None, name: str = "word_bpe_49k.json") -> DataFrame:
    """Encodes every text and writes the ids to files in ``folder``, documents
    in the order of doc_id and each with ``end_id`` after its last id.

    Returns the files in order: name, n_docs, n_ids and start, the ids in all
    files before. Null texts are empty and have the end id alone. Documents
    without a doc_id come first. Rows with equal doc_id are all kept, those
    with the lesser text first. Other columns are not looked at.
    """
    spark = docs.sparkSession
    tokenizer = pieces.tokenizer_text(spark, name, tokenizer_dir)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(jvm_path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer.value)
        id_bytes = 2 if max(encoder.last.max(), encoder.pairs.made.max(), end_id) < 1 << 16 else 4
        held: list[tuple[int | None, np.ndarray]] = []
        count = done = 0

        def close() -> pa.RecordBatch:
            names, sizes = [x for x, _ in held], [len(x) for _, x in held]
            data = file_bytes(names, sizes, np.concatenate([x for _, x in held]), id_bytes)
            title = f"{'none' if names[0] is None else names[0]}-{done}-{len(held)}-{zlib.crc32(data):08x}.ids"
            _put(folder, title, data)
            return pa.record_batch([[title], pa.array([names[0]], pa.int64()), [done], [len(held)], [count]], ["name", "first_doc", "part", "n_docs", "n_ids"])

        for block in spans.blocks(batches, size=BLOCK_BYTES):
            ids, first = pieces.encode_all(block.column("text"), encoder.encode_pieces)
            for doc_id, a, b in zip(block.column("doc_id").to_pylist(), first[:-1], first[1:]):
                if held and count + b - a + 1 > FILE_IDS:
                    yield close()
                    held, count, done = [], 0, done + 1
                held.append((doc_id, np.append(ids[a:b], end_id).astype(np.uint16 if id_bytes == 2 else np.uint32)))
                count += int(b - a) + 1
        if held:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = ordered.mapInArrow(write, _WRITTEN).checkpoint()
    before = Window.orderBy(F.col("first_doc").asc_nulls_first(), "part").rowsBetween(Window.unboundedPreceding, -1)
    return written.select("name", "n_docs", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """The documents of the files that ``write_token_files`` returned: doc_id,
    start (ids of all documents before) and token_ids."""
    raw = files.sparkSession.read.format("binaryFile").option("pathGlobFilter", "*.ids").load(folder)
    named = raw.select(F.element_at(F.split("path", "/"), -1).alias("name"), "content").join(F.broadcast(files.select("name", "start")), "name")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, content in zip(batch.column("start").to_pylist(), batch.column("content")):
                file = TokenFile(content.as_py())
                names, bounds = file.doc_ids(), file.bounds.all()
                for k in range(0, len(file), 500):
                    part = range(k, min(k + 500, len(file)))
                    yield pa.record_batch([
                        pa.array([names[i] for i in part], pa.int64()), pa.array(bounds[part.start : part.stop] + start),
                        pa.array([file.ids[bounds[i] : bounds[i + 1]].astype("<u4").tobytes() for i in part], pa.binary())], ["doc_id", "start", "token_ids"])

    return named.select("start", "content").mapInArrow(read, "doc_id bigint, start bigint, token_ids binary")


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the ids of all documents to files and lists the documents as read
    back from them: doc_id, start, n_tokens and ids_crc32."""
    folder = new_scratch_path(spark, "tokens")
    files = write_token_files(read_table(spark, tables_dir, "documents"), folder)
    return read_token_files(files, folder).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))
