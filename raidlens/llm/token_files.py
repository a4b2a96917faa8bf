"""Token-id files: one concatenated id array with Elias-Fano coded document boundaries.

A data set is a folder of Parquet files whose rows are segments. A segment holds the ids of
consecutive documents end to end and the document ends as an Elias-Fano sequence, about two bits
plus the logarithm of the mean length per document instead of 64. Segments are bounded in size, so
neither writer nor reader holds more than one, and Spark's own writer commits them, so a lost
executor only repeats its tasks.
"""

from __future__ import annotations

import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlens.llm.word_encoder import cached_encoder
from raidlens.session import fresh_dir

#: Bytes of ids after which a segment ends; a longer document is a segment of its own.
SEGMENT_BYTES = 4 << 20
#: One in so many high-part positions is stored for select.
SELECT_STEP = 64

SEGMENTS = ("part int, segment int, ids_before long, n_ids long, id_bytes int, docs array<{id}>, "
            "low_bits int, low binary, high binary, select array<int>, ids binary")


class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space.

    The lowest ``low_bits`` bits of each value are packed; the rest is a bit vector in which value i
    sets bit ``(value >> low_bits) + i``. ``samples`` holds the position of every 64th set bit, so
    ``select`` looks at one short stretch.
    """

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes, samples: list[int]):
        self.n, self.low_bits, self.low, self.high, self.samples = n, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.int64)
        n = len(values)
        low_bits = max(0, int((int(values[-1]) + 1) // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.int64)
        low = np.packbits(((values[:, None] >> shifts) & 1).astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, low_bits, low.tobytes(), np.packbits(high, bitorder="little").tobytes(),
                   ones[::SELECT_STEP].tolist())

    def _low(self, i: int) -> int:
        first, bits = i * self.low_bits, self.low_bits
        chunk = int.from_bytes(self.low[first // 8 : (first + bits + 7) // 8], "little")
        return chunk >> (first % 8) & ((1 << bits) - 1)

    def select(self, i: int) -> int:
        """Value i, without decoding the others."""
        at, left = self.samples[i // SELECT_STEP], i % SELECT_STEP
        byte = at // 8
        word = self.high[byte] >> (at % 8) << (at % 8)
        while (ones := word.bit_count()) <= left:
            left -= ones
            byte += 1
            word = self.high[byte]
        for _ in range(left):
            word &= word - 1
        position = byte * 8 + (word & -word).bit_length() - 1
        return (position - i << self.low_bits) | self._low(i)

    def values(self) -> np.ndarray:
        """All values."""
        high = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[: self.n]
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[: self.n * self.low_bits]
        low = bits.reshape(self.n, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return (high - np.arange(self.n) << self.low_bits) | low


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the ids at ``path`` in ascending id order.

    Null and empty texts are just ``end_id``. Rows without an id come first; rows with equal ids keep
    an arbitrary order. Texts are range-partitioned by id once; the ids themselves are never shuffled.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()

    def segments(batches):
        encoder = cached_encoder(spec)
        width = encoder.dtype.itemsize
        end = np.array([end_id], encoder.dtype).tobytes()
        part, number, before = TaskContext.get().partitionId(), 0, 0
        ids, chunks, ends, size = [], [], [], 0

        def segment():
            bounds = EliasFano.of(np.array(ends))
            row = {"part": part, "segment": number, "ids_before": before, "n_ids": size // width,
                   "id_bytes": width, "docs": ids, "low_bits": bounds.low_bits, "low": bounds.low,
                   "high": bounds.high, "select": bounds.samples, "ids": b"".join(chunks)}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = None
        for b in batches:
            schema = schema or _segment_schema(b.schema.field(0).type)
            for doc, text in zip(b.column(0).to_pylist(), b.column(1).cast(pa.binary()).to_pylist()):
                coded = (encoder.encode(text) if text else b"") + end
                if chunks and size + len(coded) > SEGMENT_BYTES:
                    yield segment()
                    number, before = number + 1, before + size // width
                    ids, chunks, ends, size = [], [], [], 0
                ids.append(doc)
                chunks.append(coded)
                size += len(coded)
                ends.append(size // width)
        if chunks:
            yield segment()

    kind = docs.schema[id_col].dataType.simpleString()
    (docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
     .mapInArrow(segments, SEGMENTS.format(id=kind))
     .write.option("compression", "zstd").parquet(path))


def _segment_schema(id_type: pa.DataType) -> pa.Schema:
    return pa.schema([
        ("part", pa.int32()), ("segment", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()),
        ("id_bytes", pa.int32()), ("docs", pa.list_(id_type)), ("low_bits", pa.int32()), ("low", pa.binary()),
        ("high", pa.binary()), ("select", pa.list_(pa.int32())), ("ids", pa.binary())])


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document of the files at ``path``: id, ``start`` in the whole id array, ``n_tokens``, ``ids``.

    The driver only adds up one count per written partition to place the segments.
    """
    stored = spark.read.parquet(path)
    sizes = sorted(stored.groupBy("part").sum("n_ids").collect())
    base = dict(zip([p for p, _ in sizes], accumulate([n for _, n in sizes], initial=0)))

    def rows(batches):
        for b in batches:
            for s in b.to_pylist():
                bounds = EliasFano(len(s["docs"]), s["low_bits"], s["low"], s["high"], s["select"])
                ends = bounds.values()
                starts = np.concatenate([[0], ends[:-1]])
                w = s["id_bytes"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(s["docs"], b.schema.field("docs").type.value_type),
                     pa.array(starts + (base[s["part"]] + s["ids_before"]), pa.int64()),
                     pa.array(ends - starts, pa.int64()),
                     pa.array([s["ids"][i * w : j * w] for i, j in zip(starts.tolist(), ends.tolist())], pa.binary()),
                     pa.array([w] * len(ends), pa.int32())],
                    names=[id_col, "start", "n_tokens", "ids", "id_bytes"])

    kind = stored.schema["docs"].dataType.elementType.simpleString()
    return stored.mapInArrow(rows, f"`{id_col}` {kind}, start long, n_tokens long, ids binary, id_bytes int")


def read_chosen(spark: SparkSession, path: str, chosen: list, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``read_token_files`` whose id is in ``chosen``; null is no id.

    Only segments with such a document are opened, and only its own bounds are decoded.
    """
    stored = spark.read.parquet(path)
    sizes = sorted(stored.groupBy("part").sum("n_ids").collect())
    base = dict(zip([p for p, _ in sizes], accumulate([n for _, n in sizes], initial=0)))
    wanted = {x for x in chosen if x is not None}

    def rows(batches):
        for b in batches:
            for s in b.to_pylist():
                bounds = EliasFano(len(s["docs"]), s["low_bits"], s["low"], s["high"], s["select"])
                at = [i for i, doc in enumerate(s["docs"]) if doc in wanted]
                starts, ends = [bounds.select(i - 1) if i else 0 for i in at], [bounds.select(i) for i in at]
                w, before = s["id_bytes"], base[s["part"]] + s["ids_before"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s["docs"][i] for i in at], b.schema.field("docs").type.value_type),
                     pa.array([before + i for i in starts], pa.int64()),
                     pa.array([j - i for i, j in zip(starts, ends)], pa.int64()),
                     pa.array([s["ids"][i * w : j * w] for i, j in zip(starts, ends)], pa.binary()),
                     pa.array([w] * len(at), pa.int32())],
                    names=[id_col, "start", "n_tokens", "ids", "id_bytes"])

    docs = stored.schema["docs"].dataType
    some = F.arrays_overlap("docs", F.array(*map(F.lit, wanted)).cast(docs))
    return stored.filter(some).mapInArrow(
        rows, f"`{id_col}` {docs.elementType.simpleString()}, start long, n_tokens long, ids binary, id_bytes int")


def ids_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``: the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    def rows(batches):
        for b in batches:
            sums = [zlib.crc32(np.frombuffer(x, f"<u{w}").astype("<u4"))
                    for x, w in zip(b.column("ids").to_pylist(), b.column("id_bytes").to_pylist())]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column("start"), b.column("n_tokens"),
                                              pa.array(sums, pa.int64())],
                                             names=[b.schema.names[0], "start", "n_tokens", "ids_crc32"])

    first = tokens.schema[0]
    return tokens.mapInArrow(
        rows, f"`{first.name}` {first.dataType.simpleString()}, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write all documents as token-id files and return what the files hold for each document."""
    out = out or fresh_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), out,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return ids_checksum(read_token_files(spark, out))
