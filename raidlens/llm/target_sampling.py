"""Drawing the documents that look most like a target collection.

Two hashed models count runs of one to three words, one over all documents and one over the target texts.
A document's weight sums the log ratio of the two over its runs, and Gumbel noise turns the largest weights
into a draw without replacement.

Texts repeat many of their lines. A line's own runs are therefore counted once for all its occurrences, and
runs that cross from one line into the next are added separately.
"""

from __future__ import annotations

import functools
import math
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from raidlens.plans.materialize import write_read
from raidlens.session import fresh_dir

BUCKETS = 10_000
#: Bytes of text that a task takes apart at once.
BLOCK = 1 << 20
#: Remembered words per worker process, and the longest of them in bytes.
MAX_WORDS, LONGEST_WORD = 600_000, 64
#: Turns A-Z to a-z and every other ASCII character that ends a word to a space, the end of a line excepted.
TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or b == 10 or chr(b).isalnum() else 32 for b in range(256))
#: Words that stand for the end of a line and of a text; no text holds them once TABLE was applied.
LINE, TEXT = b"\x01", b"\x02"


def _moved(hashes: np.ndarray, length: int) -> np.ndarray:
    """What each CRC-32 adds to the checksum of its text and ``length`` more bytes."""
    zeros = bytes(length)
    return np.array([crc32(zeros, h) ^ crc32(zeros) for h in hashes.tolist()], np.int64)


#: ``_moved`` of each byte of a checksum, for every length of a remembered word and the space before it.
MOVED = np.array([[_moved(np.arange(256) << shift, n) for shift in (0, 8, 16, 24)] for n in range(LONGEST_WORD + 2)])


class Words(dict):
    """Maps a word to its length and checksum in one number."""

    def __missing__(self, word: bytes) -> int:
        value = len(word) << 32 | crc32(word)
        if len(word) <= LONGEST_WORD:
            self[word] = value
        return value


@functools.cache
def _words() -> Words:
    return Words({LINE: -1, TEXT: -2})


def word_values(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of the texts in order: their numbers in ``Words``, and the line and text that each is in."""
    memory = _words()
    if len(memory) > MAX_WORDS:
        memory.clear()
        memory.update({LINE: -1, TEXT: -2})
    joined = (b" " + TEXT + b" ").join([(t or b"").translate(TABLE) for t in texts])
    parts = joined.replace(b"\n", b" " + LINE + b" ").split()
    values = np.fromiter(map(memory.__getitem__, parts), np.int64, len(parts))
    words = values >= 0
    return values[words], np.cumsum(~words)[words], np.cumsum(values == -2)[words]


def _appended(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Checksums of the texts of ``before``, a space and the word, from their checksums alone."""
    length, own = word >> 32, word & 0xFFFFFFFF

    def moved(hashes: np.ndarray, n: np.ndarray) -> np.ndarray:
        near = np.minimum(n, len(MOVED) - 1)
        out = MOVED[near, 0, hashes & 255] ^ MOVED[near, 1, hashes >> 8 & 255]
        out ^= MOVED[near, 2, hashes >> 16 & 255] ^ MOVED[near, 3, hashes >> 24]
        for i in np.flatnonzero(n != near):
            out[i] = _moved(hashes[i : i + 1], int(n[i]))[0]
        return out

    return moved(moved(before, np.ones_like(length)) ^ crc32(b" "), length) ^ own


def runs(words: np.ndarray) -> list[np.ndarray]:
    """Buckets of the runs of one, two and three words that begin at each word."""
    found = [words & 0xFFFFFFFF]
    for length in (2, 3):
        found.append(_appended(found[-1][: max(0, len(words) - length + 1)], words[length - 1 :]))
    return [f % BUCKETS for f in found]


def blocks(texts: list[bytes | None]):
    """Slices of a batch with about BLOCK bytes of text each, and where they start."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or b"")
        if size >= BLOCK:
            yield start, texts[start : i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]


def _total(counts: DataFrame) -> list[int]:
    total = [0] * BUCKETS
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def _bucket_rows(total: np.ndarray):
    used = np.flatnonzero(total)
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], names=["bucket", "n"])


def run_counts(docs: DataFrame, text_col: str = "text") -> list[int]:
    """How often the runs of all texts fall into each bucket.

    Every distinct line of the collection is taken apart once, and its counts are multiplied by the number of
    its occurrences. Occurrences are added up before the shuffle, so a line found everywhere is no hot spot.
    """
    def within(batches):
        total = np.zeros(BUCKETS, np.int64)
        for b in batches:
            times = b.column(1).to_numpy()
            for start, part in blocks(b.column(0).cast(pa.binary()).to_pylist()):
                words, _, row = word_values(part)
                row += start
                for i, buckets in enumerate(runs(words)):
                    inside = row[i:] == row[: len(buckets)]
                    total += np.bincount(buckets[inside], times[row[i:][inside]], BUCKETS).astype(np.int64)
        yield _bucket_rows(total)

    def crossing(batches):
        total = np.zeros(BUCKETS, np.int64)
        for b in batches:
            for _, part in blocks(b.column(0).cast(pa.binary()).to_pylist()):
                words, line, text = word_values(part)
                for i in (1, 2):
                    starts = np.flatnonzero((line[i:] != line[:-i]) & (text[i:] == text[:-i]))
                    hashes = words[starts] & 0xFFFFFFFF
                    for j in range(1, i + 1):
                        hashes = _appended(hashes, words[starts + j])
                    total += np.bincount(hashes % BUCKETS, minlength=BUCKETS)
        yield _bucket_rows(total)

    texts = docs.select(F.col(text_col).alias("text"))
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("times"))
    ddl = "bucket long, n long"
    return _total(lines.mapInArrow(within, ddl).unionByName(texts.mapInArrow(crossing, ddl)))


def gains(target: list[int], raw: list[int]) -> np.ndarray:
    """Per bucket, a thousand times the log ratio of its smoothed shares in the target and in all documents."""
    t, s = sum(target) + BUCKETS, sum(raw) + BUCKETS
    return np.array([math.floor(1000 * math.log((a + 1) * s / ((b + 1) * t))) for a, b in zip(target, raw)], np.int64)


def weights(docs: DataFrame, gain: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``n_words``, ``n_features`` and ``weight`` of every row."""
    def score(batches):
        for b in batches:
            n_words, weight = np.zeros(len(b), np.int64), np.zeros(len(b), np.int64)
            for start, part in blocks(b.column(1).cast(pa.binary()).to_pylist()):
                words, _, text = word_values(part)
                here = slice(start, start + len(part))
                n_words[here] = np.bincount(text, minlength=len(part))
                for i, buckets in enumerate(runs(words)):
                    inside = text[i:] == text[: len(buckets)]
                    weight[here] += np.bincount(text[i:][inside], gain[buckets[inside]], len(part)).astype(np.int64)
            n_runs = n_words + np.maximum(n_words - 1, 0) + np.maximum(n_words - 2, 0)
            yield pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, (n_words, n_runs, weight))],
                                             names=[id_col, "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {kind}, n_words long, n_features long, weight long")


def noise(seed: int, doc_id: Column) -> Column:
    """A thousand times a Gumbel draw that depends only on seed and id, rounded down."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10).cast("long")
    return F.floor(F.lit(-1000.0) * F.ln(-F.ln((h + F.lit(0.5)) / F.lit(4294967296.0)))).cast("long")


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``place``, from 1, in a global order; no task holds more than its own range of rows."""
    spark = rows.sparkSession
    placed = write_read(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumn("at", F.monotonically_increasing_id())
                        .withColumn("range", F.shiftright("at", 33).cast("int")), fresh_dir(spark, "ranges"))
    sizes = placed.groupBy("range").agg(F.count("*").alias("rows"))
    before = F.coalesce(F.sum("rows").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return placed.join(F.broadcast(sizes.select("range", before.alias("before"))), "range").withColumn(
        "place", F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) + 1).drop("at", "range", "before")


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
                     id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_features``, ``weight``, ``score`` and ``rank``, null if it is not drawn.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn, those with the
    highest scores; ties go to the smaller id, and rows without an id come last. A word is a run of letters
    and digits or of characters beyond ASCII, A-Z equal to a-z. Null and empty texts have no runs and weight 0.
    Rows that repeat an id have equal noise and are drawn one by one. Without target texts every run counts by
    its rarity in the documents alone; a table without rows gives none.
    """
    spark = docs.sparkSession
    gain = gains(run_counts(target, target_col), run_counts(docs, text_col))
    rows = weights(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), gain, "id").withColumn(
        "score", F.col("weight") + F.coalesce(noise(seed, F.col("id")), F.lit(0)))
    rows = rows.withColumn("enough", F.col("n_words") >= min_words)
    placed = ranked(rows, F.col("enough").desc(), F.col("score").desc(), F.col("id").asc_nulls_last())
    drawn = placed.filter("enough").count() * percent // 100
    return placed.select(F.col("id").alias(id_col), "n_features", "weight", "score",
                         F.when(F.col("enough") & (F.col("place") <= drawn), F.col("place")).alias("rank"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of all documents whose wording is drawn towards that of the benchmark texts."""
    return draw_like_target(spark.read.parquet(f"{folder}/documents.parquet"),
                            spark.read.parquet(f"{folder}/benchmark.parquet"))
