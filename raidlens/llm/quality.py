"""Quality filter by importance resampling.

Two generative models of hashed n-grams are counted: one over texts labelled good, one over all texts.
A document's log importance weight is the log ratio of its probability under the two. Documents are
drawn without replacement by adding Gumbel noise to the log weights and taking the largest.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlens.llm.mixing import uniform
from raidlens.llm.word_memory import in_use
from raidlens.plans.materialize import write_read
from raidlens.session import fresh_dir

#: Hash buckets for words, and as many again for pairs of word shapes.
BUCKETS = 1 << 15
#: Labelled rows that the target model and the cut are learnt from, at most.
MAX_LABELLED = 20_000
MAX_WORDS = 600_000
BINS = 4096


class Words(dict):
    """Maps a word to its bucket and the hash of its shape: letter case, digits and marks, runs as one."""

    def __missing__(self, word: str) -> int:
        shape = re.sub(r"[^\W\d_]+", lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "a", word)
        shape = re.sub(r"(\d)\d*", "0", shape)
        value = (xxhash.xxh32_intdigest(word.lower()) % BUCKETS) << 32 | xxhash.xxh32_intdigest(shape)
        if len(word) <= 64:
            self[word] = value
        return value


@functools.cache
def _words() -> Words:
    return Words()


def ngrams(text: str) -> np.ndarray:
    """Buckets of a text's words, then of the pairs of neighbouring word shapes; a word said twice is one bucket."""
    memory = in_use(_words())
    if len(memory) > MAX_WORDS:
        memory.clear()
    parts = text.split()
    values = np.fromiter(map(memory.__getitem__, parts), np.int64, len(parts))
    shapes = (values & 0xFFFFFFFF).astype(np.uint64)
    pairs = (shapes[:-1] * np.uint64(0x9E3779B1) + shapes[1:] * np.uint64(0x85EBCA77)) >> np.uint64(7)
    pairs = (pairs % np.uint64(BUCKETS - 1)).astype(np.int64)
    pairs[values[:-1] == values[1:]] = BUCKETS - 1
    return np.concatenate([values >> 32, pairs + BUCKETS])


def ngram_counts(docs: DataFrame, text_col: str) -> np.ndarray:
    """How often each bucket occurs in all texts; each task sends one row per bucket at most."""
    def count(batches):
        total = np.zeros(2 * BUCKETS, np.int64)
        for b in batches:
            texts = b.column(0).to_pylist()
            for i in range(0, len(texts), 100):
                found = [ngrams(t) for t in texts[i : i + 100] if t]
                if found:
                    total += np.bincount(np.concatenate(found), minlength=2 * BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())],
                                         names=["bucket", "n"])

    counts = np.zeros(2 * BUCKETS)
    for bucket, n in docs.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").sum("n").collect():
        counts[bucket] = n
    return counts


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of target over raw probability per bucket, words and shape pairs each smoothed to sum to 1."""
    def model(counts: np.ndarray) -> np.ndarray:
        parts = counts.reshape(2, BUCKETS) + 1.0
        return np.log(parts / parts.sum(axis=1, keepdims=True)).ravel()
    return model(target) - model(raw)


def log_weights(docs: DataFrame, ratio: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """One row per row of ``docs``: id, ``text_hash`` and ``log_weight`` (0 for a text without words)."""
    def score(batches):
        for b in batches:
            values = [float(ratio[ngrams(t)].sum()) if t else 0.0 for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(2), pa.array(values, pa.float64())],
                                             names=[id_col, "text_hash", "log_weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col, F.xxhash64(text_col)).mapInArrow(
        score, f"`{id_col}` {kind}, text_hash long, log_weight double")


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The log weight from which on labelled rows count as good with the highest balanced accuracy."""
    if good.all() or not good.any():
        return -np.inf if good.all() else np.inf
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order]
    lost = np.concatenate([[0], np.cumsum(good)]) / good.sum()
    caught = np.concatenate([[0], np.cumsum(~good)]) / (~good).sum()
    gain = caught - lost
    gain[1:-1][weights[1:] == weights[:-1]] = -1
    i = int(np.argmax(gain))
    return -np.inf if i == 0 else np.inf if i == len(weights) else float(weights[i - 1] + weights[i]) / 2


def kth_largest(rows: DataFrame, key: str, k: int) -> float:
    """The k-th largest value of ``key``, exactly, from repeated histograms of at most BINS rows."""
    low, high = rows.agg(F.min(key), F.max(key)).first()
    while low < high:
        width = (high - low) / BINS
        bins = F.least(F.floor((F.col(key) - low) / width), F.lit(BINS - 1)) if width else F.lit(0)
        inside = rows.filter(F.col(key).between(low, high))
        for _, n, least, most in sorted(inside.groupBy(bins.alias("bin")).agg(
                F.count("*"), F.min(key), F.max(key)).collect(), reverse=True):
            if k <= n:
                if (least, most) == (low, high):
                    return high if k == 1 else low
                low, high = least, most
                break
            k -= n
    return low


def resample(docs: DataFrame, labels: DataFrame, seed: int = 23, id_col: str = "doc_id",
             text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """One row per document: id, ``text_hash``, ``log_weight``, ``gumbel_key`` and ``kept``.

    ``labels`` has the id and 1 for good, 0 for bad; null labels are ignored. At most MAX_LABELLED of
    its rows, chosen by a hash of the id, give the target model and the number to draw: as many as
    there are documents past the log weight that separates good from bad labels best. The raw model
    counts every document. The noise depends only on seed and id, so reruns draw the same documents.

    Null and empty texts have log weight 0. Rows with equal keys at the last place are all kept.
    Without good labels nothing is known of the target and every document is kept.
    """
    spark = docs.sparkSession
    known = (labels.filter(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).alias("good"))
             .orderBy(F.xxhash64(F.lit(seed), id_col), id_col).limit(MAX_LABELLED))
    known = write_read(known, fresh_dir(spark, "quality-labels"))
    target = docs.select(id_col, text_col).join(F.broadcast(known.filter("good = 1").select(id_col).distinct()), id_col)
    ratio = log_ratio(ngram_counts(target, text_col), ngram_counts(docs, text_col))
    noise = -F.log(-F.log(uniform(seed, F.col(id_col)) + F.lit(2.0 ** -54)))
    scored = write_read(log_weights(docs, ratio, id_col, text_col).withColumn("gumbel_key", F.col("log_weight") + noise),
                        fresh_dir(spark, "quality-weights"))
    sample = scored.join(F.broadcast(known), id_col).select("log_weight", "good").collect()
    if not any(good == 1 for _, good in sample):
        return scored.withColumn("kept", F.lit(True))
    cut = best_cut(np.array([w for w, _ in sample]), np.array([g == 1 for _, g in sample]))
    wanted = scored.filter(F.col("log_weight") >= F.lit(cut)).count()
    last = kth_largest(scored, "gumbel_key", wanted) if wanted else float("inf")
    return scored.withColumn("kept", F.col("gumbel_key") >= F.lit(last))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``resample`` draws, with all their columns; rows without an id stay.

    A row goes by its id and text, so another text under a repeated id is not lost.
    """
    rejected = resample(docs, labels, id_col=id_col, text_col=text_col).filter("not kept").select(
        F.col(id_col).alias("id"), "text_hash")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    return rows.join(rejected, ["id", "text_hash"], "left_anti").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document and whether the resampling keeps it."""
    return resample(spark.read.parquet(f"{folder}/documents.parquet"),
                    spark.read.parquet(f"{folder}/labels.parquet"))
