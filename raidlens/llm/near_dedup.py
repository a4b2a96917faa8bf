"""Near duplicates by b-bit MinHash, confirmed on full shingle sets.

1. Every text becomes its set of 5-word shingles. Equal sets form a class; only one text of each goes on.
2. Minima of 252 hash functions give 42 band keys of 6 minima, and a signature of two bits per minimum.
3. Texts that share a band key are candidates; connected candidates form a cluster.
4. Within a cluster, bit counts of the packed signatures estimate the similarity, corrected for chance
   agreement. Pairs that may reach the threshold are compared on their full sets until all that are
   linked hang together; pairs that already do are passed over. In large clusters each text first
   meets the one it shares most band keys with, and what this connects is not compared again.

A pair that shares 80 per cent has no band key in common with a probability of three in a million. Clusters of any
size are cut into blocks, and each task compares two blocks, so no group is gathered in one place and
pairs are never written out.
"""

from __future__ import annotations

import functools
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlens.llm.components import connected_components
from raidlens.llm.word_memory import in_use
from raidlens.plans.materialize import write_read
from raidlens.session import fresh_dir

SHINGLE = 5
#: Bands, minima per band, and bits kept of each minimum.
BANDS, BAND_ROWS, BITS = 42, 6, 2
HASHES = BANDS * BAND_ROWS
#: How far an estimate may fall short of a pair's similarity: five standard errors.
MARGIN = 0.17
#: Texts per block of a cluster.
BLOCK = 128
MAX_WORDS = 600_000

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_random = np.random.Generator(np.random.PCG64(20_11))
MASKS = _random.integers(0, 1 << 63, HASHES, np.uint64)
FACTORS = _random.integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
PLACES = _random.integers(0, 1 << 63, max(SHINGLE, BAND_ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


class Words(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(word) <= 64:
            self[word] = value
        return value


@functools.cache
def _words() -> Words:
    return Words()


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(28))


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a text of fewer words is one shingle, without words none."""
    memory = in_use(_words())
    if len(memory) > MAX_WORDS:
        memory.clear()
    words = (text or b"").translate(LOWER).split()
    hashes = np.fromiter(map(memory.__getitem__, words), np.uint64, len(words))
    if len(words) < SHINGLE:
        return mixed((hashes * PLACES[: len(words)]).sum(keepdims=True) + np.uint64(len(words)))[: len(words)]
    count = len(words) - SHINGLE + 1
    return np.unique(mixed(sum(hashes[i : i + count] * PLACES[i] for i in range(SHINGLE))))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a non-empty set."""
    low = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(hashes), 256):
        np.minimum(low, ((hashes[i : i + 256, None] ^ MASKS) * FACTORS).min(axis=0), out=low)
    return low


def band_keys(low: np.ndarray) -> np.ndarray:
    """One number per band, from the band's number and its minima."""
    keys = (low.reshape(BANDS, BAND_ROWS) * PLACES[:BAND_ROWS]).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)
    return mixed(keys).astype(np.int64)


def signature(low: np.ndarray) -> bytes:
    """The lowest BITS bits of each mixed minimum, packed into 64-bit numbers."""
    bits = mixed(low) & np.uint64((1 << BITS) - 1)
    packed = np.zeros((-(-HASHES * BITS // 64), 64 // BITS), np.uint64)
    packed.ravel()[:HASHES] = bits
    return (packed << np.arange(0, 64, BITS, dtype=np.uint64)).sum(axis=1).tobytes()


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of every row of ``a`` with every row of ``b``, corrected for chance agreement of BITS bits."""
    differ = a[:, None, :] ^ b[None, :, :]
    differ = (differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555)
    same = 1 - np.bitwise_count(differ).sum(axis=2, dtype=np.int32) / HASHES
    chance = 2.0 ** -BITS
    return (same - chance) / (1 - chance)


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` per cent of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def links(left: list, right: list | None, percent: int) -> list[tuple[int, int]]:
    """Links that connect all linked texts of one block, or of two.

    Texts are (id, signature, text). Likelier pairs come first, and connected ones are passed over.
    """
    texts = left + (right or [])
    root = list(range(len(texts)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    packed = np.array([np.frombuffer(t[1], np.uint64) for t in texts])
    first, second = (packed, packed) if right is None else (packed[: len(left)], packed[len(left) :])
    likely = estimated_similarity(first, second)
    if right is None:
        likely[np.tril_indices(len(left))] = -1
    i, j = np.nonzero(likely >= percent / 100 - MARGIN)
    order = np.argsort(-likely[i, j], kind="stable")
    sets, found = {}, []
    for x, y in zip(i[order].tolist(), (j[order] + (0 if right is None else len(left))).tolist()):
        if find(x) != find(y):
            for t in (x, y):
                if t not in sets:
                    sets[t] = shingles(texts[t][2])
            if linked(sets[x], sets[y], percent):
                root[find(x)] = find(y)
                found.append((texts[x][0], texts[y][0]))
    return found


def near_groups(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked when their shingle sets share at least ``percent`` (80 or more) per cent of
    their union. Words are separated by ASCII white space, and A-Z equals a-z. ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the row with that id. Texts without words and
    null texts have no shingles and no links; neither have rows without an id. Ids are integers; rows
    that repeat an id count as one document in links and are returned as often as they come.
    """
    spark = docs.sparkSession

    def describe(batches):
        for b in batches:
            rows = []
            for text in b.column(1).cast(pa.binary()):
                own = shingles(text.as_py())
                low = minima(own) if len(own) else None
                rows.append((len(own), xxhash.xxh3_128_digest(own.tobytes()),
                             [] if low is None else band_keys(low), b"" if low is None else signature(low)))
            n, key, bands, bits = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [b.column(0).cast(pa.int64()), pa.array(n, pa.int64()), pa.array(key, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                names=["id", "n", "set_key", "bands", "bits"])

    described = write_read(docs.select(id_col, text_col).mapInArrow(
        describe, "id long, n long, set_key binary, bands array<long>, bits binary"), fresh_dir(spark, "near-sets"))
    known = described.filter("n > 0 and id is not null")
    classes = known.groupBy("set_key").agg(F.min("id").alias("first"), F.count("*").alias("size"))
    copied = write_read(classes.filter("size > 1").select("set_key", "first"), fresh_dir(spark, "near-copies"))
    # One text of each class goes on. Only classes of more than one row need the join, and as they are
    # written before, Spark can split the rows of a large one.
    rows = known.join(copied, "set_key", "left").filter("first is null or id = first")

    keys = write_read(rows.select("id", F.explode("bands").alias("key")), fresh_dir(spark, "near-bands"))
    shared = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    candidates = write_read(keys.join(shared.select("key", "low"), "key").select(
        F.col("id").alias("a"), F.col("low").alias("b")), fresh_dir(spark, "near-candidates"))
    clusters = connected_components(candidates)
    confirmed = write_read(_confirm(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")),
                                    described, candidates, clusters, percent), fresh_dir(spark, "near-links"))
    components = connected_components(confirmed)

    rows = described.join(copied, "set_key", "left").select(
        "id", "n", F.when(F.col("n") > 0, F.coalesce("first", "id")).otherwise(F.col("id")).alias("node"))
    label = F.coalesce("component", "node")
    kind = docs.schema[id_col].dataType
    return rows.join(components, "node", "left").select(
        F.col("id").cast(kind).alias(id_col), F.col("n").alias("n_shingles"), label.cast(kind).alias("component_id"),
        F.col("id").eqNullSafe(label).alias("kept"))


def _confirm(docs: DataFrame, described: DataFrame, candidates: DataFrame, clusters: DataFrame,
             percent: int) -> DataFrame:
    """Links (a, b) within clusters that hold on full sets and connect all that do."""
    texts = docs.join(described.select("id", "bits").dropDuplicates(["id"]), "id")
    first = write_read(_compare(texts, _with_leaders(candidates, clusters), percent),
                       fresh_dir(docs.sparkSession, "near-links"))
    return _compare(texts, _within_clusters(clusters, first), percent).union(first)


def _with_leaders(candidates: DataFrame, clusters: DataFrame) -> DataFrame:
    """Comparisons of each text of a large cluster with one other: the first text of most of its bands.

    A row puts a text into ``block`` of the comparison (``task``, ``i``, ``j``) of two blocks. The leader
    is block 0 and meets its followers in blocks, so a text with very many is no hot spot.
    """
    large = clusters.groupBy("component").count().filter(F.col("count") > BLOCK)
    crowded = clusters.join(large, "component", "left_semi").select(F.col("node").alias("a"))
    leaders = write_read(candidates.filter("a <> b").join(crowded, "a", "left_semi").groupBy(F.col("a").alias("id")).agg(
        F.mode("b", True).alias("task")), fresh_dir(candidates.sparkSession, "near-leaders"))
    sizes = write_read(leaders.groupBy("task").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")),
                       fresh_dir(candidates.sparkSession, "near-leaders"))
    block = F.pmod(F.xxhash64("id"), "blocks").cast("int") + 1
    followers = leaders.join(sizes, "task").select("id", "task", F.lit(0).alias("i"), block.alias("j"), block.alias("block"))
    return followers.union(sizes.select(F.col("task").alias("id"), "task", F.lit(0), F.explode(F.sequence(F.lit(1), "blocks")),
                                        F.lit(0)))


def _within_clusters(clusters: DataFrame, first: DataFrame) -> DataFrame:
    """Comparisons of all blocks of each cluster, but for texts that the links ``first`` connect already.

    The largest connected set of a cluster gets blocks of its own, which only meet those of the other texts.
    So the work on a huge group of copies grows with its size and not with its square.
    """
    joined = connected_components(first).withColumnRenamed("component", "set")
    members = write_read(clusters.join(joined, "node", "left").select(
        F.col("node").alias("id"), F.col("component").alias("task"), F.coalesce("set", "node").alias("set")),
        fresh_dir(clusters.sparkSession, "near-members"))
    sets = members.groupBy("task", "set").agg(F.count("*").alias("n"))
    done = F.when(F.max("n") > 1, F.max("n")).otherwise(0)
    # Written before the join, so that Spark sends them to all tasks or splits the members of a large cluster.
    sizes = write_read(sets.groupBy("task").agg(
        F.max_by("set", F.struct("n", "set")).alias("largest"), F.ceil(done / BLOCK).cast("int").alias("closed"),
        F.ceil((F.sum("n") - done) / BLOCK).cast("int").alias("open")), fresh_dir(clusters.sparkSession, "near-members"))
    connected = (F.col("set") == F.col("largest")) & (F.col("closed") > 0)

    def spread(blocks: str):
        return F.pmod(F.xxhash64("id"), F.greatest(blocks, F.lit(1))).cast("int")

    return (members.join(sizes, "task")
            .withColumn("block", F.when(connected, F.col("open") + spread("closed")).otherwise(spread("open")))
            .withColumn("others", F.when(connected, F.col("open")).otherwise(F.col("open") + F.col("closed")))
            .filter("others > 0").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
            .select("id", "task", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block"))


def _compare(texts: DataFrame, places: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) found by the comparisons that ``places`` lays out; each is one group of a task."""
    def compare(batches):
        def rows():
            for b in batches:
                columns = [c.to_pylist() for c in b.columns[:6]]
                yield from zip(*columns, (text.as_py() for text in b.column(6).cast(pa.binary())))

        for (_, i, j), group in groupby(rows(), key=lambda r: r[:3]):
            sides = {i: {}, j: {}}
            for r in group:
                sides[r[3]].setdefault(r[4], r[4:])
            found = links(list(sides[i].values()), None if i == j else list(sides[j].values()), percent)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=["a", "b"])

    keys = ["task", "i", "j"]
    return (texts.join(places, "id").select(*keys, "block", "id", "bits", "text")
            .repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long"))


def drop_near_copies(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies, that with the smallest id, with all columns.

    A row goes by a hash of its id and text, so another text under a repeated id is looked at by itself. Rows
    that repeat both stay or go together, and rows without an id stay.
    """
    key = F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col, text_col))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), key.alias("key"),
                       F.col(text_col).alias("text"))
    copies = write_read(near_groups(rows, percent, "key", "text").filter("not kept and key is not null").select(
        "key", "component_id"), fresh_dir(docs.sparkSession, "near-copies"))
    members = copies.union(copies.select(F.col("component_id").alias("key"), "component_id")).distinct()
    members = write_read(rows.select("key", "id").join(members, "key"), fresh_dir(docs.sparkSession, "near-copies"))
    stay = members.groupBy("component_id").agg(F.min_by("key", F.struct("id", "key")).alias("key"))
    dropped = members.select("key").distinct().join(stay, "key", "left_anti")
    return rows.join(dropped, "key", "left_anti").select("row.*")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 per cent of their 5-word shingles."""
    return near_groups(spark.read.parquet(f"{folder}/documents.parquet"), percent=85)
