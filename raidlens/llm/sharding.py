"""Balanced shards by vector bin packing over bytes, tokens and rows."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from raidlens.llm.token_counts import token_counter
from raidlens.plans.materialize import write_read
from raidlens.session import fresh_dir

#: Cells per shard: groups are hashed into this many parcels per shard, which are then placed whole.
CELLS = 256
#: A group with more than one in so many parts of a shard, in any measure, is placed by itself.
PIECES = 32
MEASURES = ("size", "tokens", "one")


def place(loads: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each load (rows of ``loads``, one column per measure).

    Loads go in descending size to the shard where the dot product of load and residual capacity is
    highest; ties go to the lowest shard.
    """
    shares = loads / np.maximum(loads.sum(axis=0), 1) * shards
    residual = np.ones((shards, loads.shape[1]))
    chosen = np.zeros(len(loads), np.int32)
    for i in np.argsort(-shares.max(axis=1), kind="stable"):
        chosen[i] = s = int(np.argmax(residual @ shares[i]))
        residual[s] -= shares[i]
    return chosen


def pack_shards(docs: DataFrame, tokenizer_file: str, shards: int = 16, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Assign every row to one of ``shards`` shards, balancing bytes, tokens and rows jointly.

    Returns id, ``size`` (UTF-8 bytes of the text plus 1; null has none), ``text_crc32``, ``tokens``, ``shard``
    and ``slot`` (gapless from 0 within the shard). Equal texts form a group that stays in one shard. Only a
    group that is larger than a shard in some measure is dealt out over several. Null is an empty text;
    repeated rows are placed like others, and a table without rows gives none.

    Small groups are hashed into a fixed number of cells, so only the totals of cells and of large groups,
    both bounded by ``shards``, reach the driver. Slots are counted in parts of a group, never over a whole shard.
    """
    spark = docs.sparkSession
    counter = token_counter(tokenizer_file)

    def measure(batches):
        count = counter()
        for b in batches:
            texts = [t or b"" for t in b.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([len(t) + 1 for t in texts], pa.int64()), pa.array(map(crc32, texts), pa.int64()),
                 pa.array([count(t) if t else 0 for t in texts], pa.int64()), pa.array([1] * len(texts), pa.int64()),
                 pa.array([xxhash.xxh64_intdigest(t) - (1 << 63) for t in texts], pa.int64())],
                names=["id", "size", "text_crc32", "tokens", "one", "group"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = write_read(docs.select(id_col, text_col).mapInArrow(
        measure, f"id {kind}, size long, text_crc32 long, tokens long, one long, group long"), fresh_dir(spark, "shard-rows"))
    sums = [F.sum(m).alias(m) for m in MEASURES]
    total = rows.agg(*sums).first()
    limits = {m: max(1.0, (total[m] or 0) / (shards * PIECES)) for m in MEASURES}

    # At most 3 * shards * PIECES groups can exceed a limit.
    share = F.greatest(*[F.col(m) / F.lit(limits[m]) for m in MEASURES])
    large = rows.groupBy("group").agg(*sums).filter((share > 1) & (F.col("one") > 1)).select(
        "group", F.ceil(share).alias("pieces")).collect()
    first, table, alone = shards * CELLS, [], {}
    for group, pieces in sorted(large):
        table.append((group, first, pieces))
        # The parts of a group that fits into a shard are placed together.
        alone |= {first + i: first + i if pieces > PIECES else first for i in range(pieces)}
        first += pieces
    split = F.broadcast(spark.createDataFrame(table, "group long, first long, pieces long"))
    cells = rows.join(split, "group", "left").withColumn("cell", F.when(
        F.col("pieces").isNotNull(), F.col("first") + F.pmod(F.xxhash64("id"), "pieces"))
        .otherwise(F.pmod("group", F.lit(shards * CELLS))))

    loads, units = sorted(cells.groupBy("cell").agg(*sums).collect()), {}
    for load in loads:
        unit = units.setdefault(alone.get(load["cell"], load["cell"]), np.zeros(len(MEASURES)))
        unit += load[1:]
    chosen = dict(zip(units, place(np.array(list(units.values())).reshape(-1, len(MEASURES)), shards).tolist()))
    used, placed = [0] * shards, []
    for load in loads:
        shard = chosen[alone.get(load["cell"], load["cell"])]
        placed.append((load["cell"], shard, used[shard]))
        used[shard] += load["one"]
    spots = F.broadcast(spark.createDataFrame(placed, "cell long, shard int, before long"))
    order = Window.partitionBy("cell").orderBy("id", "text_crc32")
    return (cells.withColumn("rank", F.row_number().over(order)).join(spots, "cell").select(
        F.col("id").alias(id_col), "size", "text_crc32", "tokens", "shard",
        (F.col("before") + F.col("rank") - 1).alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal size. Shard numbers hold for this number of shards only."""
    packed = pack_shards(spark.read.parquet(f"{folder}/documents.parquet"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "tokens")
