"""Exact duplicates by progressive refinement: length, then a prefix hash, then the full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlens.plans.materialize import write_read
from raidlens.session import fresh_dir

#: Characters of the normalised text that the second level compares.
PREFIX_CHARS = 64


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def digest(bare: Column) -> Column:
    """SHA-256 of a text without white space, as 32 bytes."""
    return F.unhex(F.sha2(F.encode(bare, "UTF-8"), 256))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they agree without ASCII white space; null is an empty text. Of equal texts
    the one with the most characters stays, then the smallest id (a null id last). Rows that repeat an
    id and a text count in ``group_size`` and stay or go together.

    One scan turns each text into its length, a prefix hash and its digest; texts are never shuffled.
    Each level groups only the rows that still share everything compared before, so the digests of
    texts with a unique length or beginning are never compared. Groups are pre-aggregated and written
    before rows are joined to them: Spark then sends them to all tasks, or splits the rows of a large one.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.length(text_col).alias("chars"),
                        without_white_space(F.col(text_col)).alias("bare"))
    rows = write_read(texts.select(
        "id", F.coalesce("chars", F.lit(0)).alias("chars"), F.length("bare").alias("length"),
        F.xxhash64(F.substring("bare", 1, PREFIX_CHARS)).alias("prefix"),
        digest(F.col("bare")).alias("digest")), fresh_dir(spark, "exact-dedup"))

    def shared(level: DataFrame, *keys: str) -> DataFrame:
        repeated = write_read(level.groupBy(*keys).count().filter("count > 1").select(*keys),
                              fresh_dir(spark, "exact-dedup"))
        return level.join(repeated, list(keys), "left_semi")

    candidates = shared(shared(rows, "length"), "length", "prefix")
    best = F.max_by("id", F.struct("chars", F.col("id").isNotNull(), -F.col("id")))
    groups = write_read(candidates.groupBy("digest").agg(F.count("*").alias("n"), best.alias("keep"))
                        .filter("n > 1"), fresh_dir(spark, "exact-dedup"))
    return (rows.join(groups, "digest", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (F.col("n").isNull() | F.col("id").eqNullSafe(F.col("keep"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256")))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_groups`` keeps, with all their columns; rows without an id stay.

    A row goes by its id and text, so another text under a repeated id is not lost.
    """
    dropped = exact_groups(docs, id_col, text_col).filter("not kept").select(
        F.col(id_col).alias("id"), F.unhex("text_sha256").alias("digest"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"),
                       digest(without_white_space(F.col(text_col))).alias("digest"))
    return rows.join(dropped, ["id", "digest"], "left_anti").select("row.*")


def document_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies and which copy of each text stays."""
    return exact_groups(spark.read.parquet(f"{folder}/documents.parquet"))
