"""Training-corpus pipeline: filter, de-duplicate, mix and tokenize documents, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from raidlens.llm.exact_dedup import drop_exact_copies
from raidlens.llm.mixing import mix_sources
from raidlens.llm.near_dedup import drop_near_copies
from raidlens.llm.pieces import encode_pieces
from raidlens.llm.quality import keep_good
from raidlens.plans.materialize import write_read
from raidlens.session import fresh_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that importance resampling draws."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 per cent of its 5-word shingles."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources weigh as the square root of their size."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, one row per copy."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [("quality", quality), ("exact copies", exact_copies), ("near copies", near_copies),
          ("mix", mix), ("tokenize", tokenize)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = write_read(stage(spark, docs, sf_dir), fresh_dir(spark, "corpus"))
    return docs
