"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlens.plans.materialize import write_read
from raidlens.session import fresh_dir

#: Largest mean that is inverted at once; a larger rate is a sum of equal independent parts.
PART_MEAN = 16
#: Terms of the distribution function, past which it is 1 in double precision for PART_MEAN.
TERMS = 80


def uniform(seed: int, *cols: Column) -> Column:
    """A number in [0, 1) that depends only on the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(1 << 53))


def source_rates(docs: DataFrame, source_col: str, weights: dict[str | None, float] | None,
                 power: float, total: int | None) -> DataFrame:
    """Per source, the mean number of copies of each of its documents that meets the target weights."""
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("rows"))
    if weights is None:
        weighted = counts.withColumn("weight", F.pow("rows", F.lit(power)))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()), "name string, weight double")
        weighted = (counts.join(given, F.col("source").cast("string").eqNullSafe(F.col("name")), "left")
                    .select("source", "rows", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    sums = weighted.agg(F.sum("weight").alias("weight"), F.sum("rows").alias("rows")).first()
    copies = sums["rows"] if total is None else total
    scale = copies / sums["weight"] if sums["weight"] else 0.0
    return weighted.select("source", (F.lit(float(scale)) * F.col("weight") / F.col("rows")).alias("rate"))


def with_distribution(rates: DataFrame) -> DataFrame:
    """Add ``parts`` and ``cdf``, the Poisson distribution function of one part of the rate."""
    return rates.withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("rate") / PART_MEAN)).cast("int")).withColumn(
        "cdf", F.expr(f"""
            aggregate(sequence(1, {TERMS}),
                      named_struct('p', exp(-rate / parts), 'cdf', array(exp(-rate / parts))),
                      (a, k) -> named_struct('p', a.p * rate / parts / k,
                                             'cdf', array_append(a.cdf, a.cdf[k - 1] + a.p * rate / parts / k)),
                      a -> a.cdf)"""))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, power: float = 0.5,
                total: int | None = None, seed: int = 17, id_col: str = "doc_id",
                source_col: str = "source") -> DataFrame:
    """Repeat or leave out documents so that sources meet target shares; the result is globally shuffled.

    ``weights`` gives the target share per source name (None for null; sources not named get none).
    Without it, a source's share is its row count to ``power``, which lifts small sources. ``total`` is
    the expected number of rows, by default as many as come in. Each document's number of copies is a
    Poisson draw whose mean is its source's rate, inverted from a hash of the seed and its id, so a
    rerun or a lost executor gives the same copies. Rows that repeat an id get equal draws, as do rows
    without one. Texts play no part: empty ones are mixed like others.

    Columns are those of ``docs``; copies are identical rows. Only a table of one row per source is
    joined, and rows are dealt to partitions by a hash of id and copy, so no source is ever gathered.
    """
    rates = write_read(with_distribution(source_rates(docs, source_col, weights, power, total)),
                       fresh_dir(docs.sparkSession, "mixing-rates"))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    doc_id, source = F.col("row").getField(id_col), F.col("row").getField(source_col)
    draws = F.transform(F.sequence(F.lit(1), F.col("parts")), lambda part: uniform(seed, doc_id, part))
    copies = F.aggregate(draws, F.lit(0), lambda n, u: n + F.size(F.filter("cdf", lambda c: c <= u)))
    return (rows.join(rates, source.eqNullSafe(F.col("source")))
            .select("row", copies.alias("copies")).filter("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .select("row", F.xxhash64(F.lit(seed + 1), doc_id, "copy").alias("place"))
            .repartition("place").sortWithinPartitions("place").select("row.*"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed so that each source's share follows the square root of its size."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
