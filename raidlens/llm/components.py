"""Connected components of a large graph, by repeatedly pointing nodes at smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidlens.plans.materialize import write_read
from raidlens.session import fresh_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges(a, b)``.

    Each round points all larger neighbours of a node, then all smaller ones, at the smallest of them.
    The number of edges never grows, and it takes about as many rounds as the logarithm of the longest
    chain. Minima are pre-aggregated per node and written, so Spark can split the edges of a well-connected
    node when it joins them. Every round is written to the shared folder, so a lost executor repeats one round at most.
    """
    spark = edges.sparkSession
    edges = write_read(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .distinct(), fresh_dir(spark, "components"))
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = write_read(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")),
                              fresh_dir(spark, "components"))
        larger = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(smallest, "a")
        edges = write_read(smaller.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                           .union(smallest.select("a", "low")).distinct(), fresh_dir(spark, "components"))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 30))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
