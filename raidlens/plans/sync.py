"""Incremental sync of listed reports into the store.

A sync takes each guild's newest listing fetch after the load filters, asks
the store which reports need a load (``sync_diff``), and loads them in
batches. Batch *b* holds the b-th group of ``batch_size`` reports of every
guild, so one Spark write serves all guilds at once. Each batch's tables and
then its metadata are written before the next batch starts; a failing batch
stops the run, earlier batches stay stored, and a rerun picks up exactly the
reports that still need a load.
"""

from __future__ import annotations

import logging
from typing import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raidlens.operators.selection import latest_night_listing
from raidlens.operators.versions import load_filters
from raidlens.options import Options
from raidlens.plans.dataset import Normalized
from raidlens.plans.load import loaded_reports, store_tables
from raidlens.plans.materialize import write_read
from raidlens.sources.landed import Landed, newest_listing
from raidlens.sources.store import Store, new_load_id

log = logging.getLogger(__name__)


def listed_candidates(landed: Landed, opts: Options) -> DataFrame:
    """Each guild's newest listing fetch after the load filters, one row per code."""
    return load_filters(newest_listing(landed.log_listing), opts, "code")


def sync_diff(listed: DataFrame, stored: DataFrame, opts: Options, force: bool = False) -> DataFrame:
    """Listed reports needing a load, with the first reason that applies.

    ``stored`` has (report_code, schema_version, data_revision, end_time).
    """
    s = stored.select(
        F.col("report_code").alias("code"), F.col("schema_version").alias("s_schema"),
        F.col("data_revision").alias("s_rev"), F.col("end_time").alias("s_end"),
    )
    j = listed.join(s, "code", "left")
    grown = (
        F.col("end_time").isNotNull() & (F.col("end_time") != 0)
        & F.col("s_end").isNotNull() & (F.col("s_end") != 0) & (F.col("end_time") > F.col("s_end"))
    )
    reason = (
        F.when(F.lit(force), F.lit("forced"))
        .when(F.col("s_schema").isNull() | (F.col("s_schema") != opts.schema_version), F.lit("new"))
        .when(F.col("s_rev") < opts.data_revision, F.lit("stale"))
        .when(grown, F.lit("grown"))
    )
    return j.withColumn("reason", reason).filter(F.col("reason").isNotNull()).drop("s_schema", "s_rev", "s_end")


def run_sync(landed: Landed, store: Store, opts: Options, force: bool = False,
             latest_only: bool = False, batch_hook: Callable[[int], None] | None = None) -> DataFrame:
    """Sync every guild; returns one summary row per guild with a listing.

    ``batch_hook(b)`` is called before batch ``b`` is written; an exception
    from it (or from the write) stops the run like a failing source would.
    """
    spark = store.spark
    listed = listed_candidates(landed, opts)
    if latest_only:
        listed = latest_night_listing(listed)
    # Snapshot the listing and the diff before any batch changes the store.
    staging = f"{store.root.rstrip('/')}/_staging/{new_load_id()}"
    listed = write_read(listed, f"{staging}/listed")
    stored = store.report_meta().select("report_code", "schema_version", "data_revision", "end_time")
    need = sync_diff(listed, stored, opts, force)
    order = Window.partitionBy("guild_id").orderBy(F.col("start_time").desc_nulls_last(), "code")
    need = need.withColumn("batch_no", F.floor((F.row_number().over(order) - 1) / opts.sync_batch_size))
    need = write_read(need, f"{staging}/need")
    n_batches = need.agg(F.coalesce(F.max("batch_no") + 1, F.lit(0))).first()[0]

    norm = Normalized.build(landed.of_reports(
        need.select("guild_id", F.col("code").alias("report_code"))), opts)
    keys = need.select("guild_id", F.col("code").alias("report_code"), "batch_no",
                       F.col("title").alias("l_title"), F.col("zone_name").alias("l_zone"),
                       F.col("zone_id").alias("l_zone_id"), F.col("start_time").alias("l_start"),
                       F.col("end_time").alias("l_end"))
    reports = loaded_reports(norm, opts).join(keys, ["guild_id", "report_code"], "inner")
    # The listing the sync compared against is what the store remembers, so an
    # unchanged rerun finds nothing to load.
    reports = reports.withColumn("start_time", F.coalesce("l_start", "start_time")).withColumn(
        "end_time", F.coalesce("l_end", "end_time"))
    tables = {k: v.join(keys.select("guild_id", "report_code", "batch_no"), ["guild_id", "report_code"])
              for k, v in store_tables(norm).items()}
    # Normalize the reports of all batches once into a staging folder of the
    # store, partitioned by batch, so each batch write reads one partition.
    if n_batches:
        for name, df in tables.items():
            df.write.mode("overwrite").partitionBy("batch_no").parquet(f"{staging}/{name}")
        reports.write.mode("overwrite").partitionBy("batch_no").parquet(f"{staging}/reports")
        tables = {name: spark.read.schema(df.schema).parquet(f"{staging}/{name}") for name, df in tables.items()}
        reports = spark.read.schema(reports.schema).parquet(f"{staging}/reports")

    done = -1
    stopped = False
    for b in range(int(n_batches)):
        try:
            if batch_hook is not None:
                batch_hook(b)
            load_id = new_load_id()
            store.write_tables({k: v.filter(F.col("batch_no") == b).drop("batch_no") for k, v in tables.items()},
                               load_id)
            store.write_reports(reports.filter(F.col("batch_no") == b), load_id)
        except Exception as exc:  # a failing batch stops the run; earlier ones stay stored
            log.warning("sync stopped at batch %d: %s", b, exc)
            stopped = True
            break
        done = b

    per_guild = landed.log_listing.select("guild_id").distinct().join(
        listed.groupBy("guild_id").agg(F.count("*").alias("count")), "guild_id", "left").select(
        "guild_id", F.coalesce("count", F.lit(0)).cast("bigint").alias("listed"))
    fetched = need.groupBy("guild_id").agg(
        F.count("*").alias("to_fetch"),
        F.count_if(F.col("batch_no") <= done).alias("fetched"),
    )
    totals = store.report_meta().groupBy("guild_id").agg(F.count_distinct("report_code").alias("stored_total"))
    out = per_guild.join(fetched, "guild_id", "left").join(totals, "guild_id", "left").select(
        "guild_id",
        "listed",
        F.coalesce("fetched", F.lit(0)).cast("bigint").alias("fetched"),
        (F.col("listed") - F.coalesce("to_fetch", F.lit(0))).cast("bigint").alias("skipped"),
        (F.coalesce("to_fetch", F.lit(0)) - F.coalesce("fetched", F.lit(0))).cast("bigint").alias("remaining"),
        F.lit(stopped).alias("stopped_early"),
        F.coalesce("stored_total", F.lit(0)).cast("bigint").alias("stored_total"),
    )
    return out
