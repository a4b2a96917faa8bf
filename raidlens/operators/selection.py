"""Report selection: time window, last raid night, overlap clusters, canonical reports.

Windows here are keyed by guild (and scope and zone), so a partition holds at
most one guild's loaded history, which the load cap bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raidlens.options import MS_PER_DAY, Options


def default_as_of(listing_lines: DataFrame) -> Column:
    """The newest listing fetch in epoch milliseconds, as a scalar subquery."""
    return listing_lines.agg(F.floor(F.max("fetched_at") * 1000).cast("bigint")).scalar()


def as_of_column(opts: Options, listing_lines: DataFrame) -> Column:
    if opts.as_of_ms is not None:
        return F.lit(int(opts.as_of_ms)).cast("bigint")
    return default_as_of(listing_lines)


def latest_raid_window(reports: DataFrame) -> DataFrame:
    """Per guild, the bounds of the reports overlapping its newest raid night.

    The anchor is the report with the greatest start among raid nights, or
    among all reports when the guild has none (ties: greater code). Every
    report overlapping the anchor, in any zone, joins the window; one hop only.
    """
    anchor = reports.groupBy("guild_id").agg(
        F.max_by(F.struct(F.col("start_time").alias("a_start"), F.col("end_time").alias("a_end")),
                 F.struct(F.col("is_raid_night").cast("int"), "start_time", "report_code")).alias("a")
    ).select("guild_id", "a.a_start", "a.a_end")
    over = reports.join(anchor, "guild_id").filter(
        (F.col("start_time") <= F.col("a_end")) & (F.col("end_time") >= F.col("a_start"))
    )
    return over.groupBy("guild_id").agg(
        F.min("start_time").alias("window_start"), F.max("end_time").alias("window_end")
    )


def timeframe_filter(reports: DataFrame, opts: Options, as_of: Column,
                     whole_reports: DataFrame | None = None) -> DataFrame:
    """Keep reports whose start lies in the window.

    ``days > 0`` is ``[as_of - days, as_of]`` inclusive, ``0`` is all-time and
    ``-1`` is the guild's last raid night, resolved from ``whole_reports``
    (scope-0 loaded reports); a guild with no reports keeps everything.
    """
    if opts.days == 0:
        return reports
    if opts.days > 0:
        lo = as_of - F.lit(opts.days * MS_PER_DAY)
        return reports.filter((F.col("start_time") >= lo) & (F.col("start_time") <= as_of))
    base = reports if whole_reports is None else whole_reports
    win = latest_raid_window(base)
    j = reports.join(win, "guild_id", "left")
    return j.filter(
        F.col("window_start").isNull()
        | ((F.col("start_time") >= F.col("window_start")) & (F.col("start_time") <= F.col("window_end")))
    ).drop("window_start", "window_end")


def overlap_clusters(reports: DataFrame, part: list[str]) -> DataFrame:
    """Group transitively overlapping intervals per ``part`` (guild, scope, zone).

    A report starting at or before the running maximum end of the earlier
    reports joins their cluster; ``lag(end)`` would split nested intervals.
    """
    w = Window.partitionBy(*part).orderBy("start_time", "end_time", "report_code")
    prev_end = F.max("end_time").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(prev_end.isNull() | (F.col("start_time") > prev_end), 1).otherwise(0)
    c = reports.withColumn("_new", starts).withColumn(
        "cluster_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).drop("_new")
    cw = Window.partitionBy(*part, "cluster_no")
    return (
        c.withColumn("cluster_start", F.min("start_time").over(cw))
        .withColumn("cluster_end", F.max("end_time").over(cw))
        .withColumn("cluster_size", F.count("*").over(cw))
    )


def canonical_reports(clustered: DataFrame, part: list[str], dedupe: bool = True) -> DataFrame:
    """One report per cluster: most fights, then longest span, then smallest code."""
    if not dedupe:
        return clustered
    w = Window.partitionBy(*part, "cluster_no").orderBy(
        F.col("n_fights").desc(), (F.col("end_time") - F.col("start_time")).desc(), F.col("report_code")
    )
    return clustered.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_night_listing(listing: DataFrame) -> DataFrame:
    """The listed reports overlapping each guild's newest listed report.

    Null times count as 0; the anchor is the greatest start (ties: greater code).
    """
    rows = listing.withColumn("s", F.coalesce("start_time", F.lit(0))).withColumn(
        "e", F.coalesce("end_time", F.lit(0))
    )
    anchor = rows.groupBy("guild_id").agg(
        F.max_by(F.struct(F.col("s").alias("a_s"), F.col("e").alias("a_e")), F.struct("s", "code")).alias("a")
    ).select("guild_id", "a.a_s", "a.a_e")
    return rows.join(anchor, "guild_id").filter(
        (F.col("s") <= F.col("a_e")) & (F.col("e") >= F.col("a_s"))
    ).drop("s", "e", "a_s", "a_e")
