"""Which report versions are loaded, and each loaded report's context row.

A report's version is its newest detail fetch. Its payload lines share that
``fetched_at`` and its listing entry is the one listed at that fetch. The load
filters (zone patterns, current tier, newest N per guild) are applied to the
version's listing entry.

The context row carries, per loaded report, the roster and fight bounds as
small arrays. Fact streams join it once on the report key and resolve actor
ids, roster membership and fight assignment with array expressions, so no
fact row fans out and no per-report lookup table is shuffled separately.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raidlens.functions import variant as V
from raidlens.options import MS_PER_DAY, Options
from raidlens.sources.landed import Landed, detail_versions, listing_entries

VERSION_KEY = ["guild_id", "report_code", "fetched_at"]


# ---------------------------------------------------------------------------
# Load filters on listing entries
# ---------------------------------------------------------------------------

def zone_kept(zone_name: Column, patterns: tuple[str, ...]) -> Column:
    """False when the lower-cased zone name contains a pattern; a null zone is kept."""
    if not patterns:
        return F.lit(True)
    low = F.lower(F.coalesce(zone_name, F.lit("")))
    return ~reduce(lambda a, b: a | b, [F.contains(low, F.lit(p.lower())) for p in patterns])


def tier_autodetect(rows: DataFrame, opts: Options, code_col: str = "code") -> DataFrame:
    """Keep every report of each guild's current-tier zones.

    A zone (null counts as its own zone) is in the tier when some report of it
    starts within ``tier_active_days`` of the guild's newest start.
    """
    g = Window.partitionBy("guild_id")
    z = Window.partitionBy("guild_id", "zone_id")
    span = opts.tier_active_days * MS_PER_DAY
    return (
        rows.withColumn("_newest", F.max("start_time").over(g))
        .withColumn("_zone_newest", F.max("start_time").over(z))
        .filter(F.col("_zone_newest") >= F.col("_newest") - F.lit(span))
        .drop("_newest", "_zone_newest")
    )


def tier_filter(rows: DataFrame, opts: Options) -> DataFrame:
    """Pinned tier zones, or the detected tier when none are pinned."""
    if not opts.current_tier_only:
        return rows
    if opts.tier_zone_ids:
        return rows.filter(F.col("zone_id").isin(*opts.tier_zone_ids))
    return tier_autodetect(rows, opts)


def newest_per_guild(rows: DataFrame, cap: int | None, code_col: str = "code") -> DataFrame:
    """The newest ``cap`` rows per guild by start time, ties by the smaller code; all without a cap."""
    if cap is None:
        return rows
    w = Window.partitionBy("guild_id").orderBy(F.col("start_time").desc_nulls_last(), F.col(code_col))
    return rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= cap).drop("_rank")


def load_filters(rows: DataFrame, opts: Options, code_col: str = "code") -> DataFrame:
    """Zone patterns, then the tier, then the newest ``load_cap`` per guild."""
    kept = rows.filter(zone_kept(F.col("zone_name"), opts.exclude_zone_patterns))
    return newest_per_guild(tier_filter(kept, opts), opts.load_cap, code_col)


# ---------------------------------------------------------------------------
# Loaded versions
# ---------------------------------------------------------------------------

def loaded_versions(landed: Landed, opts: Options) -> DataFrame:
    """One row per loaded report: its version and listing entry after the load filters."""
    newest = landed.log_detail.groupBy("guild_id", "report_code").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    entries = listing_entries(landed.log_listing).withColumnRenamed("code", "report_code")
    cand = newest.join(entries.hint("merge"), VERSION_KEY, "inner")
    return load_filters(cand, opts, "report_code").select(
        *VERSION_KEY,
        F.col("title").alias("listing_title"),
        "zone_id",
        "zone_name",
        F.coalesce(F.col("zone_name"), F.lit("Unknown")).alias("zone"),
        "start_time",
        "end_time",
    )


def _actor_structs(actors: Column) -> Column:
    return F.transform(
        F.coalesce(actors, F.array().cast("array<variant>")),
        lambda a, i: F.struct(
            i.alias("pos"),
            V.get(a, "$.id", "bigint").alias("id"),
            V.get(a, "$.name", "string").alias("name"),
            F.coalesce(V.nonempty(V.get(a, "$.subType", "string")), F.lit("Unknown")).alias("cls"),
        ),
    )


def kept_fight(f: Column, opts: Options) -> Column:
    """A boss fight (non-null, non-zero encounter) at the chosen difficulty."""
    ok = f["encounter_id"].isNotNull() & (f["encounter_id"] != 0)
    if opts.raid_difficulty:
        ok = ok & (f["difficulty"] == opts.raid_difficulty)
    return F.coalesce(ok, F.lit(False))


def _fight_structs(fights: Column, opts: Options) -> Column:
    all_fights = F.transform(
        F.coalesce(fights, F.array().cast("array<variant>")),
        lambda f, i: F.struct(
            i.alias("fight_pos"),
            V.get(f, "$.id", "bigint").alias("fight_id"),
            V.get(f, "$.encounterID", "bigint").alias("encounter_id"),
            V.get(f, "$.difficulty", "bigint").alias("difficulty"),
            V.get(f, "$.startTime", "bigint").alias("start_ms"),
            V.get(f, "$.endTime", "bigint").alias("end_ms"),
        ),
    )
    return F.filter(all_fights, lambda f: kept_fight(f, opts))


def contexts(landed: Landed, opts: Options, versions: DataFrame | None = None) -> DataFrame:
    """Per detail version: roster, actors and kept fight bounds as arrays.

    ``versions`` limits the rows (normally the loaded versions); without it
    every landed detail version gets a context.
    """
    det = detail_versions(landed.log_detail)
    if versions is not None:
        det = det.join(versions.select(*VERSION_KEY).hint("merge"), VERSION_KEY, "left_semi")
    actors = _actor_structs(F.col("actors"))
    return det.select(
        *VERSION_KEY,
        "detail_title",
        "fights",
        "abilities",
        actors.alias("actor_list"),
        F.array_distinct(F.filter(F.transform(actors, lambda a: a["name"]), lambda n: n.isNotNull())).alias("roster"),
        _fight_structs(F.col("fights"), opts).alias("kept_fights"),
    )


def loaded_contexts(landed: Landed, opts: Options, versions: DataFrame | None = None) -> DataFrame:
    """Context rows of the loaded versions, with their listing columns."""
    versions = loaded_versions(landed, opts) if versions is None else versions
    return contexts(landed, opts, versions).join(versions.hint("merge"), VERSION_KEY, "inner")


# ---------------------------------------------------------------------------
# Lookups against a context row
# ---------------------------------------------------------------------------

def context_columns(ctx: DataFrame, *cols: str | Column) -> DataFrame:
    """The version key and ``cols`` of each context row, to be joined on that key by sorting both sides.

    Rosters, actors and fights are far larger in memory than the planner expects of such columns. It would send
    all of them through the driver to every executor.
    """
    return ctx.select(*VERSION_KEY, *cols).hint("merge")


def names_by_id(actors: Column) -> Column:
    """Map from a report's actor ids to names; the later actor wins a repeated id."""
    ids = F.array_distinct(F.filter(F.transform(actors, lambda a: a["id"]), lambda i: i.isNotNull()))
    return F.map_from_arrays(ids, F.transform(ids, lambda i: F.element_at(F.filter(actors, lambda a: a["id"] == i), -1)["name"]))


def actor_name(actor_id: Column) -> Column:
    """Name of a report-local actor id, from the map ``names``."""
    return F.try_element_at("names", actor_id)


def first_class(name: Column) -> Column:
    """Class of the first roster actor with this name ('Unknown' when blank)."""
    hits = F.filter(F.col("actor_list"), lambda a: a["name"] == name)
    return F.try_element_at(hits, F.lit(1))["cls"]


def in_roster(name: Column) -> Column:
    """Named, and in the roster unless the roster is empty."""
    return V.nonempty(name).isNotNull() & (
        (F.size("roster") == 0) | F.array_contains(F.col("roster"), name)
    )


def assigned_fight(ts: Column) -> Column:
    """The first listed kept fight whose [start, end] holds ``ts``, or NULL."""
    hits = F.filter(F.col("kept_fights"), lambda f: (f["start_ms"] <= ts) & (ts <= f["end_ms"]))
    return F.try_element_at(hits, F.lit(1))
