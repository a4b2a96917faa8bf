"""Normalized fact tables of the loaded report versions.

Every fact stream is joined once to the loaded context rows on the version
key, which both keeps only loaded versions' lines and supplies the roster,
actor names and kept fight bounds used by the row expressions. The joined rows,
``report_entries`` and ``useful_events``, hold all that the fact tables need. Facts carry
``scope_id``: 0 for the whole report, otherwise a boss encounter id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raidlens.functions import variant as V
from raidlens.functions.abilities import with_kind
from raidlens.operators.versions import (
    VERSION_KEY, actor_name, assigned_fight, context_columns, first_class, in_roster, kept_fight, names_by_id,
)
from raidlens.options import Options
from raidlens.sources.landed import Landed, event_pages_scan, role_entries, table_entries

REPORT_KEY = ["guild_id", "report_code"]


def _with_context(rows: DataFrame, ctx: DataFrame, cols: list[str]) -> DataFrame:
    return rows.join(context_columns(ctx, *cols), VERSION_KEY, "inner")


# ---------------------------------------------------------------------------
# Fights, presence and spans
# ---------------------------------------------------------------------------

def fights(ctx: DataFrame, opts: Options) -> DataFrame:
    """Kept boss fights of each loaded report, in listed order."""
    f = F.col("f")
    rows = ctx.select(*VERSION_KEY, F.posexplode("fights").alias("fight_pos", "f")).select(
        *VERSION_KEY, "fight_pos",
        V.get(f, "$.id", "bigint").alias("fight_id"),
        V.get(f, "$.name", "string").alias("raw_name"),
        V.get(f, "$.encounterID", "bigint").alias("encounter_id"),
        V.get(f, "$.difficulty", "bigint").alias("difficulty"),
        V.get(f, "$.kill", "boolean").alias("raw_kill"),
        V.get(f, "$.startTime", "bigint").alias("start_ms"),
        V.get(f, "$.endTime", "bigint").alias("end_ms"),
        V.get(f, "$.fightPercentage", "double").alias("fight_percentage"),
        F.coalesce(V.get(f, "$.friendlyPlayers", "array<bigint>"),
                   F.array().cast("array<bigint>")).alias("friendly_players"),
    )
    rows = rows.filter(kept_fight(F.struct("encounter_id", "difficulty"), opts))
    return rows.select(
        *VERSION_KEY, "fight_pos", "fight_id",
        F.coalesce("raw_name", F.lit("?")).alias("name"),
        "encounter_id", "difficulty",
        F.coalesce("raw_kill", F.lit(False)).alias("kill"),
        F.greatest(F.lit(0.0), (F.col("end_ms") - F.col("start_ms")) / 1000.0).alias("duration_s"),
        "fight_percentage", "start_ms", "end_ms", "friendly_players",
    )


def with_scopes(df: DataFrame, encounter_col: str = "encounter_id") -> DataFrame:
    """Each row in scope 0 and in the scope of its boss."""
    return df.withColumn("scope_id", F.explode(F.array(F.lit(0).cast("bigint"), F.col(encounter_col))))


def scope_reports(ctx: DataFrame, fights_df: DataFrame) -> DataFrame:
    """One row per loaded report and scope with its kept fights and presence.

    Scope 0 exists for every loaded report (possibly with no fights); a boss
    scope exists for each encounter with kept fights. ``present`` is the
    sorted distinct names of actors listed in those fights.
    """
    scoped = with_scopes(fights_df)
    ids = scoped.select(*VERSION_KEY, "scope_id", "fight_id", F.explode("friendly_players").alias("pid"))
    lookup = ids.join(context_columns(ctx, names_by_id(F.col("actor_list")).alias("names")), VERSION_KEY, "inner").select(
        *VERSION_KEY, "scope_id", actor_name(F.col("pid")).alias("name")
    )
    present = lookup.groupBy(*VERSION_KEY, "scope_id").agg(
        F.sort_array(F.collect_set("name")).alias("present")
    )
    counts = scoped.groupBy(*VERSION_KEY, "scope_id").agg(
        F.count("*").alias("n_fights"),
        F.sort_array(F.collect_list("fight_id")).alias("fight_ids"),
        F.min("start_ms").alias("span_start_ms"),
        F.max("end_ms").alias("span_end_ms"),
    )
    base = ctx.select(*VERSION_KEY, F.lit(0).cast("bigint").alias("scope_id"))
    keys = base.unionByName(counts.select(*VERSION_KEY, "scope_id")).distinct()
    out = (
        keys.join(counts.hint("merge"), VERSION_KEY + ["scope_id"], "left")
        .join(present.hint("merge"), VERSION_KEY + ["scope_id"], "left")
        .join(context_columns(ctx, "zone", "zone_id", "start_time", "end_time"), VERSION_KEY, "inner")
    )
    return out.select(
        *VERSION_KEY, "scope_id", "zone", "zone_id", "start_time", "end_time",
        F.coalesce("n_fights", F.lit(0).cast("bigint")).alias("n_fights"),
        F.coalesce("present", F.array().cast("array<string>")).alias("present"),
        (F.coalesce("n_fights", F.lit(0)) > 0).alias("is_raid_night"),
        "fight_ids", "span_start_ms", "span_end_ms",
    )


# ---------------------------------------------------------------------------
# Aggregate-table facts
# ---------------------------------------------------------------------------

TABLE_TYPES = ["DamageDone", "Healing", "Casts", "Deaths"]


def report_entries(landed: Landed, ctx: DataFrame) -> DataFrame:
    """Aggregate-table entries of the loaded versions' roster players, typed, with class and fight of death.

    One scan, de-duplication and context join serves every table type.
    """
    rows = table_entries(landed.log_tables, TABLE_TYPES).withColumnRenamed("name", "player")
    rows = _with_context(rows, ctx, ["roster", "actor_list", "start_time", "kept_fights"]).filter(in_roster(F.col("player")))
    return rows.select(
        *VERSION_KEY, "scope_id", "data_type", "start_time", "pos", "player",
        F.coalesce("type", first_class(F.col("player")), F.lit("Unknown")).alias("player_class"),
        F.coalesce("total", F.lit(0.0)).alias("total"), (F.coalesce("active_ms", F.lit(0.0)) / 1000.0).alias("active_time_s"),
        "casts", "death_time", "death_ability",
        F.when(F.col("death_time").isNotNull(), assigned_fight(F.col("death_time"))).alias("fight"))


def _per_second() -> F.Column:
    return F.when(F.col("active_time_s") > 0, F.col("total") / F.col("active_time_s")).otherwise(F.lit(0.0))


def damage(entries: DataFrame) -> DataFrame:
    """DamageDone rows of roster players with active time and per-row rate."""
    return entries.filter("data_type = 'DamageDone'").select(
        *VERSION_KEY, "scope_id", "start_time", "pos", "player", "player_class", "total", "active_time_s",
        _per_second().alias("dps"))


def healing(entries: DataFrame) -> DataFrame:
    """Healing rows of roster players with per-row healing rate."""
    return entries.filter("data_type = 'Healing'").select(
        *VERSION_KEY, "scope_id", "start_time", "pos", "player", "player_class", "total", _per_second().alias("hps"))


def casts(entries: DataFrame) -> DataFrame:
    """Cast counts: one row per nested ability, or one flat row per entry."""
    return entries.filter("data_type = 'Casts'").select(*VERSION_KEY, "scope_id", "pos", "player", F.inline("casts"))


def deaths(entries: DataFrame) -> DataFrame:
    """Whole-report deaths within a kept fight, numbered 1..n per pull by time, ties in payload order."""
    w = Window.partitionBy(*VERSION_KEY, "fight_id").orderBy("death_time_s", "pos")
    rows = entries.filter("data_type = 'Deaths' and scope_id = 0 and fight is not null").select(
        *VERSION_KEY, "pos", "player", F.col("death_time").alias("ts"),
        F.col("fight.fight_id").alias("fight_id"),
        F.col("fight.encounter_id").alias("encounter_id"),
        F.greatest(F.lit(0.0), (F.col("death_time") - F.col("fight.start_ms")) / 1000.0).alias("death_time_s"),
        F.col("death_ability").alias("ability"))
    return rows.withColumn("death_order", F.row_number().over(w).cast("bigint"))


# ---------------------------------------------------------------------------
# Events
# ---------------------------------------------------------------------------

def _tracked(opts: Options) -> F.Column:
    return ((F.col("data_type") == "DamageTaken") & (F.col("scope_id") == opts.tracked_encounter_id)
            & (F.col("ability_id") == opts.tracked_ability_id) & F.lit(bool(opts.tracked_ability_id)))


def useful_events(landed: Landed, ctx: DataFrame, opts: Options) -> DataFrame:
    """The events the facts use, with player and fight: completed casts and tracked-ability hits.

    Casts resolve ``sourceID``, DamageTaken ``targetID``. Events of unknown actors or of players outside the
    roster, and events outside every kept fight, drop out.
    """
    done = (F.col("data_type") == "Casts") & (F.col("type") == "cast")
    ev = event_pages_scan(landed.event_pages).filter(done | _tracked(opts))
    ev = _with_context(ev, ctx.withColumn("names", names_by_id(F.col("actor_list"))), ["roster", "names", "kept_fights"])
    actor = F.when(F.col("data_type") == "DamageTaken", F.col("target_id")).otherwise(F.col("source_id"))
    ev = ev.withColumn("player", actor_name(actor)).filter(in_roster(F.col("player")))
    return ev.withColumn("fight", assigned_fight(F.col("ts"))).filter("fight is not null").select(
        *VERSION_KEY, "scope_id", "data_type", "ability_id", "player", "ts", "fight", "amount")


def damage_taken(events: DataFrame, opts: Options) -> DataFrame:
    """Hits of the tracked ability on the tracked boss, per player and pull."""
    return events.filter(_tracked(opts)).select(
        *VERSION_KEY,
        F.col("fight.fight_id").alias("fight_id"),
        F.col("fight.encounter_id").alias("encounter_id"),
        "player",
        F.greatest(F.lit(0.0), (F.col("ts") - F.col("fight.start_ms")) / 1000.0).alias("time_s"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
    )


# ---------------------------------------------------------------------------
# Consumables
# ---------------------------------------------------------------------------

def consumable_ability_ids(landed: Landed, ctx: DataFrame) -> DataFrame:
    """Per loaded report, ability ids tagged consumable; the last matching name wins."""
    a = F.col("a")
    rows = ctx.select(*VERSION_KEY, F.posexplode("abilities").alias("ability_pos", "a")).select(
        *VERSION_KEY, "ability_pos",
        V.get(a, "$.gameID", "bigint").alias("ability_id"),
        V.get(a, "$.name", "string").alias("ability_name"),
    )
    rows = with_kind(rows.filter(F.col("ability_id").isNotNull()), "ability_name", landed.ability_patterns)
    rows = rows.filter(F.col("kind") == "consumable")
    return rows.groupBy(*VERSION_KEY, "ability_id").agg(
        F.max_by("ability_name", "ability_pos").alias("ability_name")
    )


def consumable_uses(events: DataFrame, ids: DataFrame) -> DataFrame:
    """Completed consumable uses, one row per event with its fight and time.

    ``ids`` has the consumable abilities of each report. The events of a boss scope count only within pulls of
    that boss.
    """
    ev = events.filter((F.col("data_type") == "Casts")
                       & ((F.col("scope_id") == 0) | (F.col("fight.encounter_id") == F.col("scope_id"))))
    return ev.join(ids.hint("merge"), VERSION_KEY + ["ability_id"], "inner")


def consumable_counts(uses: DataFrame) -> DataFrame:
    """Consumable uses per report, scope, player and ability."""
    return uses.groupBy(*VERSION_KEY, "scope_id", "player", "ability_id", "ability_name").agg(
        F.count("*").cast("double").alias("hits")
    )


def casts_with_consumables(casts_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Cast rows plus event-counted consumable uses, appended without de-duplication and marked ``from_events``."""
    cols = [*VERSION_KEY, "scope_id", "player", "ability_id", "ability_name", "hits"]
    return casts_df.select(*cols, F.lit(False).alias("from_events")).unionByName(
        counts_df.select(*cols, F.lit(True).alias("from_events")))


# ---------------------------------------------------------------------------
# Roles
# ---------------------------------------------------------------------------

def role_rows_all(landed: Landed, all_ctx: DataFrame) -> DataFrame:
    """Role bucket entries of every landed version, kept to that version's roster."""
    rows = role_entries(landed.log_roles)
    rows = rows.join(context_columns(all_ctx, "roster"), VERSION_KEY, "left")
    keep = (F.coalesce(F.size("roster"), F.lit(0)) <= 0) | F.array_contains(F.col("roster"), F.col("player"))
    return rows.filter(F.coalesce(keep, F.lit(True))).drop("roster")


def role_rows(landed: Landed, ctx: DataFrame) -> DataFrame:
    """Role bucket entries of the loaded versions, kept to the roster."""
    rows = role_entries(landed.log_roles)
    rows = _with_context(rows, ctx, ["roster"])
    keep = (F.size("roster") == 0) | F.array_contains(F.col("roster"), F.col("player"))
    return rows.filter(keep).drop("roster")


# ---------------------------------------------------------------------------
# Players of a report
# ---------------------------------------------------------------------------

def report_players(ctx: DataFrame) -> DataFrame:
    """Actor names of each loaded report with class and position."""
    return ctx.select(*VERSION_KEY, "start_time", F.inline("actor_list")).filter(
        F.col("name").isNotNull()
    ).select(*VERSION_KEY, "start_time", F.col("pos").alias("actor_pos"),
             F.col("name").alias("player"), F.col("cls").alias("player_class"))
