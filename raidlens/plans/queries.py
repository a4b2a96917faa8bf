"""Named queries over a folder of landed tables.

Each function takes ``(spark, folder)`` (plus keyword parameters with the
application's defaults) and returns a lazy DataFrame in a stable shape.
Writing queries put their output in a fresh folder under the session's
``spark.checkpoint.dir`` unless a path is given.
"""

from __future__ import annotations

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raidlens.functions import variant as V
from raidlens.functions.abilities import with_kind
from raidlens.functions.formatting import unit_for, with_unit
from raidlens.operators import checks as C
from raidlens.operators import facts as FX
from raidlens.operators import roster as R
from raidlens.operators import selection as S
from raidlens.operators.versions import (
    VERSION_KEY, actor_name, assigned_fight, context_columns, contexts, in_roster, names_by_id,
    tier_autodetect, zone_kept,
)
from raidlens.options import DIFFICULTY_LABELS, Options
from raidlens.plans import bosses as B
from raidlens.plans import comparison as CP
from raidlens.plans import findings as FN
from raidlens.plans import trends as T
from raidlens.plans.dataset import Dataset, Normalized, assemble
from raidlens.plans.materialize import materialize_fields
from raidlens.plans.sync import listed_candidates, run_sync, sync_diff as diff_reports
from raidlens.session import fresh_dir
from raidlens.sources import landed as L
from raidlens.sources.landed import Landed

DEFAULT = Options()
GS = ["guild_id", "scope_id"]


def landed_tables(spark: SparkSession, folder: str) -> Landed:
    return Landed.read(spark, folder)


# Normalized tables and datasets already written by this process, per
# session, input files, options and scope. Queries over the same files share
# them; new files in a folder make new tables.
_PLANNED: dict[tuple, object] = {}


def _memo(key: tuple, build):
    if key not in _PLANNED:
        _PLANNED[key] = build()
    return _PLANNED[key]


def _session_key(spark: SparkSession) -> str:
    return spark.sparkContext.applicationId


def _files(spark: SparkSession, folder: str) -> tuple[str, ...]:
    landed = landed_tables(spark, folder)
    return tuple(sorted(f for t in fields(landed) for f in getattr(landed, t.name).inputFiles()))


def _norm(spark: SparkSession, folder: str, opts: Options) -> tuple[Landed, Normalized]:
    def build():
        landed = landed_tables(spark, folder)
        norm = Normalized.build(landed, opts)
        return landed, materialize_fields(norm, fresh_dir(spark, "normalized"), skip=("ctx", "reports"))

    # The window applies to the dataset only, so all windows share these tables.
    return _memo(("norm", _session_key(spark), _files(spark, folder), opts.with_(days=0, as_of_ms=None)), build)


def _dataset(spark: SparkSession, folder: str, opts: Options, scope="all",
             attendance: bool = True) -> tuple[Landed, Dataset]:
    def build():
        landed, norm = _norm(spark, folder, opts)
        ds = assemble(landed, opts, scope, norm, attendance=attendance)
        return landed, materialize_fields(ds, fresh_dir(spark, "dataset"))

    return _memo(("dataset", _session_key(spark), _files(spark, folder), opts, scope, attendance), build)


def forget_planned() -> None:
    """Drop the shared plans (their cached data stays until unpersisted)."""
    _PLANNED.clear()


def _overall(df: DataFrame, *cols: str) -> DataFrame:
    return df.filter(F.col("scope_id") == 0).select(*cols)


# ---------------------------------------------------------------------------
# Scans
# ---------------------------------------------------------------------------

def report_listing_scan(spark, folder):
    """One row per listed report per fetch."""
    rows = L.report_listing_scan(landed_tables(spark, folder).log_listing)
    return rows.select("guild_id", "fetched_at", "page", "code", "title", "start_time", "end_time",
                       "zone_id", "zone_name")


def report_detail_scan(spark, folder):
    """Each landed detail's header with fallbacks and element counts."""
    t = landed_tables(spark, folder)
    return L.report_detail_scan(t.log_detail, t.log_listing)


def table_entries_scan(spark, folder):
    """One row per aggregate-table entry with name and numeric total."""
    return L.table_entries_scan(landed_tables(spark, folder).log_tables)


def role_rows_scan(spark, folder):
    """Role bucket entries kept to the roster of the same report version."""
    t = landed_tables(spark, folder)
    rows = FX.role_rows_all(t, contexts(t, DEFAULT))
    return rows.select("guild_id", "report_code", "scope_id", "fetched_at", "player", "role", "count")


def event_pages_scan(spark, folder, data_type: str | None = None, ability_id: int | None = None):
    """Landed event pages concatenated to one row per event (all data types by default)."""
    rows = L.event_pages_scan(landed_tables(spark, folder).event_pages, data_type, ability_id)
    return rows.select("guild_id", "report_code", "fetched_at", "scope_id", "data_type", "ability_id", "page",
                       F.col("pos").cast("int"), "type", "ts", "source_id", "target_id", "ability_game_id", "amount")


# ---------------------------------------------------------------------------
# Listing filters
# ---------------------------------------------------------------------------

def _newest_listing(spark, folder) -> DataFrame:
    return L.newest_listing(landed_tables(spark, folder).log_listing)


def zone_pattern_exclusion(spark, folder, opts: Options = DEFAULT):
    """Newest listing per guild without keystone-dungeon zones."""
    rows = _newest_listing(spark, folder).filter(zone_kept(F.col("zone_name"), opts.exclude_zone_patterns))
    return rows.select("guild_id", "code", "zone_id", "zone_name")


def _zone_kept_rows(spark, folder, opts):
    return _newest_listing(spark, folder).filter(zone_kept(F.col("zone_name"), opts.exclude_zone_patterns))


def tier_pinned(spark, folder, opts: Options = DEFAULT):
    """Listed reports in the pinned current-tier zones."""
    rows = _zone_kept_rows(spark, folder, opts)
    if opts.current_tier_only:
        rows = rows.filter(F.col("zone_id").isin(*opts.tier_zone_ids)) if opts.tier_zone_ids else \
            tier_autodetect(rows, opts)
    return rows.select("guild_id", "code", "zone_id")


def tier_autodetect_query(spark, folder, opts: Options = DEFAULT):
    """Every report of each guild's detected current-tier zones."""
    rows = tier_autodetect(_zone_kept_rows(spark, folder, opts), opts)
    return rows.select("guild_id", "code", "zone_id", "start_time")


def report_cap(spark, folder, opts: Options = DEFAULT, all_time: bool = False):
    """Newest listed in-tier reports up to the cap (40, or 250 for all-time)."""
    rows = _zone_kept_rows(spark, folder, opts)
    if opts.current_tier_only:
        rows = rows.filter(F.col("zone_id").isin(*opts.tier_zone_ids)) if opts.tier_zone_ids else \
            tier_autodetect(rows, opts)
    cap = opts.max_reports_all_time if all_time else opts.max_reports
    w = Window.partitionBy("guild_id").orderBy(F.col("start_time").desc_nulls_last(), "code")
    return rows.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= cap).select(
        "guild_id", "code", "rank", "start_time")


def latest_night_listing(spark, folder, opts: Options = DEFAULT):
    """Reports overlapping each guild's newest listed report."""
    rows = S.latest_night_listing(listed_candidates(landed_tables(spark, folder), opts))
    return rows.select("guild_id", "code", "start_time", "end_time")


# ---------------------------------------------------------------------------
# Loaded reports and normalized facts
# ---------------------------------------------------------------------------


def difficulty_filter(spark, folder, opts: Options = DEFAULT):
    """Kept boss fights of each loaded report."""
    landed, norm = _norm(spark, folder, opts)
    f = norm.fights.filter(F.col("scope_id") == 0)
    return f.select("guild_id", "report_code", "fight_id", "encounter_id", "difficulty")


def normalize_fights(spark, folder, opts: Options = DEFAULT):
    """Typed fights table: one row per kept boss fight."""
    landed, norm = _norm(spark, folder, opts)
    return _overall(norm.fights, "guild_id", "report_code", "fight_id", "name", "encounter_id", "difficulty",
                    "kill", "duration_s", "fight_percentage")


def encounter_scope(spark, folder, opts: Options = DEFAULT, encounter_id: int = 3183):
    """Kept fights of one boss, with the report interval and roster size."""
    landed, norm = _norm(spark, folder, opts)
    f = norm.fights.filter((F.col("scope_id") == 0) & (F.col("encounter_id") == encounter_id))
    ctx = context_columns(norm.ctx, "start_time", "end_time", F.size("roster").cast("bigint").alias("n_roster"))
    return f.join(ctx, VERSION_KEY).select("guild_id", "report_code", "fight_id", "start_time", "end_time",
                                           "n_roster")


def fight_span(spark, folder, opts: Options = DEFAULT):
    """Per loaded report and per report and boss: kept fight ids and span."""
    landed, norm = _norm(spark, folder, opts)
    return norm.reports.filter(F.col("n_fights") > 0).select(
        "guild_id", "report_code", "scope_id", F.col("fight_ids"), F.col("span_start_ms").alias("start_ms"),
        F.col("span_end_ms").alias("end_ms"))


def report_presence(spark, folder, opts: Options = DEFAULT):
    """Per loaded report: sorted distinct players present and raid-night flag."""
    landed, norm = _norm(spark, folder, opts)
    return _overall(norm.reports, "guild_id", "report_code", "present", "is_raid_night")


def normalize_damage(spark, folder, opts: Options = DEFAULT):
    landed, norm = _norm(spark, folder, opts)
    return norm.damage.select("guild_id", "report_code", "scope_id", "player", "player_class", "total",
                              "active_time_s", "dps")


def normalize_healing(spark, folder, opts: Options = DEFAULT):
    landed, norm = _norm(spark, folder, opts)
    return norm.healing.select("guild_id", "report_code", "scope_id", "player", "player_class", "total", "hps")


def normalize_casts(spark, folder, opts: Options = DEFAULT):
    landed, norm = _norm(spark, folder, opts)
    return norm.casts.filter("not from_events").select("guild_id", "report_code", "scope_id", "player", "ability_id",
                                                       "ability_name", "hits")


def _loaded(spark, folder, opts: Options) -> tuple[Landed, DataFrame]:
    """The lines of the loaded versions only, and the versions' contexts."""
    landed, norm = _norm(spark, folder, opts)
    return landed.of_reports(norm.ctx.select(*VERSION_KEY)), norm.ctx


def _whole_report(spark, folder, opts: Options, table: str) -> DataFrame:
    landed, norm = _norm(spark, folder, opts)
    return getattr(norm, table).filter(F.col("scope_id") == 0)


def normalize_deaths(spark, folder, opts: Options = DEFAULT):
    d = _whole_report(spark, folder, opts, "deaths")
    return d.select("guild_id", "report_code", "fight_id", "player", "death_time_s", "death_order", "ability")


def death_order(spark, folder, opts: Options = DEFAULT):
    d = _whole_report(spark, folder, opts, "deaths")
    return d.select("guild_id", "report_code", "fight_id", "death_order", "player", "death_time_s")


def culpable_deaths(spark, folder, opts: Options = DEFAULT):
    d = C.culpable_deaths(_whole_report(spark, folder, opts, "deaths"), opts)
    return d.select("guild_id", "report_code", "fight_id", "player", "death_time_s", "death_order", "ability")


def normalize_damage_taken(spark, folder, opts: Options = DEFAULT):
    d = _whole_report(spark, folder, opts, "damage_taken")
    return d.select("guild_id", "report_code", "fight_id", "player", "time_s", "amount")


def roster_filter(spark, folder, opts: Options = DEFAULT):
    """Named aggregate-table entries of roster players, all data types and scopes."""
    landed, ctx = _loaded(spark, folder, opts)
    rows = L.table_entries_scan(landed.log_tables).join(context_columns(ctx, "roster"), VERSION_KEY)
    return rows.filter(in_roster(F.col("name"))).select("guild_id", "report_code", "scope_id", "data_type",
                                                        F.col("pos").cast("int"), "name")


def actor_resolution(spark, folder, opts: Options = DEFAULT):
    """Events of loaded versions with the actor id resolved to a name."""
    landed, ctx = _loaded(spark, folder, opts)
    ctx = context_columns(ctx, names_by_id(F.col("actor_list")).alias("names"))
    ev = L.event_pages_scan(landed.event_pages).join(ctx, VERSION_KEY)
    actor = F.when(F.col("data_type") == "DamageTaken", F.col("target_id")).otherwise(F.col("source_id"))
    ev = ev.withColumn("player", actor_name(actor)).filter(F.col("player").isNotNull())
    return ev.select("guild_id", "report_code", "scope_id", "data_type", "ability_id", "page",
                     F.col("pos").cast("int"), "player")


def event_fight_assignment(spark, folder, opts: Options = DEFAULT):
    """Events and deaths assigned to the first listed kept fight holding their time."""
    landed, ctx = _loaded(spark, folder, opts)
    ctx = context_columns(ctx, "kept_fights")
    ev = L.event_pages_scan(landed.event_pages).join(ctx, VERSION_KEY).select(
        "guild_id", "report_code", F.lit("event").alias("source"), "scope_id", "page",
        F.col("pos").cast("int").alias("pos"), "ability_id", assigned_fight(F.col("ts")).alias("fight"))
    deaths = L.table_entries(landed.log_tables, ["Deaths"]).filter(F.col("scope_id") == 0).join(ctx, VERSION_KEY)
    deaths = deaths.select(
        "guild_id", "report_code", F.lit("death").alias("source"), "scope_id",
        F.lit(None).cast("bigint").alias("page"), F.col("pos").cast("int").alias("pos"),
        F.lit(None).cast("bigint").alias("ability_id"), assigned_fight(F.col("death_time")).alias("fight"))
    both = ev.unionByName(deaths).filter(F.col("fight").isNotNull())
    return both.select("guild_id", "report_code", "source", "scope_id", "page", "pos", "ability_id",
                       F.col("fight.fight_id").alias("fight_id"))


def consumable_ability_ids(spark, folder, opts: Options = DEFAULT):
    ids = FX.consumable_ability_ids(*_loaded(spark, folder, opts))
    return ids.select("guild_id", "report_code", "ability_id", "ability_name")


def consumable_counts(spark, folder, opts: Options = DEFAULT):
    landed, norm = _norm(spark, folder, opts)
    c = norm.consumables.filter(F.col("scope_id") == 0)
    return c.select("guild_id", "report_code", "player", "ability_id", "ability_name", "hits")


def casts_with_consumables(spark, folder, opts: Options = DEFAULT):
    landed, norm = _norm(spark, folder, opts)
    return _overall(norm.casts, "guild_id", "report_code", "player", "ability_id", "ability_name", "hits")


def classify_casts(spark, folder, opts: Options = DEFAULT):
    """Kind of every distinct cast and ability-map name."""
    landed, norm = _norm(spark, folder, opts)
    a = F.col("a")
    names = norm.casts.filter("not from_events").select("ability_name").unionByName(
        norm.ctx.select(F.explode("abilities").alias("a")).select(V.get(a, "$.name", "string").alias("ability_name"))
    ).filter(F.col("ability_name").isNotNull()).distinct()
    return with_kind(names, "ability_name", landed.ability_patterns).select("ability_name", "kind")


# ---------------------------------------------------------------------------
# Window, de-duplication, attendance
# ---------------------------------------------------------------------------

def timeframe_filter(spark, folder, opts: Options = DEFAULT):
    """Loaded reports whose start lies in the window."""
    landed, norm = _norm(spark, folder, opts)
    whole = norm.reports.filter(F.col("scope_id") == 0)
    kept = S.timeframe_filter(whole, opts, S.as_of_column(opts, landed.log_listing), whole)
    return kept.select("guild_id", "report_code", "start_time")


def latest_raid_window(spark, folder, opts: Options = DEFAULT):
    landed, norm = _norm(spark, folder, opts)
    return S.latest_raid_window(norm.reports.filter(F.col("scope_id") == 0))


def overlap_clusters(spark, folder, opts: Options = DEFAULT):
    landed, ds = _dataset(spark, folder, opts, 0)
    c = S.overlap_clusters(ds.window_reports, GS + ["zone"])
    return c.select("guild_id", "report_code", "zone", "cluster_start", "cluster_end", "cluster_size")


def canonical_reports(spark, folder, opts: Options = DEFAULT):
    landed, ds = _dataset(spark, folder, opts, 0)
    return ds.reports.select("guild_id", "report_code", "n_fights")


def core_raiders(spark, folder, opts: Options = DEFAULT):
    landed, ds = _dataset(spark, folder, opts, 0)
    return ds.core.select("guild_id", "player", "nights_present", "nights")


def primary_role(spark, folder, opts: Options = DEFAULT):
    landed, ds = _dataset(spark, folder, opts, 0)
    return ds.roles.select("guild_id", "player", "role", "total")


def player_dimension(spark, folder, opts: Options = DEFAULT):
    """Players of the canonical reports with first-seen class and primary role."""
    landed, ds = _dataset(spark, folder, opts, 0, attendance=False)
    return ds.players.select("guild_id", "player", "player_class", "role")


def core_roster_filter(spark, folder, opts: Options = DEFAULT):
    """Per guild and fact table, the rows kept by the attendance filter."""
    landed, ds = _dataset(spark, folder, opts, 0)
    parts = [
        getattr(ds, t).groupBy("guild_id").agg(F.count("*").alias("kept_rows")).withColumn("table_name", F.lit(t))
        for t in ("damage", "healing", "casts", "deaths", "damage_taken")
    ]
    counts = FN._union(parts)
    grid = _guild_tables(ds, spark, ("damage", "healing", "casts", "deaths", "damage_taken"))
    return grid.join(counts, ["guild_id", "table_name"], "left").select(
        "guild_id", "table_name", F.coalesce("kept_rows", F.lit(0)).cast("bigint").alias("kept_rows"))


def _guild_tables(ds: Dataset, spark: SparkSession, tables: tuple[str, ...]) -> DataFrame:
    """Every guild of the universe with every table name (an exploded literal array)."""
    return ds.scopes.filter(F.col("scope_id") == 0).select(
        "guild_id", F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name"))


def assemble_dataset(spark, folder, opts: Options = DEFAULT):
    """Per guild and table of the dataset: row count and summed measure."""
    landed, ds = _dataset(spark, folder, opts, 0)
    measure = {"damage": "total", "healing": "total", "casts": "hits", "damage_taken": "amount"}
    parts = []
    for t in ("fights", "damage", "healing", "casts", "deaths", "damage_taken", "players"):
        df = getattr(ds, t)
        tot = F.sum(measure[t]).cast("double") if t in measure else F.count("*").cast("double")
        parts.append(df.groupBy("guild_id").agg(F.count("*").alias("n_rows"), tot.alias("total"))
                     .withColumn("table_name", F.lit(t)))
    grid = _guild_tables(ds, spark, ("fights", "damage", "healing", "casts", "deaths", "damage_taken", "players"))
    return grid.join(FN._union(parts), ["guild_id", "table_name"], "left").select(
        "guild_id", "table_name", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("total", F.lit(0.0)).alias("total"))


def dataset_summary(spark, folder, opts: Options = DEFAULT):
    """Per guild: canonical report codes and counts of reports, fights and core players."""
    landed, ds = _dataset(spark, folder, opts, 0)
    reps = ds.reports.groupBy("guild_id").agg(
        F.sort_array(F.collect_list("report_code")).alias("report_codes"), F.count("*").alias("n_reports"))
    fights = ds.fights.groupBy("guild_id").agg(F.count("*").alias("n_fights"))
    core = ds.core.groupBy("guild_id").agg(F.count("*").alias("n_core"))
    label = DIFFICULTY_LABELS.get(opts.raid_difficulty, str(opts.raid_difficulty))
    g = ds.scopes.filter(F.col("scope_id") == 0).select("guild_id")
    return g.join(reps, "guild_id", "left").join(fights, "guild_id", "left").join(core, "guild_id", "left").select(
        "guild_id",
        F.coalesce("report_codes", F.array().cast("array<string>")).alias("report_codes"),
        F.coalesce("n_reports", F.lit(0)).cast("bigint").alias("n_reports"),
        F.coalesce("n_fights", F.lit(0)).cast("bigint").alias("n_fights"),
        F.coalesce("n_core", F.lit(0)).cast("bigint").alias("n_core"),
        F.lit(opts.days).cast("int").alias("days"),
        F.lit(label).alias("difficulty_label"),
    )


# ---------------------------------------------------------------------------
# Metrics and checks
# ---------------------------------------------------------------------------

def player_dps(spark, folder, opts: Options = DEFAULT):
    landed, ds = _dataset(spark, folder, opts, 0)
    return C.player_dps(ds).select("guild_id", "player", "player_class", "total", "active_time_s", "dps")


def tank_floor(spark, folder, opts: Options = DEFAULT):
    landed, ds = _dataset(spark, folder, opts, 0)
    return C.tank_floor(ds).select("guild_id", "floor", "setter")


def damage_role_pool(spark, folder, opts: Options = DEFAULT):
    landed, ds = _dataset(spark, folder, opts, 0)
    return C.damage_role_pool(ds).select("guild_id", "player", "dps")


def inferred_healers(spark, folder, opts: Options = DEFAULT):
    landed, ds = _dataset(spark, folder, opts, 0)
    return R.inferred_healers(ds.damage, ds.healing).select("guild_id", "player", "healing", "damage")


def role_membership(spark, folder, opts: Options = DEFAULT):
    landed, ds = _dataset(spark, folder, opts, 0)
    return R.role_membership(ds.players).select("guild_id", "player", "role")


def usage_by_player(spark, folder, opts: Options = DEFAULT, kinds: tuple[str, ...] = ("defensive", "consumable")):
    landed, ds = _dataset(spark, folder, opts, 0)
    parts = [C.usage_by_player(ds, k, landed.ability_patterns) for k in kinds]
    return FN._union(parts).select("guild_id", "player", "kind", "uses")


def live_hits(spark, folder, opts: Options = DEFAULT):
    landed, ds = _dataset(spark, folder, opts, opts.tracked_encounter_id)
    return C.live_hits(ds, opts).select("guild_id", "report_code", "fight_id", "player", "time_s", "amount")


def _check_rows(spark, folder, opts, check_id: str, scope=0) -> DataFrame:
    landed, ds = _dataset(spark, folder, opts, scope)
    return C.CHECKS_BY_ID[check_id].run(ds, opts, landed.ability_patterns).rows


def high_damage(spark, folder, opts: Options = DEFAULT):
    r = _check_rows(spark, folder, opts, "high-damage")
    return r.select("guild_id", "rank", F.col("subject").alias("player"), "player_class", "value", "total",
                    "active_time_s")


def low_damage(spark, folder, opts: Options = DEFAULT):
    r = _check_rows(spark, folder, opts, "low-damage")
    return r.select("guild_id", "rank", F.col("subject").alias("player"), "player_class", "value", "below_floor")


def high_healing(spark, folder, opts: Options = DEFAULT):
    r = _check_rows(spark, folder, opts, "high-healing")
    return r.select("guild_id", "rank", F.col("subject").alias("player"), "player_class", "value", "total")


def frequent_deaths(spark, folder, opts: Options = DEFAULT):
    r = _check_rows(spark, folder, opts, "frequent-deaths")
    return r.select("guild_id", "rank", F.col("subject").alias("player"), "player_class", "value")


def dies_first(spark, folder, opts: Options = DEFAULT):
    r = _check_rows(spark, folder, opts, "dies-first")
    return r.select("guild_id", "rank", F.col("subject").alias("player"), "player_class", "value")


def defensives(spark, folder, opts: Options = DEFAULT):
    r = _check_rows(spark, folder, opts, "defensives")
    return r.select("guild_id", "rank", F.col("subject").alias("player"), "player_class", "value", "n_zero")


def consumables(spark, folder, opts: Options = DEFAULT):
    r = _check_rows(spark, folder, opts, "consumables")
    return r.select("guild_id", "rank", F.col("subject").alias("player"), "player_class", "value", "n_zero")


def avoidable_damage(spark, folder, opts: Options = DEFAULT):
    r = _check_rows(spark, folder, opts, "glaive-damage", opts.tracked_encounter_id)
    return r.select("guild_id", F.col("scope_id").alias("encounter_id"), "rank", F.col("subject").alias("player"),
                    "value", "hits")


def first_death_causes(spark, folder, opts: Options = DEFAULT):
    r = _check_rows(spark, folder, opts, "first-death-causes", "bosses")
    return r.select("guild_id", F.col("scope_id").alias("encounter_id"), "rank", "subject", "value", "pulls")


def mean_hps_check(spark, folder, opts: Options = DEFAULT):
    """The documented example of a user check, run through the check machinery."""
    landed, ds = _dataset(spark, folder, opts, 0)
    c = C.MEAN_HPS_CHECK
    r = c.run(ds, opts, landed.ability_patterns).rows
    return r.select("guild_id", F.lit(c.id).alias("check_id"), "rank", F.col("subject").alias("player"),
                    "player_class", "value", c.severity().alias("severity"))


# ---------------------------------------------------------------------------
# Findings
# ---------------------------------------------------------------------------

def overall_findings(spark, folder, opts: Options = DEFAULT, only=None, extra=()) -> FN.Findings:
    landed, ds = _dataset(spark, folder, opts, 0)
    checks = FN.select_checks(only, boss_view=False, extra=extra)
    return FN.run_checks(ds, opts, landed.ability_patterns, checks)


def boss_findings(spark, folder, opts: Options = DEFAULT, only=None, extra=()) -> tuple[FN.Findings, Dataset]:
    landed, ds = _dataset(spark, folder, opts, "bosses")
    checks = FN.select_checks(only, boss_view=True, extra=extra)
    return FN.run_checks(ds, opts, landed.ability_patterns, checks), ds


def analyze(spark, folder, opts: Options = DEFAULT, only=None, out_dir: str | None = None):
    """Overall finding headers per guild and selected check; writes findings and rows."""
    f = overall_findings(spark, folder, opts, only)
    path = out_dir or fresh_dir(spark, "findings")
    FN.write(f, path)
    return FN.header_view(spark.read.parquet(f"{path}/findings"))


def last_raid_analyze(spark, folder, opts: Options = DEFAULT):
    """Overall findings for each guild's last raid night."""
    return FN.header_view(overall_findings(spark, folder, opts.with_(days=-1)).headers)


def boss_panel(spark, folder, opts: Options = DEFAULT, only=None):
    """Per guild and boss: every check's header plus pulls, kills and wipes."""
    f, ds = boss_findings(spark, folder, opts, only)
    summary = B.boss_summary(ds).select(F.col("guild_id"), F.col("encounter_id").alias("scope_id"),
                                        "pulls", "kills", "wipes")
    h = f.headers.join(summary, GS, "inner")
    return h.select("guild_id", F.col("scope_id").alias("encounter_id"), "check_id", "check_order", "severity",
                    "n_rows", "leader", "leader_value", "pulls", "kills", "wipes")


def boss_summary(spark, folder, opts: Options = DEFAULT):
    landed, ds = _dataset(spark, folder, opts, "bosses")
    return B.boss_summary(ds)


def boss_catalog(spark, folder, opts: Options = DEFAULT):
    landed, ds = _dataset(spark, folder, opts, 0)
    return B.boss_catalog(ds)


def boss_menu(spark, folder, opts: Options = DEFAULT):
    landed, ds = _dataset(spark, folder, opts, 0)
    return B.boss_menu(B.boss_catalog(ds))


def boss_progression(spark, folder, opts: Options = DEFAULT.with_(days=0)):
    """Each guild's progress on each boss, night by night."""
    landed, ds = _dataset(spark, folder, opts, "bosses")
    return T.boss_progression(ds)


def boss_death_breakdown(spark, folder, opts: Options = DEFAULT.with_(days=0)):
    """Who dies on each boss, how often first, when and to what."""
    landed, ds = _dataset(spark, folder, opts, "bosses")
    return T.boss_death_breakdown(ds, opts)


def boss_class_benchmarks(spark, folder, opts: Options = DEFAULT.with_(days=0)):
    """Each raider's damage rate on each boss against the same class and role in all guilds."""
    landed, ds = _dataset(spark, folder, opts, "bosses")
    return T.boss_class_benchmarks(ds)


def player_monthly_trend(spark, folder, opts: Options = DEFAULT.with_(days=0)):
    """Each core player's attendance, damage rate and early deaths by month."""
    landed, norm = _norm(spark, folder, opts)
    landed, ds = _dataset(spark, folder, opts, 0)
    return T.player_monthly_trend(ds, norm.ctx, opts)


#: All loaded reports of every guild, however many, over the whole time.
EVERYTHING = DEFAULT.with_(days=0, load_cap=None)


def guild_progress_ranking(spark, folder, opts: Options = EVERYTHING):
    """All guilds of each raid zone by bosses killed and how early."""
    landed, ds = _dataset(spark, folder, opts, "bosses")
    return CP.guild_progress_ranking(ds)


def kill_forecast(spark, folder, opts: Options = EVERYTHING):
    """Pulls that each guild still needed after a night without a kill, judged by its peers."""
    landed, ds = _dataset(spark, folder, opts, "bosses")
    return CP.kill_forecast(ds)


def deaths_without_consumable(spark, folder, opts: Options = EVERYTHING):
    """How many early deaths came without a healing consumable used before in the pull."""
    landed, norm = _norm(spark, folder, opts)
    landed, ds = _dataset(spark, folder, opts, 0)
    return CP.deaths_without_consumable(ds, norm.uses, opts)


def raid_composition_outcomes(spark, folder, opts: Options = EVERYTHING):
    """How often pulls end in a kill by the number of tanks and healers brought."""
    landed, norm = _norm(spark, folder, opts)
    landed, ds = _dataset(spark, folder, opts, "bosses")
    return CP.raid_composition_outcomes(ds, norm.role_rows, norm.ctx)


def findings_triage(spark, folder, opts: Options = DEFAULT, category: str | None = None):
    h = overall_findings(spark, folder, opts).headers
    t = FN.triage(h, category)
    return t.select("guild_id", F.col("position").cast("int"), "check_id", "severity", "category")


def all_finding_rows(spark, folder, opts: Options = DEFAULT) -> FN.Findings:
    overall = overall_findings(spark, folder, opts)
    boss, _ = boss_findings(spark, folder, opts)
    return FN.Findings(overall.headers.unionByName(boss.headers), overall.rows.unionByName(boss.rows))


def finding_rows_export(spark, folder, opts: Options = DEFAULT, out_dir: str | None = None):
    """Every check's ranked rows, overall and per boss scope, written as one table."""
    f = all_finding_rows(spark, folder, opts)
    path = out_dir or fresh_dir(spark, "findings")
    FN.write(f, path)
    rows = spark.read.schema(f.rows.schema).parquet(f"{path}/finding_rows")
    return rows.select(*FN.ROW_COLS)


def boss_findings_rows(spark, folder, opts: Options = DEFAULT, out_dir: str | None = None):
    """Every check's ranked rows per guild and boss, with the boss's name, written as a table of their own."""
    f, ds = boss_findings(spark, folder, opts)
    names = B.boss_summary(ds).select("guild_id", F.col("encounter_id").alias("scope_id"),
                                      F.coalesce("name", F.lit("?")).alias("boss"))
    rows = f.rows.join(names, GS, "left").select(
        "guild_id", F.col("scope_id").cast("bigint").alias("encounter_id"), F.coalesce("boss", F.lit("?")).alias("boss"),
        *[c for c in FN.ROW_COLS if c not in GS])
    path = out_dir or fresh_dir(spark, "boss-findings")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def format_findings(spark, folder, opts: Options = DEFAULT):
    rows = all_finding_rows(spark, folder, opts).rows
    return rows.select("guild_id", "scope_id", "check_id", "rank", "value",
                       with_unit(F.col("value"), unit_for(F.col("check_id"))).alias("display"))


def custom_check(spark, folder, opts: Options = DEFAULT):
    """Built-in overall checks plus a user check, ordered together by check order then id."""
    user = FN.sql_check(
        "deaths-per-pull", "Deaths per Pull", 25, "Survival",
        """SELECT d.guild_id, d.scope_id, d.player AS subject, CAST(NULL AS STRING) AS player_class,
                  COUNT(*) / COUNT(DISTINCT d.report_code, d.fight_id) AS value
           FROM {deaths} d GROUP BY d.guild_id, d.scope_id, d.player""",
        k=10,
    )
    f = overall_findings(spark, folder, opts, extra=(user, C.MEAN_HPS_CHECK.__class__(
        "healing-done", C.MEAN_HPS_CHECK.name, 13, C.MEAN_HPS_CHECK.category, C.MEAN_HPS_CHECK.run,
        C.MEAN_HPS_CHECK.severity, description=C.MEAN_HPS_CHECK.description)))
    w = Window.partitionBy("guild_id").orderBy("check_order", "check_id")
    return FN.header_view(f.headers).withColumn("position", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------------------
# Store and sync
# ---------------------------------------------------------------------------


# Reference SQL (DuckDB, tables as views under their names) for queries whose
# result is a plain relational statement over the landed tables.
STORED_REPORT_SCAN_SQL = """
SELECT report_code, guild_id, zone_name, start_time, end_time, data_revision,
       data_revision < 1 AS stale, fetched_at
FROM store_reports WHERE schema_version = 3
"""

STORE_STATUS_SQL = """
SELECT guild_id,
       COUNT(*) FILTER (WHERE schema_version = 3) AS stored_reports,
       MAX(fetched_at) FILTER (WHERE fetched_at <> 0) AS last_synced
FROM store_reports GROUP BY guild_id
"""

REPORT_LISTING_SCAN_SQL = """
WITH l AS (SELECT DISTINCT guild_id, page, fetched_at, payload FROM log_listing WHERE json_valid(payload)),
r AS (SELECT guild_id, fetched_at, page,
             unnest(json_extract(payload, '$.reportData.reports.data[*]')) AS e FROM l)
SELECT guild_id, fetched_at, page, e->>'$.code' AS code, e->>'$.title' AS title,
       TRY_CAST(e->>'$.startTime' AS BIGINT) AS start_time, TRY_CAST(e->>'$.endTime' AS BIGINT) AS end_time,
       TRY_CAST(e->>'$.zone.id' AS BIGINT) AS zone_id, e->>'$.zone.name' AS zone_name
FROM r WHERE e->>'$.code' IS NOT NULL
"""


def stored_report_scan(spark, folder):
    """Stored reports visible to readers, with older data revisions flagged."""
    sr = landed_tables(spark, folder).store_reports.filter(F.col("schema_version") == DEFAULT.schema_version)
    return sr.select("report_code", "guild_id", "zone_name", "start_time", "end_time", "data_revision",
                     (F.col("data_revision") < DEFAULT.data_revision).alias("stale"), "fetched_at")


def store_status(spark, folder):
    """Per guild: valid stored reports and the latest non-zero sync time."""
    sr = landed_tables(spark, folder).store_reports
    return sr.groupBy("guild_id").agg(
        F.count_if(F.col("schema_version") == DEFAULT.schema_version).alias("stored_reports"),
        F.max(F.when(F.col("fetched_at") != 0, F.col("fetched_at"))).alias("last_synced"))


def _landed_scopes(landed: Landed) -> DataFrame:
    """Non-zero scopes of each report's newest fetch in the aggregate tables."""
    t = landed.log_tables.select("guild_id", "report_code", "scope_id", "fetched_at")
    newest = t.groupBy("guild_id", "report_code").agg(F.max("fetched_at").alias("fetched_at"))
    return t.join(newest, ["guild_id", "report_code", "fetched_at"], "left_semi").filter(
        F.col("scope_id") != 0).select("guild_id", "report_code", "scope_id").distinct()


def encounter_scan(spark, folder):
    """Per guild and boss: the reports holding that boss's scope."""
    s = _landed_scopes(landed_tables(spark, folder))
    return s.groupBy("guild_id", F.col("scope_id").alias("encounter_id")).agg(
        F.count_distinct("report_code").alias("n_reports"),
        F.sort_array(F.collect_set("report_code")).alias("report_codes"))


def sync_diff(spark, folder, opts: Options = DEFAULT, force: bool = False):
    landed = landed_tables(spark, folder)
    stored = landed.store_reports.select("report_code", "schema_version", "data_revision", "end_time")
    return diff_reports(listed_candidates(landed, opts), stored, opts, force).select("guild_id", "code", "reason")
