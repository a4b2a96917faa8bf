"""The analysis dataset of every guild and scope, as one lazy plan.

Steps: loaded reports per scope -> time window -> overlap clusters per zone
name -> one canonical report per cluster -> facts of those reports ->
attendance (core raiders) -> player dimension. Scope 0 is the whole report;
a boss scope holds only that boss's kept fights and the payloads landed for
it, so de-duplication, attendance and roles are recomputed within the boss.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raidlens.operators import facts as FX
from raidlens.operators import roster as R
from raidlens.operators import selection as S
from raidlens.operators.versions import VERSION_KEY, loaded_contexts, loaded_versions
from raidlens.options import Options
from raidlens.plans.materialize import side_by_side, write_read
from raidlens.session import fresh_dir
from raidlens.sources.landed import Landed

GS = ["guild_id", "scope_id"]
REPORT_SCOPE_KEY = VERSION_KEY + ["scope_id"]

FACT_TABLES = ("fights", "damage", "healing", "casts", "deaths", "damage_taken", "players")


@dataclass
class Normalized:
    """Normalized tables of every loaded report, for every scope.

    Tables read back from a store have no ``ctx``, ``consumables`` and ``uses`` of their own.
    """

    ctx: DataFrame | None
    reports: DataFrame
    fights: DataFrame
    damage: DataFrame
    healing: DataFrame
    casts: DataFrame
    deaths: DataFrame
    damage_taken: DataFrame
    role_rows: DataFrame
    players: DataFrame
    consumables: DataFrame | None
    uses: DataFrame | None = None

    @classmethod
    def build(cls, landed: Landed, opts: Options, versions: DataFrame | None = None) -> "Normalized":
        """Normalize every loaded version, or those given.

        The loaded versions are written first, and lines of other versions are dropped before any payload
        is parsed. Contexts, table entries and events are then parsed once and written; every fact table
        is read off these.
        """
        spark = landed.log_detail.sparkSession
        root = fresh_dir(spark, "parsed")
        if versions is None:
            versions = write_read(loaded_versions(landed, opts), f"{root}/versions")
        landed = landed.of_reports(versions.select(*VERSION_KEY))
        ctx = write_read(loaded_contexts(landed, opts, versions), f"{root}/contexts")
        parsed = {"entries": FX.report_entries(landed, ctx), "events": FX.useful_events(landed, ctx, opts)}
        entries, events = side_by_side(lambda name: write_read(parsed[name], f"{root}/{name}", "data_type"), parsed)
        fights = FX.fights(ctx, opts)
        uses = FX.consumable_uses(events, FX.consumable_ability_ids(landed, ctx))
        if not opts.track_consumables:
            uses = uses.limit(0)
        counts = FX.consumable_counts(uses)
        return cls(
            ctx=ctx,
            reports=write_read(FX.scope_reports(ctx, fights), f"{root}/reports"),
            fights=FX.with_scopes(fights),
            damage=FX.damage(entries),
            healing=FX.healing(entries),
            casts=FX.casts_with_consumables(FX.casts(entries), counts),
            deaths=FX.with_scopes(FX.deaths(entries)),
            damage_taken=FX.with_scopes(FX.damage_taken(events, opts)),
            role_rows=FX.role_rows(landed, ctx),
            players=FX.report_players(ctx),
            consumables=counts,
            uses=uses.filter("scope_id = 0").select(*VERSION_KEY, F.col("fight.fight_id").alias("fight_id"), "player", "ts"),
        )


@dataclass
class Dataset:
    """Per (guild, scope): canonical reports, their facts and the core roster."""

    scopes: DataFrame
    window_reports: DataFrame
    reports: DataFrame
    fights: DataFrame
    damage: DataFrame
    healing: DataFrame
    casts: DataFrame
    deaths: DataFrame
    damage_taken: DataFrame
    players: DataFrame
    core: DataFrame
    roles: DataFrame

    def frames(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def _scope_filter(df: DataFrame, scope: str | int) -> DataFrame:
    if scope == "all":
        return df
    if scope == "bosses":
        return df.filter(F.col("scope_id") != 0)
    return df.filter(F.col("scope_id") == int(scope))


def assemble(landed: Landed | None, opts: Options, scope: str | int = 0,
             norm: Normalized | None = None, attendance: bool = True) -> Dataset:
    """The dataset of every guild for the window in ``opts``.

    ``scope`` is 0 (whole reports), a boss encounter id, ``"bosses"`` (every
    boss scope at once) or ``"all"``. The last raid night (``days = -1``) is
    always resolved from whole reports. Without ``landed``, the window ends
    at the newest fetch of the reports in ``norm``.
    """
    norm = norm or Normalized.build(landed, opts)
    as_of = S.as_of_column(opts, norm.reports if landed is None else landed.log_listing)
    reports = _scope_filter(norm.reports, scope)
    whole = norm.reports.filter(F.col("scope_id") == 0)
    in_window = S.timeframe_filter(reports, opts, as_of, whole_reports=whole)
    clustered = S.overlap_clusters(in_window, GS + ["zone"])
    canonical = S.canonical_reports(clustered, GS + ["zone"], opts.dedupe_overlapping_logs)
    keys = canonical.select(*REPORT_SCOPE_KEY).hint("merge")

    def of_canonical(df: DataFrame) -> DataFrame:
        return df.join(keys, REPORT_SCOPE_KEY, "left_semi")

    def of_canonical_reports(df: DataFrame) -> DataFrame:
        # Report-level rows (no scope column) fan out to each canonical scope.
        return df.join(keys, VERSION_KEY, "inner")

    if attendance:
        core = R.core_raiders(canonical, opts.min_attendance_pct)
    else:
        core = canonical.select(*GS, F.lit(None).cast("string").alias("player"),
                                F.lit(0).cast("bigint").alias("nights_present"),
                                F.lit(0).cast("bigint").alias("nights")).limit(0)
    roles = R.primary_role(of_canonical(norm.role_rows))
    players = R.player_dimension(of_canonical_reports(norm.players), roles)

    # Whether a guild has core players arrives with the report key, so no fact joins on the guild alone.
    with_core = canonical.select(*REPORT_SCOPE_KEY).join(R.has_core(core), GS, "left")

    def core_only(df: DataFrame) -> DataFrame:
        rows = df.join(with_core.hint("merge"), REPORT_SCOPE_KEY).select(*df.columns, "_has_core")
        return R.core_roster_filter(rows, core)

    scopes = canonical.select(*GS).distinct()
    if scope in (0, "all"):
        guilds = norm.reports.filter(F.col("scope_id") == 0).select("guild_id").distinct()
        scopes = guilds.withColumn("scope_id", F.lit(0).cast("bigint")).unionByName(
            scopes.filter(F.col("scope_id") != 0) if scope == "all" else scopes.limit(0)
        )
    return Dataset(
        scopes=scopes,
        window_reports=in_window,
        reports=canonical,
        fights=of_canonical(norm.fights),
        damage=core_only(norm.damage),
        healing=core_only(norm.healing),
        casts=core_only(norm.casts),
        deaths=core_only(norm.deaths),
        damage_taken=core_only(norm.damage_taken),
        players=R.core_roster_filter(players, core),
        core=core,
        roles=roles,
    )
