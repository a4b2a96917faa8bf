"""Jobs over the analysis store: loading what is new, boss scopes, and findings from stored tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidlens.operators.versions import VERSION_KEY, loaded_versions
from raidlens.options import Options
from raidlens.plans import bosses as B
from raidlens.plans import findings as FN
from raidlens.plans.dataset import FACT_TABLES, GS, Dataset, Normalized, assemble
from raidlens.plans.load import RK, load, loaded_reports, store_tables
from raidlens.plans.materialize import materialize_fields, side_by_side, write_read
from raidlens.session import fresh_dir
from raidlens.sources.landed import Landed
from raidlens.sources.store import Store, new_load_id

SCOPE_KEY = [*RK, "scope_id"]


def load_new(landed: Landed, store: Store, opts: Options, versions: DataFrame | None = None) -> None:
    """Load the report versions that the store lacks, with their boss scopes.

    By default those that pass the load filters; a new version replaces its report in every scope, and
    all other stored reports stay.
    """
    versions = loaded_versions(landed, opts) if versions is None else versions
    need = write_read(versions.join(store.report_meta(), VERSION_KEY, "left_anti"), fresh_dir(store.spark, "versions"))
    if not need.isEmpty():
        load(landed, opts, store, norm=Normalized.build(landed, opts, versions=need))


def attach_boss_scopes(landed: Landed, store: Store, opts: Options) -> None:
    """Add the boss scopes that stored reports lack, with all their tables.

    Only payloads of such reports are read, in the version that is stored. A scope is listed after its
    tables are written, and nothing stored before is touched.
    """
    whole = store.report_meta()
    missing = whole.select(*VERSION_KEY, F.explode("encounters").alias("scope_id")).join(
        store.encounter_reports().hint("merge"), SCOPE_KEY, "left_anti")
    missing = write_read(missing, fresh_dir(store.spark, "scopes")).hint("merge")
    if missing.isEmpty():
        return
    versions = whole.join(missing, VERSION_KEY, "left_semi").select(
        *VERSION_KEY, F.col("title").alias("listing_title"), "zone_id", F.col("zone").alias("zone_name"), "zone",
        "start_time", "end_time")
    norm = Normalized.build(landed, opts, versions=write_read(versions, fresh_dir(store.spark, "versions")))
    load_id = new_load_id()
    store.write_tables({name: df.join(missing, SCOPE_KEY, "left_semi") for name, df in store_tables(norm).items()}, load_id)
    store.write_reports(loaded_reports(norm, opts).join(missing, SCOPE_KEY, "left_semi"), load_id)


def stored_tables(store: Store, guilds: DataFrame | None = None) -> Normalized:
    """The tables of all reports that readers see, or those of some guilds, as ``assemble`` takes them."""
    seen = store.visible()
    if guilds is not None:
        seen = seen.join(guilds.select("guild_id"), "guild_id", "left_semi")
    seen = write_read(seen, fresh_dir(store.spark, "visible"))
    version = seen.select(*SCOPE_KEY, "load_id", "fetched_at")
    tables = {name: store.all_rows(name).join(version.hint("merge"), [*SCOPE_KEY, "load_id"]).drop("load_id")
              for name in (*FACT_TABLES, "role_rows")}
    tables["players"] = tables["players"].filter("scope_id = 0").drop("scope_id")
    return Normalized(ctx=None, consumables=None, reports=seen.drop("load_id"), **tables)


def stored_datasets(store: Store, opts: Options, guilds: DataFrame | None = None) -> tuple[Dataset, Dataset]:
    """The datasets of whole reports and of all boss scopes, from stored tables only."""
    norm = stored_tables(store, guilds)
    overall, bosses = (materialize_fields(assemble(None, opts, scope, norm), fresh_dir(store.spark, "dataset"))
                       for scope in (0, "bosses"))
    return overall, bosses


def _findings(overall: Dataset, bosses: Dataset, opts: Options, patterns: DataFrame) -> FN.Findings:
    a, b = (FN.run_checks(ds, opts, patterns, FN.select_checks(None, boss_view=ds is bosses)) for ds in (overall, bosses))
    return FN.Findings(a.headers.unionByName(b.headers), a.rows.unionByName(b.rows))


def _overview(overall: Dataset, bosses: Dataset) -> DataFrame:
    codes, sizes = F.sort_array(F.collect_list("report_code")), F.count("*")

    def of_scope(ds: Dataset) -> DataFrame:
        return (ds.scopes.join(ds.reports.groupBy(*GS).agg(codes.alias("report_codes")), GS, "left")
                .join(ds.fights.groupBy(*GS).agg(sizes.alias("pulls")), GS, "left")
                .join(ds.core.groupBy(*GS).agg(sizes.alias("n_core")), GS, "left"))

    summary = B.boss_summary(bosses).drop("zone", "pulls", "wipes").withColumnRenamed("encounter_id", "scope_id")
    wipes = F.when(F.col("kills").isNotNull(), F.col("pulls") - F.col("kills"))
    menu = B.boss_menu(B.boss_catalog(overall)).select(
        "guild_id", F.col("encounter_id").alias("scope_id"), "zone", "zone_pos", "boss_pos", F.col("pulls").alias("menu_pulls"))
    rows = of_scope(overall).unionByName(of_scope(bosses)).fillna(0, ["pulls", "n_core"])
    return rows.join(summary, GS, "left").join(menu, GS, "left").select(
        *GS, F.coalesce("report_codes", F.array().cast("array<string>")).alias("report_codes"), "pulls", "n_core", "name", "kills",
        wipes.alias("wipes"), "best_kill_s", "best_wipe_pct", "zone", "zone_pos", "boss_pos", "menu_pulls")


def stored_findings(store: Store, opts: Options, patterns: DataFrame) -> FN.Findings:
    """Overall and boss findings of all stored reports; no landed payload is read."""
    return _findings(*stored_datasets(store, opts), opts, patterns)


def stored_overview(store: Store, opts: Options) -> DataFrame:
    """Per guild and scope: canonical reports, pulls and core players; for bosses also their summary and menu place."""
    return _overview(*stored_datasets(store, opts))


@dataclass
class KeptAnswers:
    """Findings and overviews kept beside a store and worked out again only for guilds with a newer load.

    ``refresh`` brings them up to date; ``read`` returns ``headers``, ``rows`` or ``overview`` as they are, without
    touching the store. A guild's answers must depend on its own reports alone, so the window is all the time
    (``days`` 0) or each guild's last raid night (-1), not a number of days up to now.
    """

    store: Store
    folder: str
    patterns: DataFrame
    opts: Options = Options(days=0)

    def __post_init__(self):
        if self.opts.days > 0:
            raise ValueError("kept answers need days=0 or days=-1")

    def _newest(self) -> DataFrame | None:
        """Each guild's last refresh and the load that it covers; None before the first one."""
        try:
            done = self.store.spark.read.schema("guild_id bigint, load_id bigint, refresh_id bigint").parquet(
                f"{self.folder}/refreshes")
        except AnalysisException:
            return None
        return done.groupBy("guild_id").agg(F.max_by("load_id", "refresh_id").alias("load_id"), F.max("refresh_id").alias("refresh_id"))

    def refresh(self) -> DataFrame:
        """Answer again for guilds whose reports changed since their last refresh; returns these guilds.

        Answers are written before the note that they are current, so an interrupted refresh is simply repeated.
        """
        spark, before = self.store.spark, self._newest()
        due = self.store.last_loads()
        if before is not None:
            due = due.join(before, ["guild_id", "load_id"], "left_anti")
        due = write_read(due, fresh_dir(spark, "due"))
        if not due.isEmpty():
            refresh_id = new_load_id()
            overall, bosses = stored_datasets(self.store, self.opts, due)
            found = _findings(overall, bosses, self.opts, self.patterns)
            answers = {"headers": found.headers, "rows": found.rows, "overview": _overview(overall, bosses)}
            stamp = F.lit(refresh_id).cast("bigint").alias("refresh_id")
            side_by_side(lambda name: answers[name].select("*", stamp).write.mode("append").parquet(f"{self.folder}/{name}"), answers)
            due.select("guild_id", "load_id", stamp).write.mode("append").parquet(f"{self.folder}/refreshes")
        return due.select("guild_id")

    def read(self, name: str) -> DataFrame:
        """``headers``, ``rows`` or ``overview`` from each guild's last refresh."""
        current = self._newest()
        if current is None:
            raise ValueError("nothing kept yet: call refresh first")
        return self.store.spark.read.parquet(f"{self.folder}/{name}").join(
            current, ["guild_id", "refresh_id"], "left_semi").drop("refresh_id")


def scope_totals(store: Store) -> DataFrame:
    """Per stored report and scope: pulls, damage, healing, deaths and consumable uses."""
    measures = {
        "n_fights": ("fights", F.lit(1)), "damage_total": ("damage", F.col("total")),
        "healing_total": ("healing", F.col("total")), "n_deaths": ("deaths", F.lit(1)),
        "consumable_uses": ("casts", F.when(F.col("from_events"), F.col("hits")))}
    rows = [store.visible().select(*SCOPE_KEY)] + [
        store.table(table).select(*SCOPE_KEY, value.alias(name)) for name, (table, value) in measures.items()]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    kinds = {"n_fights": "bigint", "n_deaths": "bigint"}
    return both.groupBy(*SCOPE_KEY).agg(*[
        F.coalesce(F.sum(name), F.lit(0)).cast(kinds.get(name, "double")).alias(name) for name in measures])
