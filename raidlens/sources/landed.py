"""Landed payload tables and their flattening scans.

Each landed table holds one row per JSON line that arrived from the provider,
with the request context beside the payload text. Lines can be repeated
verbatim; every scan here counts identical lines once (``landed_at`` aside, as
a repeat may arrive later). A scan parses each payload once into VARIANT and reads
it with explicit paths and types, so shape variants and dirty values never fail a
job: an unusable payload simply yields no rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlens.functions import variant as V

LANDED_TABLES = ("log_listing", "log_detail", "log_tables", "log_roles", "event_pages")
OTHER_TABLES = ("store_reports", "ability_patterns")


def distinct_lines(df: DataFrame) -> DataFrame:
    """Count verbatim repeats of a landed line once."""
    return df.dropDuplicates([c for c in df.columns if c != "landed_at"])


def elements(lines: DataFrame, keys: list[str], found: Column) -> DataFrame:
    """One row per element of the array ``found`` of structs in each line, with its place ``pos``.

    ``found`` reads the parsed payload ``v``. Payloads are read where they lie. Verbatim repeats are then told by a fingerprint of the payload, so
    only the typed elements are sent between machines, never payload texts.
    """
    parsed = lines.select(*keys, F.xxhash64("payload").alias("line"), V.parse("payload").alias("v")).select(
        *keys, "line", found.alias("found"))
    once = parsed.dropDuplicates([*keys, "line"])
    return once.select(*keys, F.posexplode("found").alias("pos", "x")).select(*keys, "pos", "x.*")


@dataclass(frozen=True)
class Landed:
    """The landed tables of one folder, each as a lazy DataFrame."""

    log_listing: DataFrame
    log_detail: DataFrame
    log_tables: DataFrame
    log_roles: DataFrame
    event_pages: DataFrame
    store_reports: DataFrame
    ability_patterns: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Landed":
        def load(name: str) -> DataFrame:
            return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

        return cls(**{n: load(n) for n in LANDED_TABLES + OTHER_TABLES})

    @classmethod
    def of(cls, **frames: DataFrame) -> "Landed":
        return cls(**frames)

    def of_reports(self, keys: DataFrame) -> "Landed":
        """Only the lines of the reports or versions in ``keys``; listings and the store stay whole.

        The semi join sits below parsing, so payloads of other reports are never read as JSON.
        """
        lines = {n: getattr(self, n).join(keys, keys.columns, "left_semi")
                 for n in LANDED_TABLES if n != "log_listing"}
        return replace(self, **lines)

    def distinct(self, name: str) -> DataFrame:
        return distinct_lines(getattr(self, name))


# ---------------------------------------------------------------------------
# Listing pages
# ---------------------------------------------------------------------------

def report_listing_scan(listing_lines: DataFrame) -> DataFrame:
    """One row per listed report per fetch: code, title, interval and zone."""
    reports = F.transform(V.array(F.col("v"), "$.reportData.reports.data"), lambda e: F.struct(
        V.get(e, "$.code", "string").alias("code"),
        V.get(e, "$.title", "string").alias("title"),
        V.get(e, "$.startTime", "bigint").alias("start_time"),
        V.get(e, "$.endTime", "bigint").alias("end_time"),
        V.get(e, "$.zone.id", "bigint").alias("zone_id"),
        V.get(e, "$.zone.name", "string").alias("zone_name"),
    ))
    rows = elements(listing_lines, ["guild_id", "fetched_at", "page"], reports)
    return rows.withColumnRenamed("pos", "list_pos").filter(F.col("code").isNotNull())


def listing_entries(listing_lines: DataFrame) -> DataFrame:
    """One listing entry per (guild, fetch, code): the first page that lists it."""
    rows = report_listing_scan(listing_lines)
    first = rows.groupBy("guild_id", "fetched_at", "code").agg(
        F.min_by(F.struct("title", "start_time", "end_time", "zone_id", "zone_name", "page"),
                 F.struct("page", "list_pos")).alias("x")
    )
    return first.select("guild_id", "fetched_at", "code", "x.*")


def newest_listing(listing_lines: DataFrame) -> DataFrame:
    """Each guild's newest listing fetch (greatest ``fetched_at``), one row per code."""
    entries = listing_entries(listing_lines)
    newest = listing_lines.groupBy("guild_id").agg(F.max("fetched_at").alias("fetched_at"))
    return entries.join(newest, ["guild_id", "fetched_at"], "left_semi")


# ---------------------------------------------------------------------------
# Report detail
# ---------------------------------------------------------------------------

def detail_versions(detail_lines: DataFrame) -> DataFrame:
    """One parsed detail per (guild, report, fetch).

    Should a fetch hold two different lines for a report, a parsable one is
    preferred, then the longer text, so the choice is deterministic.
    """
    d = detail_lines.withColumn("v", V.parse("payload"))
    best = d.groupBy("guild_id", "report_code", "fetched_at").agg(
        F.max_by(F.col("v"), F.struct(F.col("v").isNotNull(), F.length("payload"), "payload")).alias("v")
    )
    r = V.field(F.col("v"), "$.reportData.report")
    return best.select(
        "guild_id",
        "report_code",
        "fetched_at",
        V.get(r, "$.title", "string").alias("detail_title"),
        V.get(r, "$.startTime", "bigint").alias("detail_start"),
        V.get(r, "$.endTime", "bigint").alias("detail_end"),
        V.array(r, "$.fights").alias("fights"),
        V.array(r, "$.masterData.actors").alias("actors"),
        V.array(r, "$.masterData.abilities").alias("abilities"),
    )


def report_detail_scan(detail_lines: DataFrame, listing_lines: DataFrame) -> DataFrame:
    """Each detail's header with title and zone fallbacks and its element counts."""
    versions = detail_versions(detail_lines)
    entries = listing_entries(listing_lines).select(
        "guild_id", "fetched_at", F.col("code").alias("report_code"),
        F.col("title").alias("listing_title"), "zone_name",
    )
    j = versions.join(entries, ["guild_id", "report_code", "fetched_at"], "left")
    return j.select(
        "guild_id", "report_code", "fetched_at",
        F.coalesce(V.nonempty(F.col("detail_title")), V.nonempty(F.col("listing_title")),
                   F.col("report_code")).alias("title"),
        F.coalesce(F.col("zone_name"), F.lit("Unknown")).alias("zone"),
        F.col("detail_start").alias("start_time"),
        F.col("detail_end").alias("end_time"),
        F.coalesce(F.size("fights").cast("bigint"), F.lit(0).cast("bigint")).alias("n_fights"),
        F.coalesce(F.size("actors").cast("bigint"), F.lit(0).cast("bigint")).alias("n_actors"),
        F.coalesce(F.size("abilities").cast("bigint"), F.lit(0).cast("bigint")).alias("n_abilities"),
    )


# ---------------------------------------------------------------------------
# Aggregate table payloads
# ---------------------------------------------------------------------------

def entries_array(v: Column) -> Column:
    """The entry list of an aggregate table payload, or NULL.

    An optional top-level ``data`` wraps the table; inside an object the list
    is ``entries``, else ``deaths``; a ``data`` that is itself a list is the
    list. A bare top-level list, a null list or any other shape has none.
    """
    data = V.field(v, "$.data")
    d = F.coalesce(data, v)
    entries = V.field(d, "$.entries")
    deaths = V.field(d, "$.deaths")
    return (
        F.when(data.isNotNull() & V.array(d).isNotNull(), V.array(d))
        .when(entries.isNotNull(), V.array(entries))
        .otherwise(V.array(deaths))
    )


def _death_time(e: Column) -> Column:
    first_present = F.coalesce(V.field(e, "$.deathTime"), V.field(e, "$.timestamp"), V.field(e, "$.startTime"))
    return F.coalesce(V.get(first_present, "$", "double"), F.lit(0.0))


def _death_ability(e: Column) -> Column:
    ab = V.field(e, "$.ability")
    kb = V.field(e, "$.killingBlow")
    chosen = F.when(V.is_truthy(ab), ab).when(V.is_truthy(kb), kb)
    return F.when(V.is_object(chosen), F.coalesce(V.get(chosen, "$.name", "string"), F.lit("Unknown"))).otherwise(
        F.lit("Unknown"))


def _casts(e: Column) -> Column:
    """Ability, name and count of each nested ability of a cast entry, or of the flat entry itself."""
    def ability_id(x: Column) -> Column:
        return F.coalesce(F.nullif(V.get(x, "$.guid", "bigint"), F.lit(0)), V.get(x, "$.id", "bigint"))

    nested = V.array(e, "$.abilities")
    return F.when(
        F.coalesce(F.size(nested), F.lit(0)) > 0,
        F.transform(nested, lambda a: F.struct(
            ability_id(a).alias("ability_id"),
            F.coalesce(V.get(a, "$.name", "string"), F.lit("?")).alias("ability_name"),
            V.lenient_double(a, "$.total").alias("hits"),
        )),
    ).otherwise(F.array(F.struct(
        ability_id(e).alias("ability_id"),
        F.coalesce(V.nonempty(V.get(e, "$.abilityName", "string")), V.get(e, "$.name", "string")).alias("ability_name"),
        V.lenient_double(e, "$.total").alias("hits"),
    )))


TABLE_CONTEXT = ["guild_id", "report_code", "scope_id", "data_type", "fetched_at"]


def table_entries(table_lines: DataFrame, data_types: list[str] | None = None) -> DataFrame:
    """One typed row per entry of each aggregate table line, whatever its data type.

    ``casts`` is set for Casts only, ``death_time`` and ``death_ability`` for Deaths only.
    """
    lines = table_lines if data_types is None else table_lines.filter(F.col("data_type").isin(*data_types))
    death = F.col("data_type") == "Deaths"
    typed = F.transform(entries_array(F.col("v")), lambda e: F.struct(
        V.get(e, "$.name", "string").alias("name"),
        V.nonempty(V.get(e, "$.type", "string")).alias("type"),
        V.get(e, "$.total", "double").alias("total"),
        V.get(e, "$.activeTime", "double").alias("active_ms"),
        F.when(F.col("data_type") == "Casts", _casts(e)).alias("casts"),
        F.when(death, _death_time(e)).alias("death_time"),
        F.when(death, _death_ability(e)).alias("death_ability"),
    ))
    return elements(lines, TABLE_CONTEXT, typed)


def table_entries_scan(table_lines: DataFrame) -> DataFrame:
    """Entries of DamageDone, Healing, Casts and Deaths payloads with name and total, and nothing else read of them."""
    lines = distinct_lines(table_lines.filter(F.col("data_type").isin("DamageDone", "Healing", "Casts", "Deaths")))
    e = F.col("e")
    return lines.select(*TABLE_CONTEXT, F.posexplode(entries_array(V.parse("payload"))).alias("pos", "e")).select(
        *TABLE_CONTEXT, "pos", V.get(e, "$.name", "string").alias("name"), V.get(e, "$.total", "double").alias("total"))


# ---------------------------------------------------------------------------
# Role buckets
# ---------------------------------------------------------------------------

ROLE_BUCKETS = (("tanks", "tank"), ("healers", "healer"), ("dps", "dps"))


def role_entries(role_lines: DataFrame) -> DataFrame:
    """One row per named bucket entry: (player, role, count), not yet roster-filtered.

    The ``data`` and ``playerDetails`` wrappers are each optional. The count is
    the sum of ``specs[].count`` read leniently, or 1.0 without specs.
    """
    v = F.col("v")
    d = F.coalesce(V.field(v, "$.data"), v)
    pd = F.coalesce(V.field(d, "$.playerDetails"), d)

    def of_role(role: str):
        def typed(p: Column) -> Column:
            specs = V.array(p, "$.specs")
            counted = F.aggregate(specs, F.lit(0.0), lambda acc, s: acc + V.lenient_double(s, "$.count"))
            return F.struct(
                V.get(p, "$.name", "string").alias("player"), F.lit(role).alias("role"),
                F.when(F.coalesce(F.size(specs), F.lit(0)) > 0, counted).otherwise(F.lit(1.0)).alias("count"))
        return typed

    buckets = [F.transform(F.coalesce(V.array(pd, f"$.{key}"), F.array().cast("array<variant>")), of_role(role))
               for key, role in ROLE_BUCKETS]
    rows = elements(role_lines, ["guild_id", "report_code", "scope_id", "fetched_at"], F.flatten(F.array(*buckets)))
    return rows.filter(V.nonempty(F.col("player")).isNotNull())


# ---------------------------------------------------------------------------
# Event pages
# ---------------------------------------------------------------------------

EVENT_CONTEXT = ("guild_id", "report_code", "fetched_at", "scope_id", "data_type", "ability_id")


def event_pages_scan(event_lines: DataFrame, data_type: str | None = None,
                     ability_id: int | None = None) -> DataFrame:
    """One row per event of the landed pages, in page then array order.

    Restricted to one data type and optionally one ability; a null payload or
    null data is an empty page.
    """
    lines = event_lines
    if data_type is not None:
        lines = lines.filter(F.col("data_type") == data_type)
    if ability_id is not None:
        lines = lines.filter(F.col("ability_id") == ability_id)
    events = F.transform(V.array(F.col("v"), "$.data"), lambda ev: F.struct(
        V.get(ev, "$.type", "string").alias("type"),
        V.get(ev, "$.timestamp", "bigint").alias("ts"),
        V.get(ev, "$.sourceID", "bigint").alias("source_id"),
        V.get(ev, "$.targetID", "bigint").alias("target_id"),
        V.get(ev, "$.abilityGameID", "bigint").alias("ability_game_id"),
        V.get(ev, "$.amount", "double").alias("amount"),
    ))
    return elements(lines, [*EVENT_CONTEXT, "hostility", "page"], events).drop("hostility")
