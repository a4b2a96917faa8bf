"""The built-in checks: ranked rows per guild and scope, plus severity facts.

Each check maps a Dataset to ``CheckOutput``: ``rows`` (guild_id, scope_id,
rank, subject, player_class, value and check-specific columns) and ``stats``
(per guild and scope, whatever its severity needs, counted before the
limit). Top-k is ``row_number() <= k`` over the guild-scope window with the
subject as the last sort key, so ties are deterministic and Spark plans a
per-group limit ahead of the full sort.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raidlens.functions.abilities import with_kind
from raidlens.operators import roster as R
from raidlens.options import Options
from raidlens.plans.dataset import Dataset

GS = ["guild_id", "scope_id"]


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    w = Window.partitionBy(*GS).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


# ---------------------------------------------------------------------------
# Shared aggregates
# ---------------------------------------------------------------------------

def player_dps(ds: Dataset) -> DataFrame:
    """Time-weighted damage rate per player: sum(total) / max(sum(active), 1)."""
    agg = ds.damage.groupBy(*GS, "player").agg(
        F.sum("total").alias("total"),
        F.sum("active_time_s").alias("active_time_s"),
        F.min_by("player_class", F.struct("start_time", "report_code", "pos")).alias("player_class"),
    )
    return agg.withColumn("dps", F.col("total") / F.greatest(F.col("active_time_s"), F.lit(1.0)))


def tank_floor(ds: Dataset, dps: DataFrame | None = None) -> DataFrame:
    """The highest damage rate among tanks and who set it (ties: smaller name)."""
    dps = player_dps(ds) if dps is None else dps
    tanks = R.role_membership(ds.players, ("tank",))
    t = dps.join(tanks.select(*GS, "player").hint("merge"), GS + ["player"], "left_semi")
    return t.groupBy(*GS).agg(
        F.max("dps").alias("floor"),
        F.min_by("player", F.struct((-F.col("dps")).alias("n"), "player")).alias("setter"),
    )


def damage_role_pool(ds: Dataset, dps: DataFrame | None = None) -> DataFrame:
    """Damage dealers minus tanks (by role) and inferred healers (by output)."""
    dps = player_dps(ds) if dps is None else dps
    tanks = R.role_membership(ds.players, ("tank",)).select(*GS, "player")
    healers = R.inferred_healers(ds.damage, ds.healing).select(*GS, "player")
    return dps.join(tanks.hint("merge"), GS + ["player"], "left_anti").join(healers.hint("merge"), GS + ["player"], "left_anti")


def culpable_deaths(deaths: DataFrame, opts: Options) -> DataFrame:
    """Drop deaths whose ability equals a non-culpable one, ignoring case; no renumbering."""
    names = [n.lower() for n in opts.non_culpable_death_abilities]
    if not names:
        return deaths
    return deaths.filter(~F.coalesce(F.lower("ability").isin(*names), F.lit(False)))


def live_hits(ds: Dataset, opts: Options) -> DataFrame:
    """Tracked hits up to each pull's Nth death, or all hits when there is none."""
    n = opts.early_death_cutoff
    cut = ds.deaths.filter(F.col("death_order") == n).select(
        *GS, "report_code", "fight_id", F.col("death_time_s").alias("cutoff_s")
    )
    j = ds.damage_taken.join(cut.hint("merge"), GS + ["report_code", "fight_id"], "left")
    return j.filter(F.col("cutoff_s").isNull() | (F.col("time_s") <= F.col("cutoff_s")))


def usage_by_player(ds: Dataset, kind: str, patterns: DataFrame) -> DataFrame:
    """Every dataset player's summed uses of one ability kind, 0 for non-users."""
    tagged = with_kind(ds.casts, "ability_name", patterns).filter(F.col("kind") == kind)
    uses = tagged.groupBy(*GS, "player").agg(F.sum("hits").alias("uses"))
    return ds.players.select(*GS, "player", "player_class").join(uses.hint("merge"), GS + ["player"], "left").withColumn(
        "uses", F.coalesce("uses", F.lit(0.0))
    ).withColumn("kind", F.lit(kind))


# ---------------------------------------------------------------------------
# Check outputs
# ---------------------------------------------------------------------------

@dataclass
class CheckOutput:
    rows: DataFrame
    stats: DataFrame | None = None


@dataclass(frozen=True)
class Check:
    """A ranked analysis over the dataset, in the findings schema."""

    id: str
    name: str
    order: int
    category: str
    run: Callable[[Dataset, Options, DataFrame], CheckOutput]
    severity: Callable[[], Column]
    boss_only: bool = False
    description: str = ""
    omit_when: Callable[[Dataset], DataFrame] | None = field(default=None)


def _rows(df: DataFrame, subject: str, value: str, cls: Column | None, extra: list[str] = ()) -> DataFrame:
    return df.select(
        *GS, F.col("rank").cast("int").alias("rank"), F.col(subject).alias("subject"),
        (cls if cls is not None else F.lit(None).cast("string")).alias("player_class"),
        F.col(value).cast("double").alias("value"), *extra,
    )


def high_damage(ds: Dataset, opts: Options, patterns: DataFrame) -> CheckOutput:
    d = top_k(player_dps(ds), [F.col("dps").desc(), F.col("player")], 10)
    return CheckOutput(_rows(d, "player", "dps", F.col("player_class"), ["total", "active_time_s"]))


def low_damage(ds: Dataset, opts: Options, patterns: DataFrame) -> CheckOutput:
    dps = player_dps(ds)
    floor = tank_floor(ds, dps)
    pool = damage_role_pool(ds, dps).join(floor, GS, "left")
    flagged = pool.filter(F.col("floor").isNull() | (F.col("dps") < F.col("floor")))
    ranked = top_k(flagged, [F.col("dps").asc(), F.col("player")], 14)
    ranked = ranked.filter(F.col("floor").isNotNull() | (F.col("rank") <= 10))
    rows = _rows(ranked, "player", "dps", F.col("player_class"),
                 [F.col("floor").isNotNull().alias("below_floor"), "floor", "setter"])
    stats = floor.select(*GS, F.lit(True).alias("has_floor"), "floor", "setter")
    return CheckOutput(rows, stats)


def high_healing(ds: Dataset, opts: Options, patterns: DataFrame) -> CheckOutput:
    agg = ds.healing.groupBy(*GS, "player").agg(
        F.sum("total").alias("total"),
        F.avg("hps").alias("mean_hps"),
        F.min_by("player_class", F.struct("start_time", "report_code", "pos")).alias("player_class"),
    )
    healers = R.role_membership(ds.players, ("healer",)).select(*GS, "player", F.lit(True).alias("is_healer"))
    j = agg.join(healers.hint("merge"), GS + ["player"], "left").withColumn("is_healer", F.coalesce("is_healer", F.lit(False)))
    any_healer = F.max(F.col("is_healer").cast("int")).over(Window.partitionBy(*GS))
    kept = j.withColumn("_any", any_healer).filter(F.col("is_healer") | (F.col("_any") == 0))
    d = top_k(kept, [F.col("total").desc(), F.col("player")], 10)
    return CheckOutput(_rows(d, "player", "mean_hps", F.col("player_class"), ["total"]))


def mean_hps(ds: Dataset, opts: Options, patterns: DataFrame) -> CheckOutput:
    """The documented example of a user check: top 10 by mean per-report HPS."""
    agg = ds.healing.groupBy(*GS, "player").agg(
        F.avg("hps").alias("value"),
        F.min_by("player_class", F.struct("start_time", "report_code", "pos")).alias("player_class"),
    )
    d = top_k(agg, [F.col("value").desc(), F.col("player")], 10)
    return CheckOutput(_rows(d, "player", "value", F.col("player_class")))


def _death_counts(deaths: DataFrame, k: int) -> DataFrame:
    c = deaths.groupBy(*GS, "player").agg(F.count("*").alias("n"))
    return top_k(c, [F.col("n").desc(), F.col("player")], k)


def frequent_deaths(ds: Dataset, opts: Options, patterns: DataFrame) -> CheckOutput:
    d = culpable_deaths(ds.deaths, opts).filter(F.col("death_order") <= opts.early_death_cutoff)
    stats = ds.deaths.groupBy(*GS).agg(F.count("*").alias("n_deaths"))
    return CheckOutput(_rows(_death_counts(d, 12), "player", "n", None), stats)


def dies_first(ds: Dataset, opts: Options, patterns: DataFrame) -> CheckOutput:
    d = culpable_deaths(ds.deaths, opts).filter(F.col("death_order") == 1)
    stats = ds.deaths.groupBy(*GS).agg(F.count("*").alias("n_deaths"))
    return CheckOutput(_rows(_death_counts(d, 10), "player", "n", None), stats)


def avoidable_damage(ds: Dataset, opts: Options, patterns: DataFrame) -> CheckOutput:
    tanks = R.role_membership(ds.players, ("tank",)).select(*GS, "player")
    hits = live_hits(ds, opts).join(tanks.hint("merge"), GS + ["player"], "left_anti")
    agg = hits.groupBy(*GS, "player").agg(F.sum("amount").alias("damage"), F.count("*").alias("hits"))
    d = top_k(agg, [F.col("damage").desc(), F.col("hits").desc(), F.col("player")], 14)
    stats = ds.damage_taken.groupBy(*GS).agg(F.count("*").alias("n_tracked"))
    return CheckOutput(_rows(d, "player", "damage", None, ["hits"]), stats)


def first_death_causes(ds: Dataset, opts: Options, patterns: DataFrame) -> CheckOutput:
    d = ds.deaths.filter(F.col("death_order") <= opts.early_death_cutoff)
    agg = d.groupBy(*GS, "ability").agg(
        F.count("*").alias("deaths"), F.count_distinct("report_code", "fight_id").alias("pulls")
    )
    ranked = top_k(agg, [F.col("deaths").desc(), F.col("pulls").desc(), F.col("ability")], 8)
    return CheckOutput(_rows(ranked, "ability", "deaths", None, ["pulls"]))


def _usage_check(kind: str) -> Callable[[Dataset, Options, DataFrame], CheckOutput]:
    def run(ds: Dataset, opts: Options, patterns: DataFrame) -> CheckOutput:
        u = usage_by_player(ds, kind, patterns)
        stats = u.groupBy(*GS).agg(F.count_if(F.col("uses") == 0).alias("n_zero"))
        ranked = top_k(u, [F.col("uses").asc(), F.col("player")], 14).join(stats, GS, "left")
        return CheckOutput(_rows(ranked, "player", "uses", F.col("player_class"), ["n_zero"]), stats)

    return run


def _sev(*cases: tuple[Column, str], default: str) -> Column:
    out = None
    for cond, sev in cases:
        out = F.when(cond, F.lit(sev)) if out is None else out.when(cond, F.lit(sev))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def N() -> Column:
    return F.col("n_rows")

BUILTIN_CHECKS: tuple[Check, ...] = (
    Check("high-damage", "Top Damage", 10, "Performance", high_damage, lambda: F.lit("good"),
          description="Highest time-weighted damage rate, every role."),
    Check("low-damage", "Low Damage", 11, "Performance", low_damage,
          lambda: _sev((F.coalesce(F.col("has_floor"), F.lit(False)) & (N() == 0), "good"), default="warn"),
          description="Damage dealers below the best tank's damage rate."),
    Check("high-healing", "Top Healing", 12, "Performance", high_healing,
          lambda: _sev((N() == 0, "info"), default="good"),
          description="Largest healing totals among healers, valued by mean healing rate."),
    Check("frequent-deaths", "Early Deaths", 20, "Survival", frequent_deaths,
          lambda: _sev((N() == 0, "info"), default="critical"),
          description="Most deaths among each pull's first deaths, non-culpable causes excluded."),
    Check("dies-first", "Dies First", 21, "Survival", dies_first,
          lambda: _sev((N() == 0, "info"), default="critical"),
          description="How often each player is the first death of a pull."),
    Check("glaive-damage", "Avoidable Damage", 22, "Survival", avoidable_damage,
          lambda: _sev((N() == 0, "good"), default="critical"), boss_only=True,
          description="Tracked-ability damage taken in the live portion of pulls, tanks excluded.",
          omit_when=lambda ds: ds.damage_taken),
    Check("first-death-causes", "First Death Causes", 23, "Survival", first_death_causes,
          lambda: _sev((N() == 0, "info"), default="warn"), boss_only=True,
          description="Abilities behind each pull's first deaths."),
    Check("defensives", "Defensives Used", 30, "Survival", _usage_check("defensive"),
          lambda: _sev((F.coalesce(F.col("n_zero"), F.lit(0)) > 0, "warn"), default="good"),
          description="Personal defensive uses per player, fewest first."),
    Check("consumables", "Consumables Used", 31, "Survival", _usage_check("consumable"),
          lambda: F.lit("warn"),
          description="Healing consumable uses per player, fewest first."),
)

MEAN_HPS_CHECK = Check("healing-done", "Healing Done", 12, "Performance", mean_hps, lambda: F.lit("good"),
                       description="Top 10 by mean per-report healing rate.")

CHECKS_BY_ID = {c.id: c for c in BUILTIN_CHECKS}
