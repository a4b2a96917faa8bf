"""Progress over time and comparison across guilds, from assembled datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raidlens.operators.checks import culpable_deaths, player_dps
from raidlens.operators.versions import VERSION_KEY, actor_name, context_columns, names_by_id
from raidlens.options import Options
from raidlens.plans.dataset import GS, REPORT_SCOPE_KEY, Dataset

#: Cells per doubling of a damage rate when ranking within large groups.
CELLS_PER_DOUBLING = 64


def boss_progression(ds: Dataset) -> DataFrame:
    """Per guild, boss and night: pulls, kills, best attempt so far and pulls up to the first kill.

    Pulls are counted per night first, so the running values go over one row per night.
    """
    in_night = Window.partitionBy(*REPORT_SCOPE_KEY).orderBy("start_ms", "fight_id")
    nights = ds.fights.withColumn("position", F.row_number().over(in_night)).groupBy(*REPORT_SCOPE_KEY).agg(
        F.count("*").alias("pulls"), F.count_if("kill").alias("kills"),
        F.min(F.when(~F.col("kill"), F.col("fight_percentage"))).alias("night_best_pct"),
        F.min(F.when(F.col("kill"), F.col("position"))).alias("kill_position"))
    order = Window.partitionBy(*GS).orderBy("start_time", "report_code")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = nights.join(ds.reports.select(*REPORT_SCOPE_KEY, "start_time").hint("merge"), REPORT_SCOPE_KEY).select(
        "*", F.row_number().over(order).alias("night_no"), F.sum("pulls").over(so_far).alias("pulls_so_far"),
        F.min("night_best_pct").over(so_far).alias("best_pct_so_far"))
    first_kill = F.min(F.col("pulls_so_far") - F.col("pulls") + F.col("kill_position")).over(so_far)
    return rows.select(
        "guild_id", F.col("scope_id").alias("encounter_id"), "night_no", "report_code", "pulls", "kills",
        "night_best_pct", "best_pct_so_far", "pulls_so_far", first_kill.alias("pulls_to_first_kill"))


def boss_death_breakdown(ds: Dataset, opts: Options) -> DataFrame:
    """Per guild, boss and player who died: deaths, first deaths, mean time into the pull and top killer.

    First deaths leave out those that are nobody's fault; all other columns count every death.
    """
    first = culpable_deaths(ds.deaths.filter("death_order = 1"), opts).groupBy(*GS, "player").agg(
        F.count("*").alias("first_deaths"))
    killers = ds.deaths.groupBy(*GS, "player", "ability").agg(
        F.count("*").alias("n"), F.sum("death_time_s").alias("time_s"))
    players = killers.groupBy(*GS, "player").agg(
        F.sum("n").alias("deaths"), (F.sum("time_s") / F.sum("n")).alias("avg_death_s"),
        F.min_by("ability", F.struct(-F.col("n"), "ability")).alias("top_killer"))
    pulls = ds.fights.groupBy(*GS).agg(F.count("*").alias("pulls"))
    first_deaths = F.coalesce("first_deaths", F.lit(0))
    return players.join(first.hint("merge"), [*GS, "player"], "left").join(pulls, GS).select(
        "guild_id", F.col("scope_id").alias("encounter_id"), "player", "deaths",
        first_deaths.cast("bigint").alias("first_deaths"), (first_deaths / F.col("pulls")).alias("first_death_share"),
        "avg_death_s", "top_killer")


def boss_class_benchmarks(ds: Dataset) -> DataFrame:
    """Per boss, each raider's damage rate against players of the same class and role in all guilds.

    A popular class can hold a large part of all rows, so a group is ranked in cells of similar rates:
    a player's place is the size of the cells below plus the place within the own cell.
    """
    group = ["encounter_id", "player_class", "role_key"]
    rows = player_dps(ds).join(ds.roles.select(*GS, "player", "role").hint("merge"), [*GS, "player"], "left").select(
        "guild_id", F.col("scope_id").alias("encounter_id"), "player", "player_class", "role", "dps",
        F.coalesce("role", F.lit("")).alias("role_key"),
        F.floor(F.log2(F.greatest("dps", F.lit(0.0)) + 1) * CELLS_PER_DOUBLING).alias("cell"))
    cells = rows.groupBy(*group, "cell").count().select(
        "*", F.sum("count").over(Window.partitionBy(*group)).alias("members"),
        (F.sum("count").over(Window.partitionBy(*group).orderBy("cell")) - F.col("count")).alias("below")).drop("count")
    in_cell = Window.partitionBy(*group, "cell").orderBy("dps")
    ranked = rows.withColumn("rank", F.rank().over(in_cell)).withColumn("place", F.row_number().over(in_cell)).join(
        cells, [*group, "cell"])
    place = F.col("below") + F.col("place")
    median = ranked.filter((place * 2 >= F.col("members")) & (place * 2 <= F.col("members") + 2)).groupBy(*group).agg(
        F.avg("dps").alias("median_dps"))
    peers = F.col("members") - 1
    return ranked.join(median, group).select(
        "encounter_id", "guild_id", "player", "player_class", "role", "dps", peers.alias("n_peers"),
        F.when(peers > 0, (F.col("below") + F.col("rank") - 1) / peers).alias("share_below"), "median_dps")


def player_monthly_trend(ds: Dataset, ctx: DataFrame, opts: Options) -> DataFrame:
    """Per guild, core player and month (UTC): nights, pulls, damage rate and early deaths per pull.

    ``ds`` is a whole-report dataset and ``ctx`` holds the actors of its reports.
    """
    month = F.date_format(F.date_from_unix_date(F.floor(F.col("start_time") / 86_400_000).cast("int")), "yyyy-MM")
    months = ds.reports.select(*VERSION_KEY, month.alias("month"), "present")
    key = ["guild_id", "player", "month"]

    def of_month(df: DataFrame) -> DataFrame:
        return df.join(months.select(*VERSION_KEY, "month").hint("merge"), VERSION_KEY)

    nights = months.select("guild_id", "month", F.explode("present").alias("player")).join(
        ds.players.select("guild_id", "player").hint("merge"), ["guild_id", "player"], "left_semi").groupBy(*key).agg(
            F.count("*").alias("nights"))
    names = F.array_distinct(F.transform("friendly_players", actor_name))
    pulls = of_month(ds.fights).join(
        context_columns(ctx, names_by_id(F.col("actor_list")).alias("names")), VERSION_KEY).select(
        "guild_id", "month", F.explode(names).alias("player")).groupBy(*key).agg(F.count("*").alias("pulls"))
    rates = of_month(ds.damage.select(*VERSION_KEY, "player", "total", "active_time_s")).groupBy(*key).agg(
        (F.sum("total") / F.greatest(F.sum("active_time_s"), F.lit(1.0))).alias("dps"))
    early = of_month(culpable_deaths(ds.deaths, opts).filter(F.col("death_order") <= opts.early_death_cutoff)).groupBy(
        *key).agg(F.count("*").alias("early_deaths"))
    before = F.lag("dps").over(Window.partitionBy("guild_id", "player").orderBy("month"))
    deaths = F.coalesce("early_deaths", F.lit(0)).cast("bigint")
    return nights.join(pulls.hint("merge"), key, "left").join(rates.hint("merge"), key, "left").join(
        early.hint("merge"), key, "left").select(
        *key, "nights", F.coalesce("pulls", F.lit(0)).cast("bigint").alias("pulls"), "dps", deaths.alias("early_deaths"),
        F.try_divide(deaths, F.col("pulls")).alias("early_deaths_per_pull"),
        (F.try_divide(F.col("dps"), before) - 1).alias("dps_change"))
