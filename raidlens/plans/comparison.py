"""Comparisons between guilds, and what preceded kills and deaths, from assembled datasets.

Groups that hold all guilds (a boss, a zone) are added up per guild before anything else, so no task sees
more of them than one row per guild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raidlens.operators.checks import culpable_deaths
from raidlens.operators.roster import primary_role
from raidlens.operators.versions import VERSION_KEY, actor_name, context_columns, names_by_id
from raidlens.options import Options
from raidlens.plans.dataset import GS, REPORT_SCOPE_KEY, Dataset

BOSS = ["guild_id", "encounter_id"]


def _pulls(ds: Dataset, *more: str) -> DataFrame:
    """The pulls of all boss scopes with columns of their reports."""
    reports = ds.reports.select(*REPORT_SCOPE_KEY, "start_time", *more)
    return ds.fights.drop("encounter_id").join(reports.hint("merge"), REPORT_SCOPE_KEY).withColumnRenamed("scope_id", "encounter_id")


def guild_progress_ranking(ds: Dataset) -> DataFrame:
    """Per raid zone, all guilds by bosses killed and by how early they killed the last of them.

    A boss belongs to the zone where most of its pulls happened over all guilds. ``world_firsts`` counts the
    bosses that no other guild killed earlier.
    """
    pulls = _pulls(ds, "zone")
    zones = pulls.groupBy("encounter_id", "zone").count().groupBy("encounter_id").agg(
        F.min_by("zone", F.struct(-F.col("count"), "zone")).alias("zone"))
    kill_time = F.when(F.col("kill"), F.col("start_time") + F.col("end_ms"))
    bosses = pulls.groupBy(*BOSS).agg(F.count("*").alias("pulls"), F.min(kill_time).alias("killed_at"))
    first = bosses.groupBy("encounter_id").agg(F.min("killed_at").alias("first_at"))
    guilds = bosses.join(zones, "encounter_id").join(first, "encounter_id").groupBy("zone", "guild_id").agg(
        F.sum("pulls").alias("pulls"), F.count("killed_at").alias("bosses_killed"), F.max("killed_at").alias("reached_at"),
        F.count_if(F.col("killed_at") == F.col("first_at")).alias("world_firsts"))
    order = Window.partitionBy("zone").orderBy(F.col("bosses_killed").desc(), "reached_at")
    return guilds.select("zone", "guild_id", F.rank().over(order).alias("rank"), "pulls", "bosses_killed", "reached_at",
                         "world_firsts")


def kill_forecast(ds: Dataset) -> DataFrame:
    """Per guild, boss and night without a kill so far: the pulls still needed, judged by guilds that were as far.

    A peer is another guild that once had a wipe at least as good as the guild's best, and killed the boss later.
    Its distance is the number of pulls from its first such wipe to its kill. ``pulls_left`` is the median of
    what the peers' distances exceed the guild's own pulls since its best, over peers where they do.

    Guilds are never paired. Each one adds its distance to a count per boss, best percentage and distance;
    there are at most as many of these as different percentages and distances.
    """
    in_order = Window.partitionBy(*BOSS).orderBy("start_time", "report_code", "start_ms", "fight_id")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    wipe_pct = F.when(~F.col("kill"), F.col("fight_percentage"))
    pulls = _pulls(ds).select(
        *BOSS, "start_time", "report_code", "kill", wipe_pct.alias("pct"), F.row_number().over(in_order).alias("n"),
        F.min(wipe_pct).over(before).alias("best_before"))
    kills = pulls.filter("kill").groupBy(*BOSS).agg(F.min("n").alias("killed"))
    pulls = pulls.join(kills, BOSS, "left").filter("killed is null or n < killed")
    records = pulls.filter("pct is not null and (best_before is null or pct < best_before)")

    # A night counts if it ends before the first kill, so a night with the kill drops out.
    nights = _pulls(ds).groupBy(*BOSS, "start_time", "report_code").agg(F.count("*").alias("pulls"), F.count_if("kill").alias("kills"))
    by_night = Window.partitionBy(*BOSS).orderBy("start_time", "report_code")
    so_far = by_night.rowsBetween(Window.unboundedPreceding, 0)
    nights = nights.select(*BOSS, F.row_number().over(by_night).alias("night_no"), F.sum("pulls").over(so_far).alias("pulls_so_far"),
                           F.sum("kills").over(so_far).alias("killed_so_far")).filter("killed_so_far = 0")
    steps = records.groupBy(*BOSS).agg(F.sort_array(F.collect_list(F.struct("n", "pct"))).alias("steps"))
    reached = F.try_element_at(F.filter("steps", lambda s: s["n"] <= F.col("pulls_so_far")), F.lit(-1))
    nights = nights.join(steps, BOSS, "left").join(kills, BOSS, "left").select(
        *BOSS, "night_no", "pulls_so_far", reached["pct"].alias("best_pct_so_far"),
        (F.col("pulls_so_far") - reached["n"]).alias("since_best"), (F.col("killed") - F.col("pulls_so_far")).alias("actual_left"))

    wanted = nights.filter("best_pct_so_far is not null").groupBy("encounter_id").agg(
        F.collect_set("best_pct_so_far").alias("bests"))
    last = F.lag("pct").over(Window.partitionBy(*BOSS).orderBy("n"))
    peers = records.filter("killed is not null").select(
        "encounter_id", "pct", last.alias("last_pct"), (F.col("killed") - F.col("n")).alias("distance")).join(wanted, "encounter_id")
    matching = F.filter("bests", lambda b: (b >= F.col("pct")) & (F.col("last_pct").isNull() | (b < F.col("last_pct"))))
    counts = peers.select("encounter_id", F.explode(matching).alias("best_pct_so_far"), "distance").groupBy(
        "encounter_id", "best_pct_so_far", "distance").agg(F.count("*").alias("n"))
    distances = counts.groupBy("encounter_id", "best_pct_so_far").agg(
        F.sort_array(F.collect_list(F.struct("distance", "n"))).alias("distances"))

    # The guild's own distance is among them if it killed the boss in the end.
    own = F.col("since_best") + F.col("actual_left")
    others = F.transform(F.filter("distances", lambda d: d["distance"] > F.col("since_best")), lambda d: F.struct(
        (d["distance"] - F.col("since_best")).alias("left"),
        (d["n"] - F.when(d["distance"] == own, 1).otherwise(0)).alias("n")))
    rows = nights.join(distances, ["encounter_id", "best_pct_so_far"], "left").withColumn("others", others).withColumn(
        "n_peers", F.coalesce(F.aggregate("others", F.lit(0).cast("bigint"), lambda n, d: n + d["n"]), F.lit(0)).cast("bigint"))

    def ranked(place):
        """What the peer at a place in ascending order needed."""
        none = F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(None).cast("bigint").alias("left"))
        return F.aggregate("others", none, lambda a, d: F.struct(
            (a["seen"] + d["n"]).alias("seen"),
            F.when((a["seen"] < place) & (a["seen"] + d["n"] >= place), d["left"]).otherwise(a["left"]).alias("left")))["left"]

    middle = (ranked(F.floor((F.col("n_peers") + 1) / 2)) + ranked(F.floor(F.col("n_peers") / 2) + 1)) / 2.0
    return rows.select(*BOSS, "night_no", "pulls_so_far", "best_pct_so_far", "since_best", "n_peers",
                       F.when(F.col("n_peers") > 0, middle).alias("pulls_left"), "actual_left")


def deaths_without_consumable(ds: Dataset, uses: DataFrame, opts: Options) -> DataFrame:
    """Per guild and player, the early deaths before which the player had used no healing consumable in that pull."""
    pull = [*VERSION_KEY, "fight_id", "player"]
    first = uses.groupBy(*pull).agg(F.min("ts").alias("first_use"))
    early = culpable_deaths(ds.deaths, opts).filter(F.col("death_order") <= opts.early_death_cutoff)
    without = F.coalesce(F.col("first_use") > F.col("ts"), F.lit(True))
    return early.join(first.hint("merge"), pull, "left").groupBy("guild_id", "player").agg(
        F.count("*").alias("early_deaths"), F.count_if(without).alias("without_use")).withColumn(
            "share", F.col("without_use") / F.col("early_deaths"))


def raid_composition_outcomes(ds: Dataset, role_rows: DataFrame, ctx: DataFrame) -> DataFrame:
    """Per boss and number of tanks and healers: pulls, kills and how far the wipes got, over all guilds.

    A player has the role that the pull's report gives for the boss, or else the role in the guild's other
    reports of the boss. ``ctx`` holds the actors of the reports.
    """
    in_report = primary_role(role_rows, REPORT_SCOPE_KEY).select(*REPORT_SCOPE_KEY, "player", F.col("role").alias("own"))
    names = context_columns(ctx, names_by_id(F.col("actor_list")).alias("names"))
    present = ds.fights.join(names, VERSION_KEY).select(
        *REPORT_SCOPE_KEY, "fight_pos", F.explode(F.array_distinct(F.transform("friendly_players", actor_name))).alias("player"))
    role = F.coalesce("own", "role")
    counts = present.join(in_report.hint("merge"), [*REPORT_SCOPE_KEY, "player"], "left").join(
        ds.roles.select(*GS, "player", "role").hint("merge"), [*GS, "player"], "left").groupBy(*REPORT_SCOPE_KEY, "fight_pos").agg(
            F.count_if(role == "tank").alias("tanks"), F.count_if(role == "healer").alias("healers"))
    pulls = ds.fights.join(counts.hint("merge"), [*REPORT_SCOPE_KEY, "fight_pos"], "left").select(
        F.col("scope_id").alias("encounter_id"), "guild_id", "kill", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                                                      for c in ("tanks", "healers")],
        F.when(~F.col("kill"), F.col("fight_percentage")).alias("wipe_pct"))
    return pulls.groupBy("encounter_id", "tanks", "healers").agg(
        F.count_distinct("guild_id").alias("n_guilds"), F.count("*").alias("pulls"), F.count_if("kill").alias("kills"),
        (F.count_if("kill") / F.count("*")).alias("kill_share"), F.percentile("wipe_pct", F.lit(0.5)).alias("median_wipe_pct"))
