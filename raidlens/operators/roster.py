"""Attendance, roles and the player dimension, per guild and scope.

Here and wherever such tables are used, those with a row per player or report are joined by sorting both sides
(the hint ``merge``). Compressed files make them look far smaller than they are in memory, and the planner would
send them whole through the driver to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GS = ["guild_id", "scope_id"]

# Tie order of roles with equal summed spec counts.
ROLE_RANK = {"tank": 0, "healer": 1, "dps": 2}


def rank_of(value, ranks: dict[str, int]):
    """Position of a value in a fixed order; unknown values sort last."""
    out = None
    for k, v in ranks.items():
        out = F.when(value == k, F.lit(v)) if out is None else out.when(value == k, F.lit(v))
    return out.otherwise(F.lit(len(ranks)))


def core_raiders(reports: DataFrame, pct: float) -> DataFrame:
    """Players present on at least ``pct`` of the raid nights (a night is a report).

    The threshold is a double product, so 0.28 x 25 = 7.000000000000001 needs 8.
    """
    nights_df = reports.filter("is_raid_night")
    nights = nights_df.groupBy(*GS).agg(F.count("*").alias("nights"))
    present = nights_df.select(*GS, F.explode("present").alias("player")).groupBy(*GS, "player").agg(
        F.count("*").alias("nights_present")
    )
    out = present.join(nights.hint("merge"), GS).filter(
        (F.col("nights") > 0) & (F.col("nights_present") >= F.lit(float(pct)) * F.col("nights"))
    )
    if pct <= 0:
        out = out.limit(0)
    return out.select(*GS, "player", "nights_present", "nights")


def has_core(core: DataFrame) -> DataFrame:
    """The guild-scopes with core players, marked ``_has_core``."""
    return core.select(*GS).distinct().withColumn("_has_core", F.lit(True))


def core_roster_filter(df: DataFrame, core: DataFrame) -> DataFrame:
    """Keep rows of core players; a guild-scope with no core players keeps all.

    Large tables bring ``_has_core`` along; small ones get it here.
    """
    if "_has_core" not in df.columns:
        df = df.join(has_core(core), GS, "left")
    names = core.select(*GS, "player", F.lit(True).alias("_core"))
    j = df.join(names.hint("merge"), GS + ["player"], "left")
    return j.filter(F.col("_core").isNotNull() | F.col("_has_core").isNull()).drop("_core", "_has_core")


def primary_role(role_rows: DataFrame, group: list[str] = GS) -> DataFrame:
    """The role with the largest summed count per player in each group; ties go tank, healer, dps."""
    sums = role_rows.groupBy(*group, "player", "role").agg(F.sum("count").alias("total"))
    best = sums.groupBy(*group, "player").agg(
        F.min_by(F.struct("role", "total"),
                 F.struct((-F.col("total")).alias("neg"), rank_of(F.col("role"), ROLE_RANK).alias("r"))).alias("b")
    )
    return best.select(*group, "player", F.col("b.role").alias("role"), F.col("b.total").alias("total"))


def player_dimension(players: DataFrame, roles: DataFrame) -> DataFrame:
    """One row per name: class of its first appearance and primary role."""
    first = players.groupBy(*GS, "player").agg(
        F.min_by("player_class", F.struct("start_time", "report_code", "actor_pos")).alias("player_class")
    )
    return first.join(roles.select(*GS, "player", "role").hint("merge"), GS + ["player"], "left")


def inferred_healers(damage: DataFrame, healing: DataFrame) -> DataFrame:
    """Players whose total healing strictly exceeds their total damage."""
    h = healing.groupBy(*GS, "player").agg(F.sum("total").alias("healing"))
    d = damage.groupBy(*GS, "player").agg(F.sum("total").alias("damage"))
    j = h.join(d.hint("merge"), GS + ["player"], "left").withColumn("damage", F.coalesce("damage", F.lit(0.0)))
    return j.filter(F.col("healing") > F.col("damage"))


def role_membership(players: DataFrame, roles: tuple[str, ...] = ("tank", "healer")) -> DataFrame:
    """Dataset players whose primary role is one of ``roles``."""
    return players.filter(F.col("role").isin(*roles)).select(*GS, "player", "role")
