"""Progress, deaths, benchmarks and monthly trends on made-up rows, with results worked out by hand."""

import random
from statistics import median
from types import SimpleNamespace

from raidlens.options import Options
from raidlens.plans import trends as T

KEY = "guild_id long, report_code string, fetched_at double, scope_id long, "
DAY = 86_400_000


def _table(spark, rows, columns, scope=7):
    return spark.createDataFrame([(1, r[0], 1.0, scope, *r[1:]) for r in rows], KEY + columns)


def _fights(spark, rows, scope=7):
    return _table(spark, rows, "fight_id long, start_ms long, kill boolean, fight_percentage double, "
                               "friendly_players array<long>", scope)


def test_progression(spark):
    ds = SimpleNamespace(
        reports=_table(spark, [("b", 100), ("a", 200), ("c", 100)], "start_time long"),
        fights=_fights(spark, [("b", 1, 0, False, 40.0, []), ("b", 2, 5, False, 30.0, []), ("c", 1, 0, False, None, []),
                               ("a", 2, 9, False, 35.0, []), ("a", 3, 5, True, 0.0, []), ("a", 1, 1, False, 50.0, [])]))
    assert sorted(map(tuple, T.boss_progression(ds).collect())) == [
        (1, 7, 1, "b", 2, 0, 30.0, 30.0, 2, None), (1, 7, 2, "c", 1, 0, None, 30.0, 3, None),
        (1, 7, 3, "a", 3, 1, 35.0, 30.0, 6, 5)]


def test_death_breakdown(spark):
    deaths = [("a", 1, "Ada", 10.0, 1, "Terminate"), ("a", 1, "Bo", 20.0, 2, "Ice"), ("a", 2, "Ada", 30.0, 1, "Fire"),
              ("a", 2, "Ada", 50.0, 2, "fire")]
    ds = SimpleNamespace(
        fights=_fights(spark, [("a", i, i, False, 1.0, []) for i in range(4)]),
        deaths=_table(spark, deaths, "fight_id long, player string, death_time_s double, death_order long, ability string"))
    assert sorted(map(tuple, T.boss_death_breakdown(ds, Options()).collect())) == [
        (1, 7, "Ada", 3, 1, 0.25, 30.0, "Fire"), (1, 7, "Bo", 1, 0, 0.0, 20.0, "Ice")]


def test_class_benchmarks_against_plain_ranking(spark):
    rng = random.Random(5)
    rows = [(g, 7, f"p{i}", rng.choice("XY"), rng.choice([0.0, 10.0, 10.5, rng.random() * 1e6]))
            for g in range(6) for i in range(9)]
    damage = spark.createDataFrame([(*r, 1.0, 0, "r", 0) for r in rows], "guild_id long, scope_id long, player string, "
                                   "player_class string, total double, active_time_s double, start_time long, "
                                   "report_code string, pos int")
    roles = {(g, p): "tank" for g, _, p, *_ in rows if p < "p3"}
    ds = SimpleNamespace(damage=damage, roles=spark.createDataFrame(
        [(g, 7, p, r) for (g, p), r in roles.items()], "guild_id long, scope_id long, player string, role string"))
    want = []
    for g, s, p, c, dps in rows:
        role = roles.get((g, p))
        group = [r[4] for r in rows if r[3] == c and roles.get((r[0], r[2])) == role]
        below = sum(x < dps for x in group) / (len(group) - 1) if len(group) > 1 else None
        want.append((s, g, p, c, role, dps, len(group) - 1, below, median(group)))
    got = T.boss_class_benchmarks(ds).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:3]) == sorted(want, key=lambda r: r[:3])


def test_monthly_trend(spark):
    """January has two nights, March one; a player outside the core roster has no rows."""
    actors = [(0, 1, "Ada", "Mage"), (1, 2, "Ada", "Monk"), (2, 3, "Zed", "Monk")]
    ctx = spark.createDataFrame([(1, c, 1.0, actors) for c in "abc"], "guild_id long, report_code string, "
                                "fetched_at double, actor_list array<struct<pos int, id long, name string, cls string>>")
    ds = SimpleNamespace(
        reports=_table(spark, [("a", 0, ["Ada", "Zed"]), ("b", 31 * DAY - 1, ["Ada"]), ("c", 60 * DAY, ["Ada"])],
                       "start_time long, present array<string>", 0),
        players=spark.createDataFrame([(1, "Ada")], "guild_id long, player string"),
        fights=_fights(spark, [("a", 1, 0, False, 1.0, [1, 2, 3]), ("a", 2, 9, False, 1.0, [3]),
                               ("b", 1, 0, False, 1.0, [2]), ("c", 1, 0, True, 0.0, [1])], 0),
        damage=_table(spark, [("a", "Ada", 100.0, 4.0), ("b", "Ada", 100.0, 6.0), ("c", "Ada", 60.0, 2.0)],
                      "player string, total double, active_time_s double", 0),
        deaths=_table(spark, [("a", "Ada", 3, "Ice"), ("a", "Ada", 4, "Ice"), ("b", "Ada", 1, "terminate")],
                      "player string, death_order long, ability string", 0))
    assert sorted(map(tuple, T.player_monthly_trend(ds, ctx, Options()).collect())) == [
        (1, "Ada", "1970-01", 2, 2, 20.0, 1, 0.5, None), (1, "Ada", "1970-03", 1, 1, 30.0, 0, 0.0, 0.5)]
