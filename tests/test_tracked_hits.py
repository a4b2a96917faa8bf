"""Hits of the tracked ability: only the live part of a pull counts, and not for tanks."""

from types import SimpleNamespace

from raidlens.operators.checks import avoidable_damage, live_hits
from raidlens.options import Options

KEY = "guild_id long, scope_id long, "


def _dataset(spark):
    deaths = [(1, 7, "r", 1, n, float(10 * n)) for n in (1, 2, 3, 4)] + [(1, 7, "r", 2, 1, 5.0), (1, 7, "r", 2, 2, 6.0)]
    hits = [("r", 1, "Ada", 29.0, 5.0), ("r", 1, "Ada", 30.0, 5.0), ("r", 1, "Bo", 30.1, 900.0),
            ("r", 2, "Bo", 99.0, 10.0), ("r", 1, "Tia", 1.0, 50.0), ("r", 2, "cy", 1.0, 4.0), ("r", 2, "Cy", 1.0, 4.0)]
    return SimpleNamespace(
        deaths=spark.createDataFrame(deaths, KEY + "report_code string, fight_id long, death_order long, death_time_s double"),
        damage_taken=spark.createDataFrame([(1, 7, *h) for h in hits], KEY + "report_code string, fight_id long, "
                                           "player string, time_s double, amount double"),
        players=spark.createDataFrame([(1, 7, "Tia", "tank"), (1, 7, "Ada", "dps"), (1, 7, "Bo", None)],
                                      KEY + "player string, role string"))


def test_hits_up_to_the_third_death(spark):
    """Pull 1 ends at its third death, a hit at that moment included; pull 2 has only two deaths."""
    got = sorted((r.fight_id, r.player, r.time_s) for r in live_hits(_dataset(spark), Options()).collect())
    assert got == [(1, "Ada", 29.0), (1, "Ada", 30.0), (1, "Tia", 1.0), (2, "Bo", 99.0), (2, "Cy", 1.0), (2, "cy", 1.0)]


def test_ranking_leaves_out_tanks(spark):
    rows = avoidable_damage(_dataset(spark), Options(), None).rows.collect()
    assert sorted((r["rank"], r.subject, r.value) for r in rows) == [
        (1, "Ada", 10.0), (2, "Bo", 10.0), (3, "Cy", 4.0), (4, "cy", 4.0)]
