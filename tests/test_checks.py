"""Rosters, roles and the ranked checks on made-up rows, with results worked out by hand."""

from types import SimpleNamespace

import pytest

from raidlens.operators import checks as C
from raidlens.operators import roster as R
from raidlens.options import Options

GS = "guild_id long, scope_id long, "
OPTS = Options()


def _frame(spark, rows, columns, guild=1):
    return spark.createDataFrame([(guild, 0, *r) for r in rows], GS + columns)


def _players(spark, rows):
    return _frame(spark, rows, "player string, player_class string, role string")


def _output(spark, rows, rate):
    """Damage or healing as (player, class, report start, total, seconds, rate)."""
    return _frame(spark, [(p, c, s, f"r{s}", 0, float(t), float(a), float(r)) for p, c, s, t, a, r in rows],
                  f"player string, player_class string, start_time long, report_code string, pos int, total double, "
                  f"active_time_s double, {rate} double")


def _ranked(output, *columns):
    return [tuple(r) for r in output.rows.orderBy("rank").select("rank", "subject", "value", *columns).collect()]


@pytest.fixture(scope="module")
def night(spark):
    """Tia and Tor tank, Hal heals by role and Hea by what they do; the others deal damage."""
    return SimpleNamespace(
        players=_players(spark, [("Tia", "Monk", "tank"), ("Tor", "Monk", "tank"), ("Hal", "Druid", "healer"),
                                 ("Hea", "Druid", "dps"), ("Ada", "Mage", "dps"), ("Bo", "Rogue", None),
                                 ("Cy", "Mage", "dps"), ("Di", "Mage", "dps")]),
        damage=_output(spark, [
            ("Ada", "Priest", 2, 900, 10, 90), ("Ada", "Mage", 1, 100, 40, 2.5),  # 1000 in 50 s
            ("Bo", "Rogue", 1, 30, 0.5, 60),                                      # less than a second counts as one
            ("Cy", "Mage", 1, 50, 2, 25), ("Di", "Mage", 1, 10, 1, 10), ("Hea", "Druid", 1, 5, 1, 5),
            ("Tia", "Monk", 1, 50, 2, 25), ("Tor", "Monk", 1, 25, 1, 25), ("Hal", "Druid", 1, 8, 1, 8)], "dps"),
        healing=_output(spark, [("Hal", "Druid", 1, 300, 1, 30), ("Hal", "Druid", 2, 100, 1, 50),
                                ("Hea", "Druid", 1, 900, 1, 90), ("Di", "Mage", 1, 10, 1, 1)], "hps"))


def test_damage_rates_weigh_active_time(night):
    got = {r.player: (r.player_class, r.total, r.active_time_s, r.dps) for r in C.player_dps(night).collect()}
    assert got["Ada"] == ("Mage", 1000.0, 50.0, 20.0)
    assert got["Bo"] == ("Rogue", 30.0, 0.5, 30.0)


def test_top_damage(night):
    assert _ranked(C.high_damage(night, OPTS, None), "player_class", "total") == [
        (1, "Bo", 30.0, "Rogue", 30.0), (2, "Cy", 25.0, "Mage", 50.0), (3, "Tia", 25.0, "Monk", 50.0),
        (4, "Tor", 25.0, "Monk", 25.0), (5, "Ada", 20.0, "Mage", 1000.0), (6, "Di", 10.0, "Mage", 10.0),
        (7, "Hal", 8.0, "Druid", 8.0), (8, "Hea", 5.0, "Druid", 5.0)]


def test_low_damage_is_below_the_best_tank(night):
    """Cy equals the floor and is not listed; who heals more than they hit is no damage dealer."""
    assert [tuple(r) for r in C.tank_floor(night).collect()] == [(1, 0, 25.0, "Tia")]
    assert {r.player for r in C.damage_role_pool(night).collect()} == {"Ada", "Bo", "Cy", "Di"}
    assert _ranked(C.low_damage(night, OPTS, None), "below_floor") == [(1, "Di", 10.0, True), (2, "Ada", 20.0, True)]


def test_low_damage_without_tanks_lists_the_lowest_ten(spark):
    rows = [(f"p{i:02}", "Mage", 1, i, 1, i) for i in range(1, 13)]
    ds = SimpleNamespace(players=_players(spark, [(r[0], "Mage", "dps") for r in rows]),
                         damage=_output(spark, rows, "dps"), healing=_output(spark, [], "hps"))
    assert _ranked(C.low_damage(ds, OPTS, None), "below_floor") == [
        (i, f"p{i:02}", float(i), False) for i in range(1, 11)]


def test_healing_ranks_healers_by_total(night):
    assert [(r.player, r.healing, r.damage) for r in R.inferred_healers(night.damage, night.healing).orderBy(
        "player").collect()] == [("Hal", 400.0, 8.0), ("Hea", 900.0, 5.0)]
    assert _ranked(C.high_healing(night, OPTS, None), "total") == [(1, "Hal", 40.0, 400.0)]
    assert _ranked(C.mean_hps(night, OPTS, None)) == [(1, "Hea", 90.0), (2, "Hal", 40.0), (3, "Di", 1.0)]


def test_everyone_counts_as_healer_if_no_healer_healed(spark, night):
    ds = SimpleNamespace(players=_players(spark, [("Zoe", "Monk", "healer")]), healing=night.healing)
    assert [r[1] for r in _ranked(C.high_healing(ds, OPTS, None))] == ["Hea", "Hal", "Di"]


@pytest.fixture(scope="module")
def wipes(spark):
    deaths = [("r", 1, 1, "Ada", "terminate"), ("r", 1, 2, "Bo", "Fire"), ("r", 1, 3, "Cy", "fire"),
              ("r", 1, 4, "Bo", "Fire"), ("r", 2, 1, "Bo", "Ice"), ("r", 2, 2, "Bo", "Ice"), ("r", 3, 1, "Cy", "Fire")]
    return SimpleNamespace(deaths=_frame(
        spark, deaths, "report_code string, fight_id long, death_order long, player string, ability string"))


def test_deaths(wipes):
    """A death that nobody could help is left out, and those after it keep their numbers."""
    assert C.culpable_deaths(wipes.deaths, OPTS).count() == 6
    assert C.culpable_deaths(wipes.deaths, OPTS.with_(non_culpable_death_abilities=())).count() == 7
    assert _ranked(C.frequent_deaths(wipes, OPTS, None)) == [(1, "Bo", 3.0), (2, "Cy", 2.0)]
    assert _ranked(C.dies_first(wipes, OPTS, None)) == [(1, "Bo", 1.0), (2, "Cy", 1.0)]


def test_causes_of_first_deaths(wipes):
    """Of two deaths each, the cause seen in more pulls comes first; names differ by case."""
    assert _ranked(C.first_death_causes(wipes, OPTS, None), "pulls") == [
        (1, "Fire", 2.0, 2), (2, "Ice", 2.0, 1), (3, "fire", 1.0, 1), (4, "terminate", 1.0, 1)]


def test_least_use_of_defensives_and_consumables(spark):
    names = [f"p{i:02}" for i in range(16)]
    casts = [("p00", "Great Shield Wall", 2.0), ("p00", "SHIELD WALL", 1.0), ("p01", "Shield Wall of Dummies", 9.0),
             ("p02", "Healing Potion", 4.0), ("gone", "Shield Wall", 7.0)]
    patterns = spark.createDataFrame([(1, "exclude", "dummies"), (2, "defensive", "shield wall"),
                                      (3, "consumable", "potion")], "pattern_id long, kind string, pattern string")
    ds = SimpleNamespace(players=_players(spark, [(n, "Mage", None) for n in names]),
                         casts=_frame(spark, casts, "player string, ability_name string, hits double"))
    uses = {r.player: r.uses for r in C.usage_by_player(ds, "defensive", patterns).collect()}
    assert uses == {n: 3.0 if n == "p00" else 0.0 for n in names}
    for check, user in (("defensives", "p00"), ("consumables", "p02")):
        idle = [n for n in names if n != user]
        assert _ranked(C.CHECKS_BY_ID[check].run(ds, OPTS, patterns), "n_zero") == [
            (i, n, 0.0, 15) for i, n in enumerate(idle[:14], 1)]


def test_core_raiders_attend_half_of_the_raid_nights(spark):
    reports = _frame(spark, [(["Ada", "Bo"], True), (["Ada"], True), (["Ada", "Bo"], True), (["Cy"], True), (["Cy"], False)],
                     "present array<string>, is_raid_night boolean")
    core = R.core_raiders(reports, 0.5)
    assert sorted(map(tuple, core.collect())) == [(1, 0, "Ada", 3, 4), (1, 0, "Bo", 2, 4)]
    assert R.core_raiders(reports, 0.0).isEmpty()

    rows = _frame(spark, [("Ada",), ("Cy",)], "player string").union(_frame(spark, [("Zed",)], "player string", guild=2))
    kept = R.core_roster_filter(rows, core).select("guild_id", "player").collect()
    assert sorted(map(tuple, kept)) == [(1, "Ada"), (2, "Zed")]  # guild 2 has no core raiders


def test_class_and_role_of_players(spark):
    roles = R.primary_role(_frame(spark, [("Ada", "dps", 2.0), ("Ada", "healer", 1.0), ("Ada", "healer", 1.0),
                                          ("Bo", "tank", 1.0), ("Bo", "dps", 3.0)], "player string, role string, count double"))
    assert sorted(map(tuple, roles.collect())) == [(1, 0, "Ada", "healer", 2.0), (1, 0, "Bo", "dps", 3.0)]
    seen = _frame(spark, [("Ada", "Mage", 5, "a", 0), ("Ada", "Monk", 4, "b", 9), ("Cy", "Druid", 5, "a", 2),
                          ("Cy", "Rogue", 5, "a", 1)],
                  "player string, player_class string, start_time long, report_code string, actor_pos int")
    assert sorted(map(tuple, R.player_dimension(seen, roles).collect())) == [
        (1, 0, "Ada", "Monk", "healer"), (1, 0, "Cy", "Rogue", None)]
