"""Comparisons between guilds on made-up pulls, against plain readings of the same rows."""

import random
from statistics import median
from types import SimpleNamespace

from raidlens.options import Options
from raidlens.plans import comparison as C

KEY = "guild_id long, report_code string, fetched_at double, scope_id long, "
FIGHTS = KEY + ("encounter_id long, fight_pos int, fight_id long, start_ms long, end_ms long, kill boolean, "
                "fight_percentage double, friendly_players array<long>")


def _season(spark, seed, guilds=9):
    """Pulls as (guild, boss, night, number, kill, percentage) and their dataset."""
    rng, pulls, fights, reports = random.Random(seed), [], [], []
    for g in range(guilds):
        for boss in (7, 8):
            for night in range(rng.randint(1, 4)):
                key = (g, f"r{night}", 1.0, boss)
                reports.append((*key, night * 1000, "Spire" if (g + boss) % 3 else "Keep"))
                for i in range(rng.randint(1, 6)):
                    kill, pct = rng.random() < 0.12, rng.choice([None, 10.0, 20.0, 20.0, 35.5, 50.0, 80.0])
                    pulls.append((g, boss, night, i, kill, pct))
                    fights.append((*key, boss, i, i + 1, i * 10, i * 10 + 5, kill, pct, []))
    return pulls, SimpleNamespace(fights=spark.createDataFrame(fights, FIGHTS),
                                  reports=spark.createDataFrame(reports, KEY + "start_time long, zone string"))


def _histories(pulls):
    out = {}
    for g, boss, night, _, kill, pct in pulls:
        out.setdefault((g, boss), []).append((night, kill, None if kill else pct))
    return out


def test_forecast_equals_pairing_all_guilds(spark):
    for seed in (1, 2):
        pulls, ds = _season(spark, seed)
        histories, want = _histories(pulls), []
        killed = {k: next((i for i, p in enumerate(h) if p[1]), None) for k, h in histories.items()}
        for (g, boss), history in histories.items():
            for number, night in enumerate(sorted({p[0] for p in history}), 1):
                so_far = [p for p in history if p[0] <= night]
                if any(p[1] for p in so_far):
                    continue
                best = min((p[2] for p in so_far if p[2] is not None), default=None)
                since, left = None, []
                if best is not None:
                    since = len(so_far) - 1 - next(i for i, p in enumerate(so_far) if p[2] == best)
                    for (other, b), theirs in histories.items():
                        if other != g and b == boss and killed[other, b] is not None:
                            far = [i for i, p in enumerate(theirs[: killed[other, b]]) if p[2] is not None and p[2] <= best]
                            if far and killed[other, b] - far[0] > since:
                                left.append(killed[other, b] - far[0] - since)
                own = killed[g, boss]
                want.append((g, boss, number, len(so_far), best, since, len(left), median(left) if left else None,
                             None if own is None else own - len(so_far) + 1))
        assert sorted(map(tuple, C.kill_forecast(ds).collect())) == sorted(want)


def test_ranking_equals_plain_sorting(spark):
    pulls, ds = _season(spark, 3)
    first, votes, n = {}, {}, {}
    for g, boss, night, i, kill, _ in pulls:
        votes.setdefault(boss, []).append("Spire" if (g + boss) % 3 else "Keep")
        n[g, boss] = n.get((g, boss), 0) + 1
        if kill:
            first[g, boss] = min(first.get((g, boss), 1e9), night * 1000 + i * 10 + 5)
    zone = {b: min(set(v), key=lambda z: (-v.count(z), z)) for b, v in votes.items()}
    rows = []
    for z in set(zone.values()):
        for g in {g for g, b in n if zone[b] == z}:
            mine = {b: t for (h, b), t in first.items() if h == g and zone[b] == z}
            firsts = sum(t == min(x for (_, c), x in first.items() if c == b) for b, t in mine.items())
            rows.append((z, g, sum(c for (h, b), c in n.items() if h == g and zone[b] == z), len(mine),
                         max(mine.values(), default=None), firsts))
    want = [(r[0], r[1], 1 + sum((-s[3], s[4] or 0) < (-r[3], r[4] or 0) for s in rows if s[0] == r[0]), *r[2:]) for r in rows]
    assert sorted(map(tuple, C.guild_progress_ranking(ds).collect())) == sorted(want)


def test_deaths_without_consumable(spark):
    deaths = [("a", 1, "Ada", 500.0, 1, "Fire"), ("a", 1, "Bo", 600.0, 2, "Fire"), ("a", 1, "Cy", 700.0, 3, "Terminate"),
              ("a", 2, "Ada", 900.0, 1, "Ice"), ("a", 2, "Bo", 950.0, 4, "Ice")]
    ds = SimpleNamespace(deaths=spark.createDataFrame(
        [(1, d[0], 1.0, 0, *d[1:]) for d in deaths], KEY + "fight_id long, player string, ts double, death_order long, ability string"))
    uses = spark.createDataFrame([(1, "a", 1.0, 1, "Ada", 500), (1, "a", 1.0, 1, "Ada", 800), (1, "a", 1.0, 1, "Bo", 601)],
                                 "guild_id long, report_code string, fetched_at double, fight_id long, player string, ts long")
    assert sorted(map(tuple, C.deaths_without_consumable(ds, uses, Options()).collect())) == [
        (1, "Ada", 2, 1, 0.5), (1, "Bo", 1, 1, 1.0)]


def test_composition(spark):
    """Ada heals in report b only, Cy is a tank in other reports of the boss, and actor 9 is unknown."""
    fights = [(1, "a", 1.0, 7, 7, 0, 1, 0, 5, False, 40.0, [1, 2, 3, 9]), (1, "a", 1.0, 7, 7, 1, 2, 6, 9, False, 20.0, [1, 2, 3]),
              (1, "b", 1.0, 7, 7, 0, 1, 0, 5, True, 0.0, [1, 2, 3]), (2, "c", 1.0, 7, 7, 0, 1, 0, 5, False, None, [])]
    rows = [("a", "Ada", "tank", 2.0), ("a", "Ada", "healer", 1.0), ("a", "Bo", "healer", 1.0), ("b", "Ada", "healer", 1.0),
            ("b", "Bo", "healer", 1.0), ("b", "Bo", "dps", 1.0)]
    actors = [(i, i, name, "Mage") for i, name in enumerate(("Ada", "Bo", "Cy"), 1)]
    ds = SimpleNamespace(fights=spark.createDataFrame(fights, FIGHTS), roles=spark.createDataFrame(
        [(1, 7, "Cy", "tank"), (1, 7, "Ada", "dps")], "guild_id long, scope_id long, player string, role string"))
    ctx = spark.createDataFrame([(g, r, 1.0, actors) for g, r in ((1, "a"), (1, "b"), (2, "c"))],
                                "guild_id long, report_code string, fetched_at double, "
                                "actor_list array<struct<pos int, id long, name string, cls string>>")
    role_rows = spark.createDataFrame([(1, r[0], 1.0, 7, *r[1:]) for r in rows], KEY + "player string, role string, count double")
    assert sorted(map(tuple, C.raid_composition_outcomes(ds, role_rows, ctx).collect())) == [
        (7, 0, 0, 1, 1, 0, 0.0, None), (7, 1, 2, 1, 1, 1, 1.0, None), (7, 2, 1, 1, 2, 0, 0.0, 30.0)]
