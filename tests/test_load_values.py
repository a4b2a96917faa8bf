"""Values of loaded tables, boss lists and summaries on made-up reports, worked out by hand."""

import json

import pytest
from small_logs import BOSS, detail, roles, table

from raidlens.functions.abilities import with_kind
from raidlens.operators.selection import latest_night_listing
from raidlens.sources.landed import newest_listing

ACTORS = [(1, "Ada", "Mage"), (2, "Bo", "Monk"), (2, "Cy", "Priest"), (3, "Dee", "")]
OTHER = 3200


def _detail():
    """Three pulls of one boss (wipe, kill, wipe without percentage), one of another, one at a lower difficulty."""
    name, line = detail("r1", [(1, 1000, 5000), (2, 6000, 9000), (3, 9500, 9900)], ACTORS)
    payload = json.loads(line["payload"])
    report = payload["reportData"]["report"]
    report["fights"][1] |= {"kill": True, "fightPercentage": 0.01}
    report["fights"][2] |= {"fightPercentage": None, "kill": None}
    report["fights"] += [{"id": 4, "encounterID": OTHER, "difficulty": 5, "startTime": 20_000, "endTime": 30_000, "friendlyPlayers": [1, 99]},
                         {"id": 5, "name": "Keeper", "encounterID": BOSS, "difficulty": 4, "startTime": 0, "endTime": 99_000}]
    report["masterData"]["abilities"] = [{"gameID": 50, "name": "Healing Potion"}, {"gameID": 50, "name": "Grand Healing Potion"},
                                         {"gameID": 50, "name": "Renamed"}, {"gameID": None, "name": "Healing Potion"}, {"gameID": 51, "name": "Fire"}]
    return name, line | {"payload": json.dumps(payload)}


def _uses(events, ability=50):
    return "event_pages", dict(guild_id=1, report_code="r1", scope_id=0, data_type="Casts", ability_id=ability, hostility="Friendlies",
                               page=1, fetched_at=10.0, payload=json.dumps({"data": [
                                   {"timestamp": t, "type": kind, "sourceID": a, "abilityGameID": ability} for t, kind, a in events]}))


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_kinds_of_abilities(spark):
    patterns = spark.createDataFrame([(1, "consumable", "potion"), (2, "defensive", "shield"), (3, "exclude", "empty")],
                                     "pattern_id long, kind string, pattern string")
    names = spark.createDataFrame([("Mana POTION",), ("Shield Wall",), ("Empty Potion",), ("Fire",)], "n string")
    assert {r.n: r.kind for r in with_kind(names, "n", patterns).collect()} == {
        "Mana POTION": "consumable", "Shield Wall": "defensive", "Empty Potion": None, "Fire": None}
