"""Small landed tables for tests. All reports, players and payloads here are made up."""

import json

TYPES = {"guild_id": "bigint", "report_code": "string", "scope_id": "bigint", "data_type": "string",
         "ability_id": "bigint", "hostility": "string", "page": "bigint", "fetched_at": "double",
         "landed_at": "timestamp", "payload": "string"}
BOSS = 3183


def listing(*reports, guild=1, at=10.0):
    """Reports are (code, start, end) or (code, start, end, zone name)."""
    data = [{"code": r[0], "title": f"Night {r[0]}", "startTime": r[1], "endTime": r[2],
             "zone": {"id": 46, "name": r[3] if len(r) > 3 else "Tower"}} for r in reports]
    return "log_listing", dict(guild_id=guild, page=1, fetched_at=at,
                               payload=json.dumps({"reportData": {"reports": {"data": data}}}))


def detail(code, fights, actors, guild=1, at=10.0):
    """Fights are (id, start, end); actors are (id, name, class)."""
    report = {"title": None, "startTime": 0, "endTime": 1, "fights": [
        {"id": i, "name": "Keeper", "encounterID": BOSS, "difficulty": 5, "kill": False, "startTime": s,
         "endTime": e, "fightPercentage": 50.0, "friendlyPlayers": [a[0] for a in actors]} for i, s, e in fights],
        "masterData": {"actors": [{"id": i, "name": n, "subType": c} for i, n, c in actors], "abilities": []}}
    return "log_detail", dict(guild_id=guild, report_code=code, fetched_at=at,
                              payload=json.dumps({"reportData": {"report": report}}))


def table(code, data_type, entries, scope=0, guild=1, at=10.0):
    return "log_tables", dict(guild_id=guild, report_code=code, scope_id=scope, data_type=data_type, fetched_at=at,
                              payload=json.dumps({"data": {"entries": entries}}))


def roles(code, scope=0, guild=1, at=10.0, **buckets):
    """Buckets name players: tanks=["Ada"]."""
    payload = {k: [{"name": n, "specs": [{"spec": "x", "count": 1}]} for n in names] for k, names in buckets.items()}
    return "log_roles", dict(guild_id=guild, report_code=code, scope_id=scope, fetched_at=at, payload=json.dumps(payload))


def hits(code, events, guild=1, at=10.0):
    """Tracked damage as (time, actor id, amount)."""
    data = [{"timestamp": t, "type": "damage", "targetID": a, "abilityGameID": 1254076, "amount": n} for t, a, n in events]
    return "event_pages", dict(guild_id=guild, report_code=code, scope_id=BOSS, data_type="DamageTaken",
                               ability_id=1254076, hostility="Friendlies", page=1, fetched_at=at,
                               payload=json.dumps({"data": data, "nextPageTimestamp": None}))
