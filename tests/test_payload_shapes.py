"""Shape tolerance of the payload scans, on small payloads made up for the test."""

import json


from raidlens.sources import landed as L


def _table_lines(spark, payloads, data_type="DamageDone"):
    rows = [(1, "R1", 0, data_type, 1.0, None, p) for p in payloads]
    return spark.createDataFrame(
        rows, "guild_id bigint, report_code string, scope_id bigint, data_type string, fetched_at double, "
              "landed_at timestamp, payload string")


def test_entry_wrappers(spark):
    e = [{"name": "A", "total": 1}]
    payloads = [
        json.dumps({"data": {"entries": e}}),
        json.dumps({"data": {"deaths": e}}),
        json.dumps({"entries": e}),
        json.dumps({"deaths": e}),
        json.dumps({"data": e}),
        json.dumps(e),                          # bare top-level list: no rows
        json.dumps({"data": {"entries": None}}),  # null list: no rows
        '{"data": {"entries": [',               # truncated text: no rows
        "null",
    ]
    df = L.table_entries_scan(_table_lines(spark, payloads))
    assert df.count() == 5


def test_repeated_lines_count_once(spark):
    p = json.dumps({"data": {"entries": [{"name": "A", "total": "12.5"}, {"name": "B", "total": "n/a"}]}})
    df = L.table_entries_scan(_table_lines(spark, [p, p]))
    got = {r["name"]: r["total"] for r in df.collect()}
    assert got == {"A": 12.5, "B": None}


def test_death_time_and_ability_fallbacks(spark):
    entries = [
        {"name": "A", "deathTime": None, "timestamp": 5000, "ability": {"name": "X"}},
        {"name": "B", "timestamp": 7000, "ability": {}, "killingBlow": {"name": "Kick"}},
        {"name": "C", "startTime": 9000, "ability": "text"},
        {"name": "D", "deathTime": "n/a"},
    ]
    lines = _table_lines(spark, [json.dumps({"data": {"entries": entries}})], "Deaths")
    rows = L.table_entries(lines).orderBy("pos").collect()
    assert [r["death_time"] for r in rows] == [0.0, 7000.0, 9000.0, 0.0]
    assert [r["death_ability"] for r in rows] == ["X", "Kick", "Unknown", "Unknown"]


def test_role_buckets(spark):
    payloads = [
        json.dumps({"data": {"playerDetails": {"tanks": [{"name": "T", "specs": [{"count": 2}, {"count": "3"}]}],
                                               "healers": [{"name": "H"}], "dps": [{"name": ""}]}}}),
        json.dumps({"playerDetails": {"dps": [{"name": "D", "specs": []}]}}),
        json.dumps({"data": None}),
    ]
    lines = spark.createDataFrame(
        [(1, "R1", 0, 1.0, None, p) for p in payloads],
        "guild_id bigint, report_code string, scope_id bigint, fetched_at double, landed_at timestamp, "
        "payload string")
    got = sorted((r["player"], r["role"], r["count"]) for r in L.role_entries(lines).collect())
    assert got == [("D", "dps", 1.0), ("H", "healer", 1.0), ("T", "tank", 5.0)]
