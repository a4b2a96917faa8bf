"""Overlap clusters, canonical reports and the last raid night, against plain interval arithmetic."""

import random

import pytest

from raidlens.operators import selection as S

PART = ["guild_id", "scope_id", "zone"]


def _reports(spark, rows):
    return spark.createDataFrame(
        [(1, 0, *r) for r in rows],
        "guild_id bigint, scope_id bigint, report_code string, zone string, start_time bigint, end_time bigint, "
        "n_fights bigint, is_raid_night boolean")


@pytest.mark.parametrize("seed", range(3))
def test_random_nights(spark, seed):
    """Reports belong together if every moment between them is covered, ends included."""
    rng = random.Random(seed)
    rows = []
    for i in range(60):
        start = rng.randrange(0, 400)
        rows.append((f"c{i:02}", rng.choice("XY"), start, start + rng.randrange(0, 12), rng.randrange(0, 4), True))
    clusters = {}
    for zone in "XY":
        own = [r for r in rows if r[1] == zone]
        covered = {2 * t + half for r in own for t in range(r[2], r[3] + 1) for half in (0, 1) if t + half / 2 <= r[3]}
        for r in own:
            first = last = 2 * r[2]
            while first - 1 in covered:
                first -= 1
            while last + 1 in covered:
                last += 1
            clusters.setdefault((zone, first // 2, last // 2), []).append(r)
    got = S.overlap_clusters(_reports(spark, rows), PART)
    assert {r.report_code: (r.zone, r.cluster_start, r.cluster_end, r.cluster_size) for r in got.collect()} == {
        r[0]: (*key, len(group)) for key, group in clusters.items() for r in group}
    best = {min(group, key=lambda r: (-r[4], r[2] - r[3], r[0]))[0] for group in clusters.values()}
    assert {r.report_code for r in S.canonical_reports(got, PART).collect()} == best


def test_last_raid_night_takes_one_hop(spark):
    rows = [("old", "X", 0, 5, 1, True), ("raid", "X", 50, 60, 1, True), ("before", "Y", 45, 50, 0, False),
            ("far", "X", 40, 45, 1, True), ("dungeon", "Y", 70, 80, 0, False)]
    assert [tuple(r) for r in S.latest_raid_window(_reports(spark, rows)).collect()] == [(1, 45, 60)]
