"""Queries over the smallest landed tables: shapes, keys and cross-query invariants."""

import pytest
from pyspark.sql import functions as F

from raidlens.plans import queries as Q


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def _unique(df, keys):
    return df.count() == df.select(*keys).distinct().count()


def test_death_order_has_no_gaps_before_filters(spark, folder):
    d = Q.death_order(spark, folder)
    g = d.groupBy("guild_id", "report_code", "fight_id").agg(F.count("*").alias("n"), F.max("death_order").alias("m"))
    assert g.filter(F.col("n") != F.col("m")).count() == 0


@pytest.mark.parametrize("name,k", [("dies_first", 10), ("frequent_deaths", 12), ("high_damage", 10),
                                    ("defensives", 14), ("consumables", 14)])
def test_check_ranks_are_dense_and_bounded(spark, folder, name, k):
    df = getattr(Q, name)(spark, folder)
    g = df.groupBy("guild_id").agg(F.count("*").alias("n"), F.max("rank").alias("m"))
    assert g.filter((F.col("n") != F.col("m")) | (F.col("m") > k)).count() == 0


def test_analyze_has_one_header_per_guild_and_check(spark, folder):
    h = Q.analyze(spark, folder)
    assert _unique(h, ["guild_id", "check_id"])
    guilds = h.select("guild_id").distinct().count()
    assert h.count() == 7 * guilds


def test_dies_first_matches_brute_force(spark, folder):
    landed, ds = Q._dataset(spark, folder, Q.DEFAULT, 0)
    deaths = ds.deaths.filter((F.col("death_order") == 1) & (F.lower("ability") != "terminate")).collect()
    counts = {}
    for r in deaths:
        counts[(r["guild_id"], r["player"])] = counts.get((r["guild_id"], r["player"]), 0) + 1
    expect = {}
    for (g, p), n in counts.items():
        expect.setdefault(g, []).append((-n, p))
    expect = {g: [(p, -n) for n, p in sorted(v)[:10]] for g, v in expect.items()}
    got = {}
    for r in Q.dies_first(spark, folder).orderBy("guild_id", "rank").collect():
        got.setdefault(r["guild_id"], []).append((r["player"], r["value"]))
    assert got == expect


def test_boss_export_holds_the_boss_rows_of_the_full_export(spark, folder):
    keys = ["guild_id", "encounter_id", "check_id", "rank", "subject", "value", "display"]
    bosses = Q.boss_findings_rows(spark, folder)
    full = Q.finding_rows_export(spark, folder).filter("scope_id <> 0").withColumnRenamed("scope_id", "encounter_id")
    rows = sorted(map(tuple, bosses.select(keys).collect()))
    assert rows and rows == sorted(map(tuple, full.select(keys).collect()))
    assert bosses.groupBy("guild_id", "encounter_id").agg(F.count_distinct("boss").alias("n")).filter("n <> 1").isEmpty()
