"""Display text and ability classification."""

from pyspark.sql import functions as F

from raidlens.functions.abilities import with_kind
from raidlens.functions.formatting import compact_number


def test_compact_number_rounds_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(2.5,), (999.5,), (1125.0,), (2675.0,), (999999.0,), (3.0e9,)], "v double")
    got = [r[0] for r in df.select(compact_number(F.col("v"))).collect()]
    assert got == ["2", "1000", "1.12K", "2.67K", "1000.00K", "3.00B"]


def test_classification_exclusions_first(spark):
    # Patterns and names made up for the test.
    pats = spark.createDataFrame(
        [(1, "exclude", "create"), (2, "consumable", "healing tonic"), (3, "defensive", "bulwark")],
        "pattern_id bigint, kind string, pattern string")
    names = spark.createDataFrame([("Healing Tonic",), ("Create Healing Tonic",), ("Iron Bulwark",),
                                   ("Fireball",), (None,)], "ability_name string")
    got = {r["ability_name"]: r["kind"] for r in with_kind(names, "ability_name", pats).collect()}
    assert got == {"Healing Tonic": "consumable", "Create Healing Tonic": None, "Iron Bulwark": "defensive",
                   "Fireball": None, None: None}
