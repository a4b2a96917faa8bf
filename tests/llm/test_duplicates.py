"""Exact and near duplicates, components and fingerprints on small made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from raidlens.llm.components import connected_components
from raidlens.llm.exact_dedup import drop_exact_copies, exact_groups
from raidlens.llm.fingerprints import fingerprint_documents, likeness, order_min_hash
from raidlens.llm.near_dedup import drop_near_copies, near_groups

SCHEMA = "doc_id long, text string, component string, id int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "clash", 0) for i, t in rows], SCHEMA)


def test_exact_groups(spark):
    docs = table(spark, [(1, "a b"), (2, "ab"), (3, "a  b"), (4, "A b"), (5, None), (6, ""), (7, "\n"), (8, "a b"), (9, "ba")])
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_groups(docs).collect()}
    assert got == {1: (3, 3, False), 2: (3, 3, False), 3: (3, 3, True), 4: (4, 1, True), 5: (7, 3, False),
                   6: (7, 3, False), 7: (7, 3, True), 8: (8, 1, True), 9: (9, 1, True)}
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {3, 4, 7, 8, 9}
    assert exact_groups(docs.limit(0)).count() == 0


def test_exact_groups_with_repeated_and_missing_ids(spark):
    docs = table(spark, [(1, "x"), (1, "x"), (None, "x"), (None, "only")])
    got = exact_groups(docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in got) == [
        ("1", "1", 3, True), ("1", "1", 3, True), ("None", "1", 3, False), ("None", "None", 1, True)]


@pytest.fixture(scope="module")
def near_rows():
    """Families of edited copies around a base text, among unrelated texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    rows = []
    for size in (1, 2, 5, 300):
        base = [word() for _ in range(150)]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += [None, "", "Two Words", "two\twords", "one two three four five", rows[3].upper()]
    return [(i + 10, t) for i, t in enumerate(rng.sample(rows, len(rows)))]


def brute_force(rows, percent):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            if label[a] != label[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if v == high else v for i, v in label.items()}
    return {i: (len(sets[i]), label[i], label[i] == i) for i in ids}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_groups_equal_all_pairs(spark, near_rows, percent):
    got = near_groups(table(spark, near_rows), percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute_force(near_rows, percent)


def test_near_groups_odd_rows(spark):
    docs = table(spark, [(None, "a b c"), (2, "a b c"), (2, "a b c"), (3, "A B C"), (None, None)])
    got = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in near_groups(docs).collect() if r.doc_id)
    assert got == [("2", "2", True), ("2", "2", True), ("3", "2", False)]
    left = drop_near_copies(docs)
    assert left.columns == docs.columns and left.count() == 4
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (301, 300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 300: 300, 301: 300}


def test_fingerprints_feel_edits_order_and_repeats(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    text = " ".join(words)
    others = {"same": text, "edited": " ".join(words[:300] + words[:100]), "moved": " ".join(words[200:] + words[:200]),
              "unlike": " ".join(rng.sample(words, 400)), "short": "a", "none": None}
    pairs = spark.createDataFrame([(k, text, v) for k, v in others.items()], "name string, a string, b string")
    near = {r[0]: r[1] for r in pairs.select("name", likeness(order_min_hash(F.col("a")), order_min_hash(F.col("b")))).collect()}
    assert near["same"] == 1 and 0.4 < near["edited"] < 1 and near["moved"] < 0.9
    assert near["unlike"] == near["short"] == near["none"] == 0
    prints = fingerprint_documents(table(spark, [(1, None), (2, ""), (3, "b b b b b"), (4, "b b b b"), (None, "b b b b")]))
    got = [r.fingerprint for r in prints.collect()]
    assert got[0] == got[1] != got[2] != got[3] == got[4]


def test_another_text_under_a_repeated_id_stays(spark):
    docs = spark.createDataFrame([(1, "same text", "x"), (5, "sametext", "y"), (5, "other", "z"), (None, "other", "w")],
                                 "doc_id long, text string, digest string")
    assert sorted(r.digest for r in drop_exact_copies(docs).collect()) == ["w", "x", "z"]
