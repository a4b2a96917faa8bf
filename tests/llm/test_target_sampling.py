"""Drawing documents towards target texts against a plain reading of every run of words."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from raidlens.llm.target_sampling import BUCKETS, draw_like_target

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def runs(text):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) % BUCKETS for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain(docs, target, percent, min_words):
    found = {i: runs(text) for i, text in docs}
    raw, wanted = Counter(), Counter()
    for _, buckets in found.values():
        raw.update(buckets)
    for text in target:
        wanted.update(runs(text)[1])
    total, goal = raw.total() + BUCKETS, wanted.total() + BUCKETS
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * total / ((raw[b] + 1) * goal))) for b in range(BUCKETS)]
    rows = {}
    for i, (_, buckets) in found.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        rows[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    enough = sorted((i for i in rows if found[i][0] >= min_words), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(enough[: len(enough) * percent // 100], 1):
        rows[i][3] = rank
    return rows


def test_draw_equals_plain_reading(spark):
    rng = random.Random(5)
    words = ["the", "The", "a1", "Éa", "ß", "x" * 70, "né\u0085e", "of", "tree", "日本", "stone"]
    lines = [" ".join(rng.choices(words, k=rng.randint(0, 6))) for _ in range(40)] + ["", "!?", "one"]
    docs = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 12)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "\n\n"), (303, "the same of tree\t" * 40_000), (304, docs[0][1]), (305, "a\x01b\x02c\0d")]
    target = [lines[1] + "\n" + lines[2], "tree of stone", None]
    got = draw_like_target(spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, weight string"),
                           spark.createDataFrame([(t,) for t in target], "text string"), percent=10)
    assert {r[0]: list(r[1:]) for r in got.collect()} == plain(docs, target, 10, 20)


def test_tables_without_rows(spark):
    docs = spark.createDataFrame([(1, "a b " * 20), (None, "a")], "doc_id long, text string")
    assert draw_like_target(docs.limit(0), docs).count() == 0
    rows = {r.doc_id: r["rank"] for r in draw_like_target(docs, docs.limit(0), percent=100).collect()}
    assert rows == {1: 1, None: None}
