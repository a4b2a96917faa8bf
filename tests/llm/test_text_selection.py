"""Quality, toxicity, mixing and sharding on small made-up tables."""

import os
import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from raidlens.llm.mixing import mix_sources
from raidlens.llm.quality import keep_good, kth_largest, resample
from raidlens.llm.sharding import pack_shards
from raidlens.llm.toxicity import NearestExamples, score_toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Plain sentences; each fifth is shouted, each seventh holds an insult. Ids from 400 have no label."""
    rng, rows, labels = random.Random(2), [], []
    for i in range(600):
        words = rng.choices("the of and tree house river walks under bright stone over small".split(), k=rng.randint(30, 60))
        if i % 7 == 0:
            words[3:3] = rng.choices(["idiot", "idiots,", "scum"], k=2)
        text = " ".join(words)
        rows.append((i, " ".join(w.upper() + "!!" for w in words) if i % 5 == 0 else text, "clash"))
        if i < 400:
            labels.append((i, int(i % 5 != 0), int(i % 7 == 0)))
    return (spark.createDataFrame(rows + [(600, None, "clash"), (601, "", "clash")], "doc_id long, text string, good string"),
            spark.createDataFrame(labels + [(601, None, None)], "doc_id long, quality int, toxic int"))


def test_resampling_rejects_unseen_bad_texts(labelled):
    docs, labels = labelled
    kept = {r.doc_id: r.kept for r in resample(docs, labels).collect()}
    assert len(kept) == 602 and kept[600] and kept[601]
    assert all(kept[i] == (i % 5 != 0) for i in range(400, 600))
    assert resample(docs, labels.limit(0)).filter("kept").count() == 602
    assert resample(docs.limit(0), labels).count() == 0


def test_kth_largest(spark):
    values = [1.0, 5.0, 5.0, -3.0, 2.5, 5.0, 1e9, 0.0]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    assert [kth_largest(rows, "v", k + 1) for k in range(len(values))] == sorted(values, reverse=True)


def test_toxicity_of_unseen_texts(labelled):
    docs, labels = labelled
    got = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    assert len(got) == 602
    assert all((got[i].score >= 0.5) == (i % 7 == 0) for i in range(400, 600))
    assert got[600].score == got[601].score < 0.5 and got[600].neighbours == []
    assert any(w.startswith(("idiot", "scum")) for w in got[406].evidence)
    assert score_toxicity(docs, labels.limit(0)).filter("score between 0 and 1").count() == 602


def test_search_equals_all_cosines():
    rng = random.Random(4)
    words = [f"word{i}x" for i in range(60)] + [f"{i}rare" for i in range(3000)]
    texts = [" ".join(rng.choices(words[: 40 if i % 3 else 60], k=12) + rng.choices(words, k=8)) for i in range(500)]
    model = NearestExamples(list(range(500)), texts, [int(i % 3 == 0) for i in range(500)])
    assert model.known > len(model.matrix)  # so that some features are met through postings
    every = np.zeros((500, model.known))
    for row, text in enumerate(texts):
        f, w = model.vector(*model.count(text))
        every[row, f] = w
    assert np.allclose(np.linalg.norm(every, axis=1), 1)
    for _ in range(50):
        f = np.array(sorted(rng.sample(range(model.known), 30)))
        w = np.array([rng.random() for _ in f])
        [(near, _, rows)] = model.search([(f, w)])
        cosines = every[:, f] @ w
        assert len(near) == min(9, np.count_nonzero(cosines))
        assert np.allclose(near, np.sort(cosines)[::-1][: len(near)], atol=1e-6)
        assert np.allclose(near, cosines[rows], atol=1e-6)


def test_examples_with_rare_words_are_found_and_whole_texts_compared():
    """Made-up texts: one toxic example shares no word with others, and a long clean text holds one insult."""
    rng = random.Random(5)
    plain = [f"{a}{b}" for a in "bcdfgh" for b in ("all", "ook", "ine", "ust", "and", "ore")]
    texts = [" ".join(rng.choices(plain, k=30) + ["scum"] * (i % 5 == 0)) for i in range(200)]
    model = NearestExamples(list(range(201)), [*texts, "vile wretched maggot"], [int(i % 5 == 0) for i in range(201)])
    [(score, neighbours, _)] = model.score(["vile wretched maggot"])
    assert neighbours == [200] and score >= 0.5
    [(near, _, _)] = model.search([model.vector(*model.count(" ".join(f"{i}th" for i in range(5000)) + " scum"))])
    assert 0 < near[0] < 0.9


def test_mixing_meets_target_weights(spark):
    rows = [(i, None if i % 10 == 0 else "small" if i % 10 == 1 else "large", i) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, copies long")
    mixed = mix_sources(docs, {"small": 0.5, "large": 0.3, None: 0.2}, total=200_000)
    assert mixed.columns == docs.columns
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    for source, share in (("small", 0.5), ("large", 0.3), (None, 0.2)):
        assert abs(counts[source] / 200_000 - share) < 0.01
    copies = [r["count"] for r in mixed.filter("source = 'small'").groupBy("doc_id").count().collect()]
    assert abs(np.var(copies) / np.mean(copies) - 1) < 0.15  # as in a Poisson distribution
    order = [r.doc_id for r in mixed.limit(2000).collect()]
    assert abs(np.corrcoef(order[1:], order[:-1])[0, 1]) < 0.1
    assert mix_sources(docs, {"absent": 1.0}).count() == 0 and mix_sources(docs.limit(0)).count() == 0


def test_shards_are_balanced_and_keep_groups(spark):
    """One text is larger than a shard, one fills a tenth of it, and the others come once or in pairs."""
    rng = random.Random(6)
    words = "tree river walks under bright stone over small house".split()
    rows = [(i, "same text of stone" if i % 3 == 0 else " ".join(rng.choices(words, k=rng.randint(0, 50))) + str(i // 2 * 2), i)
            for i in range(3000)]
    rows += [(3000 + i, "a tenth of a shard", 0) for i in range(40)] + [(4000, None, 0), (4000, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    vocabulary = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    got = pack_shards(docs, vocabulary, 8).toPandas()
    assert len(got) == len(rows)
    for _, shard in got.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    for measure in ("size", "tokens"):
        sums = got.groupby("shard")[measure].sum()
        assert len(sums) == 8 and sums.max() < 1.05 * sums.mean()
    spread = got.groupby("text_crc32")["shard"].nunique()
    assert spread.pop(crc32(b"same text of stone")) > 1 and set(spread) == {1}
    one = got[got["text_crc32"] == crc32(b"a tenth of a shard")]
    assert len(one) == 40 and set(one["tokens"]) == {5}
    assert pack_shards(docs.limit(0), vocabulary, 8).count() == 0


def test_other_texts_under_a_repeated_id_stay(labelled):
    docs, labels = labelled
    twice = docs.filter("doc_id between 400 and 409").withColumn("doc_id", F.floor(F.col("doc_id") / 10) * 10)
    kept = keep_good(docs.filter("doc_id < 400").unionByName(twice), labels).filter("doc_id >= 400")
    assert kept.columns == docs.columns
    assert {r.text for r in kept.collect()} == {r.text for r in twice.collect() if not r.text.isupper()}
