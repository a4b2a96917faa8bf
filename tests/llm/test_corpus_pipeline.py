"""The whole corpus pipeline on a small folder of made-up documents."""

import random

import corpus_pipeline

from raidlens.session import fresh_dir


def test_whole_pipeline(spark):
    """Shouted texts are labelled bad; 300 copies a text, and 400 repeats the id of 401's near copy with a text of its own."""
    rng = random.Random(4)
    words = [a + b for a in ("tre", "riv", "sto", "hou", "bri", "sma") for b in ("es", "er", "ne", "se", "ght", "ll")]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(402)]
    docs = [(i, t.upper() + "!!" if i % 5 == 1 else t, "en", "web", len(t)) for i, t in enumerate(texts)]
    docs += [(500, texts[300], "en", "web", 0), (400, texts[302] + " once more", "en", "web", 0)]
    folder = fresh_dir(spark, "test-corpus")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 != 1), 0) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    stages, table = {}, spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        table = stage(spark, table, folder)
        stages[name] = {(r.doc_id, r.text) for r in table.collect()}
    assert stages["quality"] == {(i, t) for i, t, *_ in docs if not t.isupper() and "!!" not in t}
    assert len(stages["exact copies"]) == len(stages["quality"]) - 1
    assert stages["exact copies"] - stages["near copies"] <= {(302, texts[302]), (400, texts[302] + " once more")}
    assert len(stages["near copies"]) == len(stages["exact copies"]) - 1 and (400, texts[400]) in stages["near copies"]
    final = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in final.collect()} <= {i for i, _ in stages["near copies"]} and final.count() > 200
