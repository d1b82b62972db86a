import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_on_odd_rows(spark, tmp_path):
    rng = random.Random(1)
    words = [f"w{k}" for k in range(300)]
    text = lambda: " ".join(rng.choices(words, k=60)) + "."
    copied = text()
    rows = [(k, text(), f"s{k % 3}") for k in range(60)] + [(k, copied, "s1") for k in range(60, 80)]
    rows += [(80, None, None), (81, "", "s1"), (None, text(), "s2"), (5, rows[5][1], "s2"), (82, copied + " password=made-up-1234", "s0")]
    docs = spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], "doc_id long, text string, lang string, source string, n_chars long")
    labels = docs.where("doc_id is not null").select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).distinct()
    folder = str(tmp_path)
    labels.write.parquet(f"{folder}/labels.parquet")
    for place, (_, stage) in enumerate(corpus_pipeline.STAGES):
        found = stage(spark, docs, folder)
        path = f"{folder}/{place}"
        found.write.parquet(path)
        if place < 4:
            assert found.columns == docs.columns
        docs = spark.read.parquet(path)
        if place == 1:
            assert docs.where(F.col("text").startswith(copied)).count() == 1 and docs.where("doc_id = 5").count() == 1
        if place == 2:
            assert docs.where("text like '%made-up%'").isEmpty()
    assert docs.where("n_tokens > 0").count() > 50
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).isEmpty()


def test_texts_with_the_same_id_are_documents_of_their_own(spark):
    rows = [(1, "one two three four five six"), (1, "a quite different text with the same id"), (1, "one two three four five six"),
            (2, "a quite different text with the same id"), (3, "alone"), (None, "alone"), (1, None)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[1], *rows[4:]], key=str)
