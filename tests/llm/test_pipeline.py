"""The whole pipeline on a few documents made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_pipeline_drops_copies_and_survives_odd_rows(spark, tmp_path):
    draw = random.Random(4)
    words = "the and with from this that river house garden winter people letter because morning quiet".split()

    def prose(n=120):
        return " ".join(draw.choices(words, k=n)) + "."

    copied, passage = prose(), prose(70)
    texts = [copied, copied, copied.replace("river", "lake", 1), passage + " " + prose(), prose() + " " + passage, *(prose() for _ in range(20))]
    rows = [(i, text, "en" if i % 4 else None, "own", len(text), "clash", i) for i, text in enumerate(texts)]
    rows += [(3, rows[3][1], "en", None, 1, None, 9), (None, prose(), "en", None, None, None, None), (50, None, None, None, None, None, None)]
    rows += [(51, "", "en", None, 0, None, None), (52, "### $$$ " * 50, "en", None, 0, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept string, _class int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        assert docs.columns == [c.split()[0] for c in schema.split(", ")], name
    assert docs.filter("lang IS NULL").count() == 0
    left = [r.doc_id for r in docs.collect()]
    assert sorted(left, key=str) == sorted([0, *range(3, 25), None], key=str)
    assert docs.filter(F.col("text").contains(passage[:60])).count() == 1

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(left)
    fullest = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0]
    assert fullest <= 2048
