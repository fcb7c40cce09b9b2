"""The corpus pipeline from made-up documents to packed sequences."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, source string, _id int, _row string, _part int, times int, extra map<string,int>"


def made_up_tables(spark, folder):
    """Good prose, copies of some of it, and junk of symbols, with labels for two thirds of them."""
    draw = np.random.default_rng(8)
    words = [f"{a}{b}" for a in "ba do ki lu me no pa ri su ti".split() for b in "ran sel tip vor wen zul".split()]
    good = [(" ".join(draw.choice(words, 40)) + ".").capitalize() for _ in range(240)]
    junk = [" ".join(f"{w}#$%" for w in draw.choice(words, 40)) for _ in range(120)]
    texts = good + good[:40] + junk + [None, ""]
    rows = [(i, text, f"s{i % 3}" if i % 5 else None, i, "r", 1, 2, {"a": i}) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 280)) for i in range(400) if i % 3]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    return rows


def test_stages_keep_all_columns_and_clean_documents(spark, tmp_path):
    rows = made_up_tables(spark, tmp_path)
    docs, found = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/stage-{name}")
        docs = spark.read.parquet(f"{tmp_path}/stage-{name}")
        found.append(docs.collect())
        assert docs.columns == [c.split(" ")[0] for c in SCHEMA.split(", ")]
        assert all(tuple(r) == rows[r.doc_id] for r in found[-1])
    good, distinct, mixed = ({r.doc_id for r in part if r.text} for part in found)
    assert good == set(range(280))
    assert sorted(rows[i][1] for i in distinct) == sorted({rows[i][1] for i in good})
    assert mixed <= distinct and len(found[2]) > 200
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} >= mixed
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0


def test_empty_table_gives_an_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
