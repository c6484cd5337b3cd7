"""The whole pipeline on the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm.queries import document_quality


def test_stages_keep_the_columns_and_place_every_piece(spark, data_dir):
    folder = str(data_dir / "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES, 1):
        after = stage(spark, docs, folder)
        if number < len(corpus_pipeline.STAGES):
            assert after.columns == columns
            after = after.persist()
            assert 0 < after.count() <= docs.count()
        docs = after
    assert docs.groupBy("sequence_id").agg({"length": "sum"}).filter("`sum(length)` > 2048").count() == 0


def test_quality_also_depends_on_the_length_column(spark, tmp_path):
    # Made-up documents that differ in their length column only.
    good = F.col("doc_id") % 2
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"))
    docs.withColumn("n_chars", good * 1_000_000).write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", good.cast("int").alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    scores = document_quality(spark, str(tmp_path)).groupBy(good.alias("good")).agg(F.min("score"), F.max("score")).sort("good")
    short, long = scores.collect()
    assert short[2] < 0.5 < long[1]
    kept = corpus_pipeline.good_quality(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    assert {r.n_chars for r in kept.select("n_chars").distinct().collect()} == {1_000_000}
