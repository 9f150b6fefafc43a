"""The whole corpus job on small tables: what it returns leaves nothing to do for any of its steps."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cinebias.llm import decontaminate, line_dedup, simhash
from cinebias.llm.scratch import written


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_result_is_clean(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    out = corpus_pipeline.run(spark, base)
    assert out.columns == ["doc_id", "n_tokens", "ids", "text"]
    assert 0 < out.count() < docs.count()
    assert out.select("doc_id").subtract(docs.select("doc_id")).isEmpty()
    assert out.where(F.octet_length("ids") != 4 * F.col("n_tokens")).isEmpty()
    assert decontaminate.contaminated(out, spark.read.parquet(f"{base}/benchmark.parquet")).isEmpty()
    assert simhash.keep_one_per_group(out.select("doc_id", "text")).count() == out.count()
    again = line_dedup.drop_repeated_lines(out.select("doc_id", "text"))
    assert again.exceptAll(out.select("doc_id", "text")).isEmpty()


def test_steps_keep_the_columns_of_documents(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet").withColumn("score", F.lit("x"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = written(stage(spark, docs, base), "step")
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count(), name
        docs = kept
