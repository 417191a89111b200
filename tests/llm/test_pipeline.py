"""The corpus pipeline keeps clean documents once and drops the rest."""

from pyspark.sql import functions as F

import corpus_pipeline
from feedstream.llm.near_copies import near_copy_groups
from tests.llm import brute


def test_pipeline(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = kept.count()
        kept = spark.createDataFrame(stage(spark, kept, sf001).collect(), docs.schema)
        assert 0 < kept.count() <= before, name
    texts = [brute.lowered(r.text) for r in kept.collect()]
    assert len(texts) == len(set(texts))
    assert near_copy_groups(kept).where("component_id != doc_id").count() == 0
    mixed = corpus_pipeline.run(spark, sf001)
    assert mixed.columns == [*docs.columns, "copy"]
    assert mixed.join(kept, "doc_id", "left_anti").count() == 0 and mixed.where("copy > 2").count() == 0


def test_stages_keep_columns_with_clashing_names(spark, sf001):
    names = ["score", "group_size", "kept", "keep_id", "component_id", "n_hit", "items", "size", "copies", "target", "copy", "a.b"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(150)
    for i, name in enumerate(names):
        docs = docs.withColumn(name, F.concat(F.col("doc_id").cast("string"), F.lit(f"-{i}")))
    for _, stage in corpus_pipeline.STAGES:
        rows = stage(spark, docs, sf001).collect()
        assert rows
        assert all(row[name] == f"{row.doc_id}-{i}" for row in rows for i, name in enumerate(names))
