"""Prepare a text corpus for training: filter, deduplicate, decontaminate and mix.

Every stage takes the documents that the stage before it kept. Its result is
written as Parquet and read again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.llm.contamination import benchmark_hits
from feedstream.llm.exact_copies import equal_text_groups
from feedstream.llm.mixing import source_mix
from feedstream.llm.near_copies import near_copy_groups
from feedstream.llm.rows import store
from feedstream.llm.toxicity import THRESHOLD, corpus_model, toxicity_scores


READ = ("doc_id", "text", "source")


def _set_aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The documents with neutral names for all columns that no stage reads, and what gives them back as they were.

    So a column of the documents survives when an operator's result has the same name.
    """
    names = {name: name if name in READ else f"column{i}__" for i, name in enumerate(docs.columns)}
    return docs.select(*[F.col(f"`{name}`").alias(new) for name, new in names.items()]), [
        F.col(new).alias(name) for name, new in names.items()]


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the classifier does not call toxic."""
    docs, columns = _set_aside(docs)
    scored = toxicity_scores(docs, corpus_model(spark, docs, tables))
    return scored.where(F.col("score") < THRESHOLD).select(*columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each text."""
    docs, columns = _set_aside(docs)
    return equal_text_groups(docs).where("kept").select(*columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; wordless documents stay."""
    docs, columns = _set_aside(docs)
    return near_copy_groups(docs).where(F.col("component_id").eqNullSafe(F.col("doc_id"))).select(*columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    docs, columns = _set_aside(docs)
    return benchmark_hits(docs, spark.read.parquet(f"{tables}/benchmark.parquet")).where("n_hit = 0").select(*columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document as often as the mix takes it; ``copy`` numbers the repeats from 1 (``copy__`` if that name is taken)."""
    name = "copy__" if "copy" in docs.columns else "copy"
    docs, columns = _set_aside(docs)
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return source_mix(docs).where("copies > 0").select(*columns, copies.alias(name))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The mixed corpus made from the ``documents`` table of the folder ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = spark.read.parquet(store(stage(spark, docs, tables), name.replace(" ", "-")))
    return docs
