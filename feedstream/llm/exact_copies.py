"""Exact duplicate texts by distributed most-significant-digit radix partitioning.

All texts start in one group. Each round reads the next stretch of characters as
one digit and splits every group by it, until a group has a single member or its
texts have ended. Members of a group agree on every byte read so far, so equality
needs no digest. Digits grow from round to round: the first short one sets most
documents free, and only real or near copies are read to their end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.llm.rows import ROW, ascii_lower, discard, field, packed, store, unpacked

FIRST_DIGIT = 64
DIGIT_GROWTH = 32


def equal_text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every document.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    The row with the largest id stays (null ids last); of rows that repeat that id,
    one stays. A group's size and survivor are aggregated in every task before the
    shuffle, and rows learn their group by a join that adaptive execution splits,
    so a group may hold any share of the table.
    """
    spark = docs.sparkSession
    path = store(packed(docs).withColumn("member", F.monotonically_increasing_id())
                 .withColumn("group", F.lit(0).cast("long")), "radix-rows")
    text = F.coalesce(field(text_col), F.lit(""))
    read, width, finished = 0, FIRST_DIGIT, []
    while True:
        rows = (spark.read.parquet(path)
                .withColumn("digit", ascii_lower(F.substring(text, read + 1, width)))
                .withColumn("ended", F.length(text) <= read + width))
        key = ["group", "digit", "ended"]
        groups = (rows.groupBy(*key)
                  .agg(F.count("*").alias("members"),
                       F.max(F.struct(field(id_col).alias("id"), "member")).alias("last"))
                  .where("members > 1"))
        split = (rows.join(groups, key, "left")
                 .withColumn("open", F.col("members").isNotNull() & ~F.col("ended"))
                 .withColumn("group", F.coalesce("last.member", "member"))
                 .select(ROW, "member", "group", "members", "last", "open"))
        split_path = store(split, "radix-split")
        discard(spark, path)
        done = spark.read.parquet(split_path)
        finished.append(done.where("not open"))
        remaining = done.where("open").select(ROW, "member", "group")
        if remaining.isEmpty():
            break
        path = store(remaining, "radix-rows")
        read, width = read + width, width * DIGIT_GROWTH
    result = (reduce(DataFrame.unionByName, finished)
              .withColumn("keep_id", F.when(F.col("members").isNull(), field(id_col)).otherwise(F.col("last.id")))
              .withColumn("group_size", F.coalesce("members", F.lit(1)))
              .withColumn("kept", F.col("group") == F.col("member")))
    return unpacked(result, "keep_id", "group_size", "kept")


def exact_copy_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the id that stands for its text and a digest of the compared text."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    digest = F.sha2(ascii_lower(F.coalesce("text", F.lit(""))).cast("binary"), 256)
    return equal_text_groups(docs).select("doc_id", "keep_id", "group_size", "kept", digest.alias("text_sha256"))
