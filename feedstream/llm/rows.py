"""Whole-row helpers shared by the text operators.

Operators carry every input column as one struct, so that a column of the
caller can never clash with a working column, and keep intermediate tables as
Parquet in the shared checkpoint folder, where a lost executor loses nothing.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.session import fresh_dir

ROW = "row__"


def packed(docs: DataFrame) -> DataFrame:
    """One struct column holding the whole input row."""
    return docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias(ROW))


def unpacked(df: DataFrame, *results: str) -> DataFrame:
    """The input's columns again, followed by ``results``; a result replaces an input column of its name."""
    kept = [name for name in df.schema[ROW].dataType.names if name not in results]
    return df.select(*[F.col(ROW)[name].alias(name) for name in kept], *results)


def field(name: str) -> Column:
    return F.col(ROW)[name]


def store(df: DataFrame, label: str) -> str:
    """Write an intermediate table to the shared folder and return its path."""
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Remove a table that ``store`` wrote, once nothing reads it any more."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
