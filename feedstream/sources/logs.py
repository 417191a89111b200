"""Readers for landed feed logs and offset commits.

A landed log is Parquet with the fixed envelope ``seq, received_ms, line``:
either one file or a folder of immutable segments that grows as new segments
land. Batch and streaming reads share the schema, so every transform in this
package serves both.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession

from feedstream.operators.edits import evaluated_once
from feedstream.schemas import COMMITS, ENVELOPE


# Looking for copies sorts a task's share of a micro-batch. So much of a log, as stored, takes some 200 MB there.
BYTES_PER_TASK = 32 << 20


def pin_utc(spark: SparkSession) -> None:
    """Session settings that decoding relies on, set whenever a feed is read.

    Feed times are UTC, and day and hour boundaries follow the session time zone. A status may hold a JSON member
    twice; the last one counts.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return os.path.join(folder, f"{name}.parquet")


def _split_single_file(path: str) -> tuple[str, str | None]:
    if path.endswith(".parquet") and os.path.isfile(path):
        return os.path.dirname(path) or ".", os.path.basename(path)
    return path, None


def _landed_shares(spark: SparkSession, path: str) -> int:
    """How many shares of ``BYTES_PER_TASK`` have landed so far."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return math.ceil(files.getContentSummary(folder).getLength() / BYTES_PER_TASK) if files.exists(folder) else 0


def read_log(spark: SparkSession, path: str, streaming: bool = False,
             max_files: int | None = None, max_bytes: str | None = None) -> DataFrame:
    """Read a landed log with the envelope schema, as a batch or as a stream.

    ``max_files`` / ``max_bytes`` bound how much landed input one micro-batch
    takes, so a large backlog drains in steps of bounded size. A stream deals its
    rows out by seq before they are decoded: a micro-batch may be one file that a
    single task reads, and the sinks look for copies by seq next. Without a bound on
    the intake, a large backlog is one micro-batch and is dealt to more tasks.
    """
    pin_utc(spark)
    if not streaming:
        return spark.read.schema(ENVELOPE).parquet(path)
    folder, single = _split_single_file(path)
    reader = spark.readStream.schema(ENVELOPE).format("parquet")
    if single is not None:
        reader = reader.option("pathGlobFilter", single)
    if max_files is not None:
        if max_files < 1:
            raise ValueError("max_files must be at least 1")
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes))
    shares = _landed_shares(spark, path) if max_files is None and max_bytes is None else 0
    dealt = [shares] if shares > int(spark.conf.get("spark.sql.shuffle.partitions")) else []
    return evaluated_once(reader.load(folder).repartition(*dealt, "seq"), ("seq",))


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    pin_utc(spark)
    return spark.read.parquet(path).select(*[f.name for f in COMMITS.fields])
