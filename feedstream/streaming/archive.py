"""A compact archive of edits by day and channel, kept up to date run by run.

A run takes the newly landed rows as one micro-batch and rewrites only the days and
channels for which they hold new edits. The rewritten parts are first written aside
as a whole and then replace the old ones, so a run that fails at any point can be
repeated: either the archive is still as before, or the parts are ready to be put in
place again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedstream.operators.edits import distinct_seq, valid_edits
from feedstream.schemas import INGEST_COLUMNS
from feedstream.sources.logs import read_log
from feedstream.streaming.tables import _has_data, as_dealt

PARTS = ["day", "channel_key"]


def _remove(spark: SparkSession, path: str) -> None:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def _finished(spark: SparkSession, path: str) -> bool:
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def _updated_parts(spark: SparkSession, edits: DataFrame, out: str) -> DataFrame:
    """All edits, old and new, of the days and channels for which ``edits`` has new ones.

    Copies of an edit have the same time and channel, so the part that it belongs to tells whether it is new.
    """
    if not _has_data(spark, out):
        return edits
    # One row per touched day and channel: as many as there are folders to write.
    touched = edits.select(*PARTS).distinct().collect()
    days, channels = ({row[name] for row in touched} for name in PARTS)
    archived = read_archive(spark, out).where(F.col("day").isin(days) & F.col("channel_key").isin(channels))
    fresh = edits.join(archived.select(*PARTS, "seq"), [*PARTS, "seq"], "left_anti").select(*edits.columns)
    return archived.join(fresh.select(*PARTS).distinct(), PARTS, "left_semi").select(*edits.columns).unionByName(fresh)


def archive_edits(spark: SparkSession, log_path: str, out: str, checkpoint: str, max_files: int | None = None,
                  max_bytes: str | None = None, name: str | None = None) -> StreamingQuery:
    """Bring the archive in ``out`` up to date with what has landed since the last run, and stop.

    Each day (UTC date of receipt) and lower-case channel is one folder with few files; adaptive execution
    gives a large one several. Late rows go to their own day. Without new edits nothing is written there.
    """
    stream = read_log(spark, log_path, streaming=True, max_files=max_files, max_bytes=max_bytes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        aside = f"{checkpoint.rstrip('/')}/parts/batch={batch_id}"
        made_here = not _finished(session, aside)
        if made_here:
            edits = distinct_seq(valid_edits(batch)).select(
                *INGEST_COLUMNS, F.to_date("timestamp").alias("day"), F.lower("channel").alias("channel_key")).persist()
            (_updated_parts(session, edits, out).hint("rebalance", *PARTS).sortWithinPartitions(*PARTS, "seq")
             .write.mode("overwrite").parquet(aside))
            edits.unpersist()
        parts = session.read.parquet(aside)
        if not parts.isEmpty():
            (parts.hint("rebalance", *PARTS).sortWithinPartitions(*PARTS, "seq").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTS).parquet(out))
        if made_here:
            _remove(session, aside)

    writer = stream.writeStream.foreachBatch(as_dealt(handle)).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return (writer.queryName(name) if name else writer).start()


def read_archive(spark: SparkSession, out: str) -> DataFrame:
    """The archived edits with their ``day`` and ``channel_key``; filters on these two read only their folders."""
    types = {"seq": "long", "timestamp": "timestamp", "byteDiff": "int"}
    schema = ", ".join(f"{name} {types.get(name, 'string')}" for name in INGEST_COLUMNS) + ", day date, channel_key string"
    return spark.read.schema(schema).parquet(out) if _has_data(spark, out) else spark.createDataFrame([], schema)


def archive_contents(spark: SparkSession, out: str) -> DataFrame:
    """What the archive holds per day and channel: edits, first and last seq, and their bytes."""
    return (read_archive(spark, out).groupBy("day", F.col("channel_key").alias("channel"))
            .agg(F.count(F.lit(1)).alias("edits"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.sum(F.col("byteDiff").cast("long")).alias("net_bytes")))
