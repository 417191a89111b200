"""Streaming jobs over landed feed logs.

Every job reads a log folder as a file stream (new segments are picked up as
they land), decodes it with the same stateless operators as the batch jobs,
and delivers through ``foreachBatch`` into exactly-once keyed tables (see
``streaming.tables``). Offsets of the file source and the written tables both
live under the job's checkpoint folder, so a stopped job resumes where it left
off, and a retried micro-batch rewrites exactly its own output.

Jobs return the ``StreamingQuery``; with ``available_now=True`` they consume
what has landed and stop, which is how an incremental batch-style run works.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from feedstream.operators.edits import DEFAULT_CHANNEL, decoded_edits, valid_edits, with_flags
from feedstream.operators.log_actions import log_actions
from feedstream.operators.ordered import dense_numbering
from feedstream.operators.tweets import classify_lines, statuses
from feedstream.schemas import (
    EDIT_COLUMNS,
    EDIT_SCHEMA,
    EXTENDED_EDIT_COLUMNS,
    INGEST_COLUMNS,
    LOG_ACTION_COLUMNS,
    LOG_ACTION_SCHEMA,
    TWEET_COLUMNS,
)
from feedstream.sources.logs import read_log
from feedstream.streaming.tables import (
    append_new_keys,
    as_dealt,
    numbered_folders,
    overwrite_batch,
    read_table,
)


@dataclass
class BatchReport:
    """What each micro-batch of a job delivered, keyed by batch id (retries overwrite)."""
    rows: dict[int, int] = field(default_factory=dict)
    metrics: dict[int, dict] = field(default_factory=dict)
    finished: bool = True  # whether a run of limited time consumed all that had landed

    def total(self) -> int:
        return sum(self.rows.values())


def _start(stream: DataFrame, handler, checkpoint: str, name: str | None,
           available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(as_dealt(handler)).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an available-now query to consume what has landed, then make sure it is stopped."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {query.exception()}")
    return query


# Edits -----------------------------------------------------------------------------------------

def ingest_edits(spark: SparkSession, log_path: str, out: str, checkpoint: str,
                 quarantine: str | None = None, channel: str | None = None, extended: bool = False,
                 max_files: int | None = None, max_bytes: str | None = None,
                 report: BatchReport | None = None, available_now: bool = True,
                 name: str | None = None) -> StreamingQuery:
    """Decode the edits of every channel (or one) into a durable table keyed by seq.

    The table is partitioned by lower-case channel; rejected PRIVMSG rows go to
    ``quarantine`` with their reason. A seq is written once, also when its
    copies land in different micro-batches or runs.
    """
    stream = read_log(spark, log_path, streaming=True, max_files=max_files, max_bytes=max_bytes)
    decoded = decoded_edits(stream, channel)
    report = report if report is not None else BatchReport()

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = valid_edits_from_decoded(batch, extended).withColumn("channel_key", F.lower("channel"))
        counts = report.metrics[batch_id] = {}
        append_new_keys(good, batch_id, out, "seq", ["channel_key"], observed=counts)
        report.rows[batch_id] = counts["rows"]
        if quarantine:
            bad = batch.where(F.col("reason").isNotNull()).select("seq", "channel", "reason", "message")
            append_new_keys(bad, batch_id, quarantine, "seq")
        batch.unpersist()

    return _start(decoded, handle, checkpoint, name, available_now, None)


def valid_edits_from_decoded(decoded: DataFrame, extended: bool = False) -> DataFrame:
    good = decoded.where(F.col("reason").isNull())
    columns = list(INGEST_COLUMNS)
    if extended:
        good = with_flags(good)
        columns += EXTENDED_EDIT_COLUMNS
    return good.select(*columns)


def read_ingested(spark: SparkSession, out: str, extended: bool = False) -> DataFrame:
    """The ingest table as typed edits, in the ingest column order."""
    df = read_table(spark, out)
    columns = INGEST_COLUMNS + (EXTENDED_EDIT_COLUMNS if extended else [])
    if df is None:
        return spark.createDataFrame([], _ingest_schema(extended))
    return df.select(*columns)


def _ingest_schema(extended: bool) -> StructType:
    fields = [StructField("seq", LongType())] + list(EDIT_SCHEMA.fields)
    order = {n: i for i, n in enumerate(INGEST_COLUMNS)}
    fields.sort(key=lambda f: order[f.name])
    if extended:
        fields += [StructField(n, BooleanType()) for n in
                   ["isMinor", "isNew", "isUnpatrolled", "isBotEdit", "isSpecial", "isTalk"]]
        fields += [StructField("flag", IntegerType()), StructField("flagMask", IntegerType())]
    return StructType(fields)


def ingest_log_actions(spark: SparkSession, log_path: str, out: str, checkpoint: str,
                       max_files: int | None = None, max_bytes: str | None = None,
                       available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Write the wikis' log actions (moves, deletions, blocks and others) into a durable table keyed by seq."""
    stream = read_log(spark, log_path, streaming=True, max_files=max_files, max_bytes=max_bytes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        append_new_keys(batch, batch_id, out, "seq")
        batch.unpersist()

    return _start(log_actions(stream), handle, checkpoint, name, available_now, None)


def read_log_actions(spark: SparkSession, out: str) -> DataFrame:
    """The table of log actions, empty before the first one arrives."""
    df = read_table(spark, out)
    return spark.createDataFrame([], LOG_ACTION_SCHEMA) if df is None else df.select(*LOG_ACTION_COLUMNS)


def edit_stream_table(spark: SparkSession, log_path: str, name: str, out: str, checkpoint: str,
                      channel: str | None = DEFAULT_CHANNEL, max_files: int | None = None,
                      max_bytes: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream one channel's edits into a table that SQL can read by ``name`` while the stream runs.

    The view exposes the seven public edit columns; its schema is available
    before the first micro-batch arrives.
    """
    stream = read_log(spark, log_path, streaming=True, max_files=max_files, max_bytes=max_bytes)
    decoded = decoded_edits(stream, channel)
    view_schema = EDIT_SCHEMA

    def refresh() -> None:
        df = read_table(spark, out)
        public = spark.createDataFrame([], view_schema) if df is None else df.select(*EDIT_COLUMNS)
        public.createOrReplaceTempView(name)

    refresh()

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        append_new_keys(valid_edits_from_decoded(batch), batch_id, out, "seq")
        batch.unpersist()
        refresh()

    return _start(decoded, handle, checkpoint, name, available_now, None)


def table_count(spark: SparkSession, name: str) -> DataFrame:
    """Rows delivered so far to a named streaming table, as a one-row frame."""
    return spark.table(name).agg(F.count(F.lit(1)).alias("rows"))


def stop_all(spark: SparkSession) -> None:
    for query in spark.streams.active:
        query.stop()


def numbered_edits(spark: SparkSession, log_path: str, out: str, checkpoint: str,
                   channel: str | None = DEFAULT_CHANNEL, max_files: int | None = None,
                   max_bytes: str | None = None, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Number one channel's accepted edits 0, 1, 2, ... across micro-batches and restarts.

    Each batch stores its base offset and row count in ``<out>/bases``, where the
    next one finds its own base; a retry rewrites the same numbers. Numbers follow seq order
    within a batch and the landing order across batches (segments land in seq order).
    """
    stream = read_log(spark, log_path, streaming=True, max_files=max_files, max_bytes=max_bytes)
    decoded = decoded_edits(stream, channel)
    return _numbered(spark, decoded, lambda b: valid_edits_from_decoded(b), out, checkpoint,
                     available_now, name)


def numbered_tweets(spark: SparkSession, log_path: str, out: str, checkpoint: str,
                    max_files: int | None = None, max_bytes: str | None = None,
                    available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Number every delivered status 0, 1, 2, ...; a redelivered status takes a new number."""
    stream = statuses(read_log(spark, log_path, streaming=True, max_files=max_files, max_bytes=max_bytes))
    return _numbered(spark, stream, lambda b: b.select("seq", *TWEET_COLUMNS), out, checkpoint,
                     available_now, name)


def _numbered(spark: SparkSession, stream: DataFrame, project, out: str, checkpoint: str,
              available_now: bool, name: str | None) -> StreamingQuery:
    rows_path = os.path.join(out, "rows")
    bases_path = os.path.join(out, "bases")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        base = _next_number(session, bases_path, batch_id)
        written = append_new_keys(project(batch), batch_id, rows_path, "seq",
                                  prepare=lambda fresh: dense_numbering(fresh, ["seq"], "event_offset", start=base))
        count = written.count()
        overwrite_batch(session.createDataFrame([(base, count)], "base long, rows long"), batch_id, bases_path)
        batch.unpersist()

    return _start(stream, handle, checkpoint, name, available_now, None)


def _next_number(spark: SparkSession, bases_path: str, batch_id: int) -> int:
    """The first number that the batches before this one left free.

    The batch just before it tells; only where batch ids have jumped are all records read.
    """
    earlier = read_table(spark, os.path.join(bases_path, f"batch={batch_id - 1}"))
    if earlier is None and batch_id > 0:
        earlier = read_table(spark, bases_path)
        earlier = None if earlier is None else earlier.where(F.col("batch") < batch_id)
    return 0 if earlier is None else earlier.agg(F.coalesce(F.max(F.col("base") + F.col("rows")), F.lit(0))).first()[0]


def read_numbered(spark: SparkSession, out: str) -> DataFrame | None:
    df = read_table(spark, os.path.join(out, "rows"))
    return None if df is None else df.drop("batch")


# Tweets ----------------------------------------------------------------------------------------

NOTICES = ["delete", "limit", "scrub_geo", "warning"]


def ingest_tweets(spark: SparkSession, log_path: str, out: str, checkpoint: str,
                  quarantine: str | None = None, report: BatchReport | None = None,
                  max_files: int | None = None, max_bytes: str | None = None,
                  available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Decode statuses into a durable table keyed by seq; malformed lines go to ``quarantine``.

    Notices are counted by kind as metrics of each micro-batch, every seq once;
    those counted are kept in ``notices`` below the checkpoint.
    """
    stream = read_log(spark, log_path, streaming=True, max_files=max_files, max_bytes=max_bytes)
    report = report if report is not None else BatchReport()

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rows = statuses(batch).select("seq", "status_id", *TWEET_COLUMNS)
        delivered: dict = {}
        append_new_keys(rows, batch_id, out, "seq", observed=delivered)
        report.rows[batch_id] = delivered["rows"]
        kinds = classify_lines(batch)
        counts = report.metrics[batch_id] = {}
        append_new_keys(kinds.where(F.col("kind").isin(NOTICES)).select("seq", "kind"), batch_id,
                        f"{checkpoint}/notices", "seq", observed=counts,
                        metrics={k: F.count(F.when(F.col("kind") == k, 1)) for k in NOTICES})
        if quarantine:
            bad = kinds.where(F.col("kind") == "malformed").select("seq").join(batch.select("seq", "line"), "seq")
            append_new_keys(bad, batch_id, quarantine, "seq")
        batch.unpersist()

    return _start(stream, handle, checkpoint, name, available_now, None)


def console_tweets(spark: SparkSession, log_path: str, printed: str, checkpoint: str,
                   run_seconds: float | None = None, report: BatchReport | None = None,
                   lang: str | None = None, max_files: int | None = None,
                   max_bytes: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Print each micro-batch of decoded tweets in full, without truncating values.

    The rows reach the driver one partition at a time, as compressed lines. The query is stopped after
    ``run_seconds``, or earlier when ``available_now`` and all landed input is printed; ``report.finished`` tells
    which. A further run on the same checkpoint goes on where it stopped.

    Copies of a seq landing in different batches are printed once; the printed
    rows are kept in ``printed`` so a restart does not print them again.
    """
    stream = read_log(spark, log_path, streaming=True, max_files=max_files, max_bytes=max_bytes)
    report = report if report is not None else BatchReport()

    def compressed_lines(rows: Iterator[Row]) -> Iterator[bytes]:
        while some := list(islice(rows, 10_000)):
            yield zlib.compress("\n".join(" | ".join(map(str, row)) for row in some).encode())

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        counts: dict = {}
        tweets = statuses(batch).select("seq", *TWEET_COLUMNS)
        if lang is not None:
            tweets = tweets.where(F.col("lang") == F.lit(lang))
        written = append_new_keys(tweets, batch_id, printed, "seq", observed=counts)
        report.rows[batch_id] = counts["rows"]
        print(f"-------------------------------------------\nBatch: {batch_id}\n"
              f"-------------------------------------------")
        print(" | ".join(TWEET_COLUMNS))
        for lines in written.orderBy("seq").select(*TWEET_COLUMNS).rdd.mapPartitions(compressed_lines).toLocalIterator():
            print(zlib.decompress(lines).decode())
        batch.unpersist()

    query = _start(stream, handle, checkpoint, "tweet_console", available_now, None)
    if run_seconds is not None:
        report.finished = bool(query.awaitTermination(run_seconds))
        query.stop()
    return query


# Keyed upserts ---------------------------------------------------------------------------------

def upsert_edits(spark: SparkSession, log_path: str, out: str, checkpoint: str, delta, merge,
                 compact_every: int = 8, max_files: int | None = None, max_bytes: str | None = None,
                 available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Merge each micro-batch of new edits into a keyed table.

    New edits (seq not seen before) are appended to ``<out>/edits``; their
    per-key summary ``delta(new_edits)`` goes to ``<out>/deltas``. Every
    ``compact_every`` batches the latest snapshot and the deltas after it are
    merged (``merge`` keeps the delta grain) into ``<out>/snapshots/upto=<id>``,
    so a read folds one snapshot plus a few deltas. Retries overwrite the same
    folders, so each seq is applied once; nothing earlier is deleted.
    """
    stream = read_log(spark, log_path, streaming=True, max_files=max_files, max_bytes=max_bytes)
    decoded = decoded_edits(stream)
    edits_path = os.path.join(out, "edits")
    deltas_path = os.path.join(out, "deltas")
    snapshots_path = os.path.join(out, "snapshots")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new = append_new_keys(valid_edits_from_decoded(batch, extended=True), batch_id, edits_path, "seq")
        overwrite_batch(delta(new), batch_id, deltas_path)
        batch.unpersist()
        if (batch_id + 1) % compact_every == 0:
            merged = _merged_state(batch.sparkSession, out, merge, upto=batch_id)
            if merged is not None:
                merged.write.mode("overwrite").parquet(f"{snapshots_path}/upto={batch_id}")

    return _start(decoded, handle, checkpoint, name, available_now, None)


def _merged_state(spark: SparkSession, out: str, merge, upto: int | None = None) -> DataFrame | None:
    """The latest snapshot (at or before ``upto``) merged with the deltas written after it."""
    snapshots = numbered_folders(spark, os.path.join(out, "snapshots"), "upto")
    deltas = numbered_folders(spark, os.path.join(out, "deltas"))
    if upto is not None:
        snapshots = {k: v for k, v in snapshots.items() if k < upto}
        deltas = {k: v for k, v in deltas.items() if k <= upto}
    base = max(snapshots) if snapshots else -1
    parts = [spark.read.parquet(snapshots[base])] if snapshots else []
    later = [folder for k, folder in sorted(deltas.items()) if k > base]
    if later:
        parts.append(spark.read.parquet(*later))
    if not parts:
        return None
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return merge(union)


def read_upserted(spark: SparkSession, out: str, delta, merge, finish=None) -> DataFrame:
    """The current keyed table: latest snapshot and newer deltas merged, then ``finish``ed; empty before the first edit."""
    merged = _merged_state(spark, out, merge)
    if merged is None:
        merged = merge(delta(spark.createDataFrame([], _ingest_schema(extended=True))))
    return finish(merged) if finish is not None else merged


# Windowed counts -------------------------------------------------------------------------------

def windowed_edit_counts(spark: SparkSession, log_path: str, out: str, checkpoint: str,
                         window: str = "1 minute", delay: str = "10 minutes",
                         max_files: int | None = None, max_bytes: str | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Per-channel edit counts in event-time windows, each emitted once when its window closes.

    The watermark trails the largest receive time seen by ``delay``; rows older
    than it are dropped as too late, and copies of a seq within it count once.
    State is bounded by the watermark, not by the length of the feed.
    """
    stream = read_log(spark, log_path, streaming=True, max_files=max_files, max_bytes=max_bytes)
    edits = (valid_edits(stream).withWatermark("timestamp", delay)
             .dropDuplicatesWithinWatermark(["seq"]))
    counts = (edits.groupBy(F.window("timestamp", window).alias("w"), F.lower("channel").alias("channel"))
              .agg(F.count(F.lit(1)).alias("edits"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "channel", "edits"))
    writer = (counts.writeStream.outputMode("append").format("parquet")
              .option("path", out).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Row-level replay ------------------------------------------------------------------------------

def replay_log(spark: SparkSession, log_path: str, out: str, checkpoint: str, starting_offset: int = -1,
               num_partitions: int = 8, available_now: bool = True) -> StreamingQuery:
    """Deliver a landed log through the ``feedlog`` format into a Parquet table, exactly once.

    Offsets are seq values; every micro-batch is the next ``(start, end]`` range.
    The file sink records each committed batch, so a restart continues after it.
    """
    from feedstream.sources.feedlog import register
    register(spark)
    stream = (spark.readStream.format("feedlog").option("path", log_path)
              .option("startingOffset", str(starting_offset)).option("numPartitions", str(num_partitions)).load())
    writer = (stream.writeStream.format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
