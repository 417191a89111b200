"""Operational reports on the landed feeds: copies, lateness, gaps, rejects, backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.operators.edits import control_events, decoded_edits, distinct_seq, evaluated_once
from feedstream.operators.offsets import (
    audit_commits,
    backlog,
    channel_marks,
    feed_gaps,
    late_arrivals,
)
from feedstream.operators.ordered import checked_broadcast, prior_max
from feedstream.plans.inputs import commits, edit_log, log_by_name, unique_edits

# Jobs that look only at landing order and receive times read just these columns.
TIMES = ("seq", "received_ms")


def landed_log_dedup(spark: SparkSession, tables: str, log: str = "irc_log") -> DataFrame:
    """One row per seq of a landed log; re-landed copies are identical, so any copy serves."""
    return distinct_seq(log_by_name(spark, tables, log))


def late_arrivals_report(spark: SparkSession, tables: str) -> DataFrame:
    return late_arrivals(edit_log(spark, tables, TIMES))


def feed_gap_report(spark: SparkSession, tables: str, log: str = "irc_log", gap_minutes: float = 5) -> DataFrame:
    return feed_gaps(log_by_name(spark, tables, log, TIMES), int(gap_minutes * 60 * 1000))


def trim_committed(spark: SparkSession, tables: str) -> DataFrame:
    edits = unique_edits(spark, tables).select("seq", "channel", "timestamp")
    return backlog(edits, commits(spark, tables))


def commit_order_audit(spark: SparkSession, tables: str) -> DataFrame:
    return audit_commits(commits(spark, tables))


def channel_backlog_size(spark: SparkSession, tables: str) -> DataFrame:
    """Per lower-case channel: committed mark, edits waiting beyond it, the oldest one, all edits."""
    edits = unique_edits(spark, tables).select("seq", "timestamp", F.lower("channel").alias("channel_key"))
    marks = checked_broadcast(channel_marks(commits(spark, tables)))
    joined = edits.join(marks, "channel_key", "left").withColumn("mark", F.coalesce("mark", F.lit(-1)))
    waiting = F.col("seq") > F.col("mark")
    return (joined.groupBy(F.col("channel_key").alias("channel"))
            .agg(F.max("mark").cast("long").alias("mark"),
                 F.count(F.when(waiting, 1)).alias("pending"),
                 F.min(F.when(waiting, F.col("timestamp"))).alias("oldest_pending"),
                 F.count(F.lit(1)).alias("total")))


def edit_reject_rate_per_channel_hour(spark: SparkSession, tables: str) -> DataFrame:
    decoded = distinct_seq(decoded_edits(edit_log(spark, tables)).select("seq", "received_ms", "channel", "reason"))
    hour = F.date_trunc("hour", F.timestamp_millis("received_ms"))
    counts = (decoded.groupBy(F.lower("channel").alias("channel"), hour.alias("hour"))
              .agg(F.count(F.lit(1)).alias("messages"),
                   F.count(F.when(F.col("reason").isNull(), 1)).alias("edits"),
                   F.count(F.when(F.col("reason") == "no_match", 1)).alias("no_match"),
                   F.count(F.when(F.col("reason") == "bad_byte_diff", 1)).alias("bad_byte_diff"),
                   F.count(F.when(F.col("reason") == "null_field", 1)).alias("null_field")))
    return counts.withColumn("reject_share", (F.col("messages") - F.col("edits")) / F.col("messages"))


def irc_control_summary(spark: SparkSession, tables: str) -> DataFrame:
    events = distinct_seq(control_events(edit_log(spark, tables)))
    hour = F.date_trunc("hour", F.timestamp_millis("received_ms"))
    return (events.groupBy(hour.alias("hour"), "kind")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("nick").alias("nicks")))


def late_edit_watermark_drops(spark: SparkSession, tables: str, delay_minutes: float = 10) -> DataFrame:
    """Per lower-case channel and hour: valid edits, and how many a watermark of ``delay`` would drop.

    An edit counts as dropped when its receive time lies more than ``delay``
    below the latest receive time of any valid edit landed before it, which is
    where the watermark of the edit stream would stand when trailing by ``delay``.
    Use it to choose the delay of the windowed streaming counts.
    """
    delay_ms = int(delay_minutes * 60 * 1000)
    # Behind the barrier both branches of the running maximum share one decode.
    edits = evaluated_once(unique_edits(spark, tables, keep=("received_ms",))
                           .select("seq", "channel", "timestamp", "received_ms"))
    marked = prior_max(edits, "received_ms", ["seq"], "prior_max_ms", bounds_from=edit_log(spark, tables, TIMES))
    dropped = F.col("received_ms") < F.col("prior_max_ms") - F.lit(delay_ms)
    return (marked.groupBy(F.lower("channel").alias("channel"), F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("edits"), F.count(F.when(dropped, 1)).alias("dropped"))
            .withColumn("dropped_share", F.col("dropped") / F.col("edits")))
