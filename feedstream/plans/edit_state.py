"""Keyed, continuously upserted state tables over the edit stream.

Each micro-batch of new edits is reduced to one summary row per key (a
delta); the current table folds all deltas with the same merge rules. Both
steps are grouped aggregates with partial aggregation, so a hot page or a busy
bot adds one row per task and batch, not one per edit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_STATE_COLUMNS = ["channel", "title", "last_seq", "last_timestamp", "last_user", "last_byteDiff",
                      "last_summary", "edits", "net_bytes", "first_seen"]

EDITOR_STATE_COLUMNS = ["user", "first_seen", "last_seen", "edits", "bot_edits", "net_bytes", "channels"]


def page_delta(edits: DataFrame) -> DataFrame:
    """Per (lower-case channel, title): the latest edit by seq, counts and first time."""
    latest = F.max_by(F.struct(F.col("seq").alias("last_seq"), F.col("timestamp").alias("last_timestamp"),
                               F.col("user").alias("last_user"), F.col("byteDiff").alias("last_byteDiff"),
                               F.col("summary").alias("last_summary")), F.col("seq"))
    return (edits.groupBy(F.lower("channel").alias("channel"), "title")
            .agg(latest.alias("last"), F.count(F.lit(1)).alias("edits"),
                 F.sum(F.col("byteDiff").cast("long")).alias("net_bytes"),
                 F.min("timestamp").alias("first_seen"))
            .select("channel", "title", "last.*", "edits", "net_bytes", "first_seen"))


def page_fold(deltas: DataFrame) -> DataFrame:
    """Merge page deltas: the row with the largest last_seq wins; counts add up. Keeps the delta grain."""
    latest = F.max_by(F.struct("last_seq", "last_timestamp", "last_user", "last_byteDiff", "last_summary"),
                      F.col("last_seq"))
    return (deltas.groupBy("channel", "title")
            .agg(latest.alias("last"), F.sum("edits").cast("long").alias("edits"),
                 F.sum("net_bytes").cast("long").alias("net_bytes"), F.min("first_seen").alias("first_seen"))
            .select("channel", "title", "last.*", "edits", "net_bytes", "first_seen"))


def editor_delta(edits: DataFrame) -> DataFrame:
    """Per (user, lower-case channel): first and last activity, counts and net bytes."""
    return (edits.groupBy("user", F.lower("channel").alias("channel"))
            .agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
                 F.count(F.lit(1)).alias("edits"), F.count(F.when(F.col("isBotEdit"), 1)).alias("bot_edits"),
                 F.sum(F.col("byteDiff").cast("long")).alias("net_bytes")))


def editor_merge(deltas: DataFrame) -> DataFrame:
    """Merge editor deltas at their own (user, channel) grain, so snapshots can be merged again."""
    return (deltas.groupBy("user", "channel")
            .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                 F.sum("edits").cast("long").alias("edits"), F.sum("bot_edits").cast("long").alias("bot_edits"),
                 F.sum("net_bytes").cast("long").alias("net_bytes")))


def editor_fold(deltas: DataFrame) -> DataFrame:
    """The editor profile table from deltas or merged snapshots: one row per user."""
    return (deltas.groupBy("user")
            .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                 F.sum("edits").cast("long").alias("edits"), F.sum("bot_edits").cast("long").alias("bot_edits"),
                 F.sum("net_bytes").cast("long").alias("net_bytes"),
                 F.countDistinct("channel").alias("channels")))
