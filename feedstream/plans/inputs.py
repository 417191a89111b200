"""Shared inputs of the batch reports: decoded edits and statuses, one row per seq."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.operators.edits import distinct_seq, evaluated_once, valid_edits
from feedstream.operators.tweets import fold_redeliveries, statuses
from feedstream.sources.logs import read_commits, read_log, table_path

EDIT_LOG = "irc_log"
TWEET_LOG = "tweet_log"
RELAY_LOG = "relay_log"
COMMITS = "commits"


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy decoding every core when the input arrives in fewer splits than cores.

    A large log has far more splits than cores and is left alone; a log landed
    as one big row group would otherwise be decoded by a single task. The rows
    pass a generator after the repartition so that filters on decoded columns
    stay above it instead of being pushed back into the single scan task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return evaluated_once(df.repartition(cores))


ENVELOPE_COLUMNS = ("seq", "received_ms", "line")


def edit_log(spark: SparkSession, tables: str, columns: tuple[str, ...] = ENVELOPE_COLUMNS) -> DataFrame:
    """The landed edit log; name fewer ``columns`` when the job never looks at the line."""
    return spread(read_log(spark, table_path(tables, EDIT_LOG)).select(*columns))


def tweet_log(spark: SparkSession, tables: str, columns: tuple[str, ...] = ENVELOPE_COLUMNS) -> DataFrame:
    return spread(read_log(spark, table_path(tables, TWEET_LOG)).select(*columns))


def commits(spark: SparkSession, tables: str) -> DataFrame:
    return read_commits(spark, table_path(tables, COMMITS))


def log_by_name(spark: SparkSession, tables: str, name: str,
                columns: tuple[str, ...] = ENVELOPE_COLUMNS) -> DataFrame:
    if name not in (EDIT_LOG, TWEET_LOG, RELAY_LOG):
        raise ValueError(f"unknown feed log {name!r}")
    return spread(read_log(spark, table_path(tables, name)).select(*columns))


def unique_edits(spark: SparkSession, tables: str, extended: bool = False,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid edits of every channel, one per seq, channel as written in the line."""
    return distinct_seq(valid_edits(edit_log(spark, tables), extended=extended, keep=keep))


def channel_edits(spark: SparkSession, tables: str, extended: bool = False,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid edits, one per seq, with the channel in lower case and the UTC day and hour."""
    edits = unique_edits(spark, tables, extended, keep)
    return (edits.withColumn("channel", F.lower("channel"))
            .withColumn("day", F.to_date("timestamp"))
            .withColumn("hour", F.date_trunc("hour", "timestamp")))


def unique_statuses(spark: SparkSession, tables: str, detail: bool = False) -> DataFrame:
    """Statuses, one row per seq (redeliveries stay separate)."""
    return distinct_seq(statuses(tweet_log(spark, tables), detail=detail))


def folded_statuses(spark: SparkSession, tables: str, detail: bool = False) -> DataFrame:
    """Statuses with redeliveries folded to the smallest seq; a null status_id counts once per seq."""
    return fold_redeliveries(statuses(tweet_log(spark, tables), detail=detail))
