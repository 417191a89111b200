"""Batch jobs that expose each decoding step of the edit feed as its own table.

These are the building blocks of the edit source, one per step, for
inspection and auditing: framing, channel selection, formatting removal, the
line grammar, size tokens, validation, flags, namespaces, flag codes, arrival
times and the IRC control traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.functions.edits import arrival_time, byte_diff
from feedstream.operators.edits import (
    DEFAULT_CHANNEL,
    control_events,
    distinct_seq,
    in_channel,
    irc_messages,
    parse_edits,
    rejected_edits,
    with_plain_message,
)
from feedstream.operators.offsets import DEFAULT_PARTITIONS, read_range, round_robin, with_offsets
from feedstream.plans.inputs import edit_log, unique_edits
from feedstream.sources.logs import read_log, table_path


def message_rows(spark: SparkSession, tables: str) -> DataFrame:
    return distinct_seq(irc_messages(edit_log(spark, tables)))


def irc_message_filter(spark: SparkSession, tables: str) -> DataFrame:
    return message_rows(spark, tables)


def channel_filter(spark: SparkSession, tables: str, channel: str | None = DEFAULT_CHANNEL) -> DataFrame:
    return distinct_seq(in_channel(irc_messages(edit_log(spark, tables)), channel))


def irc_strip_formatting(spark: SparkSession, tables: str) -> DataFrame:
    return with_plain_message(message_rows(spark, tables)).select("seq", "channel", "message_plain")


def parsed_messages(spark: SparkSession, tables: str) -> DataFrame:
    parsed = parse_edits(with_plain_message(irc_messages(edit_log(spark, tables))))
    return distinct_seq(parsed.where(F.col("matched")).select(
        "seq", "channel", "title", "flags", "diffUrl", "user", "size_token", "summary"))


def edit_parse(spark: SparkSession, tables: str) -> DataFrame:
    return parsed_messages(spark, tables)


def edit_byte_diff(spark: SparkSession, tables: str) -> DataFrame:
    diff = byte_diff(F.col("size_token"))
    return (parsed_messages(spark, tables)
            .select("seq", "size_token", diff.alias("byteDiff"), diff.isNotNull().alias("valid")))


def edit_validate(spark: SparkSession, tables: str, channel: str | None = None) -> DataFrame:
    return distinct_seq(rejected_edits(edit_log(spark, tables), channel))


def edit_flags(spark: SparkSession, tables: str) -> DataFrame:
    return (unique_edits(spark, tables, extended=True, keep=("flags",))
            .select("seq", "flags", "isMinor", "isNew", "isUnpatrolled", "isBotEdit"))


def edit_namespace(spark: SparkSession, tables: str) -> DataFrame:
    return unique_edits(spark, tables, extended=True).select("seq", "title", "isSpecial", "isTalk")


def edit_flag_code(spark: SparkSession, tables: str) -> DataFrame:
    return unique_edits(spark, tables, extended=True).select("seq", "flag", "flagMask")


def arrival_timestamp(spark: SparkSession, tables: str) -> DataFrame:
    log = edit_log(spark, tables, ("seq", "received_ms"))
    return distinct_seq(log).select("seq", arrival_time(F.col("received_ms")).alias("timestamp"))


def irc_control_events(spark: SparkSession, tables: str) -> DataFrame:
    return distinct_seq(control_events(edit_log(spark, tables))).select("seq", "kind", "nick", "target", "detail")


def assign_offsets(spark: SparkSession, tables: str, after: int = -1) -> DataFrame:
    raw = read_log(spark, table_path(tables, "irc_log")).select("seq")
    return with_offsets(unique_edits(spark, tables).select("seq"), after=after, bounds_from=raw)


def offset_range_read(spark: SparkSession, tables: str, start: int = -1, end: int | None = None) -> DataFrame:
    return read_range(assign_offsets(spark, tables), "event_offset", start, end)


def round_robin_partition(spark: SparkSession, tables: str, start: int = -1, end: int | None = None,
                          n: int = DEFAULT_PARTITIONS) -> DataFrame:
    replay = offset_range_read(spark, tables, start, end)
    return round_robin(replay, "event_offset", n, start).select("seq", "event_offset", "partition")
