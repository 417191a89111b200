"""Log actions of the wikis: moves, deletions, blocks, uploads and protections.

They arrive in the same channels as edits, but carry no size, so they are no valid
edits. A stripped notice reads ``[[Special:Log/TYPE]] ACTION  * USER *  DETAIL``. Each
part ends at the first separator that follows, so the text is cut at literal strings
in one pass, whatever it holds.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstream.functions.irc import strip_formatting
from feedstream.operators.edits import LANDED_COLUMNS, decode_messages, evaluated_once, irc_messages
from feedstream.schemas import LOG_ACTION_COLUMNS

PREFIX = "[[Special:Log/"


def _cut(df: DataFrame, source: str, separator: str, part: str, rest: str) -> DataFrame:
    """Add the text before the first ``separator`` and the text after it; both are null where there is none."""
    pieces = F.split(F.col(source), re.escape(separator), 2)
    cut = df.withColumn("_cut", F.when(F.contains(F.col(source), F.lit(separator)), pieces))
    return cut.withColumn(part, F.get("_cut", F.lit(0))).withColumn(rest, F.get("_cut", F.lit(1))).drop("_cut")


def _linked(df: DataFrame, source: str, page: str, rest: str) -> DataFrame:
    """Add the first page linked in ``source`` as ``[[page]]`` and the text after that link."""
    return _cut(_cut(df, source, "[[", "_before", "_after"), "_after", "]]", page, rest).drop("_before", "_after")


def is_log_action(message: Column) -> Column:
    return strip_formatting(message).startswith(PREFIX)


def log_actions(log: DataFrame) -> DataFrame:
    """Log actions of every target: seq, timestamp, channel, log_type, action, user, detail, page, moved_to.

    ``page`` is the first page that the detail links; ``moved_to`` the second one, for moves only. Either is null
    where the detail has no such link. Nothing is trimmed, and copies of one seq are not merged here.
    """
    notices = decode_messages(irc_messages(log).where(is_log_action(F.col("message")))).where(F.col("reason").isNotNull())
    rest = notices.select("seq", "timestamp", "channel", F.substring("message_plain", len(PREFIX) + 1, 1 << 30).alias("_type"))
    parts = _cut(rest, "_type", "]] ", "log_type", "_action")
    parts = _cut(parts, "_action", "  * ", "action", "_user")
    parts = _cut(parts, "_user", " *  ", "user", "detail")
    parts = _linked(parts, "detail", "page", "_second")
    parts = _linked(parts, "_second", "moved_to", "_third")
    moved = F.when(F.col("log_type") == "move", F.col("moved_to"))
    framed = evaluated_once(parts.withColumn("moved_to", moved).select(*LOG_ACTION_COLUMNS), LANDED_COLUMNS)
    return framed.where(F.col("detail").isNotNull())
