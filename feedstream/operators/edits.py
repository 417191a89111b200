"""DataFrame operators that turn a landed IRC log into typed wiki edits.

All of them are narrow (no shuffle) and stateless, so the same code runs in a
batch job and inside a streaming query. Only ``distinct_seq`` shuffles, and it
is applied after the rows have been narrowed to what a query needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstream.functions import edits as E
from feedstream.functions import irc as I
from feedstream.schemas import EDIT_COLUMNS, EXTENDED_EDIT_COLUMNS, INGEST_COLUMNS

DEFAULT_CHANNEL = "#en.wikipedia"

# Rejection reasons in the order they are tested.
REJECT_REASONS = ["null_field", "no_match", "bad_byte_diff"]


def distinct_seq(df: DataFrame) -> DataFrame:
    """One row per seq. Rows sharing a seq are copies of one landed record, so any copy serves."""
    return df.dropDuplicates(["seq"])


def irc_messages(log: DataFrame) -> DataFrame:
    """PRIVMSG lines of a landed log, from any sender: seq, received_ms, channel, message."""
    line = F.col("line")
    return (log.where(line.isNotNull() & I.is_privmsg(line))
            .select("seq", "received_ms",
                    I.privmsg_target(line).alias("channel"),
                    I.privmsg_message(line).alias("message")))


def channel_matches(channel: Column, wanted: str | None) -> Column:
    """IRC channel names compare without regard to case; ``None`` matches every target."""
    if wanted is None:
        return F.lit(True)
    return F.lower(channel) == F.lit(wanted.lower())


def in_channel(df: DataFrame, channel: str | None = DEFAULT_CHANNEL) -> DataFrame:
    return df if channel is None else df.where(channel_matches(F.col("channel"), channel))


def with_arrival_time(df: DataFrame) -> DataFrame:
    """Add ``timestamp``: the landed receive time when the rows carry ``received_ms``.

    Rows without one (a live source that was never landed) are stamped with the
    current time truncated to the millisecond; landed logs never use the clock,
    so replays repeat.
    """
    if "received_ms" in df.columns:
        return df.withColumn("timestamp", E.arrival_time(F.col("received_ms")))
    return df.withColumn("timestamp", F.date_trunc("millisecond", F.current_timestamp()))


def with_plain_message(messages: DataFrame) -> DataFrame:
    return messages.withColumn("message_plain", I.strip_formatting(F.col("message")))


def parse_edits(messages: DataFrame) -> DataFrame:
    """Add the six grammar groups and a ``matched`` flag to messages with ``message_plain``.

    One regular-expression pass: on a match the anchored replacement returns
    the six groups joined by five line feeds, which is always shorter than the
    message (the brackets, both ' * ' and the parentheses are gone), so a
    result that differs from the message is exactly a match.
    """
    plain = F.col("message_plain")
    out = (messages.withColumn("_joined", E.edit_groups_joined(plain))
           .withColumn("matched", F.coalesce(F.col("_joined") != plain, F.lit(False)))
           .withColumn("_groups", F.when(F.col("matched"), F.split(F.col("_joined"), "\n", len(E.EDIT_GROUPS))))
           .drop("_joined"))
    for i, name in enumerate(E.EDIT_GROUPS):
        out = out.withColumn(name, F.col("_groups").getItem(i))
    return out.drop("_groups")


LANDED_COLUMNS = ("seq", "received_ms")


def evaluated_once(df: DataFrame, passing: tuple[str, ...] = ()) -> DataFrame:
    """Emit every row through a one-row generator so its columns are computed exactly once.

    Filters on the result (``reason IS NULL``, ``kind = 'status'``) would
    otherwise be pushed below the projection with each regular expression
    inlined into the predicate, evaluating the decode twice or more per row.
    Catalyst never pushes a predicate on generator output below the generator.
    Columns named in ``passing`` go around it, so that filters on them reach the scan.
    """
    around = [c for c in df.columns if c in passing]
    return df.select(*around, F.inline(F.array(F.struct(*[F.col(c) for c in df.columns if c not in around]))))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode every PRIVMSG row and name the first reason it is not a valid edit (null if valid)."""
    parsed = parse_edits(with_plain_message(messages))
    diff = E.byte_diff(F.col("size_token"))
    reason = (F.when(F.col("channel").isNull() | F.col("message").isNull(), F.lit("null_field"))
              .when(~F.col("matched"), F.lit("no_match"))
              .when(diff.isNull(), F.lit("bad_byte_diff")))
    decoded = with_arrival_time(parsed.withColumn("byteDiff", diff)).withColumn("reason", reason)
    return evaluated_once(decoded, LANDED_COLUMNS)


def with_flags(edits: DataFrame) -> DataFrame:
    """Add the six edit booleans, the single flag code and the full flag mask."""
    booleans = E.flag_booleans(F.col("flags"), F.col("title"))
    out = edits
    for name, expr in booleans.items():
        out = out.withColumn(name, expr)
    named = {name: F.col(name) for name in booleans}
    return out.withColumn("flag", E.flag_code(named)).withColumn("flagMask", E.flag_mask(named))


def decoded_edits(log: DataFrame, channel: str | None = None) -> DataFrame:
    """All PRIVMSG rows in scope with their decode result (``reason`` null for valid edits)."""
    return decode_messages(in_channel(irc_messages(log), channel))


def valid_edits(log: DataFrame, channel: str | None = None, extended: bool = False,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed edits: seq, timestamp, channel, title, diffUrl, user, byteDiff, summary.

    ``extended`` adds the flag booleans, ``flag`` and ``flagMask``; ``keep`` names
    more decode columns (such as ``flags`` or ``received_ms``) to carry along.
    Copies of one seq are not merged here; see ``distinct_seq``.
    """
    decoded = decoded_edits(log, channel).where(F.col("reason").isNull())
    columns = list(INGEST_COLUMNS)
    if extended:
        decoded = with_flags(decoded)
        columns += EXTENDED_EDIT_COLUMNS
    columns += [c for c in keep if c not in columns]
    return decoded.select(*columns)


def rejected_edits(log: DataFrame, channel: str | None = None) -> DataFrame:
    """PRIVMSG rows that are not valid edits: seq, channel, reason, message as received."""
    return (decoded_edits(log, channel).where(F.col("reason").isNotNull())
            .select("seq", "channel", "reason", "message"))


def edit_rows(edits: DataFrame, extended: bool = False) -> DataFrame:
    """Narrow typed edits to the public columns, in the source's order."""
    return edits.select(*(EDIT_COLUMNS + (EXTENDED_EDIT_COLUMNS if extended else [])))


def control_events(log: DataFrame) -> DataFrame:
    """Non-PRIVMSG IRC traffic as typed events: seq, kind, nick, target, detail (+received_ms)."""
    fields = I.control_fields(F.col("line"))
    framed = evaluated_once(log.select("seq", "received_ms", fields["matched"].alias("matched"),
                                       fields["command"].alias("command"), fields["nick"].alias("nick"),
                                       fields["target"].alias("target"), fields["detail"].alias("detail")), LANDED_COLUMNS)
    return (framed.where(F.col("matched") & (F.upper("command") != "PRIVMSG"))
            .select("seq", "received_ms", I.control_kind(F.col("command")).alias("kind"),
                    "nick", "target", "detail"))
