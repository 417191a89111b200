"""Event numbering, range replay, partitioning and commit bookkeeping.

The edit source numbers accepted events 0, 1, 2, ... and hands out half-open
ranges ``(start, end]`` of them as micro-batches, spread round-robin over a
fixed number of partitions. Consumers commit offsets per channel; retention
keeps only the backlog beyond the committed mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstream.operators.ordered import checked_broadcast, dense_numbering, prior_max

DEFAULT_PARTITIONS = 5


def with_offsets(edits: DataFrame, order: str = "seq", after: int = -1,
                 rows_per_bucket: int | None = None, bounds_from: DataFrame | None = None) -> DataFrame:
    """Add ``event_offset`` = after + 1 + number of rows with a smaller ``order`` value.

    ``bounds_from`` (for example the raw log's seq column) lets the bucket
    bounds come from a cheap scan instead of a second run of the decode.
    """
    kwargs = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    return dense_numbering(edits, [order], "event_offset", start=after + 1, bounds_from=bounds_from, **kwargs)


def read_range(df: DataFrame, col: str = "event_offset", start: int = -1,
               end: int | None = None) -> DataFrame:
    """Rows with ``start < col <= end``; ``end=None`` means up to the latest offset."""
    if end is not None and start > end:
        raise ValueError(f"offset range runs backwards: start {start} is above end {end}")
    cond = F.col(col) > F.lit(start)
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end))
    return df.where(cond)


def round_robin(df: DataFrame, col: str = "event_offset", n: int = DEFAULT_PARTITIONS,
                start: int = -1) -> DataFrame:
    """Place the row with offset ``start + 1 + i`` in partition ``i mod n``; always ``n`` partitions."""
    if n < 1:
        raise ValueError("the number of partitions must be at least 1")
    part = F.pmod(F.col(col) - F.lit(start) - F.lit(1), F.lit(n)).cast("int")
    return df.withColumn("partition", part).repartitionById(n, F.col("partition"))


def channel_marks(commits: DataFrame) -> DataFrame:
    """Highest committed offset per lower-case channel; commits that went back never lower it."""
    return (commits.groupBy(F.lower("channel").alias("channel_key"))
            .agg(F.max("committed").alias("mark")))


def backlog(edits: DataFrame, commits: DataFrame, col: str = "seq") -> DataFrame:
    """Edits above their channel's committed mark (-1 when the channel was never committed).

    The marks hold one row per channel; they are broadcast after a size check.
    """
    marks = checked_broadcast(channel_marks(commits))
    keyed = edits.withColumn("channel_key", F.lower("channel"))
    return (keyed.join(marks, "channel_key", "left")
            .where(F.col(col) > F.coalesce(F.col("mark"), F.lit(-1)))
            .drop("channel_key", "mark"))


def audit_commits(commits: DataFrame) -> DataFrame:
    """Each commit with the high-water mark of earlier commits of its channel and whether it goes back."""
    audited = prior_max(commits, "committed", ["commit_no"], "_prior", keys=["channel"])
    return (audited.withColumn("high_water", F.coalesce(F.col("_prior"), F.lit(-1)).cast("long"))
            .withColumn("out_of_order", F.col("committed") < F.col("high_water"))
            .select("commit_no", "channel", "committed", "high_water", "out_of_order"))


def late_arrivals(log: DataFrame) -> DataFrame:
    """Rows received before a row with a smaller seq: seq, received_ms, prior_max_ms, lateness_ms.

    Re-landed copies of a seq may be present; they are dropped inside the ordered window.
    """
    rows = log.select("seq", "received_ms")
    marked = prior_max(rows, "received_ms", ["seq"], "prior_max_ms", copies_of="seq")
    return (marked.where(F.col("received_ms") < F.col("prior_max_ms"))
            .select("seq", "received_ms", "prior_max_ms",
                    (F.col("prior_max_ms") - F.col("received_ms")).alias("lateness_ms")))


def feed_gaps(log: DataFrame, gap_ms: int = 5 * 60 * 1000) -> DataFrame:
    """Stretches of receive time longer than ``gap_ms`` without any landed row.

    The previous receive time in time order is the running maximum of all
    earlier rows ordered by (received_ms, seq), computed bucket-wise. Re-landed
    copies of a seq may be present; they are dropped inside the ordered window.
    """
    rows = log.select("seq", "received_ms")
    marked = prior_max(rows, "received_ms", ["received_ms", "seq"], "_prev", copies_of="seq")
    return (marked.where(F.col("received_ms") - F.col("_prev") > F.lit(gap_ms))
            .select(F.timestamp_millis("_prev").alias("gap_start"),
                    F.timestamp_millis("received_ms").alias("gap_end"),
                    (F.col("received_ms") - F.col("_prev")).alias("gap_ms")))
