"""Gap-based sessions that do not put a whole hot key into one task.

A session is a maximal run of a key's events, ordered by time then seq, in
which each event follows the previous one by at most ``gap``. A plain window
partitioned by key would sort one very active key (a busy bot) in a single
task. Here the time line is cut into buckets: gaps and the running session start are found
inside each (key, bucket) slice in parallel, and only one summary row per
slice crosses slice boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# One hour of a key per slice: a key holding a third of all rows still sorts only a third of an hour per task.
DEFAULT_BUCKET_MS = 60 * 60 * 1000


def session_starts(events: DataFrame, keys: list[str], ts_col: str = "timestamp",
                   tie_col: str = "seq", gap_ms: int = 30 * 60 * 1000,
                   bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add ``session_start`` (timestamp of the first event of each event's session).

    The rows are shuffled once, on (key, slice). One ordered pass per slice
    finds the starts that follow a gap inside the slice; the slice summary is
    aggregated from that same pass (so both branches share one exchange and
    the input is read once). Whether a slice's first event starts a session,
    and which start it continues otherwise, is settled on the summaries alone:
    one row per key and slice.
    """
    ms = F.unix_millis(F.col(ts_col))
    df = events.withColumn("_ms", ms).withColumn("_slice", F.floor(F.col("_ms") / F.lit(bucket_ms)))
    in_slice = Window.partitionBy(*keys, "_slice").orderBy(F.col("_ms"), F.col(tie_col))
    running = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("_ms").over(in_slice)
    df = df.withColumn("_inner", F.when(F.col("_ms") - prev > F.lit(gap_ms), F.col("_ms")))
    df = df.withColumn("_start", F.max("_inner").over(running))

    slices = Window.partitionBy(*keys).orderBy("_slice")
    summary = (df.groupBy(*keys, "_slice")
               .agg(F.min("_ms").alias("_first"), F.max("_ms").alias("_last"), F.max("_inner").alias("_latest_inner")))
    prev_last = F.lag("_last").over(slices)
    summary = summary.withColumn("_opens", prev_last.isNull() | (F.col("_first") - prev_last > F.lit(gap_ms)))
    latest = F.greatest("_latest_inner", F.when(F.col("_opens"), F.col("_first")))
    summary = summary.withColumn("_carried", F.max(latest).over(slices.rowsBetween(Window.unboundedPreceding, -1)))
    entry = summary.select(*keys, "_slice",
                           F.when(F.col("_opens"), F.col("_first")).otherwise(F.col("_carried")).alias("_entry"))
    return (df.join(entry, keys + ["_slice"], "left")
            .withColumn("session_start", F.timestamp_millis(F.coalesce("_start", "_entry")))
            .drop("_ms", "_slice", "_inner", "_start", "_entry"))
