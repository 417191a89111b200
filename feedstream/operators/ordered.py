"""Order-dependent computations that stay distributed on very large inputs.

A window over a whole table (``row_number() OVER (ORDER BY seq)``) moves every
row into one task. Instead we cut the ordering column into contiguous buckets,
compute within each bucket in parallel, and carry one small summary row per
bucket (per key) across bucket boundaries. The summary has at most
``ceil(rows / rows_per_bucket) + 1`` rows per key, which bounds what is
broadcast.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstream.operators.edits import evaluated_once

DEFAULT_ROWS_PER_BUCKET = 1 << 20
# Numbering sorts whole rows and carries one count per bucket, so its buckets can be small.
NUMBERED_ROWS_PER_BUCKET = 1 << 17

# Bounds on what the choice of bucket edges costs the driver.
MOST_BUCKETS = 50_000
SAMPLED_PER_BUCKET = 40

# Largest summary (rows) that may be shipped to every task as a broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, row_bound: int) -> DataFrame:
    """Hint a broadcast only when the caller has proven the side holds at most ``row_bound`` rows."""
    return F.broadcast(df) if row_bound <= BROADCAST_ROW_LIMIT else df


def checked_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a side after counting it; beyond ``limit`` rows leave the join to a shuffle."""
    return F.broadcast(df) if df.count() <= limit else df


def add_buckets(df: DataFrame, order_col: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                bucket_col: str = "_bucket", bounds_from: DataFrame | None = None) -> tuple[DataFrame, int]:
    """Cut ``order_col`` (a long) into contiguous ranges of about ``rows_per_bucket`` rows.

    Bounds come from a random sample, so a few extreme values do not crowd all other rows into one
    bucket. There are at most ``MOST_BUCKETS``, and ``SAMPLED_PER_BUCKET`` sampled values for each reach the
    driver, however long the table is; beyond that buckets grow. Returns the frame with a bucket number and the
    number of buckets, which is also the proven bound on any per-bucket summary. ``bounds_from`` may name a
    cheaper frame whose ``order_col`` covers the same range and has at least as many rows (the raw log behind
    decoded rows), so the bounds cost one column scan.
    """
    source = (df if bounds_from is None else bounds_from).select(order_col).where(F.col(order_col).isNotNull())
    rows = source.count()
    buckets = min(math.ceil(rows / max(1, rows_per_bucket)), MOST_BUCKETS)
    if buckets < 2:
        return df.withColumn(bucket_col, F.lit(0).cast("long")), 1
    # Rounding to a double keeps the order, and equal doubles share a bucket.
    share = min(1.0, SAMPLED_PER_BUCKET * buckets / rows)
    sampled = np.sort(np.asarray(source.sample(share, seed=1).select(F.col(order_col).cast("double")).toArrow().column(0)))
    cuts = np.unique(sampled[np.arange(1, buckets) * len(sampled) // buckets]) if len(sampled) else sampled
    position = F.coalesce(F.col(order_col).cast("double"), F.lit(float("-inf"))).alias("_position")
    bucketed = Bucketizer(splits=[float("-inf"), *cuts.tolist(), float("inf")], inputCol="_position",
                          outputCol=bucket_col).transform(df.select("*", position)).drop("_position")
    return bucketed.withColumn(bucket_col, F.col(bucket_col).cast("long")), len(cuts) + 1


def _keys(keys) -> list[str]:
    return list(keys or [])


def dense_numbering(df: DataFrame, order_cols: list[str], out_col: str = "event_offset",
                    start: int = 0, rows_per_bucket: int = NUMBERED_ROWS_PER_BUCKET,
                    bounds_from: DataFrame | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in the order of ``order_cols`` (distinct values), without gaps.

    Rows are ranked inside buckets of the first order column in parallel; each
    bucket's base is the running sum of the row counts of earlier buckets.
    """
    # Behind the barrier the count branch and the ranked branch share one plan, so the input is computed once.
    bucketed, total = add_buckets(evaluated_once(df), order_cols[0], rows_per_bucket, bounds_from=bounds_from)
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("_bucket", F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_base"))
    within = Window.partitionBy("_bucket").orderBy(*order_cols)
    ranked = bucketed.withColumn("_rank", F.row_number().over(within))
    return (ranked.join(bounded_broadcast(bases, total), "_bucket")
            .withColumn(out_col, (F.lit(start) + F.col("_base") + F.col("_rank") - 1).cast("long"))
            .drop("_bucket", "_base", "_rank"))


def prior_max(df: DataFrame, value_col: str, order_cols: list[str], out_col: str, keys=(),
              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, bounds_from: DataFrame | None = None,
              copies_of: str | None = None) -> DataFrame:
    """Largest ``value_col`` among rows of the same keys that come strictly earlier in order.

    Null for the first row of each key. Within a bucket this is a running
    window; across buckets the maxima of earlier buckets are carried forward.
    ``copies_of`` names a column whose equal values mark identical copies (such
    as ``seq``); copies sit next to each other in the window's order and all but
    one are dropped there, which saves a separate shuffle to remove them first.
    """
    keys = _keys(keys)
    bucketed, total = add_buckets(df, order_cols[0], rows_per_bucket, bounds_from=bounds_from)
    ordered = Window.partitionBy(*keys, "_bucket").orderBy(*order_cols)
    within = ordered.rowsBetween(Window.unboundedPreceding, -1)
    part = bucketed.withColumn("_within", F.max(value_col).over(within))
    if copies_of is not None:
        previous = F.lag(copies_of).over(ordered)
        part = (part.withColumn("_copy", F.coalesce(previous == F.col(copies_of), F.lit(False)))
                .where(~F.col("_copy")).drop("_copy"))
    summary = bucketed.groupBy(*keys, "_bucket").agg(F.max(value_col).alias("_bucket_max"))
    earlier = (Window.partitionBy(*keys).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = summary.select(*keys, "_bucket", F.max("_bucket_max").over(earlier).alias("_carried"))
    carried = bounded_broadcast(carried, total) if not keys else carried
    return (part.join(carried, keys + ["_bucket"], "left")
            .withColumn(out_col, F.greatest(F.col("_within"), F.col("_carried")))
            .drop("_bucket", "_within", "_carried"))
