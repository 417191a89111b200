"""Exactly-once keyed tables written from micro-batches.

Streaming queries here deliver through ``foreachBatch`` into Parquet tables
laid out as ``<table>/batch=<id>/...``. Each micro-batch:

1. drops copies of a key inside the batch,
2. anti-joins against rows already written for the same keys: a small index
   (``_bounds``: the stretches of keys each batch touched) names the earlier
   batch folders with keys in the same stretches, and only those stretches
   are read, so one old copy costs one more range and not the whole history,
3. overwrites its own ``batch=<id>`` folder, so a retried batch replaces
   its earlier attempt instead of adding to it, then records its bounds.
   Every ``SNAPSHOT_EVERY`` batches the index is also written whole as one
   snapshot (``_bounds_snapshots``), so a batch reads one snapshot and a
   bounded number of records, however long the stream has run.

State therefore lives in ordinary tables in the shared checkpoint area, not
in executor memory, and never grows with the number of keys seen. Because
segments land in key order, a batch usually overlaps only its predecessor.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "batch"


def as_dealt(handle: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Let the shuffles of a micro-batch have as many partitions as it was dealt into, if those are more than usual.

    The setting is made on the stream's own session.
    """
    def sized(batch: DataFrame, batch_id: int) -> None:
        conf, parts = batch.sparkSession.conf, batch.rdd.getNumPartitions()
        if parts > int(conf.get("spark.sql.shuffle.partitions")):
            conf.set("spark.sql.shuffle.partitions", str(parts))
        handle(batch, batch_id)
    return sized


def _has_data(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds at least one visible Parquet file, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next().getPath()
        name = status.getName()
        relative = status.toUri().getPath()[len(hpath.toUri().getPath()):]
        hidden = any(part.startswith(("_", ".")) for part in relative.split("/") if part)
        if name.endswith(".parquet") and not hidden:
            return True
    return False


def with_batch_schema(schema: StructType, partition_by: list[str] | None = None) -> StructType:
    fields = [f for f in schema.fields if f.name not in (partition_by or [])]
    parts = [f for f in schema.fields if f.name in (partition_by or [])]
    return StructType(fields + [StructField(BATCH_COLUMN, LongType())] + parts)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """Read a keyed table written by ``append_new_keys``; ``None`` if nothing was written yet."""
    if not _has_data(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", path).parquet(path)


BOUNDS_FOLDER = "_bounds"


BOUNDS_SNAPSHOTS = "_bounds_snapshots"
# Every this many batches the bounds index is rewritten as one snapshot, so a batch reads one
# snapshot and fewer than this many single-batch records instead of one file per batch ever written.
SNAPSHOT_EVERY = 64
# Keys that agree above this many low bits fall into one stretch of the index.
STRETCH_BITS = 16


def _read_bounds(spark: SparkSession, folders: list[str], base: str) -> DataFrame:
    frame = spark.read.option("basePath", base).parquet(*folders)
    return frame.select("lo", "hi", F.col(BATCH_COLUMN).cast("long").alias(BATCH_COLUMN))


def _bounds_before(spark: SparkSession, path: str, batch_id: int, every: int | None = None) -> DataFrame | None:
    """Key stretches of the batches written before ``batch_id``, or None if there are none.

    Reads the latest snapshot below ``batch_id`` and the records of the batches
    after it, found by name. A table without that snapshot (written before
    snapshots existed, or by batch ids that jumped) falls back to the whole index.
    """
    every = every or SNAPSHOT_EVERY
    root = path.rstrip("/")
    index = f"{root}/{BOUNDS_FOLDER}"
    last = ((batch_id - 1) // every) * every if batch_id > 0 else 0
    snapshot = f"{root}/{BOUNDS_SNAPSHOTS}/upto={last}"
    if last >= every and not _has_data(spark, snapshot):
        return _read_bounds(spark, [index], index) if _has_data(spark, index) else None
    first = last + 1 if last >= every else 0
    records = [f for f in (f"{index}/{BATCH_COLUMN}={b}" for b in range(first, batch_id)) if _has_data(spark, f)]
    parts = [_read_bounds(spark, records, index)] if records else []
    if last >= every:
        parts.append(spark.read.parquet(snapshot).select("lo", "hi", F.col(BATCH_COLUMN).cast("long")))
    if not parts:
        return None
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _record_bounds(spark: SparkSession, path: str, batch_id: int, bounds: DataFrame, every: int | None = None) -> None:
    """Write this batch's bounds record; on every ``every``-th batch also the snapshot up to it."""
    every = every or SNAPSHOT_EVERY
    root = path.rstrip("/")
    record = f"{root}/{BOUNDS_FOLDER}/{BATCH_COLUMN}={batch_id}"
    bounds.write.mode("overwrite").parquet(record)
    if batch_id < every or batch_id % every:
        return
    earlier = _bounds_before(spark, path, batch_id, every)
    mine = _read_bounds(spark, [record], f"{root}/{BOUNDS_FOLDER}")
    snapshot = mine if earlier is None else earlier.unionByName(mine)
    snapshot.write.mode("overwrite").parquet(f"{root}/{BOUNDS_SNAPSHOTS}/upto={batch_id}")


def _touched(batch: DataFrame, key: str) -> DataFrame:
    """Smallest and largest key (lo, hi) in every stretch of keys that a batch touches, as one partition.

    Only these few rows are brought together. To coalesce would put all partitions of the grouping into one task.
    """
    return (batch.where(F.col(key).isNotNull()).groupBy(F.shiftright(F.col(key), STRETCH_BITS).alias("stretch"))
            .agg(F.min(key).alias("lo"), F.max(key).alias("hi")).select("lo", "hi").repartition(1))


def _keys_seen(spark: SparkSession, path: str, batch_id: int, key: str) -> DataFrame | None:
    """Keys that earlier batches wrote in the stretches recorded for ``batch_id``, or None if there are none."""
    root = path.rstrip("/")
    earlier = _bounds_before(spark, path, batch_id)
    if earlier is None:
        return None
    index = f"{root}/{BOUNDS_FOLDER}"
    mine = _read_bounds(spark, [f"{index}/{BATCH_COLUMN}={batch_id}"], index).select(
        F.col("lo").alias("first"), F.col("hi").alias("last"), F.shiftright("lo", STRETCH_BITS).alias("stretch"))
    hits = (earlier.where(F.col(BATCH_COLUMN) != batch_id).withColumn("stretch", F.shiftright("lo", STRETCH_BITS))
            .join(mine, "stretch").where("lo <= last and hi >= first")
            .groupBy(BATCH_COLUMN).agg(F.min("first").alias("first"), F.max("last").alias("last")).collect())
    parts = [spark.read.parquet(folder).where(F.col(key).between(hit["first"], hit["last"])).select(key)
             for hit in hits if _has_data(spark, folder := f"{root}/{BATCH_COLUMN}={hit[BATCH_COLUMN]}")]
    return reduce(DataFrame.unionByName, parts) if parts else None


def append_new_keys(batch: DataFrame, batch_id: int, path: str, key: str = "seq",
                    partition_by: list[str] | None = None, prepare=None,
                    metrics: dict[str, Column] | None = None, observed: dict | None = None) -> DataFrame:
    """Write the rows of ``batch`` whose key is not yet in the table; return what was written.

    ``prepare`` may transform the new rows before they are written (for
    example to number them). The returned frame reads the written folder
    back, so later steps of the same micro-batch do not recompute the batch.
    ``observed`` receives ``metrics`` (by default ``rows``, their number),
    gathered from the new rows while they are written.
    """
    spark = batch.sparkSession
    rows = batch
    _record_bounds(spark, path, batch_id, _touched(batch, key))
    seen = _keys_seen(spark, path, batch_id, key)
    if seen is not None:
        rows = rows.join(seen, key, "left_anti")
    # After a shuffled anti-join the rows are already clustered by key, so this adds no exchange.
    rows = rows.dropDuplicates([key])
    if prepare is not None:
        rows = prepare(rows)
    if partition_by:
        # Few writers per output partition value; adaptive execution gives a hot value several.
        rows = rows.hint("rebalance", *partition_by)
    columns = rows.columns
    observation = Observation()
    if observed is not None:
        wanted = metrics or {"rows": F.count(F.lit(1))}
        rows = rows.observe(observation, *[metric.alias(name) for name, metric in wanted.items()])
    target = f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"
    writer = rows.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    if observed is not None:
        observed.update(observation.get)
    written = spark.read.schema(rows.schema).option("basePath", target).parquet(target) \
        if _has_data(spark, target) else batch.sparkSession.createDataFrame([], rows.schema)
    return written.select(*columns)


def numbered_folders(spark: SparkSession, path: str, prefix: str = BATCH_COLUMN) -> dict[int, str]:
    """Child folders named ``<prefix>=<n>`` that hold data, by number, via the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return {}
    found = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            folder = f"{path.rstrip('/')}/{name}"
            if _has_data(spark, folder):
                found[int(name.split("=", 1)[1])] = folder
    return found


def overwrite_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write a per-batch result (a delta or a bookkeeping row) idempotently."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")
