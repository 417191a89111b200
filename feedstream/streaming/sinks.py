"""Plain Structured Streaming sinks and observed ingest counters.

``to_table`` appends a stream to a named table that SQL can read while the
stream runs. The ``memory`` format keeps the table in the driver and suits
small interactive runs; the default ``parquet`` format writes through the
exactly-once file sink into the shared checkpoint area and names the folder
as a temporary view after each micro-batch. ``to_console`` prints every
micro-batch without truncating values. ``counted`` observes
the delivered rows of every micro-batch and ``IngestTotal`` adds them up for as long as the query runs.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from feedstream.session import fresh_dir


def to_table(df: DataFrame, name: str, fmt: str = "parquet", path: str | None = None,
             checkpoint: str | None = None, available_now: bool = False) -> StreamingQuery:
    spark = df.sparkSession
    if fmt == "memory":
        writer = df.writeStream.outputMode("append").queryName(name).format("memory")
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()
    path = path or fresh_dir(spark, f"{name}-table")
    checkpoint = checkpoint or fresh_dir(spark, f"{name}-checkpoint")
    spark.createDataFrame([], df.schema).createOrReplaceTempView(name)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        _refresh_view(spark, name, path, df)

    writer = df.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint).queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _refresh_view(spark: SparkSession, name: str, path: str, like: DataFrame) -> None:
    spark.read.schema(like.schema).option("basePath", path).parquet(f"{path}/batch=*") \
        .select(*like.columns).createOrReplaceTempView(name)


def to_console(df: DataFrame, rows: int = 2**31 - 2, available_now: bool = False,
               checkpoint: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.format("console").option("truncate", "false").option("numRows", str(rows))
              .option("checkpointLocation", checkpoint or fresh_dir(df.sparkSession, "console-checkpoint")))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def counted(df: DataFrame, name: str = "edits") -> DataFrame:
    """Attach a running row count to a streaming frame as the observed metric ``name``."""
    return df.observe(name, F.count(F.lit(1)).alias("rows"))


class IngestTotal(StreamingQueryListener):
    """Rows that ``counted`` saw, over all micro-batches of the queries started after ``spark.streams.addListener``."""

    def __init__(self, name: str = "edits"):
        self.name, self.total, self.last, self.ended = name, 0, {}, threading.Event()

    def onQueryStarted(self, event) -> None:
        self.ended.clear()

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        metric = progress.observedMetrics.get(self.name)
        if metric is not None and progress.batchId > self.last.get(progress.runId, -1):
            self.last[progress.runId] = progress.batchId
            self.total += metric["rows"]

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.last.pop(event.runId, None)
        self.ended.set()

    def final(self, timeout_s: float = 60) -> int:
        """The total after the query has ended and its last report has arrived."""
        if not self.ended.wait(timeout_s):
            raise TimeoutError("the query has not ended yet")
        return self.total
