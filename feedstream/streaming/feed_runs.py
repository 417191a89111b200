"""Drain several feeds in runs of limited time, with exact totals at every stop.

A run ends between two micro-batches: one that has begun is finished, the next one is
left to the next run. So what a feed has delivered is what its tables hold, and totals
are counted from these tables whenever they are wanted, also after a restart.
"""

from __future__ import annotations

import time

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedstream.operators.edits import valid_edits
from feedstream.operators.tweets import statuses
from feedstream.schemas import TWEET_COLUMNS
from feedstream.sources.logs import read_log
from feedstream.streaming.tables import append_new_keys, read_table

# What each feed delivers, from a batch of its landed lines.
FEEDS = {
    "edits": valid_edits,
    "tweets": lambda lines: statuses(lines).select("seq", "status_id", *TWEET_COLUMNS),
}


class RunEnded(Exception):
    """Raised by a micro-batch that would begin after the end of its run."""


def _start(spark: SparkSession, feed: str, log_path: str, out: str, ends: float, limits: dict) -> StreamingQuery:
    begun = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        if begun and time.monotonic() >= ends:
            raise RunEnded(feed)
        begun.append(batch_id)
        batch = batch.persist()
        append_new_keys(FEEDS[feed](batch), batch_id, f"{out}/{feed}/events")
        append_new_keys(batch.select("seq"), batch_id, f"{out}/{feed}/lines")
        batch.unpersist()

    stream = read_log(spark, log_path, streaming=True, **limits)
    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out}/{feed}/checkpoint")
            .trigger(availableNow=True).queryName(f"{feed}-run").start())


def run_feeds(spark: SparkSession, logs: dict[str, str], out: str, run_seconds: float,
              max_files: int | None = None, max_bytes: str | None = None) -> bool:
    """Go on reading ``logs`` (a landed log for each of ``FEEDS``) for about ``run_seconds``; return whether anything is left.

    No micro-batch takes more than the limit, but at least one file, and every run finishes at least one.
    """
    ends = time.monotonic() + run_seconds
    queries = [_start(spark, feed, path, out, ends, {"max_files": max_files, "max_bytes": max_bytes}) for feed, path in logs.items()]
    left = False
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            if RunEnded.__name__ not in str(error):
                raise
            left = True
    return left


def feed_totals(spark: SparkSession, out: str) -> DataFrame:
    """Per feed the distinct lines read and the events delivered by all runs so far."""
    def rows(path: str) -> int:
        table = read_table(spark, path)
        return 0 if table is None else table.count()

    return spark.createDataFrame([(feed, rows(f"{out}/{feed}/lines"), rows(f"{out}/{feed}/events")) for feed in FEEDS],
                                 "feed string, lines long, accepted long")
