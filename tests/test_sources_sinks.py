"""Typed sources and plain sinks: batch equals stream, named tables, console, observed counts."""

import os
import uuid

from feedstream.sources.feeds import read_edits, read_tweets
from feedstream.sources.logs import table_path
from feedstream.streaming.jobs import run_to_end
from feedstream.streaming.sinks import IngestTotal, counted, to_console, to_table


def _scratch(spark, label):
    return os.path.join(spark.sparkContext.getCheckpointDir().replace("file:", ""), f"{label}-{uuid.uuid4().hex}")


def test_stream_equals_batch_for_one_channel(spark, sf001):
    path = table_path(sf001, "irc_log")
    batch = read_edits(spark, path, streaming=False)
    name = f"edits_{uuid.uuid4().hex[:6]}"
    query = to_table(read_edits(spark, path), name, available_now=True)
    assert spark.table(name).columns == batch.columns
    run_to_end(query)
    got = sorted(tuple(r) for r in spark.table(name).collect())
    assert got == sorted(tuple(r) for r in batch.collect())


def test_memory_table_and_observed_count(spark, sf001):
    path = table_path(sf001, "irc_log")
    name = f"mem_{uuid.uuid4().hex[:6]}"
    total = IngestTotal()
    spark.streams.addListener(total)
    run_to_end(to_table(counted(read_edits(spark, path, channel=None)), name, fmt="memory",
                                available_now=True))
    n = spark.sql(f"SELECT * FROM {name}").count()
    assert n == read_edits(spark, path, channel=None, streaming=False).count()
    assert total.final() == n
    spark.streams.removeListener(total)


def test_console_delivers_every_landed_row(spark, odd):
    # The console sink prints from the JVM; the query's progress shows what it consumed.
    query = to_console(read_tweets(spark, table_path(odd, "tweet_log")), available_now=True,
                       checkpoint=_scratch(spark, "console"))
    run_to_end(query)
    consumed = sum(p["numInputRows"] for p in query.recentProgress)
    assert consumed == spark.read.parquet(table_path(odd, "tweet_log")).count()
