"""Typed feed sources: a landed log read as edits or tweets, as a batch or a stream.

``read_edits`` gives one channel's edits (all channels with ``channel=None``)
in the edit source's seven public columns, or with the flag booleans, flag code
and flag mask when ``extended``. ``read_tweets`` gives the five public tweet
columns. Both are stateless decodes of the landed rows: on a stream, copies
of a seq landing in different micro-batches are merged by the delivering sink
(``streaming.tables.append_new_keys``); on a batch, ``distinct=True`` merges them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedstream.operators.edits import DEFAULT_CHANNEL, distinct_seq, edit_rows, valid_edits
from feedstream.operators.tweets import statuses, tweet_rows
from feedstream.sources.logs import read_log


def read_edits(spark: SparkSession, path: str, channel: str | None = DEFAULT_CHANNEL, streaming: bool = True,
               extended: bool = False, with_seq: bool = False, distinct: bool = False,
               max_files: int | None = None, max_bytes: str | None = None) -> DataFrame:
    edits = valid_edits(read_log(spark, path, streaming, max_files, max_bytes), channel=channel, extended=extended)
    if distinct and not streaming:
        edits = distinct_seq(edits)
    return edits if with_seq else edit_rows(edits, extended)


def read_tweets(spark: SparkSession, path: str, streaming: bool = True, with_seq: bool = False,
                distinct: bool = False, max_files: int | None = None, max_bytes: str | None = None) -> DataFrame:
    tweets = statuses(read_log(spark, path, streaming, max_files, max_bytes))
    if distinct and not streaming:
        tweets = distinct_seq(tweets)
    return tweets if with_seq else tweet_rows(tweets)
