"""DataFrame operators that turn a landed social-stream log into typed tweets.

Lines are classified as a status, one of four notice kinds, or malformed. Only
statuses become tweets; a deletion notice never retracts an earlier row here
(``plans.tweet_activity.tweets_after_deletions`` honours them on request).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstream.functions import tweets as T
from feedstream.operators.edits import LANDED_COLUMNS, evaluated_once
from feedstream.schemas import TWEET_COLUMNS


def classify_lines(log: DataFrame) -> DataFrame:
    """Every landed line with its kind and the parsed JSON document: seq, received_ms, kind, doc."""
    doc = T.parse(F.col("line"))
    classified = (log.select("seq", "received_ms", doc.alias("doc"))
                  .withColumn("kind", T.line_kind(F.col("doc"))))
    return evaluated_once(classified, LANDED_COLUMNS)


def statuses(log: DataFrame, detail: bool = False) -> DataFrame:
    """Statuses as typed rows: seq, received_ms, status_id and the five public columns.

    ``detail`` adds the retweeted original's id and author for retweet analysis.
    Copies of one seq are not merged here.
    """
    classified = classify_lines(log).where(F.col("kind") == "status")
    doc = F.col("doc")
    columns = [
        "seq", "received_ms",
        T.integer_member(doc, "$.id").alias("status_id"),
        T.string_member(doc, "$.text").alias("text"),
        T.string_member(doc, "$.user.screen_name").alias("user"),
        T.string_member(doc, "$.lang").alias("lang"),
        T.created_date(T.string_member(doc, "$.created_at")).alias("createdDate"),
        T.is_retweet(doc).alias("isRetweeted"),
    ]
    if detail:
        columns += [
            T.integer_member(doc, "$.retweeted_status.id").alias("original_id"),
            T.string_member(doc, "$.retweeted_status.user.screen_name").alias("original_user"),
        ]
    return classified.select(*columns)


def written_statuses(log: DataFrame) -> DataFrame:
    """Statuses of unevenly written logs: ids may be strings, and names and languages may be numbers.

    Ids count when they are written as digits only; names and languages keep their characters. Everything else is
    null there, and never costs the row. Copies of one seq are not merged here.
    """
    doc, written = F.col("doc"), F.col("written")
    parsed = evaluated_once(log.select("seq", T.parse(F.col("line")).alias("doc"), T.parse(T.numbers_as_strings(F.col("line"))).alias("written")),
                            LANDED_COLUMNS)
    return parsed.where(T.line_kind(doc) == "status").select(
        "seq",
        T.written_integer(written, "$.id").alias("status_id"),
        T.string_member(doc, "$.text").alias("text"),
        T.written_member(written, "$.user.screen_name").alias("user"),
        T.written_member(written, "$.lang").alias("lang"),
        T.created_date(T.string_member(doc, "$.created_at")).alias("createdDate"),
        T.is_retweet(doc).alias("isRetweeted"),
        T.written_integer(written, "$.retweeted_status.id").alias("original_id"),
        T.written_member(written, "$.retweeted_status.user.screen_name").alias("original_user"))


def tweet_rows(tweets: DataFrame) -> DataFrame:
    return tweets.select(*TWEET_COLUMNS)


def in_language(tweets: DataFrame, lang: str = "en") -> DataFrame:
    """Tweets whose lang equals ``lang`` exactly; a null lang never matches."""
    return tweets.where(F.col("lang") == F.lit(lang))


def fold_redeliveries(tweets: DataFrame) -> DataFrame:
    """One row per status: redeliveries of one status_id fold to the smallest seq.

    A null status_id counts once per seq. One aggregation with map-side
    partial ``min_by`` does both the copy removal and the folding.
    """
    key = F.struct(F.col("status_id").alias("id"),
                   F.when(F.col("status_id").isNull(), F.col("seq")).alias("seq_if_unknown"))
    payload = [c for c in tweets.columns]
    folded = (tweets.groupBy(key.alias("fold_key"))
              .agg(F.min_by(F.struct(*payload), F.col("seq")).alias("row")))
    return folded.select("row.*")


def notice_kinds(log: DataFrame) -> DataFrame:
    """seq, received_ms, kind and, for limit notices, the reported undelivered count."""
    classified = classify_lines(log)
    return classified.select(
        "seq", "received_ms", "kind",
        F.when(F.col("kind") == "limit",
               T.integer_member(F.col("doc"), "$.limit.track")).alias("track"),
        F.when(F.col("kind") == "delete",
               T.integer_member(F.col("doc"), "$.delete.status.id")).alias("deleted_id"))
