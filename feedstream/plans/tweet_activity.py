"""Reports over the social-media stream: classification, projection, activity and graphs.

Counting reports fold redeliveries first (one row per status_id, the smallest
seq kept) with a single partial aggregation; screen names compare in lower
case. Rankings use ``row_number() <= k`` so each task pre-limits its groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedstream.functions.tweets import hashtags, mentions
from feedstream.operators.edits import distinct_seq
from feedstream.operators.tweets import classify_lines, in_language, notice_kinds, written_statuses
from feedstream.plans.inputs import RELAY_LOG, TWEET_LOG, folded_statuses, log_by_name, tweet_log, unique_edits, unique_statuses

TOP_K = 10


def _top(df: DataFrame, group: list[str], order: list, k: int = TOP_K) -> DataFrame:
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col("rank") <= k)


def _lower_user(df: DataFrame) -> DataFrame:
    return df.withColumn("user", F.lower("user"))


def tweet_status_filter(spark: SparkSession, tables: str) -> DataFrame:
    return distinct_seq(classify_lines(tweet_log(spark, tables)).select("seq", "kind"))


def tweet_projection(spark: SparkSession, tables: str) -> DataFrame:
    return unique_statuses(spark, tables).select("seq", "text", "user", "lang", "createdDate", "isRetweeted")


def tweet_lang_filter(spark: SparkSession, tables: str, lang: str = "en") -> DataFrame:
    return in_language(tweet_projection(spark, tables), lang)


def per_lang_minute(tweets: DataFrame) -> DataFrame:
    return (tweets.where(F.col("createdDate").isNotNull())
            .groupBy("lang", F.date_trunc("minute", "createdDate").alias("minute"))
            .agg(F.count(F.lit(1)).alias("tweets"), F.count(F.when(F.col("isRetweeted"), 1)).alias("retweets")))


def retweet_share(tweets: DataFrame) -> DataFrame:
    return (tweets.where(F.col("createdDate").isNotNull())
            .groupBy("lang", F.date_trunc("hour", "createdDate").alias("hour"))
            .agg(F.count(F.lit(1)).alias("tweets"), F.count(F.when(F.col("isRetweeted"), 1)).alias("retweets"))
            .withColumn("retweet_share", F.col("retweets") / F.col("tweets")))


def top_tweeters(tweets: DataFrame, k: int = TOP_K) -> DataFrame:
    counts = (_lower_user(tweets).where(F.col("createdDate").isNotNull() & F.col("user").isNotNull())
              .groupBy(F.to_date("createdDate").alias("day"), "user")
              .agg(F.count(F.lit(1)).alias("tweets"), F.count(F.when(F.col("isRetweeted"), 1)).alias("retweets")))
    return (_top(counts, ["day"], [F.desc("tweets"), F.asc("user")], k)
            .select("day", "rank", "user", "tweets", "retweets"))


def trending_hashtags(tweets: DataFrame, k: int = TOP_K) -> DataFrame:
    tagged = (_lower_user(tweets).where(F.col("createdDate").isNotNull())
              .select(F.date_trunc("hour", "createdDate").alias("hour"), "user",
                      F.explode(hashtags(F.col("text"))).alias("hashtag")))
    counts = (tagged.groupBy("hour", "hashtag")
              .agg(F.count(F.lit(1)).alias("tweets"), F.countDistinct("user").alias("users")))
    return (_top(counts, ["hour"], [F.desc("tweets"), F.asc("hashtag")], k)
            .select("hour", "rank", "hashtag", "tweets", "users"))


def mention_graph(tweets: DataFrame) -> DataFrame:
    pairs = (_lower_user(tweets).where(F.col("user").isNotNull())
             .select(F.col("user").alias("source"), F.explode(mentions(F.col("text"))).alias("target"))
             .where(F.col("source") != F.col("target")))
    return pairs.groupBy("source", "target").agg(F.count(F.lit(1)).alias("statuses"))


def redeliveries(tweets: DataFrame) -> DataFrame:
    """Status ids delivered under two or more seq values (tweets are one row per seq)."""
    first = F.min_by("user", "seq")
    return (tweets.where(F.col("status_id").isNotNull())
            .groupBy("status_id")
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.count(F.lit(1)).alias("deliveries"), first.alias("user"))
            .where(F.col("deliveries") >= 2))


def after_deletions(tweets: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    """Statuses whose id no delete notice names; a null id is always kept."""
    return (tweets.join(deleted_ids, tweets["status_id"] == deleted_ids["deleted_id"], "left_anti")
            .select("status_id", "seq", "text", "user", "lang", "createdDate", "isRetweeted"))


def notice_summary(kinds: DataFrame) -> DataFrame:
    hour = F.date_trunc("hour", F.timestamp_millis("received_ms"))

    def kind_count(kind: str):
        return F.count(F.when(F.col("kind") == kind, 1))

    return (kinds.groupBy(hour.alias("hour"))
            .agg(kind_count("status").alias("statuses"), kind_count("delete").alias("deletes"),
                 kind_count("limit").alias("limits"), kind_count("scrub_geo").alias("scrub_geos"),
                 kind_count("warning").alias("warnings"), kind_count("malformed").alias("malformed"),
                 F.max("track").alias("max_track")))


def with_lag(tweets: DataFrame) -> DataFrame:
    lag = F.col("received_ms") - F.unix_millis(F.col("createdDate"))
    return (tweets.where(F.col("createdDate").isNotNull())
            .withColumn("lag_ms", lag)
            .withColumn("hour", F.date_trunc("hour", F.timestamp_millis("received_ms"))))


def delivery_lag(tweets: DataFrame, late_minutes: float = 5) -> DataFrame:
    late_ms = int(late_minutes * 60 * 1000)
    return (with_lag(tweets).groupBy("hour")
            .agg(F.count(F.lit(1)).alias("statuses"), F.avg("lag_ms").alias("mean_lag_ms"),
                 F.max("lag_ms").alias("max_lag_ms"),
                 F.count(F.when(F.col("lag_ms") > late_ms, 1)).alias("late_statuses")))


def lag_quantiles(tweets: DataFrame, accuracy: int = 1000) -> DataFrame:
    q = F.percentile_approx("lag_ms", [0.5, 0.99], accuracy)
    return (with_lag(tweets).groupBy("hour")
            .agg(F.count(F.lit(1)).alias("statuses"), q.alias("q"))
            .select("hour", "statuses", F.col("q")[0].alias("p50_lag_ms"), F.col("q")[1].alias("p99_lag_ms")))


def approx_distinct_tweeters(tweets: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (_lower_user(tweets).where(F.col("user").isNotNull() & F.col("createdDate").isNotNull())
            .groupBy("lang", F.to_date("createdDate").alias("day"))
            .agg(F.greatest(F.approx_count_distinct("user", rsd), F.lit(1)).cast("long")
                 .alias("accounts_estimate")))


def top_retweeted(tweets: DataFrame, k: int = TOP_K) -> DataFrame:
    retweets = (_lower_user(tweets)
                .where(F.col("isRetweeted") & F.col("createdDate").isNotNull())
                .withColumn("day", F.to_date("createdDate")))
    counts = (retweets.groupBy("day", "original_id")
              .agg(F.count(F.lit(1)).alias("retweets"), F.countDistinct("user").alias("retweeters"),
                   F.lower(F.min_by("original_user", F.when(F.col("original_user").isNotNull(), F.col("seq")))).alias("original_user")))
    return (_top(counts, ["day"], [F.desc("retweets"), F.asc_nulls_last("original_id")], k)
            .select("day", "rank", "original_id", "original_user", "retweets", "retweeters"))


def cross_feed(edits_received: DataFrame, tweets_received: DataFrame) -> DataFrame:
    """Edits and statuses per minute of receive time; a full outer join of two small aggregates."""
    minute = F.date_trunc("minute", F.timestamp_millis("received_ms"))
    e = edits_received.groupBy(minute.alias("minute")).agg(F.count(F.lit(1)).alias("edits"))
    t = tweets_received.groupBy(minute.alias("minute")).agg(F.count(F.lit(1)).alias("tweets"))
    return (e.join(t, "minute", "full")
            .select("minute", F.coalesce("edits", F.lit(0)).alias("edits"),
                    F.coalesce("tweets", F.lit(0)).alias("tweets")))


# Jobs over a folder of landed tables.

def tweets_per_lang_minute(spark: SparkSession, tables: str) -> DataFrame:
    return per_lang_minute(folded_statuses(spark, tables))


def retweet_share_per_lang_hour(spark: SparkSession, tables: str) -> DataFrame:
    return retweet_share(folded_statuses(spark, tables))


def top_tweeters_per_day(spark: SparkSession, tables: str) -> DataFrame:
    return top_tweeters(folded_statuses(spark, tables))


def trending_hashtags_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    return trending_hashtags(folded_statuses(spark, tables))


def mention_edges(spark: SparkSession, tables: str) -> DataFrame:
    return mention_graph(folded_statuses(spark, tables))


def status_redelivery_report(spark: SparkSession, tables: str) -> DataFrame:
    return redeliveries(unique_statuses(spark, tables))


def tweets_after_deletions(spark: SparkSession, tables: str) -> DataFrame:
    deleted = (notice_kinds(tweet_log(spark, tables)).where(F.col("deleted_id").isNotNull())
               .select("deleted_id").distinct())
    return after_deletions(folded_statuses(spark, tables), deleted)


def stream_notice_summary(spark: SparkSession, tables: str) -> DataFrame:
    return notice_summary(distinct_seq(notice_kinds(tweet_log(spark, tables))))


def tweet_delivery_lag_per_hour(spark: SparkSession, tables: str, late_minutes: float = 5) -> DataFrame:
    return delivery_lag(unique_statuses(spark, tables), late_minutes)


def tweet_lag_quantiles_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    return lag_quantiles(unique_statuses(spark, tables))


def approx_distinct_tweeters_per_lang_day(spark: SparkSession, tables: str) -> DataFrame:
    return approx_distinct_tweeters(unique_statuses(spark, tables))


def top_retweeted_originals_per_day(spark: SparkSession, tables: str) -> DataFrame:
    return top_retweeted(folded_statuses(spark, tables, detail=True))


def cross_feed_minute_activity(spark: SparkSession, tables: str) -> DataFrame:
    edits = unique_edits(spark, tables, keep=("received_ms",)).select("received_ms")
    tweets = unique_statuses(spark, tables).select("received_ms")
    return cross_feed(edits, tweets)


def _topic(text):
    """What names one topic in both feeds: lower case, without spaces and underscores."""
    return F.translate(F.lower(text), " _", "")


def topics_in_both(edits: DataFrame, tweets: DataFrame) -> DataFrame:
    """Hours and topics with both a status that carries the hashtag and an edit of a page with that title.

    Either feed is counted per hour and topic before they meet, so a hot hashtag or page is one row in the join.
    """
    hour = F.date_trunc("hour", F.timestamp_millis("received_ms")).alias("hour")
    tags = F.array_distinct(F.transform(hashtags(F.col("text")), _topic))
    tweeted = (tweets.select(hour, F.explode(tags).alias("topic")).where("topic <> ''")
               .groupBy("hour", "topic").agg(F.count(F.lit(1)).alias("tweets")))
    edited = (edits.select(hour, _topic(F.col("title")).alias("topic"), F.lower("channel").alias("channel")).where("topic <> ''")
              .groupBy("hour", "topic").agg(F.count(F.lit(1)).alias("edits"), F.countDistinct("channel").alias("channels")))
    return tweeted.join(edited, ["hour", "topic"]).select("hour", "topic", "tweets", "edits", "channels")


def topics_in_both_feeds(spark: SparkSession, tables: str) -> DataFrame:
    return topics_in_both(unique_edits(spark, tables, keep=("received_ms",)), folded_statuses(spark, tables))


def tweet_reference_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Statuses of the direct and the relayed stream in one typed table, told apart by ``log``."""
    logs = [distinct_seq(written_statuses(log_by_name(spark, tables, name))).select(F.lit(name).alias("log"), "*")
            for name in (TWEET_LOG, RELAY_LOG)]
    return logs[0].unionByName(logs[1])
