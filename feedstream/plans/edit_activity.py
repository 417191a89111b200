"""Activity reports over decoded wiki edits.

Every report takes typed edits (one row per seq, channel in lower case, with
``day`` and ``hour``; see ``plans.inputs.channel_edits``) and is a grouped
aggregate with map-side partial aggregation, so a hot channel, page or editor
is pre-aggregated in every task before anything is shuffled. Top-k rankings use
``row_number() <= k``, which Spark turns into a per-task group limit ahead of
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedstream.functions.edits import is_address, namespace_of
from feedstream.operators.edits import evaluated_once
from feedstream.operators.ordered import prior_max
from feedstream.operators.sessions import session_starts
from feedstream.plans.inputs import channel_edits
from feedstream.session import work_root

TOP_K = 10


def _top(df: DataFrame, group: list[str], order: list, k: int = TOP_K) -> DataFrame:
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col("rank") <= k)


def per_channel_minute(edits: DataFrame) -> DataFrame:
    return (edits.groupBy("channel", F.date_trunc("minute", "timestamp").alias("minute"))
            .agg(F.count(F.lit(1)).alias("edits"), F.countDistinct("user").alias("editors")))


def volume_per_channel_hour(edits: DataFrame) -> DataFrame:
    diff = F.col("byteDiff").cast("long")
    return (edits.groupBy("channel", "hour")
            .agg(F.count(F.lit(1)).alias("edits"),
                 F.coalesce(F.sum(F.when(diff > 0, diff)), F.lit(0)).cast("long").alias("bytes_added"),
                 F.coalesce(F.sum(F.when(diff < 0, -diff)), F.lit(0)).cast("long").alias("bytes_removed"),
                 F.sum(diff).cast("long").alias("net_bytes"),
                 F.count(F.when(diff == 0, 1)).alias("zero_edits")))


def top_titles(edits: DataFrame, k: int = TOP_K) -> DataFrame:
    counts = (edits.groupBy("channel", "day", "title")
              .agg(F.count(F.lit(1)).alias("edits"), F.countDistinct("user").alias("editors")))
    return (_top(counts, ["channel", "day"], [F.desc("edits"), F.asc("title")], k)
            .select("channel", "day", "rank", "title", "edits", "editors"))


def top_editors(edits: DataFrame, k: int = TOP_K) -> DataFrame:
    counts = (edits.groupBy("channel", "day", "user")
              .agg(F.count(F.lit(1)).alias("edits"),
                   F.sum(F.col("byteDiff").cast("long")).alias("net_bytes"),
                   F.countDistinct("title").alias("pages")))
    return (_top(counts, ["channel", "day"], [F.desc("edits"), F.asc("user")], k)
            .select("channel", "day", "rank", "user", "edits", "net_bytes", "pages"))


def bot_share(edits: DataFrame) -> DataFrame:
    return (edits.groupBy("channel", "hour")
            .agg(F.count(F.lit(1)).alias("edits"), F.count(F.when(F.col("isBotEdit"), 1)).alias("bot_edits"))
            .withColumn("bot_share", F.col("bot_edits") / F.col("edits")))


def flag_masks(edits: DataFrame) -> DataFrame:
    counts = (edits.groupBy("channel", "flagMask")
              .agg(F.max("flag").alias("flag"), F.count(F.lit(1)).alias("edits")))
    per_channel = Window.partitionBy("channel")
    return (counts.withColumn("share", F.col("edits") / F.sum("edits").over(per_channel))
            .select("channel", "flagMask", "flag", "edits", "share"))


def new_pages(edits: DataFrame) -> DataFrame:
    return (edits.where(F.col("isNew"))
            .select("seq", "timestamp", "channel", "title", "user", "byteDiff", "isBotEdit", "isUnpatrolled"))


def namespaces(edits: DataFrame) -> DataFrame:
    return (edits.groupBy("channel", namespace_of(F.col("title")).alias("namespace"))
            .agg(F.count(F.lit(1)).alias("edits"), F.countDistinct("title").alias("pages"),
                 F.countDistinct("user").alias("editors")))


def anonymous_share(edits: DataFrame) -> DataFrame:
    anon = is_address(F.col("user"))
    return (edits.groupBy("channel", "day")
            .agg(F.count(F.lit(1)).alias("edits"),
                 F.count(F.when(anon, 1)).alias("anonymous_edits"),
                 F.countDistinct(F.when(anon, F.col("user"))).alias("anonymous_users"))
            .withColumn("anonymous_share", F.col("anonymous_edits") / F.col("edits"))
            .select("channel", "day", "edits", "anonymous_edits", "anonymous_share", "anonymous_users"))


def distinct_editors(edits: DataFrame) -> DataFrame:
    return (edits.groupBy("channel", "day")
            .agg(F.countDistinct("user").alias("editors"), F.count(F.lit(1)).alias("edits")))


def approx_distinct_editors(edits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per channel and day; each group keeps a fixed-size sketch."""
    return (edits.groupBy("channel", "day")
            .agg(F.greatest(F.approx_count_distinct("user", rsd), F.lit(1)).cast("long")
                 .alias("editors_estimate")))


def byte_diff_quantiles(edits: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile per channel from a bounded-size quantile summary."""
    q = F.percentile_approx("byteDiff", [0.5, 0.9, 0.99], accuracy)
    return (edits.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("edits"), q.alias("q"))
            .select("channel", "edits", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def heavy_hitters(edits: DataFrame, support: float = 0.001) -> DataFrame:
    """(channel, title) pairs holding at least ``support`` of all edits.

    Counts are combined map-side per task and merged by key, so memory per task
    stays bounded (the hash aggregate spills). The counts are checkpointed, so
    that their total, which the threshold needs, costs no second decode.
    """
    work_root(edits.sparkSession)
    counts = edits.groupBy("channel", "title").agg(F.count(F.lit(1)).alias("edits_estimate")).checkpoint()
    total = counts.agg(F.sum("edits_estimate")).first()[0] or 0
    return counts.where(F.col("edits_estimate") >= F.lit(support * total))


def channel_ranking(edits: DataFrame) -> DataFrame:
    counts = edits.groupBy("day", "channel").agg(F.count(F.lit(1)).alias("edits"))
    per_day = Window.partitionBy("day")
    return (counts.withColumn("rank", F.dense_rank().over(per_day.orderBy(F.desc("edits"))).cast("int"))
            .withColumn("share", F.col("edits") / F.sum("edits").over(per_day))
            .select("day", "channel", "edits", "rank", "share"))


def new_editors(edits: DataFrame) -> DataFrame:
    """Editors per channel and day split into first-timers and returning editors.

    The per-(channel, user, day) rows are aggregated first, so the window that
    finds each editor's first day sees at most one row per active day.
    """
    daily = edits.groupBy("channel", "user", "day").agg(F.count(F.lit(1)).alias("edits"))
    first = F.min("day").over(Window.partitionBy("channel", "user"))
    marked = daily.withColumn("is_new", F.col("day") == first)
    return (marked.groupBy("channel", "day")
            .agg(F.count(F.lit(1)).alias("editors"),
                 F.count(F.when(F.col("is_new"), 1)).alias("new_editors"),
                 F.coalesce(F.sum(F.when(F.col("is_new"), F.col("edits"))), F.lit(0)).cast("long")
                 .alias("new_editor_edits"))
            .withColumn("returning_editors", F.col("editors") - F.col("new_editors"))
            .select("channel", "day", "editors", "new_editors", "returning_editors", "new_editor_edits"))


def sessions(edits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    marked = session_starts(edits, ["channel", "user"], gap_ms=gap_minutes * 60 * 1000)
    return (marked.groupBy("channel", "user", "session_start")
            .agg(F.max("timestamp").alias("session_end"), F.count(F.lit(1)).alias("edits"),
                 F.sum(F.col("byteDiff").cast("long")).alias("net_bytes"),
                 F.countDistinct("title").alias("pages"))
            .select("channel", "user", "session_start", "session_end", "edits", "net_bytes", "pages"))


def sessions_across_channels(edits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each editor over every channel at once, to follow cross-wiki work.

    Same gap rule as ``sessions`` but keyed by user alone; a page is a
    (channel, title) pair, so equal titles on two wikis count twice.
    """
    marked = session_starts(edits, ["user"], gap_ms=gap_minutes * 60 * 1000)
    return (marked.groupBy("user", "session_start")
            .agg(F.max("timestamp").alias("session_end"), F.count(F.lit(1)).alias("edits"),
                 F.countDistinct("channel").alias("channels"),
                 F.countDistinct("channel", "title").alias("pages"),
                 F.sum(F.col("byteDiff").cast("long")).alias("net_bytes"))
            .select("user", "session_start", "session_end", "edits", "channels", "pages", "net_bytes"))


def bursts(edits: DataFrame, window_minutes: int = 10, min_edits: int = 5, min_editors: int = 2) -> DataFrame:
    """Fixed windows aligned to the UTC hour in which a page gets many edits from several people."""
    hour = F.date_trunc("hour", "timestamp")
    offset_ms = F.unix_millis(F.col("timestamp")) - F.unix_millis(hour)
    width = window_minutes * 60 * 1000
    start = F.timestamp_millis(F.unix_millis(hour) + F.floor(offset_ms / F.lit(width)) * F.lit(width))
    return (edits.groupBy("channel", "title", start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("edits"), F.countDistinct("user").alias("editors"),
                 F.sum(F.col("byteDiff").cast("long")).alias("net_bytes"))
            .where((F.col("edits") >= min_edits) & (F.col("editors") >= min_editors)))


def cross_wiki(edits: DataFrame, min_channels: int = 3) -> DataFrame:
    return (edits.groupBy("user")
            .agg(F.countDistinct("channel").alias("channels"), F.count(F.lit(1)).alias("edits"),
                 F.count(F.when(F.col("isBotEdit"), 1)).alias("bot_edits"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
            .where(F.col("channels") >= min_channels))


def rate_anomalies(edits: DataFrame, threshold: float = 3.0, lookback_hours: int = 24) -> DataFrame:
    """Hours whose edit count lies more than ``threshold`` standard deviations above the previous day's.

    Hourly counts are filled with zeros between each channel's first and last
    hour; the grid has one row per channel and hour, far smaller than the edits.
    """
    counts = edits.groupBy("channel", "hour").agg(F.count(F.lit(1)).alias("edits"))
    span = counts.groupBy("channel").agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    grid = span.select("channel", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    filled = (grid.join(counts, ["channel", "hour"], "left")
              .withColumn("edits", F.coalesce("edits", F.lit(0)).cast("long")))
    prev = Window.partitionBy("channel").orderBy("hour").rowsBetween(-lookback_hours, -1)
    stats = (filled.withColumn("_n", F.count(F.lit(1)).over(prev))
             .withColumn("baseline_mean", F.avg("edits").over(prev))
             .withColumn("baseline_std", F.stddev_pop("edits").over(prev)))
    scored = stats.where((F.col("_n") == lookback_hours) & (F.col("baseline_std") > 0)).withColumn(
        "z", (F.col("edits") - F.col("baseline_mean")) / F.col("baseline_std"))
    return (scored.where(F.col("z") > F.lit(threshold))
            .select("channel", "hour", "edits", "baseline_mean", "baseline_std", "z"))


def followups(edits: DataFrame, horizon_minutes: int = 60) -> DataFrame:
    """Edits each newly created page receives within ``horizon`` after creation.

    A follow-up is a later edit (greater seq) of the same page stamped at most
    ``horizon`` after the creation. Two joins find them without a join over
    whole pages:

    * follow-ups stamped from the start of the creation's time slice (one
      horizon wide) on lie in that slice or the next, so the join key is
      (channel, title, slice) and a heavily edited page is split by time;
    * follow-ups stamped before that slice arrived after the creation yet carry
      an earlier time, so they are late rows: only edits received below the
      running maximum of earlier edits (computed bucket-wise) take part.
    """
    horizon_ms = horizon_minutes * 60 * 1000
    ms = F.unix_millis(F.col("timestamp"))
    # Every branch below reads the same narrow rows; behind the barrier their
    # plans are identical, so the decoded edits are shuffled once and reused.
    edits = evaluated_once(edits.select("seq", "channel", "title", "user", "timestamp", "isNew"))
    creations = (edits.where(F.col("isNew"))
                 .select("seq", "channel", "title", F.col("timestamp").alias("created"),
                         F.col("user").alias("creator"), ms.alias("_c_ms"),
                         F.floor(ms / horizon_ms).alias("_c_slice")))
    later = edits.select(F.col("seq").alias("_f_seq"), "channel", "title", F.col("user").alias("_f_user"),
                         ms.alias("_f_ms"), F.floor(ms / horizon_ms).alias("_slice"))
    probes = creations.withColumn("_slice", F.explode(F.array(F.col("_c_slice"), F.col("_c_slice") + 1)))
    in_slices = probes.join(later, ["channel", "title", "_slice"], "inner").where(
        (F.col("_f_seq") > F.col("seq")) & (F.col("_f_ms") <= F.col("_c_ms") + F.lit(horizon_ms)))
    late = (prior_max(later, "_f_ms", ["_f_seq"], "_prior")
            .where(F.col("_f_ms") < F.col("_prior")).drop("_prior", "_slice"))
    before_slice = creations.join(late, ["channel", "title"], "inner").where(
        (F.col("_f_seq") > F.col("seq")) & (F.col("_f_ms") < F.col("_c_slice") * F.lit(horizon_ms)))
    pairs = (in_slices.select("seq", "creator", "_f_seq", "_f_user")
             .unionByName(before_slice.select("seq", "creator", "_f_seq", "_f_user")))
    counted = (pairs.groupBy("seq")
               .agg(F.count(F.lit(1)).alias("followups"),
                    F.countDistinct(F.when(F.col("_f_user") != F.col("creator"), F.col("_f_user")))
                    .alias("other_editors")))
    return (creations.join(counted, "seq", "left")
            .select("seq", "channel", "title", "created", "creator",
                    F.coalesce("followups", F.lit(0)).cast("long").alias("followups"),
                    F.coalesce("other_editors", F.lit(0)).cast("long").alias("other_editors")))


# Jobs over a folder of landed tables.

def edits_per_channel_minute(spark: SparkSession, tables: str) -> DataFrame:
    return per_channel_minute(channel_edits(spark, tables))


def edit_volume_per_channel_hour(spark: SparkSession, tables: str) -> DataFrame:
    return volume_per_channel_hour(channel_edits(spark, tables))


def top_titles_per_channel_day(spark: SparkSession, tables: str) -> DataFrame:
    return top_titles(channel_edits(spark, tables))


def top_editors_per_channel_day(spark: SparkSession, tables: str) -> DataFrame:
    return top_editors(channel_edits(spark, tables))


def bot_share_per_channel_hour(spark: SparkSession, tables: str) -> DataFrame:
    return bot_share(channel_edits(spark, tables, extended=True))


def flag_mask_distribution(spark: SparkSession, tables: str) -> DataFrame:
    return flag_masks(channel_edits(spark, tables, extended=True))


def new_page_feed(spark: SparkSession, tables: str) -> DataFrame:
    return new_pages(channel_edits(spark, tables, extended=True))


def namespace_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    return namespaces(channel_edits(spark, tables))


def anonymous_edit_share(spark: SparkSession, tables: str) -> DataFrame:
    return anonymous_share(channel_edits(spark, tables))


def distinct_editors_per_channel_day(spark: SparkSession, tables: str) -> DataFrame:
    return distinct_editors(channel_edits(spark, tables))


def approx_distinct_editors_per_channel_day(spark: SparkSession, tables: str) -> DataFrame:
    return approx_distinct_editors(channel_edits(spark, tables))


def byte_diff_quantiles_per_channel(spark: SparkSession, tables: str) -> DataFrame:
    return byte_diff_quantiles(channel_edits(spark, tables))


def heavy_hitter_titles(spark: SparkSession, tables: str, support: float = 0.001) -> DataFrame:
    return heavy_hitters(channel_edits(spark, tables), support)


def channel_daily_ranking(spark: SparkSession, tables: str) -> DataFrame:
    return channel_ranking(channel_edits(spark, tables))


def new_editors_per_channel_day(spark: SparkSession, tables: str) -> DataFrame:
    return new_editors(channel_edits(spark, tables))


def editor_sessions(spark: SparkSession, tables: str, gap_minutes: int = 30) -> DataFrame:
    return sessions(channel_edits(spark, tables), gap_minutes)


def editor_sessions_cross_channel(spark: SparkSession, tables: str, gap_minutes: int = 30) -> DataFrame:
    return sessions_across_channels(channel_edits(spark, tables), gap_minutes)


def page_edit_bursts(spark: SparkSession, tables: str) -> DataFrame:
    return bursts(channel_edits(spark, tables))


def cross_wiki_editors(spark: SparkSession, tables: str, min_channels: int = 3) -> DataFrame:
    return cross_wiki(channel_edits(spark, tables, extended=True), min_channels)


def edit_rate_anomalies(spark: SparkSession, tables: str, threshold: float = 3.0) -> DataFrame:
    return rate_anomalies(channel_edits(spark, tables), threshold)


def new_page_followup_edits(spark: SparkSession, tables: str, horizon_minutes: int = 60) -> DataFrame:
    return followups(channel_edits(spark, tables, extended=True), horizon_minutes)
