"""Reports for people who look after pages: lost revisions, edits of blocked users, changes since one's own edit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedstream.operators.edits import distinct_seq
from feedstream.operators.log_actions import log_actions
from feedstream.operators.ordered import DEFAULT_ROWS_PER_BUCKET, add_buckets
from feedstream.plans.inputs import channel_edits, edit_log, unique_edits
from feedstream.session import work_root

PAGE = ["channel", "title"]


def _revision(query: Column, name: str) -> Column:
    """The first value of a parameter if it is written as 1 to 18 digits, else null."""
    value = F.regexp_extract(query, rf"(?:^|&){name}=([^&]*)", 1)
    return F.when(value.rlike(r"^[0-9]{1,18}\z"), value.cast("long"))


def lost_revisions(edits: DataFrame) -> DataFrame:
    """Revisions that an edit builds on though they never arrived, with the first edit that does so.

    An edit's link names its revision (``diff``) and the one before (``oldid``), or only its own (``oldid``) if the
    page is new. Revisions up to the first one of a site are older than the feed and not lost.
    """
    work_root(edits.sparkSession)
    address = F.split("diffUrl", r"\?", 2)
    linked = (edits.select("seq", "title", "timestamp", address[0].alias("site"), F.get(address, F.lit(1)).alias("query"))
              .select("seq", "title", "timestamp", "site", _revision(F.col("query"), "diff").alias("diff"),
                      _revision(F.col("query"), "oldid").alias("oldid")))
    edit = F.struct("seq", "title", "timestamp")
    named = F.array(F.struct(F.coalesce("diff", "oldid").alias("revision"), F.lit(None).cast(linked.select(edit).schema[0].dataType).alias("next")),
                    F.struct(F.when(F.col("diff").isNotNull(), F.col("oldid")).alias("revision"), edit.alias("next")))
    revisions = (linked.select("site", F.inline(named)).where(F.col("revision").isNotNull())
                 .groupBy("site", "revision").agg(F.bool_or(F.col("next").isNull()).alias("arrived"), F.min("next").alias("next"))
                 .checkpoint())
    first = revisions.where("arrived").groupBy("site").agg(F.min("revision").alias("first"))
    return (revisions.where("not arrived").join(first, "site").where("revision > first")
            .select("site", "revision", F.col("next.seq").alias("next_seq"), "next.title", "next.timestamp"))


def blocked_users(actions: DataFrame) -> DataFrame:
    """Users who are blocked on a channel by the latest action about them there: channel, user."""
    return (actions.where((F.col("log_type") == "block") & F.contains("page", F.lit(":")))
            .groupBy(F.lower("channel").alias("channel"), F.expr("substring(page, instr(page, ':') + 1)").alias("user"))
            .agg(F.max_by("action", "seq").alias("action")).where("action <> 'unblock'").select("channel", "user"))


def top_runs_of(edits: DataFrame, blocked: DataFrame) -> DataFrame:
    """The latest edits of every page whose current version is by a user blocked on any channel.

    A run begins after the latest edit by anybody else. Each user's latest edit of a page is enough to find both
    its current author and that boundary, so no page's edits are put in order.
    """
    work_root(edits.sparkSession)
    edits = edits.select("seq", *PAGE, "user", F.col("byteDiff").cast("long").alias("bytes")).checkpoint()
    blocked = blocked.checkpoint()
    latest = edits.groupBy(*PAGE, "user").agg(F.max("seq").alias("latest"))
    place = F.row_number().over(Window.partitionBy(*PAGE).orderBy(F.desc("latest")))
    tops = (latest.withColumn("place", place).where("place <= 2").groupBy(*PAGE)
            .agg(F.max_by("user", "latest").alias("user"), F.max(F.when(F.col("place") == 2, F.col("latest"))).alias("before")))
    tops = (tops.join(blocked.groupBy("user").agg(F.count(F.lit(1)).alias("blocked_on")), "user")
            .join(blocked.withColumn("here", F.lit(True)), ["channel", "user"], "left"))
    return (edits.join(tops, [*PAGE, "user"]).where("before is null or seq > before")
            .groupBy(*PAGE, "user", "here", "blocked_on")
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("edits"),
                 F.sum("bytes").alias("net_bytes"))
            .select(*PAGE, "user", "first_seq", "last_seq", "edits", "net_bytes",
                    F.coalesce("here", F.lit(False)).alias("blocked_here"), "blocked_on"))


def changes_since(edits: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """For every page and editor what others changed after the editor's own latest edit.

    Edits are summed up backwards from the latest one, in buckets of seq, and each bucket adds the sums of the later
    ones, so a page with any share of the edits is spread over many tasks. Somebody edited after a given time exactly
    if their latest edit did, so editors are counted by their latest edits alone.
    """
    work_root(edits.sparkSession)
    narrow = edits.select("seq", *PAGE, "user", "timestamp", F.col("byteDiff").cast("long").alias("bytes")).checkpoint()
    rows, _ = add_buckets(narrow, "seq", rows_per_bucket)
    part = [*PAGE, "_bucket"]
    backwards = Window.partitionBy(*part).orderBy(F.desc("seq"))
    later = backwards.rowsBetween(Window.unboundedPreceding, -1)
    own = (rows.withColumn("next", F.lag("seq").over(backwards)).withColumn("edits", F.count("seq").over(later))
           .withColumn("sum", F.sum("bytes").over(later))
           .groupBy(*PAGE, "user").agg(F.max(F.struct("seq", "_bucket", "next", "edits", "sum")).alias("own"))
           .select(*PAGE, "user", "own.*").checkpoint())

    of_buckets = (rows.groupBy(*part).agg(F.count(F.lit(1)).alias("_edits"), F.sum("bytes").alias("_sum"), F.min("seq").alias("_first"),
                                          F.max(F.struct("seq", "timestamp")).alias("_last"))
                  .join(own.groupBy(*part).agg(F.count(F.lit(1)).alias("_editors")), part, "left"))
    page = Window.partitionBy(*PAGE)
    after = page.orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    carried = of_buckets.select(*part, F.max("_last").over(page).alias("last"), F.min("_first").over(after).alias("_next"),
                                *[F.coalesce(F.sum(name).over(after), F.lit(0)).alias(name) for name in ("_edits", "_sum", "_editors")])
    return (own.withColumn("editors", F.row_number().over(backwards) - 1).join(carried, part)
            .select("user", *PAGE, F.col("seq").alias("own_seq"), F.coalesce("next", "_next").alias("first_seq"),
                    F.col("last.seq").alias("last_seq"), (F.col("edits") + F.col("_edits")).alias("changes"),
                    (F.col("editors") + F.col("_editors")).alias("editors"),
                    (F.coalesce("sum", F.lit(0)) + F.col("_sum")).alias("net_bytes"), F.col("last.timestamp").alias("last_changed"))
            .where("changes > 0"))


def lost_edits_report(spark: SparkSession, tables: str) -> DataFrame:
    """Revisions to fetch again, because the feed lost them."""
    return lost_revisions(unique_edits(spark, tables))


def blocked_editor_cleanup(spark: SparkSession, tables: str) -> DataFrame:
    """Pages to roll back, because a blocked user wrote their current version."""
    return top_runs_of(channel_edits(spark, tables), blocked_users(distinct_seq(log_actions(edit_log(spark, tables)))))


def watchlist_digest(spark: SparkSession, tables: str) -> DataFrame:
    """What changed on the pages that each editor worked on, and where to start reading."""
    return changes_since(channel_edits(spark, tables))
