"""Reports that follow a page through time: under new titles, and through edits that are taken back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedstream.operators.edits import distinct_seq
from feedstream.operators.log_actions import log_actions
from feedstream.operators.ordered import DEFAULT_ROWS_PER_BUCKET, add_buckets, prior_max
from feedstream.plans.inputs import channel_edits, edit_log
from feedstream.session import work_root


def page_moves(actions: DataFrame) -> DataFrame:
    """Moves of a page to another title: seq, channel (lower case), page, moved_to."""
    return (actions.where((F.col("log_type") == "move") & (F.col("page") != F.col("moved_to")))
            .select("seq", F.lower("channel").alias("channel"), "page", "moved_to"))


def _next_move(titles: DataFrame, moves: DataFrame, rows_per_bucket: int) -> DataFrame:
    """Add ``next``, the seq of the first later move away from a row's title (null if there is none).

    ``titles`` has channel, title and seq. Moves and rows are ordered together from the latest to the earliest,
    bucket by bucket, so a page with any share of the rows is spread over many tasks.
    """
    marks = moves.select("channel", F.col("page").alias("title"), "seq", F.lit(True).alias("_mark"))
    both = titles.withColumn("_mark", F.lit(False)).unionByName(marks, allowMissingColumns=True)
    both = both.withColumn("_back", -F.col("seq")).withColumn("_move", F.when(F.col("_mark"), -F.col("seq")))
    found = prior_max(both, "_move", ["_back"], "_next", ["channel", "title"], rows_per_bucket)
    return found.where(~F.col("_mark")).withColumn("next", -F.col("_next")).drop("_mark", "_back", "_move", "_next")


def latest_titles(moves: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """For every move (``next``, its seq) the title that its page has in the end (``latest``).

    Each round doubles how many moves a row looks ahead, so a chain of n moves takes about log2(n) rounds.
    """
    starts = moves.select("channel", F.col("moved_to").alias("title"), "seq")
    ahead = _next_move(starts, moves, rows_per_bucket).select("seq", F.col("title").alias("latest"), "next").checkpoint()
    while not ahead.where(F.col("next").isNotNull()).isEmpty():
        further = ahead.select(F.col("seq").alias("next"), F.col("latest").alias("_latest"), F.col("next").alias("_next"))
        ahead = (ahead.join(further, "next", "left")
                 .select("seq", F.coalesce("_latest", "latest").alias("latest"), F.col("_next").alias("next")).checkpoint())
    return ahead.select(F.col("seq").alias("next"), "latest")


def totals_across_moves(edits: DataFrame, moves: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Edits, editors and bytes of every page under its latest title, with the number of its former titles.

    An edit belongs to the page that had its title at that time, so a title that is used again after a move starts
    a new page. Only pages that were ever moved are put in order.
    """
    work_root(edits.sparkSession)
    edits = edits.select("seq", "channel", "title", "user", F.col("byteDiff").cast("long").alias("bytes")).checkpoint()
    moves = moves.checkpoint()
    moved = moves.select("channel", F.col("page").alias("title")).distinct()
    sums = [F.count(F.lit(1)).alias("edits"), F.sum("bytes").alias("bytes")]
    # Rows are summed up by editor before they meet their latest title: a hot page brings one row an editor.
    followed = (_next_move(edits.join(moved, ["channel", "title"], "left_semi"), moves, rows_per_bucket)
                .groupBy("channel", "title", "user", "next").agg(*sums)
                .join(latest_titles(moves, rows_per_bucket), "next", "left").drop("next"))
    others = (edits.join(moved, ["channel", "title"], "left_anti").groupBy("channel", "title", "user").agg(*sums)
              .withColumn("latest", F.lit(None).cast("string")))
    rows = followed.unionByName(others).withColumn("latest", F.coalesce("latest", "title"))
    return (rows.groupBy("channel", "latest")
            .agg(F.sum("edits").alias("edits"), F.countDistinct("user").alias("editors"), F.sum("bytes").alias("net_bytes"),
                 F.countDistinct(F.when(F.col("title") != F.col("latest"), F.col("title"))).alias("former_titles"))
            .withColumnRenamed("latest", "title"))


def rolled_back_runs(edits: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                     bounds_from: DataFrame | None = None) -> DataFrame:
    """Runs of one user's edits of a page whose bytes the next edit takes back exactly.

    A page's edits are cut into buckets of seq, and runs are found in each. Only the first and the last run of a
    page in a bucket can go on in its neighbours, so these alone are joined up across buckets. With ``bounds_from``,
    the log behind the edits, its seq column gives the bucket bounds and the edits are decoded only once.
    """
    page = ["channel", "title"]
    diff = F.col("byteDiff").cast("long")
    rows, _ = add_buckets(edits.select("seq", *page, "user", "timestamp", diff.alias("diff")), "seq", rows_per_bucket,
                          bounds_from=bounds_from)
    inside = Window.partitionBy(*page, "_bucket").orderBy("seq")
    starts = F.coalesce(F.lag("user").over(inside) != F.col("user"), F.lit(True)).cast("int")
    pieces = (rows.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(inside))
              .groupBy(*page, "_bucket", "_run")
              .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("edits"),
                   F.sum("diff").alias("net_bytes"), F.min(F.struct("seq", "user", "timestamp", "diff")).alias("head")))
    runs = Window.partitionBy(*page, "_bucket").orderBy("_run")
    pieces = pieces.withColumn("after", F.lead("head").over(runs))
    at_edge = (F.col("_run") == 1) | F.col("after").isNull()

    over_buckets = Window.partitionBy(*page).orderBy("first_seq")
    goes_on = F.lag("after").over(over_buckets).isNull() & (F.lag("head").over(over_buckets)["user"] == F.col("head.user"))
    joined = (pieces.where(at_edge).withColumn("_starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
              .withColumn("_run", F.sum("_starts").over(over_buckets)).groupBy(*page, "_run")
              .agg(F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"), F.sum("edits").alias("edits"),
                   F.sum("net_bytes").alias("net_bytes"), F.min("head").alias("head"),
                   F.max_by("after", "last_seq").alias("after")))
    joined = joined.withColumn("after", F.coalesce("after", F.lead("head").over(Window.partitionBy(*page).orderBy("_run"))))
    columns = [*page, "first_seq", "last_seq", "edits", "net_bytes", "head", "after"]
    whole = pieces.where(~at_edge).select(*columns).unionByName(joined.select(*columns))
    return (whole.where((F.col("net_bytes") != 0) & (F.col("after.diff") == -F.col("net_bytes")))
            .select(*page, F.col("head.user").alias("user"), "first_seq", "last_seq", "edits", "net_bytes",
                    F.col("after.seq").alias("undone_seq"), F.col("after.user").alias("undone_by"),
                    F.col("after.timestamp").alias("undone_at")))


def page_totals_across_moves(spark: SparkSession, tables: str) -> DataFrame:
    moves = page_moves(distinct_seq(log_actions(edit_log(spark, tables))))
    return totals_across_moves(channel_edits(spark, tables), moves)


def rolled_back_edits(spark: SparkSession, tables: str) -> DataFrame:
    return rolled_back_runs(channel_edits(spark, tables), bounds_from=edit_log(spark, tables, ("seq",)))
