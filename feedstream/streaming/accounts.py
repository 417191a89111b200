"""The history of account names and verified marks, kept up by a streaming job.

Each micro-batch stores what its statuses say about their authors, once for every seq. After a run the
versions are derived from all of it and saved as a table of their own. Statuses may thus land in any order:
a late one is put in its place, even inside what looked like one version before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedstream.functions import tweets as T
from feedstream.functions.edits import arrival_time
from feedstream.operators.ordered import DEFAULT_ROWS_PER_BUCKET, add_buckets
from feedstream.operators.tweets import classify_lines, fold_redeliveries
from feedstream.session import work_root
from feedstream.sources.logs import read_log
from feedstream.streaming.jobs import _start
from feedstream.streaming.tables import append_new_keys, numbered_folders, read_table

VALUES = ["screen_name", "name", "verified"]
HISTORY = ("account_id long, version long, screen_name string, name string, verified boolean, first_seq long, "
           "valid_from timestamp, valid_to timestamp, statuses long")


def authors(log: DataFrame) -> DataFrame:
    """What every status says about its author; values of an unexpected type are null."""
    doc = F.col("doc")
    is_boolean = F.schema_of_variant(T.member(doc, "$.user.verified")) == "BOOLEAN"
    return classify_lines(log).where(F.col("kind") == "status").select(
        "seq", "received_ms", T.integer_member(doc, "$.id").alias("status_id"), T.integer_member(doc, "$.user.id").alias("account_id"),
        T.written_member(doc, "$.user.screen_name").alias("screen_name"), T.written_member(doc, "$.user.name").alias("name"),
        F.when(is_boolean, F.try_variant_get(doc, "$.user.verified", "boolean")).alias("verified"))


def account_versions(seen: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Number the longest series of an account's statuses that agree in all values, in order of seq.

    ``seen`` has the columns of ``authors``, each seq once. A redelivered status counts at its smallest seq only.
    Changes are counted in buckets of seq and carried on from bucket to bucket, so that an account with any share of
    the statuses is spread over many tasks.
    """
    work_root(seen.sparkSession)
    known = (fold_redeliveries(seen).where(F.col("account_id").isNotNull())
             .select("account_id", "seq", "received_ms", F.struct(*VALUES).alias("now")).checkpoint())
    rows, _ = add_buckets(known, "seq", rows_per_bucket)
    part = ["account_id", "_bucket"]
    inside, over_buckets = Window.partitionBy(*part).orderBy("seq"), Window.partitionBy("account_id").orderBy("_bucket")
    # The first status of a bucket is compared with the bucket before it, all others with the status before them.
    before = F.lag("now").over(inside)
    rows = rows.withColumn("changed", (before.isNotNull() & ~before.eqNullSafe(F.col("now"))).cast("long"))
    edges = (rows.groupBy(*part).agg(F.min_by("now", "seq").alias("first"), F.max_by("now", "seq").alias("last"), F.sum("changed").alias("changes"))
             .withColumn("new", (~F.lag("last").over(over_buckets).eqNullSafe(F.col("first"))).cast("long"))
             .select(*part, (F.sum(F.col("new") + F.col("changes")).over(over_buckets) - F.col("changes")).alias("_version")))
    versions = (rows.withColumn("changed", F.sum("changed").over(inside)).join(edges, part)
                .groupBy("account_id", (F.col("_version") + F.col("changed")).alias("version"))
                .agg(F.min(F.struct("seq", "received_ms", "now")).alias("first"), F.count(F.lit(1)).alias("statuses")).checkpoint())
    starts = versions.select("account_id", "version", arrival_time(F.col("first.received_ms")).alias("valid_from"))
    following = starts.select("account_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return (versions.join(following, ["account_id", "version"], "left")
            .select("account_id", "version", "first.now.*", F.col("first.seq").alias("first_seq"),
                    arrival_time(F.col("first.received_ms")).alias("valid_from"), "valid_to", "statuses"))


def track_accounts(spark: SparkSession, log_path: str, out: str, checkpoint: str, max_files: int | None = None,
                   max_bytes: str | None = None, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Store what landed statuses say about their authors; ``save_history`` turns it into versions."""
    stream = read_log(spark, log_path, streaming=True, max_files=max_files, max_bytes=max_bytes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        append_new_keys(batch, batch_id, f"{out}/seen", "seq")
        batch.unpersist()

    return _start(authors(stream), handle, checkpoint, name, available_now, None)


def save_history(spark: SparkSession, out: str) -> None:
    """Write the versions of all accounts up to the latest micro-batch; doing so again changes nothing."""
    batches = numbered_folders(spark, f"{out}/seen")
    if batches and max(batches) not in numbered_folders(spark, f"{out}/history", "upto"):
        seen = read_table(spark, f"{out}/seen").drop("batch")
        account_versions(seen).write.mode("overwrite").parquet(f"{out}/history/upto={max(batches)}")


def read_history(spark: SparkSession, out: str) -> DataFrame:
    """The versions saved last, or no rows before the first status arrives."""
    saved = numbered_folders(spark, f"{out}/history", "upto")
    return spark.read.schema(HISTORY).parquet(saved[max(saved)]) if saved else spark.createDataFrame([], HISTORY)
