"""Streaming jobs: restart without loss or duplicates, retries, numbering, the feedlog format."""

import json
import os
import random
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import RDD
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import duck, duck_rows, first_difference, spark_rows
from feedstream.plans.reference_sql import ALL_CHANNEL_EDIT_INGEST_SQL, NUMBERED_EDIT_STREAM_SQL
from feedstream.schemas import TWEET_COLUMNS
from feedstream.sources import logs
from feedstream.sources.logs import read_log, table_path
from feedstream.streaming import jobs, tables
from feedstream.streaming.tables import append_new_keys, read_table


def _scratch(spark, label):
    return os.path.join(spark.sparkContext.getCheckpointDir().replace("file:", ""), f"{label}-{uuid.uuid4().hex}")


def _land(spark, tables, name, segments=4):
    """Split a table into seq-ordered segments; later copies of a seq land one segment later."""
    src = spark.read.parquet(table_path(tables, name))
    lo, hi = src.agg(F.min("seq"), F.max("seq")).first()
    width = (hi - lo) // segments + 1
    copy = F.row_number().over(Window.partitionBy("seq").orderBy(F.lit(1))) - 1
    seg = F.least(F.floor((F.col("seq") - lo) / width) + copy, F.lit(segments - 1))
    tagged = src.withColumn("seg", seg).persist()
    folders = []
    for s in range(segments):
        path = _scratch(spark, f"seg{s}")
        tagged.where(F.col("seg") == s).drop("seg").coalesce(1).write.parquet(path)
        folders.append(path)
    return folders


def _publish(folder, dest, index):
    os.makedirs(dest, exist_ok=True)
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            os.replace(os.path.join(folder, f), os.path.join(dest, f"segment-{index:03d}-{f}"))


def test_ingest_resumes_without_loss_or_duplicates(spark, odd):
    segments = _land(spark, odd, "irc_log")
    log, out, ckpt = _scratch(spark, "log"), _scratch(spark, "out"), _scratch(spark, "ckpt")
    for i in range(2):
        _publish(segments[i], log, i)
    first = jobs.BatchReport()
    jobs.run_to_end(jobs.ingest_edits(spark, log, out, ckpt, report=first))
    for i in range(2, 4):
        _publish(segments[i], log, i)
    second = jobs.BatchReport()
    jobs.run_to_end(jobs.ingest_edits(spark, log, out, ckpt, report=second))
    result = jobs.read_ingested(spark, out)
    got = spark_rows(result)
    want = duck_rows(duck(odd), ALL_CHANNEL_EDIT_INGEST_SQL, result.columns)
    assert got == want, first_difference(got, want)
    assert first.total() + second.total() == len(want)
    assert first.total() > 0 and second.total() > 0


def test_retried_batch_rewrites_its_own_output(spark):
    out = _scratch(spark, "retry")
    batch = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "seq long, v string")
    append_new_keys(batch, 0, out)
    append_new_keys(batch, 0, out)
    later = spark.createDataFrame([(2, "b"), (3, "c")], "seq long, v string")
    written = append_new_keys(later, 1, out)
    assert sorted(r["seq"] for r in written.collect()) == [3]
    table = read_table(spark, out)
    assert sorted(r["seq"] for r in table.collect()) == [1, 2, 3]


def test_numbered_stream_is_dense_and_matches_seq_order(spark, sf001):
    log = _scratch(spark, "log")
    for i, folder in enumerate(_land(spark, sf001, "irc_log")):
        _publish(folder, log, i)
    out, ckpt = _scratch(spark, "num"), _scratch(spark, "ckpt")
    jobs.run_to_end(jobs.numbered_edits(spark, log, out, ckpt))
    result = jobs.read_numbered(spark, out).select("seq", "event_offset", "timestamp", "channel", "title",
                                                   "diffUrl", "user", "byteDiff", "summary")
    got = spark_rows(result)
    want = duck_rows(duck(sf001), NUMBERED_EDIT_STREAM_SQL, result.columns)
    assert got == want, first_difference(got, want)


def test_feedlog_format_delivers_each_seq_once(spark, odd):
    log = _scratch(spark, "log")
    for i, folder in enumerate(_land(spark, odd, "tweet_log")):
        _publish(folder, log, i)
    out, ckpt = _scratch(spark, "replay"), _scratch(spark, "ckpt")
    jobs.run_to_end(jobs.replay_log(spark, log, out, ckpt, num_partitions=3))
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("seq", "received_ms", "line").collect())
    want = sorted(set(tuple(r) for r in spark.read.parquet(table_path(odd, "tweet_log"))
                      .select("seq", "received_ms", "line").collect()))
    assert got == want
    middle = want[len(want) // 2][0]
    out2, ckpt2 = _scratch(spark, "replay"), _scratch(spark, "ckpt")
    jobs.run_to_end(jobs.replay_log(spark, log, out2, ckpt2, starting_offset=middle))
    assert spark.read.parquet(out2).agg(F.min("seq")).first()[0] > middle


def test_edit_stream_table_is_readable_by_name(spark, sf001):
    log = _scratch(spark, "log")
    for i, folder in enumerate(_land(spark, sf001, "irc_log", segments=2)):
        _publish(folder, log, i)
    name = f"wikiedit_{uuid.uuid4().hex[:6]}"
    query = jobs.edit_stream_table(spark, log, name, _scratch(spark, "t"), _scratch(spark, "c"))
    assert spark.table(name).columns == ["timestamp", "channel", "title", "diffUrl", "user", "byteDiff", "summary"]
    jobs.run_to_end(query)
    n = jobs.table_count(spark, name).first()["rows"]
    assert n == spark.sql(f"SELECT * FROM {name}").count() > 0


def test_console_prints_every_batch(spark, odd, capsys):
    log = _scratch(spark, "log")
    for i, folder in enumerate(_land(spark, odd, "tweet_log", segments=2)):
        _publish(folder, log, i)
    report = jobs.BatchReport()
    jobs.run_to_end(jobs.console_tweets(spark, log, _scratch(spark, "p"), _scratch(spark, "c"), report=report))
    printed = capsys.readouterr().out
    assert "Batch: 0" in printed and "isRetweeted" in printed
    statuses = spark.read.parquet(table_path(odd, "tweet_log"))
    from feedstream.operators.tweets import statuses as decode
    assert report.total() == decode(statuses).dropDuplicates(["seq"]).count()


def test_console_rows_reach_the_driver_compressed(spark, capsys, monkeypatch):
    received, fetch = [], RDD.toLocalIterator
    monkeypatch.setattr(RDD, "toLocalIterator", lambda rdd: (received.append(len(part)) or part for part in fetch(rdd)))
    # Made-up statuses with long texts that repeat.
    lines = [json.dumps({"id": i, "id_str": str(i), "created_at": "Mon Mar 02 10:00:00 +0000 2026", "text": f"status {i} " + "again " * 40,
                         "lang": "en", "user": {"screen_name": "made_up"}}) for i in range(300)]
    log = _scratch(spark, "log")
    spark.createDataFrame([(i, 0, line) for i, line in enumerate(lines)], "seq long, received_ms long, line string").write.parquet(log)
    printed = _scratch(spark, "printed")
    jobs.run_to_end(jobs.console_tweets(spark, log, printed, _scratch(spark, "c")))
    rows = read_table(spark, printed).orderBy("seq").select(*TWEET_COLUMNS).collect()
    want = [" | ".join(map(str, row)) for row in rows]
    shown = capsys.readouterr().out.splitlines()
    assert len(want) == 300 and [line for line in shown if line.startswith("status ")] == want
    assert 0 < sum(received) < sum(map(len, want)) / 10


def test_feedlog_restart_continues_after_last_committed_end(spark, sf001):
    segments = _land(spark, sf001, "irc_log")
    log, out, ckpt = _scratch(spark, "log"), _scratch(spark, "replay"), _scratch(spark, "ckpt")
    _publish(segments[0], log, 0)
    _publish(segments[1], log, 1)
    jobs.run_to_end(jobs.replay_log(spark, log, out, ckpt))
    first = spark.read.parquet(out).count()
    _publish(segments[2], log, 2)
    _publish(segments[3], log, 3)
    jobs.run_to_end(jobs.replay_log(spark, log, out, ckpt))
    seqs = [r["seq"] for r in spark.read.parquet(out).select("seq").collect()]
    want = spark.read.parquet(table_path(sf001, "irc_log")).select("seq").distinct().count()
    assert 0 < first < len(seqs) == len(set(seqs)) == want


def test_windowed_counts_never_exceed_exact_counts(spark, sf001):
    from feedstream.plans.inputs import channel_edits
    log = _scratch(spark, "log")
    for i, folder in enumerate(_land(spark, sf001, "irc_log")):
        _publish(folder, log, i)
    out, ckpt = _scratch(spark, "windows"), _scratch(spark, "ckpt")
    jobs.run_to_end(jobs.windowed_edit_counts(spark, log, out, ckpt))
    emitted = {(r["window_start"], r["channel"]): r["edits"] for r in spark.read.parquet(out).collect()}
    exact = {(r["w"], r["channel"]): r["n"] for r in channel_edits(spark, sf001)
             .groupBy(F.date_trunc("minute", "timestamp").alias("w"), "channel").agg(F.count("*").alias("n"))
             .collect()}
    assert emitted
    for key, n in emitted.items():
        assert 0 < n <= exact[key]
    # Rows are dropped only when late, so nearly every edit is counted.
    assert sum(emitted.values()) >= 0.9 * sum(exact.values())


def test_feedlog_partitions_grow_with_rows(spark, sf001):
    from feedstream.sources.feedlog import FeedLogDataSource
    spark.dataSource.register(FeedLogDataSource)
    path = table_path(sf001, "irc_log")
    few = spark.read.format("feedlog").option("path", path).option("numPartitions", "2").load()
    many = (spark.read.format("feedlog").option("PATH", path).option("numPartitions", "2")
            .option("rowsPerPartition", "1000").load())
    assert few.rdd.getNumPartitions() == 2
    assert many.rdd.getNumPartitions() >= 9
    assert many.count() == few.count() == spark.read.parquet(path).select("seq").distinct().count()


def test_upserts_with_snapshots_match_reference(spark, odd):
    from feedstream.plans.edit_state import (EDITOR_STATE_COLUMNS, PAGE_STATE_COLUMNS, editor_delta, editor_fold,
                                             editor_merge, page_delta, page_fold)
    from feedstream.plans.reference_sql import EDITOR_ACTIVITY_UPSERT_SQL, PAGE_LATEST_STATE_UPSERT_SQL
    log = _scratch(spark, "log")
    for i, folder in enumerate(_land(spark, odd, "irc_log", segments=5)):
        _publish(folder, log, i)
    pages, editors = _scratch(spark, "pages"), _scratch(spark, "editors")
    # One file per micro-batch and a snapshot every two batches exercise snapshot plus later deltas.
    for out, delta, merge in [(pages, page_delta, page_fold), (editors, editor_delta, editor_merge)]:
        query = jobs.upsert_edits(spark, log, out, _scratch(spark, "ckpt"), delta, merge, compact_every=2,
                                  max_files=1, available_now=False)
        query.processAllAvailable()
        query.stop()
    assert os.path.isdir(os.path.join(pages, "snapshots"))
    for result, sql in [(jobs.read_upserted(spark, pages, page_delta, page_fold).select(*PAGE_STATE_COLUMNS),
                         PAGE_LATEST_STATE_UPSERT_SQL),
                        (jobs.read_upserted(spark, editors, editor_delta, editor_merge, editor_fold).select(*EDITOR_STATE_COLUMNS),
                         EDITOR_ACTIVITY_UPSERT_SQL)]:
        got = spark_rows(result)
        want = duck_rows(duck(odd), sql, result.columns)
        assert got == want, first_difference(got, want)


def test_upserts_of_a_log_without_rows(spark):
    from feedstream.plans.edit_state import (EDITOR_STATE_COLUMNS, PAGE_STATE_COLUMNS, editor_delta, editor_fold,
                                             editor_merge, page_delta, page_fold)
    for delta, merge, finish, columns in [(page_delta, page_fold, None, PAGE_STATE_COLUMNS),
                                          (editor_delta, editor_merge, editor_fold, EDITOR_STATE_COLUMNS)]:
        log, out = _scratch(spark, "log"), _scratch(spark, "none")
        os.makedirs(log)
        jobs.run_to_end(jobs.upsert_edits(spark, log, out, _scratch(spark, "ckpt"), delta, merge))
        assert jobs.read_upserted(spark, out, delta, merge, finish).select(*columns).collect() == []


def test_numbers_continue_where_batches_end(spark):
    bases = _scratch(spark, "bases")
    assert jobs._next_number(spark, bases, 0) == 0
    for batch_id, base, rows in [(0, 0, 4), (1, 4, 0), (5, 4, 3)]:
        assert jobs._next_number(spark, bases, batch_id) == base
        jobs.overwrite_batch(spark.createDataFrame([(base, rows)], "base long, rows long"), batch_id, bases)
    # A repeated batch finds the base that it had, and a later one the end of all.
    assert [jobs._next_number(spark, bases, batch_id) for batch_id in (0, 1, 5, 6)] == [0, 4, 4, 7]


def test_bounds_snapshots_keep_keyed_appends_exact(spark, monkeypatch):
    from feedstream.streaming import tables
    monkeypatch.setattr(tables, "SNAPSHOT_EVERY", 3)
    out = _scratch(spark, "snap")
    rng = random.Random(5)
    seen = set()
    for batch_id in range(11):
        keys = [rng.randrange(0, 60) for _ in range(12)]
        if batch_id == 4:
            keys = []
        batch = spark.createDataFrame([(k, f"v{k}") for k in keys], "seq long, v string")
        written = sorted(r["seq"] for r in append_new_keys(batch, batch_id, out).collect())
        assert written == sorted(set(keys) - seen)
        seen |= set(keys)
        if batch_id == 7:
            append_new_keys(batch, batch_id, out)  # a retried batch rewrites its output and its bounds
    assert sorted(r["seq"] for r in read_table(spark, out).collect()) == sorted(seen)
    snapshots = os.path.join(out, tables.BOUNDS_SNAPSHOTS)
    assert sorted(os.listdir(snapshots)) == ["upto=3", "upto=6", "upto=9"]
    assert spark.read.parquet(os.path.join(snapshots, "upto=9")).select("batch").distinct().count() == 9


def test_feedlog_delivers_segments_without_statistics(spark):
    log, out, ckpt = _scratch(spark, "log"), _scratch(spark, "replay"), _scratch(spark, "ckpt")
    os.makedirs(log)
    for i in range(3):
        seqs = list(range(i * 100, i * 100 + 100))
        rows = pa.table({"seq": seqs, "received_ms": seqs, "line": [str(s) for s in seqs]})
        pq.write_table(rows, os.path.join(log, f"{i}.parquet"), write_statistics=i == 2, row_group_size=30)
        jobs.run_to_end(jobs.replay_log(spark, log, out, ckpt))
        assert sorted(r["seq"] for r in spark.read.parquet(out).collect()) == list(range(i * 100 + 100))


def test_one_old_copy_reads_one_old_batch(spark):
    from feedstream.streaming import tables
    out = _scratch(spark, "old")
    step = 1 << tables.STRETCH_BITS
    for batch_id in range(5):
        append_new_keys(spark.range(batch_id * step, batch_id * step + 50).toDF("seq"), batch_id, out)
    observed = {}
    late = spark.range(5 * step, 5 * step + 50).toDF("seq").union(spark.createDataFrame([(step + 7,)], "seq long"))
    append_new_keys(late, 5, out, observed=observed)
    assert observed == {"rows": 50}
    read = tables._keys_seen(spark, out, 5, "seq").inputFiles()
    assert read and all("/batch=1/" in name for name in read)


def test_notices_count_each_seq_once(spark):
    log = _scratch(spark, "log")
    notice = '{"delete": {"status": {"id": 5}}}'
    for seqs in ([1, 1, 2], [2, 3]):
        spark.createDataFrame([(s, 0, notice) for s in seqs], "seq long, received_ms long, line string") \
            .coalesce(1).write.mode("append").parquet(log)
    report = jobs.BatchReport()
    jobs.run_to_end(jobs.ingest_tweets(spark, log, _scratch(spark, "t"), _scratch(spark, "c"), report=report, max_files=1))
    assert len(report.metrics) == 2
    assert sum(m["delete"] for m in report.metrics.values()) == 3 and report.total() == 0


def test_one_landed_file_is_decoded_by_many_tasks(spark, tmp_path):
    log = str(tmp_path / "log")
    spark.range(1000).selectExpr("id seq", "id received_ms", "'x' line").coalesce(1).write.parquet(log)
    tasks = []

    def handle(batch, _):
        tasks.append(batch.select(F.spark_partition_id()).distinct().count())

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        query = (read_log(spark, log, streaming=True).writeStream.foreachBatch(handle).trigger(availableNow=True)
                 .option("checkpointLocation", str(tmp_path / "checkpoint")).start())
        query.awaitTermination()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tasks and min(tasks) > 1


def test_a_large_backlog_is_shuffled_in_more_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(logs, "BYTES_PER_TASK", 10_000)
    log, usual = str(tmp_path / "log"), spark.conf.get("spark.sql.shuffle.partitions")
    spark.range(4000).selectExpr("id div 2 seq", "id div 2 received_ms", "uuid() line").coalesce(1).write.parquet(log)
    parts, written = [], []

    def handle(batch, batch_id):
        parts.append((batch.rdd.getNumPartitions(), int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
        written.append(append_new_keys(batch, batch_id, str(tmp_path / "out")).count())

    jobs.run_to_end(jobs._start(read_log(spark, log, streaming=True), handle, str(tmp_path / "checkpoint"), None, True, None))
    assert written == [2000] and parts[0][0] == parts[0][1] > 8
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual


def test_key_stretches_are_grouped_in_many_tasks(spark):
    keys = spark.range(5 << tables.STRETCH_BITS).selectExpr("id seq").repartition(40, "seq")
    stretches = tables._touched(keys, "seq")
    assert stretches.rdd.getNumPartitions() == 1
    assert "Coalesce" not in stretches._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, stretches.collect())) == [(i << tables.STRETCH_BITS, (i + 1 << tables.STRETCH_BITS) - 1) for i in range(5)]
