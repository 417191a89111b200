"""The archive by day and channel, and feeds drained in limited runs."""

import os
from collections import defaultdict

import pytest

from feedstream.operators.edits import valid_edits
from feedstream.plans.inputs import channel_edits, unique_statuses
from feedstream.schemas import ENVELOPE
from feedstream.streaming import archive, jobs
from feedstream.streaming.feed_runs import feed_totals, run_feeds
from test_streaming import _land, _publish, _scratch


def _files(folder: str) -> dict:
    return {os.path.join(path, name): os.stat(os.path.join(path, name)).st_mtime_ns
            for path, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def _plain(edits) -> set:
    parts = defaultdict(list)
    for seq, timestamp, channel, diff in edits.select("seq", "timestamp", "channel", "byteDiff").collect():
        parts[timestamp.date(), channel].append((seq, diff))
    return {(*part, len(rows), min(rows)[0], max(rows)[0], sum(diff for _, diff in rows)) for part, rows in parts.items()}


def test_archive_is_updated_where_rows_land(spark, odd):
    segments = _land(spark, odd, "irc_log")
    log, out, ckpt = _scratch(spark, "log"), _scratch(spark, "archive"), _scratch(spark, "ckpt")
    for i, segment in enumerate(segments):
        _publish(segment, log, i)
        jobs.run_to_end(archive.archive_edits(spark, log, out, ckpt))
    assert {tuple(r) for r in archive.archive_contents(spark, out).collect()} == _plain(channel_edits(spark, odd))
    before = _files(out)
    assert len(before) == len({os.path.dirname(file) for file in before})

    jobs.run_to_end(archive.archive_edits(spark, log, out, ckpt))  # nothing has landed
    repeated = spark.read.parquet(f"{odd}/irc_log.parquet").limit(50)
    repeated.coalesce(1).write.mode("append").parquet(log)  # only copies have landed
    jobs.run_to_end(archive.archive_edits(spark, log, out, ckpt))
    assert _files(out) == before

    edit = valid_edits(repeated).first()
    line = f":f!f@h PRIVMSG {edit.channel} :[[New]] M https://w.example/d * Ana * (+5) made up for the test"
    late = int(edit.timestamp.timestamp() * 1000) if edit.timestamp.tzinfo else repeated.where(f"seq = {edit.seq}").first().received_ms
    spark.createDataFrame([(1 << 60, late, line)], ENVELOPE).coalesce(1).write.mode("append").parquet(log)
    jobs.run_to_end(archive.archive_edits(spark, log, out, ckpt))
    after = _files(out)
    folders = {os.path.dirname(file) for file, _ in set(before.items()) ^ set(after.items())}
    assert len(folders) == 1 and len(after) == len(before)


def test_failed_archive_run_is_repeated(spark, sf001, monkeypatch):
    first, second = _land(spark, sf001, "irc_log", 2)
    log, out, ckpt = _scratch(spark, "log"), _scratch(spark, "archive"), _scratch(spark, "ckpt")
    _publish(first, log, 0)
    jobs.run_to_end(archive.archive_edits(spark, log, out, ckpt))
    _publish(second, log, 1)
    remove = archive._remove
    for broken in ("_updated_parts", "_remove"):  # before anything is written, and after the parts are in place
        def fail(*_):
            raise OSError("made up for the test")
        monkeypatch.setattr(archive, broken, fail)
        with pytest.raises(Exception, match="made up for the test"):
            jobs.run_to_end(archive.archive_edits(spark, log, out, ckpt))
        monkeypatch.undo()
    assert archive._remove is remove
    jobs.run_to_end(archive.archive_edits(spark, log, out, ckpt))
    assert {tuple(r) for r in archive.archive_contents(spark, out).collect()} == _plain(channel_edits(spark, sf001))


@pytest.mark.parametrize("seconds,max_files", [(0, 1), (600, None)])
def test_totals_do_not_depend_on_runs(spark, odd, seconds, max_files):
    logs, out, runs = {}, _scratch(spark, "runs"), 1
    for feed, table in (("edits", "irc_log"), ("tweets", "tweet_log")):
        logs[feed] = _scratch(spark, feed)
        for i, segment in enumerate(_land(spark, odd, table, 3)):
            _publish(segment, logs[feed], i)
    while run_feeds(spark, logs, out, seconds, max_files):
        runs += 1
        assert all(r.lines >= r.accepted for r in feed_totals(spark, out).collect())
    assert runs == (3 if seconds == 0 else 1)
    lines = {table: spark.read.parquet(f"{odd}/{table}.parquet").select("seq").distinct().count() for table in ("irc_log", "tweet_log")}
    assert {tuple(r) for r in feed_totals(spark, out).collect()} == {
        ("edits", lines["irc_log"], channel_edits(spark, odd).count()), ("tweets", lines["tweet_log"], unique_statuses(spark, odd).count())}


def test_feeds_without_rows(spark):
    log, out = _scratch(spark, "empty"), _scratch(spark, "none")
    spark.createDataFrame([], ENVELOPE).write.parquet(log)
    assert not run_feeds(spark, {"edits": log, "tweets": log}, out, 1)
    assert {tuple(r) for r in feed_totals(spark, out).collect()} == {("edits", 0, 0), ("tweets", 0, 0)}
    jobs.run_to_end(archive.archive_edits(spark, log, _scratch(spark, "archive"), _scratch(spark, "ckpt")))
    assert archive.archive_contents(spark, _scratch(spark, "archive")).count() == 0


def test_log_actions_resume(spark, odd):
    from feedstream.operators.edits import distinct_seq
    from feedstream.operators.log_actions import log_actions
    segments = _land(spark, odd, "irc_log")
    log, out, ckpt = _scratch(spark, "log"), _scratch(spark, "out"), _scratch(spark, "ckpt")
    for i, segment in enumerate(segments):
        _publish(segment, log, i)
        jobs.run_to_end(jobs.ingest_log_actions(spark, log, out, ckpt))
    want = distinct_seq(log_actions(spark.read.parquet(f"{odd}/irc_log.parquet")))
    got = jobs.read_log_actions(spark, out)
    assert got.columns == want.columns and got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()
