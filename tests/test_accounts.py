"""The history of account names. All statuses are made up for the tests or taken from the test tables."""

import json
import random
from itertools import groupby

import pytest

from feedstream.schemas import ENVELOPE
from feedstream.streaming import accounts, jobs
from test_streaming import _land, _publish, _scratch

SEEN = "seq long, received_ms long, status_id long, account_id long, screen_name string, name string, verified boolean"


def plain_history(seen: list) -> set:
    counted, statuses = set(), []
    for row in sorted(seen, key=lambda row: row[0]):
        if row[2] is None or row[2] not in counted:
            counted.add(row[2])
            statuses.append(row)
    found = set()
    statuses = sorted((row for row in statuses if row[3] is not None), key=lambda row: (row[3], row[0]))
    for account, rows in groupby(statuses, key=lambda row: row[3]):
        versions = [list(rows) for _, rows in groupby(rows, key=lambda row: row[4:])]
        starts = [rows[0][1] for rows in versions] + [None]
        for number, rows in enumerate(versions):
            found.add((account, number + 1, *rows[0][4:], rows[0][0], starts[number], starts[number + 1], len(rows)))
    return found


def in_milliseconds(history) -> set:
    rows = history.selectExpr("account_id", "version", "screen_name", "name", "verified", "first_seq", "unix_millis(valid_from)",
                              "unix_millis(valid_to)", "statuses").collect()
    assert len(rows) == len(set(rows))
    return {tuple(row) for row in rows}


def test_versions_across_buckets(spark):
    rng = random.Random(9)
    seen = [(seq, 10 * seq + rng.randint(0, 30), rng.choice([None, seq, seq, seq // 3]), rng.choice([1, 1, 1, 1, 2, None]),
             rng.choice(["a", "a", "a", "A", None]), rng.choice(["n", "n", "n", None]), rng.choice([True, True, None]))
            for seq in range(2000)]
    frame = spark.createDataFrame(seen, SEEN)
    for size in (30, 700, 1 << 20):
        assert in_milliseconds(accounts.account_versions(frame, size)) == plain_history(seen)


def test_values_of_unexpected_types(spark):
    users = [{"id": 1, "screen_name": "a", "name": "n", "verified": True}, {"id": 1, "screen_name": 5, "name": ["n"], "verified": "true"},
             {"id": "1", "screen_name": "a"}, {"id": 1.5}, {"id": None}, None, "a", {"id": 2}]
    lines = [(seq, seq, json.dumps({"id": seq, "text": "t", "user": user, "retweeted_status": {"user": {"id": 9}}}))
             for seq, user in enumerate(users)]
    rows = [tuple(row)[3:] for row in accounts.authors(spark.createDataFrame(lines, ENVELOPE)).orderBy("seq").collect()]
    nothing = (None,) * 4
    assert rows == [(1, "a", "n", True), (1, None, None, None), (None, "a", None, None), *[nothing] * 4, (2, None, None, None)]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_history_does_not_depend_on_runs(spark, odd, order):
    log, out, ckpt = _scratch(spark, "log"), _scratch(spark, "accounts"), _scratch(spark, "ckpt")
    segments = _land(spark, odd, "tweet_log", 3)
    assert accounts.read_history(spark, out).isEmpty()
    for i in order:
        _publish(segments[i], log, i)
        jobs.run_to_end(accounts.track_accounts(spark, log, out, ckpt))
        accounts.save_history(spark, out)
    seen = accounts.authors(spark.read.parquet(f"{odd}/tweet_log.parquet")).dropDuplicates(["seq"]).collect()
    got = in_milliseconds(accounts.read_history(spark, out))
    assert got == plain_history([tuple(row) for row in seen]) and got
