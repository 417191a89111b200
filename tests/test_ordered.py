"""Bucketed order computations against brute force, with buckets small enough to cross boundaries."""

import random

import pytest

from feedstream.operators.edits import valid_edits
from feedstream.operators.ordered import add_buckets, dense_numbering, prior_max
from feedstream.operators.sessions import session_starts


def _rows(n=400, seed=7):
    rng = random.Random(seed)
    seqs = rng.sample(range(10_000, 10_000_000), n)
    return [(s, rng.choice("abc"), rng.randint(0, 10_000)) for s in seqs]


def test_dense_numbering_matches_rank(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, key string, v long")
    got = {r["seq"]: r["event_offset"] for r in dense_numbering(df, ["seq"], start=5, rows_per_bucket=17).collect()}
    want = {s: i + 5 for i, s in enumerate(sorted(r[0] for r in rows))}
    assert got == want


def test_prior_max_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, key string, v long")
    got = {r["seq"]: r["p"] for r in prior_max(df, "v", ["seq"], "p", keys=["key"], rows_per_bucket=13).collect()}
    for seq, key, _ in rows:
        earlier = [v for s, k, v in rows if k == key and s < seq]
        assert got[seq] == (max(earlier) if earlier else None)


def test_sessions_match_brute_force(spark):
    rng = random.Random(3)
    rows, t = [], 0
    for i in range(300):
        t += rng.choice([1, 5, 20, 31, 90]) * 60_000
        rows.append((i, rng.choice(["u1", "u2"]), t))
    df = spark.createDataFrame(rows, "seq long, user string, ms long").selectExpr(
        "seq", "user", "timestamp_millis(ms) AS timestamp")
    # Buckets of two hours force sessions across bucket boundaries.
    marked = session_starts(df, ["user"], gap_ms=30 * 60_000, bucket_ms=2 * 3_600_000)
    got = {r["seq"]: r["session_start"] for r in marked.collect()}
    for user in ["u1", "u2"]:
        mine = sorted((ms, s) for s, u, ms in rows if u == user)
        start, prev = None, None
        for ms, s in mine:
            if prev is None or ms - prev > 30 * 60_000:
                start = ms
            prev = ms
            assert int(got[s].timestamp() * 1000) == start


@pytest.mark.parametrize("bucket_minutes", [7, 45, 600])
def test_sessions_with_ties_and_shuffled_arrival(spark, bucket_minutes):
    rng = random.Random(bucket_minutes)
    rows = [(i, rng.choice(["u1", "u2", "u3"]), rng.randrange(0, 48) * 15 * 60_000) for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, user string, ms long").selectExpr(
        "seq", "user", "timestamp_millis(ms) AS timestamp")
    marked = session_starts(df, ["user"], gap_ms=20 * 60_000, bucket_ms=bucket_minutes * 60_000)
    got = {r["seq"]: int(r["session_start"].timestamp() * 1000) for r in marked.collect()}
    for user in ["u1", "u2", "u3"]:
        start, prev = None, None
        for ms, s in sorted((ms, s) for s, u, ms in rows if u == user):
            if prev is None or ms - prev > 20 * 60_000:
                start = ms
            prev = ms
            assert got[s] == start


def test_an_extreme_value_leaves_buckets_even(spark):
    df = spark.range(10_000).union(spark.createDataFrame([(1 << 62,)], "id long"))
    bucketed, total = add_buckets(df, "id", rows_per_bucket=500)
    sizes = [r["count"] for r in bucketed.groupBy("_bucket").count().collect()]
    assert len(sizes) <= total and max(sizes) <= 1_500


def test_filters_on_landing_columns_reach_the_scan(spark, sf001):
    plan = valid_edits(spark.read.parquet(f"{sf001}/irc_log.parquet")).where("seq > 5000")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(seq,5000)" in plan
