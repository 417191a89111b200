"""Approximate reports against exact answers, graph jobs against brute force, models against held-out labels."""

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from feedstream.plans import edit_activity as A
from feedstream.plans import graphs as G
from feedstream.plans import models as M
from feedstream.plans import tweet_activity as T
from feedstream.plans.inputs import channel_edits, folded_statuses, unique_statuses


def test_approx_distinct_editors_within_five_percent(spark, sf001):
    edits = channel_edits(spark, sf001)
    exact = {(r["channel"], r["day"]): r["editors"] for r in A.distinct_editors(edits).collect()}
    approx = {(r["channel"], r["day"]): r["editors_estimate"] for r in A.approx_distinct_editors(edits).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert approx[key] >= 1 and abs(approx[key] - n) <= 0.05 * n


def test_approx_distinct_tweeters_within_five_percent(spark, sf001):
    tweets = unique_statuses(spark, sf001)
    got = {(r["lang"], r["day"]): r["accounts_estimate"] for r in T.approx_distinct_tweeters(tweets).collect()}
    exact = (tweets.where("user IS NOT NULL AND createdDate IS NOT NULL")
             .groupBy("lang", F.to_date("createdDate").alias("day"))
             .agg(F.countDistinct(F.lower("user")).alias("n")).collect())
    assert {(r["lang"], r["day"]) for r in exact} == set(got)
    for r in exact:
        assert abs(got[(r["lang"], r["day"])] - r["n"]) <= 0.05 * r["n"]


def test_byte_diff_quantiles_rank_bounds(spark, sf001):
    edits = channel_edits(spark, sf001)
    values = {}
    for r in edits.select("channel", "byteDiff").collect():
        values.setdefault(r["channel"], []).append(r["byteDiff"])
    for r in A.byte_diff_quantiles(edits).collect():
        xs = sorted(values[r["channel"]])
        n = len(xs)
        assert r["edits"] == n and r["p50"] <= r["p90"] <= r["p99"]
        for q, v in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_heavy_hitters_meet_support(spark, sf001):
    edits = channel_edits(spark, sf001)
    n = edits.count()
    counts = {(r["channel"], r["title"]): r["c"] for r in edits.groupBy("channel", "title")
              .agg(F.count("*").alias("c")).collect()}
    got = {(r["channel"], r["title"]): r["edits_estimate"] for r in A.heavy_hitters(edits, 0.001).collect()}
    for key, c in counts.items():
        if c >= 0.001 * n:
            assert key in got
        if c < 0.0005 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.0005 * n


def test_components_match_union_find(spark, sf001):
    edits = channel_edits(spark, sf001)
    links = [(r["user"], (r["channel"], r["title"])) for r in edits.select("user", "channel", "title").collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for user, page in links:
        parent[find(("u", user))] = find(("p", page))
    groups = {}
    for user, _ in links:
        groups.setdefault(find(("u", user)), set()).add(user)
    want = {u: (min(g), len(g)) for g in groups.values() for u in g}
    got = {r["user"]: (r["component"], r["component_size"]) for r in G.editor_components(edits).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark, sf001):
    edges = T.mention_graph(folded_statuses(spark, sf001))
    pairs = [(r["source"], r["target"]) for r in edges.collect()]
    nodes = sorted({a for a, _ in pairs} | {b for _, b in pairs})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _ in pairs:
        out[index[a]] += 1
    rank = np.full(n, 1.0 / n)
    for _ in range(500):
        nxt = np.full(n, (1 - 0.85) / n) + 0.85 * rank[out == 0].sum() / n
        for a, b in pairs:
            nxt[index[b]] += 0.85 * rank[index[a]] / out[index[a]]
        if np.abs(nxt - rank).max() < 1e-14:
            rank = nxt
            break
        rank = nxt
    got = {r["account"]: r["rank"] for r in G.pagerank(edges).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v, i in index.items():
        assert abs(got[v] - rank[i]) <= 1e-4 * rank[i]


def test_bot_scores_rank_held_out_editors(spark, sf001):
    scored = M.bot_scores(channel_edits(spark, sf001, extended=True))
    held = scored.where("held_out").withColumn("label", F.col("flagged").cast("double"))
    assert held.where("flagged").count() > 0 and held.where("NOT flagged").count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="bot_score", labelCol="label").evaluate(held)
    assert auc >= 0.9
    assert scored.where("bot_score < 0 OR bot_score > 1").count() == 0


def test_language_model_beats_majority_on_held_out_statuses(spark, sf001):
    tweets = folded_statuses(spark, sf001).select("seq", "text", "lang").where(M.is_labelled())
    train = tweets.where(F.xxhash64("seq") % 5 != 0)
    test = tweets.where(F.xxhash64("seq") % 5 == 0)
    predicted = M.predict_languages(M.train_language_model(train), test)
    accuracy = predicted.where(F.col("lang") == F.col("predicted_lang")).count() / predicted.count()
    majority = test.groupBy("lang").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > majority + 0.1


def _folded_rows(spark, tables):
    return [r.asDict() for r in folded_statuses(spark, tables).collect()]


def test_mention_edges_match_brute_force(spark, sf001):
    import regex
    pattern = regex.compile(r"(?<![\p{L}\p{Nd}_])@([A-Za-z0-9_]{1,15})")
    want = {}
    for r in _folded_rows(spark, sf001):
        if r["user"] is None or r["text"] is None:
            continue
        source = r["user"].lower()
        for target in {m.lower() for m in pattern.findall(r["text"])}:
            if target != source:
                want[(source, target)] = want.get((source, target), 0) + 1
    got = {(r["source"], r["target"]): r["statuses"] for r in T.mention_edges(spark, sf001).collect()}
    assert got == want


def test_trending_hashtags_match_brute_force(spark, sf001):
    import regex
    pattern = regex.compile(r"(?<![\p{L}\p{Nd}_])#([\p{L}\p{Nd}_]+)")
    per_hour = {}
    for r in _folded_rows(spark, sf001):
        if r["createdDate"] is None or r["text"] is None:
            continue
        hour = r["createdDate"].replace(minute=0, second=0, microsecond=0)
        for tag in {t.lower() for t in pattern.findall(r["text"])}:
            stats = per_hour.setdefault(hour, {}).setdefault(tag, [0, set()])
            stats[0] += 1
            stats[1].add(r["user"].lower() if r["user"] else None)
    want = set()
    for hour, tags in per_hour.items():
        ranked = sorted(tags.items(), key=lambda kv: (-kv[1][0], kv[0]))[:10]
        for rank, (tag, (n, users)) in enumerate(ranked, 1):
            want.add((hour, rank, tag, n, len(users - {None})))
    got = {(r["hour"], r["rank"], r["hashtag"], r["tweets"], r["users"])
           for r in T.trending_hashtags_per_hour(spark, sf001).collect()}
    assert got == want


def test_lag_quantiles_rank_bounds(spark, sf001):
    tweets = unique_statuses(spark, sf001)
    lags = {}
    for r in T.with_lag(tweets).select("hour", "lag_ms").collect():
        lags.setdefault(r["hour"], []).append(r["lag_ms"])
    for r in T.lag_quantiles(tweets).collect():
        xs = sorted(lags[r["hour"]])
        n = len(xs)
        assert r["statuses"] == n
        for q, v in [(0.5, r["p50_lag_ms"]), (0.99, r["p99_lag_ms"])]:
            assert any(abs(i + 1 - q * n) <= 0.01 * n + 1 for i, x in enumerate(xs) if x == v)
