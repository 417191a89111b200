"""Related pages, shared topics and unevenly written statuses. All names and texts are made up for the tests."""

import json
import random
from collections import defaultdict

import pytest

from feedstream.plans.inputs import channel_edits
from feedstream.plans.related_pages import related, related_pages
from feedstream.plans.tweet_activity import topics_in_both, topics_in_both_feeds, tweet_reference_sql
from feedstream.operators.tweets import written_statuses
from feedstream.schemas import ENVELOPE
from feedstream.sources.logs import pin_utc


def plain_related(edits: set, k: int = 10) -> set:
    editors, pages, result = defaultdict(set), defaultdict(set), set()
    for channel, title, user in edits:
        editors[channel, title].add(user)
        pages[channel, user].add(title)
    for (channel, title), mine in editors.items():
        scored = []
        for other in set().union(*(pages[channel, user] for user in mine)) - {title}:
            theirs = editors[channel, other]
            shared = len(mine & theirs)
            scored.append((-shared / len(mine | theirs), -shared, other.encode(), other))
        result |= {(channel, title, rank, other, -shared, -similarity)
                   for rank, (similarity, shared, _, other) in enumerate(sorted(scored)[:k], 1)}
    return result


def test_related_pages_of_busy_editors(spark):
    rng = random.Random(9)
    edits = {("x", f"p{rng.randint(0, 60)}", f"u{min(int(rng.expovariate(0.4)), 12)}") for _ in range(260)}
    edits |= {("x", f"q{i}", "everywhere") for i in range(300)} | {("x", f"p{i}", "everywhere") for i in range(0, 60, 3)}
    edits |= {("y", f"p{i}", f"u{i}") for i in range(5)} | {("y", "twice", "u1"), ("y", "twice", "u2")}
    frame = spark.createDataFrame(sorted(edits) * 2, "channel string, title string, user string")
    for k in (10, 2):
        assert {tuple(r) for r in related(frame, k).collect()} == plain_related(edits, k)
    assert {tuple(r) for r in related(frame, 3, edges_per_group=60).collect()} == plain_related(edits, 3)
    assert related(frame.limit(0)).count() == 0


def records_dealt_out(plan) -> list[int]:
    """Rows that every exchange of an executed plan wrote."""
    inner = [getattr(plan, name)() for kind, name in (("AdaptiveSparkPlanExec", "finalPhysicalPlan"), ("ShuffleQueryStageExec", "plan"))
             if plan.getClass().getSimpleName() == kind]
    children = inner or [plan.children().apply(i) for i in range(plan.children().size())]
    metric = plan.metrics().get("shuffleRecordsWritten")
    return ([metric.get().value()] if metric.isDefined() else []) + [n for child in children for n in records_dealt_out(child)]


def test_pairs_of_pages_are_not_written(spark):
    # 600 pages that the same three people edit: 180,000 pairs, but only 1,800 pages with an editor.
    rows = spark.range(600).selectExpr("'x' channel", "concat('p', id) title", "explode(array('u1', 'u2', 'u3')) user")
    result = related(rows)
    assert len(result.collect()) == 6000
    assert max(records_dealt_out(result._jdf.queryExecution().executedPlan())) < 30_000


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_related_pages_of_tables(spark, request, tables):
    tables = request.getfixturevalue(tables)
    edits = channel_edits(spark, tables, extended=True).where("not isBotEdit").select("channel", "title", "user")
    assert {tuple(r) for r in related_pages(spark, tables).collect()} == plain_related({tuple(r) for r in edits.collect()})


def test_topics(spark):
    hour = 3_600_000
    edits = spark.createDataFrame([(5, "#A", "New York"), (hour - 1, "#a", "new york"), (hour, "#b", "new_york"), (9, "#b", "Talk:Ana"),
                                   (9, "#b", " _"), (9, "#c", "Only here")], "received_ms long, channel string, title string")
    tweets = spark.createDataFrame([(1, "#NewYork and #new_york"), (2, "in #NEWYORK"), (hour, "#ana #newyork"), (3, "#_ #ana"), (4, None)],
                                   "received_ms long, text string")
    got = {(int(r.hour.timestamp()) if r.hour.tzinfo else r.hour.hour, *tuple(r)[1:]) for r in topics_in_both(edits, tweets).collect()}
    assert got == {(0, "newyork", 2, 2, 1), (1, "newyork", 1, 1, 1)}


def test_topics_of_tables(spark, sf001):
    rows = topics_in_both_feeds(spark, sf001).collect()
    assert len({(r.hour, r.topic) for r in rows}) == len(rows)
    assert all(r.tweets and r.edits >= r.channels >= 1 for r in rows)


class Number(str):
    """A JSON number as it was written."""


def plain_status(line: str | None) -> tuple | None:
    try:
        doc = json.loads(line or "", parse_int=Number, parse_float=Number)
    except ValueError:
        return None
    if not isinstance(doc, dict) or type(doc.get("text")) is not str:
        return None

    def at(*names):
        value = doc
        for name in names:
            value = value.get(name) if isinstance(value, dict) else None
        return value if isinstance(value, str) else None

    def integer(*names):
        value = at(*names)
        digits = value is not None and value.removeprefix("-").isascii() and value.removeprefix("-").isdigit()
        return int(value) if digits and -2**63 <= int(value) < 2**63 else None

    text = lambda value: None if value is None else str(value)
    return (integer("id"), doc["text"], text(at("user", "screen_name")), text(at("lang")), doc.get("retweeted_status") is not None,
            integer("retweeted_status", "id"), text(at("retweeted_status", "user", "screen_name")))


COLUMNS = ["status_id", "text", "user", "lang", "isRetweeted", "original_id", "original_user"]
LINES = [
    '{"text":"a","text":"b","id":12.0}', '{"text":"a","text":null,"id":1}', '{"text":null,"text":"a 5","id":"5"}',
    '{"text":"a","id":"-5","user":{"screen_name":"X","screen_name":7.10}}', '{"text":"a","id":1e3,"user":{"screen_name":1E+2}}',
    '{"text":"a","user":{"screen_name":"X"},"user":{"name":"kept apart"},"lang":1.50}', '{"text":"a","user":{"screen_name":"X"},"user":null}',
    '{"text":"a","id":9223372036854775807,"lang":true}', '{"text":"a","id":9223372036854775808,"lang":["en"]}', '{"text":"a","id":" 5","lang":"EN"}',
    '{"text":"a","id":"5\\n","user":5}', '{"text":"say \\"12\\" \\\\","id":-7,"user":{"screen_name":"00\\u00e9"}}', '{"text":12}', '["text"]', '', None, '{"text":"a"',
    '{"text":"a","retweeted_status":{"id":"8","user":{"screen_name":20260302}},"lang":"a","lang":null}', '{"text":"a","retweeted_status":{"id":8},"retweeted_status":null}',
    '{"delete":{"text":"x"}}', '{"text":"' + '\\"1' * 40_000 + '","id":3}', '{"text":"\\ud83d\\ude42","id":0}',
]


def test_unevenly_written_statuses(spark):
    pin_utc(spark)
    log = spark.createDataFrame([(i, 0, line) for i, line in enumerate(LINES)], ENVELOPE)
    got = {r.seq: tuple(r[c] for c in COLUMNS) for r in written_statuses(log).collect()}
    assert got == {i: row for i, line in enumerate(LINES) if (row := plain_status(line))}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_statuses_of_both_logs(spark, request, tables):
    tables = request.getfixturevalue(tables)
    want = {(name, seq, *row) for name in ("tweet_log", "relay_log")
            for seq, line in spark.read.parquet(f"{tables}/{name}.parquet").select("seq", "line").collect() if (row := plain_status(line))}
    rows = tweet_reference_sql(spark, tables).collect()
    assert {(r.log, r.seq, *(r[c] for c in COLUMNS)) for r in rows} == want
    assert len(rows) == len(want)
