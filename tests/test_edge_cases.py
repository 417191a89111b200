"""Hand-traced cases for the edit grammar, IRC framing, tweet decoding and offsets.

All lines are made up for the tests; hosts and names are invented.
"""

import pytest
from pyspark.sql import functions as F

from feedstream.operators import edits as ops
from feedstream.operators import offsets
from feedstream.operators.tweets import classify_lines, statuses
from feedstream.plans.feed_health import late_edit_watermark_drops
from feedstream.schemas import ENVELOPE

U = "https://w.example/d"
PRIV = ":feed!f@host PRIVMSG #en.wikipedia :"


def _log(spark, lines):
    return spark.createDataFrame([(i, 1772409600000 + i, line) for i, line in enumerate(lines)], ENVELOPE)


def _decode(spark, message):
    log = _log(spark, [PRIV + message])
    return ops.with_flags(ops.decoded_edits(log)).first()


@pytest.mark.parametrize("message,expect", [
    (f"[[Lake Orta]] M {U} * Ana B * (+42) typo",
     dict(title="Lake Orta", diffUrl=U, user="Ana B", byteDiff=42, summary="typo", flag=1, flagMask=1)),
    (f"[[Zürich]]  {U} * Bo * (-7) trim", dict(flags="", byteDiff=-7, flag=0)),
    (f"[[A]] MB {U} * Bot * (0) ", dict(byteDiff=0, summary="", flag=8, flagMask=9)),
    (f"[[Talk:A]] !NB {U} * Bot * (+900) new", dict(flag=32, flagMask=46)),
    (f"[[User talk:A]] m {U} * Cy * (+1) hi",
     dict(isMinor=False, isNew=False, isUnpatrolled=False, isBotEdit=False, isSpecial=False, isTalk=False)),
    (f"[[Special:A]] N {U} * Cy * (+1) x", dict(flag=16, flagMask=18)),
    (f"noise [[A]] M {U} * Ana * (+1) x", dict(title="A")),
    (f"[[A]] M {U} * Ana * (+1) see [[B]] too", dict(title="A", summary="see [[B]] too")),
    (f"[[A]] M {U} * Ana * (+1) x * (9) y",
     dict(flags=f"M {U} *", diffUrl="Ana", user="(+1) x", byteDiff=9, summary="y")),
    (f"[[A]] M {U} * Ana * (-2147483648) x", dict(byteDiff=-2147483648, reason=None)),
    (f"\x0314[[\x0307Lake\x0314]]\x0f M {U} * Ana * (\x02+42\x02) t\x1f", dict(title="Lake", byteDiff=42, summary="t")),
    (f"[[A]] M {U} * Ana * (+1) trailing\r", dict(summary="trailing")),
])
def test_edit_messages(spark, message, expect):
    row = _decode(spark, message).asDict()
    assert row["reason"] is None or "reason" in expect
    for key, value in expect.items():
        assert row[key] == value, (key, row[key], value)


@pytest.mark.parametrize("message,reason", [
    (f"[[Zürich]] {U} * Bo * (-7) trim", "no_match"),
    (f"[[A]] MB {U} * Bot * (0)", "no_match"),
    ("[[Special:Log/move]] move  * Cy *  moved", "no_match"),
    (f"[[A]] M {U} * Ana * (x12) t", "bad_byte_diff"),
    (f"[[A]] M {U} * Ana * (+) t", "bad_byte_diff"),
    (f"[[A]] M {U} * Ana * ( 5) t", "bad_byte_diff"),
    (f"[[A]] M {U} * Ana * (+2147483648) t", "bad_byte_diff"),
    (f"[[A]] M {U} * Ana * (a5) t", "bad_byte_diff"),
    (f"[[A]] M {U} * Ana * (5a) t", "no_match"),
])
def test_rejected_messages(spark, message, reason):
    assert _decode(spark, message)["reason"] == reason


def test_privmsg_framing(spark):
    lines = [":f!f@h PRIVMSG #en.wikipedia :a :b ", ":f!f@h privmsg #EN.Wikipedia :x", "PRIVMSG somenick :hi",
             ":f!f@h NOTICE #en.wikipedia :[[A]] M u * Ana * (+1) x", "", None, "\x00\x01junk"]
    rows = {r["seq"]: r for r in ops.irc_messages(_log(spark, lines)).collect()}
    assert sorted(rows) == [0, 1, 2]
    assert rows[0]["message"] == "a :b "
    assert rows[1]["channel"] == "#EN.Wikipedia"
    assert rows[2]["channel"] == "somenick"
    chosen = ops.in_channel(ops.irc_messages(_log(spark, lines)), "#en.WIKIPEDIA").collect()
    assert sorted(r["seq"] for r in chosen) == [0, 1]


def test_strip_formatting(spark):
    log = _log(spark, [PRIV + "\x03071984\x03", PRIV + "\x034,12red\x03,x\x02b\x0f\x16\x1d\x1f"])
    plain = [r["message_plain"] for r in ops.with_plain_message(ops.irc_messages(log)).orderBy("seq").collect()]
    assert plain == ["1984", "red,xb"]


@pytest.mark.parametrize("line,kind,nick,target,detail", [
    (":ana!a@h JOIN #en.wikipedia", "join", "ana", "#en.wikipedia", None),
    ("PING :h", "ping", None, None, "h"),
    (":h 001 bot :Welcome", "reply", "h", "bot", "Welcome"),
    (":h 433 bot :In use", "error", "h", "bot", "In use"),
    ("ERROR :Closing", "error", None, None, "Closing"),
    (":h WALLOPS :x", "unknown", "h", None, "x"),
    (":f!f@h NOTICE #en.wikipedia :[[A]] M u * Ana * (+1) x", "notice", "f", "#en.wikipedia",
     "[[A]] M u * Ana * (+1) x"),
    (":op!o@h KICK #c victim :bye", "kick", "op", "#c", "bye"),
])
def test_control_events(spark, line, kind, nick, target, detail):
    row = ops.control_events(_log(spark, [line])).first()
    assert (row["kind"], row["nick"], row["target"], row["detail"]) == (kind, nick, target, detail)


def test_privmsg_is_not_a_control_event(spark):
    assert ops.control_events(_log(spark, [PRIV + "hello"])).count() == 0


def test_tweet_kinds_and_projection(spark):
    lines = [
        '{"created_at":"Mon Jan 01 02:00:07 +0200 2024","id":5,"text":"a &amp; b","user":{"screen_name":"Ana"},'
        '"lang":"en","retweeted_status":{"id":1,"user":{"screen_name":"Bo"}}}',
        '{"text":"plain","retweeted":true,"created_at":"2024-01-01T00:00:00Z"}',
        '{"delete":{"status":{"id":5}}}', '{"limit":{"track":12}}', '{"scrub_geo":{}}', '{"warning":{"code":"x"}}',
        '{"text":5}', "{oops", "", None, "[1,2]", '{"friends":[1]}',
    ]
    log = _log(spark, lines)
    kinds = [r["kind"] for r in classify_lines(log).orderBy("seq").collect()]
    assert kinds == ["status", "status", "delete", "limit", "scrub_geo", "warning", "malformed", "malformed",
                     "malformed", "malformed", "malformed", "malformed"]
    rows = statuses(log).orderBy("seq").collect()
    assert rows[0]["text"] == "a &amp; b" and rows[0]["user"] == "Ana" and rows[0]["isRetweeted"]
    assert str(rows[0]["createdDate"]) == "2024-01-01 00:00:07"
    assert rows[0]["status_id"] == 5
    assert rows[1]["isRetweeted"] is False and rows[1]["createdDate"] is None and rows[1]["lang"] is None


def _offsets(spark, n=12):
    return spark.createDataFrame([(i * 10, i) for i in range(n)], "seq long, event_offset long")


def test_round_robin_places_rows_exactly(spark):
    parts = offsets.round_robin(offsets.read_range(_offsets(spark), start=-1, end=6), n=5, start=-1)
    assert parts.rdd.getNumPartitions() == 5
    got = parts.rdd.mapPartitions(lambda it: [sorted(r["event_offset"] for r in it)]).collect()
    assert got == [[0, 5], [1, 6], [2], [3], [4]]
    later = offsets.round_robin(offsets.read_range(_offsets(spark), start=6, end=9), n=5, start=6)
    assert later.rdd.mapPartitions(lambda it: [sorted(r["event_offset"] for r in it)]).collect() == \
        [[7], [8], [9], [], []]


def test_ranges(spark):
    assert offsets.read_range(_offsets(spark), start=6, end=6).count() == 0
    with pytest.raises(ValueError):
        offsets.read_range(_offsets(spark), start=7, end=6)
    with pytest.raises(ValueError):
        offsets.round_robin(_offsets(spark), n=0)
    a = {r["seq"] for r in offsets.read_range(_offsets(spark), start=-1, end=4).collect()}
    b = {r["seq"] for r in offsets.read_range(_offsets(spark), start=4, end=11).collect()}
    assert not (a & b) and len(a | b) == 12


def test_commits_audit_and_backlog(spark):
    commits = spark.createDataFrame([(1, "#c", 6), (2, "#c", 6), (3, "#c", 3), (4, "#c", 5), (5, "#c", 9)],
                                    "commit_no long, channel string, committed long")
    audited = offsets.audit_commits(commits).orderBy("commit_no").collect()
    assert [r["out_of_order"] for r in audited] == [False, False, True, True, False]
    assert [r["high_water"] for r in audited] == [-1, 6, 6, 6, 6]
    edits = spark.createDataFrame([(i, "#C") for i in range(12)], "seq long, channel string")
    first = commits.where("commit_no = 1")
    assert sorted(r["seq"] for r in offsets.backlog(edits, first).collect()) == list(range(7, 12))
    other = spark.createDataFrame([(1, "#d", 100)], "commit_no long, channel string, committed long")
    assert offsets.backlog(edits, other).count() == 12


def test_arrival_time_keeps_milliseconds(spark):
    log = spark.createDataFrame([(1, 1772409600123, None)], ENVELOPE)
    from feedstream.functions.edits import arrival_time
    value = log.select(arrival_time(F.col("received_ms")).alias("t")).first()["t"]
    assert value.isoformat() == "2026-03-02T00:00:00.123000"


def test_hashtags_and_mentions(spark):
    from feedstream.functions.tweets import hashtags, mentions
    # Made-up status texts.
    texts = [("#Rust and #rust, a#b, #日本語_1 #!x (#ok)",),
             ("RT @Ana_B: hi @bob@carl x@dan @abcdefghijklmnopqrst",),
             (None,)]
    df = spark.createDataFrame(texts, "text string").select(
        hashtags(F.col("text")).alias("h"), mentions(F.col("text")).alias("m"))
    rows = df.collect()
    assert sorted(rows[0]["h"]) == sorted(["rust", "日本語_1", "ok"])
    assert rows[1]["m"] == ["ana_b", "bob", "abcdefghijklmno"]
    assert rows[2]["h"] is None or rows[2]["h"] == []


def test_redeliveries_fold_to_smallest_seq(spark):
    from feedstream.operators.tweets import fold_redeliveries
    rows = [(10, 1, "a"), (12, 1, "a"), (11, None, "b"), (13, None, "b"), (10, 1, "a")]
    df = spark.createDataFrame(rows, "seq long, status_id long, text string")
    assert sorted(r["seq"] for r in fold_redeliveries(df).collect()) == [10, 11, 13]


def test_arrival_time_without_landing_uses_the_clock(spark):
    rows = spark.createDataFrame([(1, "x")], "seq long, line string")
    stamped = ops.with_arrival_time(rows).first()["timestamp"]
    assert stamped is not None and stamped.microsecond % 1000 == 0


def test_extended_edit_source(spark, sf001):
    from feedstream.sources.feeds import read_edits
    from feedstream.sources.logs import table_path
    edits = read_edits(spark, table_path(sf001, "irc_log"), channel=None, streaming=False, extended=True,
                       distinct=True)
    assert edits.columns[:7] == ["timestamp", "channel", "title", "diffUrl", "user", "byteDiff", "summary"]
    assert edits.where("flag > 0 AND flagMask = 0").count() == 0
    assert edits.where("(flagMask & flag) != flag").count() == 0


def test_followups_count_late_arrivals_from_earlier_slices(spark):
    from datetime import datetime, timedelta

    from feedstream.plans.edit_activity import followups
    base = datetime(2026, 3, 2, 10, 0, 0)
    # Made-up edits of one page: a creation at 10:59, a follow-up in the next hour,
    # a late follow-up stamped 09:55 that arrived after the creation, and one too far ahead.
    rows = [
        (100, base + timedelta(minutes=59), "#c", "P", "ana", True),
        (101, base + timedelta(minutes=70), "#c", "P", "bo", False),
        (102, base - timedelta(minutes=5), "#c", "P", "cy", False),
        (103, base + timedelta(minutes=121), "#c", "P", "dan", False),
        (99, base + timedelta(minutes=58), "#c", "P", "eve", False),
    ]
    edits = spark.createDataFrame(rows, "seq long, timestamp timestamp, channel string, title string, "
                                        "user string, isNew boolean")
    row = followups(edits).first()
    assert (row["seq"], row["followups"], row["other_editors"]) == (100, 2, 2)


def test_sessions_across_channels(spark):
    from datetime import datetime, timedelta
    from feedstream.plans.edit_activity import sessions_across_channels
    t0 = datetime(2026, 3, 2, 10, 0)
    # Made-up editors: Ana hops between two wikis inside the gap, then pauses for an hour.
    rows = [(1, t0, "#en.wikipedia", "A", "Ana", 5),
            (2, t0 + timedelta(minutes=20), "#de.wikipedia", "A", "Ana", -2),
            (3, t0 + timedelta(minutes=45), "#en.wikipedia", "B", "Ana", 1),
            (4, t0 + timedelta(minutes=45), "#en.wikipedia", "B", "Ana", 1),
            (5, t0 + timedelta(minutes=110), "#de.wikipedia", "C", "Ana", 3),
            (6, t0, "#en.wikipedia", "A", "Bo", 7)]
    edits = spark.createDataFrame(rows, "seq long, timestamp timestamp, channel string, title string, "
                                        "user string, byteDiff int")
    got = sorted(tuple(r) for r in sessions_across_channels(edits).collect())
    assert got == [("Ana", t0, t0 + timedelta(minutes=45), 4, 2, 3, 5),
                   ("Ana", t0 + timedelta(minutes=110), t0 + timedelta(minutes=110), 1, 1, 1, 3),
                   ("Bo", t0, t0, 1, 1, 1, 7)]


def test_cross_channel_sessions_cover_every_edit_once(spark, sf001):
    from feedstream.plans.edit_activity import editor_sessions_cross_channel
    from feedstream.plans.inputs import channel_edits
    got = editor_sessions_cross_channel(spark, sf001)
    per_user = {r["user"]: r["n"] for r in got.groupBy("user").agg(F.sum("edits").alias("n")).collect()}
    want = {r["user"]: r["n"] for r in channel_edits(spark, sf001).groupBy("user").agg(F.count("*").alias("n")).collect()}
    assert per_user == want
    ordered = got.select("user", "session_start", "session_end").orderBy("user", "session_start").collect()
    for a, b in zip(ordered, ordered[1:]):
        if a["user"] == b["user"]:
            assert (b["session_start"] - a["session_end"]).total_seconds() > 30 * 60


def test_only_valid_edits_move_the_watermark(spark, tmp_path):
    edit = PRIV + f"[[A]] M {U} * Ana * (+1) x"
    hour = 3_600_000
    rows = [(1, hour, edit), (2, 3 * hour, "PING :feed"), (3, hour + 60_000, edit), (4, 2 * hour, edit), (5, hour, edit)]
    spark.createDataFrame(rows, ENVELOPE).write.parquet(f"{tmp_path}/irc_log.parquet")
    got = {r["hour"].hour: (r["edits"], r["dropped"]) for r in late_edit_watermark_drops(spark, str(tmp_path)).collect()}
    assert sorted(got.values()) == [(1, 0), (3, 1)]


def test_text_after_a_status_makes_the_line_malformed(spark):
    # Made-up lines: two that hold one object, then some that go on after it.
    lines = ['{"text":"a"}', ' {"text":"a"} \r\n', '{"text":"a"} b', '{"text":"a"}{"text":"b"}', '{"text":"a"},{"text":"b"}',
             '{"text":"a"}}', '{"text":"a"}]', '{"text":"a"}],[1', "", None]
    log = spark.createDataFrame([(i, 0, line) for i, line in enumerate(lines)], "seq long, received_ms long, line string")
    kinds = {r.seq: r.kind for r in classify_lines(log).collect()}
    assert [kinds[i] for i in range(len(lines))] == ["status"] * 2 + ["malformed"] * 8
