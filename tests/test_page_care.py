"""Lost revisions, pages of blocked users, and changes since one's own edit. All rows are made up for the tests."""

import random
from collections import defaultdict

import pytest

from feedstream.operators.edits import distinct_seq
from feedstream.operators.log_actions import log_actions
from feedstream.plans import page_care
from feedstream.plans.inputs import channel_edits, unique_edits

EDITS = "seq long, channel string, title string, user string, byteDiff int"


def plain_lost(edits: list) -> set:
    own, parents = defaultdict(set), {}
    for seq, title, url in sorted(edits):
        site, _, query = url.partition("?")
        values = {}
        for name, equals, value in (part.partition("=") for part in query.split("&")):
            if equals:
                values.setdefault(name, value)
        diff, oldid = (int(v) if (v := values.get(name, "")).isascii() and v.isdigit() and len(v) <= 18 else None
                       for name in ("diff", "oldid"))
        if diff is not None and oldid is not None:
            parents.setdefault((site, oldid), (seq, title))
        if (revision := oldid if diff is None else diff) is not None:
            own[site].add(revision)
    return {(site, revision, *edit) for (site, revision), edit in parents.items()
            if revision not in own[site] and revision > min(own[site])}


def test_lost_revisions_of_odd_links(spark):
    links = ["s?diff=10&oldid=5", "s?diff=12&oldid=11", "s?diff=13&oldid=11", "s?oldid=14&rcid=3", "s?diff=16&oldid=14", "s?diff=18&oldid=17\n",
             "s?diff=20&diff=19&oldid=15&oldid=10", "s?Diff=30&oldid=29", "s?xdiff=1&oldid=31", "s?diff=x&oldid=32", "s?diff=40&oldid=32?",
             "s?diff=41&oldid=٣", "s?diff=" + "9" * 19 + "&oldid=50", "t?diff=7&oldid=6", "t", "", "?diff=3&oldid=2", "?diff=1", "s?diff&oldid=60",
             "s?a=diff=1&oldid=61", "s?diff=63&oldid=000062"]
    edits = [(seq, f"t{seq}", url) for seq, url in enumerate(links)]
    frame = spark.createDataFrame(edits, "seq long, title string, diffUrl string").selectExpr("*", "timestamp_millis(seq) as timestamp")
    got = {tuple(r)[:-1] for r in page_care.lost_revisions(frame).collect()}
    assert got == plain_lost(edits) == {("s", 11, 1, "t1"), ("s", 15, 6, "t6"), ("", 2, 16, "t16"), ("s", 62, 20, "t20")}


def plain_top_runs(edits: list, actions: list) -> set:
    state, pages = {}, defaultdict(list)
    for seq, channel, log_type, action, page in sorted(actions):
        if log_type == "block" and page is not None and ":" in page:
            state[page.split(":", 1)[1], channel.lower()] = action != "unblock"
    for seq, channel, title, user, diff in sorted(edits):
        pages[channel, title].append((seq, user, diff))
    found = set()
    for (channel, title), rows in pages.items():
        user = rows[-1][1]
        others = [seq for seq, name, _ in rows if name != user]
        run = [(seq, diff) for seq, _, diff in rows if not others or seq > others[-1]]
        if places := [place for (name, place), blocked in state.items() if name == user and blocked]:
            found.add((channel, title, user, run[0][0], run[-1][0], len(run), sum(d for _, d in run), channel in places, len(places)))
    return found


def test_top_runs_of_blocked_users(spark):
    rng = random.Random(7)
    edits = [(seq, rng.choice("xy"), rng.choice("aaaaabcdefgh"), rng.choice("uuuuvwz"), rng.randint(-5, 5)) for seq in range(-50, 400)]
    edits.append((900, "x", "alone", "a:b", 1))
    actions = [(500, "X", "block", "block", "User:u"), (501, "y", "block", "block", "User:u"), (502, "Y", "block", "unblock", "User:u"),
               (100, "y", "block", "reblock", "Benutzer:v"), (3, "z", "block", "block", "User:v"), (4, "z", "block", "block", "w"),
               (5, "z", "block", "block", None), (6, "z", "delete", "delete", "User:w"), (7, "z", "block", "block", "User:a:b")]
    for some in (actions, actions[-2:], []):
        blocked = page_care.blocked_users(spark.createDataFrame(some, "seq long, channel string, log_type string, action string, page string"))
        got = {tuple(r) for r in page_care.top_runs_of(spark.createDataFrame(edits, EDITS), blocked).collect()}
        assert got == plain_top_runs(edits, some)
        assert bool(got) == bool(some)


def plain_changes(edits: list) -> set:
    pages, found = defaultdict(list), set()
    for seq, channel, title, user, diff in sorted(edits):
        pages[channel, title].append((seq, user, diff))
    for (channel, title), rows in pages.items():
        latest = {user: place for place, (_, user, _) in enumerate(rows)}
        for user, place in latest.items():
            if later := rows[place + 1:]:
                found.add((user, channel, title, rows[place][0], later[0][0], later[-1][0], len(later), len({name for _, name, _ in later}),
                           sum(diff for *_, diff in later)))
    return found


def test_changes_across_buckets(spark):
    rng = random.Random(8)
    edits = [(seq, "x", rng.choice("aaaaaaaab"), f"u{int(rng.paretovariate(0.4)) % 500}", rng.randint(-9, 9)) for seq in range(2500)]
    edits += [(seq, "x", "one editor", "u1", 1) for seq in range(2500, 2600)]
    frame = spark.createDataFrame(edits, EDITS).selectExpr("*", "timestamp_millis(seq) as timestamp")
    for size in (60, 900, 1 << 20):
        rows = page_care.changes_since(frame, size).collect()
        assert len(rows) == len(plain_changes(edits))
        assert {tuple(r)[:-1] for r in rows} == plain_changes(edits)
    assert page_care.changes_since(frame.limit(0)).isEmpty()


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_reports_of_tables(spark, request, tables):
    tables = request.getfixturevalue(tables)
    edits = [tuple(r) for r in channel_edits(spark, tables).select("seq", "channel", "title", "user", "byteDiff").collect()]
    links = [tuple(r) for r in unique_edits(spark, tables).select("seq", "title", "diffUrl").collect()]
    log = spark.read.parquet(f"{tables}/irc_log.parquet")
    actions = [tuple(r) for r in distinct_seq(log_actions(log)).select("seq", "channel", "log_type", "action", "page").collect()]
    assert {tuple(r)[:-1] for r in page_care.lost_edits_report(spark, tables).collect()} == plain_lost(links)
    assert {tuple(r) for r in page_care.blocked_editor_cleanup(spark, tables).collect()} == plain_top_runs(edits, actions)
    assert {tuple(r)[:-1] for r in page_care.watchlist_digest(spark, tables).collect()} == plain_changes(edits)
    assert plain_lost(links) and plain_top_runs(edits, actions) and plain_changes(edits)
