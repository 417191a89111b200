"""Log actions, pages across moves, and edits taken back. All lines are made up for the tests."""

import random
from collections import defaultdict

import pytest

from feedstream.operators.edits import distinct_seq, valid_edits
from feedstream.operators.log_actions import log_actions
from feedstream.plans.page_history import page_moves, page_totals_across_moves, rolled_back_edits, rolled_back_runs, totals_across_moves
from feedstream.plans.inputs import channel_edits
from feedstream.schemas import ENVELOPE

PRIV = ":feed!f@host PRIVMSG #en.wikipedia :"


@pytest.mark.parametrize("message,expect", [
    ("[[Special:Log/move]] move  * Cy *  moved [[A]] to [[B]]: why [[C]]", ("move", "move", "Cy", "moved [[A]] to [[B]]: why [[C]]", "A", "B")),
    ("\x0314[[\x0307Special:Log/move\x0314]]\x03 move_redir  * Cy D *  x [[A b]]", ("move", "move_redir", "Cy D", "x [[A b]]", "A b", None)),
    ("[[Special:Log/block]] block  * Cy *  blocked [[User:X]] see [[Y]]", ("block", "block", "Cy", "blocked [[User:X]] see [[Y]]", "User:X", None)),
    ("[[Special:Log/]]   *  *  ", ("", "", "", "", None, None)),
    ("[[Special:Log/a]]b]] c  * d  * e *  f *  [[g", ("a]]b", "c", "d  * e", "f *  [[g", None, None)),
    ("[[Special:Log/move]] m  * u *  [[]] [[]]]]", ("move", "m", "u", "[[]] [[]]]]", "", "")),
    ("x [[Special:Log/move]] m  * u *  d", None),
    ("[[special:Log/move]] m  * u *  d", None),
    ("[[Special:Log/move]] m * u *  d", None),
    ("[[Special:Log/move]] m  * u * d", None),
    ("[[Special:Log/move]] M u  * Ana *  * x * (+1) y", None),  # a valid edit
])
def test_log_notices(spark, message, expect):
    log = spark.createDataFrame([(1, 1772409600000, PRIV + message)], ENVELOPE)
    rows = [tuple(r)[3:] for r in log_actions(log).collect()]
    assert rows == ([] if expect is None else [expect])
    assert valid_edits(log).count() + len(rows) <= 1


def plain_totals(edits: list, moves: list) -> set:
    """Follow every edit's title move by move."""
    leaving = defaultdict(list)
    for seq, channel, page, moved_to in sorted(moves):
        leaving[channel, page].append((seq, moved_to))
    pages = defaultdict(list)
    for seq, channel, title, user, diff in edits:
        latest, at = title, seq
        while later := [m for m in leaving[channel, latest] if m[0] > at]:
            at, latest = later[0]
        pages[channel, latest].append((title, user, diff))
    return {(channel, title, len(rows), len({u for _, u, _ in rows}), sum(d for *_, d in rows), len({t for t, *_ in rows} - {title}))
            for (channel, title), rows in pages.items()}


EDITS = "seq long, channel string, title string, user string, byteDiff int"
MOVES = "seq long, channel string, page string, moved_to string"


def test_moves_of_few_titles(spark):
    rng = random.Random(5)
    edits, moves = [], []
    for seq in range(1500):
        channel, title = rng.choice("xy"), rng.choice("aaaaabcdef")
        if rng.random() < 0.15:
            moves.append((seq, channel, title, rng.choice([t for t in "abcdef" if t != title])))
        else:
            edits.append((seq, channel, title, rng.choice("uvw"), rng.randint(-5, 5)))
    for size in (100, 1 << 20):
        got = totals_across_moves(spark.createDataFrame(edits, EDITS), spark.createDataFrame(moves, MOVES), size)
        assert {tuple(r) for r in got.collect()} == plain_totals(edits, moves)


def test_long_chain_and_no_moves(spark):
    moves = [(2 * i + 1, "x", f"t{i}", f"t{i + 1}") for i in range(10_000)]
    edits = [(0, "x", "t0", "u", 5), (2, "x", "t0", "v", 7), (20_000, "x", "t9999", "v", 1), (4, "x", "t2", "v", 2)]
    frame = spark.createDataFrame(edits, EDITS)
    got = {tuple(r) for r in totals_across_moves(frame, spark.createDataFrame(moves, MOVES)).collect()}
    assert got == {("x", "t10000", 2, 2, 7, 2), ("x", "t0", 1, 1, 7, 0), ("x", "t9999", 1, 1, 1, 0)}
    still = totals_across_moves(frame, spark.createDataFrame([], MOVES))
    assert {r.title for r in still.collect()} == {"t0", "t9999", "t2"}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_page_totals_of_tables(spark, request, tables):
    tables = request.getfixturevalue(tables)
    log = spark.read.parquet(f"{tables}/irc_log.parquet")
    edits = [tuple(r) for r in channel_edits(spark, tables).select("seq", "channel", "title", "user", "byteDiff").collect()]
    moves = [tuple(r) for r in page_moves(distinct_seq(log_actions(log))).collect()]
    assert moves
    assert {tuple(r) for r in page_totals_across_moves(spark, tables).collect()} == plain_totals(edits, moves)


def plain_rolled_back(edits: list) -> set:
    pages, found = defaultdict(list), set()
    for seq, channel, title, user, diff in sorted(edits):
        runs = pages[channel, title]
        if runs and runs[-1][0] == user:
            runs[-1][1].append((seq, diff))
        else:
            runs.append((user, [(seq, diff)]))
    for (channel, title), runs in pages.items():
        for (user, run), (other, following) in zip(runs, runs[1:]):
            net = sum(d for _, d in run)
            if net and following[0][1] == -net:
                found.add((channel, title, user, run[0][0], run[-1][0], len(run), net, following[0][0], other))
    return found


def test_rolled_back_runs_across_buckets(spark):
    rng = random.Random(6)
    edits = [(seq, "x", rng.choice("aaaaaaab"), rng.choice("uuuv"), rng.choice([-2, -1, 0, 1, 2])) for seq in range(3000)]
    edits += [(seq, "x", "long", "u" if seq < 5990 else "v", 1 if seq < 5990 else -2990) for seq in range(3000, 6000)]
    frame = spark.createDataFrame(edits, EDITS).selectExpr("*", "timestamp_millis(seq) as timestamp")
    for size in (40, 700, 1 << 20):
        rows = rolled_back_runs(frame, size).collect()
        assert {tuple(r)[:-1] for r in rows} == plain_rolled_back(edits)
        assert len(rows) == len({r.undone_seq for r in rows})


def test_rolled_back_runs_decode_edits_once(spark):
    decoded = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            decoded.add(len(batch))
            yield batch

    edits = spark.createDataFrame([(seq, "x", "ab"[seq % 2], "uv"[seq // 2 % 2], (-1) ** (seq // 2)) for seq in range(1000)], EDITS)
    frame = edits.selectExpr("*", "timestamp_millis(seq) as timestamp")
    rows = rolled_back_runs(frame.mapInPandas(counted, frame.schema), 100, bounds_from=edits.select("seq")).collect()
    assert len(rows) == 998 and decoded.value == 1000


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_rolled_back_edits_of_tables(spark, request, tables):
    tables = request.getfixturevalue(tables)
    edits = [tuple(r) for r in channel_edits(spark, tables).select("seq", "channel", "title", "user", "byteDiff").collect()]
    assert {tuple(r)[:-1] for r in rolled_back_edits(spark, tables).collect()} == plain_rolled_back(edits)
