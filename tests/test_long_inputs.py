"""Inputs long enough to break recursive patterns and capped loops."""

from feedstream.functions.irc import CONTROL_PATTERN
from feedstream.plans.graphs import editor_components
from pyspark.sql import functions as F


def test_line_with_very_many_parameters(spark):
    # A made-up junk line of about a megabyte.
    line = "MODE" + " x" * 500_000 + " :rest"
    row = spark.createDataFrame([(line,)], "line string").select(
        F.regexp_extract("line", CONTROL_PATTERN, 2).alias("command"),
        F.regexp_extract("line", CONTROL_PATTERN, 4).alias("trailing")).first()
    assert tuple(row) == ("MODE", ":rest")


def test_long_chain_of_editors_is_one_component(spark):
    edits = [(f"user{i + step:04d}", "#c", f"page{i}") for i in range(999) for step in (0, 1)]
    edits += [("alone", "#c", "other")]
    rows = editor_components(spark.createDataFrame(edits, "user string, channel string, title string")).collect()
    assert {(r.component, r.component_size) for r in rows} == {("user0000", 1000), ("alone", 1)} and len(rows) == 1001
