"""Exact copies, benchmark hits and source mixing against plain versions."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedstream.llm.contamination import benchmark_contamination, benchmark_hits
from feedstream.llm.exact_copies import equal_text_groups, exact_copy_report
from feedstream.llm.mixing import balanced_rates, mixed_sources, source_mix, weighted_targets
from tests.llm import brute

DOCS = "doc_id long, text string, source string, kept int, size int"


def test_copies_of_odd_texts(spark):
    long = "x" * 70_000
    texts = ["Same Text", "same text", None, "", "ÄB", "äb", "Äb", long, long + "a", long + "b", long.upper(),
             "x" * 64, "x" * 65, "x" * 64, "a b", "a  b"]
    rows = [(i, text, None, 7, 8) for i, text in enumerate(texts)] + [(0, "Same Text", None, 7, 8), (None, "a b", "s", 1, 1)]
    result = equal_text_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert len(result) == len(rows)
    groups = {}
    for row in result:
        groups.setdefault(brute.lowered(row.text), []).append(row)
    for members in groups.values():
        assert {r.keep_id for r in members} == {max((r.doc_id for r in members if r.doc_id is not None))}
        assert [r.group_size for r in members] == [len(members)] * len(members)
        assert sum(r.kept for r in members) == 1
        assert all(r["size"] in (8, 1) for r in members)


def test_copies_of_no_documents(spark):
    assert equal_text_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_copies_match_plain_grouping(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    got = {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in exact_copy_report(spark, sf001).collect()}
    assert got == brute.copies(docs)


@pytest.mark.parametrize("automaton_bytes", [64 << 20, 2000])
def test_hits_match_plain_search(spark, sf001, automaton_bytes):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    want = brute.contamination([tuple(r) for r in docs.collect()],
                               [tuple(r) for r in items.select("item_id", "text").collect()])
    assert any(row[4] for row in want.values())
    if automaton_bytes == 64 << 20:
        got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated)
               for r in benchmark_contamination(spark, sf001).collect()}
        assert got == want
    else:
        got = {r.doc_id: (r.n_words, r.n_hit, len(r["items"]))
               for r in benchmark_hits(docs, items, automaton_bytes=automaton_bytes).collect()}
        assert got == {doc_id: row[:3] for doc_id, row in want.items()}


def test_hits_map_to_the_original_text(spark):
    question = "Wie heißt die Hauptstadt von Überall, und warum liegt sie dort?"
    docs = spark.createDataFrame([(1, f"é, {question.upper().replace('ß', 'SS')} {question}!"), (2, None), (3, ""), (4, "kurz"),
                                  (5, "unkurz")], "doc_id int, text string")
    items = spark.createDataFrame([(1, question), (2, "Kurz."), (3, None), (4, "..")], "item_id int, text string")
    rows = {r.doc_id: r for r in benchmark_hits(docs, items).collect()}
    (span,) = rows[1].spans
    assert rows[1].text[span.start:span.end] == question[:-1]
    assert [rows[i].n_hit for i in (1, 2, 3, 4, 5)] == [11, 0, 0, 1, 0]


def test_targets_share_and_stop(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 500)], "source string, source_size long")
    got = {r.source: r.target for r in weighted_targets(sources).collect()}
    total = 1.5 * 2510
    # Weights 5, 2, 1 and again 5; a and null stop at twice their size, b and c share the rest 2 to 1.
    assert got["a"] == 20 and got[None] == 1000 and got["b"] == pytest.approx((total - 1020) * 2 / 3)
    assert sum(got.values()) == pytest.approx(total)


def test_mix_meets_targets(spark, sf001):
    rows = mixed_sources(spark, sf001).collect()
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    taken = {}
    for r in rows:
        taken.setdefault(r.target, [0, 0])[0] += r.taken
        taken[r.target][1] += 1
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert len(rows) == docs.count()
    by_source = {r.source: r for r in source_mix(docs).groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
        F.max("source_size").alias("source_size")).collect()}
    assert sum(r.target for r in by_source.values()) == pytest.approx(1.5 * sum(r.source_size for r in by_source.values()))
    for r in by_source.values():
        assert math.isclose(r.taken, r.target, rel_tol=0.02)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixed_sources(spark, sf001).collect()))


@pytest.mark.parametrize("share", [0.0, 0.01, 0.4, 1.0, 1.3, 1.99, 2.0])
def test_rates_are_tilted_by_size(share):
    sizes, members = np.array([0.0, 1, 5, 40, 900, 100_000]), np.array([3.0, 1000, 10, 70, 9, 1])
    total = sizes @ members
    rates = balanced_rates(sizes, members, share * total, 2)
    assert rates @ (sizes * members) == pytest.approx(share * total, rel=1e-6) and rates[0] == 1
    free = (rates > 1e-300) & (rates < 2) & (sizes > 0)
    multipliers = np.log(rates[free]) / sizes[free]
    assert np.allclose(multipliers, multipliers[:1], rtol=1e-6, atol=1e-15)


def test_mix_of_odd_documents(spark):
    random.seed(3)
    rows = [(i % 50, " ".join(["w"] * random.randrange(9)) if i % 7 else None, random.choice(["a", None, "null"]), 1, 1)
            for i in range(300)]
    result = source_mix(spark.createDataFrame(rows, DOCS))
    assert result.count() == 300 and result.where("copies not between 0 and 2").count() == 0
    assert result.select("source").distinct().count() == 3
    assert source_mix(spark.createDataFrame([], DOCS)).count() == 0
