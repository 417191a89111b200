"""Repeated passages against a plain search for every stretch."""

import hashlib
import random
from collections import Counter

from feedstream.llm.repeated_passages import LENGTH, repeated_passage_report, without_repeats


def plain(rows: list[tuple]) -> dict:
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    seen = Counter(data[i:i + LENGTH] for data in texts.values() for i in range(len(data) - LENGTH + 1))
    result = {}
    for doc_id, data in texts.items():
        covered, spans, kept, end = 0, 0, bytearray(), 0
        for i in range(len(data)):
            if seen.get(data[i:i + LENGTH], 0) > 1 and i + LENGTH <= len(data):
                spans += i > end or not covered
                end = i + LENGTH
            if i < end:
                covered += 1
            else:
                kept.append(data[i])
        result[doc_id] = (len(data), covered, spans, hashlib.sha256(kept).hexdigest())
    return result


def test_odd_texts(spark):
    unique = "".join(chr(200 + i * i % 997) for i in range(900))
    passage = "".join(f"{i * i} " for i in range(90))[:LENGTH]
    rows = [(1, unique), (2, "a" * 401), (3, "a" * 399), (4, f"x{passage}y"), (5, f"{passage}z{passage[:-1]}"), (6, None), (7, ""),
            (8, passage[1:] + "!")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id int, text string, n_removed int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, len(r.removed), hashlib.sha256(r.kept_bytes).hexdigest())
           for r in without_repeats(docs).collect()}
    assert got == plain(rows)
    assert without_repeats(docs.limit(0)).count() == 0


def test_table_matches_plain_search(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_passage_report(spark, sf001).collect()}
    assert got == plain(rows)


def test_passages_between_differing_neighbours(spark):
    rng = random.Random(4)
    passages = ["".join(rng.choices("abcdefgh ", k=rng.randint(380, 900))) for _ in range(6)] + ["0123456789abc" * 40, "zß" * 250]
    rows = []
    for doc_id in range(120):
        parts = [rng.choice(passages)[rng.randint(0, 60):] + "".join(rng.choices("xyz", k=rng.randint(0, 90))) for _ in range(rng.randint(0, 4))]
        rows.append((doc_id, "".join(parts)))
    got = {r.doc_id: (r.n_bytes, r.n_removed, len(r.removed), hashlib.sha256(r.kept_bytes).hexdigest())
           for r in without_repeats(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == plain(rows)


def test_planted_passages_of_known_length(spark):
    """Passages made up for the test go from every text that has them if they are 400 bytes or longer, and only then."""
    rng = random.Random(12)

    def noise(size: int) -> str:
        return "".join(rng.choices("abcdefgh ", k=size))
    lengths = [50, 317, 399, 400, 401, 650, 3000]
    rows = [(10 * i + copy, f"{noise(300)}{copy}{passage}{copy + 5}{noise(200)}", length)
            for i, length in enumerate(lengths) for passage in [noise(length)] for copy in range(3)]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string, planted int")).collect()
    assert len(found) == len(rows)
    for row in found:
        spans = [(301, 301 + row.planted)] if row.planted >= 400 else []
        assert [tuple(span) for span in row.removed] == spans, row.planted
