"""Near copies against a comparison of all pairs."""

import random

from feedstream.llm import near_copies
from feedstream.llm.near_copies import near_copy_groups, near_copy_report
from tests.llm import brute


def plain_components(rows: list[tuple]) -> dict:
    sets = []
    for doc_id, text in rows:
        words = brute.lowered(text).encode().split()
        sets.append((doc_id, {tuple(words[i:i + 5]) for i in range(max(len(words) - 5, 0) + 1)} if words else set()))
    root = {doc_id: doc_id for doc_id, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 4 * min(len(x), len(y)) >= 3 * max(len(x), len(y)) and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {doc_id: (len(s), find(doc_id)) for doc_id, s in sets}


def test_table_matches_all_pairs(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_report(spark, sf001).collect()}
    assert got == plain_components(rows)


def test_variants_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TASK_SHINGLES", 4000)
    random.seed(4)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(250):
        words = list(base)
        for _ in range(random.randrange(7)):
            words[random.randrange(120)] = f"x{random.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "ONE  two"), (905, "one two three")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_shingles int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_groups(docs).collect()}
    assert got == plain_components(rows)
    assert near_copy_groups(docs.limit(0)).count() == 0


def test_unlinked_texts_with_a_common_passage_never_fill_one_task(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(near_copies, "TASK_SHINGLES", 4000)
    links = near_copies._links

    def watched(percent):
        find = links(percent)

        def run(rows):
            with open(tmp_path / "words", "a") as file:
                file.write(f"{rows['text'].str.split().str.len().sum()}\n")
            return find(rows)
        return run

    monkeypatch.setattr(near_copies, "_links", watched)
    passage = " ".join(f"w{i}" for i in range(70))
    rows = [(i, f"{passage} " + " ".join(f"x{i // 2 if i > 230 else i}y{j}" for j in range(50))) for i in range(240)]
    rows = [(i, f"{text} end{i}") for i, text in rows]
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_copy_groups(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == plain_components(rows)
    assert max(map(int, (tmp_path / "words").read_text().split())) < 2 * 4000
