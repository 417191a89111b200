"""Phrases against a plain count of all word sequences."""

import random
import re
from collections import Counter

from tests.llm.brute import lowered
from feedstream.llm import phrases
from feedstream.llm.phrases import collocations


def plain(rows: list[tuple], min_count: int, top: int) -> set[tuple]:
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    found = {key: a for key, a in counts.items() if a >= min_count and len(key) > 2}
    inside = {(key[0], *key[i:j]) for key, a in found.items() for i in range(1, len(key)) for j in range(i + 2, len(key) + 1)
              if j - i < len(key) - 1 and a >= counts[(key[0], *key[i:j])]}
    scored = {}
    for key, a in found.items():
        lang, words = key[0], key[1:]
        parts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
        if key not in inside:
            scored.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score) for lang, list_ in scored.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(list_)[:top], 1)}


def test_made_up_texts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "TEXT_AT_ONCE", 2000)
    rng = random.Random(8)
    words = ["a", "B", "new", "New", "york", "città", "漢字", "é", "\x1c", " ", "x-y", "10"]
    rows = [(None, "en"), ("", None), ("a " * 5000, "en")]
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", "\r\n", ";"]) for _ in range(rng.randint(0, 60)))
        rows.append((text + rng.choice(["", "in the city of new york", "once upon a time there"]), rng.choice(["en", "de", None, "und", ""])))
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, phrase int")
    for top in (2000, 7):
        assert {tuple(r) for r in collocations(docs, min_count=6, top=top).collect()} == plain(rows, 6, top)
    assert collocations(docs.limit(0)).count() == 0


def test_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [tuple(r) for r in docs.select("text", "lang").collect()]
    assert {tuple(r) for r in collocations(docs, min_count=20).collect()} == plain(rows, 20, 2000)
