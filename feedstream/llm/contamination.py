"""Find benchmark questions and answers inside documents.

All windows of consecutive benchmark words form one Aho-Corasick automaton.
Each document is normalised and scanned once; matches are mapped back to words
and to character offsets of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedstream.llm.rows import ROW, field, packed, unpacked

WINDOW = 10
AUTOMATON_BYTES = 64 << 20

# ASCII letters fold to lower case, ASCII digits and all non-ASCII bytes stay, the rest separates words.
_NORMAL = bytes(c if c >= 128 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32
                for c in range(256))

HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
])


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


def _windows(text: str | None, length: int) -> Iterator[str]:
    words = _words(text)
    for start in range(max(len(words) - length, 0) + 1 if words else 0):
        # One character per byte, and a blank on either side, so that only whole words match.
        yield (b" " + b" ".join(words[start:start + length]) + b" ").decode("latin-1")


def _slices(items: list, length: int, limit: int) -> list[dict[str, list[str]]]:
    """Windows with the items that hold them, in dictionaries of at most ``limit`` bytes each."""
    slices, used = [{}], 0
    for item_id, text in items:
        for window in _windows(text, length):
            if window not in slices[-1]:
                if used + len(window) > limit and slices[-1]:
                    slices.append({})
                    used = 0
                used += len(window)
                slices[-1][window] = []
            if item_id not in slices[-1][window]:
                slices[-1][window].append(item_id)
    return slices


def _automaton(windows: dict[str, list[str]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for window, items in windows.items():
        automaton.add_word(window, (window.count(" ") - 1, items))
    automaton.make_automaton()
    return automaton


def _spans(text: str, hit: np.ndarray) -> list[dict]:
    """Character offsets of the maximal runs of hit words in the original text."""
    raw = text.encode("utf-8", "replace")
    inside = np.frombuffer(b" " + raw.translate(_NORMAL) + b" ", np.uint8) != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    characters = np.concatenate(([0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)))
    runs = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
    return [{"start": int(characters[edges[2 * a]]), "end": int(characters[edges[2 * b - 1]])}
            for a, b in zip(runs[::2], runs[1::2])]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text", window: int = WINDOW,
                   automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``spans`` (character offsets) to every document.

    A window is ``window`` consecutive words of an item, or a shorter item as a
    whole; every document word inside an occurrence is hit. Null or wordless texts
    have no words and no windows; items without an id are reported as ''.
    Benchmark texts reach the executors in slices of ``automaton_bytes``; beyond
    one slice each batch of documents passes one automaton after the other, so a
    larger benchmark costs time, never memory or matches.
    """
    spark = docs.sparkSession
    items = [(row[0] or "", row[1]) for row in benchmark.select(
        F.col(item_col).cast("string"), F.col(item_text_col)).distinct().toLocalIterator()]
    slices = [spark.sparkContext.broadcast(part) for part in _slices(items, window, automaton_bytes)]

    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ready = _automaton(slices[0].value)
        for batch in texts:
            found = [(_words(text), {}, set()) for text in batch]
            for number, part in enumerate(slices):
                automaton = ready if number == 0 else _automaton(part.value)
                if not len(automaton):
                    continue
                for words, hits, seen in found:
                    line = (b" " + b" ".join(words) + b" ").decode("latin-1")
                    for end, (length, names) in automaton.iter(line):
                        hits[end] = max(length, hits.get(end, 0))
                        seen.update(names)
            rows = []
            for text, (words, hits, seen) in zip(batch, found):
                hit = np.zeros(len(words), bool)
                if hits:
                    ends = np.cumsum([len(word) + 1 for word in words])
                    for end, length in hits.items():
                        last = int(np.searchsorted(ends, end))
                        hit[last - length + 1:last + 1] = True
                rows.append((len(words), int(hit.sum()), sorted(seen), _spans(text, hit) if hits else []))
            yield pd.DataFrame(rows, columns=HITS.names)

    scanned = packed(docs).withColumn("hits", F.pandas_udf(scan, HITS)(field(text_col)))
    return unpacked(scanned.select(ROW, "hits.*"), *HITS.names)


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items they come from."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    return benchmark_hits(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans")
