"""Remove long passages that occur more than once anywhere in the corpus.

A passage is a run of bytes of which every stretch of a given length also starts
somewhere else. Each stretch contains shorter ones, and the one with the smallest
hash, its anchor, is the same wherever the stretch occurs. Neighbouring stretches
mostly share their anchor, so a text falls into few runs of starts with one anchor
each. Texts first exchange anchors only; runs whose anchor occurs twice are compared
whole by one hash, and single stretches only where equal anchors lie in different runs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.llm.rows import ROW, field, packed, store, unpacked

LENGTH = 400
SLACK = 100
_STEP = 0x9E3779B97F4A7C15
_INVERSE = pow(_STEP, -1, 2**64)
_BYTES = np.random.default_rng(5).integers(0, 2**63, 256, np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class _Hashes:
    """64-bit hashes of any stretches of a text, equal wherever the bytes are."""

    def __init__(self, data: bytes):
        values = _BYTES[np.frombuffer(data, np.uint8)] * _powers(_STEP, len(data))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
        self.shifts = _powers(_INVERSE, len(data) + 1)

    def of(self, starts, ends) -> np.ndarray:
        hashes = (self.sums[ends] - self.sums[starts]) * self.shifts[starts]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
        return (hashes ^ (hashes >> np.uint64(29))).view(np.int64)


def _anchored_runs(hashes: _Hashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of every run of stretches with one anchor at one place, and the anchor."""
    size = len(hashes.sums) - 1
    count = size - LENGTH + 1
    if count <= 0:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.int64)
    short = hashes.of(slice(0, count + SLACK), slice(LENGTH - SLACK, size + 1))
    lowest, span = short, 1
    while 2 * span <= SLACK + 1:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    rest = SLACK + 1 - span
    lowest = np.minimum(lowest[:count], lowest[rest:rest + count])
    # The leftmost smallest hash changes place when it drops out at the left or a smaller one comes in.
    moves = (short[:count - 1] == lowest[:-1]) | (lowest[1:] != lowest[:-1])
    first = np.concatenate(([0], np.flatnonzero(moves) + 1))
    return first, np.append(first[1:] - 1, count - 1), lowest[first]


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def _anchors(texts: pd.Series) -> pd.Series:
    """The anchors of a text, twice where the text itself repeats them."""
    def anchors(text: str | None) -> np.ndarray:
        values, counts = np.unique(_anchored_runs(_Hashes(_encoded(text)))[2], return_counts=True)
        return np.repeat(values, np.minimum(counts, 2))
    return texts.map(anchors, na_action=None)


def _runs(texts: pd.Series, shared: pd.Series) -> pd.DataFrame:
    rows = []
    for text, keys in zip(texts, shared):
        hashes = _Hashes(_encoded(text))
        first, last, anchor = _anchored_runs(hashes)
        found = np.isin(anchor, np.asarray(keys, np.int64))
        first, last = first[found], last[found]
        rows.append((anchor[found], hashes.of(first, last + LENGTH), first.astype(np.int32), last.astype(np.int32)))
    return pd.DataFrame(rows, columns=["anchor", "content", "first", "last"])


def _stretches(texts: pd.Series, anchor: pd.Series, first: pd.Series, last: pd.Series, single: pd.Series) -> pd.DataFrame:
    rows = []
    for text, *runs in zip(texts, anchor, first, last, single):
        anchors, begin, end, alone = map(np.asarray, runs)
        sizes = end - begin + 1
        start = np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
        rows.append((np.repeat(anchors, sizes), _Hashes(_encoded(text)).of(start, start + LENGTH),
                     start.astype(np.int32), np.repeat(alone, sizes)))
    return pd.DataFrame(rows, columns=["anchor", "content", "first", "single"])


def _without(texts: pd.Series, first: pd.Series, last: pd.Series) -> pd.DataFrame:
    rows = []
    for text, begin, end in zip(texts, first, last):
        data = _encoded(text)
        change = np.zeros(len(data) + 1, np.int64)
        if begin is not None:
            np.add.at(change, np.asarray(begin, np.int64), 1)
            np.add.at(change, np.asarray(end, np.int64) + LENGTH, -1)
        covered = np.cumsum(change)[:-1] > 0
        edges = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0, append=0))
        kept = np.frombuffer(data, np.uint8)[~covered].tobytes()
        spans = [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]
        rows.append((len(data), int(covered.sum()), spans, kept))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "removed", "kept_bytes"])


def _saved(df: DataFrame, label: str) -> DataFrame:
    return df.sparkSession.read.parquet(store(df, label))


def _repeated_runs(marked: DataFrame, text: Column) -> DataFrame:
    """(place, first, last): starts of stretches that also start elsewhere, for texts with ``shared`` anchors."""
    find = F.pandas_udf(_runs, "anchor array<long>, content array<long>, first array<int>, last array<int>")
    runs = _saved(marked.select("place", find(text, "shared").alias("r"))
                 .select("place", F.inline(F.arrays_zip("r.anchor", "r.content", "r.first", "r.last"))), "passage-runs")
    kinds = _saved(runs.groupBy("anchor", "content").agg(
        F.count("*").alias("times"), F.min(F.struct("place", "first", "last")).alias("run")), "passage-kinds")
    whole = runs.join(kinds.where("times > 1").select("anchor", "content"), ["anchor", "content"])

    # A run without an equal may still share some of its stretches with other runs of its anchor.
    mixed = _saved(kinds.groupBy("anchor").agg(F.min("times").alias("fewest"), F.count("*").alias("kinds"))
                  .where("fewest = 1 and kinds > 1").select("anchor"), "passage-mixed")
    compared = (kinds.join(mixed, "anchor").groupBy("run.place")
                .agg(F.collect_list(F.struct("anchor", "run.first", "run.last", (F.col("times") == 1).alias("single"))).alias("r")))
    cut = F.pandas_udf(_stretches, "anchor array<long>, content array<long>, first array<int>, single array<boolean>")
    stretches = _saved(marked.join(compared, "place")
                      .select("place", cut(text, "r.anchor", "r.first", "r.last", "r.single").alias("s"))
                      .select("place", F.inline(F.arrays_zip("s.anchor", "s.content", "s.first", "s.single"))), "passage-stretches")
    again = _saved(stretches.groupBy("anchor", "content").count().where("count > 1").drop("count"), "passage-again")
    edges = stretches.where("single").join(again, ["anchor", "content"])
    return whole.select("place", "first", "last").unionByName(edges.select("place", "first", F.col("first").alias("last")))


def without_repeats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``removed`` (byte spans) and ``kept_bytes`` to every document.

    Texts are UTF-8 bytes, null is empty, and matches never cross documents. Every
    copy of a passage is removed, the first one too. Counts are made in every task
    before the shuffle and stored, so that adaptive execution can split the joins
    with them: a passage may occur in any share of the documents.
    """
    text = field(text_col)
    # Texts find their shared anchors by a hash; texts of equal hash only get more candidates.
    rows = packed(docs).withColumn("digest", F.xxhash64(text))
    anchors = _saved(rows.select("digest", F.explode(F.pandas_udf(_anchors, "array<long>")(text)).alias("anchor")),
                     "passage-anchors")
    twice = _saved(anchors.groupBy("anchor").count().where("count > 1").select("anchor"), "passage-twice")
    shared = _saved(anchors.join(twice, "anchor").groupBy("digest").agg(F.collect_set("anchor").alias("shared")),
                    "passage-shared")
    marked = _saved(rows.join(shared, "digest", "left")
                    .select(ROW, "shared", F.monotonically_increasing_id().alias("place")), "passage-rows")
    repeating = marked.where("shared is not null")
    spans = (_repeated_runs(repeating, text).groupBy("place")
             .agg(F.collect_list(F.struct("first", "last")).alias("spans")))
    nowhere = F.lit(None).cast("array<struct<first:int,last:int>>")
    found = (repeating.join(spans, "place", "left").select(ROW, "spans")
             .unionByName(marked.where("shared is null").select(ROW, nowhere.alias("spans"))))
    cut = F.pandas_udf(_without, "n_bytes long, n_removed long, removed array<struct<start:int,end:int>>, kept_bytes binary")
    result = found.select(ROW, cut(text, "spans.first", "spans.last").alias("cut"))
    return unpacked(result.select(ROW, "cut.*"), "n_bytes", "n_removed", "removed", "kept_bytes")


def repeated_passage_report(spark: SparkSession, tables: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                                        F.sha2("kept_bytes", 256).alias("kept_sha256"))
