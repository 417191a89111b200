"""Find phrases whose words occur together more often than their parts suggest.

Word sequences are counted in two passes over the texts. The first counts words and
neighbouring pairs; the second counts longer sequences where all pairs are frequent.
Counts are then kept as two sorted streams. In prefix order each phrase stands with
the phrases that it begins, in suffix order with those that it ends, so merge joins
in lockstep give the count of every first part, of every rest, and of every extension.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedstream.llm.rows import store

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
TEXT_AT_ONCE = 1 << 21
FILTER_BITS_PER_PAIR = 16
FILTER_BITS_AT_MOST = 1 << 28

# Upper case folds to lower, sentence marks and line ends become line feeds, tabs become spaces.
_NORMAL = bytes(10 if chr(c) in ".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class _Words:
    """The words of many texts in one row: a number for each word, and for each place where its piece ends."""

    def __init__(self, texts: list[bytes]):
        data = b"\n".join(texts).translate(_NORMAL)
        raw = np.frombuffer(b"\n" + data + b"\n", np.uint8)
        inside = (raw != 32) & (raw != 10)
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int64)
        letters = pa.py_buffer(data.translate(None, b" \n"))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), letters]).dictionary_encode()
        self.names, self.numbers = words.dictionary.cast(pa.large_string()), np.asarray(words.indices).astype(np.int64)
        breaks = np.append(0, np.cumsum(raw == 10))
        piece = breaks[starts + 1]
        last = np.append(np.flatnonzero(np.diff(piece)), len(piece) - 1)
        self.piece_end = np.repeat(last, np.diff(np.append(-1, last))) if len(piece) else piece

    def sequences(self, length: int, places: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The different sequences of ``length`` words that start at ``places``, and how often each does."""
        columns = [self.numbers[places + i] for i in range(length)]
        code = columns[0]
        for column in columns[1:]:
            # Numbers of whole sequences stay small, so that the next word always fits beside them.
            code = np.unique(code, return_inverse=True)[1] if column is not columns[1] else code
            code = code * len(self.names) + column
        _, first, counts = np.unique(code, return_index=True, return_counts=True)
        words = [self.names.take(pa.array(column[first])) for column in columns]
        return (pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string())) if length > 1 else words[0]), counts


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Words]]:
    """Texts of one language at a time, a bounded number of bytes together."""
    for batch in batches:
        langs, texts = batch.column("lang").to_pylist(), batch.column("text")
        for lang in sorted(set(langs)):
            some, size = [], 0
            for i in (i for i, other in enumerate(langs) if other == lang):
                some.append((texts[i].as_py() or "").encode("utf-8", "replace"))
                size += len(some[-1])
                if size >= TEXT_AT_ONCE:
                    yield lang, _Words(some)
                    some, size = [], 0
            yield lang, _Words(some)


def _counted(lang: str, words: _Words, length: int, places: np.ndarray) -> pa.RecordBatch:
    phrases, counts = words.sequences(length, places)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(phrases), pa.string()), pa.array(np.full(len(phrases), length, np.int32)), phrases.cast(pa.string()),
         pa.array(counts.astype(np.int64))], ["lang", "words", "phrase", "a"])


def _short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words in _portions(batches):
        places = np.arange(len(words.numbers))
        yield _counted(lang, words, 1, places)
        yield _counted(lang, words, 2, places[places < words.piece_end])


def _pair_bits(lang: str, names: pa.Array, left: np.ndarray, right: np.ndarray, bits: int) -> np.ndarray:
    """The place of every pair of words in a filter of ``bits`` bits."""
    hashes = pd.util.hash_array(names.to_numpy(zero_copy_only=False)) if len(names) else np.zeros(0, np.uint64)
    seed = pd.util.hash_array(np.array([lang], object))[0]
    return (_mixed(_mixed(hashes[left] + seed) * _STEP + hashes[right]) & np.uint64(bits - 1)).astype(np.int64)


def _pair_filter(pairs: DataFrame) -> np.ndarray:
    """A bit field that holds every frequent pair, and few others: it saves counting, and never decides.

    It has 16 to 32 bits for each pair, and at most 2^28 (32 MB); beyond that it lets more sequences through.
    """
    bits = min(max(1 << 10, 1 << (FILTER_BITS_PER_PAIR * pairs.count()).bit_length()), FILTER_BITS_AT_MOST)

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                both = pc.split_pattern(batch.column("phrase").filter(pa.array(langs == lang)), " ")
                names = both.flatten()
                bit = _pair_bits(lang, names, np.arange(0, len(names), 2), np.arange(1, len(names), 2), bits)
                yield pa.RecordBatch.from_arrays([pa.array(bit >> 5), pa.array((1 << (bit & 31)).astype(np.uint32).view(np.int32))], ["slot", "bit"])

    field = np.zeros(bits // 32, np.uint32)
    filled = (pairs.select("lang", "phrase").mapInArrow(slots, "slot long, bit int").groupBy("slot").agg(F.bit_or("bit").alias("bits"))
              .toArrow())
    field[np.asarray(filled.column("slot"))] = np.asarray(filled.column("bits")).view(np.uint32)
    return field


def _part(phrase: Column, first: Column | int, count: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Frequent sequences of up to five words (lang, words, phrase, a), and the number of words per language (lang, n)."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    schema = "lang string, words int, phrase string, a long"

    def frequent(counted: DataFrame) -> DataFrame:
        return counted.groupBy("lang", "words", "phrase").agg(F.sum("a").alias("a"))

    # Rare words count in the total too, so each language keeps one row of what its rare words sum up to.
    rare = (F.col("a") < min_count) & (F.col("words") == 1)
    kept = frequent(texts.mapInArrow(_short, schema)).where((F.col("a") >= min_count) | rare)
    short = spark.read.parquet(store(
        kept.groupBy("lang", "words", F.when(~rare, F.col("phrase")).alias("phrase")).agg(F.sum("a").alias("a")), "phrases-short"))
    totals = short.where("words = 1").groupBy("lang").agg(F.sum("a").alias("n"))
    field = spark.sparkContext.broadcast(_pair_filter(short.where("words = 2")))

    def longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = field.value
        for lang, words in _portions(batches):
            places = np.arange(len(words.numbers))
            pairs = places[places < words.piece_end]
            bit = _pair_bits(lang, words.names, words.numbers[pairs], words.numbers[pairs + 1], 32 * len(bits))
            linked = np.zeros(len(places) + MAX_WORDS, bool)
            linked[pairs] = bits[bit >> 5] >> (bit & 31).astype(np.uint32) & 1
            chain = linked[:len(places)]
            for length in range(3, MAX_WORDS + 1):
                chain = chain & linked[length - 2:len(places) + length - 2]
                yield _counted(lang, words, length, np.flatnonzero(chain))

    long = frequent(texts.mapInArrow(longer, schema)).where(F.col("a") >= min_count)
    counts = short.where("phrase is not null").unionByName(long)
    return spark.read.parquet(store(counts, "phrases")), totals


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                 top: int = TOP) -> DataFrame:
    """The ``top`` phrases of every language: lang, rank, phrase, a, l, r, n, score.

    Texts are split at sentence marks and line ends, and phrases of two to five words are counted inside the pieces
    (``a``), overlapping ones too. Cut in two, a phrase scores 1000 · a · n / (l · r), rounded down, where l and r count
    its parts and n all words of the language; its weakest cut counts. Phrases that only occur inside one longer phrase
    are left out. A null language is ``und``; null texts are empty; other columns are not read.
    """
    counts, totals = phrase_counts(docs, text_col, lang_col, min_count)
    phrases = counts.where("words > 1")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    by_prefix = cuts.withColumn("part", _part(F.col("phrase"), 1, F.col("k")))
    first = counts.select("lang", F.col("phrase").alias("part"), F.col("a").alias("l"))
    by_suffix = (by_prefix.join(first.hint("merge"), ["lang", "part"])
                 .withColumn("part", _part(F.col("phrase"), F.col("k") + 1, F.col("words"))))
    rest = counts.select("lang", F.col("phrase").alias("part"), F.col("a").alias("r"))
    both = by_suffix.join(rest.hint("merge"), ["lang", "part"]).join(totals, "lang")
    # Decimals hold these products exactly; the quotient of whole numbers is rounded down.
    whole = {name: F.col(name).cast("decimal(17,0)") for name in ("a", "n", "l", "r")}
    score = F.call_function("div", whole["a"] * F.lit(1000).cast("decimal(4,0)") * whole["n"], whole["l"] * whole["r"])
    weakest = (both.withColumn("score", score).groupBy("lang", "phrase")
               .agg(F.min(F.struct("score", "k", "l", "r", "a", "n")).alias("cut")).select("lang", "phrase", "cut.*"))

    # One word more at either end is enough: counts never grow with length.
    inner = [_part(F.col("phrase"), 1, F.col("words") - 1), _part(F.col("phrase"), 2, F.col("words"))]
    extended = (counts.where("words > 2").select("lang", "a", F.explode(F.array(*inner)).alias("phrase")).distinct())
    alone = weakest.join(extended.hint("merge"), ["lang", "phrase", "a"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def phrase_report(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"))
