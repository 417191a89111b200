"""Align the tokens that two tokenizers make of the same text.

Tokens and bytes form incidence matrices: a row for each token, a column for each
byte that it covers. With both tokenizers' matrices A and B, the product A·Bᵀ links
tokens that share bytes; a group is a shortest stretch at whose ends both tokenizers
cut, and products of the groups' own incidence matrix with Aᵀ and Bᵀ name its tokens.
Matrices are compressed sparse rows over many texts at once.

How often two ids are linked is counted over the whole corpus. Texts are kept in
blocks of bounded size: each block sends one row for each of its different id pairs
to be counted, instead of one row for each link. If the totals of all pairs are few
they go to every task; otherwise each block gets the totals of its own pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedstream.llm.byte_pairs import VOCABULARY, byte_pairs, default_file
from feedstream.llm.rows import store

PIECES = "piece_bpe_32k.model"
BLOCK_BYTES = 4 << 20
SLICE_TOKENS = 1 << 16
ROWS_AT_ONCE = 500
# The first tokenizer merges the new words of so many texts together: each round of merges costs the same for few words.
TEXTS_AT_ONCE = 2000

# Totals of so many id pairs (17 bytes each) may be sent to every task; beyond that each block gets its own.
PAIRS_SENT = 1 << 22


class Rows(NamedTuple):
    """A sparse matrix of counts: row i has ``columns[starts[i]:starts[i + 1]]``, ascending."""
    starts: np.ndarray
    columns: np.ndarray


def product(left: Rows, right: Rows) -> Rows:
    """Which columns each row of the product has, by Gustavson's method.

    Every row of ``left`` gathers the rows of ``right`` that its columns name. All matrices here lead through
    adjacent stretches of a text, so gathered columns ascend and equal ones are neighbours.
    """
    sizes = np.diff(right.starts)[left.columns]
    ends = np.cumsum(sizes)
    gathered = right.columns[np.arange(ends[-1] if len(ends) else 0) + np.repeat(right.starts[left.columns] - ends + sizes, sizes)]
    reach = np.append(0, ends)[left.starts]
    row = np.repeat(np.arange(len(left.starts) - 1), np.diff(reach))
    first = np.append(True, (np.diff(row) != 0) | (np.diff(gathered) != 0))[:len(row)]
    return Rows(np.searchsorted(np.flatnonzero(first), reach), gathered[first])


def covering(ends: np.ndarray) -> tuple[Rows, Rows]:
    """The incidence matrix of adjacent stretches with these ends over bytes, and its transpose."""
    starts = np.append(0, ends)
    size = starts[-1]
    return (Rows(starts, np.arange(size)),
            Rows(np.arange(size + 1), np.repeat(np.arange(len(ends)), np.diff(starts))))


class Alignment(NamedTuple):
    """Links between the tokens of both sides, by their places, and the tokens of every group on either side."""
    links: Rows
    groups_a: Rows
    groups_b: Rows
    group_ends: np.ndarray


def align(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
    """Align two cuts of the same bytes, given the size of each token."""
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    common = np.intersect1d(ends_a, ends_b, assume_unique=True)
    (a, a_of), (_, b_of), (groups, _) = map(covering, (ends_a, ends_b, common))
    return Alignment(product(a, b_of), product(groups, a_of), product(groups, b_of), common)


class Pieces:
    """Ids and bytes of the tokens of both tokenizers."""

    def __init__(self, vocabulary: str, model: bytes):
        self.pairs = byte_pairs(vocabulary)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_of = [bytes([int(self.model.id_to_piece(i)[3:-1], 16)]) if self.model.is_byte(i)
                         else self.model.id_to_piece(i).replace("▁", " ").encode() for i in range(len(self.model))]
        self.sizes_a = np.array([len(token) for token in self.pairs.bytes_of])
        self.sizes_b = np.array([len(token) for token in self.bytes_of])
        # Ids travel between tasks as bytes, two each where the vocabularies allow it.
        self.id_type = np.dtype("<u2" if max(len(self.sizes_a), len(self.sizes_b)) <= 1 << 16 else "<u4")

    def both(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids by either tokenizer; none for a text that is null, empty, or not given back by the second one."""
        spaced = [" " + text if text else "" for text in texts]
        for text, a in zip(spaced, self.pairs.encode(spaced, marks=False)):
            b = self.model.encode(text[1:])  # the model adds the space itself
            same = b"".join([self.bytes_of[i] for i in b]) == text.encode("utf-8", "replace")
            yield np.frombuffer(a if same else b"", "<i4"), np.array(b if same else [], np.int32)


@cache
def _pieces(vocabulary: str, model: bytes) -> Pieces:
    return Pieces(vocabulary, model)


def _some_rows(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batches in parts, so that little is held at once."""
    for batch in batches:
        yield from (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def _slices(a: pa.Array, b: pa.Array, id_type: np.dtype) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Some rows at a time, so that matrices stay small: ids of both sides, and the first side's tokens per row."""
    rows_a, rows_b = a.to_pylist(), b.to_pylist()
    ends = np.cumsum([len(ids) // id_type.itemsize for ids in rows_a])
    first = 0
    while first < len(rows_a):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + SLICE_TOKENS, "right")))
        yield (np.frombuffer(b"".join(rows_a[first:last]), id_type), np.frombuffer(b"".join(rows_b[first:last]), id_type),
               np.diff(ends[first:last], prepend=before))
        first = last


def _linked(links: Rows, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The id pair of every link as one number."""
    return np.repeat(a, np.diff(links.starts)).astype(np.int64) << 32 | b[links.columns]


class _Spelling:
    """Groups of tokens in decimal ids, as ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, pieces: Pieces):
        numbers = [str(i) for i in range(max(len(pieces.sizes_a), len(pieces.sizes_b)))]
        self.tokens = np.array([n + mark for mark in ",|;" for n in numbers], object)
        self.count = len(numbers)

    def spell(self, found: Alignment, a: np.ndarray, b: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Every token with the mark that follows it, group by group, and the end of every group in that list."""
        sizes_a, sizes_b = np.diff(found.groups_a.starts), np.diff(found.groups_b.starts)
        ends = np.cumsum(sizes_a + sizes_b)
        where_a = np.arange(len(a)) + np.repeat(ends - sizes_b - found.groups_a.starts[1:], sizes_a)
        where_b = np.arange(len(b)) + np.repeat(ends - found.groups_b.starts[1:], sizes_b)
        code = np.empty(len(a) + len(b), np.int64)
        code[where_a], code[where_b] = a[found.groups_a.columns], b[found.groups_b.columns]
        code[ends - sizes_b - 1] += self.count
        code[ends - 1] += 2 * self.count
        return self.tokens[code].tolist(), ends


@cache
def _spelling(vocabulary: str, model: bytes) -> _Spelling:
    return _Spelling(_pieces(vocabulary, model))


class Totals(NamedTuple):
    """Id pairs in ascending order, the links that each has in the corpus, and whether these are its second id's most."""
    pairs: np.ndarray
    links: np.ndarray
    best: np.ndarray


def _in_order(totals: pa.Table) -> Totals:
    order = np.argsort(np.asarray(totals.column("pair")))
    return Totals(*[np.asarray(totals.column(name))[order] for name in ("pair", "total", "best")])


def aligned(docs: DataFrame, vocabulary: str, model: str, id_col: str = "doc_id", text_col: str = "text",
            pairs_sent: int = PAIRS_SENT) -> DataFrame:
    """For every row its id and how the tokens of both tokenizers meet in its text.

    ``vocabulary`` and ``model`` are paths on the driver: a byte-level vocabulary, applied to the text after a space,
    and a sentencepiece model, which adds that space itself. Marks such as an end-of-text token are ordinary text.

    ``n_a``, ``n_b``: tokens of either side. ``n_groups``, ``groups``: groups and their ids. ``n_links``: pairs of tokens that
    share bytes. An id pair's count is the number of links that join these two ids anywhere in the corpus;
    ``count_sum`` adds it up over the links, and ``n_best`` counts the links that have the highest count of their
    second id (ties too). Null and empty texts, and those that the model cannot give back exactly, have no tokens
    and zeros. Other columns are not read; every repeated row counts, and gives a row again.
    """
    spark = docs.sparkSession
    with open(vocabulary, encoding="utf-8") as text, open(model, "rb") as binary:
        files = spark.sparkContext.broadcast((text.read(), binary.read()))
    key = T.StructField("id", docs.select(id_col).schema[0].dataType)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, block, size = _pieces(*files.value), TaskContext.get().partitionId() << 32, 0
        for batch in _some_rows(batches, TEXTS_AT_ONCE):
            a, b = zip(*pieces.both(batch.column("text").to_pylist()))
            blocks = []
            for ids in a:
                blocks.append(block)
                size += int(pieces.sizes_a[ids].sum())
                if size >= BLOCK_BYTES:
                    block, size = block + 1, 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(blocks, pa.int64()),
                 *[pa.array([ids.astype(pieces.id_type).tobytes() for ids in side], pa.binary()) for side in (a, b)]],
                ["id", "block", "a", "b"])
        # Later stages look up no words, and the worker lives on.
        pieces.pairs.known.clear()

    def pairs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(*files.value)
        for batch in batches:
            blocks = np.asarray(batch.column("block"))
            edges = np.flatnonzero(np.diff(blocks)) + 1
            for start, end in zip(np.append(0, edges), np.append(edges, len(blocks))):
                part = batch.slice(start, end - start)
                found = [_linked(align(pieces.sizes_a[a], pieces.sizes_b[b]).links, a, b)
                         for a, b, _ in _slices(part.column("a"), part.column("b"), pieces.id_type)]
                pairs, links = np.unique(np.concatenate(found or [np.zeros(0, np.int64)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), blocks[start] if len(blocks) else 0)), pa.array(pairs),
                                                  pa.array(links)], ["block", "pair", "links"])

    def summed(tokens: pa.Table, totals: Totals) -> pa.Table:
        pieces = _pieces(*files.value)
        spelling = _spelling(*files.value)
        pairs, count, best = totals
        columns = {name: [] for name in ("n_groups", "n_links", "n_best", "count_sum", "groups")}
        tokens = tokens.combine_chunks()
        side_a, side_b = (tokens.column(name).combine_chunks() for name in ("a", "b"))
        for a, b, counts_a in _slices(side_a, side_b, pieces.id_type):
            found = align(pieces.sizes_a[a], pieces.sizes_b[b])
            at = np.searchsorted(pairs, _linked(found.links, a, b))
            ends = np.cumsum(counts_a)
            link_ends = np.append(0, found.links.starts[ends])
            group_ends = np.append(0, np.searchsorted(found.groups_a.starts, ends))
            columns["n_groups"].append(np.diff(group_ends))
            columns["n_links"].append(np.diff(link_ends))
            columns["n_best"].append(np.diff(np.append(0, np.cumsum(best[at], dtype=np.int64))[link_ends]))
            columns["count_sum"].append(np.diff(np.append(0, np.cumsum(count[at], dtype=np.int64))[link_ends]))
            words, spelled = spelling.spell(found, a, b)
            cuts = np.append(0, spelled)[group_ends].tolist()
            columns["groups"] += ["".join(words[start:end])[:-1] for start, end in zip(cuts, cuts[1:])]
        numbers = {name: pa.array(np.concatenate(column), pa.int64()) for name, column in columns.items() if name != "groups"}
        lengths = {f"n_{side}": pc.divide(pc.binary_length(column), pieces.id_type.itemsize).cast(pa.int64())
                   for side, column in (("a", side_a), ("b", side_b))}
        return pa.table({"id": tokens.column("id"), **lengths, **numbers, "groups": pa.array(columns["groups"], pa.string())})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([key, T.StructField("block", T.LongType()), T.StructField("a", T.BinaryType()), T.StructField("b", T.BinaryType())])
    tokens = spark.read.parquet(store(texts.mapInArrow(tokenise, schema), "aligned-tokens"))
    pairs = spark.read.parquet(store(tokens.select("block", "a", "b").mapInArrow(pairs_of, "block long, pair long, links long"),
                                     "aligned-pairs"))
    counts = pairs.groupBy("pair").agg(F.sum("links").alias("total"))
    highest = F.max("total").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF)))
    totals = spark.read.parquet(store(counts.withColumn("best", F.col("total") == highest), "aligned-totals"))
    result = T.StructType([key] + [T.StructField(name, T.LongType()) for name in
                                   ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")] + [T.StructField("groups", T.StringType())])
    if totals.count() <= pairs_sent:
        sent = spark.sparkContext.broadcast(_in_order(totals.toArrow()))
        found = tokens.mapInArrow(lambda batches: (part for rows in _some_rows(batches) for part in summed(
            pa.Table.from_batches([rows]), sent.value).to_batches()), result)
    else:
        own = pairs.select("block", "pair").join(totals, "pair")
        found = tokens.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(
            lambda rows, table: summed(rows, _in_order(table)), result)
    return found.withColumnRenamed("id", id_col)


def alignment_report(spark: SparkSession, tables: str, vocabulary: str | None = None, model: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary meet in every document, with a digest of the groups."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = aligned(docs, vocabulary or default_file(VOCABULARY), model or default_file(PIECES))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
