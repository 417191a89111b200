"""Join documents whose five-word shingles overlap by three quarters or more (Jaccard).

MinHash bands bring possible partners together. Inside such a cluster a signature
tree finds the links: its nodes hold the OR- and AND-combined token bitmaps and the
size range of their documents, and a dual traversal drops pairs of nodes whose
largest possible overlap is too small. Pairs already joined by other links are
dropped too, so a large group of near copies costs no comparison of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.llm.rows import ROW, ascii_lower, field, packed, store, unpacked
from feedstream.operators.components import connected_components

SHINGLE = 5
# Five rows a band: texts that share a fifth of their shingles meet in one pair of fifty only.
BANDS, BAND_ROWS = 60, 5
TASK_SHINGLES = 4_000_000
BITMAP_WORDS = 32
LEAF = 128
_MULTIPLIERS = np.random.default_rng(11).integers(1, 2**63, BANDS * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a lower-cased text; fewer words make one shingle."""
    words = (text or "").encode("utf-8", "replace").split()
    if not words:
        return np.zeros(0, np.uint64)
    numbers = {word: xxhash.xxh3_64_intdigest(word) for word in set(words)}
    hashes = np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))
    length = min(SHINGLE, len(words))
    total = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        total = total * _STEP + hashes[i:i + len(total)]
    total = (total ^ (total >> np.uint64(31))) * _MIX
    return np.unique(total ^ (total >> np.uint64(29)))


def _bands(shingles: np.ndarray) -> list[int]:
    lowest = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 512):
        part = shingles[start:start + 512]
        np.minimum(lowest, (part[:, None] * _MULTIPLIERS).min(axis=0), out=lowest)
    return [xxhash.xxh3_64_intdigest(band.tobytes()) >> 1 for band in lowest.reshape(BANDS, BAND_ROWS)]


def _profile(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        sets = [shingle_set(text) for text in batch]
        yield pd.DataFrame({"n_shingles": [len(s) for s in sets],
                            "content": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                            "bands": [_bands(s) if len(s) else [] for s in sets]})


class _Cluster:
    """Signature tree over the shingle sets of one cluster, in order of size; equal ``known`` values are joined already."""

    def __init__(self, sets: list[np.ndarray], known: np.ndarray, percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(s) for s in sets])
        _, first, which = np.unique(known, return_index=True, return_inverse=True)
        self.root = first[which]
        # Four bits a shingle on average, so that bitmaps of long texts still differ.
        words = max(BITMAP_WORDS, int(self.sizes.mean() * 4) // 64)
        self.bits = np.zeros((len(sets), words), np.uint64)
        for i, s in enumerate(sets):
            place = s % np.uint64(words * 64)
            np.bitwise_or.at(self.bits[i], (place >> np.uint64(6)).astype(int), np.uint64(1) << (place & np.uint64(63)))
        self.set_bits = np.bitwise_count(self.bits).sum(axis=1, dtype=np.int64)
        self.nodes: dict[tuple[int, int], tuple] = {}

    def node(self, a: int, b: int) -> tuple:
        if (a, b) not in self.nodes:
            part = self.bits[a:b]
            self.nodes[a, b] = np.bitwise_or.reduce(part), np.bitwise_and.reduce(part)
        return self.nodes[a, b]

    def far(self, x: tuple[int, int], y: tuple[int, int]) -> bool:
        """Whether no document of x can link with one of y; sizes rise with position, and x comes first.

        Every bit that all of x have and none of y is a shingle outside the overlap.
        """
        small, large = self.sizes[x[1] - 1], self.sizes[y[0]]
        if 100 * small < self.percent * large:
            return True
        (any_x, all_x), (any_y, all_y) = self.node(*x), self.node(*y)
        only_x = int(np.bitwise_count(all_x & ~any_y).sum())
        only_y = int(np.bitwise_count(all_y & ~any_x).sum())
        # overlap / union is largest for the largest overlap that the smaller side allows.
        overlap = small - only_x
        return overlap <= 0 or 100 * overlap < self.percent * (overlap + only_x + only_y)

    def link(self, i: int, j: int) -> None:
        if self.root[i] == self.root[j]:
            return
        shared = len(np.intersect1d(self.sets[i], self.sets[j], assume_unique=True))
        if 100 * shared >= self.percent * (self.sizes[i] + self.sizes[j] - shared):
            self.root[self.root == self.root[j]] = self.root[i]

    def compare(self, x: tuple[int, int], y: tuple[int, int]) -> None:
        """Link the documents of two leaves; bitmaps settle all pairs at once but those that may link."""
        common = np.zeros((x[1] - x[0], y[1] - y[0]), np.int64)
        for word in range(0, self.bits.shape[1], BITMAP_WORDS):
            part = self.bits[:, word:word + BITMAP_WORDS]
            common += np.bitwise_count(part[x[0]:x[1], None] & part[None, y[0]:y[1]]).sum(axis=2, dtype=np.int64)
        size_x, size_y = self.sizes[x[0]:x[1], None], self.sizes[None, y[0]:y[1]]
        overlap = np.minimum(size_x - self.set_bits[x[0]:x[1], None], size_y - self.set_bits[None, y[0]:y[1]]) + common
        near = 100 * overlap >= self.percent * (size_x + size_y - overlap)
        for i in np.flatnonzero(near.any(axis=1)):
            while len(left := np.flatnonzero(near[i] & (self.root[y[0]:y[1]] != self.root[x[0] + i]))):
                near[i, left[0]] = False
                self.link(x[0] + i, y[0] + left[0])

    def joined(self) -> np.ndarray:
        """For every document, the position of the document that stands for its component."""
        stack = [((0, len(self.sets)), (0, len(self.sets)))]
        while stack:
            x, y = stack.pop()
            roots = self.root[x[0]:x[1]]
            if (roots == roots[0]).all() and (self.root[y[0]:y[1]] == roots[0]).all():
                continue
            if x != y and self.far(x, y):
                continue
            if max(x[1] - x[0], y[1] - y[0]) <= LEAF:
                self.compare(x, y)
                continue
            halves = [[(a, (a + b) // 2), ((a + b) // 2, b)] if b - a > LEAF else [(a, b)] for a, b in (x, y)]
            # Neighbours first: what they join need not be compared again.
            pairs = [(p, q) for p in halves[0] for q in halves[1] if p <= q]
            stack += sorted(pairs, key=lambda pair: pair[0] != pair[1], reverse=True)
        return self.root


def _links(percent: int):
    def find(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, members in rows.groupby(["cluster", "block"]):
            members = members.drop_duplicates("node")
            sets = [shingle_set(text) for text in members["text"]]
            order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
            known = members["component"].to_numpy()[order]
            root = _Cluster([sets[i] for i in order], known, percent).joined()
            found.append(pd.DataFrame({"a": known, "b": known[root], "blocks": members["blocks"].iloc[0]}).drop_duplicates())
        links = pd.concat(found)
        return links[links["a"] != links["b"]]
    return find


def _every(blocks: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)


def _own(blocks: str) -> Column:
    return F.array(F.pmod(F.xxhash64("node"), F.col(blocks)))


def _block_pairs(members: DataFrame) -> DataFrame:
    """Deal the members outside their cluster's main component, and all members, so that each of the first meets all."""
    half = TASK_SHINGLES / 2
    outside = F.col("component") != F.col("main")
    counts = members.groupBy("cluster").agg(
        F.ceil(F.sum(F.when(outside, F.col("n_shingles"))) / half).alias("late_blocks"),
        F.ceil(F.sum("n_shingles") / half).alias("all_blocks"))
    # Clusters without such members have no late blocks and need no second look.
    members = members.join(counts.where("late_blocks > 0"), "cluster")
    late = (members.where(outside).withColumn("x", F.explode(_own("late_blocks")))
            .withColumn("y", F.explode(_every("all_blocks"))))
    every = members.withColumn("x", F.explode(_every("late_blocks"))).withColumn("y", F.explode(_own("all_blocks")))
    return late.unionByName(every).withColumn("block", F.col("x") * F.col("all_blocks") + F.col("y"))


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id reachable by links, to every document.

    Two documents link when their shared shingles are ``percent`` of their joint ones.
    Documents without words link with nothing. Texts with equal shingles are
    compared once. The bands bring a linking pair together with a probability above
    0.9999999. A cluster too large for one task is dealt over blocks that share a
    few members. Whoever is not joined to the cluster's main component after that is
    compared with all members: both sides are dealt over blocks, and each pair of
    blocks is a task of its own, so no link is lost and no task outgrows its memory.
    """
    spark = docs.sparkSession
    profile = F.pandas_udf(_profile, "n_shingles long, content binary, bands array<long>")
    text = ascii_lower(F.coalesce(field(text_col), F.lit("")))
    path = store(packed(docs).withColumn("place", F.monotonically_increasing_id())
                 .withColumn("profile", profile(text)).select(ROW, "place", "profile.*"), "near-rows")
    rows = spark.read.parquet(path)
    same = rows.where("n_shingles > 0").groupBy("content").agg(
        F.min(F.struct("place", "n_shingles", "bands")).alias("first"))
    distinct = spark.read.parquet(store(same.select("content", "first.*"), "near-distinct"))
    banded = distinct.select(F.col("place").alias("node"), F.posexplode("bands"))
    pivots = (banded.groupBy("pos", "col").agg(F.min("node").alias("pivot"), F.count("*").alias("members"))
              .where("members > 1").drop("members"))
    near = banded.join(pivots, ["pos", "col"]).where("node != pivot").select("node", "pivot")
    clusters = connected_components(near).withColumnRenamed("component", "cluster")

    sized = clusters.join(distinct.select(F.col("place").alias("node"), "n_shingles"), "node")
    blocks = sized.groupBy("cluster").agg(
        F.count("*").alias("members"), F.ceil(F.sum("n_shingles") / TASK_SHINGLES).alias("blocks"),
        (F.sum("n_shingles") <= TASK_SHINGLES // 8).alias("small"))
    members = (sized.join(blocks, "cluster")
               .join(rows.select(F.col("place").alias("node"), text.alias("text")), "node"))
    members = spark.read.parquet(store(members, "near-members"))

    def found(dealt: DataFrame) -> DataFrame:
        """Links between components, from rows that are dealt to the blocks they are compared in."""
        # Small clusters share a task; each block of a larger one has its own.
        small = dealt.where("small").agg(F.sum("n_shingles")).first()[0] or 0
        task = F.when(F.col("small"), F.pmod(F.xxhash64("cluster"), F.lit(small // TASK_SHINGLES * 2 + 24))).otherwise(
            F.xxhash64("cluster", "block"))
        links = (dealt.select("cluster", "blocks", "block", "node", "component", "text", task.alias("task"))
                 .groupBy("task").applyInPandas(_links(percent), "a long, b long, blocks long"))
        return spark.read.parquet(store(links, "near-links"))

    shared = F.pmod(F.xxhash64("node", F.lit(1)), F.ceil(F.col("members") / 16)) == 0
    links = found(members.withColumn("component", F.col("node")).withColumn("block", F.explode(
        F.when(shared, _every("blocks")).otherwise(_own("blocks")))))
    # A cluster compared in one task has its components already; blocks still have to be joined.
    components = links.where("blocks = 1").select(F.col("a").alias("node"), F.col("b").alias("component"))
    split = members.where("blocks > 1")
    if not split.isEmpty():
        across = links.where("blocks > 1").select("a", "b")
        joined = split.join(connected_components(across), "node", "left").withColumn(
            "component", F.coalesce("component", "node"))
        main = (joined.groupBy("cluster", "component").count()
                .groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("main")))
        late = found(_block_pairs(joined.join(main, "cluster"))).select("a", "b")
        components = components.unionByName(connected_components(across.unionByName(late)))
    of_content = (distinct.join(components, distinct["place"] == components["node"], "left")
                  .select("content", F.coalesce("component", "place").alias("component")))
    named = (rows.where("n_shingles > 0").groupBy("content").agg(F.min(field(id_col)).alias("id"))
             .join(of_content, "content"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    labels = named.join(smallest, "component").select("content", "component_id")
    result = (rows.join(labels, "content", "left")
              .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                          .otherwise(field(id_col))))
    return unpacked(result, "n_shingles", "component_id")


def near_copy_report(spark: SparkSession, tables: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return near_copy_groups(docs).select("doc_id", "n_shingles", "component_id")
