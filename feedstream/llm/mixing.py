"""Mix documents of several sources to given token totals by entropy balancing.

Among all document rates that meet the token total of each source, the
balanced ones are closest (in relative entropy over documents) to taking every
document once. They are exponentials of multiplier times document size, so a
source that must shrink gives up long documents first, and one that must grow
repeats these first. Newton steps on the convex dual find the multipliers, for all
sources in parallel and over counted sizes instead of single documents; rounding
turns the rates into whole copies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedstream.llm.rows import ROW, field, packed, store, unpacked

WORD = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 200
ROUNDING_GROUP = 20_000


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weighted_targets(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                     most_copies: float = 2.0) -> DataFrame:
    """Add ``target`` to a table of (source, source_size), one row per source.

    Sources in code-point order (null last) take the weights in turn and share
    ``share`` times all sizes; a target stops at ``most_copies`` times its
    source, and what it leaves is shared again by weight. A source is full
    exactly when its limit per weight lies below the level at which it and the
    sources after it share the rest, so one pass in that order settles all.
    The windows run over one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    order = Window.orderBy("limit_per_weight", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    ranked = (sources.withColumn("weight", weight)
              .withColumn("limit", F.col("source_size") * most_copies)
              .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(everything) * share)
              .withColumn("left", F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
              .withColumn("level", F.col("left") / F.sum("weight").over(after))
              .withColumn("full", F.col("level") >= F.col("limit_per_weight")))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return (ranked.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(level * F.col("weight")))
            .select("source", "source_size", "target"))


def balanced_rates(sizes: np.ndarray, members: np.ndarray, target: float, most_copies: float) -> np.ndarray:
    """exp(multiplier * size) for each document size of one source, so that the rated tokens meet the target.

    ``members`` counts the documents of each size. Rates stop at ``most_copies``; wordless documents are taken
    once. The dual's gradient is the excess of rated tokens over the target and rises with the multiplier. A
    Newton step that leaves the stretch known to hold the root is replaced by the middle of that stretch.
    """
    tokens = sizes * members
    if target >= most_copies * tokens.sum():
        return np.where(sizes > 0, float(most_copies), 1.0)
    if target <= 0:
        return np.where(sizes > 0, 0.0, 1.0)
    # Sizes relative to their mean keep multipliers near 1; the largest one takes every document most_copies times.
    relative, top = sizes * (members.sum() / tokens.sum()), np.log(most_copies)
    rates_at = lambda multiplier: np.exp(np.minimum(multiplier * relative, top))
    low, high, multiplier = -1.0, top / relative[sizes > 0].min(), 0.0
    while rates_at(low) @ tokens > target:
        low *= 2
    for _ in range(NEWTON_STEPS):
        rates = rates_at(multiplier)
        excess = rates @ tokens - target
        if abs(excess) <= 1e-9 * target:
            break
        low, high = (low, multiplier) if excess > 0 else (multiplier, high)
        slope = (rates * tokens * relative)[multiplier * relative < top].sum()
        multiplier = multiplier - excess / slope if slope > 0 else high
        if not low < multiplier < high:
            multiplier = (low + high) / 2
    return rates


def _whole_copies(most_copies: int):
    def plan(sizes: pd.DataFrame) -> pd.DataFrame:
        """Copies for each document size of one source, largest first, each size making up for the error so far."""
        sizes = sizes.sort_values("size", ascending=False)
        rates = balanced_rates(sizes["size"].to_numpy(float), sizes["members"].to_numpy(float), sizes["target"].iloc[0], most_copies)
        owed, copies = 0.0, []
        for size, count, rate in zip(sizes["size"], sizes["members"], rates):
            owed += rate * count * size
            wanted = owed / size if size else rate * count
            copies.append(int(min(max(round(wanted), 0), most_copies * count)))
            owed -= copies[-1] * size
        return sizes.assign(copies=copies)[["source_key", "size", "members", "copies", "source_size", "target"]]
    return plan


def counted_sizes(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How many documents (``members``) of each source have each ``size`` in words, as a stored table."""
    sized = docs.select(F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size"))
    return docs.sparkSession.read.parquet(store(sized.groupBy("source", "size").agg(F.count("*").alias("members")), "mixed-sizes"))


def mix_to_targets(docs: DataFrame, targets: DataFrame, source_col: str = "source", id_col: str = "doc_id",
                   text_col: str = "text", most_copies: int = 2, sizes: DataFrame | None = None) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (0 to ``most_copies``) to every document.

    ``targets`` has one row per source: source, source_size, target. A source's
    taken words miss its target by about half its smallest document, as whole
    copies allow. Documents of one source and size are interchangeable: a hash of
    id and text orders them, in groups of bounded length, and copies are spread
    evenly along that order, so reruns agree and a hot source is never one task.
    Null sources form a source of their own; an empty table gives an empty one.
    Pass ``counted_sizes`` of the same documents as ``sizes`` to save reading the texts for them again.
    """
    key = F.concat(F.when(F.col("source").isNull(), "-").otherwise("+"), F.coalesce("source", F.lit("")))
    sized = packed(docs).select(
        ROW, word_count(field(text_col)).alias("size"), field(source_col).cast("string").alias("source"),
        F.xxhash64(field(id_col), field(text_col)).alias("place")).withColumn("source_key", key)
    sizes = counted_sizes(docs, source_col, text_col) if sizes is None else sizes
    plan = (sizes.withColumn("source_key", key).drop("source")
            .join(targets.select(key.alias("source_key"), "source_size", "target"), "source_key")
            .groupBy("source_key").applyInPandas(
                _whole_copies(most_copies), "source_key string, size long, members long, copies long, "
                                            "source_size long, target double"))
    groups = F.ceil(F.col("members") / ROUNDING_GROUP)
    joined = (sized.join(plan, ["source_key", "size"])
              .withColumn("group", F.pmod(F.col("place"), groups)))
    rank = F.row_number().over(Window.partitionBy("source_key", "size", "group").orderBy("place"))
    start = F.when(groups > 1, F.pmod(F.xxhash64("group"), F.lit(1000)) / 1000).otherwise(F.lit(0.0))
    per_member = F.col("copies") / F.col("members")
    # The small term keeps exact multiples from falling below a whole number.
    reach = lambda n: F.floor(per_member * n + start + 1e-9)
    dealt = joined.withColumn("rank", rank).withColumn("copies", reach(F.col("rank")) - reach(F.col("rank") - 1))
    return unpacked(dealt, "size", "source_size", "target", "copies")


def source_mix(docs: DataFrame) -> DataFrame:
    """Every document with its size in words and its copies in the default mix of all sources."""
    sizes = counted_sizes(docs)
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("members")).alias("source_size"))
    return mix_to_targets(docs, weighted_targets(sources), sizes=sizes)


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source")
    return source_mix(docs).select("doc_id", "size", "source_size", "target",
                                   (F.col("size") * F.col("copies")).alias("taken"))
