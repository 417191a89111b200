"""Pages that the same people edit.

The similarity of two pages is the number of editors they share, divided by the number
of editors of either. Pairs of pages grow with the square of what busy editors edit, so
they are never written anywhere: only the lists of editors travel between tasks.

* Pages are dealt into groups, and every pair of groups meets in one task. It counts
  the shared editors of its pages in memory and gives back the best few of each page.
* A page with one editor shares just this one with any other page. Its similarity then
  only falls with the other page's number of editors, so the few smallest pages of that
  editor are the answer.

Pages are numbered in the order of their titles, so numbers settle ties as titles do.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedstream.plans.inputs import channel_edits
from feedstream.session import work_root

TOP_K = 10

# Pages are dealt into at least so many groups, and into more when a group would have more edges (a page and one editor).
LEAST_GROUPS = 4
EDGES_PER_GROUP = 1 << 20

FOUND = "page long, other long, shared_editors long, similarity double"


def _best_of_groups(k: int):
    """The ``k`` most similar pages among ``others`` for every page of ``mine``; both hold editor, page and editors."""
    def best(mine: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        others, mine = others.sort_values("editor"), mine.sort_values("page")
        pages, first, places = np.unique(others["page"].to_numpy(), return_index=True, return_inverse=True)
        sizes = others["editors"].to_numpy()[first]
        starts, ends = (np.searchsorted(others["editor"].to_numpy(), mine["editor"].to_numpy(), side) for side in ("left", "right"))
        own, firsts, lengths = np.unique(mine["page"].to_numpy(), return_index=True, return_counts=True)
        counts, found = np.zeros(len(pages), "int64"), []
        for page, at, length, size in zip(own, firsts, lengths, mine["editors"].to_numpy()[firsts]):
            edited = [places[a:b] for a, b in zip(starts[at:at + length], ends[at:at + length]) if b > a]
            if not edited:
                continue
            for one in edited:
                counts[one] += 1
            # Few touched pages are looked up, many are found by a look at all.
            met = np.flatnonzero(counts) if sum(map(len, edited)) > len(counts) else np.unique(np.concatenate(edited))
            shared = counts[met]
            counts[met] = 0
            similarity = np.where(pages[met] == page, 0, shared / (size + sizes[met] - shared))
            if len(met) > k:
                good = similarity >= np.partition(similarity, -k)[-k]
                met, shared, similarity = met[good], shared[good], similarity[good]
            order = np.lexsort((met, -shared, -similarity))[:k]
            order = order[similarity[order] > 0]
            found.append((np.full(len(order), page), pages[met[order]], shared[order], similarity[order]))
        columns = map(np.concatenate, zip(*found)) if found else [[]] * 4
        return pd.DataFrame(dict(zip(("page", "other", "shared_editors", "similarity"), columns)))
    return best


def related(edits: DataFrame, k: int = TOP_K, edges_per_group: int = EDGES_PER_GROUP) -> DataFrame:
    """The ``k`` most similar pages of every page that shares an editor with another page of its channel."""
    work_root(edits.sparkSession)
    pairs = edits.select("channel", "title", "user").distinct().checkpoint()
    pages = (pairs.groupBy("channel", "title").agg(F.count(F.lit(1)).alias("editors")).orderBy("channel", "title")
             .withColumn("page", F.monotonically_increasing_id()).checkpoint())
    # An editor of one page relates it to no other.
    editors = (pairs.groupBy("channel", "user").agg(F.count(F.lit(1)).alias("pages")).where("pages > 1")
               .select("channel", "user", F.monotonically_increasing_id().alias("editor")).checkpoint())
    edges = (pairs.join(editors, ["channel", "user"]).join(pages, ["channel", "title"])
             .select("editor", "page", "editors").checkpoint())

    groups = max(LEAST_GROUPS, math.ceil(edges.count() / edges_per_group))
    group, every = F.pmod(F.xxhash64("page"), F.lit(groups)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    mine = edges.where("editors > 1").select("*", group.alias("a"), every.alias("b"))
    others = edges.select("*", group.alias("b"), every.alias("a"))
    found = mine.groupBy("a", "b").cogroup(others.groupBy("a", "b")).applyInPandas(_best_of_groups(k), FOUND)

    smallest = Window.partitionBy("editor").orderBy("editors", "page")
    first = (edges.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1)
             .select("editor", F.col("page").alias("other"), (F.lit(1) / F.col("editors")).alias("similarity")))
    alone = (edges.where("editors = 1").join(first, "editor").where("page <> other")
             .select("page", "other", F.lit(1).cast("long").alias("shared_editors"), "similarity"))

    best = Window.partitionBy("page").orderBy(F.desc("similarity"), F.desc("shared_editors"), "other")
    ranked = found.unionByName(alone).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return (ranked.join(pages.select("page", "channel", "title"), "page")
            .join(pages.select(F.col("page").alias("other"), F.col("title").alias("related_title")), "other")
            .select("channel", "title", "rank", "related_title", "shared_editors", "similarity"))


def related_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Related pages by the edits of people; edits flagged as a bot's don't count."""
    return related(channel_edits(spark, tables, extended=True).where(~F.col("isBotEdit")))
