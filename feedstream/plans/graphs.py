"""Graph analytics over the feeds: co-editing communities and mention influence.

Both are iterative DataFrame jobs. Every iteration is a join plus a grouped
aggregate; the loop on the driver only reads one number per iteration to
decide whether to continue. Lineage is cut with ``checkpoint()`` into the
cluster's checkpoint folder, so a lost executor recomputes at most a few
iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.operators.components import connected_components
from feedstream.plans.inputs import channel_edits, folded_statuses
from feedstream.plans.tweet_activity import mention_graph
from feedstream.session import work_root


def editor_components(edits: DataFrame) -> DataFrame:
    """Connected components of editors linked by a shared page (same channel and title).

    Editors are numbered once, so the rounds move numbers only. Every editor of a page is linked to the one with the
    smallest number there: a page adds one link per editor, not one per pair, and none if it has a single editor.
    The component is named after its smallest editor.
    """
    work_root(edits.sparkSession)
    page = ["channel", "title"]
    pairs = edits.select("user", *page).distinct().checkpoint()
    editors = pairs.select("user").distinct().withColumn("node", F.monotonically_increasing_id()).checkpoint()
    members = pairs.join(editors, "user").select(*page, "node").checkpoint()
    least = members.groupBy(*page).agg(F.min("node").alias("least"))
    links = members.join(least, page).where("node <> least").select("node", "least")
    found = (editors.join(connected_components(links), "node", "left")
             .select("user", F.coalesce("component", "node").alias("number")))
    names = found.groupBy("number").agg(F.min("user").alias("component"), F.count(F.lit(1)).alias("component_size"))
    return found.join(names, "number").select("user", "component", "component_size")


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6,
             max_iterations: int = 1000) -> DataFrame:
    """PageRank over unweighted directed edges (source, target); ranks sum to 1.

    Mass of nodes without out-edges is spread evenly over all nodes. Rounds stop when
    no rank changes by more than ``tolerance`` of itself, which suits graphs of any
    size; ranks that have not settled after ``max_iterations`` raise an error.
    """
    spark = edges.sparkSession
    work_root(spark)
    links = edges.select("source", "target").distinct().checkpoint()
    out_deg = links.groupBy(F.col("source").alias("account")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = links.groupBy(F.col("target").alias("account")).agg(F.count(F.lit(1)).alias("in_degree"))
    nodes = (links.select(F.col("source").alias("account"))
             .union(links.select(F.col("target").alias("account"))).distinct()
             .join(out_deg, "account", "left").join(in_deg, "account", "left")
             .select("account", F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree"),
                     F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"))).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0)).select("account", "rank", "out_degree", "in_degree")
    weights = links.join(out_deg.withColumnRenamed("account", "source"), "source") \
        .select("source", "target", (F.lit(1.0) / F.col("out_degree")).alias("w")).checkpoint()
    ranks = nodes.select("account", "out_degree", F.lit(1.0 / n).alias("rank"))
    for _ in range(max_iterations):
        dangling = ranks.where(F.col("out_degree") == 0).agg(F.sum("rank")).first()[0] or 0.0
        contrib = (weights.join(ranks.select(F.col("account").alias("source"), "rank"), "source")
                   .groupBy(F.col("target").alias("account"))
                   .agg(F.sum(F.col("rank") * F.col("w")).alias("incoming")))
        base = (1.0 - damping) / n + damping * dangling / n
        updated = (ranks.join(contrib, "account", "left")
                   .select("account", "out_degree",
                           (F.lit(base) + F.lit(damping) * F.coalesce("incoming", F.lit(0.0))).alias("rank"),
                           F.abs(F.col("rank") - (F.lit(base) + F.lit(damping) *
                                                  F.coalesce("incoming", F.lit(0.0)))).alias("_delta"))
                   .checkpoint())
        delta = updated.agg(F.max(F.col("_delta") / F.col("rank"))).first()[0] or 0.0
        ranks = updated.drop("_delta")
        if delta < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta:.2g} after {max_iterations} rounds")
    return (ranks.join(nodes.select("account", "in_degree"), "account")
            .select("account", "rank", "out_degree", "in_degree"))


def coediting_editor_components(spark: SparkSession, tables: str) -> DataFrame:
    return editor_components(channel_edits(spark, tables))


def mention_pagerank(spark: SparkSession, tables: str) -> DataFrame:
    return pagerank(mention_graph(folded_statuses(spark, tables)))
