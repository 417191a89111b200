"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstream.session import fresh_dir


def _stars(links: DataFrame) -> bool:
    """Whether every node has a single link, to a node without one, which then is its component."""
    ends = links.select(F.explode(F.array(F.struct("node", F.lit(1).alias("out")),
                                          F.struct(F.col("low").alias("node"), F.lit(0).alias("out")))).alias("end"))
    return (ends.groupBy("end.node").agg(F.sum("end.out").alias("out"), F.min("end.out").alias("least"))
            .where("out > 1 or (out = 1 and least = 0)").isEmpty())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (two columns of one orderable type).

    The component is its smallest node. Rounds of large-star and small-star links
    hang every node onto the smallest neighbour it can see, until all components
    are stars; the number of rounds grows with the logarithm of the graph, not with
    the length of its chains. Each round is written to the shared checkpoint folder,
    so lost executors cost no earlier work.
    """
    spark = edges.sparkSession
    a, b = (F.col(f"`{name}`") for name in edges.columns)

    def written(links: DataFrame) -> DataFrame:
        path = fresh_dir(spark, "components")
        links.distinct().write.parquet(path)
        return spark.read.parquet(path)

    links = written(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node > low"))
    while not _stars(links):
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        smallest = both.groupBy(F.col("node").alias("low")).agg(F.min("low").alias("root"))
        large = links.join(smallest, "low").select("node", F.least("low", "root").alias("low"))
        lowest = large.groupBy("node").agg(F.min("low").alias("root"))
        small = (large.join(lowest, "node").where("low > root")
                 .select(F.col("low").alias("node"), F.col("root").alias("low"))
                 .unionByName(lowest.withColumnRenamed("root", "low")))
        links = written(small)
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.withColumnRenamed("low", "component").unionByName(roots)
