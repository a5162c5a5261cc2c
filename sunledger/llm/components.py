"""Connected components of a graph of links, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b); a component is named by its smallest node.

    Each round takes the smallest name among a node's neighbours and then the
    name of that name, so long chains shrink quickly. Links are read as undirected.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    names = both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("name")).checkpoint()
    while True:
        near = both.join(names, both["b"] == names["node"]).groupBy(F.col("a").alias("node")).agg(F.min("name").alias("near"))
        better = names.join(near, "node").select("node", "name", F.least("name", "near").alias("next"))
        jump = names.select(F.col("node").alias("next"), F.col("name").alias("beyond"))
        moved = better.join(jump, "next").select("node", F.least("next", "beyond").alias("next"), "name").checkpoint()
        names = moved.select("node", F.col("next").alias("name"))
        if moved.where("next < name").isEmpty():
            return names.withColumnRenamed("name", "component")
