"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.common import write_once


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node that each node of ``edges`` is connected with: columns node and component.

    Each round links the neighbours of every node to the smallest node around it, in
    turn for the larger and for the smaller neighbours, which shortens paths until every
    node points at the smallest of its component. No round gathers a node's neighbours in one
    place: it takes a grouped minimum and a join. The rounds needed grow with the logarithm
    of the longest path. Nodes without a link to another node may be left out of ``edges``.
    """
    def distinct_links(pairs: DataFrame) -> DataFrame:
        return pairs.filter("u <> v").distinct()

    links = write_once(distinct_links(edges.select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))), "links")
    while True:
        # Larger neighbours of each node go to the smallest node around it.
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = distinct_links(both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        # Smaller neighbours, and the node itself, go to the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        new = write_once(distinct_links(small), "links")
        # Finished when every node has one link, to a node that has none itself.
        linked = new.groupBy("u").agg(F.count("*").alias("n"))
        open_nodes = (new.select(F.col("v").alias("u")).join(linked, "u", "left_semi").limit(1).count()
                      or linked.filter("n > 1").limit(1).count())
        links = new
        if not open_nodes:
            break
    tops = links.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(tops)
