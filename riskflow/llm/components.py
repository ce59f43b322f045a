"""Connected components of a graph given as a table of links.

Alternating star contraction: every node hands its larger neighbours, then its
smaller ones, to its smallest neighbour.  Each round is two aggregations and
two joins, and the number of rounds grows with the logarithm of the graph.  The
neighbours of a node with very many links are divided among several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.stored import stored
from riskflow.operators.groups import join_to_groups


def _to_smallest(links: DataFrame, share: int) -> DataFrame:
    """Replace each link (a, b) by (b, smallest of a and its neighbours).

    A task gets about ``share`` links of one node.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))
    least = least.select("a", F.least("a", "least").alias("least"), "n")
    joined = join_to_groups(links, least, ["a"], "n", ["b"], rows_per_task=share)
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for each node in
    ``links`` (columns ``a`` and ``b``) other than the roots themselves."""
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        # At most 20,000 nodes can have more links than this, both ways counted.
        share = max(1000, now[0] // 10_000)
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, share).where("a > b").distinct()
        # The node itself joins its smaller neighbours' new links.
        own = large.groupBy("a").agg(F.min("b").alias("b"))
        small = _to_smallest(large, share).where("a > b").union(own).distinct()
        links = stored(small, "links")
