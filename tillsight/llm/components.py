"""Connected components of a graph of any size, by alternating star contractions in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import materialize


def with_smallest(edges: DataFrame) -> DataFrame:
    """(node, other, least): each edge with the smallest neighbour of its node, the node itself included.

    The minima are written first, so that the join can split a node with very many edges.
    """
    least = materialize(edges.groupBy("node").agg(F.min("other").alias("least")))
    return edges.join(least.withColumn("least", F.least("node", "least")), "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b): the smallest node it is linked to.

    Loops, repeated edges and edges with a null end are allowed and add nothing. Each round links
    every node's larger neighbours, then its smaller ones, to the smallest; rounds end when no edge
    changes, after about as many as the logarithm of the longest path.
    """
    stars = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                        .distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select("node", F.col("other").alias("component")).union(
                stars.select("other", "other").distinct())
        before = state
        both = stars.union(stars.select("other", "node"))
        large = materialize(with_smallest(both).where("other > node").select(F.col("other").alias("node"),
                                                                            F.col("least").alias("other")).distinct())
        small = with_smallest(large)
        stars = materialize(small.select("node", F.col("least").alias("other"))
                            .union(small.where("other <> least").select("other", "least")).distinct())
