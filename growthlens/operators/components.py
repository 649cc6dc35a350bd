"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """One row (``node``, ``component``) per node that has a link to another one.

    ``links`` holds two columns of one orderable type; direction, repeats, NULLs
    and links of a node to itself do not matter.  ``component`` is the smallest
    node reachable.  An empty table gives an empty result.

    Alternates two steps: every node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows.  Links turn into stars around each
    component's smallest node in a number of steps that grows with the logarithm of
    the longest chain.  Hubs are safe: the smallest
    neighbour is a partial aggregation, and it is written before it is joined so
    that adaptive execution can split the rows of a hub.
    """
    first, second = links.columns
    a, b = F.col(first), F.col(second)
    edges = written(
        links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links"
    )
    while not _all_stars(edges):
        edges = _attach_larger(edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))))
        edges = _attach_smaller(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _attach_larger(both: DataFrame) -> DataFrame:
    low = written(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "smallest")
    return written(
        both.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(),
        "links",
    )


def _attach_smaller(edges: DataFrame) -> DataFrame:
    low = written(edges.groupBy("u").agg(F.min("v").alias("m")), "smallest")
    moved = edges.join(low, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return written(moved.unionByName(low.select("u", F.col("m").alias("v"))).distinct(), "links")


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node either has one smaller neighbour, or larger ones only."""
    ends = edges.select(F.col("u").alias("x"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionByName(edges.select(F.col("v").alias("x"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    sums = ends.groupBy("x").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return sums.where("up + down > 1").isEmpty()
