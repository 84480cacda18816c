"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.llm.common import stored


def _stars(edges: DataFrame) -> DataFrame:
    """One round: hang every node under the least node known to it.

    First larger neighbours move to the least neighbour, then smaller ones.
    Only minima are gathered per node, never its neighbours.  The first ones
    are stored: joined straight from their aggregate, all links of a node
    with very many neighbours would meet in one task.
    """
    both = edges.union(edges.select("b", "a"))
    least = stored(both.groupBy("a").agg(F.min("b").alias("m")), "component-minima")
    edges = (both.where("b > a").join(least, "a")
             .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node but the roots themselves.

    ``links`` has two columns of one orderable type.  The root is the least
    node of the component.  Rounds are written to the checkpoint folder and
    end when one changes nothing; their number grows with the logarithm of
    the longest chain.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    edges, before = stored(edges, "component-links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges, before = stored(_stars(edges), "component-links"), now
