"""Connected components of a graph given as a table of links.

Alternating stars: each node hangs its larger neighbours on its least neighbour, then its smaller
ones, until every component is one star around its least node.  The number of rounds grows with
the logarithm of the longest chain, no node's neighbours are ever gathered in one place, and each
round is cut from its lineage by a reliable checkpoint in the shared `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchwise.sources.session import shared_root


def _star(pairs: DataFrame) -> DataFrame:
    """Pairs (node, neighbour) with `least`, the least of the node and all its neighbours."""
    least = pairs.groupBy("node").agg(F.min("neighbour").alias("_m"))
    return pairs.join(least, "node").select("node", "neighbour", F.least("node", "_m").alias("least"))


def _stars_only(edges: DataFrame) -> bool:
    """Whether every node hangs on one neighbour that itself hangs on none."""
    ends = (edges.select(F.col("node").alias("end"), F.lit(1).alias("below"), F.lit(0).alias("above"))
            .union(edges.select("neighbour", F.lit(0), F.lit(1))))
    return (ends.groupBy("end").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
            .where("below > 1 or below = 1 and above = 1").isEmpty())


def connected_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """(node, component = least node reachable) for every node that `links` names.

    Rows with a null end are ignored; a link from a node to itself only makes the node known.
    """
    shared_root(links.sparkSession)
    clean = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    named = clean.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("neighbour")).distinct().checkpoint()
    nodes = named.select("node").union(named.select("neighbour")).distinct()
    edges = named.where("node <> neighbour")
    while not _stars_only(edges):
        both = edges.union(edges.select("neighbour", "node"))
        large = (_star(both).where("neighbour > node")
                 .select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour")).distinct())
        small = _star(large)
        edges = (small.select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour"))
                 .union(small.select("node", "least")).where("node <> neighbour").distinct().checkpoint())
    roots = edges.groupBy("node").agg(F.min("neighbour").alias("component"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
