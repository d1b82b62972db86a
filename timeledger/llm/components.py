"""Connected components of a graph of links, by repeated star contraction.

Each round hangs the neighbours of every node under the smallest of them, first
the larger neighbours, then the smaller ones. The number of edges never grows, and
long chains shrink by half or more in each round. A node with very many links
costs no more than its links: they are reduced to their smallest before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from timeledger.operators.distribute import shared_root


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node linked to a smaller one; root is the smallest node reachable.

    ``edges`` has the long columns a and b, in any order; repeated links, links of a
    node to itself and nulls do no harm. Nodes that are roots have no row.
    """
    shared_root(edges.sparkSession)
    edges = (edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a")
        edges = (smaller.select("a", F.col("m").alias("b"))
                 .union(smaller.select(F.col("b").alias("a"), F.col("m").alias("b")))
                 .where("a != b").distinct().checkpoint())
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
