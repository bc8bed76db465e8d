"""Connected components of a graph of any size, as DataFrame joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.session import checkpoint_root


def _toward_least(pairs: DataFrame) -> DataFrame:
    """Pairs (a, b) with the least b of each a beside them."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m"))
    return pairs.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges (a, b) with the least node that it reaches: columns node, component.

    Alternates two star operations until no edge moves: every node links its larger neighbours to the least node
    next to it, then every node links its smaller neighbours to the least of them. The number of edges never grows
    and the number of passes grows with the logarithm of the longest path. A hot node is combined before the
    shuffle by the minimum and its join partition is split by adaptive execution. Edges with a null end, loops and
    repeated edges add nothing; no edges give no rows. The edges of each pass are written to the shared checkpoint
    folder, so that a lost executor costs one pass at most.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.toDF("a", "b").where("a <> b")
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        larger = (_toward_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
                  .distinct())
        smaller = _toward_least(larger)
        edges = (smaller.select("a", F.col("m").alias("b"))
                 .union(smaller.where("b <> m").select("b", "m")).distinct().checkpoint())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))
