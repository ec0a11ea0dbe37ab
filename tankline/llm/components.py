"""Connected components of a link table, by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tankline.llm.tables import join_spread, written


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
    return row[0], int(row[1])


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link each row's `b` to the smallest neighbour of its `a`, and `a` itself as well."""
    least = written(edges.groupBy("a").agg(F.min("b").alias("root")), "roots")
    moved = join_spread(edges, least, "a", "b").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(least.select("a", F.col("root").alias("b"))).where("a <> b")


def connected_components(links: DataFrame) -> DataFrame:
    """`node`, `root` for every node of `links` (long columns `a` and `b`) that is not its own root.

    A root is the smallest node of its component.  Rows with a null end or two equal ends
    link nothing.  Every round is a few joins whose result is written to shared storage;
    the number of rounds grows with the logarithm of the longest chain.  A node's links are
    never gathered, only their minimum, which is combined before it is shuffled, and the links
    of a node with very many are dealt over several tasks.
    """
    edges = written(links.select("a", "b").where("a <> b").distinct(), "links")
    state = None
    while (now := _state(edges)) != state:
        state = now
        if not now[0]:
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("root")).select("a", F.least("a", "root").alias("root"))
        larger = join_spread(both.where("b > a"), written(least, "roots"), "a", "b")
        larger = larger.select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = written(_to_smallest(written(larger.distinct(), "links")).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
