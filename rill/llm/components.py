"""Connected components of a table of links, by alternating large and small stars.

Each step is a grouped minimum and a join, so neither links nor components leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.session import materialize


def _hook(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to its smallest neighbour (or itself)."""
    around = links.union(links.select("b", "a")) if both_ways else links
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = around.join(least, "a")
    hooked = joined.where("b > a") if both_ways else joined.union(least.selectExpr("a", "a", "least"))
    return hooked.selectExpr("greatest(b, least) a", "least(b, least) b").where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``member`` and ``component`` (its smallest member) for every node that has a link (columns ``a``, ``b``)."""
    links = materialize(links.selectExpr("greatest(a, b) a", "least(a, b) b").where("a <> b").distinct())
    before = None
    while True:
        state = tuple(links.selectExpr("count(*)", "bit_xor(xxhash64(a, b))", "sum(cast(b as decimal(38)))").first())
        if state == before:
            break
        before = state
        links = materialize(_hook(_hook(links, True), False))
    return links.selectExpr("a member", "b component").union(links.selectExpr("b", "b").distinct())
