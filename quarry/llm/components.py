"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link down at most, to a node that has none."""
    ends = links.select("u", F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        links.select(F.col("v").alias("u"), F.lit(0).alias("down"), F.lit(1).alias("up"))
    )
    sums = ends.groupBy("u").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return not sums.agg(F.max(F.expr("down > 1 or down = 1 and up = 1"))).first()[0]


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to the smallest node around it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """Node ``u`` and the smallest node ``v`` that it reaches, for all nodes but those.

    ``links`` has two columns ``u`` and ``v`` in any order, repeated or not; it is read
    several times, so it should be a table and not a long plan. Large-star and small-star
    alternate until every component is a star, which takes a number of passes logarithmic in
    the number of nodes. Every pass is written as a table. No node's neighbours are ever
    gathered in one place."""
    links = links.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    while True:
        links = materialize(_small_star(_large_star(links)).distinct())
        if _settled(links):
            return links
