"""Connected components of a graph whose links are rows, by rounds of Spark joins (union-find on tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.llm.common import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(``node``, ``root``) for every node with a link: ``root`` is its component's lowest node.

    Each round points every node's neighbours at the lowest node near it, first
    the higher neighbours, then the lower ones (large star, small star). The
    number of rounds grows with the logarithm of a component's size. Rounds
    are stored tables; the driver sees only counts.
    """
    edges = stored(
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi <> lo").distinct(), "links"
    )
    before = None
    while True:
        both = edges.union(edges.select("lo", "hi")).toDF("node", "near")
        lowest = both.groupBy("node").agg(F.least("node", F.min("near")).alias("low"))
        large = both.join(lowest, "node").where("near > node").select(F.col("near").alias("hi"), F.col("low").alias("lo"))
        large = large.where("hi <> lo").distinct()
        lowest = large.groupBy("hi").agg(F.min("lo").alias("low"))
        small = large.join(lowest, "hi")
        edges = stored(
            small.select("hi", F.col("low").alias("lo"))
            .union(small.where("lo <> low").select(F.col("lo").alias("hi"), F.col("low").alias("lo")))
            .distinct(),
            "links",
        )
        # Settled when every node has one link and links lead to nodes without one: the same edges come out again.
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
                edges.select("lo", "lo").distinct()
            )
        before = state
