"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the two-column table ``links``.

    Each pass hangs the larger neighbours of a node on its smallest neighbour, then the
    smaller ones, until every tree is a star. The number of passes grows with the logarithm
    of the longest chain, no pass makes more links than it read, and each is written to
    shared storage, so a lost executor costs at most one pass.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root").distinct()
    pairs = saved(pairs, "links")
    state = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return pairs.unionByName(pairs.select(F.col("root").alias("node"), "root").distinct())
        state = now
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("x")
        )
        pairs = saved(small.select("x.*").where("node != root").distinct(), "links")
