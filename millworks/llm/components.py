"""Connected components of a table of links, on Spark from start to end."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millworks.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """For links ``(a, b)`` of comparable ids: each linked ``node`` but the smallest of its component, and
    that smallest id as ``component``.

    Every link is kept as (high, low). A round first moves the low end to that node's own lowest
    neighbour, then ties all lower neighbours of a node to the lowest of them. The links end as stars
    around the smallest ids, after a number of rounds that grows with the logarithm of the longest chain.
    Null ids and links of a node with itself are ignored.
    """
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    state = None
    while True:
        lowest = links.groupBy("high").agg(F.min("low").alias("lowest"))
        raised = (links.join(lowest.withColumnRenamed("high", "low"), "low", "left")
                  .select("high", F.coalesce("lowest", "low").alias("low")).distinct())
        lowest = raised.groupBy("high").agg(F.min("low").alias("lowest"))
        tied = raised.join(lowest, "high").where("low <> lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
        links = cut_lineage(tied.union(lowest).distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = now
