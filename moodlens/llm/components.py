"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(node, to)``, bar the roots themselves.

    The root is the component's smallest node. Each round first links the larger neighbours of a
    node to its smallest one, then the smaller neighbours likewise, until only stars are left;
    the number of rounds grows with the logarithm of the longest path.
    """
    ends = F.struct(F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to"))
    edges = stored(links.where("node <> to").select(ends.alias("e")).select("e.*").distinct(), "links")
    state = None
    while True:
        count = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if count == state:
            return edges.withColumnRenamed("to", "root")
        state = count
        both = edges.union(edges.select("to", "node"))
        large = both.join(both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least")), "node")
        large = large.where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node").where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = stored(small.union(least.select("node", "least")).distinct(), "links")
