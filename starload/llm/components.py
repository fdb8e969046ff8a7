"""Connected components of a link table, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.scratch import saved


def _lowest(links: DataFrame) -> DataFrame:
    """Every link ``(node, other)`` with the node's lowest neighbour, itself included, as ``low``."""
    low = links.groupBy("node").agg(F.min("other").alias("low"))
    return links.join(low, "node").withColumn("low", F.least("node", "low"))


def _round(links: DataFrame) -> DataFrame:
    """Tie higher neighbours to each node's lowest one, then each node and its lower neighbours to the lowest."""
    both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    higher = _lowest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
    down = higher.where("node <> other").distinct()
    lower = _lowest(down)
    return (
        lower.select(F.col("other").alias("node"), F.col("low").alias("other"))
        .union(lower.select("node", F.col("low").alias("other")))
        .where("node <> other")
        .distinct()
    )


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node with a link; the component is its smallest node.

    Links are rewritten in rounds until every node hangs on its component's
    smallest node. The number of rounds grows with the logarithm of the largest
    component's size, and each round's links are saved before the next reads
    them. NULL ends and links of a node with itself are ignored.
    """
    now = saved(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other"))
        .where(f"{left} IS NOT NULL AND {right} IS NOT NULL AND {left} <> {right}")
        .distinct(),
        "links",
    )
    state = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if tuple(found) == state:
            break
        state = tuple(found)
        if not found[0]:
            break
        now = saved(_round(now), "links")
    roots = now.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return now.select("node", F.col("other").alias("component")).union(roots)
