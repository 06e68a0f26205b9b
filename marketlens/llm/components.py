"""Connected components of a link table, without gathering it anywhere.

Alternates two steps until nothing changes: every node's larger neighbours,
then its smaller ones, are linked to its smallest neighbour. Each step is a
grouped minimum (combined before its shuffle) and a join back, so a component
that holds a third of all nodes is never one task's group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import keep


def _to_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("least"))
    smallest = smallest.select("high", F.least("high", "least").alias("least"))
    larger = both.where("low > high").join(smallest, "high")
    return larger.select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    others = links.join(smallest, "high").where("low > least")
    moved = others.select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(smallest.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node with a link to another node.

    ``component`` is the smallest node reachable. Links with a NULL end and
    links of a node to itself say nothing and are ignored.
    """
    current = keep(
        links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .where(f"{left} <> {right}")
        .distinct(),
        "components",
    )
    state = None
    while True:
        summary = current.agg(
            F.count("*").alias("n"),
            F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("total"),
        ).first()
        if (summary.n, summary.total) == state or summary.n == 0:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        state = (summary.n, summary.total)
        current = keep(_to_smaller(_to_larger(current)), "components")
