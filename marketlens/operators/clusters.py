"""Peer groups of symbols with similar return, volatility and drawdown."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import cut_lineage

TRAITS = ["mean_return", "volatility", "worst_drawdown_pct"]


def symbol_traits(returns: DataFrame) -> DataFrame:
    """Per symbol: mean and deviation of its log returns, and its deepest drawdown."""
    return returns.groupBy("symbol").agg(
        F.avg("log_return").alias("mean_return"),
        F.coalesce(F.stddev_pop("log_return"), F.lit(0.0)).alias("volatility"),
        F.min("max_drawdown_pct").alias("worst_drawdown_pct"),
    )


def scaled_points(traits: DataFrame) -> DataFrame:
    """Add ``point``: the traits with mean 0 and deviation 1 over all symbols, 0 where constant."""
    spread = traits.agg(*[F.struct(F.avg(c), F.stddev_pop(c), F.min(c) == F.max(c)).alias(c) for c in TRAITS]).first()
    scaled = []
    for trait in TRAITS:
        mean, deviation, constant = spread[trait]
        fixed = constant or not deviation
        scaled.append(F.lit(0.0) if fixed else F.coalesce((F.col(trait) - mean) / deviation, F.lit(0.0)))
    return traits.withColumn("point", F.array(*scaled))


def _distance(center: np.ndarray) -> Column:
    """Squared distance of ``point`` from ``center``."""
    return sum(((F.get("point", F.lit(n)) - float(x)) ** 2 for n, x in enumerate(center)), F.lit(0.0))


def _nearest(centers: np.ndarray) -> Column:
    """``(distance, group)`` of the center nearest to ``point``; equal points get equal answers."""
    return F.array_min(F.array(*[
        F.struct(_distance(center).alias("distance"), F.lit(n).alias("group")) for n, center in enumerate(centers, 1)
    ]))


def asset_clusters(returns: DataFrame, groups: int = 5, seed: int = 7, most_rounds: int = 200) -> DataFrame:
    """One row per symbol with its traits and ``peer_group``, numbered from 1.

    A first clustering is refined until no group's mean moves, so every symbol is
    nearest to the mean of its own group. A group that loses all its symbols starts
    again at the symbol farthest from its group's mean. There are ``groups`` groups,
    or one per distinct point if those are fewer. Each round sums up the groups
    where the points lie; the driver sees one row per group.
    """
    points = cut_lineage(scaled_points(symbol_traits(returns)))
    distinct = points.select("point").distinct().limit(groups).collect()
    if not distinct:
        return points.select("symbol", *TRAITS, F.lit(1).alias("peer_group"))
    if len(distinct) < groups:
        centers = np.array([row.point for row in distinct]).reshape(len(distinct), len(TRAITS))
    else:
        vectors = points.select(array_to_vector("point").alias("features"))
        centers = np.array(KMeans(k=groups, seed=seed).fit(vectors).clusterCenters())
    for _ in range(most_rounds):
        found = points.withColumn("_near", _nearest(centers)).groupBy("_near.group").agg(
            *[F.avg(F.get("point", F.lit(n))).alias(f"x{n}") for n in range(len(TRAITS))],
            F.max(F.struct("_near.distance", "point")).alias("far"),
        ).collect()
        moved = np.array([[row[f"x{n}"] for n in range(len(TRAITS))] for row in sorted(found, key=lambda row: row.group)])
        if len(moved) < min(groups, len(distinct)):
            # the farthest points of different groups differ from each other and from their means
            farthest = sorted((row.far for row in found), reverse=True)
            moved = np.array([*moved, *[far.point for far in farthest]])[:min(groups, len(distinct))]
        elif np.allclose(moved, centers, rtol=0, atol=1e-9):
            break
        centers = moved
    return points.select("symbol", *TRAITS, _nearest(centers)["group"].cast("int").alias("peer_group"))
