"""Connected components of a graph whose edges stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.llm.tables import stage


def _stars(directed: DataFrame) -> DataFrame:
    """Each node's smallest neighbour (or itself) beside every neighbour."""
    centres = directed.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return directed.join(centres, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (_stars(both).where("v > u and v > m")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    linked = _stars(edges)
    return (linked.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(linked.select("u", F.col("m").alias("v")))
            .distinct())


def components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has an edge.

    ``edges`` has two long columns ``u`` and ``v``; loops and nulls are ignored.
    Returns ``node`` and ``root``; a root is listed with itself. Alternating
    large and small stars ends after about log(nodes) rounds. Each round is
    written out, and only a row count and a checksum reach the driver.
    """
    current = stage(edges.where("u <> v")
                    .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                    .distinct(), "edges")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        current = stage(_small_star(_large_star(current)), "stars")
    return (current.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .unionByName(current.select(F.col("v").alias("node"), F.col("v").alias("root")))
            .distinct())
