"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citaflow.llm.storage import store


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Smallest reachable node of every linked node, as (``node``, ``root``).

    ``links`` holds long columns ``a`` and ``b`` in any order.  Alternating
    large-star and small-star steps pull every node towards the smallest
    one; a step only groups and joins the link table, so no component is
    ever gathered in one place.  Nodes without links are absent.
    """
    pairs = store(_oriented(links), folder, "links-0")
    state = _fingerprint(pairs)
    step = 0
    while True:
        step += 1
        pairs = store(_small_star(_large_star(pairs)), folder, f"links-{step}")
        now = _fingerprint(pairs)
        if now == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def _oriented(links: DataFrame) -> DataFrame:
    return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where("a <> b").distinct())


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = pairs.union(pairs.select("b", "a")).toDF("a", "b")
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = pairs.groupBy("a").agg(F.min("b").alias("low"))
    moved = pairs.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
    return moved.union(lowest.select("a", F.col("low").alias("b"))).distinct()


def _fingerprint(pairs: DataFrame) -> tuple:
    row = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
