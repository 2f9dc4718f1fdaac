"""Connected components of a graph that only Spark ever holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from condoflow.session import settle


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in links ``a``, ``b``.

    Each round moves every node to the smallest node beside it and shrinks the graph
    to the nodes moved to, until no link is left.  A node with very many links costs
    one partial minimum per task.
    """
    links = settle(links.select("a", "b").filter("a <> b"), "links")
    moves = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        move = settle(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "moves")
        moves.append(move)
        first = move.select("a", F.col("to").alias("from_a"))
        second = move.select(F.col("a").alias("b"), F.col("to").alias("from_b"))
        moved = links.join(first, "a").join(second, "b").select(F.col("from_a").alias("a"), F.col("from_b").alias("b"))
        links = settle(moved.filter("a <> b").distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = moves[-1].select("a", "to")
    for move in reversed(moves[:-1]):
        onward = labels.select(F.col("a").alias("to"), F.col("to").alias("end"))
        labels = move.join(onward, "to", "left").select("a", F.coalesce("end", "to").alias("to"))
    return labels.select(F.col("a").alias("node"), F.col("to").alias("component"))
