"""Connected components of large graphs, in a number of rounds that grows with their logarithm.

Every round orders the nodes and lets each one join its least neighbour; the links are then
rewritten between the groups so formed, and links inside a group fall away. The order is
that of the nodes themselves and a random one in turn. The first finishes groups around
their least node at once; the second removes a fixed share of the nodes on average, whatever
the graph looks like, so that a chain of thousands takes about a dozen rounds. Each round's tables
are checkpointed, so lineage stays short and joins can split nodes with very many links.
All joins merge sorted sides: broadcasting links would gather them on Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a``, ``b``), named by its least node."""
    links = links.select("a", "b").where("a is not null and b is not null").distinct().checkpoint()
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    groups = nodes.withColumn("root", F.col("node")).checkpoint()
    links, turn = links.where("a <> b"), 0
    while not links.isEmpty():
        order = lambda c: F.xxhash64(F.lit(turn), c) if turn % 2 else F.col(c)
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min(F.struct(order("b").alias("order"), F.col("b").alias("node"))).alias("least"))
        joined = least.select(F.col("a").alias("root"), F.when(F.col("least.order") < order("a"), F.col("least.node"))
                              .otherwise(F.col("a")).alias("next")).checkpoint()
        side = lambda c: joined.select(F.col("root").alias(c), F.col("next").alias(f"next_{c}"))
        links = (links.join(side("a").hint("merge"), "a").join(side("b").hint("merge"), "b")
                 .select(F.col("next_a").alias("a"), F.col("next_b").alias("b"))
                 .where("a <> b").distinct().checkpoint())
        groups = (groups.join(joined.hint("merge"), "root", "left")
                  .select("node", F.coalesce("next", "root").alias("root")).checkpoint())
        turn += 1
    names = groups.groupBy("root").agg(F.min("node").alias("component")).checkpoint()
    return groups.join(names.hint("merge"), "root").select("node", "component")


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node, the component named by its least node.

    ``nodes`` has one column ``node``; ``links`` has ``node`` and ``key`` (two nodes
    with the same key are linked). Nodes without links are their own component.
    """
    least = links.groupBy("key").agg(F.min("node").alias("a")).checkpoint()
    groups = linked_groups(links.join(least.hint("merge"), "key").select("a", F.col("node").alias("b")))
    return nodes.select("node").distinct().join(groups.hint("merge"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
