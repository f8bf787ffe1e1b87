"""Connected components of an edge table by repeated random contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfeed.streaming.workspace import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for an undirected edge list ``src, dst`` of any length.

    The component is the smallest node in it; nodes appear only through an edge
    (``src = dst`` is allowed and adds a lone node). Edges with a null end are
    ignored.

    Each round replaces every node by one of its neighbours (or itself): the
    smallest in the first round, which settles stars around a smallest node at
    once, then the smallest by a hash that changes with the round. That removes
    about a third of the nodes whatever the shape of the graph, so the number of
    rounds grows with the logarithm of the longest chain. Rounds go on until no
    edge is left. Every round's tables are stored, so that joins are planned by their
    real sizes; they are between plain tables on the node, so adaptive execution
    can split the edges of a hub.
    """
    ends = edges.select("src", "dst").filter("src IS NOT NULL AND dst IS NOT NULL")
    left = stored(ends.unionByName(ends.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    steps = []
    while not steps or not left.isEmpty():
        turn = len(steps)
        order = F.lit(0) if turn == 0 else F.xxhash64("dst", F.lit(turn))
        own = F.lit(0) if turn == 0 else F.xxhash64("src", F.lit(turn))
        nearest = left.groupBy("src").agg(F.min(F.struct(order.alias("h"), F.col("dst").alias("n"))).alias("best"))
        chosen = stored(nearest.select(
            F.col("src").alias("node"), F.least("best", F.struct(own.alias("h"), F.col("src").alias("n")))["n"].alias("to")))
        steps.append(chosen)
        at_src = chosen.select(F.col("node").alias("src"), F.col("to").alias("new_src"))
        at_dst = chosen.select(F.col("node").alias("dst"), F.col("to").alias("new_dst"))
        left = stored(
            left.filter("src < dst").join(at_src, "src").join(at_dst, "dst").filter("new_src <> new_dst")
            .select(F.least("new_src", "new_dst").alias("src"), F.greatest("new_src", "new_dst").alias("dst")).distinct()
            .select(F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("e"))
            .select("e.src", "e.dst"))
    label = steps.pop()
    while steps:
        after = label.select(F.col("node").alias("to"), F.col("to").alias("final"))
        label = steps.pop().join(after, "to", "left").select("node", F.coalesce("final", "to").alias("to"))
        if len(steps) % 4 == 3:
            label = stored(label)
    smallest = label.groupBy("to").agg(F.min("node").alias("component"))
    return label.join(smallest, "to").select("node", "component")
