"""From shared hash buckets to groups of bounded size in which all pairs are compared.

Items that share a bucket, directly or through others, form a cluster. Clusters
are cut into blocks, and each two blocks of a cluster meet in one task, so that
neither a task nor the output grows with the square of a cluster.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfeed.operators.components import connected_components
from eventfeed.streaming.workspace import checkpointed


def bucket_clusters(buckets: DataFrame) -> DataFrame:
    """``item, cluster`` for every item that shares a ``bucket`` with another (``bucket, item``, both long)."""
    hubs = buckets.groupBy("bucket").agg(F.min("item").alias("hub"), F.max("item").alias("last")).filter("hub < last")
    edges = buckets.join(hubs, "bucket").filter("item <> hub").select(F.col("item").alias("src"), F.col("hub").alias("dst"))
    return connected_components(edges.distinct()).select(F.col("node").alias("item"), F.col("component").alias("cluster"))


def block_pairs(clusters: DataFrame, block: int) -> DataFrame:
    """``item, pair, side`` for each meeting of two blocks of about ``block`` items of a cluster.

    ``side`` is 0 where a block meets itself; else the blocks have sides 1 and 2,
    and only items of different sides are to be compared.
    """
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    placed = clusters.join(blocks, "cluster").withColumn("own", F.pmod(F.xxhash64("item"), "blocks"))
    met = placed.select("item", "cluster", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    return met.select("item", F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other")).alias("pair"),
                      F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"))


def merged_classes(items: DataFrame, links: DataFrame) -> DataFrame:
    """``item, component`` for ``items`` (``item, first``): the smallest ``first`` among all items reached by ``links``."""
    joined = checkpointed(items.join(connected_components(links).withColumnRenamed("node", "item"), "item", "left")
                          .select("item", "first", F.coalesce("component", "item").alias("set")))
    return joined.join(joined.groupBy("set").agg(F.min("first").alias("component")), "set").select("item", "component")


def pairs_to_compare(side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows on either side of a meeting; both are all rows where a block meets itself."""
    return np.flatnonzero(side != 2), np.flatnonzero(side != 1)
