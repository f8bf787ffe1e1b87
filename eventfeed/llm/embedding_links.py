"""Near-duplicate vectors by Euclidean locality-sensitive hashing.

Each table projects unit vectors on a few random Gaussian directions and cuts the
projections into steps of equal width. Vectors that fall into the same steps in
some table are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.llm.clusters import block_pairs, bucket_clusters, merged_classes, pairs_to_compare
from eventfeed.llm.words import map_batches, map_groups
from eventfeed.streaming.workspace import checkpointed

COSINE = 0.98
#: The chance that two vectors just at the limit share no bucket, and the unrelated vectors that each may meet by chance.
MISS, CHANCE_MEETINGS = 1e-3, 0.1
#: The width of a step, in distances of two vectors at the limit.
STEP = 4.0
BLOCK = 1_000
SEED = 20


class Tables(NamedTuple):
    count: int
    directions: int
    width: float


def same_step(distance: float, width: float) -> float:
    """The chance that two points at a distance fall into the same step of a random projection."""
    r = width / distance
    inside = math.erf(r / math.sqrt(2))
    return inside - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def plan_tables(vectors: int, cosine: float = COSINE) -> Tables:
    """As many directions as keep unrelated (orthogonal) vectors apart, and as many tables as then find the related ones."""
    near = math.sqrt(2 - 2 * cosine)
    width = STEP * near
    hit, stray = same_step(near, width), same_step(math.sqrt(2), width)
    directions = 1
    while True:
        count = math.ceil(math.log(MISS) / math.log1p(-(hit**directions)))
        if vectors * count * stray**directions <= CHANCE_MEETINGS:
            return Tables(count, directions, width)
        directions += 1


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _buckets(classes: DataFrame, plan: Tables) -> DataFrame:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        for b in batches:
            sizes = b.column("size").to_numpy()
            for size in np.unique(sizes):
                part = b.filter(pa.array(sizes == size))
                random = np.random.default_rng([SEED, size])
                lines = random.standard_normal((size, plan.count * plan.directions))
                shifts = random.uniform(0, plan.width, plan.count * plan.directions)
                steps = np.floor((unit_vectors(part.column("vector")) @ lines + shifts) / plan.width).astype(np.int64).view(np.uint64)
                key = np.full((len(part), plan.count), part.column("label_hash").to_numpy().view(np.uint64)[:, None])
                key = key + np.arange(plan.count, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
                for i in range(plan.directions):
                    key = (key ^ steps[:, i :: plan.directions]) * np.uint64(0x9E3779B97F4A7C15)
                    key ^= key >> np.uint64(29)
                yield {"bucket": key.ravel().view(np.int64), "item": np.repeat(part.column("item").to_numpy(), plan.count)}

    return map_batches(classes.select("item", "size", "label_hash", "vector"), task, "bucket long, item long")


def _linked(table: pa.Table, cosine: float) -> Iterable[dict]:
    """Of one meeting of blocks: for each vector the copies it is linked to, and one link that holds its set together."""
    item, copies = table.column("item").to_numpy(), table.column("copies").to_numpy()
    rows, columns = pairs_to_compare(table.column("side").to_numpy())
    units = unit_vectors(table.column("vector"))
    close = units[rows] @ units[columns].T >= cosine
    close[item[rows][:, None] == item[columns]] = False
    links = np.zeros(len(item), np.int64)
    links[rows] = close @ copies[columns]
    if len(rows) < len(item):
        links[columns] = close.T @ copies[rows]
    least, before = item.copy(), None
    while before is None or (before != least).any():
        before = least.copy()
        none = np.iinfo(np.int64).max
        least[rows] = np.minimum(least[rows], np.where(close, least[columns], none).min(axis=1, initial=none))
        least[columns] = np.minimum(least[columns], np.where(close, least[rows][:, None], none).min(axis=0, initial=none))
    some = links > 0
    yield {"item": item[some], "links": links[some], "to": least[some]}


def link_vectors(vectors: DataFrame, cosine: float = COSINE, key: str = "vec_id", vector: str = "embedding",
                 label: str = "label") -> DataFrame:
    """``key, n_links, component_id, kept`` for every row; a link joins vectors of one label with at least that cosine.

    Links count other rows, copies included. A component is named by its smallest
    key, and that row is kept. Rows with a null label, and vectors that are null,
    empty, zero or hold a null or non-finite number, link with nothing. Copies of
    a vector are compared as one. Vectors of different lengths don't link.
    """
    rows = checkpointed(vectors.select(F.col(key).alias("row_key"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector")))
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("label").isNotNull() & F.coalesce(F.forall("vector", number) & F.exists("vector", lambda x: x != 0), F.lit(False))
    keyed = rows.withColumn("item", F.when(usable, F.xxhash64("label", F.transform("vector", lambda x: x + 0.0))))
    classes = checkpointed(keyed.filter("item IS NOT NULL").groupBy("item").agg(
        F.min("row_key").alias("first"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector"),
        F.xxhash64(F.any_value("label")).alias("label_hash")).withColumn("size", F.size("vector")))
    most = classes.groupBy("label_hash", "size").count().agg(F.max("count")).first()[0] or 1
    clusters = checkpointed(bucket_clusters(_buckets(classes, plan_tables(most, cosine))))
    meetings = block_pairs(clusters, BLOCK).join(classes.select("item", "copies", "vector"), "item")
    links = checkpointed(map_groups(meetings, "pair", lambda table: _linked(table, cosine), "item long, links long, to long"))
    counts = links.groupBy("item").agg(F.sum("links").alias("links"))
    sets = merged_classes(classes.select("item", "first"), links.select(F.col("item").alias("src"), F.col("to").alias("dst")))
    known = classes.select("item", "copies").join(sets, "item").join(counts, "item", "left")
    return keyed.select("row_key", "item").join(known, "item", "left").select(
        F.col("row_key").alias(key), (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("component", "row_key").alias("component_id"), F.coalesce(F.col("component") == F.col("row_key"), F.lit(True)).alias("kept"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector of ``embeddings`` with its number of near-duplicates and its component."""
    return link_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
