"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

Documents are sets of word shingles. Bands of MinHash values make candidates.
Their signatures are then compared batch by batch, and a pair is given up as soon
as the posterior chance that it is similar enough falls below a small limit. The
pairs that remain are verified on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.llm.clusters import block_pairs, bucket_clusters, merged_classes, pairs_to_compare
from eventfeed.llm.words import map_batches, map_groups, scrambled, sequence_hashes, text_bytes, word_hashes
from eventfeed.streaming.workspace import checkpointed

WORDS, SIMILARITY = 5, 85  # words in a shingle, percent
#: A pair at the limit shares no band with a chance of 4 in 10 million.
BANDS, BAND_ROWS = 25, 5
#: Values compared at a time, and the chance of being similar below which a pair is given up.
BATCH, MISS = 25, 1e-7
BLOCK = 500

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 31, (BANDS * BAND_ROWS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, (BANDS * BAND_ROWS, 1), np.uint32)


def shingles(text: bytes, words: int = WORDS) -> np.ndarray:
    """The sorted hashes of the distinct shingles; a shorter text is one shingle, one without words has none."""
    found = word_hashes(text.lower().split())
    return np.unique(sequence_hashes(found, min(words, len(found)))) if len(found) else found


def signature(items: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each hash function."""
    part = (items >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(part), 4096):
        np.minimum(least, (part[i : i + 4096] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return least


def band_keys(values: np.ndarray) -> np.ndarray:
    """A bucket for each band of a signature."""
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in values.reshape(BANDS, BAND_ROWS).T:
        key = scrambled(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key


def least_matches(compared: int, similarity: float, miss: float = MISS) -> int:
    """The fewest equal values of ``compared`` that leave a pair a chance above ``miss`` of being similar enough.

    Before any value is compared, every similarity is held to be equally likely.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    for matches in range(compared + 1):
        log = matches * np.log(s) + (compared - matches) * np.log1p(-s)
        weight = np.exp(log - log.max())
        if weight[s >= similarity].sum() > miss * weight.sum():
            return matches
    return compared


def _similar(table: pa.Table, percent: int, limits: list[int]) -> Iterable[dict]:
    """Of one meeting of blocks: links that connect all documents which are similar directly or through others."""
    item = table.column("item").to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
    rows, columns = pairs_to_compare(table.column("side").to_numpy())
    sizes = np.array([len(s) for s in sets])
    values = np.array([signature(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sets = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(codes.max() + 1, bool)
    group = np.arange(len(item))
    within = len(rows) == len(item)
    for row in rows:
        others = columns[columns < row] if within else columns
        others = others[(group[others] != group[row]) & (100 * np.minimum(sizes[others], sizes[row]) >= percent * np.maximum(sizes[others], sizes[row]))]
        equal = np.zeros(len(others), np.int64)
        for number, limit in enumerate(limits):
            if not len(others):
                break
            at = slice(number * BATCH, (number + 1) * BATCH)
            equal += (values[others, at] == values[row, at]).sum(axis=1)
            others, equal = others[equal >= limit], equal[equal >= limit]
        if not len(others):
            continue
        marked[sets[row]] = True
        starts = np.concatenate([[0], np.cumsum(sizes[others])[:-1]])
        shared = np.add.reduceat(marked[np.concatenate([sets[o] for o in others])].astype(np.int64), starts)
        marked[sets[row]] = False
        similar = others[100 * shared >= percent * (sizes[others] + sizes[row] - shared)]
        if len(similar):
            group[np.isin(group, group[similar])] = group[row]
    first = np.full(len(item), np.iinfo(np.int64).max)
    np.minimum.at(first, group, item)
    linked = item != first[group]
    yield {"src": item[linked], "dst": first[group][linked]}


def _set_id(items: np.ndarray) -> int | None:
    return xxhash.xxh3_64_intdigest(items.tobytes()) - (1 << 63) if len(items) else None


def _sketches(docs: DataFrame) -> DataFrame:
    """Size, digest and band buckets of each document's set."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        for b in batches:
            sets = [shingles(t) for t in text_bytes(b, "text")]
            yield {"doc_id": b.column("doc_id"), "n_shingles": [len(s) for s in sets],
                   "item": [_set_id(s) for s in sets],
                   "buckets": [band_keys(signature(s)).view(np.int64) if len(s) else None for s in sets]}

    return map_batches(docs, task, "doc_id long, n_shingles long, item long, buckets array<long>")


def _shingle_sets(docs: DataFrame) -> DataFrame:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        for b in batches:
            for start in range(0, b.num_rows, 500):
                part = b.slice(start, 500)
                sets = [shingles(t) for t in text_bytes(part, "text")]
                yield {"item": [_set_id(s) for s in sets], "shingles": [s.tobytes() for s in sets]}

    return map_batches(docs, task, "item long, shingles binary")


def group_documents(docs: DataFrame, percent: int = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked if their sets of five-word shingles share at least
    ``percent`` of their union; a component is all that links reach, named by its
    smallest key, and the document of that key is kept. Null and empty texts have
    no shingles and link with nothing. Equal sets are compared as one, so groups of
    copies of any size cost no comparisons.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    sketches = checkpointed(_sketches(rows))
    classes = checkpointed(sketches.filter("item IS NOT NULL").groupBy("item").agg(
        F.min_by(F.struct("doc_id", "buckets"), "doc_id").alias("one")).select("item", F.col("one.doc_id").alias("first"), "one.buckets"))
    clusters = checkpointed(bucket_clusters(classes.select(F.explode("buckets").alias("bucket"), "item")))
    wanted = clusters.join(classes, "item").select(F.col("first").alias("doc_id"))
    sets = _shingle_sets(rows.join(wanted, "doc_id", "left_semi").select("text")).dropDuplicates(["item"])
    limits = [least_matches((i + 1) * BATCH, percent / 100) for i in range(BANDS * BAND_ROWS // BATCH)]
    links = map_groups(block_pairs(clusters, BLOCK).join(sets, "item"), "pair", lambda t: _similar(t, percent, limits), "src long, dst long")
    sets_of = merged_classes(classes.select("item", "first"), checkpointed(links))
    return sketches.join(sets_of, "item", "left").select(
        F.col("doc_id").alias(key), "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the size of its set and the near-duplicate component it belongs to."""
    return group_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
