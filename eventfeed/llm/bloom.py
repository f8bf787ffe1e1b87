"""Bloom filters whose bits are found by Spark and sent to every task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventfeed.llm.words import map_batches, map_groups

#: Bits and hash functions per key; about one other key in 100 passes by mistake.
BITS_PER_KEY, HASHES = 10, 7
#: Largest filter that is sent to the executors; holds 200 million keys at that rate.
MAX_FILTER_BYTES = 256 << 20
CHUNK_BITS = 1 << 16


def _bits(hashes: np.ndarray, size: int, salt: int) -> np.ndarray:
    """The bit numbers of each key, given as two hashes."""
    turns = np.arange(1 + salt * HASHES, 1 + (salt + 1) * HASHES, dtype=np.uint64)
    mixed = hashes[:, :1] + turns * (hashes[:, 1:] | np.uint64(1))
    return (mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)


def hash_pairs(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column(c).to_numpy().view(np.uint64) for c in ("h1", "h2")], axis=1)


def filter_bytes(keys: int) -> int:
    return max(64, -(-keys * BITS_PER_KEY // 8))


def build_filter(keys: DataFrame, size: int, salt: int = 0) -> np.ndarray:
    """A filter of ``size`` bytes for the keys ``h1, h2``. Tasks put its pieces together; only these are gathered."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        for b in batches:
            bits = np.unique(_bits(hash_pairs(b), size * 8, salt)).astype(np.int64)
            yield {"chunk": bits // CHUNK_BITS, "bit": bits % CHUNK_BITS}

    def piece(table: pa.Table) -> Iterable[dict]:
        held = np.zeros(CHUNK_BITS, bool)
        held[table.column("bit").to_numpy()] = True
        yield {"chunk": [table.column("chunk")[0].as_py()], "bytes": [np.packbits(held, bitorder="little").tobytes()]}

    set_bits = map_batches(keys.select("h1", "h2"), task, "chunk long, bit long").distinct()
    result = np.zeros(-(-size * 8 // CHUNK_BITS) * CHUNK_BITS // 8, np.uint8)
    for row in map_groups(set_bits, "chunk", piece, "chunk long, bytes binary").collect():
        at = row.chunk * CHUNK_BITS // 8
        result[at : at + CHUNK_BITS // 8] = np.frombuffer(row.bytes, np.uint8)
    return result[:size]


def in_filter(known: np.ndarray, hashes: np.ndarray, salt: int = 0) -> np.ndarray:
    """Whether each key may be held: always true for those that are."""
    bits = _bits(hashes, len(known) * 8, salt)
    return ((known[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)
