"""Words of whole texts, their hashes, and groups of rows streamed through a task.

A word is a longest run of characters other than the ASCII white space characters
(space, tab, line feed, vertical tab, form feed, carriage return). On UTF-8 bytes
that is what ``bytes.split()`` cuts, so texts are read as bytes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Odd multiplier of the polynomial that joins word hashes to a hash of their sequence.
SEQUENCE_FACTOR = np.uint64(0x9E3779B97F4A7C15)
CACHED_WORDS = 150_000
#: Rows that a task works on at a time, which bounds what it holds of long texts.
ROWS_AT_ONCE = 2_000


class _WordHashes(dict):
    """Word -> 64-bit hash, equal in every process; emptied when it is full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hash_of = _WordHashes().__getitem__


def text_bytes(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The texts of a batch as UTF-8; null is an empty text."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def distinct_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of one of each group of equal rows, and how many there are; rows are told apart by a 64-bit hash."""
    key = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        key = scrambled(key + column.astype(np.uint64)) * SEQUENCE_FACTOR
    _, at, n = np.unique(key, return_index=True, return_counts=True)
    return at, n


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_hash_of, words), np.uint64, len(words))


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of each ``n`` consecutive items; empty if there are fewer."""
    if len(hashes) < n:
        return hashes[:0]
    done, value, block, width = 0, None, hashes, 1
    while True:  # the blocks double in width; those of the binary digits of n are joined
        if n & width:
            part = block[done:]
            value = part if value is None else value[: len(part)] * _power(width) + part
            done += width
        if done == n:
            return scrambled(value[: len(hashes) - n + 1])
        block = block[:-width] * _power(width) + block[width:]
        width *= 2


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(SEQUENCE_FACTOR), n, 1 << 64))


def scrambled(x: np.ndarray) -> np.ndarray:
    """``x`` with every bit depending on all others, so that any part of it can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


#: What a Python worker keeps for its next task, by the module that needs it.
_kept: dict[str, dict] = {}


def kept_for(module: str) -> dict:
    return _kept.setdefault(module, {})


def forget_others(module: str) -> None:
    """Drop what tasks of other modules have left in this worker."""
    for other in [m for m in _kept if m != module]:
        del _kept[other]


def give_memory_back() -> None:
    """Return freed memory to the system, as the worker lives on for other tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_batches(df: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]], schema: str) -> DataFrame:
    """``df`` through ``task``, which gets batches of some rows and yields a dict of columns for each piece of output."""
    names = [field.strip().split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_others(task.__module__)
        types = None
        parts = (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE))
        for columns in task(parts):
            types = types or _arrow_types(schema)
            yield pa.RecordBatch.from_arrays([pa.array(columns[n], type=t) for n, t in zip(names, types)], names=names)
        give_memory_back()

    return df.mapInArrow(run, schema)


def _arrow_types(schema: str) -> list[pa.DataType]:
    plain = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
             "binary": pa.binary(), "boolean": pa.bool_()}
    kinds = [field.strip().split()[1] for field in schema.split(", ")]
    return [pa.list_(plain[k[6:-1]]) if k.startswith("array<") else plain[k] for k in kinds]


def map_groups(df: DataFrame, key: str, task: Callable[[pa.Table], Iterable[dict]], schema: str) -> DataFrame:
    """Each group of rows with equal ``key`` (a long) through ``task``, one group in memory at a time.

    Groups are dealt by their key and sorted, then cut from the stream of batches,
    which costs little for millions of small groups. The caller keeps groups bounded.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            if held and held[0].column(key)[0].as_py() != keys[0]:
                yield from task(pa.Table.from_batches(held))
                held = []
            for start, end in zip(cuts, cuts[1:]):
                if start:
                    yield from task(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(start, end - start))
        if held:
            yield from task(pa.Table.from_batches(held))

    return map_batches(df.repartition(F.col(key)).sortWithinPartitions(key), lambda b: _joined(run(b)), schema)


def _joined(pieces: Iterable[dict], rows: int = 5_000) -> Iterator[dict]:
    """Small pieces of output put together, as each batch has a cost of its own."""
    held: dict[str, list] = {}
    for piece in pieces:
        for name, values in piece.items():
            held.setdefault(name, []).extend(values)
        if held and len(next(iter(held.values()))) >= rows:
            yield held
            held = {}
    if held:
        yield held
