"""Lines that many documents share, such as menus and notices, removed from all but one of them.

Lines are counted by a 128-bit hash. Those that more than one document holds get an
index: a minimal perfect hash gives each line a slot of its own in arrays of
fingerprints, counts and last holders, so no keys or pointers are stored. Documents
look their lines up there and are never joined with a table of lines.

The index is cut into shards, and documents send the hashes of their lines to
them. Lines in a fixed share of all documents are looked up before that, in one
more shard that every task holds: there are few of them at any size of the corpus,
and the other lines are too rare to burden one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.llm.infill import characters
from eventfeed.llm.words import map_batches, map_groups, scrambled, text_bytes
from eventfeed.streaming.workspace import checkpointed

LEAST_DOCUMENTS, LEAST_CHARACTERS = 3, 20
#: The share of all documents from which on a line is common. At most (lines in a document) / share lines are.
COMMON_SHARE = 1e-4
#: Lines in a shard, and documents that look up lines in one copy of a shard.
SHARD_LINES, SHARD_DOCUMENTS = 1 << 14, 2_500
NO_ID = np.iinfo(np.int64).min


class PerfectHash(NamedTuple):
    """A slot from 0 to n - 1 for each of n keys, in some three bits a key.

    Each key sets a bit at its hash. Keys that meet at one bit leave it unset and try
    the next level of bits. The slot is the number of bits set before the key's own.
    """

    bits: np.ndarray
    levels: np.ndarray

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return scrambled(keys[:, 0] ^ scrambled(keys[:, 1] + np.uint64(level))) % np.uint64(size)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """For distinct ``keys``, rows of two 64-bit numbers."""
        parts, levels = [], [0]
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            places = cls._places(keys, len(parts), size)
            alone = np.bincount(places, minlength=size) == 1
            parts.append(np.packbits(alone, bitorder="little").view(np.uint64))
            levels.append(levels[-1] + size)
            keys = keys[~alone[places]]
        return cls(np.concatenate(parts) if parts else np.zeros(0, np.uint64), np.array(levels))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1; keys that it was not built for may get any slot."""
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)])
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (start, end) in enumerate(zip(self.levels, self.levels[1:])):
            place = self._places(keys[left], level, end - start) + np.uint64(start)
            word, bit = self.bits[place >> np.uint64(6)], place & np.uint64(63)
            is_set = (word >> bit & np.uint64(1)).astype(bool)
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[is_set]] = (before[place >> np.uint64(6)] + lower)[is_set]
            left = left[~is_set]
        return found


def _keys_of(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines.column(c).to_numpy().view(np.uint64) for c in ("one", "two")])


class LineIndex(NamedTuple):
    """For each line, by slot: a fingerprint, the number of documents with it, and the largest id among them."""

    hash: PerfectHash
    prints: np.ndarray
    counts: np.ndarray
    last: np.ndarray

    @classmethod
    def build(cls, lines: pa.Table) -> LineIndex:
        keys = _keys_of(lines)
        hash_ = PerfectHash.build(keys)
        order = np.argsort(hash_.slots(keys))
        return cls(hash_, keys[order, 1], lines.column("n").to_numpy()[order], lines.column("last").to_numpy()[order])

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key how many documents hold it, 0 if it is not in the index, and the last of them."""
        if not len(self.prints):
            return np.zeros(len(keys), np.int64), np.full(len(keys), NO_ID)
        slots = self.hash.slots(keys)
        known = (slots >= 0) & (self.prints[slots] == keys[:, 1])
        return np.where(known, self.counts[slots], 0), self.last[slots]


def line_keys(text: bytes, least: int) -> Iterator[tuple[int, bytes]]:
    """The number and hash of each line of at least ``least`` characters, in lower case and without white space around it."""
    for number, line in enumerate(text.split(b"\n")):
        if len(line) >= least:
            key = line.strip().lower()
            if characters(key) >= least:
                yield number, xxhash.xxh3_128_digest(key)


def _as_numbers(keys: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)


def count_lines(docs: DataFrame, least: int = LEAST_CHARACTERS) -> DataFrame:
    """``one, two, n, last``: the hash of each line that several rows hold, their number and their largest id."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        for batch in batches:
            held: dict[bytes, tuple[int, int]] = {}
            for doc, text in zip(batch.column("id").to_pylist(), text_bytes(batch, "text")):
                for key in {key for _, key in line_keys(text, least)}:
                    n, last = held.get(key, (0, NO_ID))
                    held[key] = n + 1, max(last, doc)
            keys = _as_numbers(held).view(np.int64)
            counts = np.array([*held.values()], np.int64).reshape(-1, 2)
            yield {"one": keys[:, 0], "two": keys[:, 1], "n": counts[:, 0], "last": counts[:, 1]}

    lines = map_batches(docs.select("id", "text"), task, "one long, two long, n long, last long")
    return lines.groupBy("one", "two").agg(F.sum("n").alias("n"), F.max("last").alias("last")).filter("n > 1")


def _shards(lines: DataFrame, shards: int, copies: int) -> DataFrame:
    """The index of ``lines`` in ``shards`` parts, one a row, each ``copies`` times under a group of its own."""
    def task(part: pa.Table) -> Iterable[dict]:
        index = LineIndex.build(part)
        yield {"shard": [part.column("shard")[0].as_py()], "bits": [index.hash.bits.tobytes()], "levels": [index.hash.levels],
               "prints": [index.prints.tobytes()], "counts": [index.counts.tobytes()], "last": [index.last.tobytes()]}

    dealt = lines.withColumn("shard", F.pmod("one", F.lit(shards)))
    built = map_groups(dealt, "shard", task, "shard long, bits binary, levels array<long>, prints binary, counts binary, last binary")
    copy = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
    return built.withColumn("copy", copy).withColumn("group", F.col("shard") * copies + F.col("copy")).drop("shard", "copy")


def _read_shard(shards: pa.Table) -> LineIndex | None:
    if not shards.num_rows:
        return None
    row = shards.to_pylist()[0]
    numbers = lambda name, kind=np.int64: np.frombuffer(row[name], kind)
    return LineIndex(PerfectHash(numbers("bits", np.uint64), np.array(row["levels"])), numbers("prints", np.uint64), numbers("counts"), numbers("last"))


def dropped_lines(docs: DataFrame, lines: DataFrame, least_documents: int, least: int) -> DataFrame:
    """``id, text_hash, dropped``: the numbers of the lines that documents lose; those that lose none may be missing."""
    spark, n_docs = docs.sparkSession, docs.count()
    is_common = F.col("n") >= COMMON_SHARE * n_docs
    shared = spark.sparkContext.broadcast(LineIndex.build(lines.filter(is_common).toArrow()))
    rare = lines.filter(~is_common)
    shards = rare.count() // SHARD_LINES + 1
    copies = n_docs // (SHARD_DOCUMENTS * shards) + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        for batch in batches:
            found = [(row, number, key) for row, text in enumerate(text_bytes(batch, "text")) for number, key in line_keys(text, least)]
            if not found:
                continue
            row, number, keys = zip(*found)
            row, number, keys = np.array(row), np.array(number), _as_numbers(keys)
            doc, text_hash = (batch.column(c).to_numpy()[row] for c in ("id", "text_hash"))
            n, last = shared.value.look_up(keys)
            dropped = (n >= least_documents) & (last != doc)
            one, two = keys.view(np.int64).T
            columns = {"id": doc, "text_hash": text_hash, "number": number, "one": one, "two": two, "dropped": dropped,
                       "group": one % shards * copies + text_hash % copies}
            yield {name: values[dropped | (n == 0)] for name, values in columns.items()}

    def answer(sent: pa.Table, shard: pa.Table) -> pa.Table:
        index, dropped = _read_shard(shard), sent.column("dropped").to_numpy()
        if index:
            n, last = index.look_up(_keys_of(sent))
            dropped = dropped | (n >= least_documents) & (last != sent.column("id").to_numpy())
        return sent.select(["id", "text_hash", "number"]).filter(pa.array(dropped))

    sent = map_batches(docs, send, "id long, text_hash long, number int, one long, two long, dropped boolean, group long")
    found = sent.groupBy("group").cogroup(_shards(rare, shards, copies).groupBy("group")).applyInArrow(answer, "id long, text_hash long, number int")
    return found.groupBy("id", "text_hash").agg(F.collect_list("number").alias("dropped"))


def remove_shared_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least: int = LEAST_CHARACTERS) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept`` for every row of ``docs`` (``doc_id, text``).

    Lines count as equal in any case of the letters A to Z and with any white space
    around them. A line of at least ``least`` characters that at least
    ``least_documents`` rows hold stays only in the row with the largest ``doc_id``,
    there as often as it occurs. ``kept`` has the other lines, unchanged.

    A null or empty text is one empty line. Rows that share an id are counted one by
    one and treated alike, and a null id is smaller than all others. Other columns are
    left out. An empty table gives an empty table.
    """
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    lines = checkpointed(count_lines(rows, least))
    found = dropped_lines(rows.drop("doc_id"), lines, least_documents, least)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        for batch in batches:
            n_lines, n_dropped, kept = [], [], []
            for text, dropped in zip(text_bytes(batch, "text"), batch.column("dropped").to_pylist()):
                gone, parts = set(dropped or ()), text.split(b"\n")
                n_lines.append(len(parts))
                n_dropped.append(len(gone))
                kept.append(b"\n".join([p for i, p in enumerate(parts) if i not in gone]) if gone else text)
            yield {"doc_id": batch.column("doc_id"), "n_lines": n_lines, "n_dropped": n_dropped, "kept": kept}

    joined = rows.join(found, ["id", "text_hash"], "left").select("doc_id", "text", "dropped")
    return map_batches(joined, task, "doc_id long, n_lines long, n_dropped long, kept binary").withColumn("kept", F.col("kept").cast("string"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that it shares with many others, as counts and a digest."""
    cleaned = remove_shared_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
