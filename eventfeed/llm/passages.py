"""Removes passages that repeat across a corpus, keeping where each occurs first.

1. Every window of 20 words has an anchor: the smallest hash of the short word
   runs inside it. Equal windows have equal anchors, and neighbouring windows mostly
   share theirs, so counting anchors tells cheaply where anything can repeat.
2. Only windows whose anchor recurs are hashed and counted. That confirms which
   windows recur and where each starts first.
3. Documents are dealt to shards. For each shard, the confirmed windows that matter
   there are compiled to an Aho-Corasick automaton over words, and the shard's
   documents are streamed through it to find every occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventfeed.llm.bloom import MAX_FILTER_BYTES, build_filter, filter_bytes, in_filter
from eventfeed.llm.words import map_batches, map_groups, scrambled, sequence_hashes, text_bytes, word_hashes
from eventfeed.streaming.workspace import checkpointed

#: Words in a window, and in the runs whose smallest hash is its anchor.
WINDOW, RUN = 20, 5
#: Words of a block, and the characters that spell a word's number in an automaton.
BLOCK, BASE = 10, 64
#: Text of a shard; its automaton can take some twenty times that in memory.
SHARD_BYTES = 4 << 20
#: Stands for a null key.
NO_KEY = -(1 << 63)
_word = re.compile(rb"[^\x20\x09-\x0D]+")


def _over_windows(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``WINDOW - RUN + 1`` consecutive values."""
    width, wanted = 1, WINDOW - RUN + 1
    if len(values) < wanted:
        return values[:0]
    while width < wanted:
        step = min(width, wanted - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def anchors(hashes: np.ndarray) -> np.ndarray:
    """The anchor of each window of a text, given its word hashes."""
    return _over_windows(sequence_hashes(hashes, RUN), np.minimum)


def anchor_places(hashes: np.ndarray) -> np.ndarray:
    """The anchors of a text, once for each place where a window finds its anchor."""
    runs = sequence_hashes(hashes, RUN)
    least = _over_windows(runs, np.minimum)
    if not len(least):
        return least
    edge = np.zeros(WINDOW - RUN, np.uint64)
    return runs[_over_windows(np.concatenate([edge, least, edge]), np.maximum) == runs]


def _pairs(values: np.ndarray) -> np.ndarray:
    return np.stack([values, scrambled(values)], axis=1)


def _recurring_anchors(docs: DataFrame) -> DataFrame:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        for b in batches:
            found = [anchor_places(word_hashes(t.split())) for t in text_bytes(b, "text")]
            if found:
                value, n = np.unique(np.concatenate(found), return_counts=True)
                yield {"anchor": value.view(np.int64), "n": n}

    counted = map_batches(docs.select("text"), task, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    return counted.filter("n > 1").select("anchor")


def _recurring_windows(docs: DataFrame) -> DataFrame:
    """``shard, doc_id, start, first``: one occurrence in each shard of each window that has an earlier one for some document there.

    ``first`` tells whether that occurrence is the first in the corpus.
    """
    spark = docs.sparkSession
    known = checkpointed(_recurring_anchors(docs))
    # A filter at its greatest size lets more windows pass by mistake; they are counted like the others and then dropped.
    size = min(MAX_FILTER_BYTES, filter_bytes(known.count()))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        for b in batches:
            pairs = _pairs(b.column("anchor").to_numpy().view(np.uint64)).view(np.int64)
            yield {"h1": pairs[:, 0], "h2": pairs[:, 1]}

    shared = spark.sparkContext.broadcast(build_filter(map_batches(known, keys, "h1 long, h2 long"), size))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        for b in batches:
            b = b.sort_by("doc_id")  # so that the first of equal windows in a batch is the earliest
            parts = []
            for doc, shard, text in zip(b.column("doc_id").to_numpy(), b.column("shard").to_numpy(), text_bytes(b, "text")):
                hashes = word_hashes(text.split())
                least = anchors(hashes)
                if not len(least):
                    continue
                begins = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
                recurs = np.repeat(in_filter(shared.value, _pairs(least[begins])), np.diff(np.append(begins, len(least))))
                at = np.flatnonzero(recurs)
                if len(at):
                    parts.append((sequence_hashes(hashes, WINDOW)[at], sequence_hashes(scrambled(hashes), WINDOW)[at], at,
                                  np.full(len(at), doc), np.full(len(at), shard)))
            if parts:
                h1, h2, start, doc, shard = map(np.concatenate, zip(*parts))
                _, one, n = np.unique(h1 ^ scrambled(shard.astype(np.uint64)), return_index=True, return_counts=True)
                yield {"h1": h1[one].view(np.int64), "h2": h2[one].view(np.int64), "shard": shard[one], "doc_id": doc[one],
                       "start": start[one], "n": n}

    found = map_batches(docs, task, "h1 long, h2 long, shard long, doc_id long, start long, n long")
    in_shard = found.repartition("h1").groupBy("h1", "h2", "shard").agg(F.min(F.struct("doc_id", "start")).alias("place"), F.sum("n").alias("n"))
    everywhere = Window.partitionBy("h1", "h2")
    placed = in_shard.withColumn("first", F.col("place") == F.min("place").over(everywhere))
    return placed.filter("NOT first OR n > 1").select("shard", "place.doc_id", "place.start", "first")


def _spelled(codes: np.ndarray, width: int) -> str:
    """Word numbers as ``width`` characters each, so that a node of an automaton has few branches.

    The first character of a word is never one of the others, and words without a
    number (0) use a character of their own.
    """
    digits = np.stack([codes // BASE**i % BASE + (1 + BASE * (i > 0)) for i in range(width)], axis=1)
    return np.where(codes[:, None] > 0, digits, 0).astype(np.uint8).tobytes().decode("latin-1")


def _stream_shard(table: pa.Table, keep_spacing: bool) -> Iterable[dict]:
    """Find and cut every later occurrence of the shard's windows in its documents.

    Windows that follow each other make a passage. The automaton holds the passage
    in blocks of ten words, one of which lies whole in each of its windows. Where a
    block occurs, the windows around it are looked up among the shard's.
    """
    ids = table.column("doc_id").to_numpy()
    is_doc = table.column("text").is_valid().to_numpy()
    docs = np.flatnonzero(is_doc)
    texts = table.column("text").cast(pa.binary()).take(pa.array(docs)).to_pylist()
    words = [t.split() for t in texts]
    row_of = {d: i for i, d in enumerate(ids[docs].tolist())}
    places = table.filter(pa.array(~is_doc))
    rows = np.array([row_of.get(d, -1) for d in places.column("doc_id").to_pylist()], np.int64)
    numbers: dict[bytes, int] = {}
    for row in np.unique(rows[rows >= 0]).tolist():
        for word in words[row]:
            numbers.setdefault(word, len(numbers) + 1)
    width = 1
    while BASE**width <= len(numbers):
        width += 1
    known = numbers.get
    codes = [np.array([known(w, 0) for w in each], np.int64) for each in words] if numbers else []
    spelled = [_spelled(c, width) for c in codes]
    start, first = (places.column(c).to_numpy(zero_copy_only=False) for c in ("start", "first"))
    windows: dict[str, tuple[int, int] | None] = {}
    automaton, size, row, at = ahocorasick.Automaton(ahocorasick.STORE_LENGTH), WINDOW * width, -1, 0
    for k in np.lexsort([start, rows]).tolist():
        if rows[k] < 0:
            continue
        if rows[k] != row or start[k] != at + 1:  # another passage
            row, begin = int(rows[k]), int(start[k])
        at = int(start[k])
        windows[spelled[row][at * width : at * width + size]] = (row, at) if first[k] else None
        block = at + (begin - at) % BLOCK
        automaton.add_word(spelled[row][block * width : (block + BLOCK) * width])
    automaton.make_automaton()
    for i, doc in enumerate(docs):
        mine, edges = words[i], np.zeros(len(words[i]) + 1, np.int64)
        near = np.zeros(len(mine) + 1, np.int64)
        for last, _ in automaton.iter(spelled[i]) if windows else ():
            block = (last + 1) // width - BLOCK
            near[max(0, block + BLOCK - WINDOW)] += 1
            near[block + 1] -= 1
        text = spelled[i] if windows else ""
        for at in np.flatnonzero(np.cumsum(near)[: max(0, len(mine) - WINDOW + 1)]).tolist():
            if windows.get(text[at * width : at * width + size], (i, at)) != (i, at):
                edges[at] += 1
                edges[at + WINDOW] -= 1
        removed = np.cumsum(edges[:-1]) > 0
        gone = int(removed.sum())
        kept = mine if not gone else [mine[k] for k in np.flatnonzero(~removed)]
        text = _cut(texts[i], removed) if keep_spacing else b" ".join(kept)
        yield {"doc_id": [ids[doc]], "n_words": [len(mine)], "n_removed": [gone], "kept": [text.decode("utf-8", "replace")]}


def _cut(text: bytes, removed: np.ndarray) -> bytes:
    """The text without its removed words and the white space after them."""
    if not removed.any():
        return text
    starts = [m.start() for m in _word.finditer(text)] + [len(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], removed, [False]]).astype(np.int8)))
    parts, at = [], 0
    for begin, end in edges.reshape(-1, 2).tolist():
        parts.append(text[at : starts[begin]])
        at = starts[end]
    return b"".join([*parts, text[at:]])


def remove_repeats(docs: DataFrame, keep_spacing: bool = False, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_words, n_removed, kept`` for every row of ``docs``.

    A word goes if it lies in a window of 20 words that also starts earlier: in a
    document with a smaller key, or before in the same one. ``kept`` holds the words
    that stay, joined by single spaces or, with ``keep_spacing``, as they stood.
    Null texts are empty; texts of fewer than 20 words stay whole. Rows that repeat
    a key and its text don't count as earlier than each other, and a null key is
    smaller than all others. Each text is one task's work, however long it is.
    """
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(1 + size // SHARD_BYTES)))
    windows = _recurring_windows(rows).select("shard", "doc_id", F.lit(None).cast("string").alias("text"), "start", "first")
    parts = rows.select("shard", "doc_id", "text", F.lit(None).cast("long").alias("start"), F.lit(None).cast("boolean").alias("first"))
    done = map_groups(parts.unionByName(windows), "shard", lambda t: _stream_shard(t, keep_spacing), "doc_id long, n_words long, n_removed long, kept string")
    return done.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_KEY))).withColumnRenamed("doc_id", key)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its word count, the words removed as repeats, and a digest of those kept."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
