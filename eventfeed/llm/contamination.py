"""Benchmark passages inside documents, found despite small edits.

Texts are compared by their letters and digits in lower case, so spacing, line
breaks and punctuation don't matter. A passage of ``L`` characters with at most
``k`` edits shares at least ``L + 1 - q - k * q`` of its q-grams with the place
where it occurs, and those lie within ``k`` diagonals of each other (a diagonal
is the position in the document minus that in the passage). So shared q-grams are
counted in overlapping bands of diagonals, and only regions that reach the bound
are aligned. Short passages must occur unchanged and as whole words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.llm.words import map_batches, sequence_hashes

Q = 8
#: The share of a passage's characters that may be inserted, deleted or changed.
EDIT_SHARE = 0.1
#: Passages with fewer letters and digits are found only unchanged and as whole words, as ordinary text holds them by chance.
LEAST_CHARACTERS = 30
#: The characters of all passages that are searched for in one scan; more take more scans.
BLOCK_CHARACTERS = 20_000_000
#: Regions that are aligned together.
ALIGNED_AT_ONCE = 128
#: Size of the table that says whether a q-gram can be one of a passage.
SLOT_BITS = 22

#: Blocks of scripts that put no spaces between words, so that a word can begin and end at any of their characters.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))

_units = np.arange(1 << 16)
_LOWER = np.array([ord(chr(c).lower()) if len(chr(c).lower()) == 1 else c for c in _units], np.uint32)
_COUNTS = np.array([chr(c).isalnum() for c in _units[:-1]] + [True])  # all beyond the table count as well


def letters(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The letters and digits of a text in lower case, and the position of each in the text."""
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    at = np.flatnonzero(_COUNTS.take(points, mode="clip"))
    kept = points[at]
    return np.where(kept > 0xFFFF, kept, _LOWER.take(kept, mode="clip")), at


def q_grams(points: np.ndarray) -> np.ndarray:
    """A hash of each ``Q`` (a power of two) consecutive characters; its upper bits depend on all of them."""
    code, width = points.astype(np.uint64), 1
    while width < Q:
        code = code[:-width] * np.uint64(pow(0x9E3779B97F4A7C15, width, 1 << 64)) + code[width:]
        width *= 2
    code *= np.uint64(0xD6E8FEB86659FD93)
    return code


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def edit_budget(length: int) -> int:
    """The edits allowed in a passage: its share, or as many as leave the bound on shared q-grams at 3 or more."""
    return max(0, min(int(EDIT_SHARE * length), (length - Q - 2) // Q))


class Passages(NamedTuple):
    """A block of passages with an index of their q-grams."""

    ids: list[int]
    texts: list[np.ndarray]
    maybe: np.ndarray
    grams: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    budgets: np.ndarray
    least: np.ndarray
    short: dict[int, dict[int, list[tuple[int, np.ndarray]]]]  # by length and hash


def index_passages(rows: list[tuple[int, str]]) -> Passages:
    read = [(i, letters(t)[0]) for i, t in rows]
    kept = [(i, p) for i, p in read if len(p) >= LEAST_CHARACTERS]
    short: dict[int, dict[int, list[tuple[int, np.ndarray]]]] = {}
    for i, p in read:
        if 0 < len(p) < LEAST_CHARACTERS:
            short.setdefault(len(p), {}).setdefault(int(sequence_hashes(p.astype(np.uint64), len(p))[0]), []).append((i, p))
    grams = [q_grams(p) for _, p in kept]
    flat = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
    order = np.argsort(flat, kind="stable")
    maybe = np.zeros(1 << SLOT_BITS, bool)
    maybe[_slots(flat)] = True
    owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    place = np.concatenate([np.arange(len(g)) for g in grams]) if grams else owner
    sizes = np.array([len(p) for _, p in kept], int)
    budgets = np.array([edit_budget(n) for n in sizes], int)
    return Passages([i for i, _ in kept], [p for _, p in kept], maybe, flat[order], owner[order], place[order],
                    budgets, sizes + 1 - Q - budgets * Q, short)


def candidate_regions(points: np.ndarray, known: Passages) -> list[tuple[int, int]]:
    """``(passage, diagonal)`` for each band of diagonals that shares enough q-grams with a passage."""
    grams = q_grams(points)
    at = np.flatnonzero(known.maybe[_slots(grams)])
    first, last = (np.searchsorted(known.grams, grams[at], side) for side in ("left", "right"))
    times = last - first
    if not times.any():
        return []
    index = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
    owner = known.owner[index]
    enough = np.bincount(owner, minlength=len(known.texts))[owner] >= known.least[owner]
    index, owner = index[enough], owner[enough]
    place = known.place[index]
    diagonal = np.repeat(at, times)[enough] - place
    width = 2 * known.budgets[owner] + 1
    found = []
    for shift in (0, 1):  # bands are twice as wide as a region and overlap by half, so one holds it whole
        band = (diagonal + shift * width) // (2 * width)
        key = owner << 40 | band + (1 << 32)
        keys, first, shared = np.unique(key, return_index=True, return_counts=True)
        for i in np.flatnonzero(shared >= known.least[owner[first]]):
            at_key = first[i]
            if len(np.unique(place[key == keys[i]])) >= known.least[owner[at_key]]:  # one q-gram may occur again and again
                found.append((int(owner[at_key]), int((2 * band[at_key] + 1 - shift) * width[at_key])))
    return found


def short_occurrences(points: np.ndarray, at: np.ndarray, known: Passages) -> Iterator[tuple[int, int, int, int, int]]:
    """``(passage id, start, end, 0, length)`` of the short passages in a text, between ends of words."""
    if not known.short or not len(points):
        return
    free = np.any([(points >= low) & (points <= high) for low, high in UNSPACED], axis=0)
    cut = np.concatenate([[True], (np.diff(at) > 1) | free[1:] | free[:-1], [True]])  # whether a word can begin at each character
    for length, passages in known.short.items():
        hashes = sequence_hashes(points.astype(np.uint64), length)
        starts = np.flatnonzero(cut[: len(hashes)] & cut[length : length + len(hashes)])
        for first in starts[np.isin(hashes[starts], np.array(list(passages), np.uint64))]:
            for i, passage in passages[int(hashes[first])]:
                if np.array_equal(points[first : first + length], passage):
                    yield i, int(at[first]), int(at[first + length - 1]) + 1, 0, length


def align(passages: list[np.ndarray], regions: list[np.ndarray]) -> list[tuple[int, int, int]]:
    """For each passage, the fewest edits that make it a part of its region, and where that part starts and ends.

    A region begins ``reach`` characters before the diagonal and ends as many after
    it, so that only alignments in that band are tried; what comes before and after
    the part costs nothing. All pairs advance together, one character of their passages at a time.
    """
    lengths = np.array([len(p) for p in passages])
    band = max(len(r) - len(p) for p, r in zip(passages, regions)) + 1
    wanted = np.zeros((len(passages), lengths.max()), np.uint32)
    held = np.zeros((len(passages), lengths.max() + band), np.uint32)
    for row, (passage, region) in enumerate(zip(passages, regions)):
        wanted[row, : len(passage)] = passage
        held[row, : len(region)] = region
    steps = np.arange(band, dtype=np.int32)
    cost = np.zeros((len(passages), band), np.int32)
    start = np.tile(steps, (len(passages), 1))
    result: list[tuple[int, int, int]] = [(0, 0, 0)] * len(passages)
    for i in range(lengths.max()):
        change = cost + (held[:, i : i + band] != wanted[:, i : i + 1])
        best, came = change, start.copy()
        shorter = cost[:, 1:] + 1 < change[:, :-1]  # the document lacks this character
        best[:, :-1][shorter] = cost[:, 1:][shorter] + 1
        came[:, :-1][shorter] = start[:, 1:][shorter]
        slope = best - steps
        lead = np.minimum.accumulate(slope, axis=1)  # characters of the document that the passage lacks
        source = np.maximum.accumulate(np.where(slope == lead, steps, 0), axis=1)
        cost, start = lead + steps, np.take_along_axis(came, source, axis=1)
        for row in np.flatnonzero(lengths == i + 1):
            end = int(np.argmin(cost[row]))
            result[row] = int(cost[row, end]), int(start[row, end]), end + i + 1
    return result


def occurrences(texts: list[str | None], known: Passages) -> list[tuple[int, int, int, int, int, int]]:
    """``(number of the text, passage id, start, end, edits, length)`` of the passages in texts, as character positions."""
    found, open_ = set(), []
    for number, text in enumerate(texts):
        points, at = letters(text)
        found.update((number, *hit) for hit in short_occurrences(points, at, known))
        for owner, diagonal in candidate_regions(points, known):
            passage, reach = known.texts[owner], 4 * known.budgets[owner] + 2
            low = max(0, diagonal - reach)
            region = points[low : max(0, diagonal + reach + len(passage))]
            whole = region.tobytes().find(passage.tobytes())
            if whole >= 0 and whole % passage.itemsize == 0:  # the usual case: not edited at all
                first = low + whole // passage.itemsize
                found.add((number, known.ids[owner], int(at[first]), int(at[first + len(passage) - 1]) + 1, 0, len(passage)))
            elif len(region) >= len(passage) - known.budgets[owner]:
                open_.append((number, owner, region, at[low : low + len(region)]))
    open_.sort(key=lambda case: len(known.texts[case[1]]))
    for first in range(0, len(open_), ALIGNED_AT_ONCE):
        part = open_[first : first + ALIGNED_AT_ONCE]
        for (number, owner, _, at), (edits, start, end) in zip(part, align([known.texts[o] for _, o, _, _ in part], [r for _, _, r, _ in part])):
            if edits <= known.budgets[owner] and start < min(end, len(at)):
                found.add((number, known.ids[owner], int(at[start]), int(at[min(end, len(at)) - 1]) + 1, edits, len(known.texts[owner])))
    return sorted(found)


def find_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``doc_id, item_id, start, end, edits, length`` for each passage (``item_id, text``) found in ``docs`` (``doc_id, text``).

    ``start`` and ``end`` count characters from 0; ``length`` is that of the passage
    in letters and digits, as short ones can occur by chance. Null and empty texts
    hold nothing, and passages without letters and digits are not looked for. Repeated
    documents or passages give repeated rows. The passages are a stated set of
    queries: they go to all tasks in blocks of bounded size, one scan for each.
    """
    spark = docs.sparkSession
    sizes = passages.select("item_id", F.length("text").alias("size")).filter("size > 0")
    blocks = 1 + int((sizes.agg(F.sum("size")).first()[0] or 0) // BLOCK_CHARACTERS)
    found = None
    for block in range(blocks):
        rows = passages.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        known = spark.sparkContext.broadcast(index_passages([(r.item_id, r.text) for r in rows]))

        def task(batches: Iterator[pa.RecordBatch], known=known) -> Iterable[dict]:
            for b in batches:
                ids = b.column("doc_id").to_pylist()
                hits = [(ids[number], *hit) for number, *hit in occurrences(b.column("text").to_pylist(), known.value)]
                yield dict(zip(("doc_id", "item_id", "start", "end", "edits", "length"), zip(*hits) if hits else [[]] * 6))

        part = map_batches(docs.select("doc_id", "text"), task, "doc_id long, item_id long, start long, end long, edits long, length long")
        found = part if found is None else found.unionByName(part)
    return found


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place in ``documents`` that holds a passage of ``benchmark``."""
    return find_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
