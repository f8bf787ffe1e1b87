"""Scores of texts under a probabilistic suffix tree over words.

The tree holds contexts of different lengths: one to three words that came before.
A context stays only if the words after it differ clearly from those after the
next shorter context. A word is scored in the longest context that the tree
holds, where chances are smoothed with those of the shorter ones, down to single
words and an event for all words never seen.

Any word can be part of a context. All contexts that end with the same word form a
branch, which needs nothing from other branches but the counts of single words. So
each word of each text, with the three before it, is sent once to the branch of the
word before it, where that branch is grown from the training texts and scores all of
them. Words are sent as numbers by frequency, packed and compressed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.llm.words import map_batches, map_groups, text_bytes, word_hashes
from eventfeed.streaming.workspace import checkpointed

DEPTH = 3
#: Words after a context count from so many occurrences on; the same for every corpus, so that a large one forgets nothing that a small one learns.
LEAST_COUNT = 2
DISCOUNT = 0.75
END = np.uint64(0x5851F42D4C957F2D)  # the token after a text's last word
#: About how many tokens are dealt to a group of branches, and how many a task reads before it packs them.
GROUP_TOKENS, PACKED_TOKENS = 2_000_000, 2_000_000
#: Documents are dealt to so many groups to add up their figures from all branches.
DOCUMENT_GROUPS = 128
HELD_OUT, NO_ID = 1, 2  # marks of a document

_OWNER = [("doc", np.int64), ("marks", np.uint8)]
#: A token and those before it, nearest first; 0 stands for a word that occurs less than twice in training, or none.
WINDOWS = np.dtype([(f"back{k}", np.uint32) for k in range(1, DEPTH + 1)] + [("word", np.uint32), *_OWNER])
#: Words that occur less than twice in training, by their hash.
RARE_WORDS = np.dtype([("hash", np.uint64), *_OWNER])
#: How often a word follows one that is too frequent for a single group.
FOLLOWERS = np.dtype([("back1", np.uint32), ("word", np.uint32), ("n", np.int64)])
FIGURES = np.dtype([*_OWNER, ("n_tokens", np.int64), ("n_known", np.int64), ("base_score", np.float64), ("score", np.float64)])
KINDS = (WINDOWS, RARE_WORDS, FOLLOWERS, FIGURES)
DEALT = "part long, kind int, size long, packed binary"


class Model(NamedTuple):
    """Counts of single words in training; those that occur at least twice are numbered from 1, by falling count."""

    total: int
    distinct: int
    discount: float
    hashes: np.ndarray  # sorted
    numbers: np.ndarray  # of these hashes
    levels: np.ndarray  # the different counts, falling
    starts: np.ndarray  # how many words have higher ones
    group_tokens: int

    @property
    def parts(self) -> int:
        return max(1, -(-self.total // self.group_tokens))

    def number(self, hashes: np.ndarray) -> np.ndarray:
        at = _places(self.hashes, hashes)
        return np.where(at >= 0, self.numbers[at], 0).astype(np.uint32) if len(self.hashes) else np.zeros(len(hashes), np.uint32)

    def count(self, numbers: np.ndarray) -> np.ndarray:
        """How often numbered words occur; 0 for the number 0."""
        if not len(self.levels):
            return np.zeros(len(numbers), np.int64)
        return np.where(numbers > 0, self.levels[np.searchsorted(self.starts, numbers.astype(np.int64) - 1, "right") - 1], 0)

    def chance(self, counts: np.ndarray) -> np.ndarray:
        """The chance of words of these counts without a context; 0 stands for all words never seen."""
        never = self.discount * self.distinct / self.total if self.total else 1.0
        return np.where(counts > 0, np.maximum(counts - self.discount, 0.01) / max(1, self.total), never)

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.1) / (self.total + 0.1 * (self.distinct + 1)))

    def groups(self, words: np.ndarray) -> np.ndarray:
        """Over how many groups the branch of each word is spread."""
        return np.clip(-(-self.count(words) // self.group_tokens), 1, self.parts)


def _places(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key in a sorted array, or -1."""
    if not len(known):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at, -1)


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens of a batch, each text closed by an end, and how many each text has."""
    parts, sizes = [], []
    for text in text_bytes(batch, "text"):
        words = text.lower().split()
        parts += [word_hashes(words), [END]]
        sizes.append(len(words) + 1)
    return np.concatenate(parts).astype(np.uint64), np.array(sizes)


def learn_words(docs: DataFrame, group_tokens: int = GROUP_TOKENS) -> Model:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        for b in batches:
            if b.num_rows:
                word, n = np.unique(_tokens(b)[0], return_counts=True)
                yield {"word": word.view(np.int64), "n": n}

    words = checkpointed(map_batches(docs.select("text"), task, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total, distinct, once, twice = (x or 0 for x in words.agg(
        F.sum("n"), F.count("n"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first())
    rows = words.filter(F.col("n") >= LEAST_COUNT).toArrow()
    hashes, counts = rows["word"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    falling = np.lexsort((hashes, -counts))
    by_hash = np.argsort(hashes[falling])
    levels, starts = np.unique(-counts[falling], return_index=True)
    return Model(total, distinct, max(0.1, once / max(1, once + 2 * twice)), hashes[falling][by_hash], (by_hash + 1).astype(np.uint32),
                 -levels, starts, group_tokens)


def _table(kind: np.dtype, **columns: np.ndarray) -> np.ndarray:
    rows = np.zeros(len(next(iter(columns.values()))), kind)
    for name, values in columns.items():
        rows[name] = values
    return rows


def _dealt(part: np.ndarray, rows: np.ndarray, order: np.ndarray) -> Iterator[dict]:
    """One packed row for each part; ``order`` sorts by part. Bytes of equal place stand together, which compresses well."""
    part, rows = part[order], rows[order]
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            planes = rows[start:end].view(np.uint8).reshape(end - start, -1).T.tobytes()
            yield {"part": [part[start]], "kind": [KINDS.index(rows.dtype)], "size": [end - start], "packed": [pa.compress(planes, "zstd", asbytes=True)]}


def _unpacked(table: pa.Table, kind: np.dtype) -> np.ndarray:
    found = [np.zeros(0, kind)]
    for number, size, packed in zip(*(table.column(c) for c in ("kind", "size", "packed"))):
        if KINDS[number.as_py()] == kind:
            planes = np.frombuffer(pa.decompress(packed.as_buffer(), size.as_py() * kind.itemsize, "zstd"), np.uint8)
            found.append(np.ascontiguousarray(planes.reshape(kind.itemsize, -1).T).view(kind)[:, 0])
    return np.concatenate(found)


def _windows(model: Model, b: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows, rare words and figures of some documents, the latter without what contexts change."""
    hashes, sizes = _tokens(b)
    row, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    ids = b.column("doc_id")
    doc = ids.fill_null(0).to_numpy()
    marks = (HELD_OUT * b.column("held_out").to_numpy(zero_copy_only=False) + NO_ID * ids.is_null().to_numpy(zero_copy_only=False)).astype(np.uint8)
    word = model.number(hashes)
    back = {f"back{k}": np.where(place >= k, np.concatenate([np.zeros(min(k, len(word)), np.uint32), word[:-k]]), 0) for k in range(1, DEPTH + 1)}
    windows = _table(WINDOWS, word=word, doc=doc[row], marks=marks[row], **back)
    # A word of a training text that has no number occurs just there. Those of held-out ones are looked up among them.
    rare = word == 0
    counts = np.where(rare, marks[row] & HELD_OUT == 0, model.count(word))
    sums = {name: np.bincount(row, values, len(sizes)) for name, values in (
        ("n_known", counts > 0), ("base_score", model.base(counts)), ("score", np.log10(model.chance(counts))))}
    return (windows[windows["back1"] > 0], _table(RARE_WORDS, hash=hashes[rare], doc=doc[row[rare]], marks=marks[row[rare]]),
            _table(FIGURES, doc=doc, marks=marks, n_tokens=sizes, **sums))


def _spread_followers(docs: DataFrame, shared) -> DataFrame:
    """Followers of the words whose branches are spread over several groups, for each of these."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        model = shared.value
        for b in batches:
            if b.num_rows:
                windows = _windows(model, b)[0]
                windows = windows[(model.groups(windows["back1"]) > 1) & (windows["word"] > 0)]
                pair, n = np.unique(windows["back1"].astype(np.int64) << 32 | windows["word"], return_counts=True)
                yield {"pair": pair, "n": n}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        model = shared.value
        for b in batches:
            pair = b.column("pair").to_numpy()
            rows = _table(FOLLOWERS, back1=pair >> 32, word=pair & 0xFFFFFFFF, n=b.column("n").to_numpy())
            groups = model.groups(rows["back1"])
            for turn in range(groups.max(initial=0)):
                there = rows[groups > turn]
                part = (there["back1"].astype(np.int64) + turn) % model.parts
                yield from _dealt(part, there, np.argsort(part))

    pairs = map_batches(docs, count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT)
    return map_batches(pairs, deal, DEALT)


def _gains(model: Model, windows: np.ndarray, followers: np.ndarray) -> np.ndarray:
    """What the contexts of the tree add to the log10 chance of each window's word.

    Contexts are added level by level, each below a context that was kept. The
    divergence from the shorter context, times the occurrences, is what the longer one
    gains in log likelihood; it must pay for the chances that it adds.
    """
    gains, at = np.zeros(len(windows)), np.arange(len(windows))
    training, word = windows["marks"] & HELD_OUT == 0, windows["word"].astype(np.int64)
    context = np.zeros(len(windows), np.int64)
    below = np.where(word > 0, model.chance(model.count(word)), 0)  # in the next shorter context; 0 for words without an entry there
    for level in range(1, DEPTH + 1):
        back = windows[f"back{level}"][at]
        key = context << 32 | back
        contexts, total = np.unique(key[(back > 0) & (training | (level == 1))], return_counts=True)
        if level == 1:
            total = model.count(contexts)
        else:
            contexts, total = contexts[total >= LEAST_COUNT], total[total >= LEAST_COUNT]
        context = _places(contexts, key)
        inside = context >= 0
        at, training, word, below, context = (x[inside] for x in (at, training, word, below, context))
        if not len(at):
            break
        key = context << 32 | word
        entries, n = np.unique(key[training & (below > 0)], return_counts=True)
        if level == 1 and len(followers):
            owner = _places(contexts, followers["back1"].astype(np.int64))
            whole = model.groups(contexts)[entries >> 32] == 1
            entries = np.concatenate([entries[whole], (owner << 32 | followers["word"])[owner >= 0]])
            n = np.concatenate([n[whole], followers["n"][owner >= 0]])
            order = np.argsort(entries)
            entries, n = entries[order], n[order]
        entries, n = entries[n >= LEAST_COUNT], n[n >= LEAST_COUNT]
        place = _places(entries, key)
        if level == 1:
            shorter = model.chance(model.count(entries & 0xFFFFFFFF))
        else:
            shorter = np.zeros(len(entries))
            shorter[place[place >= 0]] = below[place >= 0]
        owner = entries >> 32
        size, held, held_shorter, gain = (np.bincount(owner, x, len(contexts)) for x in (
            np.ones(len(n)), n, shorter, n * np.log(n / total[owner] / shorter)))
        rest = np.maximum(total - held, 0.5)
        kept = (size > 0) & (gain + rest * np.log(rest / total / np.maximum(1 - held_shorter, 1e-9)) > 0.5 * np.log(max(2, model.total)) * size)
        left = 1 - (held - DISCOUNT * size) / total  # what a context leaves to the next shorter one
        chance = np.append((n - DISCOUNT) / total[owner] + left[owner] * shorter, 0)[place]
        chance[place < 0] = 0
        inside = kept[context]
        at, training, word, below, context, chance = (x[inside] for x in (at, training, word, below, context, chance))
        gains[at] += np.log10(np.where(chance > 0, chance / np.where(below > 0, below, 1), left[context]))
        below = chance
    return gains


def _summed(rows: np.ndarray, **columns: np.ndarray) -> Iterator[np.ndarray]:
    """Figures of the documents that own ``rows``."""
    for marks in np.unique(rows["marks"]):
        here = rows["marks"] == marks
        doc, at = np.unique(rows["doc"][here], return_inverse=True)
        yield _table(FIGURES, doc=doc, marks=np.full(len(doc), marks), **{name: np.bincount(at, values[here]) for name, values in columns.items()})


def score_documents(docs: DataFrame, held_out: str = "pmod(crc32(cast(coalesce(cast(doc_id AS string), '') AS binary)), 10) = 0",
                    group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Score every row of ``docs`` (``doc_id, text``) with a tree learned from those that aren't ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``: the tokens (words and an end), those seen in training, and log10
    chances under single-word counts with 0.1 added and under the tree. Both treat
    all words never seen as one event. Null and empty texts are a lone end. Rows
    that share an id are parts of one document, and their figures add up. A task holds
    about ``group_tokens`` tokens at a time.
    """
    marked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.expr(held_out).alias("held_out"))
    training = marked.filter("NOT held_out")
    model = learn_words(training, group_tokens)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        model, waiting = shared.value, []

        def packed() -> Iterator[dict]:
            windows, rare, figures = (np.concatenate(x) for x in zip(*waiting))
            waiting.clear()
            last, before = windows["back1"].astype(np.int64), windows["back2"].astype(np.int64)
            part = (last + before % model.groups(last)) % model.parts
            yield from _dealt(part, windows, np.lexsort((before, last, part)))
            part = (rare["hash"] % np.uint64(model.parts)).astype(np.int64)
            yield from _dealt(part, rare, np.argsort(part))
            part = figures["doc"] % model.parts
            yield from _dealt(part, figures, np.argsort(part, kind="stable"))

        for b in batches:
            if b.num_rows:
                waiting.append(_windows(model, b))
            if sum(len(w[0]) for w in waiting) >= PACKED_TOKENS:
                yield from packed()
        if waiting:
            yield from packed()

    def score(table: pa.Table) -> Iterable[dict]:
        model = shared.value
        found = [_unpacked(table, FIGURES)]
        windows = _unpacked(table, WINDOWS)
        found += _summed(windows, score=_gains(model, windows, _unpacked(table, FOLLOWERS)))
        rare = _unpacked(table, RARE_WORDS)
        asked = rare["marks"] & HELD_OUT > 0
        seen = rare[asked][_places(np.unique(rare["hash"][~asked]), rare["hash"][asked]) >= 0]
        once, never = np.ones(len(seen)), np.zeros(len(seen))
        found += _summed(seen, n_known=once, base_score=model.base(once) - model.base(never), score=np.log10(model.chance(once) / model.chance(never)))
        figures = np.concatenate(found)
        part = figures["doc"] % DOCUMENT_GROUPS
        yield from _dealt(part, figures, np.argsort(part, kind="stable"))

    def add_up(table: pa.Table) -> Iterable[dict]:
        figures = _unpacked(table, FIGURES)
        for rows in _summed(figures, **{c: figures[c] for c in FIGURES.names[2:]}):
            marks = int(rows["marks"][0])
            yield {"doc_id": [None] * len(rows) if marks & NO_ID else rows["doc"].tolist(), "held_out": [bool(marks & HELD_OUT)] * len(rows),
                   "n_tokens": rows["n_tokens"].tolist(), "n_known": rows["n_known"].tolist(), "train_tokens": [shared.value.total] * len(rows),
                   "base_score": rows["base_score"].tolist(), "score": rows["score"].tolist()}

    rows = map_batches(marked, deal, DEALT)
    if model.parts > 1 and model.levels.max(initial=0) > group_tokens:
        rows = rows.union(_spread_followers(training, shared))
    return map_groups(map_groups(rows, "part", score, DEALT), "part", add_up,
                      "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document scored by a model of the training part of the corpus."""
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
