"""SentencePiece BPE encoding by backtracking over longest matches, and decoding.

The usual encoder merges neighbouring symbols, best score first. The result is
the only split of a text in which every two adjacent tokens, written together and
merged again, fall back into the same two tokens. So a text can be encoded from
left to right: take the longest token that agrees with the one before it, and go
back where no token fits.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.llm.words import kept_for, map_batches

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
CACHED_CHUNKS, CACHED_PAIRS = 300_000, 300_000
#: Rows whose ids are held in Python at a time.
ROWS_AT_ONCE = 500


class PieceEncoder:
    """Encodes and decodes with a SentencePiece BPE model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, size = self.library, self.library.get_piece_size()
        special = lambda i: lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i)
        self.ids = {lib.id_to_piece(i): i for i in range(size) if not special(i)}
        self.scores = {piece: lib.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = {int(lib.id_to_piece(i)[3:5], 16): i for i in range(size) if lib.is_byte(i)}
        self.matcher = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merged(piece) == [piece]:  # else no text is ever encoded with it
                self.matcher.add_word(piece, len(piece))
        self.matcher.make_automaton()
        self.cut = self._cuts()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.chunks: dict[str, tuple[int, ...]] = {}

    def _cuts(self) -> re.Pattern | None:
        """What finds the chunks of a text that no token reaches beyond; null if tokens may span words.

        Whether tokens end before spaces, line feeds, and punctuation after a letter
        is read from the vocabulary.
        """
        pairs = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        if any(b == SPACE != a for a, b in pairs):
            return None
        after_letter = {b for a, b in pairs if re.match(f"[{LATIN}]", a)}
        marks = "".join(re.escape(c) for c in string.punctuation if c not in after_letter)
        line = "" if any("\n" in pair for pair in pairs) else "\n"
        ends = f"(?=[{SPACE}{line}{marks}]|$)"
        return re.compile((line and f"{line}|") + f"{SPACE}*[{LATIN}]+{ends}|{SPACE}*[^{SPACE}{line}]+|{SPACE}+")

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text by merging: the best-scored neighbours first, then the leftmost."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def agree(self, left: str, right: str) -> bool:
        """Whether two tokens stay as they are when their texts are merged together."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merged(left + right) == [left, right]
        return known

    def tokens(self, text: str) -> list[str]:
        """The tokens of ``text`` by backtracking; a character outside the vocabulary is a token of its own."""
        lengths: list[list[int]] = [[] for _ in text]
        for end, length in self.matcher.iter(text):
            lengths[end + 1 - length].append(length)
        for at, found in enumerate(lengths):
            if not found or found[0] != 1:
                found.insert(0, 1)
        failed, at, chosen = 0, 0, []  # a set bit marks a position from which no token leads on
        left = lengths[0][:] if text else []  # matches not tried yet; they came shortest first
        waiting: list[list[int]] = []
        while at < len(text):
            before = chosen[-1] if chosen else ""
            while left:
                end = at + left.pop()
                token = text[at:end]
                if not failed >> end & 1 and (not before or self.agree(before, token)):
                    chosen.append(token)
                    waiting.append(left)
                    at = end
                    left = lengths[at][:] if at < len(text) else []
                    break
            else:
                if not chosen:
                    raise ValueError(f"the vocabulary can't split {text!r}")
                failed |= 1 << at
                at -= len(chosen.pop())
                left = waiting.pop()
        return chosen

    def _chunk(self, text: str) -> tuple[int, ...]:
        ids: list[int] = []
        for token in self.tokens(text):
            known = self.ids.get(token)
            if known is not None:
                ids.append(known)
            elif self.byte_ids:
                ids.extend(self.byte_ids[b] for b in token.encode())
            elif not ids or ids[-1] != self.library.unk_id():
                ids.append(self.library.unk_id())
        if len(self.chunks) >= CACHED_CHUNKS:
            self.chunks.clear()
        result = tuple(ids)
        if len(text) <= 64:
            self.chunks[text] = result
        return result

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text, without begin and end marks."""
        plain = self.library.normalize(text)
        ids: list[int] = []
        known, add = self.chunks.get, ids.extend
        for chunk in self.cut.findall(plain) if self.cut else [plain]:
            add(known(chunk) or self._chunk(chunk))
        return ids

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids) if ids else ""


def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for each model and Python worker, as its tables take a while to build."""
    encoders, key = kept_for(__name__), hash(model)
    if key not in encoders:
        encoders[key] = PieceEncoder(model)
    return encoders[key]


def encode_documents(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, ids, decoded`` for every row: the token ids of the whole text and the text that they decode to.

    A null text is an empty one, and an empty one has no ids. Repeated rows give
    repeated results, and other columns of ``docs`` are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                ids = [encoder.encode(t or "") for t in part.column("body").to_pylist()]
                yield {"row_key": part.column("row_key"), "ids": ids, "decoded": [encoder.decode(i) for i in ids]}

    rows = docs.select(F.col(key).alias("row_key"), F.col(text).alias("body"))
    return map_batches(rows, task, "row_key long, ids array<int>, decoded string").withColumnRenamed("row_key", key)


def model_bytes(path: str | None = None) -> bytes:
    """A model file of the driver's machine; by default the public 32k one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    encoded = encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), model_bytes())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
