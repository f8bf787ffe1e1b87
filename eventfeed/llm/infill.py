"""Training texts for filling in the middle: each text is cut at two line ends and its middle moves to the end.

A long text is not searched from its start for every cut. Its bytes are seen as
blocks of fixed size, and a Fenwick tree over the blocks says how many lines end
and how many characters lie before any of them. A descent by powers of two finds
the block of a cut; only that block is searched.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.llm.words import map_batches, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
#: Percent of texts that are transformed, and percent of those that begin with their suffix.
RATE, SUFFIX_FIRST = 100, 50
BLOCK = 1024
#: The bytes of UTF-8 that don't begin a character.
CONTINUATION = bytes(range(0x80, 0xC0))


def characters(text: bytes) -> int:
    """The number of code points in UTF-8 text."""
    return len(text.translate(None, CONTINUATION))


class BlockTree:
    """Finds the ends of lines in a text. A line ends after its line feed; the last one may lack it."""

    def __init__(self, text: bytes):
        self.text = text
        self.lines = text.count(b"\n") + (text != b"" and not text.endswith(b"\n"))
        starts = range(0, len(text), BLOCK)
        self.ends = [0, *(text.count(b"\n", at, at + BLOCK) for at in starts)]
        self.characters = [0, *(characters(text[at : at + BLOCK]) for at in starts)]
        for node in range(1, len(self.ends)):
            above = node + (node & -node)
            if above < len(self.ends):
                self.ends[above] += self.ends[node]
                self.characters[above] += self.characters[node]

    def cut(self, lines: int) -> tuple[int, int]:
        """Where the first ``lines`` lines end, in bytes and in characters."""
        if not lines:
            return 0, 0
        block, before = 0, 0
        step = 1 << len(self.ends).bit_length()
        while step := step >> 1:
            if block + step < len(self.ends) and self.ends[block + step] < lines:
                block += step
                lines -= self.ends[block]
                before += self.characters[block]
        start = end = block * BLOCK
        for _ in range(lines):
            end = self.text.find(b"\n", end) + 1 or len(self.text)
        return end, before + characters(self.text[start:end])


def infill_documents(docs: DataFrame, seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs`` (``doc_id, text``).

    ``n`` is the number of lines. The two cuts and the ``form`` come from a hash of
    ``seed`` and ``doc_id``, so they are the same in every run:

    * ``psm``: prefix, suffix, middle, each after its mark;
    * ``spm``: suffix, prefix, middle;
    * ``plain``: the text as it is, with null lengths. Texts that are null or empty or
      hold one of the marks are always plain.

    Repeated rows give repeated results, a null ``doc_id`` is hashed as an empty one,
    and other columns are left out. An empty table gives an empty table.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
    draw = lambda i: F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")
    plain = (F.col("text") == "") | (draw(2) % 100 >= rate)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain = plain | F.col("text").contains(mark)
    form = F.when(plain, "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm")
    rows = drawn.select("doc_id", "text", form.alias("form"), draw(0).alias("one"), draw(1).alias("other"))
    names = ("n", "prefix_chars", "middle_chars", "output")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        for batch in batches:
            forms, ones, others = (batch.column(name).to_pylist() for name in ("form", "one", "other"))
            done = [_rearranged(*row) for row in zip(text_bytes(batch, "text"), forms, ones, others)]
            if done:
                yield {"doc_id": batch.column("doc_id"), "form": forms} | dict(zip(names, zip(*done)))

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
    return map_batches(rows, task, schema).withColumn("output", F.col("output").cast("string"))


def _rearranged(text: bytes, form: str, one: int, other: int) -> tuple[int, int | None, int | None, bytes]:
    tree = BlockTree(text)
    if form == "plain":
        return tree.lines, None, None, text
    (start, before), (end, within) = (tree.cut(n) for n in sorted((one % (tree.lines + 1), other % (tree.lines + 1))))
    prefix, suffix = PREFIX.encode() + text[:start], SUFFIX.encode() + text[end:]
    first = prefix + suffix if form == "psm" else suffix + prefix
    return tree.lines, before, within - before, first + MIDDLE.encode() + text[start:end]


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made of."""
    part = lambda i: F.get(F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1), F.lit(i))
    return F.when(form == "psm", F.concat(part(1), part(3), part(2))).when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output)


def document_infills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut for filling in, with digests of the result and of the text rebuilt from it."""
    made = infill_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
