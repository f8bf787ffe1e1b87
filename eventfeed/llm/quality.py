"""Text quality as the perplexity under a character n-gram model of trusted text.

The model is interpolated modified Kneser-Ney. Its counts, context totals and
probabilities are tables keyed by language and n-gram, built by grouping and by
joins that Spark shards on these keys. Up to four characters of 16 bits fit in a
long, so contexts and suffixes are bit shifts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.llm.words import map_batches
from eventfeed.operators.joins import broadcast_if_small
from eventfeed.streaming.workspace import checkpointed

ORDER = 4
#: The most n-grams that are sent to every executor at a time; larger models are split.
MAX_NGRAMS = 8_000_000
#: A document passes if its perplexity is at most this factor times that quantile of trusted text in its language.
QUANTILE, MARGIN = 0.98, 2.5
#: The quantile is exact to one rank in so many, whatever the number of documents.
RANKS = 100_000


def characters(text: str | None) -> np.ndarray:
    """A text in lower case as 16-bit units, after a space that stands for its beginning."""
    return np.frombuffer((" " + (text or "").lower()).encode("utf-16-le", "surrogatepass"), np.uint16)


def _ngrams(units: np.ndarray, n: int) -> np.ndarray:
    code = np.zeros(max(0, len(units) - n + 1), np.uint64)
    for i in range(n):
        code = code << np.uint64(16) | units[i : i + len(code)]
    return code


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, lang, trains``: the documents whose labels all call them good, and whether they train the model.

    A hash of the id deals them: about half of a language train, and all others set
    its threshold. With two or more, some are on either side.
    """
    good = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality")).filter("quality = 1").select("doc_id")
    trusted = checkpointed(docs.select("doc_id", "lang").filter("lang IS NOT NULL").join(good, "doc_id").distinct().withColumn(
        "place", F.shiftrightunsigned(F.xxhash64("doc_id"), 11) * 2.0**-53))
    sizes = trusted.groupBy("lang").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    trains = (F.col("place") == F.col("first")) | (F.col("place") < 0.5) & (F.col("place") < F.col("last"))
    return trusted.join(F.broadcast(sizes), "lang").select("doc_id", "lang", trains.alias("trains"))


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``lang, gram, c``: how often each n-gram of the highest order occurs in ``lang, text``."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        for b in batches:
            by: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(b.column("lang").to_pylist(), b.column("text").to_pylist()):
                by.setdefault(lang, []).append(_ngrams(characters(text), ORDER))
            for lang, grams in by.items():
                gram, c = np.unique(np.concatenate(grams), return_counts=True)
                yield {"lang": [lang] * len(gram), "gram": gram.view(np.int64), "c": c}

    return map_batches(docs.select("lang", "text"), task, "lang string, gram long, c long").groupBy("lang", "gram").agg(F.sum("c").alias("c"))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """``lang, n, gram, p, backoff``: interpolated modified Kneser-Ney probabilities of all n-grams.

    ``p`` is the chance of the n-gram's last character after the others;
    ``backoff`` is what the n-gram, as a context, leaves to shorter ones (null if
    it never is one). The n-gram of no characters stands for those never seen.
    Orders below the highest count how many different characters come before an
    n-gram, so one that only begins texts isn't held and leaves all to shorter
    ones. Each order is joined to its contexts' totals and to the order below, on
    language and n-gram.
    """
    by_order = {ORDER: counts}
    for n in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND((1 << (16 * n)) - 1)
        by_order[n] = checkpointed(by_order[n + 1].groupBy("lang", shorter.alias("gram")).agg(F.count(F.lit(1)).alias("c")))
    tables, below = [], None
    for n in range(1, ORDER + 1):
        seen = by_order[n]
        times = seen.groupBy("lang").agg(*(F.greatest(F.sum((F.col("c") == k).cast("double")), F.lit(1.0)).alias(f"n{k}") for k in (1, 2, 3, 4)))
        y = "n1 / (n1 + 2 * n2)"
        discounts = times.selectExpr("lang", *(f"greatest(0.1, {k} - {k + 1} * {y} * n{k + 1} / n{k}) AS d{k}" for k in (1, 2, 3)))
        rows = seen.join(F.broadcast(discounts), "lang").withColumn("context", F.shiftrightunsigned("gram", 16)).withColumn(
            "off", F.expr("least(c * 0.9, CASE c WHEN 1 THEN d1 WHEN 2 THEN d2 ELSE d3 END)"))
        totals = rows.groupBy("lang", "context").agg(F.sum("c").alias("total"), (F.sum("off") / F.sum("c")).alias("left"))
        own = rows.join(totals, ["lang", "context"]).withColumn("suffix", F.col("gram").bitwiseAND((1 << (16 * (n - 1))) - 1))
        if below is None:
            lower = own.withColumn("lower", F.lit(2.0**-16))
        else:
            lower = own.join(below.select("lang", F.col("gram").alias("suffix"), F.col("p").alias("lower")), ["lang", "suffix"])
        below = checkpointed(lower.select("lang", "gram", ((F.col("c") - F.col("off")) / F.col("total") + F.col("left") * F.col("lower")).alias("p")))
        tables.append((n, below, totals.select("lang", F.col("context").alias("gram"), "left")))
    joined = tables[0][2].select("lang", F.lit(0).alias("n"), "gram", F.lit(2.0**-16).alias("p"), F.col("left").alias("backoff"))
    for n, grams, _ in tables:
        left = tables[n][2] if n < ORDER else None
        part = grams.withColumn("backoff", F.lit(None).cast("double")) if left is None else grams.join(left, ["lang", "gram"], "left").withColumnRenamed("left", "backoff")
        part = part.select("lang", F.lit(n).alias("n"), "gram", "p", "backoff")
        joined = joined.unionByName(part)
    return joined


class LanguageShard(NamedTuple):
    """The sorted n-grams of one language for each order, with log chances and log backoffs."""

    grams: list[np.ndarray]
    log_p: list[np.ndarray]
    log_backoff: list[np.ndarray]
    log_unseen: float

    def log_chances(self, units: np.ndarray) -> np.ndarray:
        """The log chance of each character from the second on, after up to three before it."""
        total = np.zeros(len(units) - 1)
        open_ = np.arange(1, len(units))
        for n in range(ORDER, 0, -1):
            ready = open_ >= n - 1
            now = open_[ready]
            code = np.zeros(len(now), np.uint64)
            for i in range(n - 1, -1, -1):
                code = code << np.uint64(16) | units[now - i]
            at, hit = self._find(n, code)
            total[now[hit] - 1] += self.log_p[n - 1][at[hit]]
            missed = now[~hit]
            if n > 1:
                at, hit = self._find(n - 1, code[~hit] >> np.uint64(16))
                total[missed[hit] - 1] += self.log_backoff[n - 2][at[hit]]
            else:
                total[missed - 1] += self.log_unseen
            open_ = np.concatenate([open_[~ready], missed])
        return total

    def _find(self, n: int, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known = self.grams[n - 1]
        at = np.minimum(np.searchsorted(known, code), len(known) - 1)
        return at, known[at] == code


def gather_models(table: DataFrame, sizes: dict[str, int], most: int = MAX_NGRAMS) -> Iterator[dict[str, LanguageShard]]:
    """The model by language, in blocks of languages with at most ``most`` n-grams together; ``sizes`` names the languages."""
    blocks, held = [[]], 0
    for lang, size in sorted(sizes.items()):
        if held + size > most:
            blocks.append([])
            held = 0
        blocks[-1].append(lang)
        held += size
    for block in blocks:
        model = {}
        for lang, rows in table.filter(F.col("lang").isin(block)).toPandas().groupby("lang"):
            orders = [rows[rows["n"] == n].assign(key=lambda r: r["gram"].to_numpy(np.int64).view(np.uint64)).sort_values("key") for n in range(1, ORDER + 1)]
            model[lang] = LanguageShard([o["key"].to_numpy(np.uint64) for o in orders], [np.log(o["p"].to_numpy(float)) for o in orders],
                                        [np.log(np.nan_to_num(o["backoff"].to_numpy(float), nan=1.0)) for o in orders],
                                        float(np.log(rows[rows["n"] == 0].eval("p * backoff").iloc[0])))
        yield model


def perplexities(docs: DataFrame, model: dict[str, LanguageShard]) -> DataFrame:
    """``doc_id, lang, n_units, perplexity`` per row; null where the language has no trusted text or the text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        for b in batches:
            langs, texts = b.column("lang").to_pylist(), b.column("text").to_pylist()
            out = []
            for lang, text in zip(langs, texts):
                shard, units = shared.value.get(lang), characters(text)
                out.append(float(np.exp(-shard.log_chances(units).mean())) if shard and len(units) > 1 else None)
            yield {"doc_id": b.column("doc_id"), "lang": langs, "n_units": [len(t or "") for t in texts], "perplexity": out}

    return map_batches(docs.select("doc_id", "lang", "text"), task, "doc_id long, lang string, n_units long, perplexity double")


def gram_changes(table: DataFrame) -> DataFrame:
    """``lang, n, gram, gain, left``: what each n-gram adds to the log chance of a text, wherever it stands.

    ``left`` is the log backoff, added where a character follows the n-gram. ``gain``
    is added at its last character, and turns the chance after the shorter context
    into that after the longer one. All of a text's n-grams add up to its log
    chance, so a model can be split between them.
    """
    shorter = table.select("lang", (F.col("n") + 1).alias("n"), "gram", "p", "backoff")
    below = shorter.select("lang", "n", F.col("gram").alias("suffix"), F.col("p").alias("lower"))
    before = shorter.select("lang", "n", F.col("gram").alias("context"), F.col("backoff").alias("given"))
    parts = table.filter("n > 0").withColumn("suffix", F.expr("gram & (shiftleft(1L, 16 * (n - 1)) - 1)")).withColumn("context", F.shiftrightunsigned("gram", 16))
    joined = parts.join(below, ["lang", "n", "suffix"]).join(before, ["lang", "n", "context"], "left")
    return joined.select("lang", "n", "gram", F.expr("ln(p / lower / coalesce(given, 1D))").alias("gain"),
                         F.expr("ln(coalesce(backoff, 1D))").alias("left"))


def split_perplexities(docs: DataFrame, table: DataFrame, parts: int) -> DataFrame:
    """As :func:`perplexities`, for one language whose model is too large for a task: ``docs`` meet its ``parts`` in turn."""
    changes = checkpointed(gram_changes(table).withColumn("part", F.pmod(F.xxhash64("n", "gram"), F.lit(parts))))
    unseen = table.filter("n = 0").select(F.ln(F.col("p") * F.col("backoff"))).first()[0]
    met = [_met_part(docs, changes.filter(F.col("part") == part), unseen / parts) for part in range(parts)]
    sums = reduce(DataFrame.unionByName, met).groupBy("doc_id", "lang", "n_units", "digest").agg(
        F.exp(-F.avg("share") * parts).alias("perplexity"), (F.count(F.lit(1)) / parts).cast("int").alias("copies"))
    return sums.select("doc_id", "lang", "n_units", "perplexity", F.explode(F.expr("array_repeat(0, copies)"))).drop("col")


def _met_part(docs: DataFrame, changes: DataFrame, each: float) -> DataFrame:
    """``doc_id, lang, n_units, digest, share``: what the n-grams of ``changes``, and ``each`` character, add to the mean log chance of a row's characters."""
    rows = changes.select("n", "gram", "gain", "left").toPandas()
    orders = [rows[rows["n"] == n].assign(key=lambda r: r["gram"].to_numpy(np.int64).view(np.uint64)).sort_values("key") for n in range(1, ORDER + 1)]
    shared = docs.sparkSession.sparkContext.broadcast([tuple(o[c].to_numpy() for c in ("key", "gain", "left")) for o in orders])

    def share(units: np.ndarray) -> float:
        total = each * (len(units) - 1)
        for n, (known, gain, left) in enumerate(shared.value, 1):
            code = _ngrams(units, n)
            if len(known) and len(code):
                at = np.minimum(np.searchsorted(known, code), len(known) - 1)
                hit = known[at] == code
                total += gain[at[hit]].sum() + left[at[:-1][hit[:-1]]].sum()
                if n == 1 and hit[0]:  # the space that stands for the beginning has no chance of its own
                    total -= gain[at[0]]
        return float(total / (len(units) - 1))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        for b in batches:
            texts = b.column("text").to_pylist()
            units = [characters(t) for t in texts]
            yield {"doc_id": b.column("doc_id"), "lang": b.column("lang"), "n_units": [len(t or "") for t in texts],
                   "digest": [xxhash.xxh3_128_digest(u.tobytes()) for u in units], "share": [share(u) if len(u) > 1 else None for u in units]}

    scored = checkpointed(map_batches(docs.select("doc_id", "lang", "text"), task, "doc_id long, lang string, n_units long, digest binary, share double"))
    shared.destroy()
    return scored


def judge_quality(docs: DataFrame, labels: DataFrame, most: int = MAX_NGRAMS) -> DataFrame:
    """``doc_id, lang, perplexity, threshold, kept`` for every row of ``docs`` (``doc_id, lang, text``).

    Half of each language's trusted documents train the model, and all others set
    its threshold. Documents that can't be judged (no text, or fewer than
    two trusted documents in their language) stay, with a null perplexity or threshold.
    Rows that repeat an id are judged one by one. A language with more than ``most``
    n-grams is scored with one part of its model after the other.
    """
    trusted = checkpointed(trusted_documents(docs, labels))
    training = broadcast_if_small(trusted.filter("trains").select("doc_id", "lang"))
    table = checkpointed(kneser_ney(checkpointed(count_ngrams(docs.select("doc_id", "lang", "text").join(training, ["doc_id", "lang"])))))
    sizes = {r["lang"]: r["count"] for r in table.groupBy("lang").count().collect()}
    scored = [perplexities(docs.filter(F.col("lang").isNull() | ~F.col("lang").isin([*sizes])), {})]
    for model in gather_models(table, {lang: n for lang, n in sizes.items() if n <= most}, most):
        scored.append(perplexities(docs.filter(F.col("lang").isin([*model])), model))
    for lang, n in sizes.items():
        if n > most:
            scored.append(split_perplexities(docs.filter(F.col("lang") == lang), table.filter(F.col("lang") == lang), -(-n // most)))
    scored = checkpointed(reduce(DataFrame.unionByName, scored))
    limits = scored.join(trusted.filter("NOT trains"), ["doc_id", "lang"]).groupBy("lang").agg(
        (F.percentile_approx("perplexity", QUANTILE, RANKS) * MARGIN).alias("threshold"))
    scored = scored.join(F.broadcast(limits), "lang", "left")
    return scored.select("doc_id", "lang", "perplexity", "threshold",
                         F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its perplexity and whether it passes."""
    return judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
