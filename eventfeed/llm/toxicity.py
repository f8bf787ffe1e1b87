"""Severity of toxic language by ordinal regression on the words of a text.

One set of word weights gives each text a score, and ascending thresholds cut the
score into grades: the chance that a text reaches grade ``k`` is
``sigmoid(score - threshold[k])``. The sum of these chances is the expected grade.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.llm.words import map_batches
from eventfeed.streaming.workspace import checkpointed

#: The most labelled documents the model is fitted on: toxic ones, and others.
TOXIC_SAMPLE, OTHER_SAMPLE = 4_000, 8_000
#: The most words with a weight, and the evidence each needs (a log-likelihood ratio; 15 is one chance in 10,000).
MAX_WORDS, LEAST_EVIDENCE = 5_000, 15.0
GRADES = 3
_word = re.compile(r"\w+")


class SeverityModel(NamedTuple):
    """Weights by word and the score at which each grade above 0 begins."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def grade_chances(self, text: str) -> np.ndarray:
        """The chance of reaching each grade above 0."""
        known = Counter(w for w in _word.findall(text.lower()) if w in self.weights)
        return _sigmoid(sum(self.weights[w] * np.log1p(n) for w, n in known.items()) - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def labelled_sample(labels: DataFrame) -> DataFrame:
    """``doc_id, toxic`` of a bounded number of labelled documents, picked by a hash of their id.

    A document with several labels is toxic if one says so; null labels don't count.
    """
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    pick = lambda value, most: known.filter(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return pick(1, TOXIC_SAMPLE).unionByName(pick(0, OTHER_SAMPLE))


def _word_counts(docs: DataFrame) -> DataFrame:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        for b in batches:
            rows = [(d, t, w, n) for d, t, text in zip(*(b.column(c).to_pylist() for c in ("doc_id", "toxic", "text")))
                    for w, n in Counter(_word.findall((text or "").lower())).items()]
            yield dict(zip(("doc_id", "toxic", "word", "n"), zip(*rows) if rows else [[]] * 4))

    return map_batches(docs, task, "doc_id long, toxic int, word string, n int")


def fit_severity(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Fit on a bounded sample of ``docs`` (``doc_id, text``) whose ``labels`` say toxic or not.

    The labels only tell toxic from clean, so toxic documents are graded by how
    often they use words that set toxic texts apart, in parts of equal size.
    """
    sample = F.broadcast(labelled_sample(labels))
    counts = checkpointed(_word_counts(docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "toxic", "text")))
    totals = {r.toxic: r.n for r in counts.groupBy("toxic").agg(F.countDistinct("doc_id").alias("n")).collect()}
    if len(totals) < 2:
        return SeverityModel({}, np.full(GRADES, 40.0))
    share = totals[1] / (totals[0] + totals[1])
    seen = counts.groupBy("word").agg(F.sum("toxic").alias("k"), F.count(F.lit(1)).alias("n")).filter("n >= 3")
    term = lambda k, expected: F.when(k > 0, k * F.log(k / expected)).otherwise(0.0)
    evidence = 2 * (term(F.col("k"), F.col("n") * share) + term(F.col("n") - F.col("k"), F.col("n") * (1 - share)))
    chosen = seen.withColumn("evidence", evidence).filter(F.col("evidence") >= LEAST_EVIDENCE)
    words = chosen.orderBy(F.desc("evidence"), "word").limit(MAX_WORDS).withColumn("telling", F.col("k") > F.col("n") * (1 + share) / 2)
    rows = counts.join(F.broadcast(words.select("word", "telling")), "word").toPandas()
    ids = [r.doc_id for r in counts.select("doc_id", "toxic").distinct().orderBy("doc_id").collect()]
    toxic = dict(counts.select("doc_id", "toxic").distinct().collect())
    vocabulary = {w: i for i, w in enumerate(sorted(set(rows["word"])))}
    at = {d: i for i, d in enumerate(ids)}
    doc, word = rows["doc_id"].map(at).to_numpy(int), rows["word"].map(vocabulary).to_numpy(int)
    value = np.log1p(rows["n"].to_numpy(float))
    telling = np.bincount(doc, rows["n"] * rows["telling"].astype(float), len(ids))
    is_toxic = np.array([toxic[d] for d in ids]) > 0
    cuts = np.quantile(telling[is_toxic], np.arange(1, GRADES) / GRADES)
    grade = np.where(is_toxic, 1 + (telling[:, None] > cuts).sum(1), 0)
    weights, thresholds = _fit(doc, word, value, grade, len(vocabulary))
    return SeverityModel({w: float(weights[i]) for w, i in vocabulary.items()}, thresholds)


def _fit(doc: np.ndarray, word: np.ndarray, value: np.ndarray, grade: np.ndarray, words: int,
         steps: int = 400, rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood by gradient steps with a rate for each parameter (Adam)."""
    parameters = np.concatenate([np.zeros(words), [1.0], np.zeros(GRADES - 1)])  # weights, first threshold, log gaps
    mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        gaps = np.exp(parameters[words + 1 :])
        thresholds = parameters[words] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(doc, parameters[word] * value, len(grade))
        above = np.column_stack([np.ones(len(grade)), _sigmoid(score[:, None] - thresholds), np.zeros(len(grade))])
        chance = np.maximum(above[np.arange(len(grade)), grade] - above[np.arange(len(grade)), grade + 1], 1e-9)
        slope = above * (1 - above)
        upper = slope[np.arange(len(grade)), grade] / chance
        lower = slope[np.arange(len(grade)), grade + 1] / chance
        by_score = lower - upper
        by_threshold = np.array([(upper * (grade == k)).sum() - (lower * (grade == k - 1)).sum() for k in range(1, GRADES + 1)])
        gradient = np.concatenate([np.bincount(word, by_score[doc] * value, words) + decay * len(grade) * parameters[:words],
                                   [by_threshold.sum()], [by_threshold[k:].sum() * gaps[k - 1] for k in range(1, GRADES)]]) / len(grade)
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.999 * spread + 0.001 * gradient**2
        parameters -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return parameters[:words], parameters[words] + np.concatenate([[0], np.cumsum(np.exp(parameters[words + 1 :]))])


def score_severity(docs: DataFrame, model: SeverityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, expected_severity, toxic`` for every row; toxic means that grade 1 is more likely than not.

    A null or empty text has no words and so the severity of a text without any
    telling word. Repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        for b in batches:
            chances = [shared.value.grade_chances(t or "") for t in b.column("body").to_pylist()]
            yield {"row_key": b.column("row_key"), "expected_severity": [float(c.sum()) for c in chances],
                   "toxic": [bool(c[0] >= 0.5) for c in chances]}

    rows = docs.select(F.col(key).alias("row_key"), F.col(text).alias("body"))
    return map_batches(rows, task, "row_key long, expected_severity double, toxic boolean").withColumnRenamed("row_key", key)


def document_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document, from a model fitted on the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_severity(docs, fit_severity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
