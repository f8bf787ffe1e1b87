"""The character model against plain Python, whole and in parts."""

from __future__ import annotations

import collections
import math
import random

import pytest

from eventfeed.llm import quality


def _model(texts):
    """Interpolated modified Kneser-Ney over up to four characters: a function of a context and the character after it."""
    counts = {4: collections.Counter(t[i : i + 4] for t in texts for i in range(len(t) - 3))}
    for n in (3, 2, 1):
        counts[n] = collections.Counter(g[1:] for g in counts[n + 1])
    followers = {n: collections.defaultdict(list) for n in counts}
    discounts = {}
    for n, seen in counts.items():
        for gram, c in seen.items():
            followers[n][gram[:-1]].append(c)
        times = [max(1, sum(c == k for c in seen.values())) for k in (1, 2, 3, 4)]
        y = times[0] / (times[0] + 2 * times[1])
        discounts[n] = [max(0.1, k - (k + 1) * y * times[k] / times[k - 1]) for k in (1, 2, 3)]

    def off(n, c):
        return min(0.9 * c, discounts[n][min(c, 3) - 1])

    def chance(context, last):
        n = len(context) + 1
        below = chance(context[1:], last) if context else 2.0**-16
        after = followers[n].get(context)
        if not after:
            return below
        c = counts[n][context + last]
        return ((c - off(n, c) if c else 0) + sum(off(n, k) for k in after) * below) / sum(after)

    return chance


def test_perplexities_equal_plain_python(spark):
    # Made-up texts; one row is repeated, and some have no text or very little.
    random_ = random.Random(5)
    texts = ["".join(random_.choices("abcdeé 漢😀", [9, 7, 5, 3, 2, 1, 5, 1, 1], k=random_.randint(20, 90))) for _ in range(60)]
    rows = [(i, "xx", t) for i, t in enumerate(texts)] + [(70, "xx", "abz"), (70, "xx", "abz"), (71, "xx", None), (72, "xx", ""), (73, "xx", "q"), (None, "xx", "a b"), (74, None, "abc")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int")
    trains = {r.doc_id for r in quality.trusted_documents(docs, labels).filter("trains").collect()}

    def units(text):  # each 16-bit unit as one character
        return "".join(map(chr, quality.characters(text).tolist()))

    chance = _model([units(texts[i]) for i in sorted(trains)])

    def perplexity(lang, text):
        u = units(text)
        if lang is None or len(u) < 2:
            return None
        return math.exp(-sum(math.log(chance(u[max(0, i - 3) : i], u[i])) for i in range(1, len(u))) / (len(u) - 1))

    def key(row):
        return row[0] is None, row[0] or 0

    want = [(i, perplexity(lang, text)) for i, lang, text in sorted(rows, key=key)]
    for most in (quality.MAX_NGRAMS, 300):
        got = sorted(((r.doc_id, r.perplexity) for r in quality.judge_quality(docs, labels, most).collect()), key=key)
        assert [i for i, _ in got] == [i for i, _ in want]
        assert [p for _, p in got] == [p if p is None else pytest.approx(p) for _, p in want]


def test_all_trusted_documents_train_or_set_the_threshold(spark):
    # Made-up ids of one language, in which all documents are good.
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'xx' AS lang")
    dealt = quality.trusted_documents(docs, docs.selectExpr("doc_id", "1 AS quality"))
    trains = dealt.filter("trains").count()
    assert dealt.count() == 20_000 and 9_000 < trains < 11_000
