"""Each stage of the corpus pipeline on made-up documents, odd ones and none."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

RANDOM = random.Random(8)
WORDS = ["".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(2, 8))) for _ in range(300)]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that stages use for columns of their own.
EXTRA = "n_removed int, text_left string, kept boolean, component_id long, ids string, length long, item_id long, row_key long"


def _prose(n: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    item, shared, copy = _prose(40), _prose(80), _prose(120)
    texts = [_prose(100) for _ in range(40)] + [copy, copy, f"{_prose(60)} {shared}", f"{shared} {_prose(60)}", f"{_prose(30)} {item}", None, ""]
    rows = [(i, t, "xx", "made up", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda stage: stage[0])
def test_stages_take_odd_tables(spark, tables, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    last = stage is corpus_pipeline.STAGES[-1]
    empty = stage[1](spark, docs.limit(0), tables)
    assert empty.collect() == [] and (last or empty.columns == docs.columns)
    odd = spark.createDataFrame([(1, _prose(50)), (1, _prose(50)), (2, None), (3, ""), (4, _prose(50)), (None, _prose(30))], "doc_id long, text string").selectExpr(
        "doc_id", "text", *(f"cast(null AS {kind}) AS {name}" for name, kind in (c.split() for c in f"{COLUMNS}, {EXTRA}".split(", ")[2:])))
    found = stage[1](spark, odd, tables)
    assert last or found.columns == odd.columns
    assert {r.doc_id for r in found.collect()} >= {1, 4}


def test_stages_do_their_work(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    ids = lambda kept: {r.doc_id for r in kept.collect()}
    stages = dict(corpus_pipeline.STAGES)
    assert ids(docs) - ids(stages["near duplicates"](spark, docs, tables)) == {41}
    assert ids(docs) - ids(stages["benchmark passages"](spark, docs, tables)) == {44}
    cut = {r.doc_id: r.text for r in stages["repeated passages"](spark, docs, tables).collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    assert {i for i in cut if (before[i] or "") != (cut[i] or "")} == {43} and len(cut[43].split()) == 60 and 41 not in cut
    pieces = corpus_pipeline.run(spark, tables).collect()
    assert len(pieces) == len({p.doc_id for p in pieces}) and {0, 40, 42, 43} <= {p.doc_id for p in pieces} and not {41, 44} & {p.doc_id for p in pieces}
