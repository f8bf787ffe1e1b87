"""Request-body grammar: worked cases and random bodies against the Python model."""

from __future__ import annotations

import json

import model
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventfeed.functions.params import (
    dedup_last,
    flat_param_entries,
    java_split,
    lookup,
    nested_lookup,
    param_entries,
)

# (body, nested parse, flat parse)
PARSE_CASES = [
    ("a=1&b=2", {"a": "1", "b": "2"}, {"a": "1", "b": "2"}),
    ("a&b=", {"a": "-", "b": "-"}, {"a": "-", "b": "-"}),
    ("a=1&a=2", {"a": "2"}, {"a": "2"}),
    ("a=YQ==", {"a": "YQ"}, {"a": "YQ=="}),
    ("a==b", {"a": {"a": "=b"}}, {"a": "=b"}),
    ("=x", {"": "x"}, {"": "x"}),
    ("=", {}, {"": "-"}),
    ("", {"": "-"}, {"": "-"}),
    ("&", {}, {}),
    ("a=1&&b=2&", {"a": "1", "": "-", "b": "2"}, {"a": "1", "": "-", "b": "2"}),
    ("a=x%20y+z", {"a": "x%20y+z"}, {"a": "x%20y+z"}),
    ("dmch=/p@pn=1@city=sz", {"dmch": {"dmch": "/p", "pn": "1", "city": "sz"}}, {"dmch": "/p@pn=1@city=sz"}),
    ("g=@id=7@flag@t=", {"g": {"g": "-", "id": "7", "flag": "-", "t": "-"}}, {"g": "@id=7@flag@t="}),
    ("g=x@id=", {"g": "x@id"}, {"g": "x@id="}),
    ("g=x@id=1@id=2@", {"g": {"g": "x", "id": "2"}}, {"g": "x@id=1@id=2@"}),
    ("g=x@a=1&g=y@b=2", {"g": {"g": "y", "b": "2"}}, {"g": "y@b=2"}),
]

# (body, location, key, expected)
LOOKUP_CASES = [
    ("dmalog=x@post_id=7", "dmalog", "post_id", "7"),
    ("dmalog=x@post_id=7==", "dmalog", "post_id", "7=="),
    ("dmalog=post_id=7@atype=click", "dmalog", "post_id", "-"),
    ("dmalog=-&post_id=9", "dmalog", "post_id", "9"),
    ("post_id=9", "dmalog", "post_id", "-"),
    ("dmalog=x@atype=click&post_id=9", "dmalog", "post_id", "-"),
    ("dmch=/p", "dmch", "dmch", "/p"),
    ("dmuser=42", None, "dmuser", "42"),
    ("a=1", None, "dmuser", "-"),
    ("dmuser=a=b", None, "dmuser", '{"dmuser":"a=b"}'),
]


def _nested_as_dict(entries):
    out = {}
    for e in entries:
        out.pop(e["key"], None)
        out[e["key"]] = e["value"] if e["sub"] is None else {s["key"]: s["value"] for s in e["sub"]}
    return out


def _spark_parse(spark, bodies):
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    rows = df.select(
        "body",
        dedup_last(param_entries(F.col("body"))).alias("nested"),
        dedup_last(flat_param_entries(F.col("body"))).alias("flat"),
    ).collect()
    return {r.body: (_nested_as_dict(r.nested), {e["key"]: e["value"] for e in r.flat}) for r in rows}


def test_worked_parse_cases(spark):
    got = _spark_parse(spark, [c[0] for c in PARSE_CASES])
    for body, nested, flat in PARSE_CASES:
        assert got[body][0] == nested, body
        assert got[body][1] == flat, body
        assert model.nested_params(body) == nested
        assert model.flat_params(body) == flat


def test_dedup_keeps_last_in_order(spark):
    df = spark.createDataFrame([("a=1&b=2&a=3&c&b=4",)], "body string")
    keys = df.select(dedup_last(flat_param_entries(F.col("body"))).alias("e")).first().e
    assert [(e["key"], e["value"]) for e in keys] == [("a", "3"), ("c", "-"), ("b", "4")]


def test_java_split_edges(spark):
    df = spark.createDataFrame([("",), ("&&",), ("a&&b&&",), ("&a",)], "s string")
    got = [r.p for r in df.select(java_split(F.col("s"), "&").alias("p")).collect()]
    assert got == [[""], [], ["a", "", "b"], ["", "a"]]


def test_worked_lookups(spark):
    df = spark.createDataFrame([(b,) for b, *_ in LOOKUP_CASES], "body string").withColumn(
        "p", param_entries(F.col("body")))
    exprs = []
    for i, (_body, loc, key, _exp) in enumerate(LOOKUP_CASES):
        col = lookup(F.col("p"), key) if loc is None else nested_lookup(F.col("p"), loc, key)
        exprs.append(F.when(F.col("body") == LOOKUP_CASES[i][0], col).alias(f"c{i}"))
    row_by_body = {r.body: r for r in df.select("body", *exprs).collect()}
    for i, (body, loc, key, expected) in enumerate(LOOKUP_CASES):
        assert row_by_body[body][f"c{i}"] == expected, (body, loc, key)
        p = model.nested_params(body)
        assert (model.lookup(p, key) if loc is None else model.nested_lookup(p, loc, key)) == expected


def test_nested_map_json_has_sorted_keys(spark):
    df = spark.createDataFrame([("dmuser=z@b=2@a=1@b=3",)], "body string")
    got = df.select(lookup(param_entries(F.col("body")), "dmuser").alias("v")).first().v
    assert json.loads(got) == {"dmuser": "z", "a": "1", "b": "3"}
    assert got == '{"a":"1","b":"3","dmuser":"z"}'


BODY = st.text(alphabet="ab&=@", max_size=14)


@settings(max_examples=15, deadline=None)
@given(st.lists(BODY, min_size=1, max_size=25))
def test_random_bodies_match_model(spark, bodies):
    got = _spark_parse(spark, bodies)
    df = spark.createDataFrame([(b,) for b in bodies], "body string").withColumn("p", param_entries(F.col("body")))
    looked = df.select("body", lookup(F.col("p"), "a").alias("a"),
                       nested_lookup(F.col("p"), "a", "b").alias("ab")).collect()
    for body in bodies:
        assert got[body][0] == model.nested_params(body), body
        assert got[body][1] == model.flat_params(body), body
    for r in looked:
        p = model.nested_params(r.body)
        assert r.a == model.lookup(p, "a"), r.body
        assert r.ab == model.nested_lookup(p, "a", "b"), r.body


def test_body_lookups_equal_array_lookups(spark):
    from eventfeed.functions.params import body_lookup, body_nested_lookup

    bodies = [b for b, *_ in PARSE_CASES] + [b for b, *_ in LOOKUP_CASES] + [
        "dmuser=1\n", "dmuser\n", "a=1&dmuser=x=y=&dmuser", "dmalog=x@post_id@post_id=", "dmalog==@post_id=3"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string").withColumn("p", param_entries(F.col("body")))
    checks = [("dmuser", None), ("a", None), ("g", None), ("dmalog", "post_id"), ("dmch", "dmch"), ("g", "id")]
    cols = []
    for i, (loc, key) in enumerate(checks):
        if key is None:
            cols += [lookup(F.col("p"), loc).alias(f"a{i}"), body_lookup(F.col("body"), loc).alias(f"b{i}")]
        else:
            cols += [nested_lookup(F.col("p"), loc, key).alias(f"a{i}"),
                     body_nested_lookup(F.col("body"), loc, key).alias(f"b{i}")]
    for r in df.select("body", *cols).collect():
        for i in range(len(checks)):
            assert r[f"a{i}"] == r[f"b{i}"], (r.body, checks[i])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="ab&=@", max_size=14), min_size=1, max_size=25))
def test_random_body_lookups_match_model(spark, bodies):
    from eventfeed.functions.params import body_lookup, body_nested_lookup

    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    rows = df.select("body", body_lookup(F.col("body"), "a").alias("a"),
                     body_nested_lookup(F.col("body"), "a", "b").alias("ab"),
                     body_nested_lookup(F.col("body"), "b", "b").alias("bb")).collect()
    for r in rows:
        p = model.nested_params(r.body)
        assert r.a == model.lookup(p, "a"), r.body
        assert r.ab == model.nested_lookup(p, "a", "b"), r.body
        assert r.bb == model.nested_lookup(p, "b", "b"), r.body


def test_many_seeded_random_bodies_match_model(spark):
    """Thousands of random bodies in one job, for breadth the per-example tests cannot afford."""
    import random

    from eventfeed.functions.params import body_lookup, body_nested_lookup

    rng = random.Random(20250505)
    alphabet = "ab&=@"
    bodies = list({"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 16))) for _ in range(4000)})
    got = _spark_parse(spark, bodies)
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    rows = df.select("body", body_lookup(F.col("body"), "a").alias("a"),
                     body_nested_lookup(F.col("body"), "a", "b").alias("ab"),
                     body_nested_lookup(F.col("body"), "b", "a").alias("ba")).collect()
    for body in bodies:
        assert got[body][0] == model.nested_params(body), body
        assert got[body][1] == model.flat_params(body), body
    for r in rows:
        p = model.nested_params(r.body)
        assert (r.a, r.ab, r.ba) == (model.lookup(p, "a"), model.nested_lookup(p, "a", "b"),
                                     model.nested_lookup(p, "b", "a")), r.body
