"""Exact allow and block lists for URLs, held in cascades of Bloom filters.

A list of rules such as ``example.com/de/`` is tested against every URL without a
join: each rule that could fit a URL is a key (a suffix of its host followed by a
prefix of its path), and a cascade tells exactly which keys are listed, as long
as they belong to the corpus it was built over.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.llm.bloom import MAX_FILTER_BYTES, build_filter, filter_bytes, hash_pairs, in_filter
from eventfeed.llm.words import map_batches
from eventfeed.streaming.workspace import checkpointed


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


#: Example of a policy: country and language sections of a few domains.
SECTION_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def url_parts(url: str = "url") -> list:
    """Columns ``host`` (after the first ``://``, ASCII letters in lower case) and ``path``; empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda n: F.coalesce(F.regexp_extract(F.col(url), pattern, n), F.lit(""))
    return [F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase).alias("host"), part(2).alias("path")]


def candidate_keys(host: str, path: str, path_lengths: Sequence[int]) -> list[str]:
    """Every rule that could fit the URL, the longest first: host suffixes at dots, path prefixes of listed lengths."""
    labels = host.split(".")
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    keys = [(len(h) + n, len(h), h + path[:n]) for h in hosts for n in path_lengths if n <= len(path)]
    return [key for *_, key in sorted(keys, reverse=True)]


def _hashed(keys: list[str]) -> np.ndarray:
    """Two 64-bit hashes of each key."""
    raw = b"".join(xxhash.xxh3_128_digest(k) for k in keys)
    return np.frombuffer(raw, np.uint64).reshape(-1, 2)


class FilterCascade:
    """Levels of Bloom filters over a known universe of keys.

    The first level holds the listed keys, the second those other keys that pass
    the first by mistake, the third the listed keys that pass the second, and so
    on until a level lets none pass by mistake. A key of the universe is listed if
    the first level that doesn't know it is an even one.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels

    def depth(self, hashes: np.ndarray) -> np.ndarray:
        """How many levels in a row know each key."""
        passed = np.zeros(len(hashes), np.int64)
        left = np.arange(len(hashes))
        for number, level in enumerate(self.levels):
            left = left[in_filter(level, hashes[left], number)]
            passed[left] += 1
        return passed

    def listed(self, keys: list[str]) -> np.ndarray:
        return self.depth(_hashed(keys)) % 2 == 1 if keys else np.zeros(0, bool)


def build_cascade(listed: DataFrame, universe: DataFrame) -> FilterCascade:
    """A cascade for the keys ``h1, h2`` of ``listed``, exact for all keys of ``universe``."""
    spark = listed.sparkSession
    inside, outside = listed.distinct(), universe.join(listed, ["h1", "h2"], "left_anti")
    levels: list[np.ndarray] = []
    while not levels or not inside.isEmpty():
        if (size := filter_bytes(inside.count())) > MAX_FILTER_BYTES:
            raise ValueError(f"a filter of {size} bytes is too large to send to every executor; join the list instead")
        levels.append(build_filter(inside, size, len(levels)))
        known = spark.sparkContext.broadcast(FilterCascade(levels))

        def passing(batches: Iterator[pa.RecordBatch], known=known, full=len(levels)) -> Iterator[pa.RecordBatch]:
            for b in batches:
                yield b.filter(pa.array(known.value.depth(hash_pairs(b)) == full))

        inside, outside = checkpointed(outside.mapInArrow(passing, "h1 long, h2 long")), inside
    return FilterCascade(levels)


def corpus_keys(urls: DataFrame, path_lengths: Sequence[int]) -> DataFrame:
    """The distinct hashed keys ``h1, h2`` of all URLs, given as ``host, path``."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        for b in batches:
            rows = set(zip(b.column("host").to_pylist(), b.column("path").to_pylist()))
            keys = {k for host, path in rows for k in candidate_keys(host, path, path_lengths)}
            h = _hashed(list(keys)).view(np.int64)
            yield {"h1": h[:, 0], "h2": h[:, 1]}

    return map_batches(urls.select("host", "path"), task, "h1 long, h2 long").distinct()


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = SECTION_RULES, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """``key, host, path, rule, verdict`` for every row of ``pages``.

    A rule fits its host and all subdomains where the URL's path starts with the
    rule's; the longest fitting rule decides. A URL on neither list gets
    ``default`` and a null rule, as does one that is null, empty or without
    ``://`` (host and path are then empty). Repeated rows give repeated results;
    if both lists hold a rule, the block wins.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(key).alias("page_key"), *url_parts(url))
    lengths = sorted({len(r.path) for r in rules})
    universe = checkpointed(corpus_keys(rows, lengths).unionByName(_key_frame(spark, rules)).distinct())
    cascades = spark.sparkContext.broadcast({
        verdict: build_cascade(_key_frame(spark, [r for r in rules if r.verdict == verdict]), universe)
        for verdict in ("block", "allow")})

    def task(batches: Iterator[pa.RecordBatch]) -> Iterable[dict]:
        for b in batches:
            hosts, paths = b.column("host").to_pylist(), b.column("path").to_pylist()
            keys = [candidate_keys(h, p, lengths) for h, p in zip(hosts, paths)]
            flat = [k for each in keys for k in each]
            on = {verdict: cascade.listed(flat) for verdict, cascade in cascades.value.items()}
            found, at = [], 0
            for each in keys:
                hit = next((i for i in range(at, at + len(each)) if on["block"][i] or on["allow"][i]), None)
                found.append((None, default) if hit is None else (flat[hit], "block" if on["block"][hit] else "allow"))
                at += len(each)
            yield {"page_key": b.column("page_key"), "host": hosts, "path": paths,
                   "rule": [f[0] for f in found], "verdict": [f[1] for f in found]}

    kind = rows.schema["page_key"].dataType.simpleString().replace("bigint", "long")
    return map_batches(rows, task, f"page_key {kind}, host string, path string, rule string, verdict string"
                       ).withColumnRenamed("page_key", key)


def _key_frame(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    hashes = _hashed([r.host + r.path for r in rules]).view(np.int64) if rules else np.zeros((0, 2), np.int64)
    return spark.createDataFrame([tuple(map(int, h)) for h in hashes], "h1 long, h2 long")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page of ``pages`` judged by the section rules."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
