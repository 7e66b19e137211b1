"""Judging URLs by listed hosts, paths and addresses, with a Bloom filter before the join.

A listed rule covers its host with all subdomains, and every path that starts
with the rule's path. A URL therefore has a few possible rule keys: each
parent domain of its host with as many labels as some listed host, combined
with each prefix of its path that is as long as some listed path. Its own
address in canonical form is one more key, for lists of single addresses. A
blocked Bloom filter drops nearly all keys that are not listed; an exact hash
join removes the false positives.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.llm.batches import map_batches
from txnguard.llm.bloom import BlockedBloom

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, lower-cased; else empty."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path after the host, without query and fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for the addresses of a page; null without a host.

    The scheme, a default port, a final dot of the host and the fragment go,
    the host is lower-cased, and an empty path becomes ``/``. The query stays.
    """
    host = F.regexp_replace(host_of(url), r"\.?(:80|:443)?$", "")
    path = F.when(path_of(url) == "", "/").otherwise(path_of(url))
    return F.when(host != "", F.concat(host, path, F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)))


def _rule_keys(rules: DataFrame) -> DataFrame:
    """Host rules by key, with what decides between several that fit."""
    return (rules.select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"),
                         F.col("verdict"))
            .where("host is not null").dropDuplicates(["host", "path"])
            .select(F.concat_ws("\n", "host", "path").alias("key"), F.concat("host", "path").alias("rule"),
                    F.length("host").alias("host_length"), F.length("path").alias("path_length"),
                    F.size(F.split("host", r"\.")).alias("labels"), "verdict"))


def _address_key(url: Column) -> Column:
    """The key of a single address; two line breaks in front set it apart from the keys of rules."""
    return F.concat(F.lit("\n\n"), canonical(url))


def judge_urls(urls: DataFrame, rules: DataFrame, listed: DataFrame | None = None, otherwise: str = "allow") -> DataFrame:
    """``urls`` (url) with host, path, the rule that decides and its verdict.

    ``rules`` has host, path and verdict. The longest fitting rule wins, then
    the one with the longer host. Where no rule fits, URLs that are in
    ``listed`` (url), in whatever spelling, are blocked, and all others, null
    ones included, get the verdict ``otherwise``; both have a null rule.
    Repeated rows stay; other columns of ``urls`` are returned unchanged
    unless they bear the name of a result column.
    """
    rules = _rule_keys(rules)
    shape = rules.agg(F.collect_set("path_length"), F.collect_set("labels")).first()  # as many as there are lengths
    lengths, depths = ([F.lit(n) for n in sorted(found)] or [F.lit(-1)] for found in shape)
    rules = rules.drop("path_length", "labels")
    if listed is not None:
        addresses = listed.select(_address_key(F.col("url")).alias("key")).where("key is not null").distinct()
        rules = rules.unionByName(addresses.withColumn("verdict", F.lit("block")), allowMissingColumns=True)
    bloom = BlockedBloom.build(rules.select(F.xxhash64("key").alias("hash")))
    filter_words = urls.sparkSession.sparkContext.broadcast(bloom.words)

    distinct = urls.select("url").where("url is not null").distinct()
    labels, path = F.split(host_of(F.col("url")), r"\."), path_of(F.col("url"))
    parents = F.transform(F.filter(F.array(*depths), lambda n: (n > 0) & (n <= F.size(labels))),
                          lambda n: F.array_join(F.slice(labels, -n, n), "."))
    starts = F.transform(F.filter(F.array(*lengths), lambda n: (n >= 0) & (n <= F.length(path))),
                         lambda n: F.substr(path, F.lit(1), n))
    of_rules = F.flatten(F.transform(parents, lambda host: F.transform(starts, lambda start: F.concat_ws("\n", host, start))))
    keys = distinct.select("url", F.explode(F.array_append(of_rules, _address_key(F.col("url")))).alias("key")).where(
        "key is not null")

    schema = pa.schema([("url", pa.string()), ("key", pa.string())])

    def start():
        held = BlockedBloom(filter_words.value)

        def possible(batch):
            hits = pa.array(held.may_hold(batch.column("hash").to_numpy()))
            return {name: batch.column(name).filter(hits) for name in schema.names}
        return possible

    hits = map_batches(keys.withColumn("hash", F.xxhash64("key")), schema, start)
    best = (hits.join(rules, "key").groupBy("url")
            .agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.coalesce(F.length("rule"), F.lit(-1)), "host_length")).alias("best")))
    kept = [c for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return (urls.select("url", F.struct(*kept).alias("row")).join(best, "url", "left")
            .select("row.*", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                    F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))
