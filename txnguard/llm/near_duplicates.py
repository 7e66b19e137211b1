"""Near duplicates by MinHash with circulant permutations, confirmed on full shingle sets.

One permutation scatters a document's shingles over a circle of 2^32 places; a
second one ranks the places. Turning the circle by one place at a time gives
all coordinates of the signature from these two permutations. Documents that
agree in a whole band of coordinates are compared exactly.

Groups of copies may hold a large part of a corpus, so no step makes all pairs
of a group. Documents of the same words are one class with one representative.
Representatives are linked in turns. In the first, each is compared with the
hub of each band it shares: the one that shares most with others, as an
original does with its altered copies. While many pairs lie between groups,
a few documents outside a band's largest group are compared with all others in
the band. The pairs left between groups are then made, so no link between
groups is lost. Only texts that share bands but are not linked, even over
others, meet in numbers.
"""

from __future__ import annotations

import hashlib
import math
from functools import reduce
from itertools import count
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.llm.batches import map_batches, texts_of
from txnguard.llm.bloom import may_be_in
from txnguard.llm.components import connected_components
from txnguard.llm.word_hashes import hash_words, words_of
from txnguard.session import work_path

#: Coordinates of a signature, and the chance to miss a pair of just the wanted similarity that bands may have.
COORDINATES, MISSED = 200, 2e-7
#: Coordinates also give one bit each, in three 64-bit words; pairs with too few equal bits are dropped.
BIT_WORDS = 3
#: Documents of a band that are compared with all others in a turn.
PIVOTS = 4
#: Turns go on while there are more pairs between groups than this for each place in a band, and a turn settles a quarter.
FEW_PAIRS, SETTLED = 2, 0.25
_TURNS = np.arange(COORDINATES, dtype=np.uint32)
_ODD = np.uint64(0x9E3779B97F4A7C15) ** np.arange(1, COORDINATES + 1, dtype=np.uint64)


def band_rows(percent: int) -> int:
    """The most coordinates a band can have to find pairs of this similarity: 5 for 80, in 40 bands."""
    fit = [rows for rows in range(1, COORDINATES + 1)
           if (1 - (percent / 100) ** rows) ** (COORDINATES // rows) < MISSED]
    if not fit:
        raise ValueError(f"signatures are too short to find pairs of {percent} percent")
    return max(fit)


def least_equal_bits(percent: int) -> int:
    """5.5 standard deviations under the mean of pairs of this similarity: 150 for 80."""
    bits, equal = 64 * BIT_WORDS, (1 + percent / 100) / 2
    return round(bits * equal - 5.5 * math.sqrt(bits * equal * (1 - equal)))


def shingles_of(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    """Runs of ``size`` words; fewer words are one run, and no words none."""
    if len(words) < size:
        return {tuple(words)} if words else set()
    return set(zip(*(words[first:] for first in range(size))))


def _hashed_shingles(words: list[bytes], size: int) -> np.ndarray:
    words = hash_words(words)
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    return np.unique(sum(words[k:k + count] * _ODD[k] for k in range(size)) + np.uint64(size))


def _ranked(places: np.ndarray) -> np.ndarray:
    """The second permutation, of the numbers below 2^32."""
    places ^= places >> np.uint32(16)
    places *= np.uint32(0x85EBCA6B)
    places ^= places >> np.uint32(13)
    places *= np.uint32(0xC2B2AE35)
    return places


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each turn of the circle, the least rank of any shingle's place."""
    places = (shingles * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_TURNS), 0xFFFFFFFF, np.uint32)
    for first in range(0, len(places), 256):
        np.minimum(least, _ranked(places[first:first + 256, None] + _TURNS).min(axis=0), out=least)
    return least


def sign(docs: DataFrame, size: int, percent: int = 80) -> DataFrame:
    """Per row: doc_id, n_shingles, a 128-bit digest of the words, the band keys and the bits."""
    width = band_rows(percent)
    bands = COORDINATES // width
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("words", pa.binary()),
                        ("bands", pa.list_(pa.int64())),
                        *((f"bits_{k}", pa.int64()) for k in range(BIT_WORDS))])

    def start():
        def work(batch):
            rows = []
            for text in texts_of(batch):
                words = words_of(text)
                shingles = _hashed_shingles(words, size)
                if not len(shingles):
                    rows.append((0, b"", [], *[0] * BIT_WORDS))
                    continue
                coordinates = signature(shingles)
                keys = (coordinates[:bands * width].reshape(bands, width) * _ODD[:width]).sum(axis=1) + _ODD[:bands]
                # The lowest bits of products say little; the eleventh is well mixed.
                bits = np.packbits((coordinates[:64 * BIT_WORDS] >> np.uint32(10)).astype(np.uint8) & 1).view(np.int64)
                digest = hashlib.blake2b(b" ".join(words), digest_size=16).digest()
                rows.append((len(shingles), digest, keys.view(np.int64), *bits.tolist()))
            return {"doc_id": batch.column("doc_id"), **dict(zip(schema.names[1:], zip(*rows)))}
        return work

    return map_batches(docs.select("doc_id", "text"), schema, start)


def _may_link(percent: int) -> Column:
    """Whether sizes and bits of the signatures x and y allow a similarity of ``percent``."""
    equal = sum((F.lit(64) - F.bit_count(F.col(f"x.bits_{k}").bitwiseXOR(F.col(f"y.bits_{k}"))).cast("int")
                 for k in range(BIT_WORDS)), F.lit(0))
    few, many = F.least("x.n_shingles", "y.n_shingles"), F.greatest("x.n_shingles", "y.n_shingles")
    return (few * 100 >= many * percent) & (equal >= least_equal_bits(percent))


def confirm(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have a similarity of ``percent`` or more.

    ``pairs`` is a written table. A Bloom filter of bounded size keeps the
    texts of other documents out of the shuffle.
    """
    ids = pairs.select("a").union(pairs.select("b")).distinct()
    texts = docs.select("doc_id", "text").where(may_be_in(F.col("doc_id"), ids))
    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def start():
        last = None, set()

        def compare(batch):
            nonlocal last
            similar = []
            for a, b in zip(texts_of(batch, "text_a"), texts_of(batch, "text_b")):
                if b != last[0]:  # the pairs of a hub follow each other
                    last = b, shingles_of(words_of(b), size)
                a, b = shingles_of(words_of(a), size), last[1]
                shared = len(a & b)
                similar.append(shared > 0 and 100 * shared >= percent * (len(a) + len(b) - shared))
            return {name: batch.column(name).filter(pa.array(similar)) for name in ("a", "b")}
        return compare

    return map_batches(both, schema, start)


def _written(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _open_bands(placed: DataFrame) -> DataFrame:
    """Bands with members of several groups: band, main (the largest group there) and the number of pairs between groups."""
    size = F.col("size")
    return (placed.groupBy("band", "component").agg(F.count("*").cast("double").alias("size")).groupBy("band")
            .agg(F.max(F.struct("size", "component"))["component"].alias("main"), F.count("*").alias("groups"),
                 ((F.sum(size) * F.sum(size) - F.sum(size * size)) / 2).alias("pairs"))
            .where("groups > 1").drop("groups"))


def _pairs_of_pivots(placed: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs of each band's pivots with its members of other groups.

    At first the pivot is the hub, later ``PIVOTS`` random members outside the largest group.
    """
    if turn:
        orders = [F.xxhash64("member", F.lit(turn * PIVOTS + k)) for k in range(PIVOTS)]
        choice = placed.where("component != main")
    else:
        orders, choice = [F.col("rank")], placed
    names = [f"top_{k}" for k in range(len(orders))]
    tops = choice.groupBy("band").agg(*(F.max(order).alias(name) for order, name in zip(orders, names)))
    is_top = reduce(or_, (order == F.col(name) for order, name in zip(orders, names)))
    pivots = choice.join(tops, "band").where(is_top).select("band", _facts("y"))
    return placed.select("band", _facts("x")).join(pivots, "band").where(
        (F.col("x.component") != F.col("y.component")) & _may_link(percent))


def _pairs_between_groups(placed: DataFrame, percent: int) -> DataFrame:
    """All pairs of members of a band that are in different groups; one of two is always outside the largest."""
    outside = placed.where("component != main").select("band", "main", _facts("x"))
    return outside.join(placed.select("band", _facts("y")), "band").where(
        (F.col("x.component") != F.col("y.component")) & _may_link(percent)
        & ((F.col("y.component") == F.col("main")) | (F.col("x.component") < F.col("y.component"))))


def _facts(name: str) -> Column:
    return F.struct("member", "component", "rank", "n_shingles", *(f"bits_{k}" for k in range(BIT_WORDS))).alias(name)


def _link_in_turns(bands: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The groups of documents linked over shared bands: node, component.

    ``bands`` is a written table of band, member, rank and the facts of a signature.
    """
    places, before = bands.count(), math.inf
    groups = tried = None
    for turn in count():
        if groups is None:
            placed = bands.withColumn("component", F.col("member"))
        else:
            placed = (bands.join(groups.withColumnRenamed("node", "member"), "member", "left")
                      .withColumn("component", F.coalesce("component", "member")))
        marks = _written(_open_bands(placed), "open-bands")
        left = marks.agg(F.sum("pairs")).first()[0]
        if not left:
            return groups if groups is not None else bands.select(F.col("member").alias("node"),
                                                                  F.col("member").alias("component")).limit(0)
        placed = _written(placed.join(marks.select("band", "main"), "band"), "placed")
        last = turn > 0 and (left <= FEW_PAIRS * places or left > before * (1 - SETTLED))
        pairs = _pairs_between_groups(placed, percent) if last else _pairs_of_pivots(placed, turn, percent)
        hub = F.struct("x.rank", "x.member") > F.struct("y.rank", "y.member")
        pairs = pairs.select(F.when(hub, F.col("y.member")).otherwise(F.col("x.member")).alias("a"),
                             F.when(hub, F.col("x.member")).otherwise(F.col("y.member")).alias("b")).distinct()
        pairs = _written(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
        links = confirm(pairs, docs, size, percent)
        if groups is not None:
            links = links.union(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
        groups = connected_components(links)
        if last:
            return groups
        tried = pairs if tried is None else tried.union(pairs)
        before = left


def group_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Links documents of similar shingle sets and names each one's group.

    ``docs`` has doc_id (unique) and text. Words are split at ASCII white
    space, A-Z in lower case; a shingle is ``size`` words. Documents are linked
    if they share ``percent`` or more of their joint shingles. Returns doc_id,
    n_shingles, component_id (the smallest id reachable over links) and kept
    (whether that is the document itself), one row per row of ``docs``. Null
    texts and those without words have no shingles and no links.
    """
    signed = _written(sign(docs, size, percent), "signatures")
    classes = _written(signed.where("n_shingles > 0").groupBy("words").agg(F.min("doc_id").alias("member")), "classes")

    own = signed.join(classes.select(F.col("member").alias("doc_id")), "doc_id", "left_semi").withColumnRenamed(
        "doc_id", "member")
    keys = own.select(F.explode("bands").alias("band"), "member").distinct()
    shared = keys.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    keys = _written(keys.join(shared, "band"), "keys")
    # Members of large bands rank first; the hash tells equal ones apart.
    rank = F.shiftleft(F.sum("members"), 20) + F.pmod(F.xxhash64("member"), F.lit(1 << 20))
    facts = (keys.groupBy("member").agg(rank.alias("rank"))
             .join(own.select("member", "n_shingles", *(f"bits_{k}" for k in range(BIT_WORDS))).distinct(), "member"))
    bands = _written(keys.select("band", "member").join(facts, "member"), "bands")
    groups = _link_in_turns(bands, docs, size, percent)

    classes = classes.join(groups.withColumnRenamed("node", "member"), "member", "left")
    return (signed.select("doc_id", "n_shingles", "words").join(classes, "words", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "member", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
