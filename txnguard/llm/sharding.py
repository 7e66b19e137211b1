"""Packing a corpus into shards of nearly equal size by best fit, largest first.

Rows with equal texts form a group that stays in one shard. Groups are packed
from the largest down; each enters the shard with the least room that still
holds it, found in a balanced tree of remaining capacities. The groups of a
huge corpus don't fit one machine, but their sizes do: groups of one size
follow each other into the same shard until it is full, so the driver packs
one run for each distinct size, and Spark deals the groups of a size out by
their number. A corpus of n bytes has fewer than ``sqrt(2 n)`` distinct sizes.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnguard.session import work_path

#: Groups with more than this share of all rows are placed without a shuffle of their rows; fewer than its inverse can be.
HOT = 1 / 65_536
#: Rows of a shard, or groups of a size, are numbered in parts of about this many, each counted on its own.
PART = 65_536


class CapacityTree:
    """Remaining capacities of bins in a height-balanced search tree.

    A node is (key, left, right, height) with key (room, bin); nodes are
    never changed, so every operation returns a new root.
    """

    @staticmethod
    def _node(key, left, right):
        return key, left, right, 1 + max(left[3] if left else 0, right[3] if right else 0)

    @classmethod
    def _balanced(cls, key, left, right):
        lean = (left[3] if left else 0) - (right[3] if right else 0)
        if lean > 1:
            if (left[1][3] if left[1] else 0) < (left[2][3] if left[2] else 0):
                inner = left[2]
                left = cls._node(inner[0], cls._node(left[0], left[1], inner[1]), inner[2])
            return cls._node(left[0], left[1], cls._node(key, left[2], right))
        if lean < -1:
            if (right[2][3] if right[2] else 0) < (right[1][3] if right[1] else 0):
                inner = right[1]
                right = cls._node(inner[0], inner[1], cls._node(right[0], inner[2], right[2]))
            return cls._node(right[0], cls._node(key, left, right[1]), right[2])
        return cls._node(key, left, right)

    @classmethod
    def insert(cls, root, key):
        if root is None:
            return cls._node(key, None, None)
        if key < root[0]:
            return cls._balanced(root[0], cls.insert(root[1], key), root[2])
        return cls._balanced(root[0], root[1], cls.insert(root[2], key))

    @classmethod
    def remove(cls, root, key):
        if key < root[0]:
            return cls._balanced(root[0], cls.remove(root[1], key), root[2])
        if key > root[0]:
            return cls._balanced(root[0], root[1], cls.remove(root[2], key))
        if root[1] is None or root[2] is None:
            return root[1] or root[2]
        heir = root[2]
        while heir[1]:
            heir = heir[1]
        return cls._balanced(heir[0], root[1], cls.remove(root[2], heir[0]))

    @staticmethod
    def tightest(root, size):
        """The least key whose room is at least ``size``, or None."""
        best = None
        while root:
            if root[0][0] >= size:
                best, root = root[0], root[1]
            else:
                root = root[2]
        return best


def best_fit_decreasing(runs: list[tuple[int, int]], capacity: int, most: float = math.inf
                        ) -> list[tuple[int, int, int]] | None:
    """Packs runs of (size, count), sorted from large to small: pieces of (size, count, bin) in that order.

    A bin that is the tightest for one item stays so for the next of the same
    size, until it is full; so this equals packing item by item. A bin is
    opened when no open one has room; None if that takes more than ``most`` bins.
    """
    tree, bins, placed = None, 0, []
    for size, left in runs:
        while left:
            found = CapacityTree.tightest(tree, size)
            if found:
                tree = CapacityTree.remove(tree, found)
            elif bins < most and size <= capacity:
                found, bins = (capacity, bins), bins + 1
            else:
                return None
            room, bin = found
            count = min(left, room // size)
            tree = CapacityTree.insert(tree, (room - count * size, bin))
            placed.append((size, count, bin))
            left -= count
    return placed


def pack_evenly(runs: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """Packs runs of (size, count), sorted from large to small, into ``shards`` bins as equal as they allow.

    A size above an equal share gets a bin of its own. The rest is packed at
    the least tried capacity that needs no more bins: an equal share and a
    slack that starts at a ten-thousandth and doubles. Returns pieces of
    (size, count, bin).
    """
    total, alone, rest = sum(size * count for size, count in runs), [], list(reversed(runs))
    while rest and len(alone) < shards - 1 and rest[-1][0] * (shards - len(alone)) >= total:
        size, count = rest.pop()
        if count > 1:
            rest.append((size, count - 1))
        total -= size
        alone.append((size, 1, len(alone)))
    rest.reverse()
    share = math.ceil(total / (shards - len(alone)))
    slack = max(1, share // 10_000)
    while (placed := best_fit_decreasing(rest, share + slack, shards - len(alone))) is None:
        slack *= 2
    return alone + [(size, count, len(alone) + bin) for size, count, bin in placed]


def _written(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def shard_by_size(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Deals all rows of ``docs`` (doc_id, text) out to ``shards`` shards of nearly equal bytes.

    Returns doc_id, size (UTF-8 bytes plus one), text_crc32, shard and slot,
    the row's number in its shard from 0 without gaps. Rows of equal texts
    share a shard; null texts are one such group, of size one each and with a
    null checksum. If one group is larger than an equal share, its shard is
    larger by as much. The row sizes are written once to the shared
    checkpoint folder, so texts are read once.
    """
    text = F.col("text")
    # Two 64-bit hashes with different starts tell texts apart.
    rows = _written(docs.select("doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
                                F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("first"),
                                F.xxhash64(F.lit(1), text).alias("second")), "sizes")
    groups = _written(rows.groupBy("first", "second").agg(F.sum("size").alias("bytes"), F.count("*").alias("members")),
                      "groups")
    placed = _written(_place(groups, shards), "placed-groups")

    n_rows = rows.count()
    hot = F.col("members") > HOT * n_rows
    near = rows.join(F.broadcast(placed.where(hot).select("first", "second", "shard")), ["first", "second"], "left")
    far = near.where("shard is null").drop("shard").join(placed.where(~hot).select("first", "second", "shard"),
                                                         ["first", "second"])
    part = F.pmod(F.xxhash64("doc_id", "first"), F.lit(1 + n_rows // (shards * PART)))
    dealt = near.where("shard is not null").unionByName(far).withColumn("part", part)
    return number_rows(dealt, "shard", ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot")


def _place(groups: DataFrame, shards: int) -> DataFrame:
    """Adds the shard of each group (first, second, bytes) by best fit, largest first."""
    runs = sorted(((run.bytes, run.groups) for run in groups.groupBy("bytes").agg(F.count("*").alias("groups")).collect()),
                  reverse=True)
    counts, ends, bins = dict(runs), {}, {}
    for size, count, bin in pack_evenly(runs, shards):
        before = ends.setdefault(size, [])
        before.append(count + (before[-1] if before else 0))
        bins.setdefault(size, []).append(bin)
    pieces = groups.sparkSession.createDataFrame(pa.table(
        {"bytes": list(counts), "groups": list(counts.values()), "ends": [ends[size] for size in counts],
         "bins": [bins[size] for size in counts]},
        pa.schema([("bytes", pa.int64()), ("groups", pa.int64()), ("ends", pa.list_(pa.int64())),
                   ("bins", pa.list_(pa.int32()))])))
    part = F.pmod("first", 1 + F.floor(F.col("groups") / PART))
    numbered = number_rows(groups.join(pieces, "bytes").withColumn("part", part), "bytes", ["first", "second"], "number")
    full = F.size(F.filter("ends", lambda end: end <= F.col("number")))
    return numbered.select("first", "second", "members", F.get("bins", full).alias("shard"))


def number_rows(rows: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Numbers the rows of each ``key`` from 0 without gaps, in a new column.

    ``part`` splits the rows of a key; each part is numbered on its own,
    after the rows of the parts before it.
    """
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(key, "part").count().select(
        key, "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy(key, "part").orderBy(*order)
    return (rows.withColumn("place", F.row_number().over(within)).join(offsets, [key, "part"])
            .withColumn(name, (F.col("offset") + F.col("place") - 1).cast("long"))
            .drop("part", "place", "offset"))
