"""The trie of common beginnings of conversations.

Conversations that start with the same turns share a path from the root. To
build all paths at once, however long they are, each conversation is cut at
half its depth, each half again, and so on. What comes before a cut is named
by a hash. The upper halves and the forests below them are built in parallel,
as rows with such names; totals of lower parts are added to the upper parts in
the same way. So no step follows a conversation turn by turn, and none gathers
a conversation or the members of a node in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txnguard.session import work_path

#: Numbers a conversation's id range is divided by to list members in pieces of bounded size.
PIECE = 4096
_NODE = ["depth", "a", "b"]


def number_turns(turns: DataFrame, *order: Column) -> DataFrame:
    """Adds position (from 0, by ``order`` within each conv_id) and n_turns; rows without conv_id go.

    Rows are sorted over all tasks, so a very long conversation may span many.
    """
    keys = [F.col("conv_id"), *order]
    path = work_path(turns.sparkSession, "sorted-turns")
    (turns.where("conv_id is not null").repartitionByRange(*keys).sortWithinPartitions(*keys)
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    rows = turns.sparkSession.read.parquet(path).withColumn("part", F.shiftright("row", 33))
    parts = Window.partitionBy("conv_id")
    before = F.sum("n").over(parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = (rows.groupBy("conv_id", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
              .select("conv_id", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                      F.sum("n").over(parts).alias("n_turns")))
    return (rows.join(starts, ["conv_id", "part"]).withColumn("position", F.col("row") + F.col("shift"))
            .drop("row", "part", "shift"))


def across_cuts(rows: DataFrame, downward: bool, **totals: Column) -> DataFrame:
    """For each row, the totals over all turns above it (``downward``) or below it in its conversation.

    ``rows`` has conv_id, position and n_turns. A cut of level k parts 2^(k+1)
    positions in half. The totals of one half go to the rows of the other, for
    the cuts of all levels at once. Returns the rows with the totals, null where no
    turn is above or below.
    """
    cuts = "filter(sequence(0, length(bin(n_turns)) - 1), k -> {})"
    upper = F.expr(cuts.format("shiftright(position, k) % 2 = 0 and shiftleft(shiftright(position, k) + 1, k) < n_turns"))
    lower = F.expr(cuts.format("shiftright(position, k) % 2 = 1"))
    give, take = (upper, lower) if downward else (lower, upper)
    cut = F.expr("shiftright(position, k + 1)").alias("cut")
    key = ["conv_id", "k", "cut"]
    given = rows.withColumn("k", F.explode(give)).withColumn("cut", cut).groupBy(*key).agg(
        *(total.alias(f"sum_{name}") for name, total in totals.items()))
    taken = rows.withColumn("k", F.explode_outer(take)).withColumn("cut", cut).join(given, key, "left")
    over = {name: (F.bit_xor if downward else F.sum)(f"sum_{name}").alias(name) for name in totals}
    kept = [F.first(name).alias(name) for name in rows.columns if name not in ("conv_id", "position")]
    return taken.groupBy("conv_id", "position").agg(*kept, *over.values())


def _listed_hash(members: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of its members' ids in ascending order: joined in pieces, hashed as a stream."""
    pieces = members.groupBy(*_NODE, F.floor(F.col("conv_id") / PIECE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = state = None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(name).to_pylist() for name in (*_NODE, "ids"))):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pydict(dict(zip((*_NODE, "ends_sha256"), zip(*done)))) if done else batch.slice(0, 0)
        if node:
            yield pa.RecordBatch.from_pydict(dict(zip((*_NODE, "ends_sha256"), ([x] for x in (*node, state.hexdigest())))))

    return (pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "piece")
            .mapInArrow(run, "depth long, a long, b long, ends_sha256 string"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``turns`` has conv_id, turn, role and text, and ``conversations`` may list
    more conv_ids, those without turns. Turns are ordered by ``turn``, nulls
    first (equal ones by their content); null roles and texts are empty, and
    rows without conv_id are left out. Repeated rows are turns of their own.
    Other columns play no part. A node of depth d stands for the first d turns,
    and conversations that start with them are its members. Returns conv_id (the
    smallest member), depth, parent_conv_id (the parent's conv_id), n_convs
    (members), n_children, n_leaves (nodes without children in its subtree),
    saved_tokens (characters of turns that the members in its subtree share and
    that need to be processed only once) and ends_sha256 (hash of the ids of
    members with just d turns, ascending and joined by commas).
    """
    spark = turns.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    # The root is a turn without text that all conversations begin with.
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    slim = turns.select("conv_id", F.lit(1).alias("level"), "turn", F.xxhash64(role, text).alias("a"),
                        F.xxhash64(F.lit(1), role, text).alias("b"), F.length(text).cast("long").alias("n_chars"))
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    roots = ids.distinct().select("conv_id", F.lit(0).alias("level"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
                                  *(F.lit(0).cast("long").alias(name) for name in ("a", "b", "n_chars")))
    numbered = number_turns(slim.union(roots), F.col("level"), F.col("turn").asc_nulls_first(), F.col("a"), F.col("b"))
    own = numbered.select("conv_id", "position", "n_turns", "n_chars", F.xxhash64("position", "a").alias("own_a"),
                          F.xxhash64("position", "b").alias("own_b"))

    # A beginning is named by the hashes of its turns, in two numbers of 64 bits.
    named = across_cuts(own, True, over_a=F.bit_xor("own_a"), over_b=F.bit_xor("own_b"))
    over_a, over_b = (F.coalesce(name, F.lit(0).cast("long")) for name in ("over_a", "over_b"))
    paths = written(named.select("conv_id", "position", "n_turns", "n_chars", F.col("position").alias("depth"),
                                 over_a.alias("over_a"), over_b.alias("over_b"), over_a.bitwiseXOR(F.col("own_a")).alias("a"),
                                 over_b.bitwiseXOR(F.col("own_b")).alias("b")), "paths")

    nodes = paths.groupBy(*_NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                      *(F.first(name).alias(name) for name in ("n_chars", "over_a", "over_b")))
    nodes = written(nodes, "nodes")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("over_a").alias("a"),
                                                F.col("over_b").alias("b")).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("over_a"), F.col("b").alias("over_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    nodes = written(nodes.join(children, _NODE, "left").join(parents, ["depth", "over_a", "over_b"], "left")
                    .withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))), "linked-nodes")

    # A node's own figures stand on the path of its smallest member, so that each counts once in sums over members.
    figures = nodes.select("conv_id", F.col("depth").alias("position"), (F.col("n_children") == 0).cast("long").alias("leaf"),
                           ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"))
    placed = paths.select("conv_id", "position", "n_turns", *_NODE).join(figures, ["conv_id", "position"], "left")
    grafted = across_cuts(placed, False, leaves_below=F.sum("leaf"), saved_below=F.sum("saved"))
    zero = F.lit(0).cast("long")
    totals = grafted.groupBy(*_NODE).agg(
        *(F.sum(F.coalesce(one, zero) + F.coalesce(below, zero)).alias(name)
          for one, below, name in (("leaf", "leaves_below", "n_leaves"), ("saved", "saved_below", "saved_tokens"))))
    ends = _listed_hash(paths.where("position = n_turns - 1").select(*_NODE, "conv_id"))
    return (nodes.join(totals, _NODE).join(ends, _NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
