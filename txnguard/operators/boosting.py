"""Second-order (Newton) gradient boosting on log loss, with trees as flat arrays.

Each feature is first cut into at most ``max_bins`` ranges. A tree then grows
level by level. Tasks add up the gradients and Hessians of log loss by node,
feature and range. Spark sums them, and the driver picks each node's best split
from sums whose number depends on the tree's size alone. As a fit is a long row of
such sums, each is one plain job over the round's stored rows, with no query to plan. With gradient sum G
and Hessian sum H of its rows, a leaf is worth ``-step * G / (H + reg_lambda)``.

Rows travel in blocks, whose margins hold the finished trees. Each round starts from
a written table of blocks and adds the few trees that its margins lack, once for all
levels. Every ``ROUNDS_PER_TABLE`` rounds the table is written anew. So the work of a
round doesn't grow with the trees before it, and a lost executor costs one scan of its part.

Few rows are summed up in one task anyway. It can then grow all trees without a job for each level.

A fitted booster is a plain table of nodes. To score, all trees are walked at
once, one vectorised step per level.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from txnguard.session import work_path

#: One row per node: inner nodes have a feature, children and a threshold or categories; leaves have a value.
NODES = "tree int, node int, feature string, threshold double, categories array<double>, left int, right int, value double"
ROUNDS_PER_TABLE = 10
#: The sums of more partitions than this meet in a few tasks before they reach the driver.
DIRECT_SUMS = 64
#: Summing up fewer rows than this takes a task less time than its start, so parts are joined up to here.
ROWS_PER_SUM = 250_000
#: Many training rows side by side, as the bytes of their arrays.
BLOCK = "codes binary, y binary, row binary, margin binary"
_ROWS = 4096


@dataclass
class Booster:
    """Nodes of all trees side by side; ``start`` says where each tree begins.

    A row goes left if its value is at most the threshold or, at a node with
    categories, if its category is among them. Leaves are their own children.
    """
    inputs: list[str]
    start: list[int] = field(default_factory=list)
    feature: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    categories: list[list[float] | None] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)

    def add_leaf(self, value: float) -> int:
        node = len(self.value)
        for name, own in (("feature", 0), ("threshold", math.inf), ("categories", None), ("left", node),
                          ("right", node), ("value", value)):
            getattr(self, name).append(own)
        return node

    def split(self, node: int, feature: int, threshold: float, categories: list[float] | None,
              values: tuple[float, float]) -> tuple[int, int]:
        """Turns a leaf into an inner node with two leaves of these values."""
        self.feature[node], self.threshold[node], self.categories[node] = feature, threshold, categories
        self.left[node], self.right[node] = children = self.add_leaf(values[0]), self.add_leaf(values[1])
        self.value[node] = 0.0
        return children

    @property
    def rounds(self) -> int:
        """Number of trees, without the first one, which holds the starting log-odds."""
        return len(self.start) - 1

    def margin(self, columns: Sequence[str] | None = None) -> Column:
        """The log-odds of fraud as a column over the inputs, which may have other names."""
        walk = Walk(self)

        def score(*parts: pd.Series) -> pd.Series:
            return pd.Series(walk.margins(np.stack([part.to_numpy(float) for part in parts], axis=1)))
        return F.pandas_udf(score, DoubleType())(*(F.col(name).cast("double") for name in columns or self.inputs))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """The nodes as a table; numbers of nodes start at 0 in each tree."""
        rows = []
        for tree, (first, end) in enumerate(zip(self.start, [*self.start[1:], len(self.value)])):
            for node in range(first, end):
                if self.left[node] == node:
                    rows.append((tree, node - first, None, None, None, None, None, self.value[node]))
                else:
                    listed = self.categories[node]
                    rows.append((tree, node - first, self.inputs[self.feature[node]],
                                 self.threshold[node] if listed is None else None, listed,
                                 self.left[node] - first, self.right[node] - first, None))
        return spark.createDataFrame(rows, NODES)

    @classmethod
    def from_table(cls, nodes: DataFrame, inputs: Sequence[str]) -> Booster:
        made = cls(list(inputs))
        for row in sorted(nodes.collect(), key=lambda row: (row.tree, row.node)):  # bounded by rounds and depth
            if row.node == 0:
                made.start.append(len(made.value))
            node, first = made.add_leaf(row.value or 0.0), made.start[-1]
            if row.feature is not None:
                made.feature[node], made.categories[node] = made.inputs.index(row.feature), row.categories
                made.threshold[node] = math.inf if row.threshold is None else row.threshold
                made.left[node], made.right[node] = first + row.left, first + row.right
        return made


class Walk:
    """The nodes of a booster as arrays, to lead many rows through many trees at once."""

    def __init__(self, booster: Booster):
        self.start, self.feature, self.threshold, self.left, self.right, self.value = (
            np.array(getattr(booster, name)) for name in ("start", "feature", "threshold", "left", "right", "value"))
        listed = [(node, np.array(own, int)) for node, own in enumerate(booster.categories) if own is not None]
        self.most = max((int(own.max()) for _, own in listed), default=0)
        # A table of categories that go left, with a column for those that no node names.
        self.among, self.place = np.zeros((len(listed) + 1, self.most + 2), bool), np.full(len(self.left), -1)
        for n, (node, own) in enumerate(listed):
            self.among[n, own] = True
            self.place[node] = n

    def leaves(self, values: np.ndarray, trees: slice = slice(None)) -> np.ndarray:
        """The leaf that each row of ``values`` reaches in each tree."""
        out = [np.empty((0, len(self.start[trees])), int)]
        for at in range(0, len(values), _ROWS):
            part = values[at:at + _ROWS]
            rows, node = np.arange(len(part))[:, None], np.tile(self.start[trees], (len(part), 1))
            while True:
                own, place = part[rows, self.feature[node]], self.place[node]
                category = np.where((own >= 0) & (own <= self.most), own, self.most + 1).astype(int)
                goes_left = np.where(place >= 0, self.among[place, category], own <= self.threshold[node])
                further = np.where(goes_left, self.left[node], self.right[node])
                if (further == node).all():
                    break
                node = further
            out.append(node)
        return np.concatenate(out)

    def margins(self, values: np.ndarray, trees: slice = slice(None)) -> np.ndarray:
        """The sum of the values that each row reaches."""
        return self.value[self.leaves(values, trees)].sum(axis=1)


@dataclass
class BoostFit:
    booster: Booster
    #: Mean log loss of the training rows before the first round and after each.
    log_loss: list[float]


def _coded(train: DataFrame, inputs: Sequence[str], label: str, key: str, cuts: list[np.ndarray | None], bins: int,
           log_odds: float) -> DataFrame:
    """The rows as blocks: one row per batch, with the numbers of its values' ranges feature by feature.

    A category is its own range. Beside the ranges stand the labels, the hashed keys and the starting margins.
    """
    small = np.min_scalar_type(bins - 1)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(n).to_numpy(zero_copy_only=False) for n in range(len(inputs))]
            codes = np.stack([column if cut is None else np.searchsorted(cut, column) for column, cut in zip(columns, cuts)])
            y, row = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("y", "row"))
            yield _block(codes.astype(small), y.astype(np.uint8), row, np.full(len(y), log_odds))

    rows = train.select(*(F.col(name).cast("double").alias(name) for name in inputs), F.col(label).cast("double").alias("y"),
                        F.xxhash64(key).alias("row"))
    return _written(rows.mapInArrow(code, BLOCK))


def _written(blocks: DataFrame) -> DataFrame:
    path = work_path(blocks.sparkSession, "coded")
    blocks.write.parquet(path)
    return blocks.sparkSession.read.schema(BLOCK).parquet(path)


def _block(codes: np.ndarray, y: np.ndarray, row: np.ndarray, margin: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in (codes, y, row, margin)],
                                      ["codes", "y", "row", "margin"])


def _cells(batches: Iterable[pa.RecordBatch]) -> Iterator[Sequence]:
    return (block for batch in batches for block in zip(*([part.as_buffer() for part in column] for column in batch.columns)))


def _blocks(blocks: Iterable[Sequence], bins: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Ranges by feature and row, labels, hashed keys and margins of each block that holds rows."""
    small = np.min_scalar_type(bins - 1)
    for codes, *others in blocks:
        y, row, margin = (np.frombuffer(part, kind) for part, kind in zip(others, (np.uint8, np.int64, float)))
        if len(y):
            yield np.frombuffer(codes, small).reshape(-1, len(y)), y, row, margin


class _Route:
    """One tree over ranges as a table: the next node for each node and range. Leaves lead to themselves."""

    def __init__(self, booster: Booster, tree: int, bins: int):
        first, end = [*booster.start, len(booster.value)][tree:tree + 2]
        self.bins, self.depth = bins, 0
        self.feature, self.value = np.array(booster.feature[first:end]), np.array(booster.value[first:end])
        self.next = np.repeat(np.arange(end - first), bins).reshape(-1, bins)
        level = np.zeros(end - first, int)
        for node in range(first, end):
            if booster.left[node] == node:
                continue
            listed = booster.categories[node]
            goes_left = np.arange(bins) <= booster.threshold[node] if listed is None else np.isin(np.arange(bins), listed)
            sides = booster.left[node] - first, booster.right[node] - first
            self.next[node - first] = np.where(goes_left, *sides)
            level[list(sides)] = level[node - first] + 1
        self.depth = int(level.max())

    def reached(self, codes: np.ndarray) -> np.ndarray:
        """The node, counted from the root, that each row ends in."""
        node = np.zeros(codes.shape[1], int)
        for _ in range(self.depth):
            node = self.step(codes, node)
        return node

    def step(self, codes: np.ndarray, node: np.ndarray) -> np.ndarray:
        """The node that follows each row's."""
        own = codes.ravel().take(self.feature.take(node) * len(node) + np.arange(len(node)))
        return self.next.take(node * self.bins + own)


def _with_trees(blocks: DataFrame, booster: Booster, trees: range, bins: int) -> DataFrame:
    """The blocks with the values that their rows reach in these trees added to the margins."""
    routes = [_Route(booster, tree, bins) for tree in trees]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, y, row, margin in _blocks(_cells(batches), bins):
            yield _block(codes, y, row, sum((route.value.take(route.reached(codes)) for route in routes), margin))
    return blocks.mapInArrow(add, BLOCK) if routes else blocks


def _chosen(row: np.ndarray, tree: int, share: float) -> np.ndarray:
    """Whether a tree learns from a row: by a hash, so the same ones whatever the partitions."""
    mixed = (row.view(np.uint64) ^ np.uint64(tree * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(11)) < share * (1 << 53)


def _slots(booster: Booster, frontier: list[int]) -> np.ndarray:
    """The place in the frontier of each node of the last tree; the last place is for all others."""
    slot_of = np.full(len(booster.value) - booster.start[-1], len(frontier))
    slot_of[np.array(frontier, int) - booster.start[-1]] = np.arange(len(frontier))
    return slot_of


def _add(sums: np.ndarray, codes: np.ndarray, slot: np.ndarray, g: np.ndarray, h: np.ndarray, bins: int) -> None:
    """Adds a block's gradients and Hessians to the sums by feature, slot and range."""
    for n, own in enumerate(codes):
        place = slot * bins + own
        sums[0, n] += np.bincount(place, g, sums.shape[2])
        sums[1, n] += np.bincount(place, h, sums.shape[2])


def _sums(blocks: RDD, booster: Booster, frontier: list[int], bins: int, rows_share: float) -> tuple[np.ndarray, float]:
    """Sums of gradients and Hessians by frontier node of the last tree, feature and range.

    While the last tree is a single leaf, the log loss of the margins comes with them.
    """
    features, tree = len(booster.inputs), len(booster.start) - 1
    route, slots = _Route(booster, tree, bins), len(frontier) + 1
    slot_of = _slots(booster, frontier)

    def add_up(rows: Iterator[Sequence]) -> Iterator[np.ndarray]:
        sums, loss = np.zeros((2, features, slots * bins)), 0.0
        for codes, y, row, margin in _blocks(rows, bins):
            p = 1 / (1 + np.exp(-margin))
            if not route.depth:  # once a round
                loss += float((np.logaddexp(0, margin) - y * margin).sum())
            slot = slot_of.take(route.reached(codes))
            if rows_share < 1:
                slot = np.where(_chosen(row, tree, rows_share), slot, len(frontier))
            _add(sums, codes, slot, p - y, p * (1 - p), bins)
        yield np.append(sums.reshape(2, features, slots, bins)[:, :, :-1].swapaxes(1, 2), loss)

    found = blocks.mapPartitions(add_up).treeReduce(np.add, depth=1 if blocks.getNumPartitions() <= DIRECT_SUMS else 2)
    return found[:-1].reshape(2, len(frontier), features, bins), float(found[-1])


def _never_worse(g: np.ndarray, h: np.ndarray, step: float, reg_lambda: float) -> np.ndarray:
    """Whether leaves with these sums surely don't raise the log loss of their rows.

    Moving margins by d changes it by at most g * d + h * (exp(|d|) - 1 - |d|). Where frauds
    are rare, a leaf's value can be so large that it would overshoot by far.
    """
    move = step * np.abs(g) / (h + reg_lambda)
    return h * (np.exp(np.minimum(move, 700)) - 1 - move) <= np.abs(g) * move


def _best_split(g: np.ndarray, h: np.ndarray, cuts: list[np.ndarray | None], features: np.ndarray, reg_lambda: float, step: float):
    """The split of largest gain as (feature, range or categories, sums on the left), or None if none gains.

    Splits whose leaves could raise the log loss don't count.
    """
    whole_g, whole_h = g[0].sum(), h[0].sum()
    best, found = 1e-9, None
    for n in features:
        if cuts[n] is not None:
            order = np.arange(len(cuts[n]) + 1)
        else:  # in the order of their own best values, some first categories form the best left side
            order = np.flatnonzero(h[n])
            order = order[np.argsort(g[n][order] / (h[n][order] + 1e-12), kind="stable")]
        left_g, left_h = np.cumsum(g[n][order])[:-1], np.cumsum(h[n][order])[:-1]
        right_g, right_h = whole_g - left_g, whole_h - left_h
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = (left_g ** 2 / (left_h + reg_lambda) + right_g ** 2 / (right_h + reg_lambda)
                    - whole_g ** 2 / (whole_h + reg_lambda))
            safe = _never_worse(left_g, left_h, step, reg_lambda) & _never_worse(right_g, right_h, step, reg_lambda)
        gain = np.where((left_h > 1e-9) & (right_h > 1e-9) & safe, gain, -np.inf)
        if len(gain) and gain.max() > best:
            at = int(gain.argmax())
            where = at if cuts[n] is not None else sorted(map(float, order[:at + 1]))
            best, found = gain[at], (int(n), where, left_g[at], left_h[at])
    return found


def _grow_tree(booster: Booster, sums: Callable[[list[int]], tuple[np.ndarray, float]], cuts: list[np.ndarray | None],
               features: np.ndarray, max_depth: int, step: float, reg_lambda: float) -> float:
    """Adds a tree, level by level, from the ``sums`` of each frontier; returns the log loss before it, summed over the rows."""
    booster.start.append(booster.add_leaf(0.0))
    frontier, before = [booster.start[-1]], 0.0
    for level in range(max_depth):
        (g, h), loss = sums(frontier)
        if level == 0:
            before = loss
            booster.value[frontier[0]] = -step * g[0, 0].sum() / (h[0, 0].sum() + reg_lambda)
        grown = []
        for n, node in enumerate(frontier):
            split = _best_split(g[n], h[n], cuts, features, reg_lambda, step)
            if split:
                feature, where, left_g, left_h = split
                sides = (left_g, left_h), (g[n, 0].sum() - left_g, h[n, 0].sum() - left_h)
                values = tuple(float(-step * a / (b + reg_lambda)) for a, b in sides)
                listed = where if cuts[feature] is None else None
                grown += booster.split(node, feature, math.inf if listed else float(where), listed, values)
        if not grown:
            break
        frontier = grown
    return before


def _grow_in_one_task(coded: DataFrame, booster: Booster, cuts: list[np.ndarray | None], bins: int,
                      inputs_of_trees: list[np.ndarray], rows_share: float, max_depth: int, step: float,
                      reg_lambda: float) -> tuple[Booster, list[float]]:
    """The booster with a tree for each of ``inputs_of_trees``, and the summed log loss before the first and after each."""
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = list(_blocks(_cells(batches), bins))
        margins, losses = [margin for *_, margin in blocks], []

        def loss() -> float:
            return sum(float((np.logaddexp(0, margin) - y * margin).sum()) for (_, y, *_), margin in zip(blocks, margins))

        for features in inputs_of_trees:
            tree, nodes, slopes = len(booster.start), [np.zeros(len(y), int) for _, y, *_ in blocks], []
            for (_, y, *_), margin in zip(blocks, margins):
                p = 1 / (1 + np.exp(-margin))
                slopes.append((p - y, p * (1 - p)))

            def follow() -> np.ndarray:
                """Leads all rows one level down; returns the values of the tree's nodes."""
                route = _Route(booster, tree, bins)
                nodes[:] = [route.step(codes, node) for (codes, *_), node in zip(blocks, nodes)]
                return route.value

            def sums(frontier: list[int]) -> tuple[np.ndarray, float]:
                if frontier[0] != booster.start[-1]:
                    follow()
                slots, slot_of = len(frontier) + 1, _slots(booster, frontier)
                own = np.zeros((2, len(cuts), slots * bins))
                for (codes, _, row, _), node, (g, h) in zip(blocks, nodes, slopes):
                    slot = slot_of.take(node)
                    if rows_share < 1:
                        slot = np.where(_chosen(row, tree, rows_share), slot, len(frontier))
                    _add(own, codes, slot, g, h, bins)
                own = own.reshape(2, len(cuts), slots, bins)[:, :, :-1].swapaxes(1, 2)
                return np.ascontiguousarray(own), loss() if len(frontier) == 1 else 0.0

            losses.append(_grow_tree(booster, sums, cuts, features, max_depth, step, reg_lambda))
            values = follow()
            margins = [margin + values.take(node) for margin, node in zip(margins, nodes)]
        losses.append(loss())
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps((booster, losses))], pa.binary())], ["fit"])

    return pickle.loads(coded.coalesce(1).mapInArrow(grow, "fit binary").collect()[0].fit)


def _grow_in_jobs(coded: DataFrame, rows: int, booster: Booster, cuts: list[np.ndarray | None], bins: int,
                  inputs_of_trees: list[np.ndarray], rows_share: float, max_depth: int, step: float,
                  reg_lambda: float) -> tuple[Booster, list[float]]:
    """The same as ``_grow_in_one_task``, with a job for each level, for any number of rows."""
    losses, added, parts = [], 1, -(-rows // ROWS_PER_SUM)  # added: trees in the written margins
    for features in inputs_of_trees:
        if len(booster.start) - added == ROUNDS_PER_TABLE:
            coded = _written(_with_trees(coded, booster, range(added, len(booster.start)), bins))
            added = len(booster.start)
        blocks = _with_trees(coded.coalesce(parts), booster, range(added, len(booster.start)), bins).rdd.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            losses.append(_grow_tree(booster, lambda frontier: _sums(blocks, booster, frontier, bins, rows_share), cuts, features,
                                     max_depth, step, reg_lambda))
        finally:
            blocks.unpersist()
    final = _with_trees(coded, booster, range(added, len(booster.start)), bins).rdd
    leaf = Booster(booster.inputs, *([own] for own in (0, 0, math.inf, None, 0, 0, 0.0)))
    return booster, [*losses, _sums(final, leaf, [0], bins, 1.0)[1]]


def fit_newton_boost(train: DataFrame, inputs: Sequence[str], label: str = "is_fraud", key: str = "trans_num",
                     nominal: Sequence[str] = ("category_index",), rounds: int = 50, max_depth: int = 6, step: float = 0.3,
                     reg_lambda: float = 1.0, max_bins: int = 64, rows_share: float = 1.0, inputs_share: float = 1.0,
                     seed: int = 42, in_one_task: bool = False) -> BoostFit:
    """Fits ``rounds`` trees to the 0/1 ``label`` of non-null rows.

    ``nominal`` inputs hold category numbers from 0. With ``rows_share`` or
    ``inputs_share`` below 1, each tree learns from that share of the rows
    (by a hash of ``key``) and of the inputs. ``in_one_task`` is
    for at most ``ROWS_PER_SUM`` rows; without it, the sums of each level are a job.
    """
    shares = [n / max_bins for n in range(1, max_bins)]
    value = {name: F.col(name).cast("double") for name in inputs}
    found = train.agg(F.count("*").alias("_rows"), F.avg(F.col(label).cast("double")).alias("_rate"),
                      *(F.max(of).alias(name) if name in nominal else F.percentile_approx(of, shares, 10_000).alias(name)
                        for name, of in value.items())).first()
    if not found["_rows"]:
        raise ValueError("no training rows")
    ends = {name: np.array(found[name] or [], float) for name in inputs if name not in nominal}
    cuts = [np.unique(ends[name][~np.isnan(ends[name])]) if name in ends else None for name in inputs]
    bins = max(max_bins, *(int(found[name] or 0) + 1 for name in inputs if name in nominal), 1)
    rate = min(max(found["_rate"], 1e-6), 1 - 1e-6)
    booster = Booster(list(inputs))
    booster.start.append(booster.add_leaf(math.log(rate / (1 - rate))))
    draw = np.random.default_rng(seed)
    chosen = [np.sort(draw.choice(len(inputs), max(1, round(inputs_share * len(inputs))), replace=False)) for _ in range(rounds)]
    coded = _coded(train, inputs, label, key, cuts, bins, booster.value[0])
    settings = booster, cuts, bins, chosen, rows_share, max_depth, step, reg_lambda
    booster, losses = _grow_in_one_task(coded, *settings) if in_one_task else _grow_in_jobs(coded, found["_rows"], *settings)
    for node, listed in enumerate(booster.categories):
        if listed is None and booster.left[node] != node:
            booster.threshold[node] = float(cuts[booster.feature[node]][int(booster.threshold[node])])
    return BoostFit(booster, [loss / found["_rows"] for loss in losses])
