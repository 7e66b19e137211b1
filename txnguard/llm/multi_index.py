"""Nearest neighbours by an inverted multi-index.

Vectors are cut in two halves, and each half is assigned to the nearest of a
few centres. The pairs of centres are cells, far more than there are centres.
A query visits cells by the sum of its two halves' nearness to the centres,
best first, until it has seen the share of all vectors that was enough on a
sample. The vectors of these cells are then ranked by their own products.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType
from pyspark.sql.window import Window

from txnguard.session import work_path

#: Vectors that centres are fitted on, and queries among them that the visited share is fitted on.
SAMPLE, TRIED = 20_000, 400
#: Vectors in a block, and queries that are compared with a block in one task, so many at a time.
BLOCK, QUERIES, STEP = 16_384, 65_536, 64


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of numbers from a list column without nulls, all of one length."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _nearest(halves: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * halves @ centres.T, axis=1)


def fit_centres(halves: np.ndarray, count: int, turns: int = 10) -> np.ndarray:
    """Centres by k-means, from a seeded start."""
    centres = halves[np.random.default_rng(0).choice(len(halves), count, replace=False)].astype(float)
    for _ in range(turns):
        cell = _nearest(halves, centres)
        sizes = np.bincount(cell, minlength=count)
        sums = np.stack([np.bincount(cell, weights, count) for weights in halves.T], axis=1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def least_score(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> float:
    """The score of the last cell to visit, if cells are visited best first until they hold ``wanted`` vectors.

    ``first`` and ``second`` are the scores of the centres of each half, and
    ``sizes`` the number of vectors by pair of centres. A heap holds for each
    centre of the first half the best pair not visited yet.
    """
    rows, columns = np.argsort(-first), np.argsort(-second)
    a, b, sizes = (-first[rows]).tolist(), (-second[columns]).tolist(), sizes[np.ix_(rows, columns)].tolist()
    heap, seen, score = [(a[0] + b[0], 0, 0)], 0, 0.0
    while heap and seen < wanted:
        score, i, j = heapq.heappop(heap)
        seen += sizes[i][j]
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
    rounding = 1e-9 * (np.abs(first).max() + np.abs(second).max())
    return -score - rounding if seen >= wanted else -np.inf


class MultiIndex:
    """Centres of both halves, and the share of all vectors to visit for the recall that is wanted."""

    def __init__(self, sample: np.ndarray, centres: int, top: int, recall: float):
        self.half = sample.shape[1] // 2
        centres = min(centres, len(sample))
        self.centres = [fit_centres(part, centres) for part in (sample[:, :self.half], sample[:, self.half:])]
        queries = sample[:TRIED].astype(float)
        cell, exact = self.cells(sample), queries @ sample.T.astype(float)
        np.fill_diagonal(exact, -np.inf)
        near = np.argsort(-exact, axis=1)[:, :top]
        coarse = self.scores(queries).reshape(len(queries), -1)[:, cell]
        # Of how many vectors each near one's cell is among the best, as a share.
        ranks = np.stack([np.searchsorted(np.sort(-row), -row[own], "right") for row, own in zip(coarse, near)])
        self.share = float(np.quantile(ranks / len(sample), recall))

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (_nearest(part, centres) for part, centres in
                         zip((vectors[:, :self.half], vectors[:, self.half:]), self.centres))
        return first * len(self.centres[1]) + second

    def halves(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return queries[:, :self.half] @ self.centres[0].T, queries[:, self.half:] @ self.centres[1].T

    def scores(self, queries: np.ndarray) -> np.ndarray:
        """Per query, the score of every cell."""
        first, second = self.halves(queries)
        return first[:, :, None] + second[:, None, :]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """One vector for each vec_id: finite numbers, not all zero, and as many as most vectors have."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & whole & F.exists("embedding", lambda x: x != 0))
    length = good.agg(F.mode(F.size("embedding"))).first()[0] or 0
    return good.where(F.size("embedding") == length).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _rank(index: MultiIndex, top: int):
    """Compares a block's vectors with the queries that visit it."""
    def run(key: tuple, vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if vectors.num_rows and queries.num_rows:
            ids, cell = vectors["vec_id"].to_numpy(), vectors["cell"].to_numpy()
            order = np.lexsort((ids, cell))
            ids, cell = ids[order], cell[order]
            own = _matrix(vectors["embedding"].combine_chunks())[order].astype(float)
            asked = _matrix(queries["embedding"].combine_chunks())
            asked_ids, least = queries["vec_id"].to_numpy(), queries["least"].to_numpy()
            present, place = np.unique(cell, return_inverse=True)
            few, longest = min(top, len(ids)), np.sqrt((own ** 2).sum(axis=1).max())
            for at in range(0, len(asked), STEP):
                part, part_ids = asked[at:at + STEP].astype(float), asked_ids[at:at + STEP]
                visited = index.scores(part).reshape(len(part), -1)[:, present] >= least[at:at + STEP, None]
                scores = np.where(visited[:, place] & (part_ids[:, None] != ids), part @ own.T, -np.inf)
                # Products of equal vectors may differ in their last places here, so near ties are summed anew.
                edge = -np.partition(-scores, few - 1, axis=1)[:, few - 1]
                edge -= 1e-12 * longest * np.sqrt((part ** 2).sum(axis=1))
                row, column = np.nonzero((scores >= edge[:, None]) & (scores > -np.inf))
                exact = (part[row] * own[column]).sum(axis=1)
                order = np.lexsort((ids[column], -exact, row))
                row, column, exact = row[order], column[order], exact[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < top
                found.append((part_ids[row[best]], ids[column[best]], exact[best]))
        columns = [np.concatenate(x) for x in zip(*found)] or [np.empty(0, int), np.empty(0, int), np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))
    return run


def find_nearest(vectors: DataFrame, every: int = 20, top: int = 20, recall: float = 0.95) -> DataFrame:
    """The ``top`` vectors of largest inner product for each whose vec_id is divisible by ``every``.

    ``vectors`` has vec_id and embedding. Returns query_id, rank (from 1),
    vec_id and score (the product in double precision), with ties to the
    smaller vec_id. A vector is no neighbour of itself. Vectors that are null,
    zero, of unusual length or hold a null or non-finite number take no part;
    if an id has several vectors, the smallest counts. All others are
    searched. ``recall`` is the share of true neighbours to find, by which a
    sample of ``SAMPLE`` vectors sets how many each query visits: few if
    vectors lie in groups, and up to half of all if they have no structure.
    """
    spark = vectors.sparkSession
    path = work_path(spark, "vectors")
    usable_vectors(vectors).write.parquet(path)
    vectors = spark.read.parquet(path)
    count = vectors.count()
    if not vectors.where(F.col("vec_id") % every == 0).head(1):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    in_sample = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)) < min(1.0, SAMPLE / count) * (1 << 40)
    sample = _matrix(vectors.where(in_sample).toArrow()["embedding"].combine_chunks())
    index = MultiIndex(sample, int(min(256, max(2, (count / 50) ** 0.5))), top, recall)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("cell", pa.array(index.cells(_matrix(batch.column("embedding")))))

    # Of equal vectors, no query needs more than the first ones.
    equal = Window.partitionBy("cell", "embedding").orderBy("vec_id")
    entries = (vectors.mapInArrow(assign, StructType([*vectors.schema, StructField("cell", LongType())]))
               .withColumn("nth", F.row_number().over(equal)).where(F.col("nth") <= top + 1).drop("nth"))
    path = work_path(spark, "cells")
    entries.write.parquet(path)
    entries = spark.read.parquet(path)
    counted = entries.groupBy("cell").count().toArrow()  # no more rows than pairs of centres
    sizes = np.zeros(len(index.centres[0]) * len(index.centres[1]), np.int64)
    sizes[counted["cell"].to_numpy()] = counted["count"].to_numpy()
    ends = np.cumsum(sizes)
    starts, table = ends - sizes, sizes.reshape(len(index.centres[0]), -1)
    wanted = max(math.ceil(index.share * int(ends[-1])), 10 * top)

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cells lie side by side in blocks; those that are larger than a block are spread over several."""
        for batch in batches:
            cell, spread = batch.column("cell").to_numpy(), batch.column("spread").to_numpy()
            yield batch.append_column("block", pa.array((starts[cell] + spread % sizes[cell]) // BLOCK))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every block that holds a part of a cell it visits."""
        full = np.flatnonzero(sizes)
        for batch in batches:
            for at in range(0, batch.num_rows, STEP):
                part = batch.slice(at, STEP)
                queries = _matrix(part.column("embedding")).astype(float)
                least = np.array([least_score(a, b, table, wanted) for a, b in zip(*index.halves(queries))])
                visited = index.scores(queries).reshape(len(queries), -1)[:, full] >= least[:, None]
                blocks = [np.unique(np.concatenate([starts[full[row]] // BLOCK, (ends[full[row]] - 1) // BLOCK,
                                                    *(np.arange(starts[cell] // BLOCK, ends[cell] // BLOCK)
                                                      for cell in full[row] if sizes[cell] > BLOCK)])) for row in visited]
                rows = np.repeat(np.arange(len(blocks)), [len(x) for x in blocks])
                part = part.take(pa.array(rows)).append_column("least", pa.array(least[rows]))
                yield part.append_column("block", pa.array(np.concatenate(blocks).astype(np.int64)))

    asked = vectors.where(F.col("vec_id") % every == 0)
    slices = -(-asked.count() // QUERIES)
    asked = asked.mapInArrow(visit, StructType([*vectors.schema, StructField("least", DoubleType()),
                                                StructField("block", LongType())]))
    asked = asked.withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.lit(slices)))
    spread = entries.withColumn("spread", F.shiftrightunsigned(F.xxhash64("vec_id"), 2))
    blocks = (spread.mapInArrow(to_blocks, StructType([*spread.schema, StructField("block", LongType())]))
              .withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long")))))
    found = (blocks.groupBy("block", "slice").cogroup(asked.groupBy("block", "slice"))
             .applyInArrow(_rank(index, top), "query_id long, vec_id long, score double"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))
