"""Exact and approximate quantiles and box-plot statistics.

Exact quantiles are found from ranks, not by gathering a group's values:
rows are reduced to one row per (group, value) with its count, the values
are cut into ranges at approximate quantiles, and the rank at which each
value starts is a prefix count within its range plus the counts of all
earlier ranges. A hot value is one row after the first reduction, and a
large group is spread over many ranges. Whiskers come from the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.operators.metrics import running_totals
from txnguard.session import work_path


def value_ranks(df: DataFrame, value: str, groups: Sequence[str]) -> DataFrame:
    """One row per (group, distinct value) with ``c`` (its count) and
    ``start``, the 0-based rank of its first occurrence in sorted order.

    ``df`` is read once: the result is written to the shared checkpoint folder.
    """
    groups = list(groups)
    counted = running_totals(df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("c")), groups, value, ["c"])
    path = work_path(df.sparkSession, "value-ranks")
    counted.withColumnRenamed("c_before", "start").write.parquet(path)
    return df.sparkSession.read.parquet(path)


def exact_quantiles(ranks: DataFrame, value: str, groups: Sequence[str], probs: Sequence[float],
                    names: Sequence[str]) -> DataFrame:
    """Linearly interpolated quantiles (position p(n-1) in sorted order) per group
    of ``value_ranks``, plus ``rows``, the group's value count."""
    groups = list(groups)
    # one row per group
    sizes = ranks.groupBy(*groups).agg(F.sum("c").cast("bigint").alias("rows"))
    hit = ranks.join(F.broadcast(sizes), groups)
    at = {name: F.lit(p) * (F.col("rows") - 1) for p, name in zip(probs, names)}

    def value_at(rank):
        return F.max(F.when((F.col("start") <= rank) & (rank < F.col("start") + F.col("c")), F.col(value)))

    picked = hit.groupBy(*groups, "rows").agg(
        *(value_at(F.floor(at[name])).alias(f"{name}_low") for name in names),
        *(value_at(F.ceil(at[name])).alias(f"{name}_high") for name in names))
    between = {name: F.col(f"{name}_low") + (F.col(f"{name}_high") - F.col(f"{name}_low")) * (at[name] - F.floor(at[name]))
               for name in names}
    return picked.select(*groups, "rows", *(
        F.when(F.col(f"{name}_low") == F.col(f"{name}_high"), F.col(f"{name}_low")).otherwise(between[name]).alias(name)
        for name in names))


def _finite(df: DataFrame, value: str) -> DataFrame:
    x = F.col(value).cast("double")
    return df.where(x.isNotNull() & ~F.isnan(x)).withColumn(value, x)


def _with_whiskers(values: DataFrame, quartiles: DataFrame, value: str, groups: list[str]) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    fences = quartiles.withColumn("low_fence", F.col("q1") - 1.5 * iqr) \
        .withColumn("high_fence", F.col("q3") + 1.5 * iqr)
    # one row per group
    joined = values.join(F.broadcast(fences.select(*groups, "low_fence", "high_fence")), groups)
    whiskers = joined.groupBy(*groups).agg(
        F.min(F.when(F.col(value) >= F.col("low_fence"), F.col(value))).alias("whisker_low"),
        F.max(F.when(F.col(value) <= F.col("high_fence"), F.col(value))).alias("whisker_high"))
    return quartiles.join(whiskers, groups).select(*groups, "rows", "q1", "median", "q3",
                                                   "whisker_low", "whisker_high")


def box_stats(df: DataFrame, value: str = "amt", by: Sequence[str] = ("is_fraud",)) -> DataFrame:
    """Quartiles and whiskers (furthest values within 1.5 IQR) per group.

    Nulls and NaN are skipped; every other value counts, repeats included.
    """
    groups = list(by)
    ranks = value_ranks(_finite(df, value), value, groups)
    quartiles = exact_quantiles(ranks, value, groups, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    return _with_whiskers(ranks, quartiles, value, groups)


def box_stats_approx(df: DataFrame, value: str = "amt", by: Sequence[str] = ("is_fraud",),
                     accuracy: int = 10000) -> DataFrame:
    """Box-plot statistics with sketch quartiles (rank error about n / accuracy).

    The quartiles are values of the group; the row count is exact and the
    whiskers follow the exact rule from the reported quartiles.
    """
    groups = list(by)
    values = _finite(df, value)
    q = values.groupBy(*groups).agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                    F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy).alias("q"))
    quartiles = q.select(*groups, "rows", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                         F.col("q")[2].alias("q3"))
    return _with_whiskers(values, quartiles, value, groups)


def box_outliers(df: DataFrame, stats: DataFrame, value: str = "amt", by: Sequence[str] = ("is_fraud",)) -> DataFrame:
    """Rows whose value lies beyond their group's whiskers."""
    groups = list(by)
    x = F.col(value)
    # stats has one row per group
    return _finite(df, value).join(F.broadcast(stats.select(*groups, "whisker_low", "whisker_high")), groups) \
        .where((x < F.col("whisker_low")) | (x > F.col("whisker_high"))) \
        .drop("whisker_low", "whisker_high")
