"""Evaluation of scored tables.

Every metric here takes a table of (label, prediction, score) rows, keyed
by model or any other grouping, rather than a fitted model, so archived
scores and fresh scores are evaluated the same way.

Confusion-based metrics come from one grouped count per model. The area
under the ROC curve is exact (ties count one half) and distributed: rows
are first reduced to one row per distinct score, then range-bucketed by
approximate quantiles so that running counts are computed per bucket and
per group, never in a single task. The best threshold comes from the same counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnguard.functions.rounding import round_half_even
from txnguard.session import work_path


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def to_long(df: DataFrame, members: dict[str, tuple[str, str | None]], label: str = "is_fraud",
            keep: Sequence[str] = ()) -> DataFrame:
    """Wide per-model columns to (model, label, prediction, score) rows.

    ``members`` maps a model name to its (prediction column, score column).
    A single ``stack`` generator: no shuffle and no materialisation.
    """
    parts = []
    for name, (pred, score) in members.items():
        parts += [F.lit(name), F.col(pred).cast("int"),
                  F.col(score).cast("double") if score else F.lit(None).cast("double")]
    stacked = F.inline(F.array(*[F.struct(parts[i].alias("model"), parts[i + 1].alias("prediction"),
                                          parts[i + 2].alias("score"))
                                 for i in range(0, len(parts), 3)]))
    return df.select(*keep, F.col(label).cast("int").alias("label"), stacked)


def confusion_counts(long_df: DataFrame, groups: Sequence[str] = ("model",)) -> DataFrame:
    """tp, fp, fn, tn per group over rows whose prediction is present."""
    d = long_df.where(F.col("prediction").isNotNull())
    p, y = F.col("prediction"), F.col("label")
    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")
    return d.groupBy(*groups).agg(count_if((p == 1) & (y == 1)).alias("tp"),
                                  count_if((p == 1) & (y == 0)).alias("fp"),
                                  count_if((p == 0) & (y == 1)).alias("fn"),
                                  count_if((p == 0) & (y == 0)).alias("tn"))


def _class_stats(c: DataFrame) -> DataFrame:
    """Per-class precision, recall and F1 columns from confusion counts."""
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    return c.select("*", p1.alias("precision_1"), r1.alias("recall_1"),
                    p0.alias("precision_0"), r0.alias("recall_0")) \
        .withColumn("f1_1", _ratio(2 * F.col("precision_1") * F.col("recall_1"),
                                   F.col("precision_1") + F.col("recall_1"))) \
        .withColumn("f1_0", _ratio(2 * F.col("precision_0") * F.col("recall_0"),
                                   F.col("precision_0") + F.col("recall_0"))) \
        .withColumn("support_1", (tp + fn).cast("bigint")) \
        .withColumn("support_0", (tn + fp).cast("bigint")) \
        .withColumn("rows", (tp + fp + fn + tn).cast("bigint"))


def fraud_class_metrics(counts: DataFrame, groups: Sequence[str] = ("model",)) -> DataFrame:
    """Precision, recall and F1 of class 1."""
    s = _class_stats(counts)
    return s.select(*groups, F.col("precision_1").alias("precision"), F.col("recall_1").alias("recall"),
                    F.col("f1_1").alias("f1"))


def precision_recall_by_label(counts: DataFrame, groups: Sequence[str] = ("model",)) -> DataFrame:
    """Precision and recall of each class, one row per group and label."""
    s = _class_stats(counts)
    return s.select(*groups, F.inline(F.array(
        F.struct(F.lit(0).alias("label"), F.col("precision_0").alias("precision"), F.col("recall_0").alias("recall")),
        F.struct(F.lit(1).alias("label"), F.col("precision_1").alias("precision"), F.col("recall_1").alias("recall")))))


def _weighted(a0: str, a1: str) -> Column:
    return _ratio(F.col(a0) * F.col("support_0") + F.col(a1) * F.col("support_1"), F.col("rows"))


def weighted_f1(counts: DataFrame, groups: Sequence[str] = ("model",)) -> DataFrame:
    """Support-weighted F1 over both classes."""
    s = _class_stats(counts)
    return s.select(*groups, _weighted("f1_0", "f1_1").alias("weighted_f1"))


def overall_metrics(counts: DataFrame, groups: Sequence[str] = ("model",)) -> DataFrame:
    """Accuracy, weighted precision and weighted recall."""
    s = _class_stats(counts)
    return s.select(*groups, _ratio(F.col("tp") + F.col("tn"), F.col("rows")).alias("accuracy"),
                    _weighted("precision_0", "precision_1").alias("weighted_precision"),
                    _weighted("recall_0", "recall_1").alias("weighted_recall"))


def error_metrics(counts: DataFrame, groups: Sequence[str] = ("model",)) -> DataFrame:
    """Mean squared error and R-squared of the hard 0/1 predictions."""
    s = _class_stats(counts)
    n = F.col("rows").cast("double")
    mse = (F.col("fp") + F.col("fn")) / n
    share = F.col("support_1") / n
    var = share * (1 - share)
    return s.select(*groups, mse.alias("mse"), F.when(var > 0, 1 - mse / var).alias("r2"))


def classification_report(counts: DataFrame, groups: Sequence[str] = ("model",)) -> DataFrame:
    """Per-class, accuracy, macro and weighted rows, as a classification report."""
    s = _class_stats(counts)
    acc = _ratio(F.col("tp") + F.col("tn"), F.col("rows"))
    null = F.lit(None).cast("double")

    def row(name, p, r, f, sup):
        return F.struct(F.lit(name).alias("row"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        sup.cast("bigint").alias("support"))
    mean2 = lambda a, b: (F.col(a) + F.col(b)) / 2
    return s.select(*groups, F.inline(F.array(
        row("0", F.col("precision_0"), F.col("recall_0"), F.col("f1_0"), F.col("support_0")),
        row("1", F.col("precision_1"), F.col("recall_1"), F.col("f1_1"), F.col("support_1")),
        row("accuracy", null, null, acc, F.col("rows")),
        row("macro avg", mean2("precision_0", "precision_1"), mean2("recall_0", "recall_1"),
            mean2("f1_0", "f1_1"), F.col("rows")),
        row("weighted avg", _weighted("precision_0", "precision_1"), _weighted("recall_0", "recall_1"),
            _weighted("f1_0", "f1_1"), F.col("rows")))))


def _count_below(sorted_col: str, value_col: str, length: int):
    """Number of entries of a sorted array below a value, by binary search.

    Steps down through powers of two, so each row reads about log2(length)
    entries instead of all of them.
    """
    top = 1
    while top * 2 <= length:
        top *= 2
    steps = F.array(*[F.lit(1 << k) for k in range(top.bit_length() - 1, -1, -1)])
    arr, value = F.col(sorted_col), F.col(value_col)
    return F.aggregate(steps, F.lit(0),
                       lambda lo, step: lo + F.when(F.try_element_at(arr, lo + step) < value, step).otherwise(0))


def running_totals(per_value: DataFrame, groups: Sequence[str], value: str, totals: Sequence[str],
                   buckets: int = 512, accuracy: int = 10000) -> DataFrame:
    """Adds ``<total>_before`` for each of ``totals``: its sum over all smaller values of the group.

    ``per_value`` has one row per group and value; it is written once, as it is
    read twice. Work is spread over ``buckets`` value ranges per group, so no
    task sums a whole group.
    """
    path = work_path(per_value.sparkSession, "per-value")
    per_value.write.parquet(path)
    per_value, groups = per_value.sparkSession.read.parquet(path), list(groups)
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = per_value.groupBy(*groups).agg(F.percentile_approx(value, fractions, accuracy).alias("cuts"))
    # one row per group, each holding buckets - 1 doubles
    bucketed = per_value.join(F.broadcast(cuts), groups) \
        .withColumn("bucket", _count_below("cuts", value, buckets - 1)).drop("cuts")
    in_bucket = Window.partitionBy(*groups, "bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*groups).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucketed.groupBy(*groups, "bucket").agg(*(F.sum(t).alias(f"sum_{t}") for t in totals)) \
        .select(*groups, "bucket", *(F.coalesce(F.sum(f"sum_{t}").over(earlier), F.lit(0)).alias(f"offset_{t}") for t in totals))
    before = {f"{t}_before": F.coalesce(F.sum(t).over(in_bucket), F.lit(0)) for t in totals}
    joined = bucketed.withColumns(before).join(F.broadcast(offsets), [*groups, "bucket"])
    return joined.withColumns({f"{t}_before": F.col(f"{t}_before") + F.col(f"offset_{t}") for t in totals}) \
        .drop("bucket", *(f"offset_{t}" for t in totals))


def class_counts(long_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Rows of each class per group and score: pos and neg."""
    return long_df.where(F.col("score").isNotNull() & F.col("label").isNotNull()).groupBy(*groups, "score") \
        .agg(F.sum(F.col("label")).cast("bigint").alias("pos"), F.sum(1 - F.col("label")).cast("bigint").alias("neg"))


def roc_auc(long_df: DataFrame, groups: Sequence[str] = ("model",), buckets: int = 512,
            accuracy: int = 10000) -> DataFrame:
    """Exact area under the ROC curve per group, tied scores counting one half.

    AUC = sum over positives of (negatives scoring below + half the
    negatives scoring equal) / (positives * negatives). Null when a class
    is absent.
    """
    groups = list(groups)
    if not groups:
        whole = roc_auc(long_df.withColumn("_all", F.lit(0)), ["_all"], buckets, accuracy)
        return whole.drop("_all")
    counted = running_totals(class_counts(long_df, groups), groups, "score", ["neg"], buckets, accuracy)
    dec = "decimal(38,0)"
    twice_wins = F.col("pos").cast(dec) * (2 * F.col("neg_before") + F.col("neg")).cast(dec)
    agg = counted.groupBy(*groups).agg(F.sum(twice_wins).alias("w"), F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    auc = F.when((F.col("p") > 0) & (F.col("n") > 0),
                 F.col("w").cast("double") / (2.0 * F.col("p").cast("double") * F.col("n").cast("double")))
    return agg.select(*groups, auc.alias("auc"))


def best_thresholds(long_df: DataFrame, groups: Sequence[str] = ("model",)) -> DataFrame:
    """Per group, the score at or above which flagging rows gives the highest F1; ties take the higher score.

    Null for groups without a positive row. F1 = 2 tp / (tp + fp + positives)
    is compared as an exact fraction, by its first 36 decimal places.
    """
    groups = list(groups)
    counted = running_totals(class_counts(long_df, groups), groups, "score", ["pos", "neg"])
    sums = counted.groupBy(*groups).agg(F.sum("pos").alias("all_pos"), F.sum("neg").alias("all_neg"))
    tp = F.col("all_pos") - F.col("pos_before")
    rows = counted.join(F.broadcast(sums), groups).select(  # one row per group
        *groups, "score", "all_pos", tp.cast("decimal(18,0)").alias("tp"),
        (tp + F.col("all_neg") - F.col("neg_before") + F.col("all_pos")).cast("decimal(18,0)").alias("whole"))
    shift = "cast(1000000000000000000 as decimal(19,0))"
    rows = rows.withColumn("first", F.expr(f"tp * {shift} div whole")) \
        .withColumn("then", F.expr(f"cast(tp * {shift} - first * whole as decimal(18,0)) * {shift} div whole"))
    best = F.max(F.struct("first", "then", "score"))["score"]
    return rows.groupBy(*groups).agg(F.when(F.max("all_pos") > 0, best).alias("threshold"))


def round_columns(df: DataFrame, cols: Sequence[str], scale: int = 4) -> DataFrame:
    """Round the named double columns half to even on the stored value."""
    return df.select(*[round_half_even(F.col(c), scale).alias(c) if c in cols else F.col(c) for c in df.columns])
