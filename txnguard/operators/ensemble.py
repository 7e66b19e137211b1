"""Majority and probability votes over model outputs, and the decision record.

The service reports logistic regression but lets six models vote. A vote
is fraud only when more than half of the present members say so, so a 3-3
split is not fraud; the probability vote flags a mean of exactly the
threshold. Both are plain column arithmetic on one row, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.functions.rounding import round_half_even

VOTING_MEMBERS = ("rf", "gbt", "dt", "mlp", "svm", "xgb")
FOUR_MEMBERS = ("rf", "lr", "gbt", "dt")
ALL_MEMBERS = ("lr", "rf", "gbt", "dt", "mlp", "svm", "xgb")


def _present(cols: Sequence[str]) -> Column:
    return sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))


def _ones(cols: Sequence[str]) -> Column:
    return sum((F.coalesce((F.col(c) == 1).cast("int"), F.lit(0)) for c in cols), F.lit(0))


def majority_expr(prediction_cols: Sequence[str]) -> Column:
    """1 when more than half of the non-null 0/1 votes are 1; null with no votes."""
    members, votes = _present(prediction_cols), _ones(prediction_cols)
    return F.when(members > 0, (2 * votes > members).cast("int"))


def majority_vote(df: DataFrame, prediction_cols: Sequence[str] | None = None,
                  key: Sequence[str] = ("trans_num",)) -> DataFrame:
    """Votes, members and the majority verdict per row."""
    cols = [f"{m}_prediction" for m in VOTING_MEMBERS] if prediction_cols is None else list(prediction_cols)
    return df.select(*key,
                     _ones(cols).cast("int").alias("votes"),
                     _present(cols).cast("int").alias("members"),
                     majority_expr(cols).alias("ensemble_vote_majority"))


def mean_expr(probability_cols: Sequence[str]) -> Column:
    """Unweighted mean of the non-null probabilities; null when all are null."""
    n = _present(probability_cols)
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in probability_cols), F.lit(0.0))
    return F.when(n > 0, total / n)


def soft_vote(df: DataFrame, probability_cols: Sequence[str] | None = None, threshold: float = 0.5,
              key: Sequence[str] = ("trans_num",)) -> DataFrame:
    """Mean fraud probability and its thresholded class (a tie is fraud)."""
    cols = [f"{m}_probability" for m in VOTING_MEMBERS] if probability_cols is None else list(probability_cols)
    mean = mean_expr(cols)
    return df.select(*key, mean.alias("ensemble_probability_avg"),
                     (mean >= threshold).cast("int").alias("ensemble_probability_prediction"))


def vote_variants(df: DataFrame, key: Sequence[str] = ("trans_num",)) -> DataFrame:
    """Four-, six- and seven-member majority verdicts side by side."""
    return df.select(*key,
                     majority_expr([f"{m}_prediction" for m in FOUR_MEMBERS]).alias("vote4"),
                     majority_expr([f"{m}_prediction" for m in VOTING_MEMBERS]).alias("vote6"),
                     majority_expr([f"{m}_prediction" for m in ALL_MEMBERS]).alias("vote7"))


def with_average(df: DataFrame) -> DataFrame:
    """Adds the voting members' mean probability as ``average``.

    A column of its own keeps the rounding in ``decision_columns`` short
    enough for Spark to compile.
    """
    return df.withColumn("average", mean_expr([f"{m}_probability" for m in VOTING_MEMBERS]))


def decision_columns(threshold: float = 0.5, scale: int = 4) -> list[Column]:
    """Per-model and ensemble fields of the decision record.

    Expects ``<m>_prediction`` and ``<m>_probability`` for the seven models,
    and ``average`` from ``with_average``.
    Probabilities are rounded half to even on the stored value; the soft
    vote is taken on the unrounded values.
    """
    out: list[Column] = []
    for m in ALL_MEMBERS:
        out += [F.col(f"{m}_prediction").cast("int").alias(f"{m}_prediction"),
                round_half_even(F.col(f"{m}_probability"), scale).alias(f"{m}_probability")]
    vote = majority_expr([f"{m}_prediction" for m in VOTING_MEMBERS])
    mean = F.col("average")
    out += [vote.alias("ensemble_vote_majority"),
            round_half_even(mean, scale).alias("ensemble_probability_avg"),
            (mean >= threshold).cast("int").alias("ensemble_probability_prediction"),
            F.when(vote == 1, F.lit("Fraud")).when(vote == 0, F.lit("Not Fraud")).alias("verdict")]
    return out


def decision_report(df: DataFrame, key: Sequence[str] = ("trans_num",), threshold: float = 0.5) -> DataFrame:
    """The scoring service's output record for every row."""
    return with_average(df).select(*key, *decision_columns(threshold))


def label_only_report(df: DataFrame, key: Sequence[str] = ("trans_num",)) -> DataFrame:
    """Seven model classes and the six-member majority vote."""
    return df.select(*key, *[F.col(f"{m}_prediction").cast("int").alias(f"{m}_prediction") for m in ALL_MEMBERS],
                     majority_expr([f"{m}_prediction" for m in VOTING_MEMBERS]).alias("ensemble_vote"))
