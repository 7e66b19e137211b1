"""Jobs over the archive of model scores (``model_outputs``).

The archive holds one row per scoring of a test transaction, with exact
repeats. Every job first reduces it to one row per transaction; repeats
are whole-row copies, so a key-only ``dropDuplicates`` is enough and its
partial aggregation absorbs hot keys before the shuffle. Labels come from
the test export, reduced the same way, and the join reuses the hash
partitioning on ``trans_num`` that both reductions already produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.operators import ensemble, metrics
from txnguard.sources.tables import MODEL_MEMBERS, read_table

# Score column of each archived model; the SVM is ranked by its margin.
SCORE_COLUMNS = {m: f"{m}_probability" for m in MODEL_MEMBERS}
SCORE_COLUMNS["svm"] = "svm_margin"


def archived_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One archive row per scored transaction."""
    return read_table(spark, data_dir, "model_outputs").dropDuplicates(["trans_num"])


def latest_scores(scores: DataFrame) -> DataFrame:
    """One current row per transaction: the most recent scoring wins.

    Rows equal in (trans_num, scored_at) are identical, so the largest
    (scored_at, row) struct decides without any further tie-break. ``max``
    is algebraic, so each map task reduces its rows before the shuffle.
    """
    cols = [c for c in scores.columns if c != "trans_num"]
    best = F.max(F.struct(*[F.col(c) for c in cols])).alias("best")
    return scores.groupBy("trans_num").agg(best).select("trans_num", *[F.col(f"best.{c}").alias(c) for c in cols])


def test_labels(spark: SparkSession, data_dir: str, with_category: bool = False) -> DataFrame:
    cols = ["trans_num", "is_fraud"] + (["category"] if with_category else [])
    return read_table(spark, data_dir, "txn_test").select(*cols).dropDuplicates(["trans_num"])


def labelled_scores(spark: SparkSession, data_dir: str, with_category: bool = False) -> DataFrame:
    """Archived scores of transactions that have a test label."""
    return archived_scores(spark, data_dir).join(test_labels(spark, data_dir, with_category), "trans_num")


def member_columns(include_ensembles: bool = False) -> dict[str, tuple[str, str]]:
    cols = {m: (f"{m}_prediction", SCORE_COLUMNS[m]) for m in MODEL_MEMBERS}
    if include_ensembles:
        cols["vote"] = ("vote", "vote")
        cols["average"] = ("average_prediction", "average")
    return cols


def with_ensembles(df: DataFrame) -> DataFrame:
    vote = ensemble.majority_expr([f"{m}_prediction" for m in ensemble.VOTING_MEMBERS])
    mean = ensemble.mean_expr([f"{m}_probability" for m in ensemble.VOTING_MEMBERS])
    return df.withColumn("vote", vote).withColumn("average", mean) \
        .withColumn("average_prediction", (F.col("average") >= 0.5).cast("int"))


def _long(spark, data_dir, include_ensembles=False, keep=()):
    scored = labelled_scores(spark, data_dir, with_category="channel" in keep)
    if include_ensembles:
        scored = with_ensembles(scored)
    return metrics.to_long(scored, member_columns(include_ensembles), keep=keep)


def _counts(spark, data_dir):
    return metrics.confusion_counts(_long(spark, data_dir))


# ---- queries ---------------------------------------------------------------

def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-member majority verdict per scored transaction (ties are not fraud)."""
    return ensemble.majority_vote(archived_scores(spark, data_dir))


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fraud probability of six members and its 0.5 threshold."""
    return ensemble.soft_vote(archived_scores(spark, data_dir))


def vote_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-, six- and seven-member majority verdicts per transaction."""
    return ensemble.vote_variants(archived_scores(spark, data_dir))


def decision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring service's full output record per archived transaction."""
    return ensemble.decision_report(archived_scores(spark, data_dir))


def label_only_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven model classes and the majority vote per archived transaction."""
    return ensemble.label_only_report(archived_scores(spark, data_dir))


def latest_scores_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole archive into a keyed scores table and read it back."""
    from txnguard.sources.keyed import KeyedTable
    from txnguard.session import work_path
    table = KeyedTable(work_path(spark, "latest_scores"), key=["trans_num"], order="scored_at")
    table.upsert(read_table(spark, data_dir, "model_outputs"))
    return table.read()


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp, fp, fn, tn of each archived model against the test labels."""
    return _counts(spark, data_dir)


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each archived model's fraud score."""
    return metrics.roc_auc(_long(spark, data_dir))


def precision_recall_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.precision_recall_by_label(_counts(spark, data_dir))


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.weighted_f1(_counts(spark, data_dir))


def fraud_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.fraud_class_metrics(_counts(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(_counts(spark, data_dir))


def overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.overall_metrics(_counts(spark, data_dir))


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.error_metrics(_counts(spark, data_dir))


def compare_scored(long_df: DataFrame) -> DataFrame:
    """AUC, fraud precision, recall, F1 and weighted F1 per model, four places."""
    counts = metrics.confusion_counts(long_df)
    table = (metrics.roc_auc(long_df)
             .join(metrics.fraud_class_metrics(counts), "model", "full")
             .join(metrics.weighted_f1(counts), "model", "full"))
    return metrics.round_columns(table.select("model", "auc", "precision", "recall", "f1", "weighted_f1"),
                                 ["auc", "precision", "recall", "f1", "weighted_f1"])


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One comparison table for the seven archived models and both ensembles."""
    return compare_scored(_long(spark, data_dir, include_ensembles=True))


def metrics_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud precision, recall and AUC of each archived model per merchant channel."""
    categories = read_table(spark, data_dir, "txn_categories").select("category", "channel")
    scored = labelled_scores(spark, data_dir, with_category=True) \
        .join(categories, "category", "left") \
        .withColumn("channel", F.coalesce(F.col("channel"), F.lit("unknown")))
    long_df = metrics.to_long(scored, member_columns(), keep=["channel"])
    counts = metrics.confusion_counts(long_df, ["model", "channel"])
    fc = metrics.fraud_class_metrics(counts, ["model", "channel"])
    rows = counts.select("model", "channel", (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("rows"))
    auc = metrics.roc_auc(long_df, ["model", "channel"])
    return rows.join(fc, ["model", "channel"]).join(auc, ["model", "channel"], "left") \
        .select("model", "channel", "rows", "precision", "recall", "auc")


# ---- reference SQL -----------------------------------------------------------
# DuckDB statements over the same tables (as views named after them) that
# state what the jobs above return; the tests compare the two.

def _sum_sql(terms: list[str]) -> str:
    return "(" + " + ".join(terms) + ")"


_ONE_ROW = "(SELECT DISTINCT * FROM model_outputs)"
_VOTE_SQL = _sum_sql([f"coalesce(CAST({m}_prediction = 1 AS INTEGER), 0)" for m in ensemble.VOTING_MEMBERS])
# Members that answered: a null prediction or probability is left out of the vote and the mean.
_VOTERS_SQL = _sum_sql([f"CAST({m}_prediction IS NOT NULL AS INTEGER)" for m in ensemble.VOTING_MEMBERS])
_SCORED_SQL = _sum_sql([f"CAST({m}_probability IS NOT NULL AS INTEGER)" for m in ensemble.VOTING_MEMBERS])
_MEAN_SQL = (f"CASE WHEN {_SCORED_SQL} > 0 THEN "
             + _sum_sql([f"coalesce({m}_probability, 0.0)" for m in ensemble.VOTING_MEMBERS])
             + f" / {_SCORED_SQL} END")
_MAJORITY_SQL = f"CASE WHEN {_VOTERS_SQL} > 0 THEN CAST(2 * {_VOTE_SQL} > {_VOTERS_SQL} AS INTEGER) END"

MAJORITY_VOTE_SQL = f"""
SELECT trans_num, CAST({_VOTE_SQL} AS INTEGER) AS votes, CAST({_VOTERS_SQL} AS INTEGER) AS members,
       {_MAJORITY_SQL} AS ensemble_vote_majority
FROM {_ONE_ROW}
"""

SOFT_VOTE_SQL = f"""
SELECT trans_num, {_MEAN_SQL} AS ensemble_probability_avg,
       CAST({_MEAN_SQL} >= 0.5 AS INTEGER) AS ensemble_probability_prediction
FROM {_ONE_ROW}
"""


def _round4(x: str) -> str:
    # half to even on the exact stored value of the double: printf writes its
    # exact decimal digits, where a cast to DECIMAL would round them first
    return f"CAST(round_even(CAST(printf('%.30f', {x}) AS DECIMAL(38,30)), 4) AS DOUBLE)"


DECISION_REPORT_SQL = "SELECT trans_num, " + ", ".join(
    f"{m}_prediction, {_round4(f'{m}_probability')} AS {m}_probability" for m in ensemble.ALL_MEMBERS) + f""",
       {_MAJORITY_SQL} AS ensemble_vote_majority,
       {_round4(_MEAN_SQL)} AS ensemble_probability_avg,
       CAST({_MEAN_SQL} >= 0.5 AS INTEGER) AS ensemble_probability_prediction,
       CASE {_MAJORITY_SQL} WHEN 1 THEN 'Fraud' WHEN 0 THEN 'Not Fraud' END AS verdict
FROM {_ONE_ROW}
"""

_LONG_SQL = "(" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, t.is_fraud AS label, s.{m}_prediction AS prediction, "
    f"CAST(s.{SCORE_COLUMNS[m]} AS DOUBLE) AS score "
    f"FROM {_ONE_ROW} s JOIN (SELECT DISTINCT trans_num, is_fraud FROM txn_test) t USING (trans_num)"
    for m in MODEL_MEMBERS) + ")"

CONFUSION_COUNTS_SQL = f"""
SELECT model,
       CAST(sum(CASE WHEN prediction = 1 AND label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS tp,
       CAST(sum(CASE WHEN prediction = 1 AND label = 0 THEN 1 ELSE 0 END) AS BIGINT) AS fp,
       CAST(sum(CASE WHEN prediction = 0 AND label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fn,
       CAST(sum(CASE WHEN prediction = 0 AND label = 0 THEN 1 ELSE 0 END) AS BIGINT) AS tn
FROM {_LONG_SQL} GROUP BY model
"""

FRAUD_CLASS_METRICS_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL}),
m AS (SELECT model,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
      FROM c)
SELECT model, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""

# Rank form of the AUC: tied scores take their average rank.
ROC_AUC_SQL = f"""
WITH l AS (SELECT * FROM {_LONG_SQL} WHERE score IS NOT NULL AND label IS NOT NULL),
r AS (SELECT model, label,
             rank() OVER (PARTITION BY model ORDER BY score)
               + (count(*) OVER (PARTITION BY model, score) - 1) / 2.0 AS avg_rank
      FROM l)
SELECT model,
       CASE WHEN sum(label) > 0 AND sum(1 - label) > 0
            THEN (sum(CASE WHEN label = 1 THEN avg_rank ELSE 0 END) - sum(label) * (sum(label) + 1) / 2.0)
                 / (sum(label) * sum(1 - label))
       END AS auc
FROM r GROUP BY model
"""
