import pytest

from txnguard.plans import archive as A

from compare import assert_same

CASES = [
    (A.majority_vote, A.MAJORITY_VOTE_SQL),
    (A.soft_vote, A.SOFT_VOTE_SQL),
    (A.decision_report, A.DECISION_REPORT_SQL),
    (A.confusion_counts, A.CONFUSION_COUNTS_SQL),
    (A.fraud_class_metrics, A.FRAUD_CLASS_METRICS_SQL),
    (A.roc_auc_by_model, A.ROC_AUC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), sql, data_dir)


def test_metric_identities(spark, data_root):
    """Weighted F1, accuracy and the report rows agree with the confusion counts."""
    data_dir = f"{data_root}/sf0.01"
    counts = {r.model: r for r in A.confusion_counts(spark, data_dir).collect()}
    report = A.classification_report(spark, data_dir).collect()
    overall = {r.model: r for r in A.overall_metrics(spark, data_dir).collect()}
    for model, c in counts.items():
        n = c.tp + c.fp + c.fn + c.tn
        assert overall[model].accuracy == pytest.approx((c.tp + c.tn) / n)
        rows = {r.row: r for r in report if r.model == model}
        assert rows["1"].support == c.tp + c.fn
        assert rows["0"].support == c.tn + c.fp
        assert rows["accuracy"].f1 == pytest.approx((c.tp + c.tn) / n)


def test_vote_ties(spark):
    """A 3-3 vote is not fraud; a mean probability of exactly 0.5 is fraud."""
    from txnguard.operators import ensemble
    cols = {f"{m}_prediction": v for m, v in zip(ensemble.VOTING_MEMBERS, [1, 1, 1, 0, 0, 0])}
    cols.update({f"{m}_probability": 0.5 for m in ensemble.VOTING_MEMBERS})
    df = spark.createDataFrame([("t1", *cols.values())], ["trans_num", *cols.keys()])
    row = ensemble.majority_vote(df).first()
    assert (row.votes, row.members, row.ensemble_vote_majority) == (3, 6, 0)
    assert ensemble.soft_vote(df).first().ensemble_probability_prediction == 1


def test_auc_against_pairwise_count(spark):
    """Exact AUC equals the count over all positive-negative pairs, ties one half,
    with few buckets so that ranges hold many scores and ties span range edges."""
    import random
    from txnguard.operators import metrics
    rng = random.Random(7)
    rows = [(m, rng.choice([0.0, 0.25, 0.5, 0.75, 1.0, rng.random()]), rng.randint(0, 1))
            for m in ("a", "b") for _ in range(300)]
    rows += [("a", None, 1), ("b", 0.5, None), ("c", 0.3, 1), ("c", 0.3, 1)]
    df = spark.createDataFrame(rows, "model string, score double, label int")
    for buckets in (1, 2, 5, 512):
        got = {r.model: r.auc for r in metrics.roc_auc(df, buckets=buckets).collect()}
        for m in ("a", "b"):
            pos = [s for mm, s, y in rows if mm == m and y == 1 and s is not None]
            neg = [s for mm, s, y in rows if mm == m and y == 0 and s is not None]
            wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
            assert got[m] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
        assert got["c"] is None


def test_count_below_binary_search(spark):
    """The binary search gives the same count as scanning the whole sorted array."""
    from pyspark.sql import functions as F
    from txnguard.operators.metrics import _count_below
    cuts = [0.1, 0.2, 0.2, 0.2, 0.5, 0.9, 0.9]
    values = [-1.0, 0.1, 0.15, 0.2, 0.3, 0.5, 0.9, 2.0]
    for n in range(len(cuts) + 1):
        df = spark.createDataFrame([(cuts[:n], v) for v in values], "cuts array<double>, v double")
        got = [r.c for r in df.select(_count_below("cuts", "v", n).alias("c")).collect()]
        assert got == [sum(c < v for c in cuts[:n]) for v in values]
