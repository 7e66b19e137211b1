import pytest

from txnguard.plans import exploration as E

from compare import assert_same

CASES = [
    (E.table_shape, E.TABLE_SHAPE_SQL),
    (E.numeric_columns, E.NUMERIC_COLUMNS_SQL),
    (E.describe_columns, E.DESCRIBE_COLUMNS_SQL),
    (E.null_counts, E.NULL_COUNTS_SQL),
    (E.class_balance, E.CLASS_BALANCE_SQL),
    (E.value_counts, E.VALUE_COUNTS_SQL),
    (E.distinct_values, E.DISTINCT_VALUES_SQL),
    (E.top_values, E.TOP_VALUES_SQL),
    (E.fraud_share, E.FRAUD_SHARE_SQL),
    (E.top_fraud_share, E.TOP_FRAUD_SHARE_SQL),
    (E.head_tail_rows, E.HEAD_TAIL_ROWS_SQL),
    (E.daily_counts, E.DAILY_COUNTS_SQL),
    (E.correlation_matrix, E.CORRELATION_MATRIX_SQL),
    (E.pairwise_correlation, E.PAIRWISE_CORRELATION_SQL),
    (E.histogram, E.HISTOGRAM_SQL),
    (E.density_curve, E.DENSITY_CURVE_SQL),
    (E.box_stats, E.BOX_STATS_SQL),
    (E.box_outliers, E.BOX_OUTLIERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exploration_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), sql, data_dir)


def test_box_stats_approx_within_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact = {r.is_fraud: r for r in E.box_stats(spark, data_dir).collect()}
    approx = {r.is_fraud: r for r in E.box_stats_approx(spark, data_dir).collect()}
    amounts = {}
    for r in spark.read.parquet(f"{data_dir}/txn_train.parquet").select("is_fraud", "amt").collect():
        if r.amt is not None and r.amt == r.amt:
            amounts.setdefault(r.is_fraud, []).append(r.amt)
    for label, values in amounts.items():
        values.sort()
        n = len(values)
        assert approx[label].rows == exact[label].rows == n
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            got = getattr(approx[label], name)
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks, (label, name, got)
            target = p * (n - 1)
            assert min(abs(i - target) for i in ranks) <= max(0.001 * n, 1.0), (label, name)


def test_box_stats_come_from_written_value_counts(spark, small_dir):
    """The table itself is read once, before the result's own plan runs."""
    files = E.box_stats(spark, small_dir).inputFiles()
    assert files and not any("txn_train" in file for file in files)
