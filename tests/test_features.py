"""Feature preparation checked against plain-Python versions over whole tables."""

import math
from collections import Counter

import pytest

from txnguard.operators.features import FEATURES, checked_exports
from txnguard.plans import features as P


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _train_categories(spark, data_dir):
    rows = P.ingest_transaction_exports(spark, data_dir).where("split = 'train'").select("category").collect()
    return Counter(r.category for r in rows if r.category is not None)


def test_dictionary_is_frequency_then_name(spark, folder):
    counts = _train_categories(spark, folder)
    want = sorted(counts, key=lambda c: (-counts[c], c))
    got = sorted(P.category_dictionary(spark, folder).collect(), key=lambda r: r.category_index)
    assert [r.category for r in got] == want
    assert [r.rows for r in got] == [counts[c] for c in want]


def test_index_skip_and_keep_unseen(spark, folder):
    counts = _train_categories(spark, folder)
    order = {c: i for i, c in enumerate(sorted(counts, key=lambda c: (-counts[c], c)))}
    test_rows = P.distinct_exports(spark, folder).where("split = 'test'").select("trans_num", "category").collect()
    skip = {r.trans_num: r.category_index for r in P.index_skip_unseen(spark, folder).collect()}
    keep = {r.trans_num: r.category_index for r in P.index_keep_unseen(spark, folder).collect()}
    assert len(keep) == len(test_rows)
    for r in test_rows:
        if r.category in order:
            assert skip[r.trans_num] == order[r.category] == keep[r.trans_num]
        else:
            assert r.trans_num not in skip
            assert keep[r.trans_num] == len(order)


def test_standardize_uses_training_mean_and_population_deviation(spark, folder):
    prepared = P.prepare_training_features(spark, folder).where("split = 'train'").collect()
    z = {r.trans_num: r for r in P.standardize_features(spark, folder).where("split = 'train'").collect()}
    for c in FEATURES:
        values = [r[c] for r in prepared]
        mean = sum(values) / len(values)
        sd = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
        scale = sd if sd > 0 else 1.0
        for r in prepared[:200]:
            assert z[r.trans_num][f"z_{c}"] == pytest.approx((r[c] - mean) / scale, rel=1e-9, abs=1e-9)


def test_keyed_split_is_stable_and_whole(spark, folder):
    first = {r.trans_num: r.side for r in P.split_train_test(spark, folder).collect()}
    again = {r.trans_num: r.side for r in P.split_train_test(spark, folder).repartition(3).collect()}
    assert first == again
    assert set(first.values()) <= {"train", "test"}
    distinct = P.raw_exports(spark, folder)[0].select("trans_num").distinct().count()
    assert len(first) == distinct
    share = sum(v == "train" for v in first.values()) / len(first)
    assert 0.7 < share < 0.9


def test_random_split_puts_each_row_on_one_side(spark, folder):
    a = {r.trans_num: r.side for r in P.random_split_train_test(spark, folder).collect()}
    b = {r.trans_num: r.side for r in P.random_split_train_test(spark, folder).collect()}
    assert a == b
    assert 0.7 < sum(v == "train" for v in a.values()) / len(a) < 0.9


def test_ingest_keeps_or_rejects_every_distinct_row(spark, folder):
    valid = P.ingest_transaction_exports(spark, folder)
    rejected = P.rejected_transactions(spark, folder)
    distinct = P.distinct_exports(spark, folder).count()
    assert valid.count() + rejected.count() == distinct
    assert valid.join(rejected, P.SPLIT_KEY).count() == 0


def test_only_rejected_rows_carry_all_their_columns(spark, mid_dir):
    checked = checked_exports(*P.raw_exports(spark, mid_dir))
    assert "street" not in checked.columns  # repeats are dropped by a shuffle, which should stay narrow
    assert checked.where("(size(failed_checks) > 0) != (source is not null)").count() == 0
    rejected = P.rejected_transactions(spark, mid_dir)
    assert rejected.columns == [*P.raw_exports(spark, mid_dir)[0].columns, "split", "failed_checks"]
    assert rejected.where("street is null or first is null").count() == 0 < rejected.count()


def test_rows_without_category_pass_the_other_checks(spark, mid_dir):
    valid = P.ingest_transaction_exports(spark, mid_dir)
    filled = P.transactions_with_any_category(spark, mid_dir)
    assert filled.where("category is not null").count() == valid.count()
    missing = filled.where("category is null")
    assert {row.split for row in missing.select("split").distinct().collect()} == {"train", "test"}


def test_values_outside_the_alphabetical_coding_are_an_error(spark):
    # Made-up categories; a missing one counts as 'unknown'.
    train = spark.createDataFrame([("b",), (None,), ("a",), ("b",)], "category string")
    coding = P.alphabetical_coding(train)
    codes = {r.category: r.category_code for r in P.apply_alphabetical(coding, train).collect()}
    assert codes == {"a": 0.0, "b": 1.0, "unknown": 2.0}
    with pytest.raises(ValueError, match="2 values outside the coding, such as 'B', 'c'"):
        P.apply_alphabetical(coding, spark.createDataFrame([("c",), ("B",), ("a",), ("c",)], "category string"))
