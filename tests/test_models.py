"""Model fitting: the Newton booster's own rules, and the suite end to end on the smallest folder."""

import math
import random

import pytest
from pyspark.sql import functions as F

from txnguard.operators.boosting import Booster, fit_newton_boost
from txnguard.operators import boosting
from txnguard.operators.features import FEATURES
from txnguard.operators.suite import ModelBundle, fit_suite, rows_to_fit, training_columns, training_parts
from txnguard.plans import features as P
from txnguard.plans import models as M


def _made_up_rows(spark, n=400, seed=3):
    # made-up rows with a number and a category: fraud is likelier at large x and in odd categories, with label noise
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        x, kind = rng.uniform(0, 10), rng.randrange(40)
        rows.append((i, x, float(kind), int(x + kind % 2 * 3 + rng.gauss(0, 2) > 7)))
    return spark.createDataFrame(rows, "id long, x double, kind double, is_fraud int")


def _boost(df, **settings):
    return fit_newton_boost(df, ["x", "kind"], key="id", nominal=["kind"], **settings)


def _reached(nodes, row, tree):
    """The node that a row reaches, step by step in the table of nodes."""
    node = nodes[tree, 0]
    while node.feature:
        left = row[node.feature] in node.categories if node.categories else row[node.feature] <= node.threshold
        node = nodes[tree, node.left if left else node.right]
    return node


def test_newton_boost_leaf_values_and_loss(spark):
    df = _made_up_rows(spark)
    fit = _boost(df, rounds=4, max_depth=3, step=0.3, reg_lambda=1.0)
    assert fit.booster.rounds == 4 and len(fit.log_loss) == 5
    assert all(b < a for a, b in zip(fit.log_loss, fit.log_loss[1:]))
    nodes, data = {(n.tree, n.node): n for n in fit.booster.to_table(spark).collect()}, df.collect()
    rate = sum(r.is_fraud for r in data) / len(data)
    margins = {r.id: math.log(rate / (1 - rate)) for r in data}
    assert nodes[0, 0].value == pytest.approx(margins[0])
    # each leaf is worth -step * sum(g) / (sum(h) + lambda) over its rows, at the margins of the rounds before
    for tree in range(1, 5):
        sums, at = {}, {r.id: _reached(nodes, r, tree) for r in data}
        for r in data:
            p = 1 / (1 + math.exp(-margins[r.id]))
            g, h = sums.get(at[r.id].node, (0.0, 0.0))
            sums[at[r.id].node] = g + p - r.is_fraud, h + p * (1 - p)
        assert len(sums) == sum(n.tree == tree and n.value is not None for n in nodes.values()) > 1
        for r in data:
            g, h = sums[at[r.id].node]
            assert at[r.id].value == pytest.approx(-0.3 * g / (h + 1), rel=1e-9)
            margins[r.id] += at[r.id].value
    loss = [math.log1p(math.exp(-margins[r.id] if r.is_fraud else margins[r.id])) for r in data]
    assert fit.log_loss[-1] == pytest.approx(sum(loss) / len(loss))
    assert any(n.categories for n in nodes.values()) and any(n.threshold is not None for n in nodes.values())


def test_log_loss_never_rises_where_frauds_are_rare(spark):
    # made-up rows: one in 250 is a fraud, nearly all of them at high x
    df = spark.range(20_000).selectExpr("id", "id % 1000 / 1000D x", "CAST(id % 7 AS DOUBLE) kind",
                                        "CAST(id % 1000 >= 997 OR id % 1000 = 5 AS INT) is_fraud")
    losses = _boost(df, rounds=12, max_depth=3).log_loss
    assert all(b <= a for a, b in zip(losses, losses[1:])) and losses[-1] < losses[0] / 2


def test_a_round_walks_no_more_than_the_trees_since_the_last_table(spark, monkeypatch):
    added, own = [], boosting._with_trees
    monkeypatch.setattr(boosting, "_with_trees", lambda blocks, booster, trees, bins: added.append(len(trees)) or own(blocks, booster, trees, bins))
    monkeypatch.setattr(boosting, "ROUNDS_PER_TABLE", 2)
    fit = _boost(_made_up_rows(spark), rounds=5, max_depth=2)
    assert max(added) == 2
    monkeypatch.setattr(boosting, "ROUNDS_PER_TABLE", 10)
    assert _boost(_made_up_rows(spark), rounds=5, max_depth=2).log_loss == pytest.approx(fit.log_loss)


def test_sums_of_a_level_take_one_job_without_a_query(spark, monkeypatch):
    df = _made_up_rows(spark).repartition(5)
    fit = _boost(df, rounds=2, max_depth=3)
    monkeypatch.setattr(boosting, "DIRECT_SUMS", 1)  # the sums meet in a few tasks first
    assert _boost(df, rounds=2, max_depth=3).log_loss == pytest.approx(fit.log_loss)
    spark.sparkContext.setJobGroup("one level", "sums of one level")
    monkeypatch.setattr(boosting, "DIRECT_SUMS", 64)
    blocks = spark.sparkContext.parallelize([(bytes(4), bytes([0, 1]), bytes(16), bytes(16))] * 9, 9)
    leaf = Booster(["x", "kind"], [0], [0], [math.inf], [None], [0], [0], [0.0])
    (g, h), loss = boosting._sums(blocks, leaf, [0], 64, 1.0)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("one level")) == 1
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (g[0, 0, 0], h[0, 0, 0], loss) == pytest.approx((0.0, 18 / 4, 18 * math.log(2)))


def test_parts_of_few_rows_are_summed_in_one_task(spark, monkeypatch):
    parts, sums = [], boosting._sums
    monkeypatch.setattr(boosting, "_sums", lambda blocks, *own: parts.append(blocks.getNumPartitions()) or sums(blocks, *own))
    rows = _made_up_rows(spark).repartition(12)
    for most in (400, 1):
        monkeypatch.setattr(boosting, "ROWS_PER_SUM", most)
        fit_newton_boost(rows, ["x", "kind"], key="id", nominal=["kind"], rounds=1, max_depth=1)
    assert parts[0] == 1 < parts[2]


def test_one_task_grows_the_same_trees_without_a_job_for_each_level(spark):
    df = _made_up_rows(spark).coalesce(1)
    settings = dict(rounds=3, max_depth=4, rows_share=0.8, inputs_share=0.5)
    spark.sparkContext.setJobGroup("in one task", "all trees")
    fit = _boost(df, **settings, in_one_task=True)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("in one task")) < 12  # 3 trees of 4 levels
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    by_jobs = _boost(df, **settings)
    assert (fit.booster, fit.log_loss) == (by_jobs.booster, by_jobs.log_loss)


def test_first_split_is_the_best_of_all(spark):
    df = _made_up_rows(spark, n=60)
    nodes = {(n.tree, n.node): n for n in _boost(df, rounds=1, max_depth=1, max_bins=256).booster.to_table(spark).collect()}
    data = df.collect()
    p = sum(r.is_fraud for r in data) / len(data)

    def gain(left):
        parts = [[r for r in data if (r in left) == side] for side in (True, False)]
        return sum(sum(p - r.is_fraud for r in part) ** 2 / (len(part) * p * (1 - p) + 1) for part in parts)

    by_kind = {k: [r for r in data if r.kind == k] for k in {r.kind for r in data}}
    order = sorted(by_kind, key=lambda k: -sum(r.is_fraud for r in by_kind[k]) / len(by_kind[k]))
    tries = [[r for r in data if r.x <= one.x] for one in data] + [[r for k in order[:n] for r in by_kind[k]] for n in range(len(order))]
    chosen = [r for r in data if _reached(nodes, r, 1) == nodes[1, nodes[1, 0].left]]
    assert gain(chosen) == pytest.approx(max(map(gain, tries)))


def test_reloaded_trees_score_the_same_as_steps_through_the_table(spark):
    df = _made_up_rows(spark, seed=5)
    fit = _boost(df, rounds=3, max_depth=4, rows_share=0.8, inputs_share=0.5)
    again = Booster.from_table(fit.booster.to_table(spark), ["x", "kind"])
    nodes = {(n.tree, n.node): n for n in fit.booster.to_table(spark).collect()}
    assert all(len({n.feature for n in nodes.values() if n.tree == tree and n.feature}) == 1 for tree in (1, 2, 3))
    odd = spark.createDataFrame([(900, float("nan"), 3.0, 0), (901, 1e9, 77.0, 0), (902, -1.0, -1.0, 0)], df.schema)
    for r in df.union(odd).select("*", fit.booster.margin().alias("a"), again.margin(["x", "kind"]).alias("b")).collect():
        assert r.a == r.b == pytest.approx(sum(_reached(nodes, r, tree).value for tree in range(4)))


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_only_columns_that_members_read_are_stored_for_training():
    assert training_columns(["lr"], ["mlp"]) == ["features"]
    assert training_columns(["svm", "mlp"], ["mlp"]) == ["trans_num", "features", "features_z"]
    assert "amt" in str(training_columns(["xgb"], [])) and "features" not in training_columns(["xgb"], [])


def test_every_core_has_a_part_of_the_training_rows():
    assert [training_parts(rows, 8) for rows in (900, 20_000, 94_000, 942_720, 9_400_000)] == [1, 2, 8, 8, 24]


def test_linear_members_add_up_few_parts_in_each_step(spark):
    rows = spark.range(0, 100, 1, 16)
    wanted = {("svm", 94_000): 4, ("lr", 942_720): 4, ("mlp", 942_720): 16, ("svm", 50_000_000): 16}
    assert {own: rows_to_fit(own[0], rows, own[1]).rdd.getNumPartitions() for own in wanted} == wanted


def test_one_member_is_fitted_alone(spark, small):
    M._BUNDLES.clear()
    tree = M.train_decision_tree(spark, small)
    (bundle, _), = M._BUNDLES.values()
    assert bundle.meta["members"] == ["dt"] and "xgb" not in bundle.meta and "svm_sigmoid" not in bundle.meta
    assert all(r.prediction == int(r.probability > 0.5) for r in tree.collect())
    assert M.train_mlp(spark, small, scale=False).count() == tree.count()
    perceptron, = (bundle for bundle, _ in M._BUNDLES.values() if bundle.meta["members"] == ["mlp"])
    assert [s.getFeaturesCol() for s in perceptron.pipeline.stages if hasattr(s, "getLayers")] == ["features"]


def test_inspection_fits_only_the_models_it_shows(spark, small):
    M._BUNDLES.clear()
    assert M.linear_coefficients(spark, small).count() == 20 and M.feature_importances(spark, small).count() == 27
    assert [bundle.meta["members"] for bundle, _ in M._BUNDLES.values()] == [["lr", "svm"], ["rf", "gbt", "dt"]]


def test_reloaded_bundle_scores_the_same(spark, small):
    rescored = M.reload_and_rescore_bundle(spark, small)
    assert rescored.count() > 0
    assert rescored.where(~F.col("same")).count() == 0


def test_suite_scores_are_probabilities(spark, small):
    scored = M.train_model_suite(spark, small).collect()
    assert scored
    for r in scored:
        for m in ("lr", "rf", "gbt", "dt", "mlp", "svm", "xgb"):
            p = r[f"{m}_probability"]
            assert 0.0 <= p <= 1.0
            assert r[f"{m}_prediction"] == int(p > 0.5) or m == "svm"
        assert r.svm_prediction == int(r.svm_margin > 0)


def test_evaluation_covers_members_and_ensembles(spark, small):
    table = {r.model: r for r in M.evaluate_model_suite(spark, small).collect()}
    assert set(table) >= {"lr", "rf", "gbt", "dt", "mlp", "svm", "xgb"}
    for r in table.values():
        assert r.auc is None or 0.0 <= r.auc <= 1.0


def test_reloaded_bundle_reports_the_same_training(spark, small):
    bundle, path = M.suite_bundle(spark, small)
    assert ModelBundle.load(spark, path).meta == bundle.meta
    report = {r.model: r for r in M.suite_training_report(spark, small).collect()}
    assert set(report) == set(bundle.meta["members"]) and all(r.fit_seconds > 0 for r in report.values())
    assert report["rf"].iterations is None and (report["gbt"].iterations, report["xgb"].iterations) == (20, 50)
    assert report["xgb"].log_loss == pytest.approx(bundle.meta["xgb"]["train_log_loss"][-1])
    assert report["lr"].log_loss <= bundle.meta["xgb"]["train_log_loss"][0]


def test_inspection_names_every_feature(spark, small):
    weights = M.linear_coefficients(spark, small).collect()
    assert {(r.model, r.term) for r in weights} == {(m, t) for m in ("lr", "svm") for t in (*FEATURES, "intercept")}
    shares = M.feature_importances(spark, small).groupBy("model").agg(F.sum("importance").alias("all"), F.count("*").alias("n"))
    assert all(r.n == 9 and r.all == pytest.approx(1) for r in shares.collect())
    facts = {(r.model, r.property): r.value for r in M.model_summary(spark, small).collect()}
    assert facts["rf", "num_trees"] == "50" and facts["xgb", "rounds"] == "50" and facts["mlp", "layers"] == "9,10,5,2"


def test_mixed_settings_make_one_bundle(spark, small, tmp_path):
    train = P.ingest_transaction_exports(spark, small).where("split = 'train'")
    bundle = fit_suite(train, preset={"lr": "alternative", "dt": "default"}, members=("lr", "dt"))
    assert [s.getFeaturesCol() for s in bundle.pipeline.stages[-2:]] == ["features_z", "features"]
    bundle.save(str(tmp_path / "bundle"))
    again = ModelBundle.load(spark, str(tmp_path / "bundle"))
    keys = ["trans_num"]
    assert bundle.score(train, keys).exceptAll(again.score(train, keys)).count() == 0
