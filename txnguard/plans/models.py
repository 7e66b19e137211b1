"""Training, inspection, evaluation and scoring with the classifier suite.

The suite is fitted once per session, data folder and preset, saved as a
bundle under the checkpoint folder, and shared by every job here. A job for
some of the models uses the suite's if it is fitted, and else fits those alone,
with the same rows, settings and seeds. Scoring is one
chained transform over one scan; evaluation is one aggregation over the
scored rows (``operators.metrics``), never a join of per-model tables.
"""

from __future__ import annotations

from pyspark.ml.classification import (DecisionTreeClassificationModel, GBTClassificationModel,
                                       LinearSVCModel, LogisticRegressionModel,
                                       MultilayerPerceptronClassificationModel,
                                       RandomForestClassificationModel)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.operators import ensemble, metrics, tuning
from txnguard.operators.features import FEATURES
from txnguard.operators.suite import MEMBERS, PRESETS, ModelBundle, fit_suite, training_log_loss
from txnguard.plans import archive
from txnguard.plans import features as P
from txnguard.plans import requests as RQ
from txnguard.session import work_path

_BUNDLES: dict[tuple, tuple[ModelBundle, str]] = {}
_TUNED: dict[tuple, tuple[list[tuple], tuple[ModelBundle, str]]] = {}


def _rows(spark: SparkSession, data_dir: str, split: str, preset: str = "default") -> DataFrame:
    """Valid rows of one split; presets that fill a missing category also get the rows without one."""
    if PRESETS[preset]["fill_missing"]:
        rows = P.transactions_with_any_category(spark, data_dir)
    else:
        rows = P.ingest_transaction_exports(spark, data_dir)
    return rows.where(F.col("split") == split)


def suite_bundle(spark: SparkSession, data_dir: str, preset: str = "default") -> tuple[ModelBundle, str]:
    """The fitted suite and the folder it is saved in; fitted on first use."""
    key = (*P.exports_key(spark, data_dir), preset)
    if key not in _BUNDLES:
        train = _rows(spark, data_dir, "train", preset)
        bundle = fit_suite(train, preset=preset)
        for m, loss in training_log_loss(bundle, train).items():
            bundle.meta["training"][m]["log_loss"] = loss
        path = work_path(spark, f"bundle-{preset}")
        bundle.save(path)
        _BUNDLES[key] = (bundle, path)
    return _BUNDLES[key]


def _scored_test(spark: SparkSession, data_dir: str, preset: str = "default") -> DataFrame:
    """Prepared test rows (known categories) with every member's scores."""
    bundle, _ = suite_bundle(spark, data_dir, preset)
    return bundle.score(_rows(spark, data_dir, "test", preset), keep=["trans_num", "is_fraud"]).where("scorable")


SUITE_COLUMNS = ["trans_num", "is_fraud",
                 "lr_prediction", "lr_probability", "rf_prediction", "rf_probability",
                 "gbt_prediction", "gbt_probability", "dt_prediction", "dt_probability",
                 "mlp_prediction", "mlp_probability", "svm_prediction", "svm_margin", "svm_probability",
                 "xgb_prediction", "xgb_probability"]


def train_model_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member's class and fraud probability for each prepared test row."""
    return _scored_test(spark, data_dir).select(*SUITE_COLUMNS)


def _member_bundle(spark: SparkSession, data_dir: str, *members: str, **settings) -> ModelBundle:
    """The fitted suite if there is one and no settings are given, else a bundle of these members, fitted and saved."""
    root = P.exports_key(spark, data_dir)
    key = (*root, "default") if not settings and (*root, "default") in _BUNDLES else (*root, *members, *settings.items())
    if key not in _BUNDLES:
        bundle = fit_suite(_rows(spark, data_dir, "train"), members=members, **settings)
        path = work_path(spark, f"bundle-{'-'.join(members)}")
        bundle.save(path)
        _BUNDLES[key] = (bundle, path)
    return _BUNDLES[key][0]


def _scored_by(spark: SparkSession, data_dir: str, m: str, **settings) -> DataFrame:
    """Prepared test rows scored by one member."""
    bundle = _member_bundle(spark, data_dir, m, **settings)
    return bundle.score(_rows(spark, data_dir, "test"), keep=["trans_num", "is_fraud"]).where("scorable")


def _member(spark: SparkSession, data_dir: str, m: str, **settings) -> DataFrame:
    return _scored_by(spark, data_dir, m, **settings).select(
        "trans_num", "is_fraud", F.col(f"{m}_prediction").alias("prediction"),
        F.col(f"{m}_probability").alias("probability"))


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularised logistic regression scores of the test rows."""
    return _member(spark, data_dir, "lr")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-tree random forest scores of the test rows."""
    return _member(spark, data_dir, "rf")


def train_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-round gradient-boosted tree scores of the test rows."""
    return _member(spark, data_dir, "gbt")


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-five Gini tree scores of the test rows."""
    return _member(spark, data_dir, "dt")


def train_mlp(spark: SparkSession, data_dir: str, scale: bool = True) -> DataFrame:
    """9-10-5-2 perceptron scores of the test rows, from standardised or (``scale`` false) raw inputs."""
    return _member(spark, data_dir, "mlp", **({} if scale else {"scaled_inputs": ()}))


def train_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM margin and class of the test rows."""
    return _scored_by(spark, data_dir, "svm").select(
        "trans_num", "is_fraud", F.col("svm_prediction").alias("prediction"), F.col("svm_margin").alias("margin"))


def calibrate_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """SVM margin and its calibrated fraud probability per test row."""
    return _scored_by(spark, data_dir, "svm").select(
        "trans_num", F.col("svm_margin").alias("margin"), F.col("svm_probability").alias("probability"))


def train_newton_boost(spark: SparkSession, data_dir: str, rounds: int = 50) -> DataFrame:
    """Second-order boosted trees fitted for ``rounds`` rounds, scoring the test rows."""
    settings = {} if rounds == PRESETS["default"]["xgb"]["rounds"] else {"xgb_rounds": rounds}
    return _member(spark, data_dir, "xgb", **settings).withColumn("rounds", F.lit(rounds))


def export_booster_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node of the booster's trees, from which its scores can be audited and computed anywhere.

    The probability is the sigmoid of the sum of the values that a row reaches in all trees.
    """
    return _member_bundle(spark, data_dir, "xgb").booster.to_table(spark)


def tune_model_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated AUC of each member's settings, and which one was chosen.

    The suite is refitted on all training rows with the chosen settings; its
    bundle is saved and found by ``tuned_bundle``.
    """
    table, _ = _tuned(spark, data_dir)
    return spark.createDataFrame(table, "model string, setting string, auc double, chosen boolean")


def tuned_bundle(spark: SparkSession, data_dir: str) -> tuple[ModelBundle, str]:
    """The suite with the settings that tuning chose, and the folder it is saved in."""
    return _tuned(spark, data_dir)[1]


def _tuned(spark: SparkSession, data_dir: str) -> tuple[list[tuple], tuple[ModelBundle, str]]:
    key = (*P.exports_key(spark, data_dir), "tuned")
    if key not in _TUNED:
        train = _rows(spark, data_dir, "train")
        aucs = {(row.model, row.setting): row.auc for row in tuning.cross_validate(train).collect()}
        chosen = tuning.choose_settings(aucs)
        bundle = fit_suite(train, preset=chosen)
        path = work_path(spark, "bundle-tuned")
        bundle.save(path)
        _TUNED[key] = [(*own, auc, chosen[own[0]] == own[1]) for own, auc in aucs.items()], (bundle, path)
    return _TUNED[key]


def suite_training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit time, iterations used and training log loss of each member, as kept in the bundle."""
    bundle, _ = suite_bundle(spark, data_dir)
    rows = [(m, own["fit_seconds"], own["iterations"], own["log_loss"]) for m, own in bundle.meta["training"].items()]
    return spark.createDataFrame(rows, "model string, fit_seconds double, iterations int, log_loss double")


def _stage(bundle: ModelBundle, kind):
    return next(s for s in bundle.pipeline.stages if isinstance(s, kind))


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights and intercept of the logistic regression and the linear SVM, by feature."""
    bundle = _member_bundle(spark, data_dir, "lr", "svm")
    rows = []
    for name, kind in (("lr", LogisticRegressionModel), ("svm", LinearSVCModel)):
        model = _stage(bundle, kind)
        rows += [(name, f, float(w)) for f, w in zip(FEATURES, model.coefficients.toArray())]
        rows.append((name, "intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "model string, term string, weight double")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised impurity importance of each feature in the forest, boosted trees and tree."""
    bundle = _member_bundle(spark, data_dir, "rf", "gbt", "dt")
    rows = []
    for name, kind in (("rf", RandomForestClassificationModel), ("gbt", GBTClassificationModel),
                       ("dt", DecisionTreeClassificationModel)):
        imp = _stage(bundle, kind).featureImportances.toArray()
        rows += [(name, f, float(v)) for f, v in zip(FEATURES, imp)]
    return spark.createDataFrame(rows, "model string, feature string, importance double")


def _summary_rows(bundle: ModelBundle) -> list[tuple[str, str, str]]:
    rf = _stage(bundle, RandomForestClassificationModel)
    gbt = _stage(bundle, GBTClassificationModel)
    dt = _stage(bundle, DecisionTreeClassificationModel)
    mlp = _stage(bundle, MultilayerPerceptronClassificationModel)
    lr = _stage(bundle, LogisticRegressionModel)
    svm = _stage(bundle, LinearSVCModel)
    xgb = bundle.meta["xgb"]

    def num(v):
        return str(int(v)) if isinstance(v, float) and v.is_integer() else str(v)

    rows = [("rf", "num_trees", num(rf.getNumTrees)), ("rf", "max_depth", num(rf.getMaxDepth())),
            ("rf", "max_bins", num(rf.getMaxBins())), ("rf", "total_nodes", num(rf.totalNumNodes)),
            ("gbt", "num_trees", num(gbt.getNumTrees)), ("gbt", "max_depth", num(gbt.getMaxDepth())),
            ("gbt", "step_size", num(gbt.getStepSize())), ("gbt", "max_bins", num(gbt.getMaxBins())),
            ("dt", "max_depth", num(dt.getMaxDepth())), ("dt", "depth", num(dt.depth)),
            ("dt", "num_nodes", num(dt.numNodes)), ("dt", "max_bins", num(dt.getMaxBins())),
            ("mlp", "layers", ",".join(str(x) for x in mlp.getLayers())),
            ("mlp", "num_weights", num(len(mlp.weights))), ("mlp", "block_size", num(mlp.getBlockSize())),
            ("mlp", "max_iter", num(mlp.getMaxIter())),
            ("lr", "max_iter", num(lr.getMaxIter())), ("lr", "reg_param", num(lr.getRegParam())),
            ("lr", "iterations", num(lr.summary.totalIterations) if lr.hasSummary else "unknown"),
            ("svm", "max_iter", num(svm.getMaxIter())), ("svm", "reg_param", num(svm.getRegParam())),
            ("xgb", "rounds", num(xgb["rounds"])), ("xgb", "max_depth", num(xgb["max_depth"])),
            ("xgb", "step_size", num(xgb["step_size"])), ("xgb", "lambda", num(xgb["lambda"]))]
    return rows


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structural facts of every fitted member as (model, property, value)."""
    bundle, _ = suite_bundle(spark, data_dir)
    return spark.createDataFrame(_summary_rows(bundle), "model string, property string, value string")


def compare_scored(scored: DataFrame) -> DataFrame:
    """AUC, fraud precision, recall, F1 and weighted F1 for each member and both ensembles.

    The SVM is ranked by its margin and the majority vote by its 0/1 class.
    """
    vote = ensemble.majority_expr([f"{m}_prediction" for m in ensemble.VOTING_MEMBERS])
    mean = ensemble.mean_expr([f"{m}_probability" for m in ensemble.VOTING_MEMBERS])
    with_votes = scored.select("*", vote.alias("vote_prediction"), vote.cast("double").alias("vote_score"),
                               (mean >= 0.5).cast("int").alias("average_prediction"),
                               mean.alias("average_score"))
    members = {m: (f"{m}_prediction", f"{m}_probability") for m in MEMBERS}
    members["svm"] = ("svm_prediction", "svm_margin")
    members["vote"] = ("vote_prediction", "vote_score")
    members["average"] = ("average_prediction", "average_score")
    return archive.compare_scored(metrics.to_long(with_votes, members))


def evaluate_model_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out comparison of the seven members and both ensembles."""
    return compare_scored(train_model_suite(spark, data_dir))


REPORT_COLUMNS = ["error", "lr_prediction", "lr_probability", "rf_prediction", "rf_probability",
                  "gbt_prediction", "gbt_probability", "dt_prediction", "dt_probability",
                  "mlp_prediction", "mlp_probability", "svm_prediction", "svm_probability",
                  "xgb_prediction", "xgb_probability", "ensemble_vote_majority", "ensemble_probability_avg",
                  "ensemble_probability_prediction", "verdict"]


def _report(scored: DataFrame, key: list[str], error) -> DataFrame:
    """Decision report of scored rows; the error column says why a row has no scores."""
    decision = ensemble.decision_columns()
    out = ensemble.with_average(scored).select(*key, error.alias("error"), "scorable", *decision)
    null_when_failed = [F.when(F.col("scorable"), F.col(c)).alias(c) for c in REPORT_COLUMNS[1:]]
    return out.select(*key, "error", *null_when_failed)


def score_transaction_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Decision report for every valid test transaction, written as a table.

    Unseen categories are reported with the error 'unseen category' and
    no scores.
    """
    bundle, _ = suite_bundle(spark, data_dir)
    scored = bundle.score(_rows(spark, data_dir, "test"), keep=["trans_num"])
    error = F.when(~F.col("scorable"), F.lit("unseen category"))
    report = _report(scored, ["trans_num"], error)
    out = out or work_path(spark, "transaction_report")
    report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision report for every logged request; invalid and unseen ones carry an error."""
    validated = RQ.validate_scoring_requests(spark, data_dir)
    return score_validated_requests(spark, data_dir, validated)


def score_validated_requests(spark: SparkSession, data_dir: str, validated: DataFrame) -> DataFrame:
    """The request decision report over an already validated request table."""
    bundle, _ = suite_bundle(spark, data_dir)
    scored = bundle.score(validated, keep=["request_id", "received_at", "is_valid"])
    error = F.when(~F.col("is_valid"), F.lit("invalid")) \
        .when(~F.col("scorable"), F.lit("unseen category"))
    scored = scored.withColumn("scorable", F.col("scorable") & F.col("is_valid"))
    return _report(scored, ["request_id", "received_at"], error)


def train_scaled_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alternative suite on filled, alphabetically coded, z-scored inputs."""
    bundle, _ = suite_bundle(spark, data_dir, preset="scaled")
    scored = bundle.score(_rows(spark, data_dir, "test", "scaled"), keep=["trans_num"])
    error = F.when(~F.col("scorable"), F.lit("unseen category"))
    return scored.select("trans_num", error.alias("error"),
                         *[F.col(f"{m}_probability") for m in MEMBERS])


def reload_and_rescore_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the saved bundle afresh and rescores the test rows beside the original scores.

    ``same`` is true when every member's class and probability agree.
    """
    bundle, path = suite_bundle(spark, data_dir)
    reloaded = ModelBundle.load(spark, path)
    test = _rows(spark, data_dir, "test")
    first = bundle.score(test, keep=["trans_num"]).where("scorable")
    again = reloaded.score(test, keep=["trans_num"]).where("scorable")
    cols = [c for c in first.columns if c.endswith("_probability") or c.endswith("_prediction")]
    renamed = again.select("trans_num", *[F.col(c).alias(f"re_{c}") for c in cols])
    joined = first.join(renamed, "trans_num")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"re_{c}"))
    return joined.select("trans_num", *[F.col(c) for c in cols],
                         *[F.col(f"re_{c}") for c in cols], same.alias("same"))
