"""The suite of seven fraud classifiers: fitting, scoring and the bundle.

A fitted suite is one ``PipelineModel`` of stock stages - the category
indexer, the feature assembler, the z-score stage and the six MLlib members -
plus the Newton booster's trees as a table of nodes, and a small JSON
document with what is neither: the dictionary labels, the feature
order, the SVM's sigmoid, the members' settings and how each one's training went.
Scoring chains every member over one scan of the input, with no shuffle.

Rows a member cannot score (a category outside the dictionary, a missing
or NaN input) are fed a placeholder value and their scores nulled at the
end, so scoring never drops or fails a row and needs no join or union.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC,
                                       LogisticRegression, MultilayerPerceptronClassifier,
                                       RandomForestClassifier)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark import StorageLevel

from txnguard.operators.boosting import ROWS_PER_SUM, Booster, fit_newton_boost
from txnguard.operators.features import FEATURES, UNKNOWN_CATEGORY, category_indexer, keyed_side, \
    standardize_sql, training_stats

MEMBERS = ("lr", "rf", "gbt", "dt", "mlp", "svm", "xgb")
NUMERIC_INPUTS = FEATURES[:-1]
_IN = "in_"
# The nine model inputs as the pipeline names them.
_RAW = [*(_IN + c for c in NUMERIC_INPUTS), "category_index"]

# Settings of each member, per preset. "default" is the main training
# notebook's suite; "scaled" the single-machine notebook's, on z-scored
# inputs with alphabetically coded categories.
PRESETS = {
    "default": {
        "category_order": "frequencyDesc", "fill_missing": False, "scaled_inputs": ("mlp",),
        "lr": {"maxIter": 100, "tol": 1e-6, "regParam": 0.0},
        "rf": {"numTrees": 50, "maxDepth": 5, "maxBins": 32, "impurity": "gini",
               "featureSubsetStrategy": "sqrt", "seed": 42},
        "gbt": {"maxIter": 20, "maxDepth": 5, "stepSize": 0.1, "maxBins": 32, "lossType": "logistic",
                "seed": 42},
        "dt": {"maxDepth": 5, "maxBins": 32, "impurity": "gini", "seed": 42},
        "mlp": {"layers": [9, 10, 5, 2], "maxIter": 100, "blockSize": 128, "seed": 1234},
        "svm": {"maxIter": 100, "regParam": 0.0},
        "xgb": {"rounds": 50, "max_depth": 6, "step": 0.3, "reg_lambda": 1.0},
    },
    "scaled": {
        "category_order": "alphabetAsc", "fill_missing": True, "scaled_inputs": MEMBERS,
        "lr": {"maxIter": 200, "regParam": "1/n", "standardization": False},
        "rf": {"numTrees": 20, "maxDepth": 10, "maxBins": 32, "featureSubsetStrategy": "sqrt", "seed": 42},
        "gbt": {"maxIter": 20, "maxDepth": 3, "stepSize": 0.1, "maxBins": 32, "seed": 42},
        "dt": {"maxDepth": 30, "maxBins": 32, "seed": 42},
        "mlp": {"layers": [9, 10, 5, 2], "maxIter": 300, "blockSize": 128, "seed": 42},
        "svm": {"maxIter": 100, "regParam": "1/n", "standardization": False},
        "xgb": {"rounds": 50, "max_depth": 6, "step": 0.3, "reg_lambda": 1.0},
    },
}
# The other settings that tuning compares with the default ones.
PRESETS["alternative"] = PRESETS["default"] | {
    "scaled_inputs": ("lr", "mlp", "svm"),
    "lr": {"maxIter": 200, "tol": 1e-6, "regParam": "1/n", "standardization": False},
    "rf": PRESETS["default"]["rf"] | {"numTrees": 20, "maxDepth": 10},
    "gbt": PRESETS["default"]["gbt"] | {"maxDepth": 3},
    "dt": PRESETS["default"]["dt"] | {"maxDepth": 10},
    "mlp": PRESETS["default"]["mlp"] | {"layers": [9, 50, 25, 2], "maxIter": 200},
    "svm": {"maxIter": 100, "regParam": "1/n", "standardization": False},
    "xgb": PRESETS["default"]["xgb"] | {"step": 0.1, "rows_share": 0.8, "inputs_share": 0.8},
}

# Rows in a partition while training. A fit is a long row of small jobs, so all
# cores should have a part of each, but not one too small or too large to store.
FEW_ROWS, MANY_ROWS = 12_000, 500_000
# The linear members take hundreds of steps, each a short sum over all rows. For more parts
# than this, Spark adds a stage to each sum, which only pays with more rows than this.
LINEAR_PARTS, LINEAR_ROWS = 4, 5_000_000
# Members fitted at a time. Those of many steps come first, and the others fill the cores they leave.
FITS_AT_ONCE = 4
FIT_ORDER = ("svm", "xgb", "mlp", "gbt", "rf", "lr", "dt")

# Share of training rows held out to fit the SVM's sigmoid (keyed on trans_num).
CALIBRATION_CUT = "2000"   # md5 prefix below 0x2000: 1/8 of the rows


def _params(settings: dict, n: int) -> dict:
    return {k: (1.0 / n if v == "1/n" else v) for k, v in settings.items()}


def calibration_rows(df: DataFrame) -> Column:
    """True for the training rows held out from the SVM to fit its sigmoid."""
    return keyed_side("trans_num", seed=7, cut=CALIBRATION_CUT) == F.lit("train")


@dataclass
class ModelBundle:
    """A fitted suite: one pipeline of stock stages, the booster's trees and JSON settings."""
    pipeline: PipelineModel
    meta: dict = field(default_factory=dict)
    booster: Booster | None = None

    # -- persistence -------------------------------------------------------
    def save(self, path: str) -> None:
        path = path.rstrip("/")
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(json.dumps(self.meta),)], "meta string") \
            .coalesce(1).write.mode("overwrite").text(f"{path}/meta")
        if self.booster:
            self.booster.to_table(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ModelBundle":
        path = path.rstrip("/")
        try:
            pipeline = PipelineModel.load(f"{path}/pipeline")
            meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
            trees = spark.read.parquet(f"{path}/trees") if "xgb" in meta["members"] else None
            booster = Booster.from_table(trees, FEATURES) if trees else None
        except Exception as exc:
            raise RuntimeError(f"cannot load model bundle at {path}: {exc}") from exc
        return cls(pipeline, meta, booster)

    # -- scoring -----------------------------------------------------------
    def scorable(self) -> Column:
        """Rows every member can score: a known category and finite inputs."""
        ok = self._category().isin(*self.meta["labels"])
        for c in NUMERIC_INPUTS:
            ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
        return F.coalesce(ok, F.lit(False))

    def _category(self) -> Column:
        c = F.col("category")
        return F.coalesce(c, F.lit(UNKNOWN_CATEGORY)) if self.meta["fill_missing"] else c

    def model_inputs(self, df: DataFrame) -> DataFrame:
        """``df`` plus the pipeline's private input columns and ``scorable``."""
        ok = self.scorable()
        cols = [F.when(F.col("scorable"), F.col(c).cast("double")).otherwise(F.lit(0.0)).alias(_IN + c)
                for c in NUMERIC_INPUTS]
        cols.append(F.when(F.col("scorable"), self._category())
                    .otherwise(F.lit(self.meta["labels"][0])).alias(_IN + "category"))
        return df.withColumn("scorable", ok).select("*", *cols)

    def score(self, df: DataFrame, keep: list[str] | tuple[str, ...] | None = None) -> DataFrame:
        """``keep`` columns of ``df`` (all by default), ``scorable`` and every member's outputs."""
        keep = list(df.columns) if keep is None else list(keep)
        out = self.pipeline.transform(self.model_inputs(df))
        if self.booster:
            out = out.withColumn("xgb_margin", self.booster.margin(_RAW))
        out = out.select(*keep, "scorable", *member_scores(self.meta["members"]))
        return out.select(*keep, "scorable", *member_columns(self.meta))


def member_columns(meta: dict) -> list[Column]:
    """Class and fraud probability of each fitted member, null where the row is not scorable.

    A prediction is 1 exactly when its probability exceeds 0.5; the SVM's
    when its margin exceeds 0, with the probability from its sigmoid.
    Expects the columns of ``member_scores``.
    """
    ok = F.col("scorable")
    out = []
    for m in (m for m in MEMBERS if m in meta["members"] and m != "svm"):
        p = F.col(f"{m}_p")
        out += [F.when(ok, (p > 0.5).cast("int")).alias(f"{m}_prediction"), F.when(ok, p).alias(f"{m}_probability")]
    if "svm" not in meta["members"]:
        return out
    margin = F.col("svm_m")
    a, b = meta["svm_sigmoid"]
    out += [F.when(ok, (margin > 0).cast("int")).alias("svm_prediction"),
            F.when(ok, margin).alias("svm_margin"),
            F.when(ok, F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(a) * margin + F.lit(b)))).alias("svm_probability")]
    return out


def member_scores(members: Sequence[str] = MEMBERS) -> list[Column]:
    """Each fitted member's raw fraud score, read once from its output vector."""
    out = [vector_to_array(F.col(f"{m}_prob_v"))[1].alias(f"{m}_p")
           for m in ("lr", "rf", "gbt", "dt", "mlp") if m in members]
    if "xgb" in members:
        out.append((F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("xgb_margin")))).alias("xgb_p"))
    if "svm" in members:
        out.append(vector_to_array(F.col("svm_raw"))[1].alias("svm_m"))
    return out


def _members(preset: dict, n: int, features: str, scaled: str, max_bins: int) -> dict:
    def feats(m):
        return scaled if m in preset["scaled_inputs"] else features

    def cols(m):
        return {"featuresCol": feats(m), "labelCol": "is_fraud", "predictionCol": f"{m}_pred"}

    def bins(s):
        return {**s, "maxBins": max(s.get("maxBins", 32), max_bins)}

    estimators = {
        "lr": LogisticRegression(**cols("lr"), **_params(preset["lr"], n)),
        "rf": RandomForestClassifier(**cols("rf"), **bins(_params(preset["rf"], n))),
        "gbt": GBTClassifier(**cols("gbt"), **bins(_params(preset["gbt"], n))),
        "dt": DecisionTreeClassifier(**cols("dt"), **bins(_params(preset["dt"], n))),
        "mlp": MultilayerPerceptronClassifier(**cols("mlp"), **_params(preset["mlp"], n)),
        "svm": LinearSVC(featuresCol=feats("svm"), labelCol="is_fraud", predictionCol="svm_pred",
                         rawPredictionCol="svm_raw", **_params(preset["svm"], n)),
    }
    for m in ("lr", "rf", "gbt", "dt", "mlp"):
        estimators[m].setRawPredictionCol(f"{m}_raw").setProbabilityCol(f"{m}_prob_v")
    return estimators


def training_parts(rows: int, cores: int) -> int:
    """Partitions for the training rows: a multiple of the cores, or fewer for few rows."""
    return min(-(-rows // FEW_ROWS), cores * -(-rows // (MANY_ROWS * cores)))


def _in_parts(df: DataFrame, parts: int) -> DataFrame:
    """``df`` in so many partitions, without a shuffle if it has as many or more."""
    return df.coalesce(parts) if df.rdd.getNumPartitions() >= parts else df.repartition(parts)


def rows_to_fit(member: str, prepared: DataFrame, rows: int) -> DataFrame:
    """The prepared rows in the parts that suit a member's steps; ``rows`` is their rough number."""
    return prepared.coalesce(LINEAR_PARTS) if member in ("lr", "svm") and rows <= LINEAR_ROWS else prepared


def _iterations(member: str, model) -> int | None:
    """The iterations a fit really used; single trees and forests don't iterate."""
    if member == "gbt":
        return model.getNumTrees
    return None if member in ("rf", "dt") else (model.summary if member == "lr" else model.summary()).totalIterations


def training_columns(members: Sequence[str], scaled: Sequence[str]) -> list[str]:
    """What these members read of the prepared rows, which are stored while they are fitted."""
    vectors = {"features_z" if m in scaled else "features" for m in members if m != "xgb"}
    return [*(["trans_num"] if {"svm", "xgb"} & set(members) else []), *(_RAW if "xgb" in members else []), *sorted(vectors)]


def fit_suite(train: DataFrame, preset: str | dict[str, str] = "default", members: tuple[str, ...] = MEMBERS,
              xgb_rounds: int | None = None, scaled_inputs: tuple[str, ...] | None = None,
              dictionary: DataFrame | None = None, calibrate: bool = True) -> ModelBundle:
    """Fits the named members of the suite on cleaned training rows.

    ``train`` needs ``trans_num``, ``category``, the eight numeric inputs
    and ``is_fraud``, one row per transaction. The z-score statistics are
    fitted on these rows only, and so is the dictionary, unless ``dictionary``
    gives the rows for it. The SVM is fitted without the calibration rows, on
    which its sigmoid is then fitted. ``preset`` names the settings of all
    members, or maps each member to the preset it takes its settings from.
    ``scaled_inputs`` names the members that take z-scores, if not those of
    the preset. Without ``calibrate``, the SVM learns from all rows, and its
    probability is the plain sigmoid of its margin. Any fit failure raises.
    """
    settings = dict(PRESETS[preset]) if isinstance(preset, str) else {
        **PRESETS["default"], **{m: PRESETS[own][m] for m, own in preset.items()},
        "scaled_inputs": tuple(m for m, own in preset.items() if m in PRESETS[own]["scaled_inputs"])}
    if scaled_inputs is not None:
        settings["scaled_inputs"] = scaled_inputs
    probe = ModelBundle(PipelineModel([]), {"fill_missing": settings["fill_missing"], "labels": [""]})
    base = (train if dictionary is None else dictionary).select(probe._category().alias(_IN + "category"))
    indexer = category_indexer(order=settings["category_order"], invalid="error", input_col=_IN + "category").fit(base)
    labels = list(indexer.labels)
    meta = {"preset": preset, "features": list(FEATURES), "labels": labels,
            "fill_missing": settings["fill_missing"], "members": list(members), "training": {}}
    bundle = ModelBundle(PipelineModel([]), meta)

    assembler = VectorAssembler(inputCols=_RAW, outputCol="features")
    n = train.count()
    if n == 0:
        raise ValueError("no training rows")
    parts = training_parts(n, train.sparkSession.sparkContext.defaultParallelism)
    columns = ["trans_num", "category", *NUMERIC_INPUTS, "is_fraud"]

    def staged(rows: DataFrame) -> DataFrame:
        return assembler.transform(indexer.transform(bundle.model_inputs(rows)))

    stats = training_stats(staged(train), _RAW)
    zsql = SQLTransformer(statement=standardize_sql(stats, prefix="z_"))
    zassembler = VectorAssembler(inputCols=[f"z_{c}" for c in _RAW], outputCol="features_z")
    prepared = zassembler.transform(zsql.transform(staged(_in_parts(train.select(columns), parts)))) \
        .select("is_fraud", *training_columns(members, settings["scaled_inputs"])) \
        .persist(StorageLevel.MEMORY_AND_DISK)

    estimators = _members(settings, n, "features", "features_z", max_bins=len(labels) + 1)
    boost_settings = settings["xgb"] | ({} if xgb_rounds is None else {"rounds": xgb_rounds})

    def fit(member: str):
        """The fitted member, the seconds it took, and the SVM's sigmoid."""
        start, held = time.monotonic(), calibration_rows(prepared) if calibrate else F.lit(False)
        if member == "xgb":
            booster = fit_newton_boost(prepared, _RAW, **boost_settings, in_one_task=n <= ROWS_PER_SUM)
            return booster, time.monotonic() - start, None
        model = estimators[member].fit(rows_to_fit(member, prepared.where(~held) if member == "svm" else prepared, n))
        seconds = time.monotonic() - start
        if member != "svm" or not calibrate:
            return model, seconds, [-1.0, 0.0]
        margins = model.transform(prepared.where(held)).select(vector_to_array("svm_raw")[1].alias("margin"), "is_fraud")
        return model, seconds, fit_sigmoid(margins)

    try:
        prepared.count()  # so that the members share the stored rows from the start
        # Most fits are long rows of small jobs, so they run side by side.
        order = sorted(members, key=FIT_ORDER.index)
        with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
            fitted = dict(zip(order, pool.map(inheritable_thread_target(train.sparkSession)(fit), order)))
        stages = [indexer, assembler, zsql, zassembler]
        for m in (m for m in MEMBERS if m in members):
            model, seconds, sigmoid = fitted[m]
            meta["training"][m] = {"fit_seconds": seconds, "iterations": model.booster.rounds if m == "xgb" else _iterations(m, model)}
            if m == "svm":
                meta["svm_sigmoid"] = sigmoid
            if m != "xgb":
                stages.append(model)
                continue
            bundle.booster = model.booster
            bundle.booster.inputs = list(FEATURES)
            meta["xgb"] = {"rounds": model.booster.rounds, "max_depth": boost_settings["max_depth"], "step_size": boost_settings["step"],
                           "lambda": boost_settings["reg_lambda"], "train_log_loss": model.log_loss}
        meta["training_rows"] = n
        meta["zscore"] = {c[len(_IN):] if c.startswith(_IN) else c: list(v) for c, v in stats.items()}
    finally:
        prepared.unpersist()
    bundle.pipeline = PipelineModel(stages)
    return bundle


def training_log_loss(bundle: ModelBundle, train: DataFrame) -> dict[str, float]:
    """Mean log loss of each member's fraud probability over the training rows, in one pass."""
    y, losses = F.col("is_fraud"), []
    for m in bundle.meta["members"]:
        p = F.least(F.greatest(F.col(f"{m}_probability"), F.lit(1e-15)), F.lit(1 - 1e-15))
        losses.append(F.avg(-F.when(y == 1, F.log(p)).otherwise(F.log(1 - p))).alias(m))
    return bundle.score(train, keep=["is_fraud"]).agg(*losses).first().asDict()


def fit_sigmoid(margins: DataFrame, margin: str = "margin", label: str = "is_fraud") -> list[float]:
    """Platt scaling: (a, b) of p = 1 / (1 + exp(a m + b)) by maximum likelihood.

    A one-feature logistic regression on the unrounded margin. Margins
    bunch tightly, so the feature is standardised inside the fit; the
    returned coefficients are on the raw margin.
    """
    data = VectorAssembler(inputCols=[margin], outputCol="m").transform(margins)
    lr = LogisticRegression(featuresCol="m", labelCol=label, regParam=0.0, maxIter=100, tol=1e-9).fit(data)
    w, c = float(lr.coefficients[0]), float(lr.intercept)
    if not (math.isfinite(w) and math.isfinite(c)):
        raise ValueError("sigmoid fit diverged")
    return [-w, -c]
