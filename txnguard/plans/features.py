"""Ingest, cleaning and feature preparation of the two transaction exports.

``ingest_transaction_exports`` is the one place raw rows are checked: it
writes the valid rows as a typed table and the rejected rows, each once
with the names of its failed checks, under the checkpoint folder. Every
later job starts from that written table, so the raw exports are parsed
once per data folder and session, and a lost executor re-reads a Parquet
file rather than re-running the checks.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.operators import features as FT
from txnguard.session import source_state, work_path
from txnguard.sources.tables import read_table, read_transactions, table_path

SPLIT_KEY = ["split", "trans_num"]
_WRITTEN: dict[tuple, str] = {}


def exports_key(spark: SparkSession, data_dir: str) -> tuple:
    """Names the session and the present state of both exports; results kept under it never outlive them."""
    return (spark.sparkContext.applicationId, data_dir.rstrip("/"),
            *(source_state(spark, table_path(data_dir, name)) for name in ("txn_train", "txn_test")))


def _memo(spark: SparkSession, data_dir: str, name: str) -> str | None:
    return _WRITTEN.get((*exports_key(spark, data_dir), name))


def _remember(spark: SparkSession, data_dir: str, name: str, path: str) -> str:
    _WRITTEN[(*exports_key(spark, data_dir), name)] = path
    return path


def raw_exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "txn_train"), read_table(spark, data_dir, "txn_test")


def distinct_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both exports with a ``split`` column, exact repeats once."""
    train, test = raw_exports(spark, data_dir)
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test"))) \
        .dropDuplicates(SPLIT_KEY)


def write_ingest(spark: SparkSession, train: DataFrame, test: DataFrame) -> str:
    """Checks both exports and writes the results under one fresh folder, which it returns.

    ``valid`` holds the typed valid rows, ``rejected`` each other row once with
    the names of its failed checks, and ``report`` the rows read, repeated, kept
    and rejected per split. ``checked`` holds all distinct rows with their checks.
    """
    out = work_path(spark, "ingest")
    FT.checked_exports(train, test).write.mode("overwrite").parquet(f"{out}/checked")
    written = spark.read.parquet(f"{out}/checked")
    FT.valid_rows(written).write.mode("overwrite").parquet(f"{out}/valid")
    FT.rejected_rows(written).write.mode("overwrite").parquet(f"{out}/rejected")
    read = train.select(F.lit("train").alias("split")).union(test.select(F.lit("test").alias("split"))).groupBy("split") \
        .agg(F.count(F.lit(1)).alias("rows_read"))
    kept = written.groupBy("split").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum((F.size("failed_checks") == 0).cast("long")).alias("rows_kept"),
        F.sum((F.size("failed_checks") > 0).cast("long")).alias("rows_rejected"))
    read.join(kept, "split").select(
        "split", "rows_read", (F.col("rows_read") - F.col("distinct_rows")).alias("rows_repeated"),
        "rows_kept", "rows_rejected").write.mode("overwrite").parquet(f"{out}/report")
    return out


def ingest_transaction_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valid rows of both exports, as written by ``write_ingest`` and read back from disk."""
    done = _memo(spark, data_dir, "ingest")
    if not done:
        done = _remember(spark, data_dir, "ingest", write_ingest(spark, *raw_exports(spark, data_dir)))
    return spark.read.parquet(f"{done}/valid")


def ingest_csv_exports(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """Typed valid rows of two exports in headed CSV files, checked and written in the same way.

    Columns are matched by header name. Those that the checks and the typed
    table need must be there; others are kept for rejected rows if all files have them.
    """
    exports = (read_transactions(spark, path, "csv", FT.NEEDED) for path in (train_path, test_path))
    return spark.read.parquet(f"{write_ingest(spark, *exports)}/valid")


def transactions_with_any_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of both exports that pass every check but the one for a missing category."""
    ingest_transaction_exports(spark, data_dir)
    checked = spark.read.parquet(f"{_memo(spark, data_dir, 'ingest')}/checked")
    return FT.valid_rows(checked.withColumn("failed_checks", F.array_remove("failed_checks", "null_category")))


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, repeated, kept and rejected per split, from the last ingest."""
    ingest_transaction_exports(spark, data_dir)
    return spark.read.parquet(f"{_memo(spark, data_dir, 'ingest')}/report")


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows set aside by the ingest, with the names of their failed checks."""
    ingest_transaction_exports(spark, data_dir)
    return spark.read.parquet(f"{_memo(spark, data_dir, 'ingest')}/rejected")


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed time, date, epoch seconds and clock offset of every distinct row."""
    rows = FT.with_event_time(distinct_exports(spark, data_dir))
    return rows.select("split", "trans_num", "event_time", F.to_date("event_time").alias("event_date"),
                       "trans_date_ts",
                       (F.col("trans_date_ts") - F.col("unix_time")).alias("clock_offset"))


def fill_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category with nulls replaced by 'unknown', and whether it was replaced."""
    return FT.fill_category(distinct_exports(spark, data_dir)).select("split", "trans_num", "category", "replaced")


def _valid(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return ingest_transaction_exports(spark, data_dir).where(F.col("split") == split)


def fit_dictionary(spark: SparkSession, data_dir: str):
    """Category indexer fitted on the valid training rows (most frequent first)."""
    return FT.category_indexer(invalid="skip").fit(_valid(spark, data_dir, "train").select("category"))


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training category with its index and row count."""
    train = _valid(spark, data_dir, "train")
    return FT.dictionary_frame(fit_dictionary(spark, data_dir), FT.category_counts(train))


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_exports(spark, data_dir).where(F.col("split") == "test").select("trans_num", "category")


def index_skip_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with a training category and its index; null and unseen rows dropped."""
    model = fit_dictionary(spark, data_dir).setHandleInvalid("skip")
    return model.transform(_test_rows(spark, data_dir)).select("trans_num", "category", "category_index")


def index_keep_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row; null and unseen categories get the index after the last entry."""
    model = fit_dictionary(spark, data_dir).setHandleInvalid("keep")
    return model.transform(_test_rows(spark, data_dir)).select("trans_num", "category", "category_index")


def alphabetical_coding(train: DataFrame):
    """Alphabetical coding of the filled training categories; other values are an error."""
    filled = FT.fill_category(train)
    return FT.category_indexer(order="alphabetAsc", invalid="error", output_col="category_code").fit(filled)


def index_alphabetical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with the filled category and its alphabetical code."""
    train = distinct_exports(spark, data_dir).where(F.col("split") == "train")
    filled = FT.fill_category(train)
    model = alphabetical_coding(train)
    return model.transform(filled).select("trans_num", F.col("category").alias("category_filled"),
                                          F.col("category_code").cast("int"))


def apply_alphabetical(model, rows: DataFrame) -> DataFrame:
    """Codes ``rows`` with a fitted alphabetical coding.

    Values outside the coding are an error: they are counted first and the
    job fails naming them, rather than failing inside a task.
    """
    filled = FT.fill_category(rows)
    unseen = filled.where(~F.col("category").isin(*model.labels)).select("category").distinct()
    count = unseen.count()
    if count:
        named = ", ".join(repr(r.category) for r in unseen.orderBy("category").take(20))
        raise ValueError(f"{count} values outside the coding, such as {named}")
    return model.transform(filled)


FEATURE_COLUMNS = ["split", "trans_num", *FT.FEATURES, "is_fraud"]


def prepare_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine-feature table of train and test, indexed with the training dictionary.

    Stored as Parquet with the assembled ``features`` vector; the returned
    frame is read back from that table.
    """
    done = _memo(spark, data_dir, "features")
    if not done:
        valid = ingest_transaction_exports(spark, data_dir)
        model = fit_dictionary(spark, data_dir).setHandleInvalid("skip")
        indexed = model.transform(valid)
        typed = indexed.select("split", "trans_num",
                               *[F.col(c).cast("double").alias(c) for c in FT.FEATURES[:-1]],
                               "category_index", "is_fraud")
        assembled = VectorAssembler(inputCols=list(FT.FEATURES), outputCol="features").transform(typed)
        done = work_path(spark, "features")
        assembled.write.mode("overwrite").parquet(done)
        _remember(spark, data_dir, "features", done)
    return spark.read.parquet(done).select(*FEATURE_COLUMNS)


def prepared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored prepared table, feature vector included."""
    prepare_training_features(spark, data_dir)
    return spark.read.parquet(_memo(spark, data_dir, "features"))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the nine features with training mean and population deviation."""
    prepared = prepare_training_features(spark, data_dir)
    stats = FT.training_stats(prepared.where(F.col("split") == "train"), FT.FEATURES)
    return prepared.select("split", "trans_num", *FT.standardize_exprs(stats))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed-hash 80/20 split of the training export by trans_num."""
    train = read_table(spark, data_dir, "txn_train").select("trans_num", "is_fraud").dropDuplicates(["trans_num"])
    return train.select("trans_num", FT.keyed_side("trans_num").alias("side"), "is_fraud")


def random_split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random 80/20 split of the training export; each row on one side.

    Rows are sorted within each partition before the draw, so a recomputed
    partition draws the same numbers for the same rows.
    """
    train = read_table(spark, data_dir, "txn_train").select("trans_num").dropDuplicates(["trans_num"]) \
        .sortWithinPartitions("trans_num")
    return train.select("trans_num", FT.random_side(42).alias("side"))
