"""Declared schemas and readers for the workload's tables.

Every table is read with a declared schema, so no inference pass runs over
the data and a column whose stored type drifts fails loudly instead of
silently changing the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from txnguard.session import use_utc
from txnguard.sources.csv_exports import read_headed_csv

# Columns of the transaction exports, in stored order.
TRANSACTION_SCHEMA = T.StructType([
    T.StructField("_c0", T.LongType()),
    T.StructField("trans_date_trans_time", T.StringType()),
    T.StructField("cc_num", T.LongType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amt", T.DoubleType()),
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("city_pop", T.IntegerType()),
    T.StructField("job", T.StringType()),
    T.StructField("dob", T.DateType()),
    T.StructField("trans_num", T.StringType()),
    T.StructField("unix_time", T.LongType()),
    T.StructField("merch_lat", T.DoubleType()),
    T.StructField("merch_long", T.DoubleType()),
    T.StructField("is_fraud", T.IntegerType()),
])

CATEGORY_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("description", T.StringType()),
])

MODEL_MEMBERS = ("lr", "rf", "gbt", "dt", "mlp", "svm", "xgb")

_score_fields = [T.StructField("trans_num", T.StringType()), T.StructField("scored_at", T.TimestampType())]
for _m in ("lr", "rf", "gbt", "mlp", "dt"):
    _score_fields += [T.StructField(f"{_m}_prediction", T.IntegerType()),
                      T.StructField(f"{_m}_probability", T.DoubleType())]
_score_fields += [T.StructField("svm_prediction", T.IntegerType()),
                  T.StructField("svm_margin", T.DoubleType()),
                  T.StructField("svm_probability", T.DoubleType()),
                  T.StructField("xgb_prediction", T.IntegerType()),
                  T.StructField("xgb_probability", T.DoubleType())]
SCORE_ARCHIVE_SCHEMA = T.StructType(_score_fields)

REQUEST_LOG_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("body", T.StringType()),
])

REPLY_SCHEMA = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("replied_at", T.TimestampType()),
    T.StructField("model", T.StringType()),
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
])

NOTE_SCHEMA = T.StructType([
    T.StructField("note_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("author", T.StringType()),
    T.StructField("note", T.StringType()),
])

OUTCOME_SCHEMA = T.StructType([
    T.StructField("outcome_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("decided_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("is_fraud", T.IntegerType()),
])

SCHEMAS = {
    "txn_train": TRANSACTION_SCHEMA,
    "txn_test": TRANSACTION_SCHEMA,
    "txn_categories": CATEGORY_SCHEMA,
    "model_outputs": SCORE_ARCHIVE_SCHEMA,
    "scoring_requests": REQUEST_LOG_SCHEMA,
    "review_replies": REPLY_SCHEMA,
    "analyst_notes": NOTE_SCHEMA,
    "request_outcomes": OUTCOME_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the workload's Parquet tables with its declared schema."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet",
                      required: Sequence[str] | None = None) -> DataFrame:
    """Read a transaction export with its declared schema.

    ``fmt='csv'`` reads headed CSV files by column name, where a blank header
    stands for ``_c0``; ``required`` names the columns that must be there.
    """
    use_utc(spark)
    if fmt == "csv":
        return read_headed_csv(spark, path, TRANSACTION_SCHEMA, required=required)
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(path)
