"""Cleaning and feature preparation of the transaction exports.

Everything here is a narrow projection or filter except the category
dictionary, which is one small aggregation (a partial count per partition,
then one row per distinct category), and de-duplication, which shuffles on
``trans_num`` alone because rows equal in it are copies of each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.functions.timeparse import epoch_seconds, parse_export_time

# The nine model inputs, in the order the feature vector holds them.
FEATURES = ("amt", "lat", "long", "city_pop", "unix_time", "merch_lat", "merch_long",
            "trans_date_ts", "category_index")

# Columns that must be present for a row to be usable for training or scoring.
REQUIRED = ("amt", "lat", "long", "city_pop", "unix_time", "merch_lat", "merch_long",
            "category", "is_fraud")

UNKNOWN_CATEGORY = "unknown"


def with_event_time(df: DataFrame, text: str = "trans_date_trans_time") -> DataFrame:
    """Adds ``event_time`` (null when unreadable) and its epoch seconds ``trans_date_ts``."""
    ts = parse_export_time(text)
    return df.withColumn("event_time", ts).withColumn("trans_date_ts", epoch_seconds(ts))


def failed_checks() -> Column:
    """Names of the validity checks a transaction row fails; empty when valid."""
    checks = [("unreadable_time", F.col("event_time").isNull())]
    checks += [(f"null_{c}", F.col(c).isNull()) for c in REQUIRED]
    checks += [("nan_amt", F.isnan("amt")),
               ("bad_label", F.col("is_fraud").isNotNull() & ~F.col("is_fraud").isin(0, 1))]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                    lambda x: x.isNotNull())


VALID_COLUMNS = ("split", "trans_num", "txn_id", "event_time", "trans_date_ts", "cc_num", "merchant",
                 "category", "amt", "lat", "long", "city_pop", "unix_time", "merch_lat", "merch_long",
                 "state", "is_fraud")


# Columns of an export that the checks and the typed layout read.
NEEDED = ("_c0", "trans_date_trans_time", *(c for c in VALID_COLUMNS
                                            if c not in ("split", "txn_id", "event_time", "trans_date_ts")))


def checked_exports(train: DataFrame, test: DataFrame) -> DataFrame:
    """Both exports, one row per (split, trans_num), with the failed checks of each row.

    Rows are checked before repeats are dropped, as only those that fail a check
    need all their columns later: they carry them as ``source``, which is null for others.
    """
    both = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")),
                                                                 allowMissingColumns=True)
    source = F.struct(*(F.col(c) for c in both.columns if c != "split"))
    typed = ["_c0" if c == "txn_id" else c for c in VALID_COLUMNS]
    return with_event_time(both).withColumn("failed_checks", failed_checks()) \
        .select(*typed, "failed_checks", F.when(F.size("failed_checks") > 0, source).alias("source")) \
        .dropDuplicates(["split", "trans_num"])


def valid_rows(checked: DataFrame) -> DataFrame:
    """Rows that pass every check, in the typed layout used downstream."""
    return checked.where(F.size("failed_checks") == 0) \
        .select(*[F.col("_c0").alias("txn_id") if c == "txn_id" else F.col(c) for c in VALID_COLUMNS])


def rejected_rows(checked: DataFrame) -> DataFrame:
    """Rows that fail a check, with the source columns and the names of the failed checks."""
    return checked.where(F.size("failed_checks") > 0).select("source.*", "split", "failed_checks")


def fill_category(df: DataFrame, col: str = "category", value: str = UNKNOWN_CATEGORY) -> DataFrame:
    """Replaces a null category with ``value``; empty or padded text is kept."""
    return df.withColumn("replaced", F.col(col).isNull()) \
        .withColumn(col, F.coalesce(F.col(col), F.lit(value)))


def category_indexer(order: str = "frequencyDesc", invalid: str = "skip",
                     input_col: str = "category", output_col: str = "category_index") -> StringIndexer:
    """Dictionary of category values.

    ``frequencyDesc`` numbers by descending count with ties in ascending
    order; ``alphabetAsc`` in ascending order. ``invalid`` is what happens to
    null or unseen values: ``skip`` drops the row, ``keep`` gives them the
    index after the last entry, ``error`` fails the job.
    """
    return StringIndexer(inputCol=input_col, outputCol=output_col, stringOrderType=order,
                         handleInvalid=invalid)


def dictionary_frame(model: StringIndexerModel, counts: DataFrame, col: str = "category") -> DataFrame:
    """The fitted dictionary as (category, category_index, rows).

    The label list is the model's own, bounded by the number of distinct
    categories, so it is joined to the counts as a broadcast table.
    """
    spark = counts.sparkSession
    labels = spark.createDataFrame(list(enumerate(model.labels)), f"category_index int, {col} string")
    return counts.join(F.broadcast(labels), col).select(col, "category_index", "rows")


def category_counts(df: DataFrame, col: str = "category") -> DataFrame:
    """Rows per non-null category."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))


def standardize_exprs(stats: dict[str, tuple[float, float]], prefix: str = "z_") -> list[Column]:
    """``(value - mean) / deviation`` per column, with a zero deviation read as 1."""
    out = []
    for c, (mean, dev) in stats.items():
        out.append(((F.col(c) - F.lit(mean)) / F.lit(dev if dev else 1.0)).alias(f"{prefix}{c}"))
    return out


def standardize_sql(stats: dict[str, tuple[float, float]], prefix: str = "z_") -> str:
    """The same z-scores as a SQL statement over ``__THIS__``, for a pipeline stage."""
    terms = [f"(`{c}` - ({mean!r})) / ({(dev if dev else 1.0)!r}) AS `{prefix}{c}`"
             for c, (mean, dev) in stats.items()]
    return "SELECT *, " + ", ".join(terms) + " FROM __THIS__"


def training_stats(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column over the training rows, in one pass."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    return {c: (float(row[f"m_{c}"] or 0.0), float(row[f"s_{c}"] or 0.0)) for c in cols}


def keyed_side(key: Column | str, seed: int = 42, cut: str = "cccd") -> Column:
    """'train' or 'test' from the MD5 of ``seed:key``.

    The first four hex digits are below ``cut`` for 80 % of keys (0xcccd /
    0x10000), and the side depends on nothing but the key, so the split is
    the same whatever the partitioning, order or re-run.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key)), 1, 4)
    return F.when(digest < F.lit(cut), F.lit("train")).otherwise(F.lit("test"))


def random_side(seed: int = 42, train_weight: float = 0.8) -> Column:
    """'train' or 'test' drawn per row with a seeded generator."""
    return F.when(F.rand(seed) < F.lit(train_weight), F.lit("train")).otherwise(F.lit("test"))
