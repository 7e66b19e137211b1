"""Exploratory statistics of a transaction table.

Each function returns a small table. Shared scans are used where one pass
can produce several statistics (null counts, column summaries,
correlations). Quantiles and running counts never gather a whole group
into one task: rows are first reduced to one row per distinct value, and
positions are found from per-bucket prefix counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnguard.functions.timeparse import parse_export_time

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

# Columns the exploration correlates, in its order (lat is not among them).
CORRELATION_COLUMNS = ("cc_num", "amt", "zip", "long", "city_pop", "unix_time", "merch_lat", "merch_long", "is_fraud")


def _valid(c: str, dtype: T.DataType) -> Column:
    """Value as double with NaN turned into null."""
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x) if isinstance(dtype, (T.FloatType, T.DoubleType)) else x


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(df.columns)).cast("int").alias("columns"))


def select_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Project the numeric columns (``kind='numeric'``) or all the others."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    if kind == "numeric":
        return df.select(*numeric)
    if kind == "others":
        return df.select(*[c for c in df.columns if c not in numeric])
    raise ValueError("kind must be 'numeric' or 'others'")


def column_kinds(df: DataFrame) -> list[tuple[int, str, str]]:
    """(position, column, 'numeric' | 'others') for each column, in table order."""
    return [(i + 1, f.name, "numeric" if isinstance(f.dataType, NUMERIC_TYPES) else "others")
            for i, f in enumerate(df.schema.fields)]


def describe_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per numeric column.

    One aggregation pass; NaN and null are skipped; results are doubles.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [c for c in (cols or df.columns) if isinstance(types[c], NUMERIC_TYPES)]
    aggs = []
    for i, c in enumerate(cols):
        v = _valid(c, types[c])
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("count"),
                     F.col(f"m{i}").alias("mean"),
                     F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("stddev"),
                     F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
            for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*rows)))


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column with the column's Spark type name; NaN is not null."""
    wide = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(f"c{i}") for i, c in enumerate(df.columns)])
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"c{i}").cast("bigint").alias("nulls"))
            for i, f in enumerate(df.schema.fields)]
    return wide.select(F.inline(F.array(*rows)))


def class_balance(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Rows per label value and their share of all rows."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # the grouped table has one row per label value, so this window is tiny
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(label, "rows", (F.col("rows") / total).alias("share"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-null value, compared byte for byte."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values numbered from 1 in code-point order."""
    values = df.where(F.col(col).isNotNull()).select(col).distinct()
    # one row per distinct value: bounded by the value domain, not the rows
    return values.select(F.row_number().over(Window.orderBy(col)).cast("int").alias("position"), col)


def top_values(df: DataFrame, col: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values, ties by value, numbered from 1."""
    top = value_counts(df, col).orderBy(F.desc("rows"), F.asc(col)).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("rows"), F.asc(col))).cast("int").alias("rank"),
                      col, "rows")


def fraud_share(df: DataFrame, by: str = "state", label: str = "is_fraud", value: int = 1) -> DataFrame:
    """Each group's percentage of all label rows (a share of fraud, not a rate)."""
    counts = df.where(F.col(label) == value).groupBy(by).agg(F.count(F.lit(1)).alias("fraud_rows"))
    # one row per group value, so the total is a window over a small table
    total = F.sum("fraud_rows").over(Window.partitionBy())
    return counts.select(by, "fraud_rows", (100.0 * F.col("fraud_rows") / total).alias("share_pct"))


def top_fraud_share(df: DataFrame, by: str = "state", label: str = "is_fraud", k: int = 10) -> DataFrame:
    """The ``k`` groups with the most label rows; shares normalised before the cut."""
    order = [F.desc("fraud_rows"), F.asc(by)]
    top = fraud_share(df, by, label).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      by, "fraud_rows", "share_pct")


def head_tail_rows(df: DataFrame, order_by: str, cols: Sequence[str], n: int = 5) -> DataFrame:
    """The first and last ``n`` rows by ``order_by``, each end numbered ascending."""
    head = df.orderBy(F.asc(order_by)).limit(n).select(F.lit("head").alias("end"), *cols)
    tail = df.orderBy(F.desc(order_by)).limit(n).select(F.lit("tail").alias("end"), *cols)
    both = head.unionByName(tail)
    pos = F.row_number().over(Window.partitionBy("end").orderBy(order_by)).cast("int")
    return both.select("end", pos.alias("position"), *cols)


def daily_counts(df: DataFrame, ts_text: str = "trans_date_trans_time", label: str = "is_fraud") -> DataFrame:
    """Rows and label rows per UTC date of readable time text; empty days are absent."""
    day = F.to_date(parse_export_time(ts_text))
    return df.select(day.alias("day"), label).where(F.col("day").isNotNull()) \
        .groupBy("day").agg(F.count(F.lit(1)).alias("rows"),
                            F.count(F.when(F.col(label) == 1, 1)).alias("fraud_rows"))


# ---- correlations ----------------------------------------------------------

def _pair_rows(wide: DataFrame, cols: Sequence[str], value) -> DataFrame:
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), value(min(i, j), max(i, j)).alias("corr")))
    return wide.select(F.inline(F.array(*rows)))


def _pearson(wide_prefix: str, i: int, j: int) -> Column:
    sxy, sxx, syy = (F.col(f"{wide_prefix}_{k}_{i}_{j}") for k in ("sxy", "sxx", "syy"))
    return F.when((sxx > 0) & (syy > 0), F.try_divide(sxy, F.sqrt(sxx * syy)))


def _shifted(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, list[Column]]:
    """NaN-free doubles, shifted by an approximate centre to keep precision."""
    types = {f.name: f.dataType for f in df.schema.fields}
    vals = [_valid(c, types[c]) for c in cols]
    centre = df.agg(*[F.avg(v).alias(f"c{i}") for i, v in enumerate(vals)]).first()
    shift = [centre[f"c{i}"] or 0.0 for i in range(len(cols))]
    return df, [(v - F.lit(s)) for v, s in zip(vals, shift)]


def correlation_matrix(df: DataFrame, cols: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson matrix over the rows where every column holds a value, long form."""
    types = {f.name: f.dataType for f in df.schema.fields}
    complete = df.where(F.expr(" AND ".join(
        f"`{c}` IS NOT NULL" + (f" AND NOT isnan(`{c}`)" if isinstance(types[c], (T.FloatType, T.DoubleType)) else "")
        for c in cols)))
    return _correlate(complete, cols)


def pairwise_correlation(df: DataFrame, cols: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson per pair over the rows where both values are present."""
    return _correlate(df, cols)


def _correlate(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    df, vals = _shifted(df, cols)
    aggs = []
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            x, y = vals[i], vals[j]
            # regr_* skip a row when either value is null
            aggs += [F.regr_sxy(y, x).alias(f"p_sxy_{i}_{j}"), F.regr_sxx(y, x).alias(f"p_sxx_{i}_{j}"),
                     F.regr_syy(y, x).alias(f"p_syy_{i}_{j}")]
    wide = df.agg(*aggs)

    def value(i, j):
        if i == j:
            return F.when(F.col(f"p_sxx_{i}_{i}") > 0, F.lit(1.0))
        return _pearson("p", i, j)
    return _pair_rows(wide, cols, value)


# ---- distribution of one column ------------------------------------------

def _finite_values(df: DataFrame, col: str) -> DataFrame:
    x = F.col(col).cast("double")
    return df.select(x.alias("v")).where(x.isNotNull() & ~F.isnan(x))


def histogram(df: DataFrame, col: str, bins: int = 100) -> DataFrame:
    """Equal-width bins over [min, max]; the last bin also holds max.

    Empty bins appear with 0; when min equals max there is one bin.
    """
    spark = df.sparkSession
    vals = _finite_values(df, col)
    stats = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    if lo is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, rows bigint")
    if lo == hi:
        return vals.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(1).alias("bin"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"), F.col("rows").cast("bigint"))
    width = (hi - lo) / bins
    # bin = floor(bins * (v - min) / (max - min)) + 1, with max in the last bin
    bucket = F.least(F.floor(F.lit(float(bins)) * (F.col("v") - F.lit(lo)) / F.lit(hi - lo)) + 1,
                     F.lit(bins)).cast("int")
    counts = vals.groupBy(bucket.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = grid.select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
                        F.when(F.col("bin") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"))
    # counts has at most ``bins`` rows
    return edges.join(F.broadcast(counts), "bin", "left") \
        .select("bin", "lo", "hi", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def density_curve(df: DataFrame, col: str, points: int = 200, bins: int = 100) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced points from min to max.

    Bandwidth is the sample deviation times n^(-1/5); ``count_scale`` is
    the density times n times the width of one of ``bins`` histogram bins.
    Values are reduced to (value, count) first, then each distinct value
    adds its kernel to every point; the partial sums are combined per task
    before the small shuffle on the point number.
    """
    spark = df.sparkSession
    vals = _finite_values(df, col)
    s = vals.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"),
                 F.stddev_samp("v").alias("sd")).first()
    n, lo, hi, sd = s["n"], s["lo"], s["hi"], s["sd"]
    schema = "point int, x double, density double, count_scale double"
    if not n:
        return spark.createDataFrame([], schema)
    h = sd * n ** (-0.2) if sd is not None else 0.0
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    grid = spark.range(1, points + 1).select(F.col("id").cast("int").alias("point"))
    grid = grid.select("point", F.when(F.col("point") == points, F.lit(hi))
                       .otherwise(F.lit(lo) + (F.col("point") - 1) * F.lit(step)).alias("x"))
    if not h or h <= 0 or math.isnan(h):
        return grid.select("point", "x", F.lit(None).cast("double").alias("density"),
                           F.lit(None).cast("double").alias("count_scale"))
    distinct = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    xs = F.transform(F.sequence(F.lit(1), F.lit(points)),
                     lambda p: F.when(p == points, F.lit(hi)).otherwise(F.lit(lo) + (p - 1) * F.lit(step)))
    contrib = distinct.select(F.posexplode(F.transform(
        xs, lambda x: F.col("c") * F.exp(-F.pow((x - F.col("v")) / F.lit(h), 2) / 2))).alias("i", "k"))
    sums = contrib.groupBy((F.col("i") + 1).cast("int").alias("point")).agg(F.sum("k").alias("k"))
    norm = n * h * math.sqrt(2 * math.pi)
    dens = F.col("k") / F.lit(norm)
    # sums has at most ``points`` rows
    return grid.join(F.broadcast(sums), "point", "left").select(
        "point", "x", dens.alias("density"), (dens * F.lit(n * (hi - lo) / bins)).alias("count_scale"))
