"""Exploration of the raw training export: shape, summaries, distributions.

These jobs read ``txn_train`` as stored. Statistics that describe the
file itself (shape, nulls, counts, correlations, distributions) use every
stored row, exact repeats included; jobs that list transactions keep one
row per transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.operators import profile, quantiles
from txnguard.sources.tables import read_table


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_train")


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training export with the columns its files have."""
    return spark.read.parquet(f"{data_dir}/txn_train.parquet")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the training export."""
    return profile.table_shape(_stored(spark, data_dir))


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column of the export with its kind, 'numeric' or 'others', in table order."""
    rows = profile.column_kinds(_stored(spark, data_dir))
    return spark.createDataFrame(rows, "position int, column_name string, kind string")


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every numeric column."""
    return profile.describe_columns(_train(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column with the column's type."""
    return profile.null_counts(_train(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per fraud label and their share."""
    return profile.class_balance(_train(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per merchant category value."""
    return profile.value_counts(_train(spark, data_dir), "category")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct merchant categories."""
    return profile.distinct_values(_train(spark, data_dir), "category")


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent merchant categories."""
    return profile.top_values(_train(spark, data_dir), "category", 10)


def fraud_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's percentage of all fraud rows."""
    return profile.fraud_share(_train(spark, data_dir), "state")


def top_fraud_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten states with the largest share of fraud rows."""
    return profile.top_fraud_share(_train(spark, data_dir), "state", k=10)


def head_tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last five transactions by export row number."""
    rows = _train(spark, data_dir).dropDuplicates(["trans_num"])
    return profile.head_tail_rows(rows, "_c0", ["_c0", "trans_num", "trans_date_trans_time", "category",
                                                "amt", "is_fraud"], 5)


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and fraud rows per calendar date."""
    return profile.daily_counts(_train(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the nine explored columns over complete rows."""
    return profile.correlation_matrix(_train(spark, data_dir))


def pairwise_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson per pair of the nine explored columns, pairwise complete."""
    return profile.pairwise_correlation(_train(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-bin histogram of amounts over their full range."""
    return profile.histogram(_train(spark, data_dir), "amt", 100)


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of amounts on 200 points, scaled to the 100-bin histogram."""
    return profile.density_curve(_train(spark, data_dir), "amt", 200, 100)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact amount quartiles and whiskers per fraud label."""
    return quantiles.box_stats(_train(spark, data_dir), "amt", ["is_fraud"])


def box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based amount quartiles and whiskers per fraud label."""
    return quantiles.box_stats_approx(_train(spark, data_dir), "amt", ["is_fraud"])


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose amount lies beyond their label's whiskers."""
    train = _train(spark, data_dir)
    stats = quantiles.box_stats(train, "amt", ["is_fraud"])
    rows = train.select("trans_num", "_c0", "is_fraud", "amt").dropDuplicates(["trans_num"])
    return quantiles.box_outliers(rows, stats, "amt", ["is_fraud"]).select("trans_num", "_c0", "is_fraud", "amt")


# ---- reference SQL (DuckDB, over views named after the tables) -------------

from txnguard.operators.profile import CORRELATION_COLUMNS as _CORR
from txnguard.sources.tables import TRANSACTION_SCHEMA as _TXN

_NUMERIC = ("_c0", "cc_num", "amt", "zip", "lat", "long", "city_pop", "unix_time", "merch_lat", "merch_long", "is_fraud")
_DOUBLES = {"amt", "lat", "long", "merch_lat", "merch_long"}


def _clean(c: str) -> str:
    return f'CASE WHEN isnan("{c}"::DOUBLE) THEN NULL ELSE "{c}"::DOUBLE END' if c in _DOUBLES else f'"{c}"::DOUBLE'


TABLE_SHAPE_SQL = """
SELECT (SELECT count(*) FROM txn_train) AS rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'txn_train')::INTEGER AS columns
"""

NUMERIC_COLUMNS_SQL = """
SELECT ordinal_position::INTEGER AS position, column_name,
       CASE WHEN data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')
                 OR data_type LIKE 'DECIMAL%' THEN 'numeric' ELSE 'others' END AS kind
FROM information_schema.columns WHERE table_name = 'txn_train'
"""

DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT {_clean(c)} AS v FROM txn_train)""" for c in _NUMERIC)

NULL_COUNTS_SQL = """
WITH n AS (
""" + "\nUNION ALL\n".join(
    f"""  SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE "{f.name}" IS NULL) AS nulls FROM txn_train"""
    for f in _TXN.fields) + """
)
SELECT n.column_name,
       CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' ELSE lower(c.data_type) END AS data_type,
       n.nulls
FROM n JOIN information_schema.columns c ON c.table_name = 'txn_train' AND c.column_name = n.column_name
"""

CLASS_BALANCE_SQL = """
SELECT is_fraud, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM txn_train GROUP BY is_fraud
"""

VALUE_COUNTS_SQL = """
SELECT category, count(*) AS rows FROM txn_train WHERE category IS NOT NULL GROUP BY category
"""

DISTINCT_VALUES_SQL = """
SELECT (row_number() OVER (ORDER BY category))::INTEGER AS position, category
FROM (SELECT DISTINCT category FROM txn_train WHERE category IS NOT NULL)
"""

TOP_VALUES_SQL = """
SELECT (row_number() OVER (ORDER BY rows DESC, category))::INTEGER AS rank, category, rows
FROM (SELECT category, count(*) AS rows FROM txn_train WHERE category IS NOT NULL GROUP BY category)
ORDER BY rows DESC, category LIMIT 10
"""

FRAUD_SHARE_SQL = """
SELECT state, count(*) AS fraud_rows, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM txn_train WHERE is_fraud = 1 GROUP BY state
"""

TOP_FRAUD_SHARE_SQL = """
SELECT (row_number() OVER (ORDER BY fraud_rows DESC, state))::INTEGER AS rank, state, fraud_rows, share_pct
FROM (""" + FRAUD_SHARE_SQL + """)
ORDER BY fraud_rows DESC, state LIMIT 10
"""

HEAD_TAIL_ROWS_SQL = """
WITH d AS (SELECT DISTINCT _c0, trans_num, trans_date_trans_time, category, amt, is_fraud FROM txn_train),
h AS (SELECT 'head' AS "end", * FROM d ORDER BY _c0 LIMIT 5),
t AS (SELECT 'tail' AS "end", * FROM d ORDER BY _c0 DESC LIMIT 5),
b AS (SELECT * FROM h UNION ALL SELECT * FROM t)
SELECT "end", (row_number() OVER (PARTITION BY "end" ORDER BY _c0))::INTEGER AS position,
       _c0, trans_num, trans_date_trans_time, category, amt, is_fraud
FROM b
"""

EXPORT_TIME_SQL = """CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
     THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"""

DAILY_COUNTS_SQL = f"""
SELECT CAST(ts AS DATE) AS day, count(*) AS rows, count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows
FROM (SELECT {EXPORT_TIME_SQL.format(c='trans_date_trans_time')} AS ts, is_fraud FROM txn_train)
WHERE ts IS NOT NULL GROUP BY 1
"""


def _pair_sql(where: str) -> str:
    cols = list(_CORR)
    clean = ", ".join(f'{_clean(c)} AS "{c}"' for c in cols)
    parts = []
    for a in cols:
        for b in cols:
            if a == b:
                value = f'CASE WHEN var_pop("{a}") > 0 THEN 1.0 END'
            else:
                value = (f'CASE WHEN regr_sxx("{a}", "{b}") > 0 AND regr_syy("{a}", "{b}") > 0 '
                         f'THEN regr_sxy("{a}", "{b}") / sqrt(regr_sxx("{a}", "{b}") * regr_syy("{a}", "{b}")) END')
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {value} AS corr FROM v")
    return f"WITH v AS (SELECT * FROM (SELECT {clean} FROM txn_train) {where})\n" + "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _pair_sql("WHERE " + " AND ".join(f'"{c}" IS NOT NULL' for c in _CORR))
PAIRWISE_CORRELATION_SQL = _pair_sql("")

HISTOGRAM_SQL = """
WITH v AS (SELECT amt AS v FROM txn_train WHERE amt IS NOT NULL AND NOT isnan(amt)),
s AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
c AS (SELECT CASE WHEN s.hi = s.lo THEN 1 ELSE least(floor(100.0 * (v - s.lo) / (s.hi - s.lo)) + 1, 100) END::INTEGER AS bin,
             count(*) AS rows
      FROM v, s GROUP BY 1),
g AS (SELECT (range + 1)::INTEGER AS bin FROM range(100))
SELECT g.bin,
       CASE WHEN s.hi = s.lo THEN s.lo ELSE s.lo + (g.bin - 1) * ((s.hi - s.lo) / 100) END AS lo,
       CASE WHEN s.hi = s.lo OR g.bin = 100 THEN s.hi ELSE s.lo + g.bin * ((s.hi - s.lo) / 100) END AS hi,
       coalesce(c.rows, 0) AS rows
FROM g CROSS JOIN s LEFT JOIN c ON c.bin = g.bin
WHERE s.hi > s.lo OR g.bin = 1
"""

DENSITY_CURVE_SQL = """
WITH v AS (SELECT amt AS v FROM txn_train WHERE amt IS NOT NULL AND NOT isnan(amt)),
s AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h FROM v),
p AS (SELECT (range + 1)::INTEGER AS point FROM range(200)),
x AS (SELECT point, CASE WHEN point = 200 THEN hi ELSE lo + (point - 1) * ((hi - lo) / 199) END AS x FROM p, s),
d AS (SELECT x.point, x.x,
             CASE WHEN s.h > 0 THEN sum(exp(-pow((x.x - v.v) / s.h, 2) / 2)) / (s.n * s.h * sqrt(2 * pi())) END AS density
      FROM x, s, v GROUP BY x.point, x.x, s.n, s.h)
SELECT point, x, density, density * s.n * (s.hi - s.lo) / 100 AS count_scale FROM d, s
"""

BOX_STATS_SQL = """
WITH v AS (SELECT is_fraud, amt FROM txn_train WHERE amt IS NOT NULL AND NOT isnan(amt)),
q AS (SELECT is_fraud, count(*) AS rows, quantile_cont(amt, 0.25) AS q1, quantile_cont(amt, 0.5) AS median,
             quantile_cont(amt, 0.75) AS q3 FROM v GROUP BY is_fraud)
SELECT q.is_fraud, q.rows, q.q1, q.median, q.q3,
       min(v.amt) FILTER (WHERE v.amt >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v.amt) FILTER (WHERE v.amt <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
FROM q JOIN v USING (is_fraud)
GROUP BY q.is_fraud, q.rows, q.q1, q.median, q.q3
"""

BOX_OUTLIERS_SQL = """
WITH b AS (""" + BOX_STATS_SQL + """),
d AS (SELECT DISTINCT trans_num, _c0, is_fraud, amt FROM txn_train WHERE amt IS NOT NULL AND NOT isnan(amt))
SELECT d.trans_num, d._c0, d.is_fraud, d.amt FROM d JOIN b USING (is_fraud)
WHERE d.amt < b.whisker_low OR d.amt > b.whisker_high
"""
