import math
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnguard.functions import jsonfields as J
from txnguard.functions.timeparse import parse_export_time


def _doubles(n=4000, seed=7):
    rng = random.Random(seed)
    vals = [0.03125, 0.00625, -0.00625, 0.5, 0.12345, 1.00005, 2.5e-5, 0.0, -0.0, 1e-05, 1e16, 1.5e16,
            1e7, 123456789.0, 0.0001, 0.00015, 100.0, 148.78, -74.019, 1736126930.0]
    for _ in range(n):
        kind = rng.random()
        if kind < 0.3:
            vals.append(rng.randint(0, 1024 * 6) / 1024 / rng.choice([1, 3, 5, 6]))
        elif kind < 0.6:
            vals.append(round(rng.uniform(-200, 200), rng.randint(0, 6)))
        elif kind < 0.8:
            vals.append(rng.randint(-99999, 99999) / 10 ** rng.randint(1, 6) + 5e-6 * rng.choice([0, 1]))
        else:
            vals.append(rng.uniform(-1, 1) * 10 ** rng.randint(-12, 20))
    return vals


def test_parse_export_time_strict(spark):
    rows = ["2023-01-01 01:15:32", "2023-1-01 01:15:32", "2023-02-30 00:00:00", "2023-01-01 24:00:00",
            "2023-01-01T01:15:32", " 2023-01-01 01:15:32", "", None, "words", "2024-02-29 23:59:59"]
    df = spark.createDataFrame([(s,) for s in rows], "s string")
    got = [r.t for r in df.select(F.unix_seconds(parse_export_time("s")).alias("t")).collect()]
    assert got == [1672535732, None, None, None, None, None, None, None, None, 1709251199]


def test_whole_numbers_are_judged_by_their_digits(spark):
    cases = {"5": 5, "5.0": 5, "-12.50e1": -125, "1200e-2": 12, "0e-30": 0, "0.000": 0, "1e3": 1000, "5.5": None, "1e-19": None,
             "5.0000000000000000001": None, "125e-2": None, "1e99": None, '"1e-99999999999"': None, '"7.0"': 7,
             '"7.00000000000000000000000000000000000000000000000001"': None, '"x"': None, "null": None}
    rows = spark.createDataFrame([(text,) for text in cases], "text string")
    found = rows.select("text", J.whole_field(J.parse_single_json("text")).alias("whole")).collect()
    assert {row.text: row.whole for row in found} == cases
