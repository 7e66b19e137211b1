"""Drift, thresholds, late outcomes and review cases against plain-Python versions."""

import datetime as dt
import math
import random

import pytest
from txnguard.operators import metrics


def test_equal_f1_takes_the_higher_threshold(spark):
    # 1 of 1 flagged at 0.9 and 2 of 4 at 0.4 both give 2/3 with 2 positives; "b" has no positive row.
    rows = [("a", 0.9, 1), ("a", 0.8, 0), ("a", 0.5, 0), ("a", 0.4, 1), ("b", 0.9, 0), ("a", None, 1)]
    found = metrics.best_thresholds(spark.createDataFrame(rows, "model string, score double, label int"))
    assert {r.model: r.threshold for r in found.collect()} == {"a": 0.9, "b": None}
