"""Request validation and reply parsing against plain-Python versions of the rules.

Each check runs over the whole request log or reply table of a data
folder, plus a few made-up rows with the awkward shapes the rules name.
"""

import datetime as dt
import json
import math
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from txnguard.functions.jsonfields import DECIMAL_TEXT

NUMBER_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


class _Bad(ValueError):
    pass


def _no_constants(name):
    raise _Bad(name)


def _unique(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Bad("duplicate key")
    return dict(pairs)


def _loads(text):
    return json.loads(text, parse_float=Decimal, parse_int=Decimal, parse_constant=_no_constants,
                      object_pairs_hook=_unique)


def _number(x, allow_text=True):
    if isinstance(x, Decimal):
        return x
    if allow_text and isinstance(x, str) and NUMBER_TEXT.fullmatch(x):
        return Decimal(x)
    return None


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b or math.isclose(a, b, rel_tol=1e-15)
    return a == b


# Made-up request bodies for the test, one per awkward case.
MADE_UP_BODIES = [
    '{"amt": 10.5, "lat": 1, "long": 2, "city_pop": "300", "unix_time": 1.0, "merch_lat": "3.5", '
    '"merch_long": -4, "trans_date_ts": 5, "category": ""}',
    '{"amt": true, "lat": [1], "long": {"x": 1}, "city_pop": 1.5, "unix_time": "1e3", "merch_lat": null, '
    '"trans_date_ts": "12.0", "category": 7}',
    '[1, 2]',
    '{"amt": 1} {"amt": 2}',
    'not json',
    '',
    '{"amt": "1.2.3", "lat": " 5", "long": "+.5", "city_pop": 99999999999999999999999, "unix_time": -0, '
    '"merch_lat": 1E2, "merch_long": "-7.", "trans_date_ts": 1e5, "category": "caf\\u00e9", "extra": 1}',
]


def expected_reply(text):
    if text is None:
        return None
    first, last = text.find("{"), text.rfind("}")
    if first < 0 or last <= first:
        return None
    try:
        v = _loads(text[first:last + 1])
    except (ValueError, RecursionError):
        return None
    if not isinstance(v, dict):
        return None
    fraud, prob, reasons = v.get("fraud"), v.get("probability"), v.get("reasons")
    if not (isinstance(fraud, Decimal) and fraud in (0, 1)):
        return None
    if not (isinstance(prob, Decimal) and 0 <= prob <= 1):
        return None
    if not isinstance(reasons, str):
        return None
    return int(fraud), float(prob), reasons


# Made-up model replies for the test.
MADE_UP_REPLIES = [
    '{"fraud": 1, "probability": 0.9, "reasons": "odd hour"}',
    '```json\n{"fraud": 0, "probability": 0, "reasons": ""}\n```',
    'Sure! {"fraud": 1, "probability": 1.0, "reasons": "far away", "extra": [1]} Hope that helps.',
    '{"fraud": "1", "probability": 0.5, "reasons": "quoted label"}',
    '{"fraud": true, "probability": 0.5, "reasons": "boolean"}',
    '{"fraud": 1, "probability": 1.5, "reasons": "out of range"}',
    '{"fraud": 1, "probability": 0.5}',
    '{"fraud": 1, "probability": 0.5, "reasons": "a"} {"fraud": 0, "probability": 0.1, "reasons": "b"}',
    '{"fraud": 1, "probability": 0.5, "reasons": "cut off',
    'no json here',
    None,
]


def test_number_text_has_no_final_newline(spark):
    texts = ["12.5", "12.5\n", "300\n", "1e3", " 7"]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    found = {row.text for row in rows.where(F.col("text").rlike(DECIMAL_TEXT)).collect()}
    assert found == {"12.5", "1e3"}
