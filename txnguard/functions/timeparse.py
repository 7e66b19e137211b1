"""Strict parsing of export time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one text layout the exports use for transaction times.
EXPORT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
_EXPORT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_export_time(text: Column | str) -> Column:
    """Timestamp from ``yyyy-MM-dd HH:mm:ss`` text, null when unreadable.

    The shape check rejects padded or partial text before parsing, and the
    strict parser rejects impossible dates and times (30 February, hour 24).
    Nothing raises, whatever the text.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_EXPORT_TIME_SHAPE),
                  F.try_to_timestamp(text, F.lit(EXPORT_TIME_PATTERN)))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp, as bigint."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(ts)
