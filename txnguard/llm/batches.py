"""Running a Python function over the rows of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

#: Rows handed to a function at a time, so that very long texts don't pile up.
ROWS = 128


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS``."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            yield batch.slice(first, ROWS)


def map_batches(df: DataFrame, schema: pa.Schema,
                start: Callable[[], Callable[[pa.RecordBatch], dict]]) -> DataFrame:
    """A DataFrame of ``schema`` made from ``df`` batch by batch.

    ``start`` runs once per task and returns the function that turns a batch
    into a dict of columns, so models and tables are loaded once per task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict(work(batch), schema=schema)

    return df.mapInArrow(run, from_arrow_schema(schema))


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The strings of a column, with an empty one for each null."""
    return [text or "" for text in batch.column(column).to_pylist()]
