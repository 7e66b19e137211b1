"""Headed CSV exports, read by column name.

Exports differ in the order of their columns, in further columns, and
sometimes from file to file. The header of each file is read first, which
takes no more than its first line. Files with the same header are then read
together with a declared schema, so no pass over the data infers types.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from txnguard.session import use_utc

# Stands for an unquoted empty field while reading, so that it differs from quoted empty text.
_MISSING = "\x00missing\x00"
# Headers read at a time, and the most characters that their first lines may have.
_THREADS, _LONGEST = 32, 1 << 20


def _header(spark: SparkSession, file: str) -> tuple[str, tuple[str, ...]]:
    """A file's line end and the column names in its first record, through Spark's own file systems and codecs."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    stream = path.getFileSystem(conf).open(path)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        reader = jvm.java.io.BufferedReader(text)
        reader.mark(_LONGEST)
        first = reader.readLine() or ""
        reader.reset()
        reader.skip(len(first.encode("utf-16-le")) // 2)
        ends = {(13, 10): "\r\n", 13: "\r"}
        one, two = reader.read(), reader.read()
        reader.reset()
        names = next(csv.reader(iter(reader.readLine, None)), ())
        return ends.get((one, two)) or ends.get(one, "\n"), tuple(name.removeprefix("\ufeff") for name in names)
    finally:
        stream.close()


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType, blank: str = "_c0",
                    required: Sequence[str] | None = None) -> DataFrame:
    """The columns of ``schema`` from a CSV file or a folder of them, matched by header name.

    A column with a blank header is called ``blank``; columns outside the
    schema are not read. An unquoted empty field is null, quoted empty text
    is empty text, and a field that doesn't read as its column's type is null.
    Text may hold commas, doubled quotes and line breaks, so a file is read
    by one task: large exports should come in many files. Empty files are
    skipped. A file without a needed column, or with two of that name, is an
    error that names both. ``required`` lists the needed columns, all by
    default; others are left out unless every file has them.
    """
    use_utc(spark)
    files = spark.read.text(path).inputFiles()
    with ThreadPoolExecutor(_THREADS) as pool:
        headers = pool.map(lambda file: _header(spark, file), files)
        alike = defaultdict(list)
        for file, (line_end, header) in zip(files, headers):
            if header:
                alike[line_end, tuple(name.strip() or blank for name in header)].append(file)
    needed = set(schema.names if required is None else required)
    for (_, header), group in alike.items():
        for name in schema.names:
            if name in needed and name not in header:
                raise ValueError(f"no column {name!r} in {group[0]}")
            if header.count(name) > 1:
                raise ValueError(f"{header.count(name)} columns {name!r} in {group[0]}")
    wanted = [field for field in schema if field.name in needed or all(field.name in header for _, header in alike)]
    if not alike:
        return spark.createDataFrame([], schema)

    types = {field.name: field.dataType for field in wanted}
    options = {"header": True, "multiLine": True, "escape": '"', "nullValue": _MISSING, "emptyValue": ""}

    def read(line_end: str, header: tuple[str, ...], group: list[str]) -> DataFrame:
        # By position: names of other columns may repeat or clash, so they get names of their own.
        fields = [T.StructField(name if name in types else f"other {n}", types.get(name, T.StringType()))
                  for n, name in enumerate(header)]
        return spark.read.schema(T.StructType(fields)).options(**options, lineSep=line_end).csv(group).select(*types)

    return reduce(DataFrame.unionByName, (read(*kind, group) for kind, group in alike.items()))
