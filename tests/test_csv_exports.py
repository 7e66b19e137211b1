"""Headed CSV exports: columns by name, nulls and empty text, and errors that name what is missing."""

import gzip

import pytest
from pyspark.sql import types as T

from txnguard.plans import features as P
from txnguard.sources.csv_exports import read_headed_csv

SCHEMA = T.StructType([T.StructField("_c0", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("amt", T.DoubleType())])


def write(folder, **files):
    folder.mkdir()
    for name, text in files.items():
        data = text.encode()
        (folder / name.replace("_", ".")).write_bytes(gzip.compress(data) if name.endswith("gz") else data)
    return str(folder)


def test_columns_are_matched_by_name_in_each_file(spark, tmp_path):
    # Made-up files: other orders, further and repeated other columns, a byte-order mark, a packed and an empty file.
    path = write(tmp_path / "a", a_csv=',name,amt\n1,"x, ""y""\n z ",1.5\n2,,\n3,"",0.1\n',
                 b_csv='﻿amt,extra,,extra,name\r\n-0.30000000000000004,e,4,f," padded "\r\nbad,,5,,"two\r\nlines"\r\n',
                 c_csv_gz="name,amt,\nnull,NaN,6\n", d_csv="")
    rows = {row[0]: (row[1], row[2]) for row in read_headed_csv(spark, path, SCHEMA).collect()}
    assert str(rows.pop(6)) == "('null', nan)"
    assert rows == {1: ('x, "y"\n z ', 1.5), 2: (None, None), 3: ("", 0.1), 4: (" padded ", -0.30000000000000004),
                    5: ("two\r\nlines", None)}


def test_missing_and_repeated_columns_are_errors(spark, tmp_path):
    path = write(tmp_path / "b", a_csv=",name,amt\n1,x,1\n", b_csv=",name\n2,y\n")
    with pytest.raises(ValueError, match="'amt' in .*b.csv"):
        read_headed_csv(spark, path, SCHEMA)
    assert read_headed_csv(spark, path, SCHEMA, required=["_c0"]).columns == ["_c0", "name"]
    with pytest.raises(ValueError, match="2 columns 'name'"):
        read_headed_csv(spark, write(tmp_path / "c", a_csv="name,,name,amt\n"), SCHEMA)
    with pytest.raises(Exception, match="nowhere"):
        read_headed_csv(spark, str(tmp_path / "nowhere"), SCHEMA)


def test_csv_and_parquet_exports_give_the_same_rows(spark, small_dir, tmp_path):
    train, test = P.raw_exports(spark, small_dir)
    paths = []
    for name, table in (("train", train), ("test", test.select(*reversed(test.columns)).drop("job"))):
        paths.append(str(tmp_path / name))
        table.withColumnRenamed("_c0", "").repartition(3).write.options(
            header=True, escape='"', emptyValue='""', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(paths[-1])
    found, wanted = P.ingest_csv_exports(spark, *paths), P.ingest_transaction_exports(spark, small_dir)
    assert found.schema == wanted.schema
    assert sorted(map(str, found.collect())) == sorted(map(str, wanted.collect()))


def test_changed_exports_are_ingested_anew(spark, small_dir, tmp_path):
    train, test = P.raw_exports(spark, small_dir)
    test.write.parquet(str(tmp_path / "txn_test.parquet"))
    counts = []
    for rows in (50, 80):
        train.limit(rows).write.mode("overwrite").parquet(str(tmp_path / "txn_train.parquet"))
        counts.append(P.ingest_report(spark, str(tmp_path)).where("split = 'train'").first().rows_read)
    assert counts == [50, 80]
