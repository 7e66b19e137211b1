"""The corpus pipeline's stages on small made-up tables."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents of random words."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("aeinrst", k=rng.randint(1, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(60, 200))) for _ in range(40)]
    return [(n, text, "x", f"from {n}", len(text)) for n, text in enumerate(texts)]


def test_one_of_wholly_repeated_rows_stays(spark, rows):
    docs = spark.createDataFrame(rows + rows[:3] * 3, SCHEMA)
    distinct = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, distinct.collect())) == rows


def test_extra_columns_of_any_name_stay(spark, rows):
    extra = {name: F.lit(name) for name in ("given_id", "row", "kept", "component_id")}
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(extra)
    distinct = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, distinct.collect())) == [(*row, *extra) for row in rows]


def test_cutting_passages_does_not_multiply_repeated_rows(spark, rows):
    passage = rows[1][1][:150]
    later = (50, "new " + passage, "x", None, 154)
    docs = spark.createDataFrame([*rows, later] + rows[:3] * 3, SCHEMA)
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert cut.schema.names == docs.schema.names
    assert sorted(map(tuple, cut.collect())) == sorted(rows + rows[:3] * 3) + [(50, "new ", "x", None, 4)]


def test_documents_without_id_are_judged_like_others(spark, rows, tmp_path):
    passage = rows[1][1][:150]
    without = [(None, *row[1:]) for row in rows[30:]]
    copy, later = (None, *rows[0][1:]), (None, "new " + passage, "x", None, 154)
    docs = spark.createDataFrame([*rows[:30], *without, copy, later], SCHEMA)
    spark.createDataFrame([(1, "never seen here")], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:4]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    found = [tuple(row) for row in docs.collect()]
    assert sorted(row[3] or "" for row in found) == sorted(["", *(row[3] for row in rows)])
    assert sum(row[0] is None for row in found) == 11 and (None, "new ", "x", None, 4) in found
