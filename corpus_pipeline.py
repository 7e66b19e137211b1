"""A corpus pipeline: from raw documents to encoded, clean and distinct ones.

Each stage is a function of (spark, docs, data_dir) that works on what the
stage before it kept. All but the last return the columns of ``docs``, and
documents without an id are treated like others, as the last ones; ``run``
writes each stage's result to the shared checkpoint folder and reads it again,
so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.llm.decontamination import judge_contamination
from txnguard.llm.near_duplicates import group_near_duplicates
from txnguard.llm.quality import judge_quality
from txnguard.llm.repeated_text import remove_repeats
from txnguard.llm.sentencepiece_codec import encode_texts
from txnguard.session import work_path


def _with_ids(docs: DataFrame) -> DataFrame:
    """The documents with an id for those that have none: a hash of text and language, above all usual ids."""
    made = F.shiftrightunsigned(F.xxhash64("text", "lang"), 2).bitwiseOR(F.lit(1 << 62))
    return docs.withColumn("doc_id", F.coalesce("doc_id", made))


def _only(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents whose id, given or made, is in ``wanted``, with their own columns."""
    rows = _with_ids(docs.select("doc_id", "text", "lang", F.struct(*docs.columns).alias("row")))
    return rows.join(wanted.select("doc_id"), "doc_id", "left_semi").select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are too short, repetitive, or unusual for their language."""
    return _only(docs, judge_quality(_with_ids(docs)).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group that shares four fifths of its five-word shingles.

    Of rows with the same id and text, one stays.
    """
    kept = _only(docs, group_near_duplicates(_with_ids(docs), size=5, percent=80).where("kept"))
    return kept.dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts strings of 100 bytes or more that occur in earlier text; a character cut in half goes whole.

    ``n_chars`` is counted anew. All documents stay, also those with no text left.
    """
    row = F.struct(*(name for name in docs.columns if name != "text"))
    rows = _with_ids(docs.withColumn("row", row)).select("doc_id", "text", "row")
    kept = remove_repeats(rows, carried="row").select(
        "row", F.expr("try_validate_utf8(cast(kept as string))").alias("whole"), "kept")
    text = F.coalesce("whole", F.regexp_replace(F.expr("make_valid_utf8(cast(kept as string))"), "�", ""))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return kept.select(*((new[name] if name in new else F.col("row")[name]).alias(name) for name in docs.columns))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of which benchmark passages make up a twentieth or more."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _only(docs, judge_contamination(_with_ids(docs), items).where("not contaminated"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining document, and the bytes each token covers."""
    return encode_texts(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_text),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
