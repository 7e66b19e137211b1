"""Streaming parse of language-model replies into verdicts.

Two queries read the same reply folder, each with its own checkpoint:

* ``parsed``: every reply parsed (stateless), written per micro-batch and
  read back one row per ``reply_id``.
* ``latest``: a streaming aggregation per request (reply counts and the
  latest valid verdict) in update mode. Spark keeps one state row per
  request in the checkpointed state store; each batch emits only the
  requests it changed, and reading the table keeps each request's newest
  row. The aggregates are the same algebraic ones as the batch job, so
  each task pre-aggregates before the shuffle. A reply delivered twice
  is dropped by a streaming de-duplication on ``reply_id`` first, so it
  is counted once; that state holds one id per reply (use the RocksDB
  state store when replies run into the billions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnguard.operators import replies as R
from txnguard.sources.tables import REPLY_SCHEMA
from txnguard.sources.keyed import KeyedTable, stream_run


def reply_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REPLY_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_verdict_streams(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                          files_per_trigger: int | None = None,
                          available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the parsed-reply and latest-verdict queries; returns both handles."""
    out, ckpt = out_dir.rstrip("/"), checkpoint.rstrip("/")
    parsed = R.parse_replies(reply_stream(spark, source_dir, files_per_trigger))

    def write_parsed(batch: DataFrame, batch_id: int) -> None:
        KeyedTable(f"{out}/replies", ["reply_id"]).upsert(batch, batch_id, stream_run(spark, f"{ckpt}/replies"))

    def write_latest(batch: DataFrame, batch_id: int) -> None:
        KeyedTable(f"{out}/latest", ["request_id"]).upsert(batch, batch_id, stream_run(spark, f"{ckpt}/latest"))

    first = _trigger(parsed.writeStream.queryName("parse_replies")
                     .option("checkpointLocation", f"{ckpt}/replies").foreachBatch(write_parsed),
                     available_now).start()
    once = parsed.dropDuplicates(["reply_id"])
    second = _trigger(R.latest_verdicts(once).writeStream.queryName("latest_verdicts").outputMode("update")
                      .option("checkpointLocation", f"{ckpt}/latest").foreachBatch(write_latest),
                      available_now).start()
    return first, second


def _schemas(spark: SparkSession):
    parsed = R.parse_replies(spark.createDataFrame([], REPLY_SCHEMA))
    return parsed.schema, R.latest_verdicts(parsed).schema


def read_parsed(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every parsed reply written so far, one row per reply."""
    schema, _ = _schemas(spark)
    return KeyedTable(f"{out_dir.rstrip('/')}/replies", ["reply_id"]).read(spark, schema).select(*schema.names)


def read_latest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current verdict row of every request with replies."""
    _, schema = _schemas(spark)
    return KeyedTable(f"{out_dir.rstrip('/')}/latest", ["request_id"]).read(spark, schema).select(*schema.names)
