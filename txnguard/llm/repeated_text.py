"""Finding text that repeats across a corpus, down to the byte.

A passage repeats if each of its windows of 100 bytes also starts earlier in
the corpus. Comparing every window with every other takes many times the size
of the corpus, so windows are first grouped: each belongs to the least hash
among the short strings inside it, its anchor. Equal windows have equal
anchors at the same place. The windows of one anchor form a stretch of text;
where two stretches are equal, all their windows are. Only stretches that
share an anchor but differ, at the ends of a passage, are compared window by
window.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from txnguard.llm.batches import map_batches, slices, texts_of
from txnguard.llm.blocks import BLOCKS, from_blocks, to_blocks
from txnguard.llm.bloom import may_be_in
from txnguard.session import work_path

#: Bytes that a task hashes at a time.
PIECE = 1 << 20
#: Bytes of text to a shard of anchors.
SHARD = 4 << 20
#: Bytes of an anchor; a window has about one in 33 of its bytes as start of an anchor.
ANCHOR = 36
_ODD = 0x9E3779B97F4A7C15

SPANS = pa.schema([("doc_id", pa.int64()), ("repeated", pa.bool_()), ("start", pa.int64()), ("end", pa.int64())])


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit number for each byte, and the powers of an odd number and of its inverse."""
    def powers(base: int) -> np.ndarray:
        out = np.full(PIECE + 1, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    digests = (hashlib.blake2b(bytes([b]), digest_size=8).digest() for b in range(256))
    return np.frombuffer(b"".join(digests), np.uint64), powers(_ODD), powers(pow(_ODD, -1, 1 << 64))


class Hashed:
    """Hashes of any substring of up to ``PIECE`` bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        codes, powers, self.inverse = _tables()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * powers[:len(data)], dtype=np.uint64, out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ value >> np.uint64(32)


def _anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """The place of the least hash in each run of ``width`` hashes, the first of equals."""
    keys = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    rows = np.full(-(-len(keys) // width) * width, np.uint64(0xFFFFFFFFFFFFFFFF))
    rows[:len(keys)] = keys
    rows = rows.reshape(-1, width)
    so_far = np.minimum.accumulate(rows, axis=1).ravel()
    from_here = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(keys) - width + 1
    return (np.minimum(from_here[:count], so_far[width - 1:width - 1 + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _shards(keys: np.ndarray, bits: int) -> np.ndarray:
    return keys >> np.uint64(64 - bits) if bits else np.zeros_like(keys)


def _stretches(bits: int, window: int):
    """Per anchor: its hash, with the hash of its stretch, the document, the first window and their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [text.encode() for text in texts_of(batch)]
            sizes = np.array([len(text) for text in texts])
            data = np.frombuffer(b"".join(texts), np.uint8)
            row_of = np.repeat(np.arange(len(texts)), sizes)
            first_of = np.cumsum(sizes) - sizes
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            for at in range(0, len(data) - window + 1, PIECE - window):
                piece, rows = data[at:at + PIECE], row_of[at:at + PIECE]
                if len(piece) < window:
                    break
                hashed, places = Hashed(piece), np.arange(len(piece) - ANCHOR + 1)
                grams = hashed.of(places, places + ANCHOR)
                anchor = _anchors(grams, window - ANCHOR + 1)
                whole = rows[:len(anchor)] == rows[window - 1:]
                cut = (anchor[1:] != anchor[:-1]) | (rows[1:len(anchor)] != rows[:len(anchor) - 1])
                starts = np.flatnonzero(np.concatenate([[True], cut | (whole[1:] != whole[:-1])]))
                ends = np.append(starts[1:], len(anchor))
                starts, ends = starts[whole[starts]], ends[whole[starts]]
                if not len(starts):
                    continue
                row, anchor = rows[starts], anchor[starts]
                content = hashed.of(starts, ends + window - 1) + (anchor - starts).astype(np.uint64)
                columns = np.stack([content, ids[row].view(np.uint64), (at + starts - first_of[row]).astype(np.uint64),
                                    (ends - starts).astype(np.uint64)], axis=1)
                keys = grams[anchor] * np.uint64(_ODD)  # least hashes start with zeros; shards need even keys
                order = np.argsort(keys)
                yield to_blocks("stretch", keys[order], columns[order], _shards(keys[order], bits))
    return run


def _spans(doc: np.ndarray, repeated: bool, start: np.ndarray, end: np.ndarray) -> pa.Table:
    columns = doc.view(np.int64), np.full(len(doc), repeated), start.astype(np.int64), end.astype(np.int64)
    return pa.Table.from_arrays([pa.array(column) for column in columns], schema=SPANS)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before in any column; the first one does."""
    return np.concatenate([[True], np.any([column[1:] != column[:-1] for column in columns], axis=0)])


def _later(keys: tuple[np.ndarray, ...], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by keys and place, and which rows in it have an earlier row of equal keys."""
    order = np.lexsort((start, doc.view(np.int64), *reversed(keys)))
    new = _changes(*(key[order] for key in keys))
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return order, (doc[order] != doc[order][first]) | (start[order] != start[order][first])


def _compare_stretches(window: int):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        anchor, columns = from_blocks(table)
        content, doc, start, count = columns.T
        order, later = _later((anchor, content), doc, start)
        anchor, content, doc, start, count = (x[order] for x in (anchor, content, doc, start, count))
        new = np.flatnonzero(_changes(anchor))
        mixed = np.repeat(content[new] != content[np.append(new[1:], len(anchor)) - 1], np.diff(np.append(new, len(anchor))))
        leads = mixed & _changes(anchor, content)
        end = start + count + np.uint64(window - 1)
        return pa.concat_tables([_spans(doc[later], True, start[later], end[later]),
                                 _spans(doc[leads], False, start[leads], end[leads])])
    return run


def _windows(bits: int, window: int):
    """Hash, document and start of each window in the spans of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found: list[tuple[np.ndarray, np.ndarray]] = []
            for doc, text, spans in zip(batch.column("doc_id").to_pylist(), texts_of(batch),
                                        batch.column("spans").to_pylist()):
                data = np.frombuffer(text.encode(), np.uint8)
                spans = sorted((span["start"], span["end"]) for span in spans)
                while spans:
                    base = spans[0][0]
                    near = [span for span in spans if span[1] - base <= PIECE]
                    spans = spans[len(near):]
                    hashed = Hashed(data[base:max(end for _, end in near)])
                    starts = np.concatenate([np.arange(start, end - window + 1) for start, end in near]) - base
                    columns = np.stack([np.full(len(starts), doc, np.int64).view(np.uint64),
                                        (starts + base).astype(np.uint64)], axis=1)
                    found.append((hashed.of(starts, starts + window), columns))
            if found:
                keys, columns = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(keys)
                yield to_blocks("window", keys[order], columns[order], _shards(keys[order], bits))
    return run


def _compare_windows(window: int):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        keys, columns = from_blocks(table)
        doc, start = columns.T
        order, later = _later((keys,), doc, start)
        doc, start = doc[order][later], start[order][later]
        return _spans(doc, True, start, start + np.uint64(window))
    return run


def find_repeats(docs: DataFrame, window: int = 100) -> DataFrame:
    """Spans of bytes that repeat earlier text: doc_id, start, end; they may overlap.

    There is a shard for each ``SHARD`` bytes of text; a task holds one at a time.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = math.ceil(math.log2(max(1.0, size / SHARD)))
    blocks, spans = from_arrow_schema(BLOCKS), from_arrow_schema(SPANS)
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    path = work_path(spark, "stretches")
    (docs.mapInArrow(_stretches(bits, window), blocks).groupBy("shard")
     .applyInArrow(_compare_stretches(window), spans).write.parquet(path))
    found = spark.read.parquet(path)
    unsure = found.where("not repeated")
    listed = unsure.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    compared = (docs.where(may_be_in(F.col("doc_id"), unsure.select("doc_id").distinct())).join(listed, "doc_id")
                .mapInArrow(_windows(bits, window), blocks).groupBy("shard")
                .applyInArrow(_compare_windows(window), spans))
    path = work_path(spark, "repeats")
    found.where("repeated").unionByName(compared).select("doc_id", "start", "end").write.parquet(path)
    return spark.read.parquet(path)


def _merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def remove_repeats(docs: DataFrame, window: int = 100, carried: str | None = None) -> DataFrame:
    """Cuts every byte of repeated text, except where it occurs first.

    A byte goes if it lies in a string of ``window`` bytes that also starts
    earlier: in a document of smaller doc_id or before in the same one.
    Strings don't reach across documents and are judged on the texts as
    given. Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept
    (the remaining bytes, which may start inside a character), one row per
    row of ``docs``. Null texts are empty. doc_id should be unique; rows that
    repeat wholly count as one document, and a row without id stays as it is.
    ``carried`` names one more column of ``docs`` to return with each row.
    """
    found = find_repeats(docs, window)
    listed = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    more = [carried] if carried else []
    rows = docs.select("doc_id", "text", *more).withColumn(
        "cut", F.coalesce(may_be_in(F.col("doc_id"), found.select("doc_id").distinct()), F.lit(False)))
    both = (rows.where("cut").join(listed, "doc_id", "left").drop("cut")
            .unionByName(rows.where("not cut").drop("cut"), allowMissingColumns=True))
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                        ("n_spans", pa.int64()), ("kept", pa.binary()),
                        *((name, to_arrow_type(docs.schema[name].dataType)) for name in more)])

    def start():
        def cut(batch):
            rows = []
            for text, spans in zip(texts_of(batch), batch.column("spans").to_pylist()):
                data, spans = text.encode(), _merged(spans)
                edges = [0, *(edge for span in spans for edge in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(data), len(data) - len(kept), len(spans), kept))
            return {"doc_id": batch.column("doc_id"), **dict(zip(schema.names[1:], zip(*rows))),
                    **{name: batch.column(name) for name in more}}
        return cut

    return map_batches(both, schema, start)
