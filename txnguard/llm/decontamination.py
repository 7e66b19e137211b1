"""Finding benchmark passages in documents by Wu-Manber search over words.

Benchmark texts are cut into windows of consecutive words. The search keeps
a shift table of word blocks: a block that ends no window lets it skip ahead,
so most of a document is never looked at. Where a block does end a window,
the windows with that ending are compared word by word.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.llm.batches import map_batches, texts_of

#: Words per block of the shift table.
BLOCK = 3

#: ASCII letters in lower case; digits and bytes beyond ASCII stay, all else separates words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
              for c in range(256))


def words_of(text: str) -> list[bytes]:
    """Runs of ASCII letters (lower-cased), digits and characters beyond ASCII."""
    return text.encode().translate(_FOLD).split()


class WuManber:
    """Search for many word sequences at once; all must be equally long."""

    def __init__(self, patterns: dict[tuple[bytes, ...], list[int]]):
        self.length = len(next(iter(patterns)))
        self.block = min(BLOCK, self.length)
        self.patterns = patterns
        self.skip = self.length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.endings: dict[tuple[bytes, ...], set[tuple[bytes, ...]]] = defaultdict(set)
        for pattern in patterns:
            for end in range(self.block, self.length + 1):
                part = pattern[end - self.block:end]
                self.shift[part] = min(self.shift.get(part, self.skip), self.length - end)
            self.endings[pattern[-self.block:]].add(pattern)

    def find(self, words: list[bytes]):
        """Start and ids of each occurrence, from left to right."""
        end, size, block = self.length, len(words), self.block
        shift, skip = self.shift, self.skip
        while end <= size:
            part = tuple(words[end - block:end])
            step = shift.get(part, skip)
            if step:
                end += step
                continue
            there = tuple(words[end - self.length:end])
            if there in self.endings[part]:
                yield end - self.length, self.patterns[there]
            end += 1


def _matchers(items: list[tuple[int, str]], window: int) -> list[WuManber]:
    """One search for each window length: ``window``, and those of shorter texts."""
    by_length: dict[int, dict[tuple[bytes, ...], list[int]]] = defaultdict(dict)
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for first in range(len(words) - size + 1) if size else ():
            by_length[size].setdefault(tuple(words[first:first + size]), []).append(item)
    return [WuManber(patterns) for patterns in by_length.values()]


def _merged(spans: list[int], more: list[tuple[int, int]]) -> list[int]:
    """Disjoint spans in order, flat as start, end, start, end."""
    out: list[int] = []
    for start, end in sorted([*zip(spans[::2], spans[1::2]), *more]):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def find_passages(docs: DataFrame, items: DataFrame, window: int = 13, block_bytes: int = 16 << 20) -> DataFrame:
    """The words of each document that benchmark items cover.

    ``docs`` has doc_id and text, ``items`` has item_id and text. A window is
    ``window`` consecutive words of an item, or the whole item if it has
    fewer. Returns doc_id, n_words, spans (word positions as start, end,
    start, end, disjoint and in order) and items (ids with an occurring
    window), one row per row of ``docs``. Null and empty texts have no words;
    an item without words is never found.

    Items are searched in blocks of about ``block_bytes`` of text, each sent
    to the workers on its own, so any number of items fits in memory.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").where("item_id is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<long>").alias("spans"), F.array().cast("array<long>").alias("items"))
    fields = [("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()),
              ("spans", pa.list_(pa.int64())), ("items", pa.list_(pa.int64()))]
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        sent = spark.sparkContext.broadcast([(row.item_id, row.text) for row in part.collect()])
        last = block == blocks - 1
        schema = pa.schema([field for field in fields if not (last and field[0] == "text")])

        def start(sent=sent, schema=schema):
            matchers = _matchers(sent.value, window)

            def search(batch):
                out = {name: [] for name in ("n_words", "spans", "items")}
                before = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())
                for text, (spans, ids) in zip(texts_of(batch), before):
                    words = words_of(text)
                    hits = [(at, at + m.length, who) for m in matchers for at, who in m.find(words)]
                    out["n_words"].append(len(words))
                    out["spans"].append(_merged(spans, [hit[:2] for hit in hits]))
                    out["items"].append(sorted({*ids, *(item for hit in hits for item in hit[2])}))
                return {name: out[name] if name in out else batch.column(name) for name in schema.names}
            return search

        found = map_batches(found, schema, start)
    return found


def judge_contamination(docs: DataFrame, items: DataFrame, share: int = 20, **options) -> DataFrame:
    """Per document: words, words hit, items found and whether it is contaminated.

    A document is contaminated if benchmark windows cover at least one in
    ``share`` of its words. Options go to ``find_passages``.
    """
    found = find_passages(docs, items, **options)
    # Starts and ends alternate, so taking each sum from the next value adds up the lengths.
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: x - total)
    ids = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return (found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))))
