"""Bigram language model with interpolated modified Kneser-Ney smoothing.

Tasks count the words and word pairs of their documents as sorted arrays of
hashes. Spark deals the arrays out by hash range, where they are merged and
written to the shared folder. Workers map these files into memory and look
up the pairs of a text by binary search, so a model of any size needs little
memory.

A word's hash has 64 bits. In pairs, a word is known by the upper 32 bits
of its hash, so among many millions of words a few rare ones share counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from txnguard.llm.batches import map_batches, slices, texts_of
from txnguard.llm.blocks import BLOCKS, from_blocks, to_blocks
from txnguard.llm.shared_files import map_array, save_array
from txnguard.llm.word_hashes import hash_words, words_of
from txnguard.session import work_path

#: Tokens that a task counts before it sends the counts on.
CHUNK = 2_000_000
#: The upper bits of the second word split the pairs of a very common first word over four shards.
SPLIT = 2
#: Per word: times it comes first in a pair; partners it precedes once, twice, more often; words it follows.
FACTS = 5

END = b""  # the token that ends every text; no word is empty


def tokens_of(text: str) -> np.ndarray:
    """Hashes of the words of a text, A-Z in lower case, and of its end."""
    return hash_words([*words_of(text), END])


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Keys of the pairs of neighbours in whole texts; the first word of a text follows its predecessor's end."""
    codes = tokens >> np.uint64(32)
    before = np.concatenate([[hash_words([END])[0] >> np.uint64(32)], codes[:-1]])
    return before << np.uint64(32) | codes


def _shards(keys: np.ndarray, bits: int, pairs: bool) -> np.ndarray:
    shard = keys >> np.uint64(64 - bits) if bits else np.zeros_like(keys)
    return shard << np.uint64(SPLIT) | keys >> np.uint64(32 - SPLIT) & np.uint64(3) if pairs else shard


def _merge(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all blocks, sorted, with the sums of their columns."""
    keys, columns = from_blocks(table)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(columns[order], first)


def _count(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted():
            tokens = np.concatenate(held)
            for kind, values in (("word", tokens), ("pair", _pairs(tokens))):
                keys, counts = np.unique(values, return_counts=True)
                yield to_blocks(kind, keys, counts.astype(np.uint64)[:, None], _shards(keys, bits, kind == "pair"))

        size = 0
        for batch in slices(batches):
            for text in texts_of(batch):
                held.append(tokens_of(text))
                size += len(held[-1])
                if size >= CHUNK:
                    yield from counted()
                    held, size = [], 0
        if held:
            yield from counted()
    return run


def _write_counts(folder: str, bits: int):
    """Merges one shard of words or pairs, writes it, and passes on what pairs tell of each word."""
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        kind, shard = key[0].as_py(), key[1].as_py()
        keys, counts = _merge(table)
        counts = counts[:, 0]
        save_array(f"{folder}/{kind}-keys-{shard}.npy", keys)
        save_array(f"{folder}/{kind}-counts-{shard}.npy", counts.astype(np.uint32 if counts.max() < 1 << 32 else np.uint64))
        tally = [len(keys), int(counts.sum()), *(int((counts == n).sum()) for n in (1, 2, 3, 4))]
        out = [pa.RecordBatch.from_pylist([{"kind": kind, "shard": shard, "tally": tally}], schema=BLOCKS)]
        if kind == "pair":
            for side in ("first", "second"):
                codes = keys >> np.uint64(32) if side == "first" else keys & np.uint64(0xFFFFFFFF)
                codes, at = np.unique(codes, return_inverse=True)
                facts = np.zeros((len(codes), FACTS), np.uint64)
                if side == "first":
                    facts[:, 0] = np.bincount(at, counts)
                    for n, some in ((1, counts == 1), (2, counts == 2), (3, counts > 2)):
                        facts[:, n] = np.bincount(at, some)
                else:
                    facts[:, 4] = np.bincount(at)
                codes <<= np.uint64(32)
                out.append(to_blocks("fact", codes, facts, _shards(codes, bits, False)))
        return pa.Table.from_batches(out)
    return run


def _write_facts(folder: str):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        codes, facts = _merge(table)
        save_array(f"{folder}/fact-keys-{shard}.npy", codes)
        save_array(f"{folder}/fact-counts-{shard}.npy", facts)
        follows = facts[:, 4]
        tally = [len(codes), int(follows.sum()), *(int((follows == n).sum()) for n in (1, 2, 3, 4)),
                 int((follows > 2).sum())]
        return pa.Table.from_pylist([{"kind": "fact", "shard": shard, "tally": tally}], schema=BLOCKS)
    return run


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """What to take off counts of one, two and more, from how many counts are one to four.

    Small or odd corpora, for which the formula gives no useful value, get
    0.5, 1 and 1.5.
    """
    if not (n1 and n2 and n3):
        return 0.5, 1.0, 1.5
    y = n1 / (n1 + 2 * n2)
    found = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return found if all(0 < d <= k for k, d in enumerate(found, 1)) else (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class LanguageModel:
    """Where a model's arrays lie, and its totals."""

    folder: str
    bits: int
    shards: tuple[tuple[str, int], ...]
    tokens: int
    words: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_classes: tuple[int, int, int]


def train(docs: DataFrame) -> LanguageModel:
    """Counts the texts of ``docs`` and writes the model to the shared checkpoint folder.

    Null texts count as empty ones, which have only an end. There are about
    as many shards as ``spark.sql.shuffle.partitions``, which should grow
    with the corpus.
    """
    spark = docs.sparkSession
    bits = max(0, math.ceil(math.log2(int(spark.conf.get("spark.sql.shuffle.partitions")))))
    folder, kept = work_path(spark, "language-model"), work_path(spark, "language-model-facts")
    schema = from_arrow_schema(BLOCKS)
    (docs.select("text").mapInArrow(_count(bits), schema)
     .groupBy("kind", "shard").applyInArrow(_write_counts(folder, bits), schema).write.parquet(kept))
    written = spark.read.schema(schema).parquet(kept)
    facts = written.where("kind = 'fact'").groupBy("shard").applyInArrow(_write_facts(folder), schema)
    tallies = written.where("kind != 'fact'").unionByName(facts).select("kind", "shard", "tally").collect()

    total = {kind: [sum(x) for x in zip(*(row.tally for row in tallies if row.kind == kind))] or [0] * 7
             for kind in ("word", "pair", "fact")}
    follows = total["fact"]
    return LanguageModel(folder, bits, tuple((row.kind, row.shard) for row in tallies), total["word"][1],
                         total["word"][0], follows[1], discounts(*total["pair"][2:6]), discounts(*follows[2:6]),
                         (follows[2], follows[3], follows[6]))


class Scorer:
    """Looks up counts in the mapped arrays of a model."""

    def __init__(self, model: LanguageModel):
        self.model, self.there = model, set(model.shards)
        self.maps: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]] = {}

    def _counts(self, kind: str, keys: np.ndarray, columns: int = 1) -> np.ndarray:
        """Counts of sorted keys; 0 for those not in the model."""
        out = np.zeros((len(keys), columns))
        shards = _shards(keys, self.model.bits, kind == "pair")
        for shard in np.unique(shards).tolist():
            if (kind, shard) not in self.there:
                continue
            if (kind, shard) not in self.maps:
                base = f"{self.model.folder}/{kind}"
                self.maps[kind, shard] = map_array(f"{base}-keys-{shard}.npy"), map_array(f"{base}-counts-{shard}.npy")
            held, counts = self.maps[kind, shard]
            asked = np.flatnonzero(shards == shard)
            at = np.minimum(np.searchsorted(held, keys[asked]), len(held) - 1)
            hit = held[at] == keys[asked]
            out[asked[hit]] = counts[at[hit]].reshape(-1, columns)
        return out

    @staticmethod
    def _discounted(counts: np.ndarray, by: tuple[float, float, float]) -> np.ndarray:
        return np.maximum(counts - np.array([0.0, *by])[np.minimum(counts, 3).astype(int)], 0)

    def probabilities(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each token of whole texts: its probability after the one before, and its count in training."""
        model = self.model
        pairs, at = np.unique(_pairs(tokens), return_inverse=True)
        words, word_at = np.unique(tokens, return_inverse=True)
        codes, code_at = np.unique(np.concatenate([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)]),
                                   return_inverse=True)
        facts = self._counts("fact", codes << np.uint64(32), FACTS)
        first, second = facts[code_at[:len(pairs)]], facts[code_at[len(pairs):]]
        if model.pairs:
            spare = np.dot(model.word_discounts, model.word_classes) / model.pairs
            lower = self._discounted(second[:, 4], model.word_discounts) / model.pairs + spare / (model.words + 1)
        else:
            lower = np.ones(len(pairs))
        times = np.maximum(first[:, 0], 1)
        spare = np.where(first[:, 0] > 0, first[:, 1:4] @ np.array(model.pair_discounts) / times, 1)
        seen = self._discounted(self._counts("pair", pairs)[:, 0], model.pair_discounts)
        return (seen / times + spare * lower)[at], self._counts("word", words)[:, 0][word_at]


@lru_cache(maxsize=2)
def scorer_of(model: LanguageModel) -> Scorer:
    """The scorer of a model, kept between the tasks of a worker."""
    return Scorer(model)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probability of every text under the model, and under add-one word counts.

    Per row of ``docs``: doc_id, n_tokens (words and the end), n_known (those
    seen in training), train_tokens, base_score (each token by its smoothed
    share of the training tokens) and score. A null text is an empty one: its
    end alone. A model of no text gives every token the same chance.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])

    def start():
        scorer = scorer_of(model)

        def work(batch):
            texts = [tokens_of(text) for text in texts_of(batch)]
            sizes = np.array([len(text) for text in texts])
            starts = np.cumsum(sizes) - sizes
            chance, counts = scorer.probabilities(np.concatenate(texts))
            base = np.log10((counts + 1) / (model.tokens + model.words + 1))
            return {"doc_id": batch.column("doc_id"), "n_tokens": sizes,
                    "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
                    "train_tokens": [model.tokens] * len(texts), "base_score": np.add.reduceat(base, starts),
                    "score": np.add.reduceat(np.log10(chance), starts)}
        return work

    return map_batches(docs.select("doc_id", "text"), schema, start)


def held_out(doc_id: Column, folds: int = 7, fold: int = 2) -> Column:
    """Whether a document is kept from training, by the checksum of its id; one without id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def score_with_own_model(docs: DataFrame) -> DataFrame:
    """Trains on the documents that ``held_out`` leaves, scores all, and marks those held out."""
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return score(docs, model).withColumn("held_out", held_out(F.col("doc_id")))
