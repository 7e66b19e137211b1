"""A Bloom filter of bounded size that workers use before a join."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from txnguard.llm.batches import map_batches

#: A block is 512 bits, as eight words of 64 bits; a key sets one bit in each word.
WORDS = 8


class BlockedBloom:
    """Bloom filter whose bits for one key all lie in one 64-byte block.

    ``bits_per_key`` sets the size, up to ``max_bytes``: a longer list gets a
    fuller filter with more false positives, which the exact join removes.
    So the filter that workers receive never outgrows ``max_bytes``.
    """

    def __init__(self, words: np.ndarray):
        self.words = words.reshape(-1, WORDS)

    @staticmethod
    def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
        hashes = hashes.astype(np.uint64)
        block = (hashes >> np.uint64(32)) % np.uint64(blocks)
        spread = (hashes | np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        shifts = np.arange(WORDS, dtype=np.uint64) * np.uint64(6) + np.uint64(16)
        bits = (spread[:, None] >> shifts) & np.uint64(63)
        return block.astype(np.int64), np.uint64(1) << bits

    @classmethod
    def build(cls, keys: DataFrame, bits_per_key: int = 12, max_bytes: int = 8 << 20) -> BlockedBloom:
        """The filter of the 64-bit hashes in column ``hash``; tasks build words, Spark merges them."""
        wanted = math.ceil(keys.count() * bits_per_key / 512)
        blocks = min(max(1, wanted), max_bytes // (8 * WORDS))
        schema = pa.schema([("word", pa.int64()), ("bits", pa.int64())])

        def start():
            def words(batch):
                block, bits = cls._places(batch.column("hash").to_numpy(), blocks)
                at = block[:, None] * WORDS + np.arange(WORDS)
                return {"word": at.ravel(), "bits": bits.view(np.int64).ravel()}
            return words

        merged = map_batches(keys.select("hash"), schema, start).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        table = np.zeros(blocks * WORDS, np.int64)
        words = merged.toArrow()  # no more rows than the filter has words
        table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
        return cls(table.view(np.uint64))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        block, bits = self._places(hashes, len(self.words))
        return ((self.words[block] & bits) == bits).all(axis=1)


def may_be_in(column: Column, ids: DataFrame) -> Column:
    """Whether a value may be among the ``ids`` (a one-column DataFrame): never wrongly false.

    As a filter before a join, it keeps most other rows out of the shuffle.
    """
    keys = ids.select(F.xxhash64(ids.columns[0]).alias("hash"))
    sent = ids.sparkSession.sparkContext.broadcast(BlockedBloom.build(keys).words)

    def wanted(hashes: pd.Series) -> pd.Series:
        return pd.Series(BlockedBloom(sent.value).may_hold(hashes.to_numpy()))

    return F.pandas_udf(wanted, BooleanType())(F.xxhash64(column))
