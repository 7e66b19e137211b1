"""Sorted keys with a few numbers each, dealt out by Spark as packed arrays.

A task that has millions of small rows for a shuffle sorts them and sends one
block per shard. Shards are ranges of the key's upper bits, so keys should be
hashes. Blocks take a third of the space of rows and are merged with numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCKS = pa.schema([("kind", pa.string()), ("shard", pa.int64()), ("keys", pa.binary()), ("columns", pa.binary()),
                    ("tally", pa.list_(pa.int64()))])


def _pack(array: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, as Spark compresses those well."""
    return np.ascontiguousarray(array).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def to_blocks(kind: str, keys: np.ndarray, columns: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    """Blocks of 64-bit ``keys``, sorted, with ``columns`` (one row per key), by shard."""
    order = np.argsort(shards, kind="stable")
    cuts = np.flatnonzero(np.diff(shards[order])) + 1
    rows = [(int(shards[part[0]]), _pack(np.diff(keys[part], prepend=np.uint64(0))), _pack(columns[part].T))
            for part in np.split(order, cuts) if len(part)]
    packed = dict(zip(("shard", "keys", "columns"), zip(*rows) if rows else ([], [], [])))
    return pa.RecordBatch.from_pydict(packed | {"kind": [kind] * len(rows), "tally": [None] * len(rows)}, schema=BLOCKS)


def from_blocks(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all blocks, no longer sorted, and their columns."""
    keys, columns = [], []
    for packed, more in zip(table["keys"].to_pylist(), table["columns"].to_pylist()):
        keys.append(np.cumsum(_unpack(packed), dtype=np.uint64))
        columns.append(_unpack(more).reshape(-1, len(keys[-1])).T)
    return np.concatenate(keys), np.concatenate(columns)
