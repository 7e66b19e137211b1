"""Arrays in the cluster's shared folder, mapped into memory by workers.

In a mounted folder (``file:``) arrays are mapped where they lie. From other
stores each worker process first copies an array to its own temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from functools import lru_cache
from urllib.parse import urlsplit

import numpy as np
from pyarrow import fs


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    parts = urlsplit(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), parts.path
    return fs.FileSystem.from_uri(uri)


def save_array(uri: str, array: np.ndarray) -> None:
    """Writes an array under its final name only once it is complete, so a retried task can't spoil it."""
    store, path = _store(uri)
    store.create_dir(os.path.dirname(path), recursive=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        np.lib.format.write_array_header_1_0(out, np.lib.format.header_data_from_array_1_0(array))
        out.write(np.ascontiguousarray(array).data)
    store.move(part, path)


@lru_cache(maxsize=None)
def _own_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="mapped-")


def map_array(uri: str) -> np.ndarray:
    """The array as a read-only memory map."""
    store, path = _store(uri)
    if not isinstance(store, fs.LocalFileSystem):
        copy = os.path.join(_own_folder().name, uuid.uuid4().hex)
        with store.open_input_stream(path) as source, open(copy, "wb") as out:
            while block := source.read(1 << 22):
                out.write(block)
        path = copy
    return np.load(path, mmap_mode="r")
