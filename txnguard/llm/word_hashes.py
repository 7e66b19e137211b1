"""Stable 64-bit hashes of the words of a text."""

from __future__ import annotations

import numpy as np
import xxhash

#: Distinct words whose hashes a worker remembers; beyond it, it starts afresh.
REMEMBERED = 300_000


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_hashes = _Hashes()


def words_of(text: str) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A-Z in lower case."""
    return text.encode().lower().split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
