"""Exact token counts of texts of any length, without encoding huge ones whole.

A huge text is cut into overlapping chunks, each encoded with offsets. Two
neighbours are spliced where both have a token boundary at a place that is
stable: a white-space character that follows another character. No token of
a byte-level tokeniser reaches over such a place and nothing before it
changes what follows, so the counts left and right of it add up exactly. An
overlap without such a place is widened until it has one or the text ends.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from txnguard.llm.batches import map_batches, texts_of

MODEL = "byte_bpe_50k.json"
#: Characters of a chunk, and of its first overlap with the next.
CHUNK, OVERLAP = 65_536, 256
#: Distinct words whose counts a worker remembers; beyond it, it starts afresh.
REMEMBERED = 1_000_000

WHITE = r"\t-\r \x85\xa0  -     　"
#: Pieces between stable places: white space, then other characters.
WORDS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
STABLE = re.compile(f"(?<=[^{WHITE}])[{WHITE}]")


class TokenCounter:
    """Counts the tokens of a byte-level tokeniser file as its library does.

    Special strings inside texts count as the library takes them by default;
    no begin, end or other special tokens are added.
    """

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        self.known: dict[str, int] = {}

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text; words of ordinary texts are encoded once and remembered."""
        split = [WORDS.findall(text) if len(text) <= self.chunk else None for text in texts]
        new = set().union(*filter(None, split)).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set().union(*filter(None, split))
        new = list(new)
        self.known.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        return [self.count_long(text) if words is None else sum(map(self.known.__getitem__, words))
                for text, words in zip(texts, split)]

    def _bounds(self, text: str, start: int, end: int) -> list[int]:
        """Where the tokens of ``text[start:end]`` begin, as places in the whole text."""
        encoded = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        return [start + first for first, _ in encoded.offsets]

    def count_long(self, text: str) -> int:
        """Tokens of one text, from overlapping chunks spliced at stable common boundaries."""
        total, start, reach = 0, 0, self.chunk
        while start < len(text):
            overlap = self.overlap
            while True:
                end = min(start + reach + overlap, len(text))
                left = self._bounds(text, start, end)
                if end == len(text):
                    return total + len(left)
                # The last characters may yet join what follows, so only places before them can be common.
                right = set(self._bounds(text, end - overlap, end))
                places = {m.start() for m in STABLE.finditer(text, end - overlap, end - 1)}
                common = places.intersection(left, right)
                if common:
                    break
                overlap *= 2
            splice = max(common)
            total += sum(first < splice for first in left)
            start = splice
        return total


@lru_cache(maxsize=1)
def counter_of(path: str) -> TokenCounter:
    """The counter of a tokeniser file, kept between the tasks of a worker."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, limit: int = 1024, model: str | None = None) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    A null text counts as an empty one, with no bytes and no tokens. ``model``
    is a byte-level tokeniser file that every worker can open; by default the
    one in the folder that ``TOKENIZER_DIR`` names.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()),
                        ("over_limit", pa.bool_())])

    def start():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = counter_of(path)

        def count(batch):
            texts = texts_of(batch)
            tokens = counter.counts(texts)
            return {"doc_id": batch.column("doc_id"), "n_bytes": [len(text.encode()) for text in texts],
                    "n_tokens": tokens, "over_limit": [n > limit for n in tokens]}
        return count

    return map_batches(docs.select("doc_id", "text"), schema, start)
