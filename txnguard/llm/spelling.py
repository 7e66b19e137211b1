"""Grouping spelling variants: words of a corpus that differ by one letter.

Comparing every word with every other is out of reach, and so is looking up
every possible edit over the whole alphabet. So letters are first hashed to a
few symbols. All single edits of such a reduced word are few, and they are
looked up among the reduced words of the vocabulary. As an edit leaves one half
of the result as it was, a look-up also names the letters of that half; this
keeps chance matches rare however large the vocabulary is. The pairs found are
compared letter by letter.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.llm.batches import slices, texts_of
from txnguard.llm.bloom import BlockedBloom
from txnguard.session import work_path

#: Symbols that stand for all letters. More symbols: more look-ups and fewer chance matches.
SYMBOLS = 3
#: Letters whose edits a task holds at a time, and distinct words it counts before it hands them on.
LETTERS, COUNTED = 1 << 15, 200_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIXED = np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
_MIXED ^= _MIXED >> np.uint64(29)
#: A number for each letter, and one for the symbol that it is hashed to.
_LETTER = _MIXED * np.uint64(0xFF51AFD7ED558CCD)
_SYMBOL = _LETTER[:SYMBOLS]
_REDUCED = _SYMBOL[(_LETTER >> np.uint64(40)) % np.uint64(SYMBOLS)]


def count_words(docs: DataFrame, min_length: int) -> DataFrame:
    """Runs of Latin letters of at least ``min_length``, A-Z in lower case, with their number: word, n."""
    run = re.compile(rb"[a-z\xc0-\xff]{%d,}" % min_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": [word.decode("latin-1") for word in found],
                                               "n": pa.array(found.values(), pa.int64())})
        for batch in slices(batches):
            for text in texts_of(batch):
                # All letters have one byte in this code; other characters become question marks.
                found.update(run.findall(text.encode("latin-1", "replace").lower()))
            if len(found) > COUNTED:
                yield counted()
                found.clear()
        if found:
            yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _sums(numbers: np.ndarray) -> np.ndarray:
    """Hashes of all beginnings of each row; differences of them give hashes of any part."""
    out = np.zeros((len(numbers), numbers.shape[1] + 1), np.uint64)
    np.cumsum(numbers * _powers(_BASE, numbers.shape[1]), axis=1, dtype=np.uint64, out=out[:, 1:])
    return out


def _key(reduced: np.ndarray, half: np.ndarray, length: int) -> np.ndarray:
    key = (reduced + half * np.uint64(0xC4CEB9FE1A85EC53)) ^ np.uint64(length)
    key *= np.uint64(0xFF51AFD7ED558CCD)
    return key ^ key >> np.uint64(32)


def own_keys(letters: np.ndarray) -> np.ndarray:
    """Two keys for each word (a row of letters): the reduced word with its first and with its second half."""
    length = letters.shape[1]
    middle, exact, reduced = length // 2, _sums(_LETTER[letters]), _sums(_REDUCED[letters])[:, -1]
    second = (exact[:, -1] - exact[:, middle]) * _powers(_INVERSE, length + 1)[middle]
    return np.stack([_key(reduced, exact[:, middle], length), _key(reduced, ~second, length)], axis=1)


def edited_keys(letters: np.ndarray) -> np.ndarray:
    """The keys of all words that one edit can make of each word, by the half that the edit leaves as it is."""
    length = letters.shape[1]
    exact, reduced = _sums(_LETTER[letters]), _sums(_REDUCED[letters])
    powers, inverses = _powers(_BASE, length + 2), _powers(_INVERSE, length + 2)
    found = []
    for grown in (-1, 0, 1):  # a symbol deleted, replaced or inserted at each place
        places = np.arange(length + (grown == 1))
        rest = reduced[:, -1:] - reduced[:, places + (grown < 1)]
        shift = np.uint64({-1: _INVERSE, 0: 1, 1: _BASE}[grown])
        new = powers[places, None] * _SYMBOL if grown >= 0 else np.zeros((length, 1), np.uint64)
        made = (reduced[:, places] + rest * shift)[:, :, None] + new
        middle = (length + grown) // 2
        first = exact[:, middle, None]
        second = (exact[:, -1:] - exact[:, middle - grown, None]) * inverses[middle - grown]
        half = np.where(places >= middle, first, ~second)
        found.append(_key(made, half[:, :, None], length + grown).reshape(len(letters), -1))
    return np.concatenate(found, axis=1)


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``words`` and their letters as a matrix, for words of one length at a time."""
    coded = [word.encode("latin-1") for word in words.to_pylist()]
    lengths = np.fromiter(map(len, coded), np.int64, len(coded))
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        step = max(1, LETTERS // length)
        for part in (rows[at:at + step] for at in range(0, len(rows), step)):
            yield part, np.frombuffer(b"".join(coded[row] for row in part), np.uint8).reshape(-1, length)


def _with_keys(words: DataFrame) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros((batch.num_rows, 2), np.uint64)
            for rows, letters in _by_length(batch.column("word")):
                keys[rows] = own_keys(letters)
            first, second = np.ascontiguousarray(keys.T).view(np.int64)
            yield batch.append_column("first", pa.array(first)).append_column("second", pa.array(second))

    return words.mapInArrow(add, "word string, n long, first long, second long")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (word, n, first, second) that are one edit apart: word, n, near, near_n.

    A Bloom filter of bounded size keeps look-ups that can't succeed out of
    the shuffle. Each pair appears in both directions.
    """
    keys = words.select(F.explode(F.array("first", "second")).alias("hash"), F.col("word").alias("near"),
                        F.col("n").alias("near_n"))
    sent = words.sparkSession.sparkContext.broadcast(BlockedBloom.build(keys, max_bytes=32 << 20).words)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = BlockedBloom(sent.value)
        for batch in batches:
            for rows, letters in _by_length(batch.column("word")):
                made = np.sort(edited_keys(letters), axis=1)
                new = np.ones(made.shape, bool)
                new[:, 1:] = made[:, 1:] != made[:, :-1]
                row, column = np.nonzero(new)
                made = made[row, column]
                may = known.may_hold(made)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(made[may].view(np.int64)), *(batch.column(name).take(pa.array(rows[row[may]]))
                                                           for name in ("word", "n"))], ["hash", "word", "n"])

    made = words.select("word", "n").mapInArrow(look_up, "hash long, word string, n long")
    return (made.join(keys, "hash").where("levenshtein(word, near, 1) = 1")
            .groupBy("word", "near").agg(F.first("n").alias("n"), F.first("near_n").alias("near_n")))


def group_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Finds for each rare word the frequent one that it is probably a variant of.

    Words are maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF in the
    column ``text``, with A-Z in lower case; those of ``min_length`` letters
    or more that occur ``min_count`` times or more count. Two are near if one
    inserted, deleted or replaced letter makes them equal. A word's form is its
    most frequent near word (of equals, the first in code-point order), if that is
    ``ratio`` times as frequent or more. Returns one row per word: word, n
    (its number), n_near, form, form_n, and root: where forms of forms end,
    or the word itself. Null texts have no words, repeated rows count each
    time, and other columns of ``docs`` play no part.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could lead in circles")
    spark = docs.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    words = written(_with_keys(count_words(docs, min_length).where(F.col("n") >= min_count)), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    found = near_words(words).groupBy("word").agg(F.first("n").alias("n"), F.count("*").alias("n_near"), best.alias("best"))
    has_form = -F.col("best.less") >= ratio * F.col("n")
    found = written(found.select("word", "n_near", F.when(has_form, F.col("best.form")).alias("form"),
                                 F.when(has_form, -F.col("best.less")).alias("form_n")), "forms")

    # Each step along forms multiplies the number, so chains are short; a turn doubles how far roots reach.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, math.log(most, ratio))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return (words.select("word", "n").join(found, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
