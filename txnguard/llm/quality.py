"""Quality rules from how well a public vocabulary fits a text.

Ordinary text in a language has a typical number of characters per token, few
characters that fall back to bytes, and a typical spread of tokens. Each
language's rejection bands are taken from all of its own documents, so no
limits have to be set by hand for a new language or script. Copies and near
copies of a text count once there, however many there are.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.llm.batches import map_batches, texts_of
from txnguard.llm.sentencepiece_codec import default_model, encoder_of
from txnguard.session import work_path

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\v\f\r"
WINDOW = 8
MEASURES = ("chars_per_token", "byte_share", "token_spread")

#: Odd multipliers of the words of a window; equal hashes are compared word by word.
_POWERS = np.uint64(0x9E3779B97F4A7C15) ** np.arange(WINDOW, dtype=np.uint64)


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of eight that occur twice or more in the text, first occurrences included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    coded = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    hashes = sum(coded[k:k + n] * _POWERS[k] for k in range(WINDOW))
    order = np.argsort(hashes)
    equal = hashes[order[1:]] == hashes[order[:-1]]
    if not equal.any():
        return 0
    shared = np.zeros(n, bool)
    shared[order[1:][equal]] = shared[order[:-1][equal]] = True
    starts = np.flatnonzero(shared).tolist()
    counts = Counter(tuple(words[at:at + WINDOW]) for at in starts)
    steps = np.zeros(len(words) + 1, np.int64)
    for at in starts:
        if counts[tuple(words[at:at + WINDOW])] > 1:
            steps[at] += 1
            steps[at + WINDOW] -= 1
    return int((np.cumsum(steps) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return len(lines) - len(set(lines))


def sketch(ids: list[int]) -> int:
    """The least hash of eight tokens in a row: equal for copies, and mostly for near copies."""
    tokens = np.zeros(max(len(ids), WINDOW), np.uint64)
    tokens[:len(ids)] = ids
    n = len(tokens) - WINDOW + 1
    hashes = sum(tokens[k:k + n] * _POWERS[k] for k in range(WINDOW))
    return ((hashes ^ hashes >> np.uint64(29)) * _POWERS[1]).min().view(np.int64).item()


def _fit(text: str, ids: list[int], is_byte: np.ndarray) -> tuple[float, float, float] | tuple[None, None, None]:
    """Characters per token, share of byte tokens, and token entropy over that of as many different tokens."""
    if not ids:
        return None, None, None
    _, counts = np.unique(ids, return_counts=True)
    share = counts / len(ids)
    entropy = -float((share * np.log2(share)).sum())
    return len(text) / len(ids), float(is_byte[ids].mean()), entropy / np.log2(len(ids)) if len(ids) > 1 else 1.0


def measure(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Word, line and symbol counts of every text, and how the vocabulary fits it.

    Per row of ``docs``: doc_id, lang, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, sketch and the three measures. Null texts have
    no words; measures are null where there are no tokens.
    """
    path = model or default_model()
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "sketch")
    schema = pa.schema([("doc_id", pa.int64()), ("lang", pa.string()), *((name, pa.int64()) for name in counts),
                        *((name, pa.float64()) for name in MEASURES)])

    def start():
        encoder = encoder_of(path)

        def work(batch):
            texts = texts_of(batch)
            rows = []
            for text, ids in zip(texts, encoder.ids(texts)):
                words = text.encode().split()  # of bytes: at ASCII white space only
                rows.append((len(words), len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)),
                             repeated_lines(text), repeated_words(words), sketch(ids), *_fit(text, ids, encoder.is_byte)))
            columns = dict(zip((*counts, *MEASURES), zip(*rows)))
            return {"doc_id": batch.column("doc_id"), "lang": batch.column("lang"), **columns}
        return work

    return map_batches(docs.select("doc_id", "text", "lang"), schema, start)


def rejection_bands(measures: DataFrame, width: float = 3.0) -> DataFrame:
    """Per language, the lowest and highest usual value of each measure.

    A band reaches ``width`` interquartile ranges beyond the quartiles of the
    language's distinct texts, so neither a few bad documents nor many copies
    of one move it. A range counts as no less than somewhat under that of
    ordinary prose, so texts that are much alike can't close a band.
    """
    texts = measures.groupBy("lang", "sketch").agg(*(F.min(name).alias(name) for name in MEASURES))
    quartiles = [F.percentile_approx(name, [0.25, 0.75], 10_000).alias(name) for name in MEASURES]
    low, high = (lambda c: F.col(c)[0]), (lambda c: F.col(c)[1])
    least = dict(zip(MEASURES, (high("chars_per_token") * 0.02, F.lit(0.004), F.lit(0.08))))
    return texts.groupBy("lang").agg(*quartiles).select(
        F.col("lang").alias("band_lang"),
        *(low(c).alias(f"{c}_low") for c in MEASURES), *(high(c).alias(f"{c}_high") for c in MEASURES),
        *((F.greatest(high(c) - low(c), least[c]) * width).alias(f"{c}_slack") for c in MEASURES))


def judge_quality(docs: DataFrame, min_words: int = 20, max_repeated: int = 30, width: float = 3.0,
                  short: int = 200, model: str | None = None) -> DataFrame:
    """Counts, measures and verdict for every row of ``docs`` (doc_id, text, lang).

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more
    than ``max_repeated`` percent of words in repeated runs. ``kept`` is true
    for the others whose three measures lie in the bands of their language.
    Measures of a short text scatter more, so its bands reach further, by the
    square root of 1 + ``short`` / tokens. Documents of unknown (null)
    language share one set of bands. The measures are written once to the
    shared checkpoint folder, as bands and verdicts both need them.
    """
    spark = docs.sparkSession
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated)
    path = work_path(spark, "quality")
    measure(docs, model).withColumn("base_failed", failed).write.parquet(path)
    measures = spark.read.parquet(path)
    bands = rejection_bands(measures.where("not base_failed"), width)
    tokens = F.greatest(F.lit(1), F.col("word_chars")) / F.col("chars_per_token")
    wider = F.sqrt(1 + F.lit(short) / tokens)
    usual = F.lit(True)
    for name in MEASURES:
        slack = F.col(f"{name}_slack") * wider
        usual &= F.col(name).between(F.col(f"{name}_low") - slack, F.col(f"{name}_high") + slack)
    return (measures.join(bands, measures.lang.eqNullSafe(bands.band_lang), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    F.coalesce(~F.col("base_failed") & usual, F.lit(False)).alias("kept"), *MEASURES))
