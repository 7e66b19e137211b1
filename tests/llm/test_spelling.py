"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

import pytest

from txnguard.llm import spelling

SCHEMA = "doc_id long, text string, word string, n long"


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes two different words equal."""
    if len(a) > len(b):
        a, b = b, a
    return a != b and len(b) - len(a) < 2 and any(a[:at] + b[at:at + len(b) - len(a)] + a[at:] == b if len(a) < len(b)
                          else a[:at] + b[at] + a[at + 1:] == b for at in range(len(b)))


def expected(texts, min_length, min_count, ratio):
    lowered = ("".join(c.lower() if c.isascii() else c for c in text or "") for text in texts)
    counts = Counter(run for text in lowered for run in re.findall("[a-zÀ-ÿ]+", text))
    counts = {word: n for word, n in counts.items() if n >= min_count and len(word) >= min_length}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    best = {word: min(others, key=lambda other: (-counts[other], other)) for word, others in near.items() if others}
    forms = {word: form for word, form in best.items() if counts[form] >= ratio * counts[word]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        rows.add((word, forms.get(word), root, n, len(near[word]), counts.get(forms.get(word))))
    return rows


@pytest.mark.parametrize("min_length,min_count,ratio", [(1, 1, 2), (3, 2, 3)])
def test_variants_equal_a_comparison_of_all_words(spark, min_length, min_count, ratio):
    # Made-up words of few letters, so that many are near each other, in very different numbers.
    rng = random.Random(11)
    words = ["".join(rng.choices("abcÉéÿß", k=rng.randint(1, 8))) for _ in range(250)]
    texts = [" ".join(rng.choices(words, [1 / (k + 1) ** 1.5 for k in range(250)], k=200)) for _ in range(30)]
    long = "ab" * 3000
    texts += [None, "", "12 ×÷ 漢字 Ω", texts[0], texts[0], f"{long} {long[1:]}-{long}", "ABCabc'abcabc_abcabx"]
    docs = spark.createDataFrame([(n, text, "clash", 1) for n, text in enumerate(texts)], SCHEMA)
    found = spelling.group_variants(docs, min_length, min_count, ratio).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == expected(texts, min_length, min_count, ratio)


def test_chains_of_forms_end_at_one_root(spark):
    # Made-up words, each ten times as frequent as the one before and one letter longer.
    text = " ".join(f"{'variants'[:length]} " * 3 ** length for length in range(2, 9))
    docs = spark.createDataFrame([(1, text, None, None)], SCHEMA)
    found = spelling.group_variants(docs, 2, 1, 3).collect()
    assert {row.root for row in found} == {"variants"} and len(found) == 7


def test_no_documents_have_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        spelling.group_variants(spark.createDataFrame([], SCHEMA), ratio=1)
