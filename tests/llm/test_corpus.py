"""Corpus operations on small tables against plain-Python versions."""

import hashlib
import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from txnguard.llm import (decontamination, language_model, near_duplicates, quality, repeated_text, sharding,
                          url_filter)


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: random words, exact and near copies, shared passages, odd and null texts."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    out = [" ".join(rng.choices(vocabulary, k=rng.randint(30, 150))) for _ in range(25)]
    for text in out[:10]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        out.append(" ".join(words))
    return [*out, *out[:3], out[4][50:300] + "\n" + out[5][100:280], "a" * 400, "one", "", None, " \n", "One",
            (out[6] + " ") * 2]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra column bears the name of a result column.
    rows = [(n, text, "xy"[n % 2] if n % 5 else None, "clash") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_shards_are_even_and_gapless(docs, texts):
    rows = sharding.shard_by_size(docs, 3).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    shard_of = {}
    for row in rows:
        text = texts[row.doc_id]
        assert row.size == len((text or "").encode()) + 1
        assert row.text_crc32 == (None if text is None else zlib.crc32(text.encode()))
        assert shard_of.setdefault(text, row.shard) == row.shard
    for shard in range(3):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_shards_of_many_equal_sizes_are_even(spark, monkeypatch):
    """Made-up texts of few sizes, a third of them copies of one; groups of a size are numbered in small parts."""
    monkeypatch.setattr(sharding, "PART", 50)
    texts = [f"{n:05}" + "x" * (n % 7) for n in range(2000)] + ["copy"] * 1000
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    loads, slots, shards = Counter(), {}, {}
    for row in sharding.shard_by_size(docs, 3).collect():
        loads[row.shard] += row.size
        slots.setdefault(row.shard, []).append(row.slot)
        assert shards.setdefault(texts[row.doc_id], row.shard) == row.shard
    assert max(loads.values()) - min(loads.values()) <= 0.01 * max(loads.values())
    assert sum(map(len, slots.values())) == 3000
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, texts, size):
    sets = [near_duplicates.shingles_of((text or "").encode().lower().split(), size) for text in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = by_id(near_duplicates.group_near_duplicates(docs, size, 80))
    for n in range(len(texts)):
        assert (found[n].n_shingles, found[n].component_id, found[n].kept) == (len(sets[n]), group[n], group[n] == n)


def test_near_duplicates_finds_pairs_of_lower_similarity(spark):
    # Made-up pairs that share 70 of 130 words.
    rows = [(2 * n + k, " ".join(f"w{n}x{word}" for word in range(30 * k, 30 * k + 100))) for n in range(20) for k in (0, 1)]
    found = by_id(near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1, 50))
    assert [found[n].component_id for n in range(40)] == [n - n % 2 for n in range(40)]
    assert (near_duplicates.band_rows(80), near_duplicates.least_equal_bits(80)) == (5, 150)


def test_near_duplicates_links_altered_copies_over_each_other(spark):
    """Copies with one changed word each are alike only where they changed the same or neighbouring words."""
    # Made-up texts; the original is in the first table alone.
    original = [f"w{n}" for n in range(30)]
    copies = [" ".join([*original[:n % 28 + 1], f"new{n}", *original[n % 28 + 2:]]) for n in range(400)]
    for texts in ([*copies, " ".join(original)], copies):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        assert {row.component_id for row in near_duplicates.group_near_duplicates(docs, 2, 80).collect()} == {0}


def test_near_duplicates_keeps_texts_of_one_template_apart(spark):
    # Made-up texts that share 26 of 38 words, in several bands each.
    rows = [(n, " ".join([*(f"w{k}" for k in range(26)), *(f"n{n}x{k}" for k in range(6))])) for n in range(200)]
    found = by_id(near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1, 80))
    assert all(found[n].component_id == n for n in range(200))


def test_repeats_equal_a_scan_of_all_windows(docs, texts):
    seen, found = set(), by_id(repeated_text.remove_repeats(docs))
    for n, text in enumerate(texts):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                mask[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        kept = bytes(byte for byte, cut in zip(data, mask) if not cut)
        runs = len([run for run in bytes(mask).split(b"\0") if run])
        assert (found[n].n_removed, found[n].n_spans, bytes(found[n].kept)) == (sum(mask), runs, kept)


def test_benchmark_passages_equal_a_plain_scan(spark, docs, texts):
    # Made-up items: a passage of a document, a short one, one that never occurs, and one without words.
    items = [(10, " ".join(texts[0].split()[5:25])), (9, "ONE"), (3, "never seen here"), (4, "?"), (5, None)]
    table = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = decontamination.words_of(text or "")
        size = min(13, len(words))
        for at in range(len(words) - size + 1) if size else ():
            windows.setdefault(tuple(words[at:at + size]), set()).add(item)
    for block_bytes in (1 << 20, 40):
        found = by_id(decontamination.judge_contamination(docs, table, block_bytes=block_bytes))
        for n, text in enumerate(texts):
            words, hit, ids = decontamination.words_of(text or ""), set(), set()
            for window, who in windows.items():
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at:at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        ids |= who
            listed = ",".join(sorted(map(str, ids)))
            assert (found[n].n_words, found[n].n_hit, found[n].n_items) == (len(words), len(hit), len(ids))
            assert found[n].items_sha256 == hashlib.sha256(listed.encode()).hexdigest()
            assert found[n].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_language_model_sums_to_one_and_beats_word_counts(docs, texts):
    model = language_model.train(docs)
    counts = Counter(word for text in texts for word in [*(text or "").encode().lower().split(), b""])
    assert (model.tokens, model.words) == (sum(counts.values()), len(counts))
    scorer, pair = language_model.Scorer(model), []
    for word in [*counts, b"never seen"]:
        pair += [b"one", word]
    chances = scorer.probabilities(language_model.hash_words(pair))[0][1::2]
    assert chances.sum() == pytest.approx(1, abs=1e-6)
    found = by_id(language_model.score(docs, model))
    for n, text in enumerate(texts):
        words = [*(text or "").encode().lower().split(), b""]
        base = sum(math.log10((counts[word] + 1) / (model.tokens + model.words + 1)) for word in words)
        assert found[n].n_tokens == len(words) and found[n].base_score == pytest.approx(base)
    assert sum(row.score for row in found.values()) > sum(row.base_score for row in found.values())


def test_urls_follow_the_longest_rule(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "block")],
                                  "host string, path string, verdict string")
    # Made-up addresses.
    cases = {"http://a.Example.NET/en/x?q": ("example.net/en/", "allow"), "https://example.net/de": ("net/", "block"),
             "http://net": (None, "allow"), "http://a.org/fr": (None, "allow"), "x://a.org/fr/#t": ("org/fr/", "block"),
             "no address": (None, "allow"), "": (None, "allow"), None: (None, "allow"),
             "http://internet/": (None, "allow")}
    urls = spark.createDataFrame([(url, "clash") for url in [*cases, "https://example.net/de"]], "url string, rule string")
    urls = urls.withColumns({name: F.lit("clash") for name in ("best", "row", "key")})
    found = url_filter.judge_urls(urls, rules).collect()
    assert {(row.best, row.row, row.key) for row in found} == {("clash",) * 3}
    assert len(found) == len(cases) + 1
    for row in found:
        assert (row.rule, row.verdict) == cases[row.url]
    assert {row.host for row in url_filter.judge_urls(urls, rules.limit(0)).collect()} >= {"a.example.net", ""}


def test_listed_addresses_are_blocked_in_any_spelling(spark):
    """Made-up addresses, with a plain set of canonical ones as the other side."""
    pages = [f"http://h{n % 9}.example.com/p/{n}?v={n % 3}" for n in range(300)]
    listed = [url.replace("http://h", "HTTPS://H").replace(".com/", ".com.:443/") + "#top" for url in pages[::4]]
    odd = ["http://example.com", "http://example.com/?", "http://h0.example.com/p/0", "://", "http://" + "a." * 20_000 + "b/", None]
    rules = spark.createDataFrame([("h1.example.com", "/p/1", "allow")], "host string, path string, verdict string")
    urls = spark.createDataFrame([(url,) for url in [*pages, *odd, pages[0]]], "url string")
    found = url_filter.judge_urls(urls, rules, spark.createDataFrame([(url,) for url in [*listed, "x://EXAMPLE.com/", None]],
                                                                    "url string")).collect()
    assert len(found) == len(pages) + len(odd) + 1
    blocked = {*pages[::4], "http://example.com"}
    for row in found:
        ruled = (row.url or "").startswith("http://h1.example.com/p/1")
        assert row.rule == ("h1.example.com/p/1" if ruled else None)
        assert row.verdict == ("block" if row.url in blocked and not ruled else "allow"), row.url


def test_empty_tables_give_empty_results(docs):
    none = docs.where("false")
    for result in (sharding.shard_by_size(none), near_duplicates.group_near_duplicates(none),
                   repeated_text.remove_repeats(none), language_model.score(none, language_model.train(none))):
        assert result.count() == 0


def test_quality_keeps_usual_texts(docs, texts):
    found = by_id(quality.judge_quality(docs))
    assert len(found) == len(texts)
    for n, text in enumerate(texts):
        words = (text or "").encode().split()
        assert found[n].n_words == len(words) and found[n].word_chars == sum(len(word.decode()) for word in words)
        assert not (found[n].kept and found[n].base_failed)
        assert found[n].base_failed or found[n].kept or n >= 25
    assert docs.where(F.col("text") == "one").count() == 1 and found[texts.index("one")].base_failed


@pytest.mark.parametrize("changed", [False, True])
def test_copies_do_not_move_the_quality_bands(spark, changed):
    # Made-up prose in two languages; a third of all rows are copies or near copies of one text in the smaller one.
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("aeinrst", k=rng.randint(1, 8))) for _ in range(400)]
    rows = [(n, " ".join(rng.choices(vocabulary, k=rng.randint(60, 300))), "x" if n % 5 else "y") for n in range(200)]
    words = rows[0][1].split()
    copies = []
    for n in range(200, 300):
        if changed:
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        copies.append((n, " ".join(words), "y"))
    kept = [{row.doc_id for row in quality.judge_quality(spark.createDataFrame(
        table, "doc_id long, text string, lang string")).where("kept").collect()} for table in (rows, rows + copies)]
    assert len(kept[0]) > 190 and kept[0] <= kept[1]
