"""Encoders, extraction and rules on single texts, and their Spark functions on odd and empty tables."""

import hashlib
import os
import random
import time
from collections import Counter

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from txnguard.llm import decontamination, html_text, quality, sentencepiece_codec, sharding, token_counts

# Made-up texts with odd characters, white space and marks that tokenisers treat in their own way.
ODD = ["", " ", "  a  b ", "▁x ▁", "a\n b\t c", "日本語 テスト\x00 x", "é ﬁ  ①", "<s> </s> <unk> <0x41>", "a" * 3000,
       " " * 300, "x" + " " * 50 + "\n", "\x1c x \x85y !\x1f a", "a <|endoftext|> b", "don't 's  's\n\n x" * 30]


@pytest.fixture(scope="module")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_encoder_equals_the_library_and_covers_every_byte(tokenizer_dir):
    encoder = sentencepiece_codec.Encoder(os.path.join(tokenizer_dir, sentencepiece_codec.MODEL))
    assert encoder.ids(ODD) == encoder.library.encode(ODD)
    for text in ODD:
        ids, starts, ends = encoder.spans(text)
        assert ids == encoder.library.encode(text)
        if ids:
            assert starts[0] == 0 and ends[-1] == len(text.encode()) and (starts[1:] == ends[:-1]).all()
        for piece, start, end in zip(encoder.library.id_to_piece(ids), starts, ends):
            covered = text.encode()[start:end]
            if encoder.library.is_byte(encoder.library.piece_to_id(piece)):
                assert covered == bytes([int(piece[1:-1], 16)])
            else:
                assert covered.replace(b" ", "▁".encode()) in (piece.encode(), piece.encode()[3:])


def test_normaliser_follows_a_compiled_character_map():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = model_pb2.NormalizerSpec.FromString(library.serialized_normalizer_spec())
    normaliser = sentencepiece_codec.Normaliser(spec)
    for text in [*ODD, "ＡＢＣ  ｶﾞ① é  x　 ", "  ﷺ "]:
        normalised, origin = normaliser.normalise(text)
        assert normalised.decode() == library.normalize(text)
        assert len(origin) == len(normalised) + 1 and (origin[1:] >= origin[:-1]).all()


@pytest.mark.parametrize("chunk, overlap", [(65_536, 256), (50, 4), (1000, 8)])
def test_spliced_counts_equal_whole_encodings(tokenizer_dir, chunk, overlap):
    counter = token_counts.TokenCounter(os.path.join(tokenizer_dir, token_counts.MODEL), chunk, overlap)
    whole = counter.tokenizer.encode_batch(ODD, add_special_tokens=False)
    assert counter.counts(ODD) == [len(encoded) for encoded in whole]


def test_main_text_leaves_furniture_out():
    # A made-up page.
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body><div id="header">Top</div>
      <ul class="menu"><li><a href="/a">A</a></li></ul><div class="ad">Buy</div>
      <article><h1>A &amp; B</h1><p><b>Long   text goes on and on,<br>with many words in it.<p>Short.</p></article>
      <div id="comments">Nice post</div><form>Name</form><footer>Us</footer>"""
    assert html_text.main_text(page) == "A & B\n\nLong text goes on and on, with many words in it.\n\nShort."
    assert html_text.main_text("") == "" and html_text.main_text("<nav>x</nav>") == ""
    assert html_text.main_text("plain words") == "plain words"


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "with-sidebar", "no-sidebar", "sidebar", "page modal"])
def test_main_text_keeps_articles_in_wrappers_named_after_furniture(name):
    # Made-up pages.
    article = """<div class="entry-header"><h1>Title</h1></div><p>Long text goes on and on, with many words in it.</p>
      <div class="related-posts"><article>Another page</article></div>"""
    wanted = "Title\n\nLong text goes on and on, with many words in it."
    for tag in ("article", "main"):
        page = f"""<body><div class="{name}"><{tag}>{article}</{tag}><div class="sidebar-left">Side</div></div>
          <div id="comments"><article class="comment-body">A reader's long answer to all of this text.</article></div>"""
        assert html_text.main_text(page) == wanted


@pytest.mark.parametrize("name", ["ad-slot", "site-header", "main-menu", "cookie-banner", "x social-share", "nav_links"])
def test_main_text_leaves_out_compound_names_of_furniture(name):
    # A made-up page.
    page = f'<body><div class="{name}">Much text that no reader came for.</div><div><p>The text they came for.</p></div>'
    assert html_text.main_text(page) == "The text they came for."


@pytest.mark.parametrize("page, wanted", [
    ("<article><p class=ad>Buy<p>The text they came for.</article>", "The text they came for."),
    ("<article><ul><li class=ad>Buy<li>First point<li>Second point</ul></article>", "First point\n\nSecond point"),
    ("<article><table><tr><td class=ad>Buy<td>One<tr><td>Two</table></article>", "One\n\nTwo"),
    ("<article><ul><li>a<ul><li>b</ul><li>c</ul></article>", "a\n\nb\n\nc")])
def test_main_text_ends_elements_that_were_left_open(page, wanted):
    # Made-up pages.
    assert html_text.main_text(page) == wanted


def test_main_text_keeps_short_sections_and_leaves_out_lists_of_links():
    # A made-up page without an article.
    long = "Long text goes on and on, with many words in it, and then it goes on some more. " * 3
    parts = ["Title", long.strip(), "Short.", long.strip(), "The end."]
    page = ("<body><div><a href=/>Home</a> <a href=/b>About us</a></div><div>"
            + "".join(f"<div><p>{part}</p></div>" for part in parts) + "<div><a href=/c>Next page</a></div></div></body>")
    assert html_text.main_text(page) == "\n\n".join(parts)


@pytest.mark.parametrize("tag", ["p", "li", "div"])
def test_main_text_takes_open_elements_in_linear_time(tag):
    began = time.process_time()
    text = html_text.main_text(f"<article>{f'<{tag}>some words</i></section>' * 20_000}")
    assert text.count("some words") == 20_000 and time.process_time() - began < 5


def test_repeated_words_and_lines():
    words = [b"%d" % n for n in range(20)]
    assert quality.repeated_words(words) == 0
    assert quality.repeated_words(words + words[:8]) == 16
    assert quality.repeated_words([b"a"] * 9) == 9 and quality.repeated_words([b"a"] * 8) == 0
    assert quality.repeated_lines("a\n\n\nb\na\n a") == 1


def test_search_finds_what_a_plain_scan_finds():
    words = b"a b c a b a b c d a b c a".split()
    patterns = {tuple(words[at:at + size]): [at] for size in (4,) for at in (0, 3, 7)}
    found = [start for start, _ in decontamination.WuManber(patterns).find(words)]
    assert found == [at for at in range(len(words) - 3) if tuple(words[at:at + 4]) in patterns]


def plain_best_fit(sizes, capacity):
    """One item at a time into the open bin with the least room that holds it."""
    rooms, placed = [], []
    for size in sizes:
        fit = [(room, bin) for bin, room in enumerate(rooms) if room >= size]
        if not fit:
            rooms.append(capacity)
        bin = min(fit)[1] if fit else len(rooms) - 1
        rooms[bin] -= size
        placed.append(bin)
    return placed


@pytest.mark.parametrize("capacity", [10, 57, 1000])
def test_packing_runs_equals_packing_items(capacity):
    assert sharding.best_fit_decreasing([(7, 1), (5, 1), (4, 1), (3, 1), (1, 1)], 10) == [
        (7, 1, 0), (5, 1, 1), (4, 1, 1), (3, 1, 0), (1, 1, 1)]
    rng = random.Random(capacity)
    sizes = sorted((rng.randint(1, 10) for _ in range(500)), reverse=True)
    pieces = sharding.best_fit_decreasing(sorted(Counter(sizes).items(), reverse=True), capacity)
    assert [size for size, count, _ in pieces for _ in range(count)] == sizes
    assert [bin for _, count, bin in pieces for _ in range(count)] == plain_best_fit(sizes, capacity)


def test_shards_are_packed_evenly():
    sizes = Counter(n * 7919 % 1000 + 1 for n in range(3000))
    loads = Counter()
    for size, count, bin in sharding.pack_evenly(sorted(sizes.items(), reverse=True), 8):
        loads[bin] += size * count
    assert sum(loads.values()) == sum(size * count for size, count in sizes.items())
    assert len(loads) == 8 and max(loads.values()) - min(loads.values()) < 0.01 * max(loads.values())
    assert [piece for piece in sharding.pack_evenly([(100, 1), (1, 3)], 3) if piece[2] == 0] == [(100, 1, 0)]


def test_round_trip_fingerprints_equal_the_library(spark, tokenizer_dir):
    library = sentencepiece.SentencePieceProcessor(os.path.join(tokenizer_dir, sentencepiece_codec.MODEL))
    sha = lambda data: hashlib.sha256(data).hexdigest()
    texts = [*ODD, None, ODD[2]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = os.path.join(tokenizer_dir, sentencepiece_codec.MODEL)
    spans = {row.doc_id: row for row in sentencepiece_codec.encode_texts(docs, path).collect()}
    found = sentencepiece_codec.round_trip(docs, path).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids) and row.ids_sha256 == sha(",".join(map(str, ids)).encode())
        assert row.decoded_sha256 == sha(library.decode(ids).encode())
        own = spans[row.doc_id]
        assert own.ids == ids
        assert row.spans_sha256 == sha(b"".join(at.to_bytes(8, "little") for at in [*own.starts, *own.ends]))


def test_text_functions_take_empty_tables(spark, tokenizer_dir):
    none = spark.createDataFrame([], "doc_id long, page_id long, url string, item_id string, lang string, text string, html string")
    model = os.path.join(tokenizer_dir, sentencepiece_codec.MODEL)
    for result in (sentencepiece_codec.round_trip(none, model), sentencepiece_codec.encode_texts(none, model),
                   token_counts.count_tokens(none, limit=9), html_text.extract_main_text(none),
                   quality.judge_quality(none), decontamination.judge_contamination(none, none.select("item_id", "text"))):
        assert result.count() == 0
