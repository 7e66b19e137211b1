"""SentencePiece encoding that tells which bytes of the text each piece covers.

A model's normaliser rewrites a text before encoding: a compiled character
map replaces the longest matching prefix at each position, and spaces become
``▁``. ``Normaliser`` does this and records where each byte came from;
``Encoder`` encodes the normalised text and maps every piece back.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from txnguard.llm.batches import map_batches, texts_of

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
#: Distinct words whose pieces a worker remembers; beyond it, it starts afresh.
REMEMBERED = 200_000


class CharacterMap:
    """The compiled map of a model: a double-array trie of UTF-8 prefixes, then the replacements.

    A trie unit holds a label in its low byte, a leaf flag in bit 8, a coarse
    offset flag in bit 9 and the offset above; a leaf's unit is the position
    of its null-terminated replacement.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[bytes, int] | None:
        """The replacement of the longest mapped prefix of ``text[at:]`` and the prefix's length."""
        units, found = self.units, None
        node = self._offset(units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            unit = units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                found = units[node] & 0x7FFFFFFF, end + 1 - at
        if found is None:
            return None
        first = found[0]
        return self.replacements[first:self.replacements.index(b"\0", first)], found[1]

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << ((unit & 1 << 9) >> 6)


class Normaliser:
    """Normalises as a model's specification says, with the source of every byte."""

    def __init__(self, spec: model_pb2.NormalizerSpec, as_suffix: bool = False):
        self.spec, self.as_suffix = model_pb2.NormalizerSpec(), as_suffix
        self.spec.CopyFrom(spec)
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.space = SPACE.encode() if spec.escape_whitespaces else b" "

    @property
    def plain(self) -> bool:
        """Whether normalising is no more than a leading space and ``▁`` for spaces."""
        spec = self.spec
        return (self.map is None and spec.add_dummy_prefix and spec.escape_whitespaces
                and not spec.remove_extra_whitespaces and not self.as_suffix)

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised bytes, and for each (and the end) the offset of its source byte."""
        source = text.encode()
        if self.plain:
            return self._with_spaces(source)
        out, origin = bytearray(), []
        squeeze = self.spec.remove_extra_whitespaces

        def put(piece: bytes, at: int, unchanged: bool = False) -> None:
            piece = piece.replace(b" ", self.space)
            out.extend(piece)
            origin.extend(range(at, at + len(piece)) if unchanged else [at] * len(piece))

        at, after_space = 0, squeeze
        parts = []
        while at < len(source):
            piece, length = self._next(source, at)
            kept = piece.lstrip(b" ") if after_space else piece
            if kept:
                parts.append((kept, at))
            after_space = squeeze and (kept or piece).endswith(b" ") if piece else after_space
            at += length
        end = at
        if squeeze:
            while parts and not parts[-1][0].rstrip(b" "):
                end = parts.pop()[1]
            if parts and parts[-1][0].endswith(b" "):
                parts[-1] = parts[-1][0].rstrip(b" "), parts[-1][1]
        if not parts:
            return b"", np.zeros(1, np.int64)
        if self.spec.add_dummy_prefix and not self.as_suffix:
            put(b" ", parts[0][1])
        for piece, start in parts:
            put(piece, start, b" " not in piece and source.startswith(piece, start))
        if self.spec.add_dummy_prefix and self.as_suffix:
            put(b" ", end)
        return bytes(out), np.array([*origin, end])

    def _with_spaces(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """What ``normalise`` returns where only spaces change."""
        if not source:
            return b"", np.zeros(1, np.int64)
        widths = np.where(np.frombuffer(source, np.uint8) == ord(" "), len(self.space), 1)
        widths[0] += len(self.space)  # the space put in front belongs to the first byte
        origin = np.repeat(np.arange(len(source) + 1), np.append(widths, 1))
        return self.space + source.replace(b" ", self.space), origin

    def _next(self, source: bytes, at: int) -> tuple[bytes, int]:
        if self.map and (found := self.map.longest(source, at)):
            return found
        lead = source[at]
        length = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
        return source[at:at + length], length


class Encoder:
    """Encodes and decodes with one model file, exactly as its library does.

    No piece has a ``▁`` after another character, so no piece reaches over
    the start of a word: words are encoded once and their pieces remembered.
    Models for which that does not hold have whole texts encoded.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            proto = model_pb2.ModelProto.FromString(file.read())
        self.library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.normaliser = Normaliser(proto.normalizer_spec, proto.trainer_spec.treat_whitespace_as_suffix)
        kinds = model_pb2.ModelProto.SentencePiece
        self.unknown = next(i for i, piece in enumerate(proto.pieces) if piece.type == kinds.UNKNOWN)
        self.is_byte = np.array([piece.type == kinds.BYTE for piece in proto.pieces])
        self.widths = np.where(self.is_byte, 1, [len(piece.piece.encode()) for piece in proto.pieces])
        by_word = not any(SPACE in piece.piece.lstrip(SPACE) for piece in proto.pieces)
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if by_word else r"[\s\S]+")
        proto.normalizer_spec.CopyFrom(model_pb2.NormalizerSpec(
            name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False))
        self.pieces_only = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.known: dict[str, tuple[int, ...]] = {}
        self.numbers = list(range(len(proto.pieces)))  # one object per id, shared by all words

    def _encode(self, normalised: list[str]) -> list[list[int]]:
        texts = [self.words.findall(text) for text in normalised]
        new = set(chain.from_iterable(texts)).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set(chain.from_iterable(texts))
        new = list(new)
        for word, ids in zip(new, self.pieces_only.encode(new, num_threads=1)):
            self.known[word] = tuple(map(self.numbers.__getitem__, ids))
        return [list(chain.from_iterable(map(self.known.__getitem__, words))) for words in texts]

    def ids(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text, without begin or end."""
        if self.normaliser.plain:
            return self._encode([text and SPACE + text.replace(" ", SPACE) for text in texts])
        return self._encode([self.normaliser.normalise(text)[0].decode() for text in texts])

    def spans(self, text: str) -> tuple[list[int], np.ndarray, np.ndarray]:
        """The ids with the first and last (exclusive) source byte of each piece.

        Pieces of one replaced sequence share its start. An unknown piece
        covers one or more characters; their extent comes from the library.
        """
        normalised, origin = self.normaliser.normalise(text)
        ids = self._encode([normalised.decode()])[0]
        widths = self.widths[ids] if ids else np.zeros(0, np.int64)
        if self.unknown in ids:
            pieces = self.pieces_only.encode_as_proto(normalised.decode()).pieces
            widths = np.array([len(piece.piece.encode()) if piece.id == self.unknown else self.widths[piece.id]
                               for piece in pieces])
        ends = np.cumsum(widths)
        return ids, origin[ends - widths], origin[ends]

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


@lru_cache(maxsize=1)
def encoder_of(path: str) -> Encoder:
    """The encoder of a model file, kept between the tasks of a worker."""
    return Encoder(path)


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def encode_texts(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Ids and byte spans of every text: doc_id, ids, starts, ends.

    ``starts`` and ``ends`` are offsets into the UTF-8 text. A null text is
    encoded as an empty one, with no pieces; repeated rows stay. ``model`` is
    a path that every worker can open.
    """
    path = model or default_model()
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())),
                        ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64()))])

    def start():
        encoder = encoder_of(path)

        def encode(batch):
            ids, starts, ends = zip(*map(encoder.spans, texts_of(batch)))
            return {"doc_id": batch.column("doc_id"), "ids": ids, "starts": starts, "ends": ends}
        return encode

    return map_batches(docs.select("doc_id", "text"), schema, start)


def round_trip(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Encodes and decodes every text and returns fingerprints of both.

    Per row of ``docs``: doc_id, n_tokens, ids_sha256 (of the decimal ids,
    joined by commas), decoded_sha256 (of the decoded text) and spans_sha256
    (of each piece's first and last source byte, as 64-bit little-endian
    numbers, all first ones before all last ones). Two corpora encoded at
    different places can be compared by these. Null texts count as empty;
    repeated rows stay.
    """
    path = model or default_model()
    names = ("n_tokens", "ids_sha256", "decoded_sha256", "spans_sha256")
    schema = pa.schema([("doc_id", pa.int64()), (names[0], pa.int64()), *((name, pa.string()) for name in names[1:])])

    def start():
        encoder = encoder_of(path)

        def fingerprints(text):
            ids, starts, ends = encoder.spans(text)
            parts = (",".join(map(str, ids)).encode(), encoder.decode(ids).encode(),
                     np.concatenate([starts, ends]).astype("<i8").tobytes())
            return len(ids), *(hashlib.sha256(part).hexdigest() for part in parts)

        def encode(batch):
            return {"doc_id": batch.column("doc_id"), **dict(zip(names, zip(*map(fingerprints, texts_of(batch)))))}
        return encode

    return map_batches(docs.select("doc_id", "text"), schema, start)
