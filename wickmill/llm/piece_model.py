"""Vocabulary parsing and text normalization for SentencePiece model files (Kudo and Richardson, 2018)."""

import codecs
import os
import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from enum import IntEnum
from functools import cached_property

from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
TEXT_CHUNK_BYTES = 1 << 20
_SPACE_MARK = "▁"
_MALFORMED = re.compile("[\udc80-\udcff]")

# Protobuf field numbers, one line per message: ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_COLLAPSE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class _Message:
    """A parsed protobuf message, with its fields keyed by field number."""

    def __init__(self, data: bytes):
        self.fields = defaultdict(list)
        self._data = data
        self._at = 0
        while self._at < len(data):
            field_number, wire_type = divmod(self._varint(), 8)
            fixed_width = {1: 8, 5: 4}.get(wire_type)
            self.fields[field_number].append(
                self._take(fixed_width or self._varint())
                if wire_type
                else self._varint()
            )

    def _take(self, num_bytes: int) -> bytes:
        self._at += num_bytes
        return self._data[self._at - num_bytes : self._at]

    def _varint(self) -> int:
        [byte] = self._take(1)
        return byte if byte < 128 else byte - 128 + (self._varint() << 7)

    def get(self, field_number: int, default):
        return self.fields.get(field_number, [default])[-1]

    def part(self, field_number: int) -> "_Message":
        return _Message(b"".join(self.fields[field_number]))


def decode_utf8_lenient(data: bytes) -> str:
    """Decode UTF-8 as the tokenizer does, replacing each individual malformed byte with U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _MALFORMED.sub("\ufffd", data.decode(errors="surrogateescape"))


class PieceModel:
    """A model's pieces and settings. Pieces and normalized text use a plain space instead of the U+2581 marker."""

    def __init__(self, serialized: bytes):
        model_proto = _Message(serialized)
        entries = [_Message(entry) for entry in model_proto.fields[_PIECES]]
        trainer_spec = model_proto.part(_TRAINER)
        normalizer_spec = model_proto.part(_NORMALIZER)
        self.pieces = [
            entry.get(_TEXT, b"").decode().replace(_SPACE_MARK, " ")
            for entry in entries
        ]
        self.scores = [
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ]
        self.kinds = [entry.get(_KIND, PieceType.NORMAL.value) for entry in entries]
        self.merges = trainer_spec.get(_MODEL_TYPE, 1) == _BPE_MODEL_TYPE
        self.byte_fallback = bool(trainer_spec.get(_BYTE_FALLBACK, 0))
        self.unknown_surface = trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        self.dummy_prefix = bool(normalizer_spec.get(_DUMMY_PREFIX, 1))
        self.collapses_spaces = bool(normalizer_spec.get(_COLLAPSE_SPACES, 1))
        self._rules = (
            serialized
            if normalizer_spec.get(_CHARACTER_MAP, b"") or self.collapses_spaces
            else None
        )
        vocab_pieces = set(self.vocabulary().values())
        unsupported = {
            "user-defined or unused pieces": {PieceType.USER_DEFINED, PieceType.UNUSED}
            & set(self.kinds),
            "characters that occur only within longer pieces": set(
                "".join(vocab_pieces)
            )
            - vocab_pieces,
            "trailing or unmarked spaces": trainer_spec.get(_SPACE_AS_SUFFIX, 0)
            or not normalizer_spec.get(_ESCAPE_SPACES, 1),
            "no piece for a space": " " not in vocab_pieces,
            "denormalization rules": model_proto.part(_DENORMALIZER).get(
                _CHARACTER_MAP, b""
            ),
        }
        if features := [feature for feature, present in unsupported.items() if present]:
            raise ValueError(f"models with {' or '.join(features)} are not supported")

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, by default ``$TOKENIZER_DIR/piece_bpe_32k.model``. Only the driver needs the file."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE), "rb"
        ) as file:
            return cls(file.read())

    def vocabulary(self) -> dict[int, str]:
        """Return the pieces that can match input text, keyed by token id."""
        return {
            token_id: piece
            for token_id, piece in enumerate(self.pieces)
            if self.kinds[token_id] == PieceType.NORMAL
        }

    def byte_values(self) -> dict[int, int]:
        """Map the token id of each byte fallback piece, such as ``<0x0A>``, to its byte value."""
        token_ids = (
            token_id
            for token_id, piece_type in enumerate(self.kinds)
            if piece_type == PieceType.BYTE
        )
        return {
            token_id: int(self.pieces[token_id][1:-1], 16) for token_id in token_ids
        }

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._rules)

    def normalize(self, text: bytes) -> str:
        """Normalize text for tokenization. Any normalization rules are applied by the sentencepiece library."""
        if self._rules:
            return self._normalizer.normalize(decode_utf8_lenient(text)).replace(
                _SPACE_MARK, " "
            )
        return " " * (self.dummy_prefix and bool(text)) + decode_utf8_lenient(
            text
        ).replace(_SPACE_MARK, " ")

    @cached_property
    def _spelled(self) -> set[str]:
        """The character unigrams and bigrams that occur in any piece."""
        pieces = self.vocabulary().values()
        return {
            piece[i : i + width]
            for piece in pieces
            for i in range(len(piece))
            for width in (1, 2)
        }

    def _can_part(self, bigram: str) -> bool:
        """Return whether the bigram is safe to split: no piece contains it and it cannot form one unknown token."""
        return bigram not in self._spelled and (
            self.byte_fallback or not self._spelled.isdisjoint(bigram)
        )

    def stretches(
        self, text: bytes, chunk_size: int = TEXT_CHUNK_BYTES
    ) -> Iterator[str]:
        """Yield normalized text in chunks of about ``chunk_size``, split only where no token can span the boundary."""
        if self._rules:
            normalized = self.normalize(text)
            pending = ""
            chunks = (
                normalized[start : start + chunk_size]
                for start in range(0, len(normalized), chunk_size)
            )
        else:
            raw_chunks = (
                text[start : start + chunk_size]
                for start in range(0, len(text), chunk_size)
            )
            decoded_chunks = codecs.iterdecode(raw_chunks, "utf-8", "surrogateescape")
            pending = " " * (self.dummy_prefix and bool(text))
            chunks = (
                _MALFORMED.sub("\ufffd", decoded).replace(_SPACE_MARK, " ")
                for decoded in decoded_chunks
            )
        for chunk in chunks:
            if split_at := next(
                (
                    i
                    for i in range(len(chunk) - 1, 0, -1)
                    if self._can_part(chunk[i - 1 : i + 1])
                ),
                0,
            ):
                yield pending + chunk[:split_at]
                pending = ""
            pending += chunk[split_at:]
        yield pending
