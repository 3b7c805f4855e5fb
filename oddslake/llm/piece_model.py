"""Parse a SentencePiece model file and convert it to a Hugging Face `tokenizers` tokenizer."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

from tokenizers import (
    AddedToken,
    Regex,
    Tokenizer,
    decoders,
    models,
    normalizers,
    pre_tokenizers,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

# Model type and piece type enum values from the SentencePiece file format.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message. Varints are integers, and all other values bytes."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + size]
            offset += size


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and encoding settings of a model file. The three lists are indexed by token id."""

    proto: bytes
    pieces: list[str]
    scores: list[float]
    types: list[int]
    model_type: int
    byte_fallback: bool
    unknown_text: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a local model file, by default `DEFAULT_MODEL` in the TOKENIZER_DIR directory."""
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Pass a model's path, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}."
            )
        return cls.parse(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    @classmethod
    def parse(cls, proto: bytes) -> PieceModel:
        """Parse a serialized unigram or BPE ModelProto. Field numbers and defaults follow the SentencePiece schema."""
        fields = list(_iter_protobuf_fields(proto))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == 1
        ]
        trainer, normalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(v for number, v in fields if number == spec)
                )
            )
            for spec in (2, 3)
        )
        if (
            trainer.get(3, UNIGRAM) not in (UNIGRAM, BPE)
            or trainer.get(24, 0)
            or not normalizer.get(5, 1)
        ):
            raise ValueError(
                "Only unigram and BPE models that mark a space before its word are supported."
            )
        return cls(
            proto=proto,
            pieces=[piece[1].decode() for piece in pieces],
            scores=[struct.unpack("<f", piece.get(2, bytes(4)))[0] for piece in pieces],
            types=[piece.get(3, NORMAL) for piece in pieces],
            model_type=trainer.get(3, UNIGRAM),
            byte_fallback=bool(trainer.get(35, 0)),
            unknown_text=trainer.get(44, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(2, b""),
            add_dummy_prefix=bool(normalizer.get(3, 1)),
            remove_extra_spaces=bool(normalizer.get(4, 1)),
        )

    def for_normalized_text(self) -> PieceModel:
        """Return a copy with normalization disabled. In protobuf, a later value of a field overrides an earlier one."""
        no_map = b"\x12\x00"
        no_prefix = b"\x18\x00"
        no_trimming = b"\x20\x00"
        return PieceModel.parse(
            self.proto + b"\x1a\x06" + no_map + no_prefix + no_trimming
        )

    @property
    def splits_at_words(self) -> bool:
        """Whether no piece spans a word and the following space, so that words can be encoded independently."""
        return not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    def rewriting_steps(self) -> list[normalizers.Normalizer]:
        """Return the normalizer steps that can modify the text, as opposed to only marking its spaces."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.remove_extra_spaces:
            steps.append(
                normalizers.Replace(
                    Regex(rf"\A +|(?<= ) +|(?<![ {SPACE_MARKER}])[ {SPACE_MARKER}]+\z"),
                    "",
                )
            )
        return steps

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that produces the same token ids as the SentencePiece model."""
        tokenizer = Tokenizer(
            self._bpe() if self.model_type == BPE else self._unigram()
        )
        add_prefix = [normalizers.Prepend(" ")] if self.add_dummy_prefix else []
        tokenizer.normalizer = normalizers.Sequence(self.rewriting_steps() + add_prefix)
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, prepend_scheme="never", split=False
        )
        strip_prefix = [decoders.Strip(" ", left=1)] if self.add_dummy_prefix else []
        decode_steps = [
            decoders.Replace(SPACE_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        tokenizer.decoder = decoders.Sequence(decode_steps + strip_prefix)
        user_defined = [
            piece
            for piece, piece_type in zip(self.pieces, self.types)
            if piece_type == USER_DEFINED
        ]
        tokenizer.add_tokens(
            [AddedToken(piece, normalized=True) for piece in user_defined]
        )
        return tokenizer

    def _bpe(self) -> models.BPE:
        """Build the BPE model, deriving the merges from the vocabulary because the file does not list them.

        Two pieces merge if their concatenation is also a piece, highest score first. Ties merge from the left, so
        the merge with the longest left half takes priority.
        """
        scores = {
            piece: score
            for piece, score, piece_type in zip(self.pieces, self.scores, self.types)
            if piece_type == NORMAL
        }
        ranked_merges = sorted(
            (-score, -split, piece[:split], piece[split:])
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in scores and piece[split:] in scores
        )
        return models.BPE(
            {piece: token_id for token_id, piece in enumerate(self.pieces)},
            [merge[2:] for merge in ranked_merges],
            unk_token=self.pieces[self.types.index(UNKNOWN)],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )

    def _unigram(self) -> models.Unigram:
        """Build the unigram model so that literal text never matches a control or byte piece.

        Control pieces are prefixed with a space, which cannot occur once spaces are replaced by the marker. Byte
        pieces must keep their names, so they get a score below that of encoding their six characters separately.
        """
        byte_score = 6 * min(self.scores) - 1
        vocabulary = [
            (
                f" {piece}" if piece_type in (UNKNOWN, CONTROL, UNUSED) else piece,
                byte_score if piece_type == BYTE else score,
            )
            for piece, score, piece_type in zip(self.pieces, self.scores, self.types)
        ]
        return models.Unigram(vocabulary, self.types.index(UNKNOWN), self.byte_fallback)

    def surfaces(self) -> list[bytes]:
        """Return the bytes that each token decodes to, indexed by token id."""
        overrides = {CONTROL: "", UNKNOWN: self.unknown_text}
        return [
            (
                bytes.fromhex(piece[3:5])
                if piece_type == BYTE
                else overrides.get(piece_type, piece)
                .replace(SPACE_MARKER, " ")
                .encode()
            )
            for piece, piece_type in zip(self.pieces, self.types)
        ]
