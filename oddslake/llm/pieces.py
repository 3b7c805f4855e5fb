"""SentencePiece encoding and decoding of Spark columns, with the `tokenizers` library as the encoder.

Pieces do not cross word boundaries, so a task encodes each distinct word once, in multithreaded batches, and
assembles each text's ids from the cached results. Each word is also verified against the `sentencepiece` library.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from oddslake.llm.batches import (
    iter_chunk_slices,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    segment_sums,
)
from oddslake.llm.corpus import configure_for_texts, texts
from oddslake.llm.piece_model import SPACE_MARKER, PieceModel

_CHUNK_BYTES = 1 << 22
_ENCODE_BATCH_SIZE = 1 << 13
_REMEMBERED_BYTES = 1 << 24


class PieceCodec:
    """Column functions for a SentencePiece model. The model is loaded on the driver and broadcast to the executors."""

    def __init__(
        self, spark: SparkSession, model: PieceModel | None = None, threads: int = 2
    ) -> None:
        model = model or PieceModel.load()
        base_model = model.for_normalized_text()
        normalizer_steps = model.rewriting_steps()
        self._parts = configure_for_texts(spark).sparkContext.broadcast(
            {
                "tokenizer_json": base_model.tokenizer().to_str(),
                "proto": base_model.proto,
                "normalizer": (
                    normalizers.Sequence(normalizer_steps) if normalizer_steps else None
                ),
                "surfaces": pa.array(model.surfaces(), pa.binary()),
                "opens_word": np.array(
                    [piece.startswith(SPACE_MARKER) for piece in model.pieces]
                ),
                "prefix": model.add_dummy_prefix,
                "splits_at_words": model.splits_at_words,
                "threads": threads,
            }
        )

    def encode(self, text: Column) -> Column:
        """Encode text as a struct of token `ids`, `parity` and `round_trip`. Null or empty text has no tokens.

        `parity` is true if `sentencepiece` produces the same ids for every word of the normalized text. `round_trip`
        is true if the ids decode to the input, which fails if it has a literal ▁ or normalization changes it.
        """
        return self._in_tasks(
            _CachingEncoder.encode,
            "ids array<int>, parity boolean, round_trip boolean",
            text,
        )

    def count(self, text: Column) -> Column:
        """Return the token count, which is 0 for null or empty text."""
        return self._in_tasks(_CachingEncoder.count, "long", text)

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text, replacing invalid UTF-8 with U+FFFD.

        A null array decodes to an empty string. An array with a null or out-of-vocabulary id decodes to null.
        """
        return make_valid_utf8(
            self._in_tasks(
                _CachingEncoder.decode, "binary", ids.cast("array<int>")
            ).cast("string")
        )

    def _in_tasks(
        self,
        method: Callable[[_CachingEncoder, pa.Array], pa.Array],
        result_type: str,
        column: Column,
    ) -> Column:
        model_broadcast = self._parts

        def sentencepiece(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _CachingEncoder(model_broadcast.value)
            for batch in batches:
                yield method(encoder, batch)
                pa.default_memory_pool().release_unused()

        return arrow_udf(sentencepiece, result_type)(column)


class _CachingEncoder:
    """A per-task copy of the model with a size-bounded cache of encoded words."""

    def __init__(self, parts: dict) -> None:
        self.parts = parts
        os.environ["RAYON_NUM_THREADS"] = str(parts["threads"])
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )
        self.differs = np.zeros(0, bool)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.parts["tokenizer_json"])

    @cached_property
    def original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.parts["proto"])

    def encode(self, batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                self._encode(batch[rows].fill_null(""))
                for rows in iter_chunk_slices(batch, _CHUNK_BYTES)
            ]
        )

    def count(self, batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                self._count(batch[rows].fill_null(""))
                for rows in iter_chunk_slices(batch, _CHUNK_BYTES)
            ]
        )

    def _encode(self, chunk: pa.Array) -> pa.Array:
        cache_indices, offsets = self._look_up(chunk)
        self._verify_new_words()
        ids_by_word = self.ids.take(cache_indices)
        ids = to_list_array(ids_by_word.values, ids_by_word.offsets.to_numpy()[offsets])
        parity = segment_sums(self.differs[cache_indices], offsets, np.int64) == 0
        round_trip = pc.equal(self.decode(ids), chunk.cast(pa.binary()))
        return pa.StructArray.from_arrays(
            [ids, pa.array(parity), round_trip], ["ids", "parity", "round_trip"]
        )

    def _count(self, chunk: pa.Array) -> pa.Array:
        cache_indices, offsets = self._look_up(chunk)
        return pa.array(
            segment_sums(
                self.ids.value_lengths().to_numpy()[cache_indices], offsets, np.int64
            )
        )

    def _split(self, chunk: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize and split texts. Return the words, with leading spaces kept, and each text's offset into them."""
        if normalizer := self.parts["normalizer"]:
            chunk = pa.array(
                map(normalizer.normalize_str, chunk.to_pylist()), pa.string()
            )
        data, offsets = flatten_bytes(pc.replace_substring(chunk, SPACE_MARKER, " "))
        if self.parts["prefix"]:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], 0x20)
            offsets = offsets + lengths_to_offsets(non_empty)
        boundaries = np.zeros(len(data) + 1, bool)
        if self.parts["splits_at_words"]:
            boundaries[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _look_up(self, chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode uncached words. Return the cache index of every word and each text's offset into those indices."""
        if self.words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        words, offsets = self._split(chunk)
        num_cached = len(self.words)
        dict_array = pa.concat_arrays([self.words, words]).dictionary_encode()
        self.words = dict_array.dictionary
        encoded = (
            self.tokenizer.encode_batch_fast(new_words, add_special_tokens=False)
            for _, new_words in self._blocks(num_cached)
        )
        self.ids = pa.concat_arrays(
            [
                self.ids,
                *(pa.array([e.ids for e in block], self.ids.type) for block in encoded),
            ]
        )
        return dict_array.indices.to_numpy()[num_cached:], offsets

    def _verify_new_words(self) -> None:
        mismatches = [self.differs]
        for rows, words in self._blocks(len(self.differs)):
            expected = self.original.encode(words, num_threads=1)
            if self.ids[rows].equals(pa.array(expected, self.ids.type)):
                mismatches.append(np.zeros(len(words), bool))
            else:
                mismatches.append(
                    np.array(
                        [
                            actual != reference
                            for actual, reference in zip(
                                self.ids[rows].to_pylist(), expected
                            )
                        ]
                    )
                )
        self.differs = np.concatenate(mismatches)

    def _blocks(self, first: int) -> Iterator[tuple[slice, list[str]]]:
        for start in range(first, len(self.words), _ENCODE_BATCH_SIZE):
            rows = slice(start, start + _ENCODE_BATCH_SIZE)
            yield rows, self.words[rows].view(pa.string()).to_numpy(
                zero_copy_only=False
            ).tolist()

    def decode(self, batch: pa.Array) -> pa.Array:
        surfaces = self.parts["surfaces"]
        ids = batch.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(batch.value_lengths().fill_null(0))
        is_invalid = (ids < 0) | (ids >= len(surfaces))
        ids = np.where(is_invalid, 0, ids)
        data, token_offsets = flatten_bytes(surfaces.take(ids))
        text_offsets = token_offsets[offsets]
        if self.parts["prefix"]:
            has_prefix = np.diff(text_offsets) > 0
            first_tokens = (
                np.searchsorted(token_offsets, text_offsets[:-1][has_prefix], "right")
                - 1
            )
            has_prefix[has_prefix] = self.parts["opens_word"][ids[first_tokens]]
            data = np.delete(data, text_offsets[:-1][has_prefix])
            text_offsets = text_offsets - lengths_to_offsets(has_prefix)
        return pc.if_else(
            segment_sums(is_invalid, offsets, np.int64) > 0,
            None,
            to_binary_array(data, text_offsets),
        )


def encode_documents(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Return `doc_id`, `ids`, `n_tokens`, `parity` and `round_trip` per row. Duplicate rows and null ids are kept.

    Texts are encoded whole, so a task needs memory of some tens of times the size of a text.
    """
    encoded = texts(docs).select("doc_id", codec.encode(col("text")).alias("encoded"))
    return encoded.selectExpr(
        "doc_id", "bigint(size(encoded.ids)) AS n_tokens", "encoded.*"
    )
