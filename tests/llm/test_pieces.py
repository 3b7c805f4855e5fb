"""Test the rebuilt tokenizer against `sentencepiece` on full texts, and token count statistics against a sort-based reference."""

from __future__ import annotations

import math
import random
import struct
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from oddslake.llm import piece_model, pieces, token_counts
from oddslake.llm.piece_model import PieceModel
from oddslake.llm.pieces import PieceCodec, encode_documents
from oddslake.llm.queries import sentencepiece_tokens, token_length_histogram
from tests.llm.made_up import (
    needs_tokenizer,
    random_text,
    sample_rows,
    table,
    with_edge_case_rows,
)
from tests.support.results import assert_same_rows, rows, sample_folder

pytestmark = needs_tokenizer

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    " " * 19,
    "\n",
    "\t",
    "\0",
    "the",
    "ka",
    "lo",
    "Über",
    "2024",
]
TEXT_FRAGMENTS += ["😀", "𓀀", "漢字", "ﬁ", "<s>", "<0x41>", "▁"]
TEXTS = [
    "".join(random.Random(n).choices(TEXT_FRAGMENTS, k=n % 25)) for n in range(400)
]
DOCS = with_edge_case_rows(
    [*enumerate(TEXTS), (800, random_text(1, 40_000)), (801, "a" * 50_000)]
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def original(model):
    return SentencePieceProcessor(model_proto=model.proto)


@pytest.fixture(scope="module")
def codec(spark, model):
    return PieceCodec(spark, model)


def field(field_number, payload):
    """Encode a length-delimited protobuf field."""
    size, length_prefix = len(payload), b""
    while size >= 0x80:
        size, length_prefix = size >> 7, length_prefix + bytes([size & 0x7F | 0x80])
    return bytes([field_number << 3 | 2]) + length_prefix + bytes([size]) + payload


def unigram_model(byte_fallback):
    """Build a small unigram model with random scores that normalizes Unicode and removes extra whitespace."""
    rng = random.Random(1)
    vocab = [
        ("<unk>", 0, piece_model.UNKNOWN),
        ("<s>", 0, piece_model.CONTROL),
        ("2024", 0, piece_model.USER_DEFINED),
    ]
    vocab += [
        (f"<0x{byte:02X}>", 0, piece_model.BYTE) for byte in range(256 * byte_fallback)
    ]
    normal_pieces = [
        *"▁thekalosfi<>0x41",
        "▁the",
        "th",
        "he",
        "▁k",
        "ka",
        "alo",
        "lo",
        "kalo",
        "fi",
    ]
    vocab += [
        (piece, -rng.uniform(2, 9), piece_model.NORMAL) for piece in normal_pieces
    ]
    proto = b"".join(
        field(
            1,
            field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )
        for piece, score, piece_type in vocab
    )
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    trainer_spec = b"\x18\x01\x98\x02" + bytes([byte_fallback])
    return PieceModel.parse(
        proto
        + field(2, trainer_spec)
        + field(3, normalizer.serialized_normalizer_spec())
    )


def test_token_ids_match_sentencepiece_and_round_trip(
    spark, codec, original, monkeypatch
):
    monkeypatch.setattr(pieces, "_CHUNK_BYTES", 500)
    monkeypatch.setattr(pieces, "_REMEMBERED_BYTES", 2000)
    encoded = [
        (doc_id, text or "", original.encode(text or "")) for doc_id, text in DOCS
    ]
    expected = [
        (doc_id, len(ids), ids, True, "▁" not in text) for doc_id, text, ids in encoded
    ]
    assert_same_rows(encode_documents(table(spark, DOCS), codec), expected)
    assert rows(encode_documents(table(spark, []), codec)) == []


def test_standalone_tokenizer_matches_sentencepiece(model, original):
    tokenizer = model.tokenizer()
    expected_ids = original.encode(TEXTS)
    assert [encoding.ids for encoding in tokenizer.encode_batch(TEXTS)] == expected_ids
    assert tokenizer.decode_batch(expected_ids) == [
        original.decode(ids) for ids in expected_ids
    ]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_model_with_normalizer_matches_sentencepiece(spark, byte_fallback):
    model = unigram_model(byte_fallback)
    expected = [
        (tuple(ids), True)
        for ids in SentencePieceProcessor(model_proto=model.proto).encode(TEXTS)
    ]
    encoded_df = encode_documents(
        table(spark, list(enumerate(TEXTS))), PieceCodec(spark, model)
    )
    assert rows(encoded_df, "ids", "parity") == expected


def test_parity_check_flags_mismatch_with_sentencepiece(spark, model, monkeypatch):
    monkeypatch.setattr(PieceModel, "_bpe", PieceModel._unigram)
    docs_df = table(spark, [(1, "a"), (2, random_text(1, 200))]).coalesce(1)
    assert rows(encode_documents(docs_df, PieceCodec(spark, model)), "parity") == [
        (True,),
        (False,),
    ]


def test_decode_handles_control_unknown_and_invalid_ids(spark, codec, original):
    valid_ids = [
        [],
        [1, 2],
        [1, *original.encode(" two words"), 2],
        [0, 272],
        [3 + 0x20, 272],
        [3 + 0xC3],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in (*valid_ids, None, [5, None], [32_000], [-1])],
        "ids array<int>",
    )
    decoded_df = ids_df.coalesce(1).select(codec.decode(col("ids")).alias("text"))
    assert [text for (text,) in rows(decoded_df)] == [
        *map(original.decode, valid_ids),
        "",
        None,
        None,
        None,
    ]


def test_token_queries_on_sample_documents(spark, original):
    ids_by_doc = {
        doc_id: original.encode(text)
        for doc_id, text in sample_rows("sf0.001", "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, len(ids), ids, True, True) for doc_id, ids in ids_by_doc.items()
    ]
    assert_same_rows(sentencepiece_tokens(spark, sample_folder("sf0.001")), expected)
    lengths = list(map(len, ids_by_doc.values()))
    expected = [
        (length, count, *expected_length_stats(lengths, length))
        for length, count in Counter(lengths).items()
    ]
    assert_same_rows(token_length_histogram(spark, sample_folder("sf0.001")), expected)


def expected_length_stats(lengths, limit):
    truncated_docs = sum(length > limit for length in lengths)
    retained_tokens = sum(min(length, limit) for length in lengths)
    return (
        truncated_docs,
        retained_tokens,
        (len(lengths) - truncated_docs) / len(lengths),
        len(lengths),
        sum(lengths),
    )


def test_histogram_gives_exact_truncation_stats_and_quantiles(spark, codec, original):
    lengths = sorted(len(original.encode(text or "")) for _, text in DOCS)
    histogram_df = token_counts.length_histogram(table(spark, DOCS), codec)
    limits = [0, 1, 17, 512, 2**16, 10**7]
    quantiles = ["0", "0.1", "0.5", "0.7", "0.999", "1"]
    assert_same_rows(
        token_counts.truncation_stats_at_limits(histogram_df, limits),
        [(n, *expected_length_stats(lengths, n)) for n in limits],
    )
    expected = [
        (float(q), lengths[max(math.ceil(Fraction(q) * len(lengths)) - 1, 0)])
        for q in quantiles
    ]
    assert_same_rows(
        token_counts.length_quantiles(histogram_df, list(map(float, quantiles))),
        expected,
    )


def test_empty_corpus_has_no_lengths_and_zero_totals(spark, codec):
    histogram_df = token_counts.length_histogram(table(spark, []), codec)
    assert (
        rows(token_counts.compute_truncation_stats(histogram_df))
        == rows(token_counts.length_quantiles(histogram_df, [0.5]))
        == []
    )
    assert rows(token_counts.truncation_stats_at_limits(histogram_df, [8])) == [
        (8, 0, 0, None, 0, 0)
    ]


def test_missing_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        PieceModel.load()
