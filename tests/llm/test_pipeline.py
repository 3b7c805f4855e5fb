"""Test the corpus pipeline on a synthetic corpus with one test case per stage."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from oddslake.llm.corpus import checkpoint_rows
from oddslake.llm.piece_model import PieceModel
from tests.llm.made_up import (
    CLASHING_COLUMNS,
    needs_tokenizer,
    random_text,
    with_edge_case_rows,
)
from tests.support.results import assert_same_rows

pytestmark = needs_tokenizer

BENCHMARK_ITEM = random_text(7000, 30)
CLEAN_DOCS = [(n, random_text(n, 40)) for n in range(100)]
TOXIC_DOCS = [(n, random_text(n, 40) + " snarfwit") for n in range(100, 140)]
DUPLICATE_DOCS = [(200, CLEAN_DOCS[0][1].replace("ka", "KA")), (201, CLEAN_DOCS[1][1])]
CONTAMINATED_DOCS = [(300, f"{random_text(300, 50)} {BENCHMARK_ITEM}")]
PRIVATE = (400, f"{random_text(400, 20)} jo@mail.example")
REDACTED = (400, f"{random_text(400, 20)} [EMAIL]")
EDGE_CASE_DOCS = with_edge_case_rows([])
RETAINED_EDGE_CASE_DOCS = [
    row
    for row in dict.fromkeys(EDGE_CASE_DOCS)
    if row[0] == 900 or (row[1] or "").strip()
]


def write_folder(data_dir, docs):
    ids = pa.array([row[0] for row in docs], pa.int64())
    texts = pa.array([row[1] for row in docs], pa.string())
    null_columns = dict.fromkeys(
        ("lang", "source", *CLASHING_COLUMNS), pa.nulls(len(docs), pa.string())
    )
    lengths = pa.array([text and len(text) or 0 for _, text in docs], pa.int64())
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, **null_columns, "n_chars": lengths}),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": range(130), "toxic": [0] * 100 + [1] * 30}),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    data_dir = write_folder(
        tmp_path,
        [
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            *DUPLICATE_DOCS,
            *CONTAMINATED_DOCS,
            PRIVATE,
            *EDGE_CASE_DOCS,
        ],
    )
    expected_by_stage = [
        [*CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS, PRIVATE, *EDGE_CASE_DOCS],
        [*CLEAN_DOCS, *CONTAMINATED_DOCS, PRIVATE, *RETAINED_EDGE_CASE_DOCS],
        [*CLEAN_DOCS, PRIVATE, *RETAINED_EDGE_CASE_DOCS],
        [*CLEAN_DOCS, REDACTED, *RETAINED_EDGE_CASE_DOCS],
    ]
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = checkpoint_rows(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert_same_rows(
            docs_df.select("doc_id", "text", "n_chars"),
            [(*row, len(row[1] or "")) for row in expected],
        )
    reference_tokenizer = SentencePieceProcessor(model_proto=PieceModel.load().proto)
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).select(
        "doc_id", "ids", "round_trip"
    )
    assert_same_rows(
        encoded_df,
        [
            (doc_id, reference_tokenizer.encode(text or ""), True)
            for doc_id, text in expected_by_stage[-1]
        ],
    )


@pytest.mark.parametrize(
    ("docs", "kept"),
    [([], []), ([*CLEAN_DOCS[:2], *DUPLICATE_DOCS, *CONTAMINATED_DOCS], [(0,), (1,)])],
)
def test_pipeline_end_to_end(spark, tmp_path, docs, kept):
    assert_same_rows(
        corpus_pipeline.run(spark, write_folder(tmp_path, docs)).select("doc_id"), kept
    )


def test_handles_minimal_schema_and_very_long_document(spark, tmp_path):
    long_text = random_text(1000, 150_000)
    data_dir = write_folder(
        tmp_path, [*CLEAN_DOCS, *TOXIC_DOCS, (1000, f"{long_text} jo@mail.example")]
    )
    pq.write_table(
        pq.read_table(tmp_path / "documents.parquet").select([0, 1]),
        tmp_path / "documents.parquet",
    )
    ids_by_doc = dict(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "ids").collect()
    )
    reference_tokenizer = SentencePieceProcessor(model_proto=PieceModel.load().proto)
    assert (
        len(ids_by_doc) == len(CLEAN_DOCS) + 1
        and reference_tokenizer.decode(ids_by_doc[1000]) == f"{long_text} [EMAIL]"
    )
