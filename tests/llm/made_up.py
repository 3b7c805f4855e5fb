"""Builders for small test corpora. All generated text is synthetic."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.results import sample_folder

# Names that collide with the operators' internal columns, and names that need quoting in SQL.
CLASHING_COLUMNS = (
    "key",
    "row",
    "words",
    "body",
    "fingerprint",
    "score",
    "spans",
    "trained",
    "start",
    "ids",
    "a.b`c",
)
CLASHING_COLUMNS += (
    "vector",
    "planes",
    "tile",
    "rank",
    "rows",
    "host",
    "path",
    "lines",
    "digest",
    "kept",
)

needs_tokenizer = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no model folder"
)


def sample_rows(dataset: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{sample_folder(dataset)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def random_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ré vo zu pi da ho"
) -> str:
    """Generate random pseudo-words, varied enough that different seeds share no word sequence."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def with_edge_case_rows(rows: list[tuple]) -> list[tuple]:
    """Add null, empty and blank texts, a duplicate row, an id with two texts, and null ids."""
    duplicate_row = (903, random_text(903, 60))
    return [
        *rows,
        *[(900, None), (901, ""), (902, " \t\n"), duplicate_row, duplicate_row],
        *[
            (904, random_text(904, 50)),
            (904, random_text(905, 50)),
            (None, random_text(906, 50)),
            (None, random_text(907, 50)),
            (None, None),
        ],
    ]


def table(spark, rows, columns=(("doc_id", pa.int64()), ("text", pa.string()))):
    """Create a DataFrame from the rows, adding every column in `CLASHING_COLUMNS`."""
    arrays = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(columns)
    }
    clashing_arrays = dict.fromkeys(
        CLASHING_COLUMNS, pa.array([7] * len(rows), pa.int32())
    )
    return spark.createDataFrame(pa.table(arrays | clashing_arrays))


def embeddings(spark, rows):
    """Create a DataFrame from `(vec_id, embedding, label)` rows."""
    return table(
        spark,
        rows,
        (
            ("vec_id", pa.int64()),
            ("embedding", pa.list_(pa.float64())),
            ("label", pa.int32()),
        ),
    )


def pages(spark, rows):
    """Create a DataFrame from `(page_id, url, html)` rows."""
    return table(
        spark,
        rows,
        (("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())),
    )
