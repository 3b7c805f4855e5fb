"""PCA whitening of embeddings: centre them, project onto the principal components and scale to unit variance.

The components are computed directly from the centred rows (see `lanczos`). The covariance matrix is never formed, as
that would square the rounding error of the low-variance components. The vectors are checkpointed once to shared
storage as dense blocks. Each Lanczos iteration is then a single shuffle-free pass over those blocks, in which every
task multiplies by its local matrix and its transpose and returns one vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, length

from oddslake.llm.batches import to_list_array
from oddslake.llm.corpus import checkpoint_rows
from oddslake.llm.lanczos import leading_singular_vectors
from oddslake.llm.vectors import (
    as_doubles,
    to_padded_matrix,
    is_finite_vector,
    filter_finite_vectors,
)

# Capping the tasks per core bounds the data collected to the driver. The minimum task size amortizes the task startup
# overhead, which is paid on every iteration.
_TASKS_PER_CORE = 4
_MIN_TASK_BYTES = 16 << 20
_TILE_ENTRIES = 1 << 16
_BLOCK_SCHEMA = "rows int, width int, entry_type string, origin binary, entries binary"


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on `count` vectors whose element-wise sum is `sums`.

    Attributes:
        remainder: The true mean minus `sums / count` as a double. This correction matters for data far from the origin.
        components: Unit eigenvectors of the covariance as rows, by descending variance. The largest entry is positive.
        deviations: The population standard deviation along each component (divisor `count`).
        total_variance: The sum of the variances of all dimensions.
    """

    count: int
    sums: np.ndarray
    remainder: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.deviations**2 / self.total_variance

    def whitened(self, vector: Column) -> Column:
        """Return the whitened coordinates of a non-null, finite vector, one per component."""

        @arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            centred = (
                to_padded_matrix(vectors, len(self.sums))
                - self.sums / self.count
                - self.remainder
            )
            coordinates = centred @ self.components.T / self.deviations
            return to_list_array(
                coordinates.ravel(), np.arange(len(vectors) + 1) * len(self.deviations)
            )

        return project(vector)


def fit(
    embeddings: DataFrame, components: int = 32, tolerance: float | None = None
) -> WhiteningModel:
    """Compute the top principal components of the `embedding` column to double precision.

    Vectors that are null or contain a null or non-finite entry are skipped. Rows are not deduplicated, and shorter
    vectors are zero-padded. Zero-variance directions cannot be scaled, so rank-deficient input yields fewer
    `components` and an empty table yields none. Components with equal variance form an arbitrary orthonormal basis.

    This takes one pass per dimension. For high-dimensional vectors, set `tolerance` to stop early once the requested
    components have converged, at the risk of missing one whose variance exactly equals another's.
    """
    if components < 1:
        raise ValueError("At least one component is needed.")
    blocks = checkpoint_rows(
        _to_matrix_blocks(embeddings, "embedding").withColumn(
            "bytes", length("entries")
        ),
        compression="none",
    )
    totals = blocks.selectExpr("sum(rows)", "max(width)", "sum(bytes)").first()
    count, width, total_bytes = (total or 0 for total in totals)
    blocks = blocks.drop("bytes").coalesce(1 + total_bytes // _MIN_TASK_BYTES)

    sums = _sum_over_blocks(blocks, np.zeros(width), lambda rows: rows.sum(axis=0))
    mean = sums / count
    moments = _sum_over_blocks(
        blocks,
        mean,
        lambda centred: np.append(centred.sum(axis=0), np.square(centred).sum()),
    )
    mean_correction = moments[:-1] / count
    sum_of_squares = max(moments[-1] - count * mean_correction @ mean_correction, 0.0)

    def gram_matvec(vector: np.ndarray) -> tuple[float, np.ndarray]:
        def partial_matvec(centred: np.ndarray) -> np.ndarray:
            projected = centred @ vector - mean_correction @ vector
            return np.append(
                projected @ centred - projected.sum() * mean_correction,
                projected @ projected,
            )

        total = _sum_over_blocks(blocks, mean, partial_matvec)
        return np.sqrt(total[-1]), total[:-1]

    singular_values, axes = leading_singular_vectors(
        gram_matvec, width, np.sqrt(sum_of_squares), components, tolerance
    )
    for axis in axes:
        axis *= np.sign(axis[np.abs(axis).argmax()])
    return WhiteningModel(
        count,
        sums,
        mean_correction,
        axes,
        singular_values / np.sqrt(count),
        sum_of_squares / max(count, 1),
    )


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Keep the rows with a non-null, finite `embedding` and add a `whitened` array column.

    An existing `whitened` column is replaced. Other columns, duplicate rows and null ids are preserved.
    """
    return embeddings.filter(is_finite_vector()).withColumn(
        "whitened", model.whitened(as_doubles())
    )


def compute_whitening_error(whitened: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the `whitened` covariance and the identity, or 0 if empty.

    This validates the fit on the training rows, and measures drift on any other rows.
    """
    width = len(model.deviations)

    def compute_moments(rows: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([rows, np.ones(len(rows))])
        return (augmented.T @ augmented).ravel()

    sums = _sum_over_blocks(
        _to_matrix_blocks(whitened, "whitened"), np.zeros(width), compute_moments
    ).reshape(width + 1, width + 1)
    if not sums[-1, -1]:
        return 0.0
    means = sums / sums[-1, -1]
    covariance = means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
    return float(np.abs(covariance - np.eye(width)).max(initial=0))


def _to_matrix_blocks(df: DataFrame, column_name: str) -> DataFrame:
    """Pack the finite vectors of each Arrow batch into one matrix, storing `entries` as offsets from `origin`."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vectors in filter(
            len, (filter_finite_vectors(batch[0]) for batch in batches)
        ):
            origin, entries = _downcast_with_offset(to_padded_matrix(vectors))
            values = (
                *np.int32([entries.shape]).T,
                [entries.dtype.str],
                [origin.tobytes()],
                [entries.tobytes()],
            )
            yield pa.record_batch(
                list(values), ["rows", "width", "entry_type", "origin", "entries"]
            )

    return df.select(as_doubles(column_name)).mapInArrow(pack, _BLOCK_SCHEMA)


def _downcast_with_offset(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an origin and the rows minus that origin, downcast to the narrowest lossless dtype.

    Every pass reads all blocks, so this speeds up fitting on quantized vectors, which need one or two bytes per entry.
    """
    column_min = matrix.min(axis=0)
    zero = np.zeros(matrix.shape[1])
    with np.errstate(over="ignore", invalid="ignore"):
        for origin, dtype in (
            (column_min, np.uint8),
            (column_min, np.uint16),
            (zero, np.float32),
        ):
            entries = (matrix - origin).astype(dtype)
            if np.array_equal(entries, matrix - origin) and np.array_equal(
                entries + origin, matrix
            ):
                return origin, entries
    return zero, matrix


def _iter_centred_tiles(
    batches: Iterable[pa.RecordBatch], centre: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the blocks' rows minus `centre`, in tiles small enough to fit in the CPU cache."""
    tile = np.empty((1 + _TILE_ENTRIES // max(len(centre), 1), len(centre)))
    for batch in batches:
        for num_rows, width, dtype, origin, entries in zip(*batch.columns):
            block_width = width.as_py()
            block = np.frombuffer(entries.as_buffer(), dtype.as_py()).reshape(
                num_rows.as_py(), block_width
            )
            shift = (
                np.pad(
                    np.frombuffer(origin.as_buffer()), (0, len(centre) - block_width)
                )
                - centre
            )
            for start in range(0, len(block), len(tile)):
                rows = tile[: len(block) - start]
                rows[:, :block_width], rows[:, block_width:] = (
                    block[start : start + len(tile)],
                    0,
                )
                rows += shift
                yield rows


def _sum_over_blocks(
    blocks: DataFrame, centre: np.ndarray, tile_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `tile_fn` to each tile of rows minus `centre`, and sum the resulting vectors across all blocks."""
    zero_value = tile_fn(np.zeros((0, len(centre))))

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(tile_fn, _iter_centred_tiles(batches, centre)), zero_value)
        yield pa.record_batch({"total": [total.tobytes()]})

    coalesced = blocks.coalesce(
        _TASKS_PER_CORE * blocks.sparkSession.sparkContext.defaultParallelism
    )
    return sum(
        (
            np.frombuffer(row.total)
            for row in coalesced.mapInArrow(sum_partition, "total binary").collect()
        ),
        zero_value,
    )
