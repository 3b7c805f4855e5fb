"""Extract the main text of web pages by diffing each page against the page with the nearest URL.

Adjacent pages on a host share a template, so the lines they have in common are treated as boilerplate.

1. Each page is split into lines once (see `markup`), and the lines are checkpointed to shared storage. Later steps
   use only the line hashes and sizes, called the page's *outline*. Outlines are deduplicated per host.
2. Outlines are sorted by host and path and assigned a global index. Window functions over small slices of that order
   find each outline's neighbours, which avoids skew when one host dominates the crawl.
3. Each outline is aligned with its nearest neighbour by longest common subsequence, and shared lines are removed.

Diffing alone misses ads that vary between pages, and would remove a paragraph quoted by both articles. Markup that
identifies such sections or marks the article therefore takes precedence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, xxhash64

from oddslake.llm.addresses import extract_host, extract_path
from oddslake.llm.alignment import lcs_mask
from oddslake.llm.corpus import checkpoint_rows, sanitize_text
from oddslake.llm.markup import extract_lines
from oddslake.operators.keyed import join_lookup, summarize

_SLICE_PAGES = 32
_LINE_TYPE = pa.struct(
    {"text": pa.string(), "is_prose": pa.bool_(), "bond": pa.int32()}
)
# If no article is marked, use the innermost element containing at least this fraction of the non-template text.
_MIN_ARTICLE_FRACTION = 0.8


def extract_main_text(
    pages: DataFrame, reach: int = 2, use_markup: bool = True
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` of each row's full `html`, with one line per block or line break.

    Each page is diffed against one of the `reach` distinct pages before and after it on the same host. Duplicates and
    near-duplicates are skipped so that copies of an article do not cancel each other out. If `use_markup` is false,
    only diffing removes visible text.

    Null or empty pages yield empty text. A page that is the only one on its host, or has a null URL and therefore no
    host, has no neighbour and is extracted from its markup alone. Duplicate rows and null ids are preserved. Pages with
    the same URL are ordered by a hash of their lines, so results do not depend on row order. Other columns are
    ignored. Processing a page takes tens of times its size in task memory.
    """
    if reach < 1:
        raise ValueError("reach must be at least 1.")
    parsed_pages = checkpoint_rows(_with_lines(pages, use_markup), compression="zstd")
    outlines = summarize(
        parsed_pages, ["host", "digest"], page="min((path, outline))"
    ).select("host", "digest", "page.*")
    line_masks = _with_neighbours(_with_global_index(outlines), reach).mapInArrow(
        _remove_boilerplate, "host string, digest long, kept array<boolean>"
    )
    joined = join_lookup(
        parsed_pages, checkpoint_rows(line_masks), ["host", "digest"], "left"
    )
    text_expr = r"array_join(filter(texts, (line, i) -> kept[i] IS NOT FALSE), '\n')"
    return joined.selectExpr("page_id", "url", f"{text_expr} AS text")


def _with_lines(pages: DataFrame, use_markup: bool) -> DataFrame:
    """Parse each page into its `host`, `path`, line `texts`, `outline` and a `digest` of the outline."""

    @arrow_udf("array<struct<text: string, is_prose: boolean, bond: int>>")
    def split_into_lines(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_lines(html.as_py(), use_markup) for html in batch],
            pa.list_(_LINE_TYPE),
        )

    lines = split_into_lines(sanitize_text("html")).alias("lines")
    parsed = pages.select(
        "page_id",
        "url",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        lines,
    )
    line_struct = "(xxhash64(line.text) AS hash, length(line.text) AS size, line.is_prose AS is_prose, line.bond AS bond)"
    line_exprs = (
        "lines.text AS texts",
        f"transform(lines, line -> {line_struct}) AS outline",
    )
    return parsed.selectExpr("* EXCEPT (lines)", *line_exprs).withColumn(
        "digest", xxhash64("outline")
    )


def _with_global_index(outlines: DataFrame) -> DataFrame:
    """Add `place`, each outline's global index in URL order: its index in a sorted partition plus that partition's offset."""
    ordered = checkpoint_rows(outlines).orderBy("host", "path", "digest")
    partitioned = checkpoint_rows(
        ordered.selectExpr(
            "*",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS row_id",
        )
    )
    partition_sizes = summarize(
        partitioned, ["part"], size="count(*)", last_row_id="max(row_id)"
    )
    offsets = partition_sizes.selectExpr(
        "part", "sum(size) OVER (ORDER BY part) - last_row_id AS offset"
    )
    return partitioned.join(broadcast(offsets), "part").selectExpr(
        *outlines.columns, "row_id + offset AS place"
    )


def _with_neighbours(outlines: DataFrame, reach: int) -> DataFrame:
    """Add `neighbours`, the nearby outlines on the same host that share at least one line.

    Outlines near a slice boundary are replicated to the adjacent slices. The partition count is explicit because
    aligning an outline costs far more than shuffling it, which AQE partition coalescing does not account for.
    """
    num_partitions = int(outlines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_neighbour = "other.place != place AND host != '' AND arrays_overlap(other.hashes, outline.hash)"
    slice_ids = f"sequence((place - {reach}) DIV {_SLICE_PAGES}, (place + {reach}) DIV {_SLICE_PAGES})"
    window_spec = f"PARTITION BY slice, host ORDER BY place ROWS BETWEEN {reach} PRECEDING AND {reach} FOLLOWING"
    nearby_expr = f"collect_list((place AS place, path AS path, outline.hash AS hashes)) OVER ({window_spec})"
    return (
        outlines.selectExpr("*", f"explode({slice_ids}) AS slice")
        .repartition(num_partitions, "slice")
        .selectExpr("*", f"{nearby_expr} AS nearby")
        .filter(f"slice = place DIV {_SLICE_PAGES} AND size(outline) > 0")
        .selectExpr(
            *outlines.columns, f"filter(nearby, other -> {is_neighbour}) AS neighbours"
        )
    )


def _remove_boilerplate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a `kept` line mask for each outline that has at least one boilerplate line."""
    for batch in batches:
        line_masks = [_content_line_mask(page) for page in batch.to_pylist()]
        changed_rows = [row for row, mask in enumerate(line_masks) if not mask.all()]
        changed_masks = pa.array(
            [line_masks[row] for row in changed_rows], pa.list_(pa.bool_())
        )
        yield batch.select(["host", "digest"]).take(
            pa.array(changed_rows, pa.int64())
        ).append_column("kept", changed_masks)


def _content_line_mask(page: dict) -> np.ndarray:
    hashes, sizes, is_prose, ancestor_depths = map(
        np.array, zip(*(line.values() for line in page["outline"]))
    )
    is_content = is_prose | ~_template_line_mask(
        hashes, sizes, is_prose, _rank_neighbours(page)
    )
    return (
        is_content
        if is_prose.any()
        else is_content & _article_line_mask(sizes * is_content, ancestor_depths)
    )


def _rank_neighbours(page: dict) -> list[np.ndarray]:
    """Return the neighbours' line hashes, ordered by longest common path prefix, then by distance in URL order."""

    def sort_key(neighbour: dict) -> tuple[int, int]:
        return -len(commonprefix([page["path"], neighbour["path"]])), abs(
            neighbour["place"] - page["place"]
        )

    return [
        np.array(neighbour["hashes"], np.int64)
        for neighbour in sorted(page["neighbours"], key=sort_key)
    ]


def _template_line_mask(
    hashes: np.ndarray,
    sizes: np.ndarray,
    is_prose: np.ndarray,
    neighbours: list[np.ndarray],
) -> np.ndarray:
    """Return a mask of the lines shared with the nearest neighbour that overlaps the page without duplicating it.

    A neighbour that shares the page's longest line is a possible duplicate. It is always skipped if that line is marked
    as prose or if it shares every line. Otherwise it is used as a fallback, since a boilerplate notice can be longer
    than a short article.
    """
    longest_idx = sizes.argmax()
    fallback = np.zeros(len(hashes), bool)
    for neighbour in neighbours:
        is_shared = lcs_mask(hashes, neighbour)
        if is_shared.any() and not is_shared[longest_idx]:
            return is_shared
        if not (fallback.any() or is_prose[longest_idx] or is_shared.all()):
            fallback = is_shared
    return fallback


def _article_line_mask(sizes: np.ndarray, ancestor_depths: np.ndarray) -> np.ndarray:
    """Return a mask of the lines in the innermost multi-line element that holds at least `_MIN_ARTICLE_FRACTION` of `sizes`."""
    start, end = 0, len(sizes)
    prefix_sums = np.concatenate([[0], np.cumsum(sizes)])
    while end - start > 2:
        inner_depths = ancestor_depths[start + 1 : end]
        child_bounds = np.concatenate(
            [
                [start],
                start + 1 + np.flatnonzero(inner_depths == inner_depths.min()),
                [end],
            ]
        )
        largest_idx = np.diff(prefix_sums[child_bounds]).argmax()
        child_start, child_end = child_bounds[largest_idx : largest_idx + 2]
        if (
            child_end - child_start < 2
            or prefix_sums[child_end] - prefix_sums[child_start]
            < _MIN_ARTICLE_FRACTION * prefix_sums[-1]
        ):
            break
        start, end = child_start, child_end
    return (start <= np.arange(len(sizes))) & (np.arange(len(sizes)) < end)
