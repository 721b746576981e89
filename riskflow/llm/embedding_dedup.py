"""Near-duplicate detection on embeddings using an inverted multi-index.

Each vector is indexed in its nearest cell of a product grid (its home cell) and probes as many nearby cells as the
target recall requires. Vectors that probe a cell are verified against those indexed in it by exact cosine similarity.

Cells are partitioned into contiguous ranges called strips, and large strips are split into tiles of bounded size.
Probing uses int8-quantized codes with a known quantization error, which prune nearly all pairs. Codes are small, so
their strips can be wide and each code is shuffled to only a few. Full vectors are shuffled only to strips where their
code has a candidate match. Each tile returns edge counts and a spanning forest rather than all matching pairs.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    exists,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    percentile,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from riskflow.checkpoints import checkpoint, checkpoint_with_metrics
from riskflow.frames import ensure_parallelism
from riskflow.llm.arrays import lengths_to_offsets, concat_ranges, sorted_unique
from riskflow.llm.components import connected_components
from riskflow.llm.multi_index import MultiIndex, blocks
from riskflow.llm.rows import bounded_sample, salted_join
from riskflow.operators.joins import Lookup

VECTORS_PER_CELL = 32
MAX_CODEBOOK_SIZE = 8192
CELLS_PER_STRIP = 64
TILE_VECTORS = 4096
# Number of int8 codes that fit in the memory of one float64 vector.
CODES_PER_VECTOR = 8
RECALL_QUERIES = 1000


def find_similar_vectors(
    embeddings: DataFrame,
    *,
    threshold: float = 0.9,
    target_recall: float = 0.98,
    sample_size: int = 50_000,
) -> DataFrame:
    """Match vectors with float64 cosine similarity of at least ``threshold`` and group them into connected components.

    Returns one row per input (``vec_id``, ``embedding``) row: ``vec_id``, ``n_links`` (matches with other rows),
    ``component_id`` (the smallest id in the component) and ``kept`` (whether the row has that id). There are no false
    positives. Recall is about ``target_recall`` for pairs at the threshold and higher for more similar pairs. Codebooks
    are fitted on at most ``sample_size`` vectors, but all vectors are indexed.

    Vectors that are null, empty or zero, contain a null or non-finite element, or have no id never match. Shorter
    vectors are zero-padded. Identical vectors always match, including duplicate rows, and are searched only once. Rows
    with the same id belong to the same component. Other columns are ignored. Empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < target_recall <= 1):
        raise ValueError("The threshold and the target recall must be in (0, 1].")
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    digest = concat_ws(":", xxhash64("embedding"), xxhash64(lit(1), "embedding"))
    # Give invalid vectors a per-id join key that matches nothing. A shared null key would cause skew.
    key = when(is_valid, digest).otherwise(concat_ws(":", "vec_id"))
    keyed_df = embeddings.select(
        col("vec_id").cast("long"),
        "embedding",
        is_valid.alias("usable"),
        key.alias("key"),
    )
    by_embedding = keyed_df.filter("usable").groupBy("key", "embedding")
    distinct_df = by_embedding.agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    vectors, metrics = checkpoint_with_metrics(
        distinct_df, count=F.count("*"), dimensions=F.max(size("embedding"))
    )

    edges = vectors.select(
        "key", "node", col("node").alias("other"), (col("copies") - 1).alias("links")
    )
    if metrics["count"] > 1:
        sample_table = (
            bounded_sample(vectors, metrics["count"], sample_size, "key")
            .select("embedding")
            .toArrow()
        )
        sample = deduplicate_sample(
            _to_unit_vectors(
                sample_table["embedding"].combine_chunks(), metrics["dimensions"]
            ),
            threshold,
        )
        index = MultiIndex.fit(
            sample,
            min(
                math.isqrt(metrics["count"] // VECTORS_PER_CELL) + 1, MAX_CODEBOOK_SIZE
            ),
        )
        num_probes = estimate_probe_count(
            vectors, index, sample, threshold, target_recall
        )
        candidates = checkpoint(
            _find_candidate_probes(vectors, index, num_probes, threshold)
        )
        edges = edges.union(
            checkpoint(_verify_candidates(candidates, index.dimensions, threshold))
        )

    link_counts = checkpoint(
        edges.groupBy("key").agg(
            F.min("node").alias("node"), F.sum("links").alias("links")
        )
    )
    row_count = embeddings.count()
    joined_df = salted_join(
        keyed_df.select("vec_id", "key"),
        row_count,
        link_counts,
        "key",
        salt_by="vec_id",
    )
    nodes = joined_df.withColumns(
        {"node": coalesce("node", "vec_id"), "n_links": zeroifnull("links")}
    )
    labelled_df = salted_join(
        nodes, row_count, connected_components(edges), "node", salt_by="vec_id"
    )
    result_df = labelled_df.select(
        "vec_id", "n_links", coalesce("component", "node").alias("component_id")
    )
    return result_df.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def deduplicate_sample(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Remove later near-duplicates of the first ``RECALL_QUERIES`` vectors from the sample.

    Any large duplicate cluster is likely to appear among those vectors. Left in the sample, it would concentrate many
    centroids in one region, and every vector would have to probe correspondingly more cells.
    """
    references = sample[:RECALL_QUERIES]
    indices = np.arange(len(sample))
    deduplicated = []
    for block in blocks(len(sample), len(references)):
        is_duplicate = (sample[block] @ references.T >= threshold) & (
            indices[block, None] > indices[: len(references)]
        )
        deduplicated.append(sample[block][~is_duplicate.any(axis=1)])
    return np.concatenate(deduplicated)


def estimate_probe_count(
    vectors: DataFrame,
    index: MultiIndex,
    sample: np.ndarray,
    threshold: float,
    recall: float,
) -> int:
    """Estimate how many cells to probe to reach ``recall`` on both observed and worst-case matches.

    Observed matches come from a blockwise brute-force search of the first ``RECALL_QUERIES`` sample vectors against all
    vectors. Worst-case matches are synthetic neighbours exactly at the threshold, in a random direction from each query.
    """
    queries = sample[:RECALL_QUERIES]

    def build_probe_histogram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histogram = Counter()
        for batch in batches:
            for block in blocks(len(batch), len(queries)):
                unit_vectors = _to_unit_vectors(
                    batch["embedding"][block], index.dimensions
                )
                home_cells = index.nearest_cells(unit_vectors, 1)[:, 0]
                cosines = queries @ unit_vectors.T
                is_match = (cosines >= threshold) & (cosines < 1 - 1e-12)
                for query_idx in np.flatnonzero(is_match.any(axis=1)):
                    cells, counts = np.unique(
                        home_cells[is_match[query_idx]], return_counts=True
                    )
                    for num_probes, count in zip(
                        index.steps_to(queries[query_idx], cells), counts
                    ):
                        histogram[num_probes] += count
        yield pa.record_batch(
            {
                "steps": np.array([*histogram], np.int64),
                "links": np.array([*histogram.values()], np.int64),
            }
        )

    orthogonal = np.random.default_rng(0).normal(size=queries.shape)
    orthogonal -= (orthogonal * queries).sum(axis=1, keepdims=True) * queries
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    home_cells = index.nearest_cells(
        threshold * queries + math.sqrt(1 - threshold**2) * orthogonal, 1
    )
    worst_case_probes = np.quantile(
        list(map(index.steps_to, queries, home_cells)), recall
    )

    histogram_df = vectors.select("embedding").mapInArrow(
        build_probe_histogram, "steps long, links long"
    )
    observed_probes = histogram_df.agg(
        percentile("steps", recall, col("links"))
    ).first()[0]
    return math.ceil(max(worst_case_probes, observed_probes or 0))


def _to_unit_vectors(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(embeddings), dimensions))
    flat_indices = concat_ranges(
        dimensions * np.arange(len(embeddings)), embeddings.value_lengths().to_numpy()
    )
    matrix.ravel()[flat_indices] = embeddings.flatten().to_numpy()
    # Scale first so that squaring very large or very small elements doesn't overflow or underflow.
    return _l2_normalize(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_candidate_probes(
    vectors: DataFrame, index: MultiIndex, num_probes: int, threshold: float
) -> DataFrame:
    """Return one row per vector and ``strip`` in which its quantized code has a candidate match."""

    def prefilter(tile: pa.Table) -> pa.Table:
        return _prefilter_tile(tile, threshold)

    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    strip_width = min(
        max(math.ceil(index.size**2 / parallelism), CELLS_PER_STRIP),
        CODES_PER_VECTOR * CELLS_PER_STRIP,
    )
    assigned_df = checkpoint(_assign_cells(vectors, index, num_probes, strip_width))
    probes = assigned_df.select(
        "number", "code", "error", "home", explode("stops").alias("cells")
    )
    probes = probes.withColumn("strip", floor(col("cells")[0] / strip_width))
    candidates = _group_into_tiles(
        probes, strip_width, CODES_PER_VECTOR * TILE_VECTORS
    ).applyInArrow(prefilter, "number long, strip long")
    return Lookup(candidates.distinct(), "number").attach(
        assigned_df.drop("code", "error", "stops"), salt_by="key"
    )


def _assign_cells(
    vectors: DataFrame, index: MultiIndex, num_probes: int, strip_width: int
) -> DataFrame:
    """Add a row id (``number``), the quantized ``code``, its quantization ``error`` and the ``cells`` to probe.

    ``home`` is the nearest cell, and ``stops`` groups the probed cells into strips of ``strip_width`` cells.
    """

    @arrow_udf(
        "struct<code: binary, error: double, cells: array<int>, stops: array<array<int>>>"
    )
    def quantize_and_assign(embeddings: pa.Array) -> pa.Array:
        unit_vectors = _to_unit_vectors(embeddings, index.dimensions)
        codes = np.rint(
            127 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
        ).astype(np.int8)
        errors = np.linalg.norm(unit_vectors - _l2_normalize(codes), axis=1)
        cells = index.nearest_cells(unit_vectors, num_probes).astype(np.int32)
        fields = [
            [code.tobytes() for code in codes],
            errors,
            list(cells),
            _group_probes_by_cell_range(cells, strip_width),
        ]
        return pa.StructArray.from_arrays(fields, ["code", "error", "cells", "stops"])

    assigned_df = ensure_parallelism(vectors).withColumns(
        {
            "route": quantize_and_assign("embedding"),
            "number": monotonically_increasing_id(),
        }
    )
    return assigned_df.select(
        *vectors.columns, "number", "route.*", col("route.cells")[0].alias("home")
    )


def _group_probes_by_cell_range(cells: np.ndarray, strip_width: int) -> pa.Array:
    sorted_cells = np.sort(cells, axis=1)
    is_strip_start = np.diff(sorted_cells // strip_width, prepend=-1) > 0
    cells_by_strip = pa.ListArray.from_arrays(
        np.append(np.flatnonzero(is_strip_start), cells.size), sorted_cells.ravel()
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_strip_start.sum(axis=1)), cells_by_strip
    )


def _prefilter_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return vectors whose codes have a candidate match, with the matching cell's ``CELLS_PER_STRIP``-wide strip."""
    codes = np.frombuffer(b"".join(tile["code"].to_pylist()), np.int8).reshape(
        len(tile), -1
    )
    unit_vectors = _l2_normalize(codes.astype(np.float32))
    # Widen the error bounds to cover all float32 rounding.
    errors = (
        tile["error"].to_numpy() + (codes.shape[1] + 4) * np.finfo(np.float32).eps
    ).astype(np.float32)

    def find_candidate_rows(rows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return rows that may match a target. Stopping at the first match keeps duplicate clusters linear in time."""
        candidates = [rows[:0]]
        for batch in (targets[block] for block in blocks(len(targets), len(rows))):
            upper_bound = (
                unit_vectors[rows] @ unit_vectors[batch].T
                + errors[rows, None]
                + errors[batch]
            )
            is_candidate = ((upper_bound >= threshold) & (rows[:, None] != batch)).any(
                axis=1
            )
            candidates.append(rows[is_candidate])
            rows = rows[~is_candidate]
        return np.concatenate(candidates)

    row_ids = tile["number"].to_numpy()
    strips = tile["home"].to_numpy() // CELLS_PER_STRIP
    results = []
    for query_rows, indexed_rows in _iter_cell_members(tile):
        if len(candidate_queries := find_candidate_rows(query_rows, indexed_rows)):
            candidate_ids = row_ids[
                np.union1d(
                    candidate_queries,
                    find_candidate_rows(indexed_rows, candidate_queries),
                )
            ]
            results.append(
                np.array(
                    [
                        candidate_ids,
                        np.full_like(candidate_ids, strips[indexed_rows[0]]),
                    ]
                )
            )
    return pa.table(
        list(np.hstack([np.empty((2, 0), np.int64), *results])), ["number", "strip"]
    )


def _group_into_tiles(
    probes: DataFrame, strip_width: int, indexed_per_tile: int
) -> GroupedData:
    """Group probes into tiles, copying each to all tiles where it is indexed (``resident``) or a query (``visitor``)."""
    is_home_strip = floor(col("home") / strip_width) == col("strip")
    partition_counts = probes.groupBy("strip").agg(
        ceil(count_if(is_home_strip) / indexed_per_tile).alias("resident_parts"),
        ceil(F.count("*") / (4 * indexed_per_tile)).alias("visitor_parts"),
    )
    joined_df = Lookup(partition_counts.filter("resident_parts > 0"), "strip").attach(
        probes, salt_by="number"
    )
    row_index_part, row_query_part = (
        pmod(xxhash64("number"), count_col)
        for count_col in ("resident_parts", "visitor_parts")
    )
    query_tiles = transform(
        sequence(lit(0), col("resident_parts") - 1),
        lambda part: array(part, row_query_part),
    )
    index_tiles = transform(
        sequence(lit(0), col("visitor_parts") - 1),
        lambda part: array(row_index_part, part),
    )
    assigned_tiles = when(
        is_home_strip, array_union(query_tiles, index_tiles)
    ).otherwise(query_tiles)
    tiled_df = joined_df.withColumn("tile", explode(assigned_tiles))
    tile_index_part = col("tile")[0]
    tile_query_part = col("tile")[1]
    return tiled_df.select(
        *probes.columns,
        tile_index_part.alias("resident_part"),
        tile_query_part.alias("visitor_part"),
        (is_home_strip & (tile_index_part == row_index_part)).alias("resident"),
        (tile_query_part == row_query_part).alias("visitor"),
    ).groupBy("strip", "resident_part", "visitor_part")


def _verify_candidates(
    candidates: DataFrame, dimensions: int, threshold: float
) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, dimensions, threshold)

    tiles = _group_into_tiles(candidates, CELLS_PER_STRIP, TILE_VECTORS)
    return tiles.applyInArrow(
        find_edges, "key string, node long, other long, links long"
    )


def _find_tile_edges(tile: pa.Table, dimensions: int, threshold: float) -> pa.Table:
    """Return each matched vector's match count and the smallest node in its component within this tile."""
    tile = tile.sort_by([("node", "ascending"), ("key", "ascending")])
    unit_vectors = _to_unit_vectors(tile["embedding"].combine_chunks(), dimensions)
    cells = tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    copy_counts = tile["copies"].to_numpy()
    home_cells = cells[:, 0]
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    batches = (
        (queries[block], indexed)
        for queries, indexed in _iter_cell_members(tile)
        for block in blocks(len(queries), len(indexed))
    )
    for query_rows, indexed_rows in batches:
        is_match = (
            unit_vectors[query_rows] @ unit_vectors[indexed_rows].T >= threshold
        ) & (query_rows[:, None] != indexed_rows)
        if is_match.any():
            query_rows = query_rows[is_match.any(axis=1)]
            is_match = is_match[is_match.any(axis=1)]
            # Vectors that probe each other's home cells are compared twice. Count only the earlier row's probe.
            query_cells, inverse = np.unique(
                home_cells[query_rows], return_inverse=True
            )
            is_mutual = np.array(
                [(cells[indexed_rows] == cell).any(axis=1) for cell in query_cells]
            )[inverse]
            is_match &= ~is_mutual | (query_rows[:, None] < indexed_rows)
            link_counts[query_rows] += is_match @ copy_counts[indexed_rows]
            link_counts[indexed_rows] += copy_counts[query_rows] @ is_match
            left, right = np.nonzero(is_match)
            roots = _union_components(roots, query_rows[left], indexed_rows[right])
    nodes = tile["node"].to_numpy()
    return pa.table(
        {"key": tile["key"], "node": nodes, "other": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _iter_cell_members(tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the query vectors and the indexed vectors for each non-empty cell."""
    cell_lists = tile["cells"].combine_chunks()
    indexed_rows = np.flatnonzero(tile["resident"])
    cells = cell_lists.flatten().to_numpy()
    rows = cell_lists.value_parent_indices().to_numpy()
    probe_indices = np.flatnonzero(tile["visitor"].to_numpy()[rows])
    probe_indices = probe_indices[np.argsort(cells[probe_indices])]
    probe_cells = cells[probe_indices]
    probe_rows = rows[probe_indices]
    home_cells = tile["home"].to_numpy()[indexed_rows]
    for cell in sorted_unique(home_cells):
        query_rows = probe_rows[
            np.searchsorted(probe_cells, cell) : np.searchsorted(
                probe_cells, cell, "right"
            )
        ]
        yield query_rows, indexed_rows[home_cells == cell]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge each edge's endpoints with union-find. ``roots`` maps each node directly to its component's smallest node."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
