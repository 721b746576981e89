"""Detect documents that contain exact or near-duplicate copies of benchmark items.

An item-sized window slides over each document one word at a time, and its SimHash is looked up in a Hamming index of
the items. Each candidate is verified by computing its exact weighted shingle containment.

Items of similar length share a window size of at least 80% of each item's length, and all their windows of that size
are indexed, so an exact copy always has Hamming distance 0. Fingerprints use word bigrams, which are less sensitive to
edits than the longer shingles used for verification. An edited copy can still fall just outside the radius. The index
returns most of these too, along with many false positives, so they are verified only if the first or last feature
matches.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    ln,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from riskflow.checkpoints import checkpoint
from riskflow.frames import union_all
from riskflow.llm.arrays import sorted_unique, iter_text_chunks
from riskflow.llm.rows import (
    salted_join,
    text_digest,
    text_or_empty,
    unnest_columns,
    nest_columns,
)
from riskflow.llm.simhash import (
    MAX_FEATURES,
    HammingIndex,
    cumulative_bit_counts,
    compute_window_fingerprints,
)
from riskflow.llm.words import hash_alphanumeric_tokens, shingles
from riskflow.operators.joins import Lookup

MATCHES_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "similarity": pa.float64()}))
INDEX_BYTES = 1 << 20
MIN_WINDOW_FRACTION = 0.8
HAMMING_MARGIN_BITS = 5
WINDOW_BATCH_SIZE = 8192


class BenchmarkItem(NamedTuple):
    """A benchmark item, with its distinct shingles in ascending order and their weights."""

    item_id: int | None
    length: int
    shingles: np.ndarray
    weights: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.75,
    radius: int = 11,
) -> DataFrame:
    """Add a ``contamination`` column with the ``item_id`` and best ``similarity`` of each benchmark item in ``text``.

    Similarity is the fraction of an item's shingle weight found in one item-sized window, padded by a few words to
    allow for insertions. A ``width``-word shingle that occurs in ``n`` items has weight ``1 / (1 + ln n)``, which
    downweights common phrases. Case, punctuation and whitespace are ignored. Every window within Hamming distance
    ``radius`` of an item's window is verified.

    The benchmark (``item_id``, ``text``) is indexed and broadcast in chunks of about ``INDEX_BYTES`` of text. Each
    chunk requires one scan of the documents, and only one chunk is in memory at a time.

    Texts and items that are null or have no words never match, and items shorter than ``width`` words must match in
    full. Long texts and items are not truncated. Duplicate documents get the same result, and items with the same id,
    including null, are reported once. An empty benchmark produces no matches, and empty input produces empty output.
    """
    if width < 1 or not 0 < threshold <= 1 or not 0 <= radius < 16:
        raise ValueError(
            "The width must be positive, the threshold in (0, 1] and the radius below 16."
        )
    chunks = _build_weighted_chunks(benchmark, width)
    indexes = (
        docs.sparkSession.sparkContext.broadcast(
            _build_index(chunk.toArrow(), width, radius)
        )
        for chunk in chunks
    )
    if len(chunks) > 1:
        return _search_in_passes(docs, indexes, width, threshold)
    return docs.withColumn(
        "contamination",
        sort_array(_build_search_column(next(indexes), width, threshold)),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop documents flagged by ``find_contamination``, preserving all input columns."""
    annotated_df = find_contamination(
        nest_columns(docs, text=col("text")), benchmark, **kwargs
    )
    return unnest_columns(annotated_df.where(size("contamination") == 0))


def _build_weighted_chunks(benchmark: DataFrame, width: int) -> list[DataFrame]:
    """Add shingle ``weights`` to the benchmark items and split them into chunks. Items with no words are dropped."""

    @arrow_udf("array<long>")
    def distinct_shingles(texts: pa.Array) -> pa.Array:
        tokens, offsets = hash_alphanumeric_tokens(texts)
        return pa.array(
            [
                _shingle_set(item_tokens, width)
                for item_tokens in np.split(tokens, offsets[1:-1])
            ],
            pa.list_(pa.int64()),
        )

    items_df = benchmark.select(
        col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    items_df = items_df.withColumn("item", xxhash64("item_id", "text"))
    total_bytes = items_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    shingles_df = items_df.select(
        "item", explode(distinct_shingles("text")).alias("shingle")
    )
    weights_df = shingles_df.groupBy("shingle").agg(
        (1 / (1 + ln(count("*")))).alias("weight")
    )
    ordered_weights = sort_array(collect_list(struct("shingle", "weight")))[
        "weight"
    ].alias("weights")
    # A word and its separator take at least two bytes, which gives an upper bound on the shingle count.
    by_item = salted_join(
        shingles_df, total_bytes // 2, weights_df, "shingle", salt_by="item"
    ).groupBy("item")
    weighted_df = items_df.join(by_item.agg(ordered_weights), "item")
    if total_bytes <= INDEX_BYTES:
        return [weighted_df]
    checkpointed_df = checkpoint(weighted_df)
    num_chunks = math.ceil(total_bytes / INDEX_BYTES)
    return [
        checkpointed_df.where(pmod("item", lit(num_chunks)) == chunk_idx)
        for chunk_idx in range(num_chunks)
    ]


def _search_in_passes(
    docs: DataFrame, indexes: Iterator[Broadcast], width: int, threshold: float
) -> DataFrame:
    """Scan the documents once per index, checkpoint only the matches per distinct text, and join them back."""
    match_dfs = []
    for index in indexes:
        matches_df = docs.select(
            text_digest().alias("digest"),
            inline(_build_search_column(index, width, threshold)),
        )
        match_dfs.append(checkpoint(matches_df.distinct()))
        index.destroy()
    best_matches_df = (
        union_all(match_dfs)
        .groupBy("digest", "item_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    lookup_df = best_matches_df.groupBy("digest").agg(
        sort_array(collect_list(struct("item_id", "similarity"))).alias("found")
    )
    nested_df = nest_columns(docs, digest=text_digest()).withColumn(
        "content", col("row").cast("string")
    )
    annotated_df = Lookup(lookup_df, "digest").attach(
        nested_df, "left", salt_by="content"
    )
    return unnest_columns(
        annotated_df.withColumn("contamination", coalesce("found", array())),
        "contamination",
    )


def _build_search_column(
    broadcast_index: Broadcast, width: int, threshold: float
) -> Column:
    @arrow_udf(from_arrow_type(MATCHES_TYPE))
    def search(texts: pa.Array) -> pa.Array:
        matches_per_text = (
            matches
            for chunk in iter_text_chunks(texts)
            for matches in _find_best_matches(
                chunk, *broadcast_index.value, width, threshold
            )
        )
        return pa.array(
            [list(matches.items()) for matches in matches_per_text], MATCHES_TYPE
        )

    return search(text_or_empty())


def _shingle_set(tokens: np.ndarray, width: int) -> np.ndarray:
    return sorted_unique(
        shingles(tokens, min(width, max(len(tokens), 1))).view(np.int64)
    )


def _get_feature_width(window: int) -> int:
    return min(window, 2)


def _build_index(
    chunk: pa.Table, width: int, radius: int
) -> tuple[list[tuple], dict[int, tuple]]:
    """Return the benchmark items and a Hamming index per window size.

    Each index is stored with the item, offset, first feature and last feature of each of its windows.
    """
    tokens, offsets = hash_alphanumeric_tokens(chunk["text"].combine_chunks())
    tokens_by_item = np.split(tokens, offsets[1:-1])
    records = zip(
        chunk["item_id"].to_pylist(), tokens_by_item, chunk["weights"].to_pylist()
    )
    items = [
        (item_id, len(item_tokens), _shingle_set(item_tokens, width), np.array(weights))
        for item_id, item_tokens, weights in records
    ]

    entries_by_window, window = {}, 0
    for item_idx in np.argsort(np.diff(offsets)):
        capped_length = min(len(tokens_by_item[item_idx]), MAX_FEATURES + 1)
        if window < MIN_WINDOW_FRACTION * capped_length:
            # An even word count gives an odd number of bigrams, which avoids ties in SimHash's per-bit majority vote.
            window = max(capped_length - capped_length % 2, 1)
        features = shingles(tokens_by_item[item_idx], _get_feature_width(window))
        fingerprints = compute_window_fingerprints(
            cumulative_bit_counts(features), window - _get_feature_width(window) + 1
        )
        positions = np.arange(len(fingerprints))
        boundary_features = features[: len(positions)], features[-len(positions) :]
        entries_by_window.setdefault(window, []).append(
            (
                fingerprints,
                np.full_like(positions, item_idx),
                positions,
                *boundary_features,
            )
        )

    def build_window_index(fingerprints: np.ndarray, *metadata: np.ndarray) -> tuple:
        # Plain tuples can be unpickled on executors that don't have this package.
        return tuple(HammingIndex.build(fingerprints, radius)), *metadata

    return items, {
        window: build_window_index(*map(np.concatenate, zip(*entries)))
        for window, entries in entries_by_window.items()
    }


def _find_candidates(
    tokens: np.ndarray, offsets: np.ndarray, indexes: dict[int, tuple]
) -> Iterator[tuple[int, int, int]]:
    """Yield (text index, item index, token offset where the item would start) for each candidate window."""
    for batch_start in range(0, len(tokens), WINDOW_BATCH_SIZE):
        batch_tokens = tokens[
            batch_start : batch_start + WINDOW_BATCH_SIZE + max(indexes, default=0) - 1
        ]
        features = {
            feature_width: shingles(batch_tokens, feature_width)
            for feature_width in set(map(_get_feature_width, indexes))
        }
        bit_counts = {
            feature_width: cumulative_bit_counts(hashes)
            for feature_width, hashes in features.items()
        }
        for window, (
            index_fields,
            item_indices,
            window_offsets,
            first_features,
            last_features,
        ) in indexes.items():
            index, feature_width = HammingIndex(*index_fields), _get_feature_width(
                window
            )
            fingerprints = compute_window_fingerprints(
                bit_counts[feature_width], window - feature_width + 1
            )[:WINDOW_BATCH_SIZE]
            positions, entries = index.search(fingerprints, HAMMING_MARGIN_BITS)
            is_candidate = (
                np.bitwise_count(fingerprints[positions] ^ index.fingerprints[entries])
                <= index.radius
            )
            is_candidate |= (
                features[feature_width][positions] == first_features[entries]
            )
            is_candidate |= (
                features[feature_width][positions + window - feature_width]
                == last_features[entries]
            )
            if is_candidate.any():
                positions = positions[is_candidate]
                entries = entries[is_candidate]
                starts = batch_start + positions
                text_indices = np.searchsorted(offsets, starts, "right") - 1
                candidates = np.column_stack(
                    [
                        text_indices,
                        item_indices[entries],
                        starts - window_offsets[entries],
                    ]
                )
                yield from set(
                    map(
                        tuple,
                        candidates[
                            starts + window <= offsets[text_indices + 1]
                        ].tolist(),
                    )
                )


def _find_best_matches(
    texts: pa.Array, items: list[tuple], indexes: dict, width: int, threshold: float
) -> list[dict]:
    tokens, offsets = hash_alphanumeric_tokens(texts)
    best_matches = [{} for _ in range(len(texts))]
    for text_idx, item_idx, start in _find_candidates(tokens, offsets, indexes):
        item = BenchmarkItem(*items[item_idx])
        best_similarity = best_matches[text_idx].get(item.item_id, 0)
        if best_similarity < 1:
            margin = math.ceil((1 - threshold) * item.length / width)
            window = tokens[
                max(start - margin, offsets[text_idx]) : min(
                    start + item.length + margin, offsets[text_idx + 1]
                )
            ]
            similarity = _weighted_containment(
                item, shingles(window, min(width, item.length)).view(np.int64)
            )
            if similarity >= max(threshold, best_similarity):
                best_matches[text_idx][item.item_id] = similarity
    return best_matches


def _weighted_containment(item: BenchmarkItem, window: np.ndarray) -> float:
    positions = np.searchsorted(item.shingles, window)
    matched_indices = sorted_unique(
        positions[item.shingles.take(positions, mode="clip") == window]
    )
    return item.weights[matched_indices].sum() / item.weights.sum()
