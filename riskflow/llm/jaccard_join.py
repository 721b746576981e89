"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Documents are compared in tiles, each within one size band. In a tile, the popcount of two XORed bitmap signatures gives
an upper bound on the overlap. Sorted shingle arrays are intersected only for pairs whose bound meets the threshold.

Tiling whole size bands would take quadratic time, so bands are first partitioned by the neighbourhoods from
``prefix_filter``, which never separate a matching pair. Each (neighbourhood, band) combination is called a cell.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from riskflow.checkpoints import checkpoint, checkpoint_with_metrics
from riskflow.llm.components import connected_components
from riskflow.llm.prefix_filter import find_neighbourhoods
from riskflow.llm.rows import (
    salted_join,
    text_digest,
    text_or_empty,
    unnest_columns,
    nest_columns,
)
from riskflow.operators.joins import Lookup

TILE_SHINGLES = 2_000_000
TILE_DOCUMENTS = 4_000
BITS_PER_SHINGLE = 4
# A partitioned cell has about NUM_PIVOTS pivots, or fewer if they would exceed PIVOT_FRACTION of a tile.
NUM_PIVOTS = 16
PIVOT_FRACTION = 0.25


def jaccard_components(
    docs: DataFrame, *, width: int = 5, percent: int = 75
) -> DataFrame:
    """Find connected components of documents with at least ``percent`` % Jaccard similarity on ``width``-word shingles.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the component).
    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by their 64-bit hashes.

    A text shorter than ``width`` words is one shingle. Null, empty or blank texts have no shingles and never match.
    Long texts are not truncated. Rows with the same id are one document with the matches of all its texts. Rows with a
    null id never match and have a null component. Columns other than ``doc_id`` and ``text`` are ignored. Empty input
    produces empty output.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "The width must be positive and the percentage between 1 and 100."
        )
    hashed_df = docs.select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        text_digest().alias("digest"),
    )
    sizes = hashed_df.select("doc_id", "digest", octet_length("text").alias("size"))
    doc_metadata, metrics = checkpoint_with_metrics(
        sizes, rows=count("*"), bytes=F.sum("size")
    )
    texts = checkpoint(
        find_neighbourhoods(
            _deduplicate_texts(hashed_df, doc_metadata),
            metrics["bytes"] or 0,
            width,
            percent,
        )
    )

    text_metadata = texts.select(
        "digest", "n_shingles", when(col("n_shingles") > 0, col("node")).alias("other")
    )
    joined_df = salted_join(
        doc_metadata, metrics["rows"], text_metadata, "digest", salt_by="doc_id"
    )
    duplicate_edges = checkpoint(
        joined_df.select(col("doc_id").alias("node"), "other", "n_shingles")
    )
    components = _compute_cell_components(
        _assign_cells(texts, percent), duplicate_edges.select("node", "other"), percent
    )
    labelled_df = salted_join(
        duplicate_edges, metrics["rows"], components, "node", salt_by="n_shingles"
    )
    component = coalesce("component", "node")
    return labelled_df.select(
        col("node").alias("doc_id"), "n_shingles", component.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_components`` group, preserving all columns.

    Among rows with the same id, the one with the smallest text digest is kept. All rows with a null id are kept.
    """
    components = jaccard_components(docs, width=width, percent=percent).filter(
        col("doc_id").isNotNull()
    )
    id_stats = components.groupBy("doc_id").agg(
        count("*").alias("copies"), F.min("component_id").alias("first")
    )
    duplicate_ids = id_stats.filter("copies > 1 OR first <> doc_id").select(
        "doc_id", expr("first = doc_id AS repeated")
    )
    lookup = Lookup(duplicate_ids, "doc_id", repeated=count_if("repeated"))
    nested_df = nest_columns(
        docs, doc_id=col("doc_id").cast("long"), digest=text_digest()
    )
    flagged_df = lookup.attach(nested_df, "left", salt_by="digest")
    deduplicated_df = flagged_df.filter(col("repeated").isNull()).select("row")
    if lookup.measured["repeated"]:
        canonical_df = (
            flagged_df.filter("repeated")
            .groupBy("doc_id")
            .agg(min_by("row", "digest").alias("row"))
        )
        deduplicated_df = deduplicated_df.union(canonical_df.select("row"))
    return unnest_columns(deduplicated_df)


def _deduplicate_texts(docs: DataFrame, doc_metadata: DataFrame) -> DataFrame:
    """Keep each text under its smallest id, as ``node``. Copies with other ids are dropped before text is shuffled."""
    digest_stats = doc_metadata.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("copies")
    )
    flagged_df = Lookup(
        digest_stats.filter("copies > 1").drop("copies"), "digest"
    ).attach(docs, "left", salt_by="doc_id")
    return flagged_df.filter("first IS NULL OR first = doc_id").select(
        "digest", col("doc_id").alias("node"), "text"
    )


def _assign_cells(texts: DataFrame, percent: int) -> DataFrame:
    """Assign each text to all bands from its own size to its largest possible match's. A band is a size's bit length."""
    size = col("n_shingles")
    max_match_size = expr(f"n_shingles * 100 DIV {percent:d}")
    exploded_df = texts.select(
        "node",
        "n_shingles",
        "shingles",
        explode("neighbourhoods").alias("neighbourhood"),
    )
    banded_df = exploded_df.withColumn(
        "band", explode(sequence(length(F.bin(size)), length(F.bin(max_match_size))))
    )
    return banded_df.withColumn("cell", col("neighbourhood") * 64 + col("band")).drop(
        "neighbourhood", "band"
    )


def _compute_cell_components(
    members: DataFrame, duplicate_edges: DataFrame, percent: int
) -> DataFrame:
    """Compute connected components from the similarity edges in all cells and the exact ``duplicate_edges``.

    A cell too large for one tile is hash-partitioned, with a few pivots replicated to every partition. This connects
    large near-duplicate clusters in linear time. ``_build_remaining_tiles`` then covers all pairs not yet connected.
    """
    cell_stats = members.groupBy("cell").agg(
        count("*").alias("members"), _required_partition_count().alias("parts")
    )
    cell_lookup = Lookup(
        cell_stats.filter("members > 1"),
        "cell",
        members=F.sum("members"),
        most_parts=F.max("parts"),
    )
    members = cell_lookup.attach(members, salt_by="node")
    members_per_pivot = greatest(
        floor(col("members") / NUM_PIVOTS), ceil(col("parts") / PIVOT_FRACTION)
    )
    is_pivot = pmod(xxhash64("cell", "node"), members_per_pivot) == 0
    partition_ids = when(is_pivot, _all_partition_ids("parts")).otherwise(
        array(_hash_partition_id("parts"))
    )
    tiles = members.withColumn("part", explode(partition_ids)).withColumns(
        {"label": col("node"), "probes": lit(True)}
    )
    components = connected_components(
        _compare_tiles(tiles, ["cell", "part"], percent).union(duplicate_edges)
    )
    if (cell_lookup.measured["most_parts"] or 1) == 1:
        return components

    partitioned_df = salted_join(
        members.filter("parts > 1"),
        cell_lookup.measured["members"],
        components,
        "node",
        "cell",
    )
    tiles = _build_remaining_tiles(
        checkpoint(partitioned_df.withColumn("label", coalesce("component", "node")))
    )
    edges, metrics = checkpoint_with_metrics(
        _compare_tiles(tiles, ["cell", "part", "stray_part"], percent), n=count("*")
    )
    return connected_components(edges.union(components)) if metrics["n"] else components


def _build_remaining_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare the members outside each cell's largest component with all members of that cell."""
    component_loads = members.groupBy("cell", "label").agg(F.sum(_load()).alias("load"))
    cell_stats = component_loads.groupBy("cell").agg(
        F.max(struct("load", "label"))["label"].alias("main"),
        ceil((F.sum("load") - F.max("load")) / TILE_SHINGLES).alias("stray_parts"),
    )
    members = Lookup(cell_stats.filter("stray_parts > 0"), "cell").attach(
        members, salt_by="node"
    )
    targets = members.withColumns(
        {"probes": lit(False), "part": _hash_partition_id("parts")}
    )
    probes = members.filter("label <> main").withColumns(
        {"probes": lit(True), "stray_part": _hash_partition_id("stray_parts")}
    )
    return targets.withColumn(
        "stray_part", explode(_all_partition_ids("stray_parts"))
    ).unionByName(probes.withColumn("part", explode(_all_partition_ids("parts"))))


def _load() -> Column:
    """Return a text's weight for tile sizing, capped so that any two texts fit in one tile."""
    return least(
        greatest("n_shingles", lit(TILE_SHINGLES // TILE_DOCUMENTS)),
        lit(TILE_SHINGLES // 2),
    )


def _required_partition_count() -> Column:
    return ceil(F.sum(_load()) / TILE_SHINGLES)


def _hash_partition_id(partition_count_col: str) -> Column:
    return pmod(xxhash64("node"), col(partition_count_col))


def _all_partition_ids(partition_count_col: str) -> Column:
    return sequence(lit(0), col(partition_count_col) - 1)


def _compare_tiles(tiles: DataFrame, keys: list[str], percent: int) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, percent)

    grouped = tiles.select(*keys, "label", "probes", "n_shingles", "shingles").groupBy(
        *keys
    )
    return grouped.applyInArrow(find_edges, "node long, other long")


def _find_tile_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Return a spanning forest over labels that connects every probe row to all rows similar to it."""
    tile = tile.sort_by(
        [("n_shingles", "ascending"), ("label", "ascending"), ("shingles", "ascending")]
    )
    shingle_sets = [
        np.frombuffer(value.as_buffer(), np.uint64) for value in tile["shingles"]
    ]
    sizes, initial_labels, is_probe = (
        tile[name].to_numpy() for name in ("n_shingles", "label", "probes")
    )
    bitmaps = build_bitmap_signatures(shingle_sets, int(sizes[-1]) * BITS_PER_SHINGLE)
    starts = np.searchsorted(sizes * 100, sizes * percent)
    ends = np.searchsorted(sizes * percent, sizes * 100, "right")
    labels = initial_labels.copy()
    is_pending = np.ones(len(shingle_sets), bool)
    for row in np.flatnonzero(is_probe):
        is_pending[row] = False
        size_window = slice(starts[row], ends[row])
        candidates = starts[row] + np.flatnonzero(
            is_pending[size_window] & (labels[size_window] != labels[row])
        )
        size_sums = sizes[row] + sizes[candidates]
        min_overlaps = -(-size_sums * percent // (100 + percent))
        upper_bounds = (
            size_sums
            - np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
                axis=1, dtype=np.int64
            )
        ) // 2
        for candidate, min_overlap in zip(
            candidates[upper_bounds >= min_overlaps],
            min_overlaps[upper_bounds >= min_overlaps],
        ):
            if (
                labels[candidate] != labels[row]
                and _intersection_size(shingle_sets[row], shingle_sets[candidate])
                >= min_overlap
            ):
                low, high = sorted((labels[row], labels[candidate]))
                labels[labels == high] = low
    return pa.table({"node": initial_labels, "other": labels}).filter(
        initial_labels != labels
    )


def build_bitmap_signatures(
    shingle_sets: list[np.ndarray], min_bits: int
) -> np.ndarray:
    """Build one bitmap per set as a row of 64-bit words, setting a bit for each element.

    Each bit that differs between two bitmaps implies at least one element in the sets' symmetric difference.
    """
    num_bits = 1 << max(min_bits - 1, 63).bit_length()
    bitmaps = np.empty((len(shingle_sets), num_bits // 8), np.uint8)
    for bitmap, elements in zip(bitmaps, shingle_sets):
        flags = np.zeros(num_bits, bool)
        flags[elements & (num_bits - 1)] = True
        bitmap[:] = np.packbits(flags)
    return bitmaps.view(np.uint64)


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
