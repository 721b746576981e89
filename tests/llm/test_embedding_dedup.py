import math
from collections import Counter

import numpy as np
import pytest

from riskflow.llm.embedding_dedup import find_similar_vectors, deduplicate_sample
from riskflow.llm.multi_index import MultiIndex
from tests.llm.corpus import find_connected_components, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def search(spark, vectors: np.ndarray) -> tuple[list, np.ndarray]:
    """Return the ``find_similar_vectors`` rows sorted by ID, and the brute-force adjacency matrix."""
    vectors = vectors.astype(np.float32).astype(float)
    result_df = find_similar_vectors(
        spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    )
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    np.fill_diagonal(adjacency, False)
    return sorted(result_df.collect()), adjacency


def test_multi_index_visits_cells_in_distance_order():
    vectors = l2_normalize(np.random.default_rng(1).normal(size=(300, 9)))
    index = MultiIndex.fit(vectors, 6)
    centroids = np.array(
        [
            [*first, *second]
            for first in index.codebooks[0]
            for second in index.codebooks[1]
        ]
    )
    expected_order = ((vectors[:, None] - centroids) ** 2).sum(axis=2).argsort(axis=1)
    assert (index.nearest_cells(vectors, 4) == expected_order[:, :4]).all()
    assert (index.nearest_cells(vectors, 50) == expected_order).all()
    assert index.steps_to(vectors[0], expected_order[0]) == list(range(1, 37))


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(2)
    bases = l2_normalize(rng.normal(size=(2000, 64)))
    orthogonal = rng.normal(size=(2000, 64))
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * bases).sum(axis=1, keepdims=True) * bases
    )
    cosines = rng.uniform(0.89, 0.92, (2000, 1))
    rows, adjacency = search(
        spark,
        np.vstack(
            [bases, 3 * (cosines * bases + np.sqrt(1 - cosines**2) * orthogonal)]
        ),
    )
    link_counts = np.array([row.n_links for row in rows])
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert link_counts.sum() >= 0.97 * adjacency.sum()
    assert all(
        row.component_id == (row.vec_id % 2000 if row.n_links else row.vec_id)
        for row in rows
    )


@pytest.mark.parametrize("cells_per_strip", [64, 2])
def test_tiling_skewed_cell_counts_each_pair_once(spark, monkeypatch, cells_per_strip):
    monkeypatch.setattr("riskflow.llm.embedding_dedup.CELLS_PER_STRIP", cells_per_strip)
    monkeypatch.setattr("riskflow.llm.embedding_dedup.TILE_VECTORS", 20)
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=32) + 0.12 * rng.normal(size=(250, 32))
    vectors = rng.permutation(
        np.vstack([cluster, cluster[:3].repeat(20, axis=0), rng.normal(size=(600, 32))])
    )
    rows, adjacency = search(spark, vectors)
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert list(map(tuple, rows)) == [
        (i, neighbors.sum(), roots[i], roots[i] == i)
        for i, neighbors in enumerate(adjacency)
    ]


def test_codebook_sample_keeps_one_vector_per_duplicate_cluster():
    rng = np.random.default_rng(4)
    cluster = rng.normal(size=64) + 0.05 * rng.normal(size=(1500, 64))
    sample = l2_normalize(
        rng.permutation(np.vstack([cluster, rng.normal(size=(3000, 64))]))
    )
    assert len(deduplicate_sample(sample, 0.9)) == 3001


def test_invalid_vectors_have_no_matches(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    valid = [
        (20, [1e30, 0.0]),
        (21, [1e-30]),
        (22, [0.0, 1.0]),
        (22, [0.0, 1.0]),
        (None, [0.0, 1.0]),
    ]
    result_df = find_similar_vectors(
        with_conflicting_columns(
            spark.createDataFrame([*enumerate(invalid), *valid], SCHEMA)
        )
    )
    expected_unmatched = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid)), None]
    ]
    expected_matched = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 1, 22, True),
        (22, 1, 22, True),
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(
        expected_unmatched + expected_matched
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
