"""Tests for nearest neighbor search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from swathkit.llm.frames import create_local_df
from swathkit.llm.hash_forest import LSHForest
from swathkit.llm.neighbors import find_nearest_neighbors
from tests.support.compare import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<double>"
RNG = np.random.default_rng(1)
VECTOR_DATASETS = {
    "no structure": RNG.standard_normal((4000, 64)),
    "clusters": RNG.standard_normal((40, 32)).repeat(100, axis=0)
    + 0.2 * RNG.standard_normal((4000, 32)),
    "far from the origin": 1000 + RNG.standard_normal((4000, 8)),
    "very unequal lengths": RNG.standard_normal((4000, 16))
    * np.exp(2 * RNG.standard_normal((4000, 1))),
}


def brute_force_knn(
    vectors: np.ndarray, query_id: int, k: int
) -> list[tuple[int, float]]:
    distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
    return [
        (int(n), float(distances[n]))
        for n in np.argsort(distances, kind="stable")
        if n != query_id
    ][:k]


class RowAccessCounter(np.ndarray):
    """Array view that counts the vectors accessed during a search."""

    looked_at = 0

    def __getitem__(self, rows):
        self.looked_at += len(rows)
        return np.asarray(self)[rows]


@pytest.mark.parametrize("cloud", VECTOR_DATASETS)
def test_reaches_target_recall_across_data_distributions(cloud):
    vectors = VECTOR_DATASETS[cloud]
    forest = LSHForest(np.arange(len(vectors)), vectors, trees=128, seed=0)
    forest.vectors = vectors.view(RowAccessCounter)
    hashes = forest.hash_strings(vectors)
    query_ids = range(0, len(vectors), 50)
    results = [
        set(forest.search(vectors[n], hashes[n], n, 10, 0.95)[0]) for n in query_ids
    ]
    assert (
        np.mean(
            [
                neighbor_id in ids
                for n, ids in zip(query_ids, results)
                for neighbor_id, _ in brute_force_knn(vectors, n, 10)
            ]
        )
        >= 0.95
    )
    if cloud == "clusters":
        assert forest.vectors.looked_at < 0.05 * len(query_ids) * len(vectors)


def test_full_recall_is_exact_across_shards_and_breaks_ties_by_smaller_id(spark):
    vectors = np.random.default_rng(2).integers(1, 4, (240, 4)).astype(float)
    vectors[::3] = vectors[0]
    vectors_df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    neighbors_df = find_nearest_neighbors(
        vectors_df,
        vectors_df.filter("vec_id % 2 = 0"),
        k=5,
        recall=1,
        trees=4,
        shard_rows=70,
    )
    expected = [
        (n, rank, *hit)
        for n in range(0, 240, 2)
        for rank, hit in enumerate(brute_force_knn(vectors, n, 5), 1)
    ]
    assert_same_rows(neighbors_df, expected)


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [3.0, 0.0]),
        (1, [3.0, 0.0]),
        (2, [0.0, 4.0]),
        (2, [9.0, 9.0]),
        (None, [3.0, 1.0]),
        (3, [1.0, 1.0, 1.0]),
    ]
    vectors_df = create_local_df(
        spark, [*rows, *enumerate(invalid_vectors, 10)], SCHEMA
    ).withColumn("rank", F.lit("own"))
    assert_same_rows(
        find_nearest_neighbors(vectors_df, vectors_df), [(1, 1, 2, 5.0), (2, 1, 1, 5.0)]
    )
    assert find_nearest_neighbors(vectors_df.limit(0), vectors_df).isEmpty()
