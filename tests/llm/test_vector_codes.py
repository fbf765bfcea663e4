"""Test exact dot products and product quantization against Python's arbitrary-precision integers."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from swathkit.llm.exact_products import exact_dot_products, nearest_entries
from swathkit.llm.frames import create_local_df
from swathkit.llm.vector_codes import (
    Codebooks,
    decode_vector,
    encode_vectors,
    train_codebooks,
)
from tests.support.compare import assert_same_rows, group_by, to_tuples

SCHEMA = "vec_id bigint, embedding array<double>"


def reference_nearest_centroid(
    point: list[int], centroids: list[list[int]]
) -> tuple[int, int]:
    """Return the squared distance and index of the nearest centroid, breaking ties by lowest index."""
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, centroid)), i)
        for i, centroid in enumerate(centroids)
    )


def reference_quantize(
    vectors: list[list[float]], n_centroids: int
) -> tuple[list, list[tuple[bytes, int]]]:
    """Return four codebooks after four k-means iterations, and each vector's code and error. Expects vectors in ID order."""
    int_vectors = [
        [math.floor(1024 * Fraction(x)) for x in vector] for vector in vectors
    ]
    subvector_dim = len(int_vectors[0]) // 4
    codebooks = []
    assignments = []
    for start in range(0, 4 * subvector_dim, subvector_dim):
        subvectors = [vector[start : start + subvector_dim] for vector in int_vectors]
        centroids = subvectors[:n_centroids]
        for _ in range(4):
            for i, members in group_by(
                subvectors,
                lambda subvector: reference_nearest_centroid(subvector, centroids)[1],
            ).items():
                centroids[i] = [sum(column) // len(members) for column in zip(*members)]
        codebooks.append(centroids)
        assignments.append(
            [
                reference_nearest_centroid(subvector, centroids)
                for subvector in subvectors
            ]
        )
    return codebooks, [
        (bytes(i for _, i in nearest), sum(error for error, _ in nearest))
        for nearest in zip(*assignments)
    ]


@pytest.mark.parametrize(
    ("bits", "dtype"), [(10, np.int64), (24, np.int64), (29, np.int64), (62, object)]
)
def test_dot_products_are_exact_beyond_double_precision(bits, dtype):
    left, right = np.random.default_rng(bits).integers(
        -(1 << bits), 1 << bits, (2, 30, 16)
    )
    left[0] = right[0] = (1 << bits) - 1
    expected = left.astype(object) @ right.astype(object).T
    assert exact_dot_products(left, right, dtype).tolist() == expected.tolist()
    assert ((left.astype(float) @ right.T).tolist() == expected.tolist()) == (
        bits <= 24
    )


@pytest.mark.parametrize("center", [0, 1 << 27, -(1 << 61)])
def test_finds_first_nearest_centroid_among_large_nearly_equal_values(center):
    points, centroids = center + np.random.default_rng(1).integers(-1, 2, (2, 60, 4))
    indices, distances = nearest_entries(points, centroids)
    assert list(zip(distances, indices)) == [
        reference_nearest_centroid(point, centroids.tolist())
        for point in points.tolist()
    ]


@pytest.mark.parametrize(
    ("center", "spread"), [(0, 0.002), (-2e5, 1), (0, 1e5), (3e12, 50)]
)
def test_codes_match_brute_force_at_any_magnitude(spark, configure, center, spread):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    rng = random.Random(3)
    vectors = [
        [center + rng.uniform(-spread, spread) for _ in range(8)] for _ in range(200)
    ]
    vectors += [vectors[5]] * 100
    df = create_local_df(spark, enumerate(vectors), SCHEMA).repartition(3)
    codebooks = train_codebooks(df, n_entries=12)
    centroids, codes = reference_quantize(vectors, 12)
    assert codebooks.entries.tolist() == centroids
    assert (
        to_tuples(
            encode_vectors(df, codebooks).orderBy("vec_id").select("code", "error")
        )
        == codes
    )


def test_drops_invalid_vectors_and_zero_pads_short_vectors(spark):
    invalid_rows = [(0, None), (1, [1.0, None]), (2, [math.nan]), (3, [1.0, -math.inf])]
    valid_rows = [
        (4, []),
        (5, [-0.0001, 1.0]),
        (5, [2.0] * 7),
        (5, [2.0] * 7),
        (6, [3.0]),
        (None, [0.5] * 4),
    ]
    df = create_local_df(spark, (invalid_rows + valid_rows)[::-1], SCHEMA).withColumns(
        {"code": F.lit("own"), "id": F.lit("own")}
    )
    codebooks = train_codebooks(df, n_entries=3)
    centroids, codes = reference_quantize(
        [(vector + [0.0] * 8)[:8] for _, vector in valid_rows], 3
    )
    assert codebooks.entries.tolist() == centroids
    expected = [(*row, "own", *code) for row, code in zip(valid_rows, codes)]
    assert_same_rows(encode_vectors(df, codebooks), expected)
    assert encode_vectors(df.limit(0), train_codebooks(df.limit(0))).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 256"):
        train_codebooks(df, n_entries=257)


def test_quantization_error_is_null_on_int64_overflow(spark):
    df = create_local_df(spark, [(0, [0.0]), (1, [1e300]), (2, [-1e9])], SCHEMA)
    encoded_df = encode_vectors(
        df, train_codebooks(df, n_parts=1, n_entries=2, rounds=0)
    ).orderBy("vec_id")
    assert to_tuples(encoded_df.select("code", "error")) == [
        (b"\0", 0),
        (b"\1", 0),
        (b"\0", None),
    ]


def test_decoded_vectors_are_within_half_a_quantization_step(spark):
    vectors = np.random.default_rng(0).normal(size=(50, 8))
    df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    codebooks = train_codebooks(df, rounds=1)
    code_col = F.when(F.col("vec_id") != 7, F.col("code"))
    decoded = (
        encode_vectors(df, codebooks)
        .orderBy("vec_id")
        .select(decode_vector(code_col, codebooks))
        .toArrow()[0]
        .to_pylist()
    )
    assert (
        decoded.pop(7) is None
        and np.abs(np.array(decoded) - np.delete(vectors, 7, axis=0)).max()
        <= 0.5 / 1024
    )


@pytest.mark.parametrize("n_entries", [0, 256])
def test_codebooks_round_trip_through_parquet(spark, tmp_path, n_entries):
    codebooks = Codebooks(
        np.random.default_rng(2).integers(-(1 << 62), 1 << 62, (4, n_entries, 3)), 512
    )
    codebooks.to_table(spark).repartition(3).write.parquet(str(tmp_path / "codebooks"))
    stored_df = spark.read.parquet(str(tmp_path / "codebooks"))
    loaded = Codebooks.from_table(stored_df)
    assert loaded.scale == 512 and np.array_equal(loaded.entries, codebooks.entries)
    for corrupt_df in (
        stored_df.filter("part != 1"),
        stored_df.union(stored_df),
        stored_df.limit(0),
    ):
        with pytest.raises(ValueError, match="one set of codebooks"):
            Codebooks.from_table(corrupt_df)
