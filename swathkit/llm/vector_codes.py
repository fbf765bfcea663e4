"""Product quantization of embeddings to one byte per subvector (Jégou, Douze and Schmid, 2011).

All arithmetic is exact integer arithmetic, so codebooks and codes are deterministic across clusters and row orders.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swathkit.llm.exact_products import select_integer_dtype, nearest_entries
from swathkit.llm.frames import (
    create_local_df,
    limit_arrow_batch_size,
    with_struct_fields,
)

MAX_CODEBOOK_SIZE = 256

# Vectors per block of distance computations. Small enough for the distance matrix to fit in the CPU cache.
_BLOCK_ROWS = 512
# Scaled components are clipped to this magnitude to avoid int64 overflow.
_MAX_COMPONENT = 2.0**62
_CELL_SUMS_SCHEMA = pa.schema(
    {"cell": pa.int64(), "total": pa.decimal128(38), "count": pa.int64()}
)
_CODEBOOK_SCHEMA = "part int, scale bigint, width int, entries array<array<bigint>>"


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids in ``entries``, shaped (n_parts, n_entries, width). x is quantized as floor(``scale`` * x)."""

    entries: np.ndarray
    scale: int

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize to one row per subspace. Store this with the codes, which cannot be decoded without it."""
        width = self.entries.shape[2]
        rows = (
            (part, self.scale, width, entries)
            for part, entries in enumerate(self.entries.tolist())
        )
        return create_local_df(spark, rows, _CODEBOOK_SCHEMA)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Codebooks":
        """Load :meth:`to_table` output. Raises ``ValueError`` unless parts run from 0 and share a scale and shape."""
        parts = (
            table.select("part", "scale", "width", "entries")
            .toArrow()
            .sort_by("part")
            .to_pydict()
        )
        shapes = set(zip(parts["scale"], map(len, parts["entries"]), parts["width"]))
        if len(shapes) != 1 or parts["part"] != list(range(len(parts["part"]))):
            raise ValueError("The table does not hold one set of codebooks.")
        scale, *shape = shapes.pop()
        return cls(
            np.array(parts["entries"], np.int64).reshape(len(parts["part"]), *shape),
            scale,
        )

    def parts_of(self, vectors: pa.ListArray) -> np.ndarray:
        """Split vectors into integer subvectors, shaped (n_parts, n_vectors, width). Short vectors are zero-padded."""
        n_parts, _, width = self.entries.shape
        lengths = vectors.value_lengths().to_numpy()
        if lengths.max(initial=0) > n_parts * width:
            raise ValueError(
                f"These codebooks are for vectors of up to {n_parts * width} components."
            )
        limit = _MAX_COMPONENT / self.scale
        components = np.floor(
            vectors.flatten().to_numpy().clip(-limit, limit) * self.scale
        )
        padded = np.zeros((len(vectors), n_parts * width), np.int64)
        padded[np.arange(n_parts * width) < lengths[:, None]] = components
        return padded.reshape(len(vectors), n_parts, width).transpose(1, 0, 2)

    def assign(
        self, vectors: pa.ListArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (subvectors, nearest centroid indices, squared distances) per block, each indexed by subspace first."""
        for start in range(0, len(vectors), _BLOCK_ROWS):
            subvectors = self.parts_of(vectors[start : start + _BLOCK_ROWS])
            yield subvectors, *map(
                np.stack, zip(*map(nearest_entries, subvectors, self.entries))
            )


def _is_finite_vector(vector: Column) -> Column:
    return F.forall(vector, lambda component: F.abs(component) < math.inf)


def _update_centroids(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one iteration of Lloyd's algorithm. Each task pre-aggregates its vectors to one sum per codebook cell."""
    n_parts, n_entries, width = codebooks.entries.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_parts * n_entries, width), object)
        counts = np.zeros(n_parts * n_entries, np.int64)
        for batch in batches:
            subvectors, nearest, _ = (
                np.concatenate(blocks, axis=1)
                for blocks in zip(*codebooks.assign(batch["vector"]))
            )
            centroid_ids = (nearest + n_entries * np.arange(n_parts)[:, None]).ravel()
            batch_sums = np.zeros(
                totals.shape, select_integer_dtype(len(batch), subvectors)
            )
            np.add.at(
                batch_sums,
                centroid_ids,
                subvectors.reshape(-1, width).astype(batch_sums.dtype),
            )
            totals += batch_sums
            counts += np.bincount(centroid_ids, minlength=len(counts))
        cells = np.flatnonzero(counts.repeat(width))
        yield pa.record_batch(
            [cells, totals.ravel()[cells].tolist(), counts[cells // width]],
            _CELL_SUMS_SCHEMA,
        )

    total, count = F.sum("total"), F.sum("count")
    means = (
        vectors.mapInArrow(
            compute_partial_sums, "cell bigint, total decimal(38, 0), count bigint"
        )
        .groupBy("cell")
        .agg(F.call_function("div", total - F.pmod(total, count), count).alias("mean"))
        .toArrow()
    )
    centroids = codebooks.entries.copy()
    centroids.flat[means["cell"].to_numpy()] = means["mean"].to_numpy()
    return replace(codebooks, entries=centroids)


def train_codebooks(
    vectors: DataFrame,
    *,
    n_parts: int = 4,
    n_entries: int = MAX_CODEBOOK_SIZE,
    rounds: int = 4,
    scale: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Codebooks:
    """Train a k-means codebook on all vectors for each of ``n_parts`` contiguous subspaces of equal width.

    Centroids are initialized from the ``n_entries`` vectors with the smallest ids. Each of the ``rounds`` scans the
    table once, assigns every subvector to its nearest centroid (ties go to the lowest index), and updates each centroid
    to the floored mean of its subvectors. Centroids of empty clusters are unchanged. Only partial sums are shuffled, so
    duplicate vectors cause no skew, and only the codebooks are collected to the driver.

    Vectors that are null or contain a null or non-finite component are skipped. The rest are zero-padded to the maximum
    length, rounded up to a multiple of ``n_parts``. Duplicate rows each count. For initialization, null ids sort last
    and ties on id are broken by vector. Fewer than ``n_entries`` vectors yield fewer centroids, and an empty table
    yields none. Other columns are ignored.
    """
    if not 1 <= n_entries <= MAX_CODEBOOK_SIZE:
        raise ValueError(f"A byte can name from 1 to {MAX_CODEBOOK_SIZE} entries.")
    limit_arrow_batch_size(vectors.sparkSession)
    training_df = vectors.select(
        F.col(id_column), F.col(vector_column).cast("array<double>")
    ).toDF("id", "vector")
    training_df = training_df.filter(_is_finite_vector(F.col("vector")))
    width = math.ceil(
        (training_df.agg(F.max(F.size("vector"))).first()[0] or 1) / n_parts
    )
    seeds = training_df.orderBy(F.asc_nulls_last("id"), "vector").take(n_entries)

    empty = Codebooks(np.empty((n_parts, 0, width), np.int64), scale)
    codebooks = replace(
        empty,
        entries=empty.parts_of(
            pa.array([row.vector for row in seeds], pa.list_(pa.float64()))
        ),
    )
    for _ in range(rounds if seeds else 0):
        codebooks = _update_centroids(training_df.select("vector"), codebooks)
    return codebooks


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, vector_column: str = "embedding"
) -> DataFrame:
    """Add each vector's ``code`` (one byte per subvector) and ``error`` (squared distance to the assigned centroids).

    Rows whose vector is null or contains a null or non-finite component are dropped. An error that overflows int64 is
    null, and a vector longer than the codebooks' dimension fails the job. Rows are encoded independently, so duplicates
    get the same code and empty input gives empty output. Existing columns with the same names are overwritten.
    """
    limit_arrow_batch_size(vectors.sparkSession)

    @F.arrow_udf("code binary, error bigint")
    def encode(batch: pa.Array) -> pa.Array:
        _, nearest, distances = (
            np.concatenate(blocks, axis=1) for blocks in zip(*codebooks.assign(batch))
        )
        data = pa.py_buffer(nearest.T.astype(np.uint8).tobytes())
        codes = pa.Array.from_buffers(
            pa.binary(len(nearest)), len(batch), [None, data]
        ).cast(pa.binary())
        errors = distances.sum(axis=0, dtype=object)
        errors[errors >= 1 << 63] = None
        return pa.StructArray.from_arrays(
            [codes, pa.array(errors, pa.int64())], ["code", "error"]
        )

    vector = F.col(vector_column).cast("array<double>")
    return with_struct_fields(vectors.filter(_is_finite_vector(vector)), encode(vector))


def decode_vector(code: Column, codebooks: Codebooks) -> Column:
    """Reconstruct a vector from its ``code``, using the midpoint of each quantization step of 1 / ``scale``."""
    centroids = (codebooks.entries + 0.5) / codebooks.scale
    n_parts, _, width = centroids.shape

    @F.arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        code_bytes = b"".join(codes.drop_null().to_pylist())
        components = centroids[
            np.arange(n_parts), np.frombuffer(code_bytes, np.uint8).reshape(-1, n_parts)
        ]
        offsets = (
            np.append(0, np.cumsum(codes.is_valid().to_numpy(zero_copy_only=False)))
            * n_parts
            * width
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), components.ravel(), mask=codes.is_null()
        )

    return decode(code)
