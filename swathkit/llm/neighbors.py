"""Approximate nearest neighbour search by Euclidean distance, using a sharded LSH forest."""

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swathkit.llm.arrays import change_mask
from swathkit.llm.frames import materialize
from swathkit.llm.hash_forest import LSHForest

_NEIGHBORS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_SORT_KEYS = ("shard", "dimensions", "is_query")


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return one finite, non-zero ``vector`` per ``id``, dropping ids that have none."""
    rows = df.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    is_valid = F.forall("vector", lambda x: F.abs(x) < math.inf) & F.exists(
        "vector", lambda x: x != 0
    )
    valid_rows = rows.filter(F.col("id").isNotNull() & is_valid)
    return materialize(
        valid_rows.groupBy("id").agg(F.min("vector").alias("vector")), "vectors"
    )


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(len(batch), -1)


def _group_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], bool, pa.RecordBatch]]:
    """Split sorted batches into runs that belong to one forest and hold either only queries or only indexed vectors."""
    for batch in batches:
        shards, dimensions, is_query = (
            batch[name].to_numpy(zero_copy_only=False) for name in _SORT_KEYS
        )
        run_starts = np.flatnonzero(
            change_mask(shards) | change_mask(dimensions) | change_mask(is_query)
        ).tolist()
        for start, end in zip(run_starts, [*run_starts[1:], len(batch)]):
            yield (shards[start], dimensions[start]), is_query[start], batch[start:end]


def find_nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    recall: float = 0.95,
    trees: int = 128,
    shard_rows: int = 32_768,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each query, excluding the query itself.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the distance as ``score``.

    All vectors are indexed. They are hash-partitioned by id into shards of about ``shard_rows`` rows, which spreads out
    duplicates and dense clusters. Each shard's :class:`LSHForest` is built once, and all queries are streamed through
    it. Each true neighbour is found with probability at least ``recall`` on any data; more ``trees`` achieve this with
    fewer comparisons. Distances are computed exactly in double precision, and ties are broken by the smaller id.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero, or have a null or non-finite
    component. For duplicate ids, the minimum vector is used. Only vectors of the same dimension are compared. A query
    with fewer than ``k`` candidates returns all of them, so empty input returns an empty result. Other columns are
    ignored.
    """
    index_df = _select_valid_vectors(vectors, id_column, vector_column)
    query_df = _select_valid_vectors(queries, id_column, vector_column)
    n_shards = max(1, math.ceil(index_df.count() / shard_rows))

    def search_batch(forest: LSHForest, query_batch: pa.RecordBatch) -> pa.RecordBatch:
        points = _to_matrix(query_batch)
        query_ids = query_batch["id"].to_numpy()
        results = [
            forest.search(*query, k, recall)
            for query in zip(points, forest.hash_strings(points), query_ids)
        ]
        ids, distances = zip(*results)
        columns = [
            np.repeat(query_ids, [len(neighbor_ids) for neighbor_ids in ids]),
            np.concatenate(ids),
            np.concatenate(distances),
        ]
        return pa.record_batch(columns, _NEIGHBORS_SCHEMA)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, forest_runs in groupby(
            _group_sorted_batches(batches), key=itemgetter(0)
        ):
            forest = None
            for is_query, runs in groupby(forest_runs, key=itemgetter(1)):
                if not is_query:
                    shard = pa.concat_batches([rows for *_, rows in runs])
                    forest = LSHForest(
                        shard["id"].to_numpy(), _to_matrix(shard), trees, seed
                    )
                elif forest:
                    yield from (search_batch(forest, rows) for *_, rows in runs)

    hashed_shard = F.expr(f"pmod(xxhash64(id), {n_shards})")
    all_shards = F.expr(f"explode(sequence(0, {n_shards - 1}))")
    sharded_dfs = (
        df.select(
            "*",
            shard.alias("shard"),
            F.size("vector").alias("dimensions"),
            F.lit(is_query).alias("is_query"),
        )
        for df, shard, is_query in (
            (index_df, hashed_shard, False),
            (query_df, all_shards, True),
        )
    )
    partitioned_df = DataFrame.union(*sharded_dfs).repartitionById(
        n_shards, F.col("shard").cast("int")
    )
    sorted_df = partitioned_df.sortWithinPartitions(*_SORT_KEYS, "id")
    candidates = sorted_df.mapInArrow(
        search_shards, "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
