"""Bin packing of documents into as few sequences as possible, without splitting any document that fits in one."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swathkit.llm import sum_of_squares
from swathkit.llm.arrays import change_mask, start_offsets
from swathkit.llm.frames import nest_row, unnest_row
from swathkit.operators.ranking import number_rows


def _offsets_in_bins(bins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each item's offset within its bin: the total length of the preceding items in that bin."""
    order = np.argsort(bins, kind="stable")
    starts = start_offsets(lengths[order])
    offsets = np.empty_like(starts)
    offsets[order] = starts - np.maximum.accumulate(starts * change_mask(bins[order]))
    return offsets


def pack_best_fit(
    pieces_df: DataFrame, capacity: int, *, shard_pieces: int = 16_384, seed: int = 0
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each piece from ``tokenize_into_pieces``, packing them contiguously.

    Pieces are ranked by descending length and distributed round-robin across shards of at most ``shard_pieces``. Every
    shard therefore gets the same length distribution, regardless of skew in lengths or documents. Each task receives
    only the lengths of its shard and packs them with :mod:`~swathkit.llm.sum_of_squares`. Sequence ids are unique but
    not necessarily consecutive.

    Pieces of equal length are shuffled deterministically by ``seed``. Duplicate pieces and pieces with a null id are
    each placed separately. Raises ``ValueError`` if a length is null or outside the range 1 to ``capacity``. Empty
    input gives empty output. The added columns overwrite existing columns of the same name.
    """
    n_pieces, n_valid = pieces_df.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens.")
    n_shards = max(1, math.ceil(n_pieces / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("rank")
        ranks = shard["rank"].to_numpy()
        lengths = capacity - shard["room"].to_numpy()
        bins = sum_of_squares.pack_in_best_order(lengths, capacity)
        sequence_ids = bins * n_shards + ranks % n_shards
        return pa.table(
            {
                "rank": ranks,
                "sequence_id": sequence_ids,
                "offset": _offsets_in_bins(bins, lengths),
            }
        )

    nested_df = nest_row(
        pieces_df,
        room=capacity - F.col("length").cast("bigint"),
        draw=F.xxhash64(F.lit(seed), "doc_id", "start", "ids_crc32"),
        # Only breaks ties between duplicate pieces, so that a range partition boundary can fall between them.
        serial=F.monotonically_increasing_id(),
    )
    ranked_df = number_rows(
        nested_df, [], ["room", "draw", "serial"], "rank", "n_pieces"
    )
    sharded_df = ranked_df.select(
        "rank", "room", (F.col("rank") % n_shards).alias("shard")
    ).repartition(n_shards, "shard")
    assignments_df = sharded_df.groupBy("shard").applyInArrow(
        pack_shard, "rank bigint, sequence_id bigint, offset bigint"
    )
    return unnest_row(
        ranked_df.join(assignments_df.hint("merge"), "rank"), "sequence_id", "offset"
    )
