"""Connected-component labelling of reliable pixels in coherence images."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swathkit.functions.colors import COHERENCE_SCALE, matches_product_type
from swathkit.operators.components import (
    connected_components,
    label_nodes,
    map_to_components,
)
from swathkit.operators.products import PRODUCT_KEYS, deduplicate_lines
from swathkit.operators.stacks import RELIABLE_COHERENCE
from swathkit.runtime import materialize

LINES_PER_BAND = 64

_PATCH_PIECE_SCHEMA = """pair_id bigint, file_name string, first_pixel bigint, last_pixel bigint, n_pixels bigint, total double,
    contacts array<bigint>"""
# A pixel ID packs row_no into the high 32 bits of a bigint and col_no into the low 32, so IDs sort in row-major order.
_ROW_STRIDE = 1 << 32


def _label_band(band: pa.Table, threshold: float, lines_per_band: int) -> pa.Table:
    """Label the patches in one band of lines. ``contacts`` lists the positions where each touches a band boundary."""
    band = band.sort_by("row_no")
    samples = band["samples"].combine_chunks()
    lengths = samples.value_lengths().fill_null(0).to_numpy()
    values = samples.flatten().to_numpy(zero_copy_only=False).astype(float)
    row_offsets = band["row_no"].to_numpy().astype(np.int64) * _ROW_STRIDE
    pixel_ids = np.repeat(
        row_offsets - (np.cumsum(lengths) - lengths), lengths
    ) + np.arange(len(values))
    is_reliable = np.isfinite(values) & (values >= threshold)
    pixel_ids = pixel_ids[is_reliable]
    values = values[is_reliable]

    neighbor_ids = np.concatenate([pixel_ids + 1, pixel_ids + _ROW_STRIDE])
    neighbor_idx = np.searchsorted(pixel_ids, neighbor_ids).clip(max=len(pixel_ids) - 1)
    is_edge = pixel_ids[neighbor_idx] == neighbor_ids
    labels = label_nodes(
        len(pixel_ids),
        np.tile(np.arange(len(pixel_ids)), 2)[is_edge],
        neighbor_idx[is_edge],
    )

    order = np.argsort(labels, kind="stable")
    pixel_ids = pixel_ids[order]
    values = values[order]
    _, starts, sizes = np.unique(labels[order], return_index=True, return_counts=True)
    # A band boundary is identified by the line below it: the band's first line, or the line after its last.
    contacts = np.stack([pixel_ids, pixel_ids + _ROW_STRIDE], axis=1)
    on_boundary = contacts // _ROW_STRIDE % lines_per_band == 0
    offsets = np.append(0, np.cumsum(on_boundary.sum(axis=1)))[
        np.append(starts, len(pixel_ids))
    ]
    return pa.table(
        {
            **{name: pa.repeat(band[name][0], len(starts)) for name in PRODUCT_KEYS},
            "first_pixel": pixel_ids[starts],
            "last_pixel": pixel_ids[starts + sizes - 1],
            "n_pixels": sizes,
            "total": np.add.reduceat(values, starts),
            "contacts": pa.ListArray.from_arrays(
                offsets.astype(np.int32), contacts[on_boundary]
            ),
        }
    )


def find_patches(
    lines: DataFrame,
    threshold: float = RELIABLE_COHERENCE,
    lines_per_band: int = LINES_PER_BAND,
) -> DataFrame:
    """Find the 4-connected patches of pixels at or above ``threshold``, with their position, size and mean coherence.

    Each image is labelled band by band in separate tasks. Only the pieces that touch across a band boundary enter the
    graph, whose connected components are the complete patches.
    """
    pieces = materialize(
        deduplicate_lines(lines.filter(matches_product_type(COHERENCE_SCALE.ramp)))
        .select(
            *PRODUCT_KEYS,
            "row_no",
            "samples",
            F.floor(F.col("row_no") / lines_per_band).alias("band")
        )
        .groupBy(*PRODUCT_KEYS, "band")
        .applyInArrow(
            lambda band: _label_band(band, threshold, lines_per_band),
            _PATCH_PIECE_SCHEMA,
        )
        .withColumn("piece", F.monotonically_increasing_id())
    )
    contacts = pieces.select(
        *PRODUCT_KEYS, "piece", F.explode("contacts").alias("contact")
    )
    edges = contacts.groupBy(*PRODUCT_KEYS, "contact").agg(
        F.min("piece").alias("a"), F.max("piece").alias("b")
    )
    return (
        map_to_components(pieces, connected_components(edges), "piece", "first_pixel")
        .groupBy(*PRODUCT_KEYS, "piece")
        .agg(
            F.shiftright(F.min("first_pixel"), 32).cast("int").alias("first_row"),
            F.pmod(F.min("first_pixel"), F.lit(_ROW_STRIDE))
            .cast("int")
            .alias("first_col"),
            F.shiftright(F.max("last_pixel"), 32).cast("int").alias("last_row"),
            F.sum("n_pixels").alias("n_pixels"),
            (F.sum("total") / F.sum("n_pixels")).alias("mean_coherence"),
        )
        .drop("piece")
    )
