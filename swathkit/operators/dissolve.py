"""Exact union of the footprints in each group, computed as a two-stage aggregation over map tiles.

Footprints are clipped to a tile grid. Each task first computes a partial union per group and tile, and a single shuffle
then merges the partial results. This distributes a long orbit across its tiles, and a deep stack of repeat passes
across the tasks that read it. Metrics are computed as sums over the edges of all tiles.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swathkit.functions.geometry import BBOX_FIELDS, bounds_sql
from swathkit.operators import outlines
from swathkit.operators.outlines import Edges

TILE_DEG = 4.0
TILE_KEYS = ("tile_x", "tile_y")

# Per-tile statistics of the input shapes, and the reducer that merges each one across rows.
_STAT_REDUCERS = {"n_shapes": np.add, "summed_area": np.add, "largest_area": np.maximum}
_TILE_VALUE_FIELDS = """n_shapes bigint, summed_area double, largest_area double,
    edges array<struct<x1: double, y1: double, x2: double, y2: double, side: tinyint>>"""
_EDGE_FIELDS = Edges._fields[1:]


def build_keyed_schema(
    df: DataFrame, keys: Sequence[str], value_ddl: str
) -> StructType:
    """Build a schema from the ``keys`` columns of ``df``, followed by the fields in ``value_ddl``."""
    return StructType(
        [*df.select(*keys).schema.toNullable(), *StructType.fromDDL(value_ddl)]
    )


def edges_from_arrow(edge_lists: pa.ListArray) -> Edges:
    """Convert the ``edges`` column of a batch of tiles to :class:`Edges`, using the row index as ``owner``."""
    flat = edge_lists.flatten()
    return Edges(
        outlines.parent_indices(edge_lists),
        *(flat.field(name).to_numpy() for name in _EDGE_FIELDS),
    )


def _union_by_key(
    keys: pa.RecordBatch,
    stats: dict[str, np.ndarray],
    edges: Edges,
    owner_rows: np.ndarray,
) -> pa.RecordBatch:
    """Union each run of equal ``keys`` into one row. ``owner_rows`` maps each edge owner to its row index."""
    is_run_start = outlines.run_start_mask(
        *(column.to_numpy(zero_copy_only=False) for column in keys.columns)
    )
    run_starts = np.flatnonzero(is_run_start)
    unioned = outlines.union_by_group(edges, (np.cumsum(is_run_start) - 1)[owner_rows])
    unioned = unioned.take(np.argsort(unioned.owner, kind="stable"))
    offsets = np.searchsorted(unioned.owner, np.arange(len(run_starts) + 1)).astype(
        np.int32
    )

    result = keys.take(run_starts)
    for name, reducer in _STAT_REDUCERS.items():
        result = result.append_column(
            name, pa.array(reducer.reduceat(stats[name], run_starts))
        )
    edge_structs = pa.StructArray.from_arrays(unioned[1:], _EDGE_FIELDS)
    return result.append_column(
        "edges", pa.ListArray.from_arrays(offsets, edge_structs)
    )


def max_tile_index(tile_deg: float) -> int:
    """Return the maximum tile index ``n``. Indexes run from ``-n`` to ``n`` on both axes."""
    return math.ceil(360 / tile_deg)


def tile_bounds(index: np.ndarray, tile_deg: float) -> np.ndarray:
    """Return the lower and upper tile bounds along one axis.

    The outermost tiles are unbounded, which limits the number of tiles produced by a shape far outside the map.
    """
    max_index = max_tile_index(tile_deg)
    return (
        np.array(
            [
                np.where(index > -max_index, index, -np.inf),
                np.where(index < max_index, index + 1, np.inf),
            ]
        )
        * tile_deg
    )


def _tile_and_union(
    keys: list[str], tile_deg: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owner_rows = outlines.parent_indices(batch["shape"])
        edges = outlines.polygon_edges(batch["shape"].flatten())
        south = west = 0.0
        if "within" in batch.column_names:
            south, north, west, east = (
                batch["within"].field(side).to_numpy()[owner_rows]
                for side in BBOX_FIELDS
            )
            edges = outlines.clip(edges, south, north, west, east)
        # A shape is replicated to each of its tiles, so count it only in the first.
        counts = (batch["tile_no"].to_numpy() == 0).astype(np.int64)
        areas = counts * np.bincount(
            owner_rows[edges.owner], edges.areas(), len(batch)
        ).astype(float)
        x_bounds, y_bounds = (
            tile_bounds(batch[name].to_numpy()[owner_rows], tile_deg)
            for name in TILE_KEYS
        )
        edges = outlines.clip(edges, *(south + y_bounds), *(west + x_bounds))
        yield _union_by_key(
            batch.select(keys),
            dict(zip(_STAT_REDUCERS, (counts, areas, areas))),
            edges,
            owner_rows,
        )


def _union_sorted_batches(
    keys: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Union rows that are sorted by ``keys``. Only the last, possibly incomplete group is buffered between batches."""
    pending = None
    for batch in batches:
        if pending is not None:
            batch = pa.concat_batches([pending.cast(batch.schema), batch])
        stats = {name: batch[name].to_numpy() for name in _STAT_REDUCERS}
        unioned = _union_by_key(
            batch.select(keys),
            stats,
            edges_from_arrow(batch["edges"]),
            np.arange(len(batch)),
        )
        pending = unioned[-1:]
        yield unioned[:-1]
    if pending is not None:
        yield pending.take([0])


def merge_tiles(tiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union dissolved tiles with the same ``keys`` and tile coordinates, returning one row per group and tile."""
    keys = [*keys, *TILE_KEYS]
    sorted_tiles = (
        tiles.select(*keys, *_STAT_REDUCERS, "edges")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
    )
    return sorted_tiles.mapInArrow(
        partial(_union_sorted_batches, keys),
        build_keyed_schema(tiles, keys, _TILE_VALUE_FIELDS),
    )


def dissolve_footprints(
    scenes: DataFrame,
    keys: Sequence[str],
    clip_col: str | None = None,
    tile_deg: float = TILE_DEG,
) -> DataFrame:
    """Union the ``shape`` column grouped by the non-null ``keys``, returning one row per group and map tile.

    ``clip_col`` names a bounding box column, constant within each group, to which shapes are clipped first. The tile
    grid then starts at the corner of the box, so most boxes fit in one tile. Pass the result to :func:`measure_unions`
    or :func:`~swathkit.operators.boundaries.outline_pieces`.
    """

    def tile_range_sql(min_field: str, max_field: str) -> str:
        ends = [f"b.{min_field}", f"b.{max_field}"]
        if clip_col:
            ends = [
                f"greatest(least({end}, {clip_col}.{max_field}) - {clip_col}.{min_field}, 0D)"
                for end in ends
            ]
        max_index = max_tile_index(tile_deg)
        start, stop = (
            f"least(greatest(floor({end} / {tile_deg}D), -{max_index}), {max_index})"
            for end in ends
        )
        return f"sequence({start}, {stop})"

    tiles = F.expr(
        f"""array_distinct(flatten(flatten(
        transform(transform(shape, rings -> {bounds_sql("rings[0]")}), b ->
            transform({tile_range_sql("west", "east")}, x ->
                transform({tile_range_sql("south", "north")}, y -> named_struct('tile_x', x, 'tile_y', y)))))))"""
    )
    if clip_col:
        fits_one_tile = F.expr(
            f"greatest({clip_col}.east - {clip_col}.west, {clip_col}.north - {clip_col}.south) < {tile_deg}D"
        )
        tiles = F.when(
            fits_one_tile, F.expr("array(named_struct('tile_x', 0L, 'tile_y', 0L))")
        ).otherwise(tiles)
    box_cols = [F.col(clip_col).alias("within")] if clip_col else []
    tile_keys = [*keys, *TILE_KEYS]
    tiled_shapes = (
        scenes.select(
            *keys, "shape", *box_cols, F.posexplode(tiles).alias("tile_no", "tile")
        )
        .select("*", "tile.*")
        .drop("tile")
        .sortWithinPartitions(*tile_keys)
    )
    schema = build_keyed_schema(tiled_shapes, tile_keys, _TILE_VALUE_FIELDS)
    return merge_tiles(
        tiled_shapes.mapInArrow(partial(_tile_and_union, tile_keys, tile_deg), schema),
        keys,
    )


def _clip_and_union(keys: list[str], batch: pa.RecordBatch) -> pa.RecordBatch:
    """Clip shapes to their ``box`` and union each run of equal ``keys``.

    The union is returned as ``summed_area`` where its area can be computed directly, and as edges otherwise.
    """
    owner_rows = outlines.parent_indices(batch["shape"])
    south, *other_bounds = (
        batch["box"].field(side).to_numpy()[owner_rows] for side in BBOX_FIELDS
    )
    edges = outlines.clip(
        outlines.polygon_edges(batch["shape"].flatten()), south, *other_bounds
    )
    edges = edges._replace(
        y1=edges.y1 - south[edges.owner], y2=edges.y2 - south[edges.owner]
    )
    areas = np.bincount(owner_rows[edges.owner], edges.areas(), len(batch)).astype(
        float
    )

    run_ids = (
        np.cumsum(
            outlines.run_start_mask(
                *(batch[key].to_numpy(zero_copy_only=False) for key in keys)
            )
        )
        - 1
    )
    is_resolved, contributions = outlines.compute_area_contributions(
        edges, run_ids[owner_rows]
    )
    # The first and last runs may span a batch boundary, so their edges must be kept.
    is_resolved &= (0 < run_ids[owner_rows]) & (run_ids[owner_rows] < run_ids[-1])
    resolved_areas = np.bincount(
        owner_rows, contributions * is_resolved, len(batch)
    ).astype(float)
    stats = dict(
        zip(_STAT_REDUCERS, (np.ones(len(batch), np.int64), resolved_areas, areas))
    )
    return _union_by_key(
        batch.select(keys), stats, edges.take(~is_resolved[edges.owner]), owner_rows
    )


def _compute_sorted_batch_areas(
    keys: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for unioned in _union_sorted_batches(
        keys, (_clip_and_union(keys, batch) for batch in batches)
    ):
        edges = edges_from_arrow(unioned["edges"])
        areas = unioned["summed_area"].to_numpy() + np.bincount(
            edges.owner, edges.areas(), len(unioned)
        )
        yield unioned.select([*keys, "largest_area"]).append_column(
            "area", pa.array(areas)
        )


def compute_areas_in_boxes(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's union ``area`` and the ``largest_area`` of any single shape, both clipped to its ``box``.

    Intended for a large number of small groups. Each group's rows must already be contiguous within one partition.
    Each union is measured in the task that builds it, so no geometry is shuffled. ``keys`` must be non-null, but
    ``shape`` may be null.
    """
    schema = build_keyed_schema(shapes, keys, "largest_area double, area double")
    return shapes.select(*keys, "box", "shape").mapInArrow(
        partial(_compute_sorted_batch_areas, list(keys)), schema
    )


def measure_unions(tiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's union ``area``, centroid and bounds, plus the count, total and largest area of its shapes."""
    edges = tiles.select(
        *keys, *_STAT_REDUCERS, F.posexplode_outer("edges").alias("edge_no", "edge")
    ).select("*", "edge.*")
    # Trapezoid formula: the area between an edge and the equator is added for upper edges and subtracted for lower ones.
    trapezoids = edges.selectExpr(
        "*", "-side * (x2 - x1) AS width", "width * (y1 + y2) / 2 AS strip"
    )
    agg_exprs = {
        "n_shapes": "sum(if(edge_no > 0, 0, n_shapes))",
        "summed_area": "sum(if(edge_no > 0, 0, summed_area))",
        "largest_area": "max(largest_area)",
        "area": "greatest(sum(strip), 0D)",
        "centroid_x": "try_divide(sum(width * (x1 * (2 * y1 + y2) + x2 * (y1 + 2 * y2))), 6 * sum(strip))",
        "centroid_y": "try_divide(sum(width * (y1 * y1 + y1 * y2 + y2 * y2)), 6 * sum(strip))",
        "south": "min(least(y1, y2))",
        "north": "max(greatest(y1, y2))",
        "west": "min(x1)",
        "east": "max(x2)",
    }
    return trapezoids.groupBy(*keys).agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    )
