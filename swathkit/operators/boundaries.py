"""Build the outline of dissolved tiles, stitching hierarchically so that no task holds a group's entire boundary.

Each tile's boundary is traced independently. Tiles are then merged into successively larger blocks until one block
covers the map. Only the endpoints of each piece are shuffled between stages, and a ring is emitted at the stage where
it closes. The coordinates are joined back afterwards, and remain split into pieces through to the output file.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from swathkit.functions import geometry
from swathkit.operators import rings
from swathkit.operators.dissolve import (
    TILE_DEG,
    TILE_KEYS,
    max_tile_index,
    edges_from_arrow,
    tile_bounds,
    build_keyed_schema,
)
from swathkit.runtime import materialize, ensure_parallelism

_PIECE_FIELDS = """block_x bigint, block_y bigint, tips array<array<double>>, name string, strand string, place int,
    bulge double, line array<array<double>>, ring_area double, starts_at_corner boolean, ends_at_corner boolean,
    closing array<double>"""
# Position of the point-in-polygon probe along a hole's first edge, chosen to avoid points where other rings touch it.
_PROBE_FRACTION = 0.382


def _block_frame(
    block_x: int, block_y: int, block_tiles: int, tile_deg: float
) -> rings.Frame:
    """Return the bounds of a block of ``block_tiles`` tiles per side. Blocks are indexed from the south-west corner."""
    first_tiles = np.array([block_x, block_y]) * block_tiles - max_tile_index(tile_deg)
    west, south = tile_bounds(first_tiles, tile_deg)[0]
    east, north = tile_bounds(first_tiles + block_tiles - 1, tile_deg)[1]
    return rings.Frame(f"{block_tiles}.{block_x}.{block_y}", west, east, south, north)


def _trace_tiles(tiles: DataFrame, keys: list[str], tile_deg: float) -> DataFrame:
    schema = build_keyed_schema(tiles, keys, _PIECE_FIELDS)
    block_cols = (F.col(name) + max_tile_index(tile_deg) for name in TILE_KEYS)

    def trace_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges, offsets, rows = (
                edges_from_arrow(batch["edges"]),
                batch["edges"].offsets.to_numpy(),
                [],
            )
            for tile, start, end in zip(
                batch.drop_columns("edges").to_pylist(), offsets, offsets[1:]
            ):
                frame = _block_frame(tile["block_x"], tile["block_y"], 1, tile_deg)
                rows += (
                    tile | vars(piece)
                    for piece in rings.trace_tile_pieces(
                        edges.take(slice(start, end)), frame
                    )
                )
            yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    indexed_tiles = tiles.select(*keys, *block_cols, "edges").toDF(
        *keys, "block_x", "block_y", "edges"
    )
    return ensure_parallelism(indexed_tiles).mapInArrow(trace_partition, schema)


def _stitch_stage(
    pieces: DataFrame, keys: list[str], fan_in: int, block_tiles: int, tile_deg: float
) -> DataFrame:
    """Stitch the open pieces of each ``fan_in`` x ``fan_in`` group of blocks in one task, without their lines."""
    block_keys = [*keys, "block_x", "block_y"]
    arrow_schema = to_arrow_schema(pieces.schema)

    def stitch_block(group: pa.Table) -> pa.Table:
        (block,) = group.select(block_keys)[:1].to_pylist()
        frame = _block_frame(block["block_x"], block["block_y"], block_tiles, tile_deg)
        stitched = rings.stitch(
            (rings.Piece(**row) for row in group.drop_columns(block_keys).to_pylist()),
            frame,
        )
        return pa.Table.from_pylist(
            [block | vars(piece) for piece in stitched], arrow_schema
        )

    parent_block_cols = {
        name: F.expr(f"{name} div {fan_in}") for name in ("block_x", "block_y")
    }
    endpoints = (
        pieces.where(F.isnull("ring_area")).drop("line").withColumns(parent_block_cols)
    )
    # The endpoints are small but expensive to process, so pin the partition count to stop AQE from coalescing them.
    partitioned = endpoints.repartition(
        max(pieces.rdd.getNumPartitions(), 1), *block_keys
    )
    return partitioned.groupBy(*block_keys).applyInArrow(stitch_block, pieces.schema)


def build_stitching_stages(
    tiles: DataFrame, keys: list[str], tile_deg: float, fan_in: int
) -> list[DataFrame]:
    """Return each stage's pieces, starting with single tiles. Closed pieces (with a ``ring_area``) are final."""
    stages = [materialize(_trace_tiles(tiles, keys, tile_deg))]
    block_tiles = 1
    while block_tiles <= 2 * max_tile_index(tile_deg):
        block_tiles *= fan_in
        stages.append(
            materialize(_stitch_stage(stages[-1], keys, fan_in, block_tiles, tile_deg))
        )
    return stages


def _get_ring_pieces(stages: list[DataFrame], keys: list[str]) -> DataFrame:
    """Return the pieces of every closed ``ring``, each with its ``line`` joined back and its bounding ``box``."""
    pieces = reduce(DataFrame.union, stages)
    closed = pieces.where(F.isnotnull("ring_area")).drop(
        "block_x", "block_y", "tips", "bulge"
    )
    lines = pieces.where(F.isnull("ring_area") & F.isnotnull("line")).select(
        *keys, "name", "line"
    )
    rejoined = (
        closed.where(F.isnull("line"))
        .drop("line")
        .join(lines.hint("merge"), [*keys, "name"])
    )
    ring_pieces = (
        closed.where(F.isnotnull("line"))
        .unionByName(rejoined)
        .withColumnRenamed("strand", "ring")
    )
    return materialize(
        ring_pieces.withColumn("box", F.expr(geometry.bounds_sql("line")))
    )


def _match_holes_to_shells(
    pieces: DataFrame, keys: list[str], tile_deg: float
) -> DataFrame:
    """Find the smallest enclosing ``shell`` for each ``ring`` that is a hole.

    A probe point on the hole is joined only to shells whose bounding box covers its tile, and then only to their pieces
    in the same tile column. By ray casting, it is inside a shell if an odd number of its edges pass south of the point.
    """

    def tile_index(coord_column: str) -> Column:
        return F.least(
            F.greatest(F.floor(F.col(coord_column) / tile_deg), F.lit(-max_index)),
            F.lit(max_index),
        )

    def explode_tiles(
        df: DataFrame, tile_column: str, low: str, high: str
    ) -> DataFrame:
        return df.withColumn(
            tile_column,
            F.explode(F.sequence(tile_index(f"box.{low}"), tile_index(f"box.{high}"))),
        )

    max_index = max_tile_index(tile_deg)
    probe = (
        f"line[0][{i}] + {_PROBE_FRACTION}D * (line[1][{i}] - line[0][{i}]) AS {axis}"
        for i, axis in enumerate("xy")
    )
    holes = pieces.where("ring_area < 0 AND place = 0").selectExpr(
        *keys, "ring", *probe
    )
    holes = holes.withColumns({"tile_x": tile_index("x"), "tile_y": tile_index("y")})
    # A single-tile ring is one unclosed line. In other rings, each line ends on the meridian where the next begins.
    line_sql = "if(place = 0 AND closing IS NOT NULL, array_append(line, line[0]), line) AS line"
    shell_pieces = pieces.where("ring_area > 0").selectExpr(
        *keys, "ring AS shell", "ring_area", "box", line_sql
    )
    shells = shell_pieces.groupBy(*keys, "shell").agg(
        geometry.union_bbox("box").alias("box")
    )
    shells = explode_tiles(
        explode_tiles(shells, "tile_x", "west", "east"), "tile_y", "south", "north"
    )
    ray_intersects_box = "x BETWEEN box.west AND box.east AND y >= box.south"
    crossings = f"""size(filter({geometry.ring_edges_sql("line")}, e -> (e.x1 > x) != (e.x2 > x)
        AND ((e.x2 - e.x1) * (y - e.y1) > (e.y2 - e.y1) * (x - e.x1)) = (e.x2 > e.x1)))"""
    return (
        holes.join(shells.hint("merge"), [*keys, *TILE_KEYS])
        .where(f"{ray_intersects_box} AND y <= box.north")
        .drop("box")
        .join(
            explode_tiles(shell_pieces, "tile_x", "west", "east").hint("merge"),
            [*keys, "shell", "tile_x"],
        )
        .where(ray_intersects_box)
        .groupBy(*keys, "ring", "shell", "ring_area")
        .agg(F.expr(f"sum({crossings}) AS crossings"))
        .where("crossings % 2 = 1")
        .groupBy(*keys, "ring")
        .agg(F.min_by("shell", "ring_area").alias("shell"))
    )


def outline_pieces(
    tiles: DataFrame, keys: Sequence[str], tile_deg: float = TILE_DEG, fan_in: int = 16
) -> DataFrame:
    """Return each group's union as a seamless MultiPolygon, from ``tile_deg`` tiles dissolved without clipping.

    Each row holds consecutive ``positions`` from a single tile or block. Sorting by the string column ``position``
    yields the polygons, each an anticlockwise shell followed by its holes. ``begins`` is ``outline``, ``polygon`` or
    ``hole`` on the first row of each, and null on rows that continue a ring. Apart from polygon order and the starting
    vertex of each ring, the result is the same for any ``fan_in`` of at least 2.
    """
    keys = list(keys)
    pieces = _get_ring_pieces(
        build_stitching_stages(tiles, keys, tile_deg, fan_in), keys
    )
    assigned = pieces.where("ring_area > 0").withColumn("shell", F.col("ring"))
    if not (holes := pieces.where("ring_area < 0")).isEmpty():
        assigned = assigned.unionByName(
            holes.join(_match_holes_to_shells(pieces, keys, tile_deg), [*keys, "ring"])
        )

    n_skipped = "int(NOT starts_at_corner)"
    corners = f"slice(line, 1 + {n_skipped}, size(line) - {n_skipped} - int(NOT ends_at_corner))"
    ordered = materialize(
        assigned.selectExpr(
            *keys,
            "concat_ws(' ', shell, if(ring = shell, '', ring), lpad(place, 10, '0')) AS position",
            "if(place = 0, if(ring = shell, 'polygon', 'hole'), NULL) AS begins",
            f"array_compact(array_append({corners}, closing)) AS positions",
        ).where("size(positions) > 0")
    )
    # Only rows that begin a polygon can be first in their group, and the join key includes their position.
    starts = ordered.where("begins = 'polygon'")
    first_rows = starts.groupBy(*keys).agg(
        F.min("position").alias("position"), F.lit("outline").alias("first")
    )
    starts = starts.join(first_rows, [*keys, "position"], "left").withColumn(
        "begins", F.coalesce("first", "begins")
    )
    return materialize(
        ordered.where("NOT begins <=> 'polygon'").unionByName(starts.drop("first"))
    )
