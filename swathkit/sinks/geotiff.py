"""Write products as cloud-optimised GeoTIFF files.

Raster lines are split and grouped into tiles, which are compressed in parallel on the executors. Building a file's
header needs only the tile sizes, not their data, so no task ever holds a whole image in memory.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swathkit.functions.batched import batched_udf
from swathkit.functions.names import product_path
from swathkit.operators.coloring import colorize_lines
from swathkit.operators.products import (
    OVERVIEW_FACTORS,
    PRODUCT_KEYS,
    deduplicate_lines,
    build_overview_lines,
)
from swathkit.runtime import materialize, with_columns_evaluated_once
from swathkit.sinks.documents import Documents, numeric_position, write_documents
from swathkit.sinks.entries import DocumentLayout
from swathkit.sinks.tiff_format import encode_header, encode_tiles

TILE_SIZE = 256


def _compute_raster_grids(lines_df: DataFrame, tile_size: int) -> DataFrame:
    """Compute each product's dimensions and georeferencing.

    An image smaller than one tile uses the smallest valid TIFF tile size that covers it.
    """
    extents_df = lines_df.groupBy(*PRODUCT_KEYS).agg(
        F.expr("greatest(max(size(samples)), 1) AS width"),
        F.expr("max(row_no) + 1 AS height"),
        F.expr("min_by(north + row_no * step_deg, row_no) AS north"),
        F.expr("min_by(west, row_no) AS west"),
        F.expr("min_by(step_deg, row_no) AS step_deg"),
    )
    effective_tile_size = F.expr(
        f"int(least({tile_size}, 16 * ceil(greatest(width, height) / 16)))"
    ).alias("tile_size")
    return extents_df.select(
        *PRODUCT_KEYS,
        F.struct(
            "width", "height", "north", "west", "step_deg", effective_tile_size
        ).alias("grid"),
    )


def _build_tiles(
    lines_df: DataFrame, grids_df: DataFrame, factors: Sequence[int], tile_size: int
) -> DataFrame:
    """Build all tiles at every resolution, including empty ones, each with its ``runs`` of adjacent pixels.

    Tile grid positions are combined with the runs by a union and aggregation, because a join would require another
    sort of all the pixels in each task.
    """
    segments = F.expr(
        f"""transform(sequence(0, size(samples) - 1, {tile_size}), start ->
        named_struct('col_no', start, 'samples', slice(samples, start + 1, {tile_size})))"""
    )
    full_res_df = lines_df.filter("size(samples) > 0").select(
        *PRODUCT_KEYS, F.lit(1).alias("factor"), "row_no", "samples"
    )
    block_means = F.expr(
        "transform(blocks, block -> float(try_divide(block.total, block.n)))"
    )
    overviews_df = with_columns_evaluated_once(
        build_overview_lines(lines_df, factors), samples=block_means
    ).drop("blocks")
    runs_df = full_res_df.union(overviews_df).select(
        *PRODUCT_KEYS, "factor", "row_no", F.inline(segments)
    )

    tile_runs_df = runs_df.select(
        *PRODUCT_KEYS,
        "factor",
        *(
            F.expr(f"{axis}_no div {tile_size} AS tile_{axis}")
            for axis in ("row", "col")
        ),
        F.struct("row_no", "col_no", "samples").alias("run"),
    )
    return (
        grids_df.withColumn("factor", F.explode(F.lit([1, *factors])))
        .withColumn(
            "tile_row",
            F.expr(
                f"explode(sequence(0, (grid.height - 1) div (factor * {tile_size})))"
            ),
        )
        .withColumn(
            "tile_col",
            F.expr(
                f"explode(sequence(0, (grid.width - 1) div (factor * {tile_size})))"
            ),
        )
        .unionByName(tile_runs_df, allowMissingColumns=True)
        .groupBy(*PRODUCT_KEYS, "factor", "tile_row", "tile_col")
        .agg(
            F.first("grid", ignorenulls=True).alias("grid"),
            F.collect_list("run").alias("runs"),
        )
        .filter(F.isnotnull("grid"))
    )


def _compressed(tiles: DataFrame, ramps: DataFrame | None) -> DataFrame:
    """Encode each tile into a ``data`` column of Deflate-compressed floats, or RGBA colours if ``ramps`` is given.

    Tiles stream through ``mapInArrow``. With a UDF, Spark would buffer their samples and colours until it returns.
    """
    pixels_df = tiles.withColumn("samples", F.flatten("runs.samples"))
    if ramps is None:
        values = "transform(samples, v -> if(abs(v) < float('inf'), v, float('nan')))"
    else:
        pixels_df = colorize_lines(pixels_df, ramps)
        values = "transform(alpha, (a, i) -> red[i] | green[i] << 8 | blue[i] << 16 | a << 24)"
    offsets = "transform(runs, run -> run.row_no % grid.tile_size * grid.tile_size + run.col_no % grid.tile_size)"
    lengths = "transform(runs, run -> size(run.samples))"
    passthrough_cols = tiles.drop("runs").columns

    def compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(passthrough_cols).append_column(
                "data", encode_tiles(*batch["content"].flatten())
            )

    contents_df = pixels_df.selectExpr(
        *passthrough_cols,
        f"struct(grid.tile_size, {offsets}, {lengths}, {values}) AS content",
    )
    return contents_df.mapInArrow(
        compress_batches,
        tiles.selectExpr(*passthrough_cols, "binary(NULL) AS data").schema,
    )


def write_geotiffs(
    lines_df: DataFrame,
    folder: str,
    ramps: DataFrame | None = None,
    factors: Sequence[int] = OVERVIEW_FACTORS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Write ``PAIR_ID/FILE_NAME.tif`` for every product, and return each file's grid, tile count and size in bytes.

    Pixels are 32-bit floats with NaN as nodata, or RGBA colours if ``ramps`` is given. Overviews are downsampled by
    averaging the values. ``tile_size`` must be a multiple of 16.
    """
    lines_df = materialize(deduplicate_lines(lines_df))
    tiles_df = materialize(
        _compressed(
            _build_tiles(
                lines_df, _compute_raster_grids(lines_df, tile_size), factors, tile_size
            ),
            ramps,
        )
    )

    # Write the coarsest overviews first so that a viewer can render a preview from just the start of the file.
    tile_order = F.concat(
        *map(
            numeric_position,
            (max(factors) - F.col("factor"), F.col("tile_row"), F.col("tile_col")),
        )
    )
    header = batched_udf(encode_header, "binary")(
        "grid", "tiles.factor", "tiles.size", F.lit(ramps is not None)
    )
    tile_index = F.sort_array(
        F.collect_list(F.struct(tile_order, "factor", F.length("data").alias("size")))
    )
    headers_df = materialize(
        tiles_df.groupBy(*PRODUCT_KEYS, "grid")
        .agg(
            tile_index.alias("tiles"),
            F.count("*").alias("n_tiles"),
            F.sum(F.length("data")).alias("tile_bytes"),
        )
        .withColumn("data", header)
        .drop("tiles")
    )

    path = product_path(".tif")
    sections = ((headers_df, F.lit("")), (tiles_df, tile_order))
    documents = (
        Documents(df, DocumentLayout(), path, position, F.col("data"))
        for df, position in sections
    )
    write_documents(folder, *documents, file_set="images")
    return headers_df.select(
        *PRODUCT_KEYS,
        path.alias("file_path"),
        "grid.*",
        F.lit(len(factors)).alias("n_overviews"),
        "n_tiles",
        (F.length("data") + F.col("tile_bytes")).alias("n_bytes"),
    )
