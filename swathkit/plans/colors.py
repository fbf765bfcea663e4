"""Jobs that colorize product images. ``colors`` configures the limits, number of stops and wrap rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swathkit.functions.colors import (
    AMPLITUDE_SCALE,
    COHERENCE_SCALE,
    PHASE_SCALE,
    ColorOptions,
    ColorScale,
    matches_product_type,
)
from swathkit.operators import coloring
from swathkit.operators.lookup import Lookup
from swathkit.operators.products import PRODUCT_KEYS, deduplicate_lines, explode_pixels
from swathkit.runtime import materialize_table, resolve_output_folder, run_concurrently
from swathkit.sinks.products import write_color_stops
from swathkit.sinks.tables import write_and_read_back, write_table
from swathkit.sources.tables import read_table

DEFAULT_COLOR_OPTIONS = ColorOptions()


def write_color_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    colors: ColorOptions = DEFAULT_COLOR_OPTIONS,
) -> DataFrame:
    """Write the ``.cpt`` color table that viewers use for each product type, and return the color stops."""
    stops = coloring.build_color_stops(
        read_table(spark, data_dir, "color_ramps"), colors.scales(), colors.n_stops
    )
    write_color_stops(
        stops, resolve_output_folder(spark, output_dir, "write_color_tables")
    )
    return stops


def product_coloring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    colors: ColorOptions = DEFAULT_COLOR_OPTIONS,
) -> DataFrame:
    """Colorize each product according to its type, and return pixel counts and channel sums per product.

    Writes the color tables and the ``colored_lines`` table, which holds RGBA channel arrays for each image line.
    """
    folder = resolve_output_folder(spark, output_dir, "product_coloring_job")
    lines = deduplicate_lines(read_table(spark, data_dir, "product_lines"))
    colored = coloring.colorize_lines(
        lines, read_table(spark, data_dir, "color_ramps"), colors.scales()
    )
    written_lines, _ = run_concurrently(
        spark,
        lambda: write_and_read_back(colored, folder, "colored_lines"),
        lambda: write_color_tables(spark, data_dir, folder, colors=colors),
    )
    return coloring.compute_color_totals(written_lines)


def batch_color_stretch_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    colors: ColorOptions = DEFAULT_COLOR_OPTIONS,
) -> DataFrame:
    """Colorize images on a shared scale per batch and product type so they are comparable; return per-image totals.

    The scale spans the 2nd to 98th percentile unless limits are given. Writes the ``colored_lines`` table, color
    tables under ``color_tables/BATCH_ID``, and ``products_without_request``, which lists the products left uncolored.
    """
    folder = resolve_output_folder(spark, output_dir, "batch_color_stretch_job")
    table_names = ("product_lines", "pair_requests", "color_ramps")
    lines, requests, ramps = (read_table(spark, data_dir, name) for name in table_names)
    batched_lines = materialize_table(
        coloring.with_batch_ids(lines, requests), "batched-lines"
    )
    limits = Lookup.of(
        coloring.compute_batch_limits(batched_lines, colors), coloring.STRETCH_KEYS
    )
    stops = coloring.build_color_stops(
        ramps,
        coloring.build_stretched_scales(colors),
        colors.n_stops,
        limits.table.dropna(),
    )
    unmatched_products = (
        batched_lines.filter(F.isnull("batch_id")).select(*PRODUCT_KEYS).distinct()
    )
    written_lines, *_ = run_concurrently(
        spark,
        lambda: write_and_read_back(
            coloring.stretch_lines(batched_lines, limits, ramps, colors),
            folder,
            "colored_lines",
        ),
        lambda: write_color_stops(stops, f"{folder}/color_tables", "batch_id"),
        lambda: write_table(unmatched_products, folder, "products_without_request"),
    )
    return coloring.compute_stretch_totals(written_lines)


def _colorize_pixels(
    spark: SparkSession, data_dir: str, scale: ColorScale
) -> DataFrame:
    lines = read_table(spark, data_dir, "product_lines").filter(
        matches_product_type(scale.ramp)
    )
    pixels = explode_pixels(
        deduplicate_lines(lines).select(*PRODUCT_KEYS, "row_no", "samples")
    )
    return coloring.colorize(
        pixels, read_table(spark, data_dir, "color_ramps"), scale
    ).drop("value")


def colorize_coherence(
    spark: SparkSession, data_dir: str, *, colors: ColorOptions = DEFAULT_COLOR_OPTIONS
) -> DataFrame:
    """Map each coherence pixel to a color on a linear scale."""
    return _colorize_pixels(spark, data_dir, colors.scale(COHERENCE_SCALE))


def colorize_amplitude(
    spark: SparkSession, data_dir: str, *, colors: ColorOptions = DEFAULT_COLOR_OPTIONS
) -> DataFrame:
    """Map each amplitude pixel to grayscale on a log scale, since backscatter spans orders of magnitude."""
    return _colorize_pixels(spark, data_dir, colors.scale(AMPLITUDE_SCALE))


def colorize_wrapped_phase(
    spark: SparkSession, data_dir: str, *, colors: ColorOptions = DEFAULT_COLOR_OPTIONS
) -> DataFrame:
    """Map each unwrapped phase pixel to a cyclic color scale, where one fringe is half a wavelength of displacement."""
    return _colorize_pixels(spark, data_dir, colors.scale(PHASE_SCALE))


def approx_color_stretch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shared color scale limits for each batch and product type."""
    lines, requests = (
        read_table(spark, data_dir, name) for name in ("product_lines", "pair_requests")
    )
    return coloring.compute_color_stretch(lines, requests)
