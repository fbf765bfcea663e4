"""Plans that publish finished raster products and analyse each batch's image stack."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swathkit.operators import displacement, products, stacks
from swathkit.operators.lookup import Lookup
from swathkit.operators.pairs import validate_requests
from swathkit.operators.patches import find_patches
from swathkit.operators.zonal import compute_region_statistics
from swathkit.plans.inputs import load_valid_requests
from swathkit.runtime import (
    materialize,
    materialize_table,
    resolve_output_folder,
    run_concurrently,
)
from swathkit.sinks.geotiff import write_geotiffs
from swathkit.sinks.products import write_stac_items
from swathkit.sinks.tables import write_and_read_back, write_table
from swathkit.sources.records import accepted
from swathkit.sources.tables import read_table


def _load_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_lines")


def product_catalog_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a STAC item for each product with its size, bounds, dates and value statistics."""
    items = materialize(
        products.build_catalog_items(
            _load_product_lines(spark, data_dir), load_valid_requests(spark, data_dir)
        )
    )
    write_stac_items(
        items, resolve_output_folder(spark, output_dir, "product_catalog_items")
    )
    return items


def product_overviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Downsample each product by 2, 4 and 8 for previews, and write ``overviews`` partitioned by factor."""
    overviews = products.build_overviews(
        products.deduplicate_lines(_load_product_lines(spark, data_dir))
    )
    return write_and_read_back(
        overviews,
        resolve_output_folder(spark, output_dir, "product_overviews"),
        "overviews",
        ["factor"],
    )


def cloud_geotiff_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each product's values as a cloud-optimised GeoTIFF and return the file listing."""
    return write_geotiffs(
        _load_product_lines(spark, data_dir),
        resolve_output_folder(spark, output_dir, "cloud_geotiff_export"),
    )


def color_geotiff_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each product as a colour-mapped, cloud-optimised GeoTIFF for web maps and return the file listing."""
    folder = resolve_output_folder(spark, output_dir, "color_geotiff_export")
    return write_geotiffs(
        _load_product_lines(spark, data_dir),
        folder,
        ramps=read_table(spark, data_dir, "color_ramps"),
    )


def roi_product_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zonal statistics per image and ROI bounding box to track a site's phase, coherence and amplitude."""
    zonal_stats = compute_region_statistics(
        _load_product_lines(spark, data_dir), read_table(spark, data_dir, "rois")
    )
    pair_dates = load_valid_requests(spark, data_dir).select(
        "pair_id", "reference_date", "secondary_date"
    )
    leading_columns = [
        "roi_id",
        *products.PRODUCT_KEYS,
        "reference_date",
        "secondary_date",
    ]
    stats_with_dates = Lookup.of(pair_dates, ["pair_id"]).join_to(
        zonal_stats, "roi_id", "left"
    )
    return stats_with_dates.select(
        *leading_columns, *stats_with_dates.drop(*leading_columns).columns
    )


def pair_displacement_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    half_wavelength_mm: float = displacement.HALF_WAVELENGTH_MM,
) -> DataFrame:
    """Convert each finished pair's phase to line-of-sight displacement in millimetres for every reliable pixel.

    Each image is detrended first, and its fitted offset and tilt are written to ``trends``. The result is written to
    ``displacement`` and to one GeoTIFF per pair, ``maps/PAIR_ID/change-mm.tif``. Pairs that have products but yield
    no map go to ``pairs_without_map``.
    """
    folder = resolve_output_folder(spark, output_dir, "pair_displacement_job")
    lines = _load_product_lines(spark, data_dir)
    validated_requests = validate_requests(read_table(spark, data_dir, "pair_requests"))
    pairs = materialize(displacement.validate_products(lines, validated_requests))
    masked_phase = materialize_table(
        displacement.mask_unreliable_phase(lines, accepted(pairs)), "reliable-phase"
    )
    trends = materialize(displacement.fit_trends(pairs, masked_phase))
    displacement_lines = displacement.compute_displacement_lines(
        masked_phase, accepted(trends), half_wavelength_mm
    )
    images = displacement_lines.withColumns(
        {
            "file_name": F.lit("change-mm"),
            "samples": F.col("samples").cast("array<float>"),
        }
    )
    pixels, *_ = run_concurrently(
        spark,
        lambda: write_and_read_back(
            displacement.explode_displacement_pixels(displacement_lines),
            folder,
            "displacement",
        ),
        lambda: write_geotiffs(images, f"{folder}/maps"),
        lambda: write_table(
            accepted(trends).select("pair_id", "n_pixels", "trend.*"), folder, "trends"
        ),
        lambda: write_table(
            trends.select("pair_id", "reject_reason").dropna(),
            folder,
            "pairs_without_map",
        ),
    )
    return pixels


def stack_mean_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each pixel's coherence over its batch to identify consistently reliable areas."""
    return stacks.compute_mean_coherence(
        _load_product_lines(spark, data_dir),
        read_table(spark, data_dir, "pair_requests"),
    )


def stack_phase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pixel's linear phase rate, in radians per year, from the pairs in which it is coherent."""
    return stacks.compute_phase_rate(
        _load_product_lines(spark, data_dir), load_valid_requests(spark, data_dir)
    )


def phase_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unwrapping errors by computing the closure phase of every date triplet in a batch."""
    return stacks.compute_closure_errors(
        _load_product_lines(spark, data_dir), load_valid_requests(spark, data_dir)
    )


def phase_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invert each batch's pairs into a per-pixel phase time series."""
    return stacks.invert_time_series(
        _load_product_lines(spark, data_dir), load_valid_requests(spark, data_dir)
    )


def coherent_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of reliable pixels, within which phase can be unwrapped consistently."""
    return find_patches(_load_product_lines(spark, data_dir))
