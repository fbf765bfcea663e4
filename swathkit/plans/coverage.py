"""Ground coverage of scenes, with overlaps counted once. Areas are planar, in square degrees."""

from pyspark.sql import DataFrame, SparkSession

from swathkit.functions.geometry import BBOX_FIELDS
from swathkit.operators import catalog, coverage, dissolve
from swathkit.operators.boundaries import outline_pieces
from swathkit.operators.summary import with_satellite_month
from swathkit.plans.inputs import (
    load_inventory_features,
    load_latest_scenes,
    load_valid_requests,
    load_roi_matches,
)
from swathkit.runtime import materialize, resolve_output_folder, run_concurrently
from swathkit.sinks.documents import write_documents
from swathkit.sinks.maps import build_outline_documents


def dissolve_orbit_footprints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dissolve each orbit's footprints, write the outline to ``ORBIT.geojson``, and return area, centroid and bounds."""
    keys = ["relative_orbit"]
    footprints = catalog.parse_footprint(
        catalog.filter_valid_orbit(load_latest_scenes(spark, data_dir))
    )
    tiles = materialize(dissolve.dissolve_footprints(footprints, keys))
    folder = resolve_output_folder(spark, output_dir, "dissolve_orbit_footprints")
    union_stats, outline_parts = run_concurrently(
        spark,
        lambda: materialize(dissolve.measure_unions(tiles, keys)),
        lambda: outline_pieces(tiles, keys),
    )
    write_documents(
        folder,
        *build_outline_documents(union_stats, outline_parts),
        file_set="outlines"
    )
    return union_stats.selectExpr(
        *keys,
        "n_shapes AS n_granules",
        "area",
        "centroid_x",
        "centroid_y",
        *BBOX_FIELDS
    )


def approx_covered_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area covered by SLC scenes per satellite and month.

    An approximation would suffice, but the tiled union is cheap enough that ``covered_area`` is exact up to rounding.
    """
    keys = ["satellite", "month_start"]
    scenes = catalog.parse_footprint(
        catalog.filter_valid_time(
            catalog.filter_slc(load_latest_scenes(spark, data_dir))
        )
    )
    union_stats = dissolve.measure_unions(
        dissolve.dissolve_footprints(with_satellite_month(scenes), keys), keys
    )
    return union_stats.selectExpr(
        *keys, "n_shapes AS n_granules", "summed_area", "area AS covered_area"
    )


def roi_coverage_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each region covered by each pass."""
    return coverage.compute_coverage_by_date(
        load_roi_matches(spark, data_dir, together=catalog.PASS_KEYS)
    )


def best_orbit_per_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the orbit that fully covers each region on the most dates."""
    return coverage.select_best_orbits(roi_coverage_by_date(spark, data_dir))


def pair_common_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area covered on both dates of each pair, which limits the extent of its interferogram."""
    return coverage.compute_common_area(
        load_valid_requests(spark, data_dir), load_inventory_features(spark, data_dir)
    )


def coverage_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SLC granules, dates and orbits per year for each cell of a global half-degree grid."""
    return coverage.build_coverage_grid(
        catalog.filter_valid_scenes(
            catalog.filter_slc(load_latest_scenes(spark, data_dir))
        )
    )
