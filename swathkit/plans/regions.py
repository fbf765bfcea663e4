"""Plans that prepare regions of interest (ROIs) for searching and processing."""

from pyspark.sql import DataFrame, SparkSession

from swathkit.functions import geometry
from swathkit.operators import regions
from swathkit.operators.region_groups import find_overlap_groups
from swathkit.plans.inputs import load_region_rows
from swathkit.runtime import resolve_output_folder, ensure_parallelism
from swathkit.sinks.inventories import write_roi
from swathkit.sources.tables import read_table


def roi_file_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ROI file's search bounding box, or a status explaining why it has none."""
    return regions.roi_bounds(load_region_rows(spark, data_dir)).select(
        "file_id", "status", "box.*"
    )


def roi_convex_hulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the convex hull of each ROI feature, and its area with and without the buffer."""
    return regions.convex_hulls(load_region_rows(spark, data_dir))


def write_roi_bounds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each valid ROI bounding box to ``ROI_ID/snwe.json``, ``.wkt`` and ``.txt``, and return their contents."""
    rois = ensure_parallelism(read_table(spark, data_dir, "rois")).filter(
        geometry.has_valid_bounds()
    )
    formatted_bounds = regions.describe_boxes(
        rois.select("roi_id", geometry.bbox_from_columns().alias("box"))
    )
    write_roi(
        formatted_bounds,
        resolve_output_folder(spark, output_dir, "write_roi_bounds"),
        "roi_id",
    )
    return formatted_bounds.drop("box")


def dem_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DEM extents to prepare, each with the number of ROIs that can share it."""
    return regions.dem_extents(read_table(spark, data_dir, "rois"))


def roi_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ROIs whose bounding boxes largely overlap, so that each group needs only one search."""
    return find_overlap_groups(read_table(spark, data_dir, "rois"))
