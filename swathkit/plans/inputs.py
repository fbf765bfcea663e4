"""Input table loaders shared by most plans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from swathkit.functions.geometry import BBOX_FIELDS, bbox_from_columns, has_valid_bounds
from swathkit.operators.catalog import get_latest_versions, get_latest_versions_where
from swathkit.operators.pairs import filter_valid_requests
from swathkit.operators.search import is_searchable, search_by_roi
from swathkit.sinks.scene_index import SceneIndex
from swathkit.sources.inventories import load_inventories, read_inventory
from swathkit.sources.records import accepted
from swathkit.sources.regions import read_any_roi, read_roi
from swathkit.sources.tables import read_table


def load_latest_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest raw record for each granule."""
    return get_latest_versions(read_table(spark, data_dir, "scenes"))


def load_searchable_scenes(
    spark: SparkSession, data_dir: str, beam_mode: str | None = None
) -> DataFrame:
    """Load the latest raw record for each granule, keeping only searchable scene types."""
    return get_latest_versions_where(
        read_table(spark, data_dir, "scenes"), is_searchable(beam_mode)
    )


def load_scenes_for_regions(
    regions: DataFrame,
    data_dir: str,
    index_path: str | None,
    beam_mode: str | None = None,
) -> DataFrame:
    """Load searchable scenes; with ``index_path``, only those near a region's ``box`` or its four bounds columns."""
    if not index_path:
        return load_searchable_scenes(regions.sparkSession, data_dir, beam_mode)
    boxes = (
        regions
        if "box" in regions.columns
        else regions.filter(has_valid_bounds()).withColumn("box", bbox_from_columns())
    )
    return (
        SceneIndex(regions.sparkSession, index_path)
        .near(boxes)
        .filter(is_searchable(beam_mode))
    )


def load_roi_matches(
    spark: SparkSession,
    data_dir: str,
    index_path: str | None = None,
    together: Sequence[str] = (),
) -> DataFrame:
    """Join each region to the granules that match its search."""
    rois = read_table(spark, data_dir, "rois")
    return search_by_roi(
        load_scenes_for_regions(rois, data_dir, index_path), rois, together=together
    )


def load_inventory_rows(
    spark: SparkSession,
    data_dir: str,
    files: str | None = None,
    include_bounds: bool = False,
    verbatim: bool = False,
) -> DataFrame:
    """Load parsed inventories, including rejected rows. ``include_bounds`` adds each inventory's search bounds."""
    if files:
        return load_inventories(
            spark, files, boxes=include_bounds, verbatim=verbatim
        ).drop("saved_at", "path")
    inventory_files = read_table(spark, data_dir, "inventory_files").select(
        "inventory_id", *(BBOX_FIELDS if include_bounds else ()), "body"
    )
    return read_inventory(inventory_files, verbatim)


def load_inventory_features(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Load the valid features from all parseable inventories."""
    return accepted(load_inventory_rows(spark, data_dir, files))


def load_region_rows(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Load parsed region files, including rejected rows. Raw ``files`` may use any supported format and CRS."""
    return (read_any_roi if files else read_roi)(
        read_table(spark, data_dir, "roi_files", files)
    )


def load_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid pair requests."""
    return filter_valid_requests(read_table(spark, data_dir, "pair_requests"))
