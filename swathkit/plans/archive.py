"""Catalog-wide reports.

The summary, timeline, size, series and count reports use the raw feed, including duplicates and all versions. The
other reports deduplicate to one record per granule.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swathkit.operators import estimates, revisits, summary
from swathkit.operators.catalog import (
    filter_dated_scenes,
    get_first_versions,
    filter_slc,
    filter_valid_time,
)
from swathkit.plans.inputs import load_latest_scenes
from swathkit.runtime import materialize, resolve_output_folder
from swathkit.sinks.documents import write_documents
from swathkit.sinks.inventories import acquisition_documents, summary_documents
from swathkit.sources.tables import read_table


def _load_dated_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_dated_scenes(read_table(spark, data_dir, "scenes"))


def orbit_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Give each orbit's span, dates, frames, direction and time of day; saved as ``inventory_summary.csv``."""
    frame_counts = summary.count_frames_per_date(
        _load_dated_scenes(spark, data_dir),
        ["scene_time", "granule_name", "processing_date"],
    )
    orbit_stats = materialize(
        summary.summarize_inventory(frame_counts).drop("max_gap_days")
    )
    write_documents(
        resolve_output_folder(spark, output_dir, "orbit_summary"),
        summary_documents(orbit_stats),
    )
    return orbit_stats.orderBy(F.desc("relative_orbit"))


def acquisition_timeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each orbit's dates with platform, gap and frame count, and write one ``acquisitions_ORBIT.csv`` per orbit."""
    frame_counts = summary.count_frames_per_date(
        _load_dated_scenes(spark, data_dir), ["granule_name", "processing_date"]
    )
    timeline = materialize(summary.build_acquisition_timeline(frame_counts))
    folder = resolve_output_folder(spark, output_dir, "acquisition_timeline")
    write_documents(folder, acquisition_documents(timeline), file_set="acquisitions")
    return timeline


def archive_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row storage estimate for the catalog's scenes, with and without duplicates."""
    return summary.archive_size(_load_dated_scenes(spark, data_dir))


def archive_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly growth of each satellite's SLC archive."""
    return summary.compute_monthly_growth(
        filter_valid_time(filter_slc(load_latest_scenes(spark, data_dir)))
    )


def platform_direction_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each orbit's acquisition dates, grouped by satellite and flight direction."""
    return summary.split_series(_load_dated_scenes(spark, data_dir))


def revisit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revisit interval statistics for each frame's SLC acquisitions."""
    return revisits.compute_revisit_statistics(
        filter_dated_scenes(filter_slc(load_latest_scenes(spark, data_dir)))
    )


def missing_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each pass's SLC frame sequence that would prevent stitching a pair."""
    return revisits.find_missing_frames(
        filter_dated_scenes(filter_slc(load_latest_scenes(spark, data_dir)))
    )


def approx_catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct granule and date counts by orbit and year in a single scan, without deduplicating the feed."""
    return estimates.estimate_catalog_counts(_load_dated_scenes(spark, data_dir))


def approx_publication_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the typical and worst-case latency from acquisition to a granule's first publication."""
    return estimates.estimate_publication_delay(
        filter_valid_time(get_first_versions(read_table(spark, data_dir, "scenes")))
    )
