"""Backfill plans. Each replays a stored table through a streaming job and returns the job's output table.

Rerunning a plan with the same ``output_dir`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from swathkit.operators.pairs import index_passes
from swathkit.plans.inputs import load_inventory_rows
from swathkit.runtime import resolve_output_folder
from swathkit.sinks.scene_index import INDEX_FOLDER, SceneIndex
from swathkit.sources.tables import read_table
from swathkit.streaming import alerts, catalog, orbits, pairs, passes, timeline
from swathkit.streaming.feeds import await_all, read_backfill_stream


def stream_reply_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a registry of every granule seen in search replies."""
    folder = resolve_output_folder(spark, output_dir, "stream_reply_ingest")
    await_all(
        catalog.keep_register(
            read_backfill_stream(spark, data_dir, "search_replies"), folder
        )
    )
    return catalog.get_registry_table(spark, folder).read()


def stream_catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest record for each granule, even when versions arrive out of order."""
    folder = resolve_output_folder(spark, output_dir, "stream_catalog_upsert")
    await_all(
        catalog.keep_catalog(read_backfill_stream(spark, data_dir, "scenes"), folder)
    )
    output_columns = (
        "processing_date",
        "first_published",
        "download_url",
        "scene_date",
        "relative_orbit",
        "size_bytes",
    )
    return (
        catalog.get_catalog_table(spark, folder)
        .read()
        .select("granule_name", *output_columns)
    )


def stream_catalog_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``scene_index`` incrementally, so that a granule is searchable as soon as its record arrives."""
    folder = resolve_output_folder(spark, output_dir, "stream_catalog_index")
    await_all(
        catalog.start_index_stream(
            read_backfill_stream(spark, data_dir, "scenes"), folder
        )
    )
    return SceneIndex(spark, f"{folder}/{INDEX_FOLDER}").contents()


def stream_acquisition_timeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each orbit's acquisition dates and the gaps between them."""
    folder = resolve_output_folder(spark, output_dir, "stream_acquisition_timeline")
    await_all(
        timeline.keep_timeline(read_backfill_stream(spark, data_dir, "scenes"), folder)
    )
    return timeline.get_timeline_table(spark, folder).read()


def stream_pass_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize incoming frames into satellite passes, which unlike calendar dates can span midnight."""
    folder = resolve_output_folder(spark, output_dir, "stream_pass_sessions")
    await_all(
        passes.keep_passes(read_backfill_stream(spark, data_dir, "scenes"), folder)
    )
    return passes.read_passes(spark, folder)


def stream_roi_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each new orbit and date over a monitored ROI."""
    folder = resolve_output_folder(spark, output_dir, "stream_roi_alerts")
    scene_stream = read_backfill_stream(spark, data_dir, "scenes")
    await_all(
        alerts.start_alert_stream(
            scene_stream, read_table(spark, data_dir, "rois"), folder
        )
    )
    return alerts.read_alerts(spark, folder)


def stream_precise_orbit_ready(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track which granules have a precise-orbit file and when it became available."""
    folder = resolve_output_folder(spark, output_dir, "stream_precise_orbit_ready")
    input_streams = (
        read_backfill_stream(spark, data_dir, table)
        for table in ("scenes", "orbit_listing")
    )
    await_all(orbits.keep_readiness(*input_streams, folder))
    return orbits.get_readiness_table(spark, folder).read().drop("month")


def stream_pair_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve incoming pair requests to scene URLs and track each batch's progress."""
    folder = resolve_output_folder(spark, output_dir, "stream_pair_preparation")
    request_stream = read_backfill_stream(spark, data_dir, "pair_requests")
    await_all(
        pairs.start_pair_preparation_stream(
            request_stream, index_passes(load_inventory_rows(spark, data_dir)), folder
        )
    )
    return pairs.get_progress_table(spark, folder).read()
