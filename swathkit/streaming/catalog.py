"""Maintain tables with one row per granule from the streams of scene records and search replies.

Records can arrive months late and must not be dropped, so no watermarks are used. State is one row per granule.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swathkit.sinks.scene_index import INDEX_FOLDER, SceneIndex
from swathkit.sinks.tables import KeyedTable
from swathkit.sources.records import accepted, get_rejected_rows
from swathkit.sources.replies import read_search_json
from swathkit.sources.tables import SCHEMAS
from swathkit.streaming.feeds import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_append_query,
    start_update_query,
)


def get_catalog_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of each granule's latest raw record and first publication time."""
    schema = f"{SCHEMAS['scenes']}, first_published timestamp"
    return KeyedTable(spark, f"{folder}/live_catalog", ["granule_name"], schema)


def keep_catalog(
    scenes: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> list[StreamingQuery]:
    """Upsert each micro-batch of scenes into :func:`get_catalog_table`. Older versions never overwrite newer ones."""
    latest_per_granule = scenes.groupBy("granule_name").agg(
        F.max_by(
            F.struct(*scenes.drop("granule_name").columns), "processing_date"
        ).alias("latest"),
        F.min("processing_date").alias("first_published"),
    )
    catalog_df = latest_per_granule.select(
        "granule_name", "latest.*", "first_published"
    )
    return [
        start_update_query(
            catalog_df,
            folder,
            "catalog",
            get_catalog_table(scenes.sparkSession, folder).upsert,
            trigger,
        )
    ]


def start_index_stream(
    scenes: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> list[StreamingQuery]:
    """Add each micro-batch to the ``SceneIndex`` in ``folder``. Searches can read the index concurrently."""
    index = SceneIndex(scenes.sparkSession, f"{folder}/{INDEX_FOLDER}")
    return [
        start_update_query(
            scenes, folder, "index", lambda batch_df, _: index.add(batch_df), trigger
        )
    ]


def get_registry_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of each granule's first and last seen times, record count and latest URL in search replies."""
    schema = "granule_name string, first_seen timestamp, last_seen timestamp, n_records bigint, download_url string"
    return KeyedTable(spark, f"{folder}/register", ["granule_name"], schema)


def keep_register(
    replies: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> list[StreamingQuery]:
    """Incrementally update :func:`get_registry_table` and append rejected records to the ``quarantine`` table."""
    parsed_df = read_search_json(replies)
    registry_df = (
        accepted(parsed_df)
        .groupBy("granule_name")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count("*").alias("n_records"),
            F.max_by(
                "download_url", F.struct("fetched_at", "reply_id", "record_no")
            ).alias("download_url"),
        )
    )
    return [
        start_update_query(
            registry_df,
            folder,
            "register",
            get_registry_table(replies.sparkSession, folder).upsert,
            trigger,
        ),
        start_append_query(
            get_rejected_rows(parsed_df, "reply_id", "record_no"),
            folder,
            "quarantine",
            trigger,
        ),
    ]
