"""Resolve pair requests as they are submitted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swathkit.operators.lookup import Lookup
from swathkit.operators.pairs import (
    validate_requests,
    reject_without_scenes,
    with_scenes,
)
from swathkit.runtime import materialize, run_concurrently
from swathkit.sinks.tables import KeyedTable
from swathkit.sources.records import accepted, get_rejected_rows
from swathkit.streaming.feeds import AVAILABLE_NOW_TRIGGER, Trigger, start_update_query


def get_scene_list_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of scene URLs for each pair that is ready."""
    schema = "pair_id bigint, batch_id bigint, reference_urls array<string>, secondary_urls array<string>"
    return KeyedTable(spark, f"{folder}/scene_lists", ["pair_id"], schema)


def get_quarantine_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of rejected requests and their rejection reasons."""
    return KeyedTable(
        spark,
        f"{folder}/quarantine",
        ["pair_id"],
        "pair_id bigint, reject_reason string, raw string",
    )


def get_progress_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of running totals for each request batch."""
    schema = "batch_id bigint, n_requests bigint, n_ready bigint, n_scene_urls bigint, last_submitted timestamp"
    return KeyedTable(spark, f"{folder}/progress", ["batch_id"], schema)


def start_pair_preparation_stream(
    requests: DataFrame,
    passes: Lookup,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> list[StreamingQuery]:
    """Look up each request in the inventory ``passes`` and update the scene list, quarantine and progress tables."""
    spark = requests.sparkSession
    progress_table = get_progress_table(spark, folder)

    def process_batch(micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        validated_df = materialize(
            reject_without_scenes(with_scenes(micro_batch_df, passes))
        )
        increments = validated_df.selectExpr(
            "batch_id",
            "1L AS n_requests",
            "bigint(reject_reason IS NULL) AS n_ready",
            "if(reject_reason IS NULL, size(reference_urls) + size(secondary_urls), 0L) AS n_scene_urls",
            "submitted_at AS last_submitted",
        )
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("n_requests", "n_ready", "n_scene_urls")
        )
        totals = (
            progress_table.read(before=micro_batch_id)
            .join(increments.select("batch_id").distinct(), "batch_id", "left_semi")
            .unionByName(increments)
            .groupBy("batch_id")
            .agg(*sum_exprs, F.max("last_submitted").alias("last_submitted"))
        )
        run_concurrently(
            spark,
            lambda: get_scene_list_table(spark, folder).upsert(
                accepted(validated_df), micro_batch_id
            ),
            lambda: get_quarantine_table(spark, folder).upsert(
                get_rejected_rows(validated_df, "pair_id"), micro_batch_id
            ),
            lambda: progress_table.upsert(totals, micro_batch_id),
        )

    return [
        start_update_query(
            validate_requests(requests), folder, "pairs", process_batch, trigger
        )
    ]
