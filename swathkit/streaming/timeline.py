"""Maintain each orbit's acquisition timeline from the stream of scene records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swathkit.operators.catalog import PASS_KEYS, filter_dated_scenes
from swathkit.operators.ranking import first_per_group
from swathkit.operators.summary import days_since_previous_date
from swathkit.sinks.tables import KeyedTable
from swathkit.streaming.feeds import AVAILABLE_NOW_TRIGGER, Trigger, start_update_query


def get_timeline_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of granule count, first publication time and days since the previous date, per orbit and date."""
    schema = "relative_orbit int, acq_date date, n_granules bigint, first_published timestamp, gap_days smallint"
    return KeyedTable(spark, f"{folder}/timeline", PASS_KEYS, schema)


def keep_timeline(
    scenes: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> list[StreamingQuery]:
    """Incrementally update :func:`get_timeline_table`. A late-arriving date also corrects the next date's gap."""
    table = get_timeline_table(scenes.sparkSession, folder)
    # Streaming queries do not support distinct aggregations. Instead, unpivot each record into two rows, one for its
    # granule and one for its publication time, and deduplicate them before aggregating.
    unpivot_expr = F.expr("stack(2, granule_name, NULL, NULL, processing_date)").alias(
        "granule", "published"
    )
    daily_stats = (
        filter_dated_scenes(scenes)
        .select(*PASS_KEYS, unpivot_expr)
        .dropDuplicates()
        .groupBy(*PASS_KEYS)
        .agg(
            F.count("granule").alias("n_granules"),
            F.min("published").alias("first_published"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Updated rows have a null gap_days, so they sort before the stored rows they replace.
        combined_df = table.read(before=batch_id).unionByName(
            batch_df, allowMissingColumns=True
        )
        latest_df = first_per_group(
            combined_df, PASS_KEYS, [F.asc_nulls_first("gap_days")]
        )
        gaps_df = latest_df.withColumn(
            "gap",
            F.coalesce(days_since_previous_date("relative_orbit"), F.lit(0)).cast(
                "smallint"
            ),
        )
        table.upsert(
            gaps_df.filter("NOT gap <=> gap_days").withColumn("gap_days", F.col("gap")),
            batch_id,
        )

    return [start_update_query(daily_stats, folder, "timeline", process_batch, trigger)]
