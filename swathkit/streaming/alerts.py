"""Generate alerts for monitored regions from the stream of scene records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swathkit.functions.values import month_number
from swathkit.operators.catalog import PASS_KEYS
from swathkit.operators.search import is_searchable, search_by_roi
from swathkit.runtime import materialize
from swathkit.sinks.tables import KeyedTable
from swathkit.streaming.feeds import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_update_query,
    get_affected_months,
)

_ALERT_KEYS = ["roi_id", *PASS_KEYS]


def get_alert_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the alert table, partitioned by acquisition month. Each version holds one micro-batch's alerts."""
    schema = "roi_id bigint, relative_orbit int, acq_date date, trigger_granule string, month int"
    return KeyedTable(
        spark, f"{folder}/alerts", _ALERT_KEYS, schema, partition_by="month"
    )


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read all alerts raised so far."""
    return get_alert_table(spark, folder).history().drop("month", "version")


def start_alert_stream(
    scenes: DataFrame,
    rois: DataFrame,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> list[StreamingQuery]:
    """Append one alert per region, orbit and date when the first record matching the region's search arrives.

    Each micro-batch is searched as a static table, so skewed grid cells are split according to their scene count.
    The alert table is the job's only state, and a micro-batch reads only the month partitions it has matches in.
    """
    table = get_alert_table(scenes.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        matches = search_by_roi(materialize(batch_df), rois)
        candidates = materialize(
            matches.groupBy(*_ALERT_KEYS).agg(
                F.min("granule_name").alias("trigger_granule")
            )
        )
        existing_alerts = table.history(
            batch_id, get_affected_months(candidates, "acq_date")
        )
        table.upsert(
            candidates.join(existing_alerts, _ALERT_KEYS, "left_anti").withColumn(
                "month", month_number("acq_date")
            ),
            batch_id,
        )

    return [
        start_update_query(
            scenes.filter(is_searchable()), folder, "alerts", process_batch, trigger
        )
    ]
