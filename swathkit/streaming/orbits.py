"""Track when each granule can be processed with precise orbits, from the streams of scene records and orbit files.

A stream-stream outer join would require a watermark, which would limit how long a granule can wait. Instead, the two
streams are unioned and aggregated, then joined through tables. The orbit file table has one row per day for each of
two satellites, so it can always be broadcast. Granules are partitioned by month, and only the partitions affected by
new orbit files are read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swathkit.functions.names import parse_granule_date
from swathkit.functions.values import month_number
from swathkit.operators.lookup import Lookup
from swathkit.operators.orbits import DAY_KEYS, granule_day, match_orbits
from swathkit.runtime import materialize
from swathkit.sinks.tables import KeyedTable
from swathkit.sources.orbits import parse_orbit_names
from swathkit.streaming.feeds import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_update_query,
    get_affected_months,
)


def get_readiness_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of each granule's earliest matching orbit file and when both were available (null if pending)."""
    schema = "granule_name string, first_published timestamp, orbit_file string, ready_at timestamp, month int"
    return KeyedTable(
        spark, f"{folder}/readiness", ["granule_name"], schema, partition_by="month"
    )


def keep_readiness(
    scenes: DataFrame,
    listing: DataFrame,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> list[StreamingQuery]:
    """Incrementally update :func:`get_readiness_table`. A granule and its orbit file may arrive in either order."""
    spark = scenes.sparkSession
    readiness_table = get_readiness_table(spark, folder)
    schema = "satellite string, serves_date date, orbit_file string, since timestamp"
    orbit_file_table = KeyedTable(spark, f"{folder}/orbit_files", DAY_KEYS, schema)

    granule_events = scenes.selectExpr("granule_name", "processing_date AS since")
    orbit_events = parse_orbit_names(listing).selectExpr(
        *DAY_KEYS, "created_at AS since", "file_name AS orbit_file"
    )
    earliest_events = (
        granule_events.unionByName(orbit_events, allowMissingColumns=True)
        .groupBy("granule_name", *DAY_KEYS)
        .agg(F.min(F.struct("since", "orbit_file")).alias("first"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        orbit_updates = batch_df.filter(F.isnull("granule_name")).select(
            *DAY_KEYS, "first.*"
        )
        orbit_file_table.upsert(orbit_updates, batch_id)

        existing_granules = readiness_table.history(
            batch_id, get_affected_months(orbit_updates, "serves_date")
        ).withColumns(granule_day("granule_name"))
        affected_granules = (
            existing_granules.join(F.broadcast(orbit_updates), DAY_KEYS, "left_semi")
            .select("granule_name", "first_published")
            .union(
                batch_df.filter(F.isnotnull("granule_name")).select(
                    "granule_name", "first.since"
                )
            )
            .groupBy("granule_name")
            .agg(F.min("first_published").alias("first_published"))
        )
        ready_at = F.when(
            F.isnotnull("orbit_file"), F.greatest("first_published", "since")
        )
        matched_df = match_orbits(
            affected_granules, Lookup(orbit_file_table.read(), DAY_KEYS, is_small=True)
        )
        month = F.coalesce(month_number(parse_granule_date("granule_name")), F.lit(0))
        readiness_table.upsert(
            matched_df.withColumns({"ready_at": ready_at, "month": month}), batch_id
        )

    return [
        start_update_query(earliest_events, folder, "readiness", process_batch, trigger)
    ]
