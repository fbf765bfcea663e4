"""Sessionize the stream of scene records into contiguous satellite passes.

Spark's session windows require a watermark and drop frames that arrive after it. Here a frame can bridge two passes no
matter how late it is, so each micro-batch is merged with the stored passes instead and only affected passes are
rewritten. Frames and passes are partitioned by month, and a micro-batch reads only the partitions it affects.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swathkit.functions.names import satellite
from swathkit.functions.values import month_number
from swathkit.operators.catalog import filter_dated_scenes
from swathkit.runtime import materialize, run_concurrently
from swathkit.sinks.tables import KeyedTable
from swathkit.streaming.feeds import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_update_query,
    get_affected_months,
)

MAX_GAP_SECONDS = 30

_TRACK_KEYS = ["satellite", "relative_orbit"]
_PASS_KEYS = [*_TRACK_KEYS, "first_time", "last_time"]


def _get_pass_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the pass table, which has one row for each month that a pass spans.

    When a pass is merged into another, its rows become tombstones with a null ``n_granules``.
    """
    time_fields = "first_time timestamp, last_time timestamp"
    schema = f"satellite string, relative_orbit int, {time_fields}, n_granules bigint, month int"
    return KeyedTable(
        spark,
        f"{folder}/passes",
        [*_TRACK_KEYS, "first_time", "month"],
        schema,
        partition_by="month",
    )


def _get_frame_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "satellite string, relative_orbit int, scene_time timestamp, granule_name string, month int"
    return KeyedTable(
        spark,
        f"{folder}/frames",
        [*_TRACK_KEYS, "scene_time", "granule_name"],
        schema,
        partition_by="month",
    )


def _explode_months() -> Column:
    return F.explode(F.sequence(month_number("first_time"), month_number("last_time")))


def read_passes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current passes with their time ranges, granule counts and whether they cross midnight."""
    df = _get_pass_table(spark, folder).read()
    passes = df.filter(
        F.isnotnull("n_granules") & (F.col("month") == month_number("first_time"))
    ).drop("month")
    return passes.withColumn(
        "crosses_midnight", F.to_date("first_time") != F.to_date("last_time")
    )


def _find_affected_passes(
    new_frames: DataFrame, existing_passes: DataFrame
) -> DataFrame:
    """Return the passes containing new frames. ``absorbs`` lists the time ranges of the stored passes merged into each."""
    # Frames in the same time bucket always share a pass, so pre-aggregate to give the window one row per bucket.
    time_buckets = new_frames.groupBy(
        *_TRACK_KEYS, F.floor(F.unix_seconds("scene_time") / MAX_GAP_SECONDS)
    ).agg(
        F.min("scene_time").alias("first_time"), F.max("scene_time").alias("last_time")
    )
    intervals = time_buckets.select(*_PASS_KEYS, F.lit(True).alias("is_new")).union(
        existing_passes.select(*_PASS_KEYS, F.lit(False))
    )
    track_window = Window.partitionBy(*_TRACK_KEYS).orderBy("first_time", "last_time")
    max_previous_end = F.max("last_time").over(
        track_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "gap", F.unix_seconds("first_time") - F.unix_seconds(max_previous_end)
        )
        .withColumn(
            "chain", F.count_if(F.col("gap") > MAX_GAP_SECONDS).over(track_window)
        )
        .groupBy(*_TRACK_KEYS, "chain")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.collect_list(
                F.when(~F.col("is_new"), F.struct("first_time", "last_time"))
            ).alias("absorbs"),
            F.bool_or("is_new").alias("is_touched"),
        )
        .filter("is_touched")
    )


def _count_granules(passes: DataFrame, frame_table: KeyedTable) -> DataFrame:
    """Recount the distinct granules per pass. Summing counts is unsafe, as merged passes may hold versions of one granule."""
    pass_days = passes.withColumn(
        "day", F.explode(F.sequence(F.to_date("first_time"), F.to_date("last_time")))
    )
    frames = frame_table.history(partitions=get_affected_months(pass_days, "day"))
    return (
        pass_days.join(
            frames.withColumn("day", F.to_date("scene_time")), [*_TRACK_KEYS, "day"]
        )
        .filter("scene_time BETWEEN first_time AND last_time")
        .groupBy(*_PASS_KEYS)
        .agg(F.count_distinct("granule_name").alias("n_granules"))
    )


def keep_passes(
    scenes: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> list[StreamingQuery]:
    """Incrementally update the passes read by :func:`read_passes`: sequences of frames at most 30 seconds apart."""
    spark = scenes.sparkSession
    pass_table = _get_pass_table(spark, folder)
    frame_table = _get_frame_table(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def merge_passes() -> DataFrame:
            time_bounds = (
                F.expr(f"scene_time {sign} INTERVAL {MAX_GAP_SECONDS} SECONDS")
                for sign in "-+"
            )
            existing_passes = pass_table.read(
                batch_id, get_affected_months(batch_df, *time_bounds)
            ).filter(F.isnotnull("n_granules"))
            return materialize(_find_affected_passes(batch_df, existing_passes))

        new_frames = batch_df.distinct().withColumn("month", month_number("scene_time"))
        _, affected_passes = run_concurrently(
            spark, lambda: frame_table.upsert(new_frames, batch_id), merge_passes
        )
        tombstones = F.expr(
            "filter(array_distinct(absorbs), old -> old.first_time != first_time)"
        )
        updates = _count_granules(affected_passes, frame_table).unionByName(
            affected_passes.select(*_TRACK_KEYS, F.inline(tombstones)), True
        )
        pass_table.upsert(updates.withColumn("month", _explode_months()), batch_id)

    frame_stream = (
        filter_dated_scenes(scenes)
        .withColumn("satellite", satellite("granule_name"))
        .select(*frame_table.keys)
    )
    return [start_update_query(frame_stream, folder, "passes", process_batch, trigger)]
