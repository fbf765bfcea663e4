"""Inventory summaries by orbit and date.

Orbits are few and can be heavily skewed, so scenes are first aggregated to one row per orbit and date, which allows
partial aggregation before the shuffle. All windows run over aggregated rows, at most one per calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swathkit.functions import names
from swathkit.functions.values import positive_or_null
from swathkit.operators.catalog import PASS_KEYS

# Fixed size estimate for one scene's archive file.
SCENE_GB = 5


def estimate_terabytes(n_scenes: Column) -> Column:
    """Estimate the storage in terabytes for ``n_scenes`` scenes, assuming a fixed size per scene."""
    return n_scenes * SCENE_GB / 1000


def days_since_previous_date(*keys: str) -> Column:
    """Return days since the group's previous ``acq_date``, or null for the first. Dates must be unique per group."""
    return F.date_diff(
        "acq_date",
        F.lag("acq_date").over(Window.partitionBy(*keys).orderBy("acq_date")),
    )


def count_frames_per_date(
    scenes: DataFrame, order_by: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_frames``, the first scene and the first non-null direction per group, orbit and date.

    ``order_by`` defines which is first. Both are structs that start with the sort key, so they can be re-aggregated.
    """
    sort_key = F.struct(*order_by).alias("place")
    keyed_direction = F.when(
        F.isnotnull("flight_direction"), F.struct(sort_key, "flight_direction")
    )
    return scenes.groupBy(*keys, *PASS_KEYS).agg(
        F.count("*").alias("n_frames"),
        F.min(F.struct(sort_key, "platform", "scene_time")).alias("first_scene"),
        F.min(keyed_direction).alias("first_directed"),
    )


def build_acquisition_timeline(
    frame_counts: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the platform, gap in days and frame count per orbit and date from :func:`count_frames_per_date` output."""
    gap_days = F.coalesce(days_since_previous_date(*keys, "relative_orbit"), F.lit(0))
    return frame_counts.select(
        *keys,
        *PASS_KEYS,
        "first_scene.platform",
        gap_days.cast("smallint").alias("gap_days"),
        "n_frames"
    )


def summarize_inventory(frame_counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate :func:`count_frames_per_date` output by orbit: date range, counts, direction, UTC time and max gap."""
    return (
        frame_counts.withColumn(
            "gap", days_since_previous_date(*keys, "relative_orbit")
        )
        .groupBy(*keys, "relative_orbit")
        .agg(
            F.min("acq_date").alias("start_date"),
            F.max("acq_date").alias("stop_date"),
            F.count("*").alias("n_dates"),
            F.sum("n_frames").alias("n_frames"),
            F.min("first_directed")["flight_direction"].alias("direction"),
            F.date_format(F.min("first_scene")["scene_time"], "HH:mm:ss").alias("utc"),
            F.coalesce(F.max("gap"), F.lit(0)).alias("max_gap_days"),
        )
    )


def with_archive_size(summary: DataFrame, key: str) -> DataFrame:
    """Add ``archive_tb`` to an orbit summary: the estimated storage across all orbits in the row's inventory."""
    return summary.withColumn(
        "archive_tb",
        estimate_terabytes(F.sum("n_frames").over(Window.partitionBy(key))),
    )


def distinct_values(column: str) -> Column:
    """Collect distinct non-null values in ascending order; for low-cardinality columns (orbits, platforms, dates)."""
    return F.sort_array(F.collect_set(column))


def archive_size(scenes: DataFrame) -> DataFrame:
    """Summarize dated scenes in one row: frame, granule and date counts, estimated storage, orbits and platforms."""
    # Count distinct granules separately; a single aggregation would buffer all three sets once per granule.
    granule_count = scenes.agg(F.count_distinct("granule_name").alias("n_granules"))
    scene_stats = scenes.agg(
        F.count("*").alias("n_frames"),
        F.size(F.collect_set("acq_date")).cast("bigint").alias("n_dates"),
        distinct_values("relative_orbit").alias("orbits"),
        distinct_values("platform").alias("platforms"),
    )
    combined = scene_stats.unionByName(granule_count, allowMissingColumns=True)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns)).select(
        "n_frames",
        estimate_terabytes(F.col("n_frames")).alias("archive_tb"),
        "n_granules",
        estimate_terabytes(F.col("n_granules")).alias("distinct_tb"),
        "n_dates",
        "orbits",
        "platforms",
    )


def with_satellite_month(granules: DataFrame) -> DataFrame:
    """Add ``satellite``, parsed from the granule name, and ``month_start``, the first day of the acquisition month."""
    month_start = F.trunc("acq_date", "MM")
    return granules.withColumns(
        {"satellite": names.satellite("granule_name"), "month_start": month_start}
    )


def compute_monthly_growth(granules: DataFrame) -> DataFrame:
    """Compute granule count, known bytes and cumulative storage per satellite and month, filling in missing months."""
    metric_cols = ("n_granules", "known_bytes", "n_unsized")
    size = positive_or_null("size_bytes")
    satellite_window = Window.partitionBy("satellite").orderBy("month_start")
    months = (
        with_satellite_month(granules)
        .groupBy("satellite", "month_start")
        .agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0)), F.count_if(size.isNull()))
        .toDF("satellite", "month_start", *metric_cols)
        .withColumn(
            "total_tb", estimate_terabytes(F.sum("n_granules").over(satellite_window))
        )
        .withColumn(
            "lasts_until",
            F.coalesce(
                F.add_months(F.lead("month_start").over(satellite_window), -1),
                "month_start",
            ),
        )
        .withColumn(
            "month",
            F.explode(F.expr("sequence(month_start, lasts_until, INTERVAL 1 MONTH)")),
        )
    )
    zero_filled = (
        F.when(F.col("month") == F.col("month_start"), F.col(name))
        .otherwise(0)
        .alias(name)
        for name in metric_cols
    )
    return months.select(
        "satellite", F.col("month").alias("month_start"), *zero_filled, "total_tb"
    )


def split_series(scenes: DataFrame) -> DataFrame:
    """Return frame counts and dates per orbit and satellite/direction series; unlabeled scenes fall under ``other``."""
    series = F.coalesce(names.series_label(), F.lit("other")).alias("series")
    frame_counts = scenes.groupBy(series, *PASS_KEYS).count()
    return frame_counts.groupBy("series", "relative_orbit").agg(
        F.sum("count").alias("n_frames"), distinct_values("acq_date").alias("acq_dates")
    )
