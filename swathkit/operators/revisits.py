"""Revisit interval and coverage gap analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swathkit.functions.names import ASCENDING, DESCENDING
from swathkit.operators.summary import days_since_previous_date

# Days between repeat passes of one satellite over the same track.
REPEAT_CYCLE_DAYS = 12


def compute_revisit_statistics(scenes: DataFrame) -> DataFrame:
    """Summarize the gaps between acquisition dates per orbit and frame, including the start date of the longest gap."""
    frame_keys = ("relative_orbit", "frame_number")
    dates = (
        scenes.filter(F.isnotnull("frame_number"))
        .select(*frame_keys, "acq_date")
        .distinct()
    )
    gap_sort_key = F.when(
        F.isnotnull("gap"),
        F.struct(-F.col("gap"), F.date_sub("acq_date", "gap").alias("start")),
    )
    return (
        dates.withColumn("gap", days_since_previous_date(*frame_keys))
        .groupBy(*frame_keys)
        .agg(
            F.count("*").alias("n_dates"),
            F.min("gap").alias("min_gap_days"),
            F.median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            F.min(gap_sort_key)["start"].alias("outage_start"),
            F.count_if(F.col("gap") > REPEAT_CYCLE_DAYS).alias("n_long_gaps"),
        )
    )


def find_missing_frames(scenes: DataFrame) -> DataFrame:
    """Return each range of missing frame numbers between the first and last frame of a pass."""
    pass_keys = ("relative_orbit", "flight_direction", "acq_date")
    valid_df = scenes.filter(
        F.col("flight_direction").isin(ASCENDING, DESCENDING)
        & F.isnotnull("frame_number")
    )
    next_frame = F.lead("frame_number").over(
        Window.partitionBy(*pass_keys).orderBy("frame_number")
    )
    return (
        valid_df.select(*pass_keys, "frame_number")
        .distinct()
        .withColumn("next_frame", next_frame)
        .filter("next_frame - 1 > frame_number")
        .selectExpr(
            *pass_keys,
            "frame_number + 1 AS first_missing",
            "next_frame - 1 AS last_missing",
            "next_frame - 1 - frame_number AS n_missing",
        )
    )


def match_opposite_passes(
    matches: DataFrame, max_days: int = REPEAT_CYCLE_DAYS
) -> DataFrame:
    """Match each ascending pass over a region to the nearest descending pass within ``max_days``.

    Ties go to the earlier date, then the lower orbit. The as-of join is implemented as a window over one row per
    region and day, which avoids a many-to-many join between passes.
    """

    def orbit_if(direction: str):
        return F.when(F.col("flight_direction") == direction, F.col("relative_orbit"))

    daily_passes = matches.groupBy("roi_id", "acq_date").agg(
        F.collect_set(orbit_if(ASCENDING)).alias("ascending"),
        F.min(orbit_if(DESCENDING)).alias("desc_orbit"),
    )
    desc_pass = F.when(
        F.isnotnull("desc_orbit"),
        F.struct(F.col("acq_date").alias("desc_date"), "desc_orbit"),
    )
    date_window = Window.partitionBy("roi_id").orderBy(F.unix_date("acq_date"))
    neighbours = {
        "earlier": F.max(desc_pass).over(date_window.rangeBetween(-max_days, 0)),
        "later": F.min(desc_pass).over(date_window.rangeBetween(1, max_days)),
    }
    later_is_nearer = F.date_diff("later.desc_date", "acq_date") < F.date_diff(
        "acq_date", "earlier.desc_date"
    )
    return (
        daily_passes.withColumns(neighbours)
        .withColumn(
            "nearest",
            F.when(later_is_nearer, F.col("later")).otherwise(
                F.coalesce("earlier", "later")
            ),
        )
        .select(
            "roi_id",
            F.explode("ascending").alias("asc_orbit"),
            F.col("acq_date").alias("asc_date"),
            "nearest.desc_orbit",
            "nearest.desc_date",
            F.date_diff("nearest.desc_date", "acq_date").alias("offset_days"),
        )
    )
