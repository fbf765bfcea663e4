"""Scene coverage statistics per region, per pair and on a global grid."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swathkit.functions.values import clamp
from swathkit.operators.catalog import PASS_KEYS
from swathkit.operators.dissolve import (
    compute_areas_in_boxes,
    dissolve_footprints,
    measure_unions,
    merge_tiles,
)
from swathkit.operators.intersection import (
    confirm,
    is_candidate,
    split_parts,
    with_surrounds,
)
from swathkit.operators.lookup import Lookup
from swathkit.operators.pairs import INVENTORY_PASS_KEYS, PAIR_KEYS, ROLES
from swathkit.operators.summary import days_since_previous_date
from swathkit.runtime import materialize, with_columns_evaluated_once

FULL_COVERAGE_THRESHOLD = 0.99
# Area differences below this tolerance, in square degrees, are treated as floating-point error.
_AREA_EPSILON = 1e-11


def compute_coverage_by_date(matches: DataFrame) -> DataFrame:
    """Compute the fraction of each region's bounding box covered by each pass and by its best single frame.

    A single frame often contains the whole box, so frames are only clipped and unioned for passes where none does.
    """
    keys = ["roi_id", *PASS_KEYS]
    box_area = F.expr("(box.east - box.west) * (box.north - box.south)")
    partial_shape = F.when(~F.col("surrounds"), F.col("shape")).alias("shape")
    pass_window = Window.partitionBy(*keys)
    n_frames = F.count("*").over(pass_window)
    n_partial = F.count("shape").over(pass_window)
    frames = (
        with_surrounds(matches.filter(box_area > 0))
        .select(*keys, "box", partial_shape)
        .withColumns({"n_frames": n_frames, "is_held": n_partial < n_frames})
        .withColumns(
            {"box_area": box_area, "shape": F.when(~F.col("is_held"), F.col("shape"))}
        )
        .sortWithinPartitions(*keys)
    )
    return compute_areas_in_boxes(
        frames, [*keys, "n_frames", "is_held", "box_area"]
    ).selectExpr(
        *keys,
        "n_frames",
        "if(is_held, 1D, least(greatest(area, 0D) / box_area, 1D)) AS covered_share",
        "if(is_held, 1D, greatest(least(largest_area, area, box_area), 0D) / box_area) AS best_frame_share",
    )


def select_best_orbits(
    coverage: DataFrame, min_coverage: float = FULL_COVERAGE_THRESHOLD
) -> DataFrame:
    """Select the orbit with the most fully covered dates for each region.

    Ties are broken by the shortest maximum gap between dates, then by the lowest orbit number.
    """
    orbit_stats = (
        coverage.filter(F.col("covered_share") >= min_coverage)
        .withColumn("gap", days_since_previous_date("roi_id", "relative_orbit"))
        .groupBy("roi_id", "relative_orbit")
        .agg(
            F.count("*").alias("n_full_dates"),
            F.min("acq_date").alias("start_date"),
            F.max("acq_date").alias("stop_date"),
            F.coalesce(F.max("gap"), F.lit(0)).alias("max_gap_days"),
        )
    )
    best = F.min_by(
        F.struct(*orbit_stats.columns[1:]),
        F.struct(-F.col("n_full_dates"), "max_gap_days", "relative_orbit"),
    )
    best_orbits = orbit_stats.groupBy("roi_id").agg(
        best.alias("best"), F.count("*").cast("int").alias("n_orbits")
    )
    return best_orbits.select("roi_id", "best.*", "n_orbits")


def compute_common_area(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Compute the area covered on each date, and the overlap, for each valid request with scenes on both dates.

    Each date is dissolved once and each distinct date pair is unioned once, however many requests refer to them. The
    overlap follows from inclusion-exclusion: the sum of the two areas minus the area of their union.
    """
    pairs = requests.select(*PAIR_KEYS).distinct()
    pair_dates = pairs.select(
        "*",
        F.posexplode(F.array(*(f"{role}_date" for role in ROLES))).alias(
            "role_no", "acq_date"
        ),
    )
    footprints = features.select(*INVENTORY_PASS_KEYS, "shape").join(
        pair_dates, INVENTORY_PASS_KEYS, "left_semi"
    )
    pass_tiles = materialize(dissolve_footprints(footprints, INVENTORY_PASS_KEYS))

    date_areas = (
        pair_dates.join(
            measure_unions(pass_tiles, INVENTORY_PASS_KEYS), INVENTORY_PASS_KEYS
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            *(
                F.expr(f"max(if(role_no = {n}, area, NULL)) AS {role}_area")
                for n, role in enumerate(ROLES)
            )
        )
        .dropna()
    )
    union_areas = measure_unions(
        merge_tiles(pair_dates.join(pass_tiles, INVENTORY_PASS_KEYS), PAIR_KEYS),
        PAIR_KEYS,
    )
    overlap = F.expr(
        "least(reference_area + secondary_area - area, reference_area, secondary_area, area)"
    )
    areas = date_areas.join(union_areas, PAIR_KEYS).withColumn(
        "common_area", F.when(overlap > _AREA_EPSILON, overlap).otherwise(0.0)
    )
    request_areas = Lookup.of(areas, PAIR_KEYS).join_to(requests, "pair_id")
    return request_areas.selectExpr(
        "pair_id",
        "reference_area",
        "secondary_area",
        "common_area",
        "try_divide(common_area, area) AS common_share",
    )


def build_coverage_grid(scenes: DataFrame, cells_per_degree: int = 2) -> DataFrame:
    """Count granules, dates and orbits per grid cell and year. A granule counts in every cell its footprint touches."""
    n = cells_per_degree

    def explode_cell_indexes(min_field: str, max_field: str, limit_deg: int) -> Column:
        ends = F.ceil(F.col(f"_bounds.{min_field}") * n) - 1, F.floor(
            F.col(f"_bounds.{max_field}") * n
        )
        return F.explode(
            F.sequence(
                *(
                    clamp(end, -limit_deg * n, limit_deg * n - 1).cast("int")
                    for end in ends
                )
            )
        )

    cell_box = F.expr(
        f"""named_struct(
        'south', cell_y / {n}, 'north', (cell_y + 1) / {n}, 'west', cell_x / {n}, 'east', (cell_x + 1) / {n})"""
    )
    cells = split_parts(scenes).withColumn(
        "cell_x", explode_cell_indexes("west", "east", 180)
    )
    cells = with_columns_evaluated_once(
        cells.withColumn("cell_y", explode_cell_indexes("south", "north", 90)),
        box=cell_box,
    )
    return (
        confirm(cells.filter(is_candidate()))
        .groupBy("cell_x", "cell_y", F.year("acq_date").alias("acq_year"))
        .agg(
            F.count("*").alias("n_granules"),
            # Dates per year and orbits have low cardinality, so collect_set is cheaper than a second shuffle.
            F.size(F.collect_set("acq_date")).cast("bigint").alias("n_dates"),
            F.size(F.collect_set("relative_orbit")).cast("bigint").alias("n_orbits"),
        )
    )
