"""Build the tables for an inventory's footprint map and acquisition timeline from valid inventory features."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathkit.functions import geometry
from swathkit.functions.names import ASCENDING, series_label
from swathkit.operators.boundaries import outline_pieces
from swathkit.operators.dissolve import dissolve_footprints, measure_unions
from swathkit.operators.summary import distinct_values
from swathkit.runtime import materialize, run_concurrently, with_columns_evaluated_once

LAYER_KEYS = ["inventory_id", "relative_orbit"]
FEATURE_COLUMNS = [
    *LAYER_KEYS,
    *(
        "feature_no",
        "scene_time",
        "acq_date",
        "platform",
        "flight_direction",
        "orbit_code",
        "n_orbits",
        "shape",
    ),
]
MAP_MARGIN_DEG = 1.0


def palette_position() -> Column:
    """Return an orbit's position on the colour ramp, from 0 for an inventory's lowest orbit to 1 for its highest."""
    return (F.col("orbit_code") / F.greatest(F.col("n_orbits") - 1, F.lit(1))).alias(
        "palette_pos"
    )


def axis_ticks(features: DataFrame) -> DataFrame:
    """Return each timeline's orbit axis ticks, with ``orbit_code`` as position and ``relative_orbit`` as label."""
    return features.select(
        "inventory_id", "orbit_code", "relative_orbit", palette_position()
    ).distinct()


def timeline_points(features: DataFrame) -> DataFrame:
    """Return one point per feature, with its ``platform`` and ``series`` (null if no series matches)."""
    return features.select(
        "inventory_id",
        "feature_no",
        "scene_time",
        "relative_orbit",
        "orbit_code",
        palette_position(),
        series_label().alias("series"),
        "platform",
    )


def map_extents(features: DataFrame, margin: float = MAP_MARGIN_DEG) -> DataFrame:
    """Compute each inventory's padded map extent, with its orbit count and platforms for the legend."""
    extents = (
        with_columns_evaluated_once(features, box=geometry.bounds("shape"))
        .groupBy("inventory_id", "n_orbits")
        .agg(
            geometry.union_bbox("box").alias("box"),
            distinct_values("platform").alias("platforms"),
        )
    )
    return extents.withColumn("box", geometry.pad_bounds("box", margin)).select(
        "inventory_id", "box.*", "n_orbits", "platforms"
    )


def build_map_layers(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each orbit's size, label point, line style and colour, and its dissolved footprints' ``outline_pieces``.

    Ascending orbits are dashed and labelled at the top; all others are solid and labelled at the bottom.
    """
    styles = features.groupBy(*LAYER_KEYS, "orbit_code", palette_position()).agg(
        F.min_by(F.col("flight_direction").eqNullSafe(ASCENDING), "feature_no").alias(
            "ascends"
        ),
        F.count("*").alias("n_points"),
    )
    tiles = materialize(dissolve_footprints(features, LAYER_KEYS))
    layers = styles.join(measure_unions(tiles, LAYER_KEYS), LAYER_KEYS).selectExpr(
        *LAYER_KEYS,
        "area",
        *geometry.BBOX_FIELDS,
        "centroid_x AS label_x",
        "if(ascends, north, south) AS label_y",
        "if(ascends, '--', '-') AS line_style",
        "orbit_code",
        "palette_pos",
        "n_points",
    )
    jobs = partial(materialize, layers), partial(outline_pieces, tiles, LAYER_KEYS)
    return tuple(run_concurrently(features.sparkSession, *jobs))
