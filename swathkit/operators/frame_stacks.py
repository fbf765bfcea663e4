"""Finding the repeat views of the same ground in a catalog that has no frame numbers."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swathkit.functions.geometry import bounds_sql, edges_sql
from swathkit.operators.components import connected_components, map_to_components
from swathkit.operators.lookup import Lookup
from swathkit.runtime import materialize, with_columns_evaluated_once

# Repeat views differ by less than one step in place and in tilt, and different frames by more than two.
STEP_DEG = 0.2
TILT_STEP_DEG = 5.0


def _compute_footprint_poses(scenes: DataFrame) -> DataFrame:
    """Each footprint's centre ``x``, ``y`` and its ``tilt`` against the map's grid, from -45 to 45 degrees.

    The tilt tells an ascending frame from a descending one over the same spot. It is the mean direction of the edges,
    weighted by length and taken modulo a right angle.
    """
    # The two halves of a footprint that was split at the antimeridian are put back together, without the cut.
    positions = "flatten(flatten(shape))"
    eastward = f"transform({positions}, p -> array(pmod(p[0], 360D), p[1]))"
    is_split = f"size(shape) > 1 AND exists({positions}, p -> abs(p[0]) = 180)"
    sides = (
        f"filter({edges_sql('flatten(shape)')}, e -> e.x1 != e.x2 OR abs(e.x1) != 180)"
    )
    measured = with_columns_evaluated_once(
        scenes,
        box=F.expr(bounds_sql(f"if({is_split}, {eastward}, {positions})")),
        sides=F.expr(
            f"""transform({sides}, e ->
            named_struct('length', hypot(e.x2 - e.x1, e.y2 - e.y1), 'angle', 4 * atan2(e.y2 - e.y1, e.x2 - e.x1)))"""
        ),
    )
    sine, cosine = (
        f"aggregate(sides, 0D, (s, e) -> s + e.length * {wave}(e.angle))"
        for wave in ("sin", "cos")
    )
    return measured.selectExpr(
        "granule_name",
        "relative_orbit",
        "(box.west + box.east) / 2 AS x",
        "(box.south + box.north) / 2 AS y",
        f"degrees(atan2({sine}, {cosine})) / 4 AS tilt",
    )


def cluster_footprints(
    scenes: DataFrame, step_deg: float = STEP_DEG, tilt_step_deg: float = TILT_STEP_DEG
) -> DataFrame:
    """Give each granule the ``stack_id`` of its orbit's footprints with the same place and tilt.

    Footprints are counted on a grid, and every occupied cell is linked to the fullest cell around it; a stack is all
    that leads up to one peak. Footprints are never compared with each other, and a stray one cannot fuse two stacks.
    The id is the number of the stack's lowest cell, so it is the same in every run and on any cluster.
    """
    # Longitude and tilt wrap around. Latitude is given a period that it never reaches.
    axes = {"x": (step_deg, 360), "y": (step_deg, 360), "tilt": (tilt_step_deg, 90)}
    n_cells = {axis: round(period / step) for axis, (step, period) in axes.items()}
    indexes = {
        axis: F.pmod(F.floor(F.col(axis) / step), F.lit(n_cells[axis]))
        for axis, (step, _) in axes.items()
    }
    cell = ["relative_orbit", *axes]
    placed = materialize(_compute_footprint_poses(scenes).withColumns(indexes))
    node = F.col("relative_orbit").cast("bigint")
    for axis in axes:
        node = node * n_cells[axis] + F.col(axis)
    cells = materialize(placed.groupBy(*cell).count().withColumn("node", node))

    shifts = F.expr(
        f"array({', '.join(f'array{shift}' for shift in product((-1, 0, 1), repeat=len(axes)))})"
    )
    shifted = {
        axis: F.pmod(F.col(axis) + F.col("shift")[n], F.lit(n_cells[axis]))
        for n, axis in enumerate(axes)
    }
    around = cells.select(
        *cell, F.col("node").alias("a"), F.explode(shifts).alias("shift")
    ).withColumns(shifted)
    fullest = F.max_by("node", F.struct("count", *axes))
    links = around.join(cells.hint("merge"), cell).groupBy("a").agg(fullest.alias("b"))
    stacks = Lookup.of(
        map_to_components(cells, connected_components(links), "node", "count"), cell
    )
    return stacks.join_to(placed, "granule_name").selectExpr(
        "granule_name", "relative_orbit", "node AS stack_id"
    )
