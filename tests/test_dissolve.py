"""Tests for footprint unions and the coverage metrics derived from them."""

import json
import math
import random

import pytest

from swathkit.functions.geometry import SHAPE_TYPE
from swathkit.operators import boundaries, dissolve
from swathkit.plans import coverage, plots
from swathkit.runtime import materialize
from tests.support import plane
from tests.support.compare import assert_same_rows, group_by, to_tuples
from tests.support.plain_readers import parse_footprint_wkt, select
from tests.support.rows import (
    make_feature_collection,
    feature,
    inventory,
    read_rows,
    make_record,
    make_rectangle,
    request,
    make_roi,
    make_scene,
    to_wkt,
)


def dissolve_to_tiles(spark, groups: list[list], tile_deg: float):
    rows = [
        (n, json.loads(json.dumps(shape), parse_int=float))
        for n, shapes in enumerate(groups)
        for shape in shapes
    ]
    df = spark.createDataFrame(rows, f"key int, shape {SHAPE_TYPE}").repartition(3)
    return materialize(dissolve.dissolve_footprints(df, ["key"], tile_deg=tile_deg))


def assemble_outline(pieces: list) -> list:
    """Assemble the pieces of one outline into a multipolygon, sorted by ascending exterior ring area."""
    shape = []
    for piece in sorted(pieces, key=lambda piece: piece.position):
        assert (piece.begins == "outline") == (not shape)
        shape += [[]] * (piece.begins in ("outline", "polygon"))
        shape[-1] += [[]] * bool(piece.begins)
        shape[-1][-1] += piece.positions
    return sorted(shape, key=lambda rings: plane.signed_area(rings[0]))


def run_dissolve(
    spark, groups: list[list], tile_deg: float, fan_in: int = 32
) -> list[tuple]:
    """Dissolve each group of shapes and return its union metrics and outline."""
    tiles_df = dissolve_to_tiles(spark, groups, tile_deg)
    pieces_by_key = group_by(
        boundaries.outline_pieces(tiles_df, ["key"], tile_deg, fan_in).collect(),
        lambda piece: piece.key,
    )
    return [
        (row, assemble_outline(pieces_by_key[row.key]))
        for row in dissolve.measure_unions(tiles_df, ["key"]).orderBy("key").collect()
    ]


def make_star_polygon(
    rng: random.Random, spread: float, grid_size: float | None
) -> list:
    """Generate a usually concave polygon with random winding. Grid snapping makes vertices and edges coincide."""
    x = rng.uniform(-spread, spread)
    y = rng.uniform(-spread, spread)
    n = rng.choice([4, 5, 6])
    polar_coords = [(rng.uniform(1.5, 4), math.tau * k / n) for k in range(n)]
    ring = [
        [x + r * math.cos(angle), y + r * math.sin(angle)] for r, angle in polar_coords
    ]
    ring = (
        [[round(value / grid_size) * grid_size for value in xy] for xy in ring]
        if grid_size
        else ring
    )
    return [[[*ring, ring[0]][:: rng.choice([1, -1])]]]


@pytest.mark.parametrize("tile_deg", [2.0, 1000.0])
def test_random_polygon_unions_match_brute_force(spark, configure, tile_deg):
    # Use small Arrow batches so that groups span batch boundaries.
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(3)
    cases = [
        (size, spread, grid_size)
        for size in (1, 2, 3, 7, 25)
        for spread in (0.01, 3, 9)
        for grid_size in (None, 0.5) * 2
    ]
    groups = [
        [make_star_polygon(rng, spread, grid_size) for _ in range(size)]
        for size, spread, grid_size in cases
    ]
    for shapes, (metrics, outline) in zip(
        groups, run_dissolve(spark, groups, tile_deg), strict=True
    ):
        expected = plane.union_area_and_centroid(shapes)
        areas = [abs(plane.signed_area(shape[0][0])) for shape in shapes]
        assert (metrics.area, metrics.centroid_x, metrics.centroid_y) == pytest.approx(
            expected, abs=1e-9
        )
        assert metrics[-4:] == pytest.approx(plane.bounds(sum(shapes, [])), abs=1e-12)
        assert metrics[1:4] == pytest.approx((len(shapes), sum(areas), max(areas)))
        assert plane.outline_area(outline) == pytest.approx(expected[0], abs=1e-8)
        assert plane.union_area_and_centroid([outline, *shapes])[0] == pytest.approx(
            expected[0], abs=1e-8
        )


def test_outlines_remove_tile_seams_and_preserve_holes_and_islands(spark):
    border_rings = [
        make_rectangle(-3, -3, 3, -2),
        make_rectangle(-3, 2, 3, 3),
        make_rectangle(-3, -2, -2, 2),
        make_rectangle(2, -2, 3, 2),
    ]
    diamond = [[0, -2.5], [2.5, 0.1], [0.1, 2.5], [-2.5, 0], [0, -2.5]]
    groups = [
        [[[ring]] for ring in (*border_rings, make_rectangle(-1, -1, 1, 1))],
        [[[diamond]]] * 40,
    ]
    (_, nested_outline), (_, diamond_outline) = run_dissolve(
        spark, groups, tile_deg=1.0
    )
    assert [
        [(len(ring), plane.signed_area(ring)) for ring in rings]
        for rings in nested_outline
    ] == [[(5, 4)], [(5, 36), (5, -16)]]
    assert [[sorted(ring[1:]) for ring in rings] for rings in diamond_outline] == [
        [sorted(diamond[1:])]
    ]


def test_stitched_outlines_match_single_tile_outlines(spark):
    def translate(shape: list) -> list:
        return [
            [[[x + 30, y + 30] for x, y in ring] for ring in rings] for rings in shape
        ]

    def make_hollow_square(size: float) -> list:
        return [
            [
                make_rectangle(-size, -size, size, size),
                make_rectangle(1 - size, 1 - size, size - 1, size - 1),
            ]
        ]

    def normalize_ring(ring: list) -> list:
        vertices = [[round(value, 7) for value in xy] for xy in ring[1:]]
        start = vertices.index(min(vertices))
        return vertices[start:] + vertices[:start]

    def normalize_shape(shape: list) -> list:
        return sorted(
            (normalize_ring(shell), sorted(map(normalize_ring, holes)))
            for shell, *holes in shape
        )

    rng = random.Random(5)
    groups = [
        [make_star_polygon(rng, spread, None) for _ in range(size)]
        for size, spread in ((30, 9), (150, 22), (250, 22))
    ]
    groups = [
        list(map(translate, shapes))
        for shapes in (
            *groups,
            [make_hollow_square(size) for size in (2, 4.5, 7.3, 12)],
        )
    ]
    single_tile, stitched = (
        [
            normalize_shape(outline)
            for _, outline in run_dissolve(spark, groups, *tiling)
        ]
        for tiling in ((1000.0,), (1.5, 4))
    )
    assert stitched == single_tile
    assert (
        sum(len(holes) for outline in single_tile for _, holes in outline) > 30
        and len(single_tile[-1]) == 4
    )


def test_stitching_stages_emit_closed_rings_and_forward_only_endpoints(spark):
    def make_jagged_circle(x: float, y: float, radius: float) -> list:
        polar_coords = [
            (radius + n % 2 / 100, math.tau * n / 2000) for n in range(2000)
        ]
        ring = [
            [x + r * math.cos(angle), y + r * math.sin(angle)]
            for r, angle in polar_coords
        ]
        return [[[*ring, ring[0]]]]

    tiles_df = dissolve_to_tiles(
        spark,
        [
            [
                make_jagged_circle(2, 2, 1),
                make_jagged_circle(8, 8, 3),
                make_jagged_circle(24, 24, 7),
            ]
        ],
        4.0,
    )
    stages = [
        stage.collect()
        for stage in boundaries.build_stitching_stages(tiles_df, ["key"], 4.0, 16)
    ]
    closed_radii = [
        {
            round(math.sqrt(piece.ring_area / math.pi))
            for piece in stage
            if piece.ring_area
        }
        for stage in stages
    ]
    assert closed_radii == [{1}, {3}, {7}]
    stage_sizes = [
        sum(len(piece.line or piece.tips) for piece in stage) for stage in stages
    ]
    assert stage_sizes[0] > 6000 and max(stage_sizes[1:]) < 200


def test_zero_area_footprints_produce_empty_outline(spark, tables, out):
    degenerate_ring = [[0, 0], [2, 0], [1, 0], [0, 0]]
    body = make_feature_collection(
        feature(make_record("a"), [degenerate_ring]),
        feature(make_record("b", relativeOrbit=8)),
    )
    input_dir = tables(
        scenes=[make_scene("a", footprint=to_wkt(degenerate_ring))],
        inventory_files=[inventory(1, body)],
    )
    coverage.dissolve_orbit_footprints(spark, input_dir, out)
    assert json.loads((out / "7.geojson").read_text()) == feature(
        {"relative_orbit": 7}, [], "MultiPolygon"
    )
    plots.inventory_plot_job(spark, input_dir, out)
    layers = json.loads((out / "plots/1/map_layers.geojson").read_text())["features"]
    assert [
        plane.outline_area(layer["geometry"]["coordinates"]) for layer in layers
    ] == [0, 1]


def test_dissolves_nearly_identical_repeat_passes(spark):
    rng = random.Random(10)
    base_ring = [[-176, 79.5], [-175, 79.67], [-175.12, 80.39], [-176.12, 80.22]]

    def make_jittered_footprint(frame_no: int, jitter: float) -> list:
        shift = (-0.12 * frame_no, 0.72 * frame_no)
        ring = [
            [
                value + offset + rng.uniform(-jitter, jitter)
                for value, offset in zip(xy, shift)
            ]
            for xy in base_ring
        ]
        return [[[*ring, ring[0]]]]

    groups = [
        [make_jittered_footprint(n % 3, 10.0**-digits) for n in range(size)]
        for digits in range(3, 16)
        for size in (3, 20)
    ]
    for shapes, (metrics, outline) in zip(
        groups, run_dissolve(spark, groups, dissolve.TILE_DEG), strict=True
    ):
        assert metrics.area == pytest.approx(
            plane.union_area_and_centroid(shapes)[0], abs=1e-9
        )
        assert plane.outline_area(outline) == pytest.approx(metrics.area, abs=1e-8)


def test_malformed_footprints_do_not_affect_other_groups(spark):
    unclosed_ring = make_rectangle(0, 0, 2, 1)[1:]
    projected_ring = make_rectangle(-5e5, 4e6, 6e5, 5e6)
    groups = [
        [[[ring]]] * 2
        for ring in (unclosed_ring, projected_ring, make_rectangle(0, 0, 3, 1))
    ]
    assert [
        metrics.area for metrics, _ in run_dissolve(spark, groups, dissolve.TILE_DEG)
    ] == [2, 1.1e12, 3]


def load_footprints(data_dir: str, columns: str, source: str) -> list:
    rows = select(data_dir, f"SELECT {columns}, footprint FROM {source}")
    for row in rows:
        row.shape = parse_footprint_wkt(row.footprint)
    return rows


def test_orbit_outlines_match_brute_force(spark, data_dir, out):
    result_df = coverage.dissolve_orbit_footprints(spark, data_dir, out)
    scenes = load_footprints(
        data_dir,
        "relative_orbit",
        "latest_scenes WHERE has_footprint AND relative_orbit IS NOT NULL",
    )
    expected = []
    for orbit, rows in group_by(scenes, lambda row: row.relative_orbit).items():
        shapes = [row.shape for row in rows]
        expected.append(
            (
                orbit,
                len(rows),
                *plane.union_area_and_centroid(shapes),
                *plane.bounds(sum(shapes, [])),
            )
        )
        geojson = json.loads((out / f"{orbit}.geojson").read_text())
        assert plane.outline_area(geojson["geometry"]["coordinates"]) == pytest.approx(
            expected[-1][2], abs=1e-8
        )
    assert_same_rows(result_df, expected)


def test_monthly_coverage_matches_brute_force(spark, data_dir):
    scenes = load_footprints(
        data_dir,
        "satellite, acq_date",
        "latest_scenes WHERE has_footprint AND processing_level = 'SLC'",
    )
    scenes_by_month = group_by(
        (row for row in scenes if row.acq_date),
        lambda row: (row.satellite, row.acq_date.replace(day=1)),
    )
    expected = [
        (
            *key,
            len(rows),
            sum(abs(plane.signed_area(ring)) for row in rows for (ring,) in row.shape),
        )
        + plane.union_area_and_centroid([row.shape for row in rows])[:1]
        for key, rows in scenes_by_month.items()
    ]
    assert_same_rows(coverage.approx_covered_area(spark, data_dir), expected)


def test_roi_coverage_is_zero_for_touching_footprints_and_skips_zero_area_rois(
    spark, tables
):
    scenes = [
        make_scene("a"),
        make_scene("b", footprint=to_wkt(make_rectangle(0.5, 0, 1.5, 1))),
    ]
    rois = [
        make_roi(1, 0.0, 1.0, 0.0, 2.0),
        make_roi(2, -1.0, 0.0, -1.0, 0.0),
        make_roi(3, 0.5, 0.5, 0.0, 1.0),
        make_roi(4, 1.0, 2.0, 0.0, 1.0),
    ]
    result_df = coverage.roi_coverage_by_date(
        spark, tables(scenes=scenes, rois=rois)
    ).drop("relative_orbit", "acq_date")
    assert sorted(to_tuples(result_df)) == [
        (1, 2, 0.75, 0.5),
        (2, 1, 0, 0),
        (4, 2, 0, 0),
    ]


def test_coverage_grid_matches_brute_force(spark, data_dir):
    visits = []
    for row in load_footprints(
        data_dir,
        "relative_orbit, acq_date",
        "dated_granules WHERE has_footprint AND processing_level = 'SLC'",
    ):
        candidate_cells = {
            (x, y)
            for south, north, west, east in (plane.bounds([part]) for part in row.shape)
            for x in range(
                max(math.floor(2 * west) - 1, -360), min(math.floor(2 * east) + 1, 360)
            )
            for y in range(math.floor(2 * south) - 1, math.floor(2 * north) + 1)
        }
        intersecting_cells = (
            (x, y)
            for x, y in candidate_cells
            if plane.shapes_intersect(
                row.shape, plane.box_shape(y / 2, y / 2 + 0.5, x / 2, x / 2 + 0.5)
            )
        )
        visits += [
            (*cell, row.acq_date.year, row.acq_date, row.relative_orbit)
            for cell in intersecting_cells
        ]
    cell_groups = group_by(visits, lambda visit: visit[:3]).items()
    expected = [
        (*cell, len(rows), len({row[3] for row in rows}), len({row[4] for row in rows}))
        for cell, rows in cell_groups
    ]
    assert_same_rows(coverage.coverage_grid(spark, data_dir), expected)


@pytest.fixture(scope="module")
def features(data_dir) -> list:
    """Return the valid inventory features in file order, with their geometries attached."""
    rows = select(data_dir, "SELECT * FROM inventory_features ORDER BY feature_no")
    bodies = {
        row["inventory_id"]: row["body"]
        for row in read_rows(data_dir, "inventory_files")
    }
    raw_features = {
        key: json.loads(bodies[key])["features"]
        for key in {row.inventory_id for row in rows}
    }
    for row in rows:
        geometry = raw_features[row.inventory_id][row.feature_no]["geometry"]
        row.shape = (
            [geometry["coordinates"]]
            if geometry["type"] == "Polygon"
            else geometry["coordinates"]
        )
    return rows


def test_map_layers_match_brute_force(spark, data_dir, features, out):
    result_df = plots.inventory_plot_job(spark, data_dir, out)
    expected = []
    for key, rows in group_by(
        features, lambda row: (row.inventory_id, row.relative_orbit)
    ).items():
        first = rows[0]
        shapes = [row.shape for row in rows]
        (area, x, _), bbox = plane.union_area_and_centroid(shapes), plane.bounds(
            sum(shapes, [])
        )
        style = (
            (bbox[1], "--") if first.flight_direction == "ASCENDING" else (bbox[0], "-")
        )
        expected.append(
            (
                *key,
                area,
                *bbox,
                x,
                *style,
                first.orbit_code,
                first.orbit_code / max(first.n_orbits - 1, 1),
                len(rows),
            )
        )
        layer = json.loads((out / f"plots/{key[0]}/map_layers.geojson").read_text())[
            "features"
        ][first.orbit_code]
        assert plane.outline_area(layer["geometry"]["coordinates"]) == pytest.approx(
            area, abs=1e-8
        )
    assert_same_rows(result_df, expected)
    assert len(read_rows(out, "timeline_points")) == len(features)
    assert len(read_rows(out, "axis_ticks")) == len(expected)
    assert {row["inventory_id"] for row in read_rows(out, "map_extents")} == {
        row.inventory_id for row in features
    }


def test_common_areas_match_brute_force(spark, data_dir, features):
    passes = group_by(
        features, lambda row: (row.inventory_id, row.relative_orbit, row.acq_date)
    )
    expected = []
    for pair in select(
        data_dir,
        "SELECT pair_id, inventory_id, relative_orbit, days FROM valid_requests",
    ):
        pass_a, pass_b = (
            passes.get((pair.inventory_id, pair.relative_orbit, day))
            for day in pair.days
        )
        if pass_a and pass_b:
            area_a, area_b, union_area = (
                plane.union_area_and_centroid([row.shape for row in rows])[0]
                for rows in (pass_a, pass_b, pass_a + pass_b)
            )
            expected.append(
                (
                    pair.pair_id,
                    area_a,
                    area_b,
                    area_a + area_b - union_area,
                    (area_a + area_b - union_area) / union_area,
                )
            )
    assert_same_rows(coverage.pair_common_area(spark, data_dir), expected)


def test_common_area_is_zero_for_touching_footprints(spark, tables):
    body = make_feature_collection(
        feature(make_record("a")),
        feature(make_record("b", "2020-01-14 03:04:05"), [make_rectangle(1, 0, 3, 1)]),
    )
    requests = [request(1), request(2, "20200102"), request(3, "20200126")]
    result_df = coverage.pair_common_area(
        spark, tables(inventory_files=[inventory(1, body)], pair_requests=requests)
    )
    assert sorted(to_tuples(result_df)) == [(1, 2, 1, 0, 0), (2, 1, 1, 1, 1)]
