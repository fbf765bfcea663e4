"""Tests for region bounding boxes, convex hulls and overlap groups."""

import json
import math
import random
import re
from itertools import combinations, pairwise

from swathkit.operators.components import connected_components
from swathkit.operators.region_groups import find_overlap_groups
from swathkit.plans import regions
from swathkit.sources.tables import read_table
from tests.support import plain_readers, plane
from tests.support.compare import assert_same_rows, group_by, to_tuples
from tests.support.rows import (
    make_feature_collection,
    feature,
    make_region_file,
    make_roi,
)


def test_file_bounds_match_brute_force(spark, data_dir):
    expected = []
    for file in plain_readers.load_region_files(data_dir):
        margin = file.buffer_deg or 0
        if file.features and margin >= 0:
            south, north, west, east = plane.bounds(file.features[0][2])
            expected.append(
                (
                    file.file_id,
                    "ok",
                    south - margin,
                    north + margin,
                    west - margin,
                    east + margin,
                )
            )
        else:
            status = (
                "unreadable"
                if file.features is None
                else "bad_buffer" if file.features else "no_feature"
            )
            expected.append((file.file_id, status, None, None, None, None))
    assert_same_rows(regions.roi_file_bounds(spark, data_dir), expected)


def test_kml_polygon_bounds_keep_full_precision(spark, tables):
    south = 46.51905923587083
    north = 46.53477259526909
    west = -120.471510549134
    east = -120.4502650392162
    ring = f"{west},46.522,0 -120.458,{south},0 {east},46.533,0 -120.47,{north},0 {west},46.522,0"
    boundary = f"<outerBoundaryIs><LinearRing><coordinates>{ring}</coordinates></LinearRing></outerBoundaryIs>"
    input_dir = tables(
        roi_files=[
            make_region_file(
                1,
                f"<kml><Placemark><Polygon>{boundary}</Polygon></Placemark></kml>",
                "kml",
            )
        ]
    )
    assert to_tuples(regions.roi_file_bounds(spark, input_dir)) == [
        (1, "ok", south, north, west, east)
    ]


def test_convex_hulls_match_gift_wrapping_algorithm(spark, data_dir):
    expected = []
    for file in plain_readers.load_region_files(data_dir):
        if (radius := file.buffer_deg or 0) >= 0:
            for n, (_, _, shape) in enumerate(file.features or []):
                ring = plane.convex_hull(
                    [xy for rings in shape for ring in rings for xy in ring]
                )
                area = abs(plane.signed_area(ring))
                perimeter = sum(math.dist(*edge) for edge in pairwise(ring))
                expected.append(
                    (
                        file.file_id,
                        n,
                        area,
                        perimeter,
                        area + perimeter * radius + math.pi * radius * radius,
                    )
                )
    assert_same_rows(
        regions.roi_convex_hulls(spark, data_dir).drop("hull_wkt"), expected
    )


def test_convex_hull_can_degenerate_to_point_or_segment(spark, tables):
    lines = (
        [[1, 2], [1, 2]],
        [[0, 0], [6, 8], [3, 4]],
        [[0, 0], [1, 1], [4, 0], [2, 0], [0, 3]],
    )
    body = make_feature_collection(
        *(feature(None, line, "LineString") for line in lines)
    )
    result_df = regions.roi_convex_hulls(
        spark, tables(roi_files=[make_region_file(1, body)])
    )
    assert sorted(
        to_tuples(result_df.select("hull_area", "hull_perimeter", "hull_wkt"))
    ) == [
        (0, 0, "POINT (1.0 2.0)"),
        (0, 20, "LINESTRING (0.0 0.0, 6.0 8.0)"),
        (6, 12, "POLYGON ((0.0 0.0, 4.0 0.0, 0.0 3.0, 0.0 0.0))"),
    ]


def load_valid_boxes(data_dir: str) -> dict[int, list[float]]:
    rows = plain_readers.select(
        data_dir, "SELECT roi_id, [south, north, west, east] AS box FROM valid_rois"
    )
    return {row.roi_id: row.box for row in rows}


def test_written_bounds_round_trip(spark, data_dir, out):
    boxes = load_valid_boxes(data_dir)
    result_rows = regions.write_roi_bounds(spark, data_dir, out).collect()
    assert sorted(row.roi_id for row in result_rows) == sorted(boxes)
    for row in result_rows:
        south, north, west, east = boxes[row.roi_id]
        ring = [
            [east, south],
            [east, north],
            [west, north],
            [west, south],
            [east, south],
        ]
        assert json.loads(row.snwe_json) == {"type": "Polygon", "coordinates": [ring]}
        assert re.match(
            r"POLYGON \(\(", row.snwe_wkt
        ) and plain_readers.parse_footprint_wkt(row.snwe_wkt) == [[ring]]
        assert row.snwe_text == f"[{south:.3f}, {north:.3f}, {west:.3f}, {east:.3f}]"
        assert list(map(list, zip(row.ring_x, row.ring_y))) == ring
        assert (
            tuple(
                (out / f"{row.roi_id}/snwe.{suffix}").read_text()
                for suffix in ("json", "wkt", "txt")
            )
            == row[-3:]
        )


def brute_force_groups(boxes: dict[int, list[float]]) -> list[tuple]:
    def area(south, north, west, east) -> float:
        return max(north - south, 0) * max(east - west, 0)

    def meets_iou_threshold(a, b) -> bool:
        intersection = area(
            max(a[0], b[0]), min(a[1], b[1]), max(a[2], b[2]), min(a[3], b[3])
        )
        return intersection > 0 and intersection >= 0.5 * (
            area(*a) + area(*b) - intersection
        )

    components = plane.components(
        boxes,
        [
            (a, b)
            for a, b in combinations(boxes, 2)
            if meets_iou_threshold(boxes[a], boxes[b])
        ],
    )
    expected = []
    for group_id, members in group_by(
        boxes, lambda roi_id: components[roi_id][0]
    ).items():
        bounds = [
            agg(values)
            for agg, values in zip((min, max, min, max), zip(*map(boxes.get, members)))
        ]
        expected += [(roi_id, group_id, len(members), *bounds) for roi_id in members]
    return expected


def test_overlap_groups_match_brute_force(spark, data_dir):
    assert_same_rows(
        regions.roi_overlap_groups(spark, data_dir),
        brute_force_groups(load_valid_boxes(data_dir)),
    )


def test_overlap_groups_are_exact_for_dense_clusters_near_threshold(spark, tables):
    """Unit boxes meet the IoU threshold up to an offset of 1/3, so few or no edges connect each pair of clusters."""
    rng, boxes = random.Random(4), [
        (0.0, 1.0, -9.0, -8.0),
        (0.0, 1.0, -9.0, -7.0),
        *[(0.0, 0.0, 0.0, 0.0)] * 2,
    ]
    for site in range(24):
        for x in (5 * site, 5 * site + 0.35 + site / 1000):
            boxes += [
                tuple(bound + rng.uniform(0, 0.04) for bound in (0, 1, x, x + 1))
                for _ in range(15)
            ]
    for _ in range(300):
        x, y, width, height = (
            rng.uniform(*limits) for limits in ((0, 4), (5, 9), (0.2, 1.2), (0.2, 1.2))
        )
        boxes.append((y, y + height, x, x + width))
    rois_df = read_table(
        spark, tables(rois=[make_roi(n, *box) for n, box in enumerate(boxes)]), "rois"
    )
    assert_same_rows(
        find_overlap_groups(rois_df, first_quota=2, direct_tests=16),
        brute_force_groups(dict(enumerate(boxes))),
    )


def test_connected_components_handles_path_and_star_graphs(spark):
    rng = random.Random(5)
    edges = [*pairwise(range(300)), *((1000, n) for n in range(1001, 1200)), (7, 7)]
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(110)]
    actual = dict(
        to_tuples(
            connected_components(
                spark.createDataFrame(edges, "a bigint, b bigint"), links_per_task=60
            ).table
        )
    )
    expected = plane.components({node for edge in edges for node in edge}, edges)
    assert actual.keys() == expected.keys()
    assert all(
        len({actual[node] for node in nodes}) == 1
        for nodes in group_by(actual, lambda n: expected[n][0]).values()
    )
    assert all(
        expected[component][0] == expected[node][0]
        for node, component in actual.items()
    )
    assert all(component <= node for node, component in actual.items())
