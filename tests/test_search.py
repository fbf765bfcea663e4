"""Tests for the spatial join and the searches built on it."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from swathkit.functions.geometry import SHAPE_TYPE
from swathkit.operators.search import Search
from swathkit.plans import search
from tests.support import plain_readers, plane
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.rows import (
    utc_datetime,
    make_feature_collection,
    feature,
    make_granule_name,
    make_rectangle,
    make_region_file,
    request,
    make_roi,
    make_scene,
    to_wkt,
)


def get_granule_tags(df) -> list[str]:
    return sorted(
        name.rpartition("_")[2] for (name,) in to_tuples(df.select("granule_name"))
    )


def test_single_search_and_roi_table_search_apply_same_filters(spark, tables):
    reprocessed_at = utc_datetime("2021-02-01")
    scenes = [
        make_scene("plain"),
        make_scene("plain"),
        make_scene(
            "later",
            "2020-01-02 03:04:06",
            "S1B",
            relative_orbit="008",
            flight_direction="DESCENDING",
        ),
        make_scene("wide", beam_mode="EW"),
        make_scene(
            "touching",
            footprint=to_wkt([[0.75, 0.75], [2, 1], [1, 2], [0.75, 0.75]]),
            flight_direction=None,
        ),
        make_scene(
            "only-its-bounds", footprint=to_wkt([[0, 2], [2, 0], [2, 2], [0, 2]])
        ),
        make_scene("detected", processing_level="GRD_HD"),
        make_scene("padded", platform="Sentinel-1A "),
        *(
            make_scene("spoilt"),
            make_scene("spoilt", footprint=None, processing_date=reprocessed_at),
        ),
        *(
            make_scene("moved"),
            make_scene("moved", beam_mode="S3", processing_date=reprocessed_at),
        ),
    ]
    utc_plus_9 = timezone(timedelta(hours=9))
    cases = [
        ({}, ["later", "plain", "touching"]),
        ({"beam_mode": "", "flight_direction": ""}, ["later", "plain", "touching"]),
        ({"beam_mode": "EW"}, ["wide"]),
        ({"relative_orbit": 8}, ["later"]),
        ({"flight_direction": "ASCENDING"}, ["plain"]),
        ({"start": datetime(2020, 1, 2, 12, 4, 6, tzinfo=utc_plus_9)}, ["later"]),
        ({"stop": utc_datetime("2020-01-02 03:04:05")}, ["plain", "touching"]),
    ]
    field_to_column = {"start": "start_time", "stop": "stop_time"}
    rois = [
        make_roi(
            n,
            **{field_to_column.get(key, key): value for key, value in filters.items()}
        )
        for n, (filters, _) in enumerate(cases)
    ]
    input_dir = tables(
        scenes=scenes,
        rois=[
            *rois,
            make_roi(97, south=None),
            make_roi(98, east=0.0),
            make_roi(99, north=float("nan")),
        ],
    )

    matches_df = search.scenes_by_roi(spark, input_dir).cache()
    assert matches_df.filter("roi_id > 90").isEmpty()
    for n, (filters, expected) in enumerate(cases):
        assert get_granule_tags(matches_df.filter(F.col("roi_id") == n)) == expected
        assert (
            get_granule_tags(
                search.search_catalog(
                    spark, input_dir, wanted=Search(0.25, 0.75, 0.25, 0.75, **filters)
                )
            )
            == expected
        )


def test_path_and_date_lookup_returns_file_names_and_urls(spark, tables):
    matching_scene = make_scene(
        "one", "2018-03-20 23:28:21", "S1B", relative_orbit="120"
    )
    other_scenes = [
        make_scene("two", "2018-03-21 00:00:00", relative_orbit="120"),
        make_scene("three", "2018-03-20 01:00:00"),
    ]
    input_dir = tables(
        scenes=[matching_scene, *other_scenes],
        pair_requests=[request(1, "20180320", "2018/03/08", relative_orbit="120")],
    )
    result_df = search.scenes_for_path_and_date(spark, input_dir).select(
        "n_scenes", "file_names", "download_urls"
    )
    assert sorted(to_tuples(result_df)) == [
        (0, [], []),
        (1, [matching_scene["file_name"]], [matching_scene["download_url"]]),
    ]


def test_intersection_excludes_polygon_holes_and_area_enclosed_by_linestrings(
    spark, tables
):
    regions = make_feature_collection(
        feature(None, [make_rectangle(-5, -5, 5, 5), make_rectangle(-1, -1, 2, 2)]),
        feature(None, [make_rectangle(-5, -5, 5, 5), make_rectangle(-1, -1, 2, 1)]),
        feature(None, [make_rectangle(-5, -5, 5, 5)]),
        feature(None, make_rectangle(-5, -5, 5, 5), "LineString"),
        feature(None, [1, 0.5], "Point"),
    )
    result_df = search.scenes_by_roi_shape(
        spark,
        tables(scenes=[make_scene("a")], roi_files=[make_region_file(1, regions)]),
    )
    expected_intersects = [False, True, True, False, True]
    assert_same_rows(
        result_df.select("feature_no", "meets_shape", "granule_name"),
        [(*row, make_granule_name("a")) for row in enumerate(expected_intersects)],
    )


@pytest.fixture(scope="module")
def scenes_in(data_dir):
    """Return a function that finds the searchable scenes intersecting a bounding box by brute force."""
    scenes = plain_readers.select(
        data_dir,
        """SELECT granule_name, platform, relative_orbit, acq_date, footprint FROM dated_granules
        WHERE has_footprint AND processing_level = 'SLC' AND beam_mode = 'IW'
            AND platform SIMILAR TO 'Sentinel-1[AB]'""",
    )
    for row in scenes:
        row.shape = plain_readers.parse_footprint_wkt(row.footprint)
        row.south, row.north, row.west, row.east = plane.bounds(row.shape)

    def find_scenes(south, north, west, east):
        candidates = (
            s
            for s in scenes
            if s.south <= north
            and south <= s.north
            and s.west <= east
            and west <= s.east
        )
        return [
            s
            for s in candidates
            if plane.shapes_intersect(
                s.shape, plane.box_shape(south, north, west, east)
            )
        ]

    return find_scenes


def test_shape_search_matches_brute_force(spark, data_dir, scenes_in):
    expected = [
        (
            file.file_id,
            n,
            s.granule_name,
            s.relative_orbit,
            s.acq_date,
            plane.shapes_intersect(s.shape, shape, "Polygon" in geometry_type),
        )
        for file in plain_readers.load_region_files(data_dir)
        for n, (_, geometry_type, shape) in enumerate(file.features or [])
        for s in scenes_in(*plane.bounds(shape))
    ]
    assert_same_rows(search.scenes_by_roi_shape(spark, data_dir), expected)
