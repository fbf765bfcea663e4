"""Tests that intermediate storage and shuffle volume stay small when many regions match the same scenes."""

import json
import re
from datetime import date

import pytest
from swathkit.plans import coverage, search
from tests.support import rows
from tests.support.compare import assert_same_rows

N_REGIONS = 30
SCENES = [rows.make_scene(day, f"2020-01-{day:02} 03:04:05") for day in range(1, 21)]


@pytest.fixture
def sorted_features(spark, monkeypatch):
    """Record the number of serialized scene features in each DataFrame that is range-partitioned."""
    dataframe_cls, counts = type(spark.range(0)), []
    original_repartition = dataframe_cls.repartitionByRange

    def count_and_repartition(df, *columns):
        if "feature_head" in df.columns:
            counts.append(df.filter("feature_head IS NOT NULL").count())
        return original_repartition(df, *columns)

    monkeypatch.setattr(dataframe_cls, "repartitionByRange", count_and_repartition)
    return counts


def read_property_values(output_dir, roi_id: int, property_name: str) -> list:
    features = json.loads(
        (output_dir / f"inventories/{roi_id}/query.geojson").read_text()
    )["features"]
    return [feature["properties"][property_name] for feature in features]


def assert_inventories_complete(output_dir) -> None:
    for roi_id in range(N_REGIONS):
        assert read_property_values(output_dir, roi_id, "granuleName") == [
            row["granule_name"] for row in SCENES
        ]


def get_plan_after_search(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    downstream_plan, _ = re.split(r"Join \[_cell#", capsys.readouterr().out, maxsplit=1)
    return downstream_plan


def test_best_orbit_per_roi_does_not_checkpoint_matches(
    spark, tables, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    monkeypatch.setattr(
        type(spark.range(0)),
        "checkpoint",
        lambda _: pytest.fail("The matches were stored."),
    )
    strips = [
        rows.to_wkt(rows.make_rectangle(n / 8, 0, n / 8 + 0.2, 1)) for n in range(1, 6)
    ]
    full_coverage_scenes = [
        rows.make_scene(n, "2020-02-01 03:04:05", footprint=strip)
        for n, strip in enumerate(strips)
    ]
    partial_coverage_scenes = [
        rows.make_scene(n, "2020-03-01 03:04:05", footprint=strip)
        for n, strip in enumerate(strips[:3])
    ]
    best_orbit_df = coverage.best_orbit_per_roi(
        spark,
        tables(
            scenes=[*SCENES, *full_coverage_scenes, *partial_coverage_scenes],
            rois=[rows.make_roi(1)],
        ),
    )
    assert_same_rows(
        best_orbit_df, [(1, 7, 21, date(2020, 1, 1), date(2020, 2, 1), 12, 1)]
    )


def test_coverage_shuffles_scenes_instead_of_matches(spark, tables, configure, capsys):
    offset_scene = rows.make_scene(
        "beside",
        relative_orbit="007",
        footprint=rows.to_wkt(rows.make_rectangle(0.5, 0, 1.5, 1)[::-1]),
    )
    rois = [
        rows.make_roi(1, 0.0, 1.0, 0.0, 2.0),
        rows.make_roi(2, west=1.125, east=1.25),
    ]
    data_dir = tables(scenes=[rows.make_scene("a"), offset_scene], rois=rois)
    acq_date = date(2020, 1, 2)
    expected = [(1, 7, acq_date, 2, 0.75, 0.5), (2, 7, acq_date, 1, 1.0, 1.0)]
    coverage_df = coverage.roi_coverage_by_date(spark, data_dir)
    assert "Exchange" not in get_plan_after_search(coverage_df, capsys)
    assert_same_rows(coverage_df, expected)

    configure("spark.swathkit.broadcastBytes", 0)
    assert_same_rows(coverage.roi_coverage_by_date(spark, data_dir), expected)
