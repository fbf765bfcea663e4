"""Tests for the files and tables written by the inventory and catalog jobs."""

import csv
import json
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from swathkit.plans import archive, catalog, plots
from swathkit.sources.inventories import read_inventory_lines
from tests.support import rows
from tests.support.compare import read_visible_files, to_tuples
from tests.support.rows import (
    SQUARE,
    utc_datetime,
    make_feature_collection,
    feature,
    make_granule_name,
    read_rows,
    make_record,
    make_reply,
    make_roi,
    make_scene,
)

SCENES = [
    make_scene(
        "a",
        "2020-01-02 23:59:50",
        relative_orbit="040",
        download_url="https://pool.example/?a=1&b=<2>",
    ),
    make_scene(
        "b",
        "2020-01-03 00:00:10",
        relative_orbit="40",
        flight_direction=None,
        download_url=None,
    ),
    make_scene("c", "2020-01-15 00:00:10", relative_orbit="40"),
    make_scene("d", "2020-01-15 00:00:20", relative_orbit="40"),
    make_scene(
        "e",
        "2020-01-01 12:00:00",
        "S1B",
        relative_orbit="120",
        flight_direction="DESCENDING",
    ),
]
EXPECTED_SUMMARY_CSV = """Orbit,Start,Stop,Dates,Frames,Direction,UTC
120,2020-01-01,2020-01-01,1,1,DESCENDING,12:00:00
40,2020-01-02,2020-01-15,3,4,ASCENDING,23:59:50
"""
EXPECTED_ACQUISITIONS_CSV = """sceneDateString,platform,dt,nFrames
2020-01-02,Sentinel-1A,0,1
2020-01-03,Sentinel-1A,1,1
2020-01-15,Sentinel-1A,12,2
"""
GRANULE_NAMES = [row["granule_name"] for row in SCENES]


def list_files(folder) -> set[str]:
    return set(read_visible_files(folder))


def read_column_by_key(
    folder, table: str, key: str, column: str = "reject_reason"
) -> dict:
    return {row[key]: row[column] for row in read_rows(folder, table)}


def read_granule_names(file) -> list[str]:
    return [
        item["properties"]["granuleName"]
        for item in json.loads(file.read_text())["features"]
    ]


def test_catalog_summaries_are_written_as_csv(spark, tables, out):
    input_dir = tables(
        scenes=[
            *SCENES,
            make_scene("x", relative_orbit="NA"),
            make_scene("y", scene_date=None),
        ]
    )
    archive.orbit_summary(spark, input_dir, out)
    archive.acquisition_timeline(spark, input_dir, out)
    assert list_files(out) == {
        "inventory_summary.csv",
        "acquisitions_40.csv",
        "acquisitions_120.csv",
    }
    assert (out / "inventory_summary.csv").read_text() == EXPECTED_SUMMARY_CSV
    assert (out / "acquisitions_40.csv").read_text() == EXPECTED_ACQUISITIONS_CSV


def test_ingest_is_idempotent_and_validates_input(spark, tables, out):
    input_dir = tables(
        scenes=[*SCENES, SCENES[0], make_scene("x", relative_orbit=" 7")]
    )
    for _ in range(2):
        catalog.catalog_ingest(spark, input_dir, out)
        loaded = sorted(
            (row["n_copies"], row["orbit_code"], row["shape"])
            for row in read_rows(out, "typed_catalog")
        )
        assert loaded == [(1, 0, [[SQUARE]])] * 3 + [
            (1, 1, [[SQUARE]]),
            (2, 0, [[SQUARE]]),
        ]
        (rejected,) = read_rows(out, "quarantine")
        assert (rejected["relative_orbit"], rejected["reject_reason"]) == (
            " 7",
            "bad_orbit",
        )

    pq.write_table(
        rows.make_arrow_table("scenes", SCENES).drop_columns("footprint"),
        f"{input_dir}/scenes.parquet",
    )
    with pytest.raises(ValueError, match="footprint should be string but is missing"):
        catalog.catalog_ingest(spark, input_dir, out)


def test_upsert_is_idempotent(spark, tables, out):
    updates = {
        "processingDate": "2021-05-05 00:00:00",
        "downloadUrl": "https://new.example/x.zip",
    }
    records = [
        make_record("updated", **updates),
        make_record("inserted"),
        make_record("kept", platform=None),
        make_record("x", processingDate=""),
    ]
    input_dir = tables(
        scenes=[make_scene("updated"), make_scene("kept")],
        search_replies=[make_reply(1, records), make_reply(2, None)],
    )
    first_run = to_tuples(
        catalog.catalog_upsert(spark, input_dir, out).select("granule_name", "action")
    )
    assert dict(first_run) == {
        make_granule_name(action): action for action in ("updated", "inserted", "kept")
    }
    assert {row["reject_reason"] for row in read_rows(out, "quarantine")} == {
        "bad_processing_date",
        "unreadable",
    }

    table = catalog.get_catalog_table(spark, out)
    files_before = list_files(out / "catalog")
    assert (
        dict(to_tuples(table.read().select("granule_name", "download_url")))[
            make_granule_name("updated")
        ]
        == updates["downloadUrl"]
    )
    assert to_tuples(
        catalog.catalog_upsert(spark, input_dir, out).groupBy("action").count()
    ) == [("kept", 3)]
    assert list_files(out / "catalog") == files_before


def test_inventory_geojson_round_trips_and_overwrites_previous_output(
    spark, tables, out
):
    rings = [
        [
            [179.1234567890123, 1e-7],
            [180.0, 0.1],
            [180.0, 1.0],
            [179.1234567890123, 1e-7],
        ],
        SQUARE,
    ]
    catalog.write_inventory_geojson(spark, tables(scenes=SCENES), out)
    edge_case_scene = make_scene(
        '"quoted" ö', footprint=rows.to_wkt(*rings), platform=None
    )
    catalog.write_inventory_geojson(
        spark,
        tables(
            scenes=[
                edge_case_scene,
                make_scene(
                    "old", processing_date=utc_datetime("2020-01-01"), footprint=""
                ),
            ]
        ),
        out,
    )
    loaded_df = read_inventory_lines(spark, f"{out}/inventory").select(
        "granule_name", "platform", "geometry_type", "shape"
    )
    assert to_tuples(loaded_df) == [
        (
            edge_case_scene["granule_name"],
            None,
            "MultiPolygon",
            [[ring] for ring in rings],
        )
    ]


def test_footprint_folders_are_never_overwritten(spark, tables, out):
    manifest = catalog.write_footprint_folders(
        spark, tables(scenes=SCENES), out
    ).collect()
    assert {name: read_granule_names(out / name) for name in list_files(out)} == {
        row.file_path: row.granule_names for row in manifest
    }
    catalog.write_footprint_folders(
        spark, tables(scenes=[make_scene("of another orbit")]), out
    )
    files_before = list_files(out)
    with pytest.raises(FileExistsError):
        catalog.write_footprint_folders(
            spark,
            tables(scenes=[make_scene(n, relative_orbit=str(n)) for n in (1, 120)]),
            out,
        )
    assert list_files(out) == files_before


def test_figures_are_well_formed_and_show_every_orbit(spark, tables, out):
    records = [
        make_record("a"),
        make_record(
            "b",
            "2021-03-04 05:06:07",
            "S1B",
            relativeOrbit="120",
            flightDirection="<odd>",
        ),
    ]
    plots.inventory_figures(
        spark,
        tables(
            inventory_files=[
                rows.inventory(1, make_feature_collection(*map(feature, records)))
            ]
        ),
        out,
    )
    for name in ("map", "timeline"):
        figure = ElementTree.parse(out / f"plots/1/{name}.svg")
        assert {"7", "120"} <= {text.text for text in figure.iterfind("{*}text")}
        assert {"#00007f", "#7f0000"} <= {
            path.get("stroke") for path in figure.iterfind("{*}path")
        }
