"""Tests that rerunning a job into its output folder matches a fresh run and preserves all other files."""

import pytest

from swathkit.plans import pairs, search
from tests.support import rows
from tests.support.compare import read_visible_files
from tests.support.rows import (
    make_feature_collection,
    feature,
    make_record,
    make_region_file,
    make_reply,
    request,
    make_roi,
    make_scene,
)

SAVED_INVENTORY = make_feature_collection(
    feature(make_record("a")), feature(make_record("b", "2020-01-14 03:04:05"))
)
FIRST_RUN_INPUTS = {
    "scenes": [make_scene("a"), make_scene("b", relative_orbit="8")],
    "rois": [
        make_roi(1, want_footprints=True, export_formats=["csv"]),
        make_roi(2, export_formats=["kml"]),
    ],
    "roi_files": [
        make_region_file(n, make_feature_collection(feature(None))) for n in (1, 2)
    ],
    "search_replies": [
        make_reply(1, [make_record("a"), make_record("b", relativeOrbit=8)]),
        make_reply(2, [], "SB"),
    ],
    "inventory_files": [
        rows.inventory(1, SAVED_INVENTORY),
        rows.inventory(2, SAVED_INVENTORY),
    ],
    "pair_requests": [request(1), request(2, batch_id=2)],
}
# The rerun removes or invalidates an orbit, an export format, a region, a region file, an inventory and a request.
RERUN_INPUTS = {
    "scenes": [make_scene("a")],
    "rois": [make_roi(1, want_footprints=True, export_formats=["kml"])],
    "roi_files": [
        make_region_file(1, make_feature_collection(feature(None))),
        make_region_file(2, None),
    ],
    "search_replies": [make_reply(1, [make_record("a")]), make_reply(2, [], "SB")],
    "inventory_files": [rows.inventory(1, SAVED_INVENTORY), rows.inventory(2, None)],
    "pair_requests": [request(1), request(2, "never", batch_id=2)],
}


def read_non_parquet_files(folder) -> dict[str, bytes]:
    return {
        path: content
        for path, content in read_visible_files(folder).items()
        if not path.endswith(".parquet")
    }


@pytest.mark.parametrize(
    "job",
    [
        search.export_search_formats,
        pairs.pair_preparation_job,
        pairs.pair_download_lists,
        pairs.pair_settings_xml,
    ],
)
def test_rerun_archives_stale_output_files(spark, tables, tmp_path, out, job):
    job(spark, tables(**FIRST_RUN_INPUTS), out)
    first_run_files = read_non_parquet_files(out)
    user_file = (out / max(first_run_files)).with_name("my-notes.txt")
    user_file.write_text("mine")

    input_dir = tables(**RERUN_INPUTS)
    job(spark, input_dir, out)
    job(spark, input_dir, tmp_path / "fresh")
    fresh_files = read_non_parquet_files(tmp_path / "fresh")
    assert read_non_parquet_files(out) == fresh_files | {
        str(user_file.relative_to(out)): b"mine"
    }
    archived = [
        content
        for archive in out.rglob("_superseded")
        for content in read_non_parquet_files(archive).values()
    ]
    assert (
        sorted(archived)
        == sorted(
            first_run_files[path]
            for path in first_run_files.keys() - fresh_files.keys()
        )
        != []
    )
