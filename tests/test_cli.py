"""End-to-end CLI tests, from region input to pair preparation."""

import shlex

import pytest

from swathkit import cli
from tests.support.rows import (
    COHERENCE,
    make_feature_collection,
    feature,
    make_granule_name,
    orbit_file,
    make_product_lines,
    read_rows,
    make_roi,
    make_scene,
)

SCENES = [
    make_scene("a"),
    make_scene("b", "2020-01-14 03:04:05"),
    make_scene("c", relative_orbit="8"),
]


@pytest.fixture
def run(spark):
    return lambda command: cli.main(shlex.split(command))


def test_builds_inventory_plots_and_pair_from_region_file(run, tables, tmp_path, out):
    (tmp_path / "site.geojson").write_text(
        make_feature_collection(feature(None, [1.25, 0.5], "Point"))
    )
    (tmp_path / "settings.yml").write_text(
        "topsinsar:\r\n  rangelooks: 6  # kept\r\n  swaths: [1]\r\n"
    )
    (tmp_path / "orbits.txt").write_text(
        f"{orbit_file('2020-01-02')}\n{orbit_file('2020-01-14')}\n"
    )

    region_arg = f"--region {tmp_path}/site.geojson"
    io_args = f"--input {tables(scenes=SCENES)} --output {out}"
    assert (
        run(f"inventory {io_args} {region_arg} --buffer 0.5 --orbit 7 --export csv")
        == 0
    )
    assert len((out / "inventories/1/query_SA.csv").read_text().splitlines()) == 3

    inventory_args = f"--inventory {out}/inventories/1/query.geojson --output {out}"
    assert run(f"plot {inventory_args} {region_arg}") == 0
    assert 'stroke="magenta"' in (out / "plots/1/map.svg").read_text()

    pair_command = f"prepare-pair {inventory_args} --orbit 7 --secondary 2020/01/02 --orbit-listing {tmp_path}/orbits.txt"
    assert (
        run(
            f"{pair_command} --reference 20200114 --template {tmp_path}/settings.yml --swaths 2 3 --gbox 1 2 -3 4.5"
        )
        == 0
    )
    pair_dir = out / "pairs/1/int-20200114-20200102"
    assert len((pair_dir / "download-links.txt").read_text().splitlines()) == 4
    for fragment in (
        '"rangelooks">6<',
        '"swaths">[2, 3]<',
        ">[1.0, 2.0, -3.0, 4.5]<",
        f">['{make_granule_name('a')}.zip']<",
    ):
        assert fragment in (pair_dir / "topsApp.xml").read_text()
    assert run(f"{pair_command} --reference someday") == 1


def test_plan_commands_write_result_table(run, tables, out):
    io_args = f"--input {tables(scenes=SCENES, rois=[make_roi(1)])} --output {out}"
    assert run(f"inventory_job {io_args}") == 0
    assert sorted(row["n_frames"] for row in read_rows(out, "result")) == [1, 2]
    assert (out / "inventories/1/query.geojson").exists()
    assert run(f"search_catalog {io_args} --bounds 0 1 -1 0 --start 2020-01-10") == 0
    assert [row["granule_name"] for row in read_rows(out, "result")] == [
        SCENES[1]["granule_name"]
    ]


def test_accepts_saved_bounds_file_as_region(run, tables, out):
    io_args = f"--input {tables(scenes=SCENES, rois=[make_roi(7)])} --output {out}"
    assert run(f"write_roi_bounds {io_args}") == 0
    assert run(f"inventory {io_args} --region {out}/7/snwe.json") == 0
    assert (out / "inventories/1/snwe.json").read_text() == (
        out / "7/snwe.json"
    ).read_text()


def test_matches_orbits_from_local_listing_or_html_page(run, tables, tmp_path, out):
    orbit_name = orbit_file("2020-01-14")
    (tmp_path / "orbits.txt").write_text(orbit_name)
    (tmp_path / "orbits.html").write_text(f"<a href={orbit_name}>file</a>")
    io_args = f"--input {tables(scenes=SCENES[1:2])} --output {out}"
    for command, file in (
        ("match_precise_orbits", "orbits.txt"),
        ("match_orbits_from_page", "orbits.html"),
    ):
        assert (
            run(
                f"{command} {io_args} --files {tmp_path / file} --base-url https://{command}.example"
            )
            == 0
        )
        assert [row["orbit_url"] for row in read_rows(out, "result")] == [
            f"https://{command}.example/{orbit_name}"
        ]
    assert run(f"extract_orbit_links {io_args} --files {tmp_path}/orbits.html") == 0
    assert [row["href"] for row in read_rows(out, "result")] == [orbit_name]


def test_coloring_job_accepts_limits_stops_and_wrap_rate(run, tables, out):
    io_args = f"--input {tables(product_lines=make_product_lines(1, COHERENCE, [[0.25]]))} --output {out}"
    assert (
        run(
            f"product_coloring_job {io_args} --limits coherence 0 0.5 --limits phase -1 1 --stops 2 --wrap-rate 4"
        )
        == 0
    )
    assert [row["sum_red"] for row in read_rows(out, "result")] == [128]
    assert (
        out / "unwrapped-phase-cog.cpt"
    ).read_text() == "-1.0 192 63 3\n1.0 64 191 3\nnv 0 0 0 0\n"


def test_rejects_swapped_bounds(run, out, capsys):
    assert run(f"search_catalog --output {out} --bounds 1 0 0 1") == 1
    assert "south <= north" in capsys.readouterr().err
