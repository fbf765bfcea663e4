"""Tests for image product export and stack analysis."""

import json
import random
from datetime import date, timedelta

import numpy as np
import pytest

from swathkit.operators.patches import find_patches
from swathkit.operators.products import build_overviews
from swathkit.plans import colors, products
from swathkit.sinks import geotiff
from swathkit.sinks.geotiff import write_geotiffs
from swathkit.sinks.tiff_format import encode_header
from swathkit.sources.tables import read_table
from tests.support import plane, tiff
from tests.support.compare import assert_same_rows, group_by, to_tuples
from tests.support.plain_readers import select
from tests.support.rows import (
    AMPLITUDE,
    COHERENCE,
    PHASE,
    make_product_lines,
    read_rows,
    request,
)

NAN, INF = float("nan"), float("inf")


def test_coloring_job_writes_pixels_and_color_tables(spark, tables, out):
    lines = make_product_lines(
        1, COHERENCE, [[0.5, None, 7.0], None]
    ) * 2 + make_product_lines(1, "Coherence-COG.tif", [[0.0, 1e5, INF]])
    for _ in range(2):
        totals_df = colors.product_coloring_job(spark, tables(product_lines=lines), out)
    assert sorted(row[2:] for row in to_tuples(totals_df)) == [
        ("amplitude", 3, 2, 255, 0, 1),
        ("coherence", 3, 1, 382, 128, 4),
    ]
    channels = ("red", "green", "blue", "alpha")
    assert sorted(
        [row[name] for name in channels] for row in read_rows(out, "colored_lines")
    ) == [
        [[], [], [], []],
        [[0, 255, 0], [0, 0, 0], [0, 1, 0], [0, 255, 0]],
        [[127, 0, 255], [128, 0, 0], [2, 0, 2], [255, 0, 255]],
    ]
    first_stops = {
        "amplitude": "1.0 0 255 1",
        "coherence": "1e-05 0 255 2",
        "unwrapped-phase": "-50.0 9 246 3",
    }
    for name, first_stop in first_stops.items():
        cpt_lines = (out / f"{name}-cog.cpt").read_text().splitlines()
        assert (len(cpt_lines), cpt_lines[0], cpt_lines[-1]) == (
            65,
            first_stop,
            "nv 0 0 0 0",
        )
        assert cpt_lines[:-1] == sorted(
            cpt_lines[:-1], key=lambda line: float(line.split()[0])
        )


def test_stac_items_include_bbox_dates_and_asset(spark, tables, out):
    input_dir = tables(
        product_lines=make_product_lines(1, "../odd name", [[1.0, NAN, 3.0], []]),
        pair_requests=[request(1)],
    )
    products.product_catalog_items(spark, input_dir, out)
    item = json.loads((out / "1/..%2Fodd+name.json").read_text())
    assert (item["type"], item["bbox"], item["geometry"]["type"]) == (
        "Feature",
        [20, 9, 21.5, 10],
        "Polygon",
    )
    assert [
        item["properties"][f"{bound}_datetime"][:10] for bound in ("start", "end")
    ] == ["2020-01-02", "2020-01-14"]
    assert (
        item["assets"]["image"]["title"],
        item["assets"]["image"]["statistics"]["mean"],
    ) == ("../odd name", 2)


def test_geotiff_round_trips_with_georeferencing_and_overviews(spark, tables, out):
    image = np.random.default_rng(6).normal(size=(37, 50)).astype("f4")
    lines = {n: line.tolist() for n, line in enumerate(image) if not 16 <= n < 32} | {
        0: None,
        1: [None, INF, 2.0],
    }
    image[:2], image[16:32], image[1, 2] = NAN, NAN, 2
    input_dir = tables(
        product_lines=make_product_lines(1, PHASE, lines) * 2
        + make_product_lines(2, PHASE, {3: []})
    )
    manifest = (
        write_geotiffs(read_table(spark, input_dir, "product_lines"), out, tile_size=16)
        .orderBy("pair_id")
        .collect()
    )

    content = (out / manifest[0].file_path).read_bytes()
    full_ifd, *overview_ifds = tiff.read_ifds(content)
    assert (len(content), len(overview_ifds), b"".join(full_ifd[42113])) == (
        manifest[0].n_bytes,
        3,
        b"nan\0",
    )
    assert (full_ifd[33550], full_ifd[33922], full_ifd[34735][-1]) == (
        (0.5, 0.5, 0),
        (0, 0, 0, 20, 10, 0),
        4326,
    )
    np.testing.assert_array_equal(tiff.read_pixels(content, full_ifd)[..., 0], image)
    for factor, ifd in zip((2, 4, 8), overview_ifds):
        padded = np.ma.masked_invalid(
            np.pad(image, [(0, -n % factor) for n in image.shape], constant_values=NAN)
        )
        means = (
            padded.reshape(len(padded) // factor, factor, -1, factor)
            .mean(axis=(1, 3))
            .filled(NAN)
        )
        np.testing.assert_allclose(
            tiff.read_pixels(content, ifd)[..., 0], means, atol=1e-6
        )
    offsets = [
        offset for ifd in (*reversed(overview_ifds), full_ifd) for offset in ifd[324]
    ]
    assert offsets == sorted(offsets)

    nodata_content = (out / manifest[1].file_path).read_bytes()
    assert np.isnan(
        tiff.read_pixels(nodata_content, tiff.read_ifds(nodata_content)[0])
    ).all()


def test_color_geotiff_renders_nodata_as_transparent(spark, tables, out):
    input_dir = tables(
        product_lines=make_product_lines(1, COHERENCE, [[0.0, 1.0], [NAN]])
    )
    (row,) = products.color_geotiff_export(spark, input_dir, out).collect()
    content = (out / row.file_path).read_bytes()
    full_res, half_res, *_ = (
        tiff.read_pixels(content, ifd).tolist() for ifd in tiff.read_ifds(content)
    )
    assert (full_res, half_res) == (
        [[[0, 255, 2, 255], [255, 0, 2, 255]], [[0, 0, 0, 0]] * 2],
        [[[127, 128, 2, 255]]],
    )


def test_every_product_is_exported_losslessly(spark, data_dir, out):
    totals = select(
        data_dir,
        "SELECT pair_id, file_name, count(v) AS n, sum(v) AS total FROM product_pixels GROUP BY ALL",
    )
    paths = {
        row[:2]: row.file_path
        for row in products.cloud_geotiff_export(spark, data_dir, out).collect()
    }
    for row in totals:
        content = (out / paths[row.pair_id, row.file_name]).read_bytes()
        image = tiff.read_pixels(content, tiff.read_ifds(content)[0]).astype(float)
        assert (np.isfinite(image).sum(), np.nansum(image)) == (
            row.n,
            pytest.approx(row.total or 0),
        )


def test_files_over_four_gigabytes_use_bigtiff_header():
    grid = {
        "width": 48,
        "height": 16,
        "north": 1.0,
        "west": 2.0,
        "step_deg": 0.1,
        "tile_size": 16,
    }
    header = encode_header(grid, [4, 1, 1, 1], [10, *[3 << 30] * 3], is_rgba=False)
    full_ifd, overview_ifd = tiff.read_ifds(header)
    assert (header[2], overview_ifd[324], full_ifd[324][-1]) == (
        43,
        (len(header),),
        len(header) + 10 + (6 << 30),
    )


def flood_fill_patches(data_dir: str) -> list[tuple]:
    rows = select(data_dir, "FROM product_pixels WHERE ramp = 'coherence' AND v >= 0.5")
    values = {
        (row.pair_id, row.file_name, row.row_no, row.col_no): row.v for row in rows
    }
    neighbor_edges = (
        (pixel, (*pixel[:2], pixel[2] + row_offset, pixel[3] + 1 - row_offset))
        for pixel in values
        for row_offset in (0, 1)
    )
    components = plane.components(
        values, [edge for edge in neighbor_edges if edge[1] in values]
    )
    return [
        (
            *root,
            max(pixels)[2],
            len(pixels),
            float(np.mean([values[pixel] for pixel in pixels])),
        )
        for root, pixels in group_by(values, lambda pixel: components[pixel][0]).items()
    ]


def test_patches_match_flood_fill(spark, data_dir):
    assert_same_rows(
        products.coherent_patches(spark, data_dir), flood_fill_patches(data_dir)
    )


@pytest.mark.parametrize("lines_per_band", [1, 4])
def test_patches_are_merged_across_bands(spark, tables, lines_per_band):
    rng = random.Random(7)
    choices = [0.5, 0.75, 1.5] * 6 + [0.25] * 8 + [None, NAN, INF]
    raster = {
        n: rng.choices(choices, k=rng.randint(25, 30)) for n in range(40) if n != 17
    }
    raster |= {8: None, 31: []}
    input_dir = tables(
        product_lines=make_product_lines(1, COHERENCE, raster) * 2
        + make_product_lines(2, COHERENCE, [[0.0]])
        + make_product_lines(1, AMPLITUDE, [[1.0]])
    )
    actual_df = find_patches(
        read_table(spark, input_dir, "product_lines"), lines_per_band=lines_per_band
    )
    assert_same_rows(actual_df, flood_fill_patches(input_dir))


def least_squares_series(data_dir: str) -> list[tuple]:
    observations = select(
        data_dir,
        """SELECT batch_id, row_no, col_no, days, v FROM product_pixels JOIN valid_requests USING (pair_id)
        WHERE ramp = 'phase' AND is_main AND v IS NOT NULL AND reference_date <> secondary_date""",
    )
    expected = []
    for pixel, rows in group_by(
        observations, lambda row: (row.batch_id, row.row_no, row.col_no)
    ).items():
        components = plane.components(
            {day for row in rows for day in row.days}, [row.days for row in rows]
        )
        non_root_days = [day for day, (_, hops) in components.items() if hops]
        design_matrix = [
            [(day == row.days[1]) - (day == row.days[0]) for day in non_root_days]
            for row in rows
        ]
        phase_by_day = dict(
            zip(
                non_root_days,
                np.linalg.lstsq(design_matrix, [row.v for row in rows], rcond=None)[
                    0
                ].tolist(),
            )
        )
        expected += [
            (*pixel, day, root, phase_by_day.get(day, 0.0))
            for day, (root, _) in components.items()
        ]
    return expected


def test_time_series_match_numpy_least_squares(spark, data_dir, tables):
    rng = random.Random(8)
    days = [date(2020, 1, 1) + timedelta(12 * n) for n in range(9)]
    requests = [request(n, *rng.choices(days, k=2), batch_id=n % 2) for n in range(40)]
    samples = [
        [rng.choice([None, NAN, rng.uniform(-9, 9)]) for _ in range(70)]
        for _ in requests
    ]
    lines = [
        line
        for n, values in enumerate(samples)
        for line in make_product_lines(n, PHASE, [values]) * 2
    ]
    for input_dir in (data_dir, tables(pair_requests=requests, product_lines=lines)):
        assert_same_rows(
            products.phase_time_series(spark, input_dir),
            least_squares_series(input_dir),
            tolerance=1e-8,
        )


def test_overviews_avoid_hash_aggregation(spark, tables, capsys):
    input_dir = tables(
        product_lines=make_product_lines(
            1, PHASE, {0: [1.0, 2.0, NAN], 1: [6.0], 2: [], 9: [None, INF, -4.0]}
        )
    )
    blocks_df = build_overviews(read_table(spark, input_dir, "product_lines"), [2, 3])
    blocks_df.explain()
    assert " HashAggregate" not in capsys.readouterr().out
    expected = [
        (2, 0, 0, 3, 3.0),
        (2, 4, 1, 1, -4.0),
        (3, 0, 0, 3, 3.0),
        (3, 3, 0, 1, -4.0),
    ]
    assert_same_rows(blocks_df.drop("pair_id", "file_name"), expected)


@pytest.fixture
def runs_per_tile(monkeypatch):
    """Record the overview factor and the number of pixel runs for each tile that is compressed."""
    original_compress = geotiff._compressed
    counts = []

    def count_and_compress(tiles, ramps):
        counts.extend(to_tuples(tiles.selectExpr("factor", "size(runs)")))
        return original_compress(tiles, ramps)

    monkeypatch.setattr(geotiff, "_compressed", count_and_compress)
    return counts


def test_overview_tiles_are_assembled_from_lines_not_pixels(
    spark, tables, out, runs_per_tile
):
    products.cloud_geotiff_export(
        spark,
        tables(product_lines=make_product_lines(1, PHASE, [[1.0] * 200] * 16)),
        out,
    )
    assert sorted(runs_per_tile) == [(1, 16), (2, 8), (4, 4), (8, 2)]


def test_color_overviews_are_assembled_from_lines_and_preserve_nodata(
    spark, tables, out, runs_per_tile
):
    input_dir = tables(
        product_lines=make_product_lines(
            1, COHERENCE, [[1.0, 1.0, NAN, None] * 50] * 16
        )
    )
    (row,) = products.color_geotiff_export(spark, input_dir, out).collect()
    assert sorted(runs_per_tile) == [(1, 16), (2, 8), (4, 4), (8, 2)]
    content = (out / row.file_path).read_bytes()
    half_res = tiff.read_pixels(content, tiff.read_ifds(content)[1])
    assert half_res.tolist() == [[[255, 0, 2, 255], [0, 0, 0, 0]] * 50] * 8


@pytest.mark.parametrize(
    "export", [products.color_geotiff_export, products.cloud_geotiff_export]
)
def test_tile_compression_avoids_sort_and_python_udf_after_aggregation(
    spark, tables, out, monkeypatch, capsys, export
):
    original_compress = geotiff._compressed

    def compress_and_explain(tiles, ramps):
        encoded_df = original_compress(tiles, ramps)
        encoded_df.explain()
        return encoded_df

    monkeypatch.setattr(geotiff, "_compressed", compress_and_explain)
    export(
        spark,
        tables(product_lines=make_product_lines(1, COHERENCE, [[0.5] * 20] * 3)),
        out,
    )
    plan_after_aggregation, _ = capsys.readouterr().out.split("collect_list", 1)
    assert [
        operator
        for operator in ("Sort", "EvalPython")
        if operator in plan_after_aggregation
    ] == []


def test_color_tiles_keep_their_position_around_empty_tiles(
    spark, tables, out, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    input_dir = tables(
        product_lines=make_product_lines(
            1, COHERENCE, {-20: [1.0], 0: [1.0] * 40, 39: [0.0, NAN]}
        )
        * 2
    )
    lines_df, ramps_df = (
        read_table(spark, input_dir, name) for name in ("product_lines", "color_ramps")
    )
    (row,) = write_geotiffs(lines_df, out, ramps_df, tile_size=16).collect()

    expected = np.zeros((40, 40, 4), "u1")
    expected[0], expected[39, 0] = (255, 0, 2, 255), (0, 255, 2, 255)
    content = (out / row.file_path).read_bytes()
    assert (row.n_tiles, row.n_bytes) == (9 + 4 + 1 + 1, len(content))
    np.testing.assert_array_equal(
        tiff.read_pixels(content, tiff.read_ifds(content)[0]), expected
    )
