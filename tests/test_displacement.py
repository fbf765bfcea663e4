"""Test line-of-sight displacement maps against hand-computed cases and NumPy least squares."""

import math
from datetime import date

import numpy as np
import pytest

from swathkit.plans.products import pair_displacement_job
from tests.support import tiff
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.rows import (
    AMPLITUDE,
    COHERENCE,
    PHASE,
    make_product_lines,
    read_rows,
    request,
)


def make_pair_products(
    pair_id: int, phase: list | dict, coherence: list | dict
) -> list[dict]:
    return make_product_lines(pair_id, PHASE, phase) + make_product_lines(
        pair_id, COHERENCE, coherence
    )


def test_detrending_removes_plane_and_keeps_residuals(spark, tables, out):
    # Phase is the plane 10 + 3 * row + 2 * column, with residuals of +/-0.5.
    phase = [[10.5, 11.5, 99.0], [12.5, 15.5, math.nan]]
    coherence = [[1.0, 0.25, 0.24], [2.0, 0.5, 1.0, 1.0]]
    lines = [
        *make_pair_products(1, phase, coherence) * 2,
        *make_pair_products(2, phase, coherence),
        *make_product_lines(1, "topophase.cor.geo.vrt", [[0.0]]),
    ]
    input_dir = tables(
        product_lines=lines,
        pair_requests=[request(1, "20200102", "20200114"), request(2)],
    )
    expected = [
        (
            pair_id,
            row,
            col,
            20.25 + col / 2,
            9.75 - row / 2,
            date(2020, 1, 2),
            date(2020, 1, 14),
            sign * displacement,
        )
        for pair_id, sign in ((1, 1), (2, -1))
        for row, col, displacement in (
            (0, 0, 5.0),
            (0, 1, -5.0),
            (1, 0, -5.0),
            (1, 1, 5.0),
        )
    ]
    assert_same_rows(
        pair_displacement_job(spark, input_dir, out, half_wavelength_mm=62.8), expected
    )
    assert_same_rows(
        [row.values() for row in read_rows(out, "trends")],
        [(n, 4, 10.0, 3.0, 2.0) for n in (1, 2)],
    )
    image = (out / "maps/1/change-mm.tif").read_bytes()
    pixels = tiff.read_pixels(image, tiff.read_ifds(image)[0])[..., 0]
    assert np.allclose(pixels, [[5, -5, math.nan], [-5, 5, math.nan]], equal_nan=True)


def test_reports_reject_reason_for_pairs_without_map(spark, tables, out):
    square = [[1.0, 1.0], [1.0, 1.0]]
    collinear = {row: [None] * (2 * row // 3) + [1.0] for row in (0, 3, 300)}
    lines = [
        line
        for pair_id in (1, 2, 3)
        for line in make_pair_products(pair_id, square, square)
    ]
    lines += (
        make_product_lines(4, AMPLITUDE, square)
        + make_product_lines(5, PHASE, square)
        + make_pair_products(6, square, [[0.1, math.inf], None])
    )
    lines += make_pair_products(7, collinear, collinear) + make_pair_products(
        8, [[1.0] * 5], [[1.0] * 5]
    )
    requests = [
        request(2, "never"),
        request(3, "2020-01-02"),
        *map(request, range(4, 10)),
    ]
    assert pair_displacement_job(
        spark, tables(product_lines=lines, pair_requests=requests), out
    ).isEmpty()
    reasons = [
        "no_request",
        "bad_date",
        "same_date",
        "no_phase",
        "no_coherence",
        "no_reliable_pixel",
    ]
    reason_by_pair = {
        row["pair_id"]: row["reject_reason"]
        for row in read_rows(out, "pairs_without_map")
    }
    assert reason_by_pair == dict(
        enumerate([*reasons, "no_unique_trend", "no_unique_trend"], start=1)
    )


def test_displacements_match_least_squares_residuals_regardless_of_added_plane(
    spark, tables
):
    rng = np.random.default_rng(0)
    phase = rng.integers(-400, 400, (30, 20)) / 64
    coherence = rng.random((30, 20)).astype(np.float32)
    ramped_phase = phase + 700 - 3 * np.arange(30)[:, None] + 0.5 * np.arange(20)
    lines = [
        line
        for n, image in enumerate((phase, ramped_phase))
        for line in make_pair_products(n, image.tolist(), coherence.tolist())
    ]
    result_df = pair_displacement_job(
        spark, tables(product_lines=lines, pair_requests=[request(0), request(1)])
    )

    rows, cols = np.nonzero(coherence >= 0.25)
    design_matrix = np.column_stack([np.ones(len(rows)), rows, cols])
    residuals = (
        phase[rows, cols]
        - design_matrix @ np.linalg.lstsq(design_matrix, phase[rows, cols])[0]
    )
    displacements = [row[-1] for row in sorted(to_tuples(result_df))]
    assert displacements == pytest.approx(
        np.tile(-residuals / 6.28 * 27.733, 2), abs=1e-9
    )
