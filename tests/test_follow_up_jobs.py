"""Tests for pair reprocessing, exact quantiles and batch color stretching."""

import json
import math
import random
from fractions import Fraction

import pytest

from swathkit.functions.colors import ColorOptions
from swathkit.operators.ranking import exact_quantiles
from swathkit.plans import colors, pairs
from tests.support import rows
from tests.support.compare import assert_same_rows, read_visible_files, to_tuples
from tests.support.rows import (
    AMPLITUDE,
    COHERENCE,
    PHASE,
    utc_datetime,
    make_feature_collection,
    feature,
    make_granule_name,
    make_orbit_listing,
    orbit_file,
    make_product_lines,
    read_rows,
    make_record,
    make_reply,
    request,
    make_roi,
    make_scene,
)


def test_reprocesses_pairs_with_newer_orbit_or_scene(spark, tables, tmp_path, out):
    records = [
        make_record("a"),
        make_record("a"),
        make_record("b", "2020-01-14 03:04:05"),
        make_record("c", "2020-01-26 03:04:05"),
    ]
    url_by_date = {"2021-01-01": "old", "2021-04-01": "moved", "2021-05-01": None}
    orbit_names = [
        orbit_file("2020-01-14"),
        orbit_file("2020-01-02", created="20210601T000000"),
    ]
    submission_dates = ["2021-04-30", "2021-05-01", "2021-06-01"]
    requests = [
        request(n, submitted_at=utc_datetime(time))
        for n, time in enumerate(submission_dates, 1)
    ]
    input_dir = tables(
        inventory_files=[
            rows.inventory(1, make_feature_collection(*map(feature, records)))
        ],
        scenes=[
            make_scene("a", processing_date=utc_datetime(time), download_url=url)
            for time, url in url_by_date.items()
        ],
        orbit_listing=make_orbit_listing(orbit_names[0][:-1], *orbit_names),
        pair_requests=[*requests, request(4, "20200126"), request(5, "20200127")],
    )
    expected = [
        (1, 1, *orbit_names, "new", [make_granule_name("a")], True),
        (2, 1, *orbit_names, "new", [], True),
        (3, 1, *orbit_names, "unchanged", [], False),
        (4, 1, None, orbit_names[1], "waiting", [], False),
    ]
    assert_same_rows(
        pairs.pair_reprocessing_job(spark, input_dir, out, base_url="orbits"), expected
    )
    links = (
        (out / "pairs/1/int-20200114-20200102/download-links.txt")
        .read_text()
        .splitlines()
    )
    assert links == [
        records[2]["downloadUrl"],
        "moved",
        *(f"orbits/{name}" for name in orbit_names),
    ]
    assert [
        line[:2] for line in (out / "batches/1/redo.csv").read_text().splitlines()
    ] == ["pa", "1,", "2,"]
    assert [
        (row["pair_id"], row["reject_reason"])
        for row in read_rows(out, "rejected_requests")
    ] == [(5, "no_reference_scene")]

    (listing_path := tmp_path / "listing.html").write_text(
        f"<a href='/pool/{orbit_names[0]}'>only one</a>"
    )
    result_df = pairs.pair_reprocessing_job(
        spark, input_dir, out, orbit_listing=str(listing_path)
    )
    assert to_tuples(
        result_df.filter("redo").select("pair_id", "reference_orbit", "orbit_status")
    ) == [(1, orbit_names[0], "waiting")]
    assert len(read_visible_files(out / "pairs")) == 1


def test_exact_quantiles_match_nearest_rank_values(spark):
    rng = random.Random(3)
    groups = {
        "wide": [
            rng.choice((-1, 1)) * 10 ** rng.uniform(-300, 300) for _ in range(501)
        ],
        "narrow": [-1 + n * 1e-9 for n in range(100)],
        "tied": [0.0] * 70 + [-5e-324, 2.5, 2.5],
        "single": [4.0],
    }
    levels = {
        "low": Fraction(1, 50),
        "middle": Fraction(1, 2),
        "high": Fraction(49, 50),
    }
    df = spark.createDataFrame(
        [(name, value) for name, values in groups.items() for value in values],
        ["name", "value"],
    )
    expected = [
        (
            name,
            *(
                sorted(values)[math.ceil(level * len(values)) - 1]
                for level in levels.values()
            ),
        )
        for name, values in groups.items()
    ]
    assert sorted(
        to_tuples(exact_quantiles(df, ["name"], "value", levels, "value"))
    ) == sorted(expected)


def test_color_stretch_applies_fitted_or_explicit_limits_per_batch(spark, tables, out):
    lines = (
        make_product_lines(1, COHERENCE, [[float(n) for n in range(1, 100)]])
        + make_product_lines(2, COHERENCE, [[0.0, None], None]) * 2
    )
    lines += (
        make_product_lines(1, AMPLITUDE, [[5.0, 0.0]])
        + make_product_lines(3, AMPLITUDE, [[-1.0]])
        + make_product_lines(3, PHASE, [[1.0]])
    )
    input_dir = tables(
        product_lines=lines + make_product_lines(9, PHASE, [[1.0]]),
        pair_requests=[*map(request, (1, 2)), request(3, batch_id=2)],
    )

    def run_color_stretch(**options) -> list[tuple]:
        result_df = colors.batch_color_stretch_job(
            spark, input_dir, out, colors=ColorOptions(**options)
        )
        return to_tuples(
            result_df.filter("n_colored < 9").select(
                "pair_id", "ramp", "vmin", "vmax", "n_colored", "n_outside", "sum_red"
            )
        )

    expected = [
        (2, "coherence", 1.0, 97.0, 1, 1, 0),
        (1, "amplitude", 5.0, 5.0, 1, 0, 0),
    ]
    assert_same_rows(
        run_color_stretch(),
        [
            *expected,
            (3, "amplitude", None, None, 0, 0, 0),
            (3, "phase", 1.0, 1.0, 1, 0, 40),
        ],
    )
    expected_files = {
        "1/coherence-cog.cpt",
        "1/amplitude-cog.cpt",
        "2/unwrapped-phase-cog.cpt",
    }
    assert read_visible_files(out / "color_tables").keys() == expected_files
    assert [row["pair_id"] for row in read_rows(out, "products_without_request")] == [9]

    explicit_limit_rows = run_color_stretch(
        limits={"amplitude": (1, 10), (1, "amplitude"): (1, 125)},
        n_stops=3,
        wrap_rate=4,
    )
    expected[1] = (1, "amplitude", 1.0, 125.0, 1, 0, 85)
    assert_same_rows(
        explicit_limit_rows,
        [
            *expected,
            (3, "amplitude", 1.0, 10.0, 0, 0, 0),
            (3, "phase", 1.0, 1.0, 1, 0, 64),
        ],
    )
    expected_cpt = "1.0 0 255 2\n49.0 128 127 2\n97.0 255 0 2\nnv 0 0 0 0\n"
    assert (out / "color_tables/1/coherence-cog.cpt").read_text() == expected_cpt


@pytest.mark.parametrize(
    "limits", [{"amplitude": (0, 1)}, {"phase": (2, 1)}, {(1, "height"): (0, 1)}]
)
def test_rejects_invalid_color_limits(limits):
    with pytest.raises(ValueError, match="no limits"):
        ColorOptions(limits)
