"""Test that sketches stay within their error bounds and models beat a mean baseline on held-out rows."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import fmean

import pytest

from swathkit.plans import archive, colors, learning
from swathkit.plans.sql import prepend_views
from tests.support.compare import assert_same_rows, group_by, run_sql, to_tuples
from tests.support.plain_readers import select
from tests.support.rows import (
    COHERENCE,
    make_product_lines,
    request,
    make_scene,
    to_wkt,
)


@pytest.fixture
def true_labels(request):
    if request.config.getoption("--scramble"):
        pytest.skip("scrambled labels are random, so accuracy means nothing")


def query_rows(data_dir: str, query: str) -> list[tuple]:
    return to_tuples(run_sql(data_dir, prepend_views(query)))


@pytest.mark.parametrize(
    ("plan", "levels", "values"),
    [
        (
            archive.approx_publication_delay,
            (0.5, 0.9, 0.99),
            """SELECT satellite, year(scene_time), (epoch_us(processing_date) - epoch_us(scene_time)) / 3.6e9 AS hours
            FROM typed_scenes
            QUALIFY row_number() OVER (PARTITION BY granule_name ORDER BY processing_date) = 1 AND hours IS NOT NULL""",
        ),
        (
            colors.approx_color_stretch,
            (0.02, 0.5, 0.98),
            """SELECT batch_id, ramp, v FROM product_pixels JOIN pair_requests USING (pair_id)
            WHERE v IS NOT NULL AND (v > 0 OR ramp <> 'amplitude')""",
        ),
    ],
    ids=["publication delay", "color stretch"],
)
def test_approx_quantiles_are_within_rank_error_bound(
    spark, data_dir, plan, levels, values
):
    groups = group_by(query_rows(data_dir, values), lambda row: row[:2])
    results = to_tuples(plan(spark, data_dir))
    assert sorted(row[:3] for row in results) == sorted(
        (*key, len(rows)) for key, rows in groups.items()
    )
    for row in results:
        sorted_values, n = sorted(value for *_, value in groups[row[:2]]), row[2]
        for level, estimate in zip(levels, row[3:], strict=True):
            ranks = range(
                bisect_left(sorted_values, estimate) + 1,
                bisect_right(sorted_values, estimate) + 1,
            )
            assert any(abs(rank - level * n) <= 0.005 * n + 1 for rank in ranks)


def error_ratio(predictions: list[tuple], power: int) -> float:
    """Return the held-out error relative to a baseline that always predicts the training mean."""
    train_mean = fmean(
        actual for _, split, actual, _ in predictions if split == "train"
    )
    held_out = [
        (actual, predicted)
        for _, split, actual, predicted in predictions
        if split == "test"
    ]
    ratio = sum(abs(a - p) ** power for a, p in held_out) / sum(
        abs(a - train_mean) ** power for a, _ in held_out
    )
    return ratio ** (1 / power)


def test_scene_size_model_beats_mean_baseline(spark, data_dir):
    predictions = to_tuples(learning.learn_scene_size(spark, data_dir))
    labels_sql = """SELECT granule_name,
        CASE WHEN bytes IS NULL THEN 'unlabelled' WHEN granule_name[-1] IN ('0', '1', '2') THEN 'test' ELSE 'train' END,
        bytes
        FROM (SELECT *, if(size_bytes > 0, size_bytes, NULL) AS bytes FROM latest_scenes)"""
    assert_same_rows([row[:3] for row in predictions], query_rows(data_dir, labels_sql))
    assert all(0 < row[3] < math.inf for row in predictions)
    assert error_ratio(predictions, power=1) <= 0.25


def test_pair_coherence_model_beats_mean_baseline(spark, data_dir, true_labels):
    predictions = to_tuples(learning.learn_pair_coherence(spark, data_dir))
    labels_sql = """SELECT pair_id,
            CASE WHEN count(v) = 0 THEN 'unlabelled' WHEN pair_id % 5 = 0 THEN 'test' ELSE 'train' END, avg(v)
        FROM valid_requests LEFT JOIN (FROM product_pixels WHERE ramp = 'coherence' AND is_main) USING (pair_id)
        GROUP BY pair_id"""
    assert_same_rows([row[:3] for row in predictions], query_rows(data_dir, labels_sql))
    assert all(0 <= row[3] <= 1 for row in predictions)
    assert error_ratio(predictions, power=2) <= 0.85


def test_held_out_labels_do_not_leak_into_predictions(spark, tables):
    def predict_sizes(held_out_size: int) -> list[float]:
        train_scenes = [
            make_scene(f"{n}A", size_bytes=1000 * (n % 2 + 1), polarization="VH"[n % 2])
            for n in range(6)
        ]
        held_out_scene = make_scene(
            "0",
            size_bytes=held_out_size,
            footprint=None,
            beam_mode=None,
            processing_level="unseen",
        )
        return [
            row[3]
            for row in sorted(
                to_tuples(
                    learning.learn_scene_size(
                        spark, tables(scenes=[*train_scenes, held_out_scene])
                    )
                )
            )
        ]

    assert predict_sizes(1) == pytest.approx(predict_sizes(10**12))


def test_models_fall_back_to_defaults_without_training_rows(spark, tables):
    input_dir = tables(
        scenes=[make_scene("0")],
        pair_requests=[request(5)],
        product_lines=make_product_lines(5, COHERENCE, [[1.0]]),
    )
    assert learning.learn_scene_size(spark, input_dir).first().predicted_bytes == 5e9
    assert (
        learning.learn_pair_coherence(spark, input_dir).first().predicted_coherence
        == 0.5
    )


def test_stack_clustering_recovers_frame_numbers(spark, data_dir, true_labels):
    predicate = "processing_level = 'SLC' AND beam_mode = 'IW' AND has_footprint AND relative_orbit IS NOT NULL"
    frames = {
        row.granule_name: row
        for row in select(data_dir, f"FROM latest_scenes WHERE {predicate}")
    }
    assignments = to_tuples(learning.learn_frame_stacks(spark, data_dir))
    assert sorted(row[:2] for row in assignments) == sorted(
        (name, row.relative_orbit) for name, row in frames.items()
    )
    assert len({row[1:] for row in assignments}) == len(
        {stack for *_, stack in assignments}
    )

    labelled = [
        (stack, (orbit, frames[name].frame_number))
        for name, orbit, stack in assignments
        if frames[name].frame_number is not None
    ]
    for key_index in (0, 1):
        majority_count = sum(
            max(Counter(rows).values())
            for rows in group_by(labelled, lambda row: row[key_index]).values()
        )
        assert majority_count >= 0.95 * len(labelled)


def test_stack_clustering_separates_orientations_and_handles_antimeridian(
    spark, tables
):
    def make_tilted_ring(x: float, tilt: float) -> list:
        return [[x, 0], [x + 1, tilt], [x + 1 - tilt, 1 + tilt], [x - tilt, 1], [x, 0]]

    antimeridian_wkt = to_wkt(
        [[179.02, 0], [180, 0], [180, 1], [179.02, 1], [179.02, 0]],
        [[-180, 0], [-179.98, 0], [-179.98, 1], [-180, 1], [-180, 0]],
    )
    stacks = [
        [to_wkt(make_tilted_ring(x, tilt)) for x in (0.0, 0.04, 0.08)]
        for tilt in (0.17, -0.17)
    ]
    stacks.append([antimeridian_wkt, to_wkt(make_tilted_ring(178.97, 0))])
    scenes = [
        make_scene(f"{n}-{m}", footprint=wkt)
        for n, stack in enumerate(stacks)
        for m, wkt in enumerate(stack)
    ]
    rows_by_stack = group_by(
        sorted(to_tuples(learning.learn_frame_stacks(spark, tables(scenes=scenes)))),
        lambda row: row[2],
    )
    assert [{name[-3] for name, *_ in rows} for rows in rows_by_stack.values()] == [
        {"0"},
        {"1"},
        {"2"},
    ]
