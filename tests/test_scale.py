"""Scalability tests: every plan runs on empty tables and avoids cross joins and single-task bottlenecks."""

import random
import re

import pytest
from pyspark.sql import functions as F

from swathkit.operators.lookup import Lookup
from swathkit.plans import colors, products, search
from swathkit.plans.inputs import load_inventory_rows, load_latest_scenes
from swathkit.plans.registry import PLANS
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.rows import COHERENCE, PHASE, make_product_lines, request

# Expected row counts for plans that return rows even when the input is empty.
FIXED_ROW_COUNTS = {
    "archive_size": 1,
    "approx_catalog_counts": 1,
    "write_color_tables": 3 * 65,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", PLANS)
def test_plan_runs_on_empty_tables_without_cross_join(
    spark, configure, tables, plan_of, name
):
    # This also catches cross joins in steps that the plan executes eagerly before returning.
    configure("spark.sql.crossJoin.enabled", "false")
    result_df = PLANS[name](spark, tables())
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan_of(result_df)
    )
    assert len(result_df.collect()) == FIXED_ROW_COUNTS.get(name, 0)


@pytest.fixture
def nothing_is_small(configure):
    def force_salted_joins() -> None:
        configure("spark.swathkit.broadcastBytes", -1)
        configure("spark.swathkit.rowsPerSalt", 5)

    return force_salted_joins


def test_salted_join_spreads_hot_key_without_losing_rows(
    spark, configure, nothing_is_small
):
    nothing_is_small()
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 3000, 7).selectExpr("id AS key", "-id AS value")
    joined_df = Lookup.of(lookup_df, ["key"]).join_to(skewed_df, "id", "left")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    partition_counts_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(n_rows for _, n_rows in to_tuples(partition_counts_df)) < 600


@pytest.mark.parametrize(
    "name",
    [
        "pair_download_lists",
        "latest_pair_per_roi",
        "phase_closure",
        "roi_overlap_groups",
    ],
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, data_dir, nothing_is_small, name
):
    expected = to_tuples(PLANS[name](spark, data_dir))
    nothing_is_small()
    assert_same_rows(PLANS[name](spark, data_dir), expected)


@pytest.mark.parametrize(
    "name", ["learn_frame_stacks", "roi_overlap_groups", "coherent_patches"]
)
def test_component_labels_are_independent_of_graph_partitioning(
    spark, data_dir, configure, name
):
    expected = to_tuples(PLANS[name](spark, data_dir))
    configure("spark.swathkit.linksPerTask", 10)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(PLANS[name](spark, data_dir), expected)


@pytest.mark.parametrize(
    "plan",
    [
        products.stack_mean_coherence,
        products.stack_phase_rate,
        products.phase_time_series,
    ],
)
def test_single_line_batch_with_many_pairs_is_spread_across_partitions(
    spark, tables, configure, monkeypatch, plan
):
    rng = random.Random(4)
    requests = [
        request(n, *(f"202001{day:02}" for day in rng.sample(range(1, 20), 2)))
        for n in range(200)
    ]
    lines = [
        make_product_lines(n, product_type, [[rng.random(), rng.choice([None, 0.5])]])[
            0
        ]
        for n in range(200)
        for product_type in (PHASE, COHERENCE)
    ]
    input_dir = tables(pair_requests=requests, product_lines=lines)
    expected = to_tuples(plan(spark, input_dir))

    configure("spark.swathkit.pairsPerTask", 4)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df_class = type(spark.range(0))
    repartitioned_dfs = []
    original_repartition = df_class.repartition

    def repartition_spy(df, *columns):
        repartitioned_dfs.append(original_repartition(df, *columns))
        return repartitioned_dfs[-1]

    monkeypatch.setattr(df_class, "repartition", repartition_spy)
    assert_same_rows(plan(spark, input_dir), expected)
    assert (
        max(
            n_lines
            for _, n_lines in to_tuples(
                repartitioned_dfs[0].groupBy(F.spark_partition_id()).count()
            )
        )
        < 60
    )


def test_searches_push_down_level_and_platform_filters(spark, data_dir, plan_of):
    for plan in (search.scenes_by_roi, search.scenes_by_roi_shape):
        scans = re.findall(
            r"PushedFilters: (.*)\nReadSchema: (.*granule_name.*)",
            plan_of(plan(spark, data_dir)),
        )
        (pushed_filters,) = (
            filters for filters, columns in scans if "footprint" in columns
        )
        assert (
            "EqualTo(processing_level,SLC)" in pushed_filters
            and "In(platform" in pushed_filters
        )


def test_scene_versions_are_partially_deduplicated_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(
        load_latest_scenes(spark, data_dir).select("granule_name", "platform")
    )
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert (
        "ReadSchema: struct<granule_name:string,platform:string,processing_date:timestamp>"
        in plan
    )


def test_search_with_few_regions_shuffles_catalog_once(spark, data_dir, plan_of):
    plan = plan_of(search.scenes_by_roi(spark, data_dir))
    assert len(re.findall(r"Arguments: hashpartitioning", plan)) == 1


def test_filters_do_not_duplicate_json_parsing(spark, data_dir, plan_of):
    inventory_df = load_inventory_rows(spark, data_dir)
    filtered_df = inventory_df.filter(
        "reject_reason IS NULL AND orbit_code > 0 AND size(shape) > 1"
    )
    assert (
        plan_of(filtered_df).count("from_json(")
        == plan_of(inventory_df).count("from_json(")
        > 0
    )


def test_product_type_filter_is_pushed_down(spark, data_dir, plan_of):
    assert "PushedFilters: [In(file_name" in plan_of(
        colors.colorize_wrapped_phase(spark, data_dir)
    )
