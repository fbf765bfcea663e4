"""Tests for source mixing: token targets, min-cost flow routing and document sampling."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from swathkit.llm.frames import assign_cumulative_offsets, create_local_df
from swathkit.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    expand_mix,
    cyclic_weights,
    word_count,
)
from swathkit.llm.token_flow import route_tokens
from tests.llm.corpus import documents
from tests.support.compare import to_tuples

SCHEMA = "doc_id bigint, source string, size bigint"


def test_excess_over_cap_is_fully_redistributed(spark):
    sources_df = create_local_df(
        spark, [(10, 3), (28, 1), (500, 2), (9, None)], "cap bigint, weight double"
    )
    assert to_tuples(compute_capped_targets(sources_df, 120).select("target")) == [
        (10,),
        (28,),
        (82,),
        (0,),
    ]
    assert to_tuples(compute_capped_targets(sources_df, 999).select("target")) == [
        (10,),
        (28,),
        (500,),
        (0,),
    ]


def test_mix_meets_targets_with_many_sources(spark):
    docs_df = spark.range(210_000).selectExpr(
        "id AS doc_id", "lpad(id, 6, '0') AS source", "12 AS size"
    )
    mix_df = mix_sources(docs_df, cyclic_weights(3, 1, 2), budget=1.5)
    counts_df = mix_df.groupBy(
        F.col("doc_id") % 3, F.col("shares")[0].target, "taken"
    ).count()
    assert sorted(to_tuples(counts_df)) == [
        (0, 24, 24, 70_000),
        (1, 10, 10, 70_000),
        (2, 20, 20, 70_000),
    ]


def test_routes_tokens_for_each_connected_component_of_sources(spark):
    memberships = [["a"], ["a", None], ["b"], ["b", "c"], ["alone"]]
    rows = [(n, sources, 10) for n, sources in enumerate(memberships)]
    docs_df = create_local_df(
        spark, rows, "doc_id bigint, source array<string>, size bigint"
    )
    shares_df = (
        mix_sources(docs_df, cyclic_weights(1))
        .select("doc_id", F.inline("shares"))
        .filter("taken > 0")
    )
    expected = [
        (n, source, 10) for n, source in enumerate(["a", None, "b", "c", "alone"])
    ]
    assert sorted(to_tuples(shares_df.select("doc_id", "source", "taken"))) == expected


@pytest.mark.parametrize("seed", range(25))
def test_routing_matches_brute_force_min_cost_max_flow(seed):
    rng = random.Random(seed)
    sizes = dict.fromkeys(
        rng.sample([("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")], 3), 8
    )
    quotas = {source: rng.randrange(7) for source in "abc"}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flows(flows) -> tuple[int, int] | None:
        tokens_by_pattern = Counter()
        tokens_by_source = Counter()
        for (pattern, source), flow in zip(arcs, flows):
            tokens_by_pattern[pattern] += flow
            tokens_by_source[source] += flow
        if max(tokens_by_pattern.values()) <= 8 and all(
            tokens_by_source[source] <= quotas[source] for source in tokens_by_source
        ):
            return sum(flows), -sum(
                tokens * (tokens + 1) for tokens in tokens_by_pattern.values()
            )
        return None

    best_score = max(
        filter(
            None,
            map(
                score_flows, product(*(range(quotas[source] + 1) for _, source in arcs))
            ),
        )
    )
    assert (
        score_flows(
            [
                flow
                for flows in route_tokens(sizes, quotas, 1).values()
                for flow in flows
            ]
        )
        == best_score
    )


def test_shared_documents_are_allocated_to_source_without_exclusive_documents(spark):
    rows = [
        (n, [["web"], ["web", "books"], ["books", "web", "web"]][min(n % 4, 2)], 10)
        for n in range(40)
    ]
    docs_df = create_local_df(
        spark, rows, "doc_id bigint, source array<string>, size bigint"
    )
    mix_rows = mix_sources(docs_df, {"web": 1, "books": 3}).collect()
    assert {row.taken for row in mix_rows} == {10}
    tokens_by_source = Counter()
    for row in mix_rows:
        tokens_by_source.update(
            {
                (share.source, share.source_size, share.target): share.taken
                for share in row.shares
            }
        )
    assert tokens_by_source == {("web", 400, 100.0): 100, ("books", 300, 300.0): 300}


def test_mix_handles_edge_case_rows(spark):
    rows = [
        (1, "a", 7),
        (1, "a", 7),
        (None, "a", 6),
        (2, None, 40),
        (3, "b", None),
        (4, "b", -5),
        (5, "B", 10**12),
    ]
    docs_df = create_local_df(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(("taken", "row", "place", "a.b"), F.lit("own"))
    )
    mix_df = mix_sources(
        docs_df.filter("size IS NULL OR size < 100"),
        cyclic_weights(3, 1, 2),
        budget=1.5,
    )
    assert mix_df.columns == [
        "doc_id",
        "source",
        "size",
        "row",
        "place",
        "a.b",
        "taken",
        "shares",
    ]
    assert sorted(to_tuples(mix_df.select("taken", "row"))) == [
        (n, "own") for n in (0, 0, 12, 14, 14, 50)
    ]
    assert mix_sources(docs_df, {"B": 1}).agg(F.sum("taken")).first()[0] == 10**12 + 60
    assert mix_sources(docs_df.limit(0), {"a": 1}).isEmpty()


def test_whole_document_sampling_depends_on_seed_not_partitioning(spark):
    docs_df = spark.range(300).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'a', 'b') AS source", "id % 17 + 1 AS size"
    )

    def sample_documents(df, seed: int) -> list[tuple]:
        mix_df = mix_sources(df, {"a": 1, "b": 1}, whole_documents=True, seed=seed)
        return sorted(to_tuples(expand_mix(mix_df).select("doc_id", "source", "size")))

    baseline = sample_documents(docs_df, 0)
    assert (
        baseline
        == sample_documents(docs_df.repartition(3), 0)
        != sample_documents(docs_df, 1)
    )
    target = sum(n % 17 + 1 for n in range(300)) / 2
    assert all(
        abs(sum(size for _, source, size in baseline if source == name) - target) <= 9
        for name in "ab"
    )
    assert max(Counter(baseline).values()) == 2


def test_cumulative_offsets_spread_skewed_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    offsets_df, totals_df = assign_cumulative_offsets(
        spark.range(4000).withColumn("key", F.lit(1)),
        "key",
        F.lit(2),
        F.xxhash64("id"),
        ["id"],
    )
    offsets, partition_ids = zip(
        *to_tuples(offsets_df.select("place", F.spark_partition_id()))
    )
    assert sorted(offsets) == list(range(0, 8000, 2)) and to_tuples(totals_df) == [
        (1, 8000)
    ]
    assert max(Counter(partition_ids).values()) < 1000


def test_documents_with_null_ids_are_sampled_randomly_and_spread_across_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = spark.range(1, 2001).selectExpr(
        "bigint(NULL) AS doc_id", "'a' AS source", "id AS size"
    )
    mix_df = mix_sources(docs_df, {"a": 1}, budget=0.5, whole_documents=True)
    rows = to_tuples(mix_df.select("size", "taken", F.spark_partition_id()))
    assert 400 < sum(size <= 1000 for size, taken, _ in rows if taken) < 600
    assert max(Counter(partition_id for _, _, partition_id in rows).values()) < 500


def test_word_count_splits_only_on_ascii_whitespace(spark):
    docs_df = documents(
        spark,
        [None, "", " \t\n\v\f\r", " a\tb\n", "a b c\x1cd", "very long " * 1_000_000],
    )
    assert to_tuples(docs_df.select(word_count("text"))) == [
        (0,),
        (0,),
        (0,),
        (2,),
        (1,),
        (2_000_000,),
    ]
