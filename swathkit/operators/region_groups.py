"""Cluster regions by bounding box overlap.

Two boxes are linked if their intersection over union (IoU) is at least 0.5. A popular site has too many near-duplicate
boxes to enumerate all pairs, so boxes are grouped into *buckets* (the ``bundle`` column) whose sides agree to within an
eighth of their size. Any two boxes in a bucket overlap by more than 60%, so they are linked without being compared.

For neighbouring buckets, one sample from each usually confirms a link, or their envelopes rule one out. Buckets that
are known to be connected share a ``node`` id and are not compared again. The few unresolved pairs are subdivided until
they are resolved. The result is identical to an all-pairs comparison.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathkit.functions import geometry
from swathkit.operators.components import (
    contract_links,
    connected_components,
    map_to_components,
)
from swathkit.operators.lookup import Lookup
from swathkit.runtime import materialize

# Number of buckets per grid cell sampled as join candidates in the first iteration.
INITIAL_QUOTA = 64
# Two buckets are compared box by box once that takes at most this many comparisons.
MAX_DIRECT_TESTS = 1024

_AXES = (("west", "east"), ("south", "north"))
_CELL_KEYS = ["x_cell", "y_cell"]
_INITIAL_DEPTH = 3


def _area_sql(box: str) -> str:
    return f"(({box}.east - {box}.west) * ({box}.north - {box}.south))"


def _overlap_sql(a: str, b: str) -> str:
    lengths = (
        f"greatest(least({a}.{high}, {b}.{high}) - greatest({a}.{low}, {b}.{low}), 0D)"
        for low, high in _AXES
    )
    return f"({' * '.join(lengths)})"


def _samples_are_linked() -> Column:
    overlap = _overlap_sql("one.sample", "other.sample")
    union = f"{_area_sql('one.sample')} + {_area_sql('other.sample')} - {overlap}"
    return F.expr(f"{overlap} > 0 AND 2 * {overlap} >= {union}")


def _may_be_linked() -> Column:
    """Apply the IoU test to the largest overlap and smallest areas possible for any members of two buckets."""
    overlap = _overlap_sql("one.hull", "other.hull")
    return F.expr(
        f"3.000001D * {overlap} >= {_area_sql('one.core')} + {_area_sql('other.core')}"
    )


def _size_class_sql(length: str) -> str:
    return f"floor(log2({length}))"


def _bucket_key(depth: int | None) -> Column:
    """Build a bucket key from each axis's size class and its bounds, quantized to steps of 2**-depth of that size.

    If ``depth`` is None, the key is the box's exact bounds.
    """
    values = []
    for low, high in _AXES:
        size = _size_class_sql(f"box.{high} - box.{low}")
        bounds = [f"box.{low}", f"box.{high}"]
        values += (
            bounds
            if depth is None
            else [
                size,
                *(f"floor({bound} / pow(2, {size} - {depth}))" for bound in bounds),
            ]
        )
    return F.array(*map(F.expr, values))


def _bucket_agg() -> Column:
    """Aggregate a bucket's boxes into their envelope (``hull``), intersection (``core``), a sample and a count."""
    core = (
        agg_fn(f"box.{side}").alias(side)
        for side, agg_fn in zip(geometry.BBOX_FIELDS, (F.max, F.min, F.max, F.min))
    )
    return F.struct(
        geometry.union_bbox("box").alias("hull"),
        F.struct(*core).alias("core"),
        F.min("box").alias("sample"),
        F.count("*").alias("n_boxes"),
    )


def _build_index_side(buckets: DataFrame) -> DataFrame:
    """Build the ``other`` side of the self-join, keyed by each sample's size classes and the cell of its centre."""
    index_df = buckets.selectExpr("node AS b", "key AS other_key", "bundle AS other")
    for name, (low, high) in zip(_CELL_KEYS, _AXES):
        size = _size_class_sql(f"other.sample.{high} - other.sample.{low}")
        centre = f"(other.sample.{low} + other.sample.{high}) / 2"
        index_df = index_df.withColumn(
            name, F.expr(f"array({size}, floor({centre} / pow(2, {size} + 1)))")
        )
    return index_df


def _build_probe_side(buckets: DataFrame) -> DataFrame:
    """Build the ``one`` side of the self-join, exploding each bucket to every cell that can contain a match.

    Linked boxes differ in width and height by at most a factor of two, and each contains the other's centre.
    """
    probe_df = buckets.selectExpr("node AS a", "key AS one_key", "bundle AS one")
    for name, (low, high) in zip(_CELL_KEYS, _AXES):
        min_size = _size_class_sql(f"(one.core.{high} - one.core.{low}) / 2.000001D")
        max_size = _size_class_sql(f"(one.hull.{high} - one.hull.{low}) * 2.000001D")
        # Pad the range: a sample's centre is within one step (1/16 of a cell) of the other box centres in its bucket.
        cells = f"""flatten(transform(sequence({min_size}, {max_size}), k -> transform(
            sequence(floor(one.hull.{low} / pow(2, k + 1) - 0.07D), floor(one.hull.{high} / pow(2, k + 1) + 0.07D)),
            cell -> array(k, cell))))"""
        probe_df = probe_df.withColumn(name, F.explode(F.expr(cells)))
    return probe_df


def _find_candidate_pairs(buckets: DataFrame, quota: int) -> tuple[DataFrame, bool]:
    """Find potentially linked bucket pairs from different nodes, sampling about ``quota`` candidates per cell.

    Also returns whether the result is complete, i.e. no cell exceeds the quota. Buckets of a cell's most common node
    get a separate join key, so the join never pairs them with each other.
    """
    index_df = _build_index_side(buckets)
    cell_stats = Lookup.of(
        index_df.groupBy(*_CELL_KEYS).agg(
            F.count("*").alias("crowd"), F.mode("b").alias("common")
        ),
        _CELL_KEYS,
    )
    is_complete = cell_stats.table.filter(F.col("crowd") > quota).isEmpty()
    candidates = (
        cell_stats.join_to(index_df, "other_key")
        .filter(F.pmod(F.xxhash64("other_key"), "crowd") < quota)
        .selectExpr(*index_df.columns, "b = common AS is_common")
    )
    probe_df = cell_stats.join_to(_build_probe_side(buckets), "one_key")
    probe_df = probe_df.withColumn(
        "is_common",
        F.explode(F.expr("if(a = common, array(false), array(false, true))")),
    )
    # Force a sort-merge join: Spark's size estimates ignore explode fan-out, so it would broadcast the larger side.
    pairs = probe_df.join(candidates.hint("merge"), [*_CELL_KEYS, "is_common"]).filter(
        "a < b" if is_complete else "a != b"
    )
    return pairs.filter(_may_be_linked()), is_complete


def _contract_dense_cells(
    buckets: DataFrame, quota: int
) -> tuple[DataFrame, DataFrame]:
    """Merge linked buckets in dense cells into shared nodes. Return the buckets and all remaining candidate pairs.

    A few candidates per cell already connect most of a dense cell, so each larger quota has fewer buckets to compare.
    """
    while True:
        pairs, is_complete = _find_candidate_pairs(buckets, quota)
        if is_complete:
            return buckets, pairs
        links = (
            pairs.filter(_samples_are_linked())
            .groupBy("a", *_CELL_KEYS)
            .agg(F.min("b").alias("b"))
        )
        buckets = materialize(
            map_to_components(buckets, connected_components(links), "node", "key")
        )
        quota *= 32


def _check_sample_links(pairs: DataFrame) -> DataFrame:
    n_tests = F.expr("one.n_boxes * double(other.n_boxes) AS n_tests")
    return materialize(
        pairs.select(
            "a",
            "b",
            "one_key",
            "other_key",
            _samples_are_linked().alias("proven"),
            n_tests,
        )
    )


def _verify_candidate_pairs(
    unresolved: DataFrame, boxes: DataFrame, direct_tests: int
) -> list[DataFrame]:
    """Return the unresolved node pairs (``a``, ``b``) that contain linked boxes, stopping at each pair's first link."""
    confirmed_links, depth = [], _INITIAL_DEPTH
    while depth is not None and (
        n_tests := unresolved.agg(F.max("n_tests")).first()[0]
    ):
        # Beyond depth 50 the step size is below double precision.
        next_depth = depth + 1 if n_tests > direct_tests and depth < 50 else None
        sub_buckets = boxes.groupBy(_bucket_key(depth), _bucket_key(next_depth)).agg(
            _bucket_agg()
        )
        for side in ("one", "other"):
            key = f"{side}_key"
            unresolved = (
                unresolved.withColumnRenamed(key, "whole")
                .join(sub_buckets.toDF("whole", key, side), "whole")
                .drop("whole")
            )
        tested = _check_sample_links(unresolved.filter(_may_be_linked()))
        confirmed_links.append(tested.filter("proven").select("a", "b").distinct())
        unresolved = tested.join(confirmed_links[-1], ["a", "b"], "left_anti").filter(
            "n_tests > 1"
        )
        depth = next_depth
    return confirmed_links


def find_overlap_groups(
    rois: DataFrame,
    first_quota: int = INITIAL_QUOTA,
    direct_tests: int = MAX_DIRECT_TESTS,
) -> DataFrame:
    """Return each region with valid bounds along with the lowest id, size and bounds of its connected component."""
    regions = rois.filter(geometry.has_valid_bounds()).select(
        "roi_id", geometry.bbox_from_columns().alias("box")
    )
    has_area = F.expr(f"{_area_sql('box')} > 0")
    key = _bucket_key(_INITIAL_DEPTH)
    boxes = (
        regions.filter(has_area)
        .groupBy("box")
        .agg(F.min("roi_id").alias("roi_id"), F.count("*").alias("n_rois"))
    )
    buckets = materialize(
        boxes.groupBy(key.alias("key"))
        .agg(
            F.min("roi_id").alias("first_id"),
            F.sum("n_rois").alias("n_rois"),
            _bucket_agg().alias("bundle"),
        )
        .withColumn("node", F.col("first_id"))
    )
    buckets, candidate_pairs = _contract_dense_cells(buckets, first_quota)
    pairs = _check_sample_links(candidate_pairs)
    components = connected_components(pairs.filter("proven"))
    unresolved = materialize(
        contract_links(pairs.filter("NOT proven AND n_tests > 1"), components)
    )
    buckets = map_to_components(buckets, components, "node", "key")
    if confirmed_links := _verify_candidate_pairs(unresolved, boxes, direct_tests):
        buckets = map_to_components(
            buckets,
            connected_components(reduce(DataFrame.union, confirmed_links)),
            "node",
            "key",
        )

    group_stats = buckets.groupBy("node").agg(
        F.min("first_id").alias("group_id"),
        F.sum("n_rois").alias("group_size"),
        geometry.union_bbox("bundle.hull").alias("hull"),
    )
    group_lookup = Lookup.of(
        buckets.select("key", "node").join(group_stats, "node"), ["key"]
    )
    members = group_lookup.join_to(
        regions.filter(has_area).withColumn("key", key), "roi_id"
    )
    singletons = regions.filter(~has_area).selectExpr("roi_id", "roi_id", "1L", "box.*")
    return members.select("roi_id", "group_id", "group_size", "hull.*").union(
        singletons
    )
