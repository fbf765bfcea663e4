"""Stack analyses across all pairs in a batch, whose products share one pixel grid.

Work is partitioned by batch and image line. Large batches are also salted by pair, and the partial aggregates merged.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swathkit.functions.colors import (
    AMPLITUDE_SCALE,
    COHERENCE_SCALE,
    PHASE_SCALE,
    matches_product_type,
)
from swathkit.functions.values import is_finite
from swathkit.operators.components import label_nodes
from swathkit.operators.lookup import Lookup
from swathkit.operators.products import (
    PRODUCT_KEYS,
    deduplicate_lines,
    explode_finite_pixels,
    select_primary_lines,
    select_primary_products,
)
from swathkit.runtime import materialize, get_tuning_value

# Minimum coherence for a pixel to count as reliable, and for its phase to be usable.
RELIABLE_COHERENCE = 0.5
USABLE_COHERENCE = 0.25
# A closure error above half a cycle indicates a phase unwrapping error in one of the three pairs.
UNWRAP_ERROR_RADIANS = 3.14
DAYS_PER_YEAR = 365.25

_LINE_KEYS = ("batch_id", "row_no")
_PIXELS_PER_BLOCK = 256
# Dates are bucketed into periods of this length, and triangles are grouped by the periods of their three dates.
_PERIOD_DAYS = 384


def _normalize_pair_spans(requests: DataFrame) -> DataFrame:
    """Order each valid request's dates chronologically, dropping same-date pairs. ``sign`` is -1 for swapped dates."""
    return requests.filter("reference_date != secondary_date").selectExpr(
        "pair_id",
        "batch_id",
        "least(reference_date, secondary_date) AS earlier",
        "greatest(reference_date, secondary_date) AS later",
        "if(reference_date < secondary_date, 1D, -1D) AS sign",
    )


def _salt_pairs(pairs: DataFrame) -> DataFrame:
    """Add a ``salt`` column that splits each batch's pairs into a number of groups proportional to its size."""
    n_salts = F.ceil(
        F.count("*") / get_tuning_value(pairs.sparkSession, "pairsPerTask")
    ).alias("n_salts")
    large_batches = Lookup.of(
        pairs.groupBy("batch_id").agg(n_salts).filter("n_salts > 1"), ["batch_id"]
    )
    salt = F.pmod(F.xxhash64("pair_id"), F.coalesce("n_salts", F.lit(1)))
    return (
        large_batches.join_to(pairs, "pair_id", "left")
        .withColumn("salt", salt)
        .drop("n_salts")
    )


def compute_mean_coherence(
    lines: DataFrame,
    requests: DataFrame,
    coherence_threshold: float = RELIABLE_COHERENCE,
) -> DataFrame:
    """Compute each pixel's mean and minimum coherence per batch, and the fraction of pairs that meet the threshold."""
    coherence_lines = select_primary_lines(
        lines, COHERENCE_SCALE.ramp, _salt_pairs(requests.select("pair_id", "batch_id"))
    )
    return (
        explode_finite_pixels(coherence_lines.repartition(*_LINE_KEYS, "salt"))
        .groupBy(*_LINE_KEYS, "col_no")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg("value").alias("mean_coherence"),
            F.min("value").alias("min_coherence"),
            (F.count_if(F.col("value") >= coherence_threshold) / F.count("*")).alias(
                "coherent_share"
            ),
        )
    )


def compute_phase_rate(
    lines: DataFrame, requests: DataFrame, coherence_threshold: float = USABLE_COHERENCE
) -> DataFrame:
    """Compute each pixel's rate in radians per year: the zero-intercept least-squares slope of phase over time span."""
    product_types = (PHASE_SCALE.ramp, COHERENCE_SCALE.ramp)
    spans = _salt_pairs(
        _normalize_pair_spans(requests).selectExpr(
            "pair_id", "batch_id", "sign * date_diff(later, earlier) AS days"
        )
    )
    products = (
        select_primary_products(lines, PHASE_SCALE.ramp)
        .union(select_primary_products(lines, COHERENCE_SCALE.ramp))
        .join(spans, "pair_id")
    )
    # A single aggregation both deduplicates the lines and pivots phase and coherence into columns.
    pivoted_df = (
        Lookup.of(products, PRODUCT_KEYS)
        .join_to(lines.filter(~matches_product_type(AMPLITUDE_SCALE.ramp)), "row_no")
        .groupBy(*_LINE_KEYS, "salt", "pair_id", "days")
        .agg(
            *(
                F.first(
                    F.when(matches_product_type(kind), F.col("samples")),
                    ignorenulls=True,
                ).alias(kind)
                for kind in product_types
            )
        )
    )
    return (
        pivoted_df.repartition(*_LINE_KEYS, "salt")
        .select(
            *_LINE_KEYS,
            "days",
            F.posexplode(F.arrays_zip(*product_types)).alias("col_no", "pixel"),
        )
        .filter(
            is_finite("pixel.phase")
            & is_finite("pixel.coherence")
            & (F.col("pixel.coherence") >= coherence_threshold)
        )
        .groupBy(*_LINE_KEYS, "col_no")
        .agg(
            F.count("*").alias("n_pairs"),
            (
                DAYS_PER_YEAR
                * F.expr("sum(pixel.phase * days)")
                / F.expr("sum(days * days)")
            ).alias("rate"),
        )
    )


def _find_triangles(links: DataFrame) -> DataFrame:
    """Find every triple of mutually linked dates in each batch.

    A link's third date comes from intersecting the forward adjacency lists of its two endpoints. List sizes are
    bounded by the number of distinct dates, and open paths are never materialized.
    """
    adjacency = links.groupBy("batch_id", "earlier").agg(F.collect_list("later"))
    first_edges = adjacency.toDF("batch_id", "date_a", "after_a").withColumn(
        "date_b", F.explode("after_a")
    )
    return first_edges.join(
        adjacency.toDF("batch_id", "date_b", "after_b"), ["batch_id", "date_b"]
    ).select(
        "batch_id",
        "date_a",
        "date_b",
        F.explode(F.array_intersect("after_a", "after_b")).alias("date_c"),
    )


def _sum_closure_errors(lines: pa.Table, error_threshold: float) -> pa.Table:
    """Sum the closure errors along one image line, for all triangles with dates in the group's three ``periods``."""
    samples = lines["samples"].combine_chunks()
    lengths = samples.value_lengths().to_numpy()
    phase = np.full((len(lines), lengths.max()), np.nan)
    phase[np.arange(lengths.max()) < lengths[:, None]] = samples.flatten().to_numpy(
        zero_copy_only=False
    )
    phase = (
        np.where(np.isfinite(phase), phase, np.nan) * lines["sign"].to_numpy()[:, None]
    )

    dates, date_indices = np.unique(
        np.append(lines["earlier"].to_numpy(), lines["later"].to_numpy()),
        return_inverse=True,
    )
    line_index = np.full((len(dates), len(dates)), -1)
    line_index[tuple(np.split(date_indices, 2))] = np.arange(len(lines))
    is_linked = line_index >= 0
    in_period_a, in_period_b, in_period_c = (
        dates.astype(int) // _PERIOD_DAYS == period
        for period in lines["periods"][0].as_py()
    )

    triangles = [np.empty((3, 0), int)]
    sums = [np.empty((3, 0))]
    for a, b in np.argwhere(is_linked & in_period_a[:, None] & in_period_b):
        c = np.flatnonzero(is_linked[a] & is_linked[b] & in_period_c)
        errors = np.abs(
            phase[line_index[a, b]] + phase[line_index[b, c]] - phase[line_index[a, c]]
        )
        triangles.append(np.broadcast_arrays(a, b, c))
        sums.append(np.nansum([errors >= 0, errors, errors > error_threshold], axis=2))
    triangle_dates = dates[np.hstack(triangles)]
    columns = [
        pa.repeat(lines["batch_id"][0], triangle_dates.shape[1]),
        *triangle_dates,
        *np.hstack(sums),
    ]
    return pa.table(
        columns, ["batch_id", "date_a", "date_b", "date_c", "pixels", "error", "slips"]
    )


def compute_closure_errors(
    lines: DataFrame, requests: DataFrame, error_threshold: float = UNWRAP_ERROR_RADIANS
) -> DataFrame:
    """Compute each date triangle's mean absolute phase closure error and its number of pixels with unwrapping errors.

    Each line is shuffled once per triple of periods in which it is part of a triangle, rather than once per triangle.
    """
    link_keys = ["batch_id", "earlier", "later"]
    candidates = _normalize_pair_spans(requests).join(
        select_primary_products(lines, PHASE_SCALE.ramp), "pair_id"
    )
    deduplicated_df = candidates.groupBy(*link_keys).agg(
        F.min(F.struct(*PRODUCT_KEYS, "sign")).alias("pair")
    )
    links = materialize(deduplicated_df.select(*link_keys, "pair.*"))

    triangles = _find_triangles(links)
    periods = F.array(
        *(F.floor(F.unix_date(f"date_{vertex}") / _PERIOD_DAYS) for vertex in "abc")
    ).alias("periods")
    edges = (
        F.expr(f"named_struct('earlier', date_{a}, 'later', date_{b})")
        for a, b in ("ab", "bc", "ac")
    )
    period_links = (
        triangles.select("batch_id", periods, F.inline(F.array(*edges)))
        .distinct()
        .join(links, link_keys)
    )

    def sum_group_errors(group: pa.Table) -> pa.Table:
        return _sum_closure_errors(group, error_threshold)

    partial_sums = (
        Lookup.of(period_links, PRODUCT_KEYS)
        .join_to(
            deduplicate_lines(
                lines.filter(
                    matches_product_type(PHASE_SCALE.ramp) & (F.size("samples") > 0)
                )
            ),
            "row_no",
        )
        .select(*link_keys, "periods", "row_no", "sign", "samples")
        .groupBy(*_LINE_KEYS, "periods")
        .applyInArrow(
            sum_group_errors,
            f"{triangles.schema.toNullable().toDDL()}, pixels double, error double, slips double",
        )
    )
    return (
        triangles.unionByName(partial_sums, allowMissingColumns=True)
        .groupBy(*triangles.columns)
        .agg(
            F.expr("coalesce(bigint(sum(pixels)), 0) AS n_pixels"),
            F.try_divide(F.sum("error"), F.sum("pixels")).alias("mean_abs_closure"),
            F.expr("coalesce(bigint(sum(slips)), 0) AS n_slips"),
        )
    )


def _group_pixels_by_pattern(
    pixel_indices: np.ndarray, links: np.ndarray
) -> dict[bytes, list[int]]:
    """Group zero-based pixel indices by their set of ``links`` rows, keyed by the bytes of the sorted rows."""
    order = np.lexsort((*links.T, pixel_indices))
    patterns = defaultdict(list)
    for pixel_index, pixel_links in enumerate(
        np.split(links[order], np.cumsum(np.bincount(pixel_indices))[:-1])
    ):
        patterns[pixel_links.tobytes()].append(pixel_index)
    return patterns


def _invert_block(links: pa.Table) -> pa.Table:
    """Solve the normal equations for a block of pixels. Each pixel's matrix is the graph Laplacian of its links.

    Pixels with identical links share a matrix, which is factorized only once.
    """
    columns, pixel_indices = np.unique(links["col_no"].to_numpy(), return_inverse=True)
    dates, date_indices = np.unique(
        np.append(links["earlier"].to_numpy(), links["later"].to_numpy()),
        return_inverse=True,
    )
    (earlier, later), n_dates = np.split(date_indices, 2), len(dates)
    weight = links["weight"].to_numpy()
    total = links["total"].to_numpy()

    n_nodes = len(columns) * n_dates
    src = pixel_indices * n_dates + earlier
    dst = pixel_indices * n_dates + later
    base_node = label_nodes(n_nodes, src, dst)
    degree = np.bincount(src, weight, n_nodes) + np.bincount(dst, weight, n_nodes)
    # Phase is only known relative to each connected component's base date. Adding 1 to that diagonal entry pins it to 0.
    diagonal = (degree + (base_node == np.arange(n_nodes))).reshape(-1, n_dates)
    phase = (
        np.bincount(dst, total, n_nodes) - np.bincount(src, total, n_nodes)
    ).reshape(-1, n_dates)

    for pattern, pixels in _group_pixels_by_pattern(
        pixel_indices, np.column_stack([earlier, later, weight])
    ).items():
        first, second, count = np.frombuffer(pattern, np.int64).reshape(-1, 3).T
        matrix = np.diag(diagonal[pixels[0]])
        matrix[first, second] = matrix[second, first] = -count
        phase[pixels] = np.linalg.solve(matrix, phase[pixels].T).T

    linked_nodes = np.flatnonzero(degree)
    phase = phase.ravel()
    return pa.table(
        {
            **{
                name: pa.repeat(links[name][0], len(linked_nodes))
                for name in _LINE_KEYS
            },
            "col_no": columns[linked_nodes // n_dates],
            "acq_date": dates[linked_nodes % n_dates],
            "base_date": dates[base_node[linked_nodes] % n_dates],
            "phase": phase[linked_nodes] - phase[base_node[linked_nodes]],
        }
    )


def invert_time_series(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Estimate each pixel's phase per date by least squares over its pairs, relative to the earliest connected date.

    Pairs with the same two dates are pre-aggregated, so the number of distinct dates, not the batch size, bounds the
    size of each pixel block.
    """
    phase_lines = select_primary_lines(
        lines, PHASE_SCALE.ramp, _salt_pairs(_normalize_pair_spans(requests))
    )
    links = (
        explode_finite_pixels(phase_lines.repartition(*_LINE_KEYS, "salt"))
        .groupBy(*_LINE_KEYS, "col_no", "earlier", "later")
        .agg(F.count("*").alias("weight"), F.expr("sum(sign * value) AS total"))
        .withColumn("block", F.floor(F.col("col_no") / _PIXELS_PER_BLOCK))
    )
    schema = "batch_id bigint, row_no int, col_no int, acq_date date, base_date date, phase double"
    return links.groupBy(*_LINE_KEYS, "block").applyInArrow(_invert_block, schema)
