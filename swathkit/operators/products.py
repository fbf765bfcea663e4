"""Operators for the geocoded images of processed pairs, stored as one row per image line.

A pixel takes four bytes in a line's array but about fifty as a separate row. Lines are therefore shuffled whole and
only exploded where needed.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swathkit.functions.colors import matches_product_type
from swathkit.functions.values import is_finite
from swathkit.operators.lookup import Lookup
from swathkit.runtime import with_columns_evaluated_once

PRODUCT_KEYS = ["pair_id", "file_name"]
OVERVIEW_FACTORS = (2, 4, 8)


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by product and ``row_no``. Rows with the same key are assumed to be identical."""
    return lines.dropDuplicates([*PRODUCT_KEYS, "row_no"])


def explode_pixels(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per sample, with its ``col_no`` and its ``value`` as a double."""
    samples = lines.select("*", F.posexplode("samples").alias("col_no", "value")).drop(
        "samples"
    )
    return samples.withColumn("value", F.col("value").cast("double"))


def explode_finite_pixels(lines: DataFrame) -> DataFrame:
    """Explode lines into pixels, dropping null, NaN and infinite values."""
    return explode_pixels(lines).filter(is_finite("value"))


def select_primary_products(lines: DataFrame, ramp: str) -> DataFrame:
    """Select each pair's primary product of the given type: the one whose file name sorts first."""
    return (
        lines.filter(matches_product_type(ramp))
        .groupBy("pair_id")
        .agg(F.min("file_name").alias("file_name"))
    )


def select_primary_lines(lines: DataFrame, ramp: str, pairs: DataFrame) -> DataFrame:
    """Return the deduplicated lines of the products from :func:`select_primary_products`, joined to ``pairs``."""
    products = Lookup.of(
        select_primary_products(lines, ramp).join(pairs, "pair_id"), PRODUCT_KEYS
    )
    return products.join_to(
        deduplicate_lines(lines.filter(matches_product_type(ramp))), "row_no"
    )


def describe_products(lines: DataFrame) -> DataFrame:
    """Compute each product's size, bounds and finite-value statistics. Lines are pre-aggregated before the shuffle."""
    per_line = with_columns_evaluated_once(
        lines, finite=F.filter("samples", is_finite).cast("array<double>")
    ).selectExpr(
        *PRODUCT_KEYS,
        "row_no",
        "north",
        "west",
        "step_deg",
        "coalesce(array_size(samples), 0) AS n_cols",
        "coalesce(array_size(finite), 0) AS n_finite",
        "array_min(finite) AS low",
        "array_max(finite) AS high",
        "aggregate(finite, 0D, (total, value) -> total + value) AS total",
    )
    return (
        deduplicate_lines(per_line)
        .groupBy(*PRODUCT_KEYS)
        .agg(
            F.count("*").cast("int").alias("n_lines"),
            F.max("n_cols").alias("n_cols"),
            F.expr("min(north - step_deg) AS south"),
            F.max("north").alias("north"),
            F.min("west").alias("west"),
            F.expr("max(west + step_deg * n_cols) AS east"),
            F.sum("n_finite").alias("n_finite"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            F.try_divide(F.sum("total"), F.sum("n_finite")).alias("mean_value"),
        )
    )


def build_catalog_items(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Enrich :func:`describe_products` with the start and end date of each pair that has a valid request."""
    dates = ("reference_date", "secondary_date")
    periods = requests.select(
        "pair_id",
        F.least(*dates).alias("start_date"),
        F.greatest(*dates).alias("end_date"),
    )
    summaries = describe_products(lines)
    stat_cols = ["n_finite", "min_value", "max_value", "mean_value"]
    metadata_cols = [name for name in summaries.columns if name not in stat_cols]
    return summaries.join(periods, "pair_id", "left").select(
        *metadata_cols, "start_date", "end_date", *stat_cols
    )


def build_overview_lines(
    lines: DataFrame, factors: Sequence[int] = OVERVIEW_FACTORS
) -> DataFrame:
    """Return one row per ``factor`` and ``block_row``, with the finite samples' ``n`` and ``total`` in ``blocks``.

    Expects deduplicated lines. They are grouped into bands aligned to block boundaries, and each band is aggregated
    within a single row, so tasks hold no per-pixel or per-block state between bands.
    """
    band = F.floor(F.col("row_no") / math.lcm(*factors))
    band_lines = F.sort_array(F.collect_list(F.struct("row_no", "samples"))).alias(
        "band"
    )
    block_row = "int(floor(line.row_no / factor))"
    strips = (
        lines.filter("size(samples) > 0")
        .groupBy(*PRODUCT_KEYS, band)
        .agg(band_lines)
        .withColumn("factor", F.explode(F.lit(list(factors))))
        .withColumn(
            "block_row",
            F.expr(f"explode(array_distinct(transform(band, line -> {block_row})))"),
        )
    )
    strips = with_columns_evaluated_once(
        strips, strip=F.expr(f"filter(band, line -> {block_row} <=> block_row).samples")
    )
    blocks = F.expr(
        """transform(sequence(1, array_max(transform(strip, line -> size(line))), factor), start ->
        aggregate(flatten(transform(strip, line -> slice(line, start, factor))), named_struct('n', 0L, 'total', 0D),
            (seen, v) -> if(abs(v) < float('inf'), named_struct('n', seen.n + 1, 'total', seen.total + v), seen)))"""
    )
    return with_columns_evaluated_once(strips, blocks=blocks).select(
        *PRODUCT_KEYS, "factor", "block_row", "blocks"
    )


def build_overviews(
    lines: DataFrame, factors: Sequence[int] = OVERVIEW_FACTORS
) -> DataFrame:
    """Downsample deduplicated lines to the count and mean of finite samples per ``factor`` x ``factor`` block."""
    row_keys = [*PRODUCT_KEYS, "factor", "block_row"]
    blocks = build_overview_lines(lines, factors).select(
        *row_keys, F.posexplode("blocks").alias("block_col", "block")
    )
    return blocks.filter("block.n > 0").selectExpr(
        *row_keys,
        "block_col",
        "block.n AS n_samples",
        "block.total / block.n AS mean_value",
    )
