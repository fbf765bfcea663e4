"""Approximate catalog statistics using mergeable sketches, which keep aggregation state small for any group size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathkit.functions.names import satellite

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[Column | str],
    value: Column,
    count_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute approximate quantiles of ``value`` per group, with the exact non-null count in ``count_col``.

    ``probabilities`` maps output column names to quantile probabilities. Each quantile is one of the input values.
    """
    quantiles = F.percentile_approx(
        value, list(probabilities.values()), QUANTILE_ACCURACY
    )
    grouped = df.groupBy(*keys).agg(
        F.count(value).alias(count_col), quantiles.alias("found")
    )
    return grouped.withColumns(
        {name: F.col("found")[index] for index, name in enumerate(probabilities)}
    ).drop("found")


def estimate_publication_delay(scenes: DataFrame) -> DataFrame:
    """Estimate quantiles of the delay from acquisition to publication, in hours, per satellite and year."""
    keys = [
        satellite("granule_name").alias("satellite"),
        F.year("acq_date").alias("acq_year"),
    ]
    hours = (F.unix_micros("processing_date") - F.unix_micros("scene_time")) / 3.6e9
    return approx_quantiles(
        scenes,
        keys,
        hours,
        "n_granules",
        {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99},
    )


def estimate_catalog_counts(scenes: DataFrame) -> DataFrame:
    """Count rows and estimate distinct granules and dates per orbit and year, with subtotals and a grand total.

    Rows are sketched once, at the finest grain. Subtotals are computed by merging those sketches.
    """
    sketches = scenes.groupBy(
        "relative_orbit", F.year("acq_date").alias("acq_year")
    ).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64("granule_name"), SKETCH_PRECISION).alias(
            "granules"
        ),
        F.hll_sketch_agg(F.unix_date("acq_date"), SKETCH_PRECISION).alias("dates"),
    )
    agg_exprs = [
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
            for name in ("granules", "dates")
        ),
    ]
    orbit, year = "relative_orbit", "acq_year"
    subtotals = sketches.groupingSets(
        [(orbit, year), (orbit,), (year,)], orbit, year
    ).agg(*agg_exprs)
    # Unlike an empty grouping set, a global aggregate returns the grand total row even when the catalog is empty.
    return subtotals.unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)
