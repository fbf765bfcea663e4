"""Per-group ranking and quantiles that scale to large or skewed groups."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swathkit.operators.lookup import Lookup
from swathkit.runtime import materialize

# Histogram bins per power of two in the first pass. Each bin spans at most about 100,000 distinct 32-bit floats.
_BINS_PER_OCTAVE = 128
_MIN_EXPONENT = -1075


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group.

    Spark plans a filter on the row number as a partial ``WindowGroupLimit`` before the shuffle. Each task therefore
    shuffles one row per key, even when the keys are heavily skewed.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    index_col: str,
    size_col: str,
) -> DataFrame:
    """Add each row's 0-based index within its group, and the group size, without sending a whole group to one task.

    Rows are range-partitioned, sorted and counted per partition. The window runs only over those counts, one per group
    and partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    window = Window.partitionBy(*keys)
    counts = partitioned.groupBy(*keys, "_range").agg(
        F.count("*").alias("n"), F.min("_serial").alias("first")
    )
    offsets = counts.select(
        *keys,
        "_range",
        (F.sum("n").over(window.orderBy("_range")) - F.col("n") - F.col("first")).alias(
            "_shift"
        ),
        F.sum("n").over(window).alias(size_col),
    )
    numbered = partitioned.join(offsets, [*keys, "_range"]).withColumn(
        index_col, F.col("_serial") + F.col("_shift")
    )
    return numbered.drop("_range", "_serial", "_shift")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, Fraction],
    spread_by: str,
) -> DataFrame:
    """Compute exact per-group quantiles of the finite values in ``value_col``, with one column per named level.

    Uses the nearest-rank method: each quantile is the value at 1-based rank ``ceil(level * count)``. Only aggregated
    counts are sorted. The first pass builds a coarse histogram to find each quantile's bin, and the second counts the
    occurrences of each distinct value in those bins only.
    """

    def filter_to_rank(counts: DataFrame, order_col: str) -> DataFrame:
        n_before = F.sum("count").over(
            Window.partitionBy(*keys, "_level").orderBy(order_col)
        ) - F.col("count")
        return (
            counts.withColumn("_rank", F.col("_rank") - n_before)
            .filter("_rank BETWEEN 1 AND count")
            .drop("count")
        )

    magnitude = F.floor((F.log2(F.abs(value_col)) - _MIN_EXPONENT) * _BINS_PER_OCTAVE)
    binned = df.withColumn(
        "_bin", F.coalesce(F.signum(value_col).cast("bigint") * magnitude, F.lit(0))
    )
    stack_args = ", ".join(
        f"'{name}', {level.numerator}, {level.denominator}"
        for name, level in levels.items()
    )
    histogram = (
        binned.groupBy(*keys, "_bin")
        .count()
        .selectExpr(
            "*", f"stack({len(levels)}, {stack_args}) AS (_level, _above, _below)"
        )
        .withColumn("_total", F.sum("count").over(Window.partitionBy(*keys, "_level")))
        .selectExpr(
            *keys,
            "_bin",
            "count",
            "_level",
            "(_total * _above + _below - 1) div _below AS _rank",
        )
    )
    candidates = Lookup.of(filter_to_rank(histogram, "_bin"), [*keys, "_bin"]).join_to(
        binned, spread_by
    )
    quantiles = filter_to_rank(
        candidates.groupBy(*keys, "_level", "_rank", value_col).count(), value_col
    )
    return quantiles.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col("_level") == name, F.col(value_col))).alias(name)
            for name in levels
        )
    )
