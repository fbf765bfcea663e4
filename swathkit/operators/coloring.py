"""Map measurements to colours using the palettes in a ``color_ramps`` table."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathkit.functions.colors import (
    N_SHADES,
    COLOR_SCALES,
    ColorOptions,
    ColorScale,
    select_color_ramp,
)
from swathkit.operators.estimates import approx_quantiles
from swathkit.operators.lookup import Lookup
from swathkit.operators.products import PRODUCT_KEYS, deduplicate_lines, explode_pixels
from swathkit.operators.ranking import exact_quantiles
from swathkit.runtime import with_columns_evaluated_once

CHANNELS = ("red", "green", "blue")
OPAQUE = 255
N_STOPS = ColorOptions.n_stops
STRETCH_KEYS = ["batch_id", "ramp"]


def build_palettes(ramps: DataFrame, scales: Sequence[ColorScale]) -> DataFrame:
    """Return the 8-bit colour of each shade in the scales' ramps: at most 256 rows per scale, so safe to broadcast."""
    selected = ramps.filter(
        F.col("ramp").isin([scale.ramp for scale in scales])
        & F.col("shade").between(0, N_SHADES - 1)
    )
    return selected.groupBy("ramp", "shade").agg(
        *(F.floor(F.max(name) * 255).cast("int").alias(name) for name in CHANNELS)
    )


def colorize(
    df: DataFrame, ramps: DataFrame, scale: ColorScale, value_column: str = "value"
) -> DataFrame:
    """Add ``shade``, ``red``, ``green``, ``blue`` and ``alpha`` for a measurement. No-data is transparent black."""
    shaded = with_columns_evaluated_once(df, shade=scale.shade(F.col(value_column)))
    colored = shaded.join(
        F.broadcast(build_palettes(ramps, [scale]).drop("ramp")), "shade", "left"
    ).fillna(0, list(CHANNELS))
    return colored.select(
        *shaded.columns,
        *CHANNELS,
        F.when(F.isnull("shade"), 0).otherwise(OPAQUE).alias("alpha"),
    )


def _select_by_ramp(
    scales: Sequence[ColorScale], value_fn: Callable[[ColorScale], Column]
) -> Column:
    """Return ``value_fn`` applied to the scale that matches the row's ``ramp``."""
    return F.coalesce(
        *(F.when(F.col("ramp") == scale.ramp, value_fn(scale)) for scale in scales)
    )


def build_color_stops(
    ramps: DataFrame,
    scales: Sequence[ColorScale] = COLOR_SCALES,
    n_stops: int = N_STOPS,
    tables: DataFrame | None = None,
) -> DataFrame:
    """Build colour tables with evenly spaced stops from the low to the high limit, plus a final no-data row.

    Builds one table per scale or, if ``tables`` is given, one per row. Each row names a ``ramp`` and may hold limits.
    """
    if tables is None:
        ramp_names = F.explode(F.lit([scale.ramp for scale in scales])).alias("ramp")
        tables = ramps.sparkSession.range(0, 1, numPartitions=1).select(ramp_names)
    stop_no = F.col("stop_no")
    value = _select_by_ramp(
        scales,
        lambda scale: scale.low + stop_no * (scale.high - scale.low) / (n_stops - 1),
    )
    stops = (
        tables.withColumn("stop_no", F.explode(F.sequence(F.lit(0), F.lit(n_stops))))
        .withColumn("stop_value", F.when(stop_no < n_stops, value))
        .withColumn(
            "shade",
            _select_by_ramp(scales, lambda scale: scale.shade(F.col("stop_value"))),
        )
    )
    colored = stops.join(
        F.broadcast(build_palettes(ramps, scales)), ["ramp", "shade"], "left"
    )
    return colored.fillna(0, list(CHANNELS)).drop("shade")


def colorize_lines(
    lines: DataFrame, ramps: DataFrame, scales: Sequence[ColorScale] = COLOR_SCALES
) -> DataFrame:
    """Replace each line's ``samples`` with ``red``, ``green``, ``blue`` and ``alpha`` arrays from its ``ramp``."""

    def collect_levels(channel: str) -> Column:
        levels = F.sort_array(F.collect_list(F.struct("shade", channel)))[channel]
        return levels.cast("array<smallint>").alias(f"{channel}_levels")

    lookups = (
        build_palettes(ramps, scales)
        .groupBy("ramp")
        .agg(*map(collect_levels, CHANNELS))
    )
    shades = _select_by_ramp(scales, lambda scale: F.transform("samples", scale.shade))
    shaded = with_columns_evaluated_once(
        lines.withColumn("ramp", select_color_ramp()),
        shades=F.coalesce(shades, F.array()),
    )
    colored = with_columns_evaluated_once(
        shaded.join(F.broadcast(lookups), "ramp", "left"),
        **{
            name: F.expr(
                f"transform(shades, shade -> coalesce({name}_levels[shade], 0S))"
            )
            for name in CHANNELS
        },
        alpha=F.expr(f"transform(shades, shade -> if(shade IS NULL, 0S, {OPAQUE}S))"),
    )
    return colored.select(*lines.drop("samples").columns, "ramp", *CHANNELS, "alpha")


def _channel_sum(channel: str) -> Column:
    return F.sum(
        F.expr(f"aggregate({channel}, 0L, (total, level) -> total + level)")
    ).alias(f"sum_{channel}")


def compute_color_totals(colored_lines: DataFrame) -> DataFrame:
    """Compute each product's pixel count, no-data count and channel sums, as a checksum for comparing runs."""
    return colored_lines.groupBy(*PRODUCT_KEYS, "ramp").agg(
        F.sum(F.size("alpha")).alias("n_pixels"),
        F.sum(F.size(F.array_remove("alpha", OPAQUE))).alias("n_nodata"),
        *map(_channel_sum, CHANNELS),
    )


def with_batch_ids(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Deduplicate lines and add their ``ramp`` and their request's ``batch_id``, which is null if none matches."""
    batch_lookup = Lookup.of(requests.select("pair_id", "batch_id"), ["pair_id"])
    return batch_lookup.join_to(deduplicate_lines(lines), "row_no", "left").withColumn(
        "ramp", select_color_ramp()
    )


def _get_colorable_samples(batched: DataFrame) -> DataFrame:
    samples = explode_pixels(
        batched.filter(F.isnotnull("batch_id")).select(
            *STRETCH_KEYS, "row_no", "samples"
        )
    )
    return samples.filter(
        _select_by_ramp(COLOR_SCALES, lambda scale: scale.has_data(F.col("value")))
    )


def compute_color_stretch(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the approximate 2nd, 50th and 98th percentiles of valid samples per batch and product type."""
    quantiles = {"vmin": 0.02, "vmid": 0.5, "vmax": 0.98}
    return approx_quantiles(
        _get_colorable_samples(with_batch_ids(lines, requests)),
        STRETCH_KEYS,
        F.col("value"),
        "n_samples",
        quantiles,
    )


def compute_batch_limits(batched: DataFrame, options: ColorOptions) -> DataFrame:
    """Compute ``vmin`` and ``vmax`` for each batch and ramp in the output of :func:`with_batch_ids`.

    Limits configured for a batch take precedence over those configured for a ramp. Without either, the limits are the
    2nd and 98th percentiles, or null if the group has no valid samples.
    """

    def matches_key(key: str | tuple[int, str]) -> Column:
        return (
            F.col("ramp") == key
            if isinstance(key, str)
            else (F.col("batch_id") == key[0]) & matches_key(key[1])
        )

    by_precedence = sorted(
        (options.limits or {}).items(), key=lambda item: isinstance(item[0], str)
    )
    cases = (
        F.when(matches_key(key), F.lit([float(low), float(high)]))
        for key, (low, high) in by_precedence
    )
    overrides = F.coalesce(*cases, F.lit(None).cast("array<double>"))
    quantiles = {"vmin": Fraction(1, 50), "vmax": Fraction(49, 50)}
    fitted = exact_quantiles(
        _get_colorable_samples(batched.filter(overrides.isNull())),
        STRETCH_KEYS,
        "value",
        quantiles,
        "row_no",
    )
    groups = (
        batched.filter(F.isnotnull("batch_id"))
        .select(*STRETCH_KEYS)
        .distinct()
        .join(fitted, STRETCH_KEYS, "left")
    )
    return groups.withColumns(
        {name: F.coalesce(overrides[i], name) for i, name in enumerate(quantiles)}
    )


def build_stretched_scales(options: ColorOptions) -> list[ColorScale]:
    """Return scales that read their limits from each row's ``vmin`` and ``vmax``."""
    return [
        replace(scale, low=F.col("vmin"), high=F.col("vmax"))
        for scale in options.scales()
    ]


def stretch_lines(
    batched: DataFrame, limits: Lookup, ramps: DataFrame, options: ColorOptions
) -> DataFrame:
    """Apply :func:`colorize_lines` with each batch's ``limits``, and count out-of-range samples in ``n_outside``."""

    def filter_out_of_range(scale: ColorScale) -> Column:
        return F.filter(
            "samples",
            lambda value: scale.has_data(value) & ~value.between(scale.low, scale.high),
        )

    scales = build_stretched_scales(options)
    lines = limits.join_to(batched, "row_no").withColumn(
        "n_outside", F.array_size(_select_by_ramp(scales, filter_out_of_range))
    )
    return colorize_lines(lines.drop("ramp").fillna({"n_outside": 0}), ramps, scales)


def compute_stretch_totals(stretched_lines: DataFrame) -> DataFrame:
    """Return each stretched product's limits, coloured and out-of-range pixel counts, and channel sums."""
    return stretched_lines.groupBy(*PRODUCT_KEYS, *STRETCH_KEYS, "vmin", "vmax").agg(
        F.sum(F.size(F.array_remove("alpha", 0))).alias("n_colored"),
        F.sum("n_outside").alias("n_outside"),
        *map(_channel_sum, CHANNELS),
    )
