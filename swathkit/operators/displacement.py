"""Line-of-sight displacement for each pair, in millimetres.

Unwrapped phase has an arbitrary offset, plus a linear ramp caused by orbit errors. Both are removed by subtracting the
*trend*: the least-squares plane over row and column, fitted to the pair's reliable pixels. The fit only needs per-line
sums, so an image of any size is processed in parallel by the tasks that hold its lines.
"""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathkit.functions.batched import batched_udf
from swathkit.functions.colors import (
    AMPLITUDE_SCALE,
    COHERENCE_SCALE,
    PHASE_SCALE,
    matches_product_type,
)
from swathkit.functions.values import is_finite
from swathkit.operators.lookup import Lookup
from swathkit.operators.products import PRODUCT_KEYS
from swathkit.operators.stacks import USABLE_COHERENCE
from swathkit.sources.records import assign_reject_reason

# One phase cycle corresponds to a range change of half the radar wavelength.
HALF_WAVELENGTH_MM = 27.733

_REQUIRED_RAMPS = (PHASE_SCALE.ramp, COHERENCE_SCALE.ramp)
_GEOREFERENCE_COLUMNS = ("north", "west", "step_deg")


def validate_products(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each pair that has a product, with its dates and its ``phase`` and ``coherence`` file names.

    ``requests`` must already have been through validation. Pairs that cannot produce a displacement map get a
    ``reject_reason``. If a pair has several products of one type, the one with the smallest file name is used.
    """
    file_names = (
        F.min(F.when(matches_product_type(kind), F.col("file_name"))).alias(kind)
        for kind in _REQUIRED_RAMPS
    )
    pair_dates = requests.selectExpr(
        "pair_id",
        "reference_date",
        "secondary_date",
        "reject_reason",
        "true AS is_requested",
    )
    return assign_reject_reason(
        lines.groupBy("pair_id").agg(*file_names).join(pair_dates, "pair_id", "left"),
        no_request=F.isnull("is_requested"),
        same_date=F.expr("reference_date = secondary_date"),
        **{f"no_{kind}": F.isnull(kind) for kind in _REQUIRED_RAMPS},
    ).drop("is_requested")


def mask_unreliable_phase(
    lines: DataFrame, pairs: DataFrame, min_coherence: float = USABLE_COHERENCE
) -> DataFrame:
    """Return the deduplicated phase lines of the accepted ``pairs``, with unreliable samples set to null."""
    products = Lookup.of(
        pairs.select(
            "pair_id", F.explode(F.array(*_REQUIRED_RAMPS)).alias("file_name")
        ),
        PRODUCT_KEYS,
    )
    line = F.struct(*_GEOREFERENCE_COLUMNS, "samples")
    # A single aggregation both deduplicates the lines and pivots phase and coherence into one row.
    pivoted = (
        products.join_to(
            lines.filter(~matches_product_type(AMPLITUDE_SCALE.ramp)), "row_no"
        )
        .groupBy("pair_id", "row_no")
        .agg(
            *(
                F.first(
                    F.when(matches_product_type(kind), line), ignorenulls=True
                ).alias(kind)
                for kind in _REQUIRED_RAMPS
            )
        )
    )

    def mask_sample(phase: Column, col_no: Column) -> Column:
        coherence = F.get("coherence.samples", col_no)
        return F.when(
            is_finite(phase) & is_finite(coherence) & (coherence >= min_coherence),
            phase,
        )

    georeference_cols = (f"phase.{name}" for name in _GEOREFERENCE_COLUMNS)
    masked = F.transform("phase.samples", mask_sample).alias("samples")
    return pivoted.filter(F.isnotnull("phase")).select(
        "pair_id", "row_no", *georeference_cols, masked
    )


def _best_plane(
    places: list[Decimal], phases: list[float]
) -> tuple[float, float, float] | None:
    """Solve the normal equations in exact rational arithmetic and return the offset, row slope and column slope.

    ``places`` and ``phases`` hold the coordinate sums and phase sums, where ``r`` is the row, ``c`` the column and ``v``
    the phase value. Return None if the pixels are collinear, since the plane is then not unique.
    """
    (n, sum_r, sum_c, sum_rr, sum_rc, sum_cc), (sum_v, sum_rv, sum_cv) = map(
        int, places
    ), map(Fraction, phases)
    var_r = n * sum_rr - sum_r * sum_r
    var_c = n * sum_cc - sum_c * sum_c
    cov_rc = n * sum_rc - sum_r * sum_c
    if not (determinant := var_r * var_c - cov_rc * cov_rc):
        return None
    cov_rv = n * sum_rv - sum_r * sum_v
    cov_cv = n * sum_cv - sum_c * sum_v
    row_slope = (cov_rv * var_c - cov_cv * cov_rc) / determinant
    col_slope = (cov_cv * var_r - cov_rv * cov_rc) / determinant
    return (
        float((sum_v - row_slope * sum_r - col_slope * sum_c) / n),
        float(row_slope),
        float(col_slope),
    )


def fit_trends(pairs: DataFrame, masked_lines: DataFrame) -> DataFrame:
    """Add ``n_pixels`` and ``trend`` to the output of :func:`validate_products`, rejecting pairs with no unique fit."""
    pixels = masked_lines.select(
        "pair_id", "row_no", F.posexplode("samples").alias("col_no", "value")
    ).dropna()
    line_aggs = (
        "count(*) AS n",
        "sum(c) AS c",
        "sum(c * c) AS cc",
        "sum(v) AS v",
        "sum(c * v) AS cv",
    )
    line_sums = (
        pixels.selectExpr(
            "pair_id", "row_no", "bigint(col_no) AS c", "double(value) AS v"
        )
        .groupBy("pair_id", "row_no")
        .agg(*map(F.expr, line_aggs))
        .withColumn("r", F.col("row_no").cast("decimal(10, 0)"))
    )
    coord_sums = (
        F.sum(F.expr(term).cast("decimal(38, 0)"))
        for term in ("n", "r * n", "c", "r * r * n", "r * c", "cc")
    )
    phase_sums = (F.sum(F.expr(term)) for term in ("v", "row_no * v", "cv"))
    pair_sums = line_sums.groupBy("pair_id").agg(
        F.array(*coord_sums).alias("places"), F.array(*phase_sums).alias("phases")
    )
    trend = batched_udf(
        _best_plane, "struct<offset: double, per_row: double, per_col: double>"
    )("places", "phases")
    fitted = pair_sums.select(
        "pair_id",
        F.col("places")[0].cast("bigint").alias("n_pixels"),
        trend.alias("trend"),
    )
    joined = pairs.join(fitted, "pair_id", "left")
    return assign_reject_reason(
        joined,
        no_reliable_pixel=F.isnull("n_pixels"),
        no_unique_trend=F.isnull("trend"),
    )


def compute_displacement_lines(
    masked_lines: DataFrame,
    trends: DataFrame,
    half_wavelength_mm: float = HALF_WAVELENGTH_MM,
) -> DataFrame:
    """Detrend the phase lines and convert them to displacement in millimetres from ``start_date`` to ``end_date``.

    ``trends`` must contain only accepted pairs. Lines of other pairs are dropped.
    """
    date_cols = ("reference_date", "secondary_date")
    pair_params = trends.select(
        "pair_id",
        "trend.*",
        F.least(*date_cols).alias("start_date"),
        F.greatest(*date_cols).alias("end_date"),
        (F.signum(F.date_diff(*reversed(date_cols))) * half_wavelength_mm).alias(
            "mm_per_cycle"
        ),
    )

    def to_displacement(phase: Column, col_no: Column) -> Column:
        trend = (
            F.col("offset")
            + F.col("per_row") * F.col("row_no")
            + F.col("per_col") * col_no
        )
        return (
            (phase.cast("double") - trend) / PHASE_SCALE.cycle * F.col("mm_per_cycle")
        )

    lines = Lookup.of(pair_params, ["pair_id"]).join_to(masked_lines, "row_no")
    displacements = F.transform("samples", to_displacement).alias("samples")
    return lines.select(
        "pair_id",
        "row_no",
        *_GEOREFERENCE_COLUMNS,
        "start_date",
        "end_date",
        displacements,
    )


def explode_displacement_pixels(lines: DataFrame) -> DataFrame:
    """Explode :func:`compute_displacement_lines` output to one row per reliable pixel, with its centre coordinates."""
    pixels = lines.select(
        "*", F.posexplode("samples").alias("col_no", "change_mm")
    ).filter(F.isnotnull("change_mm"))
    centre_exprs = (
        "west + (col_no + 0.5D) * step_deg AS lon",
        "north - 0.5D * step_deg AS lat",
    )
    return pixels.selectExpr(
        "pair_id",
        "row_no",
        "col_no",
        *centre_exprs,
        "start_date",
        "end_date",
        "change_mm",
    )
