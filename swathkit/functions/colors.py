"""Colour scales that map measurements onto a 256-shade colour ramp."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from swathkit.functions.values import clamp, is_finite

N_SHADES = 256

# File names by product type. Any other file is treated as an amplitude image.
COHERENCE_FILES = ("coherence-cog.tif", "phsig.cor.geo.vrt", "topophase.cor.geo.vrt")
PHASE_FILES = ("unwrapped-phase-cog.tif", "filt_topophase.unw.geo.vrt")


@dataclass(frozen=True)
class ColorScale:
    """Colour scale for one product type.

    A linear or log scale stretches the ramp from ``low`` to ``high``. A wrapped scale repeats the ramp once per
    ``cycle``, and its limits only define the range of its colour table. Pass the limits as columns if they vary
    by row.
    """

    ramp: str
    spacing: Literal["linear", "log", "wrapped"]
    low: float | Column
    high: float | Column
    table_name: str
    cycle: float | None = None

    def position(self, value: Column) -> Column:
        """Normalize a value to its ramp position: 0 to 1 within the limits, or 0 if the limits are equal."""
        if self.spacing == "linear":
            return F.coalesce(
                F.try_divide(value - self.low, F.lit(self.high - self.low)), F.lit(0.0)
            )
        if self.spacing == "log":
            return F.coalesce(
                F.try_divide(F.ln(value / self.low), F.ln(F.lit(self.high / self.low))),
                F.lit(0.0),
            )
        # Avoid pmod, which would map a tiny negative value to the start of the ramp instead of the end.
        remainder = value % self.cycle
        return (
            F.when(remainder < 0, remainder + self.cycle).otherwise(remainder)
            / self.cycle
        )

    def has_data(self, value: Column) -> Column:
        """Check whether a value can be coloured: it must be finite and, on a log scale, positive."""
        return (
            is_finite(value) & (value > 0)
            if self.spacing == "log"
            else is_finite(value)
        )

    def shade(self, value: Column) -> Column:
        """Return the shade index of a value, clamped to the ends of the ramp, or null for nodata."""
        shade_index = clamp(
            self.position(value.cast("double")) * N_SHADES, 0, N_SHADES - 1
        )
        return F.when(self.has_data(value), shade_index.cast("int"))


AMPLITUDE_SCALE = ColorScale("amplitude", "log", 1.0, 1e5, "amplitude-cog.cpt")
COHERENCE_SCALE = ColorScale("coherence", "linear", 1e-5, 1.0, "coherence-cog.cpt")
PHASE_SCALE = ColorScale(
    "phase", "wrapped", -50.0, 50.0, "unwrapped-phase-cog.cpt", cycle=6.28
)
COLOR_SCALES = (AMPLITUDE_SCALE, COHERENCE_SCALE, PHASE_SCALE)


@dataclass(frozen=True)
class ColorOptions:
    """User overrides for the scales. ``limits`` is keyed by ramp, or by ``(batch_id, ramp)`` for per-batch scales."""

    limits: Mapping[str | tuple[int, str], tuple[float, float]] | None = None
    n_stops: int = 64
    wrap_rate: float = PHASE_SCALE.cycle

    def __post_init__(self):
        if self.n_stops < 2 or not 0 < self.wrap_rate < math.inf:
            raise ValueError(
                "A colour table needs at least two stops, and a positive wrap rate."
            )
        lower_bounds = {
            scale.ramp: 0 if scale.spacing == "log" else -math.inf
            for scale in COLOR_SCALES
        }
        for key, (low, high) in (self.limits or {}).items():
            ramp = key if isinstance(key, str) else key[1]
            if not lower_bounds.get(ramp, math.inf) < low <= high < math.inf:
                raise ValueError(
                    f"{low} to {high} are no limits for a ramp named {ramp}."
                )

    def scale(self, default: ColorScale) -> ColorScale:
        """Return a copy of a default scale with the overrides applied."""
        low, high = (self.limits or {}).get(default.ramp, (default.low, default.high))
        return replace(
            default,
            low=float(low),
            high=float(high),
            cycle=default.cycle and self.wrap_rate,
        )

    def scales(self) -> list[ColorScale]:
        """Return all scales with the overrides applied."""
        return [self.scale(default) for default in COLOR_SCALES]


def matches_product_type(ramp: str) -> Column:
    """Check whether ``file_name`` matches the ramp's product type. Supports Parquet predicate pushdown."""
    file_name = F.col("file_name")
    if ramp == AMPLITUDE_SCALE.ramp:
        return ~file_name.isin(*COHERENCE_FILES, *PHASE_FILES)
    return file_name.isin(
        *{COHERENCE_SCALE.ramp: COHERENCE_FILES, PHASE_SCALE.ramp: PHASE_FILES}[ramp]
    )


def select_color_ramp() -> Column:
    """Return the name of the colour ramp for the row's ``file_name``."""
    return F.coalesce(
        *(
            F.when(matches_product_type(scale.ramp), scale.ramp)
            for scale in COLOR_SCALES
        )
    )
