"""Strict parsers for values in catalog records and requests. Input that does not match the format becomes null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = "((?!0000)[0-9]{4})"
_TWO_DIGITS_PATTERN = "([0-9]{2})"


def _cast_if_matches(
    text: Column | str, pattern: str, data_type: str, replacement: str | None = None
) -> Column:
    """Cast text that fully matches ``pattern``, first normalising it with the regex ``replacement`` if given."""
    text = F.col(text) if isinstance(text, str) else text
    anchored_pattern = rf"\A{pattern}\z"
    value = (
        F.regexp_replace(text, anchored_pattern, replacement) if replacement else text
    )
    return F.when(text.rlike(anchored_pattern), value.try_cast(data_type))


def orbit_number(text: Column | str) -> Column:
    """Parse one to three digits as an integer, so that ``071`` and ``71`` are the same orbit."""
    return _cast_if_matches(text, "[0-9]{1,3}", "int")


def exact_time(text: Column | str) -> Column:
    """Parse a valid timestamp formatted like ``2020-01-31 23:59:59``."""
    return _cast_if_matches(
        text,
        f"{_YEAR_PATTERN}-{_TWO_DIGITS_PATTERN}-{_TWO_DIGITS_PATTERN} {_TWO_DIGITS_PATTERN}:{_TWO_DIGITS_PATTERN}:{_TWO_DIGITS_PATTERN}",
        "timestamp",
    )


def compact_time(text: Column | str) -> Column:
    """A real time written like ``20200131T235959``."""
    return _cast_if_matches(
        text,
        f"{_YEAR_PATTERN}{_TWO_DIGITS_PATTERN}{_TWO_DIGITS_PATTERN}T{_TWO_DIGITS_PATTERN}{_TWO_DIGITS_PATTERN}{_TWO_DIGITS_PATTERN}",
        "timestamp",
        "$1-$2-$3 $4:$5:$6",
    )


def parse_compact_date(text: Column | str) -> Column:
    """Parse a valid date formatted like ``20200131``."""
    return _cast_if_matches(
        text,
        f"{_YEAR_PATTERN}{_TWO_DIGITS_PATTERN}{_TWO_DIGITS_PATTERN}",
        "date",
        "$1-$2-$3",
    )


def request_date(text: Column | str) -> Column:
    """Parse a valid date formatted like ``20200131``, ``2020-01-31`` or ``2020/01/31``."""
    return _cast_if_matches(
        text,
        rf"{_YEAR_PATTERN}([-/]?){_TWO_DIGITS_PATTERN}\2{_TWO_DIGITS_PATTERN}",
        "date",
        "$1-$3-$4",
    )


def derive_time_columns(time: str = "scene_time") -> dict[str, Column]:
    """Derive the date and time-of-day string columns from an acquisition timestamp."""
    return {"acq_date": F.to_date(time), "utc": F.date_format(time, "HH:mm:ss")}


def month_number(time: Column | str) -> Column:
    """Return the number of months from January of year 0 to a date or timestamp."""
    return F.year(time) * 12 + F.month(time) - 1


def is_finite(number: Column | str) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.coalesce(F.abs(number) < float("inf"), F.lit(False))


def clamp(number: Column, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``. Null becomes ``low``."""
    return F.least(F.greatest(number, F.lit(low)), F.lit(high))


def positive_or_null(column: str) -> Column:
    """Return the value if it is positive, otherwise null. Catalogs encode unknown sizes as 0."""
    return F.when(F.col(column) > 0, F.col(column))


def first_matching_reason(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in conditions.items())
    )
