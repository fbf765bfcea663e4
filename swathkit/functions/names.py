"""Column expressions that extract keys from granule names, orbit file names and URLs, and build output names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from swathkit.functions.values import parse_compact_date

# Maps the search service's platform codes to platform names.
PLATFORMS = {"SA": "Sentinel-1A", "SB": "Sentinel-1B"}
ASCENDING, DESCENDING = "ASCENDING", "DESCENDING"


def satellite(name: Column | str) -> Column:
    """Extract the satellite prefix, such as ``S1A``, from a granule or orbit file name."""
    return F.substring(name, 1, 3)


def parse_granule_date(granule_name: Column | str) -> Column:
    """Parse the acquisition date from a granule name, or return null if it is missing or invalid."""
    return parse_compact_date(F.substring(granule_name, 18, 8))


def orbit_acquisition_date(orbit_file: Column | str) -> Column:
    """Return the acquisition date covered by a precise-orbit file: the day after its validity period starts."""
    return F.date_add(parse_compact_date(F.substring(orbit_file, 43, 8)), 1)


def url_name(url: Column | str) -> Column:
    """Return the part of a URL after the last slash."""
    return F.substring_index(url, "/", -1)


def platform_code(platform_col: str = "platform") -> Column:
    """Map a platform name to ``SA`` or ``SB``, or to null for any other platform."""
    return F.coalesce(
        *(F.when(F.col(platform_col) == name, code) for code, name in PLATFORMS.items())
    )


def series_label(
    platform_col: str = "platform", direction_col: str = "flight_direction"
) -> Column:
    """Build a scene's timeline series label, such as ``Asc S1A``. Null if the platform or direction is unknown."""
    direction_label = F.when(F.col(direction_col) == ASCENDING, "Asc ").when(
        F.col(direction_col) == DESCENDING, "Dsc "
    )
    satellite_label = F.when(F.col(platform_col) == PLATFORMS["SA"], "S1A").when(
        F.col(platform_col) == PLATFORMS["SB"], "S1B"
    )
    return F.concat(direction_label, satellite_label)


def pair_folder_name(
    reference_col: str = "reference_date", secondary_col: str = "secondary_date"
) -> Column:
    """Build the name of a pair's working directory, such as ``int-20180706-20180624``."""
    return F.concat_ws(
        "-",
        F.lit("int"),
        *(
            F.date_format(date_col, "yyyyMMdd")
            for date_col in (reference_col, secondary_col)
        )
    )


def product_path(suffix: str) -> Column:
    """Build ``PAIR_ID/FILE_NAME`` plus ``suffix``. The file name is percent-encoded to prevent path traversal."""
    return F.concat(
        F.col("pair_id").cast("string"),
        F.lit("/"),
        F.url_encode("file_name"),
        F.lit(suffix),
    )
