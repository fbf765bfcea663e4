"""JSON schema and validation of the scene record, shared by search replies and saved inventories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathkit.functions.values import exact_time, first_matching_reason, orbit_number

# JSON key -> column name, for fields whose text is passed through unchanged.
TEXT_FIELD_COLUMNS = {
    "granuleName": "granule_name",
    "fileName": "file_name",
    "downloadUrl": "download_url",
    "platform": "platform",
    "flightDirection": "flight_direction",
    "sceneDate": "scene_date",
    "processingLevel": "processing_level",
    "beamMode": "beam_mode",
    "polarization": "polarization",
}

# The orbit may be a JSON string or number; reading it as a string accepts both.
RECORD_FIELDS = ", ".join(
    f"{key}: string" for key in (*TEXT_FIELD_COLUMNS, "relativeOrbit", "processingDate")
)

# Reject reasons for the single placeholder row emitted for a document without records.
UNREADABLE, EMPTY = "unreadable", "empty"


def parse_record_fields(record: Column) -> list[Column]:
    """Map a record's fields to named columns, parsing the orbit number and timestamps."""
    return [
        *(record[key].alias(name) for key, name in TEXT_FIELD_COLUMNS.items()),
        orbit_number(record["relativeOrbit"]).alias("relative_orbit"),
        exact_time(record["sceneDate"]).alias("scene_time"),
        exact_time(record["processingDate"]).alias("processing_date"),
    ]


def reject_reason(scene: Column, has_footprint: Column) -> Column:
    """Return the reason a parsed scene struct fails validation; null for a valid record."""
    return first_matching_reason(
        no_name=scene["granule_name"].isNull(),
        no_url=scene["download_url"].isNull(),
        bad_date=scene["scene_time"].isNull(),
        bad_orbit=scene["relative_orbit"].isNull(),
        bad_footprint=~has_footprint,
    )


def assign_reject_reason(rows: DataFrame, **conditions: Column) -> DataFrame:
    """Fill each null ``reject_reason`` with the name of the first matching condition."""
    return rows.withColumn(
        "reject_reason",
        F.coalesce("reject_reason", first_matching_reason(**conditions)),
    )


def accepted(rows: DataFrame) -> DataFrame:
    """Return the rows with a null ``reject_reason``, dropping the rejection columns."""
    return rows.filter(F.isnull("reject_reason")).drop("reject_reason", "raw")


def get_rejected_rows(rows: DataFrame, *id_cols: str) -> DataFrame:
    """Return unreadable documents and invalid records with their reason and raw text. Empty documents are not errors."""
    return rows.filter(F.col("reject_reason") != EMPTY).select(
        *id_cols, "reject_reason", "raw"
    )


def is_readable() -> Column:
    """Check whether the row comes from a readable document."""
    return ~F.col("reject_reason").eqNullSafe(UNREADABLE)
