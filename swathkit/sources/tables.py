"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swathkit.runtime import ensure_parallelism
from swathkit.session import set_utc_timezone
from swathkit.sources import files as plain

SCHEMAS = {
    "scenes": """granule_name string, file_name string, download_url string, platform string, flight_direction string,
        relative_orbit string, scene_date string, footprint string, processing_level string, beam_mode string,
        polarization string, frame_number int, baseline_perp double, size_bytes bigint, processing_date timestamp""",
    "search_replies": "reply_id bigint, search_id bigint, satellite string, fetched_at timestamp, body string",
    "inventory_files": """inventory_id bigint, south double, north double, west double, east double,
        saved_at timestamp, body string""",
    "rois": """roi_id bigint, roi_name string, south double, north double, west double, east double,
        relative_orbit int, start_time timestamp, stop_time timestamp, flight_direction string, beam_mode string,
        want_footprints boolean, export_formats array<string>""",
    "roi_files": "file_id bigint, file_name string, file_format string, epsg int, buffer_deg double, body string",
    "vector_files": """vector_id bigint, file_name string, file_format string, epsg int, prj string, body string,
        shp binary, dbf binary, cpg string""",
    "pair_requests": """pair_id bigint, batch_id bigint, inventory_id bigint, template_id bigint,
        relative_orbit string, reference_date string, secondary_date string, swaths array<int>, dem string,
        roi array<double>, gbox array<double>, alooks int, rlooks int, filtstrength double, submitted_at timestamp""",
    "product_lines": """pair_id bigint, file_name string, row_no int, north double, west double, step_deg double,
        samples array<float>""",
    "mirror_objects": "object_key string, size_bytes bigint, stored_at timestamp",
    "orbit_listing": "line_no bigint, file_name string",
    "orbit_pages": "page_id bigint, page_url string, fetched_at timestamp, html string",
    "pair_templates": "template_id bigint, file_name string, body string",
    "color_ramps": "ramp string, shade int, red double, green double, blue double",
}

# Tables that store one entire document per row.
_DOCUMENT_TABLES = {"search_replies", "inventory_files", "roi_files", "vector_files"}
_FILE_READERS = {
    "search_replies": plain.search_replies_from_files,
    "inventory_files": plain.inventories_from_files,
    "roi_files": plain.regions_from_files,
    "vector_files": plain.regions_from_files,
    "orbit_listing": plain.orbit_listing_from_file,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, files: str | None = None
) -> DataFrame:
    """Read a table with its declared schema. A table of raw documents can be read from plain ``files`` instead."""
    if files:
        return _FILE_READERS[name](spark, files)
    set_utc_timezone(spark)
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return ensure_parallelism(df) if name in _DOCUMENT_TABLES else df


def validate_table_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise ``ValueError`` if a declared column has the wrong type or is missing (and so would be read as null)."""
    # Timestamps are treated as UTC whether or not they are stored with a time zone.
    dtypes = spark.read.parquet(table_path(data_dir, name)).dtypes
    actual_types = {
        column: data_type.removesuffix("_ntz") for column, data_type in dtypes
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(SCHEMAS[name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            f"Table {name} does not fit its schema: {'; '.join(mismatches)}."
        )
