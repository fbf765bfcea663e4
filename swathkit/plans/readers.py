"""Plans that parse raw documents into typed rows. Rejected rows go to ``quarantine`` with their reason and raw text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swathkit.functions import geometry
from swathkit.plans.inputs import load_inventory_rows, load_region_rows
from swathkit.runtime import (
    materialize,
    resolve_output_folder,
    with_columns_evaluated_once,
)
from swathkit.sinks.tables import write_and_read_back, write_table
from swathkit.sources.any_geojson import UNKNOWN_EPSG
from swathkit.sources.properties import extract_feature_properties
from swathkit.sources.records import accepted, get_rejected_rows
from swathkit.sources.regions import read_any_roi
from swathkit.sources.replies import load_replies, read_search_json
from swathkit.sources.tables import read_table


def _quarantine_rejected(
    rows: DataFrame, id_columns: Sequence[str], columns: Sequence[str], folder: str
) -> DataFrame:
    """Checkpoint ``rows`` to avoid reparsing, write the rejected rows to ``quarantine``, and return all rows."""
    rows = materialize(rows.select(*id_columns, *columns, "reject_reason", "raw"))
    write_table(get_rejected_rows(rows, *id_columns), folder, "quarantine")
    return rows.drop("raw")


def read_search_replies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files: str | None = None
) -> DataFrame:
    """Return every record of the parseable search replies with an ``is_valid`` flag."""
    rows = _quarantine_rejected(
        (
            load_replies(spark, files)
            if files
            else read_search_json(read_table(spark, data_dir, "search_replies"))
        ),
        ["reply_id", "record_no"],
        [
            "granule_name",
            "download_url",
            "platform",
            "flight_direction",
            "relative_orbit",
            "scene_time",
            "utc",
        ],
        resolve_output_folder(spark, output_dir, "read_search_replies"),
    )
    return (
        rows.filter(F.isnotnull("record_no"))
        .withColumn("is_valid", F.isnull("reject_reason"))
        .drop("reject_reason")
    )


def read_inventory_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files: str | None = None
) -> DataFrame:
    """Return the valid scenes of the saved inventories with their times, orbit codes and bounds."""
    bounds = F.when(F.isnull("reject_reason"), geometry.bounds("shape"))
    rows = _quarantine_rejected(
        with_columns_evaluated_once(
            load_inventory_rows(spark, data_dir, files), box=bounds
        ),
        ["inventory_id", "feature_no"],
        [
            "granule_name",
            "platform",
            "relative_orbit",
            "scene_time",
            "acq_date",
            "utc",
            "orbit_code",
            "box.*",
        ],
        resolve_output_folder(spark, output_dir, "read_inventory_files"),
    )
    return accepted(rows)


def read_inventory_properties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files: str | None = None
) -> DataFrame:
    """Return every non-null property of the saved inventories' valid scenes, including those outside the known schemas.

    Each row has the property's JSON type and its text value or, for an array or object, its item count.
    """
    rows = _quarantine_rejected(
        load_inventory_rows(spark, data_dir, files, verbatim=True),
        ["inventory_id", "feature_no"],
        ["feature_text"],
        resolve_output_folder(spark, output_dir, "read_inventory_properties"),
    )
    return accepted(rows).select(
        "inventory_id",
        "feature_no",
        F.inline(extract_feature_properties(F.col("feature_text"))),
    )


def _measure_features(
    rows: DataFrame, folder: str, id_columns: Sequence[str], *extra_columns: str
) -> DataFrame:
    rows_with_metrics = with_columns_evaluated_once(
        rows,
        n_positions=F.coalesce(geometry.count_positions("shape"), F.lit(0)),
        n_holes=F.expr("coalesce(size(flatten(shape)) - size(shape), 0)"),
        box=geometry.bounds("shape"),
    )
    columns = [
        "feature_name",
        "geometry_type",
        "n_positions",
        "n_holes",
        "box.*",
        *extra_columns,
    ]
    return accepted(
        _quarantine_rejected(
            rows_with_metrics, [*id_columns, "feature_no"], columns, folder
        )
    )


def read_roi_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files: str | None = None
) -> DataFrame:
    """Return every feature of the parseable ROI files with its name, type, size and bounds in degrees."""
    folder = resolve_output_folder(spark, output_dir, "read_roi_features")
    return _measure_features(
        load_region_rows(spark, data_dir, files), folder, ["file_id"]
    )


def read_roi_any_projection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files: str | None = None
) -> DataFrame:
    """Read ROI files in any supported format and CRS, and reproject their features to longitude and latitude.

    Supports KML, any GeoJSON, WKT and shapefiles in the common conformal and equal-area projections. Reads both
    ``roi_files`` and ``vector_files``; ``origin`` identifies the source of each row's ``file_id``. Returns each
    feature's name, type, size and bounds. The ``features`` table also stores the full ``shape``, the file name and
    format, and the ``datum_unshifted`` flag.
    """
    regions = read_table(spark, data_dir, "roi_files", files).withColumn(
        "origin", F.lit("files" if files else "roi_files")
    )
    if not files:
        vector_files = read_table(spark, data_dir, "vector_files").withColumnRenamed(
            "vector_id", "file_id"
        )
        # A null EPSG code in roi_files is missing data, so it must not default to geographic coordinates.
        regions = regions.fillna({"epsg": UNKNOWN_EPSG}).unionByName(
            vector_files.withColumn("origin", F.lit("vector_files")),
            allowMissingColumns=True,
        )
    folder = resolve_output_folder(spark, output_dir, "read_roi_any_projection")
    table_only_columns = ("file_name", "file_format", "datum_unshifted", "shape")
    features = _measure_features(
        read_any_roi(regions), folder, ["origin", "file_id"], *table_only_columns
    )
    return write_and_read_back(features, folder, "features").drop(*table_only_columns)
