"""Jobs that ingest, validate, upsert and export the scene catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swathkit.functions import geometry
from swathkit.operators import catalog
from swathkit.plans.inputs import load_latest_scenes
from swathkit.runtime import (
    materialize,
    resolve_output_folder,
    run_concurrently,
    with_columns_evaluated_once,
)
from swathkit.sinks.inventories import footprint_path, write_footprints, write_inventory
from swathkit.sinks.tables import KeyedTable, write_and_read_back, write_table
from swathkit.sources.inventories import read_inventory_lines
from swathkit.sources.records import accepted, assign_reject_reason, get_rejected_rows
from swathkit.sources.replies import read_search_json
from swathkit.sources.tables import SCHEMAS, validate_table_schema, read_table


def catalog_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw records into the ``typed_catalog`` table and return the status of each distinct record.

    The table is partitioned by year and sorted by orbit and time, and includes parsed footprints with their bounding
    boxes. Rejected records are written to ``quarantine`` with their raw values.
    """
    validate_table_schema(spark, data_dir, "scenes")
    folder = resolve_output_folder(spark, output_dir, "catalog_ingest")
    validated = materialize(
        catalog.deduplicate_and_validate(read_table(spark, data_dir, "scenes"))
    )
    sort_cols = ("acq_year", "relative_orbit", "scene_time")
    partitioned = (
        catalog.with_orbit_codes(catalog.filter_dated_scenes(accepted(validated)))
        .withColumn("acq_year", F.year("acq_date"))
        .repartitionByRange(*sort_cols)
    )
    typed = (
        catalog.parse_footprint(partitioned)
        .withColumn("box", geometry.bounds("shape"))
        .sortWithinPartitions(*sort_cols)
    )
    loaded, rejected = run_concurrently(
        spark,
        lambda: write_and_read_back(
            typed.drop("scene_date", "footprint"), folder, "typed_catalog", ["acq_year"]
        ),
        lambda: write_and_read_back(
            validated.filter(F.isnotnull("reject_reason")), folder, "quarantine"
        ),
    )
    status_cols = ("granule_name", "processing_date", "n_copies", "reject_reason")
    combined = loaded.unionByName(
        rejected.select(*status_cols), allowMissingColumns=True
    )
    return combined.select(
        *status_cols, "relative_orbit", "scene_time", "acq_date", "utc", "orbit_code"
    )


def get_catalog_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of raw records, keyed by granule, that :func:`catalog_upsert` maintains in its output folder."""
    return KeyedTable(spark, f"{folder}/catalog", ["granule_name"], SCHEMAS["scenes"])


def catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert search responses into the stored catalog and return the action taken for each granule.

    The first run initializes the catalog from ``scenes``. Only changed rows are written, as one atomic version.
    Responses and records that cannot be applied are written to ``quarantine``.
    """
    folder = resolve_output_folder(spark, output_dir, "catalog_upsert")
    table = get_catalog_table(spark, folder)

    def initialize_catalog() -> None:
        if table.last_version() < 0:
            table.upsert(load_latest_scenes(spark, data_dir), version=0)

    def load_and_validate_records() -> DataFrame:
        records = read_search_json(read_table(spark, data_dir, "search_replies"))
        records = materialize(
            assign_reject_reason(
                records, bad_processing_date=F.isnull("processing_date")
            )
        )
        write_table(
            get_rejected_rows(records, "reply_id", "record_no", "granule_name"),
            folder,
            "quarantine",
        )
        return accepted(records)

    _, records = run_concurrently(spark, initialize_catalog, load_and_validate_records)
    changes = materialize(
        catalog.get_upsert_records(records, table.history().drop("version"))
    )
    version = table.last_version() + 1
    if not changes.isEmpty():
        table.upsert(changes, version)
    unchanged = (
        table.read(before=version)
        .join(changes, "granule_name", "left_anti")
        .withColumn("action", F.lit("kept"))
    )
    return unchanged.unionByName(changes).select(
        "granule_name", "action", "processing_date", "download_url", "platform"
    )


def parse_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute polygon count, vertex count, bounds and area for each granule version with a valid footprint."""
    version_keys = ("granule_name", "processing_date")
    footprints = catalog.parse_footprint(
        read_table(spark, data_dir, "scenes")
        .select(*version_keys, "footprint")
        .distinct()
    )
    return with_columns_evaluated_once(footprints, box=geometry.bounds("shape")).select(
        *version_keys,
        F.size("shape").alias("n_polygons"),
        geometry.count_positions("shape").alias("n_positions"),
        "box.*",
        geometry.area("shape").alias("area"),
    )


def parse_granule_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the satellite, date and file name from each granule's name and URL, and compare them with its record."""
    return catalog.parse_scene_names(load_latest_scenes(spark, data_dir))


def superseded_granules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List granules that need not be downloaded because their acquisition was reprocessed under another name."""
    return catalog.find_superseded(
        catalog.filter_dated_scenes(load_latest_scenes(spark, data_dir))
    )


def write_inventory_geojson(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all valid granules to ``inventory`` as line-delimited GeoJSON, then read back and return the records."""
    folder = resolve_output_folder(spark, output_dir, "write_inventory_geojson")
    write_inventory(
        catalog.filter_valid_scenes(load_latest_scenes(spark, data_dir)),
        folder,
        "inventory",
    )
    return read_inventory_lines(spark, f"{folder}/inventory").select(
        "granule_name",
        "download_url",
        "relative_orbit",
        F.col("acq_date").cast("string").alias("scene_date_string"),
        "utc",
        "orbit_code",
        "geometry_type",
        geometry.count_positions("shape").alias("n_positions"),
    )


def write_footprint_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid granules to ``ORBIT/DATE.geojson`` and list the files. Fails if an orbit folder already exists."""
    columns = (
        *catalog.PASS_KEYS,
        "granule_name",
        "download_url",
        "geometry_type",
        "shape",
    )
    scenes = materialize(
        catalog.filter_valid_scenes(load_latest_scenes(spark, data_dir)).select(
            *columns
        )
    )
    write_footprints(
        scenes, resolve_output_folder(spark, output_dir, "write_footprint_folders")
    )
    return scenes.groupBy(*catalog.PASS_KEYS).agg(
        footprint_path().alias("file_path"),
        F.count("*").alias("n_features"),
        F.count("download_url").alias("n_urls"),
        F.sort_array(F.collect_list("granule_name")).alias("granule_names"),
    )
