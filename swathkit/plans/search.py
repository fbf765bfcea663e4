"""Plans that search the scene catalog."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swathkit.functions.names import ASCENDING
from swathkit.operators import catalog, search
from swathkit.operators.revisits import match_opposite_passes
from swathkit.plans.inputs import (
    load_latest_scenes,
    load_region_rows,
    load_valid_requests,
    load_roi_matches,
    load_searchable_scenes,
)
from swathkit.runtime import materialize, resolve_output_folder
from swathkit.sinks.documents import write_documents
from swathkit.sinks.inventories import export_documents, export_name
from swathkit.sinks.scene_index import INDEX_FOLDER, SceneIndex
from swathkit.sources.tables import validate_table_schema, read_table

EXAMPLE_SEARCH = search.Search(
    south=-0.6,
    north=0.25,
    west=-178.4,
    east=-175.1,
    flight_direction=ASCENDING,
    start=datetime(2019, 1, 1),
    stop=datetime(2019, 12, 31, 23, 59, 59),
)


def search_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    wanted: search.Search = EXAMPLE_SEARCH,
    index: str | None = None,
) -> DataFrame:
    """Run a single catalog search. If ``index`` is given, read only the part of that index near the bounding box."""
    if index:
        matches = SceneIndex(spark, index).search(wanted)
    else:
        matches = search.search_catalog(read_table(spark, data_dir, "scenes"), wanted)
    return matches.select(
        "granule_name", "platform", "relative_orbit", "scene_time", "download_url"
    )


def _update_index(spark: SparkSession, data_dir: str, folder: str) -> SceneIndex:
    validate_table_schema(spark, data_dir, "scenes")
    index = SceneIndex(spark, f"{folder}/{INDEX_FOLDER}")
    index.add(read_table(spark, data_dir, "scenes"))
    return index


def index_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the spatial index ``scene_index`` and return each indexed granule's version, orbit and bounds.

    Later runs add only new records and then compact the index. Searches and inventory jobs accept the index folder
    as their ``index`` argument.
    """
    index = _update_index(
        spark, data_dir, resolve_output_folder(spark, output_dir, "index_catalog")
    )
    index.table.compact()
    return index.contents()


def search_indexed_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    wanted: search.Search = EXAMPLE_SEARCH,
) -> DataFrame:
    """Add new catalog records to ``scene_index``, creating it if needed, and run a single search against it."""
    index = _update_index(
        spark,
        data_dir,
        resolve_output_folder(spark, output_dir, "search_indexed_catalog"),
    )
    return search_catalog(spark, data_dir, wanted=wanted, index=index.table.path)


def scenes_by_roi(
    spark: SparkSession, data_dir: str, *, index: str | None = None
) -> DataFrame:
    """Match scenes to all ROI bounding boxes in a single spatial join."""
    matches = load_roi_matches(spark, data_dir, index)
    return matches.select(
        "roi_id", "granule_name", "relative_orbit", "scene_time", "download_url"
    )


def scenes_by_roi_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search each ROI feature's bounding box and flag the scenes that intersect the feature's geometry."""
    keys = ["file_id", "feature_no"]
    scenes = load_searchable_scenes(spark, data_dir, search.DEFAULT_BEAM)
    matches = search.search_by_shape(scenes, load_region_rows(spark, data_dir), keys)
    return matches.select(*keys, "granule_name", *catalog.PASS_KEYS, "meets_shape")


def scenes_for_path_and_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's SLC files and URLs for each orbit and date referenced by a valid pair request."""
    requested_passes = load_valid_requests(spark, data_dir).withColumn(
        "acq_date", F.explode(F.array("reference_date", "secondary_date"))
    )
    return catalog.lookup_scenes_by_pass(
        catalog.filter_dated_scenes(
            catalog.filter_slc(load_latest_scenes(spark, data_dir))
        ),
        requested_passes,
    )


def ascending_descending_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ascending pass over an ROI with the nearest descending pass, to observe motion from both look directions."""
    return match_opposite_passes(load_roi_matches(spark, data_dir))


def export_search_formats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each ROI's search results to its requested ``ROI_ID/query_SATELLITE.FORMAT`` files and list the files."""
    rois = search.filter_rois_with_exports(read_table(spark, data_dir, "rois"))
    matches = search.search_by_roi(
        load_searchable_scenes(spark, data_dir), rois, ["export_formats"]
    )
    export_columns = (
        "granule_name",
        "download_url",
        "platform",
        "relative_orbit",
        "scene_date",
        "shape",
    )
    export_rows = search.explode_matches_by_export(
        materialize(matches.select("roi_id", "export_formats", *export_columns))
    )
    requested_exports = search.explode_requested_exports(rois)
    folder = resolve_output_folder(spark, output_dir, "export_search_formats")
    write_documents(
        folder, *export_documents(requested_exports, export_rows), file_set="exports"
    )

    entries = requested_exports.unionByName(
        export_rows.select(*requested_exports.columns, "granule_name"),
        allowMissingColumns=True,
    )
    return entries.groupBy(*requested_exports.columns).agg(
        export_name().alias("file_name"),
        F.count("granule_name").alias("n_scenes"),
        F.min("granule_name").alias("first_granule"),
        F.max("granule_name").alias("last_granule"),
    )
