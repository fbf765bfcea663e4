"""Jobs that select image pairs and prepare them for the radar processor.

Each pair's files are written to ``pairs/PAIR_ID/int-REFERENCE-SECONDARY`` under the output folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swathkit.functions.names import pair_folder_name
from swathkit.operators import catalog, manifests, pair_planning, pairs, reprocessing
from swathkit.operators.lookup import Lookup
from swathkit.operators.orbits import ORBIT_BASE_URL, orbit_index
from swathkit.operators.search import DEFAULT_BEAM
from swathkit.plans.inputs import (
    load_inventory_features,
    load_inventory_rows,
    load_latest_scenes,
    load_valid_requests,
    load_roi_matches,
)
from swathkit.runtime import (
    materialize,
    resolve_output_folder,
    run_concurrently,
    ensure_parallelism,
)
from swathkit.sinks.documents import write_documents, write_files
from swathkit.sinks.pairs import (
    download_links,
    download_list_file,
    redo_documents,
    settings_file,
)
from swathkit.sinks.tables import write_table
from swathkit.sources.orbits import parse_orbit_names
from swathkit.sources.records import accepted, get_rejected_rows
from swathkit.sources.tables import read_table
from swathkit.sources.templates import read_templates


def _load_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.validate_requests(
        ensure_parallelism(read_table(spark, data_dir, "pair_requests"))
    )


def _load_pass_lookup(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> Lookup:
    return pairs.index_passes(load_inventory_rows(spark, data_dir, files))


def _load_template_lookup(spark: SparkSession, data_dir: str) -> Lookup:
    return pairs.index_templates(
        read_templates(read_table(spark, data_dir, "pair_templates"))
    )


def _load_orbit_lookup(spark: SparkSession, data_dir: str) -> Lookup:
    return orbit_index(read_table(spark, data_dir, "orbit_listing"))


def _load_resolved_pairs(
    spark: SparkSession, data_dir: str, base_url: str, files: str | None = None
) -> DataFrame:
    inputs = run_concurrently(
        spark,
        lambda: _load_validated_requests(spark, data_dir),
        lambda: _load_pass_lookup(spark, data_dir, files),
        lambda: _load_orbit_lookup(spark, data_dir),
    )
    return pairs.resolve_pairs(*inputs, base_url)


def prepare_pairs(
    resolved_pairs: DataFrame, templates: Lookup, folder: str
) -> DataFrame:
    """Run the rest of :func:`pair_preparation_job` on the output of ``resolve_pairs`` and ``index_templates``."""
    # Join templates after the checkpoint to avoid storing a copy of the template for every request.
    validated = pairs.with_template(materialize(resolved_pairs), templates)
    valid_pairs = accepted(validated)
    output_files = settings_file(), download_list_file()
    header_orbit_pairs = valid_pairs.filter("NOT use_precise").select(
        "pair_id", "reference_date", "secondary_date", "reference_orbit"
    )
    run_concurrently(
        resolved_pairs.sparkSession,
        lambda: write_files(
            manifests.build_manifests(valid_pairs),
            f"{folder}/pairs",
            *output_files,
            file_set="pairs",
        ),
        lambda: write_table(
            get_rejected_rows(validated, "pair_id"), folder, "rejected_requests"
        ),
        lambda: write_table(header_orbit_pairs, folder, "header_orbit_pairs"),
    )
    return valid_pairs.select(
        "pair_id",
        pair_folder_name().alias("folder"),
        "reference_scenes",
        "secondary_scenes",
        "reference_orbit",
        "secondary_orbit",
        "use_precise",
        F.size("downloads").alias("n_downloads"),
        manifests.setting("azimuthlooks"),
        manifests.setting("rangelooks"),
    )


def pair_preparation_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files: str | None = None,
    base_url: str = ORBIT_BASE_URL,
) -> DataFrame:
    """Write ``topsApp.xml`` and ``download-links.txt`` for every request that can be served, and list those pairs.

    The other requests go to ``rejected_requests``, and pairs without both precise orbits to ``header_orbit_pairs``.
    """
    folder = resolve_output_folder(spark, output_dir, "pair_preparation_job")
    resolved_pairs, templates = run_concurrently(
        spark,
        lambda: _load_resolved_pairs(spark, data_dir, base_url, files),
        lambda: _load_template_lookup(spark, data_dir),
    )
    return prepare_pairs(resolved_pairs, templates, folder)


def pair_reprocessing_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files: str | None = None,
    orbit_listing: str | None = None,
    base_url: str = ORBIT_BASE_URL,
) -> DataFrame:
    """Check each pair for precise orbits or revised scenes published since it was submitted.

    Each pair flagged ``redo`` gets a new ``download-links.txt`` and a row in ``batches/BATCH_ID/redo.csv``. Requests
    that could never be processed are written to ``rejected_requests``.
    """
    folder = resolve_output_folder(spark, output_dir, "pair_reprocessing_job")
    scenes = read_table(spark, data_dir, "scenes")
    lookups = run_concurrently(
        spark,
        lambda: reprocessing.index_versioned_passes(
            load_inventory_rows(spark, data_dir, files), scenes
        ),
        lambda: orbit_index(
            parse_orbit_names(
                read_table(spark, data_dir, "orbit_listing", orbit_listing)
            )
        ),
    )
    output_cols = (
        "pair_id",
        "batch_id",
        "reference_orbit",
        "secondary_orbit",
        "orbit_status",
        "revised_granules",
        "redo",
    )
    pair_status = reprocessing.check_reprocessing_status(
        _load_validated_requests(spark, data_dir), *lookups, base_url
    )
    pair_status = materialize(
        pair_status.select(
            *output_cols,
            "reference_date",
            "secondary_date",
            "downloads",
            "reject_reason",
            "raw",
        )
    )
    pairs_to_reprocess = accepted(pair_status).filter("redo")
    run_concurrently(
        spark,
        lambda: write_files(
            pairs_to_reprocess,
            f"{folder}/pairs",
            download_list_file(),
            file_set="redo-downloads",
        ),
        lambda: write_documents(
            f"{folder}/batches",
            redo_documents(pairs_to_reprocess),
            file_set="redo-lists",
        ),
        lambda: write_table(
            get_rejected_rows(pair_status, "pair_id"), folder, "rejected_requests"
        ),
    )
    return accepted(pair_status).select(*output_cols)


def pair_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request before processing and report the reason for any failure."""
    passes, templates = run_concurrently(
        spark,
        lambda: _load_pass_lookup(spark, data_dir),
        lambda: _load_template_lookup(spark, data_dir),
    )
    return pairs.audit_requests(
        read_table(spark, data_dir, "pair_requests"), passes, templates
    )


def pair_download_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    base_url: str = ORBIT_BASE_URL,
) -> DataFrame:
    """Write and return each pair's ``download-links.txt``: its scenes of both dates, then its orbit files."""
    required_cols = (
        "pair_id",
        "reference_date",
        "secondary_date",
        "downloads",
        "use_precise",
    )
    download_lists = materialize(
        accepted(_load_resolved_pairs(spark, data_dir, base_url)).select(*required_cols)
    )
    folder = resolve_output_folder(spark, output_dir, "pair_download_lists")
    write_files(
        download_lists,
        f"{folder}/pairs",
        download_list_file(),
        file_set="download-lists",
    )
    return download_lists.select(
        "pair_id",
        download_links().alias("download_links"),
        F.size("downloads").alias("n_urls"),
        "use_precise",
    )


def pair_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's main settings as typed columns, after applying its overrides to its template."""
    valid_pairs = accepted(
        pairs.with_template(
            _load_validated_requests(spark, data_dir),
            _load_template_lookup(spark, data_dir),
        )
    )
    setting_cols = map(manifests.setting, manifests.SETTING_TYPES)
    return valid_pairs.select(
        "pair_id",
        *setting_cols,
        manifests.get_section_setting("reference", "polarization"),
    )


def pair_settings_xml(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each pair's ``topsApp.xml`` and return its properties."""
    passes, templates = run_concurrently(
        spark,
        lambda: _load_pass_lookup(spark, data_dir),
        lambda: _load_template_lookup(spark, data_dir),
    )
    requests_with_scenes = pairs.with_scenes(
        _load_validated_requests(spark, data_dir), passes
    )
    pair_manifests = manifests.build_manifests(
        accepted(pairs.with_template(requests_with_scenes, templates))
    )
    pair_manifests = materialize(
        pair_manifests.select("pair_id", "reference_date", "secondary_date", "manifest")
    )
    folder = resolve_output_folder(spark, output_dir, "pair_settings_xml")
    write_files(pair_manifests, f"{folder}/pairs", settings_file(), file_set="settings")
    return manifests.explode_manifest_properties(pair_manifests)


def latest_pair_per_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the latest pair for each region and orbit."""
    return pair_planning.newest_pairs(
        load_roi_matches(spark, data_dir), _load_orbit_lookup(spark, data_dir)
    )


def plan_sequential_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each date in an inventory with the three preceding dates, and flag pairs that were already requested."""
    return pair_planning.sequential_pairs(
        load_inventory_features(spark, data_dir), load_valid_requests(spark, data_dir)
    )


def small_baseline_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose all same-frame pairs with a temporal baseline of at most 48 days and a spatial baseline of at most 100 m."""
    scenes = catalog.filter_dated_scenes(
        catalog.filter_slc(load_latest_scenes(spark, data_dir), DEFAULT_BEAM)
    )
    return pair_planning.small_baseline_pairs(scenes)
