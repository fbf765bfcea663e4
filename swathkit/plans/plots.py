"""Footprint maps and acquisition timelines for saved inventories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swathkit.functions import geometry
from swathkit.operators import plotting, summary
from swathkit.plans.inputs import load_inventory_features, load_inventory_rows
from swathkit.runtime import materialize, resolve_output_folder, run_concurrently
from swathkit.sinks.documents import write_documents
from swathkit.sinks.figures import build_map_figures, build_timeline_figures
from swathkit.sinks.maps import build_layer_documents
from swathkit.sinks.tables import write_table
from swathkit.sources.records import accepted, get_rejected_rows
from swathkit.sources.tables import read_table


def inventory_plot_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Build the map and timeline data for each inventory and return the map layers, one per orbit.

    Writes the dissolved footprints to ``plots/INVENTORY_ID/map_layers.geojson``, along with the ``map_extents``,
    ``timeline_points`` and ``axis_ticks`` tables. Unparseable inventories and invalid features go to ``quarantine``.
    """
    folder = resolve_output_folder(spark, output_dir, "inventory_plot_job")
    rows = materialize(
        load_inventory_rows(spark, data_dir, files).select(
            *plotting.FEATURE_COLUMNS, "reject_reason", "raw"
        )
    )
    features = accepted(rows)

    def write_layers() -> DataFrame:
        layers, layer_parts = plotting.build_map_layers(features)
        write_documents(
            f"{folder}/plots",
            *build_layer_documents(layers, layer_parts),
            file_set="layers",
        )
        return layers

    layers, *_ = run_concurrently(
        spark,
        write_layers,
        lambda: write_table(plotting.map_extents(features), folder, "map_extents"),
        lambda: write_table(
            plotting.timeline_points(features), folder, "timeline_points"
        ),
        lambda: write_table(plotting.axis_ticks(features), folder, "axis_ticks"),
        lambda: write_table(
            get_rejected_rows(rows, "inventory_id", "feature_no"), folder, "quarantine"
        ),
    )
    return layers


def get_searched_regions(inventories: DataFrame) -> DataFrame:
    """Return the search bounding box as a ``shape`` polygon for each inventory with valid bounds."""
    bboxes = inventories.filter(geometry.has_valid_bounds()).select(
        "inventory_id", geometry.bbox_from_columns().alias("box")
    )
    return bboxes.select("inventory_id", geometry.bbox_to_polygon("box").alias("shape"))


def draw_figures(features: DataFrame, regions: DataFrame, folder: str) -> DataFrame:
    """Run :func:`inventory_figures` on valid features, overlaying each region's ``shape`` on its inventory's map."""
    keys = ["inventory_id"]
    features = materialize(features.select(*plotting.FEATURE_COLUMNS))
    orbit_summary = summary.summarize_inventory(
        summary.count_frames_per_date(features, ["feature_no"], keys), keys
    )
    (layers, layer_parts), orbits, extents = run_concurrently(
        features.sparkSession,
        lambda: plotting.build_map_layers(features),
        lambda: materialize(
            orbit_summary.join(plotting.axis_ticks(features), plotting.LAYER_KEYS)
        ),
        lambda: materialize(plotting.map_extents(features)),
    )
    markers = features.select(
        *keys,
        "acq_date",
        "platform",
        "flight_direction",
        "orbit_code",
        plotting.palette_position(),
    )
    maps = build_map_figures(
        extents, layers, layer_parts, regions.select(*keys, "shape")
    )
    write_documents(
        f"{folder}/plots",
        *maps,
        *build_timeline_figures(markers.distinct(), orbits),
        file_set="figures",
    )
    return orbits.drop("max_gap_days")


def inventory_figures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Render ``plots/INVENTORY_ID/map.svg`` and ``timeline.svg``, and return the orbit summary shown in each timeline."""
    regions = get_searched_regions(
        read_table(spark, data_dir, "inventory_files", files)
    )
    folder = resolve_output_folder(spark, output_dir, "inventory_figures")
    return draw_figures(
        load_inventory_features(spark, data_dir, files), regions, folder
    )


def inventory_map_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventory's map extent: the bounds of its footprints plus a one-degree margin."""
    return plotting.map_extents(load_inventory_features(spark, data_dir))


def timeline_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventory's timeline points for the four series of satellite and flight direction."""
    return (
        plotting.timeline_points(load_inventory_features(spark, data_dir))
        .filter(F.isnotnull("series"))
        .drop("platform")
    )
