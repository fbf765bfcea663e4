"""Search the catalog with spatial, temporal and attribute filters."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathkit.functions import geometry
from swathkit.functions.names import PLATFORMS, platform_code
from swathkit.functions.values import first_matching_reason
from swathkit.operators.catalog import get_latest_versions, filter_valid_scenes
from swathkit.operators.lookup import Lookup
from swathkit.operators.spatial_join import join_boxes
from swathkit.runtime import materialize, get_task_count, with_columns_evaluated_once

DEFAULT_BEAM = "IW"
EXPORT_FORMATS = ("csv", "kml", "metalink")


@dataclass(frozen=True)
class Search:
    """Search criteria for SLC scenes. ``None`` disables a filter. Time bounds are inclusive, and UTC if naive."""

    south: float
    north: float
    west: float
    east: float
    platforms: Sequence[str] = tuple(PLATFORMS.values())
    beam_mode: str = DEFAULT_BEAM
    relative_orbit: int | None = None
    start: datetime | None = None
    stop: datetime | None = None
    flight_direction: str | None = None

    def __post_init__(self):
        if not (self.south <= self.north and self.west <= self.east):
            raise ValueError("A search box needs south <= north and west <= east.")

    @property
    def box(self) -> tuple[float, float, float, float]:
        """The bounding box as (south, north, west, east)."""
        return tuple(float(getattr(self, side)) for side in geometry.BBOX_FIELDS)

    def scan_filter(self) -> Column:
        """Build a predicate from the filters that can be applied to raw rows at scan time."""
        predicate = (F.col("processing_level") == "SLC") & F.col("platform").isin(
            *self.platforms
        )
        predicate &= F.col("beam_mode") == (self.beam_mode or DEFAULT_BEAM)
        if self.flight_direction:
            predicate &= F.col("flight_direction") == self.flight_direction
        # Valid timestamps sort lexicographically, so compare them as strings to allow predicate pushdown.
        if self.start:
            predicate &= F.col("scene_date") >= _format_time(self.start)
        if self.stop:
            predicate &= F.col("scene_date") <= _format_time(self.stop)
        return predicate


def _format_time(time: datetime) -> str:
    return (
        (time.astimezone(UTC) if time.tzinfo else time)
        .replace(tzinfo=None)
        .isoformat(" ")
    )


def filter_by_search(records: DataFrame, search: Search) -> DataFrame:
    """Parse and return the raw records that match a search, including superseded versions. Does not shuffle."""
    rows = filter_valid_scenes(records.filter(search.scan_filter()))
    if search.relative_orbit is not None:
        rows = rows.filter(F.col("relative_orbit") == search.relative_orbit)
    box = F.struct(
        *(
            F.lit(degrees).alias(side)
            for side, degrees in zip(geometry.BBOX_FIELDS, search.box)
        )
    )
    prepared_df = with_columns_evaluated_once(
        rows, box=box, parts=geometry.prepare_polygons("shape")
    )
    return prepared_df.filter(geometry.intersects_bbox("parts", "box")).drop(
        "box", "parts"
    )


def search_catalog(scenes: DataFrame, search: Search) -> DataFrame:
    """Return the granules in a raw catalog whose latest version matches a search.

    Records are filtered before the shuffle, and checking the matches for newer versions reads only two columns. For a
    frequently searched catalog, use a ``SceneIndex`` to avoid the full scan.
    """
    matches = Lookup.of(
        get_latest_versions(filter_by_search(scenes, search)), ["granule_name"]
    )
    versions = (
        scenes.join(F.broadcast(matches.table), "granule_name", "left_semi")
        if matches.is_small
        else scenes
    )
    latest_versions = versions.groupBy("granule_name").agg(
        F.max("processing_date").alias("processing_date")
    )
    return matches.table.join(
        latest_versions, ["granule_name", "processing_date"], "left_semi"
    )


def is_searchable(beam_mode: str | None = None) -> Column:
    """Check whether a raw row is an SLC scene from either satellite, optionally restricted to ``beam_mode``."""
    predicate = (F.col("processing_level") == "SLC") & F.col("platform").isin(
        *PLATFORMS.values()
    )
    return predicate & (F.col("beam_mode") == beam_mode) if beam_mode else predicate


def filter_searchable(scenes: DataFrame, beam_mode: str | None = None) -> DataFrame:
    """Parse and return the valid rows that satisfy ``is_searchable``."""
    return filter_valid_scenes(scenes.filter(is_searchable(beam_mode)))


def _with_optional_columns(scenes: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return with_columns_evaluated_once(scenes, **columns) if columns else scenes


def _matches_filters() -> Column:
    return F.expr("""beam_mode = wanted.beam_mode
        AND (wanted.relative_orbit IS NULL OR relative_orbit = wanted.relative_orbit)
        AND (wanted.flight_direction IS NULL OR flight_direction = wanted.flight_direction)
        AND (wanted.start_time IS NULL OR scene_time >= wanted.start_time)
        AND (wanted.stop_time IS NULL OR scene_time <= wanted.stop_time)""")


def search_by_roi(
    scenes: DataFrame,
    rois: DataFrame,
    roi_columns: Sequence[str] = (),
    together: Sequence[str] = (),
    **scene_columns: Column
) -> DataFrame:
    """Search raw ``scenes`` for every region with valid bounds, applying each region's own filters.

    Each match has the scene's columns, ``roi_id``, ``box`` and the region columns listed in ``roi_columns``. The
    ``scene_columns`` expressions are evaluated once per parsed scene, regardless of how many regions match it.

    If ``together`` is given, scenes are first repartitioned by those columns. As long as the regions can be broadcast,
    the much larger join output can then be grouped by the same columns without a shuffle.
    """
    filters = F.struct(
        "relative_orbit",
        "start_time",
        "stop_time",
        F.nullif("flight_direction", F.lit("")).alias("flight_direction"),
        F.coalesce(F.nullif("beam_mode", F.lit("")), F.lit(DEFAULT_BEAM)).alias(
            "beam_mode"
        ),
    )
    searches = rois.filter(geometry.has_valid_bounds()).select(
        "roi_id",
        geometry.bbox_from_columns().alias("box"),
        filters.alias("wanted"),
        *roi_columns,
    )
    parsed_df = filter_searchable(scenes)
    if together:
        parsed_df = parsed_df.repartition(
            get_task_count(scenes.sparkSession), *together
        )
    return join_boxes(
        _with_optional_columns(parsed_df, scene_columns), searches, _matches_filters()
    ).drop("wanted")


def search_by_box(
    scenes: DataFrame, boxes: DataFrame, **scene_columns: Column
) -> DataFrame:
    """Run the default search, which filters only on beam mode, for every ``box``."""
    return join_boxes(
        _with_optional_columns(filter_searchable(scenes, DEFAULT_BEAM), scene_columns),
        boxes,
    )


def search_by_shape(
    scenes: DataFrame, features: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the scenes in each feature's bounding box; ``meets_shape`` flags those that intersect its geometry."""
    regions = features.filter(F.isnotnull("shape")).select(
        *keys,
        geometry.bounds("shape").alias("box"),
        geometry.split_into_sections("shape").alias("region"),
        F.col("geometry_type").endswith("Polygon").alias("has_interior"),
    )
    # Carry each geometry through the join to avoid shuffling the matches, which far outnumber both inputs.
    matches = search_by_box(scenes, materialize(regions))
    intersects_shape = geometry.meets_shape("parts", "region", "has_interior")
    return matches.withColumn("meets_shape", intersects_shape).drop(
        "region", "has_interior"
    )


def _known_formats() -> Column:
    return F.array_intersect("export_formats", F.lit(list(EXPORT_FORMATS)))


def filter_rois_with_exports(rois: DataFrame) -> DataFrame:
    """Return the regions with valid bounds that request at least one supported export format."""
    return rois.filter(geometry.has_valid_bounds() & (F.size(_known_formats()) > 0))


def explode_requested_exports(rois: DataFrame) -> DataFrame:
    """Return one row per requested export document, keyed by ``roi_id``, ``satellite`` and ``export_format``."""
    by_format = filter_rois_with_exports(rois).select(
        "roi_id", F.explode(_known_formats()).alias("export_format")
    )
    return by_format.select(
        "roi_id", F.explode(F.lit(list(PLATFORMS))).alias("satellite"), "export_format"
    )


def explode_matches_by_export(matches: DataFrame) -> DataFrame:
    """Explode matches on ``export_formats`` into one row per export document they belong to."""
    return matches.withColumn("export_format", F.explode(_known_formats())).withColumn(
        "satellite", platform_code()
    )


def compare_inventories(old_features: DataFrame, new_matches: DataFrame) -> DataFrame:
    """Diff two inventory snapshots, marking each granule ``added``, ``removed``, ``same`` or ``moved`` (new URL)."""
    join_keys = ["inventory_id", "granule_name"]
    old_df = old_features.groupBy(*join_keys).agg(
        F.min_by("download_url", "feature_no").alias("old_url")
    )
    new_df = new_matches.selectExpr(
        *join_keys, "download_url AS new_url", "true AS is_found"
    )
    change_kind = first_matching_reason(
        added=F.isnull("old_url"),
        removed=F.isnull("is_found"),
        same=F.expr("old_url = new_url"),
        moved=F.lit(True),
    )
    return old_df.join(new_df, join_keys, "full").select(
        *join_keys, change_kind.alias("change_kind"), "old_url", "new_url"
    )
