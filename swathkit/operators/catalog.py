"""Parse, deduplicate and upsert catalog records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathkit.functions import geometry, names
from swathkit.functions.values import (
    derive_time_columns,
    exact_time,
    first_matching_reason,
    orbit_number,
)
from swathkit.operators.lookup import Lookup
from swathkit.operators.ranking import first_per_group
from swathkit.runtime import materialize

PASS_KEYS = ("relative_orbit", "acq_date")


def get_latest_versions(scenes: DataFrame) -> DataFrame:
    """Each granule's most recently published row. Filter afterwards: an older version must never stand in for it."""
    return first_per_group(scenes, ["granule_name"], [F.desc("processing_date")])


def get_latest_versions_where(scenes: DataFrame, condition: Column) -> DataFrame:
    """Return the rows of :func:`get_latest_versions` that satisfy ``condition``, which is pushed down to the scan.

    For non-matching rows only the name and date are shuffled, which is enough to exclude stale versions.
    """
    non_matching = scenes.filter(~F.coalesce(condition, F.lit(False))).select(
        "granule_name", "processing_date"
    )
    combined = (
        scenes.filter(condition)
        .withColumn("_fits", F.lit(True))
        .unionByName(non_matching, allowMissingColumns=True)
    )
    return get_latest_versions(combined).filter("_fits").drop("_fits")


def get_first_versions(scenes: DataFrame) -> DataFrame:
    """Return each granule's earliest published row."""
    return first_per_group(scenes, ["granule_name"], [F.asc("processing_date")])


def derive_times(scenes: DataFrame) -> DataFrame:
    """Add ``scene_time``, ``acq_date`` and ``utc``, which are null where ``scene_date`` is invalid."""
    return scenes.withColumn("scene_time", exact_time("scene_date")).withColumns(
        derive_time_columns()
    )


def filter_valid_time(scenes: DataFrame) -> DataFrame:
    """Keep raw rows with a valid acquisition time, and add the derived time columns."""
    return derive_times(scenes).filter(F.isnotnull("scene_time"))


def filter_valid_orbit(scenes: DataFrame) -> DataFrame:
    """Keep raw rows with a valid orbit, and parse ``relative_orbit`` as a number."""
    return scenes.withColumn("relative_orbit", orbit_number("relative_orbit")).filter(
        F.isnotnull("relative_orbit")
    )


def parse_footprint(scenes: DataFrame) -> DataFrame:
    """Keep rows with a valid footprint, and add its ``geometry_type`` and ``shape``."""
    return scenes.filter(geometry.is_polygon_wkt("footprint")).withColumns(
        {
            "geometry_type": geometry.wkt_geometry_type("footprint"),
            "shape": geometry.parse_wkt("footprint"),
        }
    )


def filter_dated_scenes(scenes: DataFrame) -> DataFrame:
    """Keep raw rows with a valid time and orbit, as required for a timeline."""
    return filter_valid_orbit(filter_valid_time(scenes))


def filter_valid_scenes(scenes: DataFrame) -> DataFrame:
    """Keep raw rows with a valid time, orbit and footprint, and parse all three."""
    return parse_footprint(filter_dated_scenes(scenes))


def filter_slc(scenes: DataFrame, beam_mode: str | None = None) -> DataFrame:
    """Keep single-look complex products (the only ones that preserve phase), optionally for one beam mode."""
    slc = scenes.filter(F.col("processing_level") == "SLC")
    return slc.filter(F.col("beam_mode") == beam_mode) if beam_mode else slc


def deduplicate_and_validate(scenes: DataFrame) -> DataFrame:
    """Deduplicate identical rows, counting them in ``n_copies``, and add a ``reject_reason`` for invalid rows."""
    reason = first_matching_reason(
        bad_date=exact_time("scene_date").isNull(),
        bad_orbit=orbit_number("relative_orbit").isNull(),
        bad_footprint=~geometry.is_polygon_wkt("footprint"),
    )
    return (
        scenes.groupBy(*scenes.columns)
        .agg(F.count("*").alias("n_copies"))
        .withColumn("reject_reason", reason)
    )


def build_orbit_codes(scenes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each group's distinct orbits with their 0-based rank, ``orbit_code``. A group has at most 1,000 orbits."""
    orbits = scenes.groupBy(*keys).agg(
        F.sort_array(F.collect_set("relative_orbit")).alias("orbits")
    )
    return orbits.select(
        *keys, F.posexplode("orbits").alias("orbit_code", "relative_orbit")
    )


def with_orbit_codes(scenes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add or replace ``orbit_code``, which is null for rows without an orbit."""
    codes = build_orbit_codes(scenes, keys)
    join_keys = [*keys, "relative_orbit"]
    # Orbits have at most three digits, so the ungrouped lookup is always small. With group keys its size is unbounded.
    lookup = (
        Lookup.of(codes, join_keys) if keys else Lookup(codes, join_keys, is_small=True)
    )
    return lookup.join_to(scenes.drop("orbit_code"), "granule_name", "left")


def lookup_scenes_by_pass(scenes: DataFrame, passes: DataFrame) -> DataFrame:
    """Return the scene count, file names and URLs (sorted by granule name) for each orbit and date in ``passes``."""
    passes = passes.select(*PASS_KEYS).distinct()
    files = F.sort_array(
        F.collect_list(F.struct("granule_name", "file_name", "download_url"))
    )
    matched = (
        scenes.join(passes, list(PASS_KEYS), "left_semi")
        .groupBy(*PASS_KEYS)
        .agg(files.alias("files"))
    )
    return (
        passes.join(matched, list(PASS_KEYS), "left")
        .withColumn("files", F.coalesce("files", F.array()))
        .select(
            *PASS_KEYS,
            F.size("files").cast("bigint").alias("n_scenes"),
            F.array_compact("files.file_name").alias("file_names"),
            F.array_compact("files.download_url").alias("download_urls"),
        )
    )


def parse_scene_names(scenes: DataFrame) -> DataFrame:
    """Extract fields from each granule name and URL, and flag whether the other columns are consistent with them."""
    platform = F.when(F.col("satellite") == "S1A", names.PLATFORMS["SA"]).when(
        F.col("satellite") == "S1B", names.PLATFORMS["SB"]
    )
    checks = {
        "platform_agrees": F.col("platform") == platform,
        "date_agrees": F.col("acq_date") == F.col("name_date"),
        "file_agrees": F.col("file_name") == F.col("url_name"),
    }
    parsed_cols = {
        "satellite": names.satellite("granule_name"),
        "name_date": names.parse_granule_date("granule_name"),
        "url_name": names.url_name("download_url"),
    }
    flags = (
        F.coalesce(check, F.lit(False)).alias(name) for name, check in checks.items()
    )
    return (
        derive_times(scenes)
        .withColumns(parsed_cols)
        .select("granule_name", *parsed_cols, *flags)
    )


def find_superseded(scenes: DataFrame) -> DataFrame:
    """Return the dated granules superseded by a later product of the same acquisition, with that product's name."""
    acquisition_keys = [
        "satellite",
        "processing_level",
        "beam_mode",
        "relative_orbit",
        "frame_number",
        "scene_time",
    ]
    with_satellite = scenes.withColumn("satellite", names.satellite("granule_name"))
    products = materialize(
        with_satellite.select(
            *acquisition_keys, "granule_name", "processing_date"
        ).dropna()
    )
    latest_granule = F.max(F.struct("processing_date", "granule_name"))["granule_name"]
    duplicate_groups = (
        products.groupBy(*acquisition_keys)
        .agg(latest_granule.alias("replaced_by"), F.count("*").alias("n_in_group"))
        .filter("n_in_group > 1")
    )
    return (
        Lookup.of(duplicate_groups, acquisition_keys)
        .join_to(products, "granule_name")
        .filter("granule_name != replaced_by")
        .select("granule_name", "replaced_by", "n_in_group")
    )


def get_upsert_records(records: DataFrame, target: DataFrame) -> DataFrame:
    """Return the valid response ``records`` to upsert into the ``target`` catalog, in its schema plus an ``action``.

    A granule's latest record is ``inserted`` if the granule is not in the catalog, and ``updated`` if it is strictly
    newer than all stored versions. It replaces the whole row, so columns missing from the response are null. Only names
    and dates are read from the catalog.
    """
    order_by = [
        F.desc(name)
        for name in ("processing_date", "fetched_at", "reply_id", "record_no")
    ]
    latest = first_per_group(
        records.filter(F.isnotnull("processing_date")), ["granule_name"], order_by
    )
    existing = target.groupBy("granule_name").agg(
        F.max("processing_date").alias("stored_date")
    )
    action = first_matching_reason(
        inserted=F.isnull("stored_date"),
        updated=F.expr("processing_date > stored_date"),
    )
    target_cols = (
        (F.col(name) if name in records.columns else F.lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in target.dtypes
    )
    return (
        latest.join(existing, "granule_name", "left")
        .select(*target_cols, action.alias("action"))
        .dropna(subset="action")
    )
