"""Find pairs that need reprocessing because their inputs were updated after submission."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathkit.functions.values import first_matching_reason
from swathkit.operators.lookup import Lookup
from swathkit.operators.orbits import ORBIT_BASE_URL, match_first_orbit, orbit_url
from swathkit.operators.pairs import (
    ROLES,
    index_passes,
    reject_without_scenes,
    with_scenes,
)
from swathkit.runtime import materialize
from swathkit.sources.orbits import parse_orbit_time


def index_versioned_passes(inventory_rows: DataFrame, scenes: DataFrame) -> Lookup:
    """Build the ``index_passes`` lookup with ``versions``: each granule's latest catalog publication time and URL."""
    required_columns = (
        "inventory_id",
        "feature_no",
        "relative_orbit",
        "acq_date",
        "granule_name",
        "download_url",
        "reject_reason",
    )
    features = materialize(inventory_rows.select(*required_columns))
    latest_versions = scenes.groupBy("granule_name").agg(
        F.max("processing_date").alias("published_at"),
        F.max_by(
            "download_url",
            F.when(F.isnotnull("download_url"), F.col("processing_date")),
        ).alias("newest_url"),
    )
    version_lookup = Lookup.of(
        latest_versions.join(
            features.select("granule_name").distinct(), "granule_name"
        ),
        ["granule_name"],
    )
    version = F.struct("granule_name", "published_at", "newest_url", "download_url")
    return index_passes(
        version_lookup.join_to(features, "inventory_id", "left"), versions=version
    )


def check_reprocessing_status(
    requests: DataFrame, passes: Lookup, orbits: Lookup, base_url: str = ORBIT_BASE_URL
) -> DataFrame:
    """Add ``orbit_status``, ``revised_granules``, ``redo`` and the current ``downloads`` to validated requests.

    The orbit status is ``waiting`` if either date has no orbit file, and ``new`` if a file was created after
    submission. A granule is revised if it was published after submission. Requests are rejected unless they have
    scenes on both dates.
    """
    pairs = reject_without_scenes(with_scenes(requests, passes))
    for role in ROLES:
        pairs = match_first_orbit(
            pairs, orbits, f"{role}_scenes", f"{role}_orbit", "pair_id"
        )
    orbit_files = F.array(*(f"{role}_orbit" for role in ROLES))
    versions = F.concat(*(f"{role}_versions" for role in ROLES))

    def is_revised(version: Column) -> Column:
        return version["published_at"] > F.col("submitted_at")

    def resolve_url(version: Column) -> Column:
        return F.coalesce(
            F.when(is_revised(version), version["newest_url"]), version["download_url"]
        )

    status = first_matching_reason(
        waiting=F.exists(orbit_files, F.isnull),
        new=F.exists(
            orbit_files,
            lambda name: parse_orbit_time(name, "created_at") > F.col("submitted_at"),
        ),
        unchanged=F.lit(True),
    )
    orbit_urls = F.transform(
        F.array_compact(orbit_files), lambda name: orbit_url(name, base_url)
    )
    return pairs.withColumns(
        {
            "orbit_status": status,
            "revised_granules": F.sort_array(
                F.array_distinct(F.filter(versions, is_revised)["granule_name"])
            ),
            "downloads": F.array_union(F.transform(versions, resolve_url), orbit_urls),
        }
    ).withColumn("redo", F.expr("orbit_status = 'new' OR size(revised_granules) > 0"))
