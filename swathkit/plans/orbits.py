"""Jobs that parse precise-orbit listings and match orbit files to granules."""

from pyspark.sql import DataFrame, SparkSession

from swathkit.operators import orbits
from swathkit.sources.files import read_orbit_page_files
from swathkit.sources.orbits import extract_links, parse_orbit_names
from swathkit.sources.tables import read_table


def _load_granule_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scenes").select("granule_name").distinct()


def read_orbit_listing(
    spark: SparkSession, data_dir: str, *, files: str | None = None
) -> DataFrame:
    """Parse the well-formed file names in the orbit listing and flag the file selected for each day."""
    return orbits.mark_first_listed(
        parse_orbit_names(read_table(spark, data_dir, "orbit_listing", files))
    )


def _load_orbit_pages(
    spark: SparkSession,
    data_dir: str,
    files: str | None,
    base_url: str = orbits.ORBIT_BASE_URL,
) -> DataFrame:
    return (
        read_orbit_page_files(spark, files, base_url)
        if files
        else read_table(spark, data_dir, "orbit_pages")
    )


def extract_orbit_links(
    spark: SparkSession, data_dir: str, *, files: str | None = None
) -> DataFrame:
    """Extract the link targets from each saved listing page in document order."""
    return extract_links(
        _load_orbit_pages(spark, data_dir, files).select("page_id", "html")
    )


def match_precise_orbits(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    base_url: str = orbits.ORBIT_BASE_URL
) -> DataFrame:
    """Match each granule to its precise-orbit file using the text listing."""
    orbit_lookup = orbits.orbit_index(
        read_table(spark, data_dir, "orbit_listing", files)
    )
    matched = orbits.match_orbits(
        _load_granule_names(spark, data_dir), orbit_lookup
    ).fillna({"n_candidates": 0})
    url = orbits.orbit_url("orbit_file", base_url)
    return matched.select(
        "granule_name", "orbit_file", url.alias("orbit_url"), "n_candidates"
    )


def match_orbits_from_page(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    base_url: str = orbits.ORBIT_BASE_URL
) -> DataFrame:
    """Match each granule to its precise-orbit file using the links on the latest listing page.

    Pages read from ``files`` are assumed to have been downloaded from ``base_url``.
    """
    links = extract_links(
        orbits.newest_page(_load_orbit_pages(spark, data_dir, files, base_url))
    )
    return orbits.match_orbits(
        _load_granule_names(spark, data_dir), orbits.link_index(links)
    )


def precise_orbit_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly precise-orbit completeness and publication latency relative to acquisition."""
    orbit_files = parse_orbit_names(read_table(spark, data_dir, "orbit_listing"))
    return orbits.orbit_availability(read_table(spark, data_dir, "scenes"), orbit_files)
