"""Validate image pair requests and resolve them to scenes and orbit files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathkit.functions.names import url_name
from swathkit.functions.values import (
    first_matching_reason,
    is_finite,
    orbit_number,
    request_date,
)
from swathkit.operators.lookup import Lookup
from swathkit.operators.orbits import ORBIT_BASE_URL, match_first_orbit, orbit_url
from swathkit.runtime import with_columns_evaluated_once
from swathkit.sources.records import accepted, is_readable, assign_reject_reason

ROLES = ("reference", "secondary")
SWATHS = (1, 2, 3)
INVENTORY_PASS_KEYS = ["inventory_id", "relative_orbit", "acq_date"]
PAIR_KEYS = ["inventory_id", "relative_orbit", "reference_date", "secondary_date"]

_PARSED_COLUMNS = ("relative_orbit", "reference_date", "secondary_date")


def _is_invalid_box(column: str) -> Column:
    return (F.size(column) > 0) & ~((F.size(column) == 4) & F.forall(column, is_finite))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse the orbit and dates of raw requests, and set ``reject_reason`` on those that fail row-level validation."""
    unparsed = requests.withColumn("written", F.struct(*_PARSED_COLUMNS)).drop(
        *_PARSED_COLUMNS
    )
    parsed = with_columns_evaluated_once(
        unparsed,
        relative_orbit=orbit_number("written.relative_orbit"),
        reference_date=request_date("written.reference_date"),
        secondary_date=request_date("written.secondary_date"),
    )
    has_bad_swath = F.size(F.array_except("swaths", F.lit(list(SWATHS)))) > 0
    reason = first_matching_reason(
        bad_orbit=F.isnull("relative_orbit"),
        bad_date=F.isnull("reference_date") | F.isnull("secondary_date"),
        bad_option=has_bad_swath | _is_invalid_box("roi") | _is_invalid_box("gbox"),
    )
    raw = F.to_json(
        F.struct("inventory_id", "template_id", "written.*", "swaths", "roi", "gbox")
    )
    return parsed.select("*", reason.alias("reject_reason"), raw.alias("raw")).drop(
        "written"
    )


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that pass row-level validation, with orbit and dates parsed."""
    return accepted(validate_requests(requests))


def index_passes(inventory_rows: DataFrame, **extra_columns: Column) -> Lookup:
    """Build a lookup of ``urls`` in file order, keyed by inventory, orbit and date, from ``read_inventory`` rows.

    Every readable inventory has at least one row, with a null orbit if necessary. Array sizes are bounded by the size
    of the source document. Each of ``extra_columns`` is collected into a further array in the same order.
    """
    is_valid = F.isnull("reject_reason")
    keys = (
        F.when(is_valid, F.col(name)).alias(name)
        for name in ("relative_orbit", "acq_date")
    )
    value_columns = {"urls": F.col("download_url"), **extra_columns}
    entry = F.struct(
        "feature_no", *(value.alias(name) for name, value in value_columns.items())
    )
    sorted_entries = F.sort_array(F.collect_list(F.when(is_valid, entry)))
    passes = inventory_rows.filter(is_readable()).groupBy("inventory_id", *keys)
    return Lookup.of(
        passes.agg(*(sorted_entries[name].alias(name) for name in value_columns)),
        INVENTORY_PASS_KEYS,
    )


def with_scenes(requests: DataFrame, passes: Lookup) -> DataFrame:
    """Add each role's ``_urls`` and ``_scenes`` to validated requests, and reject those without a readable inventory.

    Any extra array columns in ``passes`` are also added for each role.
    """
    inventories = passes.table.select(
        "inventory_id", F.lit(True).alias("has_inventory")
    ).distinct()
    pairs = Lookup(inventories, ["inventory_id"], passes.is_small).join_to(
        requests, "pair_id", "left"
    )
    pairs = assign_reject_reason(pairs, no_inventory=F.isnull("has_inventory"))
    for role in ROLES:
        urls_col = f"{role}_urls"
        renames = {
            name: f"{role}_{name}"
            for name in passes.table.columns
            if name not in INVENTORY_PASS_KEYS
        }
        pairs = (
            passes.renamed(acq_date=f"{role}_date", **renames)
            .join_to(pairs, "pair_id", "left")
            .withColumn(urls_col, F.coalesce(urls_col, F.array()))
            .withColumn(f"{role}_scenes", F.transform(urls_col, url_name))
        )
    return pairs.drop("has_inventory")


def reject_without_scenes(pairs: DataFrame) -> DataFrame:
    """Reject pairs for which :func:`with_scenes` matched no scenes on one of the dates."""
    return assign_reject_reason(
        pairs, **{f"no_{role}_scene": F.size(f"{role}_urls") == 0 for role in ROLES}
    )


def index_templates(templates: DataFrame) -> Lookup:
    """Build a lookup of ``read_templates`` rows keyed by ``template_id``."""
    return Lookup.of(templates, ["template_id"])


def with_template(requests: DataFrame, templates: Lookup) -> DataFrame:
    """Join each validated request to its ``template``, and reject those referencing a missing or unreadable one."""
    joined = templates.join_to(requests, "pair_id", "left")
    return assign_reject_reason(
        joined, no_template=F.isnotnull("template_id") & F.isnull("template")
    )


def download_list(base_url: str = ORBIT_BASE_URL) -> Column:
    """Return a pair's scene URLs followed by its orbit file URLs, from each role's ``_urls`` and ``_orbit``."""
    orbit_urls = F.array_compact(
        F.array(*(orbit_url(f"{role}_orbit", base_url) for role in ROLES))
    )
    return F.concat("reference_urls", "secondary_urls", orbit_urls)


def with_downloads(pairs: DataFrame, base_url: str = ORBIT_BASE_URL) -> DataFrame:
    """Add ``use_precise`` and the list of ``downloads`` to pairs that have each role's ``_urls`` and ``_orbit``.

    If the reference orbit file is missing, the secondary orbit file is skipped too. Unless both exist, the pair falls
    back to the orbits in the scene headers.
    """
    return (
        pairs.withColumn(
            "secondary_orbit",
            F.when(F.isnotnull("reference_orbit"), F.col("secondary_orbit")),
        )
        .withColumn("use_precise", F.isnotnull("secondary_orbit"))
        .withColumn("downloads", download_list(base_url))
    )


def resolve_pairs(
    requests: DataFrame, passes: Lookup, orbits: Lookup, base_url: str = ORBIT_BASE_URL
) -> DataFrame:
    """Add scenes, each role's ``_orbit`` file, ``use_precise`` and the list of ``downloads`` to validated requests.

    The orbit file for each date is matched on that date's first scene.
    """
    pairs = with_scenes(requests, passes)
    for role in ROLES:
        pairs = match_first_orbit(
            pairs, orbits, f"{role}_scenes", f"{role}_orbit", "pair_id"
        )
    return with_downloads(pairs, base_url)


def audit_requests(requests: DataFrame, passes: Lookup, templates: Lookup) -> DataFrame:
    """Return each raw request's ``status`` (``ok`` or its first reject reason) and its signed span in days."""
    validated = assign_reject_reason(
        validate_requests(requests), same_date=F.expr("reference_date = secondary_date")
    )
    return reject_without_scenes(
        with_template(with_scenes(validated, passes), templates)
    ).select(
        "pair_id",
        F.coalesce("reject_reason", F.lit("ok")).alias("status"),
        F.date_diff("secondary_date", "reference_date").alias("span_days"),
    )
