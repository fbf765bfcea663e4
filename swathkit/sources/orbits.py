"""Parse precise-orbit file listings, supplied as a text file or as an HTML page of links."""

import html
import re
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathkit.functions.names import satellite
from swathkit.functions.values import compact_time
from swathkit.runtime import with_columns_evaluated_once

_ORBIT_FILE_PATTERN = r"\AS1[AB]_OPER_AUX_POEORB_OPOD_.{15}_V.{15}_.{15}\.EOF\z"
_TIME_POSITIONS = {"created_at": 26, "valid_from": 43, "valid_to": 59}

_ATTRIBUTE_VALUE_PATTERN = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE_PATTERN = (
    rf"[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_ATTRIBUTE_VALUE_PATTERN})?+"
)
# Also match comments, scripts, styles and other tags, so that any markup embedded in them is skipped.
# Only anchors populate group 2, which captures their attributes.
_MARKUP_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(script|style)(?=[\s/>]).*?(?:</\1(?=[\s/>])|\z)"
    rf"|<a(?=[\s/])((?:{_ATTRIBUTE_PATTERN})*+)[\s/]*+>"
    rf"|<[a-z][^\s/>]*+(?:{_ATTRIBUTE_PATTERN})*+"
)
_HREF_NAME_PATTERN = r"[\s/]*+href(?![^\s/=])"
_HREF_PATTERN = rf"(?is)\A(?:(?!{_HREF_NAME_PATTERN}){_ATTRIBUTE_PATTERN})*+{_HREF_NAME_PATTERN}(?:\s*+=\s*+({_ATTRIBUTE_VALUE_PATTERN}))?"
_ENTITY_RE = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[a-zA-Z0-9]+[;=]?)")


def parse_orbit_time(file_name: Column | str, time_field: str) -> Column:
    """Parse the ``created_at``, ``valid_from`` or ``valid_to`` timestamp from an orbit file name."""
    return compact_time(F.substring(file_name, _TIME_POSITIONS[time_field], 15))


def parse_orbit_names(listing: DataFrame) -> DataFrame:
    """Keep the well-formed file names in a listing and add the satellite, creation time, validity and date covered."""
    time_cols = {name: parse_orbit_time("file_name", name) for name in _TIME_POSITIONS}
    orbit_files = listing.filter(
        F.col("file_name").rlike(_ORBIT_FILE_PATTERN)
    ).withColumn("satellite", satellite("file_name"))
    return (
        with_columns_evaluated_once(orbit_files, **time_cols)
        .dropna(subset=list(time_cols))
        .withColumn("serves_date", F.date_add(F.to_date("valid_from"), 1))
    )


def _decode_entities(values: pa.Array) -> pa.Array:
    def decode(match: re.Match) -> str:
        # Inside an attribute, "&copy=1" is a query parameter and not the copyright sign.
        return (
            html.unescape(match[0])
            if match[1].startswith("#")
            else html5.get(match[1], match[0])
        )

    return pa.array(
        [value and _ENTITY_RE.sub(decode, value) for value in values.to_pylist()],
        pa.string(),
    )


def extract_links(pages: DataFrame) -> DataFrame:
    """Extract one row per anchor with an ``href`` from each page's ``html``, with ``link_no`` in document order."""
    anchors = F.filter(
        F.regexp_extract_all("html", F.lit(_MARKUP_PATTERN), 2),
        lambda attributes: attributes.rlike(_HREF_PATTERN),
    )
    raw_href = F.regexp_replace(
        F.regexp_extract("anchor", _HREF_PATTERN, 1), r"""(?s)\A(["'])(.*)\1\z""", "$2"
    )
    return (
        pages.select("*", F.posexplode(anchors).alias("link_no", "anchor"))
        .withColumn("href", F.arrow_udf(_decode_entities, "string")(raw_href))
        .drop("html", "anchor")
    )
