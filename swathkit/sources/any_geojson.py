"""Parse user-supplied GeoJSON: a FeatureCollection, a single Feature or a bare geometry, of any geometry type.

Geometry collections can nest to any depth, which a fixed schema cannot express, so parsing runs in Arrow-batched UDFs.
"""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from swathkit.functions.batched import batched_udf
from swathkit.functions.projections import DEGREES
from swathkit.sources.kml import FEATURES_TYPE

UNKNOWN_EPSG = 0

# Coordinate nesting depth of each single-part geometry type.
_GEOMETRY_DEPTHS = {"Point": 1, "LineString": 2, "Polygon": 3}
_GEOMETRY_TYPES = (
    *_GEOMETRY_DEPTHS,
    *(f"Multi{geom_type}" for geom_type in _GEOMETRY_DEPTHS),
    "GeometryCollection",
)
_PARSE_ERRORS = (
    AttributeError,
    KeyError,
    OverflowError,
    RecursionError,
    TypeError,
    ValueError,
)


def _parse_geometry_parts(geometry: dict) -> list:
    geom_type = geometry["type"]
    if geom_type == "GeometryCollection":
        return [
            part
            for member in geometry["geometries"]
            for part in _parse_geometry_parts(member)
        ]
    parts = (
        geometry["coordinates"]
        if geom_type.startswith("Multi")
        else [geometry["coordinates"]]
    )
    for _ in range(3 - _GEOMETRY_DEPTHS[geom_type.removeprefix("Multi")]):
        parts = [[part] for part in parts]
    return [
        [[[float(x), float(y)] for x, y, *_ in ring] for ring in part] for part in parts
    ]


def _parse_feature(feature: object) -> dict:
    """Parse a feature. If its geometry is unusable, return only its name so that it keeps its position in the list."""
    members = feature if isinstance(feature, dict) else {}
    name = (
        properties.get("name")
        if isinstance(properties := members.get("properties"), dict)
        else None
    )
    base_fields = {
        "feature_name": None if name is None else str(name).encode(errors="replace")
    }
    try:
        return {
            **base_fields,
            "shape": _parse_geometry_parts(members["geometry"]),
            "geometry_type": members["geometry"]["type"],
        }
    except _PARSE_ERRORS:
        return base_fields


def _features(body: str | None) -> list[dict] | None:
    try:
        document = json.loads(body)
        if document["type"] == "FeatureCollection" and isinstance(
            document["features"], list
        ):
            return [_parse_feature(feature) for feature in document["features"]]
        if document["type"] == "Feature":
            return [_parse_feature(document)]
        return (
            [_parse_feature({"geometry": document})]
            if document["type"] in _GEOMETRY_TYPES
            else None
        )
    except _PARSE_ERRORS:
        return None


def parse_geojson_features(body: Column) -> Column:
    """Parse each feature's name, geometry type and shape in order; null unless ``body`` is one complete GeoJSON document."""
    return batched_udf(_features, FEATURES_TYPE)(body)


def extract_declared_epsg(body: Column) -> Column:
    """Extract the EPSG code from the ``crs`` member; null if absent, ``UNKNOWN_EPSG`` if the name is not recognised."""
    crs_name = F.get_json_object(body, "$.crs.properties.name")
    epsg_code = F.regexp_extract(crs_name, r"EPSG:(?:[0-9.]*:)?([0-9]+)\z", 1).try_cast(
        "int"
    )
    return F.when(crs_name.endswith("CRS84"), DEGREES).when(
        crs_name.isNotNull(), F.coalesce(epsg_code, F.lit(UNKNOWN_EPSG))
    )
