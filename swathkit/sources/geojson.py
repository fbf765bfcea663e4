"""Parse GeoJSON documents and geometries with explicit schemas."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from swathkit.functions.geometry import SHAPE_TYPE
from swathkit.sources.strict_json import STRICT_JSON_OPTIONS, parse_strict_json

# Coordinate nesting depth of each geometry type.
POLYGON_DEPTHS = {"Polygon": 3, "MultiPolygon": 4}
GEOMETRY_DEPTHS = {"Point": 1, "LineString": 2, **POLYGON_DEPTHS}


def build_feature_ddl(property_fields: str) -> str:
    """Build the DDL schema of a Feature. Coordinates stay strings because their depth depends on the geometry type."""
    return f"properties struct<{property_fields}>, geometry struct<type: string, coordinates: string>"


def collection_features(body: Column | str, fields: str) -> Column:
    """Parse a document's features with the schema ``fields``; null unless it is a complete FeatureCollection."""

    def parse_features_as(element_type: str) -> Column:
        schema = f"struct<type: string, features: array<{element_type}>>"
        document = F.array(
            parse_strict_json(
                body, schema, '{"type":"{}"}', lambda sentinel: sentinel["type"]
            )
        )
        return F.get(
            F.filter(document, lambda doc: doc["type"] == "FeatureCollection"), 0
        )["features"]

    # A single non-object feature fails the fast whole-array parse. Only then fall back to parsing each feature.
    fallback = F.transform(
        parse_features_as("string"),
        lambda feature: F.from_json(feature, fields, STRICT_JSON_OPTIONS),
    )
    return F.coalesce(parse_features_as(f"struct<{fields}>"), fallback)


def parse_geometry_shape(geometry: Column, depths: dict[str, int]) -> Column:
    """Parse coordinates into a shape; null for types not in ``depths``. Validate it with :func:`is_complete_shape`."""
    wrapped_coordinates = (
        F.when(
            geometry["type"] == geom_type,
            F.concat(
                F.lit("[" * (4 - depth)),
                geometry["coordinates"],
                F.lit("]" * (4 - depth)),
            ),
        )
        for geom_type, depth in depths.items()
    )
    return F.from_json(
        F.coalesce(*wrapped_coordinates), SHAPE_TYPE, STRICT_JSON_OPTIONS
    )


def is_complete_shape(shape: Column) -> Column:
    """Check that a shape has parts, every part has rings, and every ring has complete positions; never null."""

    def non_empty_forall(items: Column, predicate) -> Column:
        return (F.size(items) > 0) & F.forall(items, predicate)

    def is_position(xy: Column) -> Column:
        return (F.get(xy, 0) + F.get(xy, 1)).isNotNull()

    return F.coalesce(
        non_empty_forall(
            shape,
            lambda rings: non_empty_forall(
                rings, lambda ring: non_empty_forall(ring, is_position)
            ),
        ),
        F.lit(False),
    )
