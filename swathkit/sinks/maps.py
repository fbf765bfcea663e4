"""Render dissolved outlines as GeoJSON. Each outline piece is a separate entry, so large outlines span many tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathkit.functions.formats import format_template, format_json_object
from swathkit.sinks.documents import Documents, numeric_position
from swathkit.sinks.entries import DocumentLayout
from swathkit.sinks.inventories import FEATURE_COLLECTION

# Sorts after the position of any outline piece.
TRAILING_SORT_KEY = "~"


def _build_feature_documents(
    orbits_df: DataFrame,
    pieces_df: DataFrame,
    properties: Sequence[str],
    layout: DocumentLayout,
    path: Column,
    prefix: Column,
) -> list[Documents]:
    """Build one GeoJSON Feature per orbit, preceded by ``prefix``, with its outline and the given ``properties``."""

    def build_entries(df: DataFrame, position: Column, entry: Column) -> Documents:
        return Documents(
            df,
            layout,
            path,
            F.concat(numeric_position(F.col("relative_orbit")), position),
            entry,
        )

    header = '{}{"type":"Feature","properties":{},"geometry":{"type":"MultiPolygon","coordinates":['
    brackets = F.expr(
        "decode(begins, 'outline', '[[', 'polygon', ']],[[', 'hole', '],[', ',')"
    )
    coordinates = F.array_join(F.transform("positions", lambda xy: F.to_json(xy)), ",")
    return [
        build_entries(
            orbits_df,
            F.lit(""),
            format_template(
                header,
                prefix,
                format_json_object(**{name: name for name in properties}),
            ),
        ),
        build_entries(pieces_df, F.col("position"), F.concat(brackets, coordinates)),
        build_entries(
            pieces_df.filter("begins = 'outline'"),
            F.lit(TRAILING_SORT_KEY),
            F.lit("]]"),
        ),
        build_entries(orbits_df, F.lit(TRAILING_SORT_KEY * 2), F.lit("]}}")),
    ]


def build_outline_documents(
    orbits_df: DataFrame, pieces_df: DataFrame
) -> list[Documents]:
    """Build an ``ORBIT.geojson`` document containing a single Feature for each orbit."""
    path = format_template("{}.geojson", "relative_orbit")
    return _build_feature_documents(
        orbits_df, pieces_df, ["relative_orbit"], DocumentLayout(), path, F.lit("")
    )


def build_layer_documents(
    layers_df: DataFrame, pieces_df: DataFrame
) -> list[Documents]:
    """Each inventory's ``map_layers.geojson``, with one feature per orbit."""
    layout = FEATURE_COLLECTION._replace(separator="")
    path = format_template("{}/map_layers.geojson", "inventory_id")
    separator = F.when(F.col("orbit_code") > 0, FEATURE_COLLECTION.separator).otherwise(
        ""
    )
    return _build_feature_documents(
        layers_df,
        pieces_df,
        layers_df.drop("inventory_id").columns,
        layout,
        path,
        separator,
    )
