"""Read saved inventories: GeoJSON files with one feature per scene."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swathkit.functions.values import derive_time_columns
from swathkit.operators.lookup import Lookup
from swathkit.runtime import get_tuning_value, with_columns_evaluated_once
from swathkit.session import set_utc_timezone
from swathkit.sources import geojson
from swathkit.sources.files import inventories_from_files, read_file_chunks
from swathkit.sources.list_splits import JsonListFormat, parse_chunked_items
from swathkit.sources.records import (
    EMPTY,
    RECORD_FIELDS,
    UNREADABLE,
    reject_reason,
    parse_record_fields,
)
from swathkit.sources.strict_json import STRICT_JSON_OPTIONS

FEATURE_LIST_FORMAT = JsonListFormat(
    '"type":', '"Feature"', "", geojson.collection_features, ("features",)
)

_FEATURE_FIELDS = geojson.build_feature_ddl(RECORD_FIELDS)


def _scene(feature: Column) -> Column:
    return F.struct(
        *parse_record_fields(feature["properties"]),
        feature["geometry"]["type"].alias("geometry_type"),
        geojson.parse_geometry_shape(feature["geometry"], geojson.POLYGON_DEPTHS).alias(
            "shape"
        ),
    )


def _validate_scene(scene: Column) -> Column:
    return F.struct(
        scene.alias("scene"),
        reject_reason(scene, geojson.is_complete_shape(scene["shape"])).alias("reason"),
    )


def _build_feature_rows(
    df: DataFrame, passthrough_cols: list[str], verbatim: bool
) -> DataFrame:
    """Build the output of the whole-file and chunked readers from each ``checked`` feature and its file's valid ``orbits``."""
    reason = F.when(~F.col("readable"), UNREADABLE).when(F.isnull("feature_no"), EMPTY)
    reason = reason.otherwise(F.col("checked.reason"))
    return df.select(
        *passthrough_cols,
        "feature_no",
        "checked.scene.*",
        F.expr("int(array_position(orbits, checked.scene.relative_orbit) - 1)").alias(
            "orbit_code"
        ),
        F.size("orbits").alias("n_orbits"),
        reason.alias("reject_reason"),
        F.when(reason.isNotNull(), F.coalesce("unread", F.to_json("feature"))).alias(
            "raw"
        ),
        *([F.col("item_text").alias("feature_text")] if verbatim else []),
    ).withColumns(derive_time_columns())


def read_inventory(files: DataFrame, verbatim: bool = False) -> DataFrame:
    """Parse inventory files into one row per feature, valid or not, with the file's columns and a ``feature_no``.

    ``reject_reason`` is null for a valid feature. A file without features yields one row with a null ``feature_no``
    and the reason ``unreadable`` or ``empty``. ``raw`` holds the text of the rejected feature or file.

    Stored dates and orbit codes may be stale, so they are recomputed. Orbits are collected before the features are
    exploded, which avoids a shuffle.

    With ``verbatim``, ``feature_text`` holds each feature's original text, including all its properties.
    """
    parsed = with_columns_evaluated_once(
        files, feature=geojson.collection_features("body", _FEATURE_FIELDS)
    )
    parsed = with_columns_evaluated_once(
        parsed, checked=F.transform(F.transform("feature", _scene), _validate_scene)
    )
    orbits = F.expr(
        "sort_array(array_distinct(filter(checked, one -> one.reason IS NULL).scene.relative_orbit))"
    )
    passthrough_cols = [name for name in files.columns if name != "body"]
    unparsed_body = F.when(F.isnull("feature"), F.col("body"))
    parsed = with_columns_evaluated_once(
        parsed, orbits=orbits, readable=F.isnotnull("feature"), unread=unparsed_body
    )
    parsed = parsed.withColumn(
        "item_text", FEATURE_LIST_FORMAT.texts("body", F.col("readable"), verbatim)
    )
    entries = F.posexplode_outer(F.arrays_zip("feature", "checked", "item_text")).alias(
        "feature_no", "entry"
    )
    features = parsed.select(
        *passthrough_cols, "orbits", "readable", "unread", entries
    ).select("*", "entry.*")
    return _build_feature_rows(features, passthrough_cols, verbatim)


def _read_chunked_inventory(
    files: DataFrame, chunks: DataFrame, verbatim: bool
) -> DataFrame:
    """Like :func:`read_inventory`, but for ``files`` without a ``body`` column, whose text is supplied as ``chunks``."""
    features = parse_chunked_items(
        chunks, FEATURE_LIST_FORMAT, _FEATURE_FIELDS, verbatim
    )
    features = features.withColumnsRenamed({"item": "feature", "item_no": "feature_no"})
    features = with_columns_evaluated_once(features, scene=_scene(F.col("feature")))
    features = with_columns_evaluated_once(
        features, checked=_validate_scene(F.col("scene"))
    )
    valid_orbits = F.collect_set(
        F.when(F.isnull("checked.reason"), F.col("scene.relative_orbit"))
    )
    orbits = features.groupBy("uri").agg(
        F.when(F.every("readable"), F.sort_array(valid_orbits)).alias("orbits")
    )
    enriched_features = Lookup.of(files.join(orbits, "uri"), ["uri"]).join_to(
        features, "feature_no"
    )
    return _build_feature_rows(enriched_features, files.columns, verbatim)


def load_inventories(
    spark: SparkSession,
    path: str,
    pattern: str = "*.geojson",
    boxes: bool = False,
    verbatim: bool = False,
) -> DataFrame:
    """Apply :func:`read_inventory` to the files found by ``inventories_from_files``, regardless of their size.

    A file larger than ``spark.swathkit.wholeFileBytes`` is read in parallel chunks and never loaded whole. It yields
    the same rows, except that ``raw`` is only an excerpt if the file is unreadable.
    """
    files = inventories_from_files(spark, path, pattern, boxes)
    max_bytes = get_tuning_value(spark, "wholeFileBytes")
    result = read_inventory(files.filter(F.col("length") <= max_bytes), verbatim)
    large_files = files.filter(F.col("length") > max_bytes)
    if not large_files.isEmpty():
        chunks = read_file_chunks(
            spark, path, pattern, FEATURE_LIST_FORMAT.cut, max_bytes
        )
        result = result.unionByName(
            _read_chunked_inventory(large_files.drop("body"), chunks, verbatim)
        )
    return result.drop("uri", "length")


def read_inventory_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a newline-delimited inventory (one feature per line), used for inventories too large for one document."""
    set_utc_timezone(spark)
    fields = f"{RECORD_FIELDS}, sceneDateString: string, utc: string, orbitCode: int"
    features = (
        spark.read.schema(geojson.build_feature_ddl(fields))
        .options(**STRICT_JSON_OPTIONS)
        .json(path, mode="FAILFAST")
    )
    return with_columns_evaluated_once(
        features, scene=_scene(F.struct("properties", "geometry"))
    ).select(
        "scene.*",
        F.col("properties.sceneDateString").cast("date").alias("acq_date"),
        "properties.utc",
        F.col("properties.orbitCode").alias("orbit_code"),
    )
