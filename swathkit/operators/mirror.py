"""Reconcile the scene mirror bucket against the catalog and the saved inventories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swathkit.functions.names import url_name
from swathkit.functions.values import first_matching_reason, positive_or_null


def get_required_objects(features: DataFrame) -> DataFrame:
    """Return each ``object_key`` referenced by valid inventory features, with one URL and its inventory count."""
    return features.groupBy(url_name("download_url").alias("object_key")).agg(
        F.min("download_url").alias("download_url"),
        F.count_distinct("inventory_id").alias("n_inventories"),
    )


def get_expected_objects(scenes: DataFrame) -> DataFrame:
    """Return each granule's ``object_key`` and ``expected_bytes``, the size of its latest version if known."""
    return scenes.groupBy(
        F.concat("granule_name", F.lit(".zip")).alias("object_key")
    ).agg(
        F.max_by(positive_or_null("size_bytes"), "processing_date").alias(
            "expected_bytes"
        )
    )


def plan_transfers(
    features: DataFrame, scenes: DataFrame, objects: DataFrame
) -> DataFrame:
    """Assign each required file an action: ``fetch`` if missing, ``resume`` if incomplete, otherwise ``skip``."""
    stored_objects = objects.select(
        "object_key", F.col("size_bytes").alias("stored_bytes")
    )
    action = first_matching_reason(
        fetch=F.isnull("stored_bytes"),
        resume=F.expr("stored_bytes < expected_bytes"),
        skip=F.lit(True),
    )
    return (
        get_required_objects(features)
        .join(get_expected_objects(scenes), "object_key", "left")
        .join(stored_objects, "object_key", "left")
        .withColumn("action", action)
        .withColumn(
            "bytes_to_move",
            F.expr(
                "if(action = 'skip', 0, expected_bytes - coalesce(stored_bytes, 0))"
            ),
        )
    )


def audit_objects(
    objects: DataFrame, scenes: DataFrame, features: DataFrame
) -> DataFrame:
    """Return each stored object's ``status`` against the catalog and the number of inventories that reference it."""
    status = first_matching_reason(
        orphan=F.isnull("in_catalog"),
        unknown_size=F.isnull("expected_bytes"),
        complete=F.expr("size_bytes = expected_bytes"),
        short=F.expr("size_bytes < expected_bytes"),
        oversized=F.expr("size_bytes > expected_bytes"),
    )
    return (
        objects.join(
            get_expected_objects(scenes).withColumn("in_catalog", F.lit(True)),
            "object_key",
            "left",
        )
        .join(get_required_objects(features), "object_key", "left")
        .select("object_key", status.alias("status"), "expected_bytes", "n_inventories")
        .fillna({"n_inventories": 0})
    )
