"""Parse YAML templates of processing settings."""

import json

from pyspark.sql import DataFrame

from swathkit.functions.batched import batched_udf
from swathkit.runtime import with_columns_evaluated_once

try:
    import yaml
except ImportError:
    yaml = None

TOP_COMPONENT = "topsinsar"

# An entry is either a setting, serialized both as text for the processor and as JSON, or a section of nested settings.
PROPERTIES_TYPE = "array<struct<name: string, text: string>>"
ENTRIES_TYPE = f"array<struct<name: string, text: string, json: string, properties: {PROPERTIES_TYPE}>>"


def _build_entry(name: object, value: object) -> dict:
    if isinstance(value, dict):
        properties = [
            {"name": str(key), "text": str(setting)} for key, setting in value.items()
        ]
        return {"name": str(name), "text": None, "json": None, "properties": properties}
    return {
        "name": str(name),
        "text": str(value),
        "json": json.dumps(value, default=str),
        "properties": None,
    }


def _entries(body: str | None) -> list[dict] | None:
    try:
        settings = yaml.safe_load(body or "")[TOP_COMPONENT]
        return (
            [_build_entry(*item) for item in settings.items()]
            if isinstance(settings, dict)
            else []
        )
    except (yaml.YAMLError, KeyError, TypeError, ValueError):
        return None


def read_templates(templates: DataFrame) -> DataFrame:
    """Return ``template_id`` and the ``template`` entries in document order, dropping unparseable templates."""
    if yaml is None:
        raise ImportError("Reading templates needs PyYAML, on the executors as well.")
    parse_udf = batched_udf(_entries, ENTRIES_TYPE)
    return (
        with_columns_evaluated_once(templates, template=parse_udf("body"))
        .select("template_id", "template")
        .dropna()
    )
