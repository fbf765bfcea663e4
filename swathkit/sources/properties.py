"""Extract the members of JSON objects whose keys are not known in advance.

Spark's parser normalises numbers such as ``1.50`` and cannot distinguish ``"7"`` from ``7`` without a schema. Documents
that Spark has already validated are therefore only split at their commas, in Arrow-batched UDFs. Values keep their
original text at any nesting depth.
"""

import json
import re
from collections.abc import Collection

from pyspark.sql import Column

from swathkit.functions.batched import batched_udf
from swathkit.sources.strict_json import STRING_CONTENT_PATTERN

_PROPERTIES_TYPE = "array<struct<property: string, json_type: string, value_text: string, n_items: int>>"

_STRING_RE = re.compile(f'"{STRING_CONTENT_PATTERN}"')
_NON_WHITESPACE_RE = re.compile(rf'(?:{_STRING_RE.pattern}|[^"\s]++)++')
_NEXT_DELIMITER_RE = re.compile(rf'(?:{_STRING_RE.pattern}|[^"\[\]{{}},]++)*+(.)')


def _split_json_items(text: str) -> list[str]:
    """Split a JSON array or object into its top-level elements or members, stripped of surrounding whitespace."""
    text, items, depth, start = text.strip(), [], 0, 1
    for match in _NEXT_DELIMITER_RE.finditer(text):
        if depth == 1 and match[1] in ",]}":
            items.append(text[start : match.start(1)].strip())
            start = match.end()
        depth += (match[1] in "[{") - (match[1] in "]}")
    return [item for item in items if item]


def _parse_json_members(text: str) -> dict[str, str]:
    """Map each key of a JSON object to its raw value text; empty for non-objects. Duplicate keys keep the last value."""
    key_matches = map(
        _STRING_RE.match,
        _split_json_items(text) if text.lstrip().startswith("{") else (),
    )
    return {
        json.loads(match[0]): match.string[match.end() :].partition(":")[2].lstrip()
        for match in key_matches
        if match
    }


def extract_array_elements(document: Column, *path: str | int) -> Column:
    """Extract the raw text of each element of the array at ``path`` (keys and indexes); null for a null document."""

    def extract_elements(text: str | None) -> list[str] | None:
        if text is None:
            return None
        for segment in path:
            text = (
                _parse_json_members(text)[segment]
                if isinstance(segment, str)
                else _split_json_items(text)[segment]
            )
        return _split_json_items(text)

    return batched_udf(extract_elements, "array<string>")(document)


def extract_object_members(text: Column, excluded_keys: Collection[str]) -> Column:
    """Return an object's members as minified JSON text without the enclosing braces, omitting ``excluded_keys``."""

    def minify_members(object_text: str) -> str:
        members = _parse_json_members("".join(_NON_WHITESPACE_RE.findall(object_text)))
        return ",".join(
            f"{json.dumps(key)}:{value}"
            for key, value in members.items()
            if key not in excluded_keys
        )

    return batched_udf(minify_members, "string")(text)


def _describe_property(key: str, value: str) -> tuple:
    name = key.encode(errors="replace")
    if value[0] in "[{":
        return (
            name,
            "object" if value[0] == "{" else "array",
            None,
            len(_parse_json_members(value) or _split_json_items(value)),
        )
    if value[0] == '"':
        return name, "string", json.loads(value).encode(errors="replace"), None
    return name, "boolean" if value in ("true", "false") else "number", value, None


def _properties(feature: str) -> list[tuple]:
    properties = _parse_json_members(_parse_json_members(feature)["properties"])
    return [
        _describe_property(key, value)
        for key, value in properties.items()
        if value != "null"
    ]


def extract_feature_properties(feature: Column) -> Column:
    """Extract the non-null properties from a feature's text, each with its JSON type and its value text or item count."""
    return batched_udf(_properties, _PROPERTIES_TYPE)(feature)
