"""Build each pair's processing manifest by merging its template with the request's overrides and scene lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathkit.functions.formats import (
    format_template,
    float_literal,
    format_list,
    string_literal,
    xml_escape,
)
from swathkit.operators.pairs import ROLES
from swathkit.runtime import with_columns_evaluated_once
from swathkit.sources.templates import ENTRIES_TYPE, PROPERTIES_TYPE, TOP_COMPONENT

# Data types of the processor settings that are exposed as columns.
SETTING_TYPES = {
    "sensorname": "string",
    "swaths": "array<int>",
    "demfilename": "string",
    "regionofinterest": "array<double>",
    "geocodeboundingbox": "array<double>",
    "filterstrength": "double",
    "azimuthlooks": "int",
    "rangelooks": "int",
    "geocodelist": "array<string>",
    "dounwrap": "boolean",
    "unwrappername": "string",
}
# Maps each setting to the request column that overrides it.
OVERRIDES = {
    "swaths": "swaths",
    "demfilename": "dem",
    "regionofinterest": "roi",
    "geocodeboundingbox": "gbox",
    "filterstrength": "filtstrength",
    "azimuthlooks": "alooks",
    "rangelooks": "rlooks",
}
# The only default applied when a pair has no template.
DEFAULT_SENSOR = "SENTINEL1"
# Sentinel value that templates use for an unset setting.
UNSET_VALUE = "None"


def _template_or_default() -> Column:
    default = F.expr(
        f"""array(struct('sensorname', '{DEFAULT_SENSOR}', '"{DEFAULT_SENSOR}"', NULL))"""
    )
    return F.coalesce("template", default.cast(ENTRIES_TYPE))


def _find_entry(entries: Column, name: Column | str) -> Column:
    return F.get(F.filter(entries, lambda entry: entry["name"] == name), 0)


def _get_override(setting_name: str) -> Column:
    """Return the request's override for a setting, or null if it is missing, empty or zero."""
    value = F.col(OVERRIDES[setting_name])
    data_type = SETTING_TYPES[setting_name]
    if data_type.startswith("array"):
        return F.when(F.size(value) > 0, value)
    return F.nullif(value, F.lit("" if data_type == "string" else 0))


def setting(name: str) -> Column:
    """Return a setting's typed value, or null if unset. The request must have a ``template`` column."""
    json = F.nullif(
        _find_entry(_template_or_default(), name)["json"], F.lit(f'"{UNSET_VALUE}"')
    )
    preset = F.try_parse_json(json).try_cast(SETTING_TYPES[name])
    return (
        F.coalesce(_get_override(name), preset) if name in OVERRIDES else preset
    ).alias(name)


def get_section_setting(section: str, name: str) -> Column:
    """Return a setting's text from the template's ``reference`` or ``secondary`` section, or null if unset."""
    text = _find_entry(
        _find_entry(_template_or_default(), section)["properties"], name
    )["text"]
    return F.nullif(text, F.lit(UNSET_VALUE)).alias(f"{section}_{name}")


def _as_text(value: Column, data_type: str) -> Column:
    if data_type.startswith("array"):
        return format_list(
            F.transform(
                value, lambda item: _as_text(item, data_type[len("array<") : -1])
            )
        )
    return float_literal(value) if data_type == "double" else value.cast("string")


def _upsert_entries(entries: Column, updates: Column) -> Column:
    """Upsert ``updates`` into ``entries`` by name, preserving the existing order and appending new entries."""
    replaced = F.transform(
        entries, lambda entry: F.coalesce(_find_entry(updates, entry["name"]), entry)
    )
    return F.concat(
        replaced,
        F.filter(
            updates, lambda update: ~F.array_contains(entries["name"], update["name"])
        ),
    )


def _make_property(name: str, text: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), text.cast("string").alias("text"))


def build_manifests(pairs: DataFrame) -> DataFrame:
    """Add a ``manifest`` of all settings and sections, in order and as text, to pairs with a template and scenes."""

    def make_entry(name: str, text: Column, properties: Column) -> Column:
        return _make_property(name, text).withField(
            "properties", properties.cast(PROPERTIES_TYPE)
        )

    def make_section(role: str) -> Column:
        role_properties = F.array(
            _make_property(
                "safe", format_list(F.transform(f"{role}_scenes", string_literal))
            ),
            _make_property("output directory", F.lit(f"{role}dir")),
        )
        return make_entry(role, F.lit(None), role_properties)

    def merge_section(update: Column) -> Column:
        preset = F.coalesce(
            _find_entry(F.col("presets"), update["name"])["properties"],
            F.array().cast(PROPERTIES_TYPE),
        )
        return update.withField(
            "properties", _upsert_entries(preset, update["properties"])
        )

    overrides = (
        make_entry(
            name, _as_text(_get_override(name), SETTING_TYPES[name]), F.lit(None)
        )
        for name in OVERRIDES
    )
    staged = with_columns_evaluated_once(
        pairs,
        presets=F.transform(
            _template_or_default(), lambda preset: preset.dropFields("json")
        ),
        sections=F.array(*map(make_section, ROLES)),
        overrides=F.filter(
            F.array(*overrides), lambda override: override["text"].isNotNull()
        ),
    )
    staged = with_columns_evaluated_once(
        staged, updates=F.concat(F.transform("sections", merge_section), "overrides")
    )
    merged = with_columns_evaluated_once(
        staged, manifest=_upsert_entries(F.col("presets"), F.col("updates"))
    )
    return merged.drop("presets", "sections", "overrides", "updates")


def render_manifest_xml() -> Column:
    """Render the ``manifest`` column as the XML input document for the radar processor."""

    def render_property(entry: Column, indent: str) -> Column:
        name = xml_escape(entry["name"])
        text = xml_escape(entry["text"])
        return format_template(
            indent + '<property name="{}">{}</property>\n', name, text
        )

    def render_entry(entry: Column) -> Column:
        inner = F.array_join(
            F.transform(
                entry["properties"], lambda prop: render_property(prop, " " * 6)
            ),
            "",
        )
        component = format_template(
            '    <component name="{}">\n{}    </component>\n',
            xml_escape(entry["name"]),
            inner,
        )
        return F.when(
            entry["properties"].isNull(), render_property(entry, " " * 4)
        ).otherwise(component)

    body = F.array_join(F.transform("manifest", render_entry), "")
    return format_template(
        f'<topsApp>\n  <component name="{TOP_COMPONENT}">\n{{}}  </component>\n</topsApp>\n',
        body,
    )


def explode_manifest_properties(manifests: DataFrame) -> DataFrame:
    """Explode each pair's manifest into one row per property, with its innermost enclosing component."""
    entries = manifests.select("pair_id", F.inline("manifest"))
    return entries.select(
        "pair_id",
        F.when(F.isnull("properties"), TOP_COMPONENT)
        .otherwise(F.col("name"))
        .alias("component"),
        F.inline(F.coalesce("properties", F.array(F.struct("name", "text")))).alias(
            "property_name", "property_text"
        ),
    )
