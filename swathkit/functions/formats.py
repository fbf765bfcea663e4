"""Column expressions that serialize numbers, lists and geometries to text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>\n'
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "\r": "&#13;"}
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"


def format_template(template: str, *values: Column | str) -> Column:
    """Substitute a column for each ``{}`` in ``template``. The result is null if any value is null."""
    prefix, *literals = template.split("{}")
    parts = [F.lit(prefix)]
    for value, text in zip(values, literals, strict=True):
        parts += [
            (F.col(value) if isinstance(value, str) else value).cast("string"),
            F.lit(text),
        ]
    return F.concat(*parts)


def format_json_object(**fields: Column | str) -> Column:
    """Serialize the fields as a JSON object, keeping nulls and using the catalog's timestamp format."""
    struct_args = [
        arg for name, value in fields.items() for arg in (F.lit(name), value)
    ]
    return F.to_json(
        F.named_struct(*struct_args),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss"},
    )


def format_csv_row(*values: Column | str) -> Column:
    """Serialize the values as one CSV record with RFC 4180 quoting, preserving whitespace."""
    options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return F.to_csv(F.struct(*values), options)


def xml_escape(text: Column | str) -> Column:
    """Escape text for use in an XML element or a double-quoted attribute."""
    escaped = F.regexp_replace(text, _INVALID_XML_CHARS, "\ufffd")
    for character, entity in _XML_ESCAPES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    return escaped


def format_three_decimals(number: Column) -> Column:
    """Format to three decimals like C's ``%.3f``, rounding the exact binary value half to even."""
    # The double nearest to 0.0005 lies just above it. It is the only value that Java's formatter mistakes for a tie.
    corrected = F.when(F.abs(number) == 0.0005, number * 2).otherwise(number)
    return F.call_function("format_number", corrected, F.lit("0.000"))


def float_literal(number: Column) -> Column:
    """Format a double like Python: ``2.0``, ``0.0005`` and ``1e-05`` rather than Java's ``5.0E-4`` and ``1.0E-5``."""
    text = number.cast("string")
    fixed_point = F.regexp_replace(
        text.try_cast("decimal(38,21)").cast("string"), r"(?<=[0-9])0+\z", ""
    )
    mantissa = F.regexp_replace(F.substring_index(text, "E", 1), r"\.0\z", "")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    return (
        F.when(
            ~text.contains("E"),
            F.lower(F.replace(text, F.lit("Infinity"), F.lit("inf"))),
        )
        .when(exponent.between(-4, 15), fixed_point)
        .when(exponent.isNotNull(), F.format_string("%se%+03d", mantissa, exponent))
    )


def string_literal(text: Column) -> Column:
    """Format text as an escaped, single-quoted Python string literal."""
    return format_template("'{}'", F.regexp_replace(text, r"(['\\])", r"\\$1"))


def format_list(items: Column) -> Column:
    """Join preformatted items as ``[a, b]``."""
    return format_template("[{}]", F.array_join(items, ", "))


def format_geojson_geometry(geometry_type: Column, shape: Column) -> Column:
    """Serialize a shape as a GeoJSON Polygon or MultiPolygon."""
    coordinates = F.when(geometry_type.startswith("Multi"), F.to_json(shape)).otherwise(
        F.to_json(shape[0])
    )
    return format_template('{"type":"{}","coordinates":{}}', geometry_type, coordinates)


def format_geojson_feature(
    geometry: Column | str, **properties: Column | str
) -> Column:
    """Build a GeoJSON Feature from an already serialized geometry and its properties."""
    return format_template(
        '{"type":"Feature","properties":{},"geometry":{}}',
        format_json_object(**properties),
        geometry,
    )


def format_wkt_positions(positions: Column | str) -> Column:
    """Format positions as a WKT coordinate list: ``x y, x y``."""
    return F.array_join(
        F.transform(
            positions, lambda xy: F.array_join(F.transform(xy, float_literal), " ")
        ),
        ", ",
    )


def format_kml_geometry(shape: Column | str) -> Column:
    """Serialize the polygons of a shape as a KML MultiGeometry."""

    def format_boundary(ring: Column, ring_index: Column) -> Column:
        tag = F.when(ring_index == 0, "outerBoundaryIs").otherwise("innerBoundaryIs")
        positions = F.array_join(
            F.transform(ring, lambda xy: F.array_join(xy.cast("array<string>"), ",")),
            " ",
        )
        return format_template(
            "<{}><LinearRing><coordinates>{}</coordinates></LinearRing></{}>",
            tag,
            positions,
            tag,
        )

    def format_polygon(rings: Column) -> Column:
        return format_template(
            "<Polygon>{}</Polygon>",
            F.array_join(F.transform(rings, format_boundary), ""),
        )

    return format_template(
        "<MultiGeometry>{}</MultiGeometry>",
        F.array_join(F.transform(shape, format_polygon), ""),
    )
