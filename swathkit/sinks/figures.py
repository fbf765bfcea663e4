"""Render an inventory's footprint map and acquisition timeline as SVG, using column expressions and one row per mark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathkit.functions.formats import format_template, xml_escape
from swathkit.functions.names import ASCENDING, PLATFORMS
from swathkit.operators.lookup import Lookup
from swathkit.sinks.documents import Documents, numeric_position
from swathkit.sinks.entries import DocumentLayout
from swathkit.sinks.maps import TRAILING_SORT_KEY

# Offset of the plot area from the top-left corner of both figures, in pixels.
_MARGIN = 70
_MAP_SIZE = 700
_TIMELINE_WIDTH, _TIMELINE_HEIGHT = 900, 450


def _build_svg_layout(
    width: int, height: int, title: str, legend: str
) -> DocumentLayout:
    header = f"""<svg xmlns="http://www.w3.org/2000/svg" font-family="sans-serif" font-size="12"
 viewBox="{-_MARGIN} {-_MARGIN} {width + 2 * _MARGIN} {height + 2 * _MARGIN}">
<rect width="{width}" height="{height}" fill="white" stroke="black"/>
<text y="-35" font-size="20">{title}</text>
<text y="-12">{legend}</text>
"""
    return DocumentLayout(header, "\n", "\n</svg>\n")


_MAP_LAYOUT = _build_svg_layout(
    _MAP_SIZE,
    _MAP_SIZE,
    "Footprints by orbit",
    "dashed: ascending; solid: descending; magenta: the region",
)
_TIMELINE_LAYOUT = _build_svg_layout(
    _TIMELINE_WIDTH,
    _TIMELINE_HEIGHT,
    "Acquisitions by orbit",
    "circle: S1A; diamond: others; hollow: ascending",
)


def _palette_color() -> Column:
    """Map ``palette_pos`` to a hex colour on a blue-to-red rainbow colormap."""
    channels = (
        F.expr(f"int(255 * least(greatest(1.5 - abs(4 * palette_pos - {peak}), 0), 1))")
        for peak in (3, 2, 1)
    )
    return F.format_string("#%02x%02x%02x", *channels)


def _build_svg_elements(
    df: DataFrame, layout: DocumentLayout, file_name: str, z_order: int, element: Column
) -> Documents:
    """Build one SVG element per row. Elements with a higher ``z_order`` are drawn on top."""
    return Documents(
        df,
        layout,
        format_template(f"{{}}/{file_name}", "inventory_id"),
        format_template(f"{z_order}{{}}", element),
        element,
    )


def build_map_figures(
    extents_df: DataFrame,
    layers_df: DataFrame,
    pieces_df: DataFrame,
    regions_df: DataFrame,
) -> list[Documents]:
    """Build each inventory's ``map.svg``: gridlines, layer outlines from ``pieces_df``, and each region's ``shape``."""
    viewports_df = extents_df.selectExpr(
        "inventory_id",
        "west AS left_deg",
        "north AS top_deg",
        "greatest(east - west, north - south) AS span_deg",
    )

    def to_x(longitude: Column) -> Column:
        return F.round(
            (longitude - F.col("left_deg")) / F.col("span_deg") * _MAP_SIZE, 1
        )

    def to_y(latitude: Column) -> Column:
        return F.round((F.col("top_deg") - latitude) / F.col("span_deg") * _MAP_SIZE, 1)

    def format_points(coords: Column | str) -> Column:
        return F.array_join(
            F.transform(
                coords, lambda xy: format_template("{},{}", to_x(xy[0]), to_y(xy[1]))
            ),
            " ",
        )

    def build_gridlines(start_deg: str) -> DataFrame:
        step = "ceil(span_deg / 8)"
        degrees = f"sequence(ceil(({start_deg}) / {step}) * {step}, floor({start_deg} + span_deg), {step})"
        return viewports_df.withColumn("degree", F.explode(F.expr(degrees)))

    degree = F.col("degree")
    rings = F.transform(
        F.flatten("shape"), lambda ring: format_template("M{}", format_points(ring))
    )
    meridian = f'<path d="M{{}},0v{_MAP_SIZE}" stroke="#ddd"/><text x="{{}}" y="{_MAP_SIZE + 18}">{{}}°</text>'
    parallel = f'<path d="M0,{{}}h{_MAP_SIZE}" stroke="#ddd"/><text x="-40" y="{{}}">{{}}°</text>'
    style_and_label = format_template(
        '" fill="none" stroke="{}" stroke-width="2" stroke-dasharray="{}"/>'
        '<text x="{}" y="{}" fill="{}" font-size="18" font-weight="bold">{}</text>',
        *(
            _palette_color(),
            F.when(F.col("line_style") == "--", "8 4").otherwise("none"),
        ),
        *(
            to_x(F.col("label_x")),
            to_y(F.col("label_y")),
            _palette_color(),
            "relative_orbit",
        ),
    )
    region = format_template(
        '<path d="{}" fill="none" stroke="magenta" stroke-width="2"/>',
        F.array_join(rings, ""),
    )
    outlines_df = layers_df.join(viewports_df, "inventory_id")
    segments_df = Lookup.of(viewports_df, ["inventory_id"]).join_to(
        pieces_df, "position"
    )

    def build_outline_part(df: DataFrame, position: Column, text: Column) -> Documents:
        sort_key = format_template(
            "2{}{}", numeric_position(F.col("relative_orbit")), position
        )
        return _build_svg_elements(df, _MAP_LAYOUT, "map.svg", 2, text)._replace(
            position=sort_key
        )

    path_data = F.concat_ws(
        "", F.when(F.isnotnull("begins"), "M"), format_points("positions")
    )
    return [
        _build_svg_elements(
            build_gridlines("left_deg"),
            _MAP_LAYOUT,
            "map.svg",
            0,
            format_template(meridian, to_x(degree), to_x(degree), degree),
        ),
        _build_svg_elements(
            build_gridlines("top_deg - span_deg"),
            _MAP_LAYOUT,
            "map.svg",
            1,
            format_template(parallel, to_y(degree), to_y(degree), degree),
        ),
        build_outline_part(outlines_df, F.lit(""), F.lit('<path d="')),
        build_outline_part(segments_df, F.col("position"), path_data),
        # An orbit with empty footprints has no label position, so just close the path element.
        build_outline_part(
            outlines_df,
            F.lit(TRAILING_SORT_KEY),
            F.coalesce(style_and_label, F.lit('"/>')),
        ),
        _build_svg_elements(
            regions_df.join(viewports_df, "inventory_id"),
            _MAP_LAYOUT,
            "map.svg",
            3,
            region,
        ),
    ]


def build_timeline_figures(
    points_df: DataFrame, orbits_df: DataFrame
) -> list[Documents]:
    """Build each inventory's ``timeline.svg``, plotting ``points_df`` in one lane per orbit summary in ``orbits_df``."""
    viewports_df = orbits_df.groupBy("inventory_id").agg(
        F.trunc(F.min("start_date"), "YEAR").alias("first_day"),
        F.add_months(F.trunc(F.max("stop_date"), "YEAR"), 12).alias("last_day"),
        F.count("*").alias("n_lanes"),
    )

    def to_x(date_col: str) -> Column:
        return F.round(
            F.date_diff(date_col, "first_day")
            / F.date_diff("last_day", "first_day")
            * _TIMELINE_WIDTH,
            1,
        )

    lane_y = F.round(
        (1 - (F.col("orbit_code") + 0.5) / F.col("n_lanes")) * _TIMELINE_HEIGHT, 1
    )
    years_df = viewports_df.withColumn(
        "year", F.explode(F.expr("sequence(first_day, last_day, INTERVAL 1 YEAR)"))
    )
    year_gridline = f'<path d="M{{}},0v{_TIMELINE_HEIGHT}" stroke="#ddd"/><text x="{{}}" y="{_TIMELINE_HEIGHT + 18}">{{}}</text>'
    caption = format_template(
        '<text x="-35" y="{}" font-weight="bold">{}</text>'
        '<text x="8" y="{}" dy="-12" fill="#555">{} to {}: {} dates, {} frames, {} {} UTC</text>',
        *(
            lane_y,
            "relative_orbit",
            lane_y,
            "start_date",
            "stop_date",
            "n_dates",
            "n_frames",
        ),
        *(F.coalesce(xml_escape("direction"), F.lit("")), "utc"),
    )
    circle = "m-4,0a4,4 0 1 0 8,0a4,4 0 1 0 -8,0"
    diamond = "m-4,0l4,-6 4,6 -4,6z"
    marker = format_template(
        '<path d="M{},{}{}" stroke="{}" fill="{}"/>',
        *(
            to_x("acq_date"),
            lane_y,
            F.when(F.col("platform") == PLATFORMS["SA"], circle).otherwise(diamond),
        ),
        *(
            _palette_color(),
            F.when(F.col("flight_direction") == ASCENDING, "none").otherwise(
                _palette_color()
            ),
        ),
    )
    layers = (
        (
            years_df,
            format_template(year_gridline, to_x("year"), to_x("year"), F.year("year")),
        ),
        (orbits_df.join(viewports_df, "inventory_id"), caption),
        (points_df.join(viewports_df, "inventory_id"), marker),
    )
    return [
        _build_svg_elements(df, _TIMELINE_LAYOUT, "timeline.svg", z_order, element)
        for z_order, (df, element) in enumerate(layers)
    ]
