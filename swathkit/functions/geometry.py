"""Planar geometry on longitude and latitude, as native Spark expressions.

A *shape* is nested like the coordinates of a GeoJSON MultiPolygon: parts, rings, positions, ``[x, y]``. The first
ring of a part is its shell and the others are holes; a point or a line is one part with one open ring. A *bbox*
(bounding box) is a struct of ``south``, ``north``, ``west`` and ``east``. Both include their boundaries.

Arguments are column names or other SQL expressions. The ``*_sql`` functions return SQL strings, so that they can be
nested inside each other's lambdas; all others return columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SHAPE_TYPE = "array<array<array<array<double>>>>"
BBOX_FIELDS = ("south", "north", "west", "east")

# Possessive quantifiers keep the regex matcher iterative, which avoids a stack overflow on long rings.
_NUMBER_PATTERN = r"[-+]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][-+]?+[0-9]++)?+"
_POSITION_PATTERN = rf"\s*+{_NUMBER_PATTERN}(?:\s++{_NUMBER_PATTERN}){{1,3}}+\s*+"
_RING_PATTERN = rf"\s*+\({_POSITION_PATTERN}(?:,{_POSITION_PATTERN}){{3,}}+\)\s*+"
_POLYGON_PATTERN = rf"\s*+\({_RING_PATTERN}(?:,{_RING_PATTERN})*+\)\s*+"
_POLYGON_WKT_PATTERN = rf"(?i)\A\s*+(?:POLYGON\s*+Z?M?{_POLYGON_PATTERN}|MULTIPOLYGON\s*+Z?M?\s*+\({_POLYGON_PATTERN}(?:,{_POLYGON_PATTERN})*+\)\s*+)\z"


def is_polygon_wkt(wkt: Column | str) -> Column:
    """Check whether the text is the complete WKT of a non-empty polygon or multipolygon. Never returns null."""
    return F.coalesce(F.rlike(wkt, F.lit(_POLYGON_WKT_PATTERN)), F.lit(False))


def wkt_geometry_type(wkt: str) -> Column:
    """Return ``Polygon`` or ``MultiPolygon`` for WKT validated by :func:`is_polygon_wkt`."""
    return F.when(F.col(wkt).rlike(r"(?i)\A\s*MULTI"), "MultiPolygon").otherwise(
        "Polygon"
    )


def parse_wkt(wkt: str) -> Column:
    """Parse well-formed WKT into a shape."""
    return F.expr(
        rf"""
        transform(split({wkt}, r'(?<=\))\s*\)\s*,'), part ->
            transform(regexp_extract_all(part, r'\(([^()]+)\)'), ring ->
                transform(split(ring, ','), xy -> try_cast(regexp_extract_all(xy, r'\S+', 0) AS array<double>))))"""
    )


def bbox_from_columns() -> Column:
    """Build a bbox from the row's ``south``, ``north``, ``west`` and ``east`` columns."""
    return F.struct(*BBOX_FIELDS)


def has_valid_bounds() -> Column:
    """Check whether the row's four bounds are finite and correctly ordered. Never returns null."""
    all_finite = " AND ".join(f"abs({side}) < double('inf')" for side in BBOX_FIELDS)
    return F.expr(f"coalesce({all_finite} AND south <= north AND west <= east, false)")


def pad_bounds(bbox: str, margin: Column | float) -> Column:
    """Expand a bbox by ``margin`` on every side, without clipping or wrapping the coordinates."""
    south, north, west, east = (F.col(f"{bbox}.{side}") for side in BBOX_FIELDS)
    padded = (south - margin, north + margin, west - margin, east + margin)
    return F.struct(*(value.alias(side) for side, value in zip(BBOX_FIELDS, padded)))


def union_bbox(bbox: str) -> Column:
    """Aggregate bboxes into the smallest bbox that contains them all."""
    return F.struct(
        *(
            agg(f"{bbox}.{side}").alias(side)
            for side, agg in zip(BBOX_FIELDS, (F.min, F.max, F.min, F.max))
        )
    )


def bbox_to_polygon(bbox: str) -> Column:
    """Convert a bbox to a polygon wound anticlockwise from its south-east corner."""
    corners = [
        ("east", "south"),
        ("east", "north"),
        ("west", "north"),
        ("west", "south"),
        ("east", "south"),
    ]
    return F.array(
        F.array(F.array(*(F.array(f"{bbox}.{x}", f"{bbox}.{y}") for x, y in corners)))
    )


def count_positions(shape: str) -> Column:
    """Count all positions in a shape, including the closing position of each ring."""
    return F.expr(f"size(flatten(flatten({shape})))")


def bounds_sql(positions: str) -> str:
    """Return SQL for the bbox of an array of positions."""
    return f"""aggregate({positions},
        named_struct('south', double('inf'), 'north', double('-inf'), 'west', double('inf'), 'east', double('-inf')),
        (seen, xy) -> named_struct('south', least(seen.south, xy[1]), 'north', greatest(seen.north, xy[1]),
                                   'west', least(seen.west, xy[0]), 'east', greatest(seen.east, xy[0])))"""


def bounds(shape: str) -> Column:
    """Compute the bbox of a shape."""
    return F.expr(bounds_sql(f"flatten(flatten({shape}))"))


def ring_edges_sql(ring: str) -> str:
    """Return SQL for the edges between consecutive positions, as structs of ``x1``, ``y1``, ``x2`` and ``y2``."""
    return f"""transform(slice({ring}, 2, size({ring})), (xy, i) ->
        named_struct('x1', {ring}[i][0], 'y1', {ring}[i][1], 'x2', xy[0], 'y2', xy[1]))"""


def edges_sql(rings: str) -> str:
    """Return SQL for the edges of all rings as one flat array."""
    return f"flatten(transform({rings}, ring -> {ring_edges_sql('ring')}))"


def prepare_polygons(shape: str) -> Column:
    """Precompute each polygon's ``box`` and ``edges``, the input format of the intersection tests."""
    bbox = bounds_sql("rings[0]")
    edges = edges_sql("rings")
    return F.expr(
        f"transform({shape}, rings -> named_struct('box', {bbox}, 'edges', {edges}))"
    )


def area(shape: str) -> Column:
    """Compute the area in square degrees, excluding holes, regardless of winding order."""
    # Measure y relative to the ring's first position to preserve precision for small rings far from the equator.
    twice_area = f"aggregate({ring_edges_sql('ring')}, 0D, (s, e) -> s + (e.x2 - e.x1) * (e.y1 + e.y2 - 2 * ring[0][1]))"
    signed_areas = (
        f"transform(rings, (ring, n) -> if(n = 0, 0.5D, -0.5D) * abs({twice_area}))"
    )
    return F.expr(
        f"aggregate(flatten(transform({shape}, rings -> {signed_areas})), 0D, (total, one) -> total + one)"
    )


def perimeter(shape: str) -> Column:
    """Compute the total length of all rings, in degrees."""
    return F.expr(
        f"aggregate({edges_sql(f'flatten({shape})')}, 0D, (s, e) -> s + hypot(e.x2 - e.x1, e.y2 - e.y1))"
    )


def bboxes_intersect_sql(a: str, b: str) -> str:
    """Return SQL that checks whether two bboxes overlap or touch."""
    return f"({a}.west <= {b}.east AND {b}.west <= {a}.east AND {a}.south <= {b}.north AND {b}.south <= {a}.north)"


def _ray_crossings_sql(edges: str, x: str, y: str) -> str:
    """Return SQL that counts the edges crossed by a ray cast east from the point. An odd count means it is inside."""
    return f"""size(filter({edges}, c -> (c.y1 > {y}) != (c.y2 > {y})
        AND ((c.x2 - c.x1) * ({y} - c.y1) > (c.y2 - c.y1) * ({x} - c.x1)) = (c.y2 > c.y1)))"""


def _edge_bounds_overlap_sql(edge: str, bbox: str) -> str:
    return f"""(least({edge}.x1, {edge}.x2) <= {bbox}.east AND greatest({edge}.x1, {edge}.x2) >= {bbox}.west
        AND least({edge}.y1, {edge}.y2) <= {bbox}.north AND greatest({edge}.y1, {edge}.y2) >= {bbox}.south)"""


def bbox_has_corner_left_of_line_sql(
    x1: str, y1: str, x2: str, y2: str, bbox: str
) -> str:
    """Return SQL that checks whether any bbox corner is on or left of the line from ``(x1, y1)`` to ``(x2, y2)``.

    The test avoids division, so it is exact for a bbox that only touches one of the endpoints.
    """
    y_terms = ", ".join(
        f"({x2} - {x1}) * ({bbox}.{side} - {y1})" for side in ("south", "north")
    )
    x_terms = ", ".join(
        f"({y2} - {y1}) * ({bbox}.{side} - {x1})" for side in ("west", "east")
    )
    return f"greatest({y_terms}) >= least({x_terms})"


def _contains_corner_sql(polygon: str, bbox: str) -> str:
    return f"{_ray_crossings_sql(f'{polygon}.edges', f'{bbox}.west', f'{bbox}.south')} % 2 = 1"


def _edge_intersects_bbox_sql(polygon: str, bbox: str) -> str:
    return f"""exists({polygon}.edges, e -> {_edge_bounds_overlap_sql("e", bbox)}
        AND {bbox_has_corner_left_of_line_sql("e.x1", "e.y1", "e.x2", "e.y2", bbox)}
        AND {bbox_has_corner_left_of_line_sql("e.x2", "e.y2", "e.x1", "e.y1", bbox)})"""


def intersects_bbox(polygons: str, bbox: str) -> Column:
    """Check whether any prepared polygon contains a corner of the bbox or has an edge that intersects the bbox."""
    intersects = (
        f"{_contains_corner_sql('p', bbox)} OR {_edge_intersects_bbox_sql('p', bbox)}"
    )
    return F.expr(
        f"exists({polygons}, p -> {bboxes_intersect_sql('p.box', bbox)} AND ({intersects}))"
    )


def split_into_sections(shape: str, edges_per_section: int = 32) -> Column:
    """Split each part's edges into sections with bboxes, so intersection tests can prune most of a long boundary."""
    # Repeat the last position so that a point gets a zero-length edge.
    slices = f"""transform(sequence(1, size(line), {edges_per_section}), start ->
        if(start < size(line), slice(line, start, {edges_per_section + 1}), array_repeat(line[start - 1], 2)))"""
    section = (
        f"named_struct('box', {bounds_sql('run')}, 'edges', {ring_edges_sql('run')})"
    )
    sections = (
        f"transform(flatten(transform(lines, line -> {slices})), run -> {section})"
    )
    return F.expr(f"transform({shape}, lines -> {sections})")


def _segments_intersect_sql(a: str, b: str) -> str:
    def straddles_sql(line: str, segment: str) -> str:
        orientations = (
            f"sign(({line}.x2 - {line}.x1) * ({segment}.y{endpoint} - {line}.y1)"
            f" - ({line}.y2 - {line}.y1) * ({segment}.x{endpoint} - {line}.x1))"
            for endpoint in (1, 2)
        )
        return " * ".join(orientations) + " <= 0"

    ranges_overlap = " AND ".join(
        f"least({p}.{axis}1, {p}.{axis}2) <= greatest({q}.{axis}1, {q}.{axis}2)"
        for axis in "xy"
        for p, q in ((a, b), (b, a))
    )
    return f"({ranges_overlap} AND {straddles_sql(a, b)} AND {straddles_sql(b, a)})"


def meets_shape(polygons: str, sectioned_shape: str, has_interior: str) -> Column:
    """Check whether prepared polygons intersect a point, line or polygon from :func:`split_into_sections`.

    They intersect if the other shape's first vertex is inside a polygon, if the boundaries intersect, or if
    ``has_interior`` is true and a polygon's first vertex is inside the other shape.
    """
    ray_crossings = _ray_crossings_sql(
        "part.edges", "other[0].edges[0].x1", "other[0].edges[0].y1"
    )
    x, y = "part.edges[0].x1", "part.edges[0].y1"
    return F.expr(f"""exists({polygons}, part -> exists({sectioned_shape}, other ->
        {ray_crossings} % 2 = 1
        OR exists(other, section -> {bboxes_intersect_sql("section.box", "part.box")}
            AND exists(section.edges, a -> {_edge_bounds_overlap_sql("a", "part.box")}
                AND exists(part.edges, b -> {_segments_intersect_sql("a", "b")})))
        OR {has_interior} AND aggregate(other, 0, (n, section) -> n + if(
            section.box.south <= {y} AND {y} <= section.box.north, {_ray_crossings_sql("section.edges", x, y)}, 0)
        ) % 2 = 1))""")
