"""Parse features from ESRI shapefiles."""

import struct
from collections.abc import Iterator
from itertools import chain, pairwise, repeat

from pyspark.sql import Column

from swathkit.functions.batched import batched_udf
from swathkit.sources.kml import FEATURES_TYPE

SHAPEFILE_EXTENSIONS = ("shp", "dbf", "prj", "cpg")

_FILE_CODE = 9994
# Shape type codes. The Z and M variants add 10 and 20 respectively, and start with the same fields.
_POINT, _LINE, _POLYGON, _MULTIPOINT = 1, 3, 5, 8


def _unpack_points(record: bytes, offset: int, count: int) -> list[list[float]]:
    return [
        list(struct.unpack_from("<2d", record, offset + 16 * i)) for i in range(count)
    ]


def _clockwise_area(ring: list) -> float:
    return sum((x2 - x1) * (y1 + y2) for (x1, y1), (x2, y2) in pairwise(ring))


def _ring_contains_point(ring: list, x: float, y: float) -> bool:
    crossing_edges = (
        edge for edge in pairwise(ring) if (edge[0][1] > y) != (edge[1][1] > y)
    )
    return (
        sum(
            x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
            for (x1, y1), (x2, y2) in crossing_edges
        )
        % 2
        == 1
    )


def _group_rings_into_polygons(rings: list) -> list:
    """Group rings into polygons, treating clockwise rings as shells.

    Any other ring becomes a hole in the smallest enclosing shell, or a shell itself if none encloses it.
    """
    polygons = [[ring] for ring in rings if _clockwise_area(ring) >= 0]
    for hole in (ring for ring in rings if _clockwise_area(ring) < 0):
        if enclosing := [
            polygon
            for polygon in polygons
            if any(_ring_contains_point(polygon[0], *xy) for xy in hole[:2])
        ]:
            min(enclosing, key=lambda polygon: abs(_clockwise_area(polygon[0]))).append(
                hole
            )
        else:
            polygons.append([hole])
    return polygons


def _parse_geometry(record: bytes) -> tuple[str | None, list | None]:
    shape_type = struct.unpack_from("<i", record)[0]
    base_type = shape_type % 10 if shape_type < 30 else None
    if base_type == _POINT:
        return "Point", [[_unpack_points(record, 4, 1)]]
    if base_type == _MULTIPOINT:
        return "MultiPoint", [
            [[xy]]
            for xy in _unpack_points(record, 40, *struct.unpack_from("<i", record, 36))
        ]
    if base_type not in (_LINE, _POLYGON):
        return None, None
    n_rings, n_points = struct.unpack_from("<2i", record, 36)
    points = _unpack_points(record, 44 + 4 * n_rings, n_points)
    rings = [
        points[start:end]
        for start, end in pairwise(
            [*struct.unpack_from(f"<{n_rings}i", record, 44), n_points]
        )
    ]
    parts = (
        _group_rings_into_polygons(rings)
        if base_type == _POLYGON
        else [[line] for line in rings]
    )
    return ("Multi" if len(parts) > 1 else "") + (
        "Polygon" if base_type == _POLYGON else "LineString"
    ), parts


def _read_dbf_names(dbf: bytes, encoding: str) -> Iterator[str | None]:
    """Yield the values of the ``name`` attribute, if it exists."""
    n_records, header_size, record_size = struct.unpack_from("<IHH", dbf, 4)
    if len(dbf) < header_size + n_records * record_size:
        raise ValueError("The attribute table is cut off.")
    offset = 1
    for field_name, width in (
        struct.unpack_from("<11s5xB", dbf, pos)
        for pos in range(32, header_size - 32, 32)
    ):
        if field_name.rstrip(b"\0").lower() == b"name":
            for start in range(
                header_size + offset, header_size + n_records * record_size, record_size
            ):
                yield dbf[start : start + width].decode(encoding, "replace").rstrip(
                    " \0"
                ) or None
            return
        offset += width


def _features(
    shp: bytes | None, dbf: bytes | None, cpg: str | None
) -> list[dict] | None:
    try:
        if struct.unpack_from(">i20xi", shp or b"") != (_FILE_CODE, len(shp) / 2):
            return None
        encoding = (
            "utf-8" if (cpg or "").strip().upper() in ("UTF-8", "UTF8") else "latin-1"
        )
        names, features, start = (
            chain(
                [] if dbf is None else list(_read_dbf_names(dbf, encoding)),
                repeat(None),
            ),
            [],
            100,
        )
        while start < len(shp):
            end = start + 8 + 2 * struct.unpack_from(">I", shp, start + 4)[0]
            geometry_type, shape = _parse_geometry(shp[start + 8 : end])
            features.append(
                {
                    "feature_name": next(names),
                    "geometry_type": geometry_type,
                    "shape": shape,
                }
            )
            start = end
        return features
    except (struct.error, ValueError):
        return None


def parse_shapefile_features(shp: Column, dbf: Column, cpg: Column) -> Column:
    """Parse the name, geometry type and shape of each record, in file order.

    Returns null if ``shp`` is missing, or if ``shp`` or ``dbf`` is truncated. Names are decoded as Latin-1 unless
    ``cpg`` specifies UTF-8.
    """
    return batched_udf(_features, FEATURES_TYPE)(shp, dbf, cpg)
