"""Tests for coordinate reference systems and shapefile parsing.

The coordinates come from the worked examples in Snyder's "Map Projections: A Working Manual" and EPSG Guidance Note 7-2.
"""

import json
import struct

import pytest
from pyspark.sql import functions as F

from swathkit.functions import projections
from swathkit.plans.readers import read_roi_any_projection
from tests.support.rows import (
    SQUARE,
    make_feature_collection,
    feature,
    read_rows,
    make_rectangle,
    to_wkt,
)

# Ellipsoids, as semi-major axis and inverse flattening.
WGS84 = "6378137,298.257223563"
CLARKE = "6378206.4,294.9786982"
AIRY = "6377563.396,299.32496"
KRASSOWSKY = "6378245,298.3"


def make_prj(
    projection: str, spheroid: str = WGS84, unit: float = 1.0, **parameters: float
) -> str:
    geogcs_wkt = f'GEOGCS["g",DATUM["d",SPHEROID["s",{spheroid}]],PRIMEM["Greenwich",0],UNIT["Degree",0.0174532925199433]]'
    parameters_wkt = "".join(
        f'PARAMETER["{name}",{value}],' for name, value in parameters.items()
    )
    return (
        f'PROJCS["p",{geogcs_wkt},PROJECTION["{projection}"],{parameters_wkt}UNIT["u",{unit}]]'
        if projection
        else geogcs_wkt
    )


def make_utm_10_prj() -> str:
    return make_prj(
        "Transverse_Mercator",
        False_Easting=500000,
        Central_Meridian=-123,
        Scale_Factor=0.9996,
    )


EXAMPLES = [
    (make_prj(""), (-120.5, 46.5), (-120.5, 46.5)),
    (
        make_prj("Mercator", CLARKE, central_meridian=-180),
        (11688673.7, 4139145.6),
        (-75, 35),
    ),
    (
        make_prj(
            "Mercator_2SP", KRASSOWSKY, standard_parallel_1=42, central_meridian=51
        ),
        (165704.29, 5171848.07),
        (53, 53),
    ),
    (
        make_prj(
            "Transverse_Mercator", CLARKE, central_meridian=-75, scale_factor=0.9996
        ),
        (127106.5, 4484124.4),
        (-73.5, 40.5),
    ),
    (
        make_prj(
            "Transverse_Mercator",
            AIRY,
            latitude_of_origin=49,
            central_meridian=-2,
            scale_factor=0.9996012717,
        ),
        (177274.99, 169740.50),
        (0.5, 50.5),
    ),
    (
        make_prj(
            "Lambert_Conformal_Conic",
            CLARKE,
            standard_parallel_1=33,
            standard_parallel_2=45,
            latitude_of_origin=23,
        ),
        (1894410.9, 1564649.5),
        (21, 35),
    ),
    (
        make_prj(
            "Lambert_Conformal_Conic",
            CLARKE,
            standard_parallel_1=-33,
            standard_parallel_2=-45,
            latitude_of_origin=-23,
        ),
        (1894410.9, -1564649.5),
        (21, -35),
    ),
    (
        make_prj(
            "Transverse_Mercator",
            CLARKE,
            0.3048,
            central_meridian=-75,
            scale_factor=0.9996,
            false_easting=100,
        ),
        (127106.5 / 0.3048 + 100, 4484124.4 / 0.3048),
        (-73.5, 40.5),
    ),
    (
        make_prj("Polar_Stereographic", latitude_of_origin=90, scale_factor=0.994),
        (1320416.75, -1367331.57),
        (44, 73),
    ),
    (
        make_prj(
            "Stereographic_South_Pole", standard_parallel_1=-71, central_meridian=70
        ),
        (1255380.79, 1053389.56),
        (120, -75),
    ),
    (
        make_prj("Mercator_Auxiliary_Sphere"),
        (-11169055.58, 2800000.00),
        (-100 - 1 / 3, 24 + 22 / 60 + 54.433 / 3600),
    ),
    (
        make_prj(
            "Albers",
            CLARKE,
            standard_parallel_1=29.5,
            standard_parallel_2=45.5,
            latitude_of_center=23,
            longitude_of_center=-96,
        ),
        (1885472.7, 1535925.0),
        (-75, 35),
    ),
    (
        make_prj(
            "Albers",
            CLARKE,
            standard_parallel_1=-29.5,
            standard_parallel_2=-45.5,
            latitude_of_origin=-23,
        ),
        (1885472.7, -1535925.0),
        (21, -35),
    ),
    (
        make_prj(
            "Lambert_Azimuthal_Equal_Area",
            CLARKE,
            latitude_of_center=40,
            longitude_of_center=-100,
        ),
        (-965932.1, -1056814.9),
        (-110, 30),
    ),
    (3035, (3962799.45, 2999718.85), (5, 50)),
    (27700, (577274.99, 69740.50), (0.5, 50.5)),
    (2154, (700000.0, 6600000.0), (3, 46.5)),
    (5070, (0.0, 0.0), (-96, 23)),
    (3857, (-11169055.58, 2800000.00), (-100 - 1 / 3, 24 + 22 / 60 + 54.433 / 3600)),
    (3031, (1255380.79, 1053389.56), (50, -75)),
    (3413, (0.0, -2187927.65), (-45, 70)),
    (32610, (500000.0, 4982950.40), (-123, 45)),
    (32760, (500000.0, 10_000_000 - 4982950.40), (177, -45)),
]


def test_published_examples_convert_to_degrees(spark):
    rows = [(str(crs), [[[[*xy, 5.0]]]]) for crs, xy, _ in EXAMPLES]
    crs_col = F.coalesce(
        projections.crs_from_epsg("try_cast(text AS int)"),
        projections.crs_from_prj("text"),
    )
    df = spark.createDataFrame(rows, ["text", "shape"]).withColumn("system", crs_col)
    for (shape,), (_, _, expected) in zip(
        df.select(projections.to_degrees("shape", "system")).collect(), EXAMPLES
    ):
        assert shape[0][0][0] == pytest.approx(expected, abs=2e-6)


def make_shp(*records: tuple[int, list]) -> bytes:
    body = b""
    for record_no, (shape_type, rings) in enumerate(records, start=1):
        coords = [coord for ring in rings for xy in ring for coord in xy]
        part_offsets = [sum(map(len, rings[:n])) for n in range(len(rings))]
        parts_header = struct.pack(
            f"<32x{2 + len(rings)}i", len(rings), len(coords) // 2, *part_offsets
        )
        point_bytes = struct.pack(f"<{len(coords)}d", *coords)
        content = (
            struct.pack("<i", shape_type)
            + (parts_header if shape_type > 1 else b"")
            + point_bytes
        )
        body += struct.pack(">2i", record_no, len(content) // 2) + content
    return struct.pack(">i20xi72x", 9994, 50 + len(body) // 2) + body


def make_dbf(*names: str) -> bytes:
    fields = struct.pack("<11sc4xB15x", b"ID", b"N", 4) + struct.pack(
        "<11sc4xB15x", b"Name", b"C", 12
    )
    records = b"".join(b"    1" + name.encode().ljust(12) for name in names)
    return (
        struct.pack("<B3xIHH20x", 3, len(names), 33 + len(fields), 17)
        + fields
        + b"\r"
        + records
    )


def test_shapefiles_and_wkt_are_read_from_a_folder(spark, tmp_path, out):
    shell = make_rectangle(5e5, 0, 6e5, 4982950.4)
    hole = make_rectangle(5.1e5, 9, 5.2e5, 99)
    island = make_rectangle(7e5, 9, 8e5, 99)
    valid_shp = make_shp(
        (15, [hole, shell[::-1], island[::-1]]),
        (3, [[[5e5, 0], [5e5, 10]]]),
        (1, [[[5e5, 0]]]),
        (0, []),
    )
    folder = tmp_path / "regions"
    folder.mkdir()
    contents = {
        "site.shp": valid_shp,
        "site.dbf": make_dbf("Höhe", "", "mast", "void"),
        "site.prj": make_utm_10_prj().encode(),
        "site.cpg": b"UTF-8\n",
        "cut.shp": valid_shp[:-8],
        "oblique.shp": valid_shp,
        "oblique.prj": make_prj("Oblique_Mercator").encode(),
        "box.wkt": to_wkt(SQUARE).encode(),
    }
    for name, content in contents.items():
        (folder / name).write_bytes(content)

    assert read_roi_any_projection(spark, "", out, files=folder).count() == 5
    actual = (
        spark.read.parquet(f"{out}/features")
        .orderBy("file_name", "feature_no")
        .collect()
    )
    assert [
        (
            row.file_name,
            row.feature_name,
            row.geometry_type,
            row.n_positions,
            row.n_holes,
        )
        for row in actual
    ] == [
        ("box.wkt", None, "Polygon", 5, 0),
        ("site.shp", "Höhe", "MultiPolygon", 15, 1),
        ("site.shp", None, "LineString", 2, 0),
        ("site.shp", "mast", "Point", 1, 0),
        ("site.shp", "void", None, 0, 0),
    ]
    assert (actual[1].west, actual[1].south, actual[1].north) == pytest.approx(
        (-123, 0, 45), abs=1e-6
    )
    assert sorted(row["reject_reason"] for row in read_rows(out, "quarantine")) == [
        "unknown_system",
        "unreadable",
    ]
    assert (
        read_roi_any_projection(spark, "", out, files=folder / "site.shp")
        .filter("west < -122")
        .count()
        == 3
    )


def test_vector_files_are_parsed_or_quarantined_with_reject_reason(spark, tables, out):
    point = {"type": "Point", "coordinates": [1, 2, 99]}
    multiline = {"type": "MultiLineString", "coordinates": [SQUARE[:2]] * 2}
    nested_collection = {
        "type": "GeometryCollection",
        "geometries": [
            point,
            {"type": "GeometryCollection", "geometries": [multiline]},
        ],
    }
    origin = {"type": "Point", "coordinates": [400000, -100000]}
    kml_geometries = "<Point><coordinates>1,2</coordinates></Point><LineString><coordinates>0,0 5,0</coordinates></LineString>"
    point_shapefile = {"file_format": "shp", "shp": make_shp((1, [[[5e5, 0]]]))}

    def to_geojson_with_crs(geometry: dict, crs: str) -> str:
        return json.dumps(
            geometry | {"crs": {"type": "name", "properties": {"name": crs}}}
        )

    cases = [
        (
            {
                "body": json.dumps(
                    feature({"name": "two"}, [[1, 2], [3, 4]], "MultiPoint")
                )
            },
            ("two", "MultiPoint", 2, 3, False),
        ),
        (
            {"body": to_geojson_with_crs(multiline, "urn:ogc:def:crs:OGC:1.3:CRS84")},
            (None, "MultiLineString", 4, 1, False),
        ),
        (
            {"body": make_feature_collection({"geometry": nested_collection})},
            (None, "GeometryCollection", 5, 1, False),
        ),
        (
            {"body": to_geojson_with_crs(origin, "urn:ogc:def:crs:EPSG::27700")},
            (None, "Point", 1, -2, True),
        ),
        (
            {"body": to_geojson_with_crs(point, "EPSG:27700"), "epsg": 4326},
            (None, "Point", 1, 1, False),
        ),
        (
            {
                "file_format": "kml",
                "body": f"<kml><Placemark><MultiGeometry>{kml_geometries}</MultiGeometry></Placemark></kml>",
            },
            (None, "GeometryCollection", 3, 5, False),
        ),
        (
            point_shapefile
            | {"epsg": 4326, "prj": make_utm_10_prj(), "dbf": make_dbf("é")},
            ("Ã©", "Point", 1, -123, False),
        ),
        ({"body": to_geojson_with_crs(point, "local")}, "unknown_system"),
        (point_shapefile, "unknown_system"),
        (
            point_shapefile | {"epsg": 32610, "prj": make_utm_10_prj()[:-1]},
            "unknown_system",
        ),
        (point_shapefile | {"epsg": 32610, "dbf": make_dbf("cut")[:-1]}, "unreadable"),
        ({"body": json.dumps(point) + "}"}, "unreadable"),
    ]
    files = [
        {"vector_id": n, "file_name": "region", "file_format": "geojson"} | file
        for n, (file, _) in enumerate(cases)
    ]
    read_roi_any_projection(spark, tables(vector_files=files), out)
    actual = {
        row.file_id: (
            row.feature_name,
            row.geometry_type,
            row.n_positions,
            round(row.east, 6),
            row.datum_unshifted,
        )
        for row in spark.read.parquet(f"{out}/features").collect()
    }
    actual |= {
        row["file_id"]: row["reject_reason"] for row in read_rows(out, "quarantine")
    }
    assert actual == {n: expected for n, (_, expected) in enumerate(cases)}
