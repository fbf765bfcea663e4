"""Edge-case tests for column expressions."""

import ast
import csv
import io
import random
from datetime import date, datetime
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from swathkit.functions import colors, formats, geometry, names, values
from tests.support import plane
from tests.support.compare import to_tuples

NAN, INF = float("nan"), float("inf")


def evaluate(spark, expression, inputs, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in inputs], f"v {data_type}")
    return [value for (value,) in to_tuples(df.select(expression))]


@pytest.mark.parametrize(
    ("parser", "valid", "invalid"),
    [
        (
            values.orbit_number,
            {"7": 7, "071": 71, "0": 0},
            ["", " 7", "7\n", "1234", "-7", "7.0", "٧"],
        ),
        (
            values.exact_time,
            {"2020-02-29 23:59:59": datetime(2020, 2, 29, 23, 59, 59)},
            [
                "2019-02-29 00:00:00",
                "2020-01-01 24:00:00",
                "2020-01-01 00:00:60",
                "2020-01-01T00:00:00",
                "2020-01-01",
            ],
        ),
        (
            values.request_date,
            dict.fromkeys(["20180320", "2018-03-20", "2018/03/20"], date(2018, 3, 20)),
            ["2018-03/20", "2018-3-20", "20180230", "20180320 ", "00000101", "latest"],
        ),
        (
            values.compact_time,
            {"20200131T235959": datetime(2020, 1, 31, 23, 59, 59)},
            ["20200131t235959", "20201331T000000"],
        ),
    ],
)
def test_parsers_accept_valid_values_and_return_null_otherwise(
    spark, parser, valid, invalid
):
    assert evaluate(spark, parser("v"), [*valid, *invalid, None]) == [
        *valid.values(),
        *[None] * (len(invalid) + 1),
    ]


def test_granule_and_orbit_file_names_parse_to_same_date(spark):
    granule = "S1B_IW_SLC__1SDV_20171117T015310_20171117T015337_008315_00EB6C_40CA"
    orbit_file = (
        "S1B_OPER_AUX_POEORB_OPOD_20171207T111405_V20171116T225942_20171118T005942.EOF"
    )
    assert evaluate(spark, names.parse_granule_date("v"), [granule, "short"]) == [
        date(2017, 11, 17),
        None,
    ]
    assert evaluate(
        spark, names.orbit_acquisition_date("v"), [orbit_file, "index.txt"]
    ) == [date(2017, 11, 17), None]


def test_format_three_decimals_rounds_exact_binary_value(spark):
    numbers = [n / 2000 for n in range(-4001, 4001)] + [
        n / 2000 + 179 for n in range(2000)
    ]
    numbers += [-0.0, -1e-9, 1e-4, 1234.5]
    assert evaluate(
        spark, formats.format_three_decimals(F.col("v")), numbers, "double"
    ) == [f"{n:.3f}" for n in numbers]


def test_float_literal_matches_python_repr(spark):
    rng = random.Random(1)
    numbers = [round(rng.uniform(-180, 180), rng.randrange(9)) for _ in range(3000)]
    numbers += [
        0.0,
        -0.0,
        2.0,
        0.0005,
        -0.0001,
        1e-5,
        1.5e-7,
        1e7,
        12345678.5,
        1e15,
        1e16,
        2.5e120,
        INF,
        -INF,
        NAN,
    ]
    assert evaluate(
        spark, formats.float_literal(F.col("v")), [*numbers, None], "double"
    ) == [*map(repr, numbers), None]


def test_escaped_text_round_trips(spark):
    texts = ["plain", " padded ", 'a,"b"\nc', "<&>'", "back\\slash", "höhe\r"]
    literals = evaluate(spark, formats.string_literal(F.col("v")), texts[3:5])
    assert [ast.literal_eval(text) for text in literals] == texts[3:5]
    elements = evaluate(
        spark, formats.format_template("<a>{}</a>", formats.xml_escape("v")), texts
    )
    assert [ElementTree.fromstring(element).text for element in elements] == texts
    lines = evaluate(
        spark, formats.format_csv_row("v", F.lit(None).cast("string"), F.lit(3)), texts
    )
    assert [next(csv.reader(io.StringIO(line, newline=""))) for line in lines] == [
        [text, "", "3"] for text in texts
    ]


def test_only_complete_polygon_wkt_is_valid(spark):
    ring = "0 0, 1 0, 1 1, 0 0"
    long_ring = ", ".join(f"{n} {n % 7}" for n in range(50_000))
    valid = [
        f"POLYGON(({ring}))",
        f"MULTIPOLYGON ( ( ( {ring} ) ) , (({ring})) )",
        f"POLYGON(({long_ring}))",
    ]
    truncated = [valid[1][:length] for length in range(len(valid[1]))]
    invalid = [
        None,
        "POLYGON EMPTY",
        "POINT(0 0)",
        "POLYGON((0 0, 1 1))",
        valid[0] + ")",
        *truncated,
    ]
    assert evaluate(spark, geometry.is_polygon_wkt("v"), valid + invalid) == [
        True
    ] * 3 + [False] * len(invalid)


def test_wkt_metrics_ignore_whitespace_and_winding_order(spark):
    wkt = "MULTIPOLYGON ( ( (0 0,0 4, 4  4 ,4 0,0 0) , (1 1,2 1,2 2,1 2,1 1) ) ,((-1e1 5,-9 5,-9\t7.5,-10 5)))"
    shapes_df = spark.createDataFrame([(wkt,)], "v string").select(
        geometry.parse_wkt("v").alias("s")
    )
    metrics = shapes_df.select(
        geometry.area("s"), geometry.count_positions("s"), geometry.bounds("s")
    ).first()
    assert metrics == (16 - 1 + 1.25, 14, (0, 7.5, -10, 4))


def test_intersection_predicates_match_brute_force_on_integer_grid(spark):
    """Integer coordinates make vertices and edges touch exactly. Some boxes degenerate to points or lines."""
    notched_polygon = [
        [[1, 1], [9, 1], [9, 9], [6, 9], [5, 6], [4, 9], [1, 7], [1, 1]],
        [[2, 2], [8, 2], [8, 5], [2, 5], [2, 2]],
    ]
    bboxes = [
        (y, y + h, x, x + w)
        for x in range(-1, 11)
        for y in range(-1, 11)
        for w in (0, 1, 12)
        for h in (0, 1, 12)
    ]
    df = spark.createDataFrame(
        [(bbox,) for bbox in bboxes],
        "box struct<south: int, north: int, west: int, east: int>",
    )
    df = df.withColumns(
        {
            "shape": F.from_json(F.lit(str([notched_polygon])), geometry.SHAPE_TYPE),
            "other": geometry.bbox_to_polygon("box"),
        }
    )
    df = df.select(
        "box",
        geometry.prepare_polygons("shape").alias("parts"),
        geometry.split_into_sections("other", 3).alias("other"),
    )
    actual = to_tuples(
        df.select(
            geometry.intersects_bbox("parts", "box"),
            geometry.meets_shape("parts", "other", "true"),
        )
    )
    assert actual == [
        (plane.shapes_intersect([notched_polygon], plane.box_shape(*bbox)),) * 2
        for bbox in bboxes
    ]


@pytest.mark.parametrize(
    ("scale", "shades"),
    [
        (colors.COHERENCE_SCALE, {-3.0: 0, 1e-5: 0, 0.5: 127, 1.0: 255, 1e30: 255}),
        (
            colors.AMPLITUDE_SCALE,
            {
                -1.0: None,
                0.0: None,
                0.5: 0,
                1588.2857142857142: 163,
                1e5: 255,
                1e30: 255,
            },
        ),
        (colors.PHASE_SCALE, {0.0: 0, 3.14: 128, -50.0: 9, 50.0: 246, -1e-30: 255}),
    ],
)
def test_color_scales_clamp_wrap_and_handle_nodata(spark, scale, shades):
    actual = evaluate(
        spark, scale.shade(F.col("v")), [*shades, None, NAN, INF, -INF], "double"
    )
    assert actual == [*shades.values(), None, None, None, None]
