"""Inventories that are read in splits give the rows of those read whole. The broken files are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F
from swathkit.plans import readers
from swathkit.sources.files import read_file_chunks
from swathkit.sources.inventories import FEATURE_LIST_FORMAT, load_inventories
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.rows import (
    feature,
    make_granule_name,
    make_record,
    make_rectangle,
    make_roi,
    make_scene,
)

SEPARATOR = FEATURE_LIST_FORMAT.cut
FEATURES = [
    feature(make_record(n, relativeOrbit=n % 7 * 9), [make_rectangle(n, 0, n + 1, 1)])
    for n in range(120)
]
EDGE_CASE_FEATURES = [
    *(5, None, "Feature", {"properties": [], "geometry": "none", "type": "Feature"}),
    {key: value for key, value in FEATURES[0].items() if key != "type"},
    feature(make_record("no-time", relativeOrbit=1, sceneDate=None)),
    feature(
        make_record(
            "words", kind="Feature", fileName='"Feature"},{"type":"Feature', Feature=1
        )
    ),
    feature(make_record("nested", parts=FEATURES[:5])),
    {"id": "Feature"} | feature(make_record("twice")),
]


def make_document(features: list, **members) -> dict:
    return {"type": "FeatureCollection", **members, "features": features}


@pytest.fixture
def small_splits(configure):
    def enable() -> None:
        configure("spark.swathkit.wholeFileBytes", 30)
        configure("spark.sql.files.maxPartitionBytes", 20_000)
        configure("spark.sql.sources.binaryFile.maxLength", 1000)

    return enable


def test_split_read_matches_whole_file_read_across_formatting_and_edge_cases(
    spark, small_splits, tmp_path
):
    mixed_features = [
        item
        for n, edge_case in enumerate(EDGE_CASE_FEATURES)
        for item in (*FEATURES[: n + n // 2], edge_case)
    ]
    base_json = json.dumps(make_document(FEATURES))
    feature_lines = ",\r\n".join(map(json.dumps, FEATURES))
    valid_files = {
        "one line": base_json,
        "indented": json.dumps(make_document(FEATURES), indent=1, sort_keys=True),
        "by line": f'\ufeff{{\n"type": "FeatureCollection",\n"features": [\n{feature_lines}\n]\n}}\n',
        "type in the middle": json.dumps(
            make_document([{"geometry": None} | item for item in FEATURES])
        ),
        "foreign member": json.dumps(make_document(FEATURES, removed=FEATURES[:9])),
        "odd features": json.dumps(make_document(mixed_features)),
        "empty": json.dumps(make_document([], removed=FEATURES[:9])),
    }
    malformed_files = {
        "cut off": base_json[:-1],
        "cut in the middle": base_json[
            : base_json.index(SEPARATOR, 25_000) + len(SEPARATOR)
        ],
        "headless": base_json[base_json.index(SEPARATOR) + len(SEPARATOR) :],
        "continued": base_json + SEPARATOR,
        "twice": base_json * 2,
        "lost comma": base_json[:25_000] + base_json[25_000:].replace("}, {", "} {", 1),
        "lost bracket": base_json[:25_000] + base_json[25_000:].replace("]]]", "]]", 1),
        "other type": base_json.replace("FeatureCollection", "Topology"),
        "tiny": "{",
    }
    for name, text in (valid_files | malformed_files).items():
        (tmp_path / f"{name}.geojson").write_text(text, "utf-8")

    def load_rows() -> list[tuple]:
        df = load_inventories(spark, str(tmp_path))
        name_col = F.regexp_extract("path", r"([^/]*)\.geojson", 1)
        raw_col = F.when(F.col("reject_reason") != "unreadable", F.col("raw"))
        return to_tuples(
            df.select(
                name_col,
                "reject_reason",
                raw_col,
                *df.drop("raw", "reject_reason").columns,
            )
        )

    whole_file_rows = load_rows()
    assert {
        name for name, reason, *_ in whole_file_rows if reason == "unreadable"
    } == malformed_files.keys()
    assert len(whole_file_rows) == 5 * len(FEATURES) + len(mixed_features) + 1 + len(
        malformed_files
    )
    small_splits()
    assert_same_rows(load_rows(), whole_file_rows)


def test_large_file_is_split_across_partitions_and_only_its_skeleton_is_reassembled(
    spark, small_splits, tmp_path
):
    text = json.dumps(make_document(FEATURES * 10))
    (tmp_path / "whole.geojson").write_text(text)
    (tmp_path / "cut.geojson").write_text(text[:-2])
    small_splits()
    partition_counts_df = (
        read_file_chunks(spark, str(tmp_path), "whole.*", SEPARATOR)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(n_chunks for _, n_chunks in to_tuples(partition_counts_df)) < 60

    df = (
        load_inventories(spark, str(tmp_path))
        .orderBy("feature_no")
        .select("feature_no", "granule_name", "raw")
    )
    (_, _, skeleton), *features = to_tuples(df)
    assert features == [(n, make_granule_name(n % 120), None) for n in range(1200)]
    assert len(skeleton) < len(text) / 15


def test_unknown_properties_are_read_from_files_of_any_size(
    spark, small_splits, tables, tmp_path
):
    extended_feature = feature(
        make_record(
            "extended",
            parts=FEATURES,
            checked=True,
            note=None,
            size=1.5,
            by={"a": 1, "b": []},
        )
    )
    features = [
        item
        for edge_case in (*EDGE_CASE_FEATURES, extended_feature)
        for item in (*FEATURES[:3], edge_case)
    ]
    feature_texts = [
        json.dumps(item, indent=n % 3 or None, sort_keys=n % 2 == 0)
        for n, item in enumerate(features)
    ]
    file = tmp_path / "query.geojson"
    file.write_text(
        f'{{"features" : [ {" , ".join(feature_texts)} ], "type": "FeatureCollection"}}'
    )
    unknown_properties = [
        ("parts", "array", None, 120),
        ("checked", "boolean", "true", None),
        ("size", "number", "1.5", None),
    ]

    for _ in ("whole", "in splits"):
        df = load_inventories(spark, str(file), verbatim=True)
        assert_same_rows(
            df.select("feature_no", "feature_text"), list(enumerate(feature_texts))
        )
        small_splits()
    properties_df = readers.read_inventory_properties(
        spark, tables(), files=str(file)
    ).drop("inventory_id")
    last_feature_df = properties_df.filter(
        F.col("feature_no") == len(features) - 1
    ).drop("feature_no")
    assert_same_rows(
        last_feature_df.filter(~F.col("property").isin(*make_record(0))),
        [*unknown_properties, ("by", "object", None, 2)],
    )
