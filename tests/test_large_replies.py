"""Replies that are read in splits give the rows of those read whole. The broken files are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F
from swathkit.sources.replies import RECORD_LIST_FORMAT, load_replies
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.rows import make_record

RECORDS = [
    make_record(n, relativeOrbit=n % 7 * 9, browse=["a.png"] * (n % 3))
    for n in range(200)
]
RECORD_WITHOUT_NAME = {
    key: value for key, value in RECORDS[0].items() if key != "granuleName"
}
EDGE_CASE_RECORDS = [
    *(
        5,
        None,
        "granuleName",
        RECORD_WITHOUT_NAME,
        RECORD_WITHOUT_NAME | {'not a "granuleName': "lost"},
        make_record("null", granuleName=None),
    ),
    make_record("words", kind="granuleName", fileName='"},{"granuleName":"'),
    make_record("nested", parts=RECORDS[:5]),
]


@pytest.fixture
def small_splits(configure):
    def enable() -> None:
        configure("spark.swathkit.wholeFileBytes", 30)
        configure("spark.sql.files.maxPartitionBytes", 20_000)
        configure("spark.sql.sources.binaryFile.maxLength", 1000)

    return enable


def write_replies(folder, texts: dict[str, str]) -> str:
    for name, text in texts.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text, "utf-8")
    return str(folder)


def test_split_read_matches_whole_file_read_across_formatting_and_edge_cases(
    spark, small_splits, tmp_path
):
    mixed_records = [
        record
        for n, edge_case in enumerate(EDGE_CASE_RECORDS)
        for record in (*RECORDS[: n + n // 2], edge_case)
    ]
    base_json = json.dumps([RECORDS])
    separator = RECORD_LIST_FORMAT.cut
    valid_files = {
        "one_line": base_json,
        "indented": "\ufeff"
        + json.dumps([RECORDS], indent=1, sort_keys=True, separators=(" ,", " : ")),
        "further_elements": json.dumps([RECORDS, RECORDS[:9], *RECORDS[:9]]),
        "odd_records": json.dumps([mixed_records]),
        "empty": json.dumps([[], RECORDS[:9]]),
    }
    malformed_files = {
        "cut_off": base_json[:-1],
        "cut_in_the_middle": base_json[
            : base_json.index(separator, 25_000) + len(separator)
        ],
        "continued": base_json + separator,
        "not_nested": json.dumps(RECORDS),
        "lost_comma": base_json[:25_000] + base_json[25_000:].replace("}, {", "} {", 1),
    }
    folder = write_replies(
        tmp_path,
        {
            f"{name}/query_SA.json": text
            for name, text in (valid_files | malformed_files).items()
        },
    )

    def load_rows() -> tuple[list[tuple], dict[str, str]]:
        df = load_replies(spark, folder)
        name_col = F.regexp_extract("path", r"(\w+)/query_SA", 1)
        rows = to_tuples(
            df.select(
                name_col,
                "reject_reason",
                "raw",
                *df.drop("raw", "reject_reason").columns,
            )
        )
        unreadable = {
            name: raw for name, reason, raw, *_ in rows if reason == "unreadable"
        }
        return [row for row in rows if row[1] != "unreadable"], unreadable

    whole_file_rows, unreadable = load_rows()
    assert (
        unreadable.keys() == malformed_files.keys()
        and len(whole_file_rows) == 3 * len(RECORDS) + len(mixed_records) + 1
    )
    small_splits()
    split_rows, skeletons = load_rows()
    assert_same_rows(split_rows, whole_file_rows)
    assert (
        skeletons.keys() == malformed_files.keys()
        and len(skeletons["cut_off"]) < len(base_json) / 10
    )


def test_verbatim_read_preserves_record_text_with_nested_records(
    spark, small_splits, tmp_path
):
    parts = [make_record(n, parts=RECORDS[:4]) for n in range(3)]
    nested_records = [
        make_record("long", parts=RECORDS, more=RECORDS[:2]),
        {"parts": parts} | make_record("deep"),
    ]
    mixed_records = [
        record
        for edge_case in EDGE_CASE_RECORDS + nested_records
        for record in (*RECORDS[:3], edge_case)
    ]
    record_texts = [
        json.dumps(record, indent=n % 3 or None, sort_keys=n % 2 == 0)
        for n, record in enumerate(mixed_records)
    ]
    record_texts += [
        '{"granuleName" :"é\U0001f600", "size":1.50E3, "granuleName":"again"}',
        *map(json.dumps, RECORDS[:3]),
    ]
    body = "[ [\n" + " ,\r\n".join(record_texts) + " ] ]\n"
    folder = write_replies(
        tmp_path, {"sound/query_SA.json": body, "cut/query_SA.json": body[:-2]}
    )

    for _ in ("whole", "in splits"):
        df = load_replies(spark, folder, verbatim=True).select(
            "record_no", "record_text"
        )
        assert_same_rows(df, [*enumerate(record_texts), (None, None)])
        small_splits()
