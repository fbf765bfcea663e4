"""Parse search service replies: JSON arrays whose first element is the list of scene records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swathkit.functions.geometry import is_polygon_wkt
from swathkit.functions.values import derive_time_columns
from swathkit.operators.lookup import Lookup
from swathkit.runtime import get_tuning_value, with_columns_evaluated_once
from swathkit.sources.files import (
    REPLY_FILE_GLOB,
    read_file_chunks,
    search_replies_from_files,
)
from swathkit.sources.list_splits import JsonListFormat, parse_chunked_items
from swathkit.sources.records import (
    EMPTY,
    RECORD_FIELDS,
    UNREADABLE,
    reject_reason,
    parse_record_fields,
)
from swathkit.sources.strict_json import STRICT_JSON_OPTIONS, parse_strict_json

# Any JSON value can be read as a string, so a value of an unexpected type does not fail the whole record.
_REPLY_RECORD_FIELDS = f"{RECORD_FIELDS}, stringFootprint: string, browse: string"


def _extract_record_array(body: str) -> Column:
    """Extract the text of a reply's first element; null unless it is an array and the whole reply is valid JSON."""
    elements = parse_strict_json(
        body, "array<string>", '["{}"]', lambda sentinel: F.get(sentinel, 0)
    )
    return F.when(F.col(body).rlike(r"\A\s*\[\s*\["), F.get(elements, 0))


def _parse_records(text: Column | str, fields: str) -> Column:
    # A single non-object record fails the fast whole-array parse. Only then fall back to parsing each record.
    record_texts = F.from_json(text, "array<string>", STRICT_JSON_OPTIONS)
    fallback = F.transform(
        record_texts,
        lambda record: F.from_json(record, f"struct<{fields}>", STRICT_JSON_OPTIONS),
    )
    return F.coalesce(
        F.from_json(text, f"array<struct<{fields}>>", STRICT_JSON_OPTIONS), fallback
    )


def _parse_reply_body(body: str, fields: str) -> Column:
    return F.transform(
        F.array(_extract_record_array(body)),
        lambda array_text: _parse_records(array_text, fields),
    )[0]


RECORD_LIST_FORMAT = JsonListFormat(
    "", '"granuleName"', ":null", _parse_reply_body, (0,)
)


def _build_record_rows(
    df: DataFrame, passthrough_cols: list[str], verbatim: bool
) -> DataFrame:
    """Build the output of the whole-file and chunked readers from each parsed ``record``."""
    record = F.col("record")
    df = with_columns_evaluated_once(
        df,
        scene=F.struct(*parse_record_fields(record)),
        has_footprint=is_polygon_wkt(record["stringFootprint"]),
    )
    reason = (
        F.when(~F.col("readable"), UNREADABLE)
        .when(F.isnull("record_no"), EMPTY)
        .otherwise(reject_reason(F.col("scene"), F.col("has_footprint")))
    )
    return df.select(
        *passthrough_cols,
        "record_no",
        "scene.*",
        record["stringFootprint"].alias("footprint"),
        F.from_json(record["browse"], "array<string>", STRICT_JSON_OPTIONS).alias(
            "browse"
        ),
        reason.alias("reject_reason"),
        F.when(reason.isNotNull(), F.coalesce("unread", F.to_json(record))).alias(
            "raw"
        ),
        *([F.col("item_text").alias("record_text")] if verbatim else []),
    ).withColumns(derive_time_columns())


def read_search_json(replies: DataFrame, verbatim: bool = False) -> DataFrame:
    """Parse replies into one row per record, valid or not, with the reply's columns and a ``record_no``.

    ``reject_reason`` is null for a valid record. A reply without records yields one row with a null ``record_no``
    and the reason ``unreadable`` or ``empty``, so a single scan of the bodies accounts for every reply.
    ``raw`` holds the text of the rejected record or reply. Also supports streaming DataFrames.

    With ``verbatim``, ``record_text`` holds each record's original text, including unknown keys.
    """
    passthrough_cols = [name for name in replies.columns if name != "body"]
    parsed = with_columns_evaluated_once(
        with_columns_evaluated_once(replies, listed=_extract_record_array("body")),
        records=_parse_records("listed", _REPLY_RECORD_FIELDS),
    )
    status_cols = F.isnotnull("records").alias("readable"), F.when(
        F.isnull("records"), F.col("body")
    ).alias("unread")
    record_texts = RECORD_LIST_FORMAT.texts(
        "body", F.isnotnull("records"), verbatim
    ).alias("item_text")
    record_arrays = parsed.select(
        *passthrough_cols, *status_cols, F.col("records").alias("record"), record_texts
    )
    entries = F.posexplode_outer(F.arrays_zip("record", "item_text")).alias(
        "record_no", "entry"
    )
    return _build_record_rows(
        record_arrays.select(*passthrough_cols, "readable", "unread", entries).select(
            "*", "entry.*"
        ),
        passthrough_cols,
        verbatim,
    )


def load_replies(spark: SparkSession, path: str, verbatim: bool = False) -> DataFrame:
    """Apply :func:`read_search_json` to the files found by ``search_replies_from_files``, regardless of their size.

    A file larger than ``spark.swathkit.wholeFileBytes`` is read in parallel chunks and never loaded whole. It yields
    the same rows, except that ``raw`` is only an excerpt if the file is unreadable.
    """
    files = search_replies_from_files(spark, path)
    max_bytes = get_tuning_value(spark, "wholeFileBytes")
    result = read_search_json(files.filter(F.col("length") <= max_bytes), verbatim)
    if not (
        large_files := files.filter(F.col("length") > max_bytes).drop("body")
    ).isEmpty():
        chunks = read_file_chunks(
            spark, path, REPLY_FILE_GLOB, RECORD_LIST_FORMAT.cut, max_bytes
        )
        records = Lookup.of(large_files, ["uri"]).join_to(
            parse_chunked_items(
                chunks, RECORD_LIST_FORMAT, _REPLY_RECORD_FIELDS, verbatim
            ),
            "item_no",
        )
        records = records.withColumnsRenamed({"item": "record", "item_no": "record_no"})
        result = result.unionByName(
            _build_record_rows(records, large_files.columns, verbatim)
        )
    return result.drop("uri", "length")
