"""Parse the list of objects in an arbitrarily large JSON document in parallel, with one task per file split.

Every *item* in the list contains a known string, such as GeoJSON's ``"Feature"``, which Spark's text reader uses as
its delimiter regardless of whitespace and key order. A *chunk* between two delimiters is normally the second half of
one item and the first half of the next, and is parsed by the task that reads it. Items with both halves in the same
split are *split-local*.

The rest of the file forms its *skeleton*: all irregular chunks, plus one marked placeholder for each run of consecutive
split-local items. The skeleton has only a few items per split, and is valid if and only if the file is. Parsing it
determines whether the file is readable, which runs belong to the list, and their positions.

Items can also be read *verbatim*. The text of a split-local item is the concatenation of its two halves. Other items
are taken from the skeleton, where runs of nested item-like objects also have placeholders, which are expanded again.
"""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swathkit.functions.formats import format_template
from swathkit.operators.lookup import Lookup
from swathkit.runtime import materialize, materialize_table, with_columns_evaluated_once
from swathkit.sources.properties import extract_array_elements
from swathkit.sources.strict_json import parse_strict_json

_BYTE_ORDER_MARK_BYTES = 3


class JsonListFormat(NamedTuple):
    """A JSON document format whose list items all contain the delimiter ``cut``.

    ``before + cut + after`` forms a complete object member. ``items`` takes a column name and the item schema and
    parses a whole document, returning null if it is unreadable. ``path`` holds the keys and indexes that lead from the
    root of a readable document to its list.
    """

    before: str
    cut: str
    after: str
    items: Callable[[str, str], Column]
    path: tuple[str | int, ...]

    def texts(self, body: str, is_readable: Column, verbatim: bool) -> Column:
        """Extract the raw text of each item in a whole document; null if unreadable. Empty unless ``verbatim``."""
        return _extract_raw_texts(F.when(is_readable, F.col(body)), self.path, verbatim)


def _extract_raw_texts(
    document: Column, path: tuple[str | int, ...], verbatim: bool
) -> Column:
    return (
        extract_array_elements(document, *path)
        if verbatim
        else F.array().cast("array<string>")
    )


def _wrap_chunk_as_list(list_format: JsonListFormat) -> Column:
    """Wrap a chunk's ``text`` so that it forms a JSON array of two items."""
    return format_template(
        f"[{{{list_format.before}{list_format.cut}{{}}{list_format.cut}{list_format.after}}}]",
        "text",
    )


def _build_placeholder(list_format: JsonListFormat, marker: str) -> str:
    """Build the template that replaces all but the last chunk of a run, with slots for the run ID and item count."""
    return f'{list_format.after},"{marker}":[{{}},{{}}],{list_format.before}{list_format.cut}'


def _parse_chunk_halves(
    list_format: JsonListFormat, fields: str, marker: str
) -> Column:
    """Parse a chunk's ``text`` as two partial items; null for an irregular chunk, such as one split inside a string."""
    schema = f"array<struct<{fields}, {marker} string>>"
    items = parse_strict_json(
        _wrap_chunk_as_list(list_format),
        schema,
        f'[{{"{marker}":"{{}}"}}]',
        lambda sentinel: F.get(sentinel, 0)[marker],
    )
    return F.when(
        ~F.col("text").endswith("\\"),
        F.get(F.filter(F.array(items), lambda halves: F.size(halves) == 2), 0),
    )


def _extract_chunk_items(
    chunks: DataFrame,
    list_format: JsonListFormat,
    fields: str,
    marker: str,
    verbatim: bool,
) -> DataFrame:
    """Return each chunk with the ``item`` and ``item_text`` it completes, if any, and its skeleton text in ``keeps``.

    A ``run`` is identified by the serial number of the chunk in which its first item begins.
    """
    parsed = with_columns_evaluated_once(
        chunks, halves=_parse_chunk_halves(list_format, fields, marker)
    )
    parsed = parsed.withColumn(
        "texts",
        _extract_raw_texts(
            F.when(F.isnotnull("halves"), _wrap_chunk_as_list(list_format)),
            (),
            verbatim,
        ),
    )
    field_names = [
        name
        for name in parsed.schema["halves"].dataType.elementType.names
        if name != marker
    ]
    split_window = Window.partitionBy("uri", "split").orderBy("serial")
    is_split_local = F.isnotnull("halves") & F.isnotnull("earlier")
    paired = parsed.withColumns(
        {
            "earlier": F.lag("halves").over(split_window)[1],
            "goes_on": F.lead("halves").over(split_window).isNotNull(),
        }
    ).withColumn(
        "run", F.max(F.when(~is_split_local, F.col("serial"))).over(split_window)
    )

    merged_fields = (
        F.coalesce(F.col("halves")[0][name], F.col("earlier")[name]).alias(name)
        for name in field_names
    )
    first_half = F.lag(F.get("texts", 1)).over(split_window)
    second_half = F.get("texts", 0)
    item_text = F.concat(
        F.left(
            first_half,
            F.length(first_half) - len(f"{list_format.cut}{list_format.after}}}"),
        ),
        F.right(second_half, F.length(second_half) - len(f"{{{list_format.before}")),
    )
    placeholder_text = format_template(
        _build_placeholder(list_format, marker) + "{}",
        "run",
        F.col("serial") - F.col("run"),
        "text",
    )
    return paired.select(
        *("uri", "length", "split", "serial", "run"),
        (F.octet_length("text") + len(list_format.cut)).alias("n_bytes"),
        F.when(is_split_local, F.struct(*merged_fields)).alias("item"),
        F.when(is_split_local, item_text).alias("item_text"),
        F.when(~is_split_local, F.col("text"))
        .when(~F.col("goes_on"), placeholder_text)
        .alias("keeps"),
        F.when(
            F.lit(verbatim) & is_split_local & F.col("goes_on"),
            format_template("{}" + list_format.cut, "text"),
        ).alias("left_out"),
    )


def _build_skeletons(chunks: DataFrame, delimiter: str) -> DataFrame:
    """Assemble each file's skeleton as ``body``; null unless the chunk sizes add up to the file size.

    The size check is needed because the text reader drops a delimiter at the very end of a file.
    """
    fragments = F.sort_array(
        F.collect_list(
            F.when(F.isnotnull("keeps"), F.struct("split", "serial", "keeps"))
        )
    )
    is_complete = (F.max("length") + len(delimiter) - F.sum("n_bytes")).isin(
        0, _BYTE_ORDER_MARK_BYTES
    )
    return chunks.groupBy("uri").agg(
        F.when(is_complete, F.array_join(fragments["keeps"], delimiter)).alias("body")
    )


def _restore_nested_runs(
    items: DataFrame, chunks: DataFrame, list_format: JsonListFormat, marker: str
) -> DataFrame:
    """Replace the placeholders in each skeleton item's ``item_text`` with the chunks omitted from the skeleton."""
    placeholder_pattern = rf"\Q{_build_placeholder(list_format, marker)}\E".format(
        r"\E([0-9]+)\Q", r"\E[0-9]+\Q"
    )
    run_ids = (
        F.regexp_extract_all("item_text", F.lit(placeholder_pattern), 1)
        .cast("array<bigint>")
        .alias("run")
    )
    parts = F.posexplode(
        F.arrays_zip(F.split("item_text", placeholder_pattern).alias("text"), run_ids)
    ).alias("part_no", "part")
    skeleton_parts = (
        items.filter(F.col("item_text").contains(marker))
        .select("uri", "item_no", parts)
        .select("*", "part.*")
    )
    placeholder_lookup = Lookup.of(
        skeleton_parts.select("uri", "item_no", "part_no", "run").dropna(),
        ["uri", "run"],
    )
    omitted_chunks = placeholder_lookup.join_to(
        chunks.filter(F.isnull("keeps")), "serial"
    ).withColumn("text", F.col("left_out"))

    sorted_parts = F.sort_array(F.collect_list(F.struct("part_no", "serial", "text")))
    all_parts = skeleton_parts.unionByName(omitted_chunks, allowMissingColumns=True)
    restored = all_parts.groupBy("uri", "item_no").agg(
        F.array_join(sorted_parts["text"], "").alias("whole_text")
    )
    return items.join(restored, ["uri", "item_no"], "left").withColumn(
        "item_text", F.coalesce("whole_text", "item_text")
    )


def parse_chunked_items(
    chunks: DataFrame, list_format: JsonListFormat, fields: str, verbatim: bool = False
) -> DataFrame:
    """Parse the output of ``read_file_chunks`` into one row per ``item``, with ``uri`` and ``item_no``.

    The files must have been split on the delimiter of ``list_format``. Items and their numbers match those from parsing
    the whole document. A file without items yields one row with a null ``item_no``; if the file is not ``readable``,
    that row's ``unread`` holds the skeleton. With ``verbatim``, ``item_text`` holds each item's original text;
    otherwise it is null.
    """
    marker = f"run_{uuid.uuid4().hex}"
    chunks = materialize_table(
        _extract_chunk_items(chunks, list_format, fields, marker, verbatim),
        "list-pieces",
    )
    parsed = with_columns_evaluated_once(
        _build_skeletons(chunks, list_format.cut),
        found=list_format.items("body", f"{fields}, {marker} array<bigint>"),
    )
    parsed = parsed.withColumn(
        "item_text", list_format.texts("body", F.isnotnull("found"), verbatim)
    )
    entries = parsed.select(
        "uri",
        F.isnotnull("found").alias("readable"),
        F.when(F.isnull("found"), F.col("body")).alias("unread"),
        F.posexplode_outer(
            F.arrays_zip(F.col("found").alias("item"), "item_text")
        ).alias("place", "entry"),
    ).select("uri", "readable", "unread", "place", "entry.*")
    run_id, run_size = (F.get(F.col("item")[marker], i) for i in range(2))
    preceding_window = (
        Window.partitionBy("uri")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    item_no = F.col("place") + F.coalesce(
        F.sum(run_size - 1).over(preceding_window), F.lit(0)
    )
    entries = materialize(entries.withColumns({"run": run_id, "item_no": item_no}))

    run_lookup = Lookup.of(
        entries.filter(F.isnotnull("run")).select(
            "run", "item_no", "readable", "unread"
        ),
        ["run"],
    )
    split_local_items = run_lookup.join_to(chunks.filter(F.isnotnull("item")), "serial")
    split_local_items = split_local_items.withColumn(
        "item_no", F.expr("item_no + (serial - run - 1)")
    )
    skeleton_items = entries.filter(F.isnull("run")).withColumn(
        "item", F.col("item").dropFields(marker)
    )
    if verbatim:
        skeleton_items = _restore_nested_runs(
            skeleton_items, chunks, list_format, marker
        )
    output_cols = (
        "uri",
        F.col("item_no").cast("int"),
        "item",
        "item_text",
        "readable",
        "unread",
    )
    return split_local_items.select(*output_cols).union(
        skeleton_items.select(*output_cols)
    )
