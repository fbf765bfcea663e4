"""Write named files to any file system Spark can access, such as a ViewFS mount or a bucket with session credentials.

Python tasks cannot access these file systems, so Spark's text writer writes each file as the only file in its own
partition, and the file is then renamed. The text writer appends a line separator to every row. To get byte-exact
output, a file's last byte (its ``ending``) is used as the separator, and the file is split into *lines* at some
occurrences of that byte.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from swathkit.runtime import run_concurrently
from swathkit.sinks.entries import DocumentLayout, iter_entry_runs
from swathkit.sinks.folders import HadoopFolder

_CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "layout": pa.int32(),
        "range_no": pa.int32(),
        "chunk_no": pa.int64(),
        "data": pa.binary(),
    }
)
# Lines are numbered from the end of the file. An empty file is represented as a single line with a null ending.
_LINE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "ending": pa.int32(),
        "lines_after": pa.int64(),
        "line": pa.binary(),
    }
)

_BATCH_BYTES = 1 << 22
_RENAMING_THREADS, _RENAMES_IN_FLIGHT = 32, 4096


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group ``(path, ..., bytes)`` rows into record batches of a few megabytes each."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        if buffered_bytes > _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema)
            buffer, buffered_bytes = [], 0
        buffer.append(row)
        buffered_bytes += len(row[0]) + len(row[-1] or b"")
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema)


def _chunks(
    layouts: Sequence[DocumentLayout], batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    """Concatenate each run of a document's entries into one chunk. An empty run yields a chunk with null data."""
    for chunk_no, (*_, path, layout_index, entries) in enumerate(
        iter_entry_runs(batches)
    ):
        data = (
            layouts[layout_index].separator.encode().join(entries) if entries else None
        )
        yield path, layout_index, TaskContext.get().partitionId(), chunk_no, data


def _iter_parts_reversed(
    layout: DocumentLayout, chunks: Iterable[bytes]
) -> Iterator[bytes]:
    yield layout.tail.encode()
    for chunk_no, chunk in enumerate(chunks):
        yield chunk + layout.separator.encode() if chunk_no else chunk
    yield layout.head.encode()


def iter_lines_reversed(parts: Iterable[bytes]) -> Iterator[tuple[int | None, bytes]]:
    """Yield a file's ``(ending, line)`` pairs, at most one per part. Both input and output are in reverse order."""
    parts = filter(None, parts)
    if not (last_part := next(parts, None)):
        yield None, b""
        return
    ending = last_part[-1:]
    fragments = [last_part[:-1]]
    for part in parts:
        before, found, after = part.rpartition(ending)
        fragments.append(after)
        if found:
            yield ending[0], b"".join(reversed(fragments))
            fragments = [before]
    yield ending[0], b"".join(reversed(fragments))


def _iter_document_lines(
    layouts: Sequence[DocumentLayout], batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield the lines of each document. Its chunks must arrive in reverse order."""
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for (path, layout_index), group in groupby(
        chunks, key=lambda chunk: (chunk["path"], chunk["layout"])
    ):
        parts = _iter_parts_reversed(
            layouts[layout_index],
            (chunk["data"] for chunk in group if chunk["data"] is not None),
        )
        for lines_after, (ending, line) in enumerate(iter_lines_reversed(parts)):
            yield path, ending, lines_after, line


def _for_each_on_driver(df: DataFrame, action: Callable[..., None]) -> None:
    """Run a file system operation for each row on the driver, as Spark does for renames in its own job commit."""
    rows = df.toLocalIterator(prefetchPartitions=True)
    with ThreadPoolExecutor(_RENAMING_THREADS) as pool:
        while futures := [
            pool.submit(action, *row) for row in islice(rows, _RENAMES_IN_FLIGHT)
        ]:
            for future in futures:
                future.result()


@dataclass(frozen=True)
class HadoopWriter:
    """Writes files to ``folder`` via its staging subdirectory ``drafts``, and returns each written ``path``.

    File contents are never collected to the driver. Files are moved into place only after Spark has committed all of
    them, so output from failed or duplicate task attempts is never visible.
    """

    folder: HadoopFolder
    drafts: str

    def whole_files(self, files_df: DataFrame) -> DataFrame:
        """Write each row's ``content`` to its ``path``."""
        ending = "try_cast(conv(hex(substring(content, -1)), 16, 10) AS int)"
        lines_df = files_df.dropDuplicates(["path"]).selectExpr(
            "path", ending, "0L", "substr(content, 1, len(content) - 1)"
        )
        return self._publish(lines_df.toDF(*_LINE_SCHEMA.names))

    def documents(
        self, entries_df: DataFrame, layouts: Sequence[DocumentLayout]
    ) -> DataFrame:
        """Write documents from sorted, range-partitioned entries.

        Entries are concatenated into chunks within each partition, so only the chunks are shuffled.
        """

        def map_batches(df: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
            return df.mapInArrow(
                lambda batches: _to_record_batches(func(layouts, batches), schema),
                from_arrow_schema(schema),
            )

        chunks_df = map_batches(entries_df, _chunks, _CHUNK_SCHEMA).repartition("path")
        reversed_df = chunks_df.sortWithinPartitions(
            "path", F.desc("range_no"), F.desc("chunk_no")
        )
        return self._publish(
            map_batches(reversed_df, _iter_document_lines, _LINE_SCHEMA)
        )

    def _publish(self, lines_df: DataFrame) -> DataFrame:
        spark = lines_df.sparkSession
        table_path = f"{self.folder.uri}/{self.drafts}/lines"
        lines_df.write.partitionBy("ending").parquet(table_path)
        lines_df = (
            spark.read.schema(lines_df.schema)
            .parquet(table_path)
            .withColumn("draft", F.sha2("path", 256))
        )
        files_df = lines_df.where("lines_after = 0")

        def stage_files(ending: int) -> None:
            matching_df = lines_df.where(F.col("ending") == ending).repartition("draft")
            sorted_df = matching_df.sortWithinPartitions(
                "draft", F.desc("lines_after")
            ).selectExpr("draft", "string(line)")
            byte_exact_options = {
                "lineSep": chr(ending),
                "encoding": "ISO-8859-1",
                "compression": "none",
                "maxRecordsPerFile": 0,
            }
            sorted_df.write.partitionBy("draft").options(**byte_exact_options).text(
                f"{self.folder.uri}/{self.drafts}/{ending}"
            )

        def commit_file(path: str, ending: int | None, path_hash: str) -> None:
            if ending is None:
                self.folder.create_empty(path)
                return
            partition_dir = f"{self.drafts}/{ending}/draft={path_hash}"
            (part_file,) = (
                name
                for name in self.folder.children(partition_dir)
                if not name.startswith((".", "_"))
            )
            self.folder.move(f"{partition_dir}/{part_file}", path)

        if endings := files_df.agg(F.collect_set("ending")).first()[0]:
            run_concurrently(
                spark, *(partial(stage_files, ending) for ending in endings)
            )
        _for_each_on_driver(files_df.select("path", "ending", "draft"), commit_file)
        return files_df.select("path")

    def set_aside(self, paths_df: DataFrame, archive_dir: str) -> None:
        """Move each ``path`` that still exists into the subdirectory ``archive_dir``."""

        def archive_file(path: str) -> None:
            if self.folder.holds(path):
                self.folder.move(path, f"{archive_dir}/{path}")

        _for_each_on_driver(paths_df, archive_file)
