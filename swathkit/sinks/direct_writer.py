"""Named files that the tasks write and move into place by themselves, on file systems that PyArrow can open."""

import posixpath
import shutil
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swathkit.runtime import materialize_table
from swathkit.sinks.entries import DocumentLayout, iter_entry_runs
from swathkit.sinks.folders import safe_join


def _get_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


class _TaskOutput:
    """One task's access to the output folder. Its drafts lie in a folder of their own, so tasks do not contend."""

    def __init__(self, uri: str, drafts: str):
        self.system, self.root = _get_filesystem(uri)
        self.drafts = f"{self.root}/{drafts}/{uuid.uuid4().hex}"
        self.system.create_dir(self.drafts)
        self.last_parent = None

    def new_draft(self) -> tuple[str, pa.NativeFile]:
        draft = f"{self.drafts}/{uuid.uuid4().hex}"
        return draft, self.system.open_output_stream(
            draft, compression=None, buffer_size=1 << 16
        )

    def publish(self, draft: str, path: str) -> None:
        target = safe_join(self.root, path)
        if (parent := posixpath.dirname(target)) != self.last_parent:
            self.system.create_dir(parent)
            self.last_parent = parent
        self.system.move(draft, target)

    def set_aside(self, path: str, archive: str) -> None:
        source = f"{self.root}/{path}"
        if self.system.get_file_info(source).is_file:
            self.publish(source, f"{archive}/{path}")


@dataclass
class _Fragment:
    """The draft of as much of a document as lies in one range of entries. It never has the document's tail."""

    path: str
    layout: int
    range_no: int
    draft: str
    has_head: bool
    has_entries: bool = False


_FRAGMENT_SCHEMA = "path string, layout bigint, range_no bigint, draft string, has_head boolean, has_entries boolean"
_PATHS_PER_BATCH = 10_000


def _write_range(
    output: _TaskOutput,
    layouts: Sequence[DocumentLayout],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[dict]:
    """Publish the documents inside a sorted range of entries. Yields their paths, and those at its ends as fragments.

    The first and the last bundle may go on in the neighbouring ranges, unless they are known to be whole. Otherwise
    only the next bundle's arrival shows that one is complete.
    """
    drafts: dict[str, tuple[_Fragment, pa.NativeFile]] = {}

    def close_drafts(has_ended: bool) -> Iterator[dict]:
        while drafts:
            _, (fragment, stream) = drafts.popitem()
            if has_ended and fragment.has_head:
                with stream:
                    stream.write(layouts[fragment.layout].tail.encode())
                output.publish(fragment.draft, fragment.path)
                yield {"path": fragment.path}
            else:
                stream.close()
                yield asdict(fragment)

    range_no = TaskContext.get().partitionId()
    is_whole = False
    bundles = groupby(
        iter_entry_runs(batches), key=lambda run: (run.bundle, run.is_whole)
    )
    for bundle_no, ((_, is_whole), runs) in enumerate(bundles):
        yield from close_drafts(has_ended=True)
        has_head = is_whole or bundle_no > 0
        for run in runs:
            if run.path not in drafts:
                draft, stream = output.new_draft()
                drafts[run.path] = (
                    _Fragment(run.path, run.layout, range_no, draft, has_head),
                    stream,
                )
                if has_head:
                    stream.write(layouts[run.layout].head.encode())
            if run.entries:
                (fragment, stream), separator = (
                    drafts[run.path],
                    layouts[run.layout].separator.encode(),
                )
                stream.write(
                    (separator if fragment.has_entries else b"")
                    + separator.join(run.entries)
                )
                fragment.has_entries = True
    yield from close_drafts(has_ended=is_whole)


def _merge_fragments(
    output: _TaskOutput, layouts: Sequence[DocumentLayout], fragments: list[_Fragment]
) -> None:
    """Publish one document by copying the bytes of its fragments, which come in order, one after another."""
    layout = layouts[fragments[0].layout]
    has_entries = False
    draft, stream = output.new_draft()
    with stream:
        if not fragments[0].has_head:
            stream.write(layout.head.encode())
        for fragment in fragments:
            if has_entries and fragment.has_entries:
                stream.write(layout.separator.encode())
            has_entries |= fragment.has_entries
            with output.system.open_input_stream(
                fragment.draft, compression=None
            ) as source:
                shutil.copyfileobj(source, stream, 1 << 22)
        stream.write(layout.tail.encode())
    output.publish(draft, fragments[0].path)


@dataclass(frozen=True)
class DirectWriter:
    """Writes below ``uri`` by way of its subfolder ``drafts``, when the frames of written ``path`` are computed.

    A task that is repeated after the loss of its executor just replaces its files with equal ones.
    """

    uri: str
    drafts: str

    def whole_files(self, files: DataFrame) -> DataFrame:
        """Write each ``content`` to its ``path``. No shuffle."""

        def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            output = _TaskOutput(self.uri, self.drafts)
            for batch in batches:
                for path, content in zip(
                    batch["path"].to_pylist(), batch["content"].to_pylist()
                ):
                    draft, stream = output.new_draft()
                    with stream:
                        stream.write(content)
                    output.publish(draft, path)
                yield batch.select(["path"])

        return files.mapInArrow(write, "path string")

    def documents(
        self, entries: DataFrame, layouts: Sequence[DocumentLayout]
    ) -> DataFrame:
        """Write sorted ranges of entries at once. A second stage concatenates the documents on their boundaries.

        What each range wrote is listed in the shared folder, so the loss of an executor renders no finished range
        again. Only the names of its fragments are shuffled.
        """
        fragment_schema = to_arrow_schema(StructType.fromDDL(_FRAGMENT_SCHEMA))

        def write_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            documents = _write_range(
                _TaskOutput(self.uri, self.drafts), layouts, batches
            )
            while some := list(islice(documents, _PATHS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(some, fragment_schema)

        def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            output = _TaskOutput(self.uri, self.drafts)
            for batch in batches:
                for fragments in batch["fragments"].to_pylist():
                    _merge_fragments(
                        output, layouts, [_Fragment(**fields) for fields in fragments]
                    )
                yield batch.select(["path"])

        written = materialize_table(
            entries.mapInArrow(write_range, _FRAGMENT_SCHEMA), "written-ranges"
        )
        in_order = F.sort_array(F.collect_list(F.struct(*fragment_schema.names))).alias(
            "fragments"
        )
        joined = (
            written.where(F.isnotnull("draft"))
            .groupBy("path")
            .agg(in_order)
            .mapInArrow(finish, "path string")
        )
        return joined.union(written.where(F.isnull("draft")).select("path"))

    def set_aside(self, paths: DataFrame, archive: str) -> None:
        """Move each ``path`` that still exists into the subfolder ``archive``."""

        def move(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            output = _TaskOutput(self.uri, self.drafts)
            for batch in batches:
                for path in batch["path"].to_pylist():
                    output.set_aside(path, archive)
                yield batch

        paths.mapInArrow(move, paths.schema).write.format("noop").mode("append").save()
