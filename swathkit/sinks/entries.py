"""Task-side representation of documents: sorted batches of ``path``, ``layout`` index and ``entry`` rows.

Documents that share entries arrive interleaved and sorted by ``bundle`` instead. In that case, ``is_whole`` indicates
that the entire bundle is in a single partition.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc


class DocumentLayout(NamedTuple):
    """The header, entry separator and footer of a document."""

    head: str = ""
    separator: str = ""
    tail: str = ""


class EntryRun(NamedTuple):
    """Consecutive entries of one document. A document with no shared entries forms its own bundle."""

    bundle: int | str
    is_whole: bool
    path: str
    layout: int
    entries: list[bytes]


def iter_entry_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[EntryRun]:
    """Yield entry runs in bundle order. A run never spans more than one batch."""
    for batch in batches:
        if is_shared := "bundle" in batch.column_names:
            # The sort is stable, so entry order within each document is preserved.
            batch = batch.sort_by([("bundle", "ascending"), ("path", "ascending")])
        encoded_paths = pc.run_end_encode(batch["path"])
        run_ends = encoded_paths.run_ends.to_pylist()
        layouts, entries = batch["layout"].to_numpy(), batch["entry"].to_numpy(
            zero_copy_only=False
        )
        for path, start, end in zip(
            encoded_paths.values.to_pylist(), [0, *run_ends], run_ends
        ):
            bundle_fields = (
                (batch["bundle"][start].as_py(), batch["is_whole"][start].as_py())
                if is_shared
                else (path, False)
            )
            yield EntryRun(
                *bundle_fields,
                path,
                int(layouts[start]),
                [entry for entry in entries[start:end] if entry is not None],
            )
