"""Builds the prefix trie of one shard of conversations from padded matrices of turn ids.

Sorting the rows of such a matrix makes the members of each node contiguous. A node starts at a cell if the row's prefix
up to that cell differs from the previous row's, and every node statistic is a sum from one start to the next.
"""

import hashlib
from collections.abc import Generator, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swathkit.llm.arrays import to_list_array, start_offsets

TURN_ID_BYTES = 16

# ``key`` is set only if the node may span a neighbouring shard, and ``parent_key`` only if its parent may.
NODES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("conv_id", "depth", "parent_conv_id", "n_words"), pa.int64()),
        **dict.fromkeys(
            ("n_convs", "n_children", "n_leaves", "saved_tokens"), pa.int64()
        ),
        "ending": pa.list_(pa.int64()),
        **dict.fromkeys(("key", "parent_key"), pa.binary()),
    }
)

_INITIAL_BAND_SIZE = 16


class _ShardBoundary:
    """The first or last conversation of a shard in path order. Only its nodes can have members in other shards."""

    def __init__(self, row: int, path: bytes):
        self.row = row
        digest, keys = hashlib.sha256(), []
        for start in range(0, len(path), TURN_ID_BYTES):
            digest.update(path[start : start + TURN_ID_BYTES])
            keys.append(digest.digest()[:TURN_ID_BYTES])
        self.keys = np.array(keys, object)
        self.names = np.zeros(len(keys), np.int64)


class Shard:
    """A set of conversations or segments, each with a ``path`` of turn ids starting at its root, and ``words`` counts.

    A conversation may have several segments in one shard, so nodes are identified internally by their first row index.
    """

    def __init__(self, table: pa.Table):
        table = table.sort_by("conv_id")
        (
            self._conv_ids,
            self._tops,
            self._goes_on,
            self._leaves_below,
            self._saved_below,
        ) = (
            table[name].to_numpy()
            for name in ("conv_id", "top", "goes_on", "leaves_below", "saved_below")
        )
        self._lengths = pc.list_value_length(table["words"]).to_numpy().astype(np.int64)
        self._starts = start_offsets(self._lengths)
        self._words = pc.list_flatten(table["words"]).to_numpy().astype(np.int64)
        paths = table["path"].to_pylist()
        # Turns are numbered from 1, and 0 is padding.
        self._turns = (
            np.unique(
                np.frombuffer(b"".join(paths), f"S{TURN_ID_BYTES}"), return_inverse=True
            )[1]
            + 1
        )
        self._borders = [
            _ShardBoundary(paths.index(path), path) for path in {min(paths), max(paths)}
        ]

    def nodes(self) -> Iterator[pa.RecordBatch]:
        """Yield every node that has a member in this shard, with shard-local counts."""
        all_rows = np.arange(len(self._conv_ids))
        yield from self._band(all_rows, np.zeros_like(all_rows), 0)

    def _band(
        self, rows: np.ndarray, ancestor_ids: np.ndarray, start_depth: int
    ) -> Generator[pa.RecordBatch, None, np.ndarray]:
        """Yield the nodes at ``start_depth`` and below for the conversations ``rows``, under the nodes ``ancestor_ids``.

        Each matrix covers one band of depths and only the conversations that reach it. Bands double in width, so
        padding never dominates, however long a single conversation is. Returns each conversation's contribution to the
        child count, leaf count and saved words of the node directly above the band.
        """
        depths = np.arange(
            start_depth,
            min(max(2 * start_depth, _INITIAL_BAND_SIZE), self._lengths[rows].max()),
        )[:, None]
        turns = np.where(
            depths < self._lengths[rows],
            self._turns.take(self._starts[rows] + depths, mode="clip"),
            0,
        )
        order = np.lexsort((rows, *turns[::-1], ancestor_ids))
        rows = rows[order]
        matrix = np.vstack([ancestor_ids, turns])[:, order]

        # From here on, axis 0 is the depth and axis 1 is the sorted conversations.
        is_run_start = np.ones(matrix.shape, bool)
        is_run_start[:, 1:] = np.logical_or.accumulate(matrix[:, 1:] != matrix[:, :-1])
        is_run_start = is_run_start[1:]
        is_turn = matrix[1:] > 0
        run_starts = np.flatnonzero(is_run_start)

        def reduce_runs(cells: np.ndarray, operation: np.ufunc = np.add) -> np.ndarray:
            return operation.reduceat(
                np.broadcast_to(cells, is_turn.shape).ravel(),
                run_starts,
                dtype=np.int64,
            )

        run_lengths = np.diff(run_starts, append=is_turn.size)
        node_ids = reduce_runs(rows, np.minimum)
        cell_node_ids = np.vstack(
            [matrix[0], node_ids.repeat(run_lengths).reshape(is_turn.shape)]
        )
        for boundary in self._borders:
            boundary.names[start_depth : start_depth + len(depths)] = cell_node_ids[1:][
                is_turn & (rows == boundary.row)
            ]

        descendant_counts = np.zeros((3, len(rows)), np.int64)
        if (continues := self._lengths[rows] > depths[-1] + 1).any():
            descendant_counts[:, continues] = yield from self._band(
                rows[continues], cell_node_ids[-1, continues], start_depth + len(depths)
            )

        node_starts = np.vstack([is_run_start & is_turn, descendant_counts[0]])
        n_children = reduce_runs(node_starts[1:])
        is_leaf = np.zeros_like(is_turn)
        is_leaf.flat[run_starts] = n_children == 0
        leaf_counts = _suffix_sums(is_leaf & is_turn, descendant_counts[1])
        word_counts = self._words.take(self._starts[rows] + depths, mode="clip")
        saved_words = _suffix_sums(
            word_counts * (is_turn & ~is_run_start), descendant_counts[2]
        )

        is_last_turn = (self._lengths[rows] == depths + 1) & ~self._goes_on[rows]
        level, first_row = np.divmod(run_starts, len(rows))
        parent_ids = cell_node_ids[level, first_row]
        columns = [
            *(self._conv_ids[node_ids], self._tops[node_ids] + start_depth + level),
            *(
                pa.array(self._conv_ids[parent_ids], mask=start_depth + level == 0),
                word_counts.flat[run_starts],
                run_lengths,
                n_children,
            ),
            *(
                reduce_runs(leaf_counts + self._leaves_below[rows]),
                reduce_runs(saved_words + self._saved_below[rows]),
            ),
            to_list_array(
                self._conv_ids[rows[is_last_turn.nonzero()[1]]],
                reduce_runs(is_last_turn),
            ),
            *(
                self._border_keys(node_ids, start_depth + level),
                self._border_keys(parent_ids, start_depth + level - 1),
            ),
        ]
        yield pa.record_batch(columns, NODES_SCHEMA).filter(is_turn.flat[run_starts])
        return np.stack([node_starts[0], leaf_counts[0], saved_words[0]])[
            :, np.argsort(order)
        ]

    def _border_keys(self, node_ids: np.ndarray, depths: np.ndarray) -> pa.Array:
        """Return a key that is consistent across shards for each boundary node, and null for all other nodes."""
        keys = np.full(len(node_ids), None)
        for boundary in self._borders:
            on_boundary = (
                (0 <= depths)
                & (depths < len(boundary.keys))
                & (boundary.names.take(depths, mode="clip") == node_ids)
            )
            keys[on_boundary] = boundary.keys[depths[on_boundary]]
        return pa.array(keys, pa.binary())


def _suffix_sums(cells: np.ndarray, deeper_totals: np.ndarray) -> np.ndarray:
    """Return each conversation's reverse cumulative sum over depth, plus its total from the deeper bands."""
    return np.cumsum(cells[::-1], axis=0)[::-1] + deeper_totals
