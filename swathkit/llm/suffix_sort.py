"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting").

Only a sample of the suffixes is ranked globally. The rest are sorted one bucket at a time, by at most one period of
their bytes. Remaining ties are broken by shifting both suffixes to sampled positions and comparing those ranks.
"""

from collections.abc import Iterator

import numpy as np

from swathkit.llm.arrays import uint64_windows

PERIOD = 32
# A difference cover: every residue modulo the period is the difference of two of these.
DIFFERENCE_COVER = np.array([0, 1, 2, 3, 7, 11, 19])

_SHIFT_IN_COVER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
# For each pair of residues, the smallest shift that moves both into the cover.
_COMMON_SHIFT = (_SHIFT_IN_COVER[:, None] & _SHIFT_IN_COVER[None, :]).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


def tie_mask(tied: np.ndarray) -> np.ndarray:
    """Return a mask of the items that equal either neighbour, given a mask of those that equal their predecessor."""
    return tied | np.roll(tied, -1)


def _break_ties(order: np.ndarray, tied: np.ndarray, keys: np.ndarray) -> None:
    """Sort each run of tied items by ``keys``, updating all three arrays in place. Runs of equal keys are skipped."""
    run_ids = np.cumsum(~tied)
    needs_sort = np.zeros(len(order) + 1, bool)
    needs_sort[run_ids[1:][tied[1:] & (keys[1:] != keys[:-1])]] = True
    indices = np.flatnonzero(needs_sort[run_ids])
    by_key = indices[np.argsort(keys[indices])]
    by_run_and_key = by_key[
        np.sort(run_ids[by_key] << 32 | np.arange(len(by_key))) & 0xFFFFFFFF
    ]
    order[indices], keys[indices] = order[by_run_and_key], keys[by_run_and_key]
    tied[1:] &= keys[1:] == keys[:-1]


class SuffixSorter:
    """Sorts suffixes of ``data`` by their first ``depth`` bytes. ``depth`` must be at least two periods."""

    def __init__(self, data: np.ndarray, depth: int):
        self.depth = depth
        # The largest multiple of the period that still fits within the depth after any shift into the cover.
        self.ranked_bytes = (depth // PERIOD - 1) * PERIOD
        self.chunks = uint64_windows(
            np.append(data, np.zeros(2 * PERIOD, np.uint8)), ">"
        )
        self.ranks = self._rank_sample(
            np.add.outer(np.arange(0, len(data), PERIOD), DIFFERENCE_COVER).ravel()
        )

    def _bytes_at(self, positions: np.ndarray) -> np.ndarray:
        return self.chunks[positions].astype(np.uint64)

    @staticmethod
    def _sample_number(positions: np.ndarray) -> np.ndarray:
        periods = positions // PERIOD
        return (
            periods * len(DIFFERENCE_COVER) + _COVER_INDEX[positions - periods * PERIOD]
        )

    def _sort_by_first_period(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = positions.copy()
        tied = np.arange(len(positions)) > 0
        for offset in range(0, PERIOD, 8):
            _break_ties(order, tied, self._bytes_at(order + offset))
        return order, tied

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sample by prefix doubling. A sampled position plus a multiple of the period is also sampled."""
        order, tied = self._sort_by_first_period(sample)
        order = self._sample_number(order)
        ranks = np.empty(len(sample), np.int32)
        ranks[order] = np.cumsum(~tied)
        sorted_bytes = PERIOD
        while sorted_bytes < self.ranked_bytes:
            step = min(sorted_bytes, self.ranked_bytes - sorted_bytes)
            _break_ties(
                order,
                tied,
                ranks.take(order + step // PERIOD * len(DIFFERENCE_COVER), mode="clip"),
            )
            ranks[order] = np.cumsum(~tied)
            sorted_bytes += step
        return ranks

    def _compare(self, suffixes: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Compare suffixes with an equal first period by sample rank, then by the remaining bytes. Return -1, 0 or 1."""
        shift = _COMMON_SHIFT[suffixes % PERIOD, pivots % PERIOD]
        suffix_ranks, pivot_ranks = (
            self.ranks[self._sample_number(side + shift)] for side in (suffixes, pivots)
        )
        signs = np.sign(suffix_ranks - pivot_ranks)
        unresolved = np.flatnonzero((signs == 0) & (suffixes != pivots))
        for offset in (*range(self.ranked_bytes, self.depth - 8, 8), self.depth - 8):
            left = self._bytes_at(suffixes[unresolved] + offset)
            right = self._bytes_at(pivots[unresolved] + offset)
            signs[unresolved] = (left > right).astype(np.int8) - (left < right)
            unresolved = unresolved[left == right]
        return signs

    def _sort_bucket(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort one bucket, breaking long ties with a three-way quicksort that partitions all tied runs in each pass."""
        order, tied = self._sort_by_first_period(positions)
        unresolved = np.flatnonzero(tie_mask(tied))
        while len(unresolved):
            suffixes = order[unresolved]
            still_tied = tied[unresolved]
            run_starts = np.flatnonzero(~still_tied)
            run_lengths = np.diff(run_starts, append=len(suffixes))
            signs = self._compare(
                suffixes,
                np.repeat(suffixes[run_starts + run_lengths // 2], run_lengths),
            )
            _break_ties(suffixes, still_tied, signs)
            order[unresolved], tied[unresolved] = suffixes, still_tied
            unresolved = unresolved[(signs != 0) & tie_mask(still_tied)]
        return order, tied

    def buckets(
        self, positions: np.ndarray, bucket_size: int = 1 << 16
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array of ``positions`` in consecutive buckets of about ``bucket_size``.

        Each bucket is paired with a mask of the suffixes that share their first ``depth`` bytes with their predecessor.
        Such suffixes are never split across buckets. Every position must be followed by at least ``depth`` bytes.
        """
        prefixes = self._bytes_at(positions)
        stride = max(1, bucket_size // 64)
        splitters = np.unique(np.sort(prefixes[::stride])[:: bucket_size // stride])[1:]
        bucket_ids = np.searchsorted(splitters, prefixes, "right")
        for bucket_id in range(len(splitters) + 1):
            yield self._sort_bucket(positions[bucket_ids == bucket_id])
