"""Banded edit distance (Ukkonen, "Algorithms for approximate string matching", 1985)."""

import numpy as np

_INITIAL_BAND_MARGIN = 16
_ROWS_PER_CHECK = 64


def banded_edit_distance(
    shorter: np.ndarray, longer: np.ndarray, margin: int, max_edits: int
) -> int:
    """Return the minimum alignment cost in the band between the start and end diagonals, widened by ``margin``.

    The result is the exact edit distance if that is at most the length difference plus twice the margin; otherwise it
    exceeds that bound. Exits early with ``max_edits + 1`` once the cost is certain to exceed ``max_edits``.
    """
    length_diff = len(longer) - len(shorter)
    band_width = length_diff + 2 * margin + 1
    padded = np.pad(longer, margin)
    # Each cell stores its cost minus its diagonal index, so insertions cost zero and reduce to a cumulative minimum.
    row = np.where(np.arange(band_width) < margin, 2 * (len(longer) + band_width), 0)
    diagonals = np.arange(band_width) - margin
    lower_bound_offsets = diagonals + np.abs(diagonals - length_diff)
    for i, item in enumerate(shorter):
        next_row = row + (padded[i : i + band_width] != item)
        np.minimum(next_row[:-1], row[1:] + 2, out=next_row[:-1])
        row = np.minimum.accumulate(next_row)
        if (
            i % _ROWS_PER_CHECK == _ROWS_PER_CHECK - 1
            and (row + lower_bound_offsets).min() > max_edits
        ):
            return max_edits + 1
    return int(row[margin + length_diff]) + length_diff


def _common_prefix_length(shorter: np.ndarray, longer: np.ndarray) -> int:
    return int(np.append(shorter != longer[: len(shorter)], True).argmax())


def within_edit_distance(first: np.ndarray, second: np.ndarray, max_edits: int) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most ``max_edits``.

    Starts with a narrow band, which is enough for most near-duplicates, and widens it until it covers every alignment
    that could be within the limit.
    """
    shorter, longer = sorted((first, second), key=len)
    for _ in ("start", "end"):
        prefix_length = _common_prefix_length(shorter, longer)
        shorter = shorter[prefix_length:][::-1]
        longer = longer[prefix_length:][::-1]
    max_margin = (max_edits - (len(longer) - len(shorter))) // 2
    if max_margin < 0:
        return False
    margin = min(_INITIAL_BAND_MARGIN, max_margin)
    while banded_edit_distance(shorter, longer, margin, max_edits) > max_edits:
        if margin == max_margin:
            return False
        margin = min(4 * margin, max_margin)
    return True
