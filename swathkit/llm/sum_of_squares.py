"""Sum-of-squares bin packing (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, 2006), for the lengths of one shard."""

import numpy as np

# Sentinel cost for a gap size that has no open bin.
_NO_BIN = 1 << 40
# Each pass finalizes at least the fullest 1/N of the bins, where N is this value.
_KEEP_RATIO_DENOMINATOR = 4


def place(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items to bins online, in input order, and return the 0-based bin id of each item.

    Let N(g) be the number of open bins with gap (remaining capacity) g. Each item is placed to minimize the sum of all
    N(g)², which keeps a bin available for any future length. Ties prefer the tightest fit, with a new bin as the last
    choice. A bin stays open while the shortest item would still fit.
    """
    min_length = lengths.min(initial=capacity)
    open_bins: list[list[int]] = [[] for _ in range(capacity)]
    # Change in the sum of squares when a bin is removed from or added to each gap. New and closed bins do not count.
    remove_cost = np.append(np.full(capacity, _NO_BIN), 0)
    add_cost = (np.arange(capacity + 1) >= min_length).astype(np.int64)

    def update_costs(gap: int) -> None:
        count = len(open_bins[gap])
        remove_cost[gap], add_cost[gap] = (
            1 - 2 * count if count else _NO_BIN
        ), 1 + 2 * count

    bin_ids, n_bins = [], 0
    for length in lengths.tolist():
        gap_after = int((remove_cost[length:] + add_cost[:-length]).argmin())
        if (gap := gap_after + length) == capacity:
            bin_ids.append(n_bins)
            n_bins += 1
        else:
            bin_ids.append(open_bins[gap].pop())
            update_costs(gap)
        if gap_after >= min_length:
            open_bins[gap_after].append(bin_ids[-1])
            update_costs(gap_after)
    return np.array(bin_ids, np.int64)


def pack(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Run :func:`place`, then repack underfilled bins. This never uses more bins, and often uses fewer.

    The bins that the heuristic keeps open are left partly empty at the end of the input. All but the fullest bins are
    therefore repacked recursively, and the result is used if it saves at least one bin.
    """
    bin_ids = place(lengths, capacity)
    loads = np.bincount(bin_ids, lengths)
    if len(loads) * capacity - lengths.sum() < capacity:
        return bin_ids
    n_finalized = max(
        1, len(loads) // _KEEP_RATIO_DENOMINATOR, np.count_nonzero(loads == capacity)
    )
    repacked = np.argsort(np.argsort(-loads, kind="stable"))[bin_ids]
    needs_repack = repacked >= n_finalized
    repacked[needs_repack] = n_finalized + pack(lengths[needs_repack], capacity)
    return repacked if repacked.max() < bin_ids.max() else bin_ids


def pack_in_best_order(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Run :func:`pack` offline with up to two sort orders and return the assignment that uses fewer bins.

    In descending order, every item above half the capacity opens a bin up front, and the heuristic then uses up short
    items to balance the many gaps. The second order opens each such bin just before the items that would fill it.
    """
    best_bin_ids = None
    for priority in (lengths, np.minimum(2 * lengths, 2 * (capacity - lengths) + 1)):
        order = np.argsort(-priority, kind="stable")
        bin_ids = np.empty(len(lengths), np.int64)
        bin_ids[order] = pack(lengths[order], capacity)
        if best_bin_ids is None or bin_ids.max() < best_bin_ids.max():
            best_bin_ids = bin_ids
        if best_bin_ids.max(initial=-1) * capacity < lengths.sum():
            break
    return best_bin_ids
