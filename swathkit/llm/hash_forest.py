"""An LSH forest for nearest-neighbour search over the vectors of one shard.

The index and its search follow Bawa, Condie and Ganesan, "LSH Forest" (2005). The stopping criterion follows
Aumüller, Christiani, Pagh and Vesterli, "PUFFINN" (2019).
"""

import math

import numpy as np

from swathkit.llm.arrays import concat_ranges

# Each entry packs tree index, hash and row index into one integer, high bits first, so one sort orders every tree.
TREE_BITS, HASH_BITS, ROW_BITS = 8, 38, 18


class LSHForest:
    """An LSH index that stores each tree as a sorted array of random-hyperplane hashes, with one bit per plane."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int, seed: int):
        if trees > 1 << TREE_BITS or len(ids) > 1 << ROW_BITS:
            raise ValueError(
                f"A forest holds at most {1 << TREE_BITS} trees of {1 << ROW_BITS} vectors."
            )
        self.ids, self.vectors = ids, vectors
        self.center = vectors.mean(axis=0)
        radii = np.linalg.norm(vectors - self.center, axis=1)
        self.least_radius = float(radii.min())
        self.greatest_radius = float(radii.max())
        self.planes = np.random.default_rng(seed).standard_normal(
            (trees, vectors.shape[1], HASH_BITS)
        )
        entries = self.hash_strings(vectors)
        entries |= np.arange(len(ids), dtype=np.uint64)[:, None]
        self.entries = entries.ravel()
        self.entries.sort()

    def hash_strings(self, vectors: np.ndarray) -> np.ndarray:
        """Hash each vector for each tree, returning packed entries with the row bits set to zero."""
        centered = vectors - self.center
        bit_values = 2.0 ** np.arange(ROW_BITS, ROW_BITS + HASH_BITS)
        hashes = np.empty((len(vectors), len(self.planes)), np.uint64)
        for tree, planes in enumerate(self.planes):
            hashes[:, tree] = ((centered @ planes > 0) @ bit_values).astype(
                np.uint64
            ) | tree << (ROW_BITS + HASH_BITS)
        return hashes

    def _descend(self, hashes: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the insertion point of each hash and the length of the longest prefix shared with any entry."""
        positions = np.searchsorted(self.entries, hashes)
        adjacent_entries = self.entries.take([positions - 1, positions], mode="clip")
        return (
            positions,
            HASH_BITS
            - (int((adjacent_entries ^ hashes).min()) >> ROW_BITS).bit_length(),
        )

    def _bit_agreement(self, query: np.ndarray, distance: float) -> float:
        """Return a lower bound on the per-bit collision probability for vectors within ``distance`` of the query."""
        query_radius = float(np.linalg.norm(query - self.center))
        squared_diff = query_radius * query_radius - distance * distance
        radius = min(
            max(math.sqrt(max(squared_diff, 0)), self.least_radius),
            self.greatest_radius,
        )
        cosine = (
            (squared_diff + radius * radius) / (2 * query_radius * radius)
            if query_radius * radius > 0
            else -1
        )
        return 1 - math.acos(min(cosine, 1)) / math.pi if cosine > -1 else 0

    def search(
        self,
        query: np.ndarray,
        query_hashes: np.ndarray,
        exclude_id: int,
        k: int,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the ``k`` approximate nearest neighbours, excluding ``exclude_id``.

        Results are sorted by distance, then id. All trees are searched in lockstep, starting from the longest prefix
        match and shortening the prefix one bit at a time; a tree with a shorter match contributes once its depth is
        reached. The search stops when any vector as close as the k-th best would have been found with probability
        ``recall``. With a recall of 1 it continues to the roots, and the result is exact.
        """
        low, max_depth = self._descend(query_hashes)
        high = low
        unvisited = self.ids != exclude_id
        ids, distances = self.ids[:0], np.empty(0)
        for depth in range(max_depth, -1, -1):
            suffix_mask = np.uint64((1 << (ROW_BITS + HASH_BITS - depth)) - 1)
            new_low = np.searchsorted(self.entries, query_hashes & ~suffix_mask)
            new_high = np.searchsorted(
                self.entries, query_hashes | suffix_mask, "right"
            )
            new_positions = concat_ranges(
                np.append(new_low, high), np.append(low - new_low, new_high - high)
            )
            low, high = new_low, new_high
            is_candidate = np.zeros_like(unvisited)
            is_candidate[self.entries[new_positions] & (1 << ROW_BITS) - 1] = True
            rows = np.flatnonzero(is_candidate & unvisited)
            unvisited[rows] = False
            new_distances = np.sqrt(np.square(self.vectors[rows] - query).sum(axis=1))
            ids, distances = _top_k_nearest(
                np.append(ids, self.ids[rows]), np.append(distances, new_distances), k
            )
            if len(ids) == k:
                miss_probability = (
                    1 - self._bit_agreement(query, float(distances[-1])) ** depth
                ) ** len(query_hashes)
                if miss_probability < 1 - recall:
                    break
        return ids, distances


def _top_k_nearest(
    ids: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        within_cutoff = distances <= np.partition(distances, k - 1)[k - 1]
        ids = ids[within_cutoff]
        distances = distances[within_cutoff]
    order = np.lexsort((ids, distances))[:k]
    return ids[order], distances[order]
