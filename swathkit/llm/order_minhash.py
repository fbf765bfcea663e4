"""Order MinHash sketches (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swathkit.llm.arrays import (
    GOLDEN_GAMMA,
    Texts,
    change_mask,
    hash_spans,
    concat_ranges,
    mix64,
    start_offsets,
)

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def hash_labelled_shingles(
    words: np.ndarray, counts: np.ndarray, shingle_size: int, min_shingles: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each shingle with its occurrence index within its text, and return the hashes and the count per text.

    Texts are padded so that every word appears in ``shingle_size`` shingles and every text has at least
    ``min_shingles`` shingles.
    """
    n_shingles = np.maximum(counts + shingle_size - 1, min_shingles)
    padded = np.zeros(n_shingles.sum() + shingle_size - 1, np.uint64)
    padded[concat_ranges(start_offsets(n_shingles) + shingle_size - 1, counts)] = words
    hashes = padded
    for offset in range(1, shingle_size):
        hashes = hashes[:-1] * GOLDEN_GAMMA + padded[offset:]
    hashes = mix64(hashes)

    per_text_hashes = hashes + np.repeat(
        np.arange(len(counts), dtype=np.uint64), n_shingles
    )
    order = np.argsort(per_text_hashes, kind="stable")
    positions = np.arange(len(order), dtype=np.uint64)
    hashes[order] += positions - np.maximum.accumulate(
        positions * change_mask(per_text_hashes[order])
    )
    return mix64(hashes), n_shingles


@dataclass(frozen=True)
class OrderMinHash:
    """Computes sketches of ``n_keys`` keys for finding candidate near duplicates.

    Each key has its own hash function and combines the ``picks`` shingles with the smallest hashes, in text order. Two
    texts share a key if they have the same minimum shingles in the same order. Texts that share at least ``min_shared``
    keys are a candidate pair.

    The defaults are tuned for a word edit similarity of 0.8. Editing every fifth word leaves no 5-gram intact, but
    always preserves 60% of the bigrams. Provided the shared bigrams keep their order, the false negative rate is below
    1 in 1,000 for such texts, and below 1 in 1,000,000 at a similarity of 0.85.
    """

    shingle_words: int = 2
    picks: int = 3
    n_keys: int = 128
    min_shared: int = 2
    seed: int = 0

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 32-bit hashes of all lowercased words, and the word count per text."""
        flat_texts = Texts.of(pc.utf8_lower(texts))
        starts, ends = flat_texts.words()
        counts = np.diff(np.searchsorted(starts, flat_texts.ends), prepend=0)
        return hash_spans(flat_texts.data, starts, ends).astype(np.int32), counts

    def sketches(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return a matrix with one row of sketch keys per text."""
        shingles, n_shingles = hash_labelled_shingles(
            words, counts, self.shingle_words, self.picks
        )
        starts = start_offsets(n_shingles)
        positions = np.arange(len(shingles), dtype=np.uint64)
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 64, size=self.n_keys, dtype=np.uint64
            )
            | 1
        )
        min_positions = np.empty((self.picks, len(counts), self.n_keys), np.int64)
        for key_index, multiplier in enumerate(multipliers):
            hashes = shingles * multiplier
            hashes &= ~_LOW_32_BITS_MASK
            hashes |= positions
            for pick in min_positions:
                pick[:, key_index] = (
                    np.minimum.reduceat(hashes, starts) & _LOW_32_BITS_MASK
                )
                hashes[pick[:, key_index]] = np.iinfo(np.uint64).max
        keys = multipliers
        for sorted_positions in np.sort(min_positions, axis=0):
            keys = mix64(keys + shingles[sorted_positions])
        return keys.view(np.int64)
