"""NumPy views of Arrow batches of text, and the hashing that operators do on them inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio: an odd multiplier that spreads consecutive numbers evenly.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# Masks that keep the first 0 to 8 bytes of a little-endian word.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each run begins when runs of these lengths are laid end to end."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``[start, start + length)``, one range after the other."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def change_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first one does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """For every position, the eight bytes that start there as one number. Bytes beyond the end are zero."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all bytes of each span."""
    counts = np.maximum((ends - starts + 7) // 8, 1)
    skips = 8 * concat_ranges(np.zeros_like(starts), counts)
    left = np.minimum(np.repeat(ends - starts, counts) - skips, 8)
    chunks = (
        uint64_windows(data)[np.repeat(starts, counts) + skips] & LOW_BYTE_MASKS[left]
    )
    return np.add.reduceat(
        mix64(chunks + (skips + left).astype(np.uint64) * GOLDEN_GAMMA),
        start_offsets(counts),
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int = 1 << 19) -> Iterator[slice]:
    """Cut a batch into runs of rows with about ``max_bytes`` of text, to bound the arrays made from them."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    cuts = [
        *np.flatnonzero(change_mask(start_offsets(lengths) // max_bytes)).tolist(),
        len(texts),
    ]
    return map(slice, cuts, cuts[1:])


@dataclass(frozen=True)
class Texts:
    """The bytes of several texts in one array. A line feed follows each text, at its place in ``ends``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """From strings or binary values without nulls."""
        lines = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        lengths = pc.binary_length(lines).to_numpy().astype(np.int64)
        starts = start_offsets(lengths)
        return cls(
            np.frombuffer(lines.buffers()[2], np.uint8, lengths.sum()),
            starts,
            starts + lengths - 1,
        )

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """The starts and ends of the runs of bytes between ASCII white space."""
        solid = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        edges = np.flatnonzero(np.diff(solid, prepend=False))
        return edges[::2], edges[1::2]

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text in which each position lies."""
        return np.searchsorted(self.ends, positions)
