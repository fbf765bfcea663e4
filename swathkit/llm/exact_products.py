"""Exact integer dot products at the speed of floating-point matrix multiplication.

A double represents every integer below 2**53 exactly, so a matrix product is exact regardless of BLAS summation order
as long as no partial sum can reach that limit. Larger integers are split into sufficiently small limbs (Ozaki, Ogita,
Oishi and Rump, "Error-free transformations of matrix multiplication", 2012).
"""

import numpy as np

_FLOAT64_PRECISION_BITS = 53


def _max_bit_length(values: np.ndarray) -> int:
    """Return the bit length of the largest absolute value."""
    return max(int(values.max(initial=1)), -int(values.min(initial=0))).bit_length()


def select_integer_dtype(n_terms: int, *factors: np.ndarray) -> type:
    """Return ``int64`` if summing ``n_terms`` products of ``factors`` cannot overflow, else ``object`` (Python ints)."""
    return (
        np.int64 if n_terms << sum(map(_max_bit_length, factors)) <= 1 << 63 else object
    )


def split_into_limbs(values: np.ndarray, limb_bits: int) -> list[np.ndarray]:
    """Split integers into base ``2**limb_bits`` limbs, least significant first, as doubles with the original sign."""
    signs = np.sign(values).astype(np.float64)
    magnitudes = np.abs(values).view(np.uint64)
    return [
        signs * (magnitudes >> shift & (1 << limb_bits) - 1)
        for shift in range(0, _max_bit_length(values), limb_bits)
    ]


def exact_dot_products(left: np.ndarray, right: np.ndarray, dtype: type) -> np.ndarray:
    """Compute ``left @ right.T`` exactly, with one float64 product per pair of limbs, accumulated in ``dtype``."""
    limb_bits = (_FLOAT64_PRECISION_BITS - (left.shape[1] - 1).bit_length()) // 2
    total = np.zeros((len(left), len(right)), dtype)
    right_limbs = split_into_limbs(right, limb_bits)
    for i, left_limb in enumerate(split_into_limbs(left, limb_bits)):
        for j, right_limb in enumerate(right_limbs):
            total += (left_limb @ right_limb.T).astype(np.int64).astype(
                dtype, copy=False
            ) << limb_bits * (i + j)
    return total


def nearest_entries(
    points: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest entry and its squared Euclidean distance. Ties go to the first entry."""
    widest_operand = max(points, entries, key=_max_bit_length)
    dtype = select_integer_dtype(4 * points.shape[1], widest_operand, widest_operand)
    point_sq_norms, entry_sq_norms = (
        (vectors.astype(dtype) ** 2).sum(axis=1) for vectors in (points, entries)
    )
    scores = entry_sq_norms - 2 * exact_dot_products(points, entries, dtype)
    nearest_indices = scores.argmin(axis=1)
    return (
        nearest_indices,
        point_sq_norms + scores[np.arange(len(points)), nearest_indices],
    )
