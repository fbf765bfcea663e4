"""Shortest-pack-first histogram packing (Krell, Kosec, Perez and Fitzgibbon, "Efficient sequence packing", 2021)."""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

# The contents of a pack as (length, repeats) pairs, in descending order of length.
Pattern = tuple[tuple[int, int], ...]


class Slot(NamedTuple):
    """Placement of the pieces of a given ``length`` with ranks from ``first_rank`` up to but excluding ``end_rank``.

    The pieces fill consecutive sequences starting at ``first_sequence``. Each sequence holds ``repeats`` of them,
    stored contiguously from ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    repeats: int
    first_offset: int


def _extend_pattern(pattern: Pattern, length: int, repeats: int) -> Pattern:
    if pattern and pattern[-1][0] == length:
        return (*pattern[:-1], (length, pattern[-1][1] + repeats))
    return (*pattern, (length, repeats))


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Pack a histogram of piece lengths, each from 1 to ``capacity``, and return the number of packs per pattern.

    Lengths are placed in descending order, always into the packs with the most free space. All packs with the same
    pattern are updated at once, so the running time depends on the capacity rather than the number of pieces. Pieces
    that fit in no existing pack go into new packs, with as many per pack as will fit.
    """
    packs: list[tuple[int, Pattern, int]] = []

    def push_packs(pack_length: int, pattern: Pattern, count: int) -> None:
        if count and pattern[-1][1]:
            heapq.heappush(packs, (pack_length, pattern, count))

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0][0] + length <= capacity:
            pack_length, pattern, count = heapq.heappop(packs)
            n_placed = min(count, remaining)
            push_packs(pack_length, pattern, count - n_placed)
            push_packs(
                pack_length + length, _extend_pattern(pattern, length, 1), n_placed
            )
            remaining -= n_placed
        repeats = capacity // length
        push_packs(repeats * length, ((length, repeats),), remaining // repeats)
        push_packs(remaining % repeats * length, ((length, remaining % repeats),), 1)

    counts = Counter()
    for _, pattern, count in sorted(packs, reverse=True):
        counts[pattern] += count
    return counts


def assign_slots(patterns: Mapping[Pattern, int]) -> Iterator[Slot]:
    """Number the packs from 0, and assign each length's ranks to them in that order."""
    next_rank, next_sequence = Counter(), 0
    for pattern, count in patterns.items():
        offset = 0
        for length, repeats in pattern:
            yield Slot(
                length,
                next_rank[length],
                next_rank[length] + count * repeats,
                next_sequence,
                repeats,
                offset,
            )
            next_rank[length] += count * repeats
            offset += length * repeats
        next_sequence += count
