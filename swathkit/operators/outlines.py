"""Vectorized polygon operations that :mod:`swathkit.operators.dissolve` tasks apply to each batch of map tiles.

A region is stored as a list of edges directed west to east, each with the ``side`` on which the region lies: +1 above,
-1 below. Vertical edges are implicit. A point is inside if its winding number, the sum of the sides of the edges below
it, is positive. Overlaying regions is therefore a concatenation, and area is a sum over edges. Each edge carries its
region's index in ``owner``, so a single call can process every region in a batch.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Y coordinates within this many degrees (about 0.1 micrometres) are treated as equal.
TOLERANCE = 1e-12

_EDGES_PER_CHUNK = 4096
# For groups with at most this many regions and edges, pairwise edge comparison is faster than computing the union.
_FEW_REGIONS, _FEW_EDGES = 16, 96


class Edges(NamedTuple):
    """Parallel arrays with one element per edge; ``x1 < x2``."""

    owner: np.ndarray
    x1: np.ndarray
    y1: np.ndarray
    x2: np.ndarray
    y2: np.ndarray
    side: np.ndarray

    def take(self, index: np.ndarray) -> "Edges":
        """Select edges by index array or boolean mask."""
        return Edges(*(values[index] for values in self))

    def cut(self, left: np.ndarray, right: np.ndarray) -> "Edges":
        """Trim each edge to a longitude range. Untrimmed endpoints keep their exact y coordinate."""
        slope = (self.y2 - self.y1) / (self.x2 - self.x1)
        y_left, y_right = (
            np.where(x == self.x2, self.y2, self.y1 + slope * (x - self.x1))
            for x in (left, right)
        )
        return Edges(self.owner, left, y_left, right, y_right, self.side)

    def areas(self) -> np.ndarray:
        """Return each edge's signed contribution to its region's area."""
        return -self.side * (self.x2 - self.x1) * (self.y1 + self.y2) / 2


def concatenate(*parts: Edges) -> Edges:
    """Concatenate the edges of all ``parts``."""
    return Edges(*map(np.concatenate, zip(*parts)))


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key changes."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return starts


def parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def _argsort_within_groups(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Argsort by group, then value. Two plain sorts are several times faster than ``np.lexsort``."""
    by_value = np.argsort(value)
    return by_value[
        np.sort((group[by_value] << 32) | np.arange(len(value))) & 0xFFFFFFFF
    ]


def polygon_edges(polygons: pa.ListArray) -> Edges:
    """Convert polygons of either winding order to edges, with the polygon index as ``owner``."""
    rings = polygons.flatten()
    positions = rings.flatten()
    coords = positions.values.to_numpy(zero_copy_only=False)
    offsets = positions.offsets.to_numpy()[:-1]
    x = coords[offsets]
    y = coords[offsets + 1]
    ring_ids = parent_indices(rings)
    polygon_ids = parent_indices(polygons)

    # Close each ring by linking its last vertex to its first. An open ring would corrupt the sums for the whole batch.
    next_vertex = np.arange(len(x)) + 1
    is_first = run_start_mask(ring_ids)
    next_vertex[np.roll(is_first, -1)] = np.flatnonzero(is_first)
    start = np.flatnonzero(x != x[next_vertex])
    end, ring = next_vertex[start], ring_ids[start]
    eastward = x[start] < x[end]
    west = np.where(eastward, start, end)
    east = np.where(eastward, end, start)
    edges = Edges(
        polygon_ids[ring],
        x[west],
        y[west],
        x[east],
        y[east],
        np.where(eastward, 1, -1).astype(np.int8),
    )
    is_ccw = np.bincount(ring, edges.areas(), len(rings)) > 0
    is_shell = run_start_mask(polygon_ids)
    return edges._replace(
        side=np.where((is_ccw == is_shell)[ring], edges.side, -edges.side)
    )


def clip(
    edges: Edges,
    south: np.ndarray,
    north: np.ndarray,
    west: np.ndarray,
    east: np.ndarray,
) -> Edges:
    """Clip each region to its owner's bounding box. Segments above or below the box are clamped to its border."""
    left = np.maximum(edges.x1, west[edges.owner])
    right = np.minimum(edges.x2, east[edges.owner])
    inside = left < right
    owner, x1, y1, x2, y2, side = edges.take(inside).cut(left[inside], right[inside])
    y_start, y_end = (np.clip(y, south[owner], north[owner]) for y in (y1, y2))
    dx_dy = np.divide(x2 - x1, y2 - y1, out=np.zeros_like(x1), where=y_start != y_end)
    x_entry = np.clip(x1 + dx_dy * (y_start - y1), x1, x2)
    x_exit = np.where(
        (y_end == y2) | (y_start == y_end),
        x2,
        np.clip(x1 + dx_dy * (y_end - y1), x_entry, x2),
    )
    segments = (
        Edges(owner, x1, y_start, x_entry, y_start, side),
        Edges(owner, x_entry, y_start, x_exit, y_end, side),
        Edges(owner, x_exit, y_end, x2, y_end, side),
    )
    return concatenate(*(segment.take(segment.x1 < segment.x2) for segment in segments))


def _split_into_slabs(
    cuts: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split items spanning ``cuts[first]`` to ``cuts[last]``, returning each piece's item, slab, left and right."""
    counts = last - first
    item = np.repeat(np.arange(len(counts)), counts)
    slab = np.arange(len(item)) + (last - np.cumsum(counts))[item]
    return item, slab, cuts[slab], cuts[slab + 1]


def _distinct_cuts(group: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's distinct longitudes, sorted by group then value, and each input's index into them."""
    order = _argsort_within_groups(group, x)
    is_new = run_start_mask(group[order], x[order])
    inverse = np.empty(len(x), np.int64)
    inverse[order] = np.cumsum(is_new) - 1
    return x[order][is_new], inverse


def _find_crossings(
    pieces: Edges, gap_left: np.ndarray, gap_right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and crossing longitudes of pieces that cross the piece below, given the gaps to it."""
    crossed = np.flatnonzero(np.minimum(gap_left, gap_right) < -TOLERANCE)
    x1, x2 = pieces.x1[crossed], pieces.x2[crossed]
    x = x1 + (x2 - x1) * gap_left[crossed] / (gap_left[crossed] - gap_right[crossed])
    is_inside = (x1 < x) & (x < x2)
    return crossed[is_inside], x[is_inside]


def _coverage_transitions(side: np.ndarray, gap: np.ndarray) -> np.ndarray:
    """Return +1 where coverage begins, -1 where it ends and 0 elsewhere, for pieces sorted south to north.

    Coincident pieces are treated as one, which merges touching regions and removes slivers.
    """
    run_starts = np.flatnonzero(gap > TOLERANCE)
    is_covered_above = (
        np.cumsum(side, dtype=np.int64)[np.append(run_starts[1:], len(side)) - 1] > 0
    )
    transitions = np.zeros_like(side)
    transitions[run_starts] = np.diff(is_covered_above.astype(np.int8), prepend=0)
    return transitions


def union(edges: Edges) -> Edges:
    """Compute the union for each owner, keeping only the edge segments on its boundary.

    Uses slab decomposition: the plane is split into vertical slabs at every vertex, and again wherever adjacent edges
    in a slab cross. Once a slab has no crossings, its edges are totally ordered, and the boundary edges are those where
    the winding number changes to or from zero. Only adjacent edges are compared, never all pairs.
    """
    cuts, cut_idx = _distinct_cuts(
        np.tile(edges.owner, 2), np.concatenate([edges.x1, edges.x2])
    )
    edge_idx, slab, left, right = _split_into_slabs(cuts, *np.split(cut_idx, 2))
    indexed_edges = edges._replace(owner=np.arange(len(edges.owner)))
    boundary = [indexed_edges.take(edge_idx[:0])]
    while len(edge_idx):
        # Sort the pieces in each slab from south to north.
        pieces = indexed_edges.take(edge_idx).cut(left, right)
        order = _argsort_within_groups(slab, pieces.y1 + pieces.y2)
        pieces, is_lowest = pieces.take(order), run_start_mask(slab[order])
        slab = np.cumsum(is_lowest) - 1
        gap_left, gap_right = (
            np.where(is_lowest, np.inf, np.diff(y, prepend=0))
            for y in (pieces.y1, pieces.y2)
        )

        # Emit the boundary pieces of slabs that have no crossings.
        crossed, crossing_x = _find_crossings(pieces, gap_left, gap_right)
        needs_split = (np.bincount(slab[crossed], minlength=slab[-1] + 1) > 0)[slab]
        transitions = _coverage_transitions(pieces.side, (gap_left + gap_right) / 2)
        boundary.append(
            pieces._replace(side=transitions).take((transitions != 0) & ~needs_split)
        )

        # Split the remaining slabs at their crossings for the next iteration.
        pending = pieces.take(needs_split)
        pending_slab = slab[needs_split]
        groups = np.concatenate([pending_slab, pending_slab, slab[crossed]])
        cuts, cut_idx = _distinct_cuts(
            groups, np.concatenate([pending.x1, pending.x2, crossing_x])
        )
        item, slab, left, right = _split_into_slabs(
            cuts, *np.split(cut_idx[: 2 * len(pending_slab)], 2)
        )
        edge_idx = pending.owner[item]

    merged = _merge_adjacent_pieces(concatenate(*boundary))
    return merged._replace(owner=edges.owner[merged.owner])


def _merge_adjacent_pieces(pieces: Edges) -> Edges:
    """Merge adjacent pieces with the same ``owner``, which here is the index of their source edge."""
    pieces = pieces.take(_argsort_within_groups(pieces.owner, pieces.x1))
    is_first = run_start_mask(pieces.owner, pieces.side) | (
        pieces.x1 != np.roll(pieces.x2, 1)
    )
    is_last = np.roll(is_first, -1)
    return pieces.take(is_first)._replace(x2=pieces.x2[is_last], y2=pieces.y2[is_last])


def simplify_horizontal_edges(edges: Edges) -> Edges:
    """Cancel overlapping horizontal edges with opposite sides, such as along a tile border, and merge the rest."""
    is_horizontal = edges.y1 == edges.y2
    h_edges = edges.take(is_horizontal)
    owner = np.tile(h_edges.owner, 2)
    y = np.tile(h_edges.y1, 2)
    x = np.concatenate([h_edges.x1, h_edges.x2])
    order = _argsort_within_groups(_distinct_cuts(owner, y)[1], x)
    owner, y, x = owner[order], y[order], x[order]
    # At a given latitude, the sum of sides changes only at edge endpoints.
    net_side = np.cumsum(
        np.concatenate([h_edges.side, -h_edges.side])[order], dtype=np.int64
    )
    run_ends = np.flatnonzero(np.roll(run_start_mask(owner, y, x), -1))
    changes = run_ends[run_start_mask(net_side[run_ends])]
    multiplicity = np.abs(net_side[changes[:-1]])
    start = np.repeat(changes[:-1], multiplicity)
    end = np.repeat(changes[1:], multiplicity)
    merged = Edges(
        owner[start],
        x[start],
        y[start],
        x[end],
        y[end],
        np.sign(net_side[start]).astype(np.int8),
    )
    return concatenate(edges.take(~is_horizontal), merged)


def _chunk_edges(edges: Edges) -> Iterator[Edges]:
    """Split edges into chunks on owner boundaries, to limit memory use on batches with complex shapes."""
    order = np.argsort(edges.owner, kind="stable")
    owners = edges.owner[order]
    starts = np.unique(np.searchsorted(owners, owners[::_EDGES_PER_CHUNK]))
    return map(edges.take, np.split(order, starts[1:]))


def union_by_group(edges: Edges, group_ids: np.ndarray, fan_in: int = 3) -> Edges:
    """Union the regions in each group, returning edges with the group ID as ``owner``.

    ``group_ids`` maps each owner to its group and must be sorted ascending. Regions are merged ``fan_in`` at a time in
    a tree reduction. Repeat passes nearly coincide and all intersect each other, so a single union would take
    quadratic time, whereas each level of the tree drops the edges that are already interior.
    """
    results = []
    while True:
        is_first = run_start_mask(group_ids)
        is_singleton = is_first & np.roll(is_first, -1)
        is_done = is_singleton[edges.owner]
        done = edges.take(is_done)
        edges = edges.take(~is_done)
        results.append(done._replace(owner=group_ids[done.owner]))
        if not len(edges.owner):
            return concatenate(*results)
        index = np.arange(len(group_ids))
        is_subgroup_start = (
            index - np.maximum.accumulate(index * is_first)
        ) % fan_in == 0
        subgroups = edges._replace(
            owner=(np.cumsum(is_subgroup_start) - 1)[edges.owner]
        )
        edges = concatenate(
            *(
                union(simplify_horizontal_edges(chunk))
                for chunk in _chunk_edges(subgroups)
            )
        )
        group_ids = group_ids[is_subgroup_start]


def compute_area_contributions(
    edges: Edges, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per owner, whether it is resolved and its area minus its overlaps with later owners in its group.

    By inclusion-exclusion, the contributions sum to the area of the union unless three regions overlap each other.
    Owners in such a group, or in a large group, are marked unresolved. ``group_ids`` must be sorted ascending, and y
    coordinates must be non-negative.
    """
    n_owners = len(group_ids)
    n_members = np.bincount(group_ids)
    areas = np.bincount(edges.owner, edges.areas(), n_owners)
    edges = edges.take(edges.y1 + edges.y2 > 0)
    n_edges = np.bincount(group_ids[edges.owner], minlength=len(n_members))
    is_resolved = (n_members <= _FEW_REGIONS) & (n_edges <= _FEW_EDGES)
    candidates = np.flatnonzero((is_resolved & (n_members > 1))[group_ids[edges.owner]])
    edges = edges.take(candidates[np.argsort(edges.owner[candidates], kind="stable")])

    # The intersection area of two regions is the signed sum, over all their edge pairs, of the area below both edges.
    first, last = (
        np.cumsum(np.bincount(index))[index]
        for index in (edges.owner, group_ids[edges.owner])
    )
    a = np.repeat(np.arange(len(first)), last - first)
    b = np.arange(len(a)) + (last - np.cumsum(last - first))[a]
    left = np.maximum(edges.x1[a], edges.x1[b])
    right = np.minimum(edges.x2[a], edges.x2[b])
    overlapping = np.flatnonzero(left < right)
    p, q = (
        edges.take(index[overlapping]).cut(left[overlapping], right[overlapping])
        for index in (a, b)
    )
    gap_left, gap_right = p.y1 - q.y1, p.y2 - q.y2
    gaps = np.abs(gap_left) + np.abs(gap_right)
    np.divide(
        gap_left**2 + gap_right**2, gaps, out=gaps, where=gap_left * gap_right < 0
    )
    area_below_both = (
        p.side * q.side * (p.x2 - p.x1) * (p.y1 + p.y2 + q.y1 + q.y2 - gaps) / 4
    )
    overlap_areas = np.bincount(
        p.owner * _FEW_REGIONS + q.owner - p.owner,
        area_below_both,
        n_owners * _FEW_REGIONS,
    )

    # Bit n of an owner's bitmask is set if it overlaps the nth owner after it.
    owner, offset = np.nonzero(
        overlap_areas.reshape(n_owners, _FEW_REGIONS)
        > TOLERANCE * np.abs(areas)[:, None]
    )
    overlap_bits = np.bincount(owner, 1 << offset, n_owners).astype(np.int64)
    is_resolved[
        group_ids[
            owner[(overlap_bits[owner] >> offset) & overlap_bits[owner + offset] > 0]
        ]
    ] = False
    return is_resolved[group_ids], areas - np.bincount(
        p.owner, area_below_both, n_owners
    )
