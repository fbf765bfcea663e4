"""Executor-side ring assembly for :mod:`swathkit.operators.boundaries`: join edges into pieces, and pieces into rings.

A region clipped to a tile or block is closed by *seams*, horizontal edges along its south and north borders. Vertical
edges are always implicit. A *piece* is a polyline of the actual boundary within one tile, oriented with the interior
on its left. A *strand* is a chain of pieces that does not yet form a closed ring.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple

import numpy as np

from swathkit.operators.outlines import TOLERANCE, Edges, simplify_horizontal_edges


class Frame(NamedTuple):
    """The bounds of a tile or block, with a unique ``name``."""

    name: str
    west: float
    east: float
    south: float
    north: float


@dataclass(frozen=True)
class Piece:
    """A boundary polyline at index ``place`` in a ``strand``, or a seam if ``name`` is None.

    The full vertex list, ``line``, is not shuffled for stitching, which needs only ``tips`` (the first two and last
    two vertices) and ``bulge`` (the signed area between the polyline and its chord). Once the strand is closed, each
    piece records the ``ring_area`` and which of its endpoints are corners. The last piece also stores the ring's
    ``closing`` vertex.
    """

    tips: list
    name: str | None = None
    strand: str | None = None
    place: int = 0
    bulge: float = 0.0
    line: list | None = None
    ring_area: float | None = None
    starts_at_corner: bool = True
    ends_at_corner: bool = True
    closing: list | None = None


def _corner_indices(ring: np.ndarray, is_removable: np.ndarray) -> np.ndarray:
    """Return an open ring's vertex indices, excluding removable duplicate and collinear vertices left by clipping."""
    indices = np.arange(len(ring))
    while len(indices) >= 3:
        vertices = ring[indices]
        incoming = vertices - np.roll(vertices, 1, axis=0)
        outgoing = np.roll(vertices, -1, axis=0) - vertices
        is_redundant = is_removable[indices] & (
            np.abs(incoming).max(axis=1) < 100 * TOLERANCE
        )
        if not is_redundant.any():
            cross_product = (
                incoming[:, 0] * outgoing[:, 1] - incoming[:, 1] * outgoing[:, 0]
            )
            is_redundant = is_removable[indices] & (
                np.abs(cross_product) <= TOLERANCE * np.hypot(*(incoming + outgoing).T)
            )
            # Each end of a tiny edge can look collinear because of the other, so avoid dropping neighbours together.
            is_redundant &= is_redundant.all() | ~np.roll(is_redundant, 1)
        if not is_redundant.any():
            break
        indices = indices[~is_redundant]
    return indices


def _signed_area(line: np.ndarray) -> float:
    x, y = (line - line[0]).T
    return float(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def _orient_edges(edges: Edges, frame: Frame) -> tuple[np.ndarray, np.ndarray]:
    """Cancel opposing horizontal edges, then return the directed endpoints of the boundary edges and of the seams."""
    edges = simplify_horizontal_edges(edges._replace(owner=np.zeros_like(edges.owner)))
    endpoints = np.stack([edges.x1, edges.y1, edges.x2, edges.y2], axis=1).reshape(
        -1, 2, 2
    )
    endpoints = np.where(edges.side[:, None, None] > 0, endpoints, endpoints[:, ::-1])
    is_seam = (edges.y1 == edges.y2) & (
        (edges.y1 == frame.south) | (edges.y1 == frame.north)
    )
    return endpoints[~is_seam], endpoints[is_seam]


def _trace_paths(
    endpoints: np.ndarray, seams: np.ndarray, frame: Frame
) -> Iterator[tuple[list[int], bool]]:
    """Chain segments into paths within the frame, yielding each path's segment indices and whether it is closed.

    On each meridian, the n-th incoming segment from the south connects to the n-th outgoing one. Matching by rank
    closes every ring, even when rounding error leaves two endpoints slightly apart.
    """
    segments = np.concatenate([endpoints, seams])
    outgoing, incoming = (np.lexsort(segments[:, end].T[::-1]) for end in (0, 1))
    meridian = segments[incoming, 1, 0]
    is_inside = (
        (np.maximum(incoming, outgoing) < len(endpoints))
        & (frame.west < meridian)
        & (meridian < frame.east)
    )
    successor = dict(zip(incoming[is_inside].tolist(), outgoing[is_inside].tolist()))

    def pop_path(start: int) -> list[int]:
        path = [start]
        while path[-1] in successor:
            path.append(successor.pop(path[-1]))
        return path

    for start in np.setdiff1d(np.arange(len(endpoints)), outgoing[is_inside]).tolist():
        yield pop_path(start), False
    for start in list(successor):
        if start in successor:
            yield pop_path(start)[:-1], True


def _make_open_piece(name: str, line: np.ndarray) -> Piece:
    vertices = line.tolist()
    return Piece(
        vertices[:2] + vertices[2:][-2:],
        name,
        name,
        bulge=_signed_area(line),
        line=vertices,
    )


def trace_tile_pieces(edges: Edges, frame: Frame) -> Iterator[Piece]:
    """Yield the pieces and seams of an overlap-free region in one tile. A ring that touches no border is one piece."""
    endpoints, seams = _orient_edges(edges, frame)
    for piece_no, (path, is_closed) in enumerate(_trace_paths(endpoints, seams, frame)):
        name = f"{frame.name}.{piece_no}"
        line = endpoints[path].reshape(-1, 2)
        is_removable = np.ones(len(line), bool)
        is_removable[[0, -1]] = is_closed
        line = line[_corner_indices(line, is_removable)]
        if not is_closed:
            yield _make_open_piece(name, line)
        elif len(line) >= 3:
            yield Piece(
                [],
                name,
                name,
                line=line.tolist(),
                ring_area=_signed_area(line),
                closing=line[0].tolist(),
            )
    yield from map(Piece, seams.tolist())


def _close_ring(pieces: list[Piece]) -> Iterator[Piece]:
    """Yield a ring's pieces with its area, corner flags and closing vertex set, or nothing if it is degenerate."""
    ring = np.array([vertex for piece in pieces for vertex in piece.tips])
    last_indices = np.cumsum([len(piece.tips) for piece in pieces]) - 1
    first_indices = np.append(0, last_indices[:-1] + 1)
    corners = _corner_indices(
        ring, np.isin(np.arange(len(ring)), [first_indices, last_indices])
    ).tolist()
    if len(corners) >= 3:
        area = _signed_area(
            ring[np.column_stack([first_indices, last_indices]).ravel()]
        )
        corner_set = set(corners)
        area += sum(piece.bulge for piece in pieces)
        offset = int(np.searchsorted(last_indices, corners[0]))
        for piece, first, last in zip(pieces, first_indices, last_indices):
            # Rotate the ring so that its first piece contains a corner.
            place = (piece.place - offset) % len(pieces)
            corner_flags = {
                "starts_at_corner": first in corner_set,
                "ends_at_corner": last in corner_set,
            }
            closing = ring[corners[0]].tolist() if place == len(pieces) - 1 else None
            yield replace(
                piece, place=place, ring_area=area, closing=closing, **corner_flags
            )


def stitch(pieces: Iterable[Piece], frame: Frame) -> Iterator[Piece]:
    """Merge the strands of a frame's child tiles or blocks, and yield the pieces and seams of the whole frame.

    Opposing seams cancel out. Any remainder inside the frame is part of the actual boundary and becomes a new piece.
    """
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.strand or "", piece.place))
    strands = {
        name: list(group)
        for name, group in groupby(sorted_pieces, key=lambda piece: piece.strand)
    }
    start, y, end, _ = (
        np.array([seam.tips for seam in strands.pop(None, [])]).reshape(-1, 4).T
    )
    west = np.minimum(start, end)
    east = np.maximum(start, end)
    side = np.sign(end - start).astype(np.int8)
    boundary_edges, seams = _orient_edges(
        Edges(np.zeros(len(y), np.int64), west, y, east, y, side), frame
    )
    strands = [
        *strands.values(),
        *(
            [_make_open_piece(f"{frame.name}.{n}", line)]
            for n, line in enumerate(boundary_edges)
        ),
    ]

    endpoints = np.array(
        [(strand[0].tips[0], strand[-1].tips[-1]) for strand in strands]
    ).reshape(-1, 2, 2)
    for path, is_closed in _trace_paths(endpoints, seams, frame):
        joined = [piece for strand_no in path for piece in strands[strand_no]]
        joined = [
            replace(piece, strand=joined[0].name, place=place)
            for place, piece in enumerate(joined)
        ]
        yield from _close_ring(joined) if is_closed else joined
    yield from map(Piece, seams.tolist())
