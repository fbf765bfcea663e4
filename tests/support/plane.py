"""Brute-force reference implementations of planar geometry, using different algorithms from the library."""

from itertools import pairwise

import numpy as np


def edges_of(rings: list) -> np.ndarray:
    """Return edges as rows of (x1, y1, x2, y2). A single point becomes a zero-length edge."""
    return np.array(
        [
            [*a[:2], *b[:2]]
            for ring in rings
            for a, b in pairwise(ring if len(ring) > 1 else ring * 2)
        ],
        float,
    )


def bounds(geometry: list) -> tuple[float, float, float, float]:
    """Return the bounding box as (south, north, west, east)."""
    x, y = np.array(
        [xy[:2] for rings in geometry for ring in rings for xy in ring], float
    ).T
    return float(y.min()), float(y.max()), float(x.min()), float(x.max())


def box_shape(south: float, north: float, west: float, east: float) -> list:
    return [
        [[[west, south], [east, south], [east, north], [west, north], [west, south]]]
    ]


def _contains_point(edges: np.ndarray, x: float, y: float) -> bool:
    x1, y1, x2, y2 = edges[(edges[:, 1] > y) != (edges[:, 3] > y)].T
    return np.count_nonzero(x1 + (y - y1) / (y2 - y1) * (x2 - x1) > x) % 2 == 1


def _any_edges_intersect(a: np.ndarray, b: np.ndarray) -> bool:
    p = a[:, None, :2]
    q = a[:, None, 2:]
    r = b[None, :, :2]
    s = b[None, :, 2:]

    def orientation(u, v, w):
        return np.sign(
            (v - u)[..., 0] * (w - u)[..., 1] - (v - u)[..., 1] * (w - u)[..., 0]
        )

    bboxes_overlap = (
        (np.minimum(p, q) <= np.maximum(r, s)) & (np.minimum(r, s) <= np.maximum(p, q))
    ).all(axis=-1)
    return bool(
        (
            bboxes_overlap
            & (orientation(p, q, r) * orientation(p, q, s) <= 0)
            & (orientation(r, s, p) * orientation(r, s, q) <= 0)
        ).any()
    )


def shapes_intersect(
    polygons: list, other: list, other_has_interior: bool = True
) -> bool:
    return any(
        _contains_point(a, *b[0, :2])
        or (other_has_interior and _contains_point(b, *a[0, :2]))
        or _any_edges_intersect(a, b)
        for b in map(edges_of, other)
        for a in map(edges_of, polygons)
    )


def _find_edge_intersections(edges: np.ndarray) -> np.ndarray:
    origins = edges[:, :2]
    directions = edges[:, 2:] - edges[:, :2]
    intersections = []
    with np.errstate(all="ignore"):
        for p, d in zip(origins, directions):
            cross, offset = (
                d[0] * directions[:, 1] - d[1] * directions[:, 0],
                origins - p,
            )
            t = (
                offset[:, 0] * directions[:, 1] - offset[:, 1] * directions[:, 0]
            ) / cross
            u = (offset[:, 0] * d[1] - offset[:, 1] * d[0]) / cross
            intersections.append(p + d * t[(0 < t) & (t < 1) & (0 < u) & (u < 1), None])
    return np.vstack(intersections)


def _drop_interior_points(points: np.ndarray, polygons: list[np.ndarray]) -> np.ndarray:
    """Drop points that lie strictly on the same side of every edge of some polygon, and are therefore inside it."""
    for edges in polygons:
        offset = points[:, None] - edges[:, :2]
        directions = edges[:, 2:] - edges[:, :2]
        cross = directions[:, 0] * offset[..., 1] - directions[:, 1] * offset[..., 0]
        points = points[(cross.min(axis=1) < 1e-9) & (cross.max(axis=1) > -1e-9)]
    return points


def union_area_and_centroid(
    geometries: list, clip_bbox: tuple | None = None
) -> tuple[float, float, float]:
    """Compute the union's area and centroid using horizontal scanlines between all vertices and edge intersections."""
    polygons = [edges_of(rings) for geometry in geometries for rings in geometry]
    edges = np.vstack(polygons)
    polygon_ids = np.repeat(np.arange(len(polygons)), list(map(len, polygons)))
    south, north, west, east = clip_bbox or (-np.inf, np.inf, -np.inf, np.inf)
    all_edges = (
        np.vstack([edges, edges_of(box_shape(*clip_bbox)[0])]) if clip_bbox else edges
    )
    event_points = _drop_interior_points(
        np.vstack([edges[:, :2], _find_edge_intersections(all_edges)]),
        sorted(polygons, key=len),
    )
    slab_bounds = np.unique(np.clip(event_points[:, 1], south, north))

    area = x_moment = y_moment = 0.0
    for low, high in pairwise(slab_bounds):
        # Two-point Gaussian quadrature integrates the quadratic moments exactly.
        for y in (low + high) / 2 + np.array([-1, 1]) * (high - low) / 12**0.5:
            crosses_scanline = (edges[:, 1] > y) != (edges[:, 3] > y)
            x1, y1, x2, y2 = edges[crosses_scanline].T
            x = np.clip(x1 + (y - y1) / (y2 - y1) * (x2 - x1), west, east)
            spans = x[np.lexsort((x, polygon_ids[crosses_scanline]))].reshape(-1, 2)
            starts, ends = spans[np.argsort(spans[:, 0])].T
            ends = np.maximum.accumulate(ends)
            starts[1:] = np.maximum(starts[1:], ends[:-1])
            span_areas = (ends - starts) * (high - low) / 2
            area += span_areas.sum()
            x_moment += span_areas @ (starts + ends) / 2
            y_moment += span_areas.sum() * y
    return (
        float(area),
        float(x_moment / (area or np.nan)),
        float(y_moment / (area or np.nan)),
    )


def signed_area(ring: list) -> float:
    """Return the signed area of a ring, positive if it is counterclockwise."""
    return sum((x1 - x2) * (y1 + y2) for (x1, y1), (x2, y2) in pairwise(ring)) / 2


def outline_area(geometry: list) -> float:
    """Return the area after asserting that rings are closed, shells are counterclockwise and holes lie inside them."""
    for shell, *holes in geometry:
        assert all(ring[0] == ring[-1] and len(ring) >= 4 for ring in (shell, *holes))
        assert signed_area(shell) > 0
        assert all(
            signed_area(hole) < 0
            and _contains_point(edges_of([shell]), *np.mean(hole[:2], axis=0))
            for hole in holes
        )
    return sum(signed_area(ring) for rings in geometry for ring in rings)


def convex_hull(positions: list) -> list:
    """Return the convex hull as a closed ring, using the gift wrapping algorithm."""
    points = sorted({tuple(xy) for xy in positions})
    ring = [points[0]]
    while len(ring) == 1 or ring[-1] != ring[0]:
        (x, y), best = ring[-1], ring[-1]
        for point in points:
            ax = best[0] - x
            ay = best[1] - y
            bx = point[0] - x
            by = point[1] - y
            if (ax * by - ay * bx, ax * ax + ay * ay) < (0, bx * bx + by * by):
                best = point
        ring.append(best)
    return ring


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component and the shortest-path hop count to it."""
    neighbors = {node: set() for node in nodes}
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    visited = {}
    for root in sorted(neighbors):
        frontier, hops = set() if root in visited else {root}, 0
        while frontier:
            visited |= dict.fromkeys(frontier, (root, hops))
            frontier, hops = {
                neighbor
                for node in frontier
                for neighbor in neighbors[node]
                if neighbor not in visited
            }, hops + 1
    return visited
