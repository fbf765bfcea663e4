"""Min-cost token flow that meets the quotas of one group of overlapping sources with minimal repetition."""

from collections import deque
from collections.abc import Mapping

Source = str | None
SourcePattern = tuple[Source, ...]

# Number of cost steps per epoch over a pattern. The pattern's marginal token cost rises by one at each step.
_STEPS_PER_EPOCH = 8


class _FlowNetwork:
    """Tracks the flow from each pattern to its sources, and each source's remaining demand."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.wanted = dict(quotas)
        self.inflow: dict[Source, dict[SourcePattern, int]] = {
            source: {} for source in quotas
        }
        self.dead_ends: set[Source] = set()

    def _path_from(self, start: SourcePattern) -> list[tuple[SourcePattern, Source]]:
        """Find an augmenting path to a source with unmet demand. Each later arc reroutes flow from the previous source."""
        visited = set()
        queue = deque([(start, [])])
        while queue:
            pattern, path = queue.popleft()
            for source in sorted(pattern, key=self.wanted.get, reverse=True):
                if source in visited or source in self.dead_ends:
                    continue
                visited.add(source)
                extended_path = [*path, (pattern, source)]
                if self.wanted[source]:
                    return extended_path
                queue.extend(
                    (supplier, extended_path)
                    for supplier, flow in self.inflow[source].items()
                    if flow
                )
        self.dead_ends |= visited
        return []

    def push(self, start: SourcePattern, supply: int) -> int:
        """Route up to ``supply`` additional tokens from a pattern, and return the number routed."""
        remaining = supply
        while remaining and (path := self._path_from(start)):
            reverse_arcs = [
                (pattern, source) for (_, source), (pattern, _) in zip(path, path[1:])
            ]
            target = path[-1][1]
            bottleneck = min(
                remaining,
                self.wanted[target],
                *(self.inflow[source][pattern] for pattern, source in reverse_arcs),
            )
            for pattern, source in path:
                self.inflow[source][pattern] = (
                    self.inflow[source].get(pattern, 0) + bottleneck
                )
            for pattern, source in reverse_arcs:
                self.inflow[source][pattern] -= bottleneck
            self.wanted[target] -= bottleneck
            remaining -= bottleneck
        return supply - remaining


def route_tokens(
    sizes: Mapping[SourcePattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[SourcePattern, list[int]]:
    """Return the number of tokens each pattern supplies to each of its sources in a min-cost max-flow.

    A pattern supplies up to ``max_epochs`` times its size through parallel arcs of increasing cost, so repetition is
    spread as evenly as the memberships allow. All other arcs have zero cost. Any augmenting path from the cheapest
    supply arc that has one is therefore a shortest path, and successive shortest paths use those arcs in cost order.
    """
    network = _FlowNetwork(quotas)
    supplied = dict.fromkeys(sizes, 0)
    for cost in range(1, max_epochs * _STEPS_PER_EPOCH + 1):
        for pattern, size in sizes.items():
            supplied[pattern] += network.push(
                pattern, size * cost // _STEPS_PER_EPOCH - supplied[pattern]
            )
    return {
        pattern: [network.inflow[source].get(pattern, 0) for source in pattern]
        for pattern in sizes
    }
