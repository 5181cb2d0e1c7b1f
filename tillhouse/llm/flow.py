"""Min-cost flow for filling source quotas from documents that may belong to several sources."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping

# The sources that a document belongs to.
SourcePattern = tuple[int, ...]


def min_cost_flow(
    pattern_sizes: Mapping[SourcePattern, int],
    quotas: Mapping[int, int],
    max_repeats: int,
) -> dict[tuple[SourcePattern, int], int]:
    """Return the flow per (pattern, source) that maximizes the total with the least repetition.

    In the network, each pattern has ``max_repeats`` incoming arcs with capacity equal to its size,
    one per pass over its documents, and each pass costs more than the previous one. Arcs from a
    pattern to its sources have zero cost, and each source's outflow is capped at its quota. Since
    only the first arc of a path has a cost, successive shortest paths are the augmenting paths of
    the first pass, then of the second, and so on. This is optimal for any convex repetition cost.
    """
    remaining_quotas = dict(quotas)
    flows: dict[int, dict[SourcePattern, int]] = {source: {} for source in quotas}
    for _ in range(max_repeats):
        # Process patterns with the fewest sources first to reduce rerouting.
        for pattern in sorted(
            pattern_sizes, key=lambda sources: (len(sources), sources)
        ):
            supply = pattern_sizes[pattern]
            while supply and (
                path := _find_augmenting_path(pattern, flows, remaining_quotas)
            ):
                reverse_arcs = [
                    (supplier, source)
                    for (_, source), (supplier, _) in zip(path, path[1:])
                ]
                last_source = path[-1][1]
                amount = min(
                    supply,
                    remaining_quotas[last_source],
                    *(flows[s][supplier] for supplier, s in reverse_arcs),
                )
                for supplier, source in path:
                    flows[source][supplier] = flows[source].get(supplier, 0) + amount
                for supplier, source in reverse_arcs:
                    flows[source][supplier] -= amount
                supply, remaining_quotas[last_source] = (
                    supply - amount,
                    remaining_quotas[last_source] - amount,
                )
    return {
        (pattern, source): amount
        for source, inflows in flows.items()
        for pattern, amount in inflows.items()
        if amount
    }


def _find_augmenting_path(
    start: SourcePattern,
    flows: Mapping[int, Mapping[SourcePattern, int]],
    remaining_quotas: Mapping[int, int],
) -> list[tuple[SourcePattern, int]]:
    """Return the shortest augmenting path from ``start`` to a source with unmet quota, or ``[]``.

    Each element is a (pattern, source) arc whose flow increases. Every pattern after the first
    reroutes that flow away from the previous arc's source.
    """
    queue = deque([(start, source)] for source in start)
    visited = set(start)
    while queue:
        path = queue.popleft()
        source = path[-1][1]
        if remaining_quotas[source]:
            return path
        for supplier, amount in flows[source].items():
            unvisited = [
                neighbour
                for neighbour in supplier
                if amount and neighbour not in visited
            ]
            visited.update(unvisited)
            queue.extend([*path, (supplier, neighbour)] for neighbour in unvisited)
    return []
