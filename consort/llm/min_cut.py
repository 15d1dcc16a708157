"""Minimum-cost binary graph labelling via minimum cut (Greig, Porteous and Seheult)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def min_cut_labels(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Find a minimum-cost binary labelling of the nodes using Dinic's max-flow algorithm.

    Args:
        gains: The cost reduction from labelling each node true. A positive gain sets the capacity
            of an edge from the source, and a negative gain that of an edge to the sink.
        edges: ``(u, v, cost)`` tuples, where ``cost`` applies if the nodes' labels differ.

    Returns:
        The minimum-cost labelling. Ties are broken in favour of the fewest true nodes.
    """
    source, sink = len(gains), len(gains) + 1
    residual: list[dict[int, int]] = [{} for _ in range(sink + 1)]
    for node, gain in enumerate(gains):
        tail, head = (source, node) if gain > 0 else (node, sink)
        residual[tail][head], residual[head][tail] = abs(gain), 0
    for u, v, cost in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + cost

    while sink in (levels := _bfs_levels(residual, source)):
        _push_blocking_flow(residual, levels, source, sink)
    return [node in levels for node in range(source)]


def _bfs_levels(residual: list[dict[int, int]], source: int) -> dict[int, int]:
    """Return the distance from the source to each reachable node in the residual graph."""
    levels, queue = {source: 0}, [source]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in levels:
                levels[neighbour] = levels[node] + 1
                queue.append(neighbour)
    return levels


def _push_blocking_flow(
    residual: list[dict[int, int]], levels: dict[int, int], source: int, sink: int
) -> None:
    """Augment flow along shortest paths until each contains a saturated edge."""
    level_graph = {
        node: [
            neighbour
            for neighbour in residual[node]
            if levels.get(neighbour) == level + 1
        ]
        for node, level in levels.items()
    }
    path = [source]
    while path:
        node = path[-1]
        if node == sink:
            path_edges = list(zip(path, path[1:]))
            flow = min(residual[tail][head] for tail, head in path_edges)
            for tail, head in path_edges:
                residual[tail][head] -= flow
                residual[head][tail] += flow
            path = [source]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
