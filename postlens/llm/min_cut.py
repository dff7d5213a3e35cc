"""Exact binary labelling of graph nodes via max-flow/min-cut (Greig, Porteous and Seheult, 1989)."""

from collections.abc import Iterable, Sequence


def minimum_cut(
    unary_costs: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labelling, breaking ties by the fewest true labels.

    A positive unary cost is the cost of labelling a node false, and becomes its capacity from the source.
    A negative one is the cost of labelling it true, and becomes its capacity to the sink. An edge
    ``(u, v, cost)`` incurs its cost if its endpoints get different labels.
    """
    source = len(unary_costs)
    sink = len(unary_costs) + 1
    residual: list[dict[int, int]] = [{} for _ in range(sink + 1)]
    for node, unary_cost in enumerate(unary_costs):
        tail, head = (source, node) if unary_cost > 0 else (node, sink)
        residual[tail][head], residual[head][tail] = abs(unary_cost), 0
    for u, v, cost in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + cost

    while sink in (levels := _bfs_levels(residual, source)):
        _push_blocking_flow(residual, levels, source, sink)
    return [node in levels for node in range(source)]


def _bfs_levels(residual: list[dict[int, int]], source: int) -> dict[int, int]:
    """Return the BFS depth of every node reachable from the source in the residual graph."""
    levels, queue = {source: 0}, [source]
    for node in queue:
        for head, capacity in residual[node].items():
            if capacity and head not in levels:
                levels[head] = levels[node] + 1
                queue.append(head)
    return levels


def _push_blocking_flow(
    residual: list[dict[int, int]], levels: dict[int, int], source: int, sink: int
) -> None:
    """Run one phase of Dinic's algorithm: saturate shortest augmenting paths until none remain."""
    level_graph = {
        node: [head for head in residual[node] if levels.get(head) == level + 1]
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
