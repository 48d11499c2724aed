"""Python reference implementations for validating the distributed algorithms on small inputs."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np

Edge = tuple[int, int, int]


def sessionize(times: Iterable[int], gap: int) -> list[list[int]]:
    sessions: list[list[int]] = []
    for time in sorted(times):
        if not sessions or time - sessions[-1][-1] > gap:
            sessions.append([])
        sessions[-1].append(time)
    return sessions


def drop_late_rides(
    batches: Iterable[Sequence[tuple]], gap: int, delay: int
) -> list[tuple]:
    """Return the ``(time, key, ...)`` rides that a session-window stream does not drop as late."""
    accepted: list[tuple] = []
    for rides in batches:
        watermark = max((ride[0] for ride in accepted), default=-np.inf) - delay
        times_by_key = defaultdict(list)
        for time, key, *_ in accepted:
            times_by_key[key].append(time)
        sessions_by_key = {
            key: sessionize(times, gap) for key, times in times_by_key.items()
        }
        for ride in rides:
            time, sessions = ride[0], sessions_by_key.get(ride[1], [])
            session_ends = [
                s[-1] + gap for s in sessions if s[0] - gap <= time <= s[-1] + gap
            ]
            if min(session_ends, default=time + gap) > watermark:
                accepted.append(ride)
    return accepted


def page_rank(nodes: Sequence[int], edges: Iterable[Edge]) -> dict[int, float]:
    """Compute PageRank by solving directly for the random walk's stationary distribution."""
    num_nodes = len(nodes)
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_probs = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_probs.T,
        np.full(num_nodes, 0.15) / num_nodes,
    )
    return dict(zip(nodes, scores))


def shortest_paths(edges: Iterable[Edge]) -> dict[tuple[int, int], tuple[int, int]]:
    """Run Dijkstra from every node to get (distance, hops) per pair, with ties going to fewer hops."""
    adjacency = defaultdict(list)
    for source, target, weight in edges:
        adjacency[source].append((target, weight))
    path_costs = {}
    for source in list(adjacency):
        frontier = [(0, 0, source)]
        while frontier:
            distance, hops, node = heapq.heappop(frontier)
            if (source, node) not in path_costs:
                path_costs[source, node] = distance, hops
                for target, weight in adjacency[node]:
                    heapq.heappush(frontier, (distance + weight, hops + 1, target))
        del path_costs[source, source]
    return path_costs
