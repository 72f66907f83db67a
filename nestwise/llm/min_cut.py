"""The cheapest way to part a graph's nodes in two."""

from __future__ import annotations

from collections import deque


def source_side(balance: list[int], capacity: list[dict[int, int]]) -> list[bool]:
    """Which nodes lie on the source side of a minimum cut.

    ``balance`` is each node's capacity from the source less that to the sink;
    ``capacity[a][b]`` is what may flow from a to b, with an entry for both
    directions.  Both lists are used up.
    """
    inside = [False] * len(balance)
    sources = [n for n, b in enumerate(balance) if b > 0]
    # Next to the border first: once its edges are full, the rest is one search.
    sources.sort(key=lambda n: all(balance[m] >= 0 for m in capacity[n]))
    for start in sources:
        while balance[start] > 0 and not inside[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                node = queue.popleft()
                for other, room in capacity[node].items():
                    # Nothing flows on from the nodes already inside.
                    if room > 0 and other not in came and not inside[other]:
                        came[other] = node
                        if balance[other] < 0:
                            end = other
                            break
                        queue.append(other)
            if end is None:
                for node in came:
                    inside[node] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path))
            flow = min(balance[start], -balance[end], *(capacity[a][b] for a, b in steps))
            for a, b in steps:
                capacity[a][b] -= flow
                capacity[b][a] += flow
            balance[start] -= flow
            balance[end] += flow
    return inside
