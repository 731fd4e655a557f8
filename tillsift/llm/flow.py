"""Minimum-cost flow for allocating token pools to eligible source quotas."""

from collections import Counter, deque
from collections.abc import Hashable, Mapping, Sequence
from itertools import pairwise

Pattern = tuple[Hashable, ...]


def route_tokens(
    pool_sizes: Mapping[Pattern, int],
    quotas: Mapping[Hashable, int],
    multipliers: Sequence[float],
) -> dict[tuple[Pattern, Hashable], int]:
    """Return the token count that each pattern (a tuple of sources) allocates to each source.

    Each pattern has one incoming arc per entry in `multipliers`, which are increasing multiples of
    its pool size. Each of these arcs costs more per token than the previous one, and all other arcs
    have zero cost. The cheapest augmenting paths therefore start with the cheapest unsaturated arc,
    and the result is a minimum-cost maximum flow for any such convex cost function.
    """
    demand = dict(quotas)
    flow: dict[Hashable, Counter] = {source: Counter() for source in quotas}
    allocated = dict.fromkeys(pool_sizes, 0)
    for multiplier in multipliers:
        for pattern, size in pool_sizes.items():
            while (capacity := int(multiplier * size) - allocated[pattern]) > 0:
                path = _augmenting_path(pattern, demand, flow)
                if not path:
                    break
                back_arcs = [
                    (supplier, source) for (_, source), (supplier, _) in pairwise(path)
                ]
                target = path[-1][1]
                bottleneck = min(
                    capacity, demand[target], *(flow[s][p] for p, s in back_arcs)
                )
                for supplier, source in path:
                    flow[source][supplier] += bottleneck
                for supplier, source in back_arcs:
                    flow[source][supplier] -= bottleneck
                allocated[pattern] += bottleneck
                demand[target] -= bottleneck
    return {
        (pattern, source): tokens
        for source, inflows in flow.items()
        for pattern, tokens in inflows.items()
        if tokens
    }


def _augmenting_path(
    start: Pattern, demand: Mapping[Hashable, int], flow: Mapping[Hashable, Counter]
) -> list[tuple[Pattern, Hashable]]:
    """Find the shortest augmenting path to an unfilled quota using breadth-first search.

    Each arc except the last displaces flow from the next arc's pattern, so it can be rerouted.
    """
    queue = deque([(start, [])])
    seen_patterns = {start}
    seen_sources = set()
    while queue:
        pattern, prefix = queue.popleft()
        for source in pattern:
            if source in seen_sources:
                continue
            seen_sources.add(source)
            path = [*prefix, (pattern, source)]
            if demand[source]:
                return path
            for supplier, tokens in flow[source].items():
                if tokens and supplier not in seen_patterns:
                    seen_patterns.add(supplier)
                    queue.append((supplier, path))
    return []
