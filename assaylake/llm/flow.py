"""Per-source word quotas and a min-cost flow that fills them. Both operate on aggregates, never on documents."""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping

type Source = str | None

# The sources that a document belongs to.
type Pattern = tuple[Source, ...]

# Number of times a pattern's marginal cost per word increases during one pass over it.
_COST_STEPS = 16


def allocate_capped_shares(
    budget: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate `budget` in proportion to `weights`, redistributing any excess until no source exceeds its cap."""
    shares = dict.fromkeys(caps, 0.0)
    sources = sorted(
        (source for source in caps if weights.get(source, 0) > 0),
        key=lambda s: caps[s] / weights[s],
    )
    remaining_weight = sum(weights[source] for source in sources)
    for source in sources:
        shares[source] = float(
            min(
                caps[source],
                budget * weights[source] / max(remaining_weight, weights[source]),
            )
        )
        budget = budget - shares[source]
        remaining_weight = remaining_weight - weights[source]
    return shares


def min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[Pattern, Counter]:
    """Return the word count each pattern supplies to each source, filling quotas as far as possible at minimum cost.

    A pattern supplies up to `max_passes` times its size, at a unit cost that rises with the fraction already used.
    Pattern-to-source edges have zero cost. The shortest augmenting path therefore always starts at the cheapest
    available cost step, so steps are processed in cost order, each until it is saturated or no augmenting path remains.
    """
    flows = {pattern: Counter() for pattern in sizes}
    suppliers = defaultdict(list)
    for pattern in sizes:
        for source in pattern:
            suppliers[source].append(pattern)
    unmet_demand = Counter(quotas)
    active_patterns = list(sizes)
    for step in range(1, max_passes * _COST_STEPS + 1):
        # A pattern with no augmenting path cannot gain one later, so it can be dropped.
        active_patterns = [
            pattern
            for pattern in active_patterns
            if _augment_flow(
                pattern,
                sizes[pattern] * step // _COST_STEPS,
                flows,
                suppliers,
                unmet_demand,
            )
        ]
    return {pattern: +outflow for pattern, outflow in flows.items()}


def _augment_flow(
    start: Pattern,
    target_flow: int,
    flows: dict[Pattern, Counter],
    suppliers: Mapping[Source, list[Pattern]],
    unmet_demand: Counter,
) -> bool:
    """Increase the outflow of `start` to `target_flow`, rerouting other patterns if needed. Return True on success."""
    while remaining := target_flow - flows[start].total():
        predecessors = {source: (start, None) for source in start}
        queue = deque(start)
        while queue and not unmet_demand[queue[0]]:
            saturated = queue.popleft()
            for pattern in suppliers[saturated]:
                for source in pattern if flows[pattern][saturated] else ():
                    if source not in predecessors:
                        predecessors[source] = (pattern, saturated)
                        queue.append(source)
        if not queue:
            return False
        path, source = [], queue[0]
        while source not in start:
            pattern, prev_source = predecessors[source]
            path.append((pattern, prev_source, source))
            source = prev_source
        bottleneck = min(
            remaining,
            unmet_demand[queue[0]],
            *(flows[pattern][prev_source] for pattern, prev_source, _ in path),
        )
        unmet_demand[queue[0]] -= bottleneck
        flows[start][source] += bottleneck
        for pattern, prev_source, next_source in path:
            flows[pattern][prev_source] -= bottleneck
            flows[pattern][next_source] += bottleneck
    return True
