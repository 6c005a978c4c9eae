"""Allocate per-source token quotas and fill them with a min-cost flow. Uses only aggregate counts, never documents."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping
from fractions import Fraction

Source = Hashable
MembershipPattern = tuple[Source, ...]

# Number of cost increments for a pattern's tokens in each epoch over its documents.
STEPS_PER_EPOCH = 16


def allocate_capped_quotas(
    total: Fraction, weights: Mapping[Source, float], caps: Mapping[Source, Fraction]
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap among the other sources."""
    quotas = dict.fromkeys(caps, Fraction(0))
    active_weights = {
        source: Fraction(weights[source]) for source in caps if weights.get(source)
    }
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        quotas[source] = min(
            caps[source], total * active_weights[source] / remaining_weight
        )
        total -= quotas[source]
        remaining_weight -= active_weights[source]
    return quotas


def solve_token_flow(
    sizes: Mapping[MembershipPattern, int],
    quotas: Mapping[Source, int],
    max_epochs: int,
) -> dict[Source, dict[MembershipPattern, int]]:
    """Compute the min-cost max-flow of tokens from membership patterns to the quotas of their sources.

    A pattern can supply its tokens up to ``max_epochs`` times, over arcs whose cost increases with each step, so its
    cost is convex in how often its documents repeat. All other arcs have zero cost. The shortest augmenting path
    therefore starts on the cheapest arc that can still reach an unfilled quota, and a blocked arc stays blocked. Each
    arc is thus processed once, in order of increasing cost.
    """
    flow: dict[Source, dict[MembershipPattern, int]] = {
        source: defaultdict(int) for source in quotas
    }
    remaining_quotas = dict(quotas)
    outflow, active_patterns = dict.fromkeys(sizes, 0), list(sizes)
    for step in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        capacities = {
            pattern: (sizes[pattern] * step + STEPS_PER_EPOCH - 1) // STEPS_PER_EPOCH
            for pattern in active_patterns
        }
        for pattern, capacity in capacities.items():
            while outflow[pattern] < capacity and (
                pushed := _augment_flow(
                    pattern, capacity - outflow[pattern], flow, remaining_quotas
                )
            ):
                outflow[pattern] += pushed
        active_patterns = [
            pattern
            for pattern, capacity in capacities.items()
            if outflow[pattern] == capacity
        ]
    return flow


def _augment_flow(
    start: MembershipPattern,
    max_tokens: int,
    flow: dict[Source, dict[MembershipPattern, int]],
    remaining_quotas: dict[Source, int],
) -> int:
    """Push up to ``max_tokens`` to an unfilled quota, rerouting existing flow as needed. Return the amount pushed."""
    predecessors: dict[Source, MembershipPattern] = {}
    source_paths: dict[MembershipPattern, tuple[Source, ...]] = {start: ()}
    queue = deque([start])
    while queue:
        pattern = queue.popleft()
        for source in (source for source in pattern if source not in predecessors):
            predecessors[source] = pattern
            path = (*source_paths[pattern], source)
            if remaining_quotas[source]:
                reverse_arcs = [
                    (old_source, predecessors[new_source])
                    for old_source, new_source in zip(path, path[1:])
                ]
                amount = min(
                    max_tokens,
                    remaining_quotas[source],
                    *(
                        flow[old_source][rerouted]
                        for old_source, rerouted in reverse_arcs
                    ),
                )
                for old_source, rerouted in reverse_arcs:
                    flow[old_source][rerouted] -= amount
                for new_source in path:
                    flow[new_source][predecessors[new_source]] += amount
                remaining_quotas[source] -= amount
                return amount
            for supplier, tokens in flow[source].items():
                if tokens and supplier not in source_paths:
                    source_paths[supplier] = path
                    queue.append(supplier)
    return 0
