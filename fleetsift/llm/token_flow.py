"""Allocate tokens from overlapping sources to per-source quotas using min-cost flow.

The network has one node per membership pattern and one per source. Tokens enter a pattern through
parallel arcs of increasing cost, one per fraction of an epoch, which makes the cost of repetition
convex. Zero-cost arcs connect each pattern to its sources, and each source's outflow is capped by
its quota.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Iterator, Mapping
from fractions import Fraction
from math import ceil

Source = Hashable
SourcePattern = tuple[Source, ...]

# Cost steps per epoch. A pattern's per-token cost rises with each step it has already supplied.
STEPS_PER_EPOCH = 16


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size.

    Any excess is redistributed to the other sources, or left unallocated if all are capped.
    """
    targets = dict.fromkeys(sizes, 0.0)
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        share = min(
            remaining * positive_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source] = float(share)
        remaining = remaining - share
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def solve_token_flow(
    sizes: Mapping[SourcePattern, int], quotas: Mapping[Source, float], max_epochs: int
) -> dict[SourcePattern, dict[Source, int]]:
    """Return the token flow from each pattern to its sources in a min-cost maximum flow.

    Uses successive shortest paths. Only the arcs entering a pattern have a cost, so any augmenting
    path from the cheapest such arc with residual capacity is a shortest path.
    """
    network = _FlowNetwork(quotas)
    for step in range(max_epochs * STEPS_PER_EPOCH):
        for pattern, size in sizes.items():
            step_start, step_end = (
                ceil(Fraction(size * s, STEPS_PER_EPOCH)) for s in (step, step + 1)
            )
            network.push(pattern, step_end - step_start)
    flows = defaultdict(dict)
    for source, flow_by_pattern in network.inflow.items():
        for pattern, tokens in (+flow_by_pattern).items():
            flows[pattern][source] = tokens
    return dict(flows)


class _FlowNetwork:
    """Residual network searched from source to source, so search time doesn't grow with pattern count."""

    def __init__(self, quotas: Mapping[Source, float]):
        self.room = Counter({source: round(quota) for source, quota in quotas.items()})
        self.inflow: dict[Source, Counter] = defaultdict(Counter)
        self.dead_ends: set[Source] = set()
        # bridges[a][b] lists the patterns that have sent flow to source a and also belong to source b.
        self.bridges: dict[Source, dict[Source, list[SourcePattern]]] = defaultdict(
            dict
        )

    def push(self, pattern: SourcePattern, tokens: int) -> None:
        while tokens and (path := self._path_from(pattern)):
            reverse_arcs = [
                (supplier, source) for (_, source), (supplier, _) in zip(path, path[1:])
            ]
            last_source = path[-1][1]
            capacities = (
                self.inflow[source][supplier] for supplier, source in reverse_arcs
            )
            bottleneck = min(tokens, self.room[last_source], *capacities)
            for supplier, source in path:
                self._give(supplier, source, bottleneck)
            for supplier, source in reverse_arcs:
                self.inflow[source][supplier] -= bottleneck
            self.room[last_source] -= bottleneck
            tokens -= bottleneck

    def _give(self, pattern: SourcePattern, source: Source, tokens: int) -> None:
        if not self.inflow[source][pattern]:
            for neighbor in pattern:
                if neighbor != source:
                    self.bridges[source].setdefault(neighbor, []).append(pattern)
        self.inflow[source][pattern] += tokens

    def _exits(self, source: Source) -> Iterator[tuple[SourcePattern, Source]]:
        """Yield one residual arc per neighboring source, via a pattern with flow into ``source``."""
        for neighbor, suppliers in self.bridges[source].items():
            while suppliers and not self.inflow[source][suppliers[-1]]:
                suppliers.pop()
            if suppliers:
                yield suppliers[-1], neighbor

    def _path_from(self, pattern: SourcePattern) -> list[tuple[SourcePattern, Source]]:
        """Find an augmenting path to a source with residual capacity by breadth-first search.

        A path can cross a saturated source by rerouting the flow it receives from another pattern.
        """
        visited: set[Source] = set()
        queue = deque([([], ((pattern, source) for source in pattern))])
        while queue:
            path, arcs = queue.popleft()
            for supplier, source in arcs:
                if source in visited or source in self.dead_ends:
                    continue
                visited.add(source)
                extended_path = [*path, (supplier, source)]
                if self.room[source] > 0:
                    return extended_path
                queue.append((extended_path, self._exits(source)))
        self.dead_ends |= visited
        return []
