"""Learn an ordered list of threshold rules by sequential covering.

This follows incremental reduced-error pruning (Fürnkranz and Widmer 1994; Cohen 1995). Each rule
is grown on two thirds of the examples not covered by earlier rules, and pruned on the remaining
third. A final pass refits every threshold against the full rule list.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

import numpy as np


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the condition on a mapping of either NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def covers(self, features: Mapping):
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def learn_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
    max_conditions: int = 4,
) -> list[Rule]:
    """Learn rules that cover the positive examples, strongest first.

    Learning stops at the first rule that covers fewer than ``min_support`` positives or whose
    precision is below ``min_precision``. The examples must be in random order.
    """
    rules = list(
        _run_sequential_covering(
            features, labels, min_precision, min_support, max_conditions
        )
    )
    for index in range(len(rules)):
        other_masks = (
            rule.covers(features) for rule in rules[:index] + rules[index + 1 :]
        )
        uncovered = ~reduce(or_, other_masks, np.zeros_like(labels))
        rules[index] = _refit_thresholds(
            rules[index], _select_rows(features, uncovered), labels[uncovered]
        )
    return rules


def _run_sequential_covering(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    min_precision: float,
    min_support: int,
    max_conditions: int,
) -> Iterator[Rule]:
    while labels.any() and not labels.all():
        holdout = _stratified_holdout_mask(labels)
        rule = _grow_rule(
            _select_rows(features, ~holdout), labels[~holdout], max_conditions
        )
        if not rule.conditions:
            break
        rule = _prune_rule(rule, _select_rows(features, holdout), labels[holdout])
        covered = rule.covers(features)
        if labels[covered].sum() < max(min_support, min_precision * covered.sum()):
            break
        yield rule
        features = _select_rows(features, ~covered)
        labels = labels[~covered]


def _select_rows(
    features: Mapping[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[mask] for name, values in features.items()}


def _stratified_holdout_mask(labels: np.ndarray) -> np.ndarray:
    return np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3 == 0


def _grow_rule(
    features: Mapping[str, np.ndarray], labels: np.ndarray, max_conditions: int
) -> Rule:
    """Greedily add the highest-gain condition until no negative example is covered."""
    conditions = []
    while len(conditions) < max_conditions and not labels.all():
        splits = [
            _find_best_split(name, values, labels, above)
            for name, values in features.items()
            if values.min() < values.max()
            for above in (True, False)
        ]
        gain, condition = max(splits, key=lambda split: split[0], default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features)
        features, labels = _select_rows(features, covered), labels[covered]
    return Rule(tuple(conditions))


def _find_best_split(
    feature: str, values: np.ndarray, labels: np.ndarray, above: bool
) -> tuple[float, Condition]:
    """Find the midpoint between observed values that maximizes FOIL information gain."""
    uniques, inverse = np.unique(values, return_inverse=True)
    n_positive = np.cumsum(np.bincount(inverse, labels))[:-1]
    n_covered = np.cumsum(np.bincount(inverse))[:-1]
    if above:
        n_positive = labels.sum() - n_positive
        n_covered = len(labels) - n_covered
    gains = n_positive * np.log(np.maximum(n_positive, 1) / n_covered / labels.mean())
    best = int(np.argmax(gains))
    return float(gains[best]), Condition(
        feature, above, float(uniques[best : best + 2].mean())
    )


def _prune_rule(
    rule: Rule, features: Mapping[str, np.ndarray], labels: np.ndarray
) -> Rule:
    """Return the shortest prefix of the rule that minimizes errors on the holdout set."""
    prefixes = [
        Rule(rule.conditions[:length]) for length in range(1, len(rule.conditions) + 1)
    ]
    return min(
        prefixes, key=lambda prefix: np.count_nonzero(prefix.covers(features) != labels)
    )


def _refit_thresholds(
    rule: Rule, features: Mapping[str, np.ndarray], labels: np.ndarray
) -> Rule:
    """Refit each threshold on the examples that satisfy all of the rule's other conditions.

    Early rules maximize coverage, which pushes their thresholds close to the negative examples.
    Once later rules cover the positives near that boundary, refitting can widen the margin.
    """
    conditions = list(rule.conditions)
    for index, current in enumerate(rule.conditions):
        other_masks = (
            other.holds(features)
            for other in conditions[:index] + conditions[index + 1 :]
        )
        mask = reduce(and_, other_masks, np.ones_like(labels))
        values, y_true = features[current.feature][mask], labels[mask]
        if y_true.any() and not y_true.all() and values.min() < values.max():
            _, candidate = _find_best_split(
                current.feature, values, y_true, current.above
            )
            conditions[index] = min(
                candidate,
                current,
                key=lambda c: (c.holds({current.feature: values}) != y_true).sum(),
            )
    return Rule(tuple(conditions))
