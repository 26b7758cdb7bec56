"""Learn an ordered list of threshold rules by sequential covering and compile it to a Spark expression.

Each rule is grown on two thirds of the remaining examples by information gain and pruned on the held-out third.
The examples it covers are then removed from the training set (Cohen, "Fast effective rule induction", 1995).
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# The same comparisons work on both pandas training data and Spark columns.
Features = pd.DataFrame | Mapping[str, Column]


class Condition(NamedTuple):
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> pd.Series | Column:
        """Return whether each row satisfies the condition."""
        return (operator.gt if self.above else operator.le)(
            features[self.feature], self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def covers(self, features: Features) -> pd.Series | Column:
        """Return whether each row satisfies all conditions."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """A list of rules for matching rows, in evaluation order."""

    rules: tuple[Rule, ...] = ()

    @classmethod
    def learn(
        cls,
        features: pd.DataFrame,
        labels: np.ndarray,
        min_support: int,
        min_precision: float,
    ) -> DecisionList:
        """Learn rules that cover the examples with positive ``labels``. The examples must be in random order.

        Training stops at the first rule that covers fewer than ``min_support`` positive examples or has precision
        below ``min_precision``. Single-class input produces no rules.
        """
        rules = []
        while labels.any():
            holdout_mask = _stratified_holdout_mask(labels)
            unpruned_rule = _grow_rule(features[~holdout_mask], labels[~holdout_mask])
            if not unpruned_rule.conditions:
                break
            rule = _prune_rule(
                unpruned_rule, features[holdout_mask], labels[holdout_mask]
            )
            covered = rule.covers(features).to_numpy()
            if (
                labels[covered].sum() < min_support
                or labels[covered].mean() < min_precision
            ):
                break
            rules.append(rule)
            features = features[~covered]
            labels = labels[~covered]
        return cls(tuple(rules))

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null if none matches."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.covers(features), str(rule))
        return case_expr


def _stratified_holdout_mask(labels: np.ndarray) -> np.ndarray:
    """Return a mask that selects every third example of each class."""
    return np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3 == 0


def _grow_rule(features: pd.DataFrame, labels: np.ndarray) -> Rule:
    """Greedily add conditions by information gain until only positive examples are covered or no gain remains."""
    conditions = []
    while not labels.all():
        splits = [
            split
            for feature_name in features
            for split in _find_best_splits(
                feature_name, features[feature_name].to_numpy(), labels
            )
        ]
        gain, _, condition = max(splits, default=(0, 0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features).to_numpy()
        features, labels = features[covered], labels[covered]
    return Rule(tuple(conditions))


def _find_best_splits(
    feature_name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return a feature's best split in each direction as (gain, margin, condition). The margin breaks ties."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    total_below, positives_below = (
        np.cumsum(np.bincount(value_indices, weights))[:-1]
        for weights in (None, labels)
    )
    counts_by_direction = {
        False: (positives_below, total_below),
        True: (labels.sum() - positives_below, len(labels) - total_below),
    }
    splits = []
    for above, (true_positives, covered_counts) in counts_by_direction.items():
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / covered_counts / labels.mean()
        )
        low, high = unique_values[gains.argmax() :][:2]
        splits.append(
            (
                gains.max(),
                (high - low) / values.std(),
                Condition(feature_name, above, float(low + high) / 2),
            )
        )
    return splits


def _prune_rule(rule: Rule, features: pd.DataFrame, labels: np.ndarray) -> Rule:
    """Drop trailing conditions that do not improve precision on the holdout set."""

    def smoothed_precision(candidate: Rule) -> float:
        covered_labels = labels[candidate.covers(features).to_numpy()]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    best_rule = max(
        (
            Rule(rule.conditions[: last_index + 1])
            for last_index in range(len(rule.conditions))
        ),
        key=smoothed_precision,
    )
    # Keep only the last condition per feature and direction: it is stricter, so earlier ones are redundant.
    return Rule(
        tuple(
            {
                (condition.feature, condition.above): condition
                for condition in best_rule.conditions
            }.values()
        )
    )
