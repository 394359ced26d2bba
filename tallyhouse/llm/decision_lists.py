"""Ordered threshold rules, learned by sequential covering with reduced-error pruning.

This follows IREP and RIPPER (Fürnkranz and Widmer, ICML 1994; Cohen, ICML 1995): grow a conjunction
on two thirds of the examples, cut it back on the other third, set aside what it covers, and repeat.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.predicates import all_of

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    statistic: str
    is_above: bool
    threshold: float

    def holds(self, values):
        """For an array or a column of the statistic."""
        return values > self.threshold if self.is_above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold}"


Rule = tuple[Condition, ...]


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """The text of the first rule whose conditions all hold on a row, or null."""
    verdict = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        holds = all_of(
            [condition.holds(col(condition.statistic)) for condition in rule]
        )
        verdict = verdict.when(holds, " AND ".join(map(str, rule)))
    return verdict


def learn_rules(
    examples: Examples,
    is_target: np.ndarray,
    min_precision: float = 0.9,
    min_covered: int = 3,
) -> list[Rule]:
    """Rules that cover the target examples, which must come in a random order.

    Learning stops at the first rule that covers fewer than ``min_covered`` new targets, or is right
    on less than ``min_precision`` of all that it covers or of what it covers in the pruning third.
    """
    is_pruning = np.arange(len(is_target)) % 3 == 2
    is_open = np.ones(len(is_target), bool)
    rules = []
    while grown := _grow_rule(examples, is_target, is_open & ~is_pruning):
        rule = _prune_rule(grown, examples, is_target, is_open & is_pruning)
        covered = is_open & _covers(rule, examples)
        is_precise = all(
            is_target[part].sum() >= min_precision * part.sum()
            for part in (covered, covered & is_pruning)
        )
        # Conditions beyond the first can single out noise, so they need unseen examples to agree.
        is_confirmed = len(rule) == 1 or (covered & is_pruning).sum() >= min_covered
        if is_target[covered].sum() < min_covered or not (is_precise and is_confirmed):
            break
        rules.append(rule)
        is_open &= ~covered
    return rules


def _covers(rule: Rule, examples: Examples) -> np.ndarray:
    return np.all(
        [condition.holds(examples[condition.statistic]) for condition in rule], axis=0
    )


def _grow_rule(examples: Examples, is_target: np.ndarray, covered: np.ndarray) -> Rule:
    """Add the condition of the highest information gain until only targets are covered."""
    rule = ()
    while 0 < is_target[covered].sum() < covered.sum():
        options = [
            _find_best_split(name, is_above, values[covered], is_target[covered])
            for name, values in examples.items()
            for is_above in (True, False)
        ]
        gain, _, condition = max(options, key=lambda option: option[:2])
        if gain <= 0:
            break
        rule += (condition,)
        covered = covered & condition.holds(examples[condition.statistic])
    return rule


def _find_best_split(
    name: str, is_above: bool, values: np.ndarray, is_target: np.ndarray
) -> tuple[float, float, Condition | None]:
    """The best cut's gain, the relative width of the gap it lies in, which settles ties, and it."""
    order = np.argsort(-values if is_above else values, kind="stable")
    values = values[order]
    targets = np.cumsum(is_target[order])
    lasts = np.flatnonzero((values[:-1] != values[1:]) & (targets[:-1] > 0))
    if not len(lasts):
        return 0, 0, None
    gains = targets[lasts] * np.log2(targets[lasts] / (lasts + 1) / is_target.mean())
    last = lasts[gains.argmax()]
    low, high = sorted(values[last : last + 2])
    margin = (high - low) / (abs(high) + abs(low))
    return gains.max(), margin, Condition(name, is_above, _rounded_midpoint(low, high))


def _rounded_midpoint(low: float, high: float) -> float:
    """A short decimal near the middle of a gap, so that the rule reads well."""
    middle = (low + high) / 2
    rounded = (float(f"{middle:.{digits}g}") for digits in range(1, 17))
    return next(
        (cut for cut in rounded if abs(cut - middle) <= (high - low) / 8), float(low)
    )


def _prune_rule(
    rule: Rule, examples: Examples, is_target: np.ndarray, pruning: np.ndarray
) -> Rule:
    """The shortest start of the rule with the best smoothed precision on the pruning examples."""

    def precision(start: Rule) -> float:
        hits = is_target[pruning & _covers(start, examples)]
        return (hits.sum() + 1) / (len(hits) + 2)

    return max((rule[: length + 1] for length in range(len(rule))), key=precision)
