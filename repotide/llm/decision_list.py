"""Learn a decision list of threshold rules from labeled statistics.

Uses sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995).
Each rule is grown on two thirds of the examples that no earlier rule covers, and pruned on the
rest. Spark aggregates over all examples; only bounded-size histograms are collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    floor,
    lit,
    log2,
    map_from_arrays,
    pmod,
    when,
    xxhash64,
)

_BINS_PER_DOUBLING = 16


@dataclass(frozen=True)
class Condition:
    """A threshold test on one statistic: ``>`` if ``is_above``, otherwise ``<=``."""

    statistic: str
    is_above: bool
    threshold: float

    def holds(self, statistics: Column) -> Column:
        value = statistics[self.statistic]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. Its string form is a SQL predicate."""

    conditions: tuple[Condition, ...] = ()

    def covers(self, statistics: Column) -> Column:
        return reduce(
            lambda acc, cond: acc & cond.holds(statistics), self.conditions, lit(True)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule], statistics: Column) -> Column:
    """Build a ``CASE WHEN`` that returns the first matching rule as a string, or null if none."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.covers(statistics), str(rule))
    return case_expr


def learn_rules(
    examples_df: DataFrame,
    max_rules: int = 12,
    max_conditions: int = 4,
    min_cover: int = 3,
) -> list[Rule]:
    """Learn rules that predict ``is_bad`` from ``statistics``, a struct of non-negative numbers.

    Learning stops at the first rule whose precision on the pruning set is 50% or less. A rule
    must cover at least ``min_cover`` bad examples in the growing set. No rules are returned unless
    both classes are present. Rows with identical statistics are assigned to the same set, so
    duplicates cannot leak between the growing and pruning sets.
    """
    statistics = col("statistics")
    in_growing_set = pmod(xxhash64(statistics), lit(3)) > 0
    rules: list[Rule] = []
    while len(rules) < max_rules:
        uncovered_df = examples_df.filter(
            first_matching_rule(rules, statistics).isNull()
        )
        unpruned_rule = _grow_rule(
            uncovered_df.filter(in_growing_set), max_conditions, min_cover
        )
        rule = _prune_rule(unpruned_rule, uncovered_df.filter(~in_growing_set))
        if rule is None:
            break
        rules.append(rule)
    return rules


def _grow_rule(examples_df: DataFrame, max_conditions: int, min_cover: int) -> Rule:
    """Greedily add the condition with the highest information gain until no good row is covered."""
    rule = Rule()
    while len(rule.conditions) < max_conditions:
        bins = _collect_histograms(examples_df.filter(rule.covers(col("statistics"))))
        splits = [
            split
            for _, statistic_bins in groupby(bins, lambda row: row.statistic)
            for split in _candidate_splits(list(statistic_bins), min_cover)
        ]
        best_split = max(
            splits, key=lambda split: (split.gain, split.margin), default=None
        )
        if best_split is None or best_split.gain <= 0:
            break
        rule = Rule((*rule.conditions, best_split.condition))
        if not best_split.n_good:
            break
    return rule


def _prune_rule(rule: Rule, examples_df: DataFrame) -> Rule | None:
    """Return the shortest rule prefix with the best score, or None if no score is positive.

    The score is the number of true positives minus the number of false positives.
    """
    prefixes = [Rule(rule.conditions[: n + 1]) for n in range(len(rule.conditions))]
    if not prefixes:
        return None
    row_score = when(col("is_bad"), 1).otherwise(-1)
    score_exprs = [
        F.sum(when(prefix.covers(col("statistics")), row_score)) for prefix in prefixes
    ]
    scores = [score or 0 for score in examples_df.agg(*score_exprs).first()]
    return prefixes[scores.index(max(scores))] if max(scores) > 0 else None


def _collect_histograms(examples_df: DataFrame) -> list[Row]:
    """Collect label counts per statistic in log-scale bins, whose number is bounded for doubles."""
    names = examples_df.schema["statistics"].dataType.names
    values = array(*[col("statistics")[name].cast("double") for name in names])
    exploded_stats = explode(map_from_arrays(lit(names), values)).alias(
        "statistic", "value"
    )
    bins_df = (
        examples_df.select("is_bad", exploded_stats)
        .groupBy("statistic", floor(log2("value") * _BINS_PER_DOUBLING))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count_if("is_bad").alias("n_bad"),
            count_if(~col("is_bad")).alias("n_good"),
        )
    )
    return sorted(bins_df.collect(), key=lambda row: (row.statistic, row.low))


@dataclass(frozen=True)
class _Split:
    condition: Condition
    gain: float
    margin: float
    n_good: int


def _candidate_splits(bins: list[Row], min_cover: int) -> Iterator[_Split]:
    total_bad = sum(row.n_bad for row in bins)
    total_good = sum(row.n_good for row in bins)
    bad_below = good_below = 0
    for lower, upper in pairwise(bins):
        bad_below = bad_below + lower.n_bad
        good_below = good_below + lower.n_good
        counts_by_side = {
            False: (bad_below, good_below),
            True: (total_bad - bad_below, total_good - good_below),
        }
        for is_above, (n_bad, n_good) in counts_by_side.items():
            if n_bad >= min_cover:
                lift = n_bad * (total_bad + total_good) / (total_bad * (n_bad + n_good))
                condition = Condition(
                    lower.statistic, is_above, _round_midpoint(lower.high, upper.low)
                )
                yield _Split(
                    condition,
                    n_bad * math.log2(lift),
                    1 - lower.high / upper.low,
                    n_good,
                )


def _round_midpoint(low: float, high: float) -> float:
    """Return a value near the midpoint of ``low`` and ``high`` with few significant digits."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (x for x in candidates if abs(x - midpoint) < (high - low) / 4 and x < high),
        low,
    )
