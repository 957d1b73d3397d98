"""Interpretable quality rules, learned from labelled documents by sequential covering.

Each rule is a conjunction of thresholds on text measures. It is grown on two thirds of the
documents that no earlier rule covers, and pruned on the other third (Cohen, 1995). The learned
rule list is compiled into a single ordered ``CASE`` expression.
"""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilwatch.llm.frames import sample_labelled_documents
from coilwatch.llm.text_statistics import (
    MEASURES,
    all_measures,
    measure,
    measure_matrix,
    with_statistics,
)

_MEASURE_NAMES = list(MEASURES)
# Cost of rejecting a high-quality document, relative to keeping a low-quality one.
_FALSE_POSITIVE_COST = 9
_NUM_SEED_CONDITIONS = 6


@dataclass(frozen=True)
class Condition:
    """A threshold predicate (``>`` or ``<=``) on a single measure."""

    name: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.name} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, value: Column | np.ndarray) -> Column | np.ndarray:
        """Evaluate the predicate on values of the measure."""
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that flags a document as low quality."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))

    def column(self) -> Column:
        """Return the rule as a boolean column over the output of ``with_statistics``."""
        return reduce(
            operator.and_, (cond.holds(measure(cond.name)) for cond in self.conditions)
        )

    def covers(self, measures: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows in ``measures`` that match the rule."""
        masks = (
            cond.holds(measures[:, _MEASURE_NAMES.index(cond.name)])
            for cond in self.conditions
        )
        return reduce(operator.and_, masks, np.ones(len(measures), bool))


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    min_precision: float = 0.9,
    min_support: int = 3,
) -> list[Rule]:
    """Learn an ordered list of rules that reject documents whose ``quality`` in ``labels`` is 0.

    Collects the measures of at most ``sample_size`` labelled documents to the driver. Learning
    stops at the first rule that covers fewer than ``min_support`` low-quality documents or has
    precision below ``min_precision``. Returns no rules unless both classes are present.
    """
    sample_df = with_statistics(
        sample_labelled_documents(docs.select("doc_id", "text"), labels, sample_size)
    )
    table = sample_df.select(
        "doc_id", "quality", all_measures().alias("measures")
    ).toArrow()
    table = table.sort_by("doc_id")
    measures = measure_matrix(table["measures"].combine_chunks())
    return cover_sequentially(
        measures, table["quality"].to_numpy() == 0, min_precision, min_support
    )


def first_matching_rule(rules: list[Rule]) -> Column:
    """Return the description of the first rule matching each ``with_statistics`` row, or null."""
    if not rules:
        return F.lit(None).cast("string")
    case_expr = F.when(rules[0].column(), str(rules[0]))
    for rule in rules[1:]:
        case_expr = case_expr.when(rule.column(), str(rule))
    return case_expr


def apply_rules(
    docs: DataFrame,
    rules: list[Rule],
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add the ``with_statistics`` counts and quality filter results, using only each row's text.

    ``base_failed`` flags texts with too few words (including null and empty texts) or too many
    words in repeated windows. ``broken_rule`` is the first learned rule that rejects the text.
    ``kept`` is true if the text passes both checks.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return (
        with_statistics(docs)
        .withColumn("base_failed", (F.col("n_words") < min_words) | is_repetitive)
        .withColumn("broken_rule", first_matching_rule(rules))
        .withColumn("kept", ~F.col("base_failed") & F.col("broken_rule").isNull())
    )


def cover_sequentially(
    measures: np.ndarray,
    is_low_quality: np.ndarray,
    min_precision: float,
    min_support: int,
) -> list[Rule]:
    """Learn rules one at a time from a matrix of measures, each on the rows not yet covered.

    Candidates are grown from several seed conditions and pruned. Short rules are strongly
    preferred: a measure that loosely fits several kinds of low-quality text has the highest gain,
    but produces a brittle rule.
    """
    rules = []
    while is_low_quality.any():
        prune_mask = (
            np.where(
                is_low_quality, np.cumsum(is_low_quality), np.cumsum(~is_low_quality)
            )
            % 3
            == 0
        )
        grow_set = measures[~prune_mask], is_low_quality[~prune_mask]
        grown_conditions = (
            _grow_rule(seed, *grow_set)
            for seed in _rank_conditions_by_gain(*grow_set)[:_NUM_SEED_CONDITIONS]
        )
        pruned_rules = [
            _prune_rule(conditions, measures, is_low_quality, prune_mask)
            for conditions in grown_conditions
        ]
        if not pruned_rules:
            break
        scores = [
            _score_rule(candidate, measures, is_low_quality)
            / len(candidate.conditions) ** 2
            for candidate in pruned_rules
        ]
        rule = pruned_rules[np.argmax(scores)]
        covered = rule.covers(measures)
        if is_low_quality[covered].sum() < max(
            min_support, min_precision * covered.sum()
        ):
            break
        rules.append(rule)
        measures, is_low_quality = measures[~covered], is_low_quality[~covered]
    return rules


def _grow_rule(
    seed_condition: Condition, measures: np.ndarray, is_low_quality: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add conditions until only low-quality rows match or no condition has positive gain."""
    conditions, candidates = (), [seed_condition]
    while candidates:
        conditions += (candidates[0],)
        covered = Rule(conditions).covers(measures)
        candidates = _rank_conditions_by_gain(
            measures[covered], is_low_quality[covered]
        )
    return conditions


def _rank_conditions_by_gain(
    measures: np.ndarray, is_low_quality: np.ndarray
) -> list[Condition]:
    """Return the best positive-gain condition per measure and direction, highest gain first."""
    if is_low_quality.all() or not is_low_quality.any():
        return []
    candidates = [
        _best_threshold(name, above, values, is_low_quality)
        for name, values in zip(_MEASURE_NAMES, measures.T)
        if values.min() < values.max()
        for above in (True, False)
    ]
    candidates.sort(key=operator.itemgetter(0), reverse=True)
    return [condition for (gain, _), condition in candidates if gain > 0]


def _best_threshold(
    name: str, above: bool, values: np.ndarray, is_low_quality: np.ndarray
) -> tuple[tuple[float, float], Condition]:
    """Return ``((gain, relative margin), condition)`` for the split with most information gain."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    coverage = np.bincount(inverse).cumsum()[:-1]
    true_positives = np.bincount(inverse, is_low_quality).cumsum()[:-1]
    if above:
        coverage = len(is_low_quality) - coverage
        true_positives = is_low_quality.sum() - true_positives
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / coverage / is_low_quality.mean()
    )
    best_split = gains.argmax()
    low = unique_values[best_split]
    high = unique_values[best_split + 1]
    threshold = min((low + high) / 2, np.nextafter(high, low))
    return (gains[best_split], (high - low) / values.std()), Condition(
        name, above, float(threshold)
    )


def _prune_rule(
    conditions: tuple[Condition, ...],
    measures: np.ndarray,
    is_low_quality: np.ndarray,
    prune_mask: np.ndarray,
) -> Rule:
    """Return the rule prefix that scores best on the pruning set, preferring the shortest on ties.

    A small pruning set is unreliable, so a prefix is only eligible if it scores at least as well
    as the full rule on the growing set.
    """
    rules = [Rule(conditions[:length]) for length in range(1, len(conditions) + 1)]
    grow_scores = [
        _score_rule(rule, measures[~prune_mask], is_low_quality[~prune_mask])
        for rule in rules
    ]
    eligible_rules = (
        rule for rule, score in zip(rules, grow_scores) if score >= grow_scores[-1]
    )
    return max(
        eligible_rules,
        key=lambda rule: _score_rule(
            rule, measures[prune_mask], is_low_quality[prune_mask]
        ),
    )


def _score_rule(rule: Rule, measures: np.ndarray, is_low_quality: np.ndarray) -> int:
    is_true_positive = is_low_quality[rule.covers(measures)]
    return is_true_positive.sum() - _FALSE_POSITIVE_COST * (~is_true_positive).sum()
