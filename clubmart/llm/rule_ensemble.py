"""A quality classifier built from a short, interpretable list of weighted rules.

Follows RuleFit (Friedman and Popescu, 2008). Shallow boosted trees are trained on text statistics,
and the path to each node becomes a candidate rule. Lasso logistic regression then selects a sparse
subset of these rules. The model compiles into a single Spark column expression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when, xxhash64

from clubmart.llm.columns import with_struct_fields
from clubmart.llm.learning import fit_logistic, sample_labelled_documents, sigmoid
from clubmart.llm.text_statistics import RATIOS, statistic, text_counts

STATISTICS = ("n_words", *RATIOS)
MAX_TRAINING_ROWS = 20_000

_LEARNING_RATE = 0.1
_MIN_LEAF_ROWS = 2
_SPLIT_CANDIDATES = 4
_FOLDS = 3
# Candidate lasso penalties, in units of the square root of the row count.
_PENALTIES = (0.3, 0.1, 0.03, 0.01)


class Condition(NamedTuple):
    """A threshold predicate on one text statistic."""

    statistic: str
    is_above: bool
    threshold: float

    def holds(self, value):
        """Evaluate the condition on a Spark column or a NumPy array."""
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as an intercept plus the weights of matching rules."""

    intercept: float
    rules: dict[Rule, float]

    def probability(self) -> Column:
        """Compile the model into an expression over the columns of ``text_statistics.COUNTS``."""
        terms = [lit(self.intercept)]
        for rule, weight in self.rules.items():
            matches = reduce(
                and_, (cond.holds(statistic(cond.statistic)) for cond in rule)
            )
            terms.append(when(matches, weight).otherwise(0.0))
        while len(terms) > 1:
            terms = [*terms[2:], terms[0] + terms[1]]
        return 1 / (1 + exp(-terms[0]))

    def __str__(self) -> str:
        ranked = sorted(self.rules.items(), key=lambda entry: -abs(entry[1]))
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def train_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    n_trees: int = 40,
    max_depth: int = 3,
) -> RuleEnsemble:
    """Train on the text statistics of at most ``max_rows`` documents labelled 0 or 1.

    Null ids and invalid or conflicting labels are ignored, and duplicate texts count once. If a
    class is missing, the model has no rules and predicts the smoothed positive rate, which is 0.5
    when there are no labels.
    """
    sample = sample_labelled_documents(
        documents.select("doc_id", "text"), labels, label_column, max_rows
    )
    feature_columns = [statistic(name).alias(name) for name in STATISTICS]
    training_table = (
        with_struct_fields(sample, text_counts("text"))
        .select(xxhash64("text").alias("text_hash"), "label", *feature_columns)
        .distinct()
        .orderBy("text_hash", "label")
        .limit(max_rows)
        .toArrow()
    )
    features = np.column_stack([training_table[name].to_numpy() for name in STATISTICS])
    return fit_rule_ensemble(
        features, training_table["label"].to_numpy() == 1, n_trees, max_depth
    )


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add the text counts and ``quality_score``, the probability of label 1, to every row.

    Existing columns with the same names are overwritten. Null text is scored as empty text, and
    duplicate rows are preserved. No shuffle is required.
    """
    with_counts = with_struct_fields(documents, text_counts("text"))
    return with_counts.withColumn("quality_score", model.probability())


def fit_rule_ensemble(
    features: np.ndarray, labels: np.ndarray, n_trees: int, max_depth: int
) -> RuleEnsemble:
    """Fit the model to boolean labels and a feature matrix whose columns are ``STATISTICS``."""
    rules = (
        _generate_candidate_rules(features, labels, n_trees, max_depth)
        if len(set(labels)) == 2
        else []
    )
    rule_matrix = np.zeros((len(labels), len(rules)))
    for column, rule in enumerate(rules):
        rule_matrix[:, column] = _evaluate_rule(rule, features)
    intercept, weights = fit_logistic(
        rule_matrix, labels, _select_lasso_penalty(rule_matrix, labels)
    )
    selected = {
        rule: float(weight)
        for rule, weight in zip(rules, weights, strict=True)
        if weight
    }
    return RuleEnsemble(intercept, selected)


def _evaluate_rule(rule: Rule, features: np.ndarray) -> np.ndarray:
    return reduce(
        and_,
        (cond.holds(features[:, STATISTICS.index(cond.statistic)]) for cond in rule),
    )


def _generate_candidate_rules(
    features: np.ndarray, labels: np.ndarray, n_trees: int, max_depth: int
) -> list[Rule]:
    """Boost trees on 50% subsamples and return the shortest rule for each distinct row split."""
    rng = np.random.default_rng(0)
    log_odds = np.full(len(labels), np.log(labels.sum() / (~labels).sum()))
    shortest_rules: dict[bytes, Rule] = {}
    for _ in range(n_trees):
        predicted = sigmoid(log_odds)
        residuals = labels - predicted
        in_bag = rng.random(len(labels)) < 0.5
        for rule, is_leaf in _grow_tree_paths(
            features[in_bag], residuals[in_bag], (), max_depth, rng
        ):
            matches = _evaluate_rule(rule, features)
            split_key = np.packbits(matches ^ matches[0]).tobytes()
            shortest_rules[split_key] = min(
                shortest_rules.get(split_key, rule), rule, key=len
            )
            if is_leaf:
                hessian = (predicted * (1 - predicted))[matches].sum() + 1
                log_odds[matches] += _LEARNING_RATE * residuals[matches].sum() / hessian
    return list(shortest_rules.values())


def _grow_tree_paths(
    features: np.ndarray,
    residuals: np.ndarray,
    path: Rule,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[tuple[Rule, bool]]:
    """Grow a regression tree and yield ``(path, is_leaf)`` for each non-root node."""
    columns = rng.choice(len(STATISTICS), _SPLIT_CANDIDATES, replace=False)
    split = (
        _find_best_split(features, residuals, columns)
        if len(path) < max_depth
        else None
    )
    if path:
        yield path, split is None
    if split:
        column, threshold = split
        for is_above in (False, True):
            condition = Condition(STATISTICS[column], is_above, threshold)
            mask = condition.holds(features[:, column])
            yield from _grow_tree_paths(
                features[mask], residuals[mask], (*path, condition), max_depth, rng
            )


def _find_best_split(
    features: np.ndarray, residuals: np.ndarray, columns: Sequence[int]
) -> tuple[int, float] | None:
    n_rows = len(residuals)
    if n_rows < 2 * _MIN_LEAF_ROWS:
        return None
    # A split must beat the best gain expected by chance from this many candidate thresholds.
    best_split = None
    best_gain = 2 * np.log(n_rows) * residuals.var() + 1e-9
    n_left = np.arange(_MIN_LEAF_ROWS, n_rows - _MIN_LEAF_ROWS + 1)
    for column in columns:
        order = np.argsort(features[:, column], kind="stable")
        values = features[order, column]
        prefix_sums = (residuals[order] - residuals.mean()).cumsum()
        gains = prefix_sums[n_left - 1] ** 2 * n_rows / (n_left * (n_rows - n_left))
        gains[values[n_left - 1] == values[n_left]] = 0
        if gains.max() > best_gain:
            split_idx = n_left[gains.argmax()]
            best_gain = gains.max()
            best_split = int(column), float(
                values[split_idx - 1 : split_idx + 1].mean()
            )
    return best_split


def _select_lasso_penalty(rule_matrix: np.ndarray, labels: np.ndarray) -> float:
    """Choose the lasso penalty with the lowest cross-validated log loss."""
    penalties = np.sqrt(len(labels)) * np.array(_PENALTIES)
    losses = np.zeros(len(penalties))
    for fold in range(_FOLDS):
        is_test = np.arange(len(labels)) % _FOLDS == fold
        model = None
        train_matrix = rule_matrix[~is_test]
        test_matrix = rule_matrix[is_test]
        for index, penalty in enumerate(penalties):
            model = fit_logistic(train_matrix, labels[~is_test], penalty, model)
            log_odds = model[0] + test_matrix @ model[1]
            losses[index] += (
                np.logaddexp(0, log_odds) - labels[is_test] * log_odds
            ).sum()
    return float(penalties[losses.argmin()])
