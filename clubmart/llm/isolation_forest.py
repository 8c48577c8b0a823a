"""Document quality filtering with two heuristic rules and an isolation forest on text statistics.

Random splits isolate outliers in fewer steps, so a short average path length indicates an anomaly
(Liu, Ting and Zhou, 2008). Split features are sampled in proportion to their range (Guha et al.,
2016), so near-constant features add little noise. The threshold is calibrated on labelled data.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, ceil, col, lit, xxhash64

from clubmart.llm.columns import with_struct_fields
from clubmart.llm.learning import deduplicate_labels
from clubmart.llm.text_statistics import RATIOS, statistic, text_counts
from clubmart.scratch import scratch_table

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
DEFAULT_THRESHOLD = 0.6

_SCORE_BINS = 10_000


@dataclass(frozen=True)
class IsolationForest:
    """Array-backed forest with one row per tree. Node ``i`` has children ``2i`` and ``2i + 1``.

    Samples that reach a leaf early go left until the last level, where ``path_lengths`` is read.
    """

    columns: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1. Inliers score up to 0.5; higher is more anomalous."""
        row_indices = np.arange(len(features))
        total_length = np.zeros(len(features))
        for split_features, split_values, path_lengths in zip(
            self.columns, self.cuts, self.path_lengths, strict=True
        ):
            nodes = np.ones(len(features), np.int64)
            for _ in range(len(split_values).bit_length() - 1):
                nodes = 2 * nodes + (
                    features[row_indices, split_features[nodes]] > split_values[nodes]
                )
            total_length += path_lengths[nodes - len(split_values)]
        return 2 ** (-total_length / len(self.cuts) / self.usual_length)


def fit_isolation_forest(
    features: np.ndarray, num_trees: int, max_samples: int
) -> IsolationForest:
    """Fit each tree on up to ``max_samples`` rows. With fewer than two rows, all scores are 0.5."""
    rng = np.random.default_rng(0)
    sample_size = min(max_samples, len(features))
    max_depth = max(sample_size - 1, 1).bit_length()
    shape = num_trees, 1 << max_depth
    split_features = np.zeros(shape, np.int64)
    split_values = np.full(shape, np.inf)
    path_lengths = np.ones(shape)
    for tree in range(num_trees if sample_size > 1 else 0):
        stack = [(1, features[rng.choice(len(features), sample_size, replace=False)])]
        while stack:
            node, samples = stack.pop()
            depth = node.bit_length() - 1
            mins = samples.min(axis=0)
            maxs = samples.max(axis=0)
            ranges = maxs - mins
            if depth == max_depth or not ranges.any():
                path_lengths[tree, (node << max_depth - depth) - shape[1]] = (
                    depth + _average_path_length(len(samples))
                )
                continue
            feature = split_features[tree, node] = rng.choice(
                len(ranges), p=ranges / ranges.sum()
            )
            split_value = rng.uniform(mins[feature], maxs[feature])
            split_values[tree, node] = (
                split_value if split_value < maxs[feature] else mins[feature]
            )
            is_above = samples[:, feature] > split_values[tree, node]
            stack += [(2 * node, samples[~is_above]), (2 * node + 1, samples[is_above])]
    return IsolationForest(
        split_features,
        split_values,
        path_lengths,
        max(_average_path_length(sample_size), 1),
    )


def base_failed() -> Column:
    """Flag rows whose counts fail a heuristic rule: too few words or too many repeated words."""
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return (col("n_words") < MIN_WORDS) | is_repetitive


def apply_quality_rules(
    documents_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    num_trees: int = 100,
    max_samples: int = 256,
) -> DataFrame:
    """Evaluate the quality of every document, reading the text once and never shuffling it.

    Returns ``doc_id``, the ``text_statistics`` counts, ``base_failed``, ``anomaly_score``,
    ``anomaly_threshold`` and ``kept``. A row is kept if it passes the heuristic rules and its score
    does not exceed the threshold. As in the original algorithm, each tree is fitted on a subsample
    of up to ``max_samples`` rows, drawn from all distinct texts that pass the rules. The threshold
    minimises misclassifications over all such texts labelled 0 or 1 in ``labels_df``, and falls
    back to ``DEFAULT_THRESHOLD`` if either class is missing.

    Null and empty texts have no words and fail. Rows with a null or duplicate ID are evaluated
    like any other, and extra columns are ignored.
    """
    texts_df = documents_df.select(
        "doc_id", "text", xxhash64("text").alias("text_hash")
    )
    counts_df = scratch_table(
        with_struct_fields(texts_df, text_counts("text")).drop("text")
    )
    counts_df = counts_df.withColumn("base_failed", base_failed())
    passing_df = counts_df.filter(~col("base_failed"))

    feature_cols = [statistic(name).alias(name) for name in RATIOS]
    sample = (
        passing_df.select("text_hash", *feature_cols).distinct().orderBy("text_hash")
    )
    sample = sample.limit(num_trees * max_samples).toArrow()
    forest = fit_isolation_forest(
        np.column_stack([sample[name] for name in RATIOS]), num_trees, max_samples
    )

    def score_batch(features: pa.Array) -> pa.Array:
        return pa.array(
            forest.scores(features.flatten().to_numpy().reshape(-1, len(RATIOS)))
        )

    anomaly_score = arrow_udf(score_batch, "double")(array(*feature_cols)).alias(
        "anomaly_score"
    )
    labelled_df = passing_df.join(deduplicate_labels(labels_df, label_col), "doc_id")
    threshold = _calibrate_threshold(
        labelled_df.select("text_hash", "label", anomaly_score).distinct()
    )
    return (
        counts_df.drop("text_hash")
        .select("*", anomaly_score, lit(threshold).alias("anomaly_threshold"))
        .withColumn("kept", ~col("base_failed") & (col("anomaly_score") <= threshold))
    )


def _average_path_length(num_samples: int) -> float:
    """Return the expected depth at which random splits isolate one of ``num_samples`` samples."""
    return sum(2 / i for i in range(2, num_samples + 1))


def _calibrate_threshold(labelled_df: DataFrame) -> float:
    """Find the minimum-error threshold on a histogram of labelled scores. Ties use the median."""
    score_bin = ceil(col("anomaly_score") * _SCORE_BINS)
    bad_counts, good_counts = histogram = np.zeros((2, _SCORE_BINS + 1))
    for label, bin_index, count in (
        labelled_df.groupBy("label", score_bin).count().collect()
    ):
        histogram[label, bin_index] = count
    if not (bad_counts.any() and good_counts.any()):
        return DEFAULT_THRESHOLD
    errors = bad_counts.cumsum() + good_counts.sum() - good_counts.cumsum()
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_BINS)
