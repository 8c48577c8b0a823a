"""Detect toxic passages as the maximal-scoring segments of a text's token log-odds.

A term's log-odds compare its document frequency in toxic and clean documents, smoothed towards the
whole corpus by a Dirichlet prior. Each token contributes its word and its stems as terms, so unseen
inflections are also recognised. Tokens without a discriminative term share a slightly negative
background score. A linear scan finds every maximal segment, and an extreme-value distribution
fitted on clean documents determines which are significant for the text's length. Their summed
significance scores are calibrated into a probability. Both the distribution and the calibration
are fitted on out-of-fold scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from clubmart.llm.batches import (
    sizes_to_offsets,
    chunk_bounds,
    parent_indices,
    run_starts,
    to_text_bytes,
    make_text_udf,
)
from clubmart.llm.columns import valid_text, with_struct_fields
from clubmart.llm.learning import fit_logistic, sample_labelled_documents, sigmoid
from clubmart.llm.segments import (
    ExtremeValueDistribution,
    Segment,
    fit_extreme_values,
    maximal_segments,
)
from clubmart.llm.words import (
    BYTE_MASKS,
    LETTERS_AND_DIGITS,
    Words,
    hash_words,
    sliding_int_view,
    lower_unicode,
    mix64,
    split_words,
)
from clubmart.llm.workers import map_batches
from clubmart.scratch import staged

MAX_TRAINING_ROWS = 100_000
# Hash width in bits for words and stems, which bounds the lexicon size.
TERM_BITS = 26
STEM_BYTES = (4, 6)
# E-value threshold: a passage is significant if fewer than this many passages are expected to
# reach its score in a clean text of the same length.
MAX_EXPECTED_PASSAGES = 0.1

_PRIOR_DOCUMENTS = 1.0
# Minimum log-odds and log-likelihood ratio (against no association) for a discriminative term.
_MIN_LOG_ODDS = 2.0
_MIN_EVIDENCE = 6.0
_FOLDS = 5
_TRAINING_BYTES = 2 << 20
# Non-ASCII spaces and punctuation: Latin-1 symbols, general punctuation and CJK punctuation.
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_PASSAGES_SCHEMA = (
    "array<struct<start: long, end: long, score: double, p_value: double>>"
)


class Lexicon(NamedTuple):
    """Log-odds of the discriminative terms, plus a background score for unmatched tokens."""

    terms: np.ndarray
    log_odds: np.ndarray
    background: float

    def segments(self, words: Words) -> list[list[Segment]]:
        """Score each token by its highest-scoring term and return each text's maximal segments."""
        terms = _hash_terms(words)
        term_idx = (
            pc.index_in(terms.ravel(), pa.array(self.terms)).fill_null(-1).to_numpy()
        )
        scores = (
            np.append(self.log_odds, self.background)[term_idx]
            .reshape(terms.shape)
            .max(axis=0)
        )
        return [
            maximal_segments(scores[start:end]) for start, end in pairwise(words.bounds)
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of its segment scores, and a logistic calibration."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float
    slope: float


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Train on the full text of at most ``max_rows`` documents labelled 0 or 1.

    Null ids and invalid or conflicting labels are ignored, and duplicate texts count once. If a
    class is missing, the model predicts the smoothed positive rate, which is 0.5 when there are no
    labels.
    """
    texts = documents.select("doc_id", valid_text("text").alias("text"))
    sample = (
        sample_labelled_documents(texts, labels, label_column, max_rows)
        .drop("doc_id")
        .distinct()
    )
    with staged(
        sample.withColumn("fold", pmod(xxhash64("text"), lit(_FOLDS)))
    ) as sample:
        *fold_lexicons, lexicon = _build_fold_lexicons(sample)
        out_of_fold = _collect_out_of_fold_segments(sample, fold_lexicons)
    is_toxic = out_of_fold["label"].to_numpy() == 1
    lengths = out_of_fold["tokens"].to_numpy()
    scores = out_of_fold["scores"].to_pylist()
    max_scores = np.array([max(text_scores, default=0.0) for text_scores in scores])
    null_dist = fit_extreme_values(max_scores[~is_toxic], lengths[~is_toxic])
    evidence = np.array(
        [
            _compute_evidence(null_dist, *row)
            for row in zip(scores, lengths, strict=True)
        ]
    )
    intercept, (slope,) = fit_logistic(evidence[:, None], is_toxic)
    return ToxicityModel(lexicon, null_dist, intercept, float(slope))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability of label 1, and ``toxic_passages`` to every row.

    Existing columns with the same names are overwritten. A passage is a zero-based, half-open
    range of code points with a score and a p-value: the probability that a clean text of the same
    length contains a passage scoring at least as high. Null and empty texts have no passages, and
    duplicate rows are preserved. No shuffle is required.
    """

    def score_text(
        words: Words, text_idx: int, text_start: int, segments: list[Segment]
    ) -> tuple:
        first_token = words.bounds[text_idx]
        n_tokens = words.bounds[text_idx + 1] - words.bounds[text_idx]
        evidence = _compute_evidence(
            model.law, [segment.score for segment in segments], n_tokens
        )
        passages = []
        if evidence:
            starts = words.starts[first_token:]
            sizes = words.sizes[first_token:]
            ends = starts[:n_tokens] + sizes[:n_tokens]
            char_offsets = sizes_to_offsets(
                words.data[text_start : ends[-1]] & 0xC0 != 0x80
            )
            for start, end, score in segments:
                if (
                    e_value := np.exp(-model.law.surprise(score, n_tokens))
                ) < MAX_EXPECTED_PASSAGES:
                    span = (
                        char_offsets[starts[start] - text_start],
                        char_offsets[ends[end - 1] - text_start],
                    )
                    passages.append((*span, score, -np.expm1(-e_value)))
        return sigmoid(model.intercept + model.slope * evidence), passages

    def score_batch(texts: pa.Array) -> list[tuple]:
        words, text_starts = _tokenize(texts)
        indexed_segments = enumerate(model.lexicon.segments(words))
        return [
            score_text(words, i, text_starts[i], segments)
            for i, segments in indexed_segments
        ]

    score_udf = make_text_udf(
        f"toxicity double, toxic_passages {_PASSAGES_SCHEMA}", score_batch
    )
    return with_struct_fields(documents, score_udf(valid_text("text")))


def _tokenize(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return normalised words and each text's byte offset, preserving code point positions."""
    normalised = lower_unicode(
        pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " ")
    )
    return split_words(normalised, LETTERS_AND_DIGITS), normalised.bounds


def _hash_terms(words: Words) -> np.ndarray:
    prefixes = sliding_int_view(words.data)[words.starts]
    stems = [
        mix64(prefixes & BYTE_MASKS[np.minimum(words.sizes, size)] | size << 56)
        for size in STEM_BYTES
    ]
    return (np.array([hash_words(words), *stems]) >> 64 - TERM_BITS).astype(np.int32)


def _compute_evidence(
    null_dist: ExtremeValueDistribution, scores: list[float], n_tokens: int
) -> float:
    if not scores:
        return 0.0
    excess = null_dist.surprise(np.array(scores), n_tokens) + np.log(
        MAX_EXPECTED_PASSAGES
    )
    return float(np.log1p(excess[excess > 0].sum()))


def _iter_training_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, Words]]:
    """Yield ``(fold, label, words)`` for size-limited chunks of texts sharing a fold and label."""
    for batch in batches:
        group_ids = batch["fold"].to_numpy() * 2 + batch["label"].to_numpy()
        for group_id in np.unique(group_ids).tolist():
            texts = batch["text"].filter(group_ids == group_id)
            for start, end in chunk_bounds(
                to_text_bytes(texts).bounds[:-1], _TRAINING_BYTES
            ):
                yield *divmod(group_id, 2), _tokenize(texts[start:end])[0]


def _build_fold_lexicons(sample: DataFrame) -> list[Lexicon]:
    """Build one lexicon per held-out fold, followed by one trained on all folds."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, label, words in _iter_training_chunks(batches):
            term_doc_keys = _hash_terms(words).astype(np.int64) << 32 | parent_indices(
                np.diff(words.bounds)
            )
            term_doc_keys = np.sort(term_doc_keys, axis=None)
            terms, doc_freqs = np.unique(
                term_doc_keys[run_starts(term_doc_keys)] >> 32, return_counts=True
            )
            group_ids = np.full(len(terms), 2 * fold + label)
            yield pa.record_batch(
                {"term": terms, "cell": group_ids, "holders": doc_freqs}
            )

    count_columns = [
        f"{label_name}_{fold}"
        for fold in range(_FOLDS)
        for label_name in ("clean", "toxic")
    ]
    agg_exprs = [
        expr(f"sum(if(cell = {n}, holders, 0)) AS {name}")
        for n, name in enumerate(count_columns)
    ]
    partial_counts = map_batches(
        sample, count_doc_freqs, "term long, cell long, holders long"
    )
    with staged(partial_counts.groupBy("term").agg(*agg_exprs)) as counts:
        totals = np.reshape(
            [total or 0 for total in counts.groupBy().sum(*count_columns).first()],
            (-1, 2),
        )
        clean_total, toxic_total = totals.sum(axis=0).tolist()
        clean_freq, toxic_freq = (
            expr(" + ".join(count_columns[label::2])).cast("double") for label in (0, 1)
        )
        is_candidate = (toxic_freq > 1) & (
            toxic_freq * clean_total > 2 * clean_freq * toxic_total
        )
        candidates = counts.filter(is_candidate).toArrow().sort_by("term")
    terms = candidates["term"].to_numpy()
    doc_freqs = np.column_stack([candidates[name] for name in count_columns]).reshape(
        -1, _FOLDS, 2
    )
    return [
        _build_lexicon(
            terms, doc_freqs[:, is_train].sum(axis=1), totals[is_train].sum(axis=0)
        )
        for is_train in (
            np.arange(_FOLDS) != held_out for held_out in range(_FOLDS + 1)
        )
    ]


def _build_lexicon(
    terms: np.ndarray, doc_freqs: np.ndarray, totals: np.ndarray
) -> Lexicon:
    """Build a lexicon from document frequencies and all-term totals, both as (clean, toxic)."""
    totals = totals + 1.0
    class_priors = totals / totals.sum()
    rates = (doc_freqs + _PRIOR_DOCUMENTS * class_priors) / totals
    log_odds = np.log(rates[:, 1] / rates[:, 0])
    expected = np.maximum(doc_freqs.sum(axis=1, keepdims=True), 1) * class_priors
    log_likelihood_ratio = (
        doc_freqs * np.log(np.maximum(doc_freqs, 1) / expected)
    ).sum(axis=1)
    is_selected = (log_odds >= _MIN_LOG_ODDS) & (log_likelihood_ratio >= _MIN_EVIDENCE)
    background_rates = 1 - doc_freqs[is_selected].sum(axis=0) / totals
    return Lexicon(
        terms[is_selected],
        log_odds[is_selected],
        float(np.log(background_rates[1] / background_rates[0])),
    )


def _collect_out_of_fold_segments(
    sample: DataFrame, fold_lexicons: list[Lexicon]
) -> pa.Table:
    """Collect each training text's label, token count and segment scores in deterministic order."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, label, words in _iter_training_chunks(batches):
            segment_scores = [
                [segment.score for segment in segments]
                for segments in fold_lexicons[fold].segments(words)
            ]
            labels = np.full(len(segment_scores), label)
            scores = pa.array(segment_scores, pa.list_(pa.float64()))
            yield pa.record_batch(
                {"label": labels, "tokens": np.diff(words.bounds), "scores": scores}
            )

    scored = map_batches(
        sample, score_partition, "label long, tokens long, scores array<double>"
    )
    return scored.withColumn("order", xxhash64("*")).toArrow().sort_by("order")
