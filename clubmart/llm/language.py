"""Hierarchical language identification: predict the family, then the language within it.

Both stages use linear support vector machines (SVMs) over hashed byte n-grams of the whole text.
Families are classified one-vs-rest. Languages within a family are classified one-vs-one, so each
SVM can focus on the features that separate its pair, and the language with the most votes is
chosen.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    col,
    create_map,
    exists,
    greatest,
    length,
    lit,
    pmod,
    posexplode,
    substring,
    xxhash64,
)

from clubmart.llm.batches import sizes_to_offsets, make_text_udf
from clubmart.llm.columns import valid_text, with_struct_fields
from clubmart.llm.learning import fit_logistic, sigmoid
from clubmart.llm.words import LETTERS, sliding_int_view, lower_unicode
from clubmart.llm.workers import limit_arrow_batch_size
from clubmart.scratch import staged

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 6_000
FEATURE_BITS = 14

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("as", "bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

_NUM_FEATURES = 1 << FEATURE_BITS
_LETTER = r"\p{L}"
_LETTERS_OR_SPACE = np.where(LETTERS, np.arange(256), ord(" ")).astype(np.uint8)
# Bit masks and odd hash multipliers for n-grams of one to four bytes.
_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_NGRAM_MULTIPLIERS = np.array(
    [[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D], [0x27D4EB2F]], np.uint32
)
_CHUNK_BYTES = 1 << 16
_EXCERPT_CHARACTERS = 40
_SVM_COST = 1.0
_EPOCHS = 5


class LinearSVM(NamedTuple):
    """A linear classifier whose decision function is calibrated to log-odds."""

    weights: np.ndarray
    bias: float

    def log_odds(self, profiles: np.ndarray) -> np.ndarray:
        """Return the log-odds for a single profile or a batch of profiles."""
        return profiles @ self.weights + self.bias


class LanguageFamily(NamedTuple):
    """A language family with its one-vs-rest SVM and a one-vs-one SVM per language pair."""

    name: str
    languages: list[str]
    machine: LinearSVM
    duels: dict[tuple[int, int], LinearSVM]

    def choose(self, profile: np.ndarray) -> tuple[str, float]:
        """Return the language with the most votes and its lowest pairwise probability."""
        log_odds = np.full((len(self.languages),) * 2, np.inf)
        for (i, j), svm in self.duels.items():
            log_odds[i, j] = svm.log_odds(profile)
            log_odds[j, i] = -log_odds[i, j]
        min_probabilities = sigmoid(log_odds.min(axis=1))
        best_index = np.argmax(2 * (log_odds > 0).sum(axis=1) + min_probabilities)
        return self.languages[best_index], min_probabilities[best_index]


@dataclass(frozen=True)
class LanguageModel:
    """The trained classifiers for each language family, sorted by family name."""

    families: list[LanguageFamily]

    def predict(self, profile: np.ndarray) -> tuple[str, str, float]:
        """Return the language, its family, and the product of both stages' probabilities."""
        log_odds = [family.machine.log_odds(profile) for family in self.families]
        family = self.families[np.argmax(log_odds)]
        language, probability = family.choose(profile)
        return language, family.name, float(probability * sigmoid(max(log_odds)))


def train_language_model(
    documents: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_rows: int = MAX_TRAINING_ROWS,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of at most ``max_rows`` distinct documents.

    Documents are sampled by text hash, with ``max_rows`` split equally across languages. Each text
    is augmented with a short excerpt so that the classifiers also handle short inputs. Rows with a
    null language or no letters are ignored. If no rows remain, the model is empty.
    """
    labelled_df = documents.select("lang", valid_text("text").alias("text"))
    labelled_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    rows = _collect_training_profiles(
        labelled_df.withColumn("text_hash", xxhash64("text")), max_rows
    )
    # Sort the rows so that the model does not depend on the input partitioning.
    order = pc.sort_indices(
        rows, [(name, "ascending") for name in ("text_hash", "lang", "part")]
    )
    features = rows["features"]
    values = rows["values"]
    examples = [
        (features[row].values.to_numpy(), values[row].values.to_numpy())
        for row in order.to_pylist()
    ]
    labels = np.array(rows["lang"].take(order).to_pylist(), object)

    family_by_lang = {
        language: name for name, members in families.items() for language in members
    }
    langs_by_family: dict[str, list[str]] = {}
    for language in sorted(set(labels)):
        langs_by_family.setdefault(family_by_lang.get(language, language), []).append(
            language
        )

    def fit_pair(positive_lang: str, negative_lang: str) -> LinearSVM:
        indices = np.flatnonzero((labels == positive_lang) | (labels == negative_lang))
        return fit_linear_svm(
            [examples[i] for i in indices], labels[indices] == positive_lang
        )

    def fit_family(name: str, languages: list[str]) -> LanguageFamily:
        pairs = combinations(range(len(languages)), 2)
        pairwise_svms = {(i, j): fit_pair(languages[i], languages[j]) for i, j in pairs}
        return LanguageFamily(
            name,
            languages,
            fit_linear_svm(examples, np.isin(labels, languages)),
            pairwise_svms,
        )

    return LanguageModel(
        [fit_family(name, langs_by_family[name]) for name in sorted(langs_by_family)]
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``lang_family`` and ``lang_score`` (0 to 1) to every row.

    Existing columns with these names are overwritten. A text that is null or has no letters gets
    ``und``, a null family and a score of 0, as does every text if the model is empty. Ties are
    broken alphabetically. Duplicate rows are preserved, and no shuffle is required.
    """
    return with_struct_fields(documents, _predict_language(model))


def keep_identified(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Filter to rows predicted as one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged. By default, any identified language is accepted. An empty model
    only filters out texts with no letters.
    """
    if not model.families:
        return documents.filter(col("text").rlike(_LETTER))

    def is_accepted(prediction: Column) -> Column:
        language = prediction.lang_pred
        is_allowed = (
            language != UNDETERMINED if languages is None else language.isin(*languages)
        )
        return is_allowed & (prediction.lang_score >= min_score)

    limit_arrow_batch_size(documents.sparkSession)
    return documents.filter(exists(array(_predict_language(model)), is_accepted))


def ngram_profiles(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a unit vector per text: the square roots of its relative hashed n-gram frequencies."""
    data, offsets = lower_unicode(texts)
    letters = _LETTERS_OR_SPACE.take(data).tobytes()
    for start, end in pairwise(offsets.tolist()):
        padded = b" %b " % b" ".join(letters[start:end].split())
        ngrams = sliding_int_view(np.frombuffer(padded, np.uint8), "<u4")[:-2]
        counts = 0
        for chunk_start in range(0, len(ngrams), _CHUNK_BYTES):
            aligned = ngrams[chunk_start : chunk_start + _CHUNK_BYTES].copy()
            hashes = (aligned & _NGRAM_MASKS) * _NGRAM_MULTIPLIERS
            counts += np.bincount(
                hashes.ravel() >> 32 - FEATURE_BITS, minlength=_NUM_FEATURES
            )
        yield np.sqrt(
            counts.astype(np.float32) * np.float32(1 / len(_NGRAM_MASKS) / len(ngrams))
        )


def fit_linear_svm(
    examples: list[tuple[np.ndarray, np.ndarray]], is_positive: np.ndarray
) -> LinearSVM:
    """Fit and calibrate a hinge-loss SVM on sparse (feature indices, values) examples.

    Uses dual coordinate descent (Hsieh et al., 2008). Calibration only rescales the weights and
    bias, so the decision boundary is unchanged.
    """
    weights = np.zeros(_NUM_FEATURES, np.float32)
    bias = 0.0
    if is_positive.all():
        return LinearSVM(weights, np.inf)
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    held_out_scores = np.zeros((len(examples), 1))
    for _ in range(_EPOCHS):
        for index in rng.permutation(len(examples)).tolist():
            (features, values), sign = examples[index], signs[index]
            # Exclude this example's own contribution. Its squared norm is 2, including the bias.
            score = (
                float(weights.take(features) @ values) + bias - 2 * sign * duals[index]
            )
            held_out_scores[index] = score
            dual = min(max((1 - sign * score) / 2, 0), _SVM_COST)
            if delta := sign * (dual - duals[index]):
                weights[features] += delta * values
                bias, duals[index] = bias + delta, dual
    scale = max(fit_logistic(held_out_scores, is_positive)[1][0], 1)
    return LinearSVM(weights * np.float32(scale), bias * scale)


def _predict_language(model: LanguageModel) -> Column:
    def predict(texts: pa.Array) -> list[tuple]:
        letter_mask = pc.match_substring_regex(texts, _LETTER).to_pylist()
        return [
            (
                model.predict(profile)
                if has_letter and model.families
                else (UNDETERMINED, None, 0.0)
            )
            for has_letter, profile in zip(
                letter_mask, ngram_profiles(texts), strict=True
            )
        ]

    schema = "lang_pred string, lang_family string, lang_score double"
    return make_text_udf(schema, predict)(valid_text("text"))


def _collect_training_profiles(labelled_df: DataFrame, max_rows: int) -> pa.Table:
    """Sample texts and collect their n-gram profiles, which unlike raw text have a bounded size."""
    counts = (
        labelled_df.groupBy("lang")
        .agg(approx_count_distinct("text_hash"))
        .take(max_rows + 1)
    )
    if len(counts) > max_rows:
        raise ValueError(
            f"There are more languages than the {max_rows} rows to learn them from"
        )
    rates = [
        lit(item)
        for lang, count in counts
        for item in (lang, max_rows / len(counts) / count)
    ]
    sample_rate = create_map(*rates)[col("lang")] if counts else lit(0)
    sampled_df = labelled_df.filter(
        pmod("text_hash", lit(1 << 48)) < sample_rate * (1 << 48)
    ).distinct()

    def compute_sparse_profiles(texts: pa.Array) -> dict:
        rows = [
            (np.flatnonzero(profile), profile[profile > 0])
            for profile in ngram_profiles(texts)
        ]
        offsets = sizes_to_offsets([len(features) for features, _ in rows])
        features, values = map(np.concatenate, zip(*rows, strict=True))
        return {
            "features": pa.ListArray.from_arrays(offsets, features),
            "values": pa.ListArray.from_arrays(offsets, values),
        }

    profile_udf = make_text_udf(
        "features array<short>, values array<float>", compute_sparse_profiles
    )
    max_start = greatest(length("text") - _EXCERPT_CHARACTERS, lit(1))
    start = pmod(F.hash("text_hash"), max_start) + 1
    text_and_excerpt = posexplode(
        array("text", substring("text", start, _EXCERPT_CHARACTERS))
    )
    augmented_df = sampled_df.select(
        "text_hash", "lang", text_and_excerpt.alias("part", "text")
    )
    with staged(
        with_struct_fields(augmented_df, profile_udf("text")).drop("text")
    ) as profiles_df:
        keys_df = profiles_df.filter("part = 0").select("text_hash", "lang")
        sampled_keys_df = keys_df.orderBy(*keys_df.columns).limit(max_rows)
        return profiles_df.join(
            broadcast(sampled_keys_df), keys_df.columns, "left_semi"
        ).toArrow()
