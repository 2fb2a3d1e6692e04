"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear SVMs over hashed byte n-grams of the full text. The SVM for two closely related
languages is trained on only those two, so it learns just the features that distinguish them.
"""

import math
import string
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.arrays import bounds_to_row_indices, to_binary
from barlytics.llm.texts import (
    byte_windows,
    encode_with_markers,
    sliced,
    iter_text_slices,
)
from barlytics.session import create_local_dataframe

UNDETERMINED = "und"
MAX_TEXTS_PER_LANGUAGE = 1_000
# The first stage has up to this many families, or the square root of the language count if that is larger.
MAX_CANDIDATE_FAMILIES = 16

# ISO 639-1 codes by family. A language that is not listed forms a family of its own.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_FEATURE_BITS = 13
_N_FEATURES = 1 << _FEATURE_BITS
_GRAM_BYTES = (2, 3, 4)
_SVM_COST = 10.0
_MAX_EPOCHS, _TOLERANCE = 300, 0.05
# A text exactly on an SVM's margin gets 98% confidence.
_CONFIDENCE_SLOPE = 4.0


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages grouped by family, with one weight vector per class pair in ``combinations`` order."""

    families: Sequence[Sequence[str]]
    between_families: np.ndarray
    within_families: Sequence[np.ndarray]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and score (family confidence times within-family confidence)."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            features = _features(texts)
            family_ids, scores = _predict_one_vs_one(
                features, self.between_families, len(self.families)
            )
            for family_id in np.unique(family_ids):
                mask = family_ids == family_id
                members = self.families[family_id]
                labels, confidence = _predict_one_vs_one(
                    features[mask], self.within_families[family_id], len(members)
                )
                languages[mask] = np.array(members, object)[labels]
                scores[mask] *= confidence
        return languages, scores


def fit_languages(
    docs: DataFrame,
    max_texts_per_language: int = MAX_TEXTS_PER_LANGUAGE,
    families: Mapping[str, Collection[str]] = FAMILIES,
) -> LanguageModel:
    """Fit a ``lang`` classifier on a hash-based sample of up to ``max_texts_per_language`` full texts per language.

    Rows with a null language or no letters in the text are ignored. Each SVM is fitted in its own task on at most
    twice that many texts, and only its weights are collected.

    Any number of languages is supported. Each class pair needs a 32 kB SVM, so while there are more families than
    ``MAX_CANDIDATE_FAMILIES`` allows, the smallest is merged into the one with the most similar texts.
    """
    valid_docs = docs.select("doc_id", "text", "lang").filter(
        F.col("lang").isNotNull() & _has_letter(F.col("text"))
    )
    counts = dict(valid_docs.groupBy("lang").count().collect())
    sample = _sample_per_language(valid_docs, counts, max_texts_per_language)
    examples = sample.mapInArrow(
        _with_features, "lang string, rank int, features binary"
    )
    groups = _merge_small_families(_group_by_family(counts, families), examples)
    class_sets = [groups, *([[language] for language in members] for members in groups)]
    pairs_by_classifier = [list(combinations(classes, 2)) for classes in class_sets]
    assignment_rows = [
        (
            language,
            classifier_id,
            pair_id,
            sign,
            -(-max_texts_per_language // len(class_languages)),
        )
        for classifier_id, class_pairs in enumerate(pairs_by_classifier)
        for pair_id, class_pair in enumerate(class_pairs)
        for sign, class_languages in zip((1.0, -1.0), class_pair, strict=True)
        for language in class_languages
    ]
    assignments = create_local_dataframe(
        docs.sparkSession,
        assignment_rows,
        "lang string, contest int, pair int, sign double, quota int",
    )
    fitted_svms = (
        examples.join(F.broadcast(assignments), "lang")
        .filter(F.col("rank") <= F.col("quota"))
        .groupBy("contest", "pair")
        .applyInArrow(_fit_pairwise_svm, "contest int, pair int, weights binary")
    )
    weights = [
        np.zeros((len(class_pairs), _N_FEATURES), np.float32)
        for class_pairs in pairs_by_classifier
    ]
    for classifier_id, pair_id, weight_bytes in fitted_svms.collect():
        weights[classifier_id][pair_id] = np.frombuffer(weight_bytes, np.float32)
    return LanguageModel(groups, weights[0], weights[1:])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row, including duplicates, without a shuffle.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties are broken by the larger sum of margins, then alphabetically.
    """
    return _with_predictions(docs, F.col("doc_id"), model).withColumnRenamed(
        "carried", "doc_id"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score`` and is in ``languages``, if given.

    All columns are preserved. If the model has no languages and ``languages`` is None, no rows are filtered out.
    """
    if not model.families and languages is None:
        return docs
    is_allowed = (
        F.col("lang_pred") != UNDETERMINED
        if languages is None
        else F.col("lang_pred").isin(*languages)
    )
    predictions = _with_predictions(docs, F.struct("*"), model)
    return predictions.filter(is_allowed & (F.col("score") >= min_score)).select(
        "carried.*"
    )


def fit_linear_svm(features: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Fit linear SVM weights with squared hinge loss using dual coordinate descent (Hsieh et al. 2008)."""
    ridge = 1 / (2 * _SVM_COST)
    hessian_diag = [row @ row + ridge for row in features]
    weights = np.zeros_like(features[0])
    duals = np.zeros(len(features))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        prev_duals = duals.copy()
        for i in rng.permutation(len(features)):
            gradient = labels[i] * (features[i] @ weights) - 1 + ridge * duals[i]
            if step := max(-gradient / hessian_diag[i], -duals[i]):
                duals[i] += step
                weights += float(step * labels[i]) * features[i]
        if np.abs(duals - prev_duals).max() < _TOLERANCE:
            break
    return weights


def _with_predictions(
    docs: DataFrame, passthrough: Column, model: LanguageModel
) -> DataFrame:
    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        languages = np.empty(len(texts), object)
        scores = np.empty(len(texts))
        for chunk in iter_text_slices(texts):
            languages[chunk], scores[chunk] = model.predict(texts[chunk])
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores)], ["lang", "score"]
        )

    text = F.col("text").cast("string")
    scored = docs.select(
        passthrough.alias("carried"),
        _has_letter(text).alias("readable"),
        predict(text).alias("guess"),
    )
    return scored.select(
        "carried",
        F.when(F.col("readable"), F.col("guess.lang"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(F.col("readable"), F.col("guess.score")).otherwise(0.0).alias("score"),
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _group_by_family(
    languages: Collection[str], families: Mapping[str, Collection[str]]
) -> list[list[str]]:
    known_groups = [
        sorted(set(members).intersection(languages)) for members in families.values()
    ]
    singletons = [[language] for language in set(languages).difference(*known_groups)]
    return sorted(members for members in known_groups + singletons if members)


def _merge_small_families(
    groups: list[list[str]], examples: DataFrame
) -> list[list[str]]:
    n_languages = sum(map(len, groups))
    max_families = max(MAX_CANDIDATE_FAMILIES, math.isqrt(n_languages))
    if len(groups) <= max_families:
        return groups
    feature_sums = (
        examples.groupBy("lang")
        .applyInArrow(_sum_features, "lang string, features binary")
        .collect()
    )
    language_profiles = {
        language: np.frombuffer(features, np.float32)
        for language, features in feature_sums
    }
    profiles = {
        tuple(group): sum(map(language_profiles.get, group)) for group in groups
    }
    while len(profiles) > max_families:
        smallest = min(profiles, key=len)
        profile, max_target_size = profiles.pop(
            smallest
        ), 2 * n_languages / max_families - len(smallest)
        similarity = {
            group: profile @ other / np.linalg.norm(other)
            for group, other in profiles.items()
        }
        nearest = max(
            (group for group in profiles if len(group) <= max_target_size),
            key=similarity.get,
        )
        profiles[tuple(sorted(smallest + nearest))] = profile + profiles.pop(nearest)
    return sorted(map(list, profiles))


def _sum_features(examples: pa.Table) -> pa.Table:
    total = sum(
        np.frombuffer(row.as_buffer(), np.float32)
        for row in examples.sort_by("rank")["features"]
    )
    return pa.table({"lang": examples["lang"][:1], "features": [total.tobytes()]})


def _sample_per_language(
    docs: DataFrame, counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Sample and rank texts per language, prefiltering to about twice the sample size to keep the shuffle small."""
    fractions = [
        (language, (2 * sample_size + 20) / count) for language, count in counts.items()
    ]
    uniform_hash = F.xxhash64("doc_id", "text") / 2.0**64 + 0.5
    return (
        docs.join(
            F.broadcast(
                create_local_dataframe(
                    docs.sparkSession, fractions, "lang string, share double"
                )
            ),
            "lang",
        )
        .withColumn("draw", uniform_hash)
        .filter(F.col("draw") <= F.col("share"))
        .select(
            "lang",
            F.row_number()
            .over(Window.partitionBy("lang").orderBy("draw"))
            .alias("rank"),
            "text",
        )
        .filter(F.col("rank") <= sample_size)
    )


def _with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        features = to_binary(
            _features(batch["text"]).ravel(), np.arange(len(batch) + 1) * _N_FEATURES
        )
        yield batch.drop_columns("text").append_column("features", features)


def _fit_pairwise_svm(examples: pa.Table) -> pa.Table:
    order = pc.sort_indices(
        examples, [("lang", "ascending"), ("rank", "ascending")]
    ).to_numpy()
    # Use zero-copy views of the rows; a sorted copy would triple the task's memory.
    features = [
        np.frombuffer(examples["features"][i].as_buffer(), np.float32)
        for i in order.tolist()
    ]
    weights = fit_linear_svm(features, examples["sign"].to_numpy()[order])
    return (
        examples.select(["contest", "pair"])
        .slice(0, 1)
        .append_column("weights", pa.array([weights.tobytes()]))
    )


def _features(texts: pa.Array) -> np.ndarray:
    """Return square roots of hashed n-gram frequencies (unit L2 norm). ASCII is normalized to a-z and space."""
    byte_map = np.arange(256, dtype=np.uint8)
    byte_map[:0x80] = ord(" ")
    byte_map[list(string.ascii_letters.encode())] = list(
        2 * string.ascii_lowercase.encode()
    )
    data, bounds = encode_with_markers(texts, b" ", b" " * max(_GRAM_BYTES))
    windows = byte_windows(byte_map[data], "<u4").copy()
    # Skip n-grams that start with two spaces, so that none crosses a text boundary.
    is_ngram_start = windows.astype(np.uint16) != 0x2020
    windows, row_offsets = (
        windows[is_ngram_start],
        (bounds_to_row_indices(bounds) * _N_FEATURES)[is_ngram_start],
    )
    ngrams = [
        (windows << np.uint32(32 - 8 * size)) + np.uint32(size) for size in _GRAM_BYTES
    ]
    buckets = [
        row_offsets + (ngram * np.uint32(0x9E3779B1) >> np.uint32(32 - _FEATURE_BITS))
        for ngram in ngrams
    ]
    counts = np.bincount(
        np.concatenate(buckets), minlength=len(texts) * _N_FEATURES
    ).astype(np.float32)
    counts = counts.reshape(len(texts), _N_FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _predict_one_vs_one(
    features: np.ndarray, weights: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class with the most pairwise votes for each row, and a confidence based on its smallest margin."""
    margins = np.zeros((len(features), n_classes, n_classes))
    first, second = np.triu_indices(n_classes, 1)
    # Multiply row by row so that floating-point rounding does not depend on how texts are batched.
    margins[:, first, second] = [weights @ row for row in features]
    margins[:, second, first] = -margins[:, first, second]
    labels = (
        (margins > 0).sum(axis=2) + np.tanh(margins.sum(axis=2) / n_classes) / 2
    ).argmax(axis=1)
    margins[:, np.arange(n_classes), np.arange(n_classes)] = np.inf
    min_margins = margins[np.arange(len(features)), labels].min(axis=1)
    return labels, 0.5 + 0.5 * np.tanh(_CONFIDENCE_SLOPE * min_margins / 2)
