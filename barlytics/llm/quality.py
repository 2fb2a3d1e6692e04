"""A text quality classifier using boosted trees over language-agnostic, document-level statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    bounds_to_row_indices,
    reduce_rows,
    find_run_bounds,
    sort_rows,
    to_binary,
)
from barlytics.llm.boosting import BoostedTrees, BoostingSettings, fit_boosted_trees
from barlytics.llm.tables import select_id_and_text, sample_by_id
from barlytics.llm.texts import Words, sliced, iter_text_slices

MAX_TRAINING_ROWS = 50_000
DEFAULT_SETTINGS = BoostingSettings()

# The fraction of a text's bytes in each of these classes is used as a feature.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
_LETTERS = list(string.ascii_letters.encode() + _BYTE_CLASSES["beyond_ascii"])
_SENTENCE_ENDS = list(b'.!?"')


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> BoostedTrees:
    """Fit a classifier for ``labels.quality`` (0 or 1) on at most ``max_training_rows`` documents, sampled by hash.

    The same limit bounds the rows broadcast and collected. Null labels and labels with no matching document are
    ignored. Ids are deduplicated, keeping the lowest label. With no labels, the model predicts 0.5 for every text.
    """
    texts = select_id_and_text(docs)
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("double").alias("label"))
        .join(texts, "doc_id", "left_semi")
    )
    sample = sample_by_id(valid_labels, max_training_rows)

    def extract_features(batches):
        for batch in sliced(batches):
            features = _statistics_matrix(batch["text"])
            packed = to_binary(
                features.ravel(), np.arange(len(features) + 1) * features.shape[1]
            )
            yield batch.select(["doc_id", "label"]).append_column("statistics", packed)

    examples = (
        texts.join(F.broadcast(sample), "doc_id")
        .mapInArrow(extract_features, "doc_id long, label double, statistics binary")
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = from_binary(examples["statistics"], float)[0].reshape(
        len(examples), -1 if len(examples) else 0
    )
    return fit_boosted_trees(features, examples["label"].to_numpy(), settings)


def quality_score(text: Column, model: BoostedTrees) -> Column:
    """Return the probability that a text is high quality. Null is scored as an empty string."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for row_slice in iter_text_slices(texts):
            scores[row_slice] = model.probabilities(
                _statistics_matrix(texts[row_slice])
            )
        return pa.array(scores)

    return score(text.cast("string"))


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, including duplicates, without a shuffle."""
    return docs.select("doc_id", quality_score(F.col("text"), model).alias("score"))


def filter_by_quality(
    docs: DataFrame, model: BoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Keep rows that score at least ``min_score``, preserving all columns."""
    return docs.filter(quality_score(F.col("text"), model) >= min_score)


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute size, byte class, word, line and repetition features per text. Ratios with a zero denominator are 0."""
    words = Words.of(texts)
    n_bytes = np.diff(words.byte_bounds) - 1
    n_words = np.diff(words.bounds)
    byte_counts = np.bincount(
        bounds_to_row_indices(words.byte_bounds) * 256 + words.data,
        minlength=256 * len(texts),
    ).reshape(-1, 256)
    n_lines = byte_counts[:, ord("\n")].copy()
    byte_counts[:, ord("\n")] -= 1
    byte_ratios = byte_counts / np.maximum(n_bytes, 1)[:, None]

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return reduce_rows(np.add, values.astype(np.int64), words.bounds) / np.maximum(
            n_words, 1
        )

    def is_byte_in(byte_values: list[int], positions: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(256), byte_values)[words.data[positions]]

    hashes = words.hashes()
    row_indices = bounds_to_row_indices(words.bounds)
    ends = words.starts + words.lengths
    previous_hashes = np.where(
        np.diff(row_indices, prepend=-1) == 0, np.roll(hashes, 1), np.uint64(0)
    )
    ends_sentence = is_byte_in(_SENTENCE_ENDS, ends - 1)
    statistics = {
        "n_bytes": n_bytes,
        "n_words": n_words,
        "words_per_line": n_words / n_lines,
        **{
            name: byte_ratios[:, list(members)].sum(axis=1)
            for name, members in _BYTE_CLASSES.items()
        },
        "byte_entropy": -(
            byte_ratios * np.log2(np.where(byte_ratios > 0, byte_ratios, 1))
        ).sum(axis=1),
        "mean_word_length": mean_per_word(words.lengths),
        "longest_word": reduce_rows(np.maximum, words.lengths, words.bounds),
        "words_starting_with_letter": mean_per_word(is_byte_in(_LETTERS, words.starts)),
        "words_ending_in_letter": mean_per_word(is_byte_in(_LETTERS, ends - 1)),
        "sentences_per_word": mean_per_word(ends_sentence),
        "lines_ending_sentence": mean_per_word(
            ends_sentence & is_byte_in(list(b"\r\n"), ends)
        )
        * n_words
        / n_lines,
        "words_repeating_previous": mean_per_word(hashes == previous_hashes),
    }
    for name, ngram_hashes in (
        ("word", hashes),
        ("word_pair", previous_hashes * GOLDEN_GAMMA + hashes),
    ):
        run_bounds = find_run_bounds(row_indices, sort_rows(ngram_hashes, words.bounds))
        row_run_bounds = np.searchsorted(run_bounds, words.bounds)
        max_repeats = reduce_rows(np.maximum, np.diff(run_bounds) - 1, row_run_bounds)
        statistics[f"repeated_{name}s"] = (
            n_words - np.diff(row_run_bounds)
        ) / np.maximum(n_words, 1)
        statistics[f"repeats_of_top_{name}"] = max_repeats / np.maximum(n_words, 1)
    return statistics


def _statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values()))
