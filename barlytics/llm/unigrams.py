"""A unigram model with add-one (Laplace) smoothing, used as the baseline for language model scores."""

from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.likelihood import EventReader, count_events
from barlytics.llm.tables import checkpoint_table
from barlytics.llm.texts import Words

_END_OF_TEXT = 0


@dataclass(frozen=True)
class UnigramModel:
    """Assigns probability ``(c + 1) / (n_tokens + n_distinct + 1)`` to a token seen ``c`` times in training."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @property
    def read_events(self) -> EventReader:
        """The token extractor, which emits a 64-bit hash per ASCII-lowercased word, then an end-of-text token."""
        return _extract_token_events

    @property
    def seen(self) -> DataFrame:
        """The training tokens with their log probabilities."""
        return self.counts.withColumn(
            "log_prob", F.log10(F.col("count") + 1) + self._unseen_log_prob
        )

    def price_unseen(self, keys_df: DataFrame) -> DataFrame:
        """Add ``log_prob`` for out-of-vocabulary tokens, using a count of 0."""
        return keys_df.withColumn("log_prob", F.lit(self._unseen_log_prob))

    @property
    def _unseen_log_prob(self) -> float:
        return -log10(self.n_tokens + self.n_distinct + 1)


def fit_unigrams(docs_df: DataFrame) -> UnigramModel:
    """Fit a unigram model on all rows. A null text yields only the end-of-text token; empty input yields no tokens."""
    counts_df = checkpoint_table(
        count_events(docs_df, _extract_token_events), "unigrams"
    )
    n_tokens, n_distinct = counts_df.agg(F.sum("count"), F.count("*")).first()
    return UnigramModel(counts_df, n_tokens or 0, n_distinct)


def _extract_token_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    keys = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_OF_TEXT)
    return keys, words.bounds + np.arange(len(words.bounds))
