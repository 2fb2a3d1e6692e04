"""Corpus event counts and per-text log-likelihood scoring for models of any size.

An event is a 64-bit key representing a word, or a byte with its context. The model table stays distributed. A bounded
number of its most frequent events are broadcast and scored during the scan; the rest are scored with a join. This keeps
hot keys from skewing the join without dropping any events.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.arrays import reduce_rows, find_run_bounds
from barlytics.llm.tables import select_id_and_text, checkpoint_table
from barlytics.llm.texts import sliced
from barlytics.operators.joins import lookup_join

# 8 MB per model.
MAX_BROADCAST_EVENTS = 1 << 19

EventReader = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_COUNT_BUFFER_SIZE = 1 << 21
_PARTIAL_SCORE_TYPE = "struct<n_events: long, log_prob: double, rare: array<long>>"


class EventModel(Protocol):
    """A probabilistic model of text."""

    @property
    def read_events(self) -> EventReader:
        """A function that maps texts to event keys and per-text offsets. It is serialized to the executors."""

    @property
    def seen(self) -> DataFrame:
        """The ``key``, ``count`` and ``log_prob`` of every event in the training data."""

    def price_unseen(self, keys: DataFrame) -> DataFrame:
        """Return ``key`` and ``log_prob`` for distinct keys not seen in training."""


def count_events(docs: DataFrame, read_events: EventReader) -> DataFrame:
    """Return the ``count`` of each event ``key``. Tasks pre-aggregate in bounded memory before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = np.empty(0, np.int64)
        keys, counts = empty, empty
        for events in _rebatch_arrays(
            read_events(batch["text"])[0] for batch in sliced(batches)
        ):
            batch_keys, batch_counts = np.unique(events, return_counts=True)
            keys = np.append(keys, batch_keys)
            counts = np.append(counts, batch_counts)
            order = np.argsort(keys, kind="stable")
            run_bounds = find_run_bounds(keys[order])
            keys = keys[order[run_bounds[:-1]]]
            counts = reduce_rows(np.add, counts[order], run_bounds)
            if len(keys) >= _COUNT_BUFFER_SIZE:
                yield pa.record_batch({"key": keys, "count": counts})
                keys, counts = empty, empty
        yield pa.record_batch({"key": keys, "count": counts})

    partial_counts = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(count_partition, "key long, count long")
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def score_texts(
    docs: DataFrame,
    models: Mapping[str, EventModel],
    max_broadcast_events: int = MAX_BROADCAST_EVENTS,
) -> DataFrame:
    """Return ``doc_id`` and, under each model's name, a struct of ``n_events``, ``n_seen`` and base-10 ``log_prob``.

    All models share one scan of the texts. Every row is scored, including duplicates and rows with a null id. Null
    texts are scored as empty strings, and other columns are ignored.
    """
    readers = {name: model.read_events for name, model in models.items()}
    frequent_events = docs.sparkSession.sparkContext.broadcast(
        {
            name: _collect_frequent_events(model.seen, max_broadcast_events)
            for name, model in models.items()
        }
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            scores = {
                name: _score_frequent_events(
                    *read(batch["text"]), frequent_events.value[name]
                )
                for name, read in readers.items()
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **scores})

    schema = ", ".join(
        ["doc_id long", *(f"`{name}` {_PARTIAL_SCORE_TYPE}" for name in models)]
    )
    with_row_ids = (
        select_id_and_text(docs)
        .mapInArrow(score_partition, schema)
        .withColumn("row", F.monotonically_increasing_id())
    )
    partial_scores = checkpoint_table(with_row_ids, "events")
    result = partial_scores.withColumns(
        {name: F.col(name).dropFields("rare") for name in models}
    )
    for name, model in models.items():
        score = F.col(name)
        total = F.struct(
            score["n_events"].alias("n_events"),
            (score["n_events"] - F.coalesce("n_unseen", F.lit(0))).alias("n_seen"),
            (score["log_prob"] + F.coalesce("rest", F.lit(0.0))).alias("log_prob"),
        )
        rare_scores = _score_rare_events(
            partial_scores.select("row", F.explode(score["rare"]).alias("key")), model
        )
        result = (
            result.join(rare_scores, "row", "left")
            .withColumn(name, total)
            .drop("n_unseen", "rest")
        )
    return result.drop("row")


def _rebatch_arrays(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        size += len(array)
        if size >= _COUNT_BUFFER_SIZE:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _collect_frequent_events(seen: DataFrame, limit: int) -> pd.Series:
    """Collect log probabilities by key for up to ``limit`` frequent events, using a count histogram to avoid a sort."""
    bucket = F.floor(8 * F.log2("count"))
    remaining, max_excluded_bucket = limit, -1
    for bucket_id, size in sorted(
        seen.groupBy(bucket).agg(F.count("*")).collect(), reverse=True
    ):
        remaining -= size
        if remaining < 0:
            max_excluded_bucket = bucket_id
            break
    frequent_events = (
        seen.where(bucket > max_excluded_bucket).select("key", "log_prob").toArrow()
    )
    return pd.Series(
        frequent_events["log_prob"].to_numpy(), frequent_events["key"].to_numpy()
    )


def _score_frequent_events(
    keys: np.ndarray, bounds: np.ndarray, frequent_events: pd.Series
) -> pa.Array:
    lookup_indices = frequent_events.index.get_indexer(keys)
    rare_indices = np.flatnonzero(lookup_indices < 0)
    log_probs = (
        frequent_events.to_numpy()[lookup_indices]
        if len(frequent_events)
        else np.zeros(len(keys))
    )
    log_probs[rare_indices] = 0
    rare_keys = pa.ListArray.from_arrays(
        np.searchsorted(rare_indices, bounds).astype(np.int32), keys[rare_indices]
    )
    columns = [np.diff(bounds), reduce_rows(np.add, log_probs, bounds), rare_keys]
    return pa.StructArray.from_arrays(columns, ["n_events", "log_prob", "rare"])


def _score_rare_events(events: DataFrame, model: EventModel) -> DataFrame:
    unseen = model.price_unseen(
        events.select("key").distinct().join(model.seen, "key", "left_anti")
    )
    log_probs = model.seen.select(
        "key", "log_prob", F.lit(0).alias("unseen")
    ).unionByName(checkpoint_table(unseen, "unseen").withColumn("unseen", F.lit(1)))
    scored = lookup_join(events, log_probs, ["key"], "inner")
    return checkpoint_table(
        scored.groupBy("row").agg(
            F.sum("unseen").alias("n_unseen"), F.sum("log_prob").alias("rest")
        ),
        "rest",
    )
