"""Build each document's set of word shingles, sorted by ascending corpus frequency.

A shingle is represented by a 64-bit hash, called a token. Tokens are partitioned into buckets for counting, then
regrouped by document. They are shuffled as packed arrays, one row per document block and bucket, because a row per
token would be several times the size of the text. Tokens that occur in only one document cannot be in any
intersection, so only their count is kept. The others are replaced by compact ids: their bucket and their index in it.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm import arrays
from barlytics.llm.jaccard.signatures import (
    SimilaritySettings,
    frequency_levels,
    token_classes,
)
from barlytics.llm.tables import select_id_and_text, checkpoint_table
from barlytics.llm.texts import Words, sliced
from barlytics.session import get_parallelism, get_shuffle_partitions

BUCKET_TOKENS = 1 << 20

# To avoid skew, tokens that are frequent in many blocks are bucketed by document. The list of them is broadcast.
_COMMON_IN_BLOCK = 4
_COMMON_IN_CORPUS = 1_024
_MAX_COMMON_TOKENS = 1 << 19

_SET_SCHEMA = (
    "doc_id long, n_shingles long, n_shared long, tokens binary, classes binary"
)


def build_shingle_sets(
    docs: DataFrame, similarity: SimilaritySettings, bucket_tokens: int = BUCKET_TOKENS
) -> DataFrame:
    """Return a row per document that has words: its ``n_shingles``, of which ``n_shared`` may occur in other documents.

    If enough shingles are shared to reach the threshold, ``tokens`` lists them by ascending frequency and ``classes``
    holds the class of each. Otherwise both are empty, because the document cannot match any other.
    """
    texts = select_id_and_text(docs).where(F.col("doc_id").isNotNull())
    n_tokens, frequencies = _find_frequent_tokens(texts, similarity.shingle_words)
    n_buckets = max(
        -(-n_tokens // bucket_tokens), 4 * get_parallelism(docs.sparkSession)
    )
    n_partitions = min(n_buckets, 4 * get_shuffle_partitions(docs.sparkSession))
    frequent_tokens = docs.sparkSession.sparkContext.broadcast(frequencies)

    def partition_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, tokens in _blocks(batches, similarity.shingle_words):
            partition_keys = tokens.copy()
            is_frequent = frequent_tokens.value.index.get_indexer(tokens) >= 0
            partition_keys[is_frequent] = arrays.splitmix64_finalize(
                doc_ids[is_frequent]
            )
            yield _pack_by_bucket(partition_keys, n_buckets, doc=doc_ids, token=tokens)

    def count_tokens(bucket: pa.Table) -> pa.Table:
        entries = _count_bucket(
            _unpack_column(bucket, "doc", np.int64),
            _unpack_column(bucket, "token", np.uint64),
            frequent_tokens.value,
        )
        packed = pa.table(
            _pack_by_bucket(
                arrays.splitmix64_finalize(entries["doc"]), n_buckets, **entries
            )
        )
        return packed.append_column(
            "origin", pa.repeat(bucket["bucket"][0], len(packed))
        )

    def assemble_sets(bucket: pa.Table) -> pa.Table:
        return _assemble_sets(bucket, similarity)

    return (
        texts.mapInArrow(partition_tokens, "bucket int, doc binary, token binary")
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            count_tokens,
            "bucket int, doc binary, name binary, level binary, origin int",
        )
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(assemble_sets, _SET_SCHEMA)
    )


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and token of each distinct shingle in each text, after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words yields a single shingle of all its words.
    """
    words = Words.of(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    n_padding = np.where(n_words > 0, np.maximum(shingle_words - n_words, 0), 0)
    word_hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], n_padding), 0)
    rolling_hashes = np.zeros(max(len(word_hashes) - shingle_words + 1, 0), np.uint64)
    for offset in range(shingle_words):
        rolling_hashes = (
            rolling_hashes * arrays.GOLDEN_GAMMA
            + word_hashes[offset : offset + len(rolling_hashes)]
        )
    n_shingles = np.maximum(n_words + n_padding - shingle_words + 1, 0)
    starts = arrays.ranges(
        arrays.lengths_to_bounds(n_words + n_padding)[:-1], n_shingles
    )
    bounds = arrays.lengths_to_bounds(n_shingles)
    row_idx = arrays.bounds_to_row_indices(bounds)
    tokens = arrays.sort_rows(
        arrays.splitmix64_finalize(rolling_hashes[starts]), bounds
    )
    distinct_idx = arrays.find_run_bounds(row_idx, tokens)[:-1]
    return row_idx[distinct_idx], tokens[distinct_idx]


def _blocks(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield document ids and their tokens in blocks of about ``BUCKET_TOKENS``, without splitting documents."""
    doc_id_buffer, token_buffer, size = [], [], 0
    for batch in sliced(batches):
        row_idx, tokens = hash_shingles(batch["text"], shingle_words)
        doc_id_buffer.append(batch["doc_id"].to_numpy()[row_idx])
        token_buffer.append(tokens)
        size += len(tokens)
        if size >= BUCKET_TOKENS:
            block = np.concatenate(doc_id_buffer), np.concatenate(token_buffer)
            doc_id_buffer, token_buffer, size = [], [], 0
            yield block
    if size:
        yield np.concatenate(doc_id_buffer), np.concatenate(token_buffer)


def _find_frequent_tokens(
    texts: DataFrame, shingle_words: int
) -> tuple[int, pd.Series]:
    """Return the total token count and the frequencies of the tokens that would skew a bucket.

    The frequencies exclude blocks in which a token is rare. This undercount is harmless, because the join is exact
    under any token order as long as all documents use the same one.
    """

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens in _blocks(batches, shingle_words):
            distinct_tokens, block_counts = np.unique(
                tokens.view(np.int64), return_counts=True
            )
            is_frequent = block_counts >= _COMMON_IN_BLOCK
            yield pa.record_batch(
                {
                    "token": distinct_tokens[is_frequent],
                    "count": block_counts[is_frequent],
                }
            )
            yield pa.record_batch(
                {"token": pa.nulls(1, pa.int64()), "count": [len(tokens)]}
            )

    partial_counts = texts.mapInArrow(count_per_block, "token long, count long")
    counts = checkpoint_table(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        "common-shingles",
    )
    n_tokens = counts.agg(F.max("count")).first()[0] or 0
    frequent = (
        counts.dropna()
        .where(F.col("count") > max(_COMMON_IN_CORPUS, n_tokens / _MAX_COMMON_TOKENS))
        .toArrow()
    )
    return (
        n_tokens,
        pd.Series(
            frequent["count"].to_numpy(), frequent["token"].to_numpy().view(np.uint64)
        ).sort_index(),
    )


def _count_bucket(
    doc_ids: np.ndarray, tokens: np.ndarray, frequent_tokens: pd.Series
) -> dict[str, np.ndarray]:
    """Return an entry per document and shared token, plus a level-0 entry whose ``name`` counts its unshared tokens."""
    order = np.argsort(tokens)
    doc_ids, tokens = doc_ids[order], tokens[order]
    is_duplicate = tokens[1:] == tokens[:-1]
    is_singleton = ~(
        np.append(is_duplicate, False)
        | np.append(False, is_duplicate)
        | (frequent_tokens.index.get_indexer(tokens) >= 0)
    )
    singleton_doc_ids = doc_ids[is_singleton]
    doc_ids = doc_ids[~is_singleton]
    tokens = tokens[~is_singleton]
    # Deduplicate (token, document) pairs, since rows with the same id can contribute the same token.
    order = np.lexsort((doc_ids, tokens))
    distinct_idx = order[arrays.find_run_bounds(tokens[order], doc_ids[order])[:-1]]
    doc_ids = doc_ids[distinct_idx]
    tokens = tokens[distinct_idx]

    run_bounds = arrays.find_run_bounds(tokens)
    doc_counts = np.diff(run_bounds)
    frequent_idx = frequent_tokens.index.get_indexer(tokens[run_bounds[:-1]])
    frequencies = doc_counts.copy()
    local_ids = _MAX_COMMON_TOKENS + np.arange(len(doc_counts))
    frequencies[frequent_idx >= 0], local_ids[frequent_idx >= 0] = (
        frequent_tokens.to_numpy()[frequent_idx[frequent_idx >= 0]],
        frequent_idx[frequent_idx >= 0],
    )
    is_shared = np.repeat(frequencies > 1, doc_counts)
    shared_idx = arrays.bounds_to_row_indices(run_bounds)[is_shared]
    unshared_doc_ids, n_unshared = np.unique(
        np.append(singleton_doc_ids, doc_ids[~is_shared]), return_counts=True
    )
    entries = {
        "doc": np.concatenate([doc_ids[is_shared], unshared_doc_ids]),
        "name": np.concatenate([local_ids[shared_idx], n_unshared]).astype(np.uint32),
        "level": np.pad(
            frequency_levels(frequencies[shared_idx]), (0, len(unshared_doc_ids))
        ),
    }
    doc_order = np.argsort(entries["doc"])
    return {column: values[doc_order] for column, values in entries.items()}


def _assemble_sets(bucket: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    (local_ids, packed_bounds), levels = arrays.from_binary(
        bucket["name"], np.uint32
    ), _unpack_column(bucket, "level", np.uint8)
    source_buckets = np.repeat(bucket["origin"].to_numpy(), np.diff(packed_bounds)) * (
        local_ids >= _MAX_COMMON_TOKENS
    )
    token_ids = source_buckets.astype(np.uint64) << np.uint64(32) | local_ids
    row_idx, doc_ids = pd.factorize(_unpack_column(bucket, "doc", np.int64))
    n_shingles = np.bincount(row_idx, np.where(levels > 0, 1, local_ids)).astype(
        np.int64
    )
    n_shared = np.bincount(row_idx[levels > 0], minlength=len(doc_ids))
    can_match = n_shared >= similarity.least_overlap(n_shingles)
    selected_idx = np.flatnonzero((levels > 0) & can_match[row_idx])
    selected_idx = selected_idx[
        np.lexsort(
            (token_ids[selected_idx], levels[selected_idx], row_idx[selected_idx])
        )
    ]
    bounds = arrays.lengths_to_bounds(n_shared * can_match)
    tokens = arrays.to_binary(token_ids[selected_idx], bounds)
    classes = arrays.to_binary(token_classes(levels[selected_idx]), bounds)
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": n_shingles,
            "n_shared": n_shared,
            "tokens": tokens,
            "classes": classes,
        }
    )


def _pack_by_bucket(
    partition_keys: np.ndarray, n_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    bucket_ids = (partition_keys % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bounds = arrays.find_run_bounds(bucket_ids[order])
    packed = {
        name: arrays.to_binary(values[order], bounds)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[bounds[:-1]]].astype(np.int32), **packed}
    )


def _unpack_column(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    return arrays.from_binary(table[name], dtype)[0]
