"""Pack tokenized documents into training sequences using shortest-pack-first histogram packing.

The packing plan needs only the length histogram, whose size is bounded by the sequence length (Krell et al. 2021,
"Efficient sequence packing without cross-contamination"). Pieces are assigned to slots by rank within each length.
"""

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.arrays import lengths_to_bounds, ranges, to_binary
from barlytics.llm.numbering import assign_group_row_numbers
from barlytics.llm.tables import select_id_and_text, checkpoint_table
from barlytics.llm.texts import sliced
from barlytics.llm.tokenizing import TextEncoder, read_tokenizer
from barlytics.session import create_local_dataframe

SEQUENCE_LENGTH = 1024

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_SCHEMA = "size long, first_rank long, end_rank long, per_pack long, first_sequence long, first_offset long"
_ENCODED_BYTES, _ENCODED_ROWS = 5_000_000, 10_000


class Pattern(NamedTuple):
    """A layout shared by ``n_packs`` sequences. ``runs`` holds (piece length, repeat count) pairs."""

    used: int
    runs: tuple[tuple[int, int], ...]
    n_packs: int

    def extended(self, length: int, n_pieces: int, n_packs: int) -> "Pattern":
        """Return a pattern for ``n_packs`` of these packs, each with ``n_pieces`` more pieces of ``length``."""
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + n_pieces
        return Pattern(self.used + length * n_pieces, tuple(runs.items()), n_packs)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize, split and pack every document; see :func:`split_into_pieces` and :func:`place_pieces`."""
    return place_pieces(
        split_into_pieces(docs, tokenizer_path, sequence_length, end_id),
        sequence_length,
    )


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the ids into full-length pieces and a remainder.

    Each piece has ``doc_id``, ``start`` (its token offset), ``length``, ``doc_tokens`` and ``ids`` packed as
    little-endian uint32. Null or empty text yields only ``end_id``. Duplicate rows are processed independently,
    null document ids are preserved, and other columns are ignored.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in sliced(batches, _ENCODED_BYTES, _ENCODED_ROWS):
            encoder = encoder or TextEncoder(tokenizer_broadcast.value)
            ids, bounds = encoder.encode(batch["text"])
            doc_tokens = np.diff(bounds) + 1
            n_pieces = -(-doc_tokens // sequence_length)
            row_indices = np.repeat(np.arange(len(batch)), n_pieces)
            starts = ranges(0, n_pieces) * sequence_length
            lengths = np.minimum(doc_tokens[row_indices] - starts, sequence_length)
            pieces = to_binary(
                np.insert(ids, bounds[1:], end_id), lengths_to_bounds(lengths)
            )
            columns = [
                batch["doc_id"].take(row_indices),
                starts,
                lengths,
                doc_tokens[row_indices],
                pieces,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    return select_id_and_text(docs).mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def place_pieces(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both zero-based and without gaps.

    Requires ``doc_id``, ``start`` and a ``length`` from 1 to ``sequence_length``. Existing ``sequence_id`` and
    ``offset`` columns are replaced; all others are preserved. Pieces of equal length are ranked by a hash of
    ``doc_id`` and ``start``, so the result is deterministic. Empty input yields no sequences.
    """
    checkpointed = checkpoint_table(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = F.when(F.col("length").between(1, sequence_length), F.col("length"))
    histogram = dict(checkpointed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {sequence_length}"
        )
    slots = create_local_dataframe(
        pieces.sparkSession,
        _generate_slots(plan_packs(histogram, sequence_length)),
        _SLOT_SCHEMA,
    )

    ranked = assign_group_row_numbers(
        checkpointed, F.col("length"), [F.col("doc_id"), F.col("start")]
    )
    rank = F.col("number")
    rank_in_slot = F.col("number") - F.col("first_rank")
    join_condition = (
        (F.col("row.length") == F.col("size"))
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    return ranked.join(F.broadcast(slots), join_condition).select(
        "row.*",
        (
            F.col("first_sequence")
            + F.call_function("div", rank_in_slot, F.col("per_pack"))
        ).alias("sequence_id"),
        (
            F.col("first_offset") + rank_in_slot % F.col("per_pack") * F.col("size")
        ).alias("offset"),
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, unpadded ``ids``, and its pieces' ``offsets`` and ``doc_ids``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    ).alias("ids")
    offsets = F.col("pieces.offset").alias("offsets")
    doc_ids = F.col("pieces.doc_id").alias("doc_ids")
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces
    )
    return sequences.select(
        "sequence_id", "n_tokens", concatenated_ids, offsets, doc_ids
    )


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign pieces, longest first, to the shortest pack with enough space, opening new packs as needed.

    Packs with the same layout are processed together, and each length adds at most two patterns. The plan therefore
    has at most ``2 * capacity`` patterns, regardless of the number of pieces.
    """
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(remaining, shortest.n_packs)
            heapq.heappush(patterns, shortest.extended(length, 1, n_assigned))
            if n_assigned < shortest.n_packs:
                heapq.heappush(
                    patterns, shortest._replace(n_packs=shortest.n_packs - n_assigned)
                )
            remaining -= n_assigned
        per_pack = capacity // length
        for n_pieces, n_packs in (
            (per_pack, remaining // per_pack),
            (remaining % per_pack, 1),
        ):
            if n_pieces and n_packs:
                heapq.heappush(
                    patterns, Pattern(length * n_pieces, ((length, n_pieces),), n_packs)
                )
    return sorted(patterns, reverse=True)


def _generate_slots(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per run of each pattern, mapping a range of piece ranks to sequences and offsets."""
    next_rank: dict[int, int] = {}
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, n_pieces in pattern.runs:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + n_pieces * pattern.n_packs
            yield length, first_rank, next_rank[
                length
            ], n_pieces, first_sequence, offset
            offset += length * n_pieces
        first_sequence += pattern.n_packs
