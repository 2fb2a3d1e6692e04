"""Mix sources to target weights using balanced sampling with the cube method (Deville and Tillé 2004).

All documents in a source have the same expected copy count. Its integer part is guaranteed, and its fractional part is
an inclusion probability. In the flight phase these probabilities follow a random walk to 0 or 1, along directions that
preserve the source's word and document counts. At most two documents per source remain for the landing phase.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.tables import hint_shuffle_hash, checkpoint_table
from barlytics.llm.texts import word_count
from barlytics.operators.joins import lookup_join
from barlytics.operators.numbering import assign_global_row_numbers

BLOCK_DOCUMENTS = 2_048

_UNIT = ("doc_id", "source", "size")
_DECIDED_WITHIN = 1e-9
_FEW_UNDECIDED = 200


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``size`` in words (0 for null text), checkpointed for reuse."""
    return checkpoint_table(_with_sizes(docs).drop("row"), "sizes")


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    numbered, _ = assign_global_row_numbers(
        sizes.select("source").distinct(), [F.col("source")]
    )
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        (F.col("number") % len(cycle)).cast("int"),
    )
    return numbered.select("row.source", weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Return each source's ``n_documents``, with its ``source_size`` and ``target`` in words.

    A budget of ``total_share`` times the total word count is allocated by weight. Each target is capped at
    ``max_repeats`` times the source's size, and the excess is redistributed by weight to sources below their cap.
    Null is treated as a regular source, and sources missing from ``weights`` get weight 0. Only totals are collected
    to the driver.
    """
    totals = sizes.groupBy("source").agg(
        F.count("*").alias("n_documents"), F.sum("size").alias("source_size")
    )
    sources = checkpoint_table(
        lookup_join(totals, weights.select("source", "weight"), ["source"]), "sources"
    )
    weight = F.coalesce("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (total_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, cap)
            ).drop("weight")
        words_per_weight = next_words_per_weight


def sample_copy_counts(
    sizes: DataFrame,
    targets: DataFrame,
    seed: int = 0,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each row's sampled ``copies`` with its ``doc_id``, ``source``, ``size``, ``source_size`` and ``target``.

    ``copies`` is the source's sampling rate rounded down or up. A source's sampled word count differs from its target
    by at most half of its longest document. Sources with no words are not sampled. Duplicate rows and rows with a null
    id are sampled like any others. The result depends only on the rows and the seed.

    The flight phase runs per source on blocks of about ``block_documents`` rows. Undecided rows are regrouped into
    fewer blocks each round, until one block remains and the landing phase runs. Rows are assigned to blocks by a hash
    of their row number rather than their content, so duplicates do not cause skew.
    """
    if block_documents < 8:
        raise ValueError("Blocks must hold at least 8 documents")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    numbered, _ = assign_global_row_numbers(sizes.select(*_UNIT), [F.col("doc_id")])
    undecided = lookup_join(
        numbered.select("row.*", "number"), targets, ["source"]
    ).select(
        *_UNIT,
        "source_size",
        "target",
        rate.alias("copies"),
        F.xxhash64(F.lit(seed), "number").alias("hash"),
        F.ceil(F.col("n_documents") / block_documents).alias("n_blocks"),
    )
    is_decided = F.col("copies") == F.floor("copies")
    decided = undecided.limit(0)
    while True:
        blocks = undecided.withColumn("block", F.pmod("hash", "n_blocks"))
        updated = checkpoint_table(
            blocks.groupBy("source", "block")
            .applyInArrow(_fly_block, blocks.schema)
            .drop("block"),
            "flight",
        )
        decided = decided.unionByName(updated.filter(is_decided))
        undecided = updated.filter(~is_decided).withColumns(
            {
                "hash": F.xxhash64("hash"),
                "n_blocks": F.ceil(2 * F.col("n_blocks") / block_documents),
            }
        )
        if undecided.isEmpty():
            return decided.drop("hash", "n_blocks").withColumn(
                "copies", F.col("copies").cast("long")
            )


def replicate_documents(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, with all its columns, according to the counts from :func:`sample_copy_counts`.

    Rows with the same id, source and size split their copies evenly. The texts pass through one lookup join, which
    Spark can split on skewed keys. Rows are numbered, using range partitioning, only when their copies do not divide
    evenly and the remainder must be distributed.
    """
    totals = copy_counts.groupBy(*_UNIT).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("n_rows")
    )
    allocations = checkpoint_table(totals.filter(F.col("copies") > 0), "shares")
    sized_docs = _with_sizes(docs)
    is_divisible = F.col("copies") % F.col("n_rows") == 0
    selected = lookup_join(
        sized_docs, hint_shuffle_hash(allocations.filter(is_divisible)), _UNIT, "inner"
    ).withColumn("turn", F.lit(0))
    if not allocations.filter(~is_divisible).isEmpty():
        with_remainder = lookup_join(
            sized_docs, allocations.filter(~is_divisible), _UNIT, "inner"
        )
        numbered, _ = assign_global_row_numbers(
            with_remainder, [F.col(name) for name in _UNIT]
        )
        selected = selected.unionByName(
            numbered.select(
                "row.*", (F.col("number") % F.col("row.n_rows")).alias("turn")
            )
        )
    row_copies = F.floor((F.col("copies") + F.col("turn")) / F.col("n_rows")).cast(
        "int"
    )
    return selected.select(
        "row", F.explode(F.array_repeat(F.lit(0), row_copies))
    ).select("row.*")


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Update inclusion probabilities until at most two are fractional, preserving sum, weighted sum and expectations.

    Each step follows a direction in the null space of both constraints to the boundary of the unit cube, which decides
    at least one document. While many are undecided, disjoint triples are updated simultaneously along the cross product
    of their sizes with (1, 1, 1). The last few are updated together, balancing the longest document against all others
    so that only short ones remain.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero(probs % 1)) >= 3:
        groups = undecided[None]
        direction = _project_longest_axis(probs[undecided], sizes[undecided])[None]
        if len(undecided) > _FEW_UNDECIDED or direction.max() < 1e-6:
            groups = undecided[: len(undecided) // 3 * 3].reshape(-1, 3)
            direction = np.cross(sizes[groups], np.ones(3))
            direction[~direction.any(axis=1)] = (1, -1, 0)
        current = probs[groups]
        with np.errstate(divide="ignore"):
            max_forward = (
                np.where(direction > 0, 1 - current, current) / np.abs(direction)
            ).min(axis=1)
            max_backward = (
                np.where(direction > 0, current, 1 - current) / np.abs(direction)
            ).min(axis=1)
        step = np.where(
            rng.random(len(groups)) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = current + step[:, None] * direction
        probs[groups] = np.where(
            np.abs(updated - updated.round()) < _DECIDED_WITHIN,
            updated.round(),
            updated,
        )
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining fractional probabilities to minimize the word count error, then the document count error."""
    undecided = np.flatnonzero(probs % 1)

    def compute_rounding_error(rounded: tuple[int, ...]) -> tuple[float, float]:
        delta = np.array(rounded) - probs[undecided]
        return abs(delta @ sizes[undecided]), abs(delta.sum())

    result = probs.copy()
    result[undecided] = min(
        product((0, 1), repeat=len(undecided)), key=compute_rounding_error
    )
    return result


def _project_longest_axis(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Project the longest document's axis onto the null space, weighted so probabilities far from 0 and 1 move most."""
    longest = sizes.argmax()
    slack = probs * (1 - probs) + 1e-3
    centered = (sizes - sizes[longest]) - np.average(
        sizes - sizes[longest], weights=slack
    )
    direction = -slack * (
        1 / slack.sum() + centered * centered[longest] / (slack @ centered**2 or 1)
    )
    direction[longest] += 1
    return direction


def _fly_block(block: pa.Table) -> pa.Table:
    # Sort so that triples have similar sizes, which decides long and short documents at the same rate.
    ordered = block.sort_by(
        [("size", "descending"), ("hash", "ascending"), ("copies", "ascending")]
    )
    sizes = ordered["size"].to_numpy().astype(float)
    probs, base_copies = np.modf(ordered["copies"].to_numpy())
    probs = run_flight_phase(
        probs,
        sizes,
        np.random.default_rng(ordered["hash"].to_numpy().view(np.uint64).sum()),
    )
    if ordered["n_blocks"][0].as_py() == 1:
        probs = run_landing_phase(probs, sizes)
    return ordered.set_column(
        ordered.schema.get_field_index("copies"),
        "copies",
        pa.array(base_copies + probs),
    )


def _with_sizes(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
    )
