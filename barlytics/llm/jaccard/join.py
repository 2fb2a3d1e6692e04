"""Near-duplicate detection: candidate generation from shared signatures, exact verification, and connected components.

Documents with identical shingle sets are represented by the one with the smallest id. Among the sets that share a
signature, one is chosen as the pivot, and all sets with the same pivot form a canopy. Any two similar sets therefore
share a canopy, without materializing a row per pair. Each canopy is verified in tiles of bounded size, regardless of
how many near duplicates it contains.

Rows with the same id are treated as one document, with the union of their shingles. Rows with a null id are skipped. A
text that is null or has no words has an empty set and matches nothing. Other columns are ignored.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.arrays import GOLDEN_GAMMA, splitmix64_finalize
from barlytics.llm.components import connected_components, relabel
from barlytics.llm.jaccard.shingles import build_shingle_sets
from barlytics.llm.jaccard.signatures import SimilaritySettings, signatures
from barlytics.llm.jaccard.verification import all_links, spanning_links
from barlytics.llm.tables import hint_shuffle_hash, checkpoint_table
from barlytics.llm.texts import iter_text_slices
from barlytics.operators.joins import lookup_join
from barlytics.sources.scratch import ScratchScope

DEFAULT_SIMILARITY = SimilaritySettings()

# A tile holds two chunks of about this many tokens. Each set adds a fixed overhead, which also caps sets per chunk.
CHUNK_TOKENS = 250_000
_TOKENS_PER_SET = 100
# When only adjacent chunks are compared, smaller chunks add no replication and spread large canopies more evenly.
_NEIGHBOURS_PER_CHUNK = 16


def find_similar_components(
    docs: DataFrame,
    similarity: SimilaritySettings = DEFAULT_SIMILARITY,
    chunk_tokens: int = CHUNK_TOKENS,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` per document.

    ``component_id`` is the smallest id in the connected component, and ``class_id`` the smallest with an identical set.

    Edges within an already connected component cannot change the result. The first pass therefore compares each chunk
    of a canopy only with the next one, which connects a large cluster of near duplicates in linear time. The second
    pass compares the sets outside the canopy's largest component with the whole canopy, so that no edge between
    components is missed.
    """
    index = _Index.build(docs, similarity, chunk_tokens / _NEIGHBOURS_PER_CHUNK)
    n_tiles = F.greatest(F.col("n_chunks") - 1, F.lit(1))
    adjacent_chunk_tiles = (
        index.canopies.withColumn(
            "tile", F.explode(F.array(F.col("chunk") - 1, "chunk"))
        )
        .filter((F.col("tile") >= 0) & (F.col("tile") < n_tiles))
        .withColumn("probes", F.lit(True))
    )
    initial_components = connected_components(
        index.verify(adjacent_chunk_tiles, spanning_links)
    )
    result = relabel(
        index.classes.withColumn("component_id", F.col("class_id")),
        "component_id",
        initial_components,
    )

    large_canopies = index.canopies.filter(F.col("n_chunks") > 2)
    if not large_canopies.isEmpty():
        members = checkpoint_table(
            _assign_chunks(
                relabel(large_canopies, "label", initial_components), chunk_tokens
            ),
            "canopies",
        )
        largest_components = (
            members.groupBy("pivot", "label")
            .count()
            .groupBy("pivot")
            .agg(F.max(F.struct("count", "label")))
        )
        probe_sets = lookup_join(
            members, largest_components.toDF("pivot", "largest"), ["pivot"]
        ).filter("label != largest.label")
        merged_components = connected_components(
            index.verify(
                _build_probe_tiles(probe_sets, members, chunk_tokens), spanning_links
            )
        )
        result = relabel(result, "component_id", merged_components)
    return result.select("doc_id", "n_shingles", "component_id", "class_id")


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilaritySettings = DEFAULT_SIMILARITY,
    chunk_tokens: int = CHUNK_TOKENS,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets as ``left`` < ``right``, and each document's ``class_id``.

    The output is quadratic in the size of a cluster of distinct near duplicates; :func:`find_similar_components`
    avoids this.
    """
    index = _Index.build(docs, similarity, chunk_tokens)
    tiles = _build_probe_tiles(index.canopies, index.canopies, chunk_tokens)
    return index.verify(tiles, all_links).distinct(), index.classes


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest id in each component. Rows with a null id are all kept.

    Among rows with the same id, the one whose text sorts first is kept. Texts are joined only to the ids with rows to
    drop, in a join that Spark can split on a skewed key, and duplicate rows are pruned before they are shuffled.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    duplicate_ids = rows.groupBy("doc_id").count().filter(F.col("count") > 1)
    is_canonical = F.col("doc_id") == F.col("component_id")
    with ScratchScope() as scratch:
        components = find_similar_components(docs, similarity).join(
            duplicate_ids, "doc_id", "left"
        )
        affected_ids = checkpoint_table(
            components.filter(~is_canonical | (F.col("count") > 1)).select(
                "doc_id", "component_id"
            ),
            "losing",
        )
        scratch.keep_newest()
    unaffected_rows = rows.join(
        hint_shuffle_hash(affected_ids), "doc_id", "left_anti"
    ).select("row.*")
    if affected_ids.filter(is_canonical).isEmpty():
        return unaffected_rows
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    ranked_duplicates = lookup_join(
        rows, affected_ids.filter(is_canonical), ["doc_id"], "inner"
    ).withColumn("turn", row_number)
    return unaffected_rows.unionAll(
        ranked_duplicates.filter(F.col("turn") == 1).select("row.*")
    )


@dataclass(frozen=True)
class _Index:
    """Candidate index: each document's equivalence class, the shingle sets that may match, and their canopies."""

    similarity: SimilaritySettings
    classes: DataFrame
    sets: DataFrame
    canopies: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, similarity: SimilaritySettings, chunk_tokens: float
    ) -> "_Index":
        all_sets = checkpoint_table(build_shingle_sets(docs, similarity), "shingles")
        digests = all_sets.filter("n_shared = n_shingles").select(
            "doc_id", F.sha2("tokens", 256).alias("digest")
        )
        class_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
        exact_duplicates = checkpoint_table(
            lookup_join(digests, class_ids, ["digest"])
            .filter("doc_id != class_id")
            .drop("digest"),
            "copies",
        )
        classes = (
            docs.select(F.col("doc_id").cast("long"))
            .dropna()
            .distinct()
            .join(all_sets.select("doc_id", "n_shingles"), "doc_id", "left")
            .join(exact_duplicates, "doc_id", "left")
            .withColumn("class_id", F.coalesce("class_id", "doc_id"))
            .fillna({"n_shingles": 0})
        )
        sets = all_sets.filter(F.length("tokens") > 0)
        with ScratchScope() as scratch:
            members = _assign_canopies(
                sets.join(exact_duplicates, "doc_id", "left_anti"), similarity
            )
            chunked = _assign_chunks(members, chunk_tokens).filter(F.col("n_sets") > 1)
            canopies = checkpoint_table(
                chunked.withColumn("label", F.col("doc_id")), "canopies"
            )
            scratch.keep_newest()
        return cls(similarity, classes, sets, canopies)

    def verify(
        self,
        tiles: DataFrame,
        find_links: Callable[[pa.Table, SimilaritySettings], pa.Table],
    ) -> DataFrame:
        similarity = self.similarity
        return (
            tiles.select("pivot", "tile", "doc_id", "label", "probes")
            .join(self.sets.select("doc_id", "n_shingles", "tokens"), "doc_id")
            .groupBy("pivot", "tile")
            .applyInArrow(
                lambda tile: find_links(tile, similarity), "left long, right long"
            )
        )


def _assign_canopies(sets: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    def compute_signatures(row: dict) -> dict[int, int]:
        hashes = splitmix64_finalize(
            np.frombuffer(row["tokens"], np.uint64) + GOLDEN_GAMMA
        )
        return signatures(
            row["n_shingles"], hashes.tolist(), row["classes"], similarity
        )

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch[row_slice]
            for input_batch in batches
            for row_slice in iter_text_slices(input_batch["tokens"])
        ):
            signature_maps = map(compute_signatures, batch.to_pylist())
            column = pa.array(
                [list(mapping.items()) for mapping in signature_maps],
                pa.map_(pa.int64(), pa.int64()),
            )
            yield batch.select(["doc_id", "n_shingles", "n_shared"]).append_column(
                "signatures", column
            )

    with_signatures = sets.mapInArrow(
        add_signatures,
        "doc_id long, n_shingles long, n_shared long, signatures map<long, long>",
    )
    entries = checkpoint_table(with_signatures, "signatures").select(
        "doc_id",
        "n_shingles",
        "n_shared",
        F.explode("signatures").alias("signature", "reach"),
    )
    # The set with the fewest unshared tokens has the most of its cluster's signatures, so few pivots cover the cluster.
    pivot_id = F.min(F.struct(F.col("n_shingles") - F.col("n_shared"), "doc_id"))[
        "doc_id"
    ]
    shared_signatures = (
        entries.groupBy("signature")
        .agg(
            pivot_id.alias("pivot"),
            F.min("n_shingles").alias("smallest"),
            F.count("*").alias("n_sets"),
        )
        .filter(F.col("n_sets") > 1)
    )
    candidates = lookup_join(entries, shared_signatures, ["signature"], "inner").filter(
        F.col("reach") >= F.col("smallest")
    )
    return candidates.select("pivot", "doc_id", "n_shared").distinct()


def _assign_chunks(members: DataFrame, chunk_tokens: float) -> DataFrame:
    """Hash-partition each canopy's ``n_sets`` members, assigning each a ``chunk`` in ``[0, n_chunks)``."""
    members = members.drop("n_sets", "n_chunks")
    n_chunks = F.ceil(F.sum(F.col("n_shared") + _TOKENS_PER_SET) / chunk_tokens)
    n_sets = F.count("*")
    sizes = members.groupBy("pivot").agg(
        n_sets.alias("n_sets"), F.least(n_chunks, n_sets).alias("n_chunks")
    )
    return lookup_join(members, sizes, ["pivot"]).withColumn(
        "chunk", F.pmod(F.xxhash64("doc_id"), "n_chunks")
    )


def _build_probe_tiles(
    probe_sets: DataFrame, members: DataFrame, chunk_tokens: int
) -> DataFrame:
    """Build one tile for every pair of a probe chunk and a member chunk in the same canopy."""

    def explode_range(stop_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(stop_col) - 1))

    probes = _assign_chunks(
        probe_sets.withColumnRenamed("n_chunks", "width"), chunk_tokens
    )
    probe_chunk_counts = probes.groupBy("pivot").agg(F.max("n_chunks").alias("height"))
    probe_side = probes.withColumn("other", explode_range("width")).withColumns(
        {
            "tile": F.col("chunk") * F.col("width") + F.col("other"),
            "probes": F.lit(True),
        }
    )
    member_side = (
        lookup_join(members, probe_chunk_counts, ["pivot"], "inner")
        .withColumn("other", explode_range("height"))
        .withColumns(
            {
                "tile": F.col("other") * F.col("n_chunks") + F.col("chunk"),
                "probes": F.lit(False),
            }
        )
    )
    return probe_side.unionByName(member_side, allowMissingColumns=True)
