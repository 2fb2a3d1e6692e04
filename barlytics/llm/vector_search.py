"""Approximate nearest neighbours by query-aware collision counting (Huang et al. 2015, "Query-aware
locality-sensitive hashing for approximate nearest neighbor search").

Vectors are projected onto random directions and sorted along each. A vector collides with a query on a projection if
it falls in a window centred on the query. The windows widen incrementally instead of rehashing at a larger radius
(virtual rehashing). Once a vector reaches the collision threshold, it is verified by computing its exact distance.
"""

from dataclasses import dataclass
from math import ceil, inf, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.tables import checkpoint_table
from barlytics.session import get_shuffle_partitions

_QUERY_BATCH_SIZE = 256
_MIN_GROWTH_FACTOR = 1.1
_WAVE_GROWTH = 4


@dataclass(frozen=True)
class SearchSettings:
    """LSH settings. On each of ``n_lines`` projections, a window extends ``half_width`` times the radius each way.

    For any data distribution, a vector within the radius misses the collision threshold with probability at most
    roughly ``miss_rate``. Each task searches about ``shard_vectors`` vectors for about ``block_queries`` queries.
    """

    n_lines: int = 128
    half_width: float = 1.5
    miss_rate: float = 0.03
    shard_vectors: int = 8_192
    block_queries: int = 8_192
    seed: int = 0

    @property
    def collision_threshold(self) -> int:
        """The minimum number of collisions required to compute a vector's exact distance."""
        probability = 2 * NormalDist().cdf(self.half_width) - 1
        distribution = NormalDist(
            self.n_lines * probability,
            sqrt(self.n_lines * probability * (1 - probability)),
        )
        return max(int(distribution.inv_cdf(self.miss_rate)), 1)


DEFAULT_SETTINGS = SearchSettings()


def find_nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the Euclidean ``distance``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Every vector is indexed, and a query can
    match any vector of the same dimension except the one with its own id. Ties go to the smaller id. Rows with a null
    id are dropped, as are vectors that are null, all zero or contain a null or non-finite component. Rows are
    deduplicated by id, keeping the smallest vector. The result is empty if either input is empty.

    Vectors are sharded by id, so duplicate vectors do not cause skew. Each query block is searched against every
    shard, in progressively larger waves of shards. The k-th distance from earlier waves bounds a query's radius.
    """
    vectors_df = checkpoint_table(_prepare_vectors(vectors), "vectors")
    queries_df = checkpoint_table(_prepare_vectors(queries), "queries")
    n_shards = max(ceil(vectors_df.count() / settings.shard_vectors), 1)
    n_blocks = max(ceil(queries_df.count() / settings.block_queries), 1)

    def group_by_tile(df: DataFrame, shard: Column, block: Column):
        tiles_df = df.select(
            "*", F.size("embedding").alias("size"), shard.alias("s"), block.alias("b")
        )
        # Tiles are small but compute-heavy, so AQE must not coalesce their partitions by size.
        return tiles_df.repartition(
            get_shuffle_partitions(df.sparkSession), "size", "s", "b"
        ).groupBy("size", "s", "b")

    def hash_bucket(n_buckets: int) -> Column:
        return F.pmod(F.hash("vec_id"), F.lit(n_buckets))

    def explode_range(values: range) -> Column:
        return F.explode(F.sequence(F.lit(values[0]), F.lit(values[-1])))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tile(shard, block, k, settings)

    def search_wave(wave: range, bounded_queries_df: DataFrame) -> DataFrame:
        wave_df = vectors_df.filter(hash_bucket(n_shards).between(wave[0], wave[-1]))
        shards = group_by_tile(
            wave_df, hash_bucket(n_shards), explode_range(range(n_blocks))
        )
        blocks = group_by_tile(
            bounded_queries_df, explode_range(wave), hash_bucket(n_blocks)
        )
        return shards.cogroup(blocks).applyInArrow(
            search, "query_id long, vec_id long, distance double"
        )

    top_k_df = _select_top_k(
        search_wave(range(1), queries_df.withColumn("bound", F.lit(inf))), k
    )
    n_searched = 1
    while n_searched < n_shards:
        top_k_df, wave = checkpoint_table(top_k_df, "nearest"), range(
            n_searched, min(n_searched * _WAVE_GROWTH, n_shards)
        )
        bounds_df = top_k_df.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "distance AS bound"
        )
        bounded_queries_df = queries_df.join(
            bounds_df.hint("shuffle_hash"), "vec_id", "left"
        ).fillna(inf, "bound")
        top_k_df = _select_top_k(
            top_k_df.drop("rank").union(search_wave(wave, bounded_queries_df)), k
        )
        n_searched = wave.stop
    return top_k_df


def _select_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "distance"
    ).filter(F.col("rank") <= k)


class ProjectionIndex:
    """An index of one shard's vectors, sorted along each random projection."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: SearchSettings):
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        self._lines = _generate_projection_directions(vectors.shape[1], settings)
        projections = self._lines @ vectors.T
        order = np.argsort(projections, axis=1)
        self._sorted = np.take_along_axis(projections, order, axis=1)
        self._order = order.ravel()

    def verified_distances(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        bounds: np.ndarray | float = inf,
    ) -> np.ndarray:
        """Return a query-by-vector matrix of exact distances, with NaN for unverified pairs.

        A query's radius grows until it contains ``k`` verified vectors or no candidates remain. A finite bound is a
        distance known to contain ``k`` vectors from other shards, so the search jumps to that radius and stops.
        """
        threshold = self._settings.collision_threshold
        centres = queries @ self._lines.T
        low = self._positions(centres, "left")
        bounds = np.broadcast_to(bounds, len(queries))
        high = low.copy()
        radii = np.maximum(
            self._first_radii(low, k), np.where(np.isfinite(bounds), bounds, 0)
        )
        collisions = np.zeros((len(queries), len(self._ids)), np.int32)
        distances = np.full(collisions.shape, np.nan)
        unverified = ids[:, None] != self._ids
        is_active = unverified.any(axis=1)
        while len(active := np.flatnonzero(is_active)):
            half_widths = self._settings.half_width * radii[active, None]
            windows = self._positions(
                centres[active] - half_widths, "left"
            ), self._positions(centres[active] + half_widths, "right")
            for query, new_low, new_high in zip(active, *windows, strict=True):
                collisions[query] += self._count(
                    np.append(new_low, high[query]), np.append(low[query], new_high)
                )
                low[query], high[query] = new_low, new_high
                to_verify = unverified[query] & (
                    (collisions[query] >= threshold) | ~np.isfinite(radii[query])
                )
                distances[query, to_verify] = np.sqrt(
                    np.square(self._vectors[to_verify] - queries[query]).sum(axis=1)
                )
                unverified[query, to_verify] = False
                kth_distance = np.fmin(
                    _kth_smallest(distances[query], k), bounds[query]
                )
                is_active[query] = (
                    unverified[query].any() and not kth_distance <= radii[query]
                )
                # Collision counts grow no faster than the radius, so this step cannot overshoot by much.
                growth = max(
                    threshold / max(-_kth_smallest(-collisions[query], k + 1), 1),
                    _MIN_GROWTH_FACTOR,
                )
                radii[query] = np.fmin(radii[query] * growth, kth_distance)
        return distances

    def _positions(self, values: np.ndarray, side: str) -> np.ndarray:
        """Return the insertion indices of ``values`` (one column per projection) in the flattened sorted arrays."""
        indices = [
            np.searchsorted(projection, column, side)
            for projection, column in zip(self._sorted, values.T, strict=True)
        ]
        return np.column_stack(indices) + self._line_starts()

    def _line_starts(self) -> np.ndarray:
        return np.arange(len(self._lines)) * len(self._ids)

    def _first_radii(self, positions: np.ndarray, k: int) -> np.ndarray:
        """Estimate initial radii at which the median window contains about ``k`` vectors on each side."""
        starts = self._line_starts()
        values = self._sorted.ravel()
        upper, lower = (
            values[np.clip(positions + offset, starts, starts + len(self._ids) - 1)]
            for offset in (k, -k)
        )
        resolution = np.spacing(np.abs(self._sorted[:, [0, -1]]).max())
        return np.maximum(
            np.median(upper - lower, axis=1) / (2 * self._settings.half_width),
            64 * resolution,
        )

    def _count(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        vector_indices = [
            self._order[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]
        return np.bincount(np.concatenate(vector_indices), minlength=len(self._ids))


def _prepare_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return (
        df.select(F.col("vec_id").cast("long"), vector)
        .filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists(vector, lambda value: value != 0)
        )
        .groupBy("vec_id")
        .agg(F.min(vector).alias("embedding"))
    )


def _search_tile(
    shard: pa.Table, block: pa.Table, k: int, settings: SearchSettings
) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "distance": pa.float64()}
    )
    if not len(shard) or not len(block):
        return schema.empty_table()
    ids, vectors = _extract_ids_and_matrix(shard.sort_by("vec_id"))
    index = ProjectionIndex(ids, vectors, settings)
    results = []
    for query_batch in block.sort_by("vec_id").to_batches(_QUERY_BATCH_SIZE):
        query_ids, query_vectors = _extract_ids_and_matrix(query_batch)
        bounds = query_batch["bound"].to_numpy()
        all_distances = index.verified_distances(query_ids, query_vectors, k, bounds)
        for query_id, bound, distances in zip(
            query_ids, bounds, all_distances, strict=True
        ):
            verified = np.flatnonzero(distances <= bound)
            top_k = verified[np.argsort(distances[verified], kind="stable")[:k]]
            results.append(
                (np.full(len(top_k), query_id), ids[top_k], distances[top_k])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)], schema=schema
    )


def _extract_ids_and_matrix(
    table: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), pc.list_flatten(
        table["embedding"]
    ).to_numpy().astype(float).reshape(len(table), -1)


def _generate_projection_directions(
    dimension: int, settings: SearchSettings
) -> np.ndarray:
    """Generate Gaussian directions, orthogonalized in blocks of ``dimension`` to reduce collision count variance."""
    directions = np.random.default_rng(settings.seed).standard_normal(
        (settings.n_lines, dimension)
    )
    bases = [
        np.linalg.qr(directions[start : start + dimension].T).Q.T
        for start in range(0, len(directions), dimension)
    ]
    return np.concatenate(bases) * np.linalg.norm(directions, axis=1, keepdims=True)


def _kth_smallest(values: np.ndarray, k: int) -> float:
    index = min(k, len(values)) - 1
    return np.partition(values, index)[index]
