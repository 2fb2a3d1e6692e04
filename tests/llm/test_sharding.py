"""Tests that shards are balanced, contiguously numbered, well shuffled and reproducible."""

import math
import re
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from barlytics.llm import queries
from barlytics.llm.sharding import permute, shard_rows, write_shards
from tests.llm.corpora import to_sorted_tuples, read
from tests.support import get_physical_plan, session_settings, to_pandas


def assert_round_robin(result, n_shards):
    assert (
        sorted(result.slot * n_shards + result.shard) == list(range(len(result)))
        and result.shard.max() < n_shards
    )


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 10_001])
def test_permute_is_bijective(spark, size):
    by_seed = [permute(F.col("id"), size, seed).alias(str(seed)) for seed in range(3)]
    positions = to_pandas(spark.range(size).select(by_seed))
    assert all(sorted(positions[seed]) == list(range(size)) for seed in positions)


def test_permute_matches_reference_feistel_network_with_cycle_walking(spark):
    size, seed = 1_030, 3
    modulus = math.isqrt(size) + 1

    def reference_permute(value):
        left, right = divmod(value, modulus)
        for round_number in range(1, 7):
            # Spark chains the hash across columns, starting from seed 42, and treats the result as signed.
            digest = 42
            for part in (
                seed.to_bytes(4, "little"),
                round_number.to_bytes(4, "little"),
                right.to_bytes(8, "little"),
            ):
                digest = xxhash.xxh64_intdigest(part, digest)
            left, right = right, (left + digest - (digest >> 63 << 64)) % modulus
        return (
            left * modulus + right
            if left * modulus + right < size
            else reference_permute(left * modulus + right)
        )

    actual = spark.range(size).select("id", permute(F.col("id"), size, seed)).collect()
    assert dict(actual) == {value: reference_permute(value) for value in range(size)}


def test_positions_stay_in_range_for_a_trillion_rows(spark):
    size = 10**12 + 1
    positions = to_pandas(
        spark.range(size - 1_000, size).select(permute(F.col("id"), size).alias("at"))
    )["at"]
    assert positions.is_unique and positions.between(0, size - 1).all()


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(5_000).selectExpr("id * id AS doc_id", "id AS rank")
    result = to_pandas(shard_rows(df, 7), "doc_id")
    assert_round_robin(result, 7)
    assert (
        abs(np.corrcoef(result["rank"], result.slot)[0, 1]) < 0.05
        and abs(result.slot.autocorr()) < 0.05
    )
    expected = to_pandas(
        df.select("doc_id", permute(F.col("rank"), 5_000).alias("position")), "doc_id"
    )
    assert list(expected.position) == list(result.slot * 7 + result.shard)
    partition_settings = {
        "spark.sql.shuffle.partitions": 9,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, partition_settings):
        assert to_pandas(shard_rows(df.repartition(3), 7), "doc_id").equals(result)
    assert (
        to_pandas(shard_rows(df, 7, seed=1), "doc_id").shard == result.shard
    ).mean() < 0.2


def test_edge_case_rows_round_trip_through_shard_files(spark, odd_docs, tmp_path):
    sharded_df = shard_rows(odd_docs, 3)
    assert_round_robin(to_pandas(sharded_df.select("shard", "slot")), 3)
    write_shards(sharded_df, f"{tmp_path}/shards", rows_per_file=2)
    columns = odd_docs.drop("shard").columns
    stored_df = spark.read.parquet(f"{tmp_path}/shards").select(*columns)
    assert to_sorted_tuples(stored_df.collect()) == to_sorted_tuples(
        odd_docs.select(*columns).collect()
    )
    assert list(pd.read_parquet(tmp_path / "shards" / "shard=0").slot) == list(range(5))


def test_preserves_input_column_named_like_block_partition_column(spark, tmp_path):
    df = spark.range(6).selectExpr("id AS doc_id", "concat('own ', id) AS Block")
    write_shards(shard_rows(df, 2), f"{tmp_path}/shards")
    assert (
        sorted(spark.read.parquet(f"{tmp_path}/shards").select(*df.columns).collect())
        == df.collect()
    )


def test_tied_and_duplicate_rows_get_unique_slots(spark):
    df = spark.range(600).selectExpr("0 AS doc_id", "map('kind', id % 2) AS tags")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        assert_round_robin(to_pandas(shard_rows(df, 4)), 4)


def test_shard_rows_accepts_empty_input_and_rejects_zero_shards(no_docs):
    assert shard_rows(no_docs, 4).collect() == []
    with pytest.raises(ValueError):
        shard_rows(no_docs, 0)


def test_corpus_is_sharded_without_python_udfs(spark, medium_dir):
    manifest = queries.document_shards(spark, medium_dir)
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", get_physical_plan(manifest))
    result = to_pandas(manifest).merge(read(medium_dir, "documents"), how="outer")
    assert_round_robin(result, 16)
    expected = [(len(text.encode()) + 1, crc32(text.encode())) for text in result.text]
    assert list(zip(result["size"], result.text_crc32)) == expected
