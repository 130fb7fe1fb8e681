"""Tests for key lookups, and for the compaction and sorted copies that keep streaming lookups efficient."""

import math
import random
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimlens import Warehouse
from claimlens.operators.pruning import KeySet
from claimlens.schema import CLAIMS, POLICIES, Table
from claimlens.sources.folders import read_table
from claimlens.sources.scratch import materialize
from claimlens.streaming.state import (
    SortedCopy,
    StateTable,
    select_writes_to_compact,
    compact_small_writes,
)
from tests.books import policy, write_rows
from tests.compare import sorted_values

BIGINT_BOUNDS = [-(2**63), 2**63 - 1]


def collect_sorted_ids(df):
    return [key for (key,) in sorted_values(df, "id")]


def make_ids_df(spark, keys):
    return spark.createDataFrame([(key,) for key in keys], "id bigint").coalesce(2)


@pytest.fixture(scope="module")
def table(spark):
    return materialize(
        spark.range(-200_000, 200_000).union(make_ids_df(spark, [*BIGINT_BOUNDS, None]))
    )


@pytest.mark.parametrize(
    "keys",
    [[], [7], [*BIGINT_BOUNDS, *range(-300, 400), *range(1000, 190_000, 517)]],
    ids=len,
)
def test_literal_key_filter_returns_exact_matches(spark, table, keys):
    key_set = KeySet(make_ids_df(spark, [*keys, *keys, None, 5_000_000_000]), "id")
    assert (
        collect_sorted_ids(key_set.near(table))
        == collect_sorted_ids(key_set.fetch(table, spread_by="id"))
        == sorted(keys)
    )


def test_large_key_set_falls_back_to_ranges_split_at_widest_gaps(
    spark, table, monkeypatch
):
    monkeypatch.setattr("claimlens.operators.pruning._MAX_KEYS", 100)
    monkeypatch.setattr("claimlens.operators.pruning._MAX_RANGES", 5)
    keys = [*BIGINT_BOUNDS, -150_000, *range(0, 601, 3), *range(90_000, 90_401, 2)]
    key_set = KeySet(make_ids_df(spark, keys), "id")
    assert collect_sorted_ids(key_set.near(table)) == sorted(
        [*BIGINT_BOUNDS, -150_000, *range(601), *range(90_000, 90_401)]
    )
    assert collect_sorted_ids(key_set.fetch(table, spread_by="id")) == sorted(keys)


def test_large_parquet_dictionary_does_not_slow_lookup(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("claimlens.operators.pruning._BYTES_PER_KEY", 1)
    ids = pa.table({"policy_id": range(0, 200_000, 2)})
    key_set = KeySet(
        make_ids_df(spark, [*range(1, 199_000, 40), 199_998]).toDF("policy_id"),
        "policy_id",
    )

    def time_lookup(use_dictionary):
        dataset_dir = tmp_path / str(use_dictionary)
        dataset_dir.mkdir()
        pq.write_table(
            ids, dataset_dir / "claims.parquet", use_dictionary=use_dictionary
        )
        matched_df = key_set.near(read_table(spark, dataset_dir, CLAIMS))
        start = time.perf_counter()
        assert sorted_values(matched_df, "policy_id") == [(199_998,)]
        return time.perf_counter() - start

    baseline_seconds = time_lookup(False)
    assert time_lookup(True) < 3 * baseline_seconds + 2


def test_compaction_keeps_write_count_and_write_amplification_logarithmic():
    rng = random.Random(1)
    sizes = {}
    rewritten_size = 0
    num_batches = 10_000
    for batch_id in range(num_batches):
        if to_compact := select_writes_to_compact(sizes):
            sizes[f"merged {batch_id}"] = sum(map(sizes.pop, to_compact))
            rewritten_size += sizes[f"merged {batch_id}"]
        sizes[f"batch {batch_id}"] = rng.randint(50, 150)
        assert len(sizes) <= math.log2(num_batches)
    assert rewritten_size <= math.log2(num_batches) * sum(sizes.values())


def test_compaction_merges_small_writes_and_skips_large_write(spark, tmp_path):
    counts_table = Table("counts", clustered_by="id")
    warehouse = Warehouse(spark, tmp_path)
    state = StateTable(
        counts_table, lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )

    def append_and_compact(*sizes):
        with warehouse.transaction() as transaction:
            for size in sizes:
                transaction.append(
                    counts_table,
                    spark.range(size, numPartitions=1).selectExpr("id", "1L AS n"),
                )
        compact_small_writes(warehouse, [state])
        return warehouse.paths(counts_table)

    large_write_paths = append_and_compact(20_000)
    assert len(append_and_compact(2, 2, 2)) == 4
    assert len(
        append_and_compact(2) - large_write_paths
    ) == 1 and large_write_paths < warehouse.paths(counts_table)
    assert sorted_values(warehouse.read(counts_table).filter("id < 3")) == [
        (0, 1),
        (0, 4),
        (1, 1),
        (1, 4),
        (2, 1),
    ]


def test_sorted_copy_tracks_source_and_is_used_only_once_source_is_stable(
    sharded, tmp_path
):
    source_dir = tmp_path / "given tables"
    warehouse = Warehouse(sharded, tmp_path / "warehouse")

    def read_ids(df):
        """Return the IDs a newly started stream reads and whether they come from the sorted copy."""
        with warehouse.transaction() as transaction:
            lookup_df = SortedCopy(
                "copy", df.select(col("policy_id").alias("id")), "id"
            ).read(transaction)
        return collect_sorted_ids(lookup_df), any(
            "/copy/" in file for file in lookup_df.inputFiles()
        )

    def read_source():
        return read_table(sharded, source_dir, POLICIES)

    write_rows(source_dir / "policies.parquet", POLICIES, [policy(2), policy(1)])
    assert [read_ids(read_source()) for _ in range(2)] == [
        ([1, 2], False),
        ([1, 2], True),
    ]
    write_rows(source_dir / "policies.parquet", POLICIES, [policy(3), policy(1)])
    assert [read_ids(read_source()) for _ in range(3)] == [
        ([1, 3], False),
        ([1, 3], False),
        ([1, 3], True),
    ]
    assert read_ids(read_source().filter("policy_id > 1")) == ([3], False)
    extended_dfs = [
        read_source().select("policy_id").union(make_ids_df(sharded, [extra_id]))
        for extra_id in (7, 8, 9)
    ]
    assert list(map(read_ids, extended_dfs)) == [
        ([1, 3, extra_id], False) for extra_id in (7, 8, 9)
    ]
