"""Tests for atomic commits, snapshot isolation, and rewriting only changed data."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from claimlens import Warehouse, open_tables
from claimlens.errors import ConcurrentCommitError
from claimlens.jobs.fraud_check import mark_suspected
from claimlens.jobs.load import write_claims_by_year
from claimlens.schema import CLAIMS, CUSTOMERS, Table
from claimlens.sources.scratch import materialize, scratch_scope, shared_folder
from tests.books import claim, customer, write_dataset
from tests.compare import assert_same_rows, sorted_values

MULTI_YEAR_CLAIMS = [
    claim(1, 1, "2022-12-31"),
    claim(2, 1, "2023-01-01"),
    claim(3, 1, "2024-05-05"),
]


def get_partition_files(warehouse, year):
    return {
        path
        for path in warehouse.read(CLAIMS).inputFiles()
        if f"claim_year={year}" in path
    }


def test_failed_write_leaves_all_tables_unchanged(spark, warehouse_on):
    warehouse = warehouse_on(customers=[customer(1)], claims=MULTI_YEAR_CLAIMS)
    with pytest.raises(
        Exception, match="disk full"
    ), warehouse.transaction() as transaction:
        transaction.replace(CUSTOMERS, warehouse.read(CUSTOMERS).limit(0))
        transaction.replace(
            CLAIMS,
            warehouse.read(CLAIMS).filter(
                assert_true(col("claim_id") < 3, "disk full").isNull()
            ),
        )
    reopened = Warehouse(spark, warehouse.root, warehouse.source)
    assert (
        reopened.version,
        reopened.read(CUSTOMERS).count(),
        reopened.read(CLAIMS).count(),
    ) == (0, 1, 3)


@pytest.mark.parametrize("failing", ["write", "job"])
def test_write_ahead_data_is_not_visible_without_commit(spark, warehouse_on, failing):
    warehouse = warehouse_on(customers=[customer(1)], claims=MULTI_YEAR_CLAIMS)
    is_valid = assert_true(
        col("claim_id") < (3 if failing == "write" else 4), "write failed"
    ).isNull()
    with pytest.raises(
        Exception, match=f"{failing} failed"
    ), warehouse.transaction() as transaction:
        transaction.replace(CUSTOMERS, warehouse.read(CUSTOMERS).limit(0))
        transaction.append(CLAIMS, warehouse.read(CLAIMS).filter(is_valid))
        transaction.write_ahead()
        if failing == "job":
            raise RuntimeError("job failed")
    reopened = Warehouse(spark, warehouse.root, warehouse.source)
    assert [future.done() for future in transaction.started] == [True, True]
    assert (
        reopened.version,
        reopened.read(CUSTOMERS).count(),
        reopened.read(CLAIMS).count(),
    ) == (0, 1, 3)


def test_located_rows_resolve_file_paths_without_rescan(warehouse_on, monkeypatch):
    warehouse = warehouse_on(claims=MULTI_YEAR_CLAIMS)
    write_claims_by_year(warehouse, warehouse.read(CLAIMS))
    keys_df = warehouse.read(CLAIMS).filter("claim_id = 2").select("claim_id")
    expected_files = warehouse.files_holding(CLAIMS, keys_df)
    located_df = materialize(
        warehouse.locate(CLAIMS, keys_df).join(keys_df, "claim_id")
    )
    monkeypatch.delattr(Warehouse, "read_paths")
    assert (
        len(expected_files) == 1
        and warehouse.files_holding(CLAIMS, located_df) == expected_files
    )


def test_locate_finds_no_files_in_unwritten_table(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    keys_df = spark.range(3).toDF("claim_id")
    assert (
        warehouse.files_holding(CLAIMS, warehouse.locate(CLAIMS, keys_df, ["claim_id"]))
        == set()
    )


def test_reader_snapshot_is_isolated_from_later_commits(warehouse_on):
    warehouse = warehouse_on(claims=MULTI_YEAR_CLAIMS)
    write_claims_by_year(warehouse, warehouse.read(CLAIMS))
    snapshot = warehouse.tables
    with warehouse.transaction() as transaction:
        transaction.replace(CLAIMS, warehouse.read(CLAIMS).limit(0))
    assert (snapshot.claims.count(), warehouse.tables.claims.count()) == (3, 0)


def test_concurrent_commit_is_rejected(spark, warehouse_on):
    first_writer = warehouse_on()
    second_writer = Warehouse(spark, first_writer.root)
    with first_writer.transaction() as transaction:
        transaction.mark("job", "first")
    with pytest.raises(
        ConcurrentCommitError
    ), second_writer.transaction() as transaction:
        transaction.mark("job", "second")
    assert Warehouse(spark, first_writer.root).progress("job") == "first"


def test_unchanged_tables_are_read_from_recorded_source(spark, warehouse_on, book):
    warehouse = warehouse_on(customers=[customer(1)], claims=MULTI_YEAR_CLAIMS)
    with warehouse.transaction() as transaction:
        transaction.append(CUSTOMERS, book(customers=[customer(2)]).customers)
    tables = open_tables(spark, warehouse.root)
    assert (warehouse.table_names, tables.customers.count(), tables.claims.count()) == (
        ["customers"],
        2,
        3,
    )


def test_partition_overwrite_preserves_other_years(warehouse_on, book):
    warehouse = warehouse_on()
    original_df = book(claims=MULTI_YEAR_CLAIMS).claims
    write_claims_by_year(warehouse, original_df)
    assert_same_rows(warehouse.read(CLAIMS), original_df)
    files_2022 = get_partition_files(warehouse, 2022)

    write_claims_by_year(warehouse, book(claims=[claim(9, 1, "2023-07-07")]).claims)
    assert sorted_values(warehouse.read(CLAIMS), "claim_id") == [(1,), (3,), (9,)]
    assert files_2022 and get_partition_files(warehouse, 2022) == files_2022
    assert [
        Path(path).name for path in warehouse.unused_folders() if "claim_year" in path
    ] == ["claim_year=2023"]


def test_date_range_prunes_year_partitions(warehouse_on):
    warehouse = warehouse_on(claims=MULTI_YEAR_CLAIMS)
    write_claims_by_year(warehouse, warehouse.read(CLAIMS))
    # Corrupt the other year partitions so the read fails unless they are pruned.
    for path in get_partition_files(warehouse, 2022) | get_partition_files(
        warehouse, 2024
    ):
        Path(path.removeprefix("file://")).write_text("not Parquet")
    assert sorted_values(
        warehouse.tables.claims_between(date(2023, 1, 1), date(2023, 6, 30)), "claim_id"
    ) == [(2,)]


def test_upsert_inserts_updates_and_deletes_only_in_affected_partitions(
    warehouse_on, book
):
    warehouse = warehouse_on(claims=MULTI_YEAR_CLAIMS)
    write_claims_by_year(warehouse, warehouse.read(CLAIMS))
    files_2022 = get_partition_files(warehouse, 2022)
    updated = claim(2, 1, "2023-01-01", status="Approved")
    deleted = MULTI_YEAR_CLAIMS[2]
    inserted = claim(4, 1, "2025-01-01")
    affected_df = book(claims=[updated, deleted, inserted]).claims
    with warehouse.transaction() as transaction:
        transaction.upsert(CLAIMS, affected_df.filter("claim_id != 3"), affected_df)
    assert sorted_values(warehouse.read(CLAIMS), "claim_id", "status") == [
        (1, "Pending"),
        (2, "Approved"),
        (4, "Pending"),
    ]
    assert get_partition_files(warehouse, 2022) == files_2022


def test_append_does_not_copy_existing_rows(spark, tmp_path, book):
    source = write_dataset(tmp_path / "odd name %41", claims=MULTI_YEAR_CLAIMS)
    warehouse = Warehouse(spark, tmp_path / "target", source)
    with warehouse.transaction() as transaction:
        transaction.append(CLAIMS, book(claims=[claim(4, 1, "2023-02-02")]).claims)
    assert sorted_values(
        spark.read.parquet(f"{warehouse.root}/claims"), "claim_id"
    ) == [(4,)]
    assert sorted_values(warehouse.read(CLAIMS, [2023]), "claim_id") == [(2,), (4,)]


@pytest.mark.parametrize("inherited", [False, True])
def test_update_rewrites_only_affected_file(spark, tmp_path, book, inherited):
    warehouse = Warehouse(spark, tmp_path / "odd name %41")
    write_claims_by_year(
        warehouse,
        book(claims=[claim(claim_id) for claim_id in range(9)]).claims.repartition(3),
    )
    if inherited:
        warehouse = Warehouse(spark, tmp_path / "second", warehouse.root)
    original_files = set(warehouse.read(CLAIMS).inputFiles())
    suspected_df = book(claims=[claim(5)]).claims
    for _ in range(2):
        with warehouse.transaction() as transaction:
            transaction.rewrite(
                CLAIMS, suspected_df, lambda df: mark_suspected(df, suspected_df)
            )
    assert (
        len(original_files) == 3
        and len(original_files & set(warehouse.read(CLAIMS).inputFiles())) == 2
    )
    expected_statuses = [
        (claim_id, "Fraud Suspected" if claim_id == 5 else "Pending")
        for claim_id in range(9)
    ]
    assert (
        sorted_values(open_tables(spark, warehouse.root).claims, "claim_id", "status")
        == expected_statuses
    )


def test_compaction_preserves_rows_and_reports_unused_folders(warehouse_on, book):
    warehouse = warehouse_on()
    claims_df = book(claims=MULTI_YEAR_CLAIMS).claims
    for claim_id in (1, 2, 3):
        with warehouse.transaction() as transaction:
            transaction.append(CLAIMS, claims_df.filter(col("claim_id") == claim_id))
    appended_paths = warehouse.paths(CLAIMS)
    warehouse.compact(small_bytes=1)
    assert warehouse.paths(CLAIMS) == appended_paths
    warehouse.compact()
    assert_same_rows(warehouse.read(CLAIMS, [2022, 2023, 2024]), claims_df)
    all_folders = {str(path) for path in Path(warehouse.root, "claims").iterdir()}
    (active_folder,) = all_folders - set(warehouse.unused_folders())
    assert all(active_folder in path for path in warehouse.read(CLAIMS).inputFiles())


def test_reading_unknown_table_raises_key_error(warehouse_on):
    with pytest.raises(KeyError):
        warehouse_on().read(Table("nothing"))


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        file = Path(path.removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            shared_folder(spark).removeprefix("file:")
        )
    assert not file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
