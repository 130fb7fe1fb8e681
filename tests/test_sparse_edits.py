"""Check that sparse claim updates rewrite the affected files without shuffling their unchanged rows."""

from datetime import datetime

from claimlens import Warehouse, open_tables
from claimlens.jobs.fraud_check import mark_suspected
from claimlens.jobs.merges import apply_claim_changes
from claimlens.schema import CLAIMS
from tests.books import change, claim, write_dataset
from tests.compare import sorted_values

PENDING_CLAIMS = [claim(claim_id, status="Pending") for claim_id in range(5000)]


def test_apply_claim_changes_shuffles_only_affected_claims(
    sharded, tmp_path, rows_shuffled
):
    source_dir = write_dataset(
        tmp_path / "book",
        claims=PENDING_CLAIMS,
        claim_changes=[change(1, 7, "2025-07-02", "Approved")],
    )
    warehouse = Warehouse(sharded, tmp_path / "warehouse", source_dir)
    changes_df = warehouse.tables.claim_changes
    assert (
        0
        < rows_shuffled(
            lambda: apply_claim_changes(warehouse, changes_df, datetime(2025, 10, 1))
        )
        < 1000
    )
    assert sorted_values(warehouse.read(CLAIMS).groupBy("status").count()) == [
        ("Approved", 1),
        ("Pending", 4999),
    ]


def test_mark_suspected_shuffles_only_claims_with_matching_ids(
    sharded, tmp_path, rows_shuffled
):
    claims_df = open_tables(
        sharded,
        write_dataset(tmp_path, claims=[*PENDING_CLAIMS, claim(7, 1, "2024-06-02")]),
    ).claims
    status_counts_df = (
        mark_suspected(claims_df, claims_df.filter("claim_date = '2024-06-02'"))
        .groupBy("status")
        .count()
    )
    assert 0 < rows_shuffled(status_counts_df.collect) < 1000
    assert sorted_values(status_counts_df) == [
        ("Fraud Suspected", 1),
        ("Pending", 5000),
    ]
