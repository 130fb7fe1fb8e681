"""Test update merges, audit logging, materialized report refreshes and the end-to-end claims cycle."""

from datetime import date, datetime

import pytest

from claimlens import Warehouse, open_tables
from claimlens.defaults import FIRST_CHECK_AFTER_FEEDS
from claimlens.jobs import cycle
from claimlens.jobs.fraud_check import run_fraud_check
from claimlens.jobs.inserts import take_in_claims
from claimlens.jobs.merges import (
    CHANGES,
    apply_claim_changes,
    audit_status_changes,
    merge_claim_changes,
    merge_flag_reviews,
)
from claimlens.jobs.publishing import (
    CUSTOMER_360,
    build_publication_report,
    publish_reporting,
    refresh_customer_view,
    store_customer_view,
)
from claimlens.plans.views.customers import customer_360
from claimlens.schema import AUDIT_LOG, CLAIMS
from tests.books import change, claim, customer, policy, submission
from tests.compare import assert_matches_sql, assert_same_rows, sorted_values, values

NOW = datetime(2025, 10, 1)


@pytest.mark.parametrize(
    ("merge", "feed", "first_part", "statement"),
    [
        (merge_claim_changes, "claim_changes", "change_id > 250", "claim_change_merge"),
        (merge_flag_reviews, "flag_reviews", "review_id > 100", "flag_review_merge"),
    ],
)
def test_incremental_and_replayed_merges_match_single_merge(
    spark, awkward_dir, tmp_path, merge, feed, first_part, statement
):
    warehouse = Warehouse(spark, tmp_path, awkward_dir)
    messages_df = getattr(warehouse.tables, feed)
    merge(warehouse, messages_df.filter(first_part))
    merge(warehouse, messages_df)
    assert_matches_sql(merge(warehouse, messages_df), statement, awkward_dir)


def test_unmatched_change_is_buffered_until_claim_arrives(warehouse_on):
    warehouse = warehouse_on(
        policies=[policy(1)],
        claim_changes=[change(1, 7, "2025-07-02", "Approved")],
        claim_submissions=[submission(1, 7)],
    )
    feeds = warehouse.tables
    apply_claim_changes(warehouse, feeds.claim_changes, NOW)
    assert values(warehouse.read(CHANGES.unmatched), "change_id") == [(1,)]
    take_in_claims(warehouse, feeds.claim_submissions, NOW)
    apply_claim_changes(warehouse, feeds.claim_changes.limit(0), NOW)
    assert values(warehouse.read(CLAIMS), "status") == [("Approved",)]
    assert (
        warehouse.read(CHANGES.unmatched).count(),
        warehouse.read(AUDIT_LOG).count(),
    ) == (0, 1)


def test_late_arriving_change_does_not_overwrite_fraud_status(warehouse_on):
    changes = [
        change(1, 1, "2025-07-02", "Under Review"),
        change(2, 1, "2025-07-01", "Approved"),
    ]
    warehouse = warehouse_on(
        policies=[policy(1)],
        claims=[claim(1, 1, "2024-01-02", claim_amount=9000)],
        claim_changes=changes,
    )
    apply_claim_changes(
        warehouse, warehouse.tables.claim_changes.filter("change_id = 1"), NOW
    )
    run_fraud_check(warehouse, NOW)
    apply_claim_changes(warehouse, warehouse.tables.claim_changes, NOW)
    assert (
        values(warehouse.read(CLAIMS), "status"),
        warehouse.read(AUDIT_LOG).count(),
    ) == ([("Fraud Suspected",)], 2)


def test_audit_logs_only_non_null_status_transitions_and_is_idempotent(warehouse_on):
    statuses = ["Pending", "Approved", None, "Rejected", "Pending"]
    warehouse = warehouse_on(
        claims=[claim(1)],
        audit_log=[{"log_id": 8, "table_name": "policies"}],
        claim_changes=[
            change(n, 1, "2025-07-01", status, approved_amount=n)
            for n, status in enumerate(statuses, start=1)
        ],
    )
    for job in (
        audit_status_changes,
        audit_status_changes,
        apply_claim_changes,
        audit_status_changes,
    ):
        audited_df = job(warehouse, warehouse.tables.claim_changes, NOW)
    assert sorted_values(
        audited_df, "change_id", "old_status", "old_approved_amount"
    ) == [
        (2, "Pending", 1),
        (5, "Rejected", 4),
    ]
    assert sorted_values(
        warehouse.read(AUDIT_LOG), "log_id", "table_name", "changed_by"
    ) == [
        (8, "policies", None),
        (9, "claims", "SYSTEM"),
        (10, "claims", "SYSTEM"),
    ]


def test_customer_view_refresh_matches_full_rebuild(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, tmp_path, awkward_dir)
    changes_df = warehouse.tables.claim_changes
    assert not refresh_customer_view(
        warehouse, changes_df.filter("change_id > 250")
    ).isEmpty()
    assert not refresh_customer_view(warehouse, changes_df).isEmpty()
    assert refresh_customer_view(warehouse, changes_df).isEmpty()
    assert_same_rows(warehouse.read(CUSTOMER_360), customer_360(warehouse.tables))

    run_fraud_check(warehouse, NOW)
    refresh_customer_view(warehouse, changes_df)
    assert_same_rows(warehouse.read(CUSTOMER_360), customer_360(warehouse.tables))


def test_refresh_preserves_unaffected_files_after_unrelated_commits(
    warehouse_on, book, monkeypatch
):
    monkeypatch.setattr("claimlens.sources.warehouse._ROWS_PER_FILE", 10)
    warehouse = warehouse_on(
        customers=[customer(customer_id) for customer_id in range(40)],
        policies=[policy(1)],
        claims=[claim(1)],
        claim_changes=[change(1, 1, "2025-07-02", "Approved", approved_amount=70)],
    )
    store_customer_view(warehouse)
    old_files = set(warehouse.read(CUSTOMER_360).inputFiles())
    with warehouse.transaction() as transaction:
        transaction.append(AUDIT_LOG, book(audit_log=[{"log_id": 1}]).audit_log)
    assert refresh_customer_view(warehouse, warehouse.tables.claim_changes).count() == 1
    assert (
        len(old_files) == 4
        and len(old_files & set(warehouse.read(CUSTOMER_360).inputFiles())) == 3
    )
    assert_same_rows(warehouse.read(CUSTOMER_360), customer_360(warehouse.tables))


def test_refresh_distinguishes_zero_sum_from_all_null_amounts(warehouse_on):
    # customer_id -> (updated claim's old amount, its new amount, amounts of the customer's other claims)
    cases = {
        1: (5, None, []),
        2: (5, None, [None]),
        3: (5, None, [0]),
        4: (5, None, [7, -7]),
        5: (5, None, [7]),
        6: (None, 0, [None]),
        7: (None, None, [0]),
        8: (0, None, [0]),
        9: (0, None, []),
    }
    warehouse = warehouse_on(
        customers=[customer(customer_id) for customer_id in cases],
        policies=[
            policy(customer_id + offset, customer_id)
            for customer_id in cases
            for offset in (0, 100)
        ],
        claims=[
            claim(customer_id, customer_id, approved_amount=old)
            for customer_id, (old, _, _) in cases.items()
        ]
        + [
            claim(100 * customer_id + i, 100 + customer_id, approved_amount=amount)
            for customer_id, (_, _, other_amounts) in cases.items()
            for i, amount in enumerate(other_amounts)
        ],
        claim_changes=[
            change(
                customer_id, customer_id, "2025-07-02", "Pending", approved_amount=new
            )
            for customer_id, (_, new, _) in cases.items()
        ],
    )
    updated_df = refresh_customer_view(warehouse, warehouse.tables.claim_changes)
    assert sorted_values(
        updated_df,
        "customer_id",
        "old_lifetime_approved_eur",
        "new_lifetime_approved_eur",
    ) == [
        (1, 5, None),
        (2, 5, None),
        (3, 5, 0),
        (4, 5, 0),
        (5, 12, 7),
        (6, None, 0),
        (9, 0, None),
    ]
    assert_same_rows(warehouse.read(CUSTOMER_360), customer_360(warehouse.tables))


def test_refresh_fans_out_update_across_flags_and_duplicate_claim_ids(warehouse_on):
    warehouse = warehouse_on(
        customers=[customer(1), customer(2)],
        policies=[policy(1, 1), policy(2, 2), policy(3, 99)],
        claims=[
            claim(1, 1, approved_amount=10),
            claim(1, 2, "2024-07-01", status="Fraud Suspected"),
            claim(1, 3, "2024-08-01"),
            claim(2, 1, approved_amount=1),
        ],
        fraud_flags=[{"flag_id": flag_id, "claim_id": 1} for flag_id in range(3)],
        claim_changes=[
            change(1, 1, "2025-07-02", "Fraud Suspected", approved_amount=4)
        ],
    )
    updated_df = refresh_customer_view(warehouse, warehouse.tables.claim_changes)
    assert sorted_values(updated_df) == [(1, 31, 13, 0, 3), (2, 0, 12, 3, 3)]


def test_republishing_atomically_replaces_all_datasets(
    spark, book, tmp_path, stop_before_commit
):
    def make_tables(claim_count):
        claims = [
            claim(claim_id, status="Fraud Suspected") for claim_id in range(claim_count)
        ]
        return book(customers=[customer(1)], policies=[policy(1)], claims=claims)

    def get_row_counts():
        counts = dict(
            values(
                build_publication_report(Warehouse(spark, tmp_path)),
                "dataset",
                "row_count",
            )
        )
        return counts["claims"], counts["investigation_queue"]

    publish_reporting(make_tables(2), tmp_path, date(2024, 6, 11))
    with stop_before_commit():
        publish_reporting(make_tables(1), tmp_path, date(2024, 6, 21))
    assert get_row_counts() == (2, 2)
    publish_reporting(make_tables(1), tmp_path, date(2024, 6, 21))
    assert get_row_counts() == (1, 1)
    assert values(spark.sql("SELECT days_open FROM investigation_queue")) == [(20,)]


def test_interrupted_cycle_resumes_at_failed_stage(
    spark, awkward_dir, tmp_path, stop_before_commit, monkeypatch
):
    # Each stage commits its output and then a completion marker, so the fifth commit is the fraud check's output.
    with stop_before_commit(5):
        cycle.run_cycle(spark, awkward_dir, tmp_path, FIRST_CHECK_AFTER_FEEDS)
    assert (
        open_tables(spark, tmp_path).fraud_flags.count()
        == open_tables(spark, awkward_dir).fraud_flags.count()
    )

    for completed_stage in ("take_in_claims", "apply_claim_changes"):
        monkeypatch.delattr(cycle, completed_stage)
    warehouse = cycle.run_cycle(spark, awkward_dir, tmp_path, FIRST_CHECK_AFTER_FEEDS)
    assert_matches_sql(
        cycle.build_cycle_report(warehouse, FIRST_CHECK_AFTER_FEEDS),
        "claims_cycle",
        awkward_dir,
    )
    assert_same_rows(
        open_tables(spark, tmp_path / cycle.REPORTING_FOLDER).claims,
        warehouse.read(CLAIMS),
    )
    audit_log_df = warehouse.read(AUDIT_LOG)
    assert audit_log_df.select("log_id").distinct().count() == audit_log_df.count()
