"""Tests for fraud rule boundaries and the fraud check job's writes, reruns and weekly schedule."""

import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from claimlens import Warehouse, open_tables
from claimlens.jobs.fraud_check import (
    FLAGGED_CLAIMS,
    WEEKLY_RUNS,
    run_fraud_check,
    run_weekly_checks,
)
from claimlens.jobs.merges import apply_claim_changes
from claimlens.plans.fraud.rules import FraudRules, score_claims
from claimlens.plans.fraud.tuning import rule_what_if
from claimlens.schema import AUDIT_LOG, CLAIMS, FRAUD_FLAGS
from tests.books import change, claim, flag, policy
from tests.compare import assert_matches_sql, sorted_values, values

RUN_AT = datetime(2025, 7, 6, 2)

# (claim amount, claims on the policy, days since policy start, expected score), with a coverage of 10,000.
BOUNDARY_CASES = [
    ("7000.00", 2, 30, 0),
    ("100.00", 1, 29, 25),
    ("100.00", 3, 30, 35),
    ("7000.01", 1, 30, 40),
    ("100.00", 3, -5, 60),
    ("7000.01", 2, 0, 65),
    ("7000.01", 3, 30, 75),
    ("7000.01", 3, 29, 100),
]


@pytest.fixture
def warehouse(warehouse_on):
    """Build a warehouse with one policy and one open claim per boundary case. All other claims are approved."""
    claims = []
    for case_id, (amount, claim_count, days, _) in enumerate(BOUNDARY_CASES):
        claims.append(
            claim(
                case_id,
                case_id,
                date(2024, 1, 1) + timedelta(days=days),
                claim_amount=amount,
            )
        )
        claims += [
            claim(100 * i + case_id, case_id, status="Approved")
            for i in range(1, claim_count)
        ]
    return warehouse_on(
        policies=[policy(case_id) for case_id in range(8)],
        claims=claims,
        fraud_flags=[flag(20, 7)],
    )


def test_scores_at_rule_boundaries(warehouse):
    scored_rows = sorted_values(
        score_claims(warehouse.tables), "claim_id", "risk_score", "flag_reason"
    )
    assert [score for _, score, _ in scored_rows] == [
        case[-1] for case in BOUNDARY_CASES
    ]
    assert scored_rows[0][2] == ""
    assert (
        scored_rows[-1][2]
        == "Claim >70% of coverage; Policy has 3+ claims; Claim <30 days after policy start"
    )


def test_thresholds_and_points_are_configurable(warehouse):
    rules = FraudRules(
        coverage_pct=50, min_claims=2, high_amount_points=1, many_claims_points=2
    )
    scored_df = score_claims(warehouse.tables, rules).filter("claim_id = 0")
    assert values(scored_df, "risk_score", "flag_reason") == [
        (3, "Claim >50% of coverage; Policy has 2+ claims")
    ]
    what_if_df = rule_what_if(
        warehouse.tables, coverage_pct=[50], min_claims=[2], early_days=[0]
    )
    assert values(what_if_df, "flagged", "added", "dropped") == [(5, 1, 0)]


def test_fraud_check_is_atomic_and_idempotent(spark, warehouse, stop_before_commit):
    with stop_before_commit():
        run_fraud_check(warehouse, RUN_AT)
    assert Warehouse(spark, warehouse.root).table_names == []

    result = run_fraud_check(warehouse, RUN_AT)
    assert result.message.endswith(f"{result.completed_at:%Y-%m-%d %H:%M:%S}")
    assert run_fraud_check(warehouse, RUN_AT).flagged.isEmpty()

    tables = open_tables(spark, warehouse.root)
    assert sorted_values(
        tables.claims.filter("status = 'Fraud Suspected'"), "claim_id"
    ) == [(4,), (5,), (6,), (7,)]
    assert sorted_values(
        tables.fraud_flags,
        "flag_id",
        "claim_id",
        "reviewed_by",
        "review_outcome",
        "flagged_at",
    ) == [
        (20, 7, None, None, None),
        *(
            (17 + claim_id, claim_id, None, "Under Review", RUN_AT)
            for claim_id in (4, 5, 6, 7)
        ),
    ]
    audit_entries = tables.audit_log.orderBy("log_id").collect()
    assert [(entry.log_id, entry.record_id) for entry in audit_entries] == [
        (1, 4),
        (2, 5),
        (3, 6),
        (4, 7),
    ]
    first_entry = audit_entries[0]
    assert (
        first_entry.table_name,
        first_entry.action,
        first_entry.changed_by,
        first_entry.changed_at,
    ) == ("claims", "UPDATE", "SYSTEM", RUN_AT)
    assert json.loads(first_entry.old_value) == {
        "status": "Pending",
        "approved_amount": 0,
    }
    assert json.loads(first_entry.new_value) == {
        "status": "Fraud Suspected",
        "approved_amount": 0,
        "resolution_date": None,
    }


def test_reopened_claim_is_flagged_again(warehouse, book):
    run_fraud_check(warehouse, RUN_AT)
    apply_claim_changes(
        warehouse,
        book(claim_changes=[change(1, 5, "2025-07-08", "Pending")]).claim_changes,
        RUN_AT,
    )
    assert values(
        run_fraud_check(warehouse, RUN_AT + timedelta(weeks=1)).flagged, "claim_id"
    ) == [(5,)]
    assert warehouse.read(FRAUD_FLAGS).filter("claim_id = 5").count() == 2


def test_third_claim_triggers_flag_on_earlier_claim_in_next_weekly_run(warehouse_on):
    claims = [
        claim(1, 1, "2024-01-02"),
        claim(2, 1, "2024-03-01"),
        claim(3, 1, "2024-03-10", status="Rejected"),
    ]
    warehouse = warehouse_on(policies=[policy(1)], claims=claims)
    assert run_weekly_checks(warehouse, datetime(2024, 1, 7, 1, 59)) == []
    run_weekly_checks(warehouse, datetime(2024, 4, 1))
    next_sunday = datetime(2024, 3, 17, 2)
    assert values(
        warehouse.read(FRAUD_FLAGS), "claim_id", "flagged_at", "risk_score"
    ) == [(1, next_sunday, 60)]
    assert values(warehouse.read(AUDIT_LOG), "changed_at") == [(next_sunday,)]


def test_incremental_backfill_matches_running_every_week(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    run_weekly_checks(Warehouse(spark, tmp_path, awkward_dir), datetime(2024, 1, 7, 2))
    run_weekly_checks(Warehouse(spark, tmp_path), datetime(2024, 8, 14))
    with stop_before_commit():
        run_weekly_checks(Warehouse(spark, tmp_path), RUN_AT)
    warehouse = Warehouse(spark, tmp_path)
    assert run_weekly_checks(warehouse, RUN_AT)[0] == datetime(2024, 8, 18, 2)
    assert run_weekly_checks(warehouse, RUN_AT) == []

    flagged_df = warehouse.read(FLAGGED_CLAIMS).withColumnRenamed(
        "flagged_at", "run_at"
    )
    report_df = flagged_df.select(
        *CLAIMS.key, "policy_id", "run_at", "risk_score", "claim_count"
    )
    assert_matches_sql(report_df, "weekly_fraud_check", awkward_dir)
    assert values(
        warehouse.read(WEEKLY_RUNS).agg(count("*"), F.sum("claims_flagged"))
    ) == [(79, flagged_df.count())]
