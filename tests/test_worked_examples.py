"""Tests for report edge cases, using small synthetic datasets and hand-calculated expected values."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from claimlens.catalog import get_all_queries
from claimlens.schema import CONFIRMED_FRAUD, FALSE_POSITIVE, FRAUD_SUSPECTED
from tests.books import adjuster, claim, customer, flag, policy, write_dataset
from tests.compare import sorted_values


@pytest.fixture
def reports_on(spark, tmp_path_factory):
    """Provide a factory that writes a dataset and returns a function mapping report name and columns to sorted rows."""

    def make_report_runner(**rows_by_table):
        folder = write_dataset(tmp_path_factory.mktemp("book"), **rows_by_table)
        return lambda name, *columns: sorted_values(
            get_all_queries()[name](spark, folder), *columns
        )

    return make_report_runner


def day(offset):
    return date(2024, 1, 1) + timedelta(days=offset)


def make_audit_log_entry(
    log_id, claim_id, changed_at, old_status, new_status, amount=None, action="UPDATE"
):
    return {
        "log_id": log_id,
        "table_name": "claims",
        "record_id": claim_id,
        "action": action,
        "changed_at": changed_at,
        "old_value": json.dumps({"status": old_status}),
        "new_value": json.dumps({"status": new_status, "approved_amount": amount}),
    }


def test_audit_reports_reconstruct_and_reconcile_status_history(reports_on):
    run_report = reports_on(
        claims=[
            claim(1, status="C"),
            claim(2, status="Z"),
            claim(3, status=None),
            claim(4, 1, "2025-01-01"),
        ],
        audit_log=[
            make_audit_log_entry(5, 1, "2024-12-31 23:59:59", "A", "B", amount=12.5),
            make_audit_log_entry(1, 1, "2025-01-01", "B", "B", amount="7"),
            make_audit_log_entry(2, 1, "2025-01-01", "X", "C"),
            make_audit_log_entry(3, 2, "2025-01-01", "A", "B"),
            make_audit_log_entry(4, 9, "2024-01-01", "A", "B"),
            make_audit_log_entry(6, 3, "2024-07-01", "A", "B", action="INSERT"),
        ],
    )
    midnight = datetime(2025, 1, 1)
    assert run_report(
        "claim_status_history",
        "claim_id",
        "version",
        "log_id",
        "approved_amount",
        "valid_to",
        "is_current",
    ) == [
        (1, 1, 5, 12.5, midnight, False),
        (1, 2, 1, None, midnight, False),
        (1, 3, 2, None, None, True),
        (2, 1, 3, None, None, True),
        (9, 1, 4, None, None, True),
    ]
    assert run_report("claims_as_of", "claim_id", "status_then", "source") == [
        (1, "B", "earlier_entry"),
        (2, "A", "later_entry"),
        (3, None, "stored"),
    ]
    expected_findings = [
        (2, "broken_chain"),
        (3, "status_mismatch"),
        (4, "unknown_claim"),
    ]
    assert run_report("audit_reconciliation", "log_id", "finding") == expected_findings


def test_status_transitions_median_with_even_number_of_durations(reports_on):
    log = [make_audit_log_entry(n, n, "2024-01-01", "A", "B") for n in range(5)]
    log += [
        make_audit_log_entry(10 + n, n, f"2024-01-01 {hours:02}:00", "B", "C")
        for n, hours in enumerate([1, 2, 5, 12])
    ]
    log += [make_audit_log_entry(20, 4, "2024-01-02", "A", "C")]
    assert reports_on(audit_log=log)("status_transitions") == [
        ("A", "B", 5, approx(5 / 6), None, None),
        ("A", "C", 1, approx(1 / 6), None, None),
        ("B", "C", 4, 1, 5, 3.5),
    ]


def test_lookback_windows_include_start_date_and_exclude_earlier_claims(reports_on):
    amounts_by_age = {
        0: 2000,
        60: "2000.01",
        61: 1,
        365: 3000,
        366: 5000,
        548: 1,
        549: 1,
    }
    claims = [
        claim(age, 1, day(-age), claim_amount=amount)
        for age, amount in amounts_by_age.items()
    ]
    latest_row = reports_on(policies=[policy(1)], claims=claims)(
        "repeat_claim_windows"
    )[0]
    assert latest_row == (0, day(0), 1, 2, 6, Decimal("7001.01"), 2)


def test_amount_spike_requires_at_least_three_times_prior_mean(reports_on):
    rows = [
        (1, 1, 0, 60),
        (2, 1, 1, 140),
        (3, 1, 2, 300),
        (4, 1, 2, "299.99"),
        (5, 2, 0, 0),
        (6, 2, 1, 900),
    ]
    claims = [
        claim(key, policy_id, day(offset), claim_amount=amount)
        for key, policy_id, offset, amount in rows
    ]
    assert reports_on(claims=claims)("amount_spikes") == [
        (3, day(2), 1, 300, 2, 100, 200)
    ]


def test_claim_burst_ends_only_when_gap_exceeds_sixty_days(reports_on):
    claims = [
        claim(1, 1, day(0)),
        claim(2, 2, day(60), status=FRAUD_SUSPECTED),
        claim(3, 1, day(120)),
    ]
    claims += [claim(4, 1, day(181)), claim(5, 1, day(181))]
    run_report = reports_on(policies=[policy(1), policy(2)], claims=claims)
    assert run_report("claim_bursts") == [(1, day(0), day(120), 3, 2, 300, 1)]


def test_coverage_is_exhausted_only_when_payouts_exceed_limit(reports_on):
    claims = [
        claim(n, 1, day(n), approved_amount=paid)
        for n, paid in enumerate([10_000, None, 1, -500, 200])
    ]
    run_report = reports_on(
        policies=[policy(1), policy(2)],
        claims=[*claims, claim(9, 2, approved_amount=10_000)],
    )
    assert run_report("coverage_exhaustion") == [
        (1, 10_000, 2, day(2), 3, 10_001, -300)
    ]


def test_equal_dates_do_not_conflict(reports_on):
    claims = [
        claim(1, 1, "2024-01-01", resolution_date="2024-01-01"),
        claim(2, 1, "2024-12-31"),
        claim(3, 1, "2023-12-31"),
        claim(4, 1, "2024-12-30", incident_date="2025-01-02"),
        claim(5, 9, "2020-01-05", resolution_date="2020-01-01"),
    ]
    assert reports_on(policies=[policy(1)], claims=claims)(
        "claim_date_conflicts", "claim_id", "finding", "days_off"
    ) == [
        (3, "incident_before_start", 1),
        (4, "filed_before_incident", 3),
        (4, "incident_after_end", 2),
        (5, "resolved_before_filing", 4),
    ]


def test_duplicate_payment_is_flagged_only_after_prior_payment(reports_on):
    rows = [(9, 1, 1, 0), (2, 2, 2, 50), (3, 1, 2, 50), (4, 3, 3, 50)]
    claims = [
        claim(key, policy_id, day(offset), incident_date=day(0), approved_amount=paid)
        for key, policy_id, offset, paid in rows
    ]
    run_report = reports_on(
        policies=[policy(1), policy(2), policy(3, 2)], claims=claims
    )
    assert run_report("duplicate_filings") == [
        (2, day(2), 1, 100, 9, day(1), 3, False),
        (3, day(2), 1, 100, 9, day(1), 3, True),
    ]


def test_adjuster_customer_pair_requires_three_decisions(reports_on):
    rows = [
        (1, "Approved"),
        (1, "Approved"),
        (1, "Rejected"),
        (2, "Approved"),
        (2, "Rejected"),
        (2, "Pending"),
    ]
    claims = [
        claim(n, policy_id, status=status, adjuster_id=7, approved_amount=10)
        for n, (policy_id, status) in enumerate(rows)
    ]
    run_report = reports_on(
        adjusters=[adjuster(7)], policies=[policy(1), policy(2, 2)], claims=claims
    )
    assert run_report("adjuster_customer_pairs") == [
        (7, 1, 3, 2, approx(200 / 3), 50, 30)
    ]


def test_hotspot_requires_twenty_claims_but_state_rate_includes_all_cities(reports_on):
    cities = {
        1: (" Bree", 20, 5),
        2: ("Combe", 19, 9),
        3: ("Archet", 40, 10),
        4: ("Staddle", 21, 1),
    }
    run_report = reports_on(
        customers=[
            customer(key, city=name, state="North ")
            for key, (name, _, _) in cities.items()
        ],
        policies=[policy(key, key) for key in cities],
        claims=[
            claim(
                100 * key + n,
                key,
                status=FRAUD_SUSPECTED if n < suspected_count else None,
            )
            for key, (_, claim_count, suspected_count) in cities.items()
            for n in range(claim_count)
        ],
    )
    assert run_report("regional_hotspots") == [
        ("north", "archet", 1, 40, 10, 25, 25),
        ("north", "bree", 2, 20, 5, 25, 25),
        ("north", "staddle", 3, 21, 1, approx(100 / 21), 25),
    ]


def test_backlog_fills_date_gaps_and_clamps_resolution_to_filing_date(reports_on):
    claims = [
        claim(1, 1, day(0), resolution_date=day(2)),
        claim(2, 1, day(0), resolution_date=day(-5)),
        claim(3, 1, day(3)),
    ]
    backlog = [row[1:] for row in reports_on(claims=claims)("open_backlog_daily")]
    assert backlog == [
        (day(0), 2, 1, 1, 100),
        (day(1), 0, 0, 1, 100),
        (day(2), 0, 1, 0, 0),
        (day(3), 1, 0, 1, 100),
    ]


def test_censored_claims_are_at_risk_until_last_observed_day(reports_on):
    dates = [
        ("06-30", "07-01"),
        ("06-29", "07-02"),
        ("06-01", "06-04"),
        ("06-28", None),
        ("07-02", None),
        ("06-09", "06-08"),
    ]
    claims = [
        claim(n, 1, f"2025-{filed}", resolution_date=end and f"2025-{end}")
        for n, (filed, end) in enumerate(dates)
    ]
    survival = reports_on(claims=claims)("resolution_survival")
    assert survival == [
        ("Theft", 1, 4, 1, approx(0.75)),
        ("Theft", 3, 2, 1, approx(0.375)),
    ]


def test_rule_backtest_and_tier_migration(reports_on):
    run_report = reports_on(
        customers=[customer(1), customer(2), customer(3)],
        policies=[policy(1), policy(2, 2)],
        claims=[
            *(
                claim(1, 1, day(29), claim_amount="7000.01"),
                claim(2, 1, day(30), claim_amount=7000),
            ),
            *(claim(3, 2, day(0), claim_amount=8000), claim(4, 2), claim(5, 2)),
        ],
        fraud_flags=[
            *(
                flag(1, 1, 39, review_outcome=FALSE_POSITIVE),
                flag(2, 2, 39, review_outcome=CONFIRMED_FRAUD),
            ),
            *(
                flag(3, 3, 40, review_outcome=FALSE_POSITIVE),
                flag(4, 3, 40, review_outcome=CONFIRMED_FRAUD),
            ),
        ],
    )
    assert run_report("rule_backtest") == [
        (0, 1, 0, 0, approx(200 / 3), 100),
        (35, 0, 0, 2, 50, 50),
        (65, 0, 1, 0, 50, 50),
        (100, 1, 0, 0, 100, 50),
    ]
    assert run_report("tier_migration") == [
        ("LOW", "HIGH", 1),
        ("LOW", "LOW", 1),
        ("MEDIUM", "CRITICAL", 1),
    ]


def test_flag_reports_reflect_review_outcomes(reports_on):
    run_report = reports_on(
        adjusters=[adjuster(7)],
        claims=[
            claim(1, status="Approved", adjuster_id=7),
            *(claim(key, status=FRAUD_SUSPECTED) for key in (2, 3, 4)),
        ],
        fraud_flags=[
            flag(
                1,
                1,
                90,
                review_outcome=CONFIRMED_FRAUD,
                reviewed_by=7,
                flag_reason="Late; LATE ;;big",
            ),
            flag(
                2,
                1,
                60,
                review_outcome=FALSE_POSITIVE,
                reviewed_by=8,
                flag_reason="late",
            ),
            flag(3, 2, 90, review_outcome=FALSE_POSITIVE, reviewed_by=7),
            flag(4, 3, None, reviewed_by=7, flag_reason="odd"),
        ],
    )
    assert run_report("score_threshold_sweep") == [
        (60, 1, 2, approx(100 / 3), 100),
        (90, 1, 1, 50, 100),
    ]
    expected_reasons = [
        ("big", 1, 1, 0, 100, 90),
        ("late", 2, 1, 1, 50, 75),
        ("odd", 1, 0, 0, None, None),
    ]
    assert run_report("flag_reason_outcomes") == expected_reasons
    assert run_report("reviewer_outcomes") == [
        (7, "Adjuster 7", 3, 1, 1, 1, 50, 1),
        (8, None, 1, 0, 1, 0, 0, 0),
    ]
    assert run_report("flag_reconciliation", "claim_id", "finding", "flag_count") == [
        (1, "confirmed_but_approved", 2),
        (1, "conflicting_reviews", 2),
        (2, "cleared_but_suspected", 1),
        (4, "suspected_without_flag", 0),
    ]


def test_earned_premium_is_prorated_daily(reports_on):
    run_report = reports_on(
        policies=[
            policy(
                1, start_date="2024-12-28", end_date="2025-01-06", premium_amount=1000
            ),
            policy(2, end_date=day(-1)),
        ],
        claims=[
            claim(1, status=FRAUD_SUSPECTED),
            claim(2, claim_amount=40),
            claim(3, 1, "2023-05-05"),
        ],
        fraud_flags=[flag(key, 2, review_outcome=CONFIRMED_FRAUD) for key in (1, 2)],
    )
    expected = [
        ("Auto", 2023, 0, 0, 0, None, None),
        ("Auto", 2024, approx(400), 100, 40, approx(25), approx(10)),
    ]
    assert run_report("fraud_share_of_premium") == expected


@pytest.mark.parametrize(
    ("size", "band"), [(4, "RED"), (5, "AMBER"), (10, "AMBER"), (11, "GREEN")]
)
def test_amber_band_bounds_are_inclusive(reports_on, size, band):
    claims = [
        claim(claim_id, status=None if claim_id else FRAUD_SUSPECTED)
        for claim_id in range(size)
    ]
    assert reports_on(claims=claims)("kpi_cards") == [
        (size, 100 * size, approx(100 / size), 100, band)
    ]


def test_dashboard_reports_return_expected_metrics(reports_on):
    run_report = reports_on(
        customers=[
            customer(1, city=" Bree", state="N"),
            customer(2, city="BREE", state="n"),
            customer(3, state="N"),
        ],
        policies=[
            policy(1),
            policy(2, 2, status="Expired"),
            policy(3, 3, policy_type="Life", status="Expired"),
        ],
        claims=[
            claim(1, 1, "2024-01-31", status=FRAUD_SUSPECTED, approved_amount=None),
            claim(2, 1, "2024-02-01", claim_type="Fire", approved_amount=30),
            claim(
                3,
                2,
                "2024-02-29",
                status=FRAUD_SUSPECTED,
                claim_type="fire",
                claim_amount=-20,
            ),
        ],
        fraud_flags=[
            flag(1, 1, 80),
            flag(2, 1, 20, review_outcome=FALSE_POSITIVE),
            flag(3, 3, "79.99"),
        ],
    )
    assert run_report("queue_kpis") == [
        (0, None, "Auto", 2, 2, approx(79.995)),
        (0, FALSE_POSITIVE, "Auto", 1, 1, 20),
        (1, None, None, 2, 2, approx(79.995)),
        (1, FALSE_POSITIVE, None, 1, 1, 20),
        (2, None, "Auto", 3, 2, approx(179.99 / 3)),
        (3, None, None, 3, 2, approx(179.99 / 3)),
    ]
    assert run_report("customer_kpis") == [
        ("all", None, None, 3, 1),
        ("city", "n", None, 1, 0),
        ("city", "n", "bree", 2, 1),
        ("state", "n", None, 3, 1),
    ]
    assert run_report("policy_type_charts") == [
        ("Auto", 2, 30, 1, approx(200 / 3)),
        ("Life", 0, None, 0, 0),
    ]
    assert run_report("payout_vs_fraud") == [("Auto", 2, 30, 1)]
    assert run_report("fraud_rate_by_type") == [("Auto", approx(200 / 3)), ("Life", 0)]
    assert run_report("tier_exposure") == [("HIGH", 2, 280), ("LOW", 1, None)]
    regression_coefficients = (approx(0.01), approx(79.98))
    assert run_report("claims_vs_risk") == [
        (1, "Customer 1", 2, 80, 300, *regression_coefficients, approx(80)),
        (
            2,
            "Customer 2",
            1,
            Decimal("79.99"),
            -20,
            *regression_coefficients,
            approx(79.99),
        ),
    ]
    assert run_report("claimed_vs_approved") == [
        ("2024-01", 1, 100, None),
        ("2024-02", 2, 80, 30),
    ]
    assert run_report("claim_type_mix") == [
        ("2024-01", 1, 0, 0, 0, 0, 0),
        ("2024-02", 0, 0, 0, 0, 1, 0),
    ]
