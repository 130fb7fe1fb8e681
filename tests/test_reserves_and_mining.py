"""Test loss reserves and rule mining against hand-computed values."""

from datetime import date

from claimlens.plans.analytics.reserves import loss_reserves
from claimlens.plans.fraud.mining import mine_rules, count_rule_matches
from tests.books import claim, flag, policy
from tests.compare import sorted_values, values

HOLDOUT = date(2024, 7, 1)


def verdict(claim_id, is_fraud):
    return flag(
        claim_id,
        claim_id,
        review_outcome="Confirmed Fraud" if is_fraud else "False Positive",
    )


def test_loss_reserves_project_recent_origin_periods_with_historical_development_factors(
    book,
):
    payments = [
        ("2024-10-01", "2024-12-31", 100),
        ("2024-12-31", "2025-01-01", 50),
        ("2024-11-05", "2025-06-30", 75),
        ("2025-03-01", "2025-04-01", 50),
        ("2025-05-01", "2025-05-01", 40),
        # Excluded: paid on the cutoff date, paid before the incident, and zero amount.
        *(
            ("2025-05-01", "2025-07-01", 9),
            ("2025-05-01", "2025-04-30", 9),
            ("2020-01-01", "2020-01-02", 0),
        ),
    ]
    claims = [
        claim(
            n,
            incident_date=incident_date,
            resolution_date=paid_date,
            approved_amount=amount,
            status="Approved",
        )
        for n, (incident_date, paid_date, amount) in enumerate(payments)
    ]
    reserves_df = loss_reserves(
        book(policies=[policy(1)], claims=claims), date(2025, 7, 1)
    ).drop("policy_type")
    q4_2024 = date(2024, 10, 1)
    q1_2025 = date(2025, 1, 1)
    q2_2025 = date(2025, 4, 1)
    assert sorted_values(reserves_df) == [
        (q4_2024, 0, True, 100, 1, 100, None),
        (q4_2024, 1, True, 150, 2, 150, None),
        (q4_2024, 2, True, 225, 1.5, 225, None),
        (q1_2025, 0, True, 0, 1, 0, None),
        (q1_2025, 1, True, 50, 2, 50, None),
        (q1_2025, 2, False, None, 1.5, 75, 25),
        (q2_2025, 0, True, 40, 1, 40, None),
        (q2_2025, 1, False, None, 2, 80, 40),
        (q2_2025, 2, False, None, 1.5, 120, 80),
    ]


def test_mines_only_rules_that_outperform_all_subrules(book):
    # The confirmed fraud rate is 1/2 for fire claims, 1/2 for large amounts, 1 for both combined, and 1/3 overall.
    cases = [
        ("Fire", 2500, True),
        ("Fire", 2000, False),
        ("Theft", 2500, False),
    ] * 2 + [("Fire", 2500, False)]
    claims = [
        claim(
            n,
            n,
            "2024-07-01" if n == 6 else "2024-06-30",
            claim_type=claim_type,
            claim_amount=amount,
        )
        for n, (claim_type, amount, _) in enumerate(cases)
    ]
    flags = [verdict(n, is_fraud) for n, (*_, is_fraud) in enumerate(cases)]
    tables = book(
        policies=[policy(n) for n in range(7)], claims=claims, fraud_flags=flags
    )
    assert sorted_values(mine_rules(tables, HOLDOUT)) == [
        ("claim_type=Fire", 4, 2, 50, 1, 0),
        ("claim_type=Fire; large_amount", 2, 2, 100, 1, 0),
        ("large_amount", 4, 2, 50, 1, 0),
    ]
    assert mine_rules(tables, HOLDOUT, min_support_pct=34).count() == 2


def test_repeat_conditions_count_unreviewed_claims_from_earlier_dates_only(book):
    claim_dates = ["2024-02-01", "2024-02-01", "2024-04-01", "2024-06-01"]
    claims = [
        claim(n, 1, day, claim_type="Fire" if n == 2 else "Theft")
        for n, day in enumerate(claim_dates)
    ]
    tables = book(
        policies=[policy(1)],
        claims=claims,
        fraud_flags=[verdict(n, n == 2) for n in (1, 2, 3)],
    )
    rows = values(
        count_rule_matches(tables, HOLDOUT).filter("size(conditions) = 1"),
        "conditions",
        "matched",
        "confirmed",
    )
    counts = {
        condition: (matched, confirmed) for (condition,), matched, confirmed in rows
    }
    assert (counts["quick_repeat"], counts["repeat_type"], counts["many_claims"]) == (
        (1, 1),
        (1, 0),
        (3, 1),
    )
