"""Test reports against hand-computed results on a small dataset, including their parameters and row order."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from claimlens import open_tables
from claimlens.plans.analytics import periods, rankings, sequences
from claimlens.plans.dashboard import customer_page, kpis, trend_page
from claimlens.plans.dashboard.filters import Selection, cross_filter, selection_totals
from claimlens.plans.dashboard.investigation_page import queue_worklist, risk_gauge
from claimlens.plans.dashboard.queries import FILTER_PRESETS
from claimlens.plans.network import identities
from claimlens.plans.network.propagation import risk_propagation
from claimlens.plans.network.renewals import policy_renewal_chains
from claimlens.plans.views.customers import customer_360
from claimlens.plans.views.executive import executive_dashboard
from claimlens.plans.views.queue import investigation_queue
from tests.books import adjuster, claim, customer, flag, policy, write_dataset
from tests.compare import assert_matches_sql, sorted_values, values

AS_OF = date(2024, 7, 1)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """Customers 1 and 2 share a name, claim 1 has two flags, claim 4 has none, and policy 4 has no claims."""
    suspected_fields = {"status": "Fraud Suspected", "adjuster_id": 1}
    approved_fields = {"status": "Approved", "adjuster_id": 2}
    dataset_dir = write_dataset(
        tmp_path_factory.mktemp("small"),
        customers=[
            customer(1, full_name="Al Vo"),
            customer(2, full_name="Al Vo"),
            customer(3),
            customer(4),
        ],
        adjusters=[adjuster(1), adjuster(2), adjuster(3)],
        policies=[
            policy(1, 1),
            policy(2, 2, policy_type="Health", premium_amount=200),
            policy(3, 3, policy_type="Home", status="Expired"),
            policy(4, 1, premium_amount=50, coverage_amount=0),
        ],
        claims=[
            claim(1, 1, "2024-01-31", claim_amount=1000, **suspected_fields),
            claim(
                2,
                1,
                "2024-01-31",
                claim_amount=500,
                approved_amount=400,
                resolution_date="2024-02-10",
                **approved_fields
            ),
            claim(
                3,
                2,
                "2024-02-29",
                claim_amount=3000,
                claim_type="Medical",
                **suspected_fields
            ),
            claim(4, 3, "2024-05-31", claim_amount=2000, status="Fraud Suspected"),
            claim(
                5,
                1,
                "2024-06-01",
                claim_amount=2500,
                claim_type="Fire",
                resolution_date="2024-06-06",
                **approved_fields
            ),
        ],
        fraud_flags=[
            flag(1, 1, 40),
            flag(2, 1, 45, review_outcome="False Positive"),
            flag(3, 3, 85),
        ],
    )
    return open_tables(spark, dataset_dir)


def test_leaderboard_ranks_ties_equally_and_fans_out_amounts_per_flag(small):
    columns = (
        "risk_rank",
        "customer_id",
        "total_claims",
        "total_claimed_eur",
        "total_risk_score",
        "pct_of_total",
    )
    assert values(rankings.risk_leaderboard(small, ordered=True), *columns) == [
        (1, 1, 3, 5000, 85, 50),
        (1, 2, 1, 3000, 85, 30),
        (3, 3, 1, 2000, None, 20),
    ]
    assert rankings.risk_leaderboard(
        small, fix_fanout=True, ordered=True
    ).first().pct_of_total == Decimal("44.44")


@pytest.mark.parametrize(
    ("fix_fanout", "auto_premiums", "first_customer"),
    [(False, 350, (5000, 450, 2)), (True, 150, (4000, 150, 1))],
)
def test_views_overcount_premiums_unless_fix_fanout_is_set(
    small, fix_fanout, auto_premiums, first_customer
):
    by_type = sorted_values(
        executive_dashboard(small, fix_fanout),
        "policy_type",
        "fraud_rate_pct",
        "total_premiums_eur",
    )
    assert by_type == [("Auto", Decimal("33.33"), auto_premiums), ("Health", 100, 200)]
    columns = (
        "customer_id",
        "lifetime_claimed_eur",
        "lifetime_premiums_eur",
        "fraud_flags_count",
        "customer_risk_tier",
    )
    customers = sorted_values(customer_360(small, fix_fanout), *columns)
    assert (customers[0], customers[3]) == (
        (1, *first_customer, "MEDIUM"),
        (4, None, None, 0, "LOW"),
    )


def test_quartiles_put_policies_without_coverage_last(small):
    quartiles_df = rankings.policy_risk_quartiles(small, ordered=True)
    assert values(
        quartiles_df, "policy_id", "claim_to_coverage_pct", "risk_quartile"
    ) == [
        (1, 40, 1),
        (2, 30, 2),
        (3, 20, 3),
        (4, None, 4),
    ]


def test_adjusters_without_claims_rank_last(small):
    columns = (
        "adjuster_id",
        "cases_handled",
        "avg_resolution_days",
        "approval_rate_pct",
        "payout_rank",
    )
    assert values(rankings.adjuster_performance(small), *columns) == [
        (2, 2, 7.5, 100, 1),
        (1, 2, None, 0, 2),
        (3, 0, None, None, 3),
    ]


def test_claim_velocity_orders_same_day_claims_by_id(small):
    velocity_df = sequences.claim_velocity(small, ordered=True)
    assert values(velocity_df, "claim_id", "days_since_last_claim") == [
        (1, None),
        (2, 0),
        (5, 122),
        (3, None),
        (4, None),
    ]


def test_claim_chains_respect_max_depth(small):
    def get_chain_paths(depth):
        return [
            row.chain_path
            for row in sequences.policy_claim_chains(
                small, depth, ordered=True
            ).collect()
        ]

    assert get_chain_paths(2) == ["1", "1 -> 1", "1 -> 2", "1 -> 5", "4", "2", "2 -> 3"]
    assert "1 -> 2 -> 3 -> 4" in get_chain_paths(4)


def test_moving_average_skips_empty_months_but_rolling_measure_uses_calendar_months(
    small,
):
    trend = values(periods.monthly_trend(small), "month", "rolling_3m_claim_count")
    assert trend == [
        ("2024-01", 2),
        ("2024-02", 1.5),
        ("2024-05", Decimal("1.3")),
        ("2024-06", 1),
    ]
    assert sorted_values(trend_page.rolling_3m_claims(small), "month", "active_days")[
        2
    ] == ("2024-05", 1)
    assert values(trend_page.last_month_fraud(small)) == [("2024-05", 1)]


def test_claims_summary_validates_arguments_and_sorts_types_in_domain_order(small):
    start, end = date(2024, 1, 31), date(2024, 6, 1)
    type_pairs = values(
        periods.claims_summary(small, start, end), "policy_type", "claim_type"
    )
    assert type_pairs == [
        ("Auto", "Fire"),
        ("Auto", "Theft"),
        ("Home", "Theft"),
        ("Health", "Medical"),
    ]
    assert values(periods.claims_summary(small, start, end, "hOME"), "policy_type") == [
        ("Home",)
    ]
    assert all(
        periods.claims_summary(small, *dates).isEmpty()
        for dates in ((end, start), (None, end), (start, None))
    )
    with pytest.raises(
        ValueError, match="Invalid policy_type. Use: Auto, Home, Health, Life, or NULL"
    ):
        periods.claims_summary(small, start, end, "Boat")


def test_queue_and_worklist_sort_unscored_claims_last(small):
    queue = values(
        investigation_queue(small, AS_OF, ordered=True),
        "claim_id",
        "flag_id",
        "assigned_adjuster",
        "days_open",
    )
    assert queue == [
        (3, 3, "Adjuster 1", 123),
        (1, 2, "Adjuster 1", 152),
        (1, 1, "Adjuster 1", 152),
        (4, None, None, 31),
    ]
    assert values(queue_worklist(small, AS_OF), "flag_id", "band") == [
        (3, "RED"),
        (2, None),
        (1, None),
        (None, None),
    ]
    assert values(
        queue_worklist(small, AS_OF, policy_type="Auto", min_score=45), "flag_id"
    ) == [(2,)]
    assert values(risk_gauge(small, target=50)) == [(pytest.approx(170 / 3), True, 1)]


def test_measures_support_arbitrary_groupings_and_filters(small):
    by_status_df = kpis.claim_kpis(small, ["policy_status", "full_name"])
    assert sorted_values(
        by_status_df, "policy_status", "full_name", "total_claims", "fraud_rate_pct"
    ) == [
        ("Active", "Al Vo", 4, 50),
        ("Expired", "Customer 3", 1, 100),
    ]
    no_claims = cross_filter(small, Selection(customers=col("customer_id") == 4))
    assert values(
        kpis.claim_kpis(no_claims), "total_claims", "fraud_rate_pct", "payout_ratio_pct"
    ) == [(0, 0, 0)]
    assert values(customer_page.top_customers(small, n=2), "place", "customer_id") == [
        (1, 1),
        (2, 2),
    ]
    assert customer_page.customer_detail(small).count() == 4


def test_cross_filter_totals_match_single_pass_report(sharded, awkward_dir):
    tables = open_tables(sharded, awkward_dir)
    selections = {
        **FILTER_PRESETS,
        "ends": Selection(customers="state = 'South'", claims="claim_amount > 2000"),
    }
    for name, *totals in values(selection_totals(tables, selections)):
        filtered = cross_filter(tables, selections[name])
        policy_count, total_premiums = filtered.policies.agg(
            count("*"), F.sum("premium_amount")
        ).first()
        claim_count, total_claimed = filtered.claims.agg(
            count("*"), F.sum("claim_amount")
        ).first()
        assert [
            filtered.customers.count(),
            policy_count,
            claim_count,
            total_premiums,
            total_claimed,
        ] == totals


@pytest.mark.parametrize(
    "report", [identities.customer_rings, identities.fraud_proximity]
)
def test_identity_reports_are_independent_of_block_size(spark, awkward_dir, report):
    assert_matches_sql(
        report(open_tables(spark, awkward_dir), edges_per_block=6),
        report.__name__,
        awkward_dir,
    )


@pytest.mark.parametrize(
    ("steps", "scores"), [(1, [1 / 2, 1 / 2]), (2, [1 / 4, 3 / 4]), (3, [3 / 8, 5 / 8])]
)
def test_risk_propagation_scores_after_each_iteration(book, steps, scores):
    tables = book(
        policies=[policy(1)],
        adjusters=[adjuster(1)],
        claims=[claim(1, adjuster_id=1)],
        fraud_flags=[flag(1, 1, review_outcome="Confirmed Fraud")],
    )
    assert sorted_values(risk_propagation(tables, steps), "node_type", "score") == list(
        zip(["adjuster", "customer"], scores)
    )


def test_renewal_chains_support_thousands_of_terms(book):
    dates = [date(2015, 1, 1) + timedelta(days=n) for n in range(3000)]
    terms = [
        policy(5000 - n, start_date=day, end_date=day) for n, day in enumerate(dates)
    ]
    chains_df = policy_renewal_chains(
        book(policies=terms, claims=[claim(1, 5000), claim(2, 4000)])
    )
    assert values(chains_df.filter("policy_id = 2001")) == [
        (2001, 2002, 5000, dates[0], 3000, 2, 200)
    ]
