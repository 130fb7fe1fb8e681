"""Check that approximate queries stay within their documented error bounds of the exact results."""

import bisect
import math
from collections import Counter

from claimlens import open_tables
from claimlens.plans.estimates import queries
from claimlens.plans.estimates.samples import review_sample
from tests.compare import sorted_values, run_sql_to_rows, values


def test_quartiles_are_within_rank_error(dataset):
    exact = dict(
        run_sql_to_rows(
            """SELECT policy_id, (coalesce(sum(claim_amount), 0) * 100)::BIGINT / (coverage_amount * 100)::BIGINT
               FROM policies LEFT JOIN claims USING (policy_id)
               WHERE coverage_amount <> 0 GROUP BY policy_id, coverage_amount""",
            dataset[1],
        )
    )
    result = queries.approx_risk_quartiles(*dataset).collect()
    assert {row.policy_id: row.ratio for row in result} == exact

    n = len(exact)
    sort_keys = sorted(-ratio for ratio in exact.values())
    assignments = sorted({(-row.ratio, row.risk_quartile) for row in result})
    assert len(assignments) == len(set(sort_keys))
    assert [quartile for _, quartile in assignments] == sorted(
        quartile for _, quartile in assignments
    )
    for key, quartile in assignments:
        min_rank = bisect.bisect_left(sort_keys, key) + 1 - (0.002 * n + 2)
        max_rank = bisect.bisect_right(sort_keys, key) + (0.002 * n + 2)
        assert (
            math.ceil(4 * math.ceil(min_rank) / n)
            <= quartile
            <= math.ceil(4 * math.floor(max_rank) / n)
        )


def test_distinct_counts_are_within_five_percent(dataset):
    exact = run_sql_to_rows(
        """SELECT policy_type, period, count(*), count(DISTINCT customer_id), count(DISTINCT policy_id)
           FROM (SELECT *, unnest([strftime(claim_date, '%Y-%m'), strftime(claim_date, '%Y'), 'all']) AS period
                 FROM claims)
           JOIN policies USING (policy_id) GROUP BY ALL ORDER BY ALL""",
        dataset[1],
    )
    estimated = sorted_values(queries.approx_distinct_claimants(*dataset))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert all(
            abs(a - b) <= max(2, 0.05 * b)
            for a, b in zip(estimated_row[3:], exact_row[3:])
        )


def test_percentiles_are_within_rank_error(dataset):
    exact = run_sql_to_rows(
        """SELECT claim_type, year(claim_date), measure, list(value ORDER BY value)
           FROM (SELECT *, unnest(['claim_amount', 'resolution_days']) AS measure,
                        unnest([claim_amount::DOUBLE, resolution_date - claim_date]) AS value FROM claims)
           WHERE value IS NOT NULL GROUP BY ALL ORDER BY ALL""",
        dataset[1],
    )
    estimated = sorted_values(queries.approx_claim_percentiles(*dataset))
    assert [row[:4] for row in estimated] == [(*row[:3], len(row[3])) for row in exact]
    for (*_, n, p50, p90, p99), (*_, ordered_values) in zip(estimated, exact):
        assert ordered_values[0] <= p50 <= p90 <= p99 <= ordered_values[-1]
        for quantile, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert (
                bisect.bisect_left(ordered_values, estimate)
                <= (quantile + 0.002) * n + 1
            )
            assert (
                bisect.bisect_right(ordered_values, estimate)
                >= (quantile - 0.002) * n - 1
            )


def test_heavy_hitters_include_all_frequent_values_and_exclude_rare_values(dataset):
    count_rows = run_sql_to_rows(
        """SELECT dimension, value, count(*)
           FROM (UNPIVOT (SELECT COLUMNS('policy_id|adjuster_id|incident_date')::VARCHAR FROM claims)
                 ON COLUMNS(*) INTO NAME dimension VALUE value)
           GROUP BY ALL""",
        dataset[1],
    )
    exact = {row[:2]: row[2] for row in count_rows}
    n = sum(
        count for (dimension, _), count in exact.items() if dimension == "policy_id"
    )
    estimated = {
        row[:2]: row[2] for row in values(queries.claim_heavy_hitters(*dataset))
    }
    assert {key for key, count in exact.items() if count >= 0.002 * n} <= set(estimated)
    assert all(
        exact[key] >= 0.001 * n and abs(count - exact[key]) <= 0.001 * n
        for key, count in estimated.items()
    )


def test_sample_has_exact_size_per_stratum(dataset):
    eligible = run_sql_to_rows(
        """SELECT claim_id, claim_date, policy_type, claim_type, claim_amount
           FROM claims JOIN policies USING (policy_id) ANTI JOIN fraud_flags USING (claim_id)
           WHERE claims.status = 'Approved'""",
        dataset[1],
    )
    stratum_sizes = Counter(row[2:4] for row in eligible)
    sample_sizes = {
        stratum: math.ceil(size / 50) for stratum, size in stratum_sizes.items()
    }
    sample = values(queries.review_sample(*dataset))
    assert Counter(row[2:4] for row in set(sample)) == sample_sizes
    assert {row[:5] for row in sample} <= set(eligible)
    assert all(
        row[5:] == (stratum_sizes[row[2:4]], sample_sizes[row[2:4]], row[5] / row[6])
        for row in sample
    )


def test_sample_depends_on_seed_but_not_row_order(spark, data_dir):
    tables = open_tables(spark, data_dir / "sf0.01")
    sample = sorted_values(review_sample(tables))
    assert (
        sorted_values(
            review_sample(tables.replace(claims=tables.claims.repartition(5)))
        )
        == sample
    )
    assert (
        len(set(values(review_sample(tables, seed=1))) & set(sample)) < len(sample) / 5
    )
