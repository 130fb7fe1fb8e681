"""Tests that the models outperform baselines on holdout data, avoid data leakage and handle degenerate input."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from claimlens import open_tables
from claimlens.defaults import FORECAST_ORIGIN, HOLDOUT_START
from claimlens.models import queries
from claimlens.models.anomalies import claim_anomaly_scores
from claimlens.models.forecast import monthly_claim_forecast
from claimlens.models.fraud import fraud_classifier
from claimlens.models.payouts import payout_model
from claimlens.models.segments import customer_segments
from claimlens.plain_sql import load_sql
from tests.books import claim, customer, flag, policy
from tests.compare import (
    assert_same_rows,
    sorted_values,
    run_sql_to_arrow,
    run_sql_to_rows,
    values,
)

KEY_COLUMNS = ["claim_id", "claim_date"]
LABELLED_SCORES_SQL = f"FROM ({load_sql('rule_scores')}) LEFT JOIN ({load_sql('verdicts')}) USING (claim_id)"


@pytest.fixture
def awkward(spark, awkward_dir):
    return open_tables(spark, awkward_dir)


def to_pandas(df):
    return df.toArrow().to_pandas()


def area_under_roc(scores, labels):
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (
        (
            scores.astype(float).rank()[labels == 1].sum()
            - positives * (positives + 1) / 2
        )
        / positives
        / negatives
    )


def test_classifier_outperforms_rules_on_holdout_auc(dataset):
    expected = run_sql_to_arrow(LABELLED_SCORES_SQL, dataset[1]).to_pandas()
    joined = to_pandas(queries.fraud_classifier(*dataset)).merge(
        expected, on=[*KEY_COLUMNS, "label"], validate="1:1"
    )
    assert len(joined) == len(expected) and joined.fraud_probability.between(0, 1).all()
    assert (joined.held_out == (joined.claim_date >= HOLDOUT_START)).all()
    holdout = joined[joined.held_out & joined.label.notna()]
    if len(holdout) >= 2000:
        rules_auc = area_under_roc(holdout.risk_score, holdout.label)
        assert (
            area_under_roc(holdout.fraud_probability, holdout.label) >= rules_auc + 0.05
        )


def test_classifier_ignores_outcome_columns_and_holdout_labels(awkward):
    train_df = awkward.claims.where(col("claim_date") < HOLDOUT_START)
    masked = awkward.replace(
        claims=awkward.claims.drop("status", "approved_amount", "resolution_date"),
        fraud_flags=awkward.fraud_flags.select("claim_id", "review_outcome").join(
            train_df, "claim_id", "left_semi"
        ),
    )
    assert_same_rows(
        *(
            fraud_classifier(tables, HOLDOUT_START).drop("label")
            for tables in (masked, awkward)
        )
    )


def test_classifier_predicts_base_rate_for_single_class_labels(book):
    tables = book(
        policies=[policy(1)],
        claims=[claim(1)],
        fraud_flags=[flag(1, 1, review_outcome="Confirmed Fraud")],
    )
    assert values(fraud_classifier(tables, HOLDOUT_START), "fraud_probability") == [
        (pytest.approx(2 / 3),)
    ]


def test_rule_weights_minimise_claim_level_loss(dataset):
    claims = (
        run_sql_to_arrow(f"{LABELLED_SCORES_SQL} WHERE label IS NOT NULL", dataset[1])
        .to_pandas()
        .assign(intercept=True)
    )
    fit = to_pandas(queries.rule_weight_fit(*dataset))
    design_matrix = claims[fit.term].to_numpy(float)
    weights = np.log(fit.odds_ratio.to_numpy())
    gradient = (
        design_matrix.T
        @ (1 / (1 + np.exp(-design_matrix @ weights)) - claims.label.to_numpy())
        + weights
    )
    assert len(fit) == 4 and np.abs(gradient).max() < 1e-7
    assert fit.labelled_claims.tolist() == design_matrix.sum(axis=0).tolist()


def test_payout_model_outperforms_global_ratio_baseline(dataset):
    result = to_pandas(queries.payout_model(*dataset)).astype(
        {"claim_amount": float, "approved_amount": float}
    )
    assert [(len(result),)] == run_sql_to_rows(
        "SELECT count(*) FROM claims JOIN policies USING (policy_id)", dataset[1]
    )
    assert result.predicted_eur.between(0, 1e10).all()
    train, test = (result[result.data_split == split] for split in ("train", "test"))
    if len(test) >= 1000:
        baseline = (
            test.claim_amount * train.approved_amount.sum() / train.claim_amount.sum()
        )
        errors = [
            (prediction - test.approved_amount).abs().mean()
            for prediction in (test.predicted_eur, baseline)
        ]
        assert errors[0] <= 0.8 * errors[1]


def test_payout_model_fits_on_train_split_only(awkward):
    is_train = (col("status") == "Approved") & (col("claim_date") < HOLDOUT_START)
    masked = awkward.replace(
        claims=awkward.claims.withColumn(
            "approved_amount", when(is_train, col("approved_amount"))
        )
    )
    assert_same_rows(
        *(
            payout_model(tables, HOLDOUT_START).select(*KEY_COLUMNS, "predicted_eur")
            for tables in (masked, awkward)
        )
    )


def test_segments_are_compact_and_converged(dataset):
    result = queries.customer_segments(*dataset)
    input_columns = result.columns[:-1]
    totals_sql = load_sql("customer_loss_ratio")
    policyholders_sql = f"SELECT {', '.join(input_columns)} FROM ({totals_sql}) WHERE total_policies > 0 ORDER BY customer_id"
    assert sorted_values(result, *input_columns) == run_sql_to_rows(
        policyholders_sql, dataset[1]
    )
    if len(result := to_pandas(result)) >= 100:
        features = np.log1p(result[input_columns[1:]].astype(float).clip(lower=0))
        features = (features - features.mean()) / features.std(ddof=0)
        centroids = features.groupby(result.segment).mean()
        distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )
        assigned_distances = distances[np.arange(len(result)), result.segment - 1]
        assert centroids.index.tolist() == [1, 2, 3, 4]
        assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
        assert assigned_distances.sum() <= 0.4 * (features**2).to_numpy().sum()


def test_identical_customers_share_a_segment(book):
    tables = book(
        customers=[customer(n) for n in range(3)],
        policies=[policy(n, n) for n in range(3)],
    )
    assert values(customer_segments(tables), "segment") == [(1,)] * 3


def test_forecast_outperforms_seasonal_naive_baseline(dataset):
    expected = run_sql_to_rows(
        """WITH known AS (FROM claims JOIN policies USING (policy_id))
           SELECT policy_type, claim_type, '2025-0' || n,
                  count(*) FILTER (strftime(claim_date, '%Y-%m') = '2025-0' || n),
                  count(*) FILTER (strftime(claim_date, '%Y-%m') = '2024-0' || n)
           FROM (SELECT *, unnest(range(1, 7)) AS n FROM known)
           GROUP BY ALL HAVING min(claim_date) < DATE '2025-01-01' ORDER BY ALL""",
        dataset[1],
    )
    result = sorted_values(queries.monthly_claim_forecast(*dataset))
    assert [row[:5] for row in result] == expected and all(
        0 <= row[5] < 1e9 for row in result
    )
    if sum(row[3] for row in result) >= 10_000:
        assert sum(abs(row[5] - row[3]) for row in result) <= 0.9 * sum(
            abs(row[4] - row[3]) for row in result
        )


def test_forecast_has_no_lookahead_leakage(awkward):
    history = awkward.replace(
        claims=awkward.claims.where(col("claim_date") < FORECAST_ORIGIN)
    )
    assert_same_rows(
        *(
            monthly_claim_forecast(tables, FORECAST_ORIGIN).drop("actual_claims")
            for tables in (history, awkward)
        )
    )


def test_every_claim_has_unique_anomaly_rank(dataset):
    result = to_pandas(queries.claim_anomaly_scores(*dataset)).sort_values(
        "anomaly_rank"
    )
    ((claim_count,),) = run_sql_to_rows("SELECT count(*) FROM claims", dataset[1])
    assert result.anomaly_rank.tolist() == list(range(1, claim_count + 1))
    assert (
        result.anomaly_score.is_monotonic_decreasing
        and result.anomaly_score.between(0, 200).all()
    )
    assert np.allclose(
        result.anomaly_score,
        result.amount_score + result.timing_score + result.history_score,
    )
    labelled = result.merge(
        run_sql_to_arrow(load_sql("verdicts"), dataset[1]).to_pandas().dropna(),
        on="claim_id",
    )
    if len(labelled) >= 2000:
        assert area_under_roc(labelled.anomaly_score, labelled.label) > 0.65


def test_anomaly_scores_match_brute_force_reference(spark, awkward_dir):
    claims = run_sql_to_arrow(
        """SELECT claim_id, claim_date, concat(policy_type, '/', claim_type) AS peers,
                  claim_amount::DOUBLE AS amount, claim_amount * 100 / nullif(coverage_amount, 0) AS share,
                  claim_date - incident_date AS delay,
                  if(start_date IS NULL, NULL, count(*) OVER (PARTITION BY policy_id) * 365
                      / greatest(end_date - start_date + 1, 365)) AS frequency,
                  incident_date - start_date AS into_term, claim_date - customers.created_at::DATE AS tenure
           FROM claims LEFT JOIN policies USING (policy_id) LEFT JOIN customers USING (customer_id) ORDER BY 1, 2""",
        awkward_dir,
    ).to_pandas()
    bins = np.floor(
        8 * np.log1p(claims.iloc[:, 3:].astype(float).clip(lower=0))
    ).to_numpy() * [1, 1, 1, 1, -1, -1]
    expected = []
    for claim_bins, peer_group in zip(bins, claims.peers):
        not_null = ~np.isnan(claim_bins)
        peer_bins = bins[claims.peers == peer_group][:, not_null]
        expected.append(
            -np.log(
                (peer_bins >= claim_bins[not_null]).sum(axis=0)
                / (~np.isnan(peer_bins)).sum(axis=0)
            ).sum()
        )
    scores = sorted_values(
        queries.claim_anomaly_scores(spark, awkward_dir), *KEY_COLUMNS, "anomaly_score"
    )
    assert [row[2] for row in scores] == pytest.approx(expected)


def test_anomaly_scores_are_relative_to_peer_group(book):
    normal_claims = [claim(n, n, claim_amount=100 + n) for n in range(40)]
    large_fire_claims = [
        claim(n, n, claim_amount=9000 + n, claim_type="Fire") for n in range(40, 80)
    ]
    outliers = [
        claim(80, 80, claim_amount=9000),
        claim(81, 81, incident_date=date(2024, 1, 2)),
    ]
    tables = book(
        policies=[policy(n) for n in range(82)],
        claims=normal_claims + large_fire_claims + outliers,
    )
    top_anomalies = sorted_values(
        claim_anomaly_scores(tables).where("anomaly_rank <= 2"),
        "claim_id",
        "amount_score",
        "timing_score",
    )
    two_signal_outlier_score = pytest.approx(2 * np.log(42))
    assert top_anomalies == [
        (80, two_signal_outlier_score, 0),
        (81, 0, two_signal_outlier_score),
    ]
