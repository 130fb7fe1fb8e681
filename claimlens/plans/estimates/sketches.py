"""Approximate reports that shuffle fixed-size sketches instead of shuffling or sorting rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    date_from_unix_date,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    unix_date,
    when,
)

from claimlens.functions.bands import quartile_label
from claimlens.functions.dates import month_label, month_start, year_of
from claimlens.functions.numbers import cents_ratio
from claimlens.operators.frequent import frequent_items
from claimlens.plans.links import claims_with_policy, policies_with_totals
from claimlens.sources.scratch import materialize
from claimlens.sources.tables import Tables

# Maximum rank error of an approximate percentile, as a fraction of the row count.
RANK_ERROR = 0.0005

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14


def approx_risk_quartiles(tables: Tables, rank_error: float = RANK_ERROR) -> DataFrame:
    """Assign claim-to-coverage quartiles from three approximate cut points, without sorting the policies.

    Equal ratios share a quartile. A ratio equal to a cut point goes to the lower-risk quartile, so policies without
    claims aren't labelled high-risk when they make up most of the portfolio. Policies without coverage are excluded.
    """
    ratios = materialize(
        policies_with_totals(tables)
        .filter(col("coverage_amount") != 0)
        .select(
            "policy_id",
            cents_ratio("total_claimed_eur", "coverage_amount").alias("ratio"),
        )
    )
    cut_points = ratios.approxQuantile("ratio", [0.25, 0.5, 0.75], rank_error)
    quartile = sum(
        ((col("ratio") <= point).cast("bigint") for point in cut_points),
        lit(1).cast("bigint"),
    )
    return ratios.withColumn("risk_quartile", quartile).withColumn(
        "risk_label", quartile_label("risk_quartile")
    )


def approx_distinct_claimants(tables: Tables) -> DataFrame:
    """Return claim counts and approximate distinct customer and policy counts per policy type and period.

    HyperLogLog sketches are built once per month, then merged for the yearly and `all` periods.
    """
    sketch_columns = {"approx_customers": "customer_id", "approx_policies": "policy_id"}
    monthly_sketches = (
        claims_with_policy(tables, "policy_type", "customer_id")
        .groupBy("policy_type", month_start("claim_date").alias("month"))
        .agg(
            count("*").alias("total_claims"),
            *(
                hll_sketch_agg(column, _REGISTER_BITS).alias(name)
                for name, column in sketch_columns.items()
            ),
        )
    )
    periods = array(month_label("month"), date_format("month", "yyyy"), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("policy_type", "period")
        .agg(
            F.sum("total_claims").alias("total_claims"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_columns
            ),
        )
    )


def approx_claim_percentiles(
    tables: Tables, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Estimate the p50, p90 and p99 of claim amount and resolution days per claim type and year."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    group_keys = ["claim_type", "claim_year"]
    unpivoted = tables.claims.select(
        "claim_type",
        year_of("claim_date").alias("claim_year"),
        col("claim_amount").cast("double"),
        datediff("resolution_date", "claim_date")
        .cast("double")
        .alias("resolution_days"),
    ).unpivot(group_keys, None, "measure", "value")
    estimates = percentile_approx(
        "value", list(quantiles.values()), int(1 / rank_error)
    )
    return (
        unpivoted.filter(col("value").isNotNull())
        .groupBy(*group_keys, "measure")
        .agg(
            count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def claim_heavy_hitters(tables: Tables, min_share: float = 0.002) -> DataFrame:
    """Find the policies, adjusters and incident dates that account for at least `min_share` of all claims.

    Values with a share as low as `min_share / 2` may also appear. The count error is below `min_share / 2` of
    all claims.
    """
    unpivoted = tables.claims.select(
        "policy_id",
        "adjuster_id",
        unix_date("incident_date").cast("bigint").alias("incident_date"),
    ).unpivot([], None, "dimension", "value")
    as_date = date_from_unix_date(col("value").try_cast("int")).cast("string")
    return frequent_items(unpivoted, "value", 0.75 * min_share, by="dimension").select(
        "dimension",
        when(col("dimension") == "incident_date", as_date)
        .otherwise(col("value").cast("string"))
        .alias("value"),
        col("approx_rows").alias("approx_claims"),
    )
