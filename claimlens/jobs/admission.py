"""Reject claims on expired, cancelled or unknown policies. Checks the policy status only, never its dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from claimlens.operators.joins import skew_join
from claimlens.schema import CANCELLED, EXPIRED

# The message returned to the sender for each rejection code.
ADMISSION_REJECTION_REASONS = {
    "expired_policy": "Cannot file claim on an expired policy.",
    "cancelled_policy": "Cannot file claim on a cancelled policy.",
    "unknown_policy": "Unknown policy.",
}


def with_policy_status(
    incoming_df: DataFrame, policies: DataFrame, spread_by: str, probe: DataFrame
) -> DataFrame:
    """Add a `policy` struct with the `status` of each row's policy. The struct is null for unknown policies."""
    statuses = policies.select("policy_id", struct("status").alias("policy"))
    return skew_join(
        incoming_df, statuses, "policy_id", "left", spread_by=spread_by, probe=probe
    )


def admission_outcome() -> Column:
    """Return the rejection code for a row from `with_policy_status`, or null if it is accepted."""
    return (
        when(col("policy.status") == EXPIRED, "expired_policy")
        .when(col("policy.status") == CANCELLED, "cancelled_policy")
        .when(col("policy").isNull(), "unknown_policy")
    )


def admit_claims(
    incoming_df: DataFrame, policies: DataFrame, id_column: str = "claim_id"
) -> DataFrame:
    """Add `accepted` and `reject_reason` columns. Input rows need a `policy_id` and are identified by `id_column`."""
    reason = coalesce(
        *(
            when(admission_outcome() == code, message)
            for code, message in ADMISSION_REJECTION_REASONS.items()
        )
    )
    return with_policy_status(
        incoming_df, policies, id_column, probe=incoming_df
    ).select(
        *incoming_df.columns,
        reason.isNull().alias("accepted"),
        reason.alias("reject_reason"),
    )
