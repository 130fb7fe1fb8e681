"""Review outcomes of stored fraud flags by score, reason and reviewer, and reconciliation with claim status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    desc,
    explode,
    lit,
    split,
    transform,
    when,
)

from claimlens.functions.measures import (
    confirmed_share,
    is_confirmed,
    is_false_positive,
    is_suspected,
    verdict_counts,
)
from claimlens.functions.numbers import mean, zero_if_null, percent
from claimlens.functions.text import folded
from claimlens.operators.frames import explode_labels
from claimlens.schema import APPROVED
from claimlens.sources.tables import Tables


def score_threshold_sweep(tables: Tables) -> DataFrame:
    """Compute precision and recall over flags with a verdict, using each distinct score as the threshold."""
    counts_by_score = (
        tables.fraud_flags.filter(
            col("risk_score").isNotNull() & (is_confirmed() | is_false_positive())
        )
        .groupBy(col("risk_score").alias("threshold"))
        .agg(*verdict_counts())
    )
    # An unpartitioned window is safe at any flag volume: a decimal(5,2) has fewer than 200,000 distinct values.
    cumulative_window = Window.orderBy(desc("threshold"))
    return counts_by_score.select(
        "threshold",
        *(
            F.sum(name).over(cumulative_window).alias(name)
            for name in ("confirmed", "false_positives")
        ),
    ).withColumns(
        {
            "precision_pct": confirmed_share(),
            "recall_pct": percent(
                "confirmed", F.max("confirmed").over(Window.partitionBy())
            ),
        }
    )


def flag_reason_outcomes(tables: Tables) -> DataFrame:
    """Return verdict counts and mean score per reason in `flag_reason`, after trimming and lower-casing."""
    reasons = array_distinct(
        array_remove(transform(split("flag_reason", ";"), folded), "")
    )
    return (
        tables.fraud_flags.withColumn("reason", explode(reasons))
        .groupBy("reason")
        .agg(
            count("*").alias("flag_count"),
            *verdict_counts(),
            mean("risk_score").alias("avg_risk_score"),
        )
        .select(
            "reason",
            "flag_count",
            "confirmed",
            "false_positives",
            confirmed_share().alias("confirmed_pct"),
            "avg_risk_score",
        )
    )


def reviewer_outcomes(tables: Tables) -> DataFrame:
    """Return verdict counts per reviewing adjuster, including how many flags were on claims assigned to them."""
    assignments = tables.claims.select(
        "claim_id", col("adjuster_id").alias("reviewed_by")
    ).distinct()
    count_columns = ("flag_count", "confirmed", "false_positives")
    reviewer_counts = (
        tables.fraud_flags.filter(col("reviewed_by").isNotNull())
        .groupBy("claim_id", "reviewed_by")
        .agg(count("*").alias("flag_count"), *verdict_counts())
        .join(
            assignments.withColumn("own_claim", lit(True)),
            ["claim_id", "reviewed_by"],
            "left",
        )
        .groupBy("reviewed_by")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            zero_if_null(F.sum(when(col("own_claim"), col("flag_count")))).alias(
                "self_reviewed"
            ),
        )
    )
    reviewer_names = tables.adjusters.select(
        col("adjuster_id").alias("reviewed_by"), col("full_name").alias("reviewer_name")
    )
    return reviewer_counts.join(reviewer_names, "reviewed_by", "left").select(
        *reviewer_names.columns,
        *count_columns,
        (col("flag_count") - col("confirmed") - col("false_positives")).alias(
            "undecided"
        ),
        confirmed_share().alias("confirmed_pct"),
        "self_reviewed",
    )


def flag_reconciliation(tables: Tables) -> DataFrame:
    """Find claims whose status and flags are inconsistent, with one row per finding."""
    flag_counts = tables.fraud_flags.groupBy("claim_id").agg(
        count("*").alias("flag_count"), *verdict_counts()
    )
    flag_count = col("flag_count")
    confirmed = col("confirmed")
    false_positives = col("false_positives")
    checks = {
        "suspected_without_flag": is_suspected() & flag_count.isNull(),
        "cleared_but_suspected": is_suspected() & (false_positives == flag_count),
        "confirmed_but_approved": (col("status") == APPROVED) & (confirmed > 0),
        "conflicting_reviews": (confirmed > 0) & (false_positives > 0),
    }
    return explode_labels(
        tables.claims.join(flag_counts, "claim_id", "left"), "finding", checks
    ).select(
        "claim_id",
        "claim_date",
        "finding",
        zero_if_null(flag_count).alias("flag_count"),
        "claim_amount",
        "approved_amount",
    )
