"""Investigation page datasets: the worklist, the risk gauge and the high-risk card."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from claimlens.functions.bands import TARGET_RISK_SCORE, worklist_band
from claimlens.operators.frames import explode_labels
from claimlens.plans.dashboard.filters import Slicers
from claimlens.plans.dashboard.kpis import customer_kpis, queue_kpis
from claimlens.plans.views.queue import investigation_queue
from claimlens.sources.tables import Tables

_DISPLAY_COLUMNS = (
    "claim_id",
    "claim_date",
    "flag_id",
    "customer_name",
    "policy_type",
    "claim_amount",
    "risk_score",
    "flag_reason",
    "days_open",
    "assigned_adjuster",
)


def queue_worklists(
    tables: Tables, as_of: date, selections: dict[str, Slicers]
) -> DataFrame:
    """Build a colour-banded worklist for each named slicer selection, sorted by risk score descending."""
    predicates = {name: slicers.condition() for name, slicers in selections.items()}
    return (
        explode_labels(investigation_queue(tables, as_of), "selection", predicates)
        .select(
            "selection", *_DISPLAY_COLUMNS, worklist_band("risk_score").alias("band")
        )
        .orderBy("selection", desc("risk_score"), "claim_id", "claim_date", "flag_id")
    )


def queue_worklist(
    tables: Tables,
    as_of: date,
    review_outcome: str | None = None,
    policy_type: str | None = None,
    min_score: float | None = None,
) -> DataFrame:
    """Build the worklist for a single slicer selection, sorted by risk score descending with nulls last."""
    slicers = Slicers(review_outcome, policy_type, min_score)
    return queue_worklists(tables, as_of, {"chosen": slicers}).drop("selection")


def risk_gauge(tables: Tables, target: float = TARGET_RISK_SCORE) -> DataFrame:
    """Return one row with the queue's mean score, whether it exceeds `target`, and the high-risk customer count."""
    return queue_kpis(tables).select(
        "avg_risk_score",
        (col("avg_risk_score") > target).alias("above_target"),
        customer_kpis(tables)
        .select("high_risk_customers")
        .scalar()
        .alias("high_risk_customers"),
    )
