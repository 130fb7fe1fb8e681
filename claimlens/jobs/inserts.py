"""Ingest the raw feeds of new customers, policies and claims.

Every message gets one `outcome`, which is committed together with the inserted row or the quarantined
message. Messages that already have an outcome are skipped, so replaying a feed is idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from claimlens import schema
from claimlens.functions.dates import timestamp
from claimlens.functions.text import email_key
from claimlens.jobs.admission import (
    ADMISSION_REJECTION_REASONS,
    admission_outcome,
    with_policy_status,
)
from claimlens.jobs.load import get_quarantine_table
from claimlens.jobs.rows import apply_defaults, assign_keys, filter_new_messages
from claimlens.operators.frames import require_empty, union_all
from claimlens.operators.joins import skew_join, add_membership_flag
from claimlens.operators.sieve import prefilter_matching
from claimlens.schema import CLAIMS, CUSTOMERS, POLICIES, Table, unconstrained_fields
from claimlens.sources.feeds import (
    parse_applications,
    parse_outcome,
    parse_signups,
    parse_submissions,
    violations_text,
)
from claimlens.sources.scratch import materialize
from claimlens.sources.warehouse import Warehouse

# Quarantine reason for each rejection other than a column rule violation.
_REJECTION_REASONS = {
    **ADMISSION_REJECTION_REASONS,
    "email_taken": "Another customer has this email.",
    "unknown_customer": "Unknown customer.",
    "unknown_adjuster": "Unknown adjuster.",
    "duplicate_key": "A claim with this id and date exists.",
}


@dataclass(frozen=True)
class InsertFeed:
    """A feed and its target table. Outcomes always populate the `sent` columns, and `stored` ones only on success."""

    feed: Table
    table: Table
    success: str
    stored: tuple[str, ...]
    sent: tuple[str, ...] = ()

    @property
    def outcomes(self) -> Table:
        base_fields = unconstrained_fields(
            **{self.feed.id_column: "bigint"}, outcome="string", run_at="timestamp_ntz"
        )
        return Table(
            f"{self.feed.name}_outcomes",
            self.feed.key,
            base_fields + self.table.pick(*self.sent, *self.stored),
        )


SIGNUPS = InsertFeed(
    schema.CUSTOMER_SIGNUPS,
    CUSTOMERS,
    "inserted",
    ("customer_id", "full_name", "dob", "gender", "email", "created_at"),
)
APPLICATIONS = InsertFeed(
    schema.POLICY_APPLICATIONS, POLICIES, "inserted", tuple(POLICIES.columns)
)
SUBMISSIONS = InsertFeed(
    schema.CLAIM_SUBMISSIONS,
    CLAIMS,
    "accepted",
    stored=("claim_date", "claim_amount", "approved_amount", "claim_type", "status"),
    sent=("claim_id", "policy_id"),
)


def insert_customers(
    warehouse: Warehouse, signups: DataFrame, run_at: datetime, strict: bool = False
) -> DataFrame:
    """Insert valid signups whose email is not already in use, and return all signup outcomes to date.

    If several valid signups share a new email, the one with the lowest `signup_id` is inserted.
    """
    customers = warehouse.read(CUSTOMERS)
    parsed = parse_signups(_get_unprocessed_messages(warehouse, SIGNUPS, signups))
    parsed = materialize(parsed.withColumn("email_key", email_key("email")))
    existing_emails = customers.select(
        email_key("email").alias("email_key"), lit(True).alias("is_stored")
    )
    email_owners = (
        union_all(
            [
                existing_emails,
                parsed.filter(parse_outcome().isNull()).select(
                    "email_key", "signup_id"
                ),
            ]
        )
        .groupBy("email_key")
        .agg(
            bool_or("is_stored").alias("is_stored"),
            F.min("signup_id").alias("first_signup"),
        )
    )
    is_email_taken = col("is_stored") | (col("first_signup") < col("signup_id"))
    validated = skew_join(
        parsed, email_owners, "email_key", "left", spread_by="signup_id"
    ).withColumn(
        "refusal", coalesce(parse_outcome(), when(is_email_taken, "email_taken"))
    )
    return commit_inserts(
        warehouse,
        SIGNUPS,
        with_generated_keys(warehouse, SIGNUPS, validated),
        run_at,
        strict,
    )


def insert_policies(
    warehouse: Warehouse,
    applications: DataFrame,
    run_at: datetime,
    strict: bool = False,
) -> DataFrame:
    """Insert valid applications from existing customers, and return all application outcomes to date."""
    parsed = parse_applications(
        _get_unprocessed_messages(warehouse, APPLICATIONS, applications)
    )
    customers = warehouse.read(CUSTOMERS).select("customer_id")
    validated = add_membership_flag(
        parsed, customers, "has_holder", spread_by="application_id", probe=applications
    ).withColumn(
        "refusal",
        coalesce(parse_outcome(), when(~col("has_holder"), "unknown_customer")),
    )
    return commit_inserts(
        warehouse,
        APPLICATIONS,
        with_generated_keys(warehouse, APPLICATIONS, validated),
        run_at,
        strict,
    )


def take_in_claims(
    warehouse: Warehouse, submissions: DataFrame, run_at: datetime, strict: bool = False
) -> DataFrame:
    """Insert valid submissions on active policies into claims, and return all submission outcomes to date.

    A submission is also rejected if its adjuster is unknown, or if an existing claim or an earlier accepted
    submission has the same claim id and date.
    """
    tables, key = warehouse.tables, list(CLAIMS.key)
    parsed = parse_submissions(
        _get_unprocessed_messages(warehouse, SUBMISSIONS, submissions)
    )
    parsed = with_policy_status(
        parsed, tables.policies, spread_by="submission_id", probe=submissions
    )
    adjuster_ids = tables.adjusters.select("adjuster_id")
    parsed = add_membership_flag(
        parsed, adjuster_ids, "is_staff", spread_by="submission_id", probe=submissions
    )
    unknown_adjuster = when(
        col("adjuster_id").isNotNull() & ~col("is_staff"), "unknown_adjuster"
    )
    prevalidated = materialize(
        parsed.withColumn(
            "refusal", coalesce(parse_outcome(), admission_outcome(), unknown_adjuster)
        )
    )

    accepted_ids = (
        prevalidated.filter(col("refusal").isNull())
        .groupBy(key)
        .agg(F.min("submission_id").alias("submission_id"))
        .join(
            prefilter_matching(tables.claims.select(key), prevalidated, "claim_id"),
            key,
            "left_anti",
        )
        .select("submission_id", lit(True).alias("holds_key"))
    )
    validated = prevalidated.join(
        materialize(accepted_ids), "submission_id", "left"
    ).withColumn(
        "refusal", coalesce("refusal", when(col("holds_key").isNull(), "duplicate_key"))
    )
    return commit_inserts(warehouse, SUBMISSIONS, validated, run_at, strict)


def _get_unprocessed_messages(
    warehouse: Warehouse, spec: InsertFeed, messages: DataFrame
) -> DataFrame:
    return filter_new_messages(
        messages, warehouse.read(spec.outcomes), spec.feed.id_column
    )


def with_generated_keys(
    warehouse: Warehouse, spec: InsertFeed, validated: DataFrame
) -> DataFrame:
    """Assign surrogate keys, numbering rejected messages last so that the inserted keys have no gaps."""
    order_by = [col("refusal").isNotNull(), spec.feed.id_column]
    return assign_keys(
        validated, warehouse.read(spec.table), spec.table.id_column, order_by
    )


def rejection_reason() -> Column:
    static_reasons = (
        when(col("refusal") == code, text) for code, text in _REJECTION_REASONS.items()
    )
    return coalesce(*static_reasons, violations_text())


def commit_inserts(
    warehouse: Warehouse,
    spec: InsertFeed,
    validated: DataFrame,
    run_at: datetime,
    strict: bool,
    reason: Column | None = None,
) -> DataFrame:
    """Insert the messages whose `refusal` is null, quarantine the rest and record their outcomes, in one commit."""
    is_accepted = col("refusal").isNull()
    reason = rejection_reason() if reason is None else reason
    rejected = validated.filter(~is_accepted).select(
        "message.*", col("refusal").alias("outcome"), reason.alias("reason")
    )
    if strict:
        require_empty(
            rejected.select(*spec.feed.key, "reason"),
            f"A row of {spec.feed.name} is refused",
        )
    df = apply_defaults(validated, spec.table, run_at)
    outcomes = df.withColumns(
        {
            "outcome": coalesce("refusal", lit(spec.success)),
            "run_at": timestamp(run_at),
            **{name: when(is_accepted, col(name)) for name in spec.stored},
        }
    )
    with warehouse.transaction() as transaction:
        transaction.append(spec.table, df.filter(is_accepted))
        transaction.append(get_quarantine_table(spec.feed), rejected)
        transaction.append(spec.outcomes, outcomes)
    return warehouse.read(spec.outcomes).drop("run_at")
