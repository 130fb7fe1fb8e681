"""Schemas for the six stored tables and ten input feeds: types, constraints, defaults and foreign keys."""

from __future__ import annotations

from dataclasses import dataclass

# Allowed values for categorical columns, in report sort order.
GENDERS = ("M", "F", "Other")
POLICY_TYPES = ("Auto", "Home", "Health", "Life")
POLICY_STATUSES = ("Active", "Expired", "Cancelled")
GENERAL = "General"
SPECIALIZATIONS = (*POLICY_TYPES, GENERAL)
CLAIM_TYPES = ("Theft", "Accident", "Medical", "Natural Disaster", "Fire", "Other")
CLAIM_STATUSES = ("Pending", "Under Review", "Approved", "Rejected", "Fraud Suspected")
REVIEW_OUTCOMES = ("Confirmed Fraud", "False Positive", "Under Review")
AUDIT_ACTIONS = ("INSERT", "UPDATE", "DELETE")

ACTIVE, EXPIRED, CANCELLED = POLICY_STATUSES
PENDING, UNDER_REVIEW, APPROVED, REJECTED, FRAUD_SUSPECTED = CLAIM_STATUSES
CONFIRMED_FRAUD, FALSE_POSITIVE = REVIEW_OUTCOMES[:2]
DECIDED_STATUSES = (APPROVED, REJECTED, FRAUD_SUSPECTED)


@dataclass(frozen=True)
class Field:
    """A column definition: Spark SQL type, constraints and default value."""

    name: str
    type: str
    required: bool = False
    max_chars: int | None = None
    max_bytes: int | None = None
    domain: tuple[str, ...] = ()
    default: str | int | bool | None = None
    defaults_to_now: bool = False


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column and the SQL expression that computes its integer value."""

    column: str
    expression: str


@dataclass(frozen=True)
class Table:
    """A table definition. Job output tables may leave `fields` empty.

    Setting `clustered_by` range-partitions writes on that column, so selective lookups read few files and pages.
    """

    name: str
    key: tuple[str, ...] = ()
    fields: tuple[Field, ...] = ()
    partitioning: Partitioning | None = None
    sorted_by: tuple[str, ...] = ()
    clustered_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def id_column(self) -> str:
        """The column that identifies a row in reports."""
        return self.key[0]

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields in the order given."""
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)


def unconstrained_fields(**column_types: str) -> tuple[Field, ...]:
    """Build fields without constraints from `name=type` pairs."""
    return tuple(Field(name, sql_type) for name, sql_type in column_types.items())


BY_CLAIM_YEAR = Partitioning("claim_year", "year(claim_date)")

CUSTOMERS = Table(
    "customers",
    key=("customer_id",),
    fields=(
        Field("customer_id", "bigint", required=True),
        Field("full_name", "string", required=True, max_chars=100),
        Field("dob", "date", required=True),
        Field("gender", "string", domain=GENDERS),
        Field("city", "string", max_chars=80),
        Field("state", "string", max_chars=50),
        Field("email", "string", max_chars=120),
        Field("phone", "string", max_chars=20),
        Field("created_at", "timestamp_ntz", defaults_to_now=True),
    ),
)

POLICIES = Table(
    "policies",
    key=("policy_id",),
    fields=(
        Field("policy_id", "bigint", required=True),
        Field("customer_id", "bigint", required=True),
        Field("policy_type", "string", required=True, domain=POLICY_TYPES),
        Field("start_date", "date", required=True),
        Field("end_date", "date", required=True),
        Field("premium_amount", "decimal(10,2)", required=True),
        Field("coverage_amount", "decimal(12,2)", required=True),
        Field("status", "string", domain=POLICY_STATUSES, default=ACTIVE),
        Field("created_at", "timestamp_ntz", defaults_to_now=True),
    ),
)

ADJUSTERS = Table(
    "adjusters",
    key=("adjuster_id",),
    fields=(
        Field("adjuster_id", "bigint", required=True),
        Field("full_name", "string", required=True, max_chars=100),
        Field("region", "string", max_chars=50),
        Field("specialization", "string", domain=SPECIALIZATIONS),
        Field("hire_date", "date"),
        Field("is_active", "boolean", default=True),
    ),
)

# Claim IDs are assigned by senders, so they are unique only within a claim date.
CLAIMS = Table(
    "claims",
    key=("claim_id", "claim_date"),
    fields=(
        Field("claim_id", "bigint", required=True),
        Field("policy_id", "bigint", required=True),
        Field("adjuster_id", "bigint"),
        Field("incident_date", "date", required=True),
        Field("claim_date", "date", required=True),
        Field("claim_amount", "decimal(12,2)", required=True),
        Field("approved_amount", "decimal(12,2)", default=0),
        Field("claim_type", "string", required=True, domain=CLAIM_TYPES),
        Field("description", "string", max_bytes=65_535),
        Field("status", "string", domain=CLAIM_STATUSES, default=PENDING),
        Field("resolution_date", "date"),
    ),
    partitioning=BY_CLAIM_YEAR,
    sorted_by=("status", "claim_date"),
)

FRAUD_FLAGS = Table(
    "fraud_flags",
    key=("flag_id",),
    fields=(
        Field("flag_id", "bigint", required=True),
        Field("claim_id", "bigint", required=True),
        Field("flag_reason", "string", max_chars=255),
        Field("risk_score", "decimal(5,2)"),
        Field("flagged_at", "timestamp_ntz", defaults_to_now=True),
        Field("reviewed_by", "bigint"),
        Field("review_outcome", "string", domain=REVIEW_OUTCOMES, default=UNDER_REVIEW),
    ),
)

AUDIT_LOG = Table(
    "audit_log",
    key=("log_id",),
    fields=(
        Field("log_id", "bigint", required=True),
        Field("table_name", "string", max_chars=50),
        Field("record_id", "bigint"),
        Field("action", "string", domain=AUDIT_ACTIONS),
        Field("old_value", "string"),
        Field("new_value", "string"),
        Field("changed_by", "string", max_chars=100, default="SYSTEM"),
        Field("changed_at", "timestamp_ntz", defaults_to_now=True),
    ),
)

# Feeds are keyed by message ID. Messages may be redelivered as exact duplicates.
CLAIM_SUBMISSIONS = Table(
    "claim_submissions",
    key=("submission_id",),
    fields=unconstrained_fields(
        submission_id="bigint",
        sent_at="timestamp_ntz",
        claim_id="bigint",
        policy_id="bigint",
        adjuster_id="bigint",
        payload="string",
    ),
)

CLAIM_CHANGES = Table(
    "claim_changes",
    key=("change_id",),
    fields=unconstrained_fields(
        change_id="bigint",
        changed_at="timestamp_ntz",
        claim_id="bigint",
        status="string",
        approved_amount="decimal(12,2)",
        resolution_date="date",
    ),
)

CUSTOMER_SIGNUPS = Table(
    "customer_signups",
    key=("signup_id",),
    fields=unconstrained_fields(
        signup_id="bigint",
        sent_at="timestamp_ntz",
        full_name="string",
        dob="string",
        gender="string",
        city="string",
        state="string",
        email="string",
        phone="string",
    ),
)

POLICY_APPLICATIONS = Table(
    "policy_applications",
    key=("application_id",),
    fields=unconstrained_fields(
        application_id="bigint",
        sent_at="timestamp_ntz",
        customer_id="bigint",
        csv_line="string",
    ),
)

FLAG_REVIEWS = Table(
    "flag_reviews",
    key=("review_id",),
    fields=unconstrained_fields(
        review_id="bigint",
        reviewed_at="timestamp_ntz",
        flag_id="bigint",
        reviewed_by="bigint",
        review_outcome="string",
    ),
)

DELETE_REQUESTS = Table(
    "delete_requests",
    key=("request_id",),
    fields=unconstrained_fields(
        request_id="bigint",
        sent_at="timestamp_ntz",
        customer_id="bigint",
        policy_id="bigint",
        adjuster_id="bigint",
    ),
)

INSERT_ENVELOPE = unconstrained_fields(insert_id="bigint", sent_at="timestamp_ntz")


def _typed_feed(table: Table, *names: str) -> Table:
    """Define an insert feed for the named columns of `table`, widening decimals to hold unrounded amounts."""
    types = {
        field.name: "decimal(16,3)" if "decimal" in field.type else field.type
        for field in table.pick(*names)
    }
    return Table(
        f"new_{table.name}",
        ("insert_id",),
        INSERT_ENVELOPE + unconstrained_fields(**types),
    )


# Child tables come before their parents, so a run in this order rejects references to rows inserted in the same run.
TYPED_FEEDS = {
    FRAUD_FLAGS: _typed_feed(
        FRAUD_FLAGS, "claim_id", "flag_reason", "risk_score", "reviewed_by"
    ),
    CLAIMS: _typed_feed(
        CLAIMS,
        *CLAIMS.columns[: CLAIMS.columns.index("approved_amount")],
        "claim_type",
        "status",
    ),
    ADJUSTERS: _typed_feed(
        ADJUSTERS, "full_name", "region", "specialization", "hire_date"
    ),
    CUSTOMERS: _typed_feed(
        CUSTOMERS, "full_name", "dob", "gender", "city", "state", "email"
    ),
}

# Dependency order: parent tables come before their children.
STORED_TABLES = (CUSTOMERS, POLICIES, ADJUSTERS, CLAIMS, FRAUD_FLAGS, AUDIT_LOG)
FEEDS = (
    *(
        CLAIM_SUBMISSIONS,
        CLAIM_CHANGES,
        CUSTOMER_SIGNUPS,
        POLICY_APPLICATIONS,
        FLAG_REVIEWS,
        DELETE_REQUESTS,
    ),
    *TYPED_FEEDS.values(),
)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from `child.column` to `parent`. Unenforced keys hold by convention only."""

    child: Table
    column: str
    parent: Table
    enforced: bool = True


FOREIGN_KEYS = (
    ForeignKey(POLICIES, "customer_id", CUSTOMERS),
    ForeignKey(CLAIMS, "policy_id", POLICIES),
    ForeignKey(CLAIMS, "adjuster_id", ADJUSTERS),
    ForeignKey(FRAUD_FLAGS, "claim_id", CLAIMS, enforced=False),
    ForeignKey(FRAUD_FLAGS, "reviewed_by", ADJUSTERS, enforced=False),
)
