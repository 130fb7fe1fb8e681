"""Tests for the load, insert and delete jobs: written rows, rejected rows and idempotency."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimlens import Warehouse
from claimlens.errors import DataQualityError, SchemaMismatchError
from claimlens.jobs.appends import append_rows
from claimlens.jobs.deletes import restrict_delete
from claimlens.jobs.inserts import insert_customers, insert_policies, take_in_claims
from claimlens.jobs.load import load_database, get_quarantine_table
from claimlens.plans.quality.constraints import (
    check_columns,
    check_references,
    check_unique,
)
from claimlens.schema import (
    ADJUSTERS,
    CLAIM_SUBMISSIONS,
    CLAIMS,
    CUSTOMER_SIGNUPS,
    CUSTOMERS,
    POLICIES,
)
from tests.books import (
    adjuster,
    application,
    claim,
    customer,
    flag,
    policy,
    signup,
    submission,
    write_dataset,
)
from tests.compare import sorted_values, values

NOW = datetime(2025, 10, 1)
VALID_CSV_LINE = "Auto,2025-01-01,2025-12-31,100,5000"


def test_load_quarantines_invalid_and_orphaned_rows_exactly_once(
    spark, tmp_path, stop_before_commit
):
    source_dir = write_dataset(
        tmp_path / "source",
        customers=[customer(1), customer(2, gender="m")],
        policies=[policy(1, 1), policy(2, 2)],
        claims=[
            claim(1, 1),
            claim(2, 2),
            claim(3, 1, adjuster_id=9),
            claim(4, 9, status=" Pending"),
        ],
    )
    with stop_before_commit():
        load_database(spark, source_dir, tmp_path / "target")
    warehouse = load_database(spark, source_dir, tmp_path / "target")
    assert values(warehouse.read(CLAIMS), "claim_id") == [(1,)]
    assert sorted_values(
        warehouse.read(get_quarantine_table(CLAIMS)), "claim_id", "outcome", "reason"
    ) == [
        (2, "orphan", "policy_id: not in policies"),
        (3, "orphan", "adjuster_id: not in adjusters"),
        (4, "invalid", "status: domain"),
    ]


def test_reload_is_allowed_until_another_job_commits(spark, tmp_path):
    source_dir = write_dataset(
        tmp_path / "source", customers=[customer(1)], customer_signups=[signup(1)]
    )
    load_database(spark, source_dir, tmp_path / "target")
    warehouse = load_database(spark, source_dir, tmp_path / "target")
    insert_customers(warehouse, warehouse.tables.customer_signups, NOW)
    with pytest.raises(ValueError, match="work of other jobs"):
        load_database(spark, source_dir, tmp_path / "target")
    assert Warehouse(spark, tmp_path / "target").read(CUSTOMERS).count() == 2


def test_failed_strict_load_writes_nothing(spark, tmp_path):
    source_dir = write_dataset(
        tmp_path / "source", customers=[customer(1)], policies=[policy(1, 2)]
    )
    with pytest.raises(DataQualityError, match="not in customers"):
        load_database(spark, source_dir, tmp_path / "target", strict=True)
    assert not (tmp_path / "target").exists()


def test_load_fails_on_schema_mismatch(spark, tmp_path):
    source_dir = write_dataset(tmp_path / "source")
    pq.write_table(
        pa.table({"adjuster_id": ["one"]}), f"{source_dir}/adjusters.parquet"
    )
    with pytest.raises(
        SchemaMismatchError,
        match="adjuster_id should be bigint but is string.*full_name .* missing",
    ):
        load_database(spark, source_dir, tmp_path / "target")


def test_insert_customers_assigns_keys_from_one_and_is_idempotent(
    spark, tmp_path, book, stop_before_commit
):
    signups = [
        signup(7, email="a@mail.example", city=" Aby "),
        signup(5, email="a@mail.example", dob="soon"),
        signup(9),
    ]
    warehouse = Warehouse(spark, tmp_path)
    feed_df = book(customer_signups=signups * 2).customer_signups
    with stop_before_commit():
        insert_customers(warehouse, feed_df, NOW)
    insert_customers(warehouse, feed_df, NOW)

    extended_df = book(
        customer_signups=[*signups, signup(3, email="Á@mail.example"), signup(4)]
    ).customer_signups
    outcomes_df = insert_customers(Warehouse(spark, tmp_path), extended_df, NOW)
    assert sorted_values(outcomes_df, "signup_id", "outcome", "customer_id") == [
        (3, "email_taken", None),
        (4, "inserted", 3),
        (5, "invalid", None),
        (7, "inserted", 1),
        (9, "inserted", 2),
    ]
    reopened_warehouse = Warehouse(spark, tmp_path)
    assert sorted_values(reopened_warehouse.read(CUSTOMERS), "customer_id", "city") == [
        (1, "Aby"),
        (2, None),
        (3, None),
    ]
    assert (5, "soon", "dob: format") in values(
        reopened_warehouse.read(get_quarantine_table(CUSTOMER_SIGNUPS)),
        "signup_id",
        "dob",
        "reason",
    )


def test_insert_policies_appends_to_existing_policies(warehouse_on):
    applications = [
        application(1, VALID_CSV_LINE, customer_id=2),
        application(2, VALID_CSV_LINE),
    ]
    warehouse = warehouse_on(
        customers=[customer(1)], policies=[policy(40)], policy_applications=applications
    )
    for _ in range(2):
        insert_policies(warehouse, warehouse.tables.policy_applications, NOW)
    assert sorted_values(warehouse.read(POLICIES), "policy_id", "created_at") == [
        (40, None),
        (41, NOW),
    ]


def test_claim_intake_validates_policies_by_status_only_and_records_rejection_reasons(
    warehouse_on,
):
    statuses = ["Active", None, "Expired", "Cancelled"]
    warehouse = warehouse_on(
        policies=[
            policy(policy_id, status=status)
            for policy_id, status in enumerate(statuses, start=1)
        ],
        claims=[claim(1, 1, "2025-07-01")],
        claim_submissions=[
            *(submission(i, 10 + i, i, description="Hail.") for i in range(1, 6)),
            submission(6, 1),
            submission(7, 11),
            submission(8, 1, claim_date="1500-01-01"),
        ],
    )
    for _ in range(2):
        take_in_claims(warehouse, warehouse.tables.claim_submissions, NOW)
    assert sorted_values(
        warehouse.read(CLAIMS), "claim_id", "claim_date", "description"
    ) == [
        (1, date(1500, 1, 1), None),
        (1, date(2025, 7, 1), None),
        (11, date(2025, 7, 1), "Hail."),
        (12, date(2025, 7, 1), "Hail."),
    ]
    assert sorted_values(
        warehouse.read(get_quarantine_table(CLAIM_SUBMISSIONS)),
        "submission_id",
        "reason",
    ) == [
        (3, "Cannot file claim on an expired policy."),
        (4, "Cannot file claim on a cancelled policy."),
        (5, "Unknown policy."),
        (6, "A claim with this id and date exists."),
        (7, "A claim with this id and date exists."),
    ]


@pytest.mark.parametrize(
    ("job", "feed", "messages"),
    [
        (insert_customers, "customer_signups", [signup(1), signup(2, gender="X")]),
        (
            insert_policies,
            "policy_applications",
            [application(1, VALID_CSV_LINE), application(2, "Auto")],
        ),
        (
            take_in_claims,
            "claim_submissions",
            [submission(1, 1), submission(2, 2, policy_id=9)],
        ),
    ],
)
def test_strict_insert_fails_atomically(warehouse_on, job, feed, messages):
    warehouse = warehouse_on(
        customers=[customer(1)], policies=[policy(1)], **{feed: messages}
    )
    with pytest.raises(DataQualityError):
        job(warehouse, getattr(warehouse.tables, feed), NOW, strict=True)
    assert warehouse.version == 0


def test_append_rows_assigns_defaults_and_keys_but_preserves_explicit_nulls(
    spark, warehouse_on
):
    warehouse = warehouse_on(adjusters=[adjuster(4)])
    with pytest.raises(SchemaMismatchError, match="no column area"):
        append_rows(
            warehouse,
            ADJUSTERS,
            spark.sql("SELECT 'Al' AS full_name, 'North' AS area"),
            NOW,
        )
    append_rows(
        warehouse, ADJUSTERS, spark.sql("VALUES ('Bo'), ('Al') AS rows(full_name)"), NOW
    )
    append_rows(
        warehouse,
        ADJUSTERS,
        spark.sql("SELECT 'Cy' AS full_name, CAST(NULL AS BOOLEAN) AS is_active"),
        NOW,
    )
    assert sorted_values(
        warehouse.read(ADJUSTERS), "adjuster_id", "full_name", "is_active"
    )[1:] == [
        (5, "Al", True),
        (6, "Bo", True),
        (7, "Cy", None),
    ]


@pytest.mark.parametrize(
    ("table", "row", "problem"),
    [
        (CUSTOMERS, customer(1), "key is taken"),
        (CUSTOMERS, customer(2, email="A@mail.example"), "email is taken"),
        (POLICIES, policy(2, customer_id=2), "not in customers"),
        (POLICIES, policy(2, policy_type="Boat"), "policy_type: domain"),
        (CLAIMS, claim(1, 1), "expired policy"),
    ],
)
def test_append_rows_rejects_constraint_violations(
    warehouse_on, book, table, row, problem
):
    warehouse = warehouse_on(
        customers=[customer(1, email="a@mail.example")],
        policies=[policy(1, status="Expired")],
    )
    with pytest.raises(DataQualityError, match=problem):
        append_rows(warehouse, table, book(**{table.name: [row]})[table], NOW)
    assert warehouse.version == 0


def test_deletes_do_not_cascade(warehouse_on):
    warehouse = warehouse_on(
        customers=[customer(1), customer(2)],
        policies=[policy(1, 1)],
        delete_requests=[
            {"request_id": 1, "customer_id": 1, "policy_id": 1},
            {"request_id": 2, "customer_id": 2},
        ],
    )
    with pytest.raises(DataQualityError):
        restrict_delete(warehouse, warehouse.tables.delete_requests, strict=True)
    assert warehouse.version == 0
    restrict_delete(warehouse, warehouse.tables.delete_requests)
    assert (
        values(warehouse.read(CUSTOMERS), "customer_id"),
        warehouse.read(POLICIES).count(),
    ) == ([(1,)], 0)


def test_strict_checks_raise_only_for_enforced_constraints(book):
    valid = book(
        customers=[customer(1), customer(2)],
        policies=[policy(1)],
        claims=[claim(1)],
        fraud_flags=[flag(1, 99)],
    )
    invalid = book(
        claims=[claim(1), claim(1, 1, "2024-06-02")],
        customer_signups=[signup(1, full_name="")],
    )
    assert [
        check(valid, strict=True).count()
        for check in (check_columns, check_unique, check_references)
    ] == [0, 0, 1]
    for check in (check_columns, check_unique, check_references):
        with pytest.raises(DataQualityError):
            check(invalid, strict=True)
