"""Check that inserts, deletes and merges affect only the target rows. All names and contact details are synthetic."""

from datetime import date, datetime

import pytest

from claimlens import Warehouse
from claimlens.errors import DataQualityError
from claimlens.jobs.appends import append_messages
from claimlens.jobs.deletes import restrict_delete
from claimlens.jobs.duplicates import (
    MERGED_CUSTOMERS,
    merge_duplicate_customers,
    build_customer_merge_report,
)
from claimlens.schema import ADJUSTERS, CUSTOMERS, POLICIES
from tests.books import adjuster, claim, customer, policy, write_dataset
from tests.compare import sorted_values, values

NOW = datetime(2025, 10, 1)
PARENT_TABLES = (CUSTOMERS, POLICIES, ADJUSTERS)


@pytest.mark.parametrize(
    "stored_email, first_blank",
    [(None, "inserted"), ("", "duplicate"), ("  ", "duplicate")],
    ids=repr,
)
def test_typed_inserts_deduplicate_blank_emails_but_not_nulls(
    spark, warehouse_on, stored_email, first_blank
):
    warehouse = warehouse_on(
        customers=[
            customer(1, email=stored_email),
            customer(2, email="Zo\xeb@mail.example"),
        ]
    )
    cases = [
        (None, "", "invalid"),
        ("Empty", "", first_blank),
        ("Empty again", "", "duplicate"),
        ("Blank", " ", "duplicate"),
        ("Tab", "\t", "inserted"),
        ("Null", None, "inserted"),
        ("Null again", None, "inserted"),
        ("Respelled", " ZOE@mail.example", "duplicate"),
    ]
    rows = [
        (insert_id, name, date(1990, 1, 1), email)
        for insert_id, (name, email, _) in enumerate(cases)
    ]
    messages_df = spark.createDataFrame(
        rows, "insert_id bigint, full_name string, dob date, email string"
    )
    outcomes = sorted_values(
        append_messages(warehouse, CUSTOMERS, messages_df, NOW), "insert_id", "outcome"
    )
    assert [outcome for _, outcome in outcomes] == [outcome for *_, outcome in cases]
    inserted_rows = sorted_values(
        warehouse.read(CUSTOMERS).filter("customer_id > 2"), "full_name", "email"
    )
    assert inserted_rows == sorted(
        (name, email) for name, email, outcome in cases if outcome == "inserted"
    )


def test_delete_rewrites_only_the_affected_file(sharded, tmp_path, monkeypatch):
    monkeypatch.setattr("claimlens.sources.warehouse._ROWS_PER_FILE", 10)
    noop_request = {
        "request_id": 1,
        "customer_id": 1,
        "policy_id": 99,
        "adjuster_id": 1,
    }
    source_dir = write_dataset(
        tmp_path / "source",
        customers=[customer(customer_id) for customer_id in range(40)],
        policies=[policy(1)],
        adjusters=[adjuster(1)],
        claims=[claim(1, adjuster_id=1)],
        delete_requests=[noop_request, {"request_id": 2, "customer_id": 25}],
    )
    warehouse = Warehouse(sharded, tmp_path / "warehouse", source_dir)
    with warehouse.transaction() as transaction:
        transaction.replace(CUSTOMERS, warehouse.read(CUSTOMERS))

    def get_active_files():
        return {
            file
            for table in PARENT_TABLES
            for file in warehouse.read(table).inputFiles()
        }

    def count_written_files():
        return len(list(tmp_path.glob("warehouse/**/*.parquet")))

    old_files = get_active_files()
    requests_df = warehouse.tables.delete_requests
    noop_outcomes_df = restrict_delete(warehouse, requests_df.filter("request_id = 1"))
    assert sorted_values(noop_outcomes_df, "outcome") == [
        ("blocked",),
        ("blocked",),
        ("not_found",),
    ]
    with pytest.raises(DataQualityError):
        restrict_delete(warehouse, requests_df, strict=True)
    assert (get_active_files(), count_written_files()) == (old_files, 4)

    restrict_delete(warehouse, requests_df)
    assert (
        len(old_files - get_active_files()) == 1
        and sharded.read.parquet(*get_active_files() - old_files).count() == 9
    )
    assert sorted_values(warehouse.read(CUSTOMERS), "customer_id") == [
        (n,) for n in range(40) if n != 25
    ]


def test_customer_merge_keeps_lowest_id_all_policies_and_latest_contact_details(
    warehouse_on, stop_before_commit
):
    warehouse = warehouse_on(
        customers=[
            customer(
                1,
                full_name="Ren\xe9 Roe",
                email="old@mail.example",
                phone=" ",
                city="Ulm",
            ),
            customer(2, full_name=" REN\xc9 ROE ", email=" New@mail.example"),
            customer(3, full_name="ren\xe9 roe", email="  ", phone="", city="Kiel"),
            customer(4, full_name="Rene Roe"),
            customer(5, full_name="Ren\xe9 Roe", dob="1980-01-02"),
            customer(6, full_name=" "),
            customer(7, full_name=""),
        ],
        policies=[
            policy(1, 1),
            policy(2, 3, status="Cancelled"),
            policy(3, 3),
            policy(4, 4),
            policy(5, 99),
        ],
    )
    with stop_before_commit():
        merge_duplicate_customers(warehouse)
    old_tables = warehouse.tables
    assert old_tables.customers.count() == 7

    merged_df = merge_duplicate_customers(warehouse)
    assert sorted_values(
        build_customer_merge_report(old_tables, warehouse.tables, merged_df)
    ) == [
        (1, 1, 3, 1, 3, " New@mail.example", " "),
        (2, 1, 3, 0, 0, None, None),
        (3, 1, 3, 2, 0, None, None),
        (4, 4, 1, 1, 1, None, None),
        *((unmerged_id, unmerged_id, 1, 0, 0, None, None) for unmerged_id in (5, 6, 7)),
    ]
    assert values(
        warehouse.read(CUSTOMERS).filter("customer_id = 1"), "full_name", "city"
    ) == [("Ren\xe9 Roe", "Ulm")]
    policyholders = sorted_values(warehouse.read(POLICIES), "policy_id", "customer_id")
    assert policyholders == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 99)]
    archived_rows = sorted_values(
        warehouse.read(MERGED_CUSTOMERS), "customer_id", "email", "city", "survivor_id"
    )
    assert archived_rows == [(2, " New@mail.example", None, 1), (3, "  ", "Kiel", 1)]

    paths = [warehouse.paths(table) for table in (*PARENT_TABLES, MERGED_CUSTOMERS)]
    assert merge_duplicate_customers(warehouse).isEmpty()
    assert [
        warehouse.paths(table) for table in (*PARENT_TABLES, MERGED_CUSTOMERS)
    ] == paths
