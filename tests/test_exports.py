"""Tests for export jobs. Exported files are read without Spark, as an external consumer would read them."""

import csv
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from claimlens import open_tables
from claimlens.catalog import get_all_queries
from claimlens.jobs.exports import (
    compute_control_totals,
    export,
    export_dashboard,
    export_report_pack,
    build_report_pack_index,
)
from claimlens.plain_sql import load_sql
from claimlens.schema import CLAIMS
from claimlens.sources.files import Folder
from tests.books import claim, customer, policy
from tests.compare import (
    assert_same_rows,
    assert_same_table,
    sorted_values,
    run_sql_to_arrow,
    run_sql_to_rows,
    values,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    'a "quote"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "a,b",
    "1\n2",
    "1\r\n2",
    "1\r2",
    "\n",
    "é😀",
]
SORT_COLUMNS = {
    "risk_leaderboard": "risk_rank",
    "claim_velocity": "policy_id claim_date",
    "monthly_trend": "month",
    "policy_risk_quartiles": "-claim_to_coverage_pct",
    "adjuster_performance": "payout_rank",
    "policy_claim_chains": "customer_id chain_path",
    "investigation_queue": "-risk_score",
}


def read_csv_rows(directory):
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            yield from csv.DictReader(csv_file)


def test_export_preserves_values_and_replaces_previous_export(book, tmp_path):
    export_dashboard(book(claims=[claim(99)]), tmp_path, date(2025, 7, 1))
    tables = book(
        customers=[customer(1, created_at="1969-12-31 23:59:58.000001")],
        policies=[policy(1)],
        claims=[
            claim(claim_id, description=text)
            for claim_id, text in enumerate(EDGE_CASE_TEXTS)
        ],
    )
    exported = export_dashboard(tables, tmp_path, date(2025, 7, 8))
    rows = list(read_csv_rows(tmp_path / "current" / "claims"))
    assert list(rows[0]) == CLAIMS.columns
    assert [row["description"] for row in rows] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert_same_rows(exported["claims"], tables.claims)
    assert_same_rows(exported["customers"], tables.customers)

    totals = {row[:2]: row[2:] for row in values(compute_control_totals(exported))}
    assert totals["claims", "description"] == (
        len(EDGE_CASE_TEXTS),
        1,
        len("".join(EDGE_CASE_TEXTS[1:]).encode()),
    )
    assert totals["customers", "created_at"] == (1, 0, -2)
    assert totals["customers", "dob"] == (1, 0, 3652)
    assert totals["investigation_queue", "risk_score"] == (0, 0, None)


def test_dashboard_csv_export_reports_totals_for_second_run_date(spark, awkward_dir):
    totals_df = get_all_queries()["dashboard_csv_export"](spark, awkward_dir).filter(
        "column_name = 'days_open'"
    )
    expected = run_sql_to_rows(
        f"SELECT count(*), sum(days_open + 7) FROM ({load_sql('investigation_queue')})",
        awkward_dir,
    )
    assert values(totals_df, "row_count", "control_total") == expected


def test_failed_export_leaves_current_export_unchanged(spark, tmp_path):
    export({"numbers": spark.range(1)}, tmp_path, "csv")
    with pytest.raises(Exception, match="disk full"):
        export(
            {
                "numbers": spark.range(5),
                "broken": spark.range(1).filter(raise_error("disk full").isNull()),
            },
            tmp_path,
            "csv",
        )
    assert list(read_csv_rows(tmp_path / "current" / "numbers")) == [{"id": "0"}]


def test_export_interrupted_between_renames_is_recovered_even_if_next_export_fails(
    spark, tmp_path, monkeypatch
):
    export({"numbers": spark.range(1)}, tmp_path, "csv")
    original_move_to = Folder.move_to

    def interrupt_move_to_current(folder, path):
        if path.endswith("/current"):
            raise InterruptedError
        original_move_to(folder, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_to", interrupt_move_to_current)
        export({"numbers": spark.range(7, 8)}, tmp_path, "csv")
    assert not (tmp_path / "current").exists()
    with pytest.raises(Exception, match="disk full"):
        export(
            {"numbers": spark.range(1).filter(raise_error("disk full").isNull())},
            tmp_path,
            "csv",
        )
    assert list(read_csv_rows(tmp_path / "current" / "numbers")) == [{"id": "7"}]


def test_report_pack_files_contain_complete_sorted_reports(
    sharded, awkward_dir, tmp_path
):
    export_report_pack(open_tables(sharded, awkward_dir), tmp_path, date(2025, 7, 1))
    index = sorted_values(build_report_pack_index(sharded, tmp_path))
    for report, sort_spec in SORT_COLUMNS.items():
        table = pa.concat_tables(
            map(
                pq.read_table, sorted((tmp_path / "current" / report).glob("*.parquet"))
            )
        )
        assert_same_table(table, run_sql_to_arrow(load_sql(report), awkward_dir))
        sort_keys = [
            (name.lstrip("-"), "descending" if name[0] == "-" else "ascending")
            for name in sort_spec.split()
        ]
        assert table == table.sort_by(sort_keys)
        index_rows = [row for row in index if row[0] == report]
        assert [row[1] for row in index_rows] == list(range(1, table.num_rows + 1))
        first_key_values = table[sort_keys[0][0]].to_pylist()
        assert [
            row[2] if isinstance(row[2], Decimal) else row[3] for row in index_rows
        ] == first_key_values
