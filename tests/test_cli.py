"""End-to-end CLI tests, from loading data to running reports."""

from datetime import date

import pytest

from claimlens import open_tables
from claimlens.catalog import get_all_queries
from claimlens.cli import main
from claimlens.errors import MissingTableError
from claimlens.jobs.publishing import build_dashboard_datasets
from tests.books import (
    adjuster,
    change,
    claim,
    customer,
    policy,
    submission,
    write_dataset,
)
from tests.compare import assert_same_rows, sorted_values


@pytest.fixture
def source(spark, tmp_path):
    return write_dataset(
        tmp_path / "source",
        customers=[customer(1)],
        policies=[policy(1)],
        claims=[claim(1, claim_amount=6000), claim(2)],
        claim_submissions=[submission(1, 3), submission(2, 4, policy_id=9)],
        claim_changes=[change(1, 2, "2025-07-02", "Rejected")],
    )


def test_list_prints_all_report_names(capsys):
    assert main(["list"]) == 0
    assert set(get_all_queries()) <= set(capsys.readouterr().out.split())


def test_sequential_jobs_share_warehouse_state(spark, source, tmp_path, capsys):
    target = str(tmp_path / "warehouse")
    for command in (
        ["load", "--source", source],
        ["insert", "claims"],
        ["apply-changes"],
        ["fraud-check", "--coverage-pct", "50", "--at", "2025-10-05 02:00"],
        ["stream", "admit-claims", "--arrivals", source],
        ["compact"],
    ):
        assert main([*command, "--target", target]) == 0
    assert "The fraud check was completed at" in capsys.readouterr().out
    statuses = sorted_values(open_tables(spark, target).claims, "claim_id", "status")
    assert statuses == [(1, "Fraud Suspected"), (2, "Rejected"), (3, "Pending")]

    output_dir = str(tmp_path / "queue")
    report_args = ["report", "investigation_queue", "as_of=2024-06-11"]
    assert (
        main([*report_args, "--data", target, "--out", output_dir, "--format", "csv"])
        == 0
    )
    assert sorted_values(
        spark.read.csv(output_dir, header=True), "risk_score", "days_open"
    ) == [("75.00", "10")]


def test_sql_command_queries_tables_and_views(source, capsys):
    query = "SELECT lifetime_claimed_eur FROM customer_360 JOIN policies USING (customer_id)"
    assert main(["sql", query, "--data", source]) == 0
    assert "6100.00" in capsys.readouterr().out


def test_errors_print_message_and_return_nonzero_exit_code(source, tmp_path, capsys):
    assert (
        main(
            [
                "insert",
                "claims",
                "--strict",
                "--source",
                source,
                "--target",
                str(tmp_path / "warehouse"),
            ]
        )
        == 1
    )
    assert main(["summary", "2024-01-01", "2024-12-31", "Boat", "--data", source]) == 1
    assert main(["fraud-check", "--target", str(tmp_path / "mistyped")]) == 1
    stderr = capsys.readouterr().err
    assert all(
        message in stderr
        for message in ("Unknown policy.", "Invalid policy_type.", "no warehouse yet")
    )


def test_new_session_reads_published_tables_by_name(
    spark, source, awkward_dir, tmp_path, monkeypatch
):
    target = str(tmp_path / "published")
    for source_dir, run_date in ((source, "2025-07-01"), (awkward_dir, "2025-07-08")):
        assert (
            main(
                [
                    "publish",
                    "--source",
                    source_dir,
                    "--target",
                    target,
                    "--at",
                    run_date,
                ]
            )
            == 0
        )
    monkeypatch.setattr(
        "claimlens.cli.build_session", lambda master: spark.newSession()
    )
    for table, expected_df in build_dashboard_datasets(
        open_tables(spark, awkward_dir), date(2025, 7, 8)
    ).items():
        output_dir = str(tmp_path / table.name)
        assert (
            main(
                [
                    "sql",
                    f"SELECT * FROM {table.name}",
                    "--data",
                    target,
                    "--out",
                    output_dir,
                ]
            )
            == 0
        )
        assert_same_rows(spark.read.parquet(output_dir), expected_df)
    with pytest.raises(MissingTableError, match="fraud_flags"):
        get_all_queries()["customer_360"](spark, target)


def test_reports_are_sorted_and_parse_typed_options(spark, awkward_dir, capsys):
    def run_report(*args):
        assert main(["report", *args, "--data", awkward_dir]) == 0
        rows = [
            line.split("|")[1:-1]
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return {
            name.strip(): [cell.strip() for cell in cells]
            for name, *cells in zip(*rows)
        }

    ranks = list(map(int, run_report("risk_leaderboard")["risk_rank"]))
    assert ranks[0] == 1 and ranks == sorted(ranks) and ranks[-1] <= 20
    worklist = run_report("queue_worklist", "policy_type=Home", "min_score=64.5")
    assert (
        set(worklist["policy_type"]) == {"Home"}
        and min(map(float, worklist["risk_score"])) >= 64.5
    )
    for value, exit_code in (("true", 1), ("False", 0), ("perhaps", 1)):
        assert (
            main(
                ["report", "check_references", f"strict={value}", "--data", awkward_dir]
            )
            == exit_code
        )


def test_idempotent_adjuster_append_then_claim_assignment_and_policy_expiry(
    spark, source, tmp_path
):
    feed = [
        adjuster(0, insert_id=1, specialization="general"),
        adjuster(0, insert_id=2, specialization="Boat"),
    ]
    append_args = [
        "append",
        "adjusters",
        write_dataset(tmp_path / "feed", new_adjusters=feed) + "/new_adjusters.parquet",
    ]
    path_args = ["--source", source, "--target", str(tmp_path / "warehouse")]
    assert main([*append_args, "--strict", *path_args]) == 1
    for command in (
        append_args,
        append_args,
        ["assign-adjusters"],
        ["expire-policies", "--at", "2024-12-31"],
    ):
        assert main([*command, *path_args]) == 0
    tables = open_tables(spark, path_args[-1])
    assert sorted_values(
        tables.adjusters, "adjuster_id", "specialization", "is_active"
    ) == [(1, "General", True)]
    assert sorted_values(tables.claims, "adjuster_id") == [(1,), (1,)]
    assert sorted_values(tables.policies, "status") == [("Active",)]
    assert main(["expire-policies", "--at", "2025-01-01", *path_args]) == 0
    assert sorted_values(open_tables(spark, path_args[-1]).policies, "status") == [
        ("Expired",)
    ]
