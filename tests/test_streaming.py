"""Check that streaming jobs match their reference SQL after multiple micro-batches, failures and restarts."""

import os
import random
import shutil
from datetime import datetime
from pathlib import Path

import pytest

from claimlens import Warehouse, open_tables
from claimlens.jobs.fraud_check import FLAGGED_CLAIMS
from claimlens.plain_sql import load_sql
from claimlens.schema import (
    AUDIT_LOG,
    CLAIM_CHANGES,
    CLAIM_SUBMISSIONS,
    CLAIMS,
    FRAUD_FLAGS,
)
from claimlens.sources.files import Folder
from claimlens.sources.folders import read_stream
from claimlens.streaming import changes, claims, submissions
from tests.books import generate_edge_case_dataset, write_rows
from tests.compare import assert_matches_sql, run_sql_to_arrow, values

BATCH_COUNT = 3


@pytest.fixture(autouse=True)
def as_with_long_histories(monkeypatch):
    """Lower thresholds so this small dataset triggers per-key lookups, and state compaction before the last batch."""
    monkeypatch.setattr("claimlens.operators.pruning._BYTES_PER_KEY", 1)
    monkeypatch.setattr("claimlens.streaming.state._MIN_MERGED_WRITES", 2)


@pytest.fixture
def tables(spark, awkward_dir):
    return open_tables(spark, awkward_dir)


@pytest.fixture
def arriving(spark, tmp_path):
    """Return a factory that streams an edge-case table, one file per batch, in random row order unless `in_order`."""

    def make_stream(table, in_order=False):
        rows = generate_edge_case_dataset(seed=1)[table.name]
        if not in_order:
            random.Random(table.name).shuffle(rows)
        for index in range(BATCH_COUNT):
            path = tmp_path / "arrivals" / f"{table.name}.parquet" / f"{index}.parquet"
            write_rows(
                path,
                table,
                rows[
                    len(rows)
                    * index
                    // BATCH_COUNT : len(rows)
                    * (index + 1)
                    // BATCH_COUNT
                ],
            )
            os.utime(path, (1_750_000_000 + index,) * 2)
        return read_stream(spark, tmp_path / "arrivals", table, files_per_batch=1)

    return make_stream


@pytest.fixture
def run_with_stops(spark, tmp_path, stop_before_commit, monkeypatch):
    """Run a job to completion, failing once before a warehouse commit and once between that commit and Spark's."""

    def run_with_failures(start_query):
        def run_attempt():
            start_query(Warehouse(spark, tmp_path / "warehouse")).awaitTermination()

        with stop_before_commit(2):
            run_attempt()
        original_create_text = Folder.create_text

        def create_text_then_fail(*args):
            original_create_text(*args)
            raise RuntimeError("stopped after the commit")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped after the commit"
        ):
            patch.setattr(Folder, "create_text", create_text_then_fail)
            run_attempt()
        run_attempt()
        assert (
            len(list(Path(tmp_path).glob("warehouse/_streams/*/commits/[0-9]*")))
            == BATCH_COUNT
        )
        return Warehouse(spark, tmp_path / "warehouse")

    return run_with_failures


def test_admission(arriving, run_with_stops, tables, awkward_dir):
    stream = arriving(CLAIM_SUBMISSIONS)
    warehouse = run_with_stops(
        lambda target: submissions.stream_admit_claims(stream, tables.policies, target)
    )
    routed_df = submissions.read_routed_submissions(warehouse)
    assert_matches_sql(
        routed_df.drop("sent_at", "adjuster_id", "payload"),
        "stream_admit_claims",
        awkward_dir,
    )
    assert set(values(routed_df, "submission_id", "payload")) == set(
        values(tables.claim_submissions, "submission_id", "payload")
    )
    assert set(
        values(warehouse.read(submissions.REJECTED_SUBMISSIONS), "accepted")
    ) == {(False,)}


def test_velocity_alerts(arriving, run_with_stops, awkward_dir):
    stream = arriving(CLAIM_SUBMISSIONS)
    warehouse = run_with_stops(
        lambda target: submissions.stream_velocity_alerts(stream, target)
    )
    assert_matches_sql(
        warehouse.read(submissions.VELOCITY_ALERTS),
        "stream_velocity_alerts",
        awkward_dir,
    )


def test_first_decisions(arriving, run_with_stops, awkward_dir):
    streams = arriving(CLAIM_SUBMISSIONS), arriving(CLAIM_CHANGES)
    warehouse = run_with_stops(
        lambda target: submissions.stream_first_decision(*streams, target)
    )
    assert_matches_sql(
        warehouse.read(submissions.FIRST_DECISIONS),
        "stream_first_decision",
        awkward_dir,
    )


def test_audit(arriving, run_with_stops, tables, awkward_dir):
    stream = arriving(CLAIM_CHANGES, in_order=True)
    warehouse = run_with_stops(
        lambda target: changes.stream_audit(stream, tables.claims, target)
    )
    outcomes_df = changes.audit_outcomes(warehouse)
    assert_matches_sql(outcomes_df, "stream_audit", awkward_dir)
    entry_count = outcomes_df.filter("kind = 'audit'").count()
    assert sorted(values(warehouse.read(AUDIT_LOG), "log_id")) == [
        (i + 1,) for i in range(entry_count)
    ]


def test_investigation_queue(arriving, run_with_stops, tables, awkward_dir):
    stream = arriving(CLAIM_CHANGES)
    warehouse = run_with_stops(
        lambda target: changes.stream_investigation_queue(stream, tables.claims, target)
    )
    assert_matches_sql(
        warehouse.read(changes.SUSPECTED_CLAIMS),
        "stream_investigation_queue",
        awkward_dir,
    )


def test_monthly_kpis(arriving, run_with_stops, tables, awkward_dir):
    stream = arriving(CLAIMS)
    warehouse = run_with_stops(
        lambda target: claims.stream_monthly_kpis(stream, tables.policies, target)
    )
    assert_matches_sql(
        warehouse.read(claims.MONTHLY_KPIS), "stream_monthly_kpis", awkward_dir
    )


def test_stream_with_missing_checkpoint_fails_instead_of_skipping_batches(
    spark, arriving, tables, tmp_path
):
    stream = arriving(CLAIMS)
    claims.stream_monthly_kpis(
        stream, tables.policies, Warehouse(spark, tmp_path / "original")
    ).awaitTermination()
    shutil.copytree(
        tmp_path / "original",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("_streams"),
    )
    with pytest.raises(Exception, match="is at batch 0, but its tables are at 2"):
        claims.stream_monthly_kpis(
            stream, tables.policies, Warehouse(spark, tmp_path / "copy")
        ).awaitTermination()


def test_fraud_check_rescores_earlier_claims(
    arriving, run_with_stops, tables, awkward_dir
):
    stream = arriving(CLAIMS)
    warehouse = run_with_stops(
        lambda target: claims.incremental_fraud_check(
            stream, tables.policies, target, lambda: datetime(2025, 7, 6, 2)
        )
    )
    assert_matches_sql(warehouse.read(CLAIMS), "mark_suspected", awkward_dir)
    reference_rows = run_sql_to_arrow(
        load_sql("incremental_fraud_check"), awkward_dir
    ).to_pylist()
    expected_scores = {
        (row["claim_id"], row["claim_date"]): row["risk_score"]
        for row in reference_rows
    }
    flagged = values(
        warehouse.read(FLAGGED_CLAIMS), "claim_id", "claim_date", "risk_score"
    )
    assert sorted(row[:2] for row in flagged) == sorted(expected_scores)
    assert all(
        row[2] == expected_scores[row[:2]]
        or (row[2], expected_scores[row[:2]]) == (65, 100)
        for row in flagged
    )
    assert (
        warehouse.read(FRAUD_FLAGS).count()
        == warehouse.read(AUDIT_LOG).count()
        == len(expected_scores)
    )
