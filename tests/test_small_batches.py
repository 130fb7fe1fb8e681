"""Check that the number of rows scanned by a small micro-batch stays roughly constant as history grows."""

import random
from functools import partial

import pytest

from claimlens import Warehouse, open_tables
from claimlens.jobs.fraud_check import FLAGGED_CLAIMS
from claimlens.schema import CLAIM_CHANGES, CLAIM_SUBMISSIONS, CLAIMS, POLICIES
from claimlens.sources.folders import read_stream
from claimlens.streaming import changes, claims, submissions
from tests.books import change, claim, policy, submission, write_rows
from tests.compare import sorted_values

JOBS = {
    "fraud_check": (claims.incremental_fraud_check, [CLAIMS], [POLICIES]),
    "audit": (changes.stream_audit, [CLAIM_CHANGES], [CLAIMS]),
    "queue": (changes.stream_investigation_queue, [CLAIM_CHANGES], [CLAIMS]),
    "first_decision": (
        submissions.stream_first_decision,
        [CLAIM_SUBMISSIONS, CLAIM_CHANGES],
        [],
    ),
}
ROWS_PER_FILE = 500
SHORT, LONG = 3_000, 30_000


def count_rows_scanned(spark, query):
    """Return the total number of rows read from files by all tasks in a streaming query run."""
    tracker = spark.sparkContext.statusTracker()
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(query.runId)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        context.statusStore().lastStageAttempt(n).inputRecords()
        for n in stages
        if tracker.getStageInfo(n)
    )


def run_job(spark, name, folder):
    job, streaming_tables, static_tables = JOBS[name]
    inputs = [read_stream(spark, folder, table) for table in streaming_tables]
    inputs += [open_tables(spark, folder)[table] for table in static_tables]
    query = job(*inputs, Warehouse(spark, folder / "warehouse"))
    query.awaitTermination()
    return query


def message(table, row_id, ref_id):
    """Build an input row. A third of the claims are skewed onto policy 0; the rest each have their own policy."""
    return {
        POLICIES: lambda: policy(row_id),
        CLAIMS: lambda: claim(row_id, ref_id if ref_id % 3 else 0, claim_amount=9000),
        CLAIM_CHANGES: lambda: change(
            row_id,
            ref_id,
            "2025-07-02",
            "Fraud Suspected" if row_id == ref_id else "Approved",
        ),
        CLAIM_SUBMISSIONS: lambda: submission(row_id, ref_id),
    }[table]()


@pytest.mark.parametrize("name", JOBS)
def test_small_batch_scan_stays_bounded_when_history_grows_tenfold(
    sharded, tmp_path, monkeypatch, name
):
    """Files and row groups have a fixed size, which is scaled down here along with the history."""
    (_, streaming_tables, static_tables), run = JOBS[name], partial(
        run_job, sharded, name
    )
    monkeypatch.setattr("claimlens.sources.warehouse._ROWS_PER_FILE", ROWS_PER_FILE)

    def measure_rows_scanned(history_size):
        folder = tmp_path / str(history_size)
        for table in streaming_tables + static_tables:
            history = [message(table, row_id, row_id) for row_id in range(history_size)]
            write_rows(
                folder / f"{table.name}.parquet" / "history.parquet",
                table,
                history,
                ROWS_PER_FILE,
            )
        run(folder)
        for table in streaming_tables:
            batch = [
                message(table, history_size + i, ref_id)
                for i, ref_id in enumerate([0, 7, 7])
            ]
            write_rows(folder / f"{table.name}.parquet" / "batch.parquet", table, batch)
        return count_rows_scanned(sharded, run(folder))

    scanned_short = measure_rows_scanned(SHORT)
    scanned_long = measure_rows_scanned(LONG)
    assert (
        0 < scanned_long < 1.5 * scanned_short
        and scanned_long - scanned_short < (LONG - SHORT) / 2
    )


OUTLIER_ID = 5_000_000_000


def make_historical_message(table, row_id):
    """Build a history row. Claims share a policy in pairs; one in 200 has a high-risk amount and is marked suspected."""
    is_high_risk = row_id % 200 == 0
    return {
        POLICIES: lambda: policy(row_id),
        CLAIMS: lambda: claim(
            row_id, row_id - row_id % 2, claim_amount=9000 if is_high_risk else 100
        ),
        CLAIM_CHANGES: lambda: change(
            row_id,
            row_id,
            "2025-07-02",
            "Fraud Suspected" if is_high_risk else "Rejected",
        ),
        CLAIM_SUBMISSIONS: lambda: submission(row_id, row_id),
    }[table]()


def make_new_message(table, row_id, ref_id):
    return {
        CLAIMS: lambda: claim(row_id, ref_id),
        CLAIM_CHANGES: lambda: change(row_id, ref_id, "2025-07-09", "Approved"),
        CLAIM_SUBMISSIONS: lambda: submission(row_id, ref_id, sent_at="2025-07-08"),
    }[table]()


def assert_batch_applied(name, warehouse, history_size, ids):
    high_risk_ids = set(range(0, history_size, 200))
    if name == "fraud_check":
        suspected_df = warehouse.read(CLAIMS).filter("status = 'Fraud Suspected'")
        flagged = [(claim_id,) for claim_id in sorted(high_risk_ids.intersection(ids))]
        assert all(
            sorted_values(df, "claim_id") == flagged
            for df in (warehouse.read(FLAGGED_CLAIMS), suspected_df)
        )
        assert flagged and warehouse.read(CLAIMS).count() == history_size + len(ids) + 1
    elif name == "audit":
        audited_df = changes.audit_outcomes(warehouse).filter(
            f"change_id >= {history_size}"
        )
        expected = [
            (claim_id, "Fraud Suspected" if claim_id in high_risk_ids else "Rejected")
            for claim_id in sorted(ids)
        ]
        assert sorted_values(audited_df, "claim_id", "old_status") == expected
    elif name == "queue":
        queue = sorted_values(warehouse.read(changes.SUSPECTED_CLAIMS), "claim_id")
        assert queue == [
            (claim_id,) for claim_id in sorted(high_risk_ids.difference(ids))
        ]
    else:
        decisions_df = warehouse.read(submissions.FIRST_DECISIONS)
        assert (
            decisions_df.count()
            == decisions_df.filter("change_id = submission_id").count()
            == history_size + len(ids) + 1
        )


@pytest.mark.parametrize("name", JOBS)
def test_random_key_scan_stays_bounded_when_history_grows_tenfold(
    sharded, tmp_path, monkeypatch, name
):
    """Input tables are unsorted and one ID is an outlier. The page size is scaled down along with the history."""
    _, streaming_tables, static_tables = JOBS[name]
    monkeypatch.setattr("claimlens.sources.warehouse._CLUSTERED_ROWS_PER_PAGE", 4)
    monkeypatch.setattr("claimlens.operators.pruning._BYTES_PER_KEY", 40)

    def measure_rows_scanned(history_size):
        folder = tmp_path / str(history_size)
        rng = random.Random(history_size)
        for table in streaming_tables + static_tables:
            history = [
                make_historical_message(table, n)
                for n in rng.sample(range(history_size), history_size)
            ]
            write_rows(
                folder / f"{table.name}.parquet" / "history.parquet", table, history
            )
        run_job(sharded, name, folder)
        ids = [0, *rng.sample(range(1, history_size), 999)]
        for table in streaming_tables:
            batch = [
                make_new_message(table, history_size + i, ref_id)
                for i, ref_id in enumerate([*ids, OUTLIER_ID])
            ]
            write_rows(folder / f"{table.name}.parquet" / "batch.parquet", table, batch)
        rows_scanned = count_rows_scanned(sharded, run_job(sharded, name, folder))
        assert_batch_applied(
            name, Warehouse(sharded, folder / "warehouse"), history_size, ids
        )
        return rows_scanned

    scanned_short = measure_rows_scanned(12_000)
    scanned_long = measure_rows_scanned(120_000)
    print(
        f"{name}: {scanned_short} rows read after the short history, {scanned_long} after the long one"
    )
    assert 0 < scanned_long < 1.2 * scanned_short
