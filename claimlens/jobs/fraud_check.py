"""Run the automated fraud check on demand or on its weekly schedule."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    datediff,
    floor,
    greatest,
    lit,
    make_dt_interval,
    struct,
    when,
)

from claimlens.concurrency import run_concurrently
from claimlens.functions.dates import timestamp
from claimlens.functions.numbers import zero_if_null
from claimlens.jobs.audit import with_audit_columns
from claimlens.jobs.rows import apply_defaults, reserve_keys
from claimlens.operators.frames import overwrite_columns
from claimlens.operators.joins import skew_join
from claimlens.operators.ordered import add_row_numbers
from claimlens.operators.sieve import transform_matching
from claimlens.plans.fraud.rules import (
    DEFAULT_RULES,
    FraudRules,
    is_open,
    scoring_candidates,
)
from claimlens.schema import (
    AUDIT_LOG,
    CLAIMS,
    FRAUD_FLAGS,
    FRAUD_SUSPECTED,
    Table,
    unconstrained_fields,
)
from claimlens.sources.scratch import materialize
from claimlens.sources.tables import Tables
from claimlens.sources.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)

# The check is scheduled every Sunday at 02:00, starting from this date.
FIRST_WEEKLY_RUN = datetime(2024, 1, 7, 2)
_WEEK = timedelta(weeks=1)

# Flags and audit entries store only the claim id. This table links them to the full claim key and the flag reason.
FLAGGED_CLAIMS = Table(
    "flagged_claims",
    key=("flag_id",),
    fields=unconstrained_fields(
        claim_id="bigint",
        claim_date="date",
        policy_id="bigint",
        flag_id="bigint",
        log_id="bigint",
        claim_count="bigint",
        high_amount="boolean",
        many_claims="boolean",
        early_claim="boolean",
        risk_score="decimal(5,2)",
        flag_reason="string",
        flagged_at="timestamp_ntz",
        review_outcome="string",
        old_status="string",
        new_status="string",
    ),
)
WEEKLY_RUNS = Table(
    "weekly_runs",
    ("run_at",),
    unconstrained_fields(run_at="timestamp_ntz", claims_flagged="bigint"),
)


@dataclass(frozen=True)
class FraudCheckResult:
    """The FLAGGED_CLAIMS rows produced by a run and the wall-clock time of its commit."""

    flagged: DataFrame
    completed_at: datetime

    @property
    def message(self) -> str:
        return f"The fraud check was completed at {self.completed_at:%Y-%m-%d %H:%M:%S}"


def new_fraud_flags(
    flagged: DataFrame, reserve_ids: Callable[[Table, int], int]
) -> DataFrame:
    """Add the fraud flag and audit entry columns to scored claims that have a `flagged_at`.

    `reserve_ids` takes a table and a count, and returns the offset after which that many keys are available.
    """
    # Materialize first: sorting samples its input, which would otherwise score every claim twice.
    numbered, count = add_row_numbers(
        materialize(flagged.drop("description")), ["flagged_at", *CLAIMS.key]
    )
    flag_id_offset, log_id_offset = run_concurrently(
        flagged.sparkSession,
        [partial(reserve_ids, table, count) for table in (FRAUD_FLAGS, AUDIT_LOG)],
    )
    updates = numbered.withColumns(
        {
            "flag_id": col("position") + flag_id_offset,
            "log_id": col("position") + log_id_offset,
            "old_status": col("status"),
            "new_status": lit(FRAUD_SUSPECTED),
            "old_approved_amount": col("approved_amount"),
            "new_approved_amount": col("approved_amount"),
            "new_resolution_date": col("resolution_date"),
        }
    )
    return apply_defaults(
        with_audit_columns(updates, changed_at="flagged_at"),
        FRAUD_FLAGS,
        col("flagged_at"),
    )


def mark_suspected(claims: DataFrame, flagged: DataFrame) -> DataFrame:
    """`claims` with the rows that `flagged` names by id and date set to Fraud Suspected."""
    updates = flagged.select(*CLAIMS.key, lit(FRAUD_SUSPECTED).alias("status"))
    return transform_matching(
        claims,
        updates,
        "claim_id",
        partial(overwrite_columns, updates=updates, key=CLAIMS.key),
    )


def record_flags(transaction: Transaction, flagged: DataFrame) -> DataFrame:
    """Add the flags and audit entries for `flagged` to `transaction`, and return the result of `new_fraud_flags`."""
    flags = new_fraud_flags(flagged, partial(reserve_keys, transaction))
    for table in (FRAUD_FLAGS, AUDIT_LOG, FLAGGED_CLAIMS):
        transaction.append(table, flags)
    return flags


def _flag_stored_claims(transaction: Transaction, flagged: DataFrame) -> DataFrame:
    flags = record_flags(transaction, flagged)
    transaction.rewrite(CLAIMS, flags, partial(mark_suspected, flagged=flags))
    return flags


def run_fraud_check(
    warehouse: Warehouse, run_at: datetime, rules: FraudRules = DEFAULT_RULES
) -> FraudCheckResult:
    """Flag open claims that score above the threshold, mark them as suspected and audit the change, in one commit.

    Flagged claims are no longer open, so a rerun flags nothing. A reopened claim is flagged again.
    """
    flagged = rules.flag(scoring_candidates(warehouse.tables)).withColumn(
        "flagged_at", timestamp(run_at)
    )
    with warehouse.transaction() as transaction:
        flags = _flag_stored_claims(transaction, flagged)
    result = FraudCheckResult(
        flags.select(FLAGGED_CLAIMS.columns), completed_at=datetime.now()
    )
    logger.info(result.message)
    return result


def run_weekly_checks(
    warehouse: Warehouse,
    until: datetime,
    rules: FraudRules = DEFAULT_RULES,
    first_run: datetime = FIRST_WEEKLY_RUN,
) -> list[datetime]:
    """Run the weekly checks due after the last completed one, up to `until`, and return their scheduled times.

    Each run covers the claims filed before its run date. All due runs are processed in one pass and one commit.
    """
    last_completed = warehouse.progress(WEEKLY_RUNS.name)
    next_run = (
        datetime.fromisoformat(last_completed) + _WEEK if last_completed else first_run
    )
    due_runs = [
        next_run + run_index * _WEEK
        for run_index in range((until - next_run) // _WEEK + 1)
    ]
    if not due_runs:
        return due_runs
    with warehouse.transaction() as transaction:
        flags = _flag_stored_claims(
            transaction, _backfill_flagged_claims(warehouse.tables, due_runs, rules)
        )
        counts = flags.groupBy(col("flagged_at").alias("run_at")).count()
        runs = warehouse.spark.range(len(due_runs), numPartitions=1).select(
            _run_time(next_run, col("id")).alias("run_at")
        )
        transaction.append(
            WEEKLY_RUNS,
            runs.join(counts, "run_at", "left").withColumn(
                "claims_flagged", zero_if_null("count")
            ),
        )
        transaction.mark(WEEKLY_RUNS.name, due_runs[-1].isoformat())
    return due_runs


def _run_time(first_run: datetime, run_index: Column) -> Column:
    return timestamp(first_run) + make_dt_interval((run_index * _WEEK.days).cast("int"))


def _backfill_flagged_claims(
    tables: Tables, due_runs: list[datetime], rules: FraudRules
) -> DataFrame:
    """Return the claims that `due_runs` would flag if run sequentially, each scored as of its run.

    Only the policy's claim count changes between runs, and it never decreases. A claim can therefore be flagged
    in only two runs: the first that includes it, or the one in which its policy reaches `min_claims`.
    """
    week_offset = (
        floor(datediff("claim_date", lit(due_runs[0].date())) / _WEEK.days) + 1
    )
    filed_claims = tables.claims.filter(
        col("claim_date") < due_runs[-1].date()
    ).withColumn("run", greatest(week_offset, lit(0)))

    # These windows run over pre-aggregated data, with one row per policy and run.
    policy_window = Window.partitionBy("policy_id")
    has_min_claims = col("claim_count") >= rules.min_claims
    policy_runs = (
        filed_claims.groupBy("policy_id", "run")
        .agg(F.count("*").alias("arrivals"), bool_or(is_open()).alias("any_open"))
        .withColumn("claim_count", F.sum("arrivals").over(policy_window.orderBy("run")))
        .withColumn(
            "crowded",
            F.min(when(has_min_claims, struct("run", "claim_count"))).over(
                policy_window
            ),
        )
        .filter("any_open")
        .join(
            tables.policies.select("policy_id", "coverage_amount", "start_date"),
            "policy_id",
        )
    )
    initial_scores = rules.score(
        skew_join(
            filed_claims.filter(is_open()),
            policy_runs,
            ["policy_id", "run"],
            spread_by="claim_id",
        )
    )
    needs_rescore = (col("risk_score") <= rules.flag_above) & (
        col("crowded.run") > col("run")
    )
    scoring_columns = {
        name: when(needs_rescore, col(f"crowded.{name}")).otherwise(col(name))
        for name in ("run", "claim_count")
    }
    return rules.flag(initial_scores.withColumns(scoring_columns)).withColumn(
        "flagged_at", _run_time(due_runs[0], col("run"))
    )
