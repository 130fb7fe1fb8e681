"""Streaming jobs over typed claims: the incremental fraud check and the monthly KPIs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from claimlens.functions.dates import month_label, month_start, timestamp
from claimlens.functions.measures import claim_rates, claim_totals, merged_claim_totals
from claimlens.functions.numbers import TOTAL
from claimlens.jobs.fraud_check import mark_suspected, record_flags
from claimlens.operators.frames import union_all
from claimlens.operators.pruning import KeySet
from claimlens.plans.fraud.rules import DEFAULT_RULES, FraudRules, is_open
from claimlens.plans.links import join_on_policy_id
from claimlens.schema import CLAIMS, POLICIES, Table, unconstrained_fields
from claimlens.sources.scratch import materialize
from claimlens.sources.warehouse import Transaction, Warehouse
from claimlens.streaming.runner import start_stream
from claimlens.streaming.state import SortedCopy, StateTable

_CLAIMS_BY_ID = replace(CLAIMS, clustered_by="claim_id")
# Fraud check state: each batch's claim count per policy, and the open claims that a higher count would flag.
_CLAIM_COUNTS = Table(
    "claim_counts",
    fields=unconstrained_fields(policy_id="bigint", claim_count="bigint"),
    clustered_by="policy_id",
)
_SCORING_FIELDS = CLAIMS.pick(
    "policy_id",
    *CLAIMS.key,
    "claim_amount",
    "approved_amount",
    "status",
    "resolution_date",
)
# A `balance` of 1 adds a claim and -1 retracts it, which keeps the table append-only.
_AT_RISK_ENTRIES = Table(
    "at_risk_entries",
    fields=_SCORING_FIELDS + unconstrained_fields(balance="bigint"),
    clustered_by="policy_id",
)
MONTHLY_KPIS = Table(
    "monthly_kpis",
    key=("month", "policy_type"),
    fields=unconstrained_fields(
        month="string",
        policy_type="string",
        total_claims="bigint",
        fraud_cases="bigint",
        fraud_rate_pct="double",
        total_claimed_eur=TOTAL,
        total_approved_eur=TOTAL,
        revenue_at_risk_eur=TOTAL,
    ),
)


def _count_claims_per_policy(claims: DataFrame) -> DataFrame:
    return claims.groupBy("policy_id").agg(count("*").alias("claim_count"))


def _sum_claim_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("policy_id").agg(F.sum("claim_count").alias("claim_count"))


def _to_balance_entries(claims: DataFrame, balance: int) -> DataFrame:
    return claims.withColumn("balance", lit(balance).cast("bigint")).select(
        _AT_RISK_ENTRIES.columns
    )


def _net_balance_entries(entries: DataFrame) -> DataFrame:
    """Sum the balances per claim and drop the entries that net to zero."""
    net_entries = entries.groupBy(*(field.name for field in _SCORING_FIELDS)).agg(
        F.sum("balance").alias("balance")
    )
    return net_entries.filter(col("balance") != 0)


def _filter_at_risk_claims(candidates: DataFrame, rules: FraudRules) -> DataFrame:
    """Return the open claims that would be flagged once their policy reaches the claim count threshold."""
    return rules.flag(candidates.withColumn("claim_count", lit(rules.min_claims)))


def _rebuild_state_if_stale(
    transaction: Transaction, policy_terms: DataFrame, rules: FraudRules
) -> None:
    """Rebuild the fraud check state from the stored claims if the claims, policies or rules have changed."""
    warehouse = transaction.warehouse
    is_stale = warehouse.changed_since(
        warehouse.progress(_CLAIM_COUNTS.name), CLAIMS, POLICIES
    )
    if warehouse.paths(CLAIMS) and (
        is_stale or warehouse.progress(_AT_RISK_ENTRIES.name) != repr(rules)
    ):
        stored_claims = warehouse.read(CLAIMS)
        with warehouse.transaction() as rebuild:
            rebuild.replace(_CLAIM_COUNTS, _count_claims_per_policy(stored_claims))
            rebuild.replace(
                _AT_RISK_ENTRIES,
                _to_balance_entries(
                    _filter_at_risk_claims(
                        join_on_policy_id(
                            stored_claims.filter(is_open()), policy_terms
                        ),
                        rules,
                    ),
                    1,
                ),
            )
    transaction.mark_current(_CLAIM_COUNTS)
    transaction.mark(_AT_RISK_ENTRIES.name, repr(rules))


def incremental_fraud_check(
    claims: DataFrame,
    policies: DataFrame,
    warehouse: Warehouse,
    clock: Callable[[], datetime] = datetime.now,
    rules: FraudRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Append incoming claims, which must be new, to the warehouse and run the fraud check on their policies.

    A new claim can bring a policy to the claim count threshold, which may also flag its earlier open claims. Each batch
    looks up terms, counts and at-risk claims only for the policies it references, and reads no other history. At-risk
    claims are stored in separate files, so flagging one later rewrites only those files.

    The state is rebuilt if another job has changed claims or policies, or the rules differ. `clock` supplies the
    `flagged_at` timestamp for each batch.
    """
    policy_terms = policies.select("policy_id", "coverage_amount", "start_date")
    terms_lookup = SortedCopy("policy_terms", policy_terms, "policy_id")
    join_keys = list(CLAIMS.key)

    def check_batch(transaction: Transaction, batch: DataFrame) -> None:
        _rebuild_state_if_stale(transaction, policy_terms, rules)
        policy_ids = KeySet(batch, "policy_id")
        batch_counts = _count_claims_per_policy(batch)
        batch_terms, stored_counts, at_risk_entries = (
            policy_ids.fetch(df, spread_by=df.columns)
            for df in (
                terms_lookup.read(transaction),
                warehouse.read(_CLAIM_COUNTS),
                warehouse.read(_AT_RISK_ENTRIES),
            )
        )
        new_entries = _to_balance_entries(batch.filter(is_open()), 1).withColumn(
            "is_earlier", lit(False)
        )
        open_claims = new_entries.unionByName(
            _net_balance_entries(at_risk_entries).withColumn("is_earlier", lit(True))
        )
        terms_with_counts = batch_terms.join(
            _sum_claim_counts(stored_counts.unionByName(batch_counts)), "policy_id"
        )
        candidates = materialize(join_on_policy_id(open_claims, terms_with_counts))

        flags = record_flags(
            transaction,
            rules.flag(candidates).withColumn("flagged_at", timestamp(clock())),
        )
        retroactive_flags = flags.filter("is_earlier")
        new_at_risk = _filter_at_risk_claims(
            candidates.filter(~col("is_earlier")).join(flags, join_keys, "left_anti"),
            rules,
        )
        transaction.rewrite(
            _CLAIMS_BY_ID, retroactive_flags, partial(mark_suspected, flagged=flags)
        )
        transaction.append(
            _CLAIMS_BY_ID,
            mark_suspected(batch.join(new_at_risk, join_keys, "left_anti"), flags),
        )
        transaction.append(
            _CLAIMS_BY_ID, batch.join(new_at_risk, join_keys, "left_semi")
        )
        transaction.append(_CLAIM_COUNTS, batch_counts)
        transaction.append(
            _AT_RISK_ENTRIES,
            _to_balance_entries(new_at_risk, 1).union(
                _to_balance_entries(retroactive_flags, -1)
            ),
        )

    state_tables = [
        StateTable(_CLAIM_COUNTS, _sum_claim_counts),
        StateTable(_AT_RISK_ENTRIES, _net_balance_entries),
    ]
    return start_stream(
        claims, warehouse, "fraud_check", check_batch, every, state_tables
    )


def stream_monthly_kpis(
    claims: DataFrame,
    policies: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each batch's totals into MONTHLY_KPIS, regardless of how late its claims arrive.

    The totals are additive, so no separate state is needed. Claims on unknown policies get a null `policy_type`.
    """

    def update_kpis(transaction: Transaction, batch: DataFrame) -> None:
        batch_totals = (
            join_on_policy_id(
                batch, policies.select("policy_id", "policy_type"), "left"
            )
            .groupBy(month_start("claim_date").alias("month"), "policy_type")
            .agg(*claim_totals())
            .withColumn("month", month_label("month"))
        )
        partial_totals = union_all([batch_totals, warehouse.read(MONTHLY_KPIS)])
        totals = partial_totals.groupBy(*MONTHLY_KPIS.key).agg(*merged_claim_totals())
        transaction.replace(MONTHLY_KPIS, totals.withColumns(claim_rates()))

    input_cols = (
        "claim_id",
        "policy_id",
        "claim_date",
        "claim_amount",
        "approved_amount",
        "status",
    )
    return start_stream(
        claims.select(*input_cols), warehouse, "monthly_kpis", update_kpis, every
    )
