"""Renewal chains that link each policy to its previous terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from claimlens.functions.numbers import TOTAL, zero_if_null
from claimlens.operators.frames import evaluate_once, union_all
from claimlens.operators.joins import skew_join
from claimlens.plans.links import policies_with_totals
from claimlens.sources.scratch import materialize
from claimlens.sources.tables import Tables

_RENEWAL_KEYS = ["customer_id", "policy_type"]
_TERM_COLUMNS = ["policy_id", "start_date", "total_claims", "total_claimed_eur"]
_CHAIN_SCHEMA = (
    "struct<policy_id: bigint, previous_policy_id: bigint, first_policy_id: bigint, covered_since: date, "
    f"term_number: bigint, chain_claims: bigint, chain_claimed_eur: {TOTAL}>"
)


def _extend_chain(chain: Column, term: Column) -> Column:
    """Extend the predecessor's `chain` with `term`, or start a new chain if `chain` is null."""
    return struct(
        term.policy_id,
        chain.policy_id,
        coalesce(chain.first_policy_id, term.policy_id),
        coalesce(chain.covered_since, term.start_date),
        zero_if_null(chain.term_number) + 1,
        zero_if_null(chain.chain_claims) + term.total_claims,
        zero_if_null(chain.chain_claimed_eur) + term.total_claimed_eur,
    ).cast(_CHAIN_SCHEMA)


def policy_renewal_chains(tables: Tables) -> DataFrame:
    """Return each policy with its predecessor, the first term of its chain, and cumulative claim totals.

    A predecessor has the same customer and policy type and ends the day before the policy starts.
    Ties are broken by lowest policy id.
    """
    terms = materialize(
        policies_with_totals(tables).select(*_RENEWAL_KEYS, *_TERM_COLUMNS, "end_date")
    )
    chains = _build_chains(
        _find_renewed_policies(terms).join(terms.select(_TERM_COLUMNS), "policy_id")
    )
    joined = skew_join(
        terms, chains, [*_RENEWAL_KEYS, "start_date"], "left", spread_by="policy_id"
    )
    return joined.select(
        _extend_chain(col("chain"), struct(*_TERM_COLUMNS)).alias("chain")
    ).select("chain.*")


def _find_renewed_policies(terms: DataFrame) -> DataFrame:
    """Return the policies that were renewed, at most one per customer, policy type and `renews_on` date."""
    starts = terms.select(
        *_RENEWAL_KEYS,
        col("start_date").alias("renews_on"),
        lit(True).alias("is_renewed"),
    )
    ends = terms.filter(col("start_date") <= col("end_date")).select(
        *_RENEWAL_KEYS, date_add("end_date", 1).alias("renews_on"), "policy_id"
    )
    return (
        union_all([starts, ends])
        .groupBy(*_RENEWAL_KEYS, "renews_on")
        .agg(when(bool_or("is_renewed"), F.min("policy_id")).alias("policy_id"))
        .dropna()
    )


def _build_chains(renewed_policies: DataFrame) -> DataFrame:
    """Build the `chain` that each renewal extends, keyed by the renewal's customer, policy type and `start_date`.

    Each group has at most one renewed term per day, so the collected array is bounded by the date range
    even for the largest fleet. A single fold in date order resolves chains of any length, whereas pointer
    jumping would reshuffle all chains O(log n) times, where n is the length of the longest.
    """

    def append_chain(acc: Column, term: Column) -> Column:
        previous_chain = get(
            acc, array_position("start_date", term.start_date).cast("int") - 1
        )
        return concat(acc, array(_extend_chain(previous_chain, term)))

    return (
        renewed_policies.groupBy(_RENEWAL_KEYS)
        .agg(
            sort_array(collect_list(struct("renews_on", *_TERM_COLUMNS))).alias("terms")
        )
        .transform(evaluate_once, {"start_date": col("terms.renews_on")})
        .withColumn(
            "chain",
            aggregate("terms", array().cast(f"array<{_CHAIN_SCHEMA}>"), append_chain),
        )
        .select(*_RENEWAL_KEYS, inline(arrays_zip("start_date", "chain")))
    )
