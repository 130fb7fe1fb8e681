"""Graph analysis of customers who share a phone number, or a name and date of birth."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    posexplode,
    struct,
)

from claimlens.concurrency import run_concurrently
from claimlens.functions.numbers import zero_if_null, total
from claimlens.functions.text import folded, normalize_phone
from claimlens.operators.frames import union_all
from claimlens.operators.graph import (
    EDGES_PER_BLOCK,
    connected_components,
    nearest_seeds,
)
from claimlens.operators.joins import skew_join
from claimlens.plans.analytics.premiums import policyholder_totals
from claimlens.plans.links import verdicts
from claimlens.plans.views.customers import max_scores_per_customer
from claimlens.sources.scratch import materialize
from claimlens.sources.tables import Tables


def shared_identities(customers: DataFrame) -> DataFrame:
    """Return customers who share an identity (phone, or name and date of birth) with another customer.

    `a` and `b` are the ids of a customer's shared identities, and are equal if there is only one. This gives
    a graph whose nodes are identities and whose edges are the few customers with two shared identities.
    A broker's phone number is therefore a single node, no matter how many customers use it.
    """
    name_dob_key = concat_ws(" ", col("dob").cast("string"), folded("full_name"))
    identities = posexplode(array(normalize_phone("phone"), name_dob_key)).alias(
        "kind", "value"
    )
    customer_identities = customers.select("customer_id", identities).dropna()
    shared = (
        customer_identities.groupBy("kind", "value")
        .agg(
            (F.min("customer_id") * 2 + col("kind")).alias("identity"),
            count("*").alias("holders"),
        )
        .filter(col("holders") > 1)
    )
    return materialize(
        skew_join(
            customer_identities, shared, ["kind", "value"], spread_by="customer_id"
        )
        .groupBy("customer_id")
        .agg(F.min("identity").alias("a"), F.max("identity").alias("b"))
    )


def _distinct_edges(linked_customers: DataFrame) -> DataFrame:
    return linked_customers.filter(col("a") != col("b")).select("a", "b").distinct()


def customer_rings(tables: Tables, edges_per_block: int = EDGES_PER_BLOCK) -> DataFrame:
    """Return each linked customer's ring (connected component, keyed by its lowest customer id) and ring totals."""
    linked_customers = shared_identities(tables.customers)
    components = connected_components(
        _distinct_edges(linked_customers), edges_per_block
    ).withColumnRenamed("node", "a")
    members = materialize(
        skew_join(
            linked_customers, components, "a", "left", spread_by="customer_id"
        ).select("customer_id", coalesce("component", "a").alias("component"))
    )
    rings = (
        members.join(policyholder_totals(tables), "customer_id", "left")
        .groupBy("component")
        .agg(
            F.min("customer_id").alias("ring_id"),
            count("*").alias("ring_size"),
            zero_if_null(F.sum("total_claims")).alias("ring_claims"),
            zero_if_null(F.sum("fraud_cases")).alias("ring_fraud_cases"),
            zero_if_null(total("claimed_eur")).alias("ring_claimed_eur"),
        )
    )
    return skew_join(members, rings, "component", spread_by="customer_id").drop(
        "component"
    )


def fraud_proximity(
    tables: Tables, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each reachable customer's nearest confirmed-fraud customer and hop count, breaking ties by lowest id."""
    labeled_customers = max_scores_per_customer(
        tables, verdicts(tables.fraud_flags).filter(col("label") == 1)
    )
    fraud_customers, linked_customers = run_concurrently(
        labeled_customers.sparkSession,
        [
            partial(
                materialize,
                labeled_customers.filter(col("label") == 1).select("customer_id"),
            ),
            partial(shared_identities, tables.customers),
        ],
    )
    customer_nodes = linked_customers.select(
        "customer_id", explode(array_distinct(array("a", "b"))).alias("node")
    )
    seeds = (
        customer_nodes.join(fraud_customers, "customer_id")
        .groupBy("node")
        .agg(F.min("customer_id").alias("label"))
    )
    node_hops = nearest_seeds(_distinct_edges(linked_customers), seeds, edges_per_block)

    # An identity has the lowest hop count among its customers, so each of them is at most one hop further.
    paths = skew_join(
        customer_nodes, node_hops, "node", spread_by="customer_id"
    ).withColumn("hops", col("hops") + 1)
    zero_hop_paths = fraud_customers.withColumns(
        {"hops": lit(0), "label": col("customer_id")}
    )
    return (
        union_all([paths, zero_hop_paths])
        .groupBy("customer_id")
        .agg(F.min(struct("hops", "label")).alias("nearest"))
        .select(
            "customer_id",
            "nearest.hops",
            col("nearest.label").alias("nearest_customer_id"),
        )
    )
