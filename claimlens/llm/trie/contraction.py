"""Subtree sums over a forest using parallel tree contraction (Miller and Reif, 1985).

Each round rakes all leaves into their parents, then compresses chains by splicing out non-adjacent single-child nodes.
The forest shrinks by a constant fraction per round, so the number of rounds is logarithmic in its size regardless of
depth. Expansion replays the rounds in reverse to compute each spliced node's total from its child's total.

Each remaining node has two structs of partial sums: `below` holds its own values plus everything raked into it, and
`above` holds everything spliced out between it and its current parent. Children are aggregated by parent and every
join is on unique keys, so even a node with a third of the forest as its children causes no skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
)

from claimlens.functions.numbers import zero_if_null
from claimlens.sources.scratch import materialize


def _sum_structs(names: Sequence[str], *struct_cols: str) -> Column:
    """Sum struct columns field by field, treating nulls as zero."""
    zero = lit(0).cast("bigint")
    return struct(
        *(
            sum((zero_if_null(F.col(col)[name]) for col in struct_cols), zero).alias(
                name
            )
            for name in names
        )
    )


def _rake(forest: DataFrame, names: Sequence[str]) -> DataFrame:
    """Merge leaves into their parents and return the internal nodes. If one child remains, `heir` identifies it."""
    is_leaf = F.col("n_children") == 0
    contribution = _sum_structs(names, "below", "above")
    child_stats = forest.groupBy(F.col("parent").alias("node")).agg(
        count_if(~is_leaf).alias("n_children"),
        F.max(when(~is_leaf, struct("node", "above"))).alias("heir"),
        struct(
            *(F.sum(when(is_leaf, contribution[name])).alias(name) for name in names)
        ).alias("raked"),
    )
    internal_nodes = (
        forest.filter(~is_leaf).drop("n_children").join(child_stats, "node")
    )
    return internal_nodes.withColumn(
        "below", _sum_structs(names, "below", "raked")
    ).drop("raked")


def _should_splice(seed: int) -> Column:
    """Return a predicate for single-child nodes that rank below both their parent and their child.

    The rank is the number of trailing zero bits in the depth, which halves an unbroken chain in every round. A hash
    breaks ties.
    """

    def rank(node_col: str) -> Column:
        depth = F.col(node_col)["depth"]
        trailing_zeros = bit_count(depth.bitwiseAND(-depth) - 1)
        return struct(
            trailing_zeros.alias("zeros"), xxhash64(node_col, lit(seed)).alias("coin")
        )

    in_chain = (F.col("n_children") == 1) & F.col("parent").isNotNull()
    return (
        in_chain & (rank("node") < rank("parent")) & (rank("node") < rank("heir.node"))
    )


def _compress(raked: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove each `spliced` node, attaching its child to the grandparent and adding its sums to the child's `above`."""
    child_updates = raked.filter("spliced").select(
        "heir.node",
        F.col("parent").alias("grandparent"),
        _sum_structs(names, "below", "above").alias("inherited"),
    )
    return (
        raked.filter(~F.col("spliced"))
        .join(child_updates, "node", "left")
        .withColumns(
            {
                "parent": coalesce("grandparent", "parent"),
                "above": _sum_structs(names, "above", "inherited"),
            }
        )
        .select("node", "parent", "n_children", "below", "above")
    )


def contract(forest: DataFrame, names: Sequence[str]) -> list[DataFrame]:
    """Contract the forest to its roots and return each round's materialized, raked forest with a `spliced` flag."""
    rounds = []
    while not rounds or not rounds[-1].filter(F.col("n_children") > 0).isEmpty():
        rounds.append(
            materialize(
                _rake(forest, names).withColumn(
                    "spliced", _should_splice(seed=len(rounds))
                )
            )
        )
        forest = _compress(rounds[-1], names)
    return rounds


def _leaf_totals(forest: DataFrame) -> DataFrame:
    return forest.filter(F.col("n_children") == 0).select(
        "node", F.col("below").alias("total")
    )


def _expand(rounds: list[DataFrame], names: Sequence[str]) -> DataFrame:
    """Replay the rounds in reverse to compute the `total` of every node in the first round.

    A spliced node's child is never spliced in the same round, so its total is available when needed.
    """
    totals = _leaf_totals(rounds[-1])
    for raked in reversed(rounds[:-1]):
        totals = totals.union(_leaf_totals(raked))
        spliced = raked.filter("spliced").select(
            "node", "below", "heir.above", F.col("heir.node").alias("heir")
        )
        with_child_total = spliced.join(
            totals.withColumnRenamed("node", "heir"), "heir"
        )
        total = _sum_structs(names, "below", "above", "total").alias("total")
        totals = materialize(totals.union(with_child_total.select("node", total)))
    return totals


def subtree_totals(nodes: DataFrame, names: Sequence[str]) -> DataFrame:
    """Sum the integer columns `names` over each node's subtree, including the node itself. Nulls count as 0.

    `nodes` has one row per `node` (a struct with a `depth` field), with `parent` (null for a root) and `n_children`.
    """
    node_values = nodes.select(
        "node", "parent", "n_children", struct(*names).alias("below")
    )
    forest = node_values.withColumns(
        {"below": _sum_structs(names, "below"), "above": _sum_structs(names)}
    )
    return (
        _leaf_totals(forest)
        .union(_expand(contract(forest, names), names))
        .select("node", "total.*")
    )
