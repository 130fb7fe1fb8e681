"""Tests that the skew-safe operators match native Spark results while balancing work across partitions."""

import random
import statistics
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    ntile,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from claimlens.catalog import get_all_queries
from claimlens.operators import ordered
from claimlens.operators.graph import connected_components, nearest_seeds
from claimlens.operators.joins import skew_join
from claimlens.operators.sampling import stratified_sample
from claimlens.operators.skew import find_hot_keys
from tests.compare import assert_same_rows, sorted_values, values

ROW_COUNT = 6000


@pytest.fixture(scope="module")
def wide(sharded):
    session = sharded.newSession()
    for config_key in (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.coalescePartitions.enabled",
    ):
        session.conf.set(config_key, sharded.conf.get(config_key))
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture(scope="module")
def skewed(wide):
    """Return skewed rows (1/3 on key 0, 1/6 on key 1) with some null values and a pseudorandom sort key, `turn`."""
    return wide.range(ROW_COUNT).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN 1 ELSE id % 997 + 2 END AS key",
        "nullif(pmod(hash(id), 50) - 10, 7) AS value",
        "xxhash64(id) AS turn",
    )


def get_max_partition_fraction(df):
    partition_sizes = Counter(
        row[-1] for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


def test_hot_keys_are_detected_and_split_proportionally(skewed):
    assert sorted(find_hot_keys(skewed.select("key")).pieces.values()) == [16, 32]
    assert not find_hot_keys(skewed.select("id"))
    assert not find_hot_keys(skewed.filter("id < 0").select("key"))


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_skew_join_matches_native_join(wide, skewed, how):
    left_df = skewed.withColumn("key", when(col("id") % 10 != 4, col("key")))
    lookup_df = (
        wide.range(1500)
        .filter("id % 4 != 1")
        .selectExpr("nullif(id % 1200, 8) AS key", "id AS detail")
    )
    assert_same_rows(
        skew_join(left_df, lookup_df, "key", how, spread_by="value"),
        left_df.join(lookup_df, "key", how),
    )


def test_skew_join_distributes_hot_key_across_partitions(wide, skewed):
    lookup_df = wide.range(1000).selectExpr("id AS key", "-id AS detail")
    assert get_max_partition_fraction(skewed.join(lookup_df, "key")) > 1 / 3
    assert (
        get_max_partition_fraction(skew_join(skewed, lookup_df, "key", spread_by="id"))
        < 1 / 6
    )


def test_row_numbers_and_ntiles_match_global_window(skewed):
    df = skewed.filter("id > 1")
    order_by = [desc("value"), col("id")]
    numbered_df, row_count = ordered.add_row_numbers(df, order_by)
    window = Window.orderBy(order_by)
    expected_df = df.withColumns(
        {"position": row_number().over(window), "tile": ntile(4).over(window)}
    )
    assert sorted_values(
        numbered_df.withColumn("tile", ordered.tile(col("position"), row_count, 4))
    ) == sorted_values(expected_df)


def test_scan_groups_matches_native_windows_and_distributes_hot_groups(skewed):
    value = col("value")
    scans = {
        "count": ordered.count_before(),
        "size": ordered.group_size(),
        "sum": ordered.sum_before(value),
        "max": ordered.max_before(value),
        "min": ordered.min_before(value),
        "previous": ordered.previous_row("value"),
        "next": ordered.next_row("value"),
    }
    window = Window.partitionBy("key").orderBy(desc("turn"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_columns = {
        "count": row_number().over(window) - 1,
        "size": count("*").over(Window.partitionBy("key")),
        "sum": coalesce(F.sum(value).over(preceding_window), lit(0)),
        "max": F.max(value).over(preceding_window),
        "min": F.min(value).over(preceding_window),
        "previous": lag(struct(value)).over(window),
        "next": lead(struct(value)).over(window),
    }
    actual_df = ordered.scan_groups(skewed, "key", [desc("turn")], scans)
    assert sorted_values(actual_df) == sorted_values(
        skewed.withColumns(expected_columns)
    )
    assert get_max_partition_fraction(actual_df) < 1 / 6


def test_medians_are_exact(skewed):
    groups = defaultdict(list)
    for key, value in values(skewed.dropna(), "key", "value"):
        groups[key].append(value)
    histogram_df = skewed.dropna().groupBy("key", "value").count()
    medians = dict(values(ordered.exact_median(histogram_df, "key", "value", "count")))
    assert medians == {
        key: statistics.median(group_values) for key, group_values in groups.items()
    }


def test_stratified_sample_selects_lowest_hashes_per_stratum(skewed):
    stratum = Window.partitionBy("key")
    rank = row_number().over(stratum.orderBy(xxhash64(lit(5), "id")))
    expected_df = skewed.withColumn(
        "drawn", rank <= ceil(count("*").over(stratum) / 7)
    ).filter("drawn")
    assert sorted_values(
        stratified_sample(skewed, "key", "id", one_in=7, seed=5), "id"
    ) == sorted_values(expected_df, "id")


@pytest.fixture(scope="module")
def graph(spark):
    """Build a graph with a long path, a star, random edges and a self-loop. Node IDs exceed double precision."""
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(120)]
        + [(300, n) for n in range(200, 300)]
        + [(-7, -7)]
    )
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(130)]
    edges = [(a + 2**60, b + 2**60) for a, b in edges]
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges))))), adjacency


def breadth_first_search(adjacency, seeds):
    visited, frontier, hops = {}, dict(seeds), 0
    while frontier:
        visited |= {node: (label, hops) for node, label in frontier.items()}
        candidates = sorted(
            (
                (label, dst)
                for src, label in frontier.items()
                for dst in adjacency.get(src, ())
            ),
            reverse=True,
        )
        frontier, hops = {
            dst: label for label, dst in candidates if dst not in visited
        }, hops + 1
    return visited


@pytest.mark.parametrize("edges_per_block", [40, 10_000])
def test_connected_components_match_bfs_for_any_block_size(graph, edges_per_block):
    edges_df, adjacency = graph
    nodes_by_component = defaultdict(list)
    for node, component in values(connected_components(edges_df, edges_per_block)):
        nodes_by_component[component].append(node)
    assert sum(map(len, nodes_by_component.values())) == len(adjacency)
    for component, nodes in nodes_by_component.items():
        assert sorted(nodes) == sorted(breadth_first_search(adjacency, {component: 0}))


@pytest.mark.parametrize("edges_per_block", [220, 10_000])
def test_nearest_seeds_match_bfs_for_any_block_size(spark, graph, edges_per_block):
    edges_df, adjacency = graph
    seeds = {
        n + 2**60: 2**61 - n
        for n in [*range(0, 121, 8), 250, *range(400, 700, 9), 9999]
    }
    seeds_df = spark.createDataFrame(
        pa.table({"node": list(seeds), "label": list(seeds.values())})
    )
    actual = sorted_values(
        nearest_seeds(edges_df, seeds_df, edges_per_block), "node", "label", "hops"
    )
    assert actual == sorted(
        (node, *rest) for node, rest in breadth_first_search(adjacency, seeds).items()
    )


def test_nearest_seeds_traverses_long_chain_across_blocks_in_few_jobs(spark):
    num_edges = 100_000
    hash_id = lambda position: xxhash64(position.cast("bigint"))
    edges_df = spark.range(num_edges).select(
        hash_id(col("id")).alias("a"), hash_id(col("id") + 1).alias("b")
    )
    seeds_df = (
        spark.sql(f"VALUES (0, 9L), ({num_edges}, 3L)")
        .select(hash_id(col("col1")), "col2")
        .toDF("node", "label")
    )
    spark.sparkContext.setJobGroup("chain", "")
    actual_df = nearest_seeds(edges_df, seeds_df, edges_per_block=30_000)
    job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup("chain")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # The middle node is equidistant from both seeds; ties resolve to the lower label.
    expected_df = spark.range(num_edges + 1).selectExpr(
        "xxhash64(id) AS node",
        f"if(2 * id < {num_edges}, 9L, 3L) AS label",
        f"least(id, {num_edges} - id) AS hops",
    )
    assert_same_rows(actual_df, expected_df)
    assert len(job_ids) < 300


@pytest.mark.parametrize("name", ["claim_velocity", "risk_gauge"])
def test_query_samples_each_table_key_for_skew_only_once(
    sharded, awkward_dir, monkeypatch, name
):
    df_class, sampled_dfs = type(sharded.range(1)), []
    original_sample = df_class.sample
    monkeypatch.setattr(
        df_class,
        "sample",
        lambda df, *args, **kwargs: sampled_dfs.append(df)
        or original_sample(df, *args, **kwargs),
    )
    get_all_queries()[name](sharded, awkward_dir)
    assert sampled_dfs and len({df.semanticHash() for df in sampled_dfs}) == len(
        sampled_dfs
    )
