"""Row numbers, medians and ordered scans that avoid moving a whole table or group into a single task.

All three range-partition the sorted rows, process each partition independently and then add the
contribution of the preceding partitions, using one summary row per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from claimlens.functions.numbers import ColumnOrName, zero_if_null
from claimlens.operators.frames import ColumnNames, select_key_columns, to_name_list
from claimlens.operators.skew import find_hot_keys
from claimlens.sources.scratch import materialize


def _range_partition(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition by `order_by`, adding the partition ID `_range` and `_tick`, consecutive within a partition.

    Spark picks range boundaries by sampling, so the result is materialized to keep them stable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_tick": monotonically_increasing_id()}
        )
    )


class NumberedRows(NamedTuple):
    rows: DataFrame
    size: int


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str = "position"
) -> NumberedRows:
    """Add a global, 1-based row number in `order_by` order. The rows are materialized to avoid recomputation."""
    partitioned_df = _range_partition(df, order_by)
    partition_stats = (
        partitioned_df.groupBy("_range").agg(count("*"), F.min("_tick")).collect()
    )
    offsets = [0] * (max((row[0] for row in partition_stats), default=0) + 1)
    total_rows = 0
    for partition_id, row_count, first_row_id in sorted(partition_stats):
        offsets[partition_id] = total_rows + 1 - first_row_id
        total_rows += row_count
    row_number = col("_tick") + lit(offsets)[col("_range")]
    return NumberedRows(
        partitioned_df.withColumn(name, row_number).drop("_range", "_tick"), total_rows
    )


def tile(row_number: Column, total_rows: int, num_tiles: int) -> Column:
    """Compute SQL's NTILE from a row number. The first `total_rows % num_tiles` tiles get one extra row."""
    upper_bounds = [
        i * (total_rows // num_tiles) + min(i, total_rows % num_tiles)
        for i in range(1, num_tiles)
    ]
    return sum(((row_number > bound).cast("bigint") for bound in upper_bounds), lit(1))


@dataclass(frozen=True)
class Scan:
    """A window function that can be computed per range partition.

    `over` is applied to `value` within each partition, and again to the per-partition `summary` values
    across the group's partitions. `combine` merges the two results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def _before(
    aggregate: Callable[[Column], Column],
) -> Callable[[Column, WindowSpec], Column]:
    return lambda value, window: aggregate(value).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def sum_before(value: Column) -> Scan:
    """Sum `value` over the group's preceding rows, returning 0 if there are none."""
    return Scan(
        value,
        _before(F.sum),
        F.sum,
        lambda local, carry: zero_if_null(local) + zero_if_null(carry),
    )


def count_before() -> Scan:
    return sum_before(lit(1))


def group_sum(value: Column) -> Scan:
    """Sum `value` over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return Scan(
        value,
        lambda value, window: F.sum(value).over(window.rowsBetween(*unbounded_frame)),
        F.sum,
        lambda local, carry: coalesce(carry, local),
    )


def group_size() -> Scan:
    return group_sum(lit(1))


def max_before(value: Column) -> Scan:
    return Scan(value, _before(F.max), F.max, greatest)


def min_before(value: Column) -> Scan:
    return Scan(value, _before(F.min), F.min, least)


def previous_row(*columns: str) -> Scan:
    """Get the previous row's `columns` as a struct (lag), or null for the group's first row."""
    return Scan(
        struct(*columns),
        lambda value, window: lag(value).over(window),
        lambda value: max_by(value, "_tick"),
        coalesce,
    )


def next_row(*columns: str) -> Scan:
    """Get the next row's `columns` as a struct (lead), or null for the group's last row."""
    return Scan(
        struct(*columns),
        lambda value, window: lead(value).over(window),
        lambda value: min_by(value, "_tick"),
        coalesce,
    )


def scan_groups(
    df: DataFrame,
    group_by: ColumnNames,
    order_by: Sequence[ColumnOrName],
    scans: Mapping[str, Scan],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add one column per scan, computed over each group's rows sorted by `order_by`, which must have no ties.

    Unskewed groups use a regular window, while hot groups are range-partitioned. Hot keys are detected in
    `probe` if given, a cheaper DataFrame with some or all of the `group_by` columns. Group keys must not be null.
    """
    group_by = to_name_list(group_by)
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    window_exprs = {
        name: scan.combine(scan.over(scan.value, window), lit(None))
        for name, scan in scans.items()
    }
    hot_keys = find_hot_keys(
        select_key_columns(df if probe is None else probe, group_by)
    )
    if not hot_keys:
        return df.withColumns(window_exprs)
    unskewed_df = df.filter(~hot_keys.is_hot()).withColumns(window_exprs)
    return unskewed_df.unionByName(
        _scan_in_ranges(df.filter(hot_keys.is_hot()), group_by, order_by, scans)
    )


def _scan_in_ranges(
    df: DataFrame,
    group_by: list[str],
    order_by: Sequence[ColumnOrName],
    scans: Mapping[str, Scan],
) -> DataFrame:
    partitioned_df = _range_partition(df, [*group_by, *order_by])
    range_keys = [*group_by, "_range"]
    local_window = Window.partitionBy(*range_keys).orderBy("_tick")
    summary_window = Window.partitionBy(*group_by).orderBy("_range")

    summaries = partitioned_df.groupBy(range_keys).agg(
        *(scan.summary(scan.value).alias(name) for name, scan in scans.items())
    )
    carry = struct(
        *(
            scan.over(col(name), summary_window).alias(name)
            for name, scan in scans.items()
        )
    )
    # Safe to broadcast: there are fewer than (partitions + hot groups) summary rows, regardless of input size.
    carry_df = broadcast(summaries.select(*range_keys, carry.alias("_carried")))
    results = {
        name: scan.combine(scan.over(scan.value, local_window), col(f"_carried.{name}"))
        for name, scan in scans.items()
    }
    return (
        partitioned_df.join(carry_df, range_keys)
        .withColumns(results)
        .drop("_range", "_tick", "_carried")
    )


def exact_median(
    histogram: DataFrame, group_by: ColumnNames, value_col: str, count_col: str
) -> DataFrame:
    """Compute each group's `median` as a double, from one row per distinct non-null value with its count."""
    scans = {"_below": sum_before(col(count_col)), "_all": group_sum(col(count_col))}
    is_middle = col("_all").between(
        col("_below") * 2, (col("_below") + col(count_col)) * 2
    )
    middle_values = scan_groups(histogram, group_by, [value_col], scans).filter(
        is_middle
    )
    return middle_values.groupBy(to_name_list(group_by)).agg(
        avg(col(value_col).cast("double")).alias("median")
    )
