"""Export datasets and reports as plain files for tools that don't use this library.

An export has one folder per dataset under `<target>/current`. It is written to a staging folder and published by a
rename, so `current` never contains partial files or a mix of two exports. The previous export is archived under
`<target>/superseded` for a retention policy to clean up.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    inline,
    length,
    lit,
    octet_length,
    struct,
    timestamp_diff,
    unix_date,
)

from claimlens.concurrency import run_concurrently
from claimlens.functions.dates import timestamp
from claimlens.jobs.publishing import build_dashboard_datasets
from claimlens.operators.frames import union_all
from claimlens.operators.joins import skew_join
from claimlens.plans.analytics import periods, rankings, sequences
from claimlens.plans.views.queue import investigation_queue
from claimlens.sources.files import Folder
from claimlens.sources.tables import Tables

CURRENT_FOLDER = "current"

# Quoting follows RFC 4180. Null is written as an empty field, and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# For each report in the pack: (numeric sort column, string sort column, record id column).
_PACK_INDEX_COLUMNS = {
    "risk_leaderboard": ("risk_rank", None, "customer_id"),
    "claim_velocity": ("policy_id", "claim_date", "claim_id"),
    "monthly_trend": (None, "month", None),
    "policy_risk_quartiles": ("claim_to_coverage_pct", None, "policy_id"),
    "adjuster_performance": ("payout_rank", None, "adjuster_id"),
    "policy_claim_chains": ("customer_id", "chain_path", "customer_id"),
    "investigation_queue": ("risk_score", None, "claim_id"),
}


def recover_interrupted_export(spark: SparkSession, target: str) -> None:
    """Publish a fully written export that was interrupted right after archiving the previous one.

    Every export runs this first, so readers don't have to wait for the new export to finish or succeed.
    """
    current = Folder(spark, f"{target}/{CURRENT_FOLDER}")
    if not current.exists():
        drafts, superseded = (
            set(Folder(spark, f"{target}/{name}").names())
            for name in ("drafts", "superseded")
        )
        if interrupted_runs := drafts & superseded:
            Folder(spark, f"{target}/drafts/{min(interrupted_runs)}").move_to(
                current.uri()
            )


def export(
    datasets: Mapping[str, DataFrame], target: str, file_format: str
) -> dict[str, DataFrame]:
    """Publish `datasets` as the current export in `target`, in `csv` or `parquet`, and return them as read back."""
    spark = next(iter(datasets.values())).sparkSession
    run_id = uuid.uuid4().hex
    recover_interrupted_export(spark, target)
    options = _CSV_OPTIONS if file_format == "csv" else {}
    staging_path = f"{target}/drafts/{run_id}"
    current = Folder(spark, f"{target}/{CURRENT_FOLDER}")
    run_concurrently(
        spark,
        [
            partial(df.write.save, f"{staging_path}/{name}", file_format, **options)
            for name, df in datasets.items()
        ],
    )
    if current.exists():
        current.move_to(f"{target}/superseded/{run_id}")
    Folder(spark, staging_path).move_to(current.uri())

    # Spark reads empty strings as null by default, so set nullValue to a sentinel that never occurs in the data.
    read_options = {**options, "multiLine": "true", "nullValue": run_id}
    return {
        name: spark.read.load(
            f"{current.uri()}/{name}", file_format, df.schema, **read_options
        )
        for name, df in datasets.items()
    }


def export_dashboard(
    tables: Tables, target: str, as_of: date, file_format: str = "csv"
) -> dict[str, DataFrame]:
    """Export the dashboard's three views and three tables from a single snapshot."""
    return export(
        {
            table.name: df
            for table, df in build_dashboard_datasets(tables, as_of).items()
        },
        target,
        file_format,
    )


def _control_value(name: str, sql_type: str) -> Column:
    if sql_type == "string":
        return octet_length(name)
    if sql_type == "date":
        return unix_date(name)
    if sql_type == "timestamp_ntz":
        micros = timestamp_diff(
            "MICROSECOND", timestamp(datetime(1970, 1, 1)), col(name)
        )
        return floor(micros.cast("decimal(20,0)") / 1_000_000)
    return col(name)


def compute_control_totals(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, null count and control total per dataset and column.

    The control total sums numeric values, string byte lengths, epoch days or epoch seconds, depending on the type.
    """

    def build_column_stats(name: str, sql_type: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
            F.sum(_control_value(name, sql_type).cast("decimal(28,2)")).alias(
                "control_total"
            ),
        )

    return union_all(
        df.agg(
            array(*(build_column_stats(*column) for column in df.dtypes)).alias(
                "columns"
            )
        ).select(lit(dataset).alias("dataset"), inline("columns"))
        for dataset, df in datasets.items()
    )


def export_report_pack(
    tables: Tables, target: str, as_of: date, file_format: str = "parquet"
) -> None:
    """Export the six standard reports and the investigation queue. Rows are sorted when read in part-number order."""
    reports = {
        "risk_leaderboard": partial(rankings.risk_leaderboard, ordered=True),
        "claim_velocity": partial(sequences.claim_velocity, ordered=True),
        "monthly_trend": periods.monthly_trend,
        "policy_risk_quartiles": partial(rankings.policy_risk_quartiles, ordered=True),
        "adjuster_performance": rankings.adjuster_performance,
        "policy_claim_chains": partial(sequences.policy_claim_chains, ordered=True),
        "investigation_queue": partial(investigation_queue, as_of=as_of, ordered=True),
    }
    report_dfs = run_concurrently(
        tables.claims.sparkSession,
        [partial(report, tables) for report in reports.values()],
    )
    export(dict(zip(reports, report_dfs)), target, file_format)


def build_report_pack_index(spark: SparkSession, target: str) -> DataFrame:
    """Return each row of a pack's Parquet files with its `position` in the report, its sort keys and its id."""
    types = {
        "sort_number": "decimal(22,2)",
        "sort_text": "string",
        "record_id": "bigint",
    }
    df = union_all(
        spark.read.parquet(f"{target}/{CURRENT_FOLDER}/{report}").selectExpr(
            f"'{report}' AS report",
            "_metadata.file_name",
            "_metadata.row_index",
            *(
                f"CAST({column or 'NULL'} AS {types[name]}) AS {name}"
                for name, column in zip(types, columns)
            ),
        )
        for report, columns in _PACK_INDEX_COLUMNS.items()
    )
    file_key = ["report", "file_name"]
    # Part numbers can exceed their five-digit padding, so sort by file name length first.
    part_window = Window.partitionBy("report").orderBy(length("file_name"), "file_name")
    rows_before = F.sum("count").over(part_window) - col("count")
    file_offsets = (
        df.groupBy(file_key).count().select(*file_key, (rows_before + 1).alias("start"))
    )
    position = col("start") + col("row_index")
    return skew_join(df, file_offsets, file_key, spread_by="row_index").select(
        "report", position.alias("position"), *types
    )
