"""Command-line interface for running reports on a data folder and jobs that update a warehouse."""

from __future__ import annotations

import argparse
import dataclasses
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from claimlens import catalog, schema
from claimlens.errors import ConcurrentCommitError
from claimlens.jobs import (
    appends,
    cycle,
    deletes,
    exports,
    fraud_check,
    inserts,
    load,
    merges,
    publishing,
    upkeep,
)
from claimlens.jobs.duplicates import merge_duplicate_customers
from claimlens.plans.analytics.periods import claims_summary
from claimlens.plans.fraud.rules import FraudRules
from claimlens.plans.views.temp_views import register_temp_views
from claimlens.session import build_session
from claimlens.sources.folders import read_stream
from claimlens.sources.warehouse import Warehouse, open_tables
from claimlens.streaming import changes, claims, submissions

Handler = Callable[[SparkSession, argparse.Namespace], None]

_STORED_TABLES_BY_NAME = {table.name: table for table in schema.STORED_TABLES}
_EXPORTS = {
    "dashboard": exports.export_dashboard,
    "reports": exports.export_report_pack,
}
_INSERTS = {
    "customers": (inserts.insert_customers, schema.CUSTOMER_SIGNUPS),
    "policies": (inserts.insert_policies, schema.POLICY_APPLICATIONS),
    "claims": (inserts.take_in_claims, schema.CLAIM_SUBMISSIONS),
}

# Job name -> (job function, streaming input tables, static input tables).
_STREAMS = {
    "admit-claims": (
        submissions.stream_admit_claims,
        [schema.CLAIM_SUBMISSIONS],
        [schema.POLICIES],
    ),
    "velocity-alerts": (
        submissions.stream_velocity_alerts,
        [schema.CLAIM_SUBMISSIONS],
        [],
    ),
    "first-decision": (
        submissions.stream_first_decision,
        [schema.CLAIM_SUBMISSIONS, schema.CLAIM_CHANGES],
        [],
    ),
    "audit": (changes.stream_audit, [schema.CLAIM_CHANGES], [schema.CLAIMS]),
    "investigation-queue": (
        changes.stream_investigation_queue,
        [schema.CLAIM_CHANGES],
        [schema.CLAIMS],
    ),
    "monthly-kpis": (claims.stream_monthly_kpis, [schema.CLAIMS], [schema.POLICIES]),
    "fraud-check": (claims.incremental_fraud_check, [schema.CLAIMS], [schema.POLICIES]),
}


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.target, args.source)
    if warehouse.version == 0 and not args.source:
        raise ValueError(
            f"{args.target} is no warehouse yet. Give --source to start one."
        )
    return warehouse


def _build_fraud_rules(args: argparse.Namespace) -> FraudRules:
    return FraudRules(
        **{
            field.name: getattr(args, field.name)
            for field in dataclasses.fields(FraudRules)
        }
    )


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        result_df.write.format(args.format).option("header", True).save(args.out)
    else:
        result_df.show(args.rows, truncate=False)


def _show_outcomes(outcomes: DataFrame) -> None:
    outcomes.groupBy("outcome").count().orderBy("outcome").show(truncate=False)


def _get_query_defaults(query: catalog.Query) -> dict[str, object]:
    """Return the query's defaults with `ordered` enabled, since CLI output should be human-readable."""
    return {
        name: name == "ordered" or default
        for name, default in catalog.parameters(query).items()
    }


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or save one of the reports shown by `list`. The data folder is never modified."""
    query = catalog.get_all_queries()[args.name]
    _output_result(
        query(
            spark,
            args.data,
            **_get_query_defaults(query)
            | catalog.parse_arguments(query, args.arguments),
        ),
        args,
    )


def _summary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or save the claims summary for a date range."""
    _output_result(
        claims_summary(
            open_tables(spark, args.data), args.start, args.end, args.policy_type
        ),
        args,
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL query over the stored tables and the three reporting views."""
    register_temp_views(spark, args.data, args.as_of)
    _output_result(spark.sql(args.query), args)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the six stored tables, quarantining rows that fail validation."""
    load.build_load_report(
        load.load_database(spark, args.source, args.target, args.strict)
    ).show()


def _insert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert the feed of new customers, policies or claims."""
    (job, feed), warehouse = _INSERTS[args.table], _open_warehouse(spark, args)
    _show_outcomes(job(warehouse, warehouse.read(feed), args.at, args.strict))


def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert typed rows that have an insert_id and a subset of the table's columns."""
    messages = spark.read.parquet(args.rows)
    _show_outcomes(
        appends.append_messages(
            _open_warehouse(spark, args),
            _STORED_TABLES_BY_NAME[args.table],
            messages,
            args.at,
            args.strict,
        )
    )


def _expire_policies(spark: SparkSession, args: argparse.Namespace) -> None:
    """Expire the active policies whose term has ended."""
    print(
        f"{upkeep.expire_policies(_open_warehouse(spark, args), args.at.date()).count()} policies expired."
    )


def _assign_adjusters(spark: SparkSession, args: argparse.Namespace) -> None:
    """Assign specialists to open claims that have no active adjuster."""
    upkeep.assign_adjusters(_open_warehouse(spark, args)).groupBy(
        "pool"
    ).count().orderBy("pool").show()


def _merge_customers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate customers by name and date of birth, and reassign their policies."""
    merged = merge_duplicate_customers(_open_warehouse(spark, args)).filter(
        "customer_id <> survivor_id"
    )
    print(f"{merged.count()} customers merged into others.")


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the dashboard datasets or the sorted standard reports as plain files under TARGET/current."""
    _EXPORTS[args.content](
        open_tables(spark, args.source), args.target, args.at.date(), args.format
    )


def _apply_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the change feed into claims and update the audit log."""
    warehouse = _open_warehouse(spark, args)
    merges.apply_claim_changes(warehouse, warehouse.tables.claim_changes, args.at)


def _apply_reviews(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the feed of review outcomes into the fraud flags."""
    warehouse = _open_warehouse(spark, args)
    merges.merge_flag_reviews(warehouse, warehouse.tables.flag_reviews)


def _delete(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply delete requests to rows that no other row references."""
    warehouse = _open_warehouse(spark, args)
    _show_outcomes(
        deletes.restrict_delete(
            warehouse, warehouse.tables.delete_requests, args.strict
        )
    )


def _fraud_check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the fraud check once."""
    print(
        fraud_check.run_fraud_check(
            _open_warehouse(spark, args), args.at, _build_fraud_rules(args)
        ).message
    )


def _weekly_check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all weekly fraud checks that are due."""
    print(
        f"{len(fraud_check.run_weekly_checks(_open_warehouse(spark, args), args.at, _build_fraud_rules(args)))} runs performed."
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the six dashboard datasets atomically."""
    published = publishing.publish_reporting(
        open_tables(spark, args.source), args.target, args.at.date()
    )
    publishing.build_publication_report(published).show(truncate=False)


def _cycle(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run ingestion, change processing, the fraud check and publishing. Rerun with the same --at to resume."""
    cycle.run_cycle(spark, args.source, args.target, args.at, _build_fraud_rules(args))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files left by incremental commits and list unused folders."""
    warehouse = _open_warehouse(spark, args)
    warehouse.compact()
    print(*warehouse.unused_folders(), sep="\n")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files in --arrivals."""
    (job, streaming_tables, static_tables), warehouse = _STREAMS[
        args.job
    ], _open_warehouse(spark, args)
    streams = [
        read_stream(spark, args.arrivals, table, args.files_per_batch)
        for table in streaming_tables
    ]
    job(
        *streams, *map(warehouse.read, static_tables), warehouse, every=args.every
    ).awaitTermination()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimlens", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the reports.")

    def add_command(name: str, handler: Handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    def add_query_command(name: str, handler: Handler) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--data", required=True, help="an input folder or a warehouse"
        )
        subparser.add_argument(
            "--out",
            help="a new folder for the whole result; without it the first rows are shown",
        )
        subparser.add_argument(
            "--format", choices=("parquet", "orc", "csv", "json"), default="parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        return subparser

    def add_job_command(
        name: str, handler: Handler, *option_groups: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--target", required=True, help="the warehouse to change"
        )
        subparser.add_argument(
            "--source",
            required="source" in option_groups,
            help="the input folder; by default the last one used",
        )
        if "time" in option_groups:
            now = datetime.now().replace(microsecond=0)
            subparser.add_argument(
                "--at",
                type=datetime.fromisoformat,
                default=now,
                help="the run time; by default now",
            )
        if "strict" in option_groups:
            subparser.add_argument(
                "--strict",
                action="store_true",
                help="fail, changing nothing, on any refused row",
            )
        if "rules" in option_groups:
            for field in dataclasses.fields(FraudRules):
                subparser.add_argument(
                    f"--{field.name.replace('_', '-')}", type=int, default=field.default
                )
        return subparser

    report_parser = add_query_command("report", _report)
    report_parser.add_argument(
        "name", choices=catalog.get_all_queries(), metavar="name"
    )
    report_parser.add_argument(
        "arguments", nargs="*", metavar="parameter=value", help="as shown by `list`"
    )
    summary_parser = add_query_command("summary", _summary)
    summary_parser.add_argument("start", type=date.fromisoformat)
    summary_parser.add_argument("end", type=date.fromisoformat)
    summary_parser.add_argument("policy_type", nargs="?")
    sql_parser = add_query_command("sql", _sql)
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the day for claims' ages",
    )

    add_job_command("load", _load, "source", "strict")
    add_job_command("insert", _insert, "time", "strict").add_argument(
        "table", choices=_INSERTS
    )
    append_parser = add_job_command("append", _append, "time", "strict")
    append_parser.add_argument("table", choices=_STORED_TABLES_BY_NAME)
    append_parser.add_argument("rows", help="a Parquet file or folder")
    export_parser = add_job_command("export", _export, "source", "time")
    export_parser.add_argument("content", choices=_EXPORTS)
    export_parser.add_argument(
        "--format", choices=("parquet", "csv"), default="parquet"
    )
    add_job_command("expire-policies", _expire_policies, "time")
    add_job_command("assign-adjusters", _assign_adjusters)
    add_job_command("merge-customers", _merge_customers)
    add_job_command("apply-changes", _apply_changes, "time")
    add_job_command("apply-reviews", _apply_reviews)
    add_job_command("delete", _delete, "strict")
    add_job_command("fraud-check", _fraud_check, "time", "rules")
    add_job_command("weekly-check", _weekly_check, "time", "rules")
    add_job_command("publish", _publish, "source", "time")
    add_job_command("cycle", _cycle, "source", "time", "rules")
    add_job_command("compact", _compact)
    stream_parser = add_job_command("stream", _stream)
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "--arrivals", required=True, help="the input folder in which new files appear"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at an interval such as '5 minutes'; by default stop when done",
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    return parser


def _list_reports() -> None:
    for package in catalog.QUERY_PACKAGES:
        print(package)
        for name, query in catalog.get_package_queries(package).items():
            defaults = (
                f"[{parameter}={value}]"
                for parameter, value in _get_query_defaults(query).items()
            )
            print(f"  {name:28}{query.__doc__}", *defaults)


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        _list_reports()
        return 0
    try:
        args.handler(build_session(args.master), args)
    except (ValueError, ConcurrentCommitError) as error:
        print(f"claimlens: {error}", file=sys.stderr)
        return 1
    return 0
