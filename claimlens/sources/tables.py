"""The collection of input DataFrames for reports and jobs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimlens import schema
from claimlens.schema import Table


def _table_property(table: Table) -> property:
    return property(lambda self: self[table], doc=f"The {table.name} table.")


class Tables:
    """The stored tables and feeds. Each is loaded lazily, so unused ones don't need to exist."""

    customers = _table_property(schema.CUSTOMERS)
    policies = _table_property(schema.POLICIES)
    adjusters = _table_property(schema.ADJUSTERS)
    claims = _table_property(schema.CLAIMS)
    fraud_flags = _table_property(schema.FRAUD_FLAGS)
    audit_log = _table_property(schema.AUDIT_LOG)

    claim_submissions = _table_property(schema.CLAIM_SUBMISSIONS)
    claim_changes = _table_property(schema.CLAIM_CHANGES)
    customer_signups = _table_property(schema.CUSTOMER_SIGNUPS)
    policy_applications = _table_property(schema.POLICY_APPLICATIONS)
    flag_reviews = _table_property(schema.FLAG_REVIEWS)
    delete_requests = _table_property(schema.DELETE_REQUESTS)

    def __init__(self, loader: Callable[[Table], DataFrame]):
        """`loader` reads a table. Its result may include the partition column in addition to the declared columns."""
        self._open = loader
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, **dataframes: DataFrame) -> Tables:
        """Create an instance from existing DataFrames, keyed by table name."""
        return cls(lambda table: dataframes[table.name])

    def __getitem__(self, table: Table) -> DataFrame:
        df = self._scan(table)
        return df.drop(table.partitioning.column) if table.partitioning else df

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables replaced."""
        return Tables(
            lambda table: (
                overrides[table.name] if table.name in overrides else self._scan(table)
            )
        )

    def claims_between(self, start: date, end: date) -> DataFrame:
        """Return claims filed from `start` to `end` inclusive, with partition pruning if partitioned by year."""
        claims_df = self._scan(schema.CLAIMS)
        year_col = schema.BY_CLAIM_YEAR.column
        if year_col in claims_df.columns:
            claims_df = claims_df.filter(
                col(year_col).between(start.year, end.year)
            ).drop(year_col)
        return claims_df.filter(col("claim_date").between(start, end))

    def _scan(self, table: Table) -> DataFrame:
        if table.name not in self._opened:
            self._opened[table.name] = self._open(table)
        return self._opened[table.name]
