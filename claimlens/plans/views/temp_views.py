"""Temp views that expose the tables and reporting views to analysts for ad hoc SQL."""

from __future__ import annotations

from contextlib import suppress
from datetime import date
from functools import partial
from operator import itemgetter

from pyspark.sql import SparkSession

from claimlens.errors import MissingTableError
from claimlens.plans.views.customers import customer_360
from claimlens.plans.views.executive import executive_dashboard
from claimlens.plans.views.queue import investigation_queue
from claimlens.schema import STORED_TABLES
from claimlens.sources.warehouse import Warehouse, open_tables


def register_temp_views(spark: SparkSession, folder: str, as_of: date) -> None:
    """Register a folder's tables and the three reporting views as temp views. Nothing is persisted.

    Datasets already in the warehouse, such as published views, are read as is. The remaining views are
    computed from their source tables, or left unregistered if a source table is missing.
    """
    tables = open_tables(spark, folder)
    warehouse = Warehouse(spark, folder)
    view_builders = {
        **{table.name: itemgetter(table) for table in STORED_TABLES},
        "executive_dashboard": executive_dashboard,
        "investigation_queue": partial(investigation_queue, as_of=as_of),
        "customer_360": customer_360,
    }
    for name in view_builders.keys() - warehouse.table_names:
        spark.catalog.dropTempView(name)
        with suppress(MissingTableError):
            view_builders[name](tables).createTempView(name)
    warehouse.create_views()
