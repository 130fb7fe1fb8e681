"""The jobs' target warehouse: a folder of Parquet tables with atomic multi-table commits.

Every write goes to a new subfolder, and a numbered commit file then lists the subfolders and files
that make up each table::

    <root>/claims/write=<id>/claim_year=2024/part-....parquet
    <root>/_commits/0000000007.json

An interrupted job leaves only subfolders that no commit references. Files are never overwritten or
deleted, so a reader's snapshot stays valid indefinitely.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.types import StructType

from claimlens.concurrency import background, run_concurrently
from claimlens.errors import ConcurrentCommitError, MissingTableError
from claimlens.operators.frames import union_all
from claimlens.operators.pruning import prune_by_keys
from claimlens.schema import FEEDS, STORED_TABLES, Partitioning, Table
from claimlens.sources.files import Folder
from claimlens.sources.folders import parquet_reader, read_table
from claimlens.sources.scratch import new_scratch_path
from claimlens.sources.tables import Tables

_COMMITS_FOLDER = "_commits"
_FILE_COLUMN = "_file"
# Limit file and page sizes, because updates rewrite whole files and lookups read whole pages.
_ROWS_PER_FILE = 2_000_000
_CLUSTERED_ROWS_PER_PAGE = 100


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the tables of an input folder, or the latest committed snapshot if the folder is a warehouse.

    Accessing a table that the warehouse neither stores nor inherits raises MissingTableError.
    """
    if Folder(spark, f"{folder}/{_COMMITS_FOLDER}").exists():
        return Warehouse(spark, folder).existing_tables
    return Tables(partial(read_table, spark, folder))


def create_scratch_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a scratch warehouse backed by `folder`, so a job can run in full without modifying the folder."""
    return Warehouse(spark, new_scratch_path(spark), source=folder)


@dataclass(frozen=True)
class _TableMetadata:
    """A table's paths, the Spark schema and layout they were written with, and the version that last changed it.

    Each path is a folder or file relative to the table folder, or the full URI of a source file.
    """

    paths: list[str]
    schema: dict
    partitioning: dict | None = None
    clustered_by: str | None = None
    version: int = 0

    def layout(self, name: str) -> Table:
        partitioning = self.partitioning and Partitioning(**self.partitioning)
        return Table(name, partitioning=partitioning, clustered_by=self.clustered_by)


def _is_external_path(path: str) -> bool:
    return not path.startswith("write=")


def _get_write_folder(path: str) -> str:
    return path.partition("/")[0]


def _decode_uri(encoded: str) -> str:
    """Convert a percent-encoded file URI reported by Spark to Hadoop's format."""
    return re.sub(r"\A(\w+):///", r"\1:/", unquote(encoded))


@dataclass(frozen=True)
class _Commit:
    """A parsed commit file. `progress` has a marker per job; `source_version` is the version that set the source."""

    version: int = 0
    source: str | None = None
    tables: dict[str, _TableMetadata] = field(default_factory=dict)
    progress: dict[str, str | int] = field(default_factory=dict)
    source_version: int = 0

    @classmethod
    def from_json(cls, text: str) -> _Commit:
        content = json.loads(text)
        for metadata in content["tables"].values():
            # Commit files from release 0.1 listed only folders and had no table versions.
            if "folders" in metadata:
                metadata.update(
                    paths=metadata.pop("folders"), version=content["version"]
                )
        return cls(
            **content
            | {
                "tables": {
                    name: _TableMetadata(**metadata)
                    for name, metadata in content["tables"].items()
                }
            }
        )


@dataclass(frozen=True)
class _PendingWrite:
    """Rows to write to a table and the existing paths they replace. `supersedes=None` overwrites the whole table."""

    table: Table
    rows: DataFrame
    supersedes: Collection[str] | None = ()
    changes_rows: bool = True


class Warehouse:
    """A target folder as of its latest commit when opened, plus the commits made through this instance.

    Stored tables and feeds missing from the warehouse are read from the `source` folder, which is recorded
    in the commit log. After such a table is modified, it still references the unchanged source files, so these
    must stay in place. A warehouse populated by `load_database` has its own copy of all data.
    """

    def __init__(self, spark: SparkSession, root: str, source: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._log = Folder(spark, f"{self.root}/{_COMMITS_FOLDER}")
        commit_files = [name for name in self._log.names() if name.endswith(".json")]
        self._commit = (
            _Commit.from_json(self._log.read_text(commit_files[-1]))
            if commit_files
            else _Commit()
        )
        self.source = (
            Folder(spark, str(source)).uri() if source else self._commit.source
        )
        if self.source == Folder(spark, self.root).uri():
            raise ValueError("A warehouse can't be its own source.")
        self._inherited = open_tables(spark, self.source) if self.source else None

    @property
    def version(self) -> int:
        return self._commit.version

    @property
    def table_names(self) -> list[str]:
        return sorted(self._commit.tables)

    @property
    def tables(self) -> Tables:
        """A snapshot of the stored tables and feeds, unaffected by later commits."""
        return Tables(partial(self._scan, self._commit))

    @property
    def existing_tables(self) -> Tables:
        """Like `tables`, but a table neither stored nor inherited raises MissingTableError instead of being empty."""
        return Tables(partial(self._scan, self._commit, required=True))

    def holds(self, table: Table) -> bool:
        return table.name in self._commit.tables

    def paths(self, table: Table) -> set[str]:
        """Return the table's folders and files: relative paths for warehouse data, URIs for source files."""
        if self.inherits(table):
            return set(map(_decode_uri, self._inherited[table].inputFiles()))
        return (
            set(self._commit.tables[table.name].paths) if self.holds(table) else set()
        )

    def write_sizes(self, table: Table) -> dict[str, int]:
        """Return the size in bytes of each write folder that the table still references."""
        write_folders = {
            _get_write_folder(path)
            for path in self.paths(table)
            if not _is_external_path(path)
        }
        return {
            folder: Folder(self.spark, f"{self.root}/{table.name}/{folder}").size()
            for folder in write_folders
        }

    def changed_since(self, version: int | None, *tables: Table) -> bool:
        """Return whether any of `tables` was written or changed source after `version`. True if `version` is None."""
        metadata_by_name = self._commit.tables
        source_version = self._source_version()
        table_versions = (
            (
                metadata_by_name[table.name].version
                if self.holds(table)
                else source_version
            )
            for table in tables
        )
        return version is None or max(table_versions) > version

    def inherits(self, table: Table) -> bool:
        """Return whether the table is still read from the source."""
        return not self.holds(table) and self._in_source(table)

    def progress(self, job: str) -> str | int | None:
        """Return the last progress marker committed by `job`, if any."""
        return self._commit.progress.get(job)

    def read(self, table: Table, partitions: list[int] | None = None) -> DataFrame:
        """Read a table, optionally filtered to `partitions`. A declared table that was never written is empty."""
        df = self._scan(self._commit, table)
        if table.partitioning is None:
            return df
        if partitions is not None:
            partition_col = (
                col(table.partitioning.column)
                if self.holds(table)
                else expr(table.partitioning.expression)
            )
            df = df.filter(partition_col.isin(partitions))
        return df.drop(table.partitioning.column)

    def locate(
        self, table: Table, keys: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return a superset of the rows whose ID is in `keys`, with an added file path column.

        Keeping this column lets `rewrite` and `upsert` skip their file lookup. It is valid until the next commit.
        """
        if paths := self.paths(table):
            df = self.read_paths(table, paths, with_file=True)
        else:
            df = self.read(table).withColumn(_FILE_COLUMN, lit(""))
        return prune_by_keys(
            df.select(*columns, _FILE_COLUMN) if columns else df, keys, table.id_column
        )

    def files_holding(self, table: Table, keys: DataFrame) -> set[str]:
        """Return the files with rows matching `keys`, which must include at least the table's first key column."""
        if _FILE_COLUMN not in keys.columns:
            if not self.paths(table):
                return set()
            join_keys = [name for name in table.key if name in keys.columns]
            keys = self.locate(table, keys, join_keys).join(
                keys.select(join_keys), join_keys, "left_semi"
            )
        files = keys.select(_FILE_COLUMN).distinct().collect()
        table_uri = Folder(self.spark, f"{self.root}/{table.name}").uri()
        return {_decode_uri(file).removeprefix(f"{table_uri}/") for (file,) in files}

    def read_paths(
        self, table: Table, paths: Collection[str], with_file: bool = False
    ) -> DataFrame:
        """Read only the given `paths` of the table."""
        metadata = self._commit.tables.get(table.name) or _TableMetadata(
            [], StructType.fromDDL(table.ddl).jsonValue()
        )
        df = self._read_stored(
            table.name, replace(metadata, paths=sorted(paths)), with_file
        )
        return df.drop(metadata.partitioning["column"]) if metadata.partitioning else df

    def create_views(self) -> None:
        """Register a Spark SQL temp view for every table stored in the warehouse, all at the same version."""
        for name, metadata in self._commit.tables.items():
            self.read(metadata.layout(name)).createOrReplaceTempView(name)

    def compact(self, small_bytes: int = 128 << 20) -> None:
        """Compact the paths under `small_bytes` that accumulate from small commits. Larger paths are not rewritten."""
        with self.transaction() as transaction:
            for name, metadata in self._commit.tables.items():
                full_paths = {
                    path: (
                        path
                        if _is_external_path(path)
                        else f"{self.root}/{name}/{path}"
                    )
                    for path in metadata.paths
                }
                small_paths = {
                    path
                    for path, full_path in full_paths.items()
                    if Folder(self.spark, full_path).size() < small_bytes
                }
                if len(small_paths) > 1:
                    table = metadata.layout(name)
                    partition_cols = (
                        [table.partitioning.column] if table.partitioning else []
                    )
                    df = self._read_stored(
                        name, replace(metadata, paths=sorted(small_paths))
                    ).hint("rebalance", *partition_cols)
                    transaction.writes.append(
                        _PendingWrite(table, df, small_paths, changes_rows=False)
                    )

    def unused_folders(self) -> list[str]:
        """List the paths this version doesn't reference, which a retention policy can delete once readers finish."""

        def find_unreferenced(path: str, referenced_paths: set[str]) -> Iterator[str]:
            for child in self._data_below(path):
                if any(entry.startswith(f"{child}/") for entry in referenced_paths):
                    yield from find_unreferenced(child, referenced_paths)
                elif child not in referenced_paths:
                    yield child

        paths_by_folder = {
            f"{self.root}/{name}": metadata.paths
            for name, metadata in self._commit.tables.items()
        }
        referenced_paths = {
            f"{folder}/{path}"
            for folder, paths in paths_by_folder.items()
            for path in paths
        }
        return [
            path
            for folder in paths_by_folder
            for path in find_unreferenced(folder, referenced_paths)
        ]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Stage changes, then write them concurrently and commit atomically if the block exits without an error."""
        with background(self.spark) as submit:
            transaction = Transaction(
                self, lambda write: submit(partial(self._write, write))
            )
            yield transaction
            remaining_results = run_concurrently(
                self.spark,
                [partial(self._write, write) for write in transaction.unstarted],
            )
        write_results = [
            future.result() for future in transaction.started
        ] + remaining_results

        tables = dict(self._commit.tables)
        for write, metadata in zip(transaction.writes, write_results):
            name = write.table.name
            previous = tables.get(name)
            retained_paths = []
            if write.supersedes is not None:
                retained_paths = self._without(
                    name,
                    previous.paths if previous else self.paths(write.table),
                    write.supersedes,
                )
            version = self.version + 1 if write.changes_rows else previous.version
            tables[name] = replace(
                metadata, paths=retained_paths + metadata.paths, version=version
            )
        progress = self._commit.progress | transaction.progress
        commit = _Commit(
            self.version + 1, self.source, tables, progress, self._source_version()
        )
        try:
            self._log.create_text(
                f"{commit.version:010d}.json", json.dumps(asdict(commit))
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.root} has moved on from version {self.version}"
            ) from error
        self._commit = commit

    def _in_source(self, table: Table) -> bool:
        return self._inherited is not None and any(
            table.name == known.name for known in STORED_TABLES + FEEDS
        )

    def _source_version(self) -> int:
        return (
            self._commit.source_version
            if self.source == self._commit.source
            else self.version + 1
        )

    def _data_below(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in Folder(self.spark, folder).names()
            if not name.startswith(("_", "."))
        ]

    def _without(
        self, name: str, paths: Collection[str], superseded: Collection[str]
    ) -> list[str]:
        """Return `paths` minus `superseded`, expanding partially superseded folders into their remaining files."""
        affected_folders = {path.rpartition("/")[0] for path in superseded} & set(paths)
        prefix = f"{self.root}/{name}/"
        files = {
            file.removeprefix(prefix)
            for folder in affected_folders
            for file in self._data_below(prefix + folder)
        }
        return sorted({*paths, *files} - affected_folders - set(superseded))

    def _scan(self, commit: _Commit, table: Table, required: bool = False) -> DataFrame:
        if metadata := commit.tables.get(table.name):
            return self._read_stored(table.name, metadata)
        if self._in_source(table):
            return self._inherited[table]
        if required:
            raise MissingTableError(f"{self.root} has no table {table.name}")
        if not table.fields:
            raise KeyError(f"{self.root} has no table {table.name}")
        null_exprs = (
            f"CAST(NULL AS {column.type}) AS {column.name}" for column in table.fields
        )
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)

    def _read_stored(
        self, name: str, metadata: _TableMetadata, with_file: bool = False
    ) -> DataFrame:
        schema = StructType.fromJson(metadata.schema)
        partitioning = metadata.layout(name).partitioning
        columns = [
            *schema.names,
            *([f"_metadata.file_path AS {_FILE_COLUMN}"] if with_file else []),
        ]
        external_paths = [path for path in metadata.paths if _is_external_path(path)]
        managed_paths = [
            f"{self.root}/{name}/{path}"
            for path in metadata.paths
            if not _is_external_path(path)
        ]
        dfs = []
        if managed_paths or not external_paths:
            reader = parquet_reader(self.spark, schema).option(
                "basePath", f"{self.root}/{name}"
            )
            dfs.append(reader.parquet(*managed_paths).selectExpr(*columns))
        if external_paths:
            external_df = (
                parquet_reader(self.spark, schema)
                .parquet(*external_paths)
                .selectExpr(*columns)
            )
            partition_exprs = (
                {partitioning.column: expr(partitioning.expression)}
                if partitioning
                else {}
            )
            dfs.append(external_df.withColumns(partition_exprs))
        return union_all(dfs)

    def _write(self, write: _PendingWrite) -> _TableMetadata:
        table = write.table
        folder = f"write=w{uuid.uuid4().hex}"
        path = f"{self.root}/{table.name}/{folder}"
        df = write.rows.select(table.columns) if table.fields else write.rows
        partition_cols = []
        options = {"maxRecordsPerFile": _ROWS_PER_FILE}
        if table.partitioning:
            partition_cols = [table.partitioning.column]
            df = df.withColumn(*partition_cols, expr(table.partitioning.expression))
        if table.clustered_by:
            # The hash lets a skewed key span several range partitions.
            df = df.orderBy(
                *partition_cols,
                table.clustered_by,
                xxhash64(*(table.key or df.columns)),
            )
            options["parquet.page.row.count.limit"] = _CLUSTERED_ROWS_PER_PAGE
        elif partition_cols:
            # Sort within tasks instead of shuffling by partition, so a large partition stays spread across tasks.
            df = df.sortWithinPartitions(*partition_cols, *table.sorted_by)
        df.write.options(**options).partitionBy(partition_cols).parquet(path)
        paths = (
            [folder + child.removeprefix(path) for child in self._data_below(path)]
            if partition_cols
            else [folder]
        )
        partitioning = table.partitioning and asdict(table.partitioning)
        return _TableMetadata(
            paths, df.schema.jsonValue(), partitioning, table.clustered_by
        )


class Transaction:
    """A set of changes committed atomically. Each applies to the table as it was before the transaction."""

    def __init__(
        self,
        warehouse: Warehouse,
        start: Callable[[_PendingWrite], Future[_TableMetadata]],
    ):
        self.warehouse = warehouse
        self.writes: list[_PendingWrite] = []
        self.started: list[Future[_TableMetadata]] = []
        self.progress: dict[str, str | int] = {}
        self._start = start

    @property
    def unstarted(self) -> list[_PendingWrite]:
        return self.writes[len(self.started) :]

    def write_ahead(self) -> None:
        """Start the staged writes in the background while the job continues. They become visible only on commit."""
        self.started += [self._start(write) for write in self.unstarted]

    def mark(self, job: str, marker: str | int) -> None:
        """Record a progress marker for `job`, atomically with its output."""
        self.progress[job] = marker

    def mark_current(self, derived_table: Table) -> None:
        """Mark `derived_table` as up to date with the version this transaction commits."""
        self.mark(derived_table.name, self.warehouse.version + 1)

    def replace(self, table: Table, rows: DataFrame) -> None:
        self.writes.append(_PendingWrite(table, rows, supersedes=None))

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append `rows` as new files without rewriting existing data."""
        self.writes.append(_PendingWrite(table, rows))

    def replace_partitions(
        self, table: Table, rows: DataFrame, partitions: list[int]
    ) -> None:
        """Overwrite `partitions` with `rows`, leaving all other partition folders unchanged."""
        paths = self.warehouse.paths(table)
        partition_folders = {
            f"{table.partitioning.column}={value}" for value in partitions
        }
        if external_paths := set(filter(_is_external_path, paths)):
            in_other_partitions = ~expr(table.partitioning.expression).isin(partitions)
            self.writes.append(
                _PendingWrite(
                    table,
                    self.warehouse.read_paths(table, external_paths).filter(
                        in_other_partitions
                    ),
                    external_paths,
                )
            )
        self.writes.append(
            _PendingWrite(
                table,
                rows,
                {
                    path
                    for path in paths - external_paths
                    if path.split("/")[1] in partition_folders
                },
            )
        )

    def rewrite(
        self, table: Table, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite only the files that contain any of `keys`, applying `transform` to their rows."""
        if files := self.warehouse.files_holding(table, keys):
            self.writes.append(
                _PendingWrite(
                    table, transform(self.warehouse.read_paths(table, files)), files
                )
            )

    def merge_writes(
        self,
        table: Table,
        write_folders: Collection[str],
        reduce: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Compact several writes into one, applying `reduce`, which must preserve the table's logical content."""
        paths = {
            path
            for path in self.warehouse.paths(table)
            if _get_write_folder(path) in write_folders
        }
        self.writes.append(
            _PendingWrite(
                table,
                reduce(self.warehouse.read_paths(table, paths)),
                paths,
                changes_rows=False,
            )
        )

    def upsert(
        self, table: Table, rows: DataFrame, scope: DataFrame | None = None
    ) -> None:
        """Insert or replace `rows` by key. Existing rows whose key is in `scope` but not in `rows` are deleted."""
        scope = rows if scope is None else scope
        join_keys = list(table.key)
        if files := self.warehouse.files_holding(table, scope):
            unchanged_rows = self.warehouse.read_paths(table, files).join(
                scope.select(join_keys), join_keys, "left_anti"
            )
            rows = rows.select(self.warehouse.read(table).columns).unionByName(
                unchanged_rows
            )
        elif self.warehouse.holds(table):
            rows = rows.select(self.warehouse.read(table).columns)
        self.writes.append(_PendingWrite(table, rows, files))


def list_partitions(table: Table, rows: DataFrame) -> list[int]:
    """Collect the distinct partition values of `rows`. The result is bounded by the table's partition count."""
    return [
        row[0]
        for row in rows.selectExpr(table.partitioning.expression).distinct().collect()
    ]
