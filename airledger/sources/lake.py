"""Data lake of Snappy Parquet tables under one root directory, with one catalog namespace per layer."""

import hashlib
import json
import logging
import re
import secrets
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from airledger.errors import ConfigurationError, MissingSourceError
from airledger.functions.sql import quote_identifier, text
from airledger.runtime import checkpoint, run_concurrently, concurrent_output_writers
from airledger.schemas import Columns, to_ddl
from airledger.sources import files

log = logging.getLogger(__name__)

# The values of a table's partition columns, which are all integers.
Partition = tuple[int | None, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SCRATCH_COMMENT = "airledger scratch table"


def to_catalog_name(dir_name: str) -> str:
    """Sanitize a directory name for the catalog, which allows only letters, digits and underscores.

    Any other character is replaced with an underscore, in which case a hash suffix is added to avoid collisions.
    """
    sanitized = re.sub(r"\W", "_", dir_name, flags=re.ASCII)
    return (
        sanitized
        if sanitized == dir_name
        else f"{sanitized}_{hashlib.sha256(dir_name.encode()).hexdigest()[:8]}"
    )


@dataclass(frozen=True)
class Table:
    """A lake table definition."""

    layer: str
    name: str
    columns: Columns = field(compare=False, repr=False)
    partition_by: tuple[str, ...] = ()

    def folder_of(self, partition: Partition) -> str:
        """Return the partition's path relative to the table directory."""
        values = (
            _NULL_PARTITION if value is None else f"{value:d}" for value in partition
        )
        return "/".join(
            f"{column}={value}"
            for column, value in zip(self.partition_by, values, strict=True)
        )

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partitions that ``df`` would be written to."""
        return [
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        ]

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files. Large partitions are still split."""
        return df.hint("rebalance", *self.partition_by)


@dataclass(frozen=True)
class CatalogEntry:
    """Catalog metadata for a table."""

    kind: str
    location: str
    is_scratch: bool


@dataclass(frozen=True)
class TableSize:
    """Row and column counts of a written table."""

    table: str
    rows: int
    columns: int

    def __str__(self) -> str:
        return f"{self.table}: {self.rows} rows, {self.columns} columns"


class Lake:
    """Reads, writes and registers the tables at ``<root>/<layer>/<table>``.

    Tables are registered as external tables named ``<prefix>_<layer>.<table>``, so the files are the source of
    truth and a new session can re-register them. ``mounts`` maps tables to external paths, which are read in
    place and never written. A ``scratch`` lake can only replace catalog entries that belong to scratch lakes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "flights",
        mounts: Mapping[Table, str] | None = None,
        scratch: bool = False,
    ):
        if not root:
            raise ConfigurationError("the lake needs a location")
        if not re.fullmatch(r"\w+", prefix, re.ASCII):
            raise ConfigurationError(f"{prefix!r} cannot start a namespace's name")
        self.spark = spark
        self.root = files.qualify_path(spark, str(root)).rstrip("/")
        self.prefix, self.scratch = prefix, scratch
        self._mounts = {
            table: files.qualify_path(spark, path)
            for table, path in (mounts or {}).items()
        }

    def namespace(self, layer: str) -> str:
        """Return the catalog namespace of a layer."""
        return f"{self.prefix}_{to_catalog_name(layer)}"

    def identifier(self, table: Table) -> str:
        """Return the table's qualified name in the catalog."""
        name = to_catalog_name(table.name)
        return f"{self.namespace(table.layer)}.{name if name.isidentifier() else quote_identifier(name)}"

    def path(self, table: Table) -> str:
        """Return the table's storage location."""
        return self._mounts.get(table) or self.writable_path(table)

    def writable_path(self, table: Table) -> str:
        """Return the table's output path, or raise if the table is a read-only mount."""
        if table in self._mounts:
            raise ConfigurationError(f"{self.identifier(table)} is mounted read-only")
        return f"{self.root}/{table.layer}/{table.name}"

    def work_path(self, table: Table) -> str:
        """Return the directory for the table's definition, stream checkpoint, pending rewrites and replaced files."""
        return f"{self.root}/_work/{table.layer}/{table.name}"

    def exists(self, table: Table) -> bool:
        """Return whether the table's storage location exists."""
        return files.exists(self.spark, self.path(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table's current data with the declared schema and column order."""
        if not self.exists(table):
            raise MissingSourceError(
                f"{self.identifier(table)} has no files at {self.path(table)}"
            )
        df = self.spark.read.schema(to_ddl(table.columns)).parquet(self.path(table))
        return df.selectExpr(*map(quote_identifier, table.columns))

    def read_partitions(
        self, table: Table, partitions: Iterable[Partition]
    ) -> DataFrame:
        """Read the given partitions without listing the others. Missing partitions are treated as empty."""
        root = self.path(table)
        paths = [f"{root}/{table.folder_of(partition)}" for partition in partitions]
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        reader = self.spark.read.schema(to_ddl(table.columns)).options(
            **{"basePath": root} if existing_paths else {}
        )
        return reader.parquet(*existing_paths).selectExpr(
            *map(quote_identifier, table.columns)
        )

    def is_partitioned(self, table: Table) -> bool:
        """Return whether the table has partition directories in storage."""
        return bool(
            files.glob_paths(self.spark, f"{files.escape_glob(self.path(table))}/*=*")
        )

    def stored_columns(self, table: Table) -> list[str]:
        """Return the columns present in the files. ``read``, by contrast, fills missing columns with nulls."""
        return self.spark.read.parquet(self.path(table)).columns

    def measure(self, table: Table) -> TableSize:
        """Count and log the rows and columns of a written table."""
        df = self.read(table)
        size = TableSize(self.identifier(table), df.count(), len(df.columns))
        log.info("wrote %s", size)
        return size

    def create(self, table: Table) -> None:
        """Create the table directory if needed and register the table. Existing data is preserved."""
        files.make_dirs(self.spark, self.writable_path(table))
        self.register(table)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table, discarding any pending operation from an interrupted run."""
        if self._unfinished(table):
            self._note_unfinished(table, {})
        self._overwrite(table, df, "static")
        self.register(table)

    def replace_all(self, tables: Mapping[Table, DataFrame]) -> None:
        """Overwrite multiple tables concurrently."""
        for layer in {table.layer for table in tables}:
            self.create_namespace(layer)
        run_concurrently(
            self.spark, lambda table: self.replace(table, tables[table]), tables
        )

    def save_results(
        self, layer: str, results: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Save each DataFrame with its own schema as a table named by its key, and read the tables back."""
        tables = {
            name: Table(layer, name, dict(df.dtypes)) for name, df in results.items()
        }
        self.replace_all({table: results[name] for name, table in tables.items()})
        return {name: self.read(table) for name, table in tables.items()}

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Sequence[Partition] | None = None
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        An unpartitioned table is treated as a single partition. Pass ``partitions`` to avoid a full partition
        listing when updating the catalog.
        """
        self._overwrite(table, df, "dynamic")
        self.register(table, partitions)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without rewriting existing data. Not idempotent: repeating the call adds duplicates."""
        # Hadoop commits all completed tasks under the application attempt ID, which is always 0 in Spark.
        # Without a unique ID, this write would also commit leftover output from a killed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**31 - 1)
        }
        self._writer(table, df).options(**attempt_options).mode("append").parquet(
            self.writable_path(table)
        )
        self.register(table)

    def rewrite(
        self,
        table: Table,
        df: DataFrame,
        partitions: Sequence[Partition] | None = None,
        whole: bool = False,
    ) -> None:
        """Overwrite partitions, or the entire table if ``whole``, with data derived from the table itself.

        The data cannot be recomputed once the source files are deleted, so it is staged and a recovery marker is
        written first. This lets ``recover`` complete an interrupted rewrite.
        """
        with files.staging_directory(self.spark, self.work_path(table)) as staging_dir:
            self._conformed(table, df).write.mode("append").parquet(staging_dir)
            mode = "static" if whole else "dynamic"
            self._note_unfinished(
                table, {"staged": staging_dir, "mode": mode, "partitions": partitions}
            )
            self.recover(table)

    def swap_partitions(
        self, table: Table, df: DataFrame, partitions: Sequence[Partition]
    ) -> None:
        """Like ``rewrite``, but for large ``partitions``: write the data once, then swap directories.

        Nothing is deleted. Replaced files remain in the table's work directory until they are expired.
        """
        swap_dir = f"{self.work_path(table)}/swap-{uuid.uuid4().hex}"
        with concurrent_output_writers(self.spark):
            self._writer(table, table.clustered(df)).parquet(f"{swap_dir}/new")
        self._note_unfinished(table, {"swap": swap_dir, "partitions": partitions})
        self.recover(table)

    def recover(self, table: Table) -> None:
        """Complete the table's pending rewrite or swap, if any. Safe to retry if interrupted."""
        pending = self._unfinished(table)
        if not pending:
            return
        if "swap" in pending:
            for partition in pending["partitions"]:
                self._exchange(table, pending["swap"], table.folder_of(partition))
        else:
            staged_df = self.spark.read.schema(to_ddl(table.columns)).parquet(
                pending["staged"]
            )
            self._overwrite(table, staged_df, pending["mode"])
        self.register(table, pending.get("partitions"))
        self._note_unfinished(table, {})

    def read_for_update(self, table: Table) -> DataFrame:
        """Complete any pending rewrite or swap, then read the table."""
        self.recover(table)
        return self.read(table)

    def upsert(
        self, table: Table, updates_df: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Replace rows whose key appears in ``updates_df`` and insert rows with new keys. Idempotent.

        ``key_columns`` must be non-null and include the partition columns.
        """
        updates_df = checkpoint(self._conformed(table, updates_df))
        self.recover(table)
        if affected_partitions := table.partitions_of(updates_df):
            unchanged_df = self.read_partitions(table, affected_partitions).join(
                updates_df, list(key_columns), "anti"
            )
            self.rewrite(
                table, unchanged_df.unionByName(updates_df), affected_partitions
            )

    def create_namespace(self, layer: str) -> None:
        """Create the layer's namespace if it does not exist."""
        location = text(f"{self.root}/{layer}")
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace(layer)} LOCATION {location}"
        )

    def register(
        self, table: Table, partitions: Sequence[Partition] | None = None
    ) -> None:
        """Register the table in the catalog. An up-to-date entry is reused, and only ``partitions`` are added to it.

        If ``partitions`` is omitted, all partitions are discovered from storage.
        """
        name = self.identifier(table)
        if self._is_registered(table) and self._is_declared_as(table):
            self.spark.catalog.refreshTable(name)
        else:
            self._declare(table)
            partitions = None
        if not table.partition_by:
            return
        if partitions is None:
            self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
        else:
            self._add_partitions(table, partitions)

    def declaration(self, layer: str, name: str) -> Table | None:
        """Load the definition last registered by any session. Data files do not store partition column types."""
        definition_json = files.read_marker(
            self.spark, f"{self.work_path(Table(layer, name, {}))}/declaration"
        )
        if not definition_json:
            return None
        columns, partition_by = json.loads(definition_json)
        return Table(layer, name, columns, tuple(partition_by))

    def entries(self, layer: str, pattern: str = "*") -> list[CatalogEntry]:
        """List the catalog entries in a layer's namespace, regardless of which lake owns them."""
        if not self.spark.catalog.databaseExists(self.namespace(layer)):
            return []
        rows = self.spark.sql(
            f"SHOW TABLE EXTENDED IN {self.namespace(layer)} LIKE {text(pattern)}"
        ).collect()
        details = (
            dict(re.findall(r"^(\w+): (.*)", row.information, re.M))
            for row in rows
            if not row.isTemporary
        )
        return [
            CatalogEntry(
                d["Type"], d.get("Location", ""), d.get("Comment") == _SCRATCH_COMMENT
            )
            for d in details
        ]

    def require(self, *tables: Table) -> None:
        """Ensure the tables are registered, or raise an error listing all that are missing from storage."""
        missing = [self.identifier(table) for table in tables if not self.exists(table)]
        if missing:
            raise MissingSourceError(
                f"the lake at {self.root} lacks {', '.join(missing)}"
            )
        for table in tables:
            if not self._is_registered(table):
                self.register(self.declaration(table.layer, table.name) or table)

    def list_tables(self, layer: str) -> list[str]:
        """Return the sorted names of the tables registered in a layer."""
        rows = self.spark.sql(f"SHOW TABLES IN {self.namespace(layer)}").collect()
        return sorted(row.tableName for row in rows if not row.isTemporary)

    def sql(self, query: str, namespace: str) -> DataFrame:
        """Run SQL against the catalog, resolving unqualified table names in ``namespace``."""
        catalog = self.spark.catalog
        if not catalog.databaseExists(namespace):
            raise MissingSourceError(f"the catalog has no namespace {namespace}")
        previous_namespace = catalog.currentDatabase()
        catalog.setCurrentDatabase(namespace)
        try:
            return self.spark.sql(query)
        except AnalysisException as error:
            if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
                raise
            missing_table = error.getMessageParameters()["relationName"]
            raise MissingSourceError(
                f"unknown table {missing_table} (default namespace {namespace})"
            ) from error
        finally:
            catalog.setCurrentDatabase(previous_namespace)

    def _is_registered(self, table: Table) -> bool:
        name = self.identifier(table)
        entries = self.entries(table.layer, to_catalog_name(table.name))
        for entry in entries:
            if entry.kind != "EXTERNAL":
                raise ConfigurationError(
                    f"{name} is not an external table; taking over its name would delete its data"
                )
            if self.scratch and not entry.is_scratch:
                raise ConfigurationError(
                    f"{name} belongs to the lake that holds {entry.location}"
                )
        return any(entry.location == self.path(table) for entry in entries)

    def _is_declared_as(self, table: Table) -> bool:
        schema_matches = dict(self.spark.table(self.identifier(table)).dtypes) == dict(
            table.columns
        )
        return schema_matches and self.declaration(table.layer, table.name) == table

    def _declare(self, table: Table) -> None:
        name = self.identifier(table)
        partitioning = (
            f"PARTITIONED BY ({', '.join(map(quote_identifier, table.partition_by))})"
            if table.partition_by
            else ""
        )
        comment = f"COMMENT {text(_SCRATCH_COMMENT)}" if self.scratch else ""
        self.create_namespace(table.layer)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        definition_json = json.dumps([table.columns, table.partition_by])
        files.write_marker(
            self.spark, f"{self.work_path(table)}/declaration", definition_json
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({to_ddl(table.columns)}) USING parquet OPTIONS (compression 'snappy') "
            f"{partitioning} LOCATION {text(self.path(table))} {comment}"
        )

    def _add_partitions(self, table: Table, partitions: Sequence[Partition]) -> None:
        existing = [
            p
            for p in partitions
            if files.exists(self.spark, f"{self.path(table)}/{table.folder_of(p)}")
        ]
        specs = [
            table.folder_of(p).replace("/", ", ").replace(_NULL_PARTITION, "NULL")
            for p in existing
        ]
        if specs:
            clauses = " ".join(f"PARTITION ({spec})" for spec in specs)
            self.spark.sql(
                f"ALTER TABLE {self.identifier(table)} ADD IF NOT EXISTS {clauses}"
            )

    @staticmethod
    def _conformed(table: Table, df: DataFrame) -> DataFrame:
        casts = (
            f"CAST({quote_identifier(name)} AS {data_type}) AS {quote_identifier(name)}"
            for name, data_type in table.columns.items()
        )
        return df.selectExpr(*casts)

    def _writer(self, table: Table, df: DataFrame) -> DataFrameWriter:
        return (
            self._conformed(table, df)
            .write.partitionBy(*table.partition_by)
            .option("compression", "snappy")
        )

    def _overwrite(self, table: Table, df: DataFrame, mode: str) -> None:
        writer = (
            self._writer(table, df)
            .mode("overwrite")
            .option("partitionOverwriteMode", mode)
        )
        writer.parquet(self.writable_path(table))

    def _exchange(self, table: Table, swap_dir: str, partition_dir: str) -> None:
        current_path = f"{self.writable_path(table)}/{partition_dir}"
        new_path = f"{swap_dir}/new/{partition_dir}"
        if files.exists(self.spark, new_path):
            if files.exists(self.spark, current_path):
                files.move(
                    self.spark, current_path, f"{swap_dir}/replaced/{partition_dir}"
                )
            files.move(self.spark, new_path, current_path)

    def _unfinished(self, table: Table) -> dict:
        return json.loads(
            files.read_marker(self.spark, f"{self.work_path(table)}/unfinished") or "{}"
        )

    def _note_unfinished(self, table: Table, operation: Mapping) -> None:
        files.write_marker(
            self.spark, f"{self.work_path(table)}/unfinished", json.dumps(operation)
        )
