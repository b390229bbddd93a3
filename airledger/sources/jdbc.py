"""JDBC access to relational databases: parallel Spark reads and writes, plus transaction support.

Uses standard SQL supported by both PostgreSQL and Derby. The JDBC driver jar must be on the driver and
executor classpaths.
"""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from airledger.errors import ConfigurationError, DatabaseError
from airledger.runtime import checkpoint, is_local, create_scratch_dir
from airledger.schemas import Columns, to_ddl
from airledger.sources import files

log = logging.getLogger(__name__)

CONFIG_PREFIX = "spark.airledger.jdbc."
_BATCH_SIZE = 10_000
_MAX_REPAIR_ATTEMPTS = 5


class Database:
    """A JDBC database client. ``connections`` limits the number of tasks that connect concurrently."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.connections = connections
        self._properties = dict(properties or {})

    @property
    def is_derby(self) -> bool:
        """Whether the database is Derby, which has its own string length and comparison semantics."""
        return self.url.startswith("jdbc:derby:")

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Create a client from the session's ``spark.airledger.jdbc.url``, ``.user`` and ``.password``.

        If no URL is set, a local session falls back to a new embedded database.
        """
        config = {
            key: spark.conf.get(CONFIG_PREFIX + key, None)
            for key in ("url", "user", "password")
        }
        if url := config.pop("url"):
            return cls(
                spark,
                url,
                {key: value for key, value in config.items() if value is not None},
            )
        return cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an in-process Derby database. Local mode only, since remote executors cannot reach it."""
        if not is_local(spark):
            raise ConfigurationError(
                f"set {CONFIG_PREFIX}url to a database that all executors can reach"
            )
        scheme, db_dir = files.qualify_path(
            spark, create_scratch_dir(spark, "database")
        ).split(":", 1)
        if scheme != "file":
            return cls(
                spark,
                f"jdbc:derby:memory:{db_dir.rsplit('/', 1)[-1]};create=true",
                connections=4,
            )
        spark._jvm.java.lang.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{db_dir}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{db_dir}/data;create=true", connections=4)

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        properties = self.spark._jvm.java.util.Properties()
        for key, value in self._properties.items():
            properties.setProperty(key, value)
        try:
            connection = self.spark._jvm.java.sql.DriverManager.getConnection(
                self.url, properties
            )
        except Py4JJavaError as error:
            raise DatabaseError(
                f"cannot connect: {error.java_exception.getMessage()}"
            ) from error
        try:
            yield connection
        finally:
            connection.close()

    def check_connection(self) -> None:
        """Fail fast if the database is unreachable."""
        with self._connection():
            log.info("the database is reachable")

    @contextmanager
    def transaction(self) -> Iterator[Callable[[str], None]]:
        """Yield a function that executes SQL in one transaction. Commit on success and roll back on error."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            statement = connection.createStatement()

            def execute(sql: str) -> None:
                try:
                    statement.execute(sql)
                except Py4JJavaError as error:
                    raise DatabaseError(
                        f"{error.java_exception.getMessage()} in: {sql}"
                    ) from error

            try:
                yield execute
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def tables(self) -> set[str]:
        """Return the lowercase names of the tables in the connection's schema."""
        with self._connection() as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), "%", None
            )
            names = set()
            while result_set.next():
                if result_set.getString("TABLE_TYPE") == "TABLE":
                    names.add(result_set.getString("TABLE_NAME").lower())
            return names

    def _options(self, table: str) -> dict[str, str | int]:
        return {
            **self._properties,
            "url": self.url,
            "dbtable": table,
            "batchsize": _BATCH_SIZE,
            "fetchsize": _BATCH_SIZE,
        }

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and read the result over one connection. Intended for aggregates."""
        return (
            self.spark.read.format("jdbc")
            .options(**self._options(f"({sql}) answer"))
            .load()
        )

    def read(
        self, table: str, columns: Columns, key: str = "id", readers: int | None = None
    ) -> DataFrame:
        """Read a table in parallel, range-partitioned on the integer column ``key``.

        The outer ranges are unbounded and nulls are included, so every row is read exactly once. Filters and
        projections are pushed down to the database. ``columns`` pins types that Spark would otherwise widen.
        """
        min_key, max_key = self.query(
            f'SELECT MIN("{key}") AS lowest, MAX("{key}") AS highest FROM {table}'
        ).first()
        options = self._options(table) | {
            "customSchema": to_ddl(columns),
            "partitionColumn": key,
            "lowerBound": min_key or 0,
            "upperBound": (max_key or 0) + 1,
            "numPartitions": readers or self.connections,
        }
        return self.spark.read.format("jdbc").options(**options).load()

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        """Insert rows in parallel. Each task commits independently, so a retried task can insert duplicates."""
        df.write.format("jdbc").options(
            **self._options(table), numPartitions=self.connections
        ).mode(mode).save()

    def store(self, df: DataFrame, table: str, key: str = "id") -> int:
        """Overwrite a table so that it holds each row exactly once, and return the row count.

        ``key`` must be a unique numeric column that is stable across recomputations of ``df``. Losing an executor
        after it commits duplicates its rows; those are identified by key, deleted and reinserted.
        """
        self.write(df, table, "overwrite")
        expected_count = df.count()
        duplicate_keys_sql = (
            f'SELECT "{key}" FROM {table} GROUP BY "{key}" HAVING COUNT(*) > 1'
        )
        for _ in range(_MAX_REPAIR_ATTEMPTS):
            actual_count = self.count(table)
            if actual_count == expected_count:
                return actual_count
            log.warning(
                "%s has %d rows instead of %d; writing the doubled ones afresh",
                table,
                actual_count,
                expected_count,
            )
            duplicate_keys_df = checkpoint(self.query(duplicate_keys_sql))
            with self.transaction() as execute:
                execute(f'DELETE FROM {table} WHERE "{key}" IN ({duplicate_keys_sql})')
            self.write(df.join(duplicate_keys_df, key, "semi"), table, "append")
        raise DatabaseError(
            f"{table} does not hold the {expected_count} rows that were written to it"
        )

    def count(self, table: str) -> int:
        """Return the number of rows in a table."""
        return self.query(f"SELECT COUNT(*) AS total FROM {table}").first()[0]
