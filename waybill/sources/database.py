"""Parallel JDBC reads and writes for tables in an external relational database."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from math import ceil
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.sources.files import StoragePath
from waybill.sources.scratch import new_scratch_path, is_local_mode

SETTING_PREFIX = "spark.waybill.database."
_MAX_WRITE_ATTEMPTS = 3
# Maximum length of a string that Derby can compare.
_MAX_VARCHAR_LENGTH = 32_672
_DERBY_SHUTDOWN_SQLSTATE = "08006"


class DatabaseError(RuntimeError):
    """Raised when the database is unreachable or rejects a statement."""


class MergeSpec(NamedTuple):
    """Source rows to merge into a target table. Source keys must be unique; new keys are inserted.

    With ``replace``, matched rows are overwritten. Otherwise only nulls in their ``fill`` column are updated.
    """

    table: str
    rows: DataFrame
    key: str
    replace: bool = False
    fill: str | None = None


class ColumnMetadata(NamedTuple):
    quoted: str
    kind: str


@dataclass(frozen=True)
class Database:
    """JDBC client with a URL, connection properties (e.g. user and password) and a parallel connection limit."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def storable(self, df: DataFrame) -> DataFrame:
        """Losslessly cast doubles to strings, except on PostgreSQL, as most databases reject NaN and infinity."""
        if self.url.startswith("jdbc:postgresql:"):
            return df
        return df.withColumns(
            {
                name: F.col(name).cast("string")
                for name, dtype in df.dtypes
                if dtype == "double"
            }
        )

    def check_connection(self) -> str:
        """Return the database product name, or raise ``DatabaseError`` if the connection fails."""
        with self._connection() as connection:
            return connection.getMetaData().getDatabaseProductName()

    def tables(self, schema: str) -> dict[str, str]:
        """Map the lowercase name of each table in ``schema`` to its quoted, schema-qualified name."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            schemas = [
                row[0]
                for row in _fetch_rows(metadata.getSchemas())
                if row[0].lower() == schema.lower()
            ]
            table_rows = [
                row
                for match in schemas
                for row in _fetch_rows(metadata.getTables(None, match, "%", None))
            ]
        return {
            name.lower(): f"{self._quoted(table_schema)}.{self._quoted(name)}"
            for _, table_schema, name, table_type, *_ in table_rows
            if table_schema in schemas and table_type.endswith("TABLE")
        }

    def has_table(self, table: str) -> bool:
        schema, _, name = table.rpartition(".")
        with self._connection() as connection:
            return name.lower() in self.tables(schema or connection.getSchema())

    def count(self, table: str, condition: str = "1 = 1") -> int:
        return int(self._fetch(f"SELECT COUNT(*) FROM {table} WHERE {condition}")[0][0])

    def scan(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        """Read a table with one partition per SQL predicate. The predicates must not overlap."""
        df = self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options()
        )
        return _from_jdbc_timestamps(df)

    def read(
        self, table: str, split_by: str, above: tuple[str, int | datetime] | None = None
    ) -> DataFrame:
        """Read a table in evenly sized range partitions on ``split_by``, which should be indexed.

        ``above`` is an optional ``(column, value)`` pair, pushed down to the database as ``column > value``.
        """
        columns, condition = self._columns(table), "1 = 1"
        if above:
            condition = f"{columns[above[0]].quoted} > {_to_sql_literal(str(above[1]), columns[above[0]].kind)}"
        ranges = _build_range_predicates(
            columns[split_by].quoted, self._cuts(table, columns[split_by], condition)
        )
        return self.scan(
            table, [f"{condition} AND ({predicate})" for predicate in ranges]
        )

    def create(self, table: str, df: DataFrame, key: str | None = None) -> None:
        """Create a table with the schema of ``df`` and an index on ``key``, if it does not exist.

        Dates are stored as ISO strings, because a DATE column loses the year 10000 and ten days of October 1582.
        The index is not unique, because some databases ignore trailing spaces when comparing keys.
        """
        if self.has_table(table):
            return
        date_casts = {
            name: F.col(name).cast("string")
            for name, dtype in df.dtypes
            if dtype == "date"
        }
        varchar_columns = [
            *date_casts,
            *(name for name, dtype in df.dtypes if (name, dtype) == (key, "string")),
        ]
        column_types = ", ".join(
            f"{name} VARCHAR({_MAX_VARCHAR_LENGTH})" for name in varchar_columns
        )
        self._write(
            table,
            df.withColumns(date_casts).limit(0),
            mode="errorifexists",
            column_types=column_types,
        )
        if key:
            self._execute(
                f"CREATE INDEX {generate_temp_table_name('index')} ON {table} ({self._quoted(key)})"
            )

    def append(self, table: str, df: DataFrame, key: str | None = None) -> None:
        """Append ``df`` atomically and exactly once, creating the table if needed."""
        self.create(table, df, key)
        with self._staged(table, df) as staging:
            self._execute(self._insert_sql(table, staging, df.columns))

    def merge(self, *merges: MergeSpec) -> None:
        """Apply merges in order in one transaction, creating missing tables first. Keys must match exactly."""
        statements = []
        with ExitStack() as stack:
            for table, df, key, replace, fill in merges:
                self.create(table, df, key)
                staging, columns = stack.enter_context(
                    self._staged(table, df, key)
                ), self._columns(table)
                source_key, target_key = (
                    f"{staging}.{self._quoted(key)}",
                    f"{table}.{columns[key].quoted}",
                )
                key_match = f"{source_key} = {target_key} AND LENGTH({source_key}) = LENGTH({target_key})"
                insert = self._insert_sql(table, staging, df.columns)
                if replace:
                    statements.append(
                        f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging} WHERE {key_match})"
                    )
                    statements.append(insert)
                else:
                    statements.append(
                        f"{insert} WHERE NOT EXISTS (SELECT 1 FROM {table} WHERE {key_match})"
                    )
                if fill:
                    col, query = (
                        columns[fill].quoted,
                        f"SELECT {self._quoted(fill)} FROM {staging} WHERE {key_match}",
                    )
                    statements.append(
                        f"UPDATE {table} SET {col} = ({query}) WHERE {col} IS NULL"
                    )
            self._execute(*statements)

    @contextmanager
    def _staged(
        self, table: str, df: DataFrame, key: str | None = None
    ) -> Iterator[str]:
        """Yield the name of a temporary staging table containing ``df``, cast to the column types of ``table``.

        Tasks commit independently, so a task that is retried after committing writes duplicates.
        Staging is retried with a new table if the row count does not match.
        """
        target_columns = self._columns(table)
        df = df.select(
            *(
                F.col(name).cast(target_columns[name.lower()].kind)
                for name in df.columns
            )
        )
        expected_count = df.count()
        for _ in range(_MAX_WRITE_ATTEMPTS):
            staging = f"{table}_{uuid4().hex[:12]}"
            self.create(staging, df, key)
            try:
                self._write(staging, df)
                if self.count(staging) == expected_count:
                    yield staging
                    return
            finally:
                self._execute(f"DROP TABLE {staging}")
        raise DatabaseError(
            f"could not stage exactly {expected_count} rows for {table}; the table is unchanged"
        )

    def _insert_sql(self, table: str, staging: str, columns: Sequence[str]) -> str:
        target_columns = self._columns(table)
        column_list = ", ".join(target_columns[name.lower()].quoted for name in columns)
        return f"INSERT INTO {table} ({column_list}) SELECT {', '.join(map(self._quoted, columns))} FROM {staging}"

    def _cuts(self, table: str, column: ColumnMetadata, condition: str) -> list[str]:
        """Find partition bounds that split the matching rows evenly, in one pass in the database's sort order."""
        partition_size = ceil(self.count(table, condition) / self.connections)
        bounds = []
        while partition_size and len(bounds) < self.connections - 1:
            seek_filter = f"> {bounds[-1]}" if bounds else "IS NOT NULL"
            rows = self._fetch(
                f"SELECT {column.quoted} FROM {table} WHERE {condition} AND {column.quoted} {seek_filter} "
                f"ORDER BY {column.quoted} OFFSET {partition_size - 1} ROWS FETCH FIRST 1 ROWS ONLY"
            )
            if not rows:
                break
            bounds.append(_to_sql_literal(rows[0][0], column.kind))
        return bounds

    def _columns(self, table: str) -> dict[str, ColumnMetadata]:
        return {
            name.lower(): ColumnMetadata(self._quoted(name), dtype)
            for name, dtype in self.scan(table).dtypes
        }

    def _options(self) -> dict[str, str]:
        defaults = {"fetchsize": "10000", "numPartitions": str(self.connections)}
        return {**defaults, **self.properties, "preferTimestampNTZ": "false"}

    def _write(
        self, table: str, df: DataFrame, mode: str = "append", column_types: str = ""
    ) -> None:
        options = self._options() | (
            {"createTableColumnTypes": column_types} if column_types else {}
        )
        _to_jdbc_timestamps(df).write.jdbc(
            self.url, table, mode=mode, properties=options
        )

    def _quoted(self, name: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(name)

    def _fetch(self, query: str) -> list[list[str | None]]:
        with self._connection() as connection:
            return _fetch_rows(connection.createStatement().executeQuery(query))

    def _execute(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        try:
            with closing(
                self.spark._jvm.java.sql.DriverManager.getConnection(
                    self.url, properties
                )
            ) as connection:
                yield connection
        except Py4JJavaError as exc:
            # Redact the URL, which may contain a password.
            raise DatabaseError(
                exc.java_exception.toString().replace(self.url, "the database URL")
            ) from None


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by the session's ``spark.waybill.database.*`` settings.

    ``url`` is the JDBC URL, and all other settings with that prefix become connection properties. Without
    a URL, a local-mode session gets an embedded database scoped to the ``with`` block.
    """
    settings = {
        name.removeprefix(SETTING_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTING_PREFIX)
    }
    if url := settings.pop("url", None):
        yield Database(spark, url, settings)
    else:
        with embedded_database(spark) as database:
            yield database


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new in-process Derby database, stored in the scratch directory if that is local, else in memory."""
    if not is_local_mode(spark):
        raise RuntimeError(
            f"executors cannot see an embedded database; set {SETTING_PREFIX}url"
        )
    scheme, _, path = str(
        StoragePath(spark, new_scratch_path(spark, "database"))
    ).partition(":")
    url = (
        f"jdbc:derby:{path}" if scheme == "file" else f"jdbc:derby:memory:{uuid4().hex}"
    )
    java = spark._jvm.java
    # Derby would otherwise leave a log file in the current directory.
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};shutdown=true")
        except Py4JJavaError as exc:
            # Derby reports a successful shutdown as an exception.
            if exc.java_exception.getSQLState() != _DERBY_SHUTDOWN_SQLSTATE:
                raise


def generate_temp_table_name(suffix: str) -> str:
    """Generate a unique temporary name that will not collide with existing tables."""
    return f"waybill_{uuid4().hex[:8]}_{suffix}"


def _to_jdbc_timestamps(df: DataFrame) -> DataFrame:
    """Convert ``timestamp_ntz`` columns to instants in the JVM time zone, which is how JDBC passes them."""
    timezone = _get_jvm_timezone(df.sparkSession)
    ntz_columns = (name for name, dtype in df.dtypes if dtype == "timestamp_ntz")
    return df.withColumns(
        {
            name: F.concat(name, F.lit(f" {timezone}")).cast("timestamp_ltz")
            for name in ntz_columns
        }
    )


def _from_jdbc_timestamps(df: DataFrame) -> DataFrame:
    def to_jvm_local_time(name: str) -> Column:
        utc_expr = f"TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, unix_micros(`{name}`) / 1000000.0)"
        return F.convert_timezone(
            F.lit("UTC"), F.lit(_get_jvm_timezone(df.sparkSession)), F.expr(utc_expr)
        )

    return df.withColumns(
        {
            name: to_jvm_local_time(name)
            for name, dtype in df.dtypes
            if dtype == "timestamp"
        }
    )


def _get_jvm_timezone(spark: SparkSession) -> str:
    return spark._jvm.java.time.ZoneId.systemDefault().toString()


def _fetch_rows(result_set: JavaObject) -> list[list[str | None]]:
    """Fetch all rows of a small JDBC result set, with values as strings."""
    column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
    rows = []
    while result_set.next():
        rows.append([result_set.getString(index) for index in column_indexes])
    return rows


def _to_sql_literal(value: str, dtype: str) -> str:
    quoted = "'" + value.replace("'", "''") + "'"
    return {
        "string": quoted,
        "date": f"{{d {quoted}}}",
        "timestamp_ntz": f"{{ts {quoted}}}",
    }.get(dtype, value)


def _build_range_predicates(column: str, bounds: Sequence[str]) -> list[str]:
    """Build non-overlapping range predicates on ``column`` that cover every row, including nulls."""
    if not bounds:
        return ["1 = 1"]
    inner_ranges = (
        f"{column} > {lower} AND {column} <= {upper}"
        for lower, upper in pairwise(bounds)
    )
    return [
        f"{column} <= {bounds[0]} OR {column} IS NULL",
        *inner_ranges,
        f"{column} > {bounds[-1]}",
    ]
