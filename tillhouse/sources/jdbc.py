"""Read and write tables over JDBC. Each table's first column is its integer key."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, raise_error
from pyspark.sql.types import StructType

from tillhouse.schemas import MAX_TEXT_LENGTHS

SETTINGS_PREFIX = "spark.tillhouse.jdbc."

_ROWS_PER_ROUND_TRIP = "10000"
_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC client. ``options`` are Spark's JDBC options, such as ``user`` and ``password``.

    ``connections`` sets the number of parallel read and write tasks.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession, **defaults: str) -> Database:
        """Create a client from the session's ``spark.tillhouse.jdbc.*`` settings.

        Supported settings are ``url``, ``connections`` and any of Spark's JDBC options.
        """
        options = defaults | {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        url = options.pop("url")
        connections = int(options.pop("connections", cls.connections))
        return cls(spark, url, options, connections)

    def has_table(self, name: str) -> bool:
        """Return whether the table exists in the connection's current schema."""
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            namespace = connection.getCatalog(), connection.getSchema()
            return metadata.getTables(*namespace, stored_name, None).next()

    def read(self, name: str, *partition_args: str | int) -> DataFrame:
        """Read a table or subquery, in parallel if given a column, bounds and partition count."""
        options = {
            "fetchsize": _ROWS_PER_ROUND_TRIP,
            "preferTimestampNTZ": "true",
            **self.options,
        }
        return self.spark.read.jdbc(self.url, name, *partition_args, properties=options)

    def read_in_ranges(self, name: str, key: str) -> DataFrame:
        """Read a full table in parallel, range-partitioned on ``key`` (case-insensitive)."""
        (key,) = (
            column
            for column in self.read(name).columns
            if column.lower() == key.lower()
        )
        with self._transaction() as connection:
            quoted_key = _quote_identifier(connection, key)
        bounds_query = f"(SELECT MIN({quoted_key}) AS low, MAX({quoted_key}) AS high FROM {name}) bounds"
        low, high = self.read(bounds_query).first()
        return (
            self.read(name)
            if low is None
            else self.read(name, key, low, high, self.connections)
        )

    def read_as(self, name: str, schema: StructType) -> DataFrame:
        """Read a full table and cast its columns back to the schema it was written with."""
        df = self.read_in_ranges(name, schema[0].name)
        return df.select(*(col(column.name).cast(column.dataType) for column in schema))

    def count(self, name: str) -> int:
        """Return a table's row count, computed in the database."""
        return self.read(f"(SELECT COUNT(*) AS n FROM {name}) counted").first()[0]

    def replace_table(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with the DataFrame.

        Each task commits independently, so a task retried after its commit inserts duplicates.
        The row count is therefore verified, and the write is retried on a mismatch.
        """
        key, expected_count = df.columns[0], df.count()
        # The literal is unreachable, but makes Spark declare the column NOT NULL, as a key requires.
        non_null_key = coalesce(
            key, raise_error(f"A row of {name} has no key."), lit(0)
        )
        # Without a shuffle, the upstream read would also be limited to the few write tasks.
        writer = (
            df.withColumn(key, non_null_key).repartition(self.connections, key).write
        )
        for _ in range(_MAX_ATTEMPTS):
            writer.jdbc(self.url, name, "overwrite", self._write_options(df))
            if self.count(name) == expected_count:
                return
        raise RuntimeError(
            f"{name} does not hold the {expected_count} rows that were written to it."
        )

    def add_primary_key(self, name: str, key: str) -> None:
        """Add a primary key constraint to enforce uniqueness and index the key."""
        with self._transaction() as connection:
            statement = f"ALTER TABLE {name} ADD PRIMARY KEY ({_quote_identifier(connection, key)})"
            connection.createStatement().execute(statement)

    def upsert(self, changes: Mapping[str, DataFrame]) -> None:
        """Upsert rows into multiple tables atomically.

        Spark's JDBC writer cannot upsert, so each table's changes are written to a staging table,
        ``<name>_changes``. The database then applies them all in a single transaction.
        """
        for name, df in changes.items():
            self.replace_table(f"{name}_changes", df)
            # Without an index, the database may scan the staging table once per target row.
            self._ensure_index(f"{name}_changes", df.columns[0])
        with self._transaction() as connection:
            execute = connection.createStatement().execute
            for name, df in changes.items():
                key = _quote_identifier(connection, df.columns[0])
                execute(
                    f"DELETE FROM {name} WHERE {key} IN (SELECT {key} FROM {name}_changes)"
                )
                execute(f"INSERT INTO {name} SELECT * FROM {name}_changes")

    def _ensure_index(self, name: str, key: str) -> None:
        """Create an index on the key if missing. A truncated table keeps its existing index."""
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            schema, _, table = stored_name.rpartition(".")
            namespace = connection.getCatalog(), schema or connection.getSchema()
            indexes = metadata.getIndexInfo(*namespace, table, False, True)
            while indexes.next():
                if indexes.getString("COLUMN_NAME") == key:
                    return
            statement = f"CREATE INDEX {table}_key ON {name} ({_quote_identifier(connection, key)})"
            connection.createStatement().execute(statement)

    def _write_options(self, df: DataFrame) -> dict[str, str]:
        options = {"batchsize": _ROWS_PER_ROUND_TRIP}
        # Some databases measure length in UTF-16 code units, and a character can take two.
        widths = {column: MAX_TEXT_LENGTHS.get(column.lower()) for column in df.columns}
        column_types = [
            f"{column} VARCHAR({2 * width})"
            for column, width in widths.items()
            if width
        ]
        if column_types:
            options["createTableColumnTypes"] = ", ".join(column_types)
        return {**options, **self.options}

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a connection for SQL statements (not bulk data) and commit on success."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _quote_identifier(connection: JavaObject, column: str) -> str:
    """Quote a column name in the database's dialect, matching how Spark created it."""
    quote = connection.getMetaData().getIdentifierQuoteString()
    return f"{quote}{column}{quote}"
