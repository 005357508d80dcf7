"""Read from and write to a relational database over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.scratch import is_local_mode, scratch_path

JDBC_BATCH_SIZE = 10_000

# Settings with this prefix are forwarded as JDBC options, e.g. `url`, `user` and `password`.
SETTINGS_PREFIX = "spark.tillroll.jdbc."


@dataclass(frozen=True)
class Database:
    """A JDBC database, defined by a `url`, options such as credentials, and read and write connection limits."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    readers: int = 8
    writers: int = 8

    def with_options(self, **options: str) -> "Database":
        """Return a copy with additional Spark JDBC options."""
        return Database(
            self.url, {**self.options, **options}, self.readers, self.writers
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append `df` to the table, creating the table if it does not exist."""
        self._write(table, df, "append")

    def replace(self, table: str, df: DataFrame, max_attempts: int = 3) -> None:
        """Overwrite the table with `df`, creating the table if it does not exist.

        Each task inserts in a single transaction, so a failed task leaves no partial data. However, a task lost just
        after committing is retried and inserts duplicates. A row count check detects this and retries the overwrite.
        """
        expected_count = df.count()
        for _ in range(max_attempts):
            self._write(table, df, "overwrite")
            actual_count = self.read_query(
                df.sparkSession, f"SELECT COUNT(*) AS n_rows FROM {table}"
            ).first()[0]
            if actual_count == expected_count:
                return
        raise RuntimeError(
            f"{table} holds {actual_count} rows instead of {expected_count} after {max_attempts} attempts"
        )

    def read_table(
        self, spark: SparkSession, table: str, partition_col: str | None = None
    ) -> DataFrame:
        """Read a table, in parallel over ranges of the numeric `partition_col` if one is given."""
        if partition_col is None:
            return self._read(spark, table)
        bounds_df = self.read_query(
            spark,
            f'SELECT MIN("{partition_col}") AS low, MAX("{partition_col}") AS high FROM {table}',
        )
        lower, upper = bounds_df.first()
        return (
            self._read(spark, table)
            if lower is None
            else self._read(spark, table, partition_col, (lower, upper))
        )

    def read_query(
        self,
        spark: SparkSession,
        query: str,
        partition_col: str | None = None,
        bounds: tuple[int, int] | None = None,
    ) -> DataFrame:
        """Push a query down to the database. `bounds` set the `partition_col` stride and do not filter rows."""
        return self._read(spark, f"({query}) query_result", partition_col, bounds)

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        writer = df.write.options(
            batchsize=JDBC_BATCH_SIZE, numPartitions=self.writers, truncate=True
        )
        writer.jdbc(self.url, table, mode, dict(self.options))

    def _read(
        self,
        spark: SparkSession,
        relation: str,
        partition_col: str | None = None,
        bounds: tuple[int, int] | None = None,
    ) -> DataFrame:
        reader = spark.read.options(
            fetchsize=JDBC_BATCH_SIZE,
            numPartitions=self.readers,
            preferTimestampNTZ=True,
        )
        if partition_col:
            lower, upper = bounds
            reader = reader.options(
                partitionColumn=partition_col, lowerBound=lower, upperBound=upper
            )
        return reader.jdbc(self.url, relation, properties=dict(self.options))


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database configured by the session's `spark.tillroll.jdbc.*` settings, or None if no URL is set."""
    settings = spark.conf.getAll
    options = {
        key.removeprefix(SETTINGS_PREFIX): settings[key]
        for key in settings
        if key.startswith(SETTINGS_PREFIX)
    }
    return Database(options.pop("url"), options) if "url" in options else None


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an embedded Derby database for trying the JDBC jobs without a server."""
    db_path = scratch_path(spark, "database")
    if not is_local_mode(spark) or not db_path.startswith("file:"):
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url: executors cannot reach a database embedded in another process"
        )
    db_path = db_path.removeprefix("file:")
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{db_path}.log"
    )
    # A single writer takes a table lock. Concurrent writers would hold row locks in memory and be no faster.
    return Database(f"jdbc:derby:{db_path};create=true", writers=1)
