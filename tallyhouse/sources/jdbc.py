"""Read and write tables in an external database over JDBC."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.workspace import working_tables

log = logging.getLogger(__name__)

URL_SETTING = "spark.tallyhouse.jdbc.url"

_MAX_WRITE_ATTEMPTS = 3
# Without a fetch size, some databases return the entire result set at once.
_FETCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """A JDBC URL with its connection properties, such as ``user`` and ``password``."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 4

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a small table over a single connection."""
        return spark.read.jdbc(self.url, table, properties=self._read_options())

    def read_in_parallel(self, spark: SparkSession, table: str, key: str) -> DataFrame:
        """Read a large table in ``max_connections`` range partitions of the integer column ``key``.

        ``table`` and ``key`` are passed to the database verbatim, so quote them if needed.
        """
        bounds_sql = f"(SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table}) extremes"
        min_key, max_key = (
            int(value or 0) for value in self.read(spark, bounds_sql).first()
        )
        return spark.read.jdbc(
            self.url,
            table,
            column=key,
            lowerBound=min_key,
            upperBound=max_key,
            numPartitions=self.max_connections,
            properties=self._read_options(),
        )

    def _read_options(self) -> dict[str, str]:
        return {
            "preferTimestampNTZ": "true",
            "fetchsize": str(_FETCH_SIZE),
            **self.properties,
        }

    def replace_table(
        self, df: DataFrame, table: str, create_options: str | None = None
    ) -> DataFrame:
        """Overwrite ``table`` with ``df``, creating it if needed, and return the stored table.

        ``create_options`` is appended to ``CREATE TABLE``, for example to choose a table engine.
        ``df`` is materialized before the old table is dropped, so bad input leaves it intact.
        A task that fails just after committing inserts duplicates when it is retried, so the row
        count is verified and the write is retried on a mismatch.
        """
        options = {**self.properties, "numPartitions": str(self.max_connections)}
        if create_options:
            options["createTableOptions"] = create_options
        with working_tables(df.sparkSession, "summary") as materialize:
            staged_df = materialize(df, "rows")
            expected_count = staged_df.count()
            for _ in range(_MAX_WRITE_ATTEMPTS):
                staged_df.write.jdbc(
                    self.url, table, mode="overwrite", properties=options
                )
                stored_df = self.read(staged_df.sparkSession, table)
                if stored_df.count() == expected_count:
                    return stored_df
                log.warning(
                    "%s doesn't hold the %d rows written to it", table, expected_count
                )
        raise RuntimeError(
            f"{table} doesn't hold the {expected_count} rows written to it"
        )


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an in-memory Derby database in the driver JVM, for local runs without a server.

    Raises on a cluster, because executors in other processes couldn't access it.
    """
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    # Disable predicate pushdown: Derby stores Spark strings as CLOBs, which it can't compare.
    return Database(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        {"pushDownPredicate": "false"},
    )


def get_session_database(spark: SparkSession) -> Database:
    """Return the database at ``spark.tallyhouse.jdbc.url``, or a new embedded one if unset."""
    url = spark.conf.get(URL_SETTING, None)
    return Database(url) if url else create_embedded_database(spark)
