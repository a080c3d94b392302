"""Named JDBC connections (links) to remote databases.

Jobs and logs refer to a link by name only. The URL and credentials come from the session configuration::

    spark.meterbook.link.<name>.url          JDBC URL
    spark.meterbook.link.<name>.connections  number of concurrent connections per table
    spark.meterbook.link.<name>.<other>      JDBC properties, such as user and password
"""

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from meterbook.operators.joins import union_all
from meterbook.sources.tables import SourceError

LINK_CONF_PREFIX = "spark.meterbook.link"
DEFAULT_CONNECTIONS = 8
ROWS_PER_ROUND_TRIP = 10_000

_IDENTIFIER_PATTERN = r"[A-Za-z_][A-Za-z0-9_]*"
# The SQLSTATE that Derby reports after a successful database shutdown.
_DERBY_SHUTDOWN_SQLSTATE = "08006"


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is a plain or schema-qualified identifier; otherwise raise to prevent SQL injection."""
    if not re.fullmatch(
        rf"{_IDENTIFIER_PATTERN}(\.{_IDENTIFIER_PATTERN}){{0,2}}", name
    ):
        raise SourceError(f"not a valid name: {name!r}")
    return name


@dataclass(frozen=True)
class Link:
    """A database that Spark accesses over JDBC.

    Timestamps without a time zone are read and written as strings. As JDBC timestamps they would be
    shifted by the time zone of whichever JVM handles them.
    """

    name: str
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS

    def __post_init__(self):
        validate_identifier(self.name)

    def clock_to_text(self, ts_expr: str) -> str:
        """Return SQL that formats a timestamp as ``yyyy-MM-dd HH:mm:ss`` plus any fractional seconds."""
        string_expr = f"CAST({ts_expr} AS VARCHAR(29))"
        if not self._is_derby:
            return string_expr
        # Derby's direct casts use the JVM time zone and shift timestamps that fall in a daylight saving gap.
        date_expr = f"CAST(CAST({ts_expr} AS DATE) AS CHAR(10))"
        time_expr = f"CAST(CAST({ts_expr} AS TIME) AS CHAR(8))"
        return f"{date_expr} || ' ' || {time_expr} || SUBSTR({string_expr}, 20)"

    def text_to_clock(self, string_expr: str) -> str:
        """Return SQL that parses a string as a timestamp; the inverse of :meth:`clock_to_text`."""
        return (
            f"TIMESTAMP({string_expr})"
            if self._is_derby
            else f"CAST({string_expr} AS TIMESTAMP)"
        )

    @property
    def max_digits(self) -> int:
        """The database's maximum decimal precision. It rejects larger amounts rather than truncating them."""
        return 31 if self.url.startswith(("jdbc:derby:", "jdbc:db2:")) else 38

    def day_of_month(self, ts_expr: str) -> str:
        return f"DAY({ts_expr})" if self._is_derby else f"{{fn DAYOFMONTH({ts_expr})}}"

    def read(self, spark: SparkSession, queries: Iterable[str]) -> DataFrame:
        """Return the union of the results of ``queries``, each run in the database on a separate connection."""
        reader = spark.read.format("jdbc").options(
            **self.properties, url=self.url, fetchsize=ROWS_PER_ROUND_TRIP
        )
        return union_all(reader.load(query=query) for query in queries)

    def insert(self, df: DataFrame, table_name: str) -> None:
        """Append rows from the executors. Not idempotent: a retried task inserts its rows again."""
        df.write.options(
            **self.properties,
            url=self.url,
            dbtable=validate_identifier(table_name),
            batchsize=ROWS_PER_ROUND_TRIP,
            numPartitions=self.connections,
        ).save(format="jdbc", mode="append")

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator["Transaction"]:
        """Open a transaction that commits when the block exits and rolls back on error."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")


class Transaction:
    """An open JDBC transaction for in-database statements and single-row queries, not bulk reads."""

    def __init__(self, connection):
        self._connection = connection
        self._statement = connection.createStatement()

    def execute(self, sql: str) -> int:
        """Execute a statement and return the number of affected rows."""
        return self._statement.executeLargeUpdate(sql)

    def numbers(self, sql: str) -> list[int]:
        """Execute a single-row query and return its values as integers, with nulls as 0."""
        result_set = self._statement.executeQuery(sql)
        try:
            result_set.next()
            return [
                int(result_set.getBigDecimal(i + 1) or 0)
                for i in range(result_set.getMetaData().getColumnCount())
            ]
        finally:
            result_set.close()

    def number(self, sql: str) -> int:
        return self.numbers(sql)[0]

    def has_table(self, name: str) -> bool:
        """Return whether a table created with this unquoted name exists in the connection's schema."""
        metadata = self._connection.getMetaData()
        normalized_name = (
            name.upper() if metadata.storesUpperCaseIdentifiers() else name
        )
        result_set = metadata.getTables(
            None, self._connection.getSchema(), normalized_name, None
        )
        try:
            return result_set.next()
        finally:
            result_set.close()


def find_link(spark: SparkSession, link: Link | str | None) -> Link | None:
    """Resolve a link from the session config, ignoring a leading ``@``. A missing or empty name means local."""
    if link is None or isinstance(link, Link):
        return link
    name = link.removeprefix("@")
    if not name:
        return None
    prefix = f"{LINK_CONF_PREFIX}.{validate_identifier(name)}."
    settings = {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }
    if "url" not in settings:
        raise SourceError(f"unknown link {name!r}: {prefix}url is not set")
    url = settings.pop("url")
    num_connections = int(settings.pop("connections", DEFAULT_CONNECTIONS))
    return Link(name, url, settings, num_connections)


@contextmanager
def trial_database(spark: SparkSession, name: str) -> Iterator[Link]:
    """Yield a link to a temporary, empty in-memory Derby database for testing jobs without a server."""
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise SourceError(
            "a trial database works in local mode only: executors in other processes cannot see it"
        )
    url = f"jdbc:derby:memory:trial_{uuid.uuid4().hex}"
    driver_manager = spark._jvm.java.sql.DriverManager
    driver_manager.getConnection(f"{url};create=true").close()
    try:
        yield Link(name, url, connections=4)
    finally:
        try:
            driver_manager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DERBY_SHUTDOWN_SQLSTATE:
                raise
