"""Resolve and open the usage source for a billing run."""

from dataclasses import dataclass
from typing import Protocol, runtime_checkable

from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from meterbook.files import Folder
from meterbook.operators.aggregates import item_groups
from meterbook.operators.price_log import with_provenance
from meterbook.operators.scope import Scope
from meterbook.runtime import stage
from meterbook.sinks.store import PUBLISHED
from meterbook.sinks.usage_store import USAGES, UsageStore
from meterbook.sources.links import Link, validate_identifier, find_link
from meterbook.sources.remote import RemoteSource
from meterbook.sources.tables import (
    INCOMPLETE_USAGE_PREDICATE,
    SourceError,
    conform_usages,
    read_external_parquet,
    read_table,
)

DEFAULT_SOURCE = "usages"
# Link name logged for sources that do not use a database link.
LOCAL = "LOCAL"

_INCOMPLETE_USAGE_MESSAGE = "has usage that lacks a required value"


@runtime_checkable
class UsageSource(Protocol):
    """Interface for the usage sources that a billing run can read."""

    name: str
    usages: DataFrame

    def read_item_groups(self, scope: Scope) -> DataFrame:
        """Scan the source once, stage its item groups in shared storage and return them with provenance columns.

        Raises :class:`SourceError` if a potentially in-scope row is missing a required value.
        """


@dataclass(frozen=True)
class LocalSource:
    """A usage source read directly by Spark. ``name`` identifies it in the missing-price log."""

    name: str
    usages: DataFrame

    @classmethod
    def of_table(
        cls, spark: SparkSession, data_dir: str, name: str = DEFAULT_SOURCE
    ) -> "LocalSource":
        """Create a source from a usage table in ``data_dir``, using its declared schema."""
        return cls(name, read_table(spark, data_dir, name))

    def read_item_groups(self, scope: Scope) -> DataFrame:
        completeness_check = f"isnull(assert_true(NOT ({INCOMPLETE_USAGE_PREDICATE}), '{_INCOMPLETE_USAGE_MESSAGE}'))"
        usages = scope.filter_usages(self.usages).filter(completeness_check)
        try:
            return with_provenance(_staged_item_groups(usages, scope), self.name, LOCAL)
        except (SparkRuntimeException, Py4JJavaError) as error:
            if _INCOMPLETE_USAGE_MESSAGE in str(error):
                raise SourceError(f"{self.name} {_INCOMPLETE_USAGE_MESSAGE}") from error
            raise


class PreaggregatedSource:
    """A source wrapper that computes the full-history item ``groups`` once for reuse across a job's steps."""

    def __init__(self, source: UsageSource):
        self.source = source
        self.name = source.name
        self.usages = source.usages
        self.groups = source.read_item_groups(Scope())

    def read_item_groups(self, scope: Scope) -> DataFrame:
        return self.groups if scope == Scope() else self.source.read_item_groups(scope)


def open_source(
    spark: SparkSession,
    source: UsageSource | str | None = None,
    link: Link | str | None = None,
    zone: str | None = None,
) -> UsageSource:
    """Resolve a source and link chosen at run time, or raise :class:`SourceError`.

    ``source`` is a table name, optionally schema-qualified, or a path if it contains a ``/``.
    It defaults to the ``usages`` table. If ``link`` is given, the table is read from that database.
    ``zone`` is required for a table or folder whose ``u_date`` holds instants rather than local timestamps.
    """
    link = find_link(spark, link)
    if isinstance(source, UsageSource):
        if link is not None:
            raise SourceError(
                "a link goes with a table name, not with a source that is already open"
            )
        return source
    source = str(source or DEFAULT_SOURCE)
    if link is not None:
        return _remote_source(spark, source, link)
    if "/" in source:
        return _folder_source(spark, source, zone)
    if not spark.catalog.tableExists(validate_identifier(source)):
        raise SourceError(f"unknown table {source!r}")
    return LocalSource(source, conform_usages(spark.table(source), zone))


def _staged_item_groups(usages: DataFrame, scope: Scope) -> DataFrame:
    """Filter usage by the scope's key list, then aggregate and stage the item groups.

    Large lists use an approximate prefilter, whose few false positives are removed after aggregation.
    """
    if scope.listed and (prefilter := scope.listed.sieve):
        groups = item_groups(prefilter.passing(usages.filter(scope.listed.condition())))
        return prefilter.without_strays(stage(groups, "item-groups"))
    return stage(item_groups(scope.filter_listed(usages)), "item-groups")


def _folder_source(spark: SparkSession, path: str, zone: str | None) -> LocalSource:
    folder = Folder(spark, path)
    # Log only the last path segment, since the rest of the URI may contain credentials.
    name = folder.path.rsplit("/", 1)[-1].removesuffix(".parquet")
    if folder.exists(PUBLISHED) and folder.exists(USAGES.name):
        return LocalSource(name, UsageStore(spark, path).usages())
    return LocalSource(name, conform_usages(read_external_parquet(spark, path), zone))


def _remote_source(spark: SparkSession, name: str, link: Link) -> RemoteSource:
    source = RemoteSource(spark, name, link)
    try:
        source.count(Scope(periods=[]))
    except Py4JJavaError as error:
        raise SourceError(f"cannot read {name!r} over link {link.name!r}") from error
    return source
