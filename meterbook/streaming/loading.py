"""Streaming ingestion of raw usage lines."""

from pyspark.sql import DataFrame, SparkSession

from meterbook.operators.delivery import parse_lines
from meterbook.plans.loading import delivery_writes
from meterbook.runtime import checkpoint
from meterbook.schemas import USAGE_COLUMNS
from meterbook.sinks.store import Snapshot, Write
from meterbook.sinks.usage_store import REJECTED_LINES, USAGES
from meterbook.streaming.job import StreamJob


class UsageLoad(StreamJob):
    """Ingests each delivered record exactly once and quarantines rejected lines.

    ``root`` is a usage store that billing runs can read at any time. Ids are deduplicated against the
    ingested rows and ``history`` (usage stored elsewhere), so no ids are held in streaming state.
    A line whose id was ingested in an earlier micro-batch is rejected as 'known_id', as in a later delivery.
    """

    tables = [USAGES, REJECTED_LINES]

    def __init__(
        self, spark: SparkSession, root: str, history: DataFrame | None = None
    ):
        super().__init__(spark, root)
        self.history = history

    def transform(self, lines: DataFrame) -> DataFrame:
        return parse_lines(lines)

    def writes(self, batch: DataFrame, snapshot: Snapshot) -> list[Write]:
        existing_ids = snapshot.read(USAGES).select("id")
        if self.history is not None:
            existing_ids = existing_ids.union(self.history.select("id"))
        return delivery_writes(checkpoint(batch), existing_ids)

    def result(self) -> DataFrame:
        return self.store.read(USAGES).select(*USAGE_COLUMNS, "line_id")
