"""The file source and exactly-once sink shared by all streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterbook.sinks.store import ProgressMarker, Snapshot, Store, Table, Write

# A micro-batch rewrites every file containing its keys, so upserted tables use small files.
UPDATED_FILE_ROWS = 20_000


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders using an explicit schema.

    ``max_batch_bytes`` splits a backlog into micro-batches of roughly that size instead of processing it in one.
    """
    options = {} if max_batch_bytes is None else {"maxBytesPerTrigger": max_batch_bytes}
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(str(folder), recursiveFileLookup=True)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that commit each micro-batch to the tables of one store.

    Each commit records its batch id, so a batch replayed after a restart is not applied twice, and a
    partially written batch is never visible. The streaming checkpoint lives inside the store so that
    the two stay in sync. There is no watermark because late usage is still billable.
    """

    tables: Sequence[Table]
    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root, self.tables)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def writes(self, batch: DataFrame, snapshot: Snapshot) -> list[Write]:
        """Return the store writes for one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current contents of the job's main output table."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job; ``trigger`` is passed to Spark, e.g. ``processingTime="5 minutes"``."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._commit)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=self.store.root / "_stream")

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        marker = ProgressMarker("stream", batch_id)
        if self.store.snapshot().has_reached(marker):
            # The batch is already committed, but Spark's state store only advances if it is evaluated.
            batch.write.save(format="noop", mode="append")
            return
        self.store.commit(lambda snapshot: self.writes(batch, snapshot), marker)
