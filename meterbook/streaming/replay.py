"""Replay stored tables as streams to backfill or test a streaming job."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx

from meterbook.files import Folder, TemporaryFolder
from meterbook.streaming.job import StreamJob, read_stream


class Feed(NamedTuple):
    """A table to replay and an integer SQL expression, ``order``, that defines the arrival order of its rows."""

    rows: DataFrame
    order: str


def replay(job: StreamJob, *feeds: Feed, num_batches: int = 3) -> DataFrame:
    """Replay ``feeds`` in roughly equal batches, restarting ``job`` between them, and return its result."""
    with TemporaryFolder(job.store.spark, "replay") as folder:
        streams = [
            _stage_feed(feed, num_batches, folder, feed_index)
            for feed_index, feed in enumerate(feeds)
        ]
        for batch_index in range(num_batches):
            for feed_index in range(len(feeds)):
                _publish_wave(folder, feed_index, batch_index)
            job.catch_up(*streams)
    return job.result()


def _stage_feed(
    feed: Feed, num_batches: int, folder: Folder, feed_index: int
) -> DataFrame:
    """Write the feed to a staging folder, partitioned by batch, and return a stream of its published batches."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    (upper_bounds,) = feed.rows.agg(
        percentile_approx(expr(feed.order), quantiles, accuracy=100)
    ).first()
    batch_index_expr = " + ".join(
        ["0", *[f"int({feed.order} > {bound})" for bound in (upper_bounds or [])[:-1]]]
    )
    feed.rows.withColumn("wave", expr(batch_index_expr)).write.parquet(
        folder / f"waiting/{feed_index}", partitionBy="wave"
    )
    folder.make(f"arrived/{feed_index}")
    return read_stream(
        feed.rows.sparkSession, folder / f"arrived/{feed_index}", feed.rows.schema
    )


def _publish_wave(folder: Folder, feed_index: int, batch_index: int) -> None:
    """Publish all files of a staged batch at once by renaming its folder."""
    staged_path = f"waiting/{feed_index}/wave={batch_index}"
    if folder.exists(staged_path) and not folder.rename(
        staged_path, f"arrived/{feed_index}/{batch_index}"
    ):
        raise OSError(f"cannot rename {folder / staged_path}")
