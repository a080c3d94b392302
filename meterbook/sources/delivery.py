"""Read usage delivered as text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from meterbook.files import Folder
from meterbook.operators.joins import broadcast_if_small
from meterbook.operators.ordered import running_sum, with_window_measures
from meterbook.runtime import checkpoint
from meterbook.sources.tables import SourceError


def read_delivery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the text files in ``input_dir``, numbering lines from 1 by file name and position within the file.

    Large files are split into blocks read by separate tasks. Lines are numbered within each block and offset
    by the line counts of the preceding blocks, which avoids sorting the text itself.
    """
    if not Folder(spark, input_dir).exists():
        raise SourceError(f"unknown folder {str(input_dir)!r}")
    block_keys = ["file_path", "file_block_start"]
    lines_df = checkpoint(
        spark.read.text(str(input_dir)).selectExpr(
            *[f"_metadata.{name}" for name in [*block_keys, "file_name"]],
            "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS received_at",
            "monotonically_increasing_id() AS place",
            "value AS raw_line",
        )
    )
    block_stats_df = checkpoint(
        lines_df.groupBy(*block_keys).agg(
            expr("count(*) AS size"), expr("max(place) AS last_place")
        )
    )
    offsets_df = checkpoint(
        with_window_measures(
            block_stats_df, [], block_keys, last_line=running_sum("size")
        )
    )
    joined_df = lines_df.join(broadcast_if_small(offsets_df), block_keys)
    return joined_df.selectExpr(
        "last_line - (last_place - place) AS line_id",
        "file_name",
        "received_at",
        "raw_line",
    )
