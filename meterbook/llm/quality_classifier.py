"""Model-based quality scoring: train a byte-level network on a bounded sample and score each full text."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from meterbook.llm.byte_network import ByteNetwork
from meterbook.llm.workers import map_texts, sanitized_text

_BATCH_BYTES = 4 << 20


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_docs: int = 4000,
    sample_bytes: int = 32 << 20,
    steps: int = 400
) -> ByteNetwork:
    """Train a classifier to predict ``labels.quality`` (0 or 1, joined on ``doc_id``) from text alone.

    Labelled texts are sampled by id hash, up to ``sample_docs`` documents and ``sample_bytes`` bytes in total.
    Null ids and labels are dropped, duplicate ids are deduplicated to their lowest label, and null text is
    treated as empty. With no labelled text, every score is 0.5.
    """
    valid_labels_df = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    texts_df = docs.select("doc_id", sanitized_text().alias("text"))
    doc_sizes_df = (
        texts_df.groupBy("doc_id")
        .agg(F.max(octet_length("text")).alias("size"))
        .join(valid_labels_df, "doc_id")
    )
    candidates = (
        doc_sizes_df.filter(col("size") <= sample_bytes)
        .orderBy(xxhash64("doc_id"))
        .take(sample_docs)
    )
    sampled_rows = [
        row
        for row, total in zip(candidates, accumulate(row.size for row in candidates))
        if total <= sample_bytes
    ]

    sample_labels = pa.table(
        {
            name: pa.array([row[name] for row in sampled_rows], pa.int64())
            for name in ("doc_id", "quality")
        }
    )
    labelled_df = texts_df.join(
        broadcast(docs.sparkSession.createDataFrame(sample_labels)), "doc_id"
    )
    sample = (
        labelled_df.groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .toArrow()
        .sort_by("doc_id")
    )
    return ByteNetwork.fit(
        sample["text"].combine_chunks(), sample["quality"].to_numpy(), steps
    )


def score_documents(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add or replace ``score``, the probability that ``text`` is high quality. Null text is scored as empty.

    Requires no shuffle, and identical texts get the same score regardless of partitioning or duplication.
    Texts are never truncated. Empty input returns an empty DataFrame.
    """
    return docs.withColumn("score", _score_column(docs.sparkSession, network))


def filter_by_score(
    docs: DataFrame, network: ByteNetwork, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    return docs.filter(_score_column(docs.sparkSession, network) >= min_score)


def _score_column(spark: SparkSession, network: ByteNetwork) -> Column:
    return map_texts(
        spark, lambda texts: pa.array(network.scores(texts)), "double", _BATCH_BYTES
    )
