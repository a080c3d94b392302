"""Corpus pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables.
All stages but the last preserve their input columns, including any extra columns regardless of name.
Every stage processes texts of any length without truncation and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from meterbook.llm import (
    packing,
    quality_classifier,
    quality_rules,
    queries,
    simhash,
    suffix_dedup,
)
from meterbook.llm.vocabulary import tokenizer_path
from meterbook.runtime import stage


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule. Null and empty texts are rejected as too short.

    The rules depend only on the text, so duplicate rows are either all kept or all dropped.
    """
    return quality_rules.filter_by_quality_rules(docs)


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the documents classified as high quality. Null text is scored as an empty string.

    The classifier is trained on the raw documents in ``sf_dir``, since rule filtering leaves few negative
    examples in ``docs``. Duplicate rows are all kept or all dropped. If there are no labels, every row is kept.
    """
    return quality_classifier.filter_by_score(
        docs, queries.fit_quality_network(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact and near duplicates.

    Identical rows count as duplicates, all null and empty texts form one group, and null ids sort last.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that appear in an earlier document, and recompute ``n_chars``.

    No rows are dropped, and null text stays null. Rows with the same id are not deduplicated against each
    other, and null ids sort last.
    """
    deduplicated = suffix_dedup.remove_repeats(docs, min_bytes=50)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its position in a training sequence, token ids and their checksum.

    Every row is packed, including duplicates. Null or empty text yields only the end token. Other columns are dropped.
    """
    tokenizer = tokenizer_path(queries.WORD_TOKENIZER)
    return packing.pack_documents(
        docs, tokenizer, end_id=queries.END_ID, window=queries.WINDOW
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written to the shared directory and read back."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir), name)
    return docs
