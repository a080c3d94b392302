"""Predefined queries that run the corpus operators on a data directory and return a digest of the full result.

The directory contains the Parquet tables ``documents``, ``labels``, ``embeddings`` and ``pages``. Where a result
can be expressed in DuckDB SQL, the reference SQL is defined next to the query and the tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract,
    sha2,
    size,
    substring_index,
    when,
)

from meterbook.files import Folder
from meterbook.llm import (
    byte_bpe,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    suffix_dedup,
    warc,
)
from meterbook.llm.byte_network import ByteNetwork
from meterbook.llm.embedding_dedup import group_similar_embeddings
from meterbook.llm.token_counts import count_tokens
from meterbook.llm.vocabulary import ID, tokenizer_path
from meterbook.runtime import checkpoint, new_scratch_dir
from meterbook.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
WINDOW = 2048
END_ID = 1
SHARDS = 24
SMALL_TABLE_BYTES_PER_CORE = 4 << 20


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_partitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents for CPU-heavy processing. Small tables may have a single row group, so they are repartitioned."""
    docs = read_corpus_table(spark, data_dir)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, table_path(data_dir, "documents")).size()
        < num_cores * SMALL_TABLE_BYTES_PER_CORE
    )
    return docs.repartition(num_cores) if is_small else docs


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of the documents whose labels must not be used in training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def fit_quality_network(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train the quality classifier on the labels in a data directory, excluding the holdout set."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return quality_classifier.fit_classifier(
        read_corpus_table(spark, data_dir), train_labels
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    docs = read_partitioned_documents(spark, data_dir)
    tokenizer = tokenizer_path(WORD_TOKENIZER)
    packed_df = packing.pack_documents(
        docs, tokenizer, end_id=END_ID, window=WINDOW, convert_ids=crc32
    )
    return packed_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "ids AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails a base rule, and whether the full rule set keeps it."""
    base_rules = lit([rule.name for rule in quality_rules.BASE_RULES])
    return quality_rules.apply_rules(read_corpus_table(spark, data_dir)).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


RULE_MEASURES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM placed
), twins AS (
    SELECT doc_id, place FROM windows WHERE len(eight) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered FROM twins, range(8) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest document id in its near-duplicate group."""
    groups = simhash.group_by_simhash(
        read_partitioned_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of near neighbours with the same label, and the first vector in its component."""
    return group_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document duplicates an earlier one in spans of at least 50 bytes, and hash the rest."""
    return suffix_dedup.find_repeats(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), 50
    ).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        (_text_bytes() - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each record's metadata."""
    archive_dir = new_scratch_dir(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    fields = col("fields")
    is_revisit = fields["warc-type"] == "revisit"
    declared_bytes = regexp_extract("http_head", r"Content-Length: (\d+)", 1).cast(
        "long"
    )
    declared_digest = substring_index(fields["warc-payload-digest"], ":", -1)
    return warc.read_archives(spark, archive_dir).select(
        warc.extract_page_id("warc-record-id").alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha2("payload", 256))
        .alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        warc.extract_page_id("warc-refers-to").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), firsts AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS first
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(first IS NULL, 'response', 'revisit') AS record_type,
       first AS refers_to
FROM firsts
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being high quality, and whether it is in the holdout set."""
    network = fit_quality_network(spark, data_dir)
    return quality_classifier.score_documents(
        read_partitioned_documents(spark, data_dir), network
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 size-balanced shards, partitioned by language, source and length."""
    dimensions = ["lang", "source", "n_chars"]
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", (_text_bytes() + 8).alias("size"), checksum, *dimensions
    )
    return sharding.assign_shards(checkpoint(docs), dimensions, shards=SHARDS).select(
        *["doc_id", "size", "text_crc32", lit("bytes").alias("law"), "shard", "slot"],
        lit(None).cast("int").alias("grown_shard"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training context window."""
    return count_tokens(
        read_partitioned_documents(spark, data_dir), tokenizer_path(WORD_TOKENIZER)
    ).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > WINDOW).alias("over_limit"),
    )


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through byte-level BPE and return digests of the token ids and decoded bytes."""
    return byte_bpe.round_trip(
        read_partitioned_documents(spark, data_dir), tokenizer_path(BYTE_RANKS)
    ).select(
        "doc_id",
        (length("ids") / ID.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _text_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")
