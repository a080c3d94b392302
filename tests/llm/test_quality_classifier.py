import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from meterbook.llm import byte_network, queries
from meterbook.llm.byte_network import ByteNetwork, Chunks
from meterbook.llm.quality_classifier import (
    fit_classifier,
    filter_by_score,
    score_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def make_random_network() -> ByteNetwork:
    rng = np.random.default_rng(0)
    return ByteNetwork(
        *[rng.normal(0, 0.2, param.shape) for param in ByteNetwork.untrained(rng)]
    )


def mask_repeated_bytes(chunk: bytes) -> list[int]:
    def is_repeat(end: int) -> bool:
        start = end - byte_network.REPEAT_MATCH_BYTES
        return (
            start > 0
            and chunk[start:end]
            in chunk[max(0, start - byte_network.MAX_REPEAT_DISTANCE) : end - 1]
        )

    return [
        0xFE if byte != 0xFF and is_repeat(end) else byte
        for end, byte in enumerate(chunk, 1)
    ]


def compute_reference_score(network: ByteNetwork, text: str | None) -> float:
    stride = byte_network.CHUNK_STRIDE
    width = byte_network.FILTER_WIDTH
    data = (text or "").encode()
    size = stride + width - 1
    starts = range(0, max(1, len(data)), stride)
    chunks = np.array(
        [
            mask_repeated_bytes(data[start : start + size].ljust(size, b"\xff"))
            for start in starts
        ]
    )
    responses = sum(
        network.embedding[chunks[:, k : k + stride]] @ network.filters[k]
        for k in range(width)
    )
    activations = np.maximum(responses.max(axis=1) + network.filter_bias, 0)
    return 1 / (
        1 + np.exp(-(activations.mean(axis=0) @ network.weights + network.bias[0]))
    )


def test_held_out_recall_meets_per_class_thresholds(spark, sample_dir):
    quality = dict(read_sample_rows(sample_dir, "labels", ["doc_id", "quality"]))
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert len(rows) == len(read_sample_rows(sample_dir))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for label, min_recall in [(0, 0.8), (1, 0.97)]:
        held_out = [
            row for row in rows if row.held_out and quality.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= min_recall


def test_training_ignores_held_out_labels_and_metadata(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    docs_df, labels_df = [
        queries.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    ]
    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    np.testing.assert_equal(
        queries.fit_quality_network(spark, data_dir),
        queries.fit_quality_network(spark, tmp_path),
    )


def test_scores_match_reference_convolution(spark):
    network = make_random_network()
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(documents(spark, rows))
    scored = score_documents(docs_df, network).collect()
    assert [row.score for row in scored] == pytest.approx(
        [compute_reference_score(network, text) for _, text in rows], abs=1e-5
    )
    median_score = float(np.median([row.score for row in scored]))
    expected = [
        row
        for row, scored_row in zip(docs_df.collect(), scored)
        if scored_row.score >= median_score
    ]
    assert filter_by_score(docs_df, network, median_score).collect() == expected


def test_detects_repetition_of_unseen_words():
    # Synthetic negative examples: each repeats a single word.
    texts = [
        *[generate_text(seed, 80) for seed in range(30)],
        *[f"{word} " * 80 for word in ("kalomi", "the", "zorbeldra")],
    ]
    network = ByteNetwork.fit(pa.array(texts), np.repeat([1, 0], [30, 3]), steps=100)
    repetitive_texts = [f"{word} " * 80 for word in generate_text(50, 40).split()]
    assert network.scores(pa.array(repetitive_texts)).max() < 0.5
    assert (
        network.scores(
            pa.array([generate_text(seed, 80) for seed in range(60, 100)])
        ).min()
        > 0.5
    )


def test_gradients_match_finite_differences():
    network = make_random_network()
    texts = [generate_text(1, 40), "", EDGE_CASE_TEXTS[9]]
    labels = np.array([1.0, 0.0, 0.0])

    def compute_loss(candidate: ByteNetwork) -> float:
        scores = np.array([compute_reference_score(candidate, text) for text in texts])
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in (
        network.gradients(Chunks.of(pa.array(texts)), labels)._asdict().items()
    ):
        delta = np.random.default_rng(1).normal(0, 1e-7, gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_training_handles_edge_case_labels_and_small_sample(spark):
    # Even-numbered documents are deliberately corrupted to serve as negative examples.
    rows = [
        (i, generate_text(i, 60) if i % 2 else generate_text(i, 60).replace(" ", "$$ "))
        for i in range(100, 300)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, *rows[:9], *make_edge_case_rows()])
    )
    label_rows = [
        *[(i, i % 2) for i in range(400)],
        (None, 1),
        (100, None),
        (100, 0),
        (102, 7),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    network = fit_classifier(
        docs_df, labels_df, sample_docs=80, sample_bytes=25_000, steps=40
    )
    assert {
        row.doc_id for row in filter_by_score(documents(spark, rows), network).collect()
    } == set(range(101, 300, 2))

    untrained_network = fit_classifier(docs_df, labels_df.limit(0))
    assert {
        row.score for row in score_documents(docs_df, untrained_network).collect()
    } == {0.5}
    assert score_documents(
        documents(spark, []), fit_classifier(documents(spark, []), labels_df)
    ).isEmpty()
