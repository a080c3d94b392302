import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from meterbook.llm import queries
from meterbook.runtime import stage
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)


def test_pipeline_filters_deduplicates_and_packs_documents(
    spark, data_root, tmp_path, library_ids
):
    data_dir = str(data_root / "sf0.001")
    quality = dict(read_sample_rows(data_dir, "labels", ["doc_id", "quality"]))
    words = " ".join(
        text for doc_id, text in read_sample_rows(data_dir) if quality.get(doc_id)
    ).split()
    rng = np.random.default_rng(0)
    first, second, third, passage = [
        " ".join(rng.choice(words, size)) for size in (3000, 300, 300, 60)
    ]
    # Synthetic texts from the sample's words: two clean texts, then duplicates, low-quality texts and a repeated passage.
    synthetic = [
        first,
        f"{second}\n{passage}",
        first,
        f"{first} so",
        "too short",
        third.replace(" ", "### "),
    ]
    synthetic.append(f"{third} {passage}")
    docs_df = queries.read_corpus_table(spark, data_dir)
    docs_df.unionByName(
        documents(spark, enumerate(synthetic, 9000)), True
    ).write.parquet(f"{tmp_path}/documents.parquet")
    queries.read_corpus_table(spark, data_dir, "labels").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    tokens_by_doc = {}
    for chunk in (
        corpus_pipeline.run(spark, str(tmp_path))
        .filter("doc_id >= 9000")
        .orderBy("start")
        .collect()
    ):
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    expected = {9000: first, 9001: synthetic[1], 9006: third}
    assert tokens_by_doc == {
        doc_id: [*library_ids(text), 1] for doc_id, text in expected.items()
    }


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["awkward", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_and_empty_input(spark, data_root, name, rows):
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", length("text").cast("long")
    )
    result_df = stage(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(data_root / "sf0.001")),
        name,
    )
    assert result_df.isEmpty() == (not rows)
    if name != "packing":
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.filter(
            "NOT n_chars <=> length(text) OR kept <> 'theirs' OR score <> 'theirs'"
        ).isEmpty()
