"""Test that operators recompute shuffle files after executor loss and return the same rows."""

import pytest

from meterbook.llm import queries


def has_shuffle_files(tracker) -> bool:
    statuses = tracker.shuffleStatuses().valuesIterator()
    while statuses.hasNext():
        if statuses.next().numAvailableMapOutputs():
            return True
    return False


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_sequences,
        queries.simhash_components,
        queries.embedding_components,
        queries.repeated_passages,
        queries.document_shards,
    ],
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, data_root, query):
    result_df = query(spark, str(data_root / "sf0.001"))
    expected = sorted(result_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    tracker.removeOutputsOnExecutor(spark_env.executorId())
    assert not has_shuffle_files(tracker)
    assert sorted(result_df.collect()) == expected
    assert has_shuffle_files(tracker)
