"""Tests that recomputed shuffle outputs are consistent with the outputs that were not lost."""

import collections

import pytest

from casebook.llm import queries


def get_shuffle_statuses(tracker):
    """Return Spark's map output status for each shuffle, keyed by shuffle ID."""
    entries = tracker.shuffleStatuses().iterator()
    statuses = {}
    while entries.hasNext():
        entry = entries.next()
        statuses[entry._1()] = entry._2()
    return statuses


@pytest.mark.parametrize(
    "query",
    [
        queries.ngram_scores,
        queries.simhash_groups,
        queries.repeated_passages,
        queries.exact_duplicates,
        queries.source_mix,
        queries.embedding_groups,
    ],
)
def test_results_are_unchanged_after_partial_shuffle_loss(spark, small_dir, query):
    spark_env = spark._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    existing_shuffles = get_shuffle_statuses(tracker)
    result = query(spark, small_dir)
    expected = collections.Counter(result.collect())

    query_shuffles = {
        shuffle_id: status
        for shuffle_id, status in get_shuffle_statuses(tracker).items()
        if shuffle_id not in existing_shuffles
    }
    for status in query_shuffles.values():
        for map_index in range(0, len(status.mapStatuses()), 2):
            status.removeMapOutput(map_index, shuffle_server_id)
    tracker.incrementEpoch()
    n_remaining_outputs = sum(
        status.numAvailableMapOutputs() for status in query_shuffles.values()
    )

    assert collections.Counter(result.collect()) == expected
    assert (
        sum(status.numAvailableMapOutputs() for status in query_shuffles.values())
        > n_remaining_outputs
    )
