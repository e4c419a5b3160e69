"""Test source mixing against hand-computed targets and the guarantees of pivotal rounding."""

import collections

import pytest
from pyspark.sql import functions as F

from casebook.llm import mixing
from tests.llm.corpus import make_edge_case_rows, table, to_row_multiset, split_words


def build_mix_plan(documents, **options):
    return mixing.plan_mix(
        documents, mixing.cyclic_weights(documents, (3, 1, 2)), **options
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 100, "é": 40, None: 250}
    rows = [
        (i, "word " * size, None, source)
        for i, (source, size) in enumerate(sizes.items())
    ]
    targets = dict(
        build_mix_plan(table(spark, rows)).select("source", "target").collect()
    )
    assert targets == pytest.approx({"B": 20, "é": 80, "a": 125, None: 375})


def test_source_totals_are_within_half_a_document_of_target_regardless_of_partitioning(
    spark,
):
    rows = [(i, "word " * (1 + i * i % 23), None, f"s{i % 7 % 4}") for i in range(1500)]
    documents = table(spark, rows)
    plan = build_mix_plan(documents, fan_in=8)
    source_stats = plan.groupBy("source", "target").agg(
        F.sum(F.col("size") * F.col("copies")), F.max("size"), F.max("copies")
    )
    for _, target, total_words, max_size, max_copies in source_stats.collect():
        assert abs(total_words - target) <= max_size / 2 + 1e-6 and max_copies <= 2
    repartitioned_plan = build_mix_plan(documents.repartition(3, "text"), fan_in=8)
    assert to_row_multiset(plan, "doc_id", "copies") == to_row_multiset(
        repartitioned_plan, "doc_id", "copies"
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    documents = table(
        spark, [(i, "word " * (40 if i % 2 else 1), None, "only") for i in range(6000)]
    )
    mean_copies = (
        build_mix_plan(documents, budget=1.3)
        .groupBy("size")
        .agg(F.avg("copies"))
        .collect()
    )
    assert dict(mean_copies) == pytest.approx({1: 1.3, 40: 1.3}, abs=0.03)


def test_handles_edge_case_rows(spark):
    plan = build_mix_plan(table(spark, make_edge_case_rows(), clashing=True))
    actual = plan.collect()
    source_sizes = collections.Counter()
    for _, text, _, source in make_edge_case_rows():
        source_sizes[source] += len(split_words(text))
    assert collections.Counter(
        (row.doc_id, row["size"], row.source_size) for row in actual
    ) == collections.Counter(
        (doc_id, len(split_words(text)), source_sizes[source])
        for doc_id, text, _, source in make_edge_case_rows()
    )
    assert sum({row.source: row.target for row in actual}.values()) == pytest.approx(
        1.5 * source_sizes.total()
    )
    assert {row.copies for row in actual} <= {0, 1, 2} and {
        row.origin for row in actual
    } == {"other"}
    assert mixing.explode_copies(plan).count() == sum(row.copies for row in actual)


@pytest.mark.parametrize("rows", [[], [(1, ""), (2, None)]])
def test_tables_without_words(spark, rows):
    assert to_row_multiset(
        build_mix_plan(table(spark, rows)), "target", "copies"
    ) == collections.Counter([(0.0, 0)] * len(rows))
