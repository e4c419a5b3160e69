"""Test Grace hash deduplication against a dictionary-based reference."""

import collections
import itertools

import pyarrow as pa
import pytest

from casebook.llm import exact_dedup
from tests.llm.corpus import make_edge_case_rows, generate_text, table, to_row_multiset


def check(marked_df, rows):
    ids_by_text = collections.defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    keep_ids = {
        text: max((doc_id for doc_id in group if doc_id is not None), default=None)
        for text, group in ids_by_text.items()
    }
    actual = marked_df.collect()
    assert collections.Counter(
        (row.doc_id, row.text, row.keep_id, row.group_size) for row in actual
    ) == (
        collections.Counter(
            (doc_id, text, keep_ids[text or ""], len(ids_by_text[text or ""]))
            for doc_id, text, *_ in rows
        )
    )
    assert sorted((row.text or "", row.doc_id) for row in actual if row.kept) == sorted(
        keep_ids.items()
    )
    return actual


def test_edge_cases_keep_one_row_per_text_and_preserve_columns(spark):
    actual = check(
        exact_dedup.mark_exact_duplicates(
            table(spark, make_edge_case_rows(), clashing=True)
        ),
        make_edge_case_rows(),
    )
    assert {
        (row["tie"], row["group"], row["a.b"], row["column_2"]) for row in actual
    } == {("other",) * 4}


@pytest.mark.parametrize("memory_bytes", [exact_dedup.MEMORY_BYTES, 2000])
def test_skew_and_spilling_do_not_affect_results(spark, memory_bytes):
    rows = [
        (i, "the same" if i % 3 == 0 else generate_text(i % 500, 12))
        for i in range(1500)
    ] + [(7, "repeated")] * 300
    check(exact_dedup.mark_exact_duplicates(table(spark, rows), memory_bytes), rows)


def test_splits_buckets_to_fit_memory_and_removes_spill_files(tmp_path, monkeypatch):
    sizes, original_judged = [], exact_dedup._judged
    monkeypatch.setattr(
        exact_dedup,
        "_judged",
        lambda rows, hash_table: sizes.append(hash_table.used_bytes)
        or original_judged(rows, hash_table),
    )
    ids = list(range(3000))
    columns = {name: ids for name in ("keep_id", "tie", "group")} | {
        "group_size": [1] * 3000
    }
    batch = pa.record_batch(
        columns | {"text": [str(i % 1000) for i in ids], "kept": [True] * 3000}
    )
    task = exact_dedup._GraceHashTask(f"{tmp_path}/spill", 4000, itertools.count())
    result = pa.Table.from_batches(list(task.run(iter([batch[:1000], batch[1000:]]))))
    assert sorted(result.filter(result["kept"])["keep_id"].to_pylist()) == ids[2000:]
    assert len(sizes) > 16 and max(sizes) <= 4000
    assert not list(tmp_path.iterdir())


def test_hash_table_resolves_collisions():
    hash_table = exact_dedup.ContentHashTable(
        itertools.count(), hash_of=lambda text: 63
    )
    assert [hash_table.entry(b"%d" % (i % 100)).group for i in range(200)] == [
        *range(100),
        *range(100),
    ]


def test_empty_input_returns_no_rows(spark):
    assert not to_row_multiset(
        exact_dedup.mark_exact_duplicates(table(spark, [])), "doc_id", "kept"
    )
