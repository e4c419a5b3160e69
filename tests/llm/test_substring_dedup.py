"""Tests for the FM-index and substring deduplication against brute-force references."""

import collections
import math
import random

import numpy as np
import pytest

from casebook.llm.arrays import lengths_to_offsets
from casebook.llm.fm_index import FMIndex
from casebook.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    table,
    to_row_multiset,
    split_words,
)

COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def brute_force_dedup(rows, window):
    first_seen_rank = {}
    expected = collections.Counter()
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        words, removed_positions, rank = (
            split_words(text),
            set(),
            math.inf if doc_id is None else doc_id,
        )
        for i in range(len(words) - window + 1):
            if first_seen_rank.setdefault(tuple(words[i : i + window]), rank) < rank:
                removed_positions.update(range(i, i + window))
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected[doc_id, len(words), len(removed_positions), kept_text] += 1
    return expected


@pytest.mark.parametrize("alphabet", [1, 3, 40])
def test_matching_statistics_match_naive_search(alphabet):
    rng = random.Random(alphabet)
    passages = [
        bytes(rng.choices(range(alphabet), k=rng.randrange(1, 30))) for _ in range(120)
    ]
    doc_ids = np.array([rng.randrange(40) for _ in passages])
    corpus = b"".join(passages)
    words = np.array(list(corpus))
    offsets = lengths_to_offsets(list(map(len, passages)))
    passage_ids = np.repeat(range(len(passages)), np.diff(offsets))
    ends = np.arange(len(words)) + 1
    match_lengths = FMIndex(words, offsets, doc_ids).matching_statistics(
        words, offsets[passage_ids], ends, doc_ids[passage_ids]
    )
    for passage_id, end, length in zip(passage_ids, ends, match_lengths):
        earlier_text = b"|".join(
            passage
            for passage, doc_id in zip(passages, doc_ids)
            if doc_id < doc_ids[passage_id]
        )
        assert length == max(
            size
            for size in range(end - offsets[passage_id] + 1)
            if corpus[end - size : end] in earlier_text
        )


def test_removes_windows_seen_in_earlier_documents(spark):
    rows = [(1, "a b c d a b c"), (2, "x b  c\nd y c d"), (3, "c d y A b c")]
    assert sorted(remove_repeated_passages(table(spark, rows), window=3).collect()) == [
        (1, 7, 0, "a b c d a b c"),
        (2, 7, 3, "x y c d"),
        (3, 6, 3, "A b c"),
    ]


@pytest.mark.parametrize(
    "options", [{}, {"crowded": 5, "shard_words": 5000}, {"crowded": 2}]
)
def test_edge_cases_and_frequent_passages_match_brute_force(spark, options):
    shared_words = split_words(generate_text("shared", 70))
    rows = make_edge_case_rows() + [
        (2000 - i, generate_text(i, 150, 3)) for i in range(30)
    ]
    rows += [
        (
            1000 + i,
            " ".join(
                [
                    generate_text(i, 9),
                    *shared_words[i % 9 : 20 + i % 50],
                    generate_text(-i, 9),
                ]
            ),
        )
        for i in range(120)
    ]
    assert to_row_multiset(
        remove_repeated_passages(table(spark, rows, True), **options), *COLUMNS
    ) == brute_force_dedup(rows, 13)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, generate_text(1, 50)), (2, generate_text(2, 50))]]
)
def test_handles_tables_without_duplicates(spark, rows):
    assert to_row_multiset(
        remove_repeated_passages(table(spark, rows)), *COLUMNS
    ) == brute_force_dedup(rows, 13)
