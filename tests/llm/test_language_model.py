"""Test Elias-Fano sequences against NumPy, and n-gram scores against a dictionary-based reference model."""

import collections
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casebook.llm import elias_fano, exchange, language_model, ngram_trie
from casebook.llm.language_model import BOOST, PRIOR
from tests.llm.corpus import (
    ascii_lower,
    make_edge_case_rows,
    generate_text,
    table,
    split_words,
)


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.ngrams = collections.Counter()
        self.contexts = collections.Counter()
        for text in texts:
            for ngram in self.ngrams_of(text):
                self.ngrams.update(ngram[i:] for i in range(order))
                self.contexts.update(ngram[i:-1] for i in range(order))
        self.vocabulary = [ngram for ngram in self.ngrams if len(ngram) == 1]

    def ngrams_of(self, text):
        tokens = (
            [" start"] * (self.order - 1) + split_words(ascii_lower(text)) + [" end"]
        )
        return list(zip(*(tokens[i:] for i in range(self.order))))

    def unigram(self, ngram):
        return (self.ngrams[ngram[-1:]] + 0.1) / (
            self.contexts[()] + 0.1 * (len(self.vocabulary) + 1)
        )

    def probability(self, ngram):
        suffixes = [
            (BOOST ** (length - 2), ngram[-length:])
            for length in range(2, self.order + 1)
        ]
        mass = PRIOR * self.unigram(ngram) + sum(
            weight * self.ngrams[suffix] for weight, suffix in suffixes
        )
        return mass / (
            PRIOR
            + sum(weight * self.contexts[suffix[:-1]] for weight, suffix in suffixes)
        )

    def check(self, scored_df, rows):
        actual = sorted(
            scored_df.collect(), key=lambda row: (str(row.doc_id), row.n_tokens)
        )
        rows = sorted(rows, key=lambda row: (str(row[0]), len(split_words(row[1]))))
        for row, (doc_id, text, *_) in zip(actual, rows, strict=True):
            ngrams = self.ngrams_of(text)
            n_known = sum(ngram[-1:] in self.ngrams for ngram in ngrams)
            assert (row.doc_id, row.n_tokens, row.n_known) == (
                doc_id,
                len(ngrams),
                n_known,
            )
            assert row.train_tokens == self.contexts[()]
            assert row.base_score == pytest.approx(
                sum(math.log10(self.unigram(ngram)) for ngram in ngrams), abs=1e-6
            )
            expected_score = sum(
                math.log10(self.probability(ngram)) for ngram in ngrams
            )
            assert row.score == pytest.approx(
                expected_score, abs=len(ngrams) / ngram_trie.STEPS_PER_DECADE
            )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**40), min_size=1, max_size=300),
    st.integers(0, 2**50),
)
def test_elias_fano_access_and_search_match_numpy(deltas, random_target):
    values = np.cumsum(deltas)
    encoded = elias_fano.encode(values)
    targets = np.concatenate([values, values + 1, [0, random_target]])
    assert (encoded.at(np.arange(len(values))) == values).all()
    positions, is_exact_match = encoded.successor(targets)
    assert (positions == np.searchsorted(values, targets)).all() and (
        is_exact_match == np.isin(targets, values)
    ).all()


def test_probabilities_sum_to_one():
    model = ReferenceModel([generate_text(i, 50, 20) for i in range(30)], 3)
    for context in [("w1", "w2"), (" start", " start"), ("new", "w1"), ("new", "new")]:
        assert sum(
            model.probability(context + word) for word in [*model.vocabulary, ("new",)]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "shard_bytes"), [(3, 10**7), (3, 30_000), (1, 10**6), (4, 10**6)]
)
def test_scores_match_reference_model(spark, order, shard_bytes):
    rows = make_edge_case_rows() + [
        (1000 + i, f"{generate_text(i, 40)} {'so very hot ' * 12}") for i in range(200)
    ]
    is_training = F.col("doc_id") % 4 != 0
    scored_df = language_model.train_and_score(
        table(spark, rows, clashing=True), is_training, order, shard_bytes
    )
    ReferenceModel(
        [row[1] for row in rows if row[0] is not None and row[0] % 4], order
    ).check(scored_df, rows)


def test_multi_hop_exchange_and_shard_count_do_not_affect_scores(spark, monkeypatch):
    documents = table(spark, [(i, generate_text(i, 100)) for i in range(300)])
    expected = sorted(
        language_model.train_and_score(documents, F.col("doc_id") > 9).collect()
    )
    monkeypatch.setattr(exchange, "FAN_OUT", 3)
    multi_hop_df = language_model.train_and_score(
        documents.repartition(5), F.col("doc_id") > 9, shard_bytes=11_000
    )
    assert sorted(multi_hop_df.collect()) == expected


def test_saved_model_scores_new_texts_from_memory_mapped_files(spark, tmp_path):
    texts = [f"{generate_text(i, 200)} {'so very hot ' * 9}" for i in range(100)]
    version = language_model.train(table(spark, enumerate(texts)), f"{tmp_path}/model")
    rows = [*make_edge_case_rows(), (1, texts[0]), (2, "new hot so very new")]
    assert version.read("frequent").count() > 3
    ReferenceModel(texts, 3).check(
        language_model.score(table(spark, rows), f"{tmp_path}/model"), rows
    )
    paths = sorted(tmp_path.glob("model/*/tries/*"))
    leaf_ids = ngram_trie.open_mapped(str(paths[0])).levels[-1].ids
    assert len(paths) == version.facts["shards"] and not leaf_ids.lows.flags.owndata
    assert sum(array.nbytes for array in leaf_ids) < 2 * leaf_ids.shape[0]


@pytest.mark.parametrize("rows", [[], [(1, "never seen"), (2, None)]])
def test_without_training_rows(spark, rows):
    ReferenceModel([], 3).check(
        language_model.train_and_score(table(spark, rows), F.lit(False)), rows
    )
