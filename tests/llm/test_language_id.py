"""Test hyperdimensional profiles against their definition, and language predictions on synthetic sentences."""

import numpy as np
import pytest

from casebook.llm.language_id import Profiler, identify_languages, fit_language_profiles
from tests.llm.corpus import make_edge_case_rows, table, to_row_multiset

EXAMPLES = [
    (1, "the weather there is rather nice and they think that this is the thing", "en"),
    (2, "ich schreibe eine schöne geschichte und sie ist nicht schlecht", "de"),
    (3, "это очень простой пример русского текста", "ru"),
    (4, "a text of no known language", None),
    (5, "123 !?", "digits"),
]


@pytest.mark.parametrize("stretch", [7, 10_000])
def test_profile_equals_sum_of_bound_trigrams(monkeypatch, stretch):
    monkeypatch.setattr("casebook.llm.language_id.CHUNK_BYTES", stretch)
    profiler = Profiler(dimension=256)
    letters = np.random.default_rng(0).choice(list("abcdefghijkl三"), 4000)
    texts = {
        "Éa,  b1Ć": " éa b c ",
        "": " ",
        "x": " x ",
        "".join(letters): f" {''.join(letters)} ",
    }
    for profile, normalized_text in zip(
        profiler.bundle(list(texts), np.arange(len(texts)), len(texts)), texts.values()
    ):
        vectors = profiler.letter_vectors(list(map(ord, normalized_text))).astype(int)
        trigram_vectors = (
            np.roll(vectors[:-2], 2, axis=1)
            * np.roll(vectors[1:-1], 1, axis=1)
            * vectors[2:]
        )
        assert (profile == trigram_vectors.sum(axis=0)).all()


def test_predictions_use_full_text(spark):
    profiles = fit_language_profiles(table(spark, EXAMPLES))
    assert profiles.languages == ["de", "en", "ru"]
    texts = [
        "THE OTHER THING",
        "простые примеры",
        "the thing " * 500 + "eine geschichte " * 5000,
        "42 …",
        "",
        None,
    ]
    predictions = (
        identify_languages(table(spark, enumerate(texts)), profiles)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [
        "en",
        "ru",
        "de",
        "und",
        "und",
        "und",
    ]
    assert all(0.2 < row.score <= 1 for row in predictions[:3]) and all(
        row.score == 0 for row in predictions[3:]
    )


def test_handles_edge_case_rows(spark):
    documents = table(spark, make_edge_case_rows(), clashing=True)
    predictions = identify_languages(
        documents, fit_language_profiles(documents)
    ).collect()
    assert [tuple(row[:4]) for row in predictions] == make_edge_case_rows()
    assert all(
        (row.lang_pred == "und") == (not (row.text or "").strip())
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert len({(row.text, row.lang_pred, row.score) for row in predictions}) == len(
        {row.text for row in predictions}
    )


def test_handles_empty_training_and_prediction_inputs(spark):
    profiles = fit_language_profiles(table(spark, []))
    assert to_row_multiset(
        identify_languages(table(spark, EXAMPLES), profiles), "lang_pred", "score"
    ) == {("und", 0.0): 5}
    assert identify_languages(table(spark, []), profiles).collect() == []
