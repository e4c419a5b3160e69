"""Tests for text normalization, lexicon matching and training. The insults and their obfuscations are synthetic."""

import pytest
from pyspark.sql import functions as F

from casebook.llm import lexicon, toxicity
from tests.llm.corpus import make_edge_case_rows, generate_text, table


def count_matched_terms(text, term_lexicon):
    (normalized,) = lexicon.fold([text], lexicon.fold_table())
    return dict(lexicon.Matcher(term_lexicon).count(normalized))


def scores(spark, texts, model):
    scored = table(spark, enumerate(texts)).select(
        "doc_id", toxicity.toxicity_score(model)
    )
    return [score for _, score in sorted(scored.collect())]


@pytest.mark.parametrize(
    "text",
    ["LOSER!", "l05er", "1o$3r", "lоsеr", "ｌｏｓｅｒ", "lo\u200bser", "a\nloser$$$"],
)
def test_normalizes_obfuscated_terms(text):
    assert count_matched_terms(text, lexicon.make_lexicon({"loser": 1})) == {0: 1}


def test_matcher_handles_word_boundaries_stems_and_exceptions():
    term_lexicon = lexicon.make_lexicon(
        {"trash": 1, "idiot*": 1, "idiotic": 2, "shut up": 1},
        ["trash can", "idiot proof"],
    )
    assert (
        count_matched_terms(
            "trashy ashtrash, a trash  can; idiot-proof shut upstairs", term_lexicon
        )
        == {}
    )
    assert count_matched_terms(
        "trash trash can trash, IDIOTS: idiotic. Shut\nup", term_lexicon
    ) == {0: 2, 1: 1, 2: 1, 3: 1}
    assert count_matched_terms("trash", lexicon.make_lexicon({}, [])) == {}


def test_scores_are_length_normalized_and_cover_full_text(spark):
    filler = "plain words " * 3000
    texts = [
        "you stupid idiot",
        f"stupid {filler}",
        f"{filler} {'moron ' * 40}",
        filler,
        "",
        None,
    ]
    short_score, single_hit_score, toxic_suffix_score, *clean_scores = scores(
        spark, texts, toxicity.ToxicityModel()
    )
    assert (
        min(short_score, toxic_suffix_score)
        >= toxicity.THRESHOLD
        > single_hit_score
        > clean_scores[0]
        > 0
    )
    assert len(set(clean_scores)) == 1


def test_training_learns_new_insults_without_overfitting_to_near_duplicates(spark):
    rows = [
        (
            i,
            f"{generate_text(i, 80)} {f'zorblat{chr(97 + i % 20)} ' * 3 * (i % 9 == 0)}",
        )
        for i in range(400)
    ]
    rows += [
        (
            1000 + i,
            f"zorblata zorblatb tulip quince {generate_text('copied', 150)} x{i}",
        )
        for i in range(100)
    ]
    labels = [(doc_id, int("zorblat" in text)) for doc_id, text in rows] + [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 1),
    ]
    model = toxicity.fit_toxicity(
        table(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    toxic_score, clean_score = scores(
        spark,
        [f"{generate_text(-1, 60)} z0rblatz Zorblaty", "tulip quince tulip"],
        model,
    )
    assert toxic_score >= toxicity.THRESHOLD > clean_score


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_only_toxic_rows_are_dropped(spark, rows):
    documents = table(
        spark, rows + [(5, "what a worthless moron")] * bool(rows), clashing=True
    )
    labels = documents.select(
        "doc_id", (F.col("doc_id") == 5).cast("int").alias("toxic"), "text"
    )
    non_toxic = toxicity.drop_toxic(documents, toxicity.fit_toxicity(documents, labels))
    assert non_toxic.collect() == table(spark, rows, clashing=True).collect()
