"""Evaluate the classifiers on held-out rows, using synthetic payments and descriptions."""

import random

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import functions as F

from casebook.jobs import scoring
from casebook.models.classifiers import with_field_features
from casebook.plans import scoring as queries
from casebook.schemas import FEED, REQUESTS, TRANSACTIONS, VECTOR_INDEX
from casebook.sources.tables import read_table
from tests import odd_tables
from tests.helpers import (
    area_under_curve,
    assert_same_rows,
    at,
    make_dataframe,
    make_payment,
    get_valid_vectors,
    vector,
    write_parquet_rows,
)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    """Write the edge-case tables, plus rows whose category, embedding and text correlate with the fraud label."""
    folder = tmp_path_factory.mktemp("planted")
    rng = random.Random(0)
    payments = odd_tables.transactions(rng)
    feed = odd_tables.feed(rng)
    index = odd_tables.index(rng)
    requests = odd_tables.requests(rng)
    for i in range(1000, 2500):
        is_fraud = int(rng.random() < 0.2)
        is_suspicious = rng.random() < (0.95 if is_fraud else 0.05)
        category = "crypto" if is_suspicious else "food"
        payments.append(
            make_payment(
                i, category=category, amount=rng.uniform(1, 900), is_fraud=is_fraud
            )
        )
        feed.append((i, at(), 10_000 + i, *payments[-1][1:]))
        index.append(
            (i, None, vector(rng.random(), rng.random(), 0, is_suspicious), "any")
        )
        requests.append((i, at(), f"paid {i} for {category}", is_fraud))
    write_parquet_rows(folder / "card_transactions.parquet", payments, TRANSACTIONS)
    write_parquet_rows(folder / "transaction_feed.parquet", feed, FEED)
    write_parquet_rows(folder / "vector_index.parquet", index, VECTOR_INDEX)
    write_parquet_rows(folder / "review_requests.parquet", requests, REQUESTS)
    return str(folder)


@pytest.fixture(params=["planted_dir", "medium_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_held_out_auc(rows, min_auc: float, min_auc_large_sample: float) -> None:
    assert rows.score.between(0, 1).all()
    labelled = rows[rows.held_out & rows.is_fraud.isin([0, 1])]
    threshold = (
        min_auc_large_sample
        if labelled.is_fraud.value_counts().min() >= 100
        else min_auc
    )
    assert area_under_curve(zip(labelled.is_fraud, labelled.score)) >= threshold


def test_field_classifier_meets_held_out_auc_threshold(spark, data_dir):
    scores = queries.fraud_score_from_fields(spark, data_dir).toArrow()
    label_columns = ["transaction_id", "is_fraud"]
    assert_same_rows(
        scores.select(label_columns),
        odd_tables.read(data_dir, "card_transactions").select(label_columns),
    )
    assert_held_out_auc(scores.to_pandas(), 0.85, 0.85)


def test_vector_classifier_meets_held_out_auc_threshold(spark, data_dir):
    rows = queries.fraud_score_from_vectors(spark, data_dir).toPandas()
    assert sorted(rows.transaction_id) == sorted(
        get_valid_vectors(odd_tables.read(data_dir, "vector_index"))
    )
    assert_held_out_auc(rows, 0.85, 0.9)


def test_text_classifier_meets_held_out_auc_threshold(spark, data_dir):
    requests = (
        odd_tables.read(data_dir, "review_requests")
        .to_pandas()
        .dropna(subset="text")
        .query("text != ''")
    )
    rows = (
        queries.classify_requests(spark, data_dir)
        .toPandas()
        .merge(requests, how="outer", validate="1:1")
    )
    assert len(rows) == len(requests) and rows.score.between(0.5, 1).all()
    assert (
        set(rows.label) == {"fraud", "legitimate"}
        and rows.groupby("text").score.nunique().max() == 1
    )
    fraud_probability = rows.score.where(rows.label == "fraud", 1 - rows.score)
    assert_held_out_auc(
        rows.assign(score=fraud_probability, is_fraud=rows.verdict), 0.8, 0.85
    )


def test_null_and_large_amounts_produce_distinct_features(spark):
    payments = make_dataframe(
        spark,
        [make_payment(1, amount=amount) for amount in (None, 1e6, 1e9)],
        TRANSACTIONS,
    )
    assert len({row.features for row in with_field_features(payments).collect()}) == 3


def test_held_out_labels_do_not_leak_into_scores(spark, odd_dir, folder):
    payments = read_table(spark, odd_dir, "card_transactions")
    flipped = payments.withColumn(
        "is_fraud", F.expr("IF(transaction_id % 5 = 0, 1 - is_fraud, is_fraud)")
    )
    assert_same_rows(
        *(
            scoring.score_payments(df, folder).drop("is_fraud")
            for df in (payments, flipped)
        )
    )


def test_scoring_returns_zero_without_fraud_and_raises_without_labels(spark, folder):
    payments = make_dataframe(
        spark, [make_payment(1), make_payment(2, is_fraud=None)], TRANSACTIONS
    )
    assert [
        row.score for row in scoring.score_payments(payments, folder).collect()
    ] == [0, 0]
    with pytest.raises(ValueError, match="no labelled rows"):
        scoring.score_payments(payments.where("is_fraud IS NULL"), folder)


def test_text_classifier_accepts_custom_estimator(spark, planted_dir, folder):
    scoring.train_text_classifier(
        read_table(spark, planted_dir, "review_requests"), folder, NaiveBayes()
    )
    predictions = scoring.classify_texts(
        spark.createDataFrame([("crypto",), ("food",)], "text string"), folder
    )
    assert_same_rows(
        predictions.drop("score"), [("crypto", "fraud"), ("food", "legitimate")]
    )
