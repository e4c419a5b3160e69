"""Jobs that train a fraud classifier, save it, and score every row with the saved model.

Rows whose id is divisible by five are `held_out`: scored, but excluded from training.
"""

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.ids import is_held_out
from casebook.functions.text import has_text
from casebook.models import classifiers
from casebook.operators.labels import payment_labels
from casebook.operators.sizing import spread
from casebook.session import checkpoint
from casebook.sources.vector_index import get_searchable_rows
from casebook.sources.versions import Version


def score_payments(
    transactions: DataFrame, model_folder: str, estimator: Estimator | None = None
) -> DataFrame:
    """Compute a fraud `score` for every row from amount, category, country, device and time of day."""
    payments = transactions.withColumn("held_out", is_held_out("transaction_id"))
    classifiers.train_classifier(
        classifiers.build_weighted_examples(payments.filter("NOT held_out")),
        model_folder,
        estimator,
    )
    model = classifiers.load_classifier(transactions.sparkSession, model_folder)
    scored = classifiers.with_score(
        model, classifiers.with_field_features(spread(payments))
    )
    return scored.select("transaction_id", "is_fraud", "held_out", "score")


def score_vectors(
    index: DataFrame,
    transactions: DataFrame,
    model_folder: str,
    estimator: Estimator | None = None,
) -> DataFrame:
    """Compute a fraud `score` for every searchable index entry, using only its vector as features."""
    entries = checkpoint(
        get_searchable_rows(index).join(
            payment_labels(transactions), "transaction_id", "left"
        )
    )
    entries = classifiers.with_vector_features(
        entries.withColumn("held_out", is_held_out("transaction_id"))
    )
    examples = entries.filter("NOT held_out AND is_fraud IS NOT NULL").selectExpr(
        "features", "is_fraud AS label"
    )
    classifiers.train_classifier(examples, model_folder, estimator)
    model = classifiers.load_classifier(index.sparkSession, model_folder)
    return classifiers.with_score(model, entries).select(
        "transaction_id", "is_fraud", "held_out", "score"
    )


def train_text_classifier(
    requests: DataFrame, model_folder: str, estimator: Estimator | None = None
) -> Version:
    """Train a classifier on request verdicts. A custom `estimator` may read `text` instead of `features`."""
    train_requests = requests.filter(
        has_text("text") & F.col("verdict").isin(0, 1) & ~is_held_out("request_id")
    )
    examples = classifiers.with_text_features(
        train_requests.select("text", F.col("verdict").alias("label"))
    )
    return classifiers.train_classifier(examples, model_folder, estimator)


def classify_texts(texts: DataFrame, model_folder: str) -> DataFrame:
    """Classify the `text` column with the saved model, adding the predicted `label` and its probability as `score`."""
    model = classifiers.load_classifier(texts.sparkSession, model_folder)
    return classifiers.with_label(
        classifiers.with_score(model, classifiers.with_text_features(texts))
    )


def classify_requests(
    requests: DataFrame, model_folder: str, estimator: Estimator | None = None
) -> DataFrame:
    """Train a classifier and predict a `label` (`fraud` or `legitimate`) and `score` for every request with text."""
    requests = spread(requests)
    train_text_classifier(requests, model_folder, estimator)
    predictions = classify_texts(
        requests.filter(has_text("text")).select("request_id", "text"), model_folder
    )
    return predictions.select(
        "request_id", is_held_out("request_id").alias("held_out"), "label", "score"
    )
