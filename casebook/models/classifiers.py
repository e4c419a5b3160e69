"""Spark ML fraud classifiers based on a payment's fields, embedding or description.

Each input type has a function that adds a `features` column. Any Spark ML estimator that reads `label`
and outputs `probability` can be trained on these features; the default is logistic regression.
"""

import math

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.text import normalize_country_code
from casebook.functions.vectors import is_finite
from casebook.operators.labels import is_labelled
from casebook.sources.versions import Version, VersionedFolder

# Amounts at or above this may be data errors. They are flagged, and their magnitude is kept as a separate feature.
_MAX_PLAUSIBLE_AMOUNT = 1e6
_FEATURE_COLUMNS = (
    "category_key",
    "country_key",
    "device_key",
    "time_of_day",
    "odd_amount",
    "log_amount",
    "log_odd_amount",
)
# The optimiser makes many passes over the data; below this many rows per task, scheduling overhead dominates.
_MIN_TASK_ROWS = 20_000


def _with_feature_columns(payments: DataFrame) -> DataFrame:
    """Add normalised, binned feature columns that have few distinct combinations at any data volume."""
    amount = F.col("amount")
    is_valid_amount = is_finite(amount) & (amount > 0)
    is_plausible = is_valid_amount & (amount < _MAX_PLAUSIBLE_AMOUNT)
    log_amount = F.rint(4 * F.log2((1 + amount) / 100)) / 4
    feature_exprs = (
        F.lower(F.trim("category")),
        normalize_country_code("country"),
        F.lower(F.trim("device_type")),
        F.floor(F.hour("txn_ts") / 6).cast("string"),
        ~is_plausible.eqNullSafe(True),
        F.when(is_plausible, log_amount).otherwise(0.0),
        F.when(is_valid_amount & ~is_plausible, log_amount).otherwise(0.0),
    )
    return payments.withColumns(dict(zip(_FEATURE_COLUMNS, feature_exprs)))


def _hash_features(df: DataFrame) -> DataFrame:
    return FeatureHasher(
        inputCols=list(_FEATURE_COLUMNS), outputCol="features", numFeatures=2**13
    ).transform(df)


def with_field_features(payments: DataFrame) -> DataFrame:
    """Add `features` derived from amount, category, country, device and time of day."""
    return _hash_features(_with_feature_columns(payments)).drop(*_FEATURE_COLUMNS)


def build_weighted_examples(payments: DataFrame) -> DataFrame:
    """Aggregate labelled `payments` into one example per feature and label combination, with its count as `weight`.

    A single scan accounts for every labelled row; the optimiser then iterates over the smaller result.
    """
    features_df = _with_feature_columns(payments.filter(is_labelled()))
    return _hash_features(
        features_df.groupBy(*_FEATURE_COLUMNS, F.col("is_fraud").alias("label")).agg(
            F.count("*").alias("weight")
        )
    )


def with_vector_features(vectors: DataFrame) -> DataFrame:
    """Add the L2-normalised `embedding` as `features`."""
    dense_df = vectors.withColumn("dense", array_to_vector("embedding"))
    return (
        Normalizer(inputCol="dense", outputCol="features")
        .transform(dense_df)
        .drop("dense")
    )


def with_text_features(texts: DataFrame) -> DataFrame:
    """Add binary bag-of-words `features` from `text`. Digits are masked, so numbers keep only their magnitude."""
    masked_text = F.translate(F.lower("text"), "123456789", "000000000")
    words = texts.withColumn(
        "words",
        F.regexp_extract_all(
            masked_text, F.lit(r"0+\.0+|[\p{L}\p{M}\p{N}]+|\p{So}"), 0
        ),
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=2**15, binary=True
    )
    return hashing_tf.transform(words).drop("words")


def train_classifier(
    examples: DataFrame,
    folder: str,
    estimator: Estimator | None = None,
    penalty: float = 1.0,
) -> Version:
    """Fit and save a model on `examples` with `features`, a binary `label` and an optional `weight`.

    The default model uses L2 regularisation of strength `penalty` divided by the weighted example count.
    Raises `ValueError` if there are no examples.
    """
    examples = (
        examples
        if "weight" in examples.columns
        else examples.withColumn("weight", F.lit(1))
    ).persist()
    try:
        n_rows, n_examples, n_fraud = examples.selectExpr(
            "count(*)", "sum(weight)", "sum(weight * label)"
        ).first()
        if not n_examples:
            raise ValueError("there are no labelled rows to learn from")
        default_estimator = LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=penalty / n_examples,
            standardization=False,
            maxIter=50,
            tol=1e-4,
        )
        model = Pipeline(stages=[estimator or default_estimator]).fit(
            examples.coalesce(math.ceil(n_rows / _MIN_TASK_ROWS))
        )
    finally:
        examples.unpersist()
    version = VersionedFolder(examples.sparkSession, folder).draft()
    model.save(version.path_of("model"))
    return version.publish(training_samples=n_examples, fraud_samples=n_fraud)


def load_classifier(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest model that `train_classifier` saved in `folder`."""
    return PipelineModel.load(VersionedFolder(spark, folder).current().path_of("model"))


def with_score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Replace `features` with `score`, the predicted probability of fraud."""
    probability = F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
    return model.transform(df).select(
        *df.drop("features").columns, probability.alias("score")
    )


def with_label(scored_df: DataFrame) -> DataFrame:
    """Add the predicted `label` (`fraud` or `legitimate`) and set `score` to that label's probability."""
    score = F.col("score")
    label = F.when(score > 0.5, "fraud").otherwise("legitimate").alias("label")
    return scored_df.select(
        *scored_df.drop("score").columns,
        label,
        F.greatest(score, 1 - score).alias("score"),
    )
