"""Streaming jobs that ingest, aggregate and score the payment feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook import schemas
from casebook.functions.payments import is_complete, is_late
from casebook.functions.times import time_bucket_start
from casebook.models import classifiers
from casebook.sources.incremental import KeyedTable, OnceTable
from casebook.sources.versions import VersionedFolder
from casebook.streaming import runner

_HOUR_KEYS = ("hour_start", "category")
_COUNT_COLUMNS = ("n_deliveries", "n_fraud", "n_late")


def ingest(
    feed: DataFrame, output_dir: str, checkpoint_dir: str, interval: str | None = None
) -> DataFrame:
    """Deduplicate messages, writing complete payments to `transactions` and the rest to `quarantine`.

    Returns the union of both tables in `output_dir`, distinguished by an `accepted` flag.
    """
    transactions, quarantine = (
        OnceTable(
            feed.sparkSession,
            f"{output_dir}/{name}",
            schemas.FEED,
            "delivery_id",
            "received_ts",
        )
        for name in ("transactions", "quarantine")
    )

    def write_batch(batch_df: DataFrame) -> None:
        transactions.add(batch_df.filter(is_complete()))
        quarantine.add(batch_df.filter(~is_complete()))

    runner.run(feed, write_batch, checkpoint_dir, interval)
    return (
        transactions.read()
        .withColumn("accepted", F.lit(True))
        .union(quarantine.read().select("*", F.lit(False)))
    )


def get_hourly_counts_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the hourly counts table that `count_by_category` maintains in `output_dir`."""

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*_HOUR_KEYS).agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )

    schema = "hour_start timestamp_ntz, category string, n_deliveries long, n_fraud long, n_late long"
    return KeyedTable(spark, f"{output_dir}/counts", schema, _HOUR_KEYS, sum_counts)


def count_by_category(
    feed: DataFrame, output_dir: str, checkpoint_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain delivery, fraud and late-arrival counts per event-time hour and category.

    A message can be redelivered after any delay, so deduplication can't be bounded by a watermark.
    Instead, an on-disk ledger records the step in which each message was first seen, and each step's
    counts are committed together with its step number. An interrupted step is completed on replay.
    """
    counts = get_hourly_counts_table(feed.sparkSession, output_dir)
    entries = feed.filter(F.col("txn_ts").isNotNull()).select(
        "delivery_id",
        "received_ts",
        time_bucket_start("txn_ts", 60).alias("hour_start"),
        "category",
        F.lit(1).alias("n_deliveries"),
        F.col("is_fraud").eqNullSafe(1).cast("int").alias("n_fraud"),
        is_late().cast("int").alias("n_late"),
        F.lit(None).cast("long").alias("step"),
    )
    ledger = OnceTable(
        feed.sparkSession,
        f"{output_dir}/ledger",
        entries.schema,
        "delivery_id",
        "received_ts",
    )

    def update_counts(batch_df: DataFrame) -> None:
        step = counts.facts().get("step", 0) + 1
        ledger.add(batch_df.withColumn("step", F.lit(step).cast("long")))
        counts.apply(
            counts.fold(ledger.read_around(batch_df).filter(F.col("step") == step)),
            step=step,
        )

    runner.run(entries, update_counts, checkpoint_dir, interval)
    return counts.read()


def score(
    feed: DataFrame,
    transactions: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Write one fraud score per delivery, using a model trained on `transactions` during the first run."""
    spark = feed.sparkSession
    model_dir = f"{output_dir}/model"
    if VersionedFolder(spark, model_dir).latest() is None:
        classifiers.train_classifier(
            classifiers.build_weighted_examples(transactions), model_dir
        )
    model = classifiers.load_classifier(spark, model_dir)
    schema = (
        "delivery_id long, received_ts timestamp_ntz, transaction_id long, score double"
    )
    scores = OnceTable(
        spark, f"{output_dir}/scores", schema, "delivery_id", "received_ts"
    )

    def write_scores(batch_df: DataFrame) -> None:
        scores.append(
            classifiers.with_score(
                model, classifiers.with_field_features(scores.unseen(batch_df))
            )
        )

    runner.run(feed, write_scores, checkpoint_dir, interval)
    return scores.read()
