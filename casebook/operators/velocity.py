"""The velocity rule: flag users who pay in several countries within a few minutes.

A window partitioned by user would send a high-volume account to a single task. Instead, time is
bucketed into slots as long as the lookback. A country counts for a payment if it is first seen in
the same slot at or before the payment, or was last seen in the previous slot within the lookback.
These two timestamps are pre-aggregated per user, slot and country before any shuffle, and a salted
join distributes the payments of a hot slot across several tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.text import normalize_country_code
from casebook.functions.times import interval, time_bucket
from casebook.operators.labels import fraud_totals
from casebook.session import checkpoint

MINUTES = 5
MIN_COUNTRIES = 3

# Prompt template that describes an episode to the text classifier.
QUESTION_TEMPLATE = (
    "A user made %d purchases in different countries within %d minutes. Is this fraud?"
)

# One salt per bit of a long. Spark's skew join handling splits any partition that is still too large.
_NUM_SALTS = 64


def _with_time_slot(payments: DataFrame, minutes: int) -> DataFrame:
    """Add each payment's time `slot` and a `salt` that distributes hot slots across tasks."""
    salt = F.pmod(F.hash(*payments.columns), F.lit(_NUM_SALTS))
    return payments.withColumns({"slot": time_bucket("txn_ts", minutes), "salt": salt})


def _aggregate_slot_bounds(bucketed: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the `first` and `last` timestamps and a bitmask of used `salts` per user, slot and `keys`."""
    return bucketed.groupBy("user_id", "slot", *keys).agg(
        F.min("txn_ts").alias("first"),
        F.max("txn_ts").alias("last"),
        F.expr("bit_or(1L << salt) AS salts"),
    )


def _join_slots(bucketed: DataFrame, slots: DataFrame) -> DataFrame:
    """Left-join payments to `slots`, replicating each slot row for every salt it uses."""
    salted_slots = slots.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    return bucketed.join(
        salted_slots.filter(F.getbit("salts", "salt") == 1),
        ["user_id", "slot", "salt"],
        "left",
    )


def with_country_count(payments: DataFrame, minutes: int = MINUTES) -> DataFrame:
    """Add `n_countries`: the user's distinct country count over the `minutes` up to each payment.

    Both window bounds are inclusive. Payments with a null user or timestamp are dropped.
    """
    valid_payments = payments.filter(
        F.col("user_id").isNotNull() & F.col("txn_ts").isNotNull()
    )
    bucketed = _with_time_slot(valid_payments, minutes).withColumn(
        "code", normalize_country_code("country")
    )
    null_ts = F.lit(None).cast("timestamp_ntz")
    current_slot = "slot", "first", null_ts, "salts"
    next_slot = (
        F.col("slot") + 1,
        null_ts,
        F.col("last") + interval(minutes),
        F.lit(0).cast("long"),
    )
    country_spans = _aggregate_slot_bounds(bucketed, "code").select(
        "user_id",
        "code",
        F.stack(F.lit(2), *current_slot, *next_slot).alias(
            "slot", "since", "until", "salts"
        ),
    )
    # Nearly all slots have a single country span and need no lookup.
    multi_span_slots = (
        country_spans.withColumn(
            "n_sightings", F.count("*").over(Window.partitionBy("user_id", "slot"))
        )
        .filter(F.col("n_sightings") > 1)
        .groupBy("user_id", "slot", "code")
        .agg(
            F.min("since").alias("since"),
            F.max("until").alias("until"),
            F.bit_or("salts").alias("salts"),
        )
        .groupBy("user_id", "slot")
        .agg(
            F.collect_list(
                F.when(F.col("code").isNotNull(), F.struct("since", "until"))
            ).alias("spans"),
            F.bit_or("salts").alias("salts"),
        )
    )
    txn_ts = F.col("txn_ts")
    active_spans = F.filter(
        "spans", lambda span: (span["since"] <= txn_ts) | (span["until"] >= txn_ts)
    )
    country_count = F.coalesce(
        F.array_size(active_spans), F.col("code").isNotNull().cast("int")
    )
    return _join_slots(bucketed, multi_span_slots).select(
        *payments.columns, country_count.alias("n_countries")
    )


def sessionise_alerts(
    payments: DataFrame, minutes: int = MINUTES, min_countries: int = MIN_COUNTRIES
) -> DataFrame:
    """Group each user's alerts into episodes with gaps of at most `minutes`, each with a classifier `question`.

    Alerts in the same slot always share an episode, so the gap detection window only needs one row
    per slot. Its size is bounded by the time range rather than the account's payment volume.
    """
    country_counts = with_country_count(
        payments.select("transaction_id", "user_id", "txn_ts", "country"), minutes
    )
    alerts = checkpoint(
        _with_time_slot(
            country_counts.filter(F.col("n_countries") >= min_countries).drop(
                "country"
            ),
            minutes,
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    after_gap = F.col("first") > F.lag("last").over(user_window) + interval(minutes)
    slot_episodes = (
        _aggregate_slot_bounds(alerts)
        .withColumn("after_gap", after_gap)
        .select(
            "user_id",
            "slot",
            "salts",
            F.count_if("after_gap").over(user_window).alias("episode"),
        )
    )
    episodes = (
        _join_slots(alerts, slot_episodes)
        .groupBy("user_id", "episode")
        .agg(
            F.min("txn_ts").alias("first_ts"),
            F.max("txn_ts").alias("last_ts"),
            F.count_distinct("transaction_id").alias("n_payments"),
            F.max("n_countries").alias("max_countries"),
        )
    )
    return episodes.drop("episode").withColumn(
        "question", F.format_string(QUESTION_TEMPLATE, "max_countries", F.lit(minutes))
    )


def evaluate_rule(payments: DataFrame, minutes: int = MINUTES) -> DataFrame:
    """Compute the fraud rate for each `n_countries` value and the recall when it is used as the threshold."""
    country_counts = with_country_count(
        payments.select("user_id", "txn_ts", "country", "is_fraud"), minutes
    )
    fraud_stats = country_counts.groupBy("n_countries").agg(*fraud_totals())
    # Unpartitioned windows are safe here: there is only one row per country count.
    cumulative_window = Window.orderBy(F.desc("n_countries"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    recall = F.try_divide(
        F.sum("n_fraud").over(cumulative_window), F.sum("n_fraud").over(total_window)
    )
    return fraud_stats.withColumn("fraud_caught", recall)
