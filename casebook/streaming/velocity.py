"""Streaming velocity rule. The input feed must be ordered by `received_ts`.

Only on-time deliveries are counted. Once the feed has advanced past a timestamp by the allowed delay,
results up to that timestamp are final and their state is evicted.
"""

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.payments import MAX_DELAY_MINUTES, is_on_time
from casebook.functions.text import normalize_country_code
from casebook.functions.times import MINUTE_MICROS, epoch_micros, from_epoch_micros
from casebook.operators.keyed import last_per_key
from casebook.operators.velocity import MIN_COUNTRIES, MINUTES, with_country_count
from casebook.sources.incremental import KeyedTable, OnceTable
from casebook.sources.versions import VersionedFolder
from casebook.streaming import runner

_MIN_TIMESTAMP = -(2**62)


def _exclusion_reason() -> Column:
    return F.when(~is_on_time(), "not_on_time").when(F.isnull("user_id"), "no_user")


def _filter_eligible_deliveries(feed: DataFrame) -> DataFrame:
    return feed.filter(_exclusion_reason().isNull())


def _deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch locally. Streaming deduplication alone shuffles a row's duplicates to one task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def get_window_alerts_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the alerts table that `watch_windows` writes to `folder`. A window's latest row has the most deliveries."""
    schema = "user_id long, window_start timestamp_ntz, window_end timestamp_ntz, n_countries int, n_deliveries long"
    keys = ["user_id", "window_start"]
    latest_per_window = functools.partial(
        last_per_key, keys=keys, order=["n_deliveries"]
    )
    return KeyedTable(spark, f"{folder}/alerts", schema, keys, latest_per_window)


def watch_windows(
    feed: DataFrame, folder: str, checkpoint_folder: str, interval: str | None = None
) -> DataFrame:
    """Alert on each sliding window in which a user pays in too many countries.

    An alert is emitted as soon as its window qualifies and is upserted while the window is open. The watermark
    only evicts state and never delays alerts. Excluded deliveries go to `set_aside` in `folder` with a `reason`.
    """
    # Spark drops a row that lies exactly on the watermark, hence the extra second.
    watermark_delay = f"{60 * MAX_DELAY_MINUTES + 1} seconds"
    deliveries = _filter_eligible_deliveries(feed).select(
        "delivery_id",
        "user_id",
        "txn_ts",
        normalize_country_code("country").alias("code"),
    )
    windows = (
        _deduplicate_within_partitions(deliveries)
        .withColumn("paid_at", F.timestamp_micros(epoch_micros("txn_ts")))
        .withWatermark("paid_at", watermark_delay)
        .dropDuplicates(["delivery_id", "paid_at"])
        .groupBy("user_id", F.window("paid_at", f"{MINUTES} minutes", "1 minute"))
        .agg(
            F.size(F.collect_set("code")).alias("n_countries"),
            F.count("*").alias("n_deliveries"),
        )
        .filter(F.col("n_countries") >= MIN_COUNTRIES)
        .withColumn("window_start", from_epoch_micros(F.unix_micros("window.start")))
        .withColumn("window_end", from_epoch_micros(F.unix_micros("window.end")))
    )
    alerts = get_window_alerts_table(feed.sparkSession, folder)
    excluded_df = feed.withColumn("reason", _exclusion_reason()).dropna(subset="reason")
    excluded_table = OnceTable(
        feed.sparkSession,
        f"{folder}/set_aside",
        excluded_df.schema,
        "delivery_id",
        "received_ts",
    )
    runner.finish(
        runner.start(
            windows,
            alerts.apply,
            f"{checkpoint_folder}/alerts",
            interval,
            output_mode="update",
        ),
        runner.start(
            excluded_df, excluded_table.add, f"{checkpoint_folder}/set_aside", interval
        ),
    )
    return alerts.read()


def watch_payments(
    feed: DataFrame, folder: str, checkpoint_folder: str, interval: str | None = None
) -> DataFrame:
    """Emit one alert for each delivery that reaches the country threshold of the batch velocity rule.

    A delivery is evaluated once no on-time message can precede it. Recent deliveries that are still needed
    are carried between micro-batches in a table rather than in per-user state, so a high-volume account
    isn't confined to one task. When the stream has caught up, the alerts for its last few minutes are
    published as `provisional` and returned with the finalized ones; a later run re-evaluates them.
    """
    schema = "delivery_id long, transaction_id long, user_id long, txn_ts timestamp_ntz, n_countries int"
    alerts = OnceTable(
        feed.sparkSession, f"{folder}/alerts", schema, "delivery_id", "txn_ts"
    )
    history = VersionedFolder(feed.sparkSession, f"{checkpoint_folder}/history")
    paid_at = epoch_micros("txn_ts")

    def compute_alerts(recent_df: DataFrame, start_micros: int) -> DataFrame:
        return with_country_count(recent_df).filter(
            (paid_at >= start_micros) & (F.col("n_countries") >= MIN_COUNTRIES)
        )

    def process_batch(batch_df: DataFrame) -> None:
        previous_version = history.latest()
        previous_watermark = (
            previous_version.facts["settled"] if previous_version else _MIN_TIMESTAMP
        )
        max_received_micros = batch_df.agg(F.max(epoch_micros("received_ts"))).first()[
            0
        ]
        watermark = max(
            previous_watermark, max_received_micros - MAX_DELAY_MINUTES * MINUTE_MICROS
        )
        recent_df = (
            batch_df.unionByName(previous_version.read("recent"))
            if previous_version
            else batch_df
        )
        alerts.add(
            compute_alerts(recent_df, previous_watermark).filter(paid_at < watermark)
        )
        version = history.draft()
        version.write(
            "recent",
            recent_df.filter(paid_at >= watermark - MINUTES * MINUTE_MICROS).distinct(),
        )
        history.prune(keep=[version.publish(settled=watermark).name])

    deliveries = _filter_eligible_deliveries(feed).select(
        "delivery_id", "received_ts", "transaction_id", "user_id", "txn_ts", "country"
    )
    runner.run(deliveries, process_batch, f"{checkpoint_folder}/feed", interval)
    latest_version = history.latest()
    if latest_version is None:
        return alerts.read()
    provisional = VersionedFolder(feed.sparkSession, f"{folder}/provisional").draft()
    provisional.write(
        "alerts",
        compute_alerts(
            latest_version.read("recent"), latest_version.facts["settled"]
        ).select(*alerts.schema.names),
    )
    return alerts.read().union(provisional.publish().read("alerts"))
