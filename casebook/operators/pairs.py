"""Validation, loss metrics and per-epoch shuffling for labelled description pairs."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.draws import uniform
from casebook.functions.ids import floor_div

_ROWS_PER_SECTION = 1_000_000
_MAX_SECTIONS = 65_536
# Squared errors below this are rounding noise.
_EPSILON = 1e-12


def with_derived_ids(pairs: DataFrame) -> DataFrame:
    """Add a content hash as `pair_id`, so that every run holds out the same pairs."""
    return pairs.withColumn("pair_id", F.xxhash64("text1", "text2", "label"))


def with_status(pairs: DataFrame) -> DataFrame:
    """Cast `label` to a 32-bit float and add `status`: `ok`, or the reason the pair is invalid for training."""
    label = F.col("label")
    status = (
        F.when(F.col("text1").isNull() | F.col("text2").isNull(), "null_text")
        .when(label.isNull() | F.isnan(label), "no_label")
        .when(~label.between(-1, 1), "out_of_range")
        .otherwise("ok")
    )
    return pairs.withColumns({"label": label.cast("float"), "status": status})


def filter_valid_pairs(pairs: DataFrame) -> DataFrame:
    """Return the pairs with two non-null texts and a label in the cosine range [-1, 1]."""
    return with_status(pairs).filter(F.col("status") == "ok").drop("status")


def squared_error(cosine_col: str = "cosine") -> Column:
    """Return the squared difference between `cosine_col` and `label`. Its mean is the training loss."""
    squared_diff = F.pow(F.col(cosine_col) - F.col("label"), 2)
    return F.when(squared_diff < _EPSILON, 0.0).otherwise(squared_diff)


def loss_summary(scored_pairs: DataFrame) -> DataFrame:
    """Aggregate pairs with `status` and `cosine` columns into one row of counts, means and `loss`."""
    is_valid = F.col("status") == "ok"
    return scored_pairs.agg(
        F.count_if(is_valid).alias("training_samples"),
        F.count_if(~is_valid).alias("n_rejected"),
        F.avg(F.when(is_valid, F.col("label"))).alias("mean_label"),
        F.avg(F.when(is_valid, F.col("cosine"))).alias("mean_cosine"),
        F.avg(F.when(is_valid, F.pow(F.col("cosine") - F.col("label"), 2))).alias(
            "loss"
        ),
    )


def shuffle_key(seed: int) -> Column:
    """Return a sort key that puts pairs in a pseudo-random order determined by `seed`."""
    return uniform(seed, "shuffle", "pair_id")


def minibatches(pairs: DataFrame, seed: int = 42, batch_size: int = 32) -> DataFrame:
    """Add each pair's zero-based `shuffle_position`, its `batch_no` and that batch's actual `batch_size`.

    Shuffle keys are uniform, so equal-width key ranges (sections) are balanced. Each is numbered by one
    task and offset by the row count of the preceding sections, which avoids a single-partition sort.
    """
    spark = pairs.sparkSession
    target_sections = max(
        4 * spark.sparkContext.defaultParallelism,
        math.ceil(pairs.count() / _ROWS_PER_SECTION),
    )
    keyed_pairs = pairs.withColumn("draw", shuffle_key(seed))
    keyed_pairs = keyed_pairs.withColumn(
        "section", F.floor(F.col("draw") * min(target_sections, _MAX_SECTIONS))
    )
    # One row per section keeps both the unpartitioned windows and the broadcast small.
    cumulative_window = Window.orderBy("section")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    section_counts = keyed_pairs.groupBy("section").count()
    offsets = section_counts.select(
        "section",
        (F.sum("count").over(cumulative_window) - F.col("count")).alias("offset"),
        F.sum("count").over(total_window).alias("total"),
    )
    position = (
        F.col("offset")
        + F.row_number().over(Window.partitionBy("section").orderBy("draw", "pair_id"))
        - 1
    )
    return (
        keyed_pairs.join(F.broadcast(offsets), "section")
        .withColumn("shuffle_position", position)
        .withColumn("batch_no", floor_div(F.col("shuffle_position"), batch_size))
        .withColumn(
            "batch_size",
            F.least(
                F.lit(batch_size), F.col("total") - F.col("batch_no") * batch_size
            ).cast("int"),
        )
        .select(*pairs.columns, "shuffle_position", "batch_no", "batch_size")
    )
