"""Streaming jobs that upsert into vector tables. Their output can be searched like any other index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook import schemas
from casebook.functions.payments import DELIVERY_ORDER
from casebook.functions.text import payment_text
from casebook.jobs.indexing import BASE_ENCODER
from casebook.models.encoders import Encoder, embedding
from casebook.operators import staging
from casebook.sources.incremental import KeyedTable
from casebook.sources.vector_index import (
    resolve_encoder_name,
    open_live_vector_table,
    require_encoder,
)
from casebook.streaming import runner

_VECTOR_ENTRY_SCHEMA = "text string, embedding array<float>, encoder string"


def get_payment_vectors_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the vector table that `embed_deliveries` maintains in `output_dir`."""
    schema = f"transaction_id long, delivery_id long, received_ts timestamp_ntz, {_VECTOR_ENTRY_SCHEMA}"
    return open_live_vector_table(spark, output_dir, schema, DELIVERY_ORDER)


def embed_deliveries(
    feed: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    encoder: Encoder,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the embedding of each payment's latest delivery, even if deliveries arrive out of order.

    Raises `EncoderMismatchError` if the table was initialized with a different encoder.
    """
    table = get_payment_vectors_table(feed.sparkSession, output_dir)
    if table.facts():
        require_encoder(table.facts(), encoder.name, output_dir)

    def upsert_batch(batch_df: DataFrame) -> None:
        vectors = table.fold(batch_df).withColumns(
            {"embedding": embedding(encoder), "encoder": F.lit(encoder.name)}
        )
        table.apply(vectors, encoder=encoder.name, dimension=encoder.dimension)

    valid_df = feed.filter(F.col("transaction_id").isNotNull())
    texts = valid_df.select(
        "transaction_id", *DELIVERY_ORDER, payment_text().alias("text")
    )
    runner.run(texts, upsert_batch, checkpoint_dir, interval)
    return table.read()


def get_live_index_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the index that `update_index` maintains in `output_dir`. Each row records its source batch."""
    schema = f"transaction_id long, {_VECTOR_ENTRY_SCHEMA}, batch_id long, row_no long"
    return open_live_vector_table(spark, output_dir, schema, staging.STAGING_ORDER)


def update_index(
    staged_df: DataFrame,
    initial_df: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    encoder_name: str = BASE_ENCODER,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the `staged_df` stream into an index initialized from `initial_df`.

    The highest (`batch_id`, `row_no`) wins, so a late-arriving older batch never overwrites a newer one.
    Invalid rows are written to `quarantine` under `output_dir`.
    """
    index = get_live_index_table(staged_df.sparkSession, output_dir)
    stored_metadata = index.facts()
    metadata = {
        "encoder": stored_metadata.get("encoder")
        or resolve_encoder_name(initial_df, encoder_name),
        "dimension": schemas.DIMENSION,
    }
    if not stored_metadata:
        null_order_columns = dict.fromkeys(
            staging.STAGING_ORDER, F.lit(None).cast("long")
        )
        index.apply(initial_df.withColumns(null_order_columns), **metadata)

    def upsert_batch(batch_df: DataFrame) -> None:
        index.apply(
            index.fold(batch_df).withColumn("encoder", F.lit(encoder_name)), **metadata
        )

    invalid_df = staging.get_invalid_rows(staged_df)
    runner.finish(
        runner.start(
            staging.get_valid_rows(staged_df),
            upsert_batch,
            f"{checkpoint_dir}/index",
            interval,
        ),
        runner.start_copy(
            invalid_df,
            f"{output_dir}/quarantine",
            f"{checkpoint_dir}/quarantine",
            interval,
        ),
    )
    return index.read()
