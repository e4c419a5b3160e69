"""CLI commands for streaming jobs. Each watches a folder of Parquet files and resumes from a checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from casebook import schemas
from casebook.cli.commands import resolve_table, build_justifier
from casebook.jobs.indexing import BASE_ENCODER
from casebook.models.encoders import open_encoder
from casebook.sources.tables import stream_parquet
from casebook.sources.vector_index import read_index
from casebook.streaming import feed, requests, vectors, velocity

FILES_PER_TRIGGER = 256


def _read_feed_stream(
    spark: SparkSession, source: str, files_per_increment: int
) -> DataFrame:
    return stream_parquet(spark, source, schemas.FEED, files_per_increment)


def stream_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    files_per_increment: int = FILES_PER_TRIGGER,
) -> None:
    """Ingest each feed message exactly once into the table or its quarantine."""
    feed.ingest(
        _read_feed_stream(spark, source, files_per_increment),
        output,
        checkpoint,
        interval,
    )


def stream_counts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    files_per_increment: int = FILES_PER_TRIGGER,
) -> None:
    """Maintain hourly counts of feed messages, fraud cases and late arrivals per category."""
    feed.count_by_category(
        _read_feed_stream(spark, source, files_per_increment),
        output,
        checkpoint,
        interval,
    )


def stream_scores(
    spark: SparkSession,
    source: str,
    table: str,
    output: str,
    checkpoint: str,
    location: str | None = None,
    interval: str | None = None,
    files_per_increment: int = FILES_PER_TRIGGER,
) -> None:
    """Score each feed message for fraud, using a model trained on the table during the first run."""
    transactions_df = spark.table(resolve_table(spark, table, location))
    feed.score(
        _read_feed_stream(spark, source, files_per_increment),
        transactions_df,
        output,
        checkpoint,
        interval,
    )


def stream_embed(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    encoder: str = "hashed",
    interval: str | None = None,
    files_per_increment: int = FILES_PER_TRIGGER,
) -> None:
    """Maintain the latest embedding for each payment in the feed."""
    feed_df = _read_feed_stream(spark, source, files_per_increment)
    vectors.embed_deliveries(
        feed_df, output, checkpoint, open_encoder(spark, encoder), interval
    )


def stream_index(
    spark: SparkSession,
    source: str,
    index: str,
    output: str,
    checkpoint: str,
    encoder_name: str = BASE_ENCODER,
    interval: str | None = None,
    files_per_increment: int = FILES_PER_TRIGGER,
) -> None:
    """Upsert staged rows into a copy of an index as they arrive."""
    staged_df = stream_parquet(
        spark, source, schemas.STAGED_VECTORS, files_per_increment
    )
    vectors.update_index(
        staged_df,
        read_index(spark, index, encoder_name),
        output,
        checkpoint,
        encoder_name,
        interval,
    )


def stream_justify(
    spark: SparkSession,
    source: str,
    index: str,
    output: str,
    checkpoint: str,
    encoder: str = "hashed",
    writer: str = "evidence",
    template: str = "short",
    interval: str | None = None,
    files_per_increment: int = FILES_PER_TRIGGER,
) -> None:
    """Generate one justification per incoming request."""
    requests_df = stream_parquet(spark, source, schemas.REQUESTS, files_per_increment)
    justifier = build_justifier(spark, encoder, writer, template)
    requests.answer_requests(
        requests_df, index, output, checkpoint, justifier, interval
    )


def stream_velocity(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    windows: bool = False,
    interval: str | None = None,
    files_per_increment: int = FILES_PER_TRIGGER,
) -> None:
    """Alert on activity in three countries within five minutes, per payment or, with --windows, per sliding window."""
    job = velocity.watch_windows if windows else velocity.watch_payments
    job(
        _read_feed_stream(spark, source, files_per_increment),
        output,
        checkpoint,
        interval,
    )


COMMANDS = (
    stream_ingest,
    stream_counts,
    stream_scores,
    stream_embed,
    stream_index,
    stream_justify,
    stream_velocity,
)
