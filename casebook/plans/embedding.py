"""Queries that convert payments to text and embeddings, and that plan and audit embedding runs."""

from pyspark.sql import DataFrame, SparkSession

from casebook.functions.text import FIVE_FIELDS, FOUR_FIELDS, payment_text
from casebook.jobs import embedding as jobs
from casebook.models.encoders import HashedEncoder, embedding
from casebook.operators import coverage
from casebook.operators.sizing import spread
from casebook.plans.inputs import payments_in_catalog, read_transactions
from casebook.session import new_work_dir
from casebook.sources.tables import read_table
from casebook.sources.vector_index import INDEX


def transaction_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each payment as encoder input text, both without and with the device field."""
    text_cols = payment_text(FOUR_FIELDS).alias("text4"), payment_text(
        FIVE_FIELDS
    ).alias("text5")
    return read_transactions(spark, data_dir).select("transaction_id", *text_cols)


def hashed_text_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's text and its signed feature-hashing vector, which is reproducible without a model."""
    texts = spread(read_transactions(spark, data_dir)).select(
        "transaction_id", payment_text().alias("text")
    )
    return texts.withColumn("embedding", embedding(HashedEncoder()))


def embed_all_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the four-field text of every payment in a single run and return the written vector table."""
    with payments_in_catalog(spark, data_dir) as table:
        return jobs.embed_table(
            spark, table, new_work_dir(spark, "vectors"), HashedEncoder()
        ).read(INDEX)


def embed_wide_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write payment embeddings in wide format (384 columns) to ten buckets by id and return them."""
    with payments_in_catalog(spark, data_dir) as table:
        return jobs.embed_wide(
            spark, table, new_work_dir(spark, "wide"), HashedEncoder()
        ).read("vectors")


def embed_range_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed five-field texts by id range in a restartable run and return the staged batches."""
    with payments_in_catalog(spark, data_dir) as table:
        staged = jobs.embed_ranges(
            spark, table, new_work_dir(spark, "staged"), HashedEncoder()
        )
    return staged.select("batch_id", "transaction_id", "text", "embedding")


def plan_id_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each id range and whether it is before the first gap and below the id limit."""
    return coverage.plan_batches(read_transactions(spark, data_dir))


def embedding_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments with no valid vector in either the index or the staged rows."""
    vector_tables = [
        read_table(spark, data_dir, name)
        for name in ("vector_index", "embedding_batches")
    ]
    version = jobs.write_backlog(
        read_transactions(spark, data_dir),
        vector_tables,
        new_work_dir(spark, "backlog"),
    )
    return version.read("backlog")


def audit_embedding_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and duplicate rows for each bucket of the wide embeddings table."""
    return coverage.audit_buckets(
        read_transactions(spark, data_dir),
        read_table(spark, data_dir, "wide_embeddings"),
    )


def index_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the index's coverage of payments and known fraud for each id range."""
    return coverage.coverage_by_range(
        read_transactions(spark, data_dir), read_table(spark, data_dir, "vector_index")
    )


def wide_to_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid 384-column rows to arrays and deduplicate them."""
    wide_embeddings = read_table(spark, data_dir, "wide_embeddings")
    return jobs.convert_wide(wide_embeddings, new_work_dir(spark, "converted")).read(
        "vectors"
    )
