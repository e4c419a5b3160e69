"""Batch and streaming readers for Parquet inputs with declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casebook import schemas
from casebook.sources import files

# Tables in a data directory. Each is stored at `<name>.parquet`, as a single file or a directory of files.
TABLES = {
    "card_transactions": schemas.TRANSACTIONS,
    "transaction_feed": schemas.FEED,
    "vector_index": schemas.VECTOR_INDEX,
    "embedding_batches": schemas.STAGED_VECTORS,
    "batch_files": schemas.BATCH_FILES,
    "wide_embeddings": schemas.WIDE_VECTORS,
    "text_map_files": schemas.TEXT_MAPS,
    "review_requests": schemas.REQUESTS,
    "query_vectors": schemas.QUERY_VECTORS,
    "model_answers": schemas.ANSWERS,
    "labeled_pairs": schemas.PAIRS,
}


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet data at `path` and conform it to `schema`. Raises `SchemaError` if it is incompatible."""
    return schemas.conform_to_schema(spark.read.parquet(path), schema)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving at `path` with the given `schema`, oldest first."""
    if files.is_file(spark, path):
        # The streaming file source requires a directory or glob, so express a single file as a glob.
        parent_dir, name = files.qualify_path(spark, path).rsplit("/", 1)
        path = f"{parent_dir}/{{{name}}}"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir`."""
    return read_parquet(spark, table_path(data_dir, name), TABLES[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir` as a stream."""
    return stream_parquet(spark, table_path(data_dir, name), TABLES[name])
