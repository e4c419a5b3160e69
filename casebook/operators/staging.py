"""Data quality checks for staged vectors before they are loaded into the search index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.vectors import all_finite, as_floats, l2_norm, is_searchable
from casebook.operators.keyed import last_per_key, with_group_size
from casebook.schemas import DIMENSION

STAGING_ORDER = ("batch_id", "row_no")


def row_status(dimension: int = DIMENSION) -> Column:
    """Return a status column: `ok` for a valid staged row, otherwise its first validation error."""
    return (
        F.when(F.col("transaction_id").isNull(), "null_id")
        .when(F.col("text").isNull(), "null_text")
        .when(F.col("embedding").isNull(), "null_vector")
        .when(F.array_size("embedding") != dimension, "wrong_dimension")
        .when(~all_finite(as_floats()), "bad_value")
        .otherwise("ok")
    )


def get_valid_rows(staged: DataFrame) -> DataFrame:
    """Return the staged rows that pass validation, with vectors cast to 32-bit floats."""
    return staged.filter(row_status() == "ok").withColumn("embedding", as_floats())


def get_invalid_rows(staged: DataFrame) -> DataFrame:
    """Return the staged rows that fail validation, unchanged except for an added `status`."""
    return staged.withColumn("status", row_status()).filter(F.col("status") != "ok")


def get_latest_vectors(staged: DataFrame) -> DataFrame:
    """Return the latest valid row per id, with `n_staged`. A later invalid row never replaces a valid one."""
    return last_per_key(
        get_valid_rows(staged),
        ["transaction_id"],
        STAGING_ORDER,
        F.count("*").alias("n_staged"),
    )


def get_latest_texts(staged: DataFrame) -> DataFrame:
    """Return the latest non-null `text` per id, whether or not its vector is valid."""
    texts = staged.select("transaction_id", "text", *STAGING_ORDER).dropna(
        subset=["transaction_id", "text"]
    )
    return last_per_key(texts, ["transaction_id"], STAGING_ORDER).select(
        "transaction_id", "text"
    )


def find_id_conflicts(staged: DataFrame) -> DataFrame:
    """Find duplicate staged ids and flag those whose texts or valid vectors conflict."""
    valid_vector = F.when(is_searchable(), F.col("embedding"))
    id_stats = (
        staged.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
            F.count_distinct("text").alias("n_texts"),
            F.count_distinct(valid_vector).alias("n_vectors"),
        )
    )
    return id_stats.filter(F.col("n_rows") > 1).withColumn(
        "conflicting", F.greatest("n_texts", "n_vectors") > 1
    )


def build_file_report(file_rows: DataFrame) -> DataFrame:
    """Report each batch file's `status`, size, row count and, if it loaded, valid row count."""
    valid_count = F.count_if(row_status() == "ok")
    return file_rows.groupBy("file_name").agg(
        *(F.max(name).alias(name) for name in ("status", "n_bytes", "n_rows")),
        F.when(F.max("status") == "loaded", valid_count).alias("n_usable"),
    )


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate on (`transaction_id`, `embedding`), adding `n_copies` per pair and `n_versions` per id."""
    deduplicated = vectors.groupBy("transaction_id", "embedding").agg(
        F.count("*").alias("n_copies")
    )
    return with_group_size(deduplicated, "transaction_id", "embedding", "n_versions")


def summarise_index(index: DataFrame) -> DataFrame:
    """Report entry counts (total, missing text, invalid, zero) and L2 norm statistics per encoder and dimension."""
    vector_stats = index.select(
        "encoder",
        F.array_size("embedding").alias("dimension"),
        F.col("text").isNull().alias("without_text"),
        F.when(all_finite(), l2_norm()).alias("length"),
    )
    return vector_stats.groupBy("encoder", "dimension").agg(
        F.count("*").alias("n_vectors"),
        F.count_if("without_text").alias("n_without_text"),
        F.count_if(F.col("length").isNull()).alias("n_broken"),
        F.count_if(F.col("length") == 0).alias("n_zero"),
        F.min("length").alias("min_length"),
        F.avg("length").alias("mean_length"),
        F.max("length").alias("max_length"),
    )
