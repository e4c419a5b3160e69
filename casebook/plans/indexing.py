"""Queries that build the vector index, its id-to-text map and its compressed layouts from staged vectors."""

from pyspark.sql import DataFrame, SparkSession

from casebook.jobs import indexing as jobs
from casebook.jobs import layouts
from casebook.models.codecs import unpacked
from casebook.operators import staging
from casebook.session import new_work_dir
from casebook.sources.tables import read_table
from casebook.sources.vector_index import INDEX


def audit_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each staged file can be loaded for a merge and how many valid rows it contains."""
    return jobs.audit_files(read_table(spark, data_dir, "batch_files"))


def merge_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the valid staged files into an index, recording each entry's source file."""
    version = jobs.merge_files(
        read_table(spark, data_dir, "batch_files"), new_work_dir(spark, "index")
    )
    return version.read(INDEX).drop("encoder")


def validate_staged_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged row for indexing and return its status: `ok` or the rejection reason."""
    version = jobs.validate_staged(
        read_table(spark, data_dir, "embedding_batches"),
        new_work_dir(spark, "validated"),
    )
    validated = version.read("accepted").union(version.read("quarantine"))
    return validated.select(
        "batch_id", "row_no", "transaction_id", "dimension", "status"
    )


def build_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new index from the latest valid staged row for each transaction."""
    version = jobs.build_index(
        read_table(spark, data_dir, "embedding_batches"), new_work_dir(spark, "index")
    )
    return version.read(INDEX).drop("encoder")


def upsert_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged vectors into the index and return every entry with its outcome."""
    index, staged = (
        read_table(spark, data_dir, name)
        for name in ("vector_index", "embedding_batches")
    )
    return jobs.upsert_index(index, staged, new_work_dir(spark, "index")).read(INDEX)


def staged_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction ids in staging and flag those with conflicting texts or vectors."""
    return staging.find_id_conflicts(read_table(spark, data_dir, "embedding_batches"))


def export_id_text_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a JSON map from each id to its latest staged text and return the written entries."""
    return jobs.export_text_map(
        read_table(spark, data_dir, "embedding_batches"),
        new_work_dir(spark, "text_map"),
    )


def import_id_text_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all valid JSON maps into one lookup table, keeping the latest entry for each key."""
    documents = read_table(spark, data_dir, "text_map_files")
    return jobs.import_text_maps(documents, new_work_dir(spark, "lookup")).read(
        "lookup"
    )


def index_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the index by encoder and dimension to detect inconsistent, invalid or unnormalised vectors."""
    return staging.summarise_index(read_table(spark, data_dir, "vector_index"))


def cluster_index_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each indexed transaction to one of at most 64 k-means cells, with its distance to the centroid."""
    version = layouts.cluster_index(
        read_table(spark, data_dir, "vector_index"), new_work_dir(spark, "cells")
    )
    return version.read(INDEX).select("transaction_id", "cell", "cell_size", "distance")


def compress_index_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each vector to 392 bytes and return both the packed and decoded values."""
    version = layouts.compress_index(
        read_table(spark, data_dir, "vector_index"), new_work_dir(spark, "packed")
    )
    return version.read(INDEX).select(
        "transaction_id", "packed", unpacked().alias("restored")
    )


def reduce_vector_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each vector onto 32 principal components and report the squared reconstruction error."""
    version = layouts.reduce_index(
        read_table(spark, data_dir, "vector_index"), new_work_dir(spark, "reduced")
    )
    return version.read(INDEX).select("transaction_id", "reduced", "residual")
