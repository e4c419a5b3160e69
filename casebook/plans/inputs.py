"""Input readers shared by multiple queries."""

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from casebook.functions.vectors import is_searchable
from casebook.schemas import TRANSACTIONS
from casebook.sources import catalog
from casebook.sources.tables import read_table, table_path
from casebook.sources.vector_index import get_searchable_rows


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction table."""
    return read_table(spark, data_dir, "card_transactions")


@contextlib.contextmanager
def payments_in_catalog(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Temporarily register the transactions as an external table in the catalog and yield its name."""
    with catalog.passing_name(spark, "card_transactions") as table_name:
        catalog.create_external_table(
            spark, table_name, TRANSACTIONS, table_path(data_dir, "card_transactions")
        )
        yield table_name


def read_searchable_vectors(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Read the active index's searchable entries as a search corpus, including `extra_cols`."""
    return get_searchable_rows(read_table(spark, data_dir, "vector_index"), *extra_cols)


def read_query_vectors(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Read the searchable query vectors, including `extra_cols`."""
    return (
        read_table(spark, data_dir, "query_vectors")
        .filter(is_searchable())
        .select("query_id", *extra_cols, "embedding")
    )
