"""Queries that load, update and read the transaction table."""

from pyspark.sql import DataFrame, SparkSession

from casebook.functions.ids import RANGE_SIZE, in_id_range
from casebook.functions.text import FIVE_FIELDS
from casebook.jobs import transactions as jobs
from casebook.plans.inputs import payments_in_catalog, read_transactions
from casebook.schemas import TRANSACTIONS
from casebook.session import new_work_dir
from casebook.sources import catalog
from casebook.sources.tables import read_table, table_path


def generate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a table of seeded synthetic transactions with the same row count as the stored table."""
    n_rows = read_transactions(spark, data_dir).count()
    with catalog.passing_name(spark, "generated") as table_name:
        return jobs.generate(
            spark, table_name, new_work_dir(spark, "generated"), n_rows
        )


def load_transaction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transactions into a new table, quarantine rows with nulls, and return both sets of rows."""
    source_path = table_path(data_dir, "card_transactions")
    with catalog.passing_name(spark, "loaded") as table_name:
        return jobs.load(spark, source_path, table_name, new_work_dir(spark, "loaded"))


def explore_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts by category and by fraud flag for the 100 transactions with the lowest ids."""
    with payments_in_catalog(spark, data_dir) as table_name:
        return jobs.explore(spark, table_name)


def append_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append feed transactions with new ids to a copy of the table and return the appended rows."""
    table_dir = new_work_dir(spark, "appended")
    with catalog.passing_name(spark, "appended") as table_name:
        catalog.create_external_table(spark, table_name, TRANSACTIONS, table_dir)
        catalog.append(read_transactions(spark, data_dir), table_name)
        return jobs.append_new(
            read_table(spark, data_dir, "transaction_feed"),
            table_name,
            f"{table_dir}_quarantine",
        )


def upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and corrected transactions and return the merged table with each row's outcome."""
    feed = read_table(spark, data_dir, "transaction_feed")
    with payments_in_catalog(spark, data_dir) as table_name:
        return jobs.upsert(feed, table_name, new_work_dir(spark, "merged")).read(
            "transactions"
        )


def deduplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the table by id, reporting each id's original row count and number of distinct versions."""
    return jobs.deduplicate(
        read_transactions(spark, data_dir), new_work_dir(spark, "repaired")
    ).read("transactions")


def scan_id_range(
    spark: SparkSession,
    data_dir: str,
    start_id: int = RANGE_SIZE,
    end_id: int = 2 * RANGE_SIZE,
) -> DataFrame:
    """Read the columns needed to re-encode one batch, from `start_id` (inclusive) to `end_id` (exclusive)."""
    return (
        read_transactions(spark, data_dir)
        .filter(in_id_range(start_id, end_id))
        .select("transaction_id", *FIVE_FIELDS)
    )
