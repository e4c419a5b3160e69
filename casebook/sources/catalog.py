"""External Parquet tables in the session's catalog."""

import contextlib
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casebook.schemas import conform_to_schema
from casebook.session import unique_name
from casebook.sources import files


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_external_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    location: str,
    required: bool = False,
) -> None:
    """Create the external table `table` at `location`, and its database, if they don't exist.

    `required` declares every column NOT NULL. Parquet tables don't enforce the constraint, so writers must.
    """
    location = files.qualify_path(spark, location)
    database = table.rpartition(".")[0]
    if database:
        parent_dir = location.rsplit("/", 1)[0]
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(parent_dir)}"
        )
    constraint = " NOT NULL" if required else ""
    columns = ", ".join(
        f"{_quote_identifier(field.name)} {field.dataType.simpleString()}{constraint}"
        for field in schema
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_identifier(table)} ({columns}) USING parquet LOCATION {_quote_literal(location)}"
    )
    spark.catalog.refreshTable(table)


def append(df: DataFrame, table: str) -> None:
    """Append `df` to `table`. `insertInto` resolves columns by position, so they are first aligned by name."""
    conform_to_schema(df, df.sparkSession.table(table).schema).write.insertInto(table)


def list_table_files(spark: SparkSession, table: str) -> list[str]:
    """Refresh `table` and return the sorted paths of its data files."""
    spark.catalog.refreshTable(table)
    return sorted(spark.table(table).inputFiles())


def read_appended_rows(
    spark: SparkSession, table: str, earlier_files: Iterable[str]
) -> DataFrame:
    """Return the rows appended to `table` since the `earlier_files` snapshot, reading only new files."""
    new_files = set(list_table_files(spark, table)).difference(earlier_files)
    df = spark.table(table)
    return df.filter(
        df.metadataColumn("_metadata").file_name.isin(
            [path.rsplit("/", 1)[1] for path in new_files]
        )
    )


def get_table_location(spark: SparkSession, table: str) -> str:
    """Return the storage location of `table`."""
    return (
        spark.sql(f"DESCRIBE TABLE EXTENDED {_quote_identifier(table)}")
        .filter("col_name = 'Location'")
        .first()
        .data_type
    )


@contextlib.contextmanager
def passing_name(spark: SparkSession, stem: str) -> Iterator[str]:
    """Yield a unique temporary table name. On exit, drop external tables with that prefix, keeping their files."""
    name = unique_name(stem)
    try:
        yield name
    finally:
        for table in spark.catalog.listTables(pattern=f"{name}*"):
            if table.tableType == "EXTERNAL":
                spark.sql(f"DROP TABLE {_quote_identifier(table.name)}")


def set_table_location(spark: SparkSession, table: str, location: str) -> None:
    """Point `table` at `location`, atomically swapping its data with a single catalog update."""
    spark.sql(
        f"ALTER TABLE {_quote_identifier(table)} SET LOCATION {_quote_literal(files.qualify_path(spark, location))}"
    )
    spark.catalog.refreshTable(table)
