"""Tests for writing vectors in wide format, with one column per dimension. All vectors are synthetic."""

import shutil

import pyarrow.parquet as pq
import pytest

from casebook.functions.ids import id_bucket
from casebook.functions.vectors import vector_to_columns
from casebook.sources import wide_files
from casebook.sources.versions import VersionedFolder


@pytest.mark.parametrize(
    ("n_rows", "mounted"), [(0, "file:"), (60_000, "file:"), (50, "other:")]
)
def test_write_wide_table_matches_spark_writer_output(
    spark, folder, monkeypatch, n_rows, mounted
):
    monkeypatch.setattr(wide_files, "_MOUNTED", mounted)
    id_expr = "CASE WHEN id < 30 THEN id div 2 - 5 WHEN id > 32 THEN id * 10 END AS transaction_id"
    source_df = spark.range(0, n_rows, 1, 1).selectExpr(
        id_expr, "CAST(array(id / 7, 0, id % 3) AS array<float>) AS embedding"
    )
    vectors_df = source_df.withColumn("bucket", id_bucket()).sortWithinPartitions(
        "bucket"
    )
    version = VersionedFolder(spark, f"{folder}/wide vectors").draft()
    wide_files.write_wide_table(version, "by_column", vectors_df, 3)
    wide_df = vectors_df.selectExpr(
        "transaction_id", *vector_to_columns(dimension=3), "bucket"
    )
    expected_df = version.write("by_row", wide_df, partition_by="bucket")
    actual_df = version.read("by_column")
    assert actual_df.schema == expected_df.schema
    assert actual_df.count() == n_rows
    assert actual_df.exceptAll(expected_df).isEmpty()
