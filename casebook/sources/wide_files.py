"""Wide Parquet tables with one column per vector dimension.

Spark's writer is row-based, and with hundreds of columns writing costs more than encoding the texts.
Tasks therefore write columnar batches with Arrow when the directory is accessible without the Hadoop configuration.
"""

import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.arrow import to_matrix
from casebook.functions.vectors import vector_to_columns
from casebook.session import unique_name
from casebook.sources import files
from casebook.sources.versions import Version

_MOUNTED = "file:"
_NULL_BUCKET = "__HIVE_DEFAULT_PARTITION__"
_BATCHES_PER_ROW_GROUP = 4
# Number of vectors transposed per block, small enough to fit in the CPU cache.
_TURNED_AT_ONCE = 128
# A small dictionary page limit makes high-cardinality columns fall back to plain encoding early.
_DICTIONARY_BYTES = 4096


def _to_wide_batch(rows: pa.RecordBatch, names: list[str]) -> pa.RecordBatch:
    matrix = to_matrix(rows["embedding"])
    columns = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), _TURNED_AT_ONCE):
        columns[:, start : start + _TURNED_AT_ONCE] = matrix[
            start : start + _TURNED_AT_ONCE
        ].T
    return pa.record_batch([rows["transaction_id"], *map(pa.array, columns)], names)


def _split_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split `batches` at bucket boundaries."""
    for batch in batches:
        bucket_codes = batch["bucket"].dictionary_encode().indices.to_numpy()
        for start, end in itertools.pairwise(
            np.flatnonzero(np.diff(bucket_codes, prepend=-1, append=-1))
        ):
            yield batch[start:end]


def _write_temp_files(
    batches: Iterator[pa.RecordBatch], root: str, names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Write each group of consecutive same-bucket rows to a hidden temp file; yield its `folder` and final `name`."""
    options = {
        "write_statistics": names[:1],
        "dictionary_pagesize_limit": _DICTIONARY_BYTES,
        "store_schema": False,
    }
    for bucket, bucket_batches in itertools.groupby(
        _split_by_bucket(batches), lambda batch: batch["bucket"][0].as_py()
    ):
        partition_dir = f"bucket={bucket}"
        name = f"{unique_name('part')}.parquet"
        os.makedirs(f"{root}/{partition_dir}", exist_ok=True)
        wide_batches = (_to_wide_batch(batch, names) for batch in bucket_batches)
        first_batch = next(wide_batches)
        with pq.ParquetWriter(
            f"{root}/{partition_dir}/_{name}", first_batch.schema, **options
        ) as writer:
            for row_group in itertools.batched(
                itertools.chain([first_batch], wide_batches), _BATCHES_PER_ROW_GROUP
            ):
                writer.write_table(pa.Table.from_batches(row_group))
        yield pa.record_batch({"folder": [partition_dir], "name": [name]})


def write_wide_table(
    version: Version, table: str, vectors: DataFrame, dimension: int
) -> None:
    """Write (`transaction_id`, `embedding`, `bucket`) rows as `table` in a draft version, partitioned by bucket.

    Sort each input partition by bucket first to avoid many small files. Only files from task attempts that
    Spark accepts are renamed to their final names, so failed or duplicate attempts add no rows.
    """
    spark = version.spark
    table_dir = files.qualify_path(version.spark, version.path_of(table))
    wide_df = vectors.selectExpr(
        "transaction_id", *vector_to_columns(dimension=dimension), "bucket"
    )
    if not table_dir.startswith(_MOUNTED):
        version.write(table, wide_df, partition_by="bucket")
        return
    root = table_dir.removeprefix(_MOUNTED)
    os.makedirs(root)
    bucket = F.coalesce(F.col("bucket").cast("string"), F.lit(_NULL_BUCKET)).alias(
        "bucket"
    )
    write_files = functools.partial(
        _write_temp_files, root=root, names=wide_df.columns[:-1]
    )
    temp_files = vectors.select("transaction_id", "embedding", bucket).mapInArrow(
        write_files, "folder string, name string"
    )
    for partition_dir, name in temp_files.collect():
        os.rename(f"{root}/{partition_dir}/_{name}", f"{root}/{partition_dir}/{name}")
    version.schemas[table] = wide_df.schema.jsonValue()
    files.write_text(spark, f"{table_dir}/_SUCCESS", "")
