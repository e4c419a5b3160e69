"""Read and validate a staging directory of possibly corrupt `batch_*.parquet` files.

Spark's Parquet reader requires one schema for all files, and `ignoreCorruptFiles` silently drops valid
files whose types differ from it. Files are therefore passed to tasks as bytes and validated individually.
"""

import fnmatch
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from casebook.sources.files import read_whole_files
from casebook.sources.versions import VersionedFolder

NAME_PATTERN = "batch_*.parquet"
LOADED = "loaded"
IGNORED = "ignored"
UNREADABLE = "unreadable"
BAD_SCHEMA = "bad_schema"

_ROWS_PER_BATCH = 10_000
_CONTENT_SCHEMA = pa.schema(
    [
        ("transaction_id", pa.int64()),
        ("text", pa.string()),
        ("embedding", pa.list_(pa.float32())),
    ]
)
_OUTPUT_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("status", pa.string()),
        ("n_bytes", pa.int64()),
        ("n_rows", pa.int64()),
        ("row_no", pa.int64()),
        *_CONTENT_SCHEMA,
    ]
)


def read_staging_folder(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Read (`file_name`, `file_bytes`) rows from published batches, falling back to the files in `staging_dir`."""
    batch_globs = [
        f"{version.path_of('batches')}/batch_*"
        for version in VersionedFolder(spark, staging_dir).published()
    ]
    return read_whole_files(
        spark, batch_globs or [staging_dir], name_parts=2 if batch_globs else 1
    ).drop("modified")


def _is_string_type(kind: pa.DataType) -> bool:
    if pa.types.is_dictionary(kind):
        return _is_string_type(kind.value_type)
    return kind in (pa.string(), pa.large_string(), pa.string_view())


def _is_vector_type(kind: pa.DataType) -> bool:
    is_list = (
        pa.types.is_list(kind)
        or pa.types.is_large_list(kind)
        or pa.types.is_fixed_size_list(kind)
    )
    return is_list and kind.value_type in (pa.float32(), pa.float64())


def _has_content_columns(schema: pa.Schema) -> bool:
    type_checks = {
        "transaction_id": pa.types.is_integer,
        "text": _is_string_type,
        "embedding": _is_vector_type,
    }
    return all(
        schema.names.count(name) == 1 and check(schema.field(name).type)
        for name, check in type_checks.items()
    )


def _parts(content: pa.Buffer) -> Iterator[pa.RecordBatch]:
    return pq.ParquetFile(pa.BufferReader(content)).iter_batches(
        _ROWS_PER_BATCH, use_threads=False
    )


def _is_valid_batch(batch: pa.RecordBatch) -> bool:
    try:
        batch.select(_CONTENT_SCHEMA.names).cast(_CONTENT_SCHEMA)
    except pa.ArrowInvalid:
        return False
    return True


def _validate_file(name: str, content: pa.Buffer) -> tuple[str, int | None]:
    """Return the file's status and, if readable, its row count. Decodes the whole file, one batch at a time."""
    if not fnmatch.fnmatchcase(name, NAME_PATTERN):
        return IGNORED, None
    try:
        matches_schema, n_rows = (
            _has_content_columns(pq.read_schema(pa.BufferReader(content))),
            0,
        )
        for batch in _parts(content):
            batch.validate(full=True)
            matches_schema, n_rows = matches_schema and _is_valid_batch(
                batch
            ), n_rows + len(batch)
    except MemoryError:
        # Running out of memory doesn't mean the file is corrupt; let Spark retry the task.
        raise
    except (pa.ArrowException, OSError, ValueError):
        return UNREADABLE, None
    return LOADED if matches_schema else BAD_SCHEMA, n_rows


def _build_output_batch(count: int, **columns) -> pa.RecordBatch:
    output_columns = {
        field.name: columns.get(field.name, pa.nulls(count, field.type))
        for field in _OUTPUT_SCHEMA
    }
    return pa.RecordBatch.from_pydict(output_columns, schema=_OUTPUT_SCHEMA)


def _open_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for name, content in zip(
            input_batch["file_name"].to_pylist(), input_batch["file_bytes"]
        ):
            content = content.as_buffer()
            (status, n_rows), offset = _validate_file(name, content), 0
            yield _build_output_batch(
                1,
                file_name=[name],
                status=[status],
                n_bytes=[content.size],
                n_rows=[n_rows],
            )
            for batch in _parts(content) if status == LOADED else ():
                columns = dict(
                    zip(
                        _CONTENT_SCHEMA.names,
                        batch.select(_CONTENT_SCHEMA.names)
                        .cast(_CONTENT_SCHEMA)
                        .columns,
                    )
                )
                row_no = offset + np.arange(len(batch))
                offset = offset + len(batch)
                yield _build_output_batch(
                    len(batch),
                    file_name=pa.repeat(name, len(batch)),
                    row_no=row_no,
                    **columns,
                )


def open_batch_files(staged_files: DataFrame) -> DataFrame:
    """Validate and decode each (`file_name`, `file_bytes`) row on the executors.

    Emits one header row per file with `status`, `n_bytes` and `n_rows`. Loaded files also emit their
    data rows, with a null status, `row_no`, `transaction_id`, `text` and a float32 `embedding`.
    """
    return staged_files.select("file_name", "file_bytes").mapInArrow(
        _open_files, from_arrow_schema(_OUTPUT_SCHEMA)
    )
