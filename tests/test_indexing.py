"""Tests for building the index from staged rows and files. The corrupt files and maps are synthetic."""

import json
import os
from pathlib import Path

import pyarrow as pa
import pytest

from casebook.jobs import indexing
from casebook.plans.indexing import audit_batch_files, merge_batch_files
from casebook.schemas import BATCH_FILES, STAGED_VECTORS
from casebook.sources.batch_files import read_staging_folder
from casebook.sources.tables import read_table
from casebook.sources.text_maps import read_map_documents
from casebook.sources.vector_index import INDEX, MIXED_ENCODERS, read_index
from casebook.sources.versions import Version, VersionedFolder
from tests.helpers import (
    INF,
    NAN,
    assert_same_rows,
    make_dataframe,
    to_parquet_bytes,
    to_sorted_rows,
    stopping,
    vector,
    write_parquet_rows,
)

SPECIAL_CHARS_TEXT = 'say "hi" \\ \n  \U0001f4b3'
VALID_PARQUET_BYTES = to_parquet_bytes(
    [
        (1, "first", vector(1)),
        (1, "again", vector(2)),
        (-2, SPECIAL_CHARS_TEXT, vector()),
    ]
)
INVALID_VECTORS = (
    None,
    [],
    [1.0],
    vector(NAN),
    vector(INF),
    vector(None),
    vector(1e39),
)
INVALID_ROWS = [
    (None, "x", vector()),
    (3, None, vector()),
    *((3, "x", embedding) for embedding in INVALID_VECTORS),
]
ALTERNATE_TYPE_COLUMNS = {
    "embedding": pa.array([vector(5)], pa.list_(pa.float32())),
    "extra": [True],
    "text": pa.array([""], pa.large_string()),
    "transaction_id": pa.array([4], pa.int32()),
}
# File name -> (content, expected status, row count, valid row count).
FILES = {
    "batch_2.parquet": (VALID_PARQUET_BYTES, "loaded", 3, 3),
    "batch_10.parquet": (
        to_parquet_bytes(
            [(1, "older", vector(3)), (3, "kept", vector(4)), *INVALID_ROWS]
        ),
        "loaded",
        11,
        2,
    ),
    "batch_3.parquet": (
        to_parquet_bytes(pa.table(ALTERNATE_TYPE_COLUMNS)),
        "loaded",
        1,
        1,
    ),
    "batch_4.parquet": (to_parquet_bytes([]), "loaded", 0, 0),
    "batch_5.parquet": (
        to_parquet_bytes(pa.table(ALTERNATE_TYPE_COLUMNS).drop_columns("text")),
        "bad_schema",
        1,
        None,
    ),
    "batch_6.parquet": (
        to_parquet_bytes(pa.table(ALTERNATE_TYPE_COLUMNS | {"transaction_id": ["4"]})),
        "bad_schema",
        1,
        None,
    ),
    "batch_7.parquet": (VALID_PARQUET_BYTES[:-20], "unreadable", None, None),
    "batch_8.parquet": (
        VALID_PARQUET_BYTES[:4] + bytes(200) + VALID_PARQUET_BYTES[204:],
        "unreadable",
        None,
        None,
    ),
    "batch_9.parquet": (b"", "unreadable", None, None),
    "Batch_1.parquet": (VALID_PARQUET_BYTES, "ignored", None, None),
    "batch_1.parquet.tmp": (VALID_PARQUET_BYTES, "ignored", None, None),
}
FILE_ROWS = [(name, content) for name, (content, *_) in FILES.items()]
EXPECTED_MERGED_ROWS = [
    (1, "again", vector(2), "batch_2.parquet"),
    (-2, SPECIAL_CHARS_TEXT, vector(), "batch_2.parquet"),
    (3, "kept", vector(4), "batch_10.parquet"),
    (4, "", vector(5), "batch_3.parquet"),
]


@pytest.fixture
def files_dir(tmp_path) -> str:
    write_parquet_rows(tmp_path / "batch_files.parquet", FILE_ROWS, BATCH_FILES)
    return str(tmp_path)


def read_json_entries(version: Version) -> list[tuple[str, str]]:
    part_files = Path(version.path_of(indexing.TEXT_MAP)).glob("part-*")
    return [
        entry
        for path in part_files
        for line in path.read_bytes().splitlines()
        for entry in json.loads(line).items()
    ]


def test_audit_validates_each_file_independently(spark, files_dir):
    expected = [
        (name, status, len(content), *counts)
        for name, (content, status, *counts) in FILES.items()
    ]
    assert_same_rows(audit_batch_files(spark, files_dir), expected)


def test_merge_keeps_last_valid_row_in_file_name_order(spark, files_dir):
    assert_same_rows(merge_batch_files(spark, files_dir), EXPECTED_MERGED_ROWS)


def test_merge_writes_text_map_and_reports_skipped_files(spark, tmp_path):
    (tmp_path / "staged").mkdir()
    for name, content in FILE_ROWS:
        (tmp_path / "staged" / name).write_bytes(content)
    version = indexing.merge_files(
        read_staging_folder(spark, f"{tmp_path}/staged"), f"{tmp_path}/index"
    )
    expected_skipped = [
        (name, status) for name, (_, status, *_) in FILES.items() if status != "loaded"
    ]
    assert version.facts["n_vectors"] == len(EXPECTED_MERGED_ROWS)
    assert_same_rows(
        version.read("skipped").select("file_name", "status"), expected_skipped
    )
    assert_same_rows(
        read_json_entries(version),
        [(str(txn_id), text) for txn_id, text, *_ in EXPECTED_MERGED_ROWS],
    )


@pytest.mark.parametrize(
    ("name", "error"),
    [("Batch_1.parquet", FileNotFoundError), ("batch_7.parquet", ValueError)],
)
def test_merge_fails_without_matching_files_or_vectors(spark, folder, name, error):
    with pytest.raises(error):
        indexing.merge_files(
            make_dataframe(spark, [(name, FILES[name][0])], BATCH_FILES), folder
        )
    assert VersionedFolder(spark, folder).latest() is None


def test_failed_or_interrupted_build_preserves_previous_index(spark, odd_dir, folder):
    staged = read_table(spark, odd_dir, "embedding_batches")
    metadata = indexing.build_index(staged, folder).facts
    previous_rows = to_sorted_rows(read_index(spark, folder, indexing.BASE_ENCODER))
    assert metadata["rows_kept"] == len(previous_rows)
    assert (
        metadata["rows_dropped"]
        == indexing.validate_staged(staged, f"{folder}/checked")
        .read("quarantine")
        .count()
    )
    assert (
        metadata["rows_read"]
        == metadata["rows_dropped"]
        + metadata["rows_superseded"]
        + metadata["rows_kept"]
    )
    with pytest.raises(ValueError, match="no staged row is usable"):
        indexing.build_index(staged.filter("text IS NULL"), folder)
    with stopping(Version, "publish"):
        indexing.build_index(staged.filter("batch_id < 3"), folder)
    assert_same_rows(read_index(spark, folder), previous_rows)


def test_upsert_index_is_idempotent(spark, odd_dir, folder):
    staged = read_table(spark, odd_dir, "embedding_batches")
    first = indexing.upsert_index(
        read_table(spark, odd_dir, "vector_index"), staged, folder
    )
    second = indexing.upsert_index(read_index(spark, folder), staged, folder)
    assert second.facts["encoder"] == MIXED_ENCODERS
    assert second.read(INDEX).filter("outcome = 'inserted'").isEmpty()
    assert_same_rows(
        first.read(INDEX).drop("outcome"), second.read(INDEX).drop("outcome")
    )


def test_export_replaces_previous_text_map(spark, odd_dir, folder):
    staged = read_table(spark, odd_dir, "embedding_batches")
    initial_count = indexing.export_text_map(staged, folder).count()
    entries = to_sorted_rows(
        indexing.export_text_map(staged.filter("batch_id > 5"), folder)
    )
    assert 0 < len(entries) < initial_count
    assert_same_rows(
        read_json_entries(VersionedFolder(spark, folder).current()), entries
    )


def test_import_prefers_newer_files_and_reports_malformed_files(spark, tmp_path):
    (tmp_path / "maps").mkdir()
    documents = {
        "b.json": '{"1": "old",\n"02": "b"}',
        "a.json": '{"1": "new"}',
        "cut.json": '{"3": "c',
        "no.json": "",
    }
    for mtime, (name, content) in enumerate(documents.items(), 1):
        (tmp_path / "maps" / name).write_text(content)
        os.utime(tmp_path / "maps" / name, (mtime, mtime))
    version = indexing.import_text_maps(
        read_map_documents(spark, f"{tmp_path}/maps"), f"{tmp_path}/lookup"
    )
    assert_same_rows(
        version.read("lookup").drop("map_id"), [("1", 1, "new"), ("02", None, "b")]
    )
    assert_same_rows(
        version.read("skipped").select("file_name"), [("cut.json",), ("no.json",)]
    )
