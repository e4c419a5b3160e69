"""Helpers for tasks to read and write files in the directory shared by all executors."""

import contextlib
from collections.abc import Iterator
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs

from casebook.session import unique_name


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a mounted path or a URI such as `hdfs://...` or `s3a://...`."""
    parsed = urlparse(location)
    if parsed.scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), parsed.path
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


@contextlib.contextmanager
def own_folder(stem: str) -> Iterator[str]:
    """Create a temporary directory named after `stem`, private to this task attempt, and delete it on exit."""
    temp_dir = unique_name(stem)
    filesystem, path = resolve_filesystem(temp_dir)
    filesystem.create_dir(path)
    try:
        yield temp_dir
    finally:
        filesystem.delete_dir(path)


def create(location: str) -> pa.NativeFile:
    """Create a file and open it for writing."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.open_output_stream(path)


def open_mapped(location: str) -> pa.NativeFile:
    """Open a file for reading: memory-mapped if the shared directory is mounted, otherwise fetched on demand."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.open_input_file(path)


def publish(temp_location: str, location: str) -> None:
    """Move a fully written temporary file to its final location."""
    filesystem, path = resolve_filesystem(temp_location)
    filesystem.move(path, resolve_filesystem(location)[1])


def exists(location: str) -> bool:
    """Return whether a file exists at `location`."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.get_file_info(path).is_file
