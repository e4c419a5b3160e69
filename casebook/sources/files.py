"""File operations on any file system accessible through the session's Hadoop configuration."""

from urllib.parse import unquote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.session import unique_name


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified path, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a regular file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in `directory`, or an empty list if it doesn't exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_whole_files(
    spark: SparkSession, paths: list[str], pattern: str = "*", name_parts: int = 1
) -> DataFrame:
    """Read each matching file in `paths` on the executors as a (`file_name`, `modified`, `file_bytes`) row.

    `file_name` is the last `name_parts` components of the path. Spark's readers skip empty files, so these
    are added back from the file listing to ensure they are reported.
    """
    raw_df = spark.read.format("binaryFile").load(paths, pathGlobFilter=pattern)
    non_empty_df = raw_df.select(
        F.substring_index("path", "/", -name_parts), "modificationTime", "content"
    )
    non_empty_df = non_empty_df.toDF("file_name", "modified", "file_bytes")
    names = pa.array(
        [
            unquote("/".join(path.split("/")[-name_parts:]))
            for path in raw_df.inputFiles()
        ],
        pa.string(),
    )
    empty_files_df = spark.createDataFrame(pa.table({"file_name": names})).join(
        non_empty_df, "file_name", "anti"
    )
    return non_empty_df.unionByName(
        empty_files_df.withColumn("file_bytes", F.lit(b"")), allowMissingColumns=True
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file written by this run to its final path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"could not create {new_path}")


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Atomically create a small UTF-8 file. Never overwrites an existing file."""
    if exists(spark, path):
        raise FileExistsError(path)
    fs, hadoop_path = get_fs_and_path(spark, temp_path := unique_name(path))
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content.encode("utf-8"))
    finally:
        stream.close()
    rename(spark, temp_path, path)
