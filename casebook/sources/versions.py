"""Versioned output directories with atomic publishing.

Each run writes its tables to a new subdirectory and commits by writing a manifest. Readers use the latest
subdirectory with a manifest, so after an interrupted run they see the previous version, never partial output.
Nothing is overwritten: earlier versions are retained for active readers, and for later versions
that reference some of their files as `shared`.
"""

import json
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casebook.session import unique_name
from casebook.sources import files

_MANIFEST = "_manifest.json"
_VERSION_PATTERN = re.compile(r"v(\d{8})_\w+")
# No scan filters on vector elements, and collecting statistics for them slows down writes.
_PARQUET_WRITE_OPTIONS = {
    "parquet.column.statistics.enabled#embedding.list.element": False,
    "parquet.size.statistics.enabled": False,
}


@dataclass
class Version:
    """One run's output: named Parquet tables and their metadata (`facts`)."""

    spark: SparkSession = field(repr=False)
    path: str
    schemas: dict[str, dict] = field(default_factory=dict, repr=False)
    facts: dict = field(default_factory=dict)
    shared: dict[str, list[str]] = field(default_factory=dict, repr=False)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Version":
        """Load the published version at `path` from its manifest."""
        return cls(
            spark, path, **json.loads(files.read_text(spark, f"{path}/{_MANIFEST}"))
        )

    @property
    def name(self) -> str:
        """The name of the version's subdirectory."""
        return self.path.rsplit("/", 1)[1]

    def path_of(self, table: str) -> str:
        """Return the path of `table` in this version."""
        return f"{self.path}/{table}"

    def beside(self, names: Collection[str]) -> list[str]:
        """Resolve the relative paths in `names` against the parent directory of all versions."""
        return [self.path.removesuffix(self.name) + name for name in names]

    def write(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write `df` as `table`, optionally partitioned by `partition_by`, and read it back."""
        df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(
            self.path_of(table), partitionBy=partition_by
        )
        self.schemas[table] = df.schema.jsonValue()
        return self.read(table)

    def schema_of(self, table: str) -> StructType:
        """Return the schema that `table` was written with."""
        return StructType.fromJson(self.schemas[table])

    def read(self, table: str) -> DataFrame:
        """Read `table` with its recorded schema, even if it is empty."""
        schema = self.schema_of(table)
        df = self.spark.read.schema(schema).parquet(
            self.path_of(table), *self.beside(self.shared.get(table, []))
        )
        return df if df.columns == schema.names else df.selectExpr(*schema.names)

    def publish(self, **facts) -> "Version":
        """Write the manifest with `facts` as metadata, making this the current version."""
        self.facts.update(facts)
        manifest = json.dumps(
            {"schemas": self.schemas, "facts": self.facts, "shared": self.shared}
        )
        files.write_text(self.spark, f"{self.path}/{_MANIFEST}", manifest)
        return self


class VersionedFolder:
    """A directory containing all versions of one output."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._drafted: dict[str, Version] = {}

    def _names(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.path)
            if _VERSION_PATTERN.fullmatch(name)
        ]

    def draft(self) -> Version:
        """Create a draft version, invisible to readers until it is published."""
        max_version = max(
            (int(_VERSION_PATTERN.fullmatch(name)[1]) for name in self._names()),
            default=0,
        )
        name = unique_name(f"v{max_version + 1:08d}")
        self._drafted[name] = Version(self.spark, f"{self.path}/{name}")
        return self._drafted[name]

    def prune(self, keep: Collection[str]) -> None:
        """Delete the versions created by this instance, except those named in `keep`.

        Lets a long-running stream clean up its old versions. Versions from other runs are never deleted.
        """
        for name in set(self._drafted).difference(keep):
            fs, hadoop_path = files.get_fs_and_path(
                self.spark, self._drafted.pop(name).path
            )
            fs.delete(hadoop_path, True)

    def published(self) -> Iterator[Version]:
        """Yield the published versions, newest first."""
        for name in reversed(self._names()):
            if files.exists(self.spark, f"{self.path}/{name}/{_MANIFEST}"):
                yield Version.open(self.spark, f"{self.path}/{name}")

    def latest(self) -> Version | None:
        """Return the latest published version, or None if there is none."""
        return next(self.published(), None)

    def current(self) -> Version:
        """Return the latest published version. Raises `FileNotFoundError` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"no finished output in {self.path}")
        return version
