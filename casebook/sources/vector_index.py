"""Vector index storage: a Parquet table of ids, texts and vectors, with encoder metadata.

Each id is stored alongside its vector, so nothing depends on row order.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casebook.functions.vectors import is_searchable
from casebook.operators.keyed import last_per_key
from casebook.sources.incremental import ROWS, KeyedTable
from casebook.sources.versions import VersionedFolder

INDEX = "index"
MIXED_ENCODERS = "mixed"


class EncoderMismatchError(ValueError):
    """Raised on an attempt to mix vectors from different encoders, as distances between them are meaningless."""


def require_encoder(metadata: dict, encoder_name: str, index_dir: str) -> None:
    """Raise `EncoderMismatchError` unless the encoder in the index's `metadata` matches `encoder_name`."""
    if metadata.get("encoder") != encoder_name:
        raise EncoderMismatchError(
            f"{index_dir} holds vectors of {metadata.get('encoder')!r}, not of {encoder_name!r}"
        )


def resolve_encoder_name(index: DataFrame, *incoming_encoders: str) -> str | None:
    """Return the encoder shared by `index` and `incoming_encoders`: `MIXED_ENCODERS` if several, None if none."""
    names = {row.encoder for row in index.select("encoder").distinct().take(2)}.union(
        incoming_encoders
    )
    return MIXED_ENCODERS if len(names) > 1 else next(iter(names), None)


def open_live_vector_table(
    spark: SparkSession, index_dir: str, schema: StructType | str, order: Sequence[str]
) -> KeyedTable:
    """Open a vector table maintained by a stream, which keeps the latest row per id according to `order`."""
    keys = ["transaction_id"]
    deduplicate = functools.partial(last_per_key, keys=keys, order=order)
    return KeyedTable(
        spark, index_dir, schema, keys, deduplicate, standing_facts={"newest_by": order}
    )


def read_index(
    spark: SparkSession, index_dir: str, encoder_name: str | None = None
) -> DataFrame:
    """Read the current index in `index_dir`, whether published by a batch job or maintained by a stream.

    If `encoder_name` is given, it must match the encoder that produced the vectors.
    """
    version = VersionedFolder(spark, index_dir).current()
    if encoder_name is not None:
        require_encoder(version.facts, encoder_name, index_dir)
    if "newest_by" in version.facts:
        return open_live_vector_table(
            spark, index_dir, version.schema_of(ROWS), version.facts["newest_by"]
        ).read()
    return version.read(INDEX)


def get_searchable_rows(index: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `transaction_id`, `extra_columns` and `embedding` from the rows with a searchable vector."""
    return index.filter(is_searchable()).select(
        "transaction_id", *extra_columns, "embedding"
    )
