"""Jobs that build the search index and its ID-to-text map from staged vectors."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook import schemas
from casebook.operators import staging
from casebook.operators.keyed import last_per_key, upsert_rows
from casebook.operators.sizing import spread
from casebook.session import checkpoint
from casebook.sources import batch_files, text_maps
from casebook.sources.incremental import write_merged
from casebook.sources.synthetic import generate_vectors
from casebook.sources.vector_index import INDEX, resolve_encoder_name, read_index
from casebook.sources.versions import Version, VersionedFolder

log = logging.getLogger(__name__)

# Encoder assumed for staged batches when none is specified.
BASE_ENCODER = "enc-base"
TEXT_MAP = "id_to_text"


def audit_files(files_df: DataFrame) -> DataFrame:
    """Report whether a merge can load each (`file_name`, `file_bytes`) row, with the reason if it cannot."""
    return staging.build_file_report(batch_files.open_batch_files(spread(files_df)))


def merge_files(
    files_df: DataFrame, folder: str, encoder_name: str = BASE_ENCODER
) -> Version:
    """Merge batch files into the `index` table and its JSON map, recording skipped files in `skipped`.

    Keeps the last valid row per ID, ordered by file name and then row number. Raises
    `FileNotFoundError` if no file name matches and `ValueError` if there are no valid rows.
    """
    parsed_df = checkpoint(batch_files.open_batch_files(spread(files_df)))
    file_status_df = parsed_df.filter(F.col("status").isNotNull()).select(
        "file_name", "status", "n_bytes", "n_rows"
    )
    file_counts = dict(file_status_df.groupBy("status").count().collect())
    if set(file_counts) <= {batch_files.IGNORED}:
        raise FileNotFoundError(f"no file name matches {batch_files.NAME_PATTERN}")

    version = VersionedFolder(files_df.sparkSession, folder).draft()
    version.write(
        "skipped", file_status_df.filter(F.col("status") != batch_files.LOADED)
    )
    log.info(
        "files by status: %s; each skipped one is listed in %s",
        file_counts,
        version.path_of("skipped"),
    )
    valid_df = staging.get_valid_rows(parsed_df).select(
        "transaction_id", "text", "embedding", "file_name", "row_no"
    )
    latest_df = last_per_key(
        valid_df, ["transaction_id"], ["file_name", "row_no"]
    ).drop("row_no")
    index_df, n_vectors = _write_index(version, latest_df, encoder_name)
    text_maps.write_text_map(index_df, version.path_of(TEXT_MAP), n_vectors)
    log.info("loaded %d vectors", n_vectors)
    return version.publish(n_vectors=n_vectors, n_files=file_counts)


def _write_index(
    version: Version, vectors_df: DataFrame, encoder_name: str
) -> tuple[DataFrame, int]:
    index_df = version.write(
        INDEX, vectors_df.withColumn("encoder", F.lit(encoder_name))
    )
    n_vectors = index_df.count()
    if not n_vectors:
        raise ValueError(
            "no staged row is usable; the index in service is left as it is"
        )
    version.facts.update(encoder=encoder_name, dimension=schemas.DIMENSION)
    return index_df, n_vectors


def validate_staged(staged_df: DataFrame, folder: str) -> Version:
    """Split staged rows into `accepted` and `quarantine` tables, adding `dimension` and `status` columns."""
    validated_df = schemas.conform_to_schema(
        staged_df, schemas.STAGED_VECTORS
    ).withColumns(
        {"dimension": F.array_size("embedding"), "status": staging.row_status()}
    )
    version = VersionedFolder(staged_df.sparkSession, folder).draft()
    version.write("accepted", validated_df.filter(F.col("status") == "ok"))
    version.write("quarantine", validated_df.filter(F.col("status") != "ok"))
    return version.publish()


def build_index(
    staged_df: DataFrame, folder: str, encoder_name: str = BASE_ENCODER
) -> Version:
    """Build a new `index` from the latest valid staged row per ID. Raises `ValueError` if no rows are valid."""
    version = VersionedFolder(staged_df.sparkSession, folder).draft()
    index_df, n_kept = _write_index(
        version, staging.get_latest_vectors(staged_df).drop("row_no"), encoder_name
    )
    n_read = staged_df.count()
    n_valid = index_df.agg(F.sum("n_staged")).first()[0]
    metrics = {
        "rows_read": n_read,
        "rows_dropped": n_read - n_valid,
        "rows_superseded": n_valid - n_kept,
        "rows_kept": n_kept,
    }
    log.info("built the index: %s", metrics)
    return version.publish(**metrics)


def _write_changes(
    version: Version, staged_df: DataFrame, encoder_name: str
) -> DataFrame:
    version.write("quarantine", staging.get_invalid_rows(staged_df))
    latest_df = staging.get_latest_vectors(staged_df).withColumn(
        "encoder", F.lit(encoder_name)
    )
    return version.write("changes", latest_df.select(*schemas.VECTOR_INDEX.names))


def upsert_index(
    index_df: DataFrame,
    staged_df: DataFrame,
    folder: str,
    encoder_name: str = BASE_ENCODER,
) -> Version:
    """Upsert valid staged rows into `index_df` and publish the result; invalid rows go to `quarantine`."""
    index_df = schemas.conform_to_schema(index_df, schemas.VECTOR_INDEX)
    version = VersionedFolder(index_df.sparkSession, folder).draft()
    merged_df = version.write(
        INDEX,
        upsert_rows(
            index_df, _write_changes(version, staged_df, encoder_name), "transaction_id"
        ),
    )
    return version.publish(
        encoder=resolve_encoder_name(merged_df, encoder_name),
        dimension=schemas.DIMENSION,
    )


def upsert_in_place(
    staged_df: DataFrame, folder: str, encoder_name: str = BASE_ENCODER
) -> Version:
    """Upsert into the current index in `folder` like `upsert_index`, rewriting only files that contain a staged ID.

    Omits `outcome` because most rows are not rewritten. An index maintained by a stream needs a one-time full copy.
    """
    versioned_folder = VersionedFolder(staged_df.sparkSession, folder)
    index_df = schemas.conform_to_schema(
        read_index(staged_df.sparkSession, folder), schemas.VECTOR_INDEX
    )
    if INDEX not in (previous_version := versioned_folder.current()).schemas:
        return upsert_index(index_df, staged_df, folder, encoder_name)

    def apply_changes(target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return upsert_rows(
            schemas.conform_to_schema(target_df, index_df.schema),
            changes_df,
            "transaction_id",
        ).drop("outcome")

    version = versioned_folder.draft()
    changes_df = _write_changes(version, staged_df, encoder_name)
    merged_df = write_merged(
        version,
        previous_version,
        INDEX,
        changes_df,
        F.col("transaction_id"),
        apply_changes,
    )
    return version.publish(
        encoder=resolve_encoder_name(merged_df, encoder_name),
        dimension=schemas.DIMENSION,
    )


def build_placeholder_index(
    spark: SparkSession, folder: str, n_rows: int = 1000, seed: int = 42
) -> Version:
    """Publish an `index` of random vectors to smoke-test or load-test search before real embeddings are available."""
    vectors_df = generate_vectors(
        spark.range(n_rows).toDF("transaction_id").withColumn("text", F.lit("")), seed
    )
    version = VersionedFolder(spark, folder).draft()
    _, n_vectors = _write_index(version, vectors_df, f"random-{seed}")
    return version.publish(n_vectors=n_vectors)


def export_text_map(staged_df: DataFrame, folder: str) -> DataFrame:
    """Publish the latest staged text per ID as a JSON map and return the entries read back from it."""
    version = VersionedFolder(staged_df.sparkSession, folder).draft()
    text_maps.write_text_map(
        staging.get_latest_texts(staged_df),
        version.path_of(TEXT_MAP),
        staged_df.count(),
    )
    return text_maps.read_text_map(
        staged_df.sparkSession, version.publish().path_of(TEXT_MAP)
    )


def import_text_maps(documents_df: DataFrame, folder: str) -> Version:
    """Import JSON maps into one `lookup` table, recording malformed documents in `skipped`."""
    parsed_df = checkpoint(text_maps.parse_map_documents(documents_df))
    version = VersionedFolder(documents_df.sparkSession, folder).draft()
    version.write("lookup", text_maps.get_latest_entries(parsed_df))
    malformed_df = (
        parsed_df.filter(F.col("entries").isNull())
        .drop("entries")
        .withColumn("reason", F.lit("not one JSON object"))
    )
    n_skipped = version.write("skipped", malformed_df).count()
    if n_skipped:
        log.warning(
            "skipped %d documents; they are listed in %s",
            n_skipped,
            version.path_of("skipped"),
        )
    return version.publish(n_skipped=n_skipped)
