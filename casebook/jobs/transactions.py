"""Jobs that populate, upsert, deduplicate and profile the transaction table."""

import hashlib
import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.ids import in_id_range
from casebook.functions.payments import DELIVERY_ORDER, is_complete, null_columns
from casebook.functions.times import from_epoch_micros
from casebook.operators import profiling
from casebook.operators.keyed import first_per_key, last_per_key, upsert_rows
from casebook.schemas import TRANSACTIONS, conform_to_schema
from casebook.session import checkpoint
from casebook.sources import catalog, files
from casebook.sources.synthetic import generate_payments
from casebook.sources.versions import Version, VersionedFolder

log = logging.getLogger(__name__)

GENERATION_BATCH_SIZE = 1_000_000
# Deduplication keeps the row that sorts last by these columns for each id.
_REPAIR_ORDER = (
    "txn_ts",
    "is_fraud",
    "user_id",
    "amount",
    "category",
    "country",
    "device_type",
)


def generate(
    spark: SparkSession,
    table: str,
    location: str,
    n_rows: int,
    seed: int = 42,
    batch_size: int = GENERATION_BATCH_SIZE,
    batches_per_append: int = 1,
) -> DataFrame:
    """Populate `table` with synthetic payments with ids from 0 to `n_rows` - 1.

    Existing ids are skipped, so an interrupted run resumes after its last append, and a larger
    `n_rows` extends the table. Raises `ValueError` if the table was initialized with a different seed.
    """
    empty_ids = spark.range(0).toDF("transaction_id")
    catalog.create_external_table(
        spark, table, generate_payments(empty_ids).schema, location, required=True
    )
    journal = VersionedFolder(spark, f"{location.rstrip('/')}_journal/generated")
    if (
        initial_seed := (journal.latest() or journal.draft().publish(seed=seed)).facts[
            "seed"
        ]
    ) != seed:
        raise ValueError(f"{table} was begun with seed {initial_seed}")
    partitions_per_batch = math.ceil(
        spark.sparkContext.defaultParallelism / batches_per_append
    )
    resuming = bool(catalog.list_table_files(spark, table))
    for start_id in range(0, n_rows, batch_size * batches_per_append):
        end_id = min(start_id + batch_size * batches_per_append, n_rows)
        n_partitions = partitions_per_batch * math.ceil(
            (end_id - start_id) / batch_size
        )
        ids = spark.range(start_id, end_id, numPartitions=n_partitions).toDF(
            "transaction_id"
        )
        if resuming:
            existing_ids = (
                spark.table(table)
                .filter(in_id_range(start_id, end_id))
                .select("transaction_id")
            )
            if existing_ids.count() == end_id - start_id:
                continue
            ids = ids.join(existing_ids, "transaction_id", "anti")
        catalog.append(generate_payments(ids, seed), table)
        log.info("%s holds the ids below %d", table, end_id)
    return spark.table(table)


def load(
    spark: SparkSession,
    source: str,
    table: str,
    location: str,
    time_column: str | None = None,
) -> DataFrame:
    """Append complete rows from `source` to `table`, and incomplete rows to `<table>_quarantine`.

    Rows have no key, so the load is made idempotent by a journal next to the table, which records the
    files in both tables before the load. A retry appends only the rows missing from files written since;
    a completed load is skipped. Returns the union of both tables with an `accepted` flag.

    `time_column` is the source column for `txn_ts`. Time-zone-aware values are stored as UTC.
    """
    df = spark.read.parquet(source)
    if time_column:
        timestamp = F.col(time_column)
        has_time_zone = dict(df.dtypes).get(time_column) == "timestamp"
        df = df.withColumn(
            "txn_ts",
            from_epoch_micros(F.unix_micros(timestamp)) if has_time_zone else timestamp,
        )
    df = conform_to_schema(df, TRANSACTIONS)
    location = location.rstrip("/")
    quarantine_table = f"{table}_quarantine"
    rejected = df.filter(~is_complete()).withColumn("null_columns", null_columns())
    targets = {table: df.filter(is_complete()), quarantine_table: rejected}
    catalog.create_external_table(spark, table, TRANSACTIONS, location, required=True)
    catalog.create_external_table(
        spark, quarantine_table, rejected.schema, f"{location}_quarantine"
    )

    journal = VersionedFolder(
        spark, f"{location}_journal/{_digest(files.qualify_path(spark, source))}"
    )
    last_run = journal.latest()
    file_list_hash = _digest(*sorted(df.inputFiles()))
    if last_run is None:
        files_before = {name: catalog.list_table_files(spark, name) for name in targets}
        journal.draft().publish(
            source=source,
            content=file_list_hash,
            finished=False,
            files_before=files_before,
        )
    elif last_run.facts["content"] != file_list_hash:
        raise ValueError(
            f"{source} has other files than when it was first loaded; put new files in a new folder"
        )
    if last_run is None or not last_run.facts["finished"]:
        for name, pending in targets.items():
            if last_run is not None:
                pending = pending.exceptAll(
                    catalog.read_appended_rows(
                        spark, name, last_run.facts["files_before"][name]
                    )
                )
            catalog.append(pending, name)
        journal.draft().publish(source=source, content=file_list_hash, finished=True)

    accepted = spark.table(table).withColumns(
        {"accepted": F.lit(True), "null_columns": F.array()}
    )
    return accepted.unionByName(
        spark.table(quarantine_table).withColumn("accepted", F.lit(False))
    )


def _digest(*texts: str) -> str:
    return hashlib.sha256("\n".join(texts).encode()).hexdigest()[:16]


def _quarantine_null_ids(feed: DataFrame, version: Version) -> DataFrame:
    """Quarantine records with a null transaction id in `version` and return the remaining records."""
    version.write("quarantine", feed.filter(F.col("transaction_id").isNull()))
    return feed.filter(F.col("transaction_id").isNotNull())


def append_new(feed: DataFrame, table: str, quarantine_folder: str) -> DataFrame:
    """Append the first delivered record for each id not yet in `table`, and return the appended rows.

    New ids are found by an anti join against the table itself, so reruns and restarts never insert duplicates.
    """
    spark = feed.sparkSession
    version = VersionedFolder(spark, quarantine_folder).draft()
    earliest = first_per_key(
        _quarantine_null_ids(feed, version), ["transaction_id"], DELIVERY_ORDER
    )
    version.publish(table=table)
    files_before = catalog.list_table_files(spark, table)
    feed_ids = feed.select("transaction_id")
    existing_ids = (
        spark.table(table)
        .select("transaction_id")
        .distinct()
        .join(feed_ids, "transaction_id", "semi")
    )
    catalog.append(earliest.join(existing_ids, "transaction_id", "anti"), table)
    return catalog.read_appended_rows(spark, table, files_before)


def upsert(feed: DataFrame, table: str, folder: str) -> Version:
    """Upsert the latest delivered record for each id into `table`.

    The merged rows are written to `folder` as `transactions`, with their `outcome`. The table location is
    switched only afterwards, so a failure leaves either the old table or the new one. If the table still points
    to a location that `folder` has superseded, as happens without a metastore, it is repointed first.
    """
    spark = feed.sparkSession
    versions = VersionedFolder(feed.sparkSession, folder)
    location = catalog.get_table_location(spark, table)
    if any(
        previous.facts.get("supersedes") == location
        for previous in versions.published()
    ):
        catalog.set_table_location(
            spark, table, versions.current().path_of("transactions")
        )
    version = versions.draft()
    target = spark.table(table)
    latest = last_per_key(
        _quarantine_null_ids(feed, version), ["transaction_id"], DELIVERY_ORDER
    )
    changes = version.write("changes", latest.to(target.schema))
    version.write("transactions", upsert_rows(target, changes, "transaction_id"))
    version.publish(table=table, supersedes=catalog.get_table_location(spark, table))
    catalog.set_table_location(spark, table, version.path_of("transactions"))
    return version


def deduplicate(transactions: DataFrame, folder: str) -> Version:
    """Write each id's latest row to `transactions`, with total (`n_copies`) and distinct (`n_versions`) row counts."""
    # Spark normalizes -0.0 to 0.0 in grouping keys, so preserve the amount through an aggregate.
    keys = [
        F.col(name).alias("amount_key") if name == "amount" else name
        for name in transactions.columns
    ]
    counts = transactions.groupBy(*keys).agg(
        F.max("amount").alias("amount"), F.count("*").alias("copies")
    )
    totals = F.sum("copies").alias("n_copies"), F.count("*").alias("n_versions")
    latest = last_per_key(
        counts.select(*transactions.columns, "copies"),
        ["transaction_id"],
        _REPAIR_ORDER,
        *totals,
    )
    version = VersionedFolder(transactions.sparkSession, folder).draft()
    version.write("transactions", latest.drop("copies"))
    return version.publish()


def explore(spark: SparkSession, table: str, sample_size: int = 100) -> DataFrame:
    """Preview the first rows of `table` and return counts by category and fraud flag for the same sample."""
    sample = checkpoint(profiling.first_rows(spark.table(table), sample_size))
    sample.show(20)
    return profiling.counts_by_column(sample, ["category", "is_fraud"])
