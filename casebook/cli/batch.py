"""CLI commands for batch jobs and named queries."""

import inspect

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from casebook import plans, schemas
from casebook.cli.commands import (
    print_published_version,
    resolve_table,
    build_justifier,
)
from casebook.functions.text import has_text
from casebook.jobs import (
    embedding,
    indexing,
    justification,
    layouts,
    retraining,
    scoring,
    transactions,
)
from casebook.jobs import search as searching
from casebook.jobs.embedding import Staging
from casebook.models.encoders import SentenceModelEncoder, WordEncoder, open_encoder
from casebook.models.pretrained import predict_label
from casebook.models.training import TrainingSchedule
from casebook.operators.pairs import squared_error, with_derived_ids
from casebook.operators.search.exact import NEIGHBOURS
from casebook.sources import batch_files, text_maps
from casebook.sources.tables import read_parquet
from casebook.sources.vector_index import read_index, require_encoder
from casebook.sources.versions import VersionedFolder

_TEXTS = schemas.subset(schemas.VECTOR_INDEX, "transaction_id", "text")
_DESCRIPTIONS = schemas.subset(schemas.REQUESTS, "request_id", "text")
_QUESTIONS = schemas.subset(schemas.QUERY_VECTORS, "query_id", "embedding")
_LAYOUTS = {
    "approximate": layouts.build_approximate_index,
    "cells": layouts.cluster_index,
    "packed": layouts.compress_index,
    "reduced": layouts.reduce_index,
    "neighbours": layouts.write_neighbour_graph,
}


def generate(
    spark: SparkSession,
    table: str,
    location: str,
    rows: int,
    seed: int = 42,
    batch_size: int = transactions.GENERATION_BATCH_SIZE,
    batches_per_append: int = 1,
) -> None:
    """Populate a transaction table with seeded synthetic payments; a rerun resumes where the last run stopped."""
    payments_df = transactions.generate(
        spark, table, location, rows, seed, batch_size, batches_per_append
    )
    print(f"{table} holds {payments_df.count()} rows")


def load(
    spark: SparkSession,
    source: str,
    table: str,
    location: str,
    time_column: str | None = None,
) -> None:
    """Load payments into the transaction table and quarantine rows containing nulls."""
    transactions.load(spark, source, table, location, time_column).groupBy(
        "accepted"
    ).count().show()


def explore(
    spark: SparkSession, table: str, location: str | None = None, rows: int = 100
) -> None:
    """Preview the first payments and count them by category and fraud flag."""
    counts_df = transactions.explore(spark, resolve_table(spark, table, location), rows)
    counts_df.orderBy("column_name", "column_value").show(2 * rows)


def append(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    location: str | None = None,
) -> None:
    """Append payments from the feed that are not already in the table."""
    feed_df = read_parquet(spark, source, schemas.FEED)
    print(
        f"appended {transactions.append_new(feed_df, resolve_table(spark, table, location), quarantine).count()} rows"
    )


def upsert(
    spark: SparkSession,
    source: str,
    table: str,
    output: str,
    location: str | None = None,
) -> None:
    """Upsert payments and corrections from the feed, and point the table at the output folder."""
    print_published_version(
        transactions.upsert(
            read_parquet(spark, source, schemas.FEED),
            resolve_table(spark, table, location),
            output,
        )
    )


def deduplicate(
    spark: SparkSession, table: str, output: str, location: str | None = None
) -> None:
    """Deduplicate the table by transaction ID and write the result."""
    print_published_version(
        transactions.deduplicate(
            spark.table(resolve_table(spark, table, location)), output
        )
    )


def embed(
    spark: SparkSession,
    table: str,
    output: str,
    location: str | None = None,
    encoder: str = "hashed",
    encoder_batch: int = SentenceModelEncoder.batch_size,
    partitions: int | None = None,
    wide: bool = False,
) -> None:
    """Embed the full table as an index, or with --wide as one column per dimension in ten buckets."""
    job = embedding.embed_wide if wide else embedding.embed_table
    text_encoder = open_encoder(spark, encoder, encoder_batch)
    print_published_version(
        job(
            spark,
            resolve_table(spark, table, location),
            output,
            text_encoder,
            partitions,
        )
    )


def embed_ranges(
    spark: SparkSession,
    table: str,
    output: str,
    location: str | None = None,
    encoder: str = "hashed",
    encoder_batch: int = SentenceModelEncoder.batch_size,
    range_size: int = Staging.range_size,
    ranges_per_commit: int = Staging.ranges_per_commit,
    commits_at_once: int = Staging.commits_at_once,
    chunk_rows: int = Staging.chunk_rows,
) -> None:
    """Stage one batch of embeddings per ID range; a rerun skips completed batches."""
    table = resolve_table(spark, table, location)
    staging_config = Staging(range_size, ranges_per_commit, commits_at_once, chunk_rows)
    staged_df = embedding.embed_ranges(
        spark,
        table,
        output,
        open_encoder(spark, encoder, encoder_batch),
        staging_config,
    )
    print(f"{output} holds {staged_df.count()} rows")


def embed_texts(
    spark: SparkSession, source: str, output: str, encoder: str = "hashed"
) -> None:
    """Build an index by embedding stored descriptions (transaction_id, text)."""
    entries_df = justification.described_entries(read_parquet(spark, source, _TEXTS))
    print_published_version(
        embedding.index_texts(entries_df, output, open_encoder(spark, encoder))
    )


def time_encoders(
    spark: SparkSession, table: str, encoders: list[str], location: str | None = None
) -> None:
    """Benchmark encoders on the table, for example model:NAME@cpu against model:NAME@cuda."""
    encoders_by_spec = {spec: open_encoder(spark, spec) for spec in encoders}
    embedding.time_encoders(
        spark, resolve_table(spark, table, location), encoders_by_spec
    ).show(truncate=False)


def build_index(spark: SparkSession, staged: str, output: str) -> None:
    """Build the index from the batches that embed-ranges staged."""
    encoder_name = VersionedFolder(spark, staged).current().facts["encoder"]
    print_published_version(
        indexing.build_index(embedding.read_staged(spark, staged), output, encoder_name)
    )


def upsert_index(spark: SparkSession, staged: str, index: str) -> None:
    """Merge the batches that embed-ranges staged into an index of the same encoder."""
    encoder_name = VersionedFolder(spark, staged).current().facts["encoder"]
    require_encoder(VersionedFolder(spark, index).current().facts, encoder_name, index)
    print_published_version(
        indexing.upsert_in_place(
            embedding.read_staged(spark, staged), index, encoder_name
        )
    )


def derive(spark: SparkSession, index: str, layout: str, output: str) -> None:
    """Convert an index to another layout. Approximate, packed and reduced layouts are searchable like the original."""
    if layout not in _LAYOUTS:
        raise ValueError(
            f"there is no layout {layout!r}; choose one of {', '.join(_LAYOUTS)}"
        )
    print_published_version(_LAYOUTS[layout](read_index(spark, index), output))


def merge(
    spark: SparkSession,
    source: str,
    output: str,
    encoder_name: str = indexing.BASE_ENCODER,
) -> None:
    """Merge batch_*.parquet files, or what embed-ranges staged, into an index and JSON map; skip broken files."""
    if staged_version := VersionedFolder(spark, source).latest():
        encoder_name = staged_version.facts["encoder"]
    print_published_version(
        indexing.merge_files(
            batch_files.read_staging_folder(spark, source), output, encoder_name
        )
    )


def import_maps(spark: SparkSession, source: str, output: str) -> None:
    """Import a folder of JSON ID-to-text maps into one lookup table."""
    print_published_version(
        indexing.import_text_maps(text_maps.read_map_documents(spark, source), output)
    )


def placeholder_index(
    spark: SparkSession, output: str, rows: int = 1000, seed: int = 42
) -> None:
    """Publish an index of random vectors to load-test search before real embeddings are available."""
    print_published_version(indexing.build_placeholder_index(spark, output, rows, seed))


def search(
    spark: SparkSession,
    source: str,
    index: str,
    output: str,
    encoder_name: str | None = None,
    hits: int = NEIGHBOURS,
) -> None:
    """Find the nearest indexed payments for each query vector (query_id, embedding)."""
    print_published_version(
        searching.search(
            read_parquet(spark, source, _QUESTIONS), index, output, encoder_name, hits
        )
    )


def ask(
    spark: SparkSession,
    text: str,
    index: str,
    encoder: str = "hashed",
    writer: str = "evidence",
    template: str = "short",
) -> None:
    """Print similar historical payments and a justification for a single payment description."""
    if not text:
        raise ValueError("describe the payment in --text")
    justifier = build_justifier(spark, encoder, writer, template)
    request_df = spark.range(1).select("id", F.lit(text).alias("text"))
    answer = justifier.answer(
        request_df, "id", searching.open_index(spark, index, justifier.encoder.name)
    ).first()
    examples = (
        f"  {example_id}: {example}"
        for example_id, example in zip(answer.example_ids, answer.examples)
    )
    print(
        f"Payment: {text}",
        "Similar payments:",
        *examples,
        f"Justification: {answer.response}",
        sep="\n",
    )


def justify(
    spark: SparkSession,
    source: str,
    index: str,
    output: str,
    encoder: str = "hashed",
    writer: str = "evidence",
    template: str = "short",
) -> None:
    """Generate a justification for each request (request_id, text) using examples from an index."""
    requests_df = read_parquet(spark, source, _DESCRIPTIONS)
    justifier = build_justifier(spark, encoder, writer, template)
    print_published_version(
        justification.justify_requests(requests_df, index, output, justifier)
    )


def justify_feed(
    spark: SparkSession,
    source: str,
    table: str,
    index: str,
    output: str,
    location: str | None = None,
    encoder: str = "hashed",
    writer: str = "evidence",
    template: str = "short",
) -> None:
    """Explain each payment in the feed using the table's known fraud cases, indexing them first if needed."""
    transactions_df = spark.table(resolve_table(spark, table, location))
    feed_df = read_parquet(spark, source, schemas.FEED)
    justifier = build_justifier(spark, encoder, writer, template)
    print_published_version(
        justification.justify_deliveries(
            transactions_df, feed_df, index, output, justifier
        )
    )


def train_encoder(
    spark: SparkSession,
    source: str,
    model: str,
    start: str | None = None,
    epochs: int = TrainingSchedule.epochs,
    shard_pairs: int = TrainingSchedule.shard_pairs,
    derive_ids: bool = False,
) -> None:
    """Train an encoder on labelled pairs, or fine-tune the one saved in --start, and show the loss."""
    pretrained = (
        WordEncoder.read(VersionedFolder(spark, start).current()) if start else None
    )
    pairs_df = spark.read.parquet(source)
    schedule = TrainingSchedule(epochs, shard_pairs=shard_pairs)
    cosines_df = retraining.retrain_encoder(
        with_derived_ids(pairs_df) if derive_ids else pairs_df,
        model,
        pretrained,
        schedule,
    )
    losses = (
        F.avg(squared_error(f"cosine_{phase}")).alias(f"loss_{phase}")
        for phase in ("before", "after")
    )
    cosines_df.groupBy("held_out").agg(F.count("*").alias("n_pairs"), *losses).show()


def rebuild_index(spark: SparkSession, source: str, index: str, model: str) -> None:
    """Train an encoder on labelled pairs and rebuild the index with it, replacing the current version."""
    pairs_df = read_parquet(spark, source, schemas.PAIRS)
    print_published_version(
        retraining.rebuild_index(pairs_df, read_index(spark, index), model, index)
    )


def train_classifier(spark: SparkSession, source: str, model: str) -> None:
    """Train a text classifier on labelled requests."""
    print_published_version(
        scoring.train_text_classifier(
            read_parquet(spark, source, schemas.REQUESTS), model
        )
    )


def classify(spark: SparkSession, source: str, model: str, output: str) -> None:
    """Classify payment descriptions with a saved classifier, or a pretrained one given as model:<name>."""
    texts_df = read_parquet(spark, source, _DESCRIPTIONS).filter(has_text("text"))
    if model.startswith("model:"):
        predictions_df = texts_df.withColumn(
            "verdict", predict_label(model.removeprefix("model:"))
        )
        labelled_df = predictions_df.select(*texts_df.columns, "verdict.*")
    else:
        labelled_df = scoring.classify_texts(texts_df, model)
    version = VersionedFolder(spark, output).draft()
    version.write("labels", labelled_df)
    print_published_version(version.publish(model=model))


def score(
    spark: SparkSession,
    table: str,
    model: str,
    output: str,
    location: str | None = None,
) -> None:
    """Train a fraud model on the table's labels, save it, and score every payment."""
    version = VersionedFolder(spark, output).draft()
    version.write(
        "scores",
        scoring.score_payments(
            spark.table(resolve_table(spark, table, location)), model
        ),
    )
    print_published_version(version.publish(model=model))


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query on the tables in a data folder; preview the result or write it in full as Parquet."""
    registry = plans.get_query_registry()
    if name not in registry:
        raise ValueError(
            f"there is no query {name!r}; the command 'queries' lists them"
        )
    result_df = registry[name](spark, data)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)


def queries(spark: SparkSession) -> None:
    """List the named queries."""
    for name, function in plans.get_query_registry().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


COMMANDS = (
    generate,
    load,
    explore,
    append,
    upsert,
    deduplicate,
    embed,
    embed_ranges,
    embed_texts,
    time_encoders,
    build_index,
    upsert_index,
    derive,
    merge,
    import_maps,
    placeholder_index,
    search,
    ask,
    justify,
    justify_feed,
    train_encoder,
    rebuild_index,
    train_classifier,
    classify,
    score,
    query,
    queries,
)
