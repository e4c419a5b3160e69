"""Nearest-neighbour search of the transaction index for query vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.jobs import layouts
from casebook.jobs.search import open_index, searchable_questions
from casebook.operators.justify import summarise_evidence
from casebook.operators.labels import only_fraud
from casebook.operators.search import approximate, exact
from casebook.operators.search.metrics import COSINE
from casebook.plans.inputs import (
    read_query_vectors,
    read_searchable_vectors,
    read_transactions,
)
from casebook.session import new_work_dir
from casebook.sources import text_maps
from casebook.sources.tables import read_table
from casebook.sources.versions import VersionedFolder

CLOSE_DISTANCE = 0.25
_HIT_COLUMNS = ("query_id", "hit_rank", "transaction_id", "distance")


def nearest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest indexed transactions for each query, writing unsearchable queries to a report."""
    report = VersionedFolder(spark, new_work_dir(spark, "questions")).draft()
    queries = searchable_questions(read_table(spark, data_dir, "query_vectors"), report)
    report.publish()
    return exact.nearest(
        queries, read_searchable_vectors(spark, data_dir, "text")
    ).select(*_HIT_COLUMNS, "text")


def nearest_fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest known fraud cases for each query."""
    fraud_cases = only_fraud(
        read_searchable_vectors(spark, data_dir, "text"),
        read_transactions(spark, data_dir),
    )
    return exact.nearest(read_query_vectors(spark, data_dir), fraud_cases).select(
        *_HIT_COLUMNS, "text"
    )


def nearest_same_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's five nearest entries from the same encoder, or one `refused` row if there are none."""
    queries = read_query_vectors(spark, data_dir, "encoder")
    corpus = read_searchable_vectors(spark, data_dir, "encoder")
    hits = exact.nearest(
        *(df.withColumnRenamed("encoder", "scope") for df in (queries, corpus))
    )
    results = queries.join(hits, "query_id", "left").fillna({"hit_rank": 0})
    return results.select(
        *_HIT_COLUMNS, "encoder", (F.col("hit_rank") == 0).alias("refused")
    )


def nearest_by_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five indexed transactions with the highest cosine `similarity` to each query."""
    hits = exact.nearest(
        read_query_vectors(spark, data_dir),
        read_searchable_vectors(spark, data_dir),
        metric=COSINE,
    )
    return hits.select(
        "query_id",
        "hit_rank",
        "transaction_id",
        (0 - F.col("distance")).alias("similarity"),
    )


def nearest_texts_from_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each query's five nearest transactions to their texts in the JSON maps, dropping unmatched hits."""
    hits = exact.nearest(
        read_query_vectors(spark, data_dir), read_searchable_vectors(spark, data_dir)
    )
    lookup = text_maps.get_latest_entries(
        text_maps.parse_map_documents(read_table(spark, data_dir, "text_map_files"))
    )
    return hits.join(lookup, "transaction_id").select(*_HIT_COLUMNS, "text")


def vectors_within_radius(
    spark: SparkSession, data_dir: str, max_distance: float = CLOSE_DISTANCE
) -> DataFrame:
    """Find all indexed transactions whose squared distance from a query is at most `max_distance`."""
    return exact.search_within_radius(
        read_query_vectors(spark, data_dir),
        read_searchable_vectors(spark, data_dir),
        max_distance,
    )


def neighbour_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the fraud share, categories and countries of each query's five nearest transactions."""
    queries = read_query_vectors(spark, data_dir)
    hits = exact.nearest(queries, read_searchable_vectors(spark, data_dir))
    return summarise_evidence(queries, hits, read_transactions(spark, data_dir))


def approx_nearest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each query, scanning only a small part of a stored index."""
    index_dir = new_work_dir(spark, "cell_index")
    layouts.build_approximate_index(
        read_table(spark, data_dir, "vector_index"), index_dir
    )
    return approximate.nearest_in(
        open_index(spark, index_dir), read_query_vectors(spark, data_dir)
    ).select(*_HIT_COLUMNS)
