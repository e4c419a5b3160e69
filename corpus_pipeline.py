"""Convert raw documents to token ids: filter toxic texts, drop exact and near duplicates, mix sources, tokenize.

Each stage is a function of `(spark, documents, data_dir)`. Its output is written as Parquet to the shared
folder and read by the next stage, so losing an executor recomputes at most one stage. All stages except
the last preserve their input columns. Null texts are treated as empty, texts are never truncated, and
empty input produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm import bpe, exact_dedup, mixing, queries, simhash, toxicity
from casebook.llm.texts import text_or_empty
from casebook.operators.sizing import spread
from casebook.session import build_session, new_work_dir
from casebook.sources.tables import table_path


def _apply_preserving_columns(
    documents: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` with pass-through columns temporarily renamed, so that added columns can't overwrite them."""
    required_columns = ("doc_id", "text", "source")
    aliases = [
        name if name in required_columns else f"carried_{i}"
        for i, name in enumerate(documents.columns)
    ]
    return transform(documents.toDF(*aliases)).select(*aliases).toDF(*documents.columns)


def remove_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a lexicon fitted to the labels in `data_dir`. Empty texts are kept."""
    return toxicity.drop_toxic(
        spread(documents), queries.fit_toxicity_model(spark, documents, data_dir)
    )


def remove_exact_copies(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by text, including fully identical rows, keeping the largest `doc_id` (nulls last)."""
    return _apply_preserving_columns(
        documents, lambda df: exact_dedup.mark_exact_duplicates(df).filter("kept")
    )


def remove_near_copies(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the smallest `doc_id` (nulls last)."""
    return simhash.drop_near_duplicates(spread(documents))


def mix_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Sample each row up to twice so that every source, including null, approximates its weighted share."""
    weights = mixing.cyclic_weights(documents, queries.SOURCE_WEIGHTS)
    return _apply_preserving_columns(
        documents, lambda df: mixing.explode_copies(mixing.plan_mix(df, weights))
    )


def tokenize(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and a round-trip check in every row, including duplicates."""
    encoded = bpe.round_trip(spread(documents), queries.load_default_tokenizer())
    checks = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decodes_back": F.col("decoded_text") == text_or_empty(),
    }
    return encoded.withColumns(checks).drop("text", "decoded_text")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encode", tokenize),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` in `data_dir`, writing each to `output_dir`, and return the final output."""
    output_dir = output_dir or new_work_dir(spark, "corpus")
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, documents, data_dir).write.parquet(f"{output_dir}/{name}")
        documents = spark.read.parquet(f"{output_dir}/{name}")
    return documents


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder, which gets a subfolder per stage"
    )
    options = parser.parse_args()
    run(build_session(), options.data, options.output).groupBy("source").agg(
        F.sum("n_tokens")
    ).show()
