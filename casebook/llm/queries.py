"""Named queries that run the corpus operators with production parameters. Each takes `(spark, data_dir)`.

`data_dir` contains `documents.parquet` (`doc_id`, `text`, `lang`, `source`), `labels.parquet` (`doc_id`,
`toxic`) and `embeddings.parquet` (`vec_id`, `embedding`). Large outputs are reported as SHA-256 digests.
Rows flagged by `held_out` are excluded from training so they can be used for model evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    language_id,
    language_model,
    mixing,
    pii,
    pii_patterns,
    simhash,
    substring_dedup,
    toxicity,
)
from casebook.llm.texts import text_or_empty
from casebook.operators.sizing import spread
from casebook.sources.tables import table_path

SOURCE_WEIGHTS = (3, 1, 2)


def _read_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return spread(_read_table(spark, data_dir, "documents", "doc_id", "text", *more))


def held_out(num_folds: int, fold: int = 0) -> Column:
    """Flag rows where the CRC-32 of `doc_id` as a string, modulo `num_folds`, is `fold`. Null ids are never flagged."""
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def load_default_tokenizer(folder: str | None = None) -> bpe.Tokenizer:
    """Load the byte-level BPE tokenizer (50,000 merges) from `folder`, which defaults to $TOKENIZER_DIR."""
    return bpe.load_tokenizer(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def fit_toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Fit the toxicity lexicon on the labels in `data_dir`, excluding the held-out third."""
    labels = _read_table(spark, data_dir, "labels", "doc_id", "toxic")
    return toxicity.fit_toxicity(documents, labels.filter(~held_out(3, 1)))


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and trigram models trained on 90% of the corpus."""
    scores = language_model.train_and_score(
        _read_documents(spark, data_dir), ~held_out(10)
    )
    return scores.select(
        "doc_id",
        held_out(10),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII as `kind:start:end` spans, with counts and a digest of the pattern matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = _read_documents(spark, data_dir)
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return pii.detect_pii(documents, pii.fit_crf(documents)).select(
        "doc_id",
        *map(count_matches, pii_patterns.KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on 80% of the corpus."""
    documents = _read_documents(spark, data_dir, "lang")
    profiles = language_id.fit_language_profiles(documents.filter(~held_out(5)))
    return language_id.identify_languages(documents, profiles).select(
        "doc_id", held_out(5), "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its connected component at Hamming distance <= 4."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows found in earlier documents and return word counts and a digest of the remaining text."""
    deduplicated = substring_dedup.remove_repeated_passages(
        _read_documents(spark, data_dir)
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id of the document to keep."""
    marked = exact_dedup.mark_exact_duplicates(
        _read_table(spark, data_dir, "documents", "doc_id", "text")
    )
    return marked.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.sha2(text_or_empty(), 256).alias("text_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it meets the threshold."""
    documents = _read_documents(spark, data_dir)
    score = toxicity.toxicity_score(fit_toxicity_model(spark, documents, data_dir))
    scored = documents.select("doc_id", held_out(3, 1), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a mix of 150% of the corpus, with at most two copies each."""
    documents = _read_table(spark, data_dir, "documents", "doc_id", "text", "source")
    mix_plan = mixing.plan_mix(
        documents, mixing.cyclic_weights(documents, SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    return bpe.round_trip(
        _read_documents(spark, data_dir), load_default_tokenizer(), packed=True
    ).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links at cosine similarity >= 0.95 and its connected component."""
    return embedding_dedup.find_near_duplicate_vectors(
        _read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    )
