"""Toxicity scoring with a weighted lexicon that can be extended and reweighted from labelled documents.

A text's evidence is the total weight of its matches divided by the square root of its word count, and its
score is a logistic function of the evidence. The square root lets a few insults flag a long text, while a
single isolated match does not.
"""

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.arrow import to_vectors
from casebook.llm.arrays import chained, lengths_to_segment_ids
from casebook.llm.fitting import fit_map_estimate
from casebook.llm.lexicon import Lexicon, Matcher, fold, fold_table, make_lexicon
from casebook.llm.texts import map_texts, row_key, split_words
from casebook.session import checkpoint

THRESHOLD = 0.7
MAX_EXAMPLES = 50_000
MAX_TERMS = 4096

_SMOOTHING_WORDS = 20
_SHINGLE_WORDS = 5
_MIN_HASHES = 3
# Prefix lengths for candidate stems. The last one captures all but the longest words in full.
_TERM_LENGTHS = (4, 5, 6, 7, 8, 40)
_MIN_SIGNIFICANCE = 10.0
_MIN_ODDS_RATIO = 20.0
_MATCH = pa.struct({"term": pa.int32(), "density": pa.float64()})


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model with log-odds `bias + scale * evidence`. The defaults work without labelled data."""

    lexicon: Lexicon = field(default_factory=make_lexicon)
    bias: float = -4.0
    scale: float = 35.0


def _match_terms(lexicon: Lexicon) -> Column:
    """Return each lexicon `term` found in `text` with its `density`, the count normalised by text length."""
    matcher = Matcher(lexicon)
    char_table = fold_table()

    def find_matches(texts: pa.Array) -> pa.Array:
        matches = []
        for text in fold(texts.to_pylist(), char_table):
            length_norm = math.sqrt(text.count(" ") - 1 + _SMOOTHING_WORDS)
            matches.append(
                [
                    (term, count / length_norm)
                    for term, count in matcher.count(text).items()
                ]
            )
        return pa.array(matches, pa.list_(_MATCH))

    return map_texts(find_matches, "array<struct<term int, density double>>")


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate examples with MinHash, returning one `key` and `toxic` per group of near-duplicates.

    Rare words in duplicated texts would otherwise appear discriminative.
    """

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        words = split_words(texts, b"_ " * _SHINGLE_WORDS)
        spans = np.column_stack(
            [words.bounds[:-1], words.bounds[1:] - _SHINGLE_WORDS]
        ).ravel()
        shingles = words.phrase_hashes(_SHINGLE_WORDS)
        minhashes = [
            np.minimum.reduceat(chained(shingles, seed), spans)[::2]
            for seed in range(_MIN_HASHES)
        ]
        return to_vectors(np.column_stack(minhashes).view(np.int64))

    signatures = examples.select(
        row_key().alias("key"),
        "toxic",
        map_texts(compute_minhashes, "array<long>").alias("hashes"),
    )
    for hash_index in range(_MIN_HASHES):
        representative = F.max(F.struct("toxic", "key", "hashes")).alias("first")
        signatures = (
            signatures.groupBy(F.col("hashes")[hash_index])
            .agg(representative)
            .select("first.*")
        )
    return signatures.drop("hashes")


def _select_discriminative_terms(
    examples: DataFrame, max_terms: int
) -> dict[str, float]:
    """Return words and stems strongly overrepresented in toxic examples, weighted by statistical significance."""
    char_table = fold_table()

    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(set(text.split())) for text in fold(texts.to_pylist(), char_table)],
            pa.list_(pa.string()),
        )

    toxic, clean = F.col("toxic"), F.col("clean")
    words = examples.select(
        toxic,
        F.explode(map_texts(extract_distinct_words, "array<string>")).alias("word"),
    )
    words = checkpoint(
        words.groupBy("word").agg(
            F.count_if(toxic).alias("toxic"), F.count_if(~toxic).alias("clean")
        )
    )
    totals = words.agg(F.sum(toxic), F.sum(clean)).first()
    if not all(totals):
        return {}
    pattern = F.concat(F.lit(" "), "word", F.lit(" "))
    term = F.explode(
        F.array_distinct(
            F.array(*(F.left(pattern, F.lit(length + 1)) for length in _TERM_LENGTHS))
        )
    )
    terms = (
        words.withColumn("term", term)
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
    )
    log_likelihood_ratio = sum(
        count
        * F.log(F.greatest(count, F.lit(1)) / (toxic + clean) * (sum(totals) / total))
        for count, total in zip((toxic, clean), totals)
    )
    odds_ratio = toxic / (clean + 0.5) * (totals[1] / totals[0])
    significant_terms = terms.filter(
        (odds_ratio >= _MIN_ODDS_RATIO) & (log_likelihood_ratio >= _MIN_SIGNIFICANCE)
    )
    weight = F.least(log_likelihood_ratio / (2 * _MIN_SIGNIFICANCE), F.lit(1.0))
    return dict(
        significant_terms.orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
        .select("term", weight)
        .collect()
    )


def _fit_weights(initial_model: ToxicityModel, examples: pa.Table) -> ToxicityModel:
    """Fit a logistic regression regularised towards the parameters of `initial_model`.

    Toxic examples are upweighted so that a text equally likely to be toxic or clean scores `THRESHOLD`.
    """
    toxic = examples["toxic"].to_numpy()
    matches = examples["matches"].combine_chunks()
    example_ids = lengths_to_segment_ids(matches.value_lengths().to_numpy())
    term_ids, density = (column.to_numpy() for column in matches.flatten().flatten())
    prior_mean = np.array(
        [
            initial_model.bias,
            initial_model.scale,
            *initial_model.lexicon.weights.values(),
        ]
    )
    sample_weights = np.where(toxic, THRESHOLD / (1 - THRESHOLD), 1)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        bias = parameters[0]
        scale = parameters[1]
        weights = np.maximum(parameters[2:], 0)
        evidence = np.bincount(example_ids, weights[term_ids] * density, len(toxic))
        error = (
            0.5 + 0.5 * np.tanh((bias + scale * evidence) / 2) - toxic
        ) * sample_weights
        term_gradients = scale * np.bincount(
            term_ids, error[example_ids] * density, len(weights)
        )
        return np.concatenate([[error.sum(), error @ evidence], term_gradients])

    prior_std = np.array([1.0, 8.0, *[0.3] * len(initial_model.lexicon.weights)])
    bias, scale, *weights = fit_map_estimate(
        compute_gradient, prior_mean, prior_std, steps=300
    ).tolist()
    weights = {
        pattern: max(weight, 0.0)
        for pattern, weight in zip(initial_model.lexicon.weights, weights)
    }
    return ToxicityModel(
        Lexicon(weights, initial_model.lexicon.exceptions), bias, scale
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    initial_model: ToxicityModel | None = None,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Add up to `max_terms` words and stems to the lexicon of `initial_model`, and fit all weights to `labels`.

    `labels` has `doc_id` and `toxic` columns. At most `max_examples` are sampled, by a hash of the id.
    Null ids and labels other than 0 or 1 are ignored. Duplicates and near-duplicates count once, as toxic if
    any is labelled toxic. Returns `initial_model` unchanged unless both classes have examples.
    """
    initial_model = initial_model or ToxicityModel()
    labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .dropna()
        .filter(F.col("toxic").isin(0, 1))
    )
    labels = labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    sampled_labels = F.broadcast(
        labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = documents.select("doc_id", "text")
    sampled_labels = _deduplicate_examples(texts.join(sampled_labels, "doc_id"))
    sampled_labels = checkpoint(
        sampled_labels.orderBy(F.xxhash64("key")).limit(max_examples)
    )
    if sampled_labels.select("toxic").distinct().count() < 2:
        return initial_model
    examples = texts.withColumn("key", row_key()).join(
        F.broadcast(sampled_labels), "key"
    )
    lexicon = Lexicon(
        _select_discriminative_terms(examples, max_terms)
        | initial_model.lexicon.weights,
        initial_model.lexicon.exceptions,
    )
    matched = (
        examples.select("key", "toxic", _match_terms(lexicon).alias("matches"))
        .distinct()
        .orderBy("key")
    )
    return _fit_weights(
        ToxicityModel(lexicon, initial_model.bias, initial_model.scale),
        matched.limit(max_examples).toArrow(),
    )


def toxicity_score(model: ToxicityModel) -> Column:
    """Return the toxicity score of the full `text`, from 0 to 1.

    A text without matches, including a null or empty one, gets the minimum score. No other column is read,
    so identical texts get identical scores.
    """
    weights = F.lit(np.array([*model.lexicon.weights.values()], np.float64))
    evidence = F.aggregate(
        _match_terms(model.lexicon),
        F.lit(0.0),
        lambda acc, match: acc + weights[match["term"]] * match["density"],
    )
    return 1 / (1 + F.exp(-(model.bias + model.scale * evidence)))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose `toxicity_score` is below `threshold`.

    Duplicate rows are all kept or all dropped, empty input gives empty output, and no column is added or modified.
    """
    return documents.filter(toxicity_score(model) < threshold)
