"""Tests for pair shuffling and encoder training, evaluated on held-out pairs. All descriptions are synthetic."""

import itertools
import math
import random

import numpy as np
import pytest

from casebook.jobs import retraining
from casebook.models import training
from casebook.operators import pairs as pair_ops
from casebook.plans import training as queries
from casebook.schemas import PAIRS, VECTOR_INDEX, SchemaError
from casebook.sources.tables import read_table
from casebook.sources.vector_index import read_index
from casebook.sources.versions import VersionedFolder
from tests import odd_tables
from tests.helpers import (
    assert_same_rows,
    make_dataframe,
    to_sorted_rows,
    stopping,
    vector,
    write_parquet_rows,
)

# Each payment type has two paraphrases with no words in common.
PARAPHRASE_PAIRS = (
    ("food US", "grocery america"),
    ("travel JP", "flight japan"),
    ("crypto NG", "coins nigeria"),
)


@pytest.fixture(scope="module")
def synonyms_dir(tmp_path_factory) -> str:
    """Write a vector index and pairs labeled similar when their payment types match, plus some edge-case pairs."""
    data_dir = tmp_path_factory.mktemp("synonyms")
    rng = random.Random(0)
    rows = odd_tables.pairs(rng)[:60]
    for pair_id in range(1000, 2500):
        payment_types = rng.choices(PARAPHRASE_PAIRS, k=2)
        texts = (
            f"paid {rng.randrange(10**6)} for {rng.choice(phrases)}"
            for phrases in payment_types
        )
        rows.append((pair_id, *texts, float(payment_types[0] == payment_types[1])))
    write_parquet_rows(data_dir / "labeled_pairs.parquet", rows, PAIRS)
    texts = [
        *(f"paid for {phrase}" for phrases in PARAPHRASE_PAIRS for phrase in phrases),
        *odd_tables.TEXTS,
        *odd_tables.TEXTS,
    ]
    write_parquet_rows(
        data_dir / "vector_index.parquet",
        [(*row, vector(), "old") for row in enumerate(texts)],
        VECTOR_INDEX,
    )
    return str(data_dir)


def compute_held_out_losses(cosines_df) -> tuple[float, float, float]:
    """Return the held-out MSE before training, after training, and for a baseline predicting the mean training label."""
    pdf = cosines_df.toPandas()
    assert pdf.pair_id.is_unique and (pdf.held_out == (pdf.pair_id % 5 == 0)).all()
    assert (
        pdf.cosine_before.between(-1, 1).all() and pdf.cosine_after.between(-1, 1).all()
    )
    held_out_pdf = pdf[pdf.held_out]
    predictions = (
        held_out_pdf.cosine_before,
        held_out_pdf.cosine_after,
        pdf.label[~pdf.held_out].mean(),
    )
    return tuple(
        np.square(prediction - held_out_pdf.label).mean() for prediction in predictions
    )


def test_minibatches_include_each_valid_pair_once_in_random_order(spark, synonyms_dir):
    pdf = (
        queries.shuffled_minibatches(spark, synonyms_dir)
        .toPandas()
        .sort_values("shuffle_position")
    )
    valid_pdf = (
        odd_tables.read(synonyms_dir, "labeled_pairs")
        .to_pandas()
        .dropna()
        .query("-1 <= label <= 1")
    )
    assert sorted(pdf.pair_id) == sorted(valid_pdf.pair_id) and list(
        pdf.shuffle_position
    ) == list(range(len(valid_pdf)))
    assert (pdf.batch_no == pdf.shuffle_position // 32).all()
    assert (pdf.batch_size == pdf.groupby("batch_no").pair_id.transform("size")).all()
    assert abs(
        np.corrcoef(pdf.pair_id.rank(), pdf.shuffle_position)[0, 1]
    ) < 5 / math.sqrt(len(pdf))
    assert (pdf.pair_id.rank().diff() == 1).sum() <= 20


def test_shuffle_order_depends_only_on_seed(spark, odd_dir):
    pairs_df = read_table(spark, odd_dir, "labeled_pairs").select("pair_id")
    baseline_rows = to_sorted_rows(pair_ops.minibatches(pairs_df))
    assert baseline_rows == to_sorted_rows(
        pair_ops.minibatches(pairs_df.repartition(5))
    )
    assert baseline_rows != to_sorted_rows(pair_ops.minibatches(pairs_df, seed=43))


@pytest.mark.parametrize("tables", ["synonyms_dir", "medium_dir"])
def test_training_reduces_held_out_loss_well_below_mean_baseline(
    spark, request, tables
):
    loss_before, loss_after, baseline_loss = compute_held_out_losses(
        queries.retrain_encoder(spark, request.getfixturevalue(tables))
    )
    assert loss_after < loss_before and loss_after <= 0.6 * baseline_loss


def test_training_learns_large_vocabulary_of_equally_rare_words(spark, folder):
    pairs_df = spark.range(100_000).selectExpr(
        "id AS pair_id",
        "concat('shop', pmod(xxhash64(id), 1000)) AS text1",
        "concat('store', pmod(xxhash64(id) + id % 2 * (1 + id % 999), 1000)) AS text2",
        "CAST(1 - id % 2 AS double) AS label",
    )
    loss_before, loss_after, baseline_loss = compute_held_out_losses(
        retraining.retrain_encoder(pairs_df, folder)
    )
    assert loss_after < loss_before and loss_after <= 0.6 * baseline_loss


def test_trained_encoder_is_independent_of_parallelism(
    spark, synonyms_dir, folder, monkeypatch
):
    pairs_df = read_table(spark, synonyms_dir, "labeled_pairs")
    for parallelism in (1, 32):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        retraining.retrain_encoder(
            pairs_df, folder, schedule=training.TrainingSchedule(shard_pairs=400)
        )
    assert (
        len(
            {
                version.facts["encoder"]
                for version in VersionedFolder(spark, folder).published()
            }
        )
        == 1
    )


def test_held_out_pairs_do_not_leak_into_training(spark, odd_dir, folder):
    pairs_df = read_table(spark, odd_dir, "labeled_pairs")
    for input_df in (pairs_df, pairs_df.where("pair_id % 5 != 0").repartition(3)):
        retraining.retrain_encoder(
            input_df, folder, schedule=training.TrainingSchedule(warmup_steps=1)
        )
    assert (
        len(
            {
                version.facts["encoder"]
                for version in VersionedFolder(spark, folder).published()
            }
        )
        == 1
    )


def test_training_requires_pair_columns_and_at_least_one_valid_pair(spark, folder):
    pairs_df = make_dataframe(
        spark, [(1, "a", None, 1.0), (2, "a", "b", 5.0), (3, "", "c", 0.5)], PAIRS
    )
    with pytest.raises(SchemaError, match="text2 is missing"):
        retraining.retrain_encoder(pairs_df.drop("text2"), folder)
    with pytest.raises(ValueError, match="no labelled pair is usable"):
        retraining.retrain_encoder(pairs_df.where("pair_id < 3"), folder)
    assert_same_rows(
        retraining.retrain_encoder(pairs_df, folder), [(3, 0.5, False, 0.0, 0.0)]
    )


def test_rebuilt_index_gives_synonyms_higher_cosine_similarity(spark, synonyms_dir):
    index_pdf = (
        queries.rebuild_index_after_retraining(spark, synonyms_dir)
        .toPandas()
        .sort_values("transaction_id")
    )
    expected = (
        odd_tables.read(synonyms_dir, "vector_index")
        .select(["transaction_id", "text"])
        .drop_null()
    )
    assert_same_rows(zip(index_pdf.transaction_id, index_pdf.text), expected)
    vectors = np.stack(index_pdf.embedding)
    assert set(np.linalg.norm(vectors, axis=1).round(3)) == {0, 1}
    assert (
        len(set(zip(index_pdf.text, map(tuple, vectors)))) == index_pdf.text.nunique()
    )
    assert index_pdf.encoder.nunique() == 1 and "old" not in set(index_pdf.encoder)
    cosines = {True: [], False: []}
    for i, j in itertools.combinations(range(2 * len(PARAPHRASE_PAIRS)), 2):
        cosines[i // 2 == j // 2].append(vectors[i] @ vectors[j])
    assert min(cosines[True]) > max(cosines[False]) + 0.3


def test_interrupted_rebuild_publishes_no_index_and_retry_reuses_encoder(
    spark, odd_dir, folder
):
    input_dfs = [
        read_table(spark, odd_dir, name) for name in ("labeled_pairs", "vector_index")
    ]
    with stopping(retraining, "write_encoded"):
        retraining.rebuild_index(*input_dfs, f"{folder}/model", f"{folder}/index")
    with pytest.raises(FileNotFoundError):
        read_index(spark, f"{folder}/index")
    index_version = retraining.rebuild_index(
        *input_dfs, f"{folder}/model", f"{folder}/index"
    )
    (model_version,) = VersionedFolder(spark, f"{folder}/model").published()
    assert index_version.facts["encoder"] == model_version.facts["encoder"]
    assert_same_rows(
        index_version.read("without_text"),
        input_dfs[1].where("text IS NULL").select("transaction_id"),
    )
