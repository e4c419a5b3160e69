"""Distributed training of the word encoder, fitting the cosine similarity of each text pair to its label.

In each epoch Spark shuffles the pairs into shards, every shard runs mini-batch gradient descent
from the same weights, and the updates are averaged. This is iterative parameter mixing; see McDonald, Hall
and Mann, "Distributed Training Strategies for the Structured Perceptron" (2010). Shards and their
order depend only on the schedule and the pairs, so training is reproducible on any cluster and failed
tasks are safe to retry.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.models.encoders import WordEncoder, on_grid
from casebook.operators.matrices import reduce_matrix
from casebook.operators.pairs import shuffle_key

# Maximum number of words with a dedicated embedding row; uses at most 48 MiB per task.
MAX_VOCAB_SIZE = 32_768

_MIN_WORD_COUNT = 8


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters. Each task trains on a shard of up to roughly `shard_pairs` pairs.

    Gradients are normalised, so the learning rate is the step length. It warms up, then decays linearly to zero.
    """

    epochs: int = 2
    batch_size: int = 32
    warmup_steps: int = 10
    learning_rate: float = 3.0
    shard_pairs: int = 65_536
    seed: int = 42

    def rate(self, step: int, total_steps: int) -> float:
        """Return the learning rate at the zero-based `step`."""
        decay = (total_steps - step) / max(1, total_steps - self.warmup_steps)
        return self.learning_rate * max(
            0, min((step + 1) / max(1, self.warmup_steps), decay)
        )


def build_vocabulary(
    pairs: DataFrame, max_vocab_size: int = MAX_VOCAB_SIZE
) -> list[str]:
    """Return the frequent words that get dedicated embedding rows. Other words are trained in shared hash buckets."""
    words = pairs.select(
        F.explode(F.split(F.lower(F.concat_ws(" ", "text1", "text2")), " ")).alias(
            "word"
        )
    )
    frequent_words = (
        words.filter(F.col("word") != "")
        .groupBy("word")
        .count()
        .filter(F.col("count") >= _MIN_WORD_COUNT)
    )
    return [
        row.word
        for row in frequent_words.orderBy(F.desc("count"), "word").take(max_vocab_size)
    ]


def _loss_gradient(embeddings: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the gradient of mean((cosine - label)^2) with respect to `embeddings`, which has two rows per pair."""
    norms = np.linalg.norm(embeddings, axis=1, keepdims=True)
    inverse_norms = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    unit_vectors = embeddings * inverse_norms
    paired_vectors = unit_vectors.reshape(len(labels), 2, -1)[:, ::-1].reshape(
        unit_vectors.shape
    )
    cosines = (unit_vectors * paired_vectors).sum(axis=1, keepdims=True)
    return (
        2
        * (cosines - labels.repeat(2)[:, None])
        * (paired_vectors - cosines * unit_vectors)
        * inverse_norms
        / len(labels)
    )


def _train_shard(
    batches: Iterator[pa.RecordBatch],
    encoder: WordEncoder,
    schedule: TrainingSchedule,
    step: int,
    total_steps: int,
) -> np.ndarray:
    """Train on one shard and return the weight deltas, plus a last column that is 1 for rows that changed."""
    weights = encoder.vectors.copy()
    for batch in batches:
        texts = pa.concat_arrays([batch["text1"], batch["text2"]])
        interleaved_texts = texts.take(np.arange(len(texts)).reshape(2, -1).T.ravel())
        label_batches = np.split(
            batch["label"].to_numpy(),
            range(schedule.batch_size, len(batch), schedule.batch_size),
        )
        for (row_indices, counts), labels in zip(
            encoder.bags(interleaved_texts, 2 * schedule.batch_size), label_batches
        ):
            rows = weights[row_indices]
            gradient = counts.T @ _loss_gradient(counts @ rows, labels)
            weights[row_indices] = rows - gradient * (
                schedule.rate(step, total_steps) / max(np.linalg.norm(gradient), 1e-3)
            )
            step += 1
    deltas = on_grid(weights) - encoder.vectors
    return np.column_stack([deltas, deltas.any(axis=1)])


def train(
    initial_encoder: WordEncoder,
    pairs: DataFrame,
    n_pairs: int,
    schedule: TrainingSchedule,
) -> WordEncoder:
    """Train `initial_encoder` on `n_pairs` valid pairs, which are read once per epoch.

    Each row's delta is averaged over the shards that updated it, so more shards don't dilute rare-word updates.
    """
    n_shards = math.ceil(n_pairs / schedule.shard_pairs)
    steps_per_epoch = math.ceil(n_pairs / n_shards / schedule.batch_size)

    def run_epoch(encoder: WordEncoder, epoch: int) -> WordEncoder:
        keyed_pairs = pairs.withColumn("draw", shuffle_key(schedule.seed + epoch))
        shuffled_pairs = keyed_pairs.repartition(n_shards, "draw").sortWithinPartitions(
            "draw", "pair_id"
        )
        totals = reduce_matrix(
            shuffled_pairs.select("text1", "text2", "label"),
            lambda batches: _train_shard(
                batches,
                encoder,
                schedule,
                epoch * steps_per_epoch,
                schedule.epochs * steps_per_epoch,
            ),
            (len(encoder.vectors), encoder.dimension + 1),
        )
        return WordEncoder(
            encoder.words,
            on_grid(encoder.vectors + totals[:, :-1] / totals[:, -1:].clip(1)),
        )

    return functools.reduce(run_epoch, range(schedule.epochs), initial_encoder)
