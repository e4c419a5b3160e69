"""Jobs that prepare labelled pairs, train the encoder on them and deploy it."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook import schemas
from casebook.functions.ids import is_held_out
from casebook.jobs.embedding import write_encoded
from casebook.jobs.justification import described_entries
from casebook.models import training
from casebook.models.encoders import Encoder, WordEncoder, text_cosine
from casebook.models.training import TrainingSchedule
from casebook.operators import pairs as pair_ops
from casebook.operators.sizing import spread
from casebook.sources.run_log import record_run
from casebook.sources.versions import Version, VersionedFolder

log = logging.getLogger(__name__)


def prepare_pairs(pairs: DataFrame, folder: str) -> Version:
    """Validate labelled pairs and write them to `accepted` or `quarantine` with a `status` column."""
    validated = pair_ops.with_status(schemas.conform_to_schema(pairs, schemas.PAIRS))
    version = VersionedFolder(pairs.sparkSession, folder).draft()
    accepted = version.write("accepted", validated.filter(F.col("status") == "ok"))
    version.write("quarantine", validated.filter(F.col("status") != "ok"))
    return version.publish(training_samples=accepted.count())


def measure_loss(pairs: DataFrame, encoder: Encoder, metrics_path: str) -> DataFrame:
    """Compute the cosine loss of `encoder` over all valid pairs, record it in the run metrics table and return it."""
    scored = pair_ops.with_status(spread(pairs)).withColumn(
        "cosine", text_cosine(encoder)
    )
    return record_run(
        pair_ops.loss_summary(scored).withColumn("encoder", F.lit(encoder.name)),
        metrics_path,
    )


def write_minibatches(
    pairs: DataFrame, folder: str, seed: int = 42, size: int = 32
) -> Version:
    """Shuffle the valid pairs into minibatches for one epoch and write them to `batches`."""
    version = VersionedFolder(pairs.sparkSession, folder).draft()
    version.write(
        "batches", pair_ops.minibatches(pair_ops.filter_valid_pairs(pairs), seed, size)
    )
    return version.publish(seed=seed, batch_size=size)


def _train_and_save(
    examples: DataFrame,
    folder: str,
    start: WordEncoder | None = None,
    schedule: TrainingSchedule = TrainingSchedule(),
) -> tuple[WordEncoder, Version]:
    """Train and save an encoder. Returns the initial encoder and the version containing the trained one."""
    spark = examples.sparkSession
    n_examples = examples.count()
    if not n_examples:
        raise ValueError("no labelled pair is usable for training")
    start = start or WordEncoder.untrained(training.build_vocabulary(examples))
    version = VersionedFolder(spark, folder).draft()
    training.train(start, examples, n_examples, schedule).write(version)
    version.publish(
        started_from=start.name, training_samples=n_examples, **asdict(schedule)
    )
    record_run(
        spark.range(1).select(*(F.lit(v).alias(k) for k, v in version.facts.items())),
        f"{folder}/runs",
    )
    log.info("trained %s on %d pairs", version.facts["encoder"], n_examples)
    return start, version


def retrain_encoder(
    pairs: DataFrame,
    folder: str,
    start: WordEncoder | None = None,
    schedule: TrainingSchedule = TrainingSchedule(),
) -> DataFrame:
    """Train an encoder on an 80% split of the pairs, save it in `folder` and record the run there.

    Fine-tunes `start` if provided; otherwise the encoder is initialized with signed hashing.
    Returns each valid pair's `held_out` flag and its cosine similarity under the initial and the saved
    encoder. Raises `ValueError` if the training set is empty.
    """
    valid_pairs = pair_ops.filter_valid_pairs(
        schemas.conform_to_schema(pairs, schemas.PAIRS)
    )
    start, version = _train_and_save(
        valid_pairs.filter(~is_held_out("pair_id")), folder, start, schedule
    )
    return spread(valid_pairs).select(
        "pair_id",
        "label",
        is_held_out("pair_id").alias("held_out"),
        text_cosine(start).alias("cosine_before"),
        text_cosine(WordEncoder.read(version)).alias("cosine_after"),
    )


def rebuild_index(
    pairs: DataFrame, old_index: DataFrame, model_folder: str, index_folder: str
) -> Version:
    """Re-encode all texts in `old_index` with an encoder trained on all valid pairs.

    Reuses the encoder in `model_folder` if one exists. The new `index` is written alongside the live
    one and replaces it once complete. Entries with a null text are listed in `without_text`.
    """
    spark = pairs.sparkSession
    model_version = VersionedFolder(spark, model_folder).latest()
    if model_version is None:
        _, model_version = _train_and_save(
            pair_ops.filter_valid_pairs(pairs), model_folder
        )
    version = VersionedFolder(spark, index_folder).draft()
    write_encoded(
        version, described_entries(old_index), WordEncoder.read(model_version)
    )
    n_skipped = version.write(
        "without_text",
        old_index.filter(F.col("text").isNull()).select("transaction_id"),
    ).count()
    if n_skipped:
        log.warning(
            "%d entries have no text to encode; they are listed in %s",
            n_skipped,
            version.path_of("without_text"),
        )
    return version.publish(n_without_text=n_skipped)
