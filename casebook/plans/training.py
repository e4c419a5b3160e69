"""Queries that prepare labelled pairs and train encoders on them."""

from pyspark.sql import DataFrame, SparkSession

from casebook.jobs import retraining as jobs
from casebook.models.encoders import HashedEncoder, text_cosine
from casebook.operators import pairs
from casebook.operators.sizing import spread
from casebook.session import new_work_dir
from casebook.sources.tables import read_table
from casebook.sources.vector_index import INDEX


def prepare_training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every labelled pair with its label cast to float32 and its validation status."""
    version = jobs.prepare_pairs(
        read_table(spark, data_dir, "labeled_pairs"), new_work_dir(spark, "pairs")
    )
    return version.read("accepted").union(version.read("quarantine"))


def pair_cosines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid pair's cosine similarity with the hashed encoder and its squared error against the label."""
    valid_pairs = spread(
        pairs.filter_valid_pairs(read_table(spark, data_dir, "labeled_pairs"))
    )
    scored = valid_pairs.select(
        "pair_id", "label", text_cosine(HashedEncoder()).alias("cosine")
    )
    return scored.withColumn("squared_error", pairs.squared_error())


def pair_cosine_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hashed encoder's cosine loss over all valid pairs as the baseline for retraining."""
    labelled_pairs = read_table(spark, data_dir, "labeled_pairs")
    return jobs.measure_loss(
        labelled_pairs, HashedEncoder(), new_work_dir(spark, "run_metrics")
    ).drop("encoder")


def shuffled_minibatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid pair a deterministic shuffle position and a minibatch of up to 32 pairs."""
    version = jobs.write_minibatches(
        read_table(spark, data_dir, "labeled_pairs"), new_work_dir(spark, "minibatches")
    )
    return version.read("batches").select(
        "pair_id", "shuffle_position", "batch_no", "batch_size"
    )


def retrain_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an encoder on the training split and return each valid pair's cosine similarity before and after."""
    return jobs.retrain_encoder(
        read_table(spark, data_dir, "labeled_pairs"), new_work_dir(spark, "encoder")
    )


def rebuild_index_after_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode the index with a retrained encoder so that stored and query vectors share an embedding space."""
    labelled_pairs, index = (
        read_table(spark, data_dir, name) for name in ("labeled_pairs", "vector_index")
    )
    work_dir = new_work_dir(spark, "rebuilt")
    return jobs.rebuild_index(
        labelled_pairs, index, f"{work_dir}/encoder", f"{work_dir}/index"
    ).read(INDEX)
