"""An append-only Parquet log of run metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.session import unique_name


def record_run(metrics: DataFrame, path: str) -> DataFrame:
    """Append `metrics` with a new `run_id` and the current timestamp, then read this run's rows back."""
    run_id = unique_name("run")
    run_df = metrics.select(
        F.lit(run_id).alias("run_id"), F.current_timestamp().alias("recorded_at"), "*"
    )
    run_df.write.mode("append").parquet(path)
    log_df = metrics.sparkSession.read.schema(run_df.schema).parquet(path)
    return log_df.filter(F.col("run_id") == run_id).select(*metrics.columns)
