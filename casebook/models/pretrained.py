"""Optional pretrained neural models. They require `torch` and `transformers` on the executors."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def task_device() -> str:
    """Return the GPU assigned to this task (see `spark.task.resource.gpu.amount`), falling back to the CPU."""
    task_context = TaskContext.get()
    gpu = task_context.resources().get("gpu") if task_context else None
    return f"cuda:{gpu.addresses[0]}" if gpu else "cpu"


def load_pipeline(task: str, model: str) -> Callable:
    """Load `model` on this task's device, using half precision on a GPU."""
    try:
        import transformers
    except ImportError as error:
        raise ImportError(
            f"{model} needs the transformers package on every executor"
        ) from error
    device = task_device()
    dtype = "float32" if device == "cpu" else "float16"
    return transformers.pipeline(task, model=model, device=device, torch_dtype=dtype)


def predict_label(
    model: str, text: Column | str = "text", batch_size: int = 32
) -> Column:
    """Classify `text` with a pretrained model, returning a struct of `label` and `score`."""
    prediction_type = pa.struct([("label", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("label string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classify = load_pipeline("text-classification", model)
        for texts in batches:
            yield pa.array(
                classify(texts.to_pylist(), batch_size=batch_size), prediction_type
            )

    return predict(text)
