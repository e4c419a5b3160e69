"""Test the pretrained model adapters using stub packages that echo their call arguments."""

import pytest
from casebook.models.pretrained import predict_label

STUB_MODULES = {
    "sentence_transformers": """
class SentenceTransformer:
    def __init__(self, model, device):
        self.traits = [len(model), len(device)]

    def encode(self, texts, batch_size, show_progress_bar):
        return [[len(text), batch_size, *self.traits] * 96 for text in texts]
""",
    "transformers": """
def pipeline(task, model, device, torch_dtype):
    def classify(texts, batch_size):
        return [{"label": f"{model} on {device}", "score": 1 / len(text)} for text in texts]

    def generate(prompts, **options):
        return [[{"generated_text": f"{prompt} {model} {torch_dtype} {options}"}] for prompt in prompts]

    return {"text-classification": classify, "text-generation": generate}[task]
""",
}


@pytest.fixture(scope="module", autouse=True)
def stand_ins(spark, tmp_path_factory):
    stub_dir = tmp_path_factory.mktemp("packages")
    for name, source in STUB_MODULES.items():
        (stub_dir / f"{name}.py").write_text(source)
        spark.sparkContext.addPyFile(str(stub_dir / f"{name}.py"))


@pytest.fixture
def texts(spark):
    return spark.createDataFrame([("gold",), ("a",)], "text string")


def test_pretrained_classifier_labels_each_text(texts):
    predictions = [
        tuple(prediction)
        for (prediction,) in texts.select(predict_label("small")).collect()
    ]
    assert predictions == [("small on cpu", 0.25), ("small on cpu", 1)]
