"""Tests for embedding the transaction table: restarts, pluggable encoders and round trips."""

from dataclasses import dataclass

import numpy as np
import pytest
from casebook.jobs import indexing
from casebook.plans.inputs import payments_in_catalog
from casebook.schemas import DIMENSION, TRANSACTIONS
from casebook.sources import catalog
from casebook.sources.tables import read_table
from casebook.sources.vector_index import INDEX
from tests.helpers import NAN, assert_same_rows


@dataclass(frozen=True)
class LengthEncoder:
    """Stub encoder that fills each embedding with the text length, or NaN if the text contains `fails_on`."""

    fails_on: str = "no text has this"
    name: str = "length"
    dimension: int = DIMENSION

    def load(self):
        return lambda texts: [
            [NAN if self.fails_on in text else len(text)] * DIMENSION
            for text in texts.to_pylist()
        ]


@pytest.fixture(scope="module")
def table(spark, odd_dir):
    with payments_in_catalog(spark, odd_dir) as table_name:
        yield table_name


def test_placeholder_index_is_uniform_and_deterministic(spark, folder):
    first, second = (
        indexing.build_placeholder_index(spark, folder, 50).read(INDEX)
        for _ in range(2)
    )
    embeddings = np.array([row.embedding for row in first.collect()])
    assert (
        embeddings.shape == (50, DIMENSION)
        and 0 <= embeddings.min()
        and embeddings.max() < 1
    )
    assert embeddings.mean() == pytest.approx(0.5, abs=0.02)
    assert_same_rows(first, second)
