"""Test BPE encoding and decoding against the `tokenizers` library."""

import collections
import os
import random

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casebook.llm import bpe, queries
from tests.llm.corpus import make_edge_case_rows, table

FRAGMENTS = [
    *" \t\n\r\x1c\x85\u00a0\u2003\u3000\u0558aé1!<三😀",
    "  ",
    "'s",
    "'LL",
    "the",
    "aaaa",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_default_tokenizer()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def encode_with_reference(library, texts):
    return [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]


def test_unusual_whitespace_and_special_tokens_match_reference(tokenizer, library):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(3000)]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        library, texts
    )


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text(), min_size=1, max_size=4))
def test_arbitrary_text_matches_reference_and_round_trips(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == encode_with_reference(library, texts)
    assert tokenizer.decode(ids).to_pylist() == texts


def test_decoding_invalid_token_sequences_matches_reference(tokenizer, library):
    rng = random.Random(1)
    sequences = [
        [rng.randrange(rng.choice([256, 51_000])) for _ in range(rng.randrange(9))]
        for _ in range(500)
    ]
    expected = library.decode_batch(sequences, skip_special_tokens=False)
    assert (
        tokenizer.decode(pa.array(sequences, pa.list_(pa.int32()))).to_pylist()
        == expected
    )


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_dataframe_encode_decode_round_trip(spark, tokenizer, library, rows):
    encoded = bpe.encode_documents(table(spark, rows, clashing=True), tokenizer)
    actual = encoded.select(
        "doc_id", "token_ids", bpe.decode_tokens(F.col("token_ids"), tokenizer)
    ).collect()
    texts = [row[1] or "" for row in rows]
    assert collections.Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in actual
    ) == collections.Counter(
        zip(
            (row[0] for row in rows),
            map(tuple, encode_with_reference(library, texts)),
            texts,
        )
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
