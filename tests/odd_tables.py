"""Small edge-case tables with nulls, duplicates, ties, extreme values and a hot key in a third of the rows.

All payments, texts and model answers are synthetic, and the malformed records are intentional.
"""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from casebook.schemas import DIMENSION
from casebook.sources.tables import TABLES
from tests.helpers import INF, NAN, at, to_parquet_bytes, vector, write_parquet_rows

TEXTS = (
    "bought food in US",
    "Bought FOOD in us",
    "paid for travel in JP by phone",
    "crypto crypto crypto",
    "  padded  twice ",
    'braces {examples} {transaction} "quoted" \\ ; done',
    "line\nbreak\tand tab",
    "café café 支付 \U0001f4b3",
    "  ",
    "long " * 3000 + "tail",
    "",
    None,
)
_IDS = (
    -400_001,
    -200_000,
    -7,
    *range(40),
    199_999,
    200_000,
    399_999,
    400_000,
    1_000_000,
    100_000_000,
    2**40,
)
_AMOUNTS = (40.0, 12.35, 0.0, -3.5, 5e-4, 1.25e7, 2e23, 9999.99, NAN, INF, None)
_CATEGORIES = ("food", "food", "Food", "travel", " travel", "gift card", "", None)
_COUNTRIES = ("US", "us ", "JP", "DE", "NG", "ß", " ", None)
_INVALID_VECTORS = (
    [],
    [1.0] * 128,
    vector(1) + [0.0],
    vector(NAN),
    vector(1, INF),
    vector(1, None),
)


def _random_payment(draw: random.Random) -> tuple:
    txn_ts = at(
        draw.choice((0, 0, 1, 4, 5, 5, 9, 10, 17, 60, -44_640)),
        draw.choice((0, 0, 0, 1, -1)),
    )
    return (
        draw.choice((1000, 1000, 1000, 1001, 1002, -1, None)),
        draw.choice(_AMOUNTS),
        draw.choice(_CATEGORIES),
        None if draw.random() < 0.08 else txn_ts,
        draw.choice(_COUNTRIES),
        draw.choice(("phone", "phone", "kiosk", "", None)),
        draw.choice((0, 0, 0, 0, 0, 1, -1, None)),
    )


def _random_id(draw: random.Random) -> int:
    return 7 if draw.random() < 1 / 3 else draw.choice(_IDS)


def _random_vector(draw: random.Random) -> list:
    """Sample a vector from a coarse grid to force distance ties. About a third are identical and some are invalid."""
    if draw.random() < 0.12:
        return draw.choice(_INVALID_VECTORS)
    if draw.random() < 1 / 3:
        return vector(1, 0.5)
    return vector(
        draw.choice((0, 1, 2)), draw.randrange(6) / 8, draw.choice((0, 0, 0.125))
    )


def transactions(draw: random.Random) -> list[tuple]:
    rows = [(_random_id(draw), *_random_payment(draw)) for _ in range(220)]
    return [*rows, *rows[:20], (41, *[None] * 7)]


def feed(draw: random.Random) -> list[tuple]:
    """Generate feed events sorted by arrival time, including duplicate deliveries."""
    rows = []
    for i in range(160):
        payment = _random_payment(draw)
        delay = draw.choice(
            (at(0), at(1), at(7), at(10), at(10, 1), at(0, -1), at(3000))
        ) - at(0)
        transaction_id = draw.choice((_random_id(draw), 500 + i, 501, None))
        rows.append((i, (payment[3] or at(2)) + delay, transaction_id, *payment))
    return sorted(rows + rows[::9], key=lambda row: row[1])


def index(draw: random.Random) -> list[tuple]:
    encoders = ("enc-base", "enc-base", "enc-old")
    return [
        (txn_id, draw.choice(TEXTS), _random_vector(draw), draw.choice(encoders))
        for txn_id in (*_IDS, 41, 77, 78)
    ]


def staged(draw: random.Random) -> list[tuple]:
    return [
        (
            draw.choice((_random_id(draw), _random_id(draw), 600 + i % 7, None)),
            draw.choice(TEXTS),
            draw.choice(
                (
                    *[_random_vector(draw)] * 8,
                    vector(0.1, -0.0),
                    vector(0.1, 0.0),
                    vector(1e39),
                    None,
                )
            ),
            i // 8,
            i % 8,
        )
        for i in range(96)
    ]


def staged_files(draw: random.Random) -> list[tuple]:
    rows = [row[:3] for row in staged(draw)]
    files = [(f"batch_{i}.parquet", to_parquet_bytes(rows[i::12])) for i in range(12)]
    return [
        *files,
        ("batch_cut.parquet", files[0][1][:-9]),
        ("batch_none.parquet", b""),
        ("run.log", b"done"),
    ]


def wide(draw: random.Random) -> list[tuple]:
    vectors = [
        embedding
        for embedding in (_random_vector(draw) for _ in range(60))
        if len(embedding) == DIMENSION
    ]
    return [(draw.choice((_random_id(draw), 900)), *embedding) for embedding in vectors]


def text_maps(draw: random.Random) -> list[tuple]:
    valid = [
        json.dumps({str(_random_id(draw)): draw.choice(TEXTS) for _ in range(12)})
        for _ in range(5)
    ]
    edge_cases = [
        '{"1": "first", "1": "last", "0012": "a", "12.0": "b", "nan": "c", "-0": "d", "2": 5, "3": {"4": "e"}}'
    ]
    invalid = ["", "{}", '[{"5": "wrapped"}]', valid[0][:-3], '{"6": "x"} junk', "null"]
    return list(enumerate(valid + edge_cases + invalid))


def requests(draw: random.Random) -> list[tuple]:
    texts = (*TEXTS, *[TEXTS[0]] * 5)
    return [
        (i, at(draw.randrange(4)), draw.choice(texts), draw.choice((0, 1, 2, None)))
        for i in range(60)
    ]


def questions(draw: random.Random) -> list[tuple]:
    vectors = [
        vector(),
        vector(2, 1),
        vector(1, 0.5),
        vector(NAN),
        [1.0],
        *(_random_vector(draw) for _ in range(12)),
    ]
    encoders = ("enc-base", "enc-old", "enc-unknown")
    return [
        (i, draw.choice(TEXTS[:-1]), embedding, draw.choice(encoders))
        for i, embedding in enumerate(vectors)
    ]


def answers(draw: random.Random) -> list[tuple]:
    outputs = (
        "Why? Odd hour.",
        "Why?Why? twice　",
        "why? lower",
        "WhWhy?y? inner",
        "Why?",
        "​\x1f",
        "",
        None,
    )
    return [
        (
            i,
            draw.choice((1, 1, i // 2, 999, None)),
            draw.choice(("Why?", "Why?", "")),
            draw.choice(outputs),
        )
        for i in range(50)
    ]


def pairs(draw: random.Random) -> list[tuple]:
    labels = (0.0, 0.1, 0.5, 0.9, 1.0, -1.0, 1.0000000001, 5.0, NAN, None)
    return [
        (pair_id, draw.choice(TEXTS), draw.choice(TEXTS), draw.choice(labels))
        for pair_id in range(-3, 150)
    ]


_BUILDERS = {
    "card_transactions": transactions,
    "transaction_feed": feed,
    "vector_index": index,
    "embedding_batches": staged,
    "batch_files": staged_files,
    "wide_embeddings": wide,
    "text_map_files": text_maps,
    "review_requests": requests,
    "query_vectors": questions,
    "model_answers": answers,
    "labeled_pairs": pairs,
}


def write_all_tables(data_dir: Path) -> None:
    """Write all edge-case tables to `data_dir` as Parquet files."""
    for name, builder in _BUILDERS.items():
        write_parquet_rows(
            data_dir / f"{name}.parquet", builder(random.Random(name)), TABLES[name]
        )


def read(data_dir: str, name: str) -> pa.Table:
    """Read a table from `data_dir` with PyArrow, without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet")
