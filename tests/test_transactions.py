"""Tests for generating, loading and updating the transaction table, including interruptions and reruns."""

import math
from collections import Counter

import numpy as np
import pytest

from casebook.jobs import transactions
from casebook.plans.transactions import generate_transactions
from casebook.schemas import FEED, TRANSACTIONS, SchemaError, subset
from casebook.session import unique_name
from casebook.sources import catalog, synthetic
from casebook.sources.versions import Version, VersionedFolder
from tests import odd_tables
from tests.helpers import (
    NAN,
    assert_same_rows,
    at,
    make_dataframe,
    make_payment,
    to_sorted_rows,
    stopping,
    write_parquet_rows,
)

STORED_ROWS = [
    make_payment(1),
    make_payment(1),
    make_payment(2, amount=NAN, category=""),
    make_payment(-3, user_id=None, country=None),
]
DELIVERED_ROWS = [
    (10, at(2), *make_payment(5, amount=2.0)),
    (11, at(1), *make_payment(5, amount=1.0)),
    (11, at(1), *make_payment(5, amount=1.0)),
    (12, at(1), *make_payment(1, is_fraud=1)),
    (13, at(1), *make_payment(None)),
]


@pytest.fixture
def table() -> str:
    return unique_name("shop.payments")


@pytest.fixture
def filled_table(spark, table, folder) -> str:
    catalog.create_external_table(spark, table, TRANSACTIONS, f"{folder}/table")
    catalog.append(make_dataframe(spark, STORED_ROWS, TRANSACTIONS), table)
    return table


def assert_uniform_distribution(values, n_categories: int) -> None:
    counts = Counter(values)
    probability = 1 / n_categories
    std_dev = math.sqrt(counts.total() * probability * (1 - probability))
    assert len(counts) == n_categories
    assert all(
        abs(count - counts.total() * probability) < 5 * std_dev
        for count in counts.values()
    )


def test_generated_payments_are_uniform_within_their_ranges(spark, table, folder):
    pdf = transactions.generate(spark, table, folder, 60_000).toPandas()
    assert sorted(pdf.transaction_id) == list(range(60_000)) and not pdf.isna().any(
        axis=None
    )
    assert (pdf.user_id.min(), pdf.user_id.max()) == synthetic.USER_ID_RANGE
    assert (
        pdf.amount.between(10, 10_000).all()
        and (pdf.amount == pdf.amount.round(2)).all()
    )
    assert pdf.txn_ts.between(at() - synthetic.PERIOD, at(), "left").all()
    assert abs(pdf.is_fraud.sum() - 300) < 5 * math.sqrt(300)
    assert_uniform_distribution(
        zip(pdf.category, pdf.country, pdf.device_type), 6 * 7 * 3
    )
    assert_uniform_distribution(
        zip((pdf.user_id - 1000) // 900, np.minimum((pdf.amount - 10) // 999, 9)), 100
    )
    assert_uniform_distribution((pdf.txn_ts - at()) // (synthetic.PERIOD / 10), 10)


def test_generation_depends_on_seed_but_not_batch_size_or_interruptions(
    spark, table, folder, odd_dir
):
    n_rows = len(odd_tables.read(odd_dir, "card_transactions"))
    with stopping(catalog, "append", after=1):
        transactions.generate(spark, table, folder, n_rows, batch_size=11)
    assert spark.table(table).count() == 11
    with pytest.raises(ValueError, match="begun with seed 42"):
        transactions.generate(spark, table, folder, n_rows, seed=7)
    resumed_rows = to_sorted_rows(
        transactions.generate(spark, table, folder, n_rows, batch_size=30)
    )
    assert resumed_rows == to_sorted_rows(generate_transactions(spark, odd_dir))
    assert resumed_rows != to_sorted_rows(
        synthetic.generate_payments(spark.range(n_rows).toDF("transaction_id"), seed=7)
    )


def test_interrupted_or_repeated_load_writes_each_row_exactly_once(
    spark, table, tmp_path
):
    reversed_schema = subset(TRANSACTIONS, *reversed(TRANSACTIONS.names))
    source_path = write_parquet_rows(
        tmp_path / "source.parquet", [row[::-1] for row in STORED_ROWS], reversed_schema
    )
    expected = [(*row, True, []) for row in STORED_ROWS[:3]] + [
        (*STORED_ROWS[3], False, ["user_id", "country"])
    ]
    with stopping(catalog, "append", after=1):
        transactions.load(spark, source_path, table, f"{tmp_path}/table")
    for _ in range(2):
        assert_same_rows(
            transactions.load(spark, source_path, table, f"{tmp_path}/table"), expected
        )

    second_source_path = write_parquet_rows(
        tmp_path / "another.parquet", STORED_ROWS[:1], TRANSACTIONS
    )
    with stopping(catalog, "append"):
        transactions.load(spark, second_source_path, table, f"{tmp_path}/table")
    assert_same_rows(
        transactions.load(spark, second_source_path, table, f"{tmp_path}/table"),
        expected + expected[:1],
    )


@pytest.mark.parametrize(
    "amount", ["amount AS total", "CAST(amount AS string) AS amount"]
)
def test_load_fails_on_missing_column_or_wrong_type(spark, table, folder, amount):
    make_dataframe(spark, STORED_ROWS, TRANSACTIONS).selectExpr(
        "* EXCEPT (amount)", amount
    ).write.parquet(f"{folder}/source")
    with pytest.raises(SchemaError, match="amount is"):
        transactions.load(spark, f"{folder}/source", table, f"{folder}/table")


def test_append_new_is_idempotent(spark, filled_table, folder):
    feed_df = make_dataframe(spark, DELIVERED_ROWS, FEED)
    assert_same_rows(
        transactions.append_new(feed_df, filled_table, f"{folder}/aside"),
        [make_payment(5, amount=1.0)],
    )
    assert transactions.append_new(feed_df, filled_table, f"{folder}/aside").isEmpty()
    assert_same_rows(
        spark.table(filled_table), [*STORED_ROWS, make_payment(5, amount=1.0)]
    )
    assert_same_rows(
        VersionedFolder(spark, f"{folder}/aside").current().read("quarantine"),
        DELIVERED_ROWS[-1:],
    )


def test_upsert_is_atomic_and_idempotent(spark, filled_table, folder):
    feed_df = make_dataframe(spark, DELIVERED_ROWS, FEED)
    with stopping(Version, "publish"):
        transactions.upsert(feed_df, filled_table, f"{folder}/merged")
    assert_same_rows(spark.table(filled_table), STORED_ROWS)
    for _ in range(2):
        transactions.upsert(feed_df, filled_table, f"{folder}/merged")
        assert_same_rows(
            spark.table(filled_table),
            [
                *STORED_ROWS[2:],
                make_payment(1, is_fraud=1),
                make_payment(5, amount=2.0),
            ],
        )


def test_upserts_accumulate_when_each_session_registers_table_at_original_location(
    spark, filled_table, folder
):
    for batch in (DELIVERED_ROWS[:3], DELIVERED_ROWS[3:]):
        table = unique_name("shop.forgotten")
        catalog.create_external_table(spark, table, TRANSACTIONS, f"{folder}/table")
        transactions.upsert(
            make_dataframe(spark, batch, FEED), table, f"{folder}/merged"
        )
    assert_same_rows(
        spark.table(table),
        [*STORED_ROWS[2:], make_payment(1, is_fraud=1), make_payment(5, amount=2.0)],
    )
