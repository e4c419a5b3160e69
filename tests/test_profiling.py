"""Test that approximate profiling statistics stay within their error bounds."""

import random

import numpy as np
import pytest

from casebook.operators.profiling import monthly_users
from casebook.plans import profiling
from casebook.plans.inputs import read_transactions
from casebook.schemas import TRANSACTIONS
from tests.helpers import (
    assert_same_rows,
    at,
    make_payment,
    run_sql,
    write_parquet_rows,
)


@pytest.fixture(params=["odd", "many"])
def data_dir(request, odd_dir, tmp_path) -> str:
    if request.param == "odd":
        return odd_dir
    rng = random.Random(1)
    rows = [
        make_payment(
            n,
            user_id=rng.randrange(90_000),
            amount=rng.lognormvariate(4, 2),
            txn_ts=at(n),
            is_fraud=n % 9 // 8,
        )
        for n in range(60_000)
    ]
    write_parquet_rows(tmp_path / "card_transactions.parquet", rows, TRANSACTIONS)
    return str(tmp_path)


def test_quantiles_are_observed_amounts_within_rank_error_bound(spark, data_dir):
    groups = run_sql(
        data_dir,
        """SELECT category, is_fraud, list(amount ORDER BY amount) AS amounts FROM card_transactions
           WHERE isfinite(amount) AND is_fraud IN (0, 1) GROUP BY ALL""",
    ).to_pylist()
    actual = {
        (row.category, row.is_fraud): row
        for row in profiling.approx_amount_quantiles(spark, data_dir).collect()
    }
    assert len(actual) == len(groups)
    for group in groups:
        row, amounts = actual[group["category"], group["is_fraud"]], np.array(
            group["amounts"]
        )
        assert row.n_rows == len(amounts) and row.p50 <= row.p90 <= row.p99
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = np.flatnonzero(amounts == value) + 1
            assert (
                np.abs(ranks - quantile * len(amounts)).min()
                <= 0.001 * len(amounts) + 1
            )


def test_monthly_user_estimates_are_within_five_percent(spark, data_dir):
    months = run_sql(
        data_dir,
        """SELECT date_trunc('month', txn_ts)::DATE AS month_start, count(*) AS n_rows,
                  count(DISTINCT user_id) AS n_users, count(DISTINCT user_id) FILTER (is_fraud = 1) AS n_fraud_users
           FROM card_transactions GROUP BY ALL""",
    ).to_pylist()
    actual = {
        row.month_start: row
        for row in profiling.approx_monthly_users(spark, data_dir).collect()
    }
    assert len(actual) == len(months)
    for month in months:
        row = actual[month["month_start"]]
        assert row.n_rows == month["n_rows"]
        assert [row.n_users, row.n_fraud_users] == pytest.approx(
            [month["n_users"], month["n_fraud_users"]], rel=0.05
        )


def test_user_estimates_are_unaffected_by_duplicates_and_row_order(spark, data_dir):
    payments = read_transactions(spark, data_dir)
    duplicated = payments.union(payments).repartition(5)
    assert_same_rows(
        monthly_users(duplicated).drop("n_rows"), monthly_users(payments).drop("n_rows")
    )
