"""Test that streaming results are unaffected by micro-batch boundaries and query restarts."""

import functools
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from casebook.schemas import FEED
from casebook.sources.tables import read_table, stream_parquet
from casebook.streaming import feed, vectors, velocity
from tests.helpers import assert_same_rows, at, make_payment, write_parquet_rows

N_CHUNKS = 3


@pytest.fixture
def folders(folder) -> tuple[str, str]:
    return f"{folder}/output", f"{folder}/checkpoint"


def start_with_batch_replay(start_query, stream, process_batch, *args, **kwargs):
    return start_query(
        stream,
        lambda batch: [process_batch(batch), process_batch(batch)],
        *args,
        **kwargs,
    )


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write a synthetic feed where two users often change country, with delays up to and beyond the lateness limit."""
    folder, rows = tmp_path_factory.mktemp("busy"), []
    for i in range(150):
        country = ("US", "jp", None, "DE", "US", "US", "NG")[i % 7]
        delay = (0, 10, 3, 10.5, 9)[i % 5]
        payment = make_payment(i, user_id=i % 3 // 2, txn_ts=at(i / 2), country=country)
        rows.append((i, at(i / 2 + delay), *payment))
    rows.append((150, at(20), *make_payment(150, user_id=None, txn_ts=at(20))))
    write_parquet_rows(
        folder / "transaction_feed.parquet",
        sorted(rows * 2, key=lambda row: row[1]),
        FEED,
    )
    return str(folder)


def test_provisional_alerts_are_recomputed_when_late_data_arrives(
    spark, folders, tmp_path
):
    def process_events(*events: tuple[int, int, str]) -> DataFrame:
        rows = [
            (
                arrival_minute,
                at(arrival_minute),
                *make_payment(arrival_minute, txn_ts=at(event_minute), country=country),
            )
            for arrival_minute, event_minute, country in events
        ]
        write_parquet_rows(tmp_path / "source" / f"{rows[0][0]}.parquet", rows, FEED)
        alerts = velocity.watch_payments(
            stream_parquet(spark, f"{tmp_path}/source", FEED), *folders
        )
        return alerts.select("delivery_id", "n_countries")

    assert_same_rows(process_events((0, 0, "US"), (2, 2, "JP"), (3, 3, "DE")), [(3, 3)])
    assert_same_rows(process_events((5, 1, "NG"), (60, 60, "US")), [(2, 3), (3, 4)])
