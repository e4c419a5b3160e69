"""Tests for physical execution: scan pushdown, shuffles and data skew handling."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook import plans, session
from casebook.operators import graph, keyed, skew, velocity
from casebook.operators.sizing import count_if_small


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(query_name: str) -> str:
        plans.get_query_registry()[query_name](spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def configure(spark):
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def burst(spark, configure) -> DataFrame:
    """Return synthetic payments, a third from one user within a minute, and force shuffle joins to mimic large tables."""
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "16")
    return spark.range(30_000).selectExpr(
        "id AS transaction_id",
        "IF(id % 3 = 0, 0, id) AS user_id",
        "TIMESTAMP_NTZ'2025-01-01' + id * INTERVAL '0.001' SECOND AS txn_ts",
        "chr(65 + id % 7) AS country",
    )


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count(df.columns[-1]))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_country_count_avoids_skew_on_user_burst(burst):
    assert largest_task_share(velocity.with_country_count(burst)) < 0.12


def test_group_size_avoids_skew_on_hot_key(burst):
    assert (
        largest_task_share(
            keyed.with_group_size(burst, "user_id", "transaction_id", "size")
        )
        < 0.12
    )


def test_salted_lookup_avoids_skew_on_hot_key(burst):
    joined = skew.salted_lookup(
        burst, burst.groupBy("user_id").count(), "user_id", F.col("transaction_id")
    )
    assert (
        largest_task_share(joined) < 0.12
        and joined.filter("count = 10000").count() == 10_000
    )


def test_upsert_avoids_skew_on_hot_key_in_changed_block(burst, monkeypatch):
    monkeypatch.setattr(keyed, "_MOST_BLOCKS", 1)
    merged = keyed.upsert_rows(burst, burst.filter("transaction_id % 3 = 1"), "user_id")
    assert largest_task_share(merged) < 0.12
    assert dict(merged.groupBy("outcome").count().collect()) == {
        "kept": 20_000,
        "updated": 10_000,
    }


def test_only_changed_id_blocks_are_selected_for_shuffle(burst, monkeypatch):
    monkeypatch.setattr(keyed, "_MOST_BLOCKS", 10)
    splits = keyed.split_by_change(
        burst,
        burst.filter("transaction_id BETWEEN 300 AND 600"),
        F.col("transaction_id"),
    )
    assert [split.count() for split in splits] == [30_000 - 512, 512]


def test_hub_node_edges_are_salted(burst, capsys):
    nodes = burst.selectExpr("transaction_id", "transaction_id = 0 AS known_fraud")
    risks = graph.propagate_risk(
        nodes, burst.withColumnRenamed("user_id", "neighbour_id"), steps=2
    )
    assert risks.filter("risk = 1").count() == 10_000
    risks.explain()
    partition_keys = re.findall(
        r"hashpartitioning\(neighbour_id#\w+, (\w+)", capsys.readouterr().out
    )
    assert set(partition_keys) == {"salt"}


def test_broadcast_size_check_enforces_row_and_byte_limits(spark):
    texts = spark.range(10).select("id", F.repeat(F.lit("x"), 1000).alias("text"))
    assert count_if_small(texts) == 10
    assert count_if_small(texts, max_rows=9) is None
    assert count_if_small(texts, max_bytes=10_000) is None


def test_work_dir_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert session.new_work_dir(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(cluster_session)
