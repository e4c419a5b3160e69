"""End-to-end tests for the CLI workflows shown in the README. All payment data is synthetic."""

import json
import re
import shlex
from pathlib import Path

import pytest

from casebook import cli
from casebook.schemas import TRANSACTIONS
from casebook.session import unique_name
from casebook.sources.vector_index import read_index
from casebook.sources.versions import VersionedFolder
from tests import odd_tables
from tests.helpers import (
    assert_same_rows,
    make_dataframe,
    make_payment,
    get_valid_vectors,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> str:
        cli.main(shlex.split(command))
        return capsys.readouterr().out

    return run_command


def test_generate_index_and_query_end_to_end(spark, run, folder):
    table_args = f"--table {unique_name('demo.payments')} --location {folder}/payments"
    assert "holds 300 rows" in run(f"generate {table_args} --rows 300")
    assert "is_fraud" in run(f"explore {table_args}")
    assert "holds 300 rows" in run(
        f"embed-ranges {table_args} --output {folder}/staged --range-size 100"
    )
    assert "rows_kept: 300" in run(
        f"build-index --staged {folder}/staged --output {folder}/index"
    )
    entry = read_index(spark, f"{folder}/index").first()
    for layout in ("approximate", "packed", "reduced"):
        run(
            f"derive --index {folder}/index --layout {layout} --output {folder}/{layout}"
        )
    for index in ("index", "approximate", "packed", "reduced"):
        answer = run(
            f"ask --index {folder}/{index} --template long --text '{entry.text}'"
        )
        assert (
            f"5 nearest past cases. Of its 5 terms it shares 5 with payment {entry.transaction_id},"
            in answer
        )

    run(f"generate {table_args} --rows 400")
    run(f"embed-ranges {table_args} --output {folder}/staged --range-size 100")
    run(f"upsert-index --staged {folder}/staged --index {folder}/index")
    assert read_index(spark, f"{folder}/index").count() == 400


def test_json_map_round_trip_with_tz_aware_source_and_corrupt_file(
    spark, run, tmp_path
):
    payments = make_dataframe(
        spark, [make_payment(i, user_id=i) for i in range(30)], TRANSACTIONS
    )
    tz_aware = payments.selectExpr(
        "* EXCEPT (user_id, txn_ts)", "int(user_id)", "timestamp(txn_ts) AS timestamp"
    )
    tz_aware.write.parquet(f"{tmp_path}/source")
    table_args = f"--table {unique_name('demo.zoned')} --location {tmp_path}/table"
    run(f"load {table_args} --source {tmp_path}/source --time-column timestamp")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/table"), payments)

    run(
        f"embed-ranges {table_args} --output {tmp_path}/staged --range-size 10 --ranges-per-commit 2 --chunk-rows 5"
    )
    (next(tmp_path.glob("staged/*/batches/batch_id=1")) / "broken.parquet").write_text(
        "corrupted for the test"
    )
    merge_output = run(f"merge --source {tmp_path}/staged --output {tmp_path}/index")
    assert (
        "n_vectors: 30" in merge_output
        and "'unreadable': 1" in merge_output
        and "encoder: hashed" in merge_output
    )

    (export_path,) = tmp_path.glob("index/*/id_to_text/*.json")
    expected = {str(i): f"{i} 10.0 food US phone" for i in range(30)}
    assert json.loads(export_path.read_text()) == expected
    run(f"import-maps --source {export_path.parent} --output {tmp_path}/lookup")
    lookup = VersionedFolder(spark, f"{tmp_path}/lookup").current().read("lookup")
    assert dict(lookup.select("id_key", "text").collect()) == expected


def test_train_encoder_derives_missing_pair_ids(spark, run, odd_dir, folder):
    spark.read.parquet(f"{odd_dir}/labeled_pairs.parquet").drop(
        "pair_id"
    ).write.parquet(f"{folder}/pairs")
    assert "loss_after" in run(
        f"train-encoder --source {folder}/pairs --model {folder}/model --derive-ids --epochs 1"
    )


def test_load_update_score_and_justify_end_to_end(spark, run, odd_dir, folder):
    table_name = unique_name("demo.loaded")
    table_args = f"--table {table_name} --location {folder}/table"
    feed_args = f"--source {odd_dir}/transaction_feed.parquet"
    assert "accepted" in run(
        f"load {table_args} --source {odd_dir}/card_transactions.parquet"
    )
    assert "appended 0" not in run(
        f"append {table_args} {feed_args} --quarantine {folder}/aside"
    )
    justify_command = f"justify-feed {feed_args} --index {folder}/index"
    for i, command in enumerate(
        [
            f"upsert {feed_args}",
            "deduplicate",
            f"score --model {folder}/model",
            justify_command,
        ]
    ):
        assert "published" in run(f"{command} {table_args} --output {folder}/{i}")
    assert f"|{spark.table(table_name).count()} " in run(
        f"time-encoders {table_args} --encoders hashed"
    )


def test_merge_stream_and_rebuild_index_end_to_end(spark, run, odd_dir, tmp_path):
    (tmp_path / "staged").mkdir()
    for row in odd_tables.read(odd_dir, "batch_files").to_pylist():
        (tmp_path / "staged" / row["file_name"]).write_bytes(row["file_bytes"])
    run(f"merge --source {tmp_path}/staged --output {tmp_path}/index")
    path_args = f"--index {tmp_path}/index --output {tmp_path}/live --checkpoint {tmp_path}/progress"
    run(f"stream-index --source {odd_dir}/embedding_batches.parquet {path_args}")
    n_live = read_index(spark, f"{tmp_path}/live", "enc-base").count()
    assert n_live > read_index(spark, f"{tmp_path}/index").count()
    source_args = f"--source {odd_dir}/labeled_pairs.parquet"
    assert "encoder: words-" in run(
        f"rebuild-index {source_args} --index {tmp_path}/live --model {tmp_path}/model"
    )
    assert read_index(spark, f"{tmp_path}/live").count() == n_live


@pytest.mark.parametrize(
    "command",
    ["stream-ingest", "stream-counts", "stream-embed", "stream-velocity --windows"],
)
def test_stream_command_processes_available_data_and_exits(
    run, odd_dir, tmp_path, command
):
    run(
        f"{command} --source {odd_dir}/transaction_feed.parquet --output {tmp_path}/out --checkpoint {tmp_path}/at"
    )
    assert any((tmp_path / "out").rglob("*.parquet"))


def test_search_reports_invalid_query_vectors(spark, run, odd_dir, folder):
    queries = odd_tables.read(odd_dir, "query_vectors")
    valid_vectors = get_valid_vectors(queries, "query_id")
    run(f"placeholder-index --output {folder}/index --rows 20")
    run(
        f"search --source {odd_dir}/query_vectors.parquet --index {folder}/index --output {folder}/found --hits 2"
    )
    version = VersionedFolder(spark, f"{folder}/found").current()
    assert sorted(row.query_id for row in version.read("hits").collect()) == sorted(
        [*valid_vectors, *valid_vectors]
    )
    assert version.read("unsearchable").count() == len(queries) - len(valid_vectors)


def test_batch_and_stream_results_match_with_trained_encoder(
    spark, run, odd_dir, folder
):
    assert "loss_after" in run(
        f"train-encoder --source {odd_dir}/labeled_pairs.parquet --model {folder}/encoder"
    )
    run(
        f"embed-texts --source {odd_dir}/vector_index.parquet --output {folder}/index --encoder {folder}/encoder"
    )
    input_args = f"--source {odd_dir}/review_requests.parquet --index {folder}/index --encoder {folder}/encoder"
    run(f"justify {input_args} --output {folder}/batch")
    run(
        f"stream-justify {input_args} --output {folder}/stream --checkpoint {folder}/progress"
    )
    batch = VersionedFolder(spark, f"{folder}/batch").current().read("answers")
    streamed = spark.read.parquet(f"{folder}/stream").select(*batch.columns)
    assert batch.count() > 40 and sorted(batch.collect()) == sorted(streamed.collect())


def test_saved_classifier_labels_descriptions(spark, run, odd_dir, folder):
    input_args = f"--source {odd_dir}/review_requests.parquet --model {folder}/model"
    run(f"train-classifier {input_args}")
    run(f"classify {input_args} --output {folder}/labels")
    assert (
        VersionedFolder(spark, f"{folder}/labels")
        .current()
        .read("labels")
        .filter("score >= 0.5")
        .count()
        > 40
    )
