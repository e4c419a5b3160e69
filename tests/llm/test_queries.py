"""Tests for the named queries and the corpus pipeline on sample tables and synthetic edge cases."""

import collections
import hashlib
import os
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
import tokenizers

import corpus_pipeline
from casebook.llm import queries, queries_sql
from tests.helpers import assert_same_rows
from tests.llm.corpus import make_edge_case_rows, generate_text, table, split_words


def write_corpus(spark, data_dir, rows):
    documents = table(spark, rows, clashing=True)
    documents.write.parquet(f"{data_dir}/documents.parquet")
    documents.selectExpr("doc_id", "int(text LIKE '%idiot%') AS toxic").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def join_with_table(df, data_dir, table_name):
    return df.toPandas().merge(
        pd.read_parquet(f"{data_dir}/{table_name}.parquet"), on="doc_id", validate="1:1"
    )


@pytest.mark.parametrize("name", ["exact_duplicates", "repeated_passages"])
def test_queries_match_reference_sql(spark, small_dir, tmp_path, name):
    for data_dir, glob_suffix in (
        (small_dir, ""),
        (write_corpus(spark, tmp_path, make_edge_case_rows()), "/*.parquet"),
    ):
        with duckdb.connect() as connection:
            connection.read_parquet(
                f"{data_dir}/documents.parquet{glob_suffix}"
            ).create_view("documents")
            expected = connection.sql(
                getattr(queries_sql, name.upper())
            ).to_arrow_table()
        assert_same_rows(getattr(queries, name)(spark, data_dir), expected)


def test_trigrams_outperform_unigrams_on_held_out_documents(spark, medium_dir):
    rows = queries.ngram_scores(spark, medium_dir).toPandas()
    assert list(rows.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in rows.doc_id
    ]
    assert set(rows.train_tokens) == {rows.n_tokens[~rows.held_out].sum()}
    assert rows.base_score[rows.held_out].sum() < rows.score[rows.held_out].sum() < 0


def test_language_detection_accuracy_on_held_out_documents(spark, medium_dir):
    rows = join_with_table(
        queries.predicted_languages(spark, medium_dir), medium_dir, "documents"
    ).query("held_out")
    assert (rows.lang_pred == rows.lang).mean() >= 0.98


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_dir
):
    rows = join_with_table(
        queries.toxicity_scores(spark, large_dir), large_dir, "labels"
    ).query("held_out")
    positive_rates = rows.groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.005


def test_texts_without_digits_or_cues_have_no_pii(spark, medium_dir):
    rows = join_with_table(
        queries.pii_spans(spark, medium_dir), medium_dir, "documents"
    )
    assert set(rows.spans[~rows.text.str.contains("[0-9@:=]")]) == {""}
    for row in rows.itertuples():
        pattern_spans = [
            span
            for span in row.spans.split(",")
            if span.startswith(("email", "ip", "card", "phone"))
        ]
        assert len(pattern_spans) == row.n_email + row.n_ip + row.n_card + row.n_phone
        assert (
            hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
            == row.base_sha256
        )
        assert row.spans.count("secret") >= row.text.count("password=")


def test_token_digests_match_reference_tokenizer(spark, small_dir):
    tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    for row in join_with_table(
        queries.token_round_trip(spark, small_dir), small_dir, "documents"
    ).itertuples():
        token_ids = np.array(
            tokenizer.encode(row.text, add_special_tokens=False).ids, "<u4"
        )
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (token_ids, row.text.encode())
        )
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(token_ids),
            *digests,
        )


def test_pipeline_applies_every_stage(spark, tmp_path):
    original = generate_text("original", 2000, 10_000)
    injected_rows = [
        (501, "you stupid idiot"),
        (502, original),
        (503, original),
        (504, f"{original} and more"),
    ]
    data_dir = write_corpus(spark, tmp_path, make_edge_case_rows() + injected_rows)
    tokenized = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()
    *stages, _ = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    )
    assert all(
        stage.dtypes == table(spark, [], clashing=True).dtypes for stage in stages
    )

    non_toxic, exact_deduped, near_deduped, mixed = (
        stage.collect() for stage in stages
    )
    remaining_ids = [
        {row.doc_id for row in rows} & {501, 502, 503, 504}
        for rows in (non_toxic, exact_deduped, near_deduped)
    ]
    assert remaining_ids == [{502, 503, 504}, {503, 504}, {503}]
    assert len(non_toxic) == len(make_edge_case_rows()) + 3
    assert sorted(row.text or "" for row in exact_deduped) == sorted(
        {row.text or "" for row in non_toxic}
    )
    assert (
        set(mixed) <= set(near_deduped)
        and max(collections.Counter(mixed).values()) == 2
    )
    assert sum(len(split_words(row.text)) for row in mixed) > sum(
        len(split_words(row.text)) for row in near_deduped
    )
    assert collections.Counter(row.doc_id for row in tokenized) == collections.Counter(
        row.doc_id for row in mixed
    )
    assert all(
        row.decodes_back and row.n_tokens == len(row.token_ids) for row in tokenized
    )


def test_pipeline_handles_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
