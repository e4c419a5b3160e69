"""Tests for PII patterns, belief propagation and end-to-end detection. All names, numbers and passwords are fake."""

import itertools
import random
import re

import numpy as np
import pytest

from casebook.llm import pii, pii_graph, pii_patterns, skip_chain
from tests.llm.corpus import make_edge_case_rows, generate_text, table

SAMPLE_PII_TEXT = (
    "Zorvin wrote. Then Dr. Anna Zorvin paid with 4111 1111 1111 1111 from 10.0.0.1 😀 and a.z@mail.example.com. "
    'Order 4111111111111112 has password = "tulipwood". Then ZORVIN typed tulipwood. Tel: 555 0199.'
)


def is_luhn_valid(digits):
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def find_reference_spans(text):
    rules = [
        (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
    ]
    return sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    )


def collect_detected_pii(spark, texts, weights=None):
    rows = (
        pii.detect_pii(table(spark, enumerate(texts)), weights)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in rows
    ]


def test_patterns_match_reference_regexes():
    rng, seen_kinds = random.Random(0), set()
    parts = [
        "1",
        "25",
        "0255",
        "256",
        "4111",
        "555 ",
        "1.2.",
        ".",
        ".",
        " ",
        "-",
        "+",
        "(",
        "@",
        "a",
        "b.c",
        "_",
        "é",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(30)))
        assert pii_patterns.find_spans(text)[0] == (
            expected := find_reference_spans(text)
        )
        seen_kinds.update(kind for _, kind, _ in expected)
    assert seen_kinds == {0, 1, 2, 3}


def test_long_character_runs_are_scanned_in_linear_time():
    valid_spans, _ = pii_patterns.find_spans(
        f"{'a' * 10**6} @ {'1' * 10**6} {'0' * 5000}.1.1.1"
    )
    assert valid_spans == [(2_000_004, 1, 2_005_010)]


def test_loss_gradient_matches_finite_differences_on_tree():
    rng = np.random.default_rng(0)
    endpoints = np.array([[0, 1, 0, 3], [1, 2, 3, 4]])
    edge_types = np.array([0, 0, 1, 0])
    graph = skip_chain.Graph(
        rng.integers(0, 4, (2, 5)), rng.random((2, 5)), endpoints, edge_types
    )
    weights = skip_chain.Weights(rng.normal(size=(3, 4)), np.array([-0.7, 2.0]))
    labels = np.array([0, 2, 2, 0, 1])

    def compute_loss(params):
        feature_weights, edge_weights = weights.shaped(params)

        def score(labeling):
            same_label = labeling[endpoints[0]] == labeling[endpoints[1]]
            return (
                feature_weights[labeling, graph.features] * graph.values
            ).sum() + edge_weights[edge_types] @ same_label

        all_scores = [
            score(np.array(labeling))
            for labeling in itertools.product(range(3), repeat=5)
        ]
        return np.logaddexp.reduce(all_scores) - score(labels)

    params = weights.flat()
    expected = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-5
        for step in np.eye(len(params)) * 1e-5
    ]
    assert skip_chain.loss_gradient(graph, weights, labels).flat() == pytest.approx(
        expected, abs=0.01
    )


def test_skip_edges_propagate_labels_to_distant_mentions(spark):
    assert collect_detected_pii(spark, [SAMPLE_PII_TEXT])[0] == [
        ("name", "Zorvin"),
        ("name", "Anna Zorvin"),
        ("card", "4111 1111 1111 1111"),
        ("ip", "10.0.0.1"),
        ("email", "a.z@mail.example.com"),
        ("secret", "tulipwood"),
        ("name", "ZORVIN"),
        ("secret", "tulipwood"),
        ("phone", "555 0199"),
    ]
    feature_weights, edge_weights = pii_graph.prior_weights()
    (no_skip_spans,) = collect_detected_pii(
        spark,
        [SAMPLE_PII_TEXT],
        skip_chain.Weights(feature_weights, np.append(edge_weights[:-1], 0)),
    )
    assert [span for span in no_skip_spans if span[0] in ("name", "secret")] == [
        ("name", "Anna Zorvin"),
        ("secret", "tulipwood"),
    ]


def test_spelling_variants_share_label(spark):
    text = "Munoz came. Then Sra. Muñoz spoke, and MUÑOZ signed, but Munos did not. Telefono: 555-0199 or 555.0199"
    assert collect_detected_pii(spark, [text])[0] == [
        *(("name", name) for name in ("Munoz", "Muñoz", "MUÑOZ")),
        *(("phone", number) for number in ("555-0199", "555.0199")),
    ]


def test_detects_access_keys_without_context_cues(spark):
    # These keys are fake; they only match the format of real ones.
    keys = [
        f"AKIA{'X7' * 8}",
        f"ghp_{'madeup' * 6}",
        f"xoxb-12-{'Ab3' * 6}",
        "eyJhbGciOi.eyJzdWIiOi.bWFkZXVw",
    ]
    clean_text = f"ASIA-PACIFIC-COOPERATION met at commit {'3fa9' * 10} on Donaudampfschifffahrtsgesellschaft"
    texts = [*(f"she pasted {key} there" for key in keys), keys[0], clean_text]
    expected = [*([("secret", key)] for key in (*keys, keys[0])), []]
    fitted_weights = pii.fit_crf(table(spark, enumerate(texts)))
    assert (
        collect_detected_pii(spark, texts)
        == collect_detected_pii(spark, texts, fitted_weights)
        == expected
    )


def test_cue_propagates_to_all_mentions_in_same_document_only(spark):
    mentions = "and Quillan said so. The end, " * 400
    assert (
        collect_detected_pii(spark, [f"{mentions} said Mrs Quillan", mentions] * 4)
        == [[("name", "Quillan")] * 401, []] * 4
    )


def test_training_learns_token_shapes_and_preserves_cues(spark):
    rows = [
        (i, f"Please write to person{i}@example.org today. We Are Here, room {i}")
        for i in range(800)
    ]
    texts = [
        "write to zoë.müller@exämple.öst today",
        "We Are Here, room 12",
        "ask Mr Zorvin, yes Zorvin",
    ]
    assert collect_detected_pii(spark, texts)[0] == []
    assert collect_detected_pii(spark, texts, pii.fit_crf(table(spark, rows))) == [
        [("email", "zoë.müller@exämple.öst")],
        [],
        [("name", "Zorvin")] * 2,
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [*make_edge_case_rows(), (1, f"{generate_text(1, 30_000)} x@y.zz")],
        [(1, None)],
        [],
    ],
)
def test_handles_edge_case_and_empty_tables(spark, rows):
    documents = table(spark, rows, clashing=True)
    results = pii.detect_pii(documents, pii.fit_crf(documents)).collect()
    spans = [
        [(span.start, pii_graph.KINDS.index(span.kind), span.end) for span in row.spans]
        for row in results
    ]
    assert spans == [
        find_reference_spans(row[1] or "") if len(row[1] or "") != 100_000 else []
        for row in rows
    ]
