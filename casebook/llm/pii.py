"""PII detection with a skip-chain conditional random field (CRF).

Validated patterns fix the labels of the tokens they cover. The CRF labels the rest: names, secrets and
numbers in formats that no pattern covers. Skip edges propagate a label from one mention to all others, so a
name is also detected without a preceding title, and a password when it is repeated without context.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.arrow import to_matrix, to_vectors
from casebook.llm.fitting import fit_map_estimate
from casebook.llm.pii_graph import KINDS, OUTSIDE, GraphBuilder, Nodes, prior_weights
from casebook.llm.pii_patterns import Span, find_spans
from casebook.llm.skip_chain import Graph, Weights, loss_gradient, propagate_beliefs
from casebook.llm.texts import map_texts, row_key, text_or_empty

MAX_EXAMPLES = 2048

_TRAINING_TASKS = 16
_STEPS = 30
_PRIOR_STD = 0.7
# Limits memory use: a table of numbers produces one node per two characters, at about 1 KB per node.
_CHUNK_BYTES = 2**19
_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)


def _label_texts(
    texts: list[str], builder: GraphBuilder, weights: Weights
) -> tuple[list[list[Span]], Graph, Nodes, np.ndarray]:
    """Return each text's validated pattern spans, the combined graph, its nodes and their most likely labels."""
    matches = [find_spans(text) for text in texts]
    fixed_spans = [
        [(start, OUTSIDE, end) for start, _, end in invalid] + valid
        for valid, invalid in matches
    ]
    graph, nodes = builder.build(texts, fixed_spans)
    beliefs, _ = propagate_beliefs(graph, weights, nodes.known)
    return [valid for valid, _ in matches], graph, nodes, beliefs.argmax(axis=0)


def fit_crf(documents: DataFrame, max_examples: int = MAX_EXAMPLES) -> Weights:
    """Adapt the prior weights to a corpus, using a hash-based sample of at most `max_examples` full texts.

    No annotation is needed: pseudo-labels come from the patterns and, for the remaining tokens, from the prior
    CRF. The model learns to predict them without the patterns. Each task fits a shard of the sample, and the
    resulting weights are averaged. Empty input returns the prior weights.
    """
    builder, prior = GraphBuilder(), prior_weights()

    def fit_shard(examples: pa.Table) -> pa.Table:
        _, graph, _, labels = _label_texts(
            sorted(examples["text"].to_pylist()), builder, prior
        )

        def compute_gradient(flat_weights: np.ndarray) -> np.ndarray:
            return loss_gradient(graph, prior.shaped(flat_weights), labels).flat()

        fitted = fit_map_estimate(compute_gradient, prior.flat(), _PRIOR_STD, _STEPS)
        return pa.table(
            {"trainer": examples["trainer"][:1], "weights": to_vectors(fitted[None])}
        )

    texts = documents.select(
        F.xxhash64(row_key()).alias("draw"), text_or_empty().alias("text")
    )
    sampled_hashes = texts.select("draw").orderBy("draw").limit(max_examples)
    examples = texts.join(F.broadcast(sampled_hashes), "draw", "semi").distinct()
    shards = examples.withColumn(
        "trainer", F.pmod("draw", F.lit(_TRAINING_TASKS))
    ).repartition(_TRAINING_TASKS, "trainer")
    fitted = (
        shards.groupBy("trainer")
        .applyInArrow(fit_shard, "trainer long, weights array<double>")
        .toArrow()
    )
    return (
        prior.shaped(to_matrix(fitted.sort_by("trainer")["weights"]).mean(axis=0))
        if len(fitted)
        else prior
    )


def detect_pii(documents: DataFrame, weights: Weights | None = None) -> DataFrame:
    """Add a `spans` column with the `kind`, `start`, `end` and `by_pattern` of each detection in the full `text`.

    Offsets are in code points, and `end` is exclusive. Spans are sorted by start, then by kind in `KINDS`
    order. Every validated pattern match is a span, and CRF-predicted spans never overlap them. Null or empty
    texts have no spans. No other column is read, so identical texts get identical spans.

    Empty input gives empty output. An existing `spans` column is replaced; all other columns are preserved.
    """
    builder, weights = GraphBuilder(), weights or prior_weights()

    def detect_spans(texts: pa.Array) -> pa.Array:
        pattern_spans, _, nodes, labels = _label_texts(
            texts.to_pylist(), builder, weights
        )
        spans = [[(*span, True) for span in text_spans] for text_spans in pattern_spans]
        labels[nodes.known >= 0] = OUTSIDE
        continues_span = nodes.follows & (labels == np.roll(labels, 1))
        first_nodes = np.flatnonzero((labels != OUTSIDE) & ~continues_span)
        last_nodes = np.flatnonzero((labels != OUTSIDE) & ~np.roll(continues_span, -1))
        for text_index, *span in zip(
            nodes.text[first_nodes],
            nodes.start[first_nodes],
            labels[first_nodes],
            nodes.end[last_nodes],
        ):
            spans[text_index].append((*span, False))
        rows = [
            [
                (KINDS[kind], start, end, by_pattern)
                for start, kind, end, by_pattern in sorted(text_spans)
            ]
            for text_spans in spans
        ]
        return pa.array(rows, pa.list_(_SPAN))

    return_type = "array<struct<kind string, start int, end int, by_pattern boolean>>"
    return documents.withColumn(
        "spans", map_texts(detect_spans, return_type, _CHUNK_BYTES)
    )
