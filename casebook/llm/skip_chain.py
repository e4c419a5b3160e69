"""Inference and training for a pairwise conditional random field (CRF) using loopy belief propagation.

A node's log-potentials are the weights of its features. An edge's log-potential is the weight for its kind
if both endpoints have the same label, and 0 otherwise. Edges between adjacent tokens and repeated mentions
form cycles, as in Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities" (2004).
"""

from typing import NamedTuple

import numpy as np

_FORBIDDEN_LABEL_PENALTY = 200.0
_CONVERGENCE_TOLERANCE = 0.02
_MAX_SWEEPS = 30


class Weights(NamedTuple):
    """CRF weights. `features` has a row per label and a column per feature; `edges` has one weight per edge kind."""

    features: np.ndarray
    edges: np.ndarray

    def flat(self) -> np.ndarray:
        return np.append(self.features, self.edges)

    def shaped(self, flat: np.ndarray) -> "Weights":
        """Unflatten a parameter vector into `Weights` with the same shapes as this instance."""
        return Weights(
            flat[: self.features.size].reshape(self.features.shape),
            flat[self.features.size :],
        )


class Graph(NamedTuple):
    """Node `n` has features `features[:, n]` with `values[:, n]`. Edge `e` of kind `kinds[e]` joins `ends[:, e]`."""

    features: np.ndarray
    values: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def propagate_beliefs(
    graph: Graph, weights: Weights, labels: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return log-beliefs by label and node, and the edge log-messages (forward first, then backward).

    Nodes with a non-negative entry in `labels` are clamped to that label. Messages are updated synchronously.
    After the first sweep, only nodes whose beliefs have not converged send new messages.
    """
    beliefs = sum(
        weights.features[:, feature] * value
        for feature, value in zip(graph.features, graph.values)
    )
    if labels is not None:
        clamped = np.flatnonzero(labels >= 0)
        beliefs[:, clamped] = (
            -_FORBIDDEN_LABEL_PENALTY
            * len(labels)
            * (np.arange(len(beliefs))[:, None] != labels[clamped])
        )
    sources = graph.ends.ravel()
    targets = graph.ends[::-1].ravel()
    coupling = np.expm1(np.tile(weights.edges[graph.kinds], 2))
    messages = np.zeros((len(beliefs), len(sources)))
    active = np.arange(len(sources))
    for _ in range(_MAX_SWEEPS):
        reverse_edges = (active + len(graph.kinds)) % max(len(sources), 1)
        new_messages = np.log1p(
            _softmax(beliefs[:, sources[active]] - messages[:, reverse_edges])
            * coupling[active]
        )
        deltas, messages[:, active] = new_messages - messages[:, active], new_messages
        for label_beliefs, label_deltas in zip(beliefs, deltas):
            np.add.at(label_beliefs, targets[active], label_deltas)
        changed = np.zeros(beliefs.shape[1], bool)
        changed[
            targets[active[np.abs(deltas).max(axis=0) > _CONVERGENCE_TOLERANCE]]
        ] = True
        if not len(active := np.flatnonzero(changed[sources])):
            break
    return beliefs, messages


def loss_gradient(graph: Graph, weights: Weights, labels: np.ndarray) -> Weights:
    """Compute the gradient of the negative log-likelihood of `labels`: expected minus observed feature counts."""
    beliefs, messages = propagate_beliefs(graph, weights)
    errors = _softmax(beliefs) - (np.arange(len(beliefs))[:, None] == labels)
    num_features = weights.features.shape[1]
    feature_grads = [
        np.bincount(graph.features.ravel(), (graph.values * err).ravel(), num_features)
        for err in errors
    ]
    (left, right), (forward, backward) = graph.ends, np.split(messages, 2, axis=1)
    agreement = (
        _softmax(beliefs[:, left] - backward) * _softmax(beliefs[:, right] - forward)
    ).sum(axis=0)
    weighted_agreement = agreement * np.exp(weights.edges[graph.kinds])
    edge_grads = weighted_agreement / (weighted_agreement + 1 - agreement) - (
        labels[left] == labels[right]
    )
    return Weights(
        np.array(feature_grads),
        np.bincount(graph.kinds, edge_grads, len(weights.edges)),
    )
