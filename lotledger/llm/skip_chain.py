"""A skip-chain conditional random field (Sutton and McCallum, 2004) with loopy belief propagation.

Tokens are connected to their neighbours and, by *skip* edges, to distant identical or similar tokens.
All edges of a type share one potential that rewards label agreement. The reward is the same for every
label, so repeated mentions propagate evidence without introducing bias. The graph has cycles, so marginals
come from sum-product message passing, and training maximises the Bethe approximation of the likelihood.

Arrays indexed by label have the label as their first axis.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lotledger.llm.arrays import HashIndex, lengths_to_offsets
from lotledger.llm.optimise import minimise

# Use a fixed count instead of a convergence check, so a document's result is independent of the rest of its batch.
NUM_ITERATIONS = 12


class TokenGraph(NamedTuple):
    """Hashed features and their values, of shape (templates, tokens), and the (2, edges) endpoints per edge type.

    An edge's strength scales the log potential of its type.
    """

    features: np.ndarray
    values: np.ndarray
    edges: tuple[np.ndarray, ...]
    strengths: tuple[np.ndarray, ...]

    def edge_potentials(self, potentials: np.ndarray) -> list[np.ndarray]:
        """Return the log potential of each edge, grouped by edge type."""
        return [
            potential * strength
            for potential, strength in zip(potentials, self.strengths)
        ]


class Beliefs(NamedTuple):
    """Token marginals and, per edge type, cavity distributions: each endpoint's belief excluding that edge."""

    tokens: np.ndarray
    cavities: list[np.ndarray]


@dataclass(frozen=True)
class SkipChain:
    """A fitted model: feature hashes, weights of shape (labels, features), and a log potential per edge type."""

    features: np.ndarray
    weights: np.ndarray
    potentials: np.ndarray

    def marginals(self, graph: TokenGraph, index: HashIndex) -> np.ndarray:
        """Return the probability of each label for each token. `index` must be built from the model's features."""
        n_tokens = graph.features.shape[1]
        match_idx, feature_idx = index.find(graph.features.reshape(-1))
        scores = _sum_by(
            match_idx % max(n_tokens, 1),
            self.weights[:, feature_idx] * graph.values.take(match_idx),
            n_tokens,
        )
        return propagate_beliefs(
            scores, graph.edges, graph.edge_potentials(self.potentials)
        ).tokens


def propagate_beliefs(
    scores: np.ndarray,
    edges: tuple[np.ndarray, ...],
    potentials: Sequence[np.ndarray | float],
) -> Beliefs:
    """Run `NUM_ITERATIONS` rounds of synchronous message passing, given the token and edge log potentials."""
    linked_tokens, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    edge_counts = [pairs.shape[1] for pairs in edges]
    reward = np.expm1(
        np.concatenate(list(map(np.broadcast_to, potentials, edge_counts)))
    )
    unary_scores = scores[:, linked_tokens]
    endpoints = endpoints.reshape(2, -1)
    # messages[:, side, edge] is the log message that this endpoint receives from the opposite one.
    messages = np.zeros((len(scores), *endpoints.shape))
    log_beliefs = unary_scores
    for _ in range(NUM_ITERATIONS):
        messages = np.log(
            1
            + reward * _softmax(log_beliefs.take(endpoints, axis=1) - messages)[:, ::-1]
        )
        log_beliefs = unary_scores + _sum_by(
            endpoints.reshape(-1), messages.reshape(len(scores), -1), len(linked_tokens)
        )
    cavities = _softmax(log_beliefs.take(endpoints, axis=1) - messages)
    total_scores = scores.copy()
    total_scores[:, linked_tokens] = log_beliefs
    return Beliefs(
        _softmax(total_scores),
        np.split(cavities, lengths_to_offsets(edge_counts)[1:-1], axis=2),
    )


def fit_skip_chain(
    graph: TokenGraph,
    labels: np.ndarray,
    n_labels: int,
    features: np.ndarray,
    penalty: float,
) -> SkipChain:
    """Fit a model over `features` by maximising the likelihood of the token `labels`, with an L2 `penalty`."""
    n_tokens = len(labels)
    match_idx, feature_idx = HashIndex(features).find(graph.features.reshape(-1))
    token_idx = match_idx % max(n_tokens, 1)
    values = graph.values.take(match_idx)
    one_hot = np.eye(n_labels)[:, labels]
    same_label = [labels[left] == labels[right] for left, right in graph.edges]
    observed_agreement = np.array(list(map(np.dot, same_label, graph.strengths)))
    degree = np.bincount(np.hstack(graph.edges).reshape(-1), minlength=n_tokens)

    def unpack_model(parameters: np.ndarray) -> SkipChain:
        weights, potentials = np.split(parameters, [n_labels * len(features)])
        return SkipChain(features, weights.reshape(n_labels, -1), potentials)

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack_model(parameters)
        scores = _sum_by(token_idx, model.weights[:, feature_idx] * values, n_tokens)
        potentials = graph.edge_potentials(model.potentials)
        beliefs = propagate_beliefs(scores, graph.edges, potentials)
        entropy = ((degree - 1) * _p_log_p(beliefs.tokens)).sum()
        expected_agreement = []
        for potential, strength, cavity in zip(
            potentials, graph.strengths, beliefs.cavities
        ):
            joint = (
                cavity[:, None, 0]
                * np.exp(np.eye(n_labels)[:, :, None] * potential)
                * cavity[None, :, 1]
            )
            joint /= joint.sum(axis=(0, 1))
            entropy -= _p_log_p(joint).sum()
            expected_agreement.append(joint.trace() @ strength)
        weight_gradient = _sum_by(
            feature_idx,
            (beliefs.tokens - one_hot)[:, token_idx] * values,
            len(features),
        )
        gradient = np.concatenate(
            [weight_gradient.reshape(-1), expected_agreement - observed_agreement]
        )
        return (
            gradient + penalty / 2 * parameters
        ) @ parameters + entropy, gradient + penalty * parameters

    return unpack_model(
        minimise(
            loss_and_gradient,
            np.zeros(n_labels * len(features) + len(observed_agreement)),
            tolerance=1e-4,
        )
    )


def _sum_by(group_ids: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.array([np.bincount(group_ids, row, n_groups) for row in values], float)


def _softmax(log_values: np.ndarray) -> np.ndarray:
    values = np.exp(log_values - log_values.max(axis=0))
    return values / values.sum(axis=0)


def _p_log_p(probabilities: np.ndarray) -> np.ndarray:
    return probabilities * np.log(np.maximum(probabilities, 1e-300))
