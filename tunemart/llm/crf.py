"""A linear-chain conditional random field (Lafferty et al., 2001) over categorical features.

Multiple texts are concatenated and tagged as one chain. The padding between them is *pinned*
(constrained) to tag 0, so that one text cannot influence the tags of another.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import isqrt

import numpy as np

from tunemart.llm.optimizer import Adam

_LOG_ZERO = -1e4
_TRAINING_CHUNK_LENGTH = 128


@dataclass(frozen=True)
class Chain:
    """An input sequence: one value array per feature, and a mask of positions pinned to tag 0."""

    features: Sequence[np.ndarray]
    pinned: np.ndarray


@dataclass(frozen=True)
class CRF:
    """A CRF with ``weights[feature][tag - 1, value]`` relative to tag 0 and ``transitions[from, to]``."""

    weights: Sequence[np.ndarray]
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        chain: Chain,
        tags: np.ndarray,
        cardinalities: Sequence[int],
        n_tags: int,
        steps: int = 50,
        l2_penalty: float = 0.2,
    ) -> "CRF":
        """Train by maximising the conditional log-likelihood of the tags with L2 regularisation."""
        model = cls(
            [np.zeros((n_tags - 1, size)) for size in cardinalities],
            np.zeros((n_tags, n_tags)),
        )
        parameters = [*model.weights, model.transitions]
        optimizers = [Adam(weights, 0.25) for weights in parameters]
        targets = _pad_and_chunk(
            np.eye(n_tags)[:, tags], _TRAINING_CHUNK_LENGTH, np.eye(n_tags)[0]
        )
        observed_counts = np.einsum("tas,tbs->ab", targets[:-1], targets[1:])
        for _ in range(steps):
            scores = _pad_and_chunk(
                model.emissions(chain), _TRAINING_CHUNK_LENGTH, _boundary_scores(n_tags)
            )
            marginals, expected_counts = forward_backward(scores, model.transitions)
            error = (
                (marginals - targets)
                .transpose(1, 2, 0)
                .reshape(n_tags, -1)[1:, : len(tags)]
            )
            gradients = [
                np.stack([np.bincount(values, row, size) for row in error])
                for values, size in zip(chain.features, cardinalities)
            ] + [expected_counts - observed_counts]
            for optimizer, gradient, weights in zip(optimizers, gradients, parameters):
                optimizer.step(gradient + l2_penalty * weights)
        return model

    def emissions(self, chain: Chain) -> np.ndarray:
        """Compute the emission score of each tag at each position."""
        scores = np.zeros((len(self.transitions), len(chain.pinned)))
        for values, weights in zip(chain.features, self.weights):
            for row, tag_weights in zip(scores[1:], weights):
                row += tag_weights.take(values)
        scores[1:, chain.pinned] = _LOG_ZERO
        return scores

    def decode(self, chain: Chain) -> np.ndarray:
        """Return the most likely tag sequence."""
        return viterbi(self.emissions(chain), self.transitions)


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the exact best path through ``emissions[tag, position]``, bounded by tag 0 at both ends.

    The chain is split into chunks that are processed together, so a chain of length n takes only
    about sqrt(n) vectorised steps. The first pass scores each chunk for every pair of preceding
    and final tag, which determines the tags at the chunk boundaries. The second pass decodes the
    positions within each chunk.
    """
    n_tags, size = emissions.shape
    scores = _pad_and_chunk(emissions, isqrt(size) + 1, _boundary_scores(n_tags))

    def max_over_transitions(best):
        candidates = (
            best[..., tag, None, :] + transitions[tag, :, None] for tag in range(n_tags)
        )
        result = next(candidates)
        for candidate in candidates:
            np.maximum(result, candidate, out=result)
        return result

    chunk_scores = transitions[:, :, None] + scores[0]
    for step in scores[1:]:
        chunk_scores = max_over_transitions(chunk_scores) + step
    prefix_scores = [_boundary_scores(n_tags)]
    for chunk in chunk_scores.transpose(2, 0, 1):
        prefix_scores.append((prefix_scores[-1][:, None] + chunk).max(axis=0))
    boundary_tags = [prefix_scores.pop().argmax()]
    for chunk in chunk_scores.transpose(2, 0, 1)[::-1]:
        boundary_tags.append(
            (prefix_scores.pop() + chunk[:, boundary_tags[-1]]).argmax()
        )
    boundary_tags = np.array(boundary_tags[::-1])

    scores[0] += transitions[boundary_tags[:-1]].T
    for step in range(1, len(scores)):
        scores[step] += max_over_transitions(scores[step - 1])
    path = [boundary_tags[1:]]
    for best in scores[-2::-1]:
        path.append((best + transitions[:, path[-1]]).argmax(axis=0))
    return np.stack(path[::-1], axis=1).ravel()[:size]


def forward_backward(scores: np.ndarray, transitions: np.ndarray) -> tuple:
    """Return the tag marginals and expected transition counts for ``scores[step, tag, chunk]``."""
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    scales = np.empty_like(potentials[:, 0])
    for step in range(len(scores)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    counts = np.zeros_like(exp_transitions)
    for step in range(len(scores) - 1, 0, -1):
        message = potentials[step] * backward[step] / scales[step]
        backward[step - 1] = exp_transitions @ message
        counts += forward[step - 1] @ message.T
    return forward * backward, counts * exp_transitions


def _boundary_scores(n_tags: int) -> np.ndarray:
    return np.array([0.0] + [_LOG_ZERO] * (n_tags - 1))


def _pad_and_chunk(values: np.ndarray, length: int, padding: np.ndarray) -> np.ndarray:
    """Reshape ``[tag, position]`` to ``[step, tag, chunk]``, appending at least one padding position."""
    padded = np.hstack(
        [values, padding[:, None].repeat(length - values.shape[1] % length, axis=1)]
    )
    return np.ascontiguousarray(
        padded.reshape(len(values), -1, length).transpose(2, 0, 1)
    )
