"""A linear-chain conditional random field with two tags, 0 and 1.

The score of a tag sequence is the sum of the ``emissions`` of the tokens tagged 1, plus a ``coupling`` for each
adjacent pair tagged 1. With two tags, this is the only term a transition matrix adds to the emissions. Messages are
stored as the odds of tag 1 to avoid overflow and underflow on long sequences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from closebook.llm.optimizers import minimize

CHUNK_LENGTH = 128
MAX_LOG_ODDS = 100.0


class Posterior:
    """Forward-backward inference over concatenated sequences; ``is_first`` marks the first token of each."""

    def __init__(self, emissions: np.ndarray, coupling: float, is_first: np.ndarray):
        self._emissions = np.clip(emissions, -MAX_LOG_ODDS, MAX_LOG_ODDS)
        self._couplings = np.where(
            is_first, 0.0, np.clip(coupling, -MAX_LOG_ODDS, MAX_LOG_ODDS)
        )
        self._odds, self._links, self._is_first = (
            np.exp(self._emissions),
            np.exp(self._couplings),
            is_first,
        )
        self._forward = _pass_messages(self._odds, self._links)
        self._backward = _pass_messages(
            self._odds[::-1], np.roll(self._links[::-1], 1)
        )[::-1]

    def marginals(self) -> np.ndarray:
        """Return each token's marginal probability of tag 1."""
        odds = self._forward * self._backward / self._odds
        return odds / (1 + odds)

    def expected_pairs(self) -> float:
        """Return the expected number of adjacent pairs in which both tokens are tagged 1."""
        left = self._forward[:-1]
        right = self._backward[1:]
        joint_weight = self._links[1:] * left * right
        return (joint_weight / (1 + left + right + joint_weight))[
            ~self._is_first[1:]
        ].sum()

    def log_probability(self, tags: np.ndarray) -> float:
        score = (
            self._emissions[tags].sum() + self._couplings[tags & np.roll(tags, 1)].sum()
        )
        return score - np.log1p(self._forward).sum()


def _pass_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the forward messages: each token's odds given the tokens up to and including it.

    The sequence is split into chunks that are processed in one vectorized pass. Each chunk starts from the previous
    chunk's last message, and the pass repeats until these boundary messages converge. Dependence on earlier tokens
    decays quickly, so two passes are usually exact.
    """
    num_chunks = -(-len(odds) // CHUNK_LENGTH)
    padding = (0, num_chunks * CHUNK_LENGTH - len(odds))
    step_odds, step_transitions = (
        np.pad(values, padding).reshape(num_chunks, CHUNK_LENGTH).T.copy()
        for values in (odds, transitions)
    )
    messages = np.empty_like(step_odds)
    incoming = np.zeros(num_chunks)
    for _ in range(num_chunks):
        message = incoming
        for step in range(CHUNK_LENGTH):
            message = messages[step] = (
                step_odds[step] * (1 + step_transitions[step] * message) / (1 + message)
            )
        if np.allclose(incoming[1:], message[:-1], rtol=1e-12, atol=0):
            break
        incoming[1:] = message[:-1]
    return messages.T.reshape(-1)[: len(odds)]


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters. A token's emission score is ``bias`` plus the ``weights`` of its features.

    Features are passed as one row of indices per feature type.
    """

    weights: np.ndarray
    bias: float
    coupling: float

    def posterior(self, features: np.ndarray, is_first: np.ndarray) -> Posterior:
        emissions = np.full(len(is_first), self.bias, float)
        for feature_ids in features:
            emissions += self.weights.take(feature_ids)
        return Posterior(emissions, self.coupling, is_first)

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        is_first: np.ndarray,
        tags: np.ndarray,
        num_features: int,
        penalty: float,
        max_steps: int,
    ) -> ChainModel:
        """Maximize the likelihood of boolean ``tags`` with an L2 ``penalty``.

        Feature indices must be less than ``num_features``.
        """
        is_used = np.zeros(num_features, bool)
        is_used[features] = True
        num_used, features = (
            np.count_nonzero(is_used),
            (np.cumsum(is_used, dtype=np.int32) - 1)[features],
        )
        observed_pairs = np.count_nonzero(tags & np.roll(tags, 1) & ~is_first)

        def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            posterior = cls(params[:num_used], *params[num_used:]).posterior(
                features, is_first
            )
            errors = posterior.marginals() - tags
            grad_weights = sum(
                np.bincount(feature_ids, errors, num_used) for feature_ids in features
            )
            gradient = np.append(
                grad_weights,
                [errors.sum(), posterior.expected_pairs() - observed_pairs],
            )
            return (
                penalty * (params @ params) / 2 - posterior.log_probability(tags),
                gradient + penalty * params,
            )

        initial_params = np.zeros(num_used + 2)
        initial_params[num_used] = np.log((tags.sum() + 1) / (len(tags) + 2))
        fitted_params = (
            minimize(compute_loss_and_gradient, initial_params, max_steps)
            if len(tags)
            else initial_params
        )
        weights = np.zeros(num_features, np.float32)
        weights[is_used] = fitted_params[:num_used]
        return cls(weights, *fitted_params[num_used:])
