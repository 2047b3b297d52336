"""A binary linear-chain conditional random field (CRF) over the words in a slice of texts.

A tag sequence's score is the sum of its toxic words' feature weights, plus a transition weight for each adjacent pair
of toxic words. With two tags, that weight and a bias are equivalent to a full transition matrix.
"""

from typing import NamedTuple

import numpy as np

from tillworks.llm.words import WordSpans, hash_spans

NUM_WEIGHTS = 2**20
BIAS, TRANSITION = 0, 1

PREFIX_LENGTHS = range(3, 9)

_INITIAL_BIAS = -6.0
_MAX_SCORE = 30.0
_CONVERGENCE_TOLERANCE = 1e-9


class ChainFeatures(NamedTuple):
    """Weight indices per distinct word, plus each token's vocabulary index and whether it has a predecessor."""

    features: np.ndarray
    entry: np.ndarray
    follows: np.ndarray


def stem_hashes(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word's prefixes and the full word, including its trailing space, into a (stems, words) array."""
    stops = [
        *(np.minimum(starts + length, ends + 1) for length in PREFIX_LENGTHS),
        ends + 1,
    ]
    return np.stack([hash_spans(units, starts, stop) for stop in stops])


def build_chain_features(words: WordSpans) -> ChainFeatures:
    starts, ends, vocab_indices = words.vocabulary()
    features = (
        stem_hashes(words.units, starts, ends) % np.uint64(NUM_WEIGHTS - 2)
    ).astype(np.int64) + 2
    has_predecessor = np.ones(len(vocab_indices) + 1, bool)
    has_predecessor[words.bounds] = False
    return ChainFeatures(
        np.vstack([features, np.full(len(starts), BIAS)]),
        vocab_indices,
        has_predecessor,
    )


def init_weights() -> np.ndarray:
    weights = np.zeros(NUM_WEIGHTS, np.float32)
    weights[BIAS] = _INITIAL_BIAS
    return weights


def _forward_messages(
    odds: np.ndarray, has_predecessor: np.ndarray, transition_factor: float
) -> np.ndarray:
    """Compute forward messages: the factor by which the preceding words scale each word's odds of being toxic.

    Updates all words at once, then recomputes the successors of changed messages until convergence.
    """
    messages = np.ones(len(odds))
    pending = np.flatnonzero(has_predecessor)
    while len(pending):
        prev_odds = odds[pending - 1] * messages[pending - 1]
        updated = (1 + transition_factor * prev_odds) / (1 + prev_odds)
        successors = (
            pending[
                np.abs(updated - messages[pending]) > _CONVERGENCE_TOLERANCE * updated
            ]
            + 1
        )
        messages[pending] = updated
        pending = successors[has_predecessor[successors]]
    return messages


def compute_marginals(
    chain: ChainFeatures, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get the probability that each word, and each adjacent pair of words, is toxic."""
    scores = (
        weights[chain.features]
        .sum(axis=0, dtype=np.float64)
        .clip(-_MAX_SCORE, _MAX_SCORE)
    )
    odds = np.exp(scores)[chain.entry]
    transition_factor = np.exp(float(weights[TRANSITION]))
    forward_odds = odds * _forward_messages(odds, chain.follows, transition_factor)
    marginal_odds = (
        forward_odds
        * _forward_messages(odds[::-1], chain.follows[::-1], transition_factor)[::-1]
    )
    toxic_probs = marginal_odds / (1 + marginal_odds)
    odds_given_next = transition_factor * forward_odds[:-1]
    return toxic_probs, toxic_probs[1:] * chain.follows[1:-1] * odds_given_next / (
        1 + odds_given_next
    )


def fit(
    chain: ChainFeatures, tags: np.ndarray, l2_penalty: float, num_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Maximize the L2-regularized likelihood of ``tags`` using resilient propagation (Rprop).

    Returns the indices of the active weights and their deltas from ``init_weights``.
    """
    active, features = np.unique(
        np.append(chain.features, [BIAS, TRANSITION]), return_inverse=True
    )
    chain = chain._replace(features=features[:-2].reshape(chain.features.shape))
    initial_weights = init_weights()[active].astype(np.float64)
    weights = initial_weights.copy()
    step_sizes = np.full(len(active), 0.1)
    directions = np.zeros(len(active))
    observed_pairs = (tags[1:] & tags[:-1] & chain.follows[1:-1]).sum()
    for _ in range(num_steps):
        toxic_probs, pair_probs = compute_marginals(chain, weights)
        errors = np.bincount(chain.entry, tags - toxic_probs, chain.features.shape[1])
        gradient = np.bincount(
            chain.features.ravel(), np.tile(errors, len(chain.features)), len(active)
        ).astype(float)
        gradient[TRANSITION] = observed_pairs - pair_probs.sum()
        signs = np.sign(gradient - l2_penalty * (weights - initial_weights))
        sign_changed = signs * directions < 0
        step_sizes = np.where(
            sign_changed,
            step_sizes * 0.5,
            np.minimum(step_sizes * np.where(directions != 0, 1.2, 1), 0.5),
        )
        directions = np.where(sign_changed, 0, signs)
        weights += directions * step_sizes
    return active, weights - initial_weights
