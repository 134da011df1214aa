"""Batched forward-backward inference for a linear-chain conditional random field (CRF).

The words of all texts are concatenated, and ``is_start`` marks the first word of each text. Scores have one row per
label and one column per word; ``transitions[a, b]`` is the score of a transition from label ``a`` to label ``b``.
"""

from typing import NamedTuple

import numpy as np

_SEGMENT_LENGTH = 64
_CONVERGENCE_TOLERANCE = 1e-12


class Beliefs(NamedTuple):
    """Per-word forward messages (``before``), unary potentials (``own``) and backward messages (``after``)."""

    before: np.ndarray
    own: np.ndarray
    after: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each word, conditioned on the word's full text."""
        joint = self.before * self.own * self.after
        return joint / joint.sum(axis=0)

    def expected_transitions(
        self, transitions: np.ndarray, is_start: np.ndarray
    ) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        same_text = ~is_start[1:]
        pairwise = np.exp(transitions)
        left = (self.before * self.own)[:, :-1][:, same_text]
        right = (self.own * self.after)[:, 1:][:, same_text]
        return pairwise * ((left / (left * (pairwise @ right)).sum(axis=0)) @ right.T)


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> Beliefs:
    """Compute the forward and backward messages for every text."""
    unary = np.exp(scores - scores.max(axis=0))
    pairwise = np.exp(transitions)
    backward = _pass_messages(unary[:, ::-1], pairwise.T, np.roll(is_start, -1)[::-1])[
        :, ::-1
    ]
    return Beliefs(_pass_messages(unary, pairwise, is_start), unary, backward)


def _pass_messages(
    unary: np.ndarray, pairwise: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the left-to-right message for each word.

    The chain is split into short segments that are processed in parallel, each starting from the previous segment's
    latest output, until the boundary beliefs converge. This matches a single sequential pass and takes few iterations,
    because a word's influence decays quickly along the chain.
    """
    n_labels, n_words = unary.shape
    padding = -n_words % _SEGMENT_LENGTH
    unary = (
        np.pad(unary, ((0, 0), (0, padding)), constant_values=1)
        .reshape(n_labels, -1, _SEGMENT_LENGTH)
        .transpose(2, 0, 1)
        .copy()
    )
    is_start = np.pad(is_start, (0, padding)).reshape(-1, _SEGMENT_LENGTH).T
    messages = np.empty_like(unary)
    incoming = np.ones(unary.shape[1:])
    while True:
        belief = incoming
        for step in range(_SEGMENT_LENGTH):
            messages[step] = np.where(is_start[step], 1.0, pairwise.T @ belief)
            belief = messages[step] * unary[step]
            belief /= belief.sum(axis=0)
        next_incoming = np.roll(belief, 1, axis=1)
        if not (np.abs(next_incoming - incoming) > _CONVERGENCE_TOLERANCE).any():
            return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_words]
        incoming = next_incoming
