"""Exact forward-backward inference for a linear-chain conditional random field (CRF), batched over texts."""

from __future__ import annotations

import math

import numpy as np

# Up to this many labels, the blockwise algorithm's lower iteration count outweighs its extra arithmetic.
_MAX_BLOCKWISE_LABELS = 16


class LinearChainCRF:
    """The label distribution over concatenated texts, where ``restarts`` marks each text's first word.

    ``scores`` holds emission scores with shape (words, labels). ``transitions[a, b]`` is the transition
    score from label ``a`` to label ``b``.
    """

    def __init__(
        self, scores: np.ndarray, restarts: np.ndarray, transitions: np.ndarray
    ) -> None:
        self._restarts = restarts
        self._moves = np.exp(transitions - transitions.max())
        self._potentials = np.exp(
            scores - scores.max(axis=1, keepdims=True), dtype=np.float64
        )
        compute_messages = (
            _compute_messages_by_block
            if len(transitions) <= _MAX_BLOCKWISE_LABELS
            else _compute_messages_by_text
        )
        self._forward = (
            compute_messages(self._potentials, restarts, self._moves) * self._potentials
        )
        self._backward = compute_messages(
            self._potentials[::-1], np.roll(restarts, -1)[::-1], self._moves.T
        )[::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label for each word, given its whole text."""
        joint = self._forward * self._backward
        return joint / joint.sum(axis=1, keepdims=True)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        target_indices = np.flatnonzero(~self._restarts)
        forward = self._forward[target_indices - 1]
        backward = self._backward[target_indices] * self._potentials[target_indices]
        normalizers = ((forward @ self._moves) * backward).sum(axis=1, keepdims=True)
        return (forward / normalizers).T @ backward * self._moves


def _compute_messages_by_text(
    potentials: np.ndarray, restarts: np.ndarray, moves: np.ndarray
) -> np.ndarray:
    """Compute each word's incoming forward message, up to a scaling factor.

    Vectorized across texts, at a cost of O(num_labels^2) per word.
    """
    messages = np.ones_like(potentials)
    has_next = np.append(~restarts[1:], False)
    word_indices = np.flatnonzero(restarts)
    while len(word_indices := word_indices[has_next[word_indices]]):
        state = messages[word_indices] * potentials[word_indices]
        word_indices += 1
        messages[word_indices] = (state / state.sum(axis=1, keepdims=True)) @ moves
    return messages


def _compute_messages_by_block(
    potentials: np.ndarray, restarts: np.ndarray, moves: np.ndarray
) -> np.ndarray:
    """Compute the forward messages blockwise, at a cost of O(num_labels^3) per word.

    The chain is split into blocks and vectorized across them, so even one very long text needs
    few iterations. The first pass computes each block's transfer matrix, which gives the exact
    message at every block boundary. The second pass propagates those messages within the blocks.
    """
    num_words, num_labels = potentials.shape
    block_size = math.isqrt(num_words) // 2 + 1
    padding = -num_words % block_size
    potentials = np.pad(potentials, ((0, padding), (0, 0)), constant_values=1)
    potentials = np.ascontiguousarray(
        potentials.reshape(-1, block_size, num_labels).transpose(1, 2, 0)
    )
    restart_blocks = [
        np.flatnonzero(row)
        for row in np.pad(restarts, (0, padding)).reshape(-1, block_size).T
    ]
    num_blocks = potentials.shape[2]

    def apply_transition(state: np.ndarray, step: int) -> np.ndarray:
        next_state = moves.T @ state
        next_state[..., restart_blocks[step]] = state[..., restart_blocks[step]].sum(
            axis=-2, keepdims=True
        )
        return next_state

    transfer_matrices = np.repeat(np.eye(num_labels)[:, :, None], num_blocks, axis=2)
    for step in range(block_size):
        transfer_matrices = apply_transition(transfer_matrices, step) * potentials[step]
        transfer_matrices /= transfer_matrices.sum(axis=(0, 1))

    state = np.ones((num_labels, num_blocks))
    for block in range(1, num_blocks):
        boundary_message = state[:, block - 1] @ transfer_matrices[:, :, block - 1]
        state[:, block] = boundary_message / boundary_message.sum()

    messages = np.empty_like(potentials)
    for step in range(block_size):
        messages[step] = apply_transition(state, step)
        state = messages[step] * potentials[step]
        state /= state.sum(axis=0)
    return messages.transpose(1, 2, 0).reshape(num_labels, -1).T[:num_words]
