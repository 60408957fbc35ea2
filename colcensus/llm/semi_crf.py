"""Dynamic programming for a semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A segmentation of a passage is a path of labelled segments from its first token boundary to its
last. Its score is the sum of the segment scores and the label transition scores.
"""

from __future__ import annotations

import numpy as np

from colcensus.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts

LOG_ZERO = -1e4

_TIE_TOLERANCE = 1e-7


class Lattice:
    """Candidate segments for a batch of passages, with tokens indexed consecutively across the batch.

    Segment ``i`` covers tokens ``first_idx[i]`` to ``last_idx[i]`` inclusive. Every single token must be a segment.
    """

    def __init__(
        self, token_counts: np.ndarray, first_idx: np.ndarray, last_idx: np.ndarray
    ) -> None:
        passage_ids = np.arange(len(token_counts))
        passage_by_token = np.repeat(passage_ids, token_counts)
        self._sources = first_idx + passage_by_token[first_idx]
        self._targets = last_idx + passage_by_token[last_idx] + 1
        self._behind = concat_ranges(0, token_counts + 1)
        self._ahead = np.repeat(token_counts, token_counts + 1) - self._behind
        self._last_border = np.repeat(
            lengths_to_offsets(token_counts + 1)[1:] - 1, token_counts + 1
        )

    def best(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the segments and labels on each passage's Viterbi path, including all tied paths."""
        max_marginals, _, _ = self._through_segments(np.maximum, scores, transitions)
        return np.nonzero(max_marginals > -_TIE_TOLERANCE)

    def expectations(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal probability of each (segment, label) pair and the expected transition counts."""
        log_marginals, forward, backward = self._through_segments(
            np.logaddexp, scores, transitions
        )
        is_interior = (self._behind > 0) & (self._ahead > 0)
        return np.exp(log_marginals), np.exp(
            forward[is_interior, :, None] + transitions + backward[is_interior, None, :]
        ).sum(axis=0)

    def _through_segments(
        self, reduce_op: np.ufunc, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple:
        """Return the marginal score of each labelled segment and the forward and backward scores at each boundary.

        The marginal and forward scores are normalized by the passage's total over all paths.
        """
        forward, prefix_scores = _sweep_lattice(
            reduce_op, self._sources, self._targets, self._behind, scores, transitions
        )
        backward, suffix_scores = _sweep_lattice(
            reduce_op, self._targets, self._sources, self._ahead, scores, transitions.T
        )
        totals = reduce_op.reduce(forward[self._last_border], axis=1, keepdims=True)
        return (
            (prefix_scores - totals)[self._sources]
            + scores
            + suffix_scores[self._targets],
            forward - totals,
            backward,
        )


def _sweep_lattice(
    reduce_op: np.ufunc,
    sources: np.ndarray,
    targets: np.ndarray,
    depths: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate the path scores up to each boundary, indexed by the last label and by the next label."""
    by_last_label, by_next_label = np.zeros((2, len(depths), scores.shape[1]))
    order = np.lexsort((targets, depths[targets]))
    for segments in np.split(order, find_run_starts(depths[targets[order]]))[1:]:
        run_starts = find_run_starts(targets[segments])
        boundaries = targets[segments[run_starts]]
        by_last_label[boundaries] = path_scores = reduce_op.reduceat(
            by_next_label[sources[segments]] + scores[segments], run_starts
        )
        by_next_label[boundaries] = reduce_op.reduce(
            path_scores[:, :, None] + transitions, axis=1
        )
    return by_last_label, by_next_label
