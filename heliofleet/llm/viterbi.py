"""Batched Viterbi decoding of per-word labels, with a constant penalty for each label change.

The only state carried between words is each label's deficit: its path score relative to the best path. Scores can
therefore be streamed in segments, keeping only the last trellis column and two integers per word for backtracking.
"""

from collections.abc import Iterable

import numpy as np

from heliofleet.llm.arrays import lengths_to_offsets, offsets_to_parent_indices, ranges

LANE_WORDS = 1024


def viterbi(
    segments: Iterable[np.ndarray], offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and label of each decoded span.

    ``segments`` contain one row of scores per word and need not align with text boundaries.
    """
    best_labels, backpointers = np.zeros((2, offsets[-1]), np.int32)
    prev_deficits, prev_switches, start = 0, 0, 0
    for scores in segments:
        stop = start + len(scores)
        deficits = _compute_path_deficits(
            scores,
            offsets[(start <= offsets) & (offsets < stop)] - start,
            prev_deficits,
            penalty,
        )
        # When backtracking, a span starts just after the last word where its label's deficit exceeded the penalty.
        switches = np.maximum(
            (deficits < -penalty) * np.arange(start + 1, stop + 1, dtype=np.int32),
            prev_switches,
        )
        np.maximum.accumulate(switches, axis=1, out=switches)
        best_labels[start:stop] = deficits.argmax(axis=0)
        backpointers[start:stop] = switches[
            best_labels[start:stop], np.arange(len(scores))
        ]
        prev_deficits = deficits[:, -1].copy()
        prev_switches = switches[:, -1:].copy()
        start = stop

    labels = np.full(len(best_labels), -1)
    non_empty = np.diff(offsets) > 0
    text_starts = offsets[:-1][non_empty]
    span_ends = offsets[1:][non_empty] - 1
    while len(span_ends):
        span_starts = np.maximum(backpointers[span_ends], text_starts)
        labels[span_starts] = best_labels[span_ends]
        text_starts, span_ends = (
            text_starts[span_starts > text_starts],
            span_starts[span_starts > text_starts] - 1,
        )
    return np.flatnonzero(labels >= 0), labels[labels >= 0]


def _compute_path_deficits(
    scores: np.ndarray,
    text_starts: np.ndarray,
    prev_deficits: np.ndarray | int,
    penalty: float,
) -> np.ndarray:
    """Return the best path score for each label and word, relative to the overall best path at that word.

    Long texts are split into lanes that are processed in parallel, each initialized as if it started a text. A lane
    is recomputed until its assumed initial state matches the final state of the preceding lane. The result is exact,
    and one recomputation usually suffices because a few unambiguous words make a lane's state independent of its
    initial state (rank convergence; Maleki et al., 2014).
    """
    bounds = np.union1d(text_starts, [0, len(scores)])
    n_lanes = -(-np.diff(bounds) // LANE_WORDS)
    lane_starts = np.repeat(bounds[:-1], n_lanes) + LANE_WORDS * ranges(
        np.zeros_like(n_lanes), n_lanes
    )
    lengths = np.diff(lane_starts, append=len(scores))
    is_continuation = ~np.isin(lane_starts, text_starts)
    # The last column (index -1) holds the state of the word preceding the segment.
    deficits = np.zeros((scores.shape[1], len(scores) + 1), scores.dtype)
    deficits[:, -1], assumed_state = prev_deficits, np.nan
    while True:
        initial_state = (
            np.maximum(deficits[:, lane_starts - 1], -penalty) * is_continuation
        )
        if not len(
            stale := np.flatnonzero((initial_state != assumed_state).any(axis=0))
        ):
            return deficits[:, :-1]
        assumed_state = initial_state
        stale = stale[np.argsort(-lengths[stale], kind="stable")]
        word_indices, trellis = _advance_lanes(
            scores, lane_starts[stale], lengths[stale], initial_state[:, stale], penalty
        )
        deficits[:, word_indices] = trellis


def _advance_lanes(
    scores: np.ndarray,
    lane_starts: np.ndarray,
    lengths: np.ndarray,
    prev_deficits: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward pass over the given lanes and return their word indices and deficits.

    Lanes must be sorted by descending length. There is one vectorized step per word of the longest lane.
    """
    n_active = np.searchsorted(-lengths, -np.arange(lengths[0]))
    step_offsets = lengths_to_offsets(n_active)
    word_indices = lane_starts[
        ranges(np.zeros_like(n_active), n_active)
    ] + offsets_to_parent_indices(step_offsets)
    trellis = scores.take(word_indices, axis=0).T.copy()
    for start, stop in zip(step_offsets.tolist(), step_offsets[1:].tolist()):
        step = trellis[:, start:stop]
        step += np.maximum(prev_deficits[:, : stop - start], -penalty)
        step -= step.max(axis=0)
        prev_deficits = step
    return word_indices, trellis
