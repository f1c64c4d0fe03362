"""The scaled forward-backward algorithm for a hidden Markov model, vectorized across sequences.

Sequences are concatenated into one array of symbols, delimited by offsets, and must be non-empty.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tallyworks.llm.batches import lengths_to_offsets, offsets_to_parent_indices

_PSEUDO_COUNT = 0.01


def _order_by_time_step(
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order all positions by time step, then by descending sequence length.

    Returns the positions, their sequence indices, and the step offsets. Within a step, the
    sequences that continue to the next step always come first.
    """
    lengths = np.diff(offsets)
    step_offsets = lengths_to_offsets(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    )
    time_steps = offsets_to_parent_indices(step_offsets)
    sequence_indices = np.argsort(-lengths, kind="stable")[
        np.arange(len(time_steps)) - step_offsets[time_steps]
    ]
    return offsets[sequence_indices] + time_steps, sequence_indices, step_offsets


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Probabilities ``start[state]``, ``transition[state, next]`` and ``emission[symbol, state]``.

    Their counts are stacked in one matrix with a column per state: one row of start counts, one
    transition row per source state, and one emission row per symbol.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        """Build the maximum-likelihood model, with additive smoothing to avoid zero probabilities."""
        start, transition, emission = np.split(
            counts + _PSEUDO_COUNT, [1, 1 + counts.shape[1]]
        )
        return cls(
            start[0] / start.sum(),
            transition / transition.sum(axis=1, keepdims=True),
            emission / emission.sum(axis=0),
        )

    def _forward(
        self,
        symbols: np.ndarray,
        step_offsets: np.ndarray,
        state_probs: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each symbol's probability given its history, filling ``state_probs`` if provided."""
        scales = np.empty(len(symbols))
        ones = np.ones(len(self.start))
        prior = self.start[None, :]
        for start, end in pairwise(step_offsets):
            alpha = self.emission.take(symbols[start:end], axis=0)
            alpha *= prior[: end - start]
            alpha /= np.dot(alpha, ones, out=scales[start:end])[:, None]
            prior = np.dot(alpha, self.transition)
            if state_probs is not None:
                state_probs[start:end] = alpha
        return scales

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        positions, sequence_indices, step_offsets = _order_by_time_step(offsets)
        return np.bincount(
            sequence_indices, np.log10(self._forward(symbols[positions], step_offsets))
        )

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the expected start, transition and emission counts (the Baum-Welch E-step)."""
        positions, _, step_offsets = _order_by_time_step(offsets)
        symbols = symbols[positions].astype(np.intp)
        state_probs = np.empty((len(symbols), len(self.start)))
        scales = self._forward(symbols, step_offsets, state_probs)
        transition_weights = np.zeros_like(self.transition)
        weighted_beta = state_probs[:0]
        for end, start in pairwise(step_offsets[::-1]):
            continuing_probs = state_probs[start : start + len(weighted_beta)]
            transition_weights += continuing_probs.T @ weighted_beta
            beta = weighted_beta @ self.transition.T
            continuing_probs *= beta
            weighted_beta = (
                self.emission.take(symbols[start:end], axis=0) / scales[start:end, None]
            )
            weighted_beta[: len(beta)] *= beta
        emission_counts = [
            np.bincount(symbols, posterior, len(self.emission))
            for posterior in state_probs.T
        ]
        start_counts = state_probs[: step_offsets[1]].sum(axis=0)
        return np.vstack(
            [
                start_counts,
                transition_weights * self.transition,
                np.transpose(emission_counts),
            ]
        )
