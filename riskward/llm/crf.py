"""Batched inference for a linear-chain conditional random field (CRF).

Sequences are concatenated, with one row of emission scores per token. Label 0 means "outside", and every sequence
is implicitly preceded and followed by a token with that label.
"""

import numpy as np

from riskward.llm.texts import lengths_to_offsets, concat_ranges

OUTSIDE = 0


def _token_indices_by_step(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the token indices of the active sequences at each time step, longest sequence first."""
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    active_counts = (-lengths[order]).searchsorted(-np.arange(lengths.max(initial=0)))
    return [starts[:count] + step for step, count in enumerate(active_counts)]


def viterbi(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each token's label on the highest-scoring path. Ties resolve to the lower label."""
    steps = _token_indices_by_step(lengths)
    best_scores = np.empty_like(emissions)
    for step, indices in enumerate(steps):
        incoming_scores = (
            (best_scores[indices - 1, :, None] + transitions).max(axis=1)
            if step
            else transitions[OUTSIDE]
        )
        best_scores[indices] = emissions[indices] + incoming_scores
    labels = np.empty(len(emissions), np.int64)
    next_labels = np.full(len(lengths), OUTSIDE)
    for indices in reversed(steps):
        best_labels = (
            best_scores[indices] + transitions.T[next_labels[: len(indices)]]
        ).argmax(axis=1)
        labels[indices] = next_labels[: len(indices)] = best_labels
    return labels


def decode(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the same labels as ``viterbi``, but faster when nearly all tokens are outside.

    The best path leaves the outside label only over spans where doing so improves the score. Prefix sums of an upper
    bound on each token's gain prune the tokens that cannot be in such a span, and Viterbi runs on the rest.
    """
    self_transition = transitions[OUTSIDE, OUTSIDE]
    gains = (
        emissions.T[1:] + (transitions.max(axis=0)[1:, None] - self_transition)
    ).max(axis=0, initial=-1e4) - emissions[:, OUTSIDE]
    prefix_sums = np.concatenate([[0], np.cumsum(gains, dtype=np.float64)])
    max_span_gains = (
        np.maximum.accumulate(prefix_sums[::-1])[::-1][1:]
        - np.minimum.accumulate(prefix_sums)[:-1]
    )
    candidates = np.flatnonzero(
        max_span_gains + transitions[1:, OUTSIDE].max(initial=-np.inf) - self_transition
        > -1e-2
    )
    is_start = (np.diff(candidates, prepend=-2) > 1) | np.isin(
        candidates, lengths_to_offsets(lengths)
    )
    labels = np.full(len(emissions), OUTSIDE)
    labels[candidates] = viterbi(
        emissions[candidates],
        np.diff(np.flatnonzero(np.append(is_start, True))),
        transitions,
    )
    return labels


def transition_counts(
    labels: np.ndarray, lengths: np.ndarray, n_labels: int
) -> np.ndarray:
    """Count the transitions between each pair of labels. Sequences must be non-empty."""
    padded = np.full(len(labels) + len(lengths) + 1, OUTSIDE)
    padded[concat_ranges(lengths_to_offsets(lengths + 1)[:-1] + 1, lengths)] = labels
    return np.bincount(
        padded[:-1] * n_labels + padded[1:], minlength=n_labels * n_labels
    ).reshape(n_labels, n_labels)


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and the expected ``transition_counts`` with the forward-backward algorithm."""

    def normalise(rows: np.ndarray) -> np.ndarray:
        return rows / rows.sum(axis=1, keepdims=True)

    steps = _token_indices_by_step(lengths)
    exp_transitions = np.exp(transitions)
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    forward = np.empty_like(exp_emissions)
    backward = np.tile(exp_transitions[:, OUTSIDE], (len(exp_emissions), 1))
    for step, indices in enumerate(steps):
        forward[indices] = normalise(
            exp_emissions[indices]
            * (
                forward[indices - 1] @ exp_transitions
                if step
                else exp_transitions[OUTSIDE]
            )
        )
    counts = np.zeros_like(exp_transitions)
    for indices in steps[:0:-1]:
        weighted_backward = exp_emissions[indices] * backward[indices]
        prev_backward = weighted_backward @ exp_transitions.T
        counts += exp_transitions * (
            (
                forward[indices - 1]
                / (forward[indices - 1] * prev_backward).sum(axis=1, keepdims=True)
            ).T
            @ weighted_backward
        )
        backward[indices - 1] = normalise(prev_backward)
    marginals = normalise(forward * backward)
    offsets = lengths_to_offsets(lengths)
    counts[OUTSIDE] += marginals[offsets[:-1]].sum(axis=0)
    counts[:, OUTSIDE] += marginals[offsets[1:] - 1].sum(axis=0)
    return marginals, counts
