"""A batched linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001)."""

from dataclasses import dataclass

import numpy as np

from swathkit.llm.arrays import concat_ranges, mix64, start_offsets

# Context window: a token's label is scored from the features of the tokens at these relative offsets.
CONTEXT_OFFSETS = (-3, -2, -1, 0, 1, 2)
# The label of non-entity tokens. It is also the implicit start and end label of every sequence.
OUTSIDE_LABEL = 0


class _TimeMajorBatch:
    """Sequences packed in time-major order: tokens are grouped by time step, then by descending sequence length.

    Each dynamic programming step can then process all sequences in one slice, and a sequence has the same index in
    every slice.
    """

    def __init__(self, lengths: np.ndarray):
        self.time = concat_ranges(np.zeros_like(lengths), lengths)
        self.left = np.repeat(lengths, lengths) - self.time
        step_sizes = np.bincount(self.time)
        step_starts = start_offsets(step_sizes)
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        self.places = step_starts[self.time] + np.repeat(length_ranks, lengths)
        self.tokens = np.empty_like(self.places)
        self.tokens[self.places] = np.arange(len(self.places))
        self.steps = [
            slice(start, start + size)
            for start, size in zip(step_starts.tolist(), step_sizes.tolist())
        ]

    def neighbours(self, offset: int) -> np.ndarray:
        """Return the index of the token at ``offset`` from each packed position, or -1 if outside the sequence."""
        in_bounds = (self.time + offset >= 0) & (offset < self.left)
        return np.where(in_bounds[self.tokens], self.tokens + offset, -1)

    def links(self) -> list[tuple[slice, slice]]:
        """Return ``(previous, current)`` slices for consecutive time steps, limited to sequences present in both."""
        pairs = zip(self.steps, self.steps[1:])
        return [
            (slice(prev_step.start, prev_step.start + step.stop - step.start), step)
            for prev_step, step in pairs
        ]


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, batch: _TimeMajorBatch
) -> np.ndarray:
    """Return the best-path label at each packed position, given emission ``scores`` indexed by position and label."""
    best_scores = np.ascontiguousarray(scores.T)
    best_scores[:, batch.steps[0]] += transitions[OUTSIDE_LABEL, :, None]
    for prev_step, step in batch.links():
        best_scores[:, step] += (
            best_scores[:, None, prev_step] + transitions[:, :, None]
        ).max(axis=0) - best_scores[OUTSIDE_LABEL, prev_step]
    labels = np.empty(len(scores), np.int64)
    next_labels = np.full(batch.steps[0].stop, OUTSIDE_LABEL)
    for step in reversed(batch.steps):
        step_size = step.stop - step.start
        labels[step] = next_labels[:step_size] = (
            best_scores[:, step] + transitions[:, next_labels[:step_size]]
        ).argmax(axis=0)
    return labels


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, batch: _TimeMajorBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities at each packed position and the expected transition counts."""

    def normalise(rows: np.ndarray) -> np.ndarray:
        return rows / rows.sum(axis=1, keepdims=True)

    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = exp_scores * exp_transitions[OUTSIDE_LABEL]
    backward = np.tile(exp_transitions[:, OUTSIDE_LABEL], (len(exp_scores), 1))
    for prev_step, step in batch.links():
        forward[step] = normalise(
            forward[prev_step] @ exp_transitions * exp_scores[step]
        )
    counts = np.zeros_like(exp_transitions)
    for prev_step, step in reversed(batch.links()):
        weighted_backward = normalise(exp_scores[step] * backward[step])
        backward[prev_step] = weighted_backward @ exp_transitions.T
        normaliser = (forward[prev_step] * backward[prev_step]).sum(
            axis=1, keepdims=True
        )
        counts += exp_transitions * (
            (forward[prev_step] / normaliser).T @ weighted_backward
        )
    marginals = normalise(forward * backward)
    return marginals, counts + _boundary_transition_counts(marginals, batch)


def _boundary_transition_counts(
    marginals: np.ndarray, batch: _TimeMajorBatch
) -> np.ndarray:
    """Count the transitions into the first token and out of the last token of each sequence."""
    counts = np.zeros((marginals.shape[1],) * 2)
    counts[OUTSIDE_LABEL] += marginals[batch.steps[0]].sum(axis=0)
    counts[:, OUTSIDE_LABEL] += marginals[batch.left[batch.tokens] == 1].sum(axis=0)
    return counts


def _emission_scores(
    weights: np.ndarray,
    feature_ids: np.ndarray,
    type_ids: np.ndarray,
    batch: _TimeMajorBatch,
) -> np.ndarray:
    """Compute the label scores at each packed position.

    Token ``i`` has the features ``feature_ids[type_ids[i]]``, so weights are summed only once per token type.
    """
    scores = np.zeros((len(type_ids), weights.shape[2]), weights.dtype)
    type_ids = np.append(type_ids, len(feature_ids))
    for offset, offset_weights in zip(CONTEXT_OFFSETS, weights):
        type_scores = np.pad(
            sum(offset_weights.take(column, axis=0) for column in feature_ids.T),
            ((0, 1), (0, 0)),
        )
        scores += type_scores.take(type_ids[batch.neighbours(offset)], axis=0)
    return scores


@dataclass(frozen=True)
class Crf:
    """A trained CRF, with ``weights`` indexed by context offset, feature and label.

    ``features`` holds the sorted feature hashes. Unknown features map to the last weight row, which is all zeros.
    """

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely labels for sequences of the given ``lengths``, from one row of hashes per token."""
        if not len(features):
            return np.empty(0, np.int64)
        feature_ids = np.searchsorted(self.features, features)
        feature_ids[self.features.take(feature_ids, mode="clip") != features] = len(
            self.features
        )
        type_hashes, type_ids = np.unique(
            mix64(feature_ids.view(np.uint64)).sum(axis=1), return_inverse=True
        )
        representative_tokens = np.empty(len(type_hashes), np.int64)
        representative_tokens[type_ids] = np.arange(len(type_ids))
        batch = _TimeMajorBatch(lengths)
        scores = _emission_scores(
            self.weights, feature_ids[representative_tokens], type_ids, batch
        )
        return viterbi(scores, self.transitions, batch)[batch.places]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        *,
        dropout: np.ndarray | float = 0.0,
        l2: float = 0.02,
        epochs: int = 120,
        seed: int = 0,
    ) -> "Crf":
        """Maximise the conditional likelihood of ``labels`` with AdaGrad.

        In each epoch, features are dropped with probability ``dropout`` so the model does not rely on any single one.
        """
        rng = np.random.default_rng(seed)
        vocabulary, all_feature_ids = np.unique(features, return_inverse=True)
        batch = _TimeMajorBatch(lengths)
        n_labels = labels.max() + 1
        token_indices = np.arange(len(labels))
        one_hot = np.eye(n_labels)[labels[batch.tokens]]
        observed_counts = _boundary_transition_counts(one_hot, batch) + sum(
            one_hot[prev_step].T @ one_hot[step] for prev_step, step in batch.links()
        )

        weights = np.zeros((len(CONTEXT_OFFSETS), len(vocabulary) + 1, n_labels))
        transitions = np.zeros((n_labels, n_labels))
        accumulators = [np.ones_like(weights), np.ones_like(transitions)]
        for _ in range(epochs):
            feature_ids = np.where(
                rng.random(features.shape) < dropout, len(vocabulary), all_feature_ids
            )
            marginals, expected_counts = _forward_backward(
                _emission_scores(weights, feature_ids, token_indices, batch),
                transitions,
                batch,
            )
            gradients = [
                l2 * weights,
                l2 * transitions + expected_counts - observed_counts,
            ]
            for offset, gradient in zip(CONTEXT_OFFSETS, gradients[0]):
                neighbours = batch.neighbours(offset)
                np.add.at(
                    gradient,
                    feature_ids[neighbours[neighbours >= 0]],
                    (marginals - one_hot)[neighbours >= 0, None],
                )
            gradients[0][:, -1] = 0
            for params, gradient, accumulator in zip(
                (weights, transitions), gradients, accumulators
            ):
                accumulator += gradient * gradient
                params -= gradient / np.sqrt(accumulator)
        return cls(
            vocabulary, weights.astype(np.float32), transitions.astype(np.float32)
        )
