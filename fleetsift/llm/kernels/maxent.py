"""A maximum-entropy language model with feature hashing and a class-factored softmax.

Each token maps to one of ``BRANCHING_FACTOR`` slots in one of ``BRANCHING_FACTOR`` classes, and
``P(slot | history) = P(class | history) * P(slot | class, history)``. Each context feature is
hashed to one weight row for the first factor and, combined with the class, to another for the
second. The rows are added to the log priors, so all-zero weights give the unigram model.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fleetsift.llm.kernels.hashing import combine, mix64
from fleetsift.llm.kernels.ragged import lengths_to_offsets, ranges
from fleetsift.llm.kernels.words import TokenizedBatch, split_words

BRANCHING_FACTOR = 32
NUM_SLOTS = BRANCHING_FACTOR * BRANCHING_FACTOR

# Shared slot for out-of-vocabulary words: those that are unseen or too rare to be assigned a slot.
RARE_SLOT = NUM_SLOTS - 1

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = b""

# Lookback offsets of the words in each feature: a bigram, a trigram and two skip-grams.
CONTEXT_OFFSETS = ((1,), (1, 2), (2,), (3,))

_MINIBATCH_TOKENS = 2048
_LEARNING_RATE = 0.25
_PRIOR_COUNT = 16.0


def tokenize(texts: pa.Array) -> TokenizedBatch:
    """Split each text into lowercased words and append ``END_TOKEN``."""
    words = split_words(texts)
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
    )
    codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
    return TokenizedBatch(vocabulary, codes, lengths_to_offsets(words.counts + 1))


def assign_slots(counts: np.ndarray) -> np.ndarray:
    """Assign a slot to each word, given the counts of a lexicographically sorted vocabulary.

    Half of the slots go to the most frequent words, one per word. The remaining words are bucketed
    into contiguous ranges of equal total frequency, which keeps words with a common stem or script
    together.
    """
    is_frequent = np.zeros(len(counts), bool)
    is_frequent[np.argsort(-counts, kind="stable")[: NUM_SLOTS // 2]] = True
    cumulative_counts = lengths_to_offsets(counts * ~is_frequent)
    shared_slots = NUM_SLOTS // 2 + cumulative_counts[:-1] / (
        cumulative_counts[-1] + 1
    ) * (RARE_SLOT - NUM_SLOTS // 2)
    return np.where(is_frequent, np.cumsum(is_frequent) - 1, shared_slots).astype(
        np.int64
    )


def hash_context_features(tokens: TokenizedBatch, hashes: np.ndarray) -> np.ndarray:
    """Return one hash per context feature and token, zero-padding before the start of each text."""
    positions = ranges(np.zeros(len(tokens.counts), np.int64), tokens.counts)
    features = []
    for feature_index, offsets in enumerate(CONTEXT_OFFSETS):
        feature = np.zeros(len(hashes), np.uint64)
        for offset in offsets:
            feature = combine(feature, np.roll(hashes, offset) * (positions >= offset))
        features.append(mix64(feature, seed=feature_index))
    return np.stack(features)


def scatter_subtract_rows(
    table: np.ndarray, rows: np.ndarray, updates: np.ndarray
) -> None:
    """Compute ``np.subtract.at(table, rows, updates)`` faster, for even-width float32 tables.

    ``np.subtract.at`` works one element at a time. Here the first update to each row is applied to
    the whole row at once. Only updates with a duplicate row index are applied element-wise, two
    floats at a time through a complex64 view.
    """
    positions = np.arange(len(rows))
    first_positions = np.empty(len(table), positions.dtype)
    first_positions[rows] = len(rows)
    np.minimum.at(first_positions, rows, positions)
    first_positions = first_positions.take(rows)
    updated_rows = table.take(rows, axis=0)
    updated_rows -= updates.take(first_positions, axis=0)
    row_dtype = np.dtype((np.void, table.strides[0]))
    table.view(row_dtype).put(rows, updated_rows.view(row_dtype))
    duplicate_positions = np.flatnonzero(first_positions != positions)
    complex_view = table.view(np.complex64)
    flat_indices = rows.take(duplicate_positions)[:, np.newaxis] * complex_view.shape[
        1
    ] + np.arange(complex_view.shape[1])
    remaining_updates = updates.take(duplicate_positions, axis=0).view(np.complex64)
    np.subtract.at(
        complex_view.reshape(-1),
        flat_indices.reshape(-1),
        remaining_updates.reshape(-1),
    )


@dataclass(frozen=True)
class MaxEntModel:
    """Maximum-entropy next-token model.

    ``weights`` has ``BRANCHING_FACTOR`` columns; ``priors`` holds each slot's unigram probability.
    """

    weights: np.ndarray
    priors: np.ndarray

    def log10_lift(self, features: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return ``log10(P(slot | history) / P(slot))`` for each token."""
        lift = -np.log10(self.priors[slots])
        for minibatch, _, probabilities, targets in self._softmaxes(features, slots):
            lift[minibatch] += np.log10(probabilities[np.arange(len(targets)), targets])
        return lift

    def learn(
        self, features: np.ndarray, slots: np.ndarray, update_counts: np.ndarray
    ) -> None:
        """Run one pass of minibatch gradient descent, updating the weights in place.

        ``update_counts`` tracks the number of updates to each weight row. As in AdaGrad, a row's
        step size decays with the square root of that count, so frequent and rare features both get
        a suitable learning rate.
        """
        # An unpickled array has its own dtype instance, which makes `add.at` 20 times slower.
        counts_view = update_counts.view(update_counts.dtype.type)
        for _, rows, gradients, targets in self._softmaxes(features, slots):
            gradients[np.arange(len(targets)), targets] -= 1
            np.add.at(counts_view, rows.reshape(-1), 1.0)
            step_sizes = _LEARNING_RATE / np.sqrt(counts_view.take(rows) + _PRIOR_COUNT)
            for feature_rows, step_size in zip(rows, step_sizes.astype(np.float32)):
                scatter_subtract_rows(
                    self.weights, feature_rows, gradients * step_size[:, np.newaxis]
                )

    def _softmaxes(self, features: np.ndarray, slots: np.ndarray) -> Iterator[tuple]:
        """Yield the token slice, weight rows, probabilities and targets per minibatch and factor."""
        priors_by_class = np.maximum(self.priors, np.finfo(float).tiny).reshape(
            BRANCHING_FACTOR, BRANCHING_FACTOR
        )
        class_logits = np.log(priors_by_class.sum(axis=1)).astype(np.float32)
        slot_logits = np.log(
            priors_by_class / priors_by_class.sum(axis=1, keepdims=True)
        ).astype(np.float32)
        for start in range(0, len(slots), _MINIBATCH_TOKENS):
            minibatch = slice(start, start + _MINIBATCH_TOKENS)
            classes, slots_in_class = np.divmod(slots[minibatch], BRANCHING_FACTOR)
            conditioned_features = mix64(
                features[:, minibatch] + classes.view(np.uint64)
            )
            yield minibatch, *self._softmax(
                features[:, minibatch], class_logits
            ), classes
            yield minibatch, *self._softmax(
                conditioned_features, slot_logits.take(classes, axis=0)
            ), slots_in_class

    def _softmax(
        self, features: np.ndarray, logits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = (((features >> 32) * len(self.weights)) >> 32).view(np.int64)
        scores = self.weights.take(rows[0], axis=0)
        scores += logits
        for feature_rows in rows[1:]:
            scores += self.weights.take(feature_rows, axis=0)
        # The logits are close to log probabilities, so clipping is enough to avoid overflow.
        np.exp(scores.clip(-60, 60, out=scores), out=scores)
        scores /= (scores @ np.ones(BRANCHING_FACTOR, np.float32))[:, np.newaxis]
        return rows, scores
