"""A linear-chain conditional random field (CRF) with binary labels (Lafferty et al., 2001)."""

import math
from collections.abc import Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np

from curbcast.llm.batches import sizes_to_offsets, owners

Features = Sequence[Sequence[str]]


class ChainModel(NamedTuple):
    """CRF parameters: feature weights for label 1 and transition scores for each label pair."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, items: Features) -> list[bool]:
        """Return the most likely label sequence using Viterbi, with label 0 as the start state."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        score_0 = 0.0
        score_1 = -math.inf
        backpointers = []
        for features in items:
            emission = math.fsum(map(self.weights.get, features, repeat(0.0)))
            backpointers.append(
                (
                    score_1 + trans_10 > score_0 + trans_00,
                    score_1 + trans_11 > score_0 + trans_01,
                )
            )
            score_0, score_1 = (
                max(score_0 + trans_00, score_1 + trans_10),
                max(score_0 + trans_01, score_1 + trans_11) + emission,
            )
        label, labels = score_1 > score_0, []
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]


def fit_chain_model(
    sequences: Sequence[tuple[Features, Sequence[bool]]],
    penalty: float = 0.3,
    steps: int = 150,
) -> ChainModel:
    """Fit a CRF to labelled sequences with Adam, maximising log-likelihood with an L2 ``penalty``."""
    items = [
        features for sequence_features, _ in sequences for features in sequence_features
    ]
    names = sorted({name for features in items for name in features})
    name_to_idx = {name: i for i, name in enumerate(names)}
    feature_idx = np.array(
        [name_to_idx[name] for features in items for name in sorted(features)], int
    )
    item_idx = owners(sizes_to_offsets([len(features) for features in items]))
    labels = np.array([label for _, labels in sequences for label in labels], int)
    offsets = sizes_to_offsets([len(labels) for _, labels in sequences if len(labels)])
    prev_labels = np.roll(labels, 1)
    prev_labels[offsets[:-1]] = 0
    transition_counts = np.bincount(2 * prev_labels + labels, minlength=4)

    params, grad_avg, grad_sq_avg = np.zeros((3, 4 + len(names)))
    for step in range(1, steps + 1):
        scores = np.bincount(item_idx, params[4:][feature_idx], len(items))
        marginals = compute_pair_marginals(scores, params[:4].reshape(2, 2), offsets)
        weight_grad = np.bincount(
            feature_idx, (labels - marginals[:, :, 1].sum(axis=1))[item_idx], len(names)
        )
        grad = (
            np.append(transition_counts - marginals.sum(axis=0).ravel(), weight_grad)
            - penalty * params
        )
        grad_avg = 0.9 * grad_avg + 0.1 * grad
        grad_sq_avg = 0.9 * grad_sq_avg + 0.1 * grad**2
        params += (
            0.3 * (1 - step / (steps + 1)) * grad_avg / (np.sqrt(grad_sq_avg) + 1e-8)
        )
    return ChainModel(
        dict(zip(names, params[4:].tolist())), params[:4].reshape(2, 2).tolist()
    )


def compute_pair_marginals(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute each item's (previous label, label) marginals with the forward-backward algorithm."""
    factors = np.tile(np.exp(transitions), (len(scores), 1, 1))
    factors[:, :, 1] *= np.exp(np.clip(scores, -100, 100))[:, None]
    forward = np.tile([1.0, 0.0], (len(scores), 1))
    backward = np.ones((len(scores), 2))
    lengths = np.diff(offsets)
    for step in range(1, lengths.max(initial=0)):
        idx = offsets[:-1][lengths > step] + step
        sums = np.einsum("ni,nij->nj", forward[idx - 1], factors[idx - 1])
        forward[idx] = sums / sums.sum(axis=1, keepdims=True)
        idx = offsets[1:][lengths > step] - step
        sums = np.einsum("nij,nj->ni", factors[idx], backward[idx])
        backward[idx - 1] = sums / sums.sum(axis=1, keepdims=True)
    marginals = forward[:, :, None] * factors * backward[:, None, :]
    return marginals / marginals.sum(axis=(1, 2), keepdims=True)
