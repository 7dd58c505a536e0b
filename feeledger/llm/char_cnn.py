"""A character-level CNN that classifies candidate secrets by their content and context.

A frame consists of the left context, the candidate, and the right context. Each region has its own
character embeddings and is pooled separately. A candidate too long for one frame is split across
several and gets the maximum score.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from feeledger.llm.adam import Adam, Weights, sigmoid

BEFORE, INSIDE, AFTER = 24, 48, 8

_REGIONS = (
    slice(0, BEFORE),
    slice(BEFORE, BEFORE + INSIDE),
    slice(BEFORE + INSIDE, None),
)
_ALPHABET_SIZE = 128
_REGION_OFFSETS = np.repeat(
    np.arange(3, dtype=np.int16) * _ALPHABET_SIZE, (BEFORE, INSIDE, AFTER)
)
_EMBEDDING, _KERNEL, _FILTERS = 8, 5, 32
_BATCH, _RATE = 64, 0.02

# (left context, candidate, right context)
Finding = tuple[str, str, str]


def encode_frames(findings: Sequence[Finding]) -> tuple[np.ndarray, np.ndarray]:
    """Encode findings as frames of character codes. Also return each frame's finding index."""
    frames, finding_ids = [], []
    for finding_id, (before, candidate, after) in enumerate(findings):
        last_start = max(len(candidate) - INSIDE, 0)
        for start in (*range(0, last_start, INSIDE), last_start):
            segment = candidate[start : start + INSIDE].ljust(INSIDE, "\0")
            frames += [
                before[-BEFORE:].rjust(BEFORE, "\0"),
                segment,
                after[:AFTER].ljust(AFTER, "\0"),
            ]
            finding_ids.append(finding_id)
    codes = np.frombuffer("".join(frames).encode("ascii", "replace"), np.uint8)
    return codes.reshape(-1, len(_REGION_OFFSETS)) + _REGION_OFFSETS, np.array(
        finding_ids, np.int64
    )


@dataclass(frozen=True)
class CharNetwork:
    """A CNN with an embedding, one ReLU convolution, max and mean pooling, and a linear output."""

    weights: Weights

    @classmethod
    def fit(
        cls, findings: Sequence[Finding], labels: np.ndarray, steps: int = 1200
    ) -> "CharNetwork":
        """Train on labelled findings, where true marks a secret. Training is deterministic."""
        rng = np.random.default_rng(0)
        weights = {
            "embedding": rng.normal(0, 0.3, (3 * _ALPHABET_SIZE, _EMBEDDING)),
            "filters": rng.normal(0, 0.2, (_KERNEL * _EMBEDDING, _FILTERS)),
            "filter_bias": np.zeros(_FILTERS),
            "output": rng.normal(0, 0.1, (len(_REGIONS), 2, _FILTERS)),
            "output_bias": np.zeros(1),
        }
        network = cls(
            {name: array.astype(np.float32) for name, array in weights.items()}
        )
        frames, finding_ids = encode_frames(findings)
        optimizer = Adam(network.weights, _RATE)
        for step in range(steps if len(frames) else 0):
            optimizer.rate = _RATE * (1 - step / steps)
            indices = rng.integers(len(frames), size=_BATCH)
            optimizer.step(
                network.gradients(frames[indices], labels[finding_ids[indices]])
            )
        return network

    def logits(self, findings: Sequence[Finding]) -> np.ndarray:
        """Return the uncalibrated log-odds that each finding is a secret."""
        frames, finding_ids = encode_frames(findings)
        max_logits = np.full(len(findings), -np.inf)
        for start in range(0, len(frames), _BATCH):
            batch = slice(start, start + _BATCH)
            np.maximum.at(
                max_logits, finding_ids[batch], self._forward(frames[batch])[0]
            )
        return max_logits

    def gradients(self, frames: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute gradients of the mean cross-entropy loss."""
        logits, patches, activations, pooled = self._forward(frames)
        d_logits = ((sigmoid(logits) - labels) / len(frames)).astype(activations.dtype)
        d_conv = np.zeros_like(activations)
        for region, (w_max, w_mean) in zip(_REGIONS, self.weights["output"]):
            features = activations[:, region]
            np.put_along_axis(
                d_conv[:, region], features.argmax(axis=1)[:, None], w_max, axis=1
            )
            d_conv[:, region] += w_mean / features.shape[1]
        d_conv *= (activations > 0) * d_logits[:, None, None]

        d_embedding = np.zeros_like(self.weights["embedding"])
        indices = _conv_windows(frames).reshape(-1, 1) * _EMBEDDING + np.arange(
            _EMBEDDING
        )
        np.add.at(
            d_embedding.reshape(-1),
            indices.ravel(),
            (d_conv @ self.weights["filters"].T).ravel(),
        )
        return {
            "embedding": d_embedding,
            "filters": (patches.transpose(0, 2, 1) @ d_conv).sum(axis=0),
            "filter_bias": d_conv.sum(axis=0).sum(axis=0),
            "output": np.einsum("rpnf,n->rpf", pooled, d_logits),
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _forward(self, frames: np.ndarray) -> tuple[np.ndarray, ...]:
        weights = self.weights
        embedded = weights["embedding"].take(_conv_windows(frames), axis=0)
        # One small matmul per frame keeps BLAS single-threaded, avoiding contention on a busy host.
        patches = embedded.reshape(*frames.shape, -1)
        activations = np.maximum(
            patches @ weights["filters"] + weights["filter_bias"], 0
        )
        region_features = (activations[:, region] for region in _REGIONS)
        pooled = np.array([(x.max(axis=1), x.mean(axis=1)) for x in region_features])
        logits = (
            np.einsum("rpnf,rpf->n", pooled, weights["output"]) + weights["output_bias"]
        )
        return logits, patches, activations, pooled


def _conv_windows(frames: np.ndarray) -> np.ndarray:
    padded = np.pad(frames, ((0, 0), (_KERNEL // 2, _KERNEL // 2)))
    return np.lib.stride_tricks.sliding_window_view(padded, _KERNEL, axis=1)
