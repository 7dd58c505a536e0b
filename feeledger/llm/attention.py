"""A small causal self-attention language model over subword IDs, in NumPy.

The model has one attention layer with a learned relative position bias, and a hierarchical softmax
that predicts a frequency class and then a token within it. Texts are processed in sliding windows.
Each window scores only its last ``stride`` tokens and uses the rest as context, so every token is
scored exactly once. Attention never crosses text boundaries.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, starmap

import numpy as np

from feeledger.llm.adam import Weights
from feeledger.llm.arrays import Ragged, lengths_to_offsets, ranges

_PAD_ID = -1

# Logits are converted to base 2 because exp2 costs half as much as exp.
_LOG2_E = 1 / math.log(2)
_MAX_EXPONENT = 43.0

# Windows per attention chunk, chosen so that intermediate arrays fit in the CPU cache.
_CACHED_WINDOWS = 96

# Scores are independent of batch size, so inference uses larger batches than training.
_SCORED_TOKENS = 1 << 15

Exp2Fn = Callable[[np.ndarray], np.ndarray]


def _power(bits: np.ndarray) -> np.ndarray:
    return np.exp2(bits, out=bits)


def _clipped_exp2(bits: np.ndarray) -> np.ndarray:
    return _power(bits.clip(-_MAX_EXPONENT, _MAX_EXPONENT, out=bits))


def _in_safe_range(*normalizers: np.ndarray) -> bool:
    return all(
        4**-_MAX_EXPONENT < z.min() and z.max() < 4**_MAX_EXPONENT for z in normalizers
    )


# A batch is recomputed with clipped logits only if its softmax nears overflow or underflow.
_EXP2_FUNCTIONS = (_power, _clipped_exp2)


@dataclass(frozen=True)
class ModelConfig:
    """Hyperparameters. ``width`` must be even. IDs outside the ``shortlist`` share an embedding."""

    width: int = 16
    window: int = 32
    stride: int = 24
    shortlist: int = 4096
    classes: int = 32
    batch_tokens: int = 8192


@dataclass(frozen=True)
class Batch:
    """Input and target windows padded with ``_PAD_ID``, and each window's source text index."""

    texts: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray


@dataclass
class AttentionModel:
    """Model weights and the token ID mapping (``symbols``). The last ID is the EOS token."""

    shape: ModelConfig
    symbols: np.ndarray
    log_shares: np.ndarray
    class_edges: np.ndarray
    weights: Weights

    @classmethod
    def untrained(cls, counts: np.ndarray, config: ModelConfig) -> "AttentionModel":
        """Initialize a model from token counts with add-one smoothing."""
        top_ids = np.argsort(-counts, kind="stable")[
            : min(config.shortlist, np.count_nonzero(counts))
        ]
        symbols = np.full(len(counts), len(top_ids), np.int32)
        symbols[top_ids] = np.arange(len(top_ids))
        freqs = np.bincount(symbols, counts + 1.0)
        cumsum = np.cumsum(np.sqrt(freqs))
        cutoffs = np.searchsorted(
            cumsum, cumsum[-1] * np.arange(config.classes) / config.classes
        )
        edges = np.unique([*cutoffs, len(freqs)])
        class_freqs = np.add.reduceat(freqs, edges[:-1])

        rng = np.random.default_rng(0)
        width = config.width
        weights = {
            "embedding": rng.normal(0, 0.3, (len(freqs), width)),
            "query": rng.normal(0, width**-0.5, (width, width)),
            "key": rng.normal(0, width**-0.5, (width, width)),
            "value": rng.normal(0, width**-0.5, (width, width)),
            "distance": -np.log1p(np.abs(np.arange(config.window) - 1.0)) * 2,
            # Output layers store their bias in the last column.
            "classes": rng.normal(0, 0.05, (len(class_freqs), width + 1)),
            "members": rng.normal(0, 0.05, (len(freqs), width + 1)),
        }
        weights["classes"][:, -1] = np.log(class_freqs / freqs.sum())
        weights["members"][:, -1] = np.log(
            freqs / np.repeat(class_freqs, np.diff(edges))
        )
        weights = {name: array.astype(np.float32) for name, array in weights.items()}
        return cls(
            config, symbols, np.log((counts + 1.0) / freqs[symbols]), edges, weights
        )

    def batches(self, texts: Ragged, tokens: int | None = None) -> Iterator[Batch]:
        """Yield windows covering each text and its EOS token, batched round-robin to mix texts."""
        window = self.shape.window
        stride = self.shape.stride
        eos = self.symbols[-1]
        window_counts = texts.lengths // stride + 1
        overlap = window - stride
        offsets = lengths_to_offsets(overlap + window_counts * stride + 1)
        text_starts = offsets[:-1]
        symbols = np.full(offsets[-1], _PAD_ID, np.int32)
        symbols[text_starts + overlap] = symbols[
            text_starts + overlap + 1 + texts.lengths
        ] = eos
        symbols[ranges(text_starts + overlap + 1, texts.lengths)] = self.symbols.take(
            texts.values
        )

        text_ids = np.repeat(np.arange(len(texts)), window_counts)
        starts = text_starts[text_ids] + ranges(0, window_counts) * stride
        spans = np.lib.stride_tricks.sliding_window_view(symbols, window + 1)
        num_batches = -(
            -len(starts) // max((tokens or self.shape.batch_tokens) // stride, 1)
        )
        for i in range(num_batches):
            batch_spans = spans[starts[i::num_batches]]
            yield Batch(
                text_ids[i::num_batches], batch_spans[:, :-1], batch_spans[:, -stride:]
            )

    def log10_probabilities(self, texts: Ragged) -> np.ndarray:
        """Return the log10 probability of each text, including its EOS token."""
        log_probs = np.full(len(texts), self.log_shares[-1])
        is_nonempty = texts.lengths > 0
        token_log_shares = self.log_shares.take(texts.values)
        log_probs[is_nonempty] += np.add.reduceat(
            token_log_shares, texts.offsets[:-1][is_nonempty]
        )
        for batch in self.batches(texts, _SCORED_TOKENS):
            log_probs += np.bincount(batch.texts, self._window_logs(batch), len(texts))
        return log_probs / np.log(10)

    def gradients(self, batch: Batch) -> Weights:
        """Compute gradients of the batch's mean negative log-likelihood per token."""
        for exp2_fn in _EXP2_FUNCTIONS:
            with np.errstate(all="ignore"):
                attention = _Attention(self.weights, batch, exp2_fn, is_training=True)
                output = _HierarchicalSoftmax(
                    self, attention.states, batch.targets, exp2_fn
                )
                gradients, d_states = output.gradients()
            if _in_safe_range(attention.totals, output.totals):
                break
        return gradients | attention.gradients(d_states)

    def _window_logs(self, batch: Batch) -> np.ndarray:
        for exp2_fn in _EXP2_FUNCTIONS:
            with np.errstate(all="ignore"):
                attention = _Attention(self.weights, batch, exp2_fn, is_training=False)
                output = _HierarchicalSoftmax(
                    self, attention.states, batch.targets, exp2_fn
                )
                log_probs = output.window_logs()
            if (
                _in_safe_range(attention.totals, output.totals)
                and np.isfinite(log_probs).all()
            ):
                break
        return log_probs

    @cached_property
    def choices(self) -> "_Choices":
        """The layout of the output layer."""
        return _Choices(self.class_edges)


class _Attention:
    """Masked attention for one batch. Caches activations for the backward pass when training."""

    def __init__(
        self, weights: Weights, batch: Batch, exp2_fn: Exp2Fn, is_training: bool
    ) -> None:
        (num_windows, window), stride = batch.inputs.shape, batch.targets.shape[1]
        embedding = weights["embedding"]
        self._symbols = np.maximum(batch.inputs, 0)
        width, dtype = embedding.shape[1], embedding.dtype
        self._weights, self._kept = weights, []
        # Applying the key projection to the queries gives the same scores from fewer rows.
        self._match = weights["query"] @ weights["key"].T * width**-0.5
        distances = np.arange(window - stride, window)[:, None] - np.arange(window)
        self._distances = np.maximum(distances, 0)
        exp_bias = _clipped_exp2(weights["distance"] * _LOG2_E)[self._distances] * (
            distances >= 0
        )
        w_qk = self._match * _LOG2_E
        ones = np.ones(window, dtype)

        self.states = np.empty((num_windows, stride, width), dtype)
        self.totals = np.empty((num_windows, stride), dtype)
        for start in range(0, num_windows, _CACHED_WINDOWS):
            chunk = slice(start, start + _CACHED_WINDOWS)
            x = embedding.take(self._symbols[chunk], axis=0)
            x_q = x[:, -stride:].copy()
            keys = _transpose_with_constant_row(x, last_row=-1)
            queries = _project(x_q, w_qk)
            exp_scores = exp2_fn(queries @ keys[:, :-1])
            exp_scores *= exp_bias
            left_padded = np.flatnonzero(batch.inputs[chunk, 0] == _PAD_ID)
            exp_scores[left_padded] *= (
                batch.inputs[start + left_padded, None, :] != _PAD_ID
            )
            normalizers = np.dot(
                _flatten(exp_scores), ones, out=self.totals[chunk].ravel()
            )
            scale = (1 / normalizers).repeat(width).reshape(queries.shape)
            context = exp_scores @ x
            context *= scale
            hidden = _project(context, weights["value"])
            hidden += x_q
            # Softsign keeps the hidden states between -1 and 1.
            denom = np.abs(hidden)
            denom += 1
            np.divide(hidden, denom, out=self.states[chunk])
            if is_training:
                self._kept.append(
                    (chunk, x, x_q, keys, queries, exp_scores, scale, context, denom)
                )

    def gradients(self, d_states: np.ndarray) -> Weights:
        """Backpropagate state gradients to the weights, overwriting the cached activations."""
        weights, (_, stride, width) = self._weights, self.states.shape
        w_value_t = weights["value"].T.copy()
        w_qk_t = self._match.T.copy()
        d_embedding = _RowAccumulator(weights["embedding"])
        d_qk = 0
        d_value = 0
        d_bias = 0
        for chunk, x, x_q, keys, queries, exp_scores, scale, context, denom in reversed(
            self._kept
        ):
            denom *= denom
            d_hidden = np.divide(d_states[chunk], denom, out=denom)
            d_value += _flatten(context).T @ _flatten(d_hidden)
            # Softmax backward: the last row of keys (-1) subtracts each row's expected gradient.
            augmented = np.empty((len(x), stride, width + 1), x.dtype)
            d_context = augmented[..., :-1]
            scale *= d_hidden
            np.matmul(_flatten(scale), w_value_t, out=_flatten(augmented)[:, :-1])
            context *= d_context
            _flatten(augmented)[:, -1] = _flatten(context) @ np.ones(width, x.dtype)
            d_scores = augmented @ keys
            d_scores *= exp_scores
            d_bias += np.ones(len(exp_scores), exp_scores.dtype) @ d_scores.reshape(
                len(exp_scores), -1
            )

            d_queries = d_scores @ x
            d_qk += _flatten(x_q).T @ _flatten(d_queries)
            d_hidden += _project(d_queries, w_qk_t)
            queries *= 1 / _LOG2_E
            d_x = exp_scores.mT @ d_context
            d_x += d_scores.mT @ queries
            d_x[:, -stride:] += d_hidden
            d_embedding.add(self._symbols[chunk], d_x)
        return {
            "embedding": d_embedding.totals,
            "query": d_qk @ weights["key"] * width**-0.5,
            "key": d_qk.T @ weights["query"] * width**-0.5,
            "value": d_value,
            "distance": np.bincount(self._distances.ravel(), d_bias).astype(
                d_value.dtype
            ),
        }


class _Choices:
    """Hierarchical softmax layout. Each class has a block of all classes, then its own members.

    ``rows`` concatenates these blocks as row indices into the two stacked output layers.
    ``right_rows`` holds each symbol's class and member target indices within its class's block.
    """

    def __init__(self, class_edges: np.ndarray) -> None:
        num_classes = len(class_edges) - 1
        sizes = np.diff(class_edges)
        members = np.split(num_classes + np.arange(class_edges[-1]), class_edges[1:-1])
        self.rows = np.concatenate(
            [np.append(np.arange(num_classes), rows) for rows in members]
        )
        self.levels = np.stack([self.rows < num_classes, self.rows >= num_classes])
        self.count = num_classes
        self.blocks = list(_edges_to_slices(lengths_to_offsets(num_classes + sizes)))
        self.right_rows = np.stack(
            [np.arange(num_classes).repeat(sizes), ranges(num_classes, sizes)]
        )
        # _PAD_ID indexes the last entry, so padding sorts after all classes.
        self.class_of = np.arange(
            num_classes + 1, dtype=np.min_scalar_type(num_classes)
        ).repeat([*sizes, 1])


class _HierarchicalSoftmax:
    """Two-level hierarchical softmax for one batch.

    Tokens are sorted by class, so one matmul computes both levels for all tokens in a class.
    Each class's forward and backward passes run together, while its activations are in CPU cache.
    """

    def __init__(
        self,
        model: AttentionModel,
        states: np.ndarray,
        targets: np.ndarray,
        exp2_fn: Exp2Fn,
    ) -> None:
        layout = self._choices = model.choices
        classes = layout.class_of.take(targets.ravel())
        self._order = np.argsort(classes, kind="stable")
        classes = classes.take(self._order)
        offsets = classes.searchsorted(np.arange(layout.count + 1, dtype=classes.dtype))
        sizes = np.diff(offsets)
        self._scored = self._order[: offsets[-1]]
        self._blocks = list(zip(layout.blocks, _edges_to_slices(offsets)))
        self._shape, self._power = states.shape, exp2_fn

        self._inputs = _flatten(states).take(self._scored, axis=0)
        layers = np.concatenate([model.weights["classes"], model.weights["members"]])
        self._layer = layers.take(layout.rows, axis=0)
        self._levels = layout.levels.astype(states.dtype)
        self.totals = np.empty((2, offsets[-1]), states.dtype)
        target_rows = layout.right_rows.take(targets.take(self._scored), axis=1)
        self._right = target_rows * sizes.repeat(sizes) + ranges(0, sizes)

    def window_logs(self) -> np.ndarray:
        """Return the total natural log probability of each window's target tokens."""
        numerators = [
            exps.take(self._right[:, tokens]) for _, tokens, exps in self._odds()
        ]
        class_log_probs, member_log_probs = np.log(
            np.concatenate(numerators, axis=1) / self.totals
        )
        num_windows, stride, _ = self._shape
        return np.bincount(
            self._scored // stride, class_log_probs + member_log_probs, num_windows
        )

    def gradients(self) -> tuple[Weights, np.ndarray]:
        """Compute gradients for both output layers and for the hidden states."""
        weights = self._layer[:, :-1].copy()
        loss_scale = 1 / len(self._scored)
        d_layer = np.empty_like(self._layer)
        ones = np.ones_like(self.totals[0])
        d_states = np.empty((len(self._order), weights.shape[1]), weights.dtype)
        d_states[len(self._scored) :] = 0
        for block, tokens, d_logits in self._odds():
            d_logits *= self._levels[:, block].T @ (loss_scale / self.totals[:, tokens])
            d_logits.ravel()[self._right[:, tokens].ravel()] -= loss_scale
            np.matmul(d_logits, self._inputs[tokens], out=d_layer[block, :-1])
            d_layer[block, -1] = d_logits.dot(ones[tokens])
            np.matmul(d_logits.T, weights[block], out=d_states[tokens])

        num_classes = self._choices.count
        d_classes, d_members = (
            d_layer.compress(level, axis=0) for level in self._choices.levels
        )
        grads = {
            "classes": d_classes.reshape(num_classes, num_classes, -1).sum(axis=0),
            "members": d_members,
        }
        inverse_order = np.empty_like(self._order)
        inverse_order[self._order] = np.arange(len(inverse_order))
        return grads, d_states.take(inverse_order, axis=0).reshape(self._shape)

    def _odds(self) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield each class's row slice, token slice and exponentiated logits. Fills ``totals``."""
        layer = self._layer * _LOG2_E
        for block, tokens in self._blocks:
            exps = self._power(
                layer[block]
                @ _transpose_with_constant_row(self._inputs[tokens], last_row=1)
            )
            np.matmul(self._levels[:, block], exps, out=self.totals[:, tokens])
            yield block, tokens, exps


class _RowAccumulator:
    """Scatter-add accumulator for table rows. Columns are added in pairs, as complex numbers."""

    def __init__(self, table: np.ndarray) -> None:
        self.totals = np.zeros_like(table)
        self._pairs = self.totals.view(np.result_type(table, 1j)).ravel()
        self._cells = np.arange(len(self._pairs)).reshape(len(table), -1)

    def add(self, indices: np.ndarray, rows: np.ndarray) -> None:
        """Add each row to ``totals`` at the corresponding index."""
        flat_indices = self._cells.take(indices, axis=0).ravel()
        np.add.at(self._pairs, flat_indices, rows.view(self._pairs.dtype).ravel())


def _flatten(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(-1, vectors.shape[-1])


def _project(vectors: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (_flatten(vectors) @ matrix).reshape(vectors.shape)


def _transpose_with_constant_row(vectors: np.ndarray, last_row: float) -> np.ndarray:
    """Transpose the last two axes and append a constant row. Matmul is fastest in this layout."""
    *batch_dims, num_rows, width = vectors.shape
    transposed = np.empty((*batch_dims, width + 1, num_rows), vectors.dtype)
    transposed[..., :-1, :], transposed[..., -1, :] = vectors.mT, last_row
    return transposed


def _edges_to_slices(edges: np.ndarray) -> Iterator[slice]:
    return starmap(slice, pairwise(edges.tolist()))
