"""A small causal self-attention language model in NumPy, cheap enough to run on a whole corpus.

A single attention head with a learned relative position bias feeds one hidden layer with a
residual connection. The output is a two-level hierarchical softmax (Goodman, "Classes for Fast
Maximum Entropy Training", 2001) that predicts a token's class, then the token within that class.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import lengths_to_offsets, owners, positions_in_lists

# Logits are clipped to this bound so that softmax can skip the max-subtraction pass.
LOGIT_BOUND = 40.0
# Without weight decay, long runs push attention logits past that bound and they never recover.
WEIGHT_DECAY = 0.02
# Output logits per block, sized to stay in a core's cache between the forward and backward passes.
BLOCK_LOGITS = 102_400
# Tokens per attention block, also sized to stay in cache.
BLOCK_TOKENS = 3072

# Place value and bias of the float32 exponent field.
_EXPONENT_UNIT, _EXPONENT_BIAS = 1 << 23, 127
# Number of float32 values in a cache line.
_FLOATS_PER_CACHE_LINE = 16


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions. When scoring, windows of ``window`` tokens overlap by ``overlap``."""

    width: int = 8
    window: int = 16
    overlap: int = 4
    classes: int = 32
    per_class: int = 32

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.window:
            raise ValueError("The overlap must be below a window.")

    def holding(self, vocab_size: int) -> ModelConfig:
        """Return this config if ``vocab_size`` fits, or a copy with the softmax enlarged to fit."""
        if vocab_size <= self.symbols:
            return self
        per_class = math.isqrt(vocab_size - 1) + 1
        return replace(self, classes=-(-vocab_size // per_class), per_class=per_class)

    @property
    def symbols(self) -> int:
        """The vocabulary size."""
        return self.classes * self.per_class

    @property
    def tensors(self) -> dict[str, tuple[int, ...]]:
        """The shape of each weight tensor, keyed by name."""
        square_shape = self.width, self.width
        return {
            "embedding": (self.symbols, self.width),
            "query": square_shape,
            "distance": (self.window,),
            "value": square_shape,
            "direct": square_shape,
            "classes": (self.classes, self.width),
            "members": (self.classes, self.per_class, self.width),
        }

    def views(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat weight vector into named tensor views."""
        bounds = pairwise(
            lengths_to_offsets([math.prod(shape) for shape in self.tensors.values()])
        )
        return {
            name: weights[start:end].reshape(shape)
            for (name, shape), (start, end) in zip(
                self.tensors.items(), bounds, strict=True
            )
        }

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return small random weights, with attention biased towards recent tokens."""
        num_weights = sum(math.prod(shape) for shape in self.tensors.values())
        weights = (
            np.random.default_rng(seed).normal(0, 0.1, num_weights).astype(np.float32)
        )
        self.views(weights)["distance"][:] = -0.5 * abs(np.arange(self.window) - 1)
        return weights


class WindowBatch(NamedTuple):
    """Windows of ``inputs`` and their next-token ``targets``, with ``scored`` as the loss mask."""

    document: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray
    scored: np.ndarray

    @classmethod
    def over(
        cls, token_ids: np.ndarray, offsets: np.ndarray, window: int, overlap: int
    ) -> WindowBatch:
        """Build sliding windows that score each token once, with no cross-document context.

        Every document must end with the same token, which also serves as its first input.
        """
        lengths = np.diff(offsets)
        stride = window - overlap
        window_offsets = lengths_to_offsets(
            np.maximum(-((overlap - lengths) // stride), 1)
        )
        doc_index = owners(window_offsets)
        start = positions_in_lists(window_offsets) * stride
        padded = np.concatenate(
            [token_ids[-1:], token_ids, np.zeros(window, token_ids.dtype)]
        )
        rows = sliding_window_view(padded, window + 1)[offsets[doc_index] + start]
        positions = np.arange(window)
        is_new = (positions >= overlap) | (start == 0)[:, None]
        in_bounds = positions < (lengths[doc_index] - start)[:, None]
        return cls(doc_index, rows[:, :-1], rows[:, 1:], is_new & in_bounds)

    def in_batches(self, batch_tokens: int) -> Iterator[WindowBatch]:
        """Yield batches of about ``batch_tokens`` tokens, each drawn evenly across documents."""
        num_batches = min(-(-self.inputs.size // batch_tokens), len(self.inputs))
        return (
            WindowBatch(*(field[i::num_batches] for field in self))
            for i in range(num_batches)
        )

    def in_order(self, batch_tokens: int) -> Iterator[WindowBatch]:
        """Yield batches of about ``batch_tokens`` tokens.

        Windows that start a document are batched separately from the rest.
        """
        batch_size = max(batch_tokens // self.inputs.shape[1], 1)
        for rows in np.flatnonzero(self.scored[:, 0]), np.flatnonzero(
            ~self.scored[:, 0]
        ):
            for start in range(0, len(rows), batch_size):
                yield WindowBatch(
                    *(field[rows[start : start + batch_size]] for field in self)
                )


class Network:
    """Forward and backward passes over a flat weight vector, which is used without copying.

    NumPy is only fast along long rows, so the output layer uses one column per token, and
    attention sums and broadcasts along its short rows by multiplying with matrices of ones.
    """

    def __init__(self, config: ModelConfig, weights: np.ndarray) -> None:
        self.shape = config
        self.weights = weights
        self.tensor = config.views(weights)
        distances = (
            np.arange(config.window)[:, None] - np.arange(config.window)
        ).ravel()
        self.gaps = abs(distances)
        self.causal = (distances >= 0).astype(weights.dtype)
        self.ones = np.ones((config.window, config.width), weights.dtype)
        self.exponential = _Exponential(weights.dtype)

    def log_probabilities(
        self, batch: WindowBatch, gradient: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the natural log probability of each scored target, and 0 elsewhere.

        If given, ``gradient`` is overwritten with the gradient of the negative log-likelihood.
        """
        if gradient is None:
            # Leading positions that no window scores are only needed as attention keys.
            grads, query_start = None, int(batch.scored.argmax(axis=1).min())
            num_blocks = min(-(-batch.inputs.size // BLOCK_TOKENS), len(batch.inputs))
            blocks = np.array_split(batch.inputs, num_blocks)
            hidden = np.concatenate(
                [self._attend(block, query_start)[0] for block in blocks]
            )
        else:
            gradient.fill(0)
            grads, query_start = self.shape.views(gradient), 0
            hidden, attention_backward = self._attend(batch.inputs)
        # Sort by target so that each class's rows are contiguous and need only one matmul.
        rows = np.flatnonzero(batch.scored[:, query_start:])
        targets = batch.targets[:, query_start:].take(rows)
        order = np.argsort(targets, kind="stable")
        rows = rows.take(order)
        targets = targets.take(order)
        log_probs = np.zeros(len(hidden), hidden.dtype)
        log_probs[rows], grad_sorted = self._predict(
            hidden.take(rows, axis=0), targets, grads
        )
        if grads:
            inverse_indices = np.full(len(hidden), len(rows))
            inverse_indices[rows] = np.arange(len(rows))
            attention_backward(grad_sorted.take(inverse_indices, axis=0), grads)
        padded_log_probs = np.zeros(batch.scored.shape, hidden.dtype)
        padded_log_probs[:, query_start:] = log_probs.reshape(len(padded_log_probs), -1)
        return padded_log_probs

    def _attend(
        self, inputs: np.ndarray, query_start: int = 0
    ) -> tuple[np.ndarray, Callable]:
        """Return the hidden states from position ``query_start`` on, and a backward function.

        The backward function is only valid when ``query_start`` is 0.
        """
        w, (batch_size, window) = self.tensor, inputs.shape

        def unflatten(rows: np.ndarray) -> np.ndarray:
            return rows.reshape(batch_size, -1, rows.shape[-1])

        def flatten(tensor: np.ndarray) -> np.ndarray:
            return tensor.reshape(-1, tensor.shape[-1])

        token_ids = inputs.astype(np.intp).ravel()
        values = unflatten(w["embedding"].take(token_ids, axis=0))
        x = flatten(values[:, query_start:])
        keys = values.mT.copy()
        logits = flatten(unflatten(x @ (w["query"] * self.exponential.unit)) @ keys)
        logits += self.exponential.zero
        exp_logits = self.exponential(logits)
        position_weights = np.exp(w["distance"])[self.gaps] * self.causal
        exp_logits.reshape(batch_size, -1)[:] *= position_weights[
            query_start * window :
        ]
        exp_sums = exp_logits @ self.ones
        context = flatten(unflatten(exp_logits) @ values)
        context /= exp_sums
        activations = context @ w["value"]
        activations += x @ w["direct"]
        relu_mask = (activations > 0).view(np.uint8).astype(x.dtype)
        activations *= relu_mask

        def backward(grad_hidden: np.ndarray, grads: dict[str, np.ndarray]) -> None:
            grad_pre_relu = np.multiply(relu_mask, grad_hidden, out=relu_mask)
            grads["value"][:], grads["direct"][:] = (
                context.T @ grad_pre_relu,
                x.T @ grad_pre_relu,
            )
            grad_x = grad_hidden
            grad_x += grad_pre_relu @ w["direct"].T.copy()
            grad_weighted_sums = grad_pre_relu @ w["value"].T.copy()
            grad_weighted_sums /= exp_sums
            grad_x += flatten(unflatten(exp_logits).mT @ unflatten(grad_weighted_sums))
            grad_logits = flatten(unflatten(grad_weighted_sums) @ keys)
            grad_weighted_sums *= context
            grad_logits -= grad_weighted_sums @ self.ones.T.copy()
            grad_logits *= exp_logits
            grad_position_bias = np.ones(batch_size, x.dtype) @ grad_logits.reshape(
                batch_size, -1
            )
            grads["distance"][:] = np.bincount(self.gaps, grad_position_bias)
            grad_queries = flatten(unflatten(grad_logits) @ values)
            grads["query"][:] = x.T @ grad_queries
            grad_x += grad_queries @ w["query"].T.copy()
            grad_x += flatten(unflatten(grad_logits).mT @ values) @ w["query"]
            _scatter_add_rows(token_ids, grad_x, grads["embedding"])

        return np.add(activations, x, out=activations), backward

    def _predict(
        self,
        hidden: np.ndarray,
        targets: np.ndarray,
        grads: dict[str, np.ndarray] | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return log probabilities of sorted targets and, given ``grads``, the ``hidden`` gradient.

        That gradient has an extra trailing row of zeros, used for unscored tokens.
        """
        w, (num_tokens, width) = self.tensor, hidden.shape
        target_class = targets // self.shape.per_class
        target_member = targets - target_class * self.shape.per_class
        class_offsets = np.searchsorted(
            target_class, np.arange(self.shape.classes + 1)
        ).tolist()
        states = np.empty((width + 1, num_tokens), hidden.dtype)
        states[:width], states[width] = hidden.T, 1
        class_log_probs, grad_from_classes = self._choose(
            w["classes"][None],
            [0, num_tokens],
            states,
            target_class,
            grads and grads["classes"][None],
        )
        member_log_probs, grad_from_members = self._choose(
            w["members"],
            class_offsets,
            states,
            target_member,
            grads and grads["members"],
        )
        if not grads:
            return class_log_probs + member_log_probs, None
        grad_from_classes += grad_from_members
        grad_hidden = np.zeros((num_tokens + 1, width), hidden.dtype)
        np.matmul(
            grad_from_classes.T,
            np.eye(width, dtype=hidden.dtype),
            out=grad_hidden[:num_tokens],
        )
        return class_log_probs + member_log_probs, grad_hidden

    def _choose(
        self,
        matrices: np.ndarray,
        offsets: list[int],
        states: np.ndarray,
        targets: np.ndarray,
        grad_matrices: np.ndarray | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Compute the log probabilities of ``targets`` for one level of the hierarchical softmax.

        Each column of ``states`` is a hidden state with a 1 appended. Matrix ``n`` applies to
        columns ``offsets[n]:offsets[n + 1]``. If given, ``grad_matrices`` must be all zeros; it
        receives the weight gradients, and the gradient of the hidden states is also returned.
        """
        (_, num_outputs, width), num_tokens, dtype = (
            matrices.shape,
            len(targets),
            states.dtype,
        )
        scaled = matrices @ (
            np.eye(width, width + 1, dtype=dtype) * self.exponential.unit
        )
        scaled[..., width] = self.exponential.zero
        (target_exp, inv_sums), ones = np.empty((2, num_tokens), dtype), np.ones(
            num_outputs, dtype
        )
        grad_states = (
            None if grad_matrices is None else np.empty((width, num_tokens), dtype)
        )
        step = (
            max(BLOCK_LOGITS // num_outputs // _FLOATS_PER_CACHE_LINE, 1)
            * _FLOATS_PER_CACHE_LINE
        )
        buffer = _empty_aligned(num_outputs * step, dtype)
        targets = targets.astype(np.intp)
        column_indices = np.arange(min(step, num_tokens))
        for start in range(0, num_tokens, step):
            end = min(start + step, num_tokens)
            block = states[:, start:end]
            block_size = end - start
            logits = buffer[: num_outputs * block_size].reshape(num_outputs, block_size)
            spans = [
                (
                    n,
                    span := slice(max(offsets[n] - start, 0), offsets[n + 1] - start),
                    logits[:, span],
                )
                for n in range(
                    bisect_right(offsets, start) - 1, bisect_left(offsets, end)
                )
                if offsets[n] < offsets[n + 1]
            ]
            for n, span, span_buffer in spans:
                np.matmul(scaled[n], block[:, span], span_buffer)
            exp_logits = self.exponential(logits)
            exp_sums = ones @ exp_logits
            target_indices = (
                targets[start:end] * block_size + column_indices[:block_size]
            )
            target_exp[start:end] = buffer.take(target_indices)
            np.divide(1, exp_sums, out=inv_sums[start:end])
            if grad_matrices is not None:
                # Normalize the smaller state matrix to avoid dividing every exponentiated logit.
                buffer[target_indices] = target_exp[start:end] - exp_sums
                scaled_states = (block[:width] * inv_sums[start:end]).T
                grad_block = grad_states[:, start:end]
                for n, span, span_buffer in spans:
                    if offsets[n] < start:
                        grad_matrices[n] += span_buffer @ scaled_states[span]
                    else:
                        np.matmul(span_buffer, scaled_states[span], grad_matrices[n])
                    np.matmul(matrices[n].T, span_buffer, grad_block[:, span])
        if grad_matrices is not None:
            grad_states *= inv_sums
        return np.log(target_exp * inv_sums), grad_states


class Adam:
    """In-place Adam optimizer with decoupled weight decay (Loshchilov and Hutter, 2019)."""

    def __init__(self, network: Network, rate: float) -> None:
        self.network = network
        self.rate = rate
        self.steps = 0
        self.gradient, self.mean, self.square = (
            np.zeros_like(network.weights) for _ in range(3)
        )

    def step(self, batch: WindowBatch) -> None:
        """Run one optimization step on a batch."""
        self.network.log_probabilities(batch, self.gradient)
        self.steps += 1
        buffer = self.gradient
        buffer += (
            1e-12  # Keeps the moments of unseen tokens out of the slow subnormal range.
        )
        # The moments are stored as decaying sums, equal to 10 and 100 times their moving averages.
        self.mean *= 0.9
        self.mean += buffer
        self.square *= 0.99
        self.square += np.square(buffer, out=buffer)
        np.sqrt(self.square, out=buffer)
        buffer += 0.1
        np.divide(self.mean, buffer, out=buffer)
        buffer *= self.rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        self.network.weights -= buffer
        self.network.weights *= 1 - self.rate * WEIGHT_DECAY


class _Exponential:
    """In-place exponential for softmax logits, which are passed as ``zero + unit * logit``.

    For float32, each logit is written directly into the exponent bits, which interpolates between
    powers of two (Schraudolph, 1999). A result can be 6% too large, but softmax normalizes by the
    sum of the same approximations, so the probabilities still sum to 1. Callers fold ``unit`` and
    ``zero`` into their weights, since there are far fewer weights than logits.
    """

    def __init__(self, dtype: np.dtype) -> None:
        self.by_bits = dtype == np.float32
        self.unit = _EXPONENT_UNIT / math.log(2) if self.by_bits else 1
        self.zero = _EXPONENT_UNIT * _EXPONENT_BIAS if self.by_bits else 0

    def __call__(self, logits: np.ndarray) -> np.ndarray:
        flat = logits.reshape(-1)
        low = self.zero - self.unit * LOGIT_BOUND
        high = self.zero + self.unit * LOGIT_BOUND
        if flat.min() < low or flat.max() > high:
            np.clip(flat, low, high, out=flat)
        if self.by_bits:
            np.copyto(flat.view(np.int32), flat, casting="unsafe")
        else:
            np.exp(flat, out=flat)
        return flat.reshape(logits.shape)


def _empty_aligned(size: int, dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized vector aligned to a cache line."""
    buffer = np.empty(size + _FLOATS_PER_CACHE_LINE, dtype)
    return buffer[-buffer.ctypes.data // buffer.itemsize % _FLOATS_PER_CACHE_LINE :][
        :size
    ]


def _scatter_add_rows(indices: np.ndarray, rows: np.ndarray, out: np.ndarray) -> None:
    if rows.shape[1] % 2 == 0:  # View as complex numbers to add two columns per pass.
        complex_dtype = np.result_type(rows, np.complex64)
        rows = rows.view(complex_dtype)
        out = out.view(complex_dtype)
    for out_column, column in zip(out.T, rows.T, strict=True):
        np.add.at(out_column, indices, column)
