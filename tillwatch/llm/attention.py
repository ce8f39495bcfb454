"""A single-layer causal self-attention language model in NumPy.

The model is small enough to train on every token of a corpus using commodity CPUs. The network
predicts the class of the next subword, where each class groups subwords with similar spellings. A
subword's probability within its class is estimated from training bigram counts, conditioned on the
previous symbol (Goodman, "Classes for Fast Maximum Entropy Training", 2001), so the probabilities
of all subwords sum to one.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillwatch.llm.text import lengths_to_offsets

# Logits are clipped to this bound so that softmax is stable without subtracting the maximum.
_LOGIT_LIMIT = np.float32(30)

# Pseudocount that smooths within-class bigram probabilities toward the unigram distribution.
_PAIR_SMOOTHING = 4


@dataclass(frozen=True)
class Architecture:
    """Hyperparameters for model size, context windows and batching.

    Attributes:
        window: Context window length in tokens.
        overlap: Number of leading tokens in a window that the previous window already scored.
        width: Embedding dimension.
        symbols: Number of embeddings. Rare subwords share the last eighth of them.
        classes: Number of output classes.
        followers: Number of most frequent subwords with their own bigram counts after each symbol.
            Counts for the remaining subwords are pooled by class.
        batch_windows: Windows per batch, for both training and scoring.
    """

    window: int = 16
    overlap: int = 4
    width: int = 16
    symbols: int = 1024
    classes: int = 48
    followers: int = 1024
    batch_windows: int = 160

    def shapes(self) -> list[tuple[int, int]]:
        """Return the shapes of the embedding, query, value, position bias and output weights."""
        projection_shape = (self.width, self.width)
        output_shape = (self.width, self.classes)
        return [
            (self.symbols, self.width),
            projection_shape,
            projection_shape,
            (self.window, self.window),
            output_shape,
        ]


@dataclass
class AttentionModel:
    """Network weights and count-based statistics of the language model.

    Attributes:
        symbol_of: Embedding index of each subword.
        class_of: Output class of each subword.
        follower_of: Column index of each subword in ``log_lift``.
        log_unigram: Unigram log probability of each subword.
        log_lift: Per symbol, log multipliers for the next subword's within-class probability.
        prior: Prior probability of each class. The network outputs odds relative to this prior.
    """

    architecture: Architecture
    symbol_of: np.ndarray
    class_of: np.ndarray
    follower_of: np.ndarray
    log_unigram: np.ndarray
    log_lift: np.ndarray
    prior: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls,
        architecture: Architecture,
        counts: np.ndarray,
        vocab: Sequence[str],
        seed: int = 0,
    ) -> "AttentionModel":
        """Initialize a model near the smoothed unigram distribution. The last ID is end-of-text."""
        rank = np.argsort(np.argsort(-counts, kind="stable"))
        n_shared = architecture.symbols // 8
        n_dedicated = architecture.symbols - n_shared
        symbol_of = np.where(rank < n_dedicated, rank, n_dedicated + rank % n_shared)

        unigram_probs = (counts + 0.01) / (counts + 0.01).sum()
        order = np.array(sorted(range(len(counts)), key=vocab.__getitem__))
        # Cap each subword's probability mass at under one class's share, so few classes are empty.
        cumulative_mass = np.cumsum(
            unigram_probs[order].clip(max=0.75 / architecture.classes)
        )
        class_of = np.empty(len(counts), np.int64)
        class_of[order] = (
            np.ceil(cumulative_mass / cumulative_mass[-1] * architecture.classes) - 1
        )
        prior = np.bincount(class_of, unigram_probs, architecture.classes).astype(
            np.float32
        )

        n_followers = architecture.followers
        follower_of = np.where(rank < n_followers, rank, n_followers + class_of)
        log_lift = np.zeros(
            (architecture.symbols, n_followers + architecture.classes), np.float32
        )

        n_params = sum(map(math.prod, architecture.shapes()))
        weights = (
            np.random.default_rng(seed).normal(0, 0.1, n_params).astype(np.float32)
        )
        log_unigram = np.log(unigram_probs)
        model = cls(
            architecture,
            symbol_of,
            class_of,
            follower_of,
            log_unigram,
            log_lift,
            prior,
            weights,
        )
        *_, position_bias, _ = model.split(weights)
        positions = np.arange(architecture.window)
        position_bias[:] = -0.5 * np.abs(positions[:, None] - positions - 1)
        return model

    @property
    def end_id(self) -> int:
        """The end-of-text token ID."""
        return len(self.class_of) - 1

    def split(self, flat: np.ndarray) -> list[np.ndarray]:
        """Split a flat weight or gradient vector into views with the architecture's shapes."""
        shapes = self.architecture.shapes()
        offsets = lengths_to_offsets([math.prod(shape) for shape in shapes])
        return [
            flat[start:end].reshape(shape)
            for start, end, shape in zip(offsets, offsets[1:], shapes)
        ]

    def pairs(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the flat index into ``log_lift`` of the bigram ending at each token.

        ``token_ids`` holds concatenated texts, each terminated by ``end_id``.
        """
        row_offsets = (self.symbol_of * self.log_lift.shape[1]).astype(np.int32)
        return row_offsets.take(np.roll(token_ids, 1)) + self.follower_of.astype(
            np.int32
        ).take(token_ids)

    def with_pair_counts(self, counts: np.ndarray) -> "AttentionModel":
        """Return a copy with within-class probabilities fitted to bigram counts (see ``pairs``)."""
        counts = counts.reshape(self.log_lift.shape)
        classes = np.zeros(counts.shape[1], np.int64)
        classes[self.follower_of] = self.class_of
        within_class_probs = np.exp(self.log_unigram) / self.prior[self.class_of]
        follower_probs = np.bincount(self.follower_of, within_class_probs, len(classes))
        class_totals = (counts @ np.eye(len(self.prior))[classes])[:, classes]
        lift = (counts / follower_probs.clip(min=1e-30) + _PAIR_SMOOTHING) / (
            class_totals + _PAIR_SMOOTHING
        )
        return replace(self, log_lift=np.log(lift).astype(np.float32))

    def train(
        self, token_ids: np.ndarray, learning_rate: float, seed: int
    ) -> np.ndarray:
        """Train for one epoch with Adam and return the updated weights.

        ``token_ids`` holds concatenated texts, each terminated by ``end_id``.
        """
        window = self.architecture.window
        stream = np.resize(
            np.insert(token_ids, 0, self.end_id),
            -(-len(token_ids) // window) * window + 1,
        )
        symbols = self.symbol_of.astype(np.int32)[stream[:-1]].reshape(-1, window)
        targets = self.class_of.astype(np.int32)[stream[1:]].reshape(-1, window)
        order = np.random.default_rng(seed).permutation(len(symbols))
        batches = np.array_split(
            order, -(-len(order) // self.architecture.batch_windows)
        )

        weights = self.weights.copy()
        params = self.split(weights)
        first_moment = np.zeros_like(weights)
        second_moment = np.zeros_like(weights)
        for step, batch in enumerate(batches, 1):
            gradient = self.gradient(
                params, symbols.take(batch, 0), targets.take(batch, 0)
            )
            # Prevent the moments of unused embeddings from decaying into slow denormal floats.
            gradient += 1e-12
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.02 * (gradient * gradient - second_moment)
            schedule = min(1, step / 4) * (1 - 0.9 * step / len(batches))
            bias_correction = math.sqrt(1 - 0.98**step) / (1 - 0.8**step)
            weights -= (
                learning_rate
                * schedule
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-2)
            )
        return weights

    def score(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text.

        ``token_ids`` holds concatenated texts, each terminated by ``end_id``. Texts are scored with
        sliding windows. Each window scores only the tokens after its overlap, so every token is
        scored exactly once and with context. The first window's overlap is padded with ``end_id``.
        """
        window = self.architecture.window
        overlap = self.architecture.overlap
        stride = window - overlap
        lengths = np.diff(offsets)
        n_windows = -(-lengths // stride)
        text_idx = np.repeat(np.arange(len(lengths)), n_windows)
        first_window_idx = lengths_to_offsets(n_windows)[:-1]
        n_scored = (np.arange(len(text_idx)) - first_window_idx[text_idx]) * stride
        starts = offsets[text_idx] + text_idx * (overlap + 1) + n_scored
        # A window may extend past the end of its text, but the causal mask hides those tokens.
        padded = np.insert(
            np.pad(token_ids, (0, window)),
            offsets[:-1].repeat(overlap + 1),
            self.end_id,
        )
        symbols = sliding_window_view(self.symbol_of[padded], window)
        targets = sliding_window_view(self.class_of[padded[overlap + 1 :]], stride)

        params = self.split(self.weights)
        batch_size = self.architecture.batch_windows
        class_lift = np.empty((len(starts), stride), np.float32)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(starts), batch_size)
        ):
            odds = _forward(params, symbols[starts[batch]], overlap)[-1]
            target_odds = odds.take(
                _class_indices(targets[starts[batch]], len(self.prior))
            )
            class_lift[batch] = (target_odds / (_rows(odds) @ self.prior)).reshape(
                -1, stride
            )
        class_lift[np.arange(stride) >= (lengths[text_idx] - n_scored)[:, None]] = 1
        context_scores = np.add.reduceat(
            np.log(class_lift).ravel(), first_window_idx * stride, dtype=float
        )
        ngram_scores = self.log_unigram.take(token_ids) + self.log_lift.take(
            self.pairs(token_ids)
        )
        return (
            context_scores + np.add.reduceat(ngram_scores, offsets[:-1])
        ) / math.log(10)

    def gradient(
        self, params: list, symbols: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the summed loss over a batch of windows, as a flat vector."""
        embeddings, w_query, w_value, _, w_output = params
        x, keys, queries, attention, context, hidden, odds = _forward(params, symbols)

        # The logit gradient is odds * prior / normalizer. Fold both factors into smaller matrices.
        normalizer = _rows(odds) @ self.prior
        odds.ravel()[_class_indices(targets, len(self.prior))] -= (
            normalizer / self.prior.take(targets).ravel()
        )
        scale = np.repeat(1 / normalizer, x.shape[-1]).reshape(x.shape)
        d_hidden = _project(odds, _transpose(w_output * self.prior))
        d_hidden *= scale
        hidden *= scale

        d_context = _project(d_hidden, _transpose(w_value))
        d_scores = d_context @ keys
        d_scores *= attention
        d_scores -= attention * _row_sums(d_scores)
        d_queries = d_scores @ x
        d_x = _project(d_queries, _transpose(w_query))
        d_x += d_hidden
        d_x += attention.mT @ d_context
        d_x += d_scores.mT @ queries

        param_grads = (
            _sum_by_symbol(d_x, symbols, len(embeddings)),
            _rows(x).T @ _rows(d_queries),
            _rows(context).T @ _rows(d_hidden),
            d_scores.sum(axis=0),
            _sum_outer_products(hidden, odds) * self.prior,
        )
        return np.concatenate([grad.ravel() for grad in param_grads])


def _forward(
    params: list, symbols: np.ndarray, start_pos: int = 0
) -> tuple[np.ndarray, ...]:
    """Return each window's activations from ``start_pos`` onward, with the class odds last."""
    embeddings, w_query, w_value, position_bias, w_output = params
    x = embeddings.take(symbols, axis=0)
    query_inputs = np.ascontiguousarray(x[:, start_pos:])
    # With a single head, the key projection can be folded into the query projection.
    keys = _transpose(x)
    queries = _project(query_inputs, w_query)
    attention = _clipped_exp(np.exp, queries @ keys)
    attention *= (np.exp(position_bias) * _causal_mask(len(position_bias)))[start_pos:]
    attention /= _row_sums(attention)
    context = attention @ x
    hidden = _project(context, w_value)
    hidden += query_inputs
    odds = _clipped_exp(np.exp2, _project(hidden, w_output / math.log(2)))
    return x, keys, queries, attention, context, hidden, odds


@cache
def _causal_mask(window: int) -> np.ndarray:
    return np.tri(window, dtype=np.float32)


def _class_indices(classes: np.ndarray, n_classes: int) -> np.ndarray:
    """Return the flat index of each token's class in a (tokens, classes) matrix."""
    return classes.ravel() + np.arange(0, classes.size * n_classes, n_classes)


def _clipped_exp(exp_func: np.ufunc, logits: np.ndarray) -> np.ndarray:
    """Clip and exponentiate logits in place. A bounds check is cheaper than always clipping."""
    if max(logits.max(), -logits.min()) > _LOGIT_LIMIT:
        logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits)
    return exp_func(logits, out=logits)


def _sum_by_symbol(
    batch: np.ndarray, symbols: np.ndarray, n_symbols: int
) -> np.ndarray:
    """Scatter-add vectors by symbol, using a complex view to add two components at a time."""
    is_even_width = batch.shape[-1] % 2 == 0
    values = (
        batch.view(np.promote_types(batch.dtype, np.complex64))
        if is_even_width
        else batch
    )
    sums = np.zeros(n_symbols * values.shape[-1], values.dtype)
    indices = np.arange(len(sums)).reshape(n_symbols, -1).take(symbols, axis=0)
    np.add.at(sums, indices.ravel(), values.ravel())
    return sums.view(batch.dtype)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products over all tokens, in blocks small enough to fit in the CPU cache."""
    n_windows, window, _ = left.shape
    partial_sums = left.reshape(window, n_windows, -1).mT @ right.reshape(
        window, n_windows, -1
    )
    return partial_sums.sum(axis=0)


def _project(batch: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply each token vector by a matrix. A few large matmuls are faster than one per window."""
    n_windows, window, _ = batch.shape
    return (batch.reshape(window, n_windows, -1) @ matrix).reshape(
        n_windows, window, -1
    )


def _rows(batch: np.ndarray) -> np.ndarray:
    return batch.reshape(-1, batch.shape[-1])


def _transpose(matrices: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrices.mT)


def _row_sums(batch: np.ndarray) -> np.ndarray:
    """Broadcast each row's sum across the row. On short rows, matmul is faster than a reduction."""
    size = batch.shape[-1]
    return _project(batch, np.ones((size, size), batch.dtype))
