"""A small neural network that predicts a token from its left and right context.

The context embeddings are concatenated and fed through one hidden layer. The output is a hierarchical softmax: the root
selects a class, and each class selects a token or a subclass. A larger vocabulary makes the tree deeper, not wider, so
the cost per token is logarithmic in the vocabulary size. Nodes are numbered in level order from the root, 0; tokens
occupy the last nodes in id order, so the lowest ids have the shortest paths.

Every path includes the root and a class. In a tree with subclasses, both are factorised into a softmax over groups and
a softmax within the group, so n outputs need only 2 * sqrt(n) logits. For large batches, these four narrow softmaxes
are fused column-wise, so each window needs a single matrix multiplication for all of them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from sunweave.llm.arrays import counts_to_offsets, concat_ranges

# Sized so that a chunk of logits fits in the CPU cache.
_LOGITS_PER_CHUNK = 2**17
_WEIGHTS_PER_CHUNK = 2**15
_USES_PER_UPDATE = 2
_MAX_STEPS_PER_UPDATE = 8
_WINDOWS_PER_GATHERED_STEP = 4096
# Fusing softmaxes copies their weights, which only pays off with at least this many windows per fused matrix.
_WINDOWS_PER_JOINED_MATRIX = 8
# A matmul copies its operands first, which costs more than multiplying this many rows individually.
_SMALL_ROW_COUNT = 12
# With up to this many short runs, multiplying them separately is faster than stacking them.
_SMALL_RUN_COUNT = 64


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: context tokens per side, layer sizes, softmax width and number of subclasses."""

    radius: int = 2
    embedding: int = 16
    hidden: int = 32
    n_classes: int = 64
    n_subclasses: int = 0

    @property
    def n_softmaxes(self) -> int:
        """The number of internal nodes (root, classes and subclasses), and the node index of the first token."""
        return 1 + self.n_classes + self.n_subclasses

    @property
    def n_ids(self) -> int:
        """The vocabulary size, also used as the padding id at both ends of a text."""
        return self.n_softmaxes * (self.n_classes - 1) + 1

    @property
    def n_groups(self) -> int:
        """The number of equal-sized groups that the outputs of the root and of each class are split into."""
        max_groups = math.isqrt(self.n_classes) if self.n_subclasses else 1
        return max(n for n in range(1, max_groups + 1) if self.n_classes % n == 0)

    def layers(self) -> dict[str, tuple[int, ...]]:
        """Return the weight shape of each layer. The last row of a softmax matrix is its bias."""
        group_size = self.n_classes // self.n_groups
        return {
            "embeddings": (self.n_ids + 1, self.embedding),
            "hidden": (2 * self.radius * self.embedding, self.hidden),
            "hidden_bias": (self.hidden,),
            "class_groups": (1, self.hidden + 1, self.n_groups),
            "classes": (self.n_groups, self.hidden + 1, group_size),
            "member_groups": (self.n_classes, self.hidden + 1, self.n_groups),
            "members": (self.n_classes * self.n_groups, self.hidden + 1, group_size),
            "submembers": (self.n_subclasses, self.hidden + 1, self.n_classes),
        }

    def choice_counts(self, token_counts: np.ndarray) -> dict[str, np.ndarray]:
        """Aggregate token counts into a count for each output of each softmax, keyed by layer."""
        node_counts = np.concatenate([np.zeros(self.n_softmaxes), token_counts])
        child_counts = node_counts[1:].reshape(-1, self.n_classes)
        for node in reversed(range(self.n_softmaxes)):
            node_counts[node] = child_counts[node].sum()
        grouped = child_counts[: 1 + self.n_classes].reshape(
            1 + self.n_classes, self.n_groups, -1
        )
        return {
            "class_groups": grouped[:1].sum(axis=2),
            "classes": grouped[0],
            "member_groups": grouped[1:].sum(axis=2),
            "members": np.concatenate(grouped[1:]),
            "submembers": child_counts[1 + self.n_classes :],
        }

    def windows(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build one row per token: its context ids followed by its own id. ``offsets`` delimits the texts."""
        is_token = np.ones(len(ids) + self.radius * len(offsets), bool)
        is_token[
            concat_ranges(
                offsets + self.radius * np.arange(len(offsets)),
                np.full(len(offsets), self.radius),
            )
        ] = False
        padded = np.full(len(is_token), self.n_ids, ids.dtype)
        padded[is_token] = ids
        windows = np.empty((len(ids), 2 * self.radius + 1), ids.dtype)
        for column, shift in enumerate(
            (*range(-self.radius, 0), *range(1, self.radius + 1), 0)
        ):
            windows[:, column] = padded[np.roll(is_token, shift)]
        return windows


class WindowNetwork:
    """A network with its ``weights`` in one flat vector. A *window* is a row of context ids, then the target id."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray):
        self.shape, self.weights = shape, weights

    @classmethod
    def from_counts(
        cls, shape: NetworkShape, token_counts: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """Initialise an untrained network that predicts the smoothed unigram distribution of ``token_counts``."""
        network = cls(
            shape, np.zeros(sum(map(math.prod, shape.layers().values())), np.float32)
        )
        layers = network.split(network.weights)
        rng = np.random.default_rng(seed)
        layers["embeddings"][:] = rng.normal(0, 0.1, layers["embeddings"].shape)
        layers["hidden"][:] = rng.normal(
            0, len(layers["hidden"]) ** -0.5, layers["hidden"].shape
        )
        for name, output_counts in shape.choice_counts(token_counts + 0.1).items():
            layers[name][:, -1] = np.log(
                output_counts / output_counts.sum(axis=1, keepdims=True)
            )
        return network

    def split(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat weight or gradient vector into per-layer views."""
        shapes = self.shape.layers()
        parts = np.split(
            vector,
            np.cumsum([math.prod(dimensions) for dimensions in shapes.values()])[:-1],
        )
        return {
            name: part.reshape(dimensions)
            for (name, dimensions), part in zip(shapes.items(), parts)
        }

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each window's target token given its context."""
        result = np.empty(len(windows))
        layers = self.split(self.weights)
        order, sorted_windows = self._by_group(windows)
        tiers = self._tiers(layers, len(windows))
        for chunk in self._passes(len(windows)):
            result[order[chunk]] = _NetworkPass(
                layers, tiers, sorted_windows[chunk]
            ).log_probabilities()
        return result

    def gradient(self, windows: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood over the windows."""
        gradient = np.zeros_like(self.weights)
        self._add_gradient(windows, gradient)
        return gradient

    def trained(self, windows: np.ndarray, rate: float, seed: int) -> "WindowNetwork":
        """Return a copy trained with Adam for one epoch on the shuffled windows, with a decaying learning rate."""
        network = WindowNetwork(self.shape, self.weights.copy())
        order = (
            np.random.default_rng(seed)
            .permutation(len(windows))
            .astype(np.min_scalar_type(len(windows)))
        )
        # The cost of a step grows with the number of weights, so larger vocabularies use larger batches.
        n_steps = math.ceil(
            len(windows)
            / np.clip(len(windows) // 128, 64, max(2048, self.shape.n_ids // 2))
        )
        gradients, moment1, moment2 = np.zeros(
            (3, len(self.weights)), self.weights.dtype
        )
        schedule = self._update_periods(windows, n_steps)
        for step in range(1, n_steps + 1):
            network._add_gradient(
                windows.take(order[step - 1 :: n_steps], axis=0), gradients
            )
            step_size = (
                rate
                * (1 - 0.8 * step / n_steps)
                * math.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for chunk, period in schedule:
                if (n_steps - step) % period == 0:
                    _adam_step(
                        network.weights[chunk],
                        gradients[chunk],
                        moment1[chunk],
                        moment2[chunk],
                        step_size,
                        period,
                    )
        return network

    def _update_periods(
        self, windows: np.ndarray, n_steps: int
    ) -> list[tuple[slice, int]]:
        """Split the weights into chunks, each paired with its number of gradient accumulation steps per update.

        In a large batch, a rare token's gradient is far below Adam's epsilon, so its weights change in proportion to
        the summed gradients regardless of when they are applied. A chunk is thus updated only as often as its tokens occur.
        """
        max_period = np.clip(
            len(windows) // max(1, n_steps) // _WINDOWS_PER_GATHERED_STEP,
            1,
            _MAX_STEPS_PER_UPDATE,
        )

        def compute_period(usage_counts: np.ndarray) -> np.ndarray:
            return np.clip(
                _USES_PER_UPDATE * n_steps // np.maximum(usage_counts, 1), 1, max_period
            )

        periods = np.ones(len(self.weights), np.uint8)
        layers = self.split(periods)
        token_counts = np.bincount(windows[:, -1], minlength=self.shape.n_ids)
        layers["embeddings"][:-1] = compute_period(token_counts)[:, None]
        layers["submembers"][:] = compute_period(
            self.shape.choice_counts(token_counts)["submembers"]
        )[:, None]
        return [
            (chunk, int(periods[chunk].min()))
            for chunk in _iter_slices(len(periods), _WEIGHTS_PER_CHUNK)
        ]

    def _by_group(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shape = self.shape
        groups = (windows[:, -1].astype(np.intp) + shape.n_subclasses) // (
            shape.n_classes // shape.n_groups
        )
        order = np.argsort(
            groups.astype(np.min_scalar_type(shape.n_softmaxes * shape.n_groups)),
            kind="stable",
        )
        return order, windows.take(order, axis=0).astype(np.intp)

    def _passes(self, n_windows: int) -> Iterator[slice]:
        width = self.shape.n_classes
        n_groups = self.shape.n_groups
        logits_per_level = n_groups + width // n_groups if n_groups > 1 else width
        return _iter_slices(n_windows, max(64, _LOGITS_PER_CHUNK // logits_per_level))

    def _tiers(self, layers: dict[str, np.ndarray], n_windows: int) -> list["_Tier"]:
        """Group the softmax layers into tiers from the subclasses up to the root, fusing them for large batches."""
        if self.shape.n_groups == 1:
            upper_tiers = [["members"], ["classes"]]
        elif n_windows < _WINDOWS_PER_JOINED_MATRIX * len(layers["members"]):
            upper_tiers = [
                ["members"],
                ["member_groups"],
                ["classes"],
                ["class_groups"],
            ]
        else:
            upper_tiers = [["members", "member_groups", "classes", "class_groups"]]
        return [
            _Tier({name: layers[name] for name in names})
            for names in (["submembers"], *upper_tiers)
        ]

    def _add_gradient(self, windows: np.ndarray, gradient: np.ndarray) -> None:
        layers = self.split(self.weights)
        layer_grads = self.split(gradient)
        _, sorted_windows = self._by_group(windows)
        tiers = self._tiers(layers, len(windows))
        tier_grads = {tier: tier.open_gradient(layer_grads) for tier in tiers}
        for chunk in self._passes(len(windows)):
            _NetworkPass(layers, tiers, sorted_windows[chunk]).add_gradient(
                layer_grads, tier_grads, 1 / len(windows)
            )
        for tier in tiers:
            tier.close_gradient(tier_grads[tier], layer_grads)


def _iter_slices(length: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, length, step))


def _adam_step(
    weights: np.ndarray,
    gradient: np.ndarray,
    mean: np.ndarray,
    square: np.ndarray,
    size: float,
    n_steps: int,
) -> None:
    """Apply the gradient accumulated over ``n_steps`` and reset it, working in place so the arrays stay in cache.

    The moments are stored as exponentially decayed sums. Their normalisation is folded into the step size and epsilon.
    """
    mean_decay = 0.9**n_steps
    square_decay = 0.99**n_steps
    rms_scale = math.sqrt((1 - square_decay) / n_steps)
    mean *= mean_decay
    mean += gradient
    gradient *= gradient
    square *= square_decay
    square += gradient
    denominator = np.sqrt(square, out=gradient)
    denominator += 1e-4 / rms_scale
    update = np.divide(mean, denominator, out=gradient)
    update *= size * (1 - mean_decay) / rms_scale
    weights -= update
    # Resetting to zero would let the moments of unused weights decay into subnormal floats, which are very slow.
    gradient.fill(1e-12)


class _Tier:
    """A layer of softmaxes, each fused column-wise with its ancestors from the remaining ``layers``.

    ``softmaxes`` is a one-hot mapping from the columns of a ``weights`` matrix to their softmax. ``columns`` holds the
    column selected in each layer for every path through these layers.
    """

    def __init__(self, layers: dict[str, np.ndarray]):
        (self.name, self.weights), *ancestors = layers.items()
        widths = [layer.shape[2] for layer in layers.values()]
        self.width = widths[0]
        self.is_joined = bool(ancestors)
        offsets = counts_to_offsets(widths)
        self.parts = {
            name: slice(*bounds) for name, bounds in zip(layers, pairwise(offsets))
        }
        self.softmaxes = np.eye(len(widths), dtype=self.weights.dtype).repeat(
            widths, axis=0
        )
        self.columns = np.indices(widths).T.reshape(-1, len(widths)) + offsets[:-1]
        if self.is_joined:
            self.weights = np.empty(
                (1, self.weights.shape[1], offsets[-1]), self.weights.dtype
            )
            for name, layer in reversed(layers.items()):
                self.weights = self.weights.repeat(
                    len(layer) // len(self.weights), axis=0
                )
                self.weights[:, :, self.parts[name]] = layer

    def open_gradient(self, layer_grads: dict[str, np.ndarray]) -> np.ndarray:
        """Return the buffer that accumulates the gradient of ``weights``."""
        return np.zeros_like(self.weights) if self.is_joined else layer_grads[self.name]

    def close_gradient(
        self, gradient: np.ndarray, layer_grads: dict[str, np.ndarray]
    ) -> None:
        """Sum the gradients of each fused softmax's copies and add them to ``layer_grads``."""
        if self.is_joined:
            for name, columns in self.parts.items():
                if len(gradient) > len(layer_grads[name]):
                    gradient = gradient.reshape(
                        len(layer_grads[name]), -1, *gradient.shape[1:]
                    ).sum(axis=1)
                layer_grads[name] += gradient[:, :, columns]


class _GroupedMatmul:
    """Compute ``logits`` by multiplying each row of ``hidden`` by the ``weights`` matrix selected by ``matrix_ids``.

    Each long run of equal ids gets its own matmul. Rare tokens produce thousands of short runs, so those of equal
    length are stacked into one batched matmul.
    """

    def __init__(self, hidden: np.ndarray, weights: np.ndarray, matrix_ids: np.ndarray):
        self.logits = np.empty((len(hidden), weights.shape[2]), hidden.dtype)
        self.n_inputs = weights.shape[1] - 1
        offsets = np.concatenate(
            [
                [0],
                np.flatnonzero(matrix_ids[1:] != matrix_ids[:-1]) + 1,
                [len(matrix_ids)],
            ]
        )
        starts, ends = offsets[:-1], offsets[1:]
        matrix_ids = matrix_ids[starts]
        lengths = ends - starts
        # A stacked update adds to each matrix's gradient only once, so exclude ids that occur in several runs.
        is_short = (lengths <= _SMALL_ROW_COUNT) & (
            np.bincount(matrix_ids)[matrix_ids] == 1
        )
        is_stacked = is_short & (np.count_nonzero(is_short) > _SMALL_RUN_COUNT)
        self.runs, self.stacks = [], []
        for matrix_id, start, end in np.stack([matrix_ids, starts, ends], axis=1)[
            ~is_stacked
        ].tolist():
            inputs = hidden[start:end]
            run_weights = weights[matrix_id]
            logits = self.logits[start:end]
            inputs.dot(run_weights, logits)
            self.runs.append(
                (matrix_id, slice(start, end), inputs, run_weights, logits)
            )
        for length in np.flatnonzero(np.bincount(lengths[is_stacked])):
            run_indices = np.flatnonzero(is_stacked & (lengths == length))
            rows = starts[run_indices, None] + np.arange(length)
            inputs = hidden.take(rows, axis=0)
            run_weights = weights.take(matrix_ids[run_indices], axis=0)
            self.logits[rows] = (inputs[:, :, None] @ run_weights[:, None])[:, :, 0]
            self.stacks.append((matrix_ids[run_indices], rows, inputs, run_weights))

    def add_gradient(self, weight_grads: np.ndarray) -> np.ndarray:
        """Accumulate the weight gradient and return the hidden layer's. ``logits`` must already hold its own gradient."""
        hidden_grad = np.empty((len(self.logits), self.n_inputs), self.logits.dtype)
        for matrix_id, rows, inputs, run_weights, logit_grad in self.runs:
            matrix_grad = weight_grads[matrix_id]
            matrix_grad += inputs.T.dot(logit_grad)
            logit_grad.dot(run_weights[:-1].T, hidden_grad[rows])
        for matrix_ids, rows, inputs, run_weights in self.stacks:
            logit_grad = self.logits.take(rows, axis=0)
            # Single-row runs reduce to outer products, for which NumPy's batched matmul is slow.
            run_grads = (
                inputs.mT @ logit_grad
                if rows.shape[1] > 1
                else np.einsum("nri,nrj->nij", inputs, logit_grad)
            )
            weight_grads[matrix_ids] += run_grads
            hidden_grad[rows] = (run_weights[:, None, :-1] @ logit_grad[..., None])[
                ..., 0
            ]
        return hidden_grad


class _SoftmaxTier:
    """One tier's softmaxes, evaluated for the windows from index ``first`` onwards.

    ``targets`` indexes the outputs across the tier's first layer. Windows that share a softmax should be adjacent.
    """

    def __init__(
        self, tier: _Tier, hidden: np.ndarray, first: int, targets: np.ndarray
    ):
        self.tier = tier
        self.first = first
        self.numbers = targets // tier.width
        self.products = _GroupedMatmul(hidden[first:], tier.weights, self.numbers)
        # The hidden activations are bounded, so the logits are too small to overflow the exponential.
        self.odds = np.exp(self.products.logits, out=self.products.logits)
        self.sums = self.odds @ tier.softmaxes
        self.answers = tier.columns.take(targets % len(tier.columns), axis=0).ravel()
        self.answers += np.arange(0, self.odds.size, self.odds.shape[1]).repeat(
            self.sums.shape[1]
        )

    def log_probabilities(self) -> np.ndarray:
        log_probs = np.log(
            self.odds.take(self.answers).reshape(self.sums.shape) / self.sums
        )
        return log_probs.dot(np.ones_like(log_probs[0]))

    def add_gradient(self, weight_grads: np.ndarray, scale: float) -> np.ndarray:
        """Accumulate the softmax gradients and return the hidden layer's. Overwrites the forward results."""
        np.subtract.at(self.odds.reshape(-1), self.answers, self.sums.ravel())
        self.odds *= (scale / self.sums).dot(self.tier.softmaxes.T)
        return self.products.add_gradient(weight_grads)


class _NetworkPass:
    """A forward and backward pass over windows sorted by their target token's group within its class or subclass."""

    def __init__(
        self, layers: dict[str, np.ndarray], tiers: list[_Tier], windows: np.ndarray
    ):
        self.layers = layers
        self.tiers = tiers
        self.neighbours = windows[:, :-1].ravel()
        self.tokens = windows[:, -1]
        self.inputs = (
            layers["embeddings"].take(self.neighbours, axis=0).reshape(len(windows), -1)
        )
        self.hidden = self.inputs @ layers["hidden"]
        self.hidden += layers["hidden_bias"]
        np.tanh(self.hidden, out=self.hidden)

    def choices(self) -> Iterator[_SoftmaxTier]:
        """Yield the softmaxes from the leaves up to the root. Leading windows have shorter paths and skip deeper levels."""
        subclass_tier, *upper_tiers = self.tiers
        n_members = subclass_tier.width**2
        hidden_with_bias = np.concatenate(
            [self.hidden, np.ones_like(self.hidden[:, :1])], axis=1
        )
        # Node indices are relative to the first class member, so a subclass's node index equals its subclass index.
        targets = self.tokens + len(subclass_tier.weights)
        while (first := np.count_nonzero(targets < n_members)) < len(targets):
            yield (
                softmax := _SoftmaxTier(
                    subclass_tier, hidden_with_bias, first, targets[first:] - n_members
                )
            )
            targets[first:] = softmax.numbers
        for tier in upper_tiers:
            yield (softmax := _SoftmaxTier(tier, hidden_with_bias, 0, targets))
            targets = softmax.numbers

    def log_probabilities(self) -> np.ndarray:
        log_probs = np.zeros(len(self.hidden), self.hidden.dtype)
        for softmax in self.choices():
            log_probs[softmax.first :] += softmax.log_probabilities()
        return log_probs

    def add_gradient(
        self,
        layer_grads: dict[str, np.ndarray],
        tier_grads: dict[_Tier, np.ndarray],
        scale: float,
    ) -> None:
        """Accumulate ``scale`` times each window's negative log-likelihood gradient. Overwrites the forward results."""
        *lower_grads, hidden_grad = [
            softmax.add_gradient(tier_grads[softmax.tier], scale)
            for softmax in self.choices()
        ]
        for grad in lower_grads:
            hidden_grad[-len(grad) :] += grad
        tanh_grad = np.square(self.hidden, out=self.hidden)
        hidden_grad *= np.subtract(1, tanh_grad, out=tanh_grad)
        layer_grads["hidden"] += self.inputs.T @ hidden_grad
        layer_grads["hidden_bias"] += np.ones_like(hidden_grad[:, 0]) @ hidden_grad
        input_grad = np.matmul(hidden_grad, self.layers["hidden"].T, out=self.inputs)
        _scatter_add_rows(
            layer_grads["embeddings"],
            self.neighbours,
            input_grad.reshape(len(self.neighbours), -1),
        )


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add ``values`` to ``table`` at ``row_indices``, which may repeat. A complex view adds two columns at a time."""
    if table.shape[1] % 2 == 0:
        complex_dtype = np.result_type(table.dtype, np.complex64)
        table = table.view(complex_dtype)
        values = values.view(complex_dtype)
    for column, column_values in zip(table.T, values.T):
        np.add.at(column, row_indices, column_values)
