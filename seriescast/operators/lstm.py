"""NumPy LSTM training and inference, run for one stock within a single Spark task.

A network is serialized as one flat vector. For each layer, bottom to top, it holds the input weights, the recurrent
weights and two biases, each in four blocks for the input, forget, cell and output gates; the linear head comes last.

In memory, each layer is a single matrix applied to the stacked column ``[x; h; 1; 1]`` and a batch is a set of such
columns, so a time step costs one matrix multiplication. The three sigmoid gates come first and are evaluated as
``(1 + tanh(z / 2)) / 2``, so one ``tanh`` call covers all four gates. *Windows* are arrays of shape
(time, feature, sequence).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice, pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_HALF = np.array(0.5, np.float32)
_ONE = np.array(1, np.float32)

# Adam's default beta1, beta2 and epsilon.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8

# Hidden units times sequences per inference batch, sized so that the buffers fit in the CPU cache.
_CACHED_CELLS = 32_768

# Time steps per backpropagation chunk, sized so that the local gradients fit in the CPU cache.
_STRIDE = 6

# NumPy copies strided blocks shorter than its ufunc buffer before processing them. Typical blocks exceed this size.
_BUFFER_SIZE = 256

# Above this many multiplications OpenBLAS repacks both matmul operands, which never pays off for a small batch.
_SMALL_MATMUL_THRESHOLD = 1_000_000

# Splitting a matmul preserves its rounding if the width fills whole SIMD registers and the inner dimension is short.
_LANES, _LONGEST_SUM = 16, 448

# Activations stored per time step: the four gates, the previous cell state, i * g, f * c, and tanh of the new one.
_O, _I, _F, _G, _C, _WRITTEN, _KEPT, _SQUASHED = range(8)


def _aligned_zeros(*shape: int) -> np.ndarray:
    """Allocate a float32 array of zeros aligned to a cache line."""
    size = int(np.prod(shape))
    buffer = np.zeros(size + 16, np.float32)
    start = -buffer.ctypes.data % 64 // 4
    return buffer[start : start + size].reshape(shape)


def _split_row_blocks(
    inner_dim: int, width: int, *matrices: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    """Split matrices into matching row blocks that keep a matmul with an ``inner_dim`` by ``width`` matrix small.

    Rows are multiplied six at a time. The matrices are left unsplit if splitting would change the rounding.
    """
    block_rows = _SMALL_MATMUL_THRESHOLD // (inner_dim * width) // 6 * 6
    if width % _LANES or inner_dim > _LONGEST_SUM or not block_rows:
        return [matrices]
    # A single trailing row would be multiplied as a vector, so merge it into the previous block.
    splits = range(block_rows, len(matrices[0]) - 1, block_rows)
    return [
        tuple(matrix[start:end] for matrix in matrices)
        for start, end in pairwise([0, *splits, None])
    ]


class Network:
    """A stacked LSTM with a linear head on the top layer's last hidden state."""

    def __init__(self, input_size: int, hidden_size: int, num_layers: int):
        gate_rows = 4 * hidden_size
        offset = 0
        index_maps = []
        for n_inputs in [input_size] + [hidden_size] * (num_layers - 1):
            blocks = []
            for n_columns in (n_inputs, hidden_size, 1, 1):
                blocks.append(
                    np.arange(offset, offset + gate_rows * n_columns).reshape(
                        gate_rows, n_columns
                    )
                )
                offset += gate_rows * n_columns
            index_maps.append(np.roll(np.hstack(blocks), hidden_size, axis=0))
        index_maps.append(np.arange(offset, offset + hidden_size + 1))
        self.hidden_size = hidden_size
        self._shapes = [indices.shape for indices in index_maps]
        self._stored_at = np.concatenate([indices.ravel() for indices in index_maps])
        self.parameters = np.zeros(len(self._stored_at), np.float32)
        *self.matrices, self.head = self.split(self.parameters)

    def split(self, vector: np.ndarray) -> list[np.ndarray]:
        """Split a parameter-shaped vector into views: one matrix per layer, then the head."""
        ends = np.cumsum([np.prod(shape) for shape in self._shapes])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(vector, ends[:-1]), self._shapes)
        ]

    def load(self, weights: np.ndarray) -> Network:
        """Load the parameters from a vector in the serialized layout."""
        self.parameters[:] = weights[self._stored_at]
        return self

    def randomise(self, rng: np.random.Generator) -> Network:
        """Initialize the parameters uniformly within ``1 / sqrt(hidden_size)`` of zero."""
        bound = self.hidden_size**-0.5
        self.parameters[:] = rng.uniform(-bound, bound, len(self.parameters))
        return self

    def weights(self) -> np.ndarray:
        """Return the parameters in the serialized layout."""
        serialized = np.empty_like(self.parameters)
        serialized[self._stored_at] = self.parameters
        return serialized

    def read_out(self, hidden: np.ndarray) -> np.ndarray:
        """Apply the linear head to each column of hidden states."""
        return self.head[:-1] @ hidden + self.head[-1]


class _Layer:
    """Buffers for one LSTM layer. A single slot is updated in place; multiple slots store every time step."""

    def __init__(self, matrix: np.ndarray, batch_size: int, slots: int = 1):
        hidden_size = len(matrix) // 4
        self.matrix = matrix
        self._halved = _aligned_zeros(*matrix.shape)
        self.feed = _aligned_zeros(slots, matrix.shape[1], batch_size)
        self.blocks = _aligned_zeros(slots, 8, hidden_size, batch_size)
        self.feed[:, -2:] = 1
        self.x, self.h, self.c = (
            self.feed[:, : -hidden_size - 2],
            self.feed[:, -hidden_size - 2 : -2],
            self.blocks[:, _C],
        )
        self._operands = [self._operands_of(slot) for slot in range(slots)]
        self.reload()

    def _operands_of(self, slot: int) -> tuple:
        """Build the views for one time step. They are precomputed because a small network's step takes microseconds."""
        acts = self.blocks[slot]
        next_slot = (slot + 1) % len(self.blocks)
        inputs = self.feed[slot]
        gates = acts[:_C].reshape(len(self.matrix), -1)
        row_blocks = _split_row_blocks(*inputs.shape, self._halved, gates)
        fused_views = (
            gates,
            acts[:_G],
            acts[_I:_G],
            acts[_G:_WRITTEN],
            acts[_WRITTEN:_SQUASHED],
        )
        return row_blocks, (
            inputs,
            *fused_views,
            acts[_O],
            *acts[_WRITTEN:],
            self.c[next_slot],
            self.h[next_slot],
        )

    def reload(self) -> None:
        """Refresh the cached weights after a parameter update, halving the rows of the sigmoid gates."""
        self._halved[:] = self.matrix
        self._halved[: len(self.matrix) // 4 * 3] *= _HALF

    def advance(self, slot: int = 0) -> None:
        """Run one time step on the input and state in ``slot``, writing the new state to the next slot."""
        row_blocks, operands = self._operands[slot]
        (
            inputs,
            gates,
            sigmoids,
            i_and_f,
            g_and_c,
            products,
            o,
            i_times_g,
            f_times_c,
            tanh_c,
            c,
            h,
        ) = operands
        for block, out in row_blocks:
            block.dot(inputs, out=out)
        np.tanh(gates, out=gates)
        sigmoids *= _HALF
        sigmoids += _HALF
        np.multiply(i_and_f, g_and_c, out=products)
        np.add(i_times_g, f_times_c, out=c)
        np.multiply(o, np.tanh(c, out=tanh_c), out=h)


class _Stack:
    """Stateful inference over ``batch_size`` sequences. ``state`` is initialized to zero."""

    def __init__(self, network: Network, batch_size: int):
        self._network = network
        self._layers = [_Layer(matrix, batch_size) for matrix in network.matrices]
        self.state = [
            state for layer in self._layers for state in (layer.h[0], layer.c[0])
        ]

    def feed(self, inputs: np.ndarray) -> None:
        """Run one time step of shape (feature, sequence) through all layers."""
        for layer in self._layers:
            layer.x[0] = inputs
            layer.advance()
            inputs = layer.h[0]

    def outputs(self) -> np.ndarray:
        return self._network.read_out(self._layers[-1].h[0])


def sliding_windows(rows: np.ndarray, lookback: int) -> np.ndarray:
    """Return a view of every window of ``lookback`` rows that is followed by a target row."""
    return sliding_window_view(
        np.ascontiguousarray(rows[:-1].T), lookback, axis=1
    ).transpose(2, 0, 1)


def predict(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return the prediction for each window, starting each from a zero state."""
    outputs = []
    batch_size = max(16, _CACHED_CELLS // network.hidden_size // 16 * 16)
    for batch in np.split(
        windows, range(batch_size, windows.shape[2], batch_size), axis=2
    ):
        stack = _Stack(network, batch.shape[2])
        for step in batch:
            stack.feed(step)
        outputs.append(stack.outputs())
    return np.concatenate(outputs)


def forecast(network: Network, rows: np.ndarray, steps: int) -> np.ndarray:
    """Forecast recursively from a single window, given as feature rows.

    After each prediction, the window drops its oldest row and appends a copy of its newest with the prediction as the
    first feature. The windows of all steps overlap, so they run as one batch over the growing series: step ``k``
    starts from a zero state at time ``k`` and produces its prediction just as the later steps need it as input.
    """
    stack = _Stack(network, steps)
    next_row = rows[-1].copy()
    outputs = np.empty(steps, np.float32)
    for t in range(len(rows) + steps - 1):
        for state in stack.state:
            state[:, t : t + 1] = 0
        stack.feed((rows[t] if t < len(rows) else next_row)[:, None])
        if (step := t + 1 - len(rows)) >= 0:
            next_row[0] = outputs[step] = stack.outputs()[step]
    return outputs


def backtest(network: Network, windows: np.ndarray, steps: int) -> list[np.ndarray]:
    """Return, for each horizon, the recursive forecasts from all consecutive windows with a target that far ahead.

    The observed rows left in a window after ``k`` steps are the first rows of the window ``k`` positions later. Their
    state is reused from the first pass, so a step only runs its appended rows. ``steps`` must not exceed the lookback.
    """
    n_windows, state_history = windows.shape[2], []
    stack = _Stack(network, n_windows)
    for step in windows:
        stack.feed(step)
        state_history.append([state.copy() for state in stack.state])
    outputs = [stack.outputs()]
    for k in range(1, min(steps, n_windows)):
        stack, next_rows = (
            _Stack(network, n_windows - k),
            windows[-1, :, : n_windows - k].copy(),
        )
        for state, saved_state in zip(stack.state, state_history[-1 - k]):
            state[:] = saved_state[:, k:]
        for prev_output in outputs:
            next_rows[0] = prev_output[: n_windows - k]
            stack.feed(next_rows)
        outputs.append(stack.outputs())
    return outputs


class _TrainableLayer(_Layer):
    """A layer that stores the activations of a whole window for backpropagation through time.

    The first layer's inputs are data, so no input gradient is computed when ``is_first`` is set.
    """

    def __init__(
        self, matrix: np.ndarray, batch_size: int, lookback: int, is_first: bool
    ):
        super().__init__(matrix, batch_size, lookback + 1)
        hidden_size = len(matrix) // 4
        self._d_feed = _aligned_zeros(
            lookback, hidden_size if is_first else matrix.shape[1] - 2, batch_size
        )
        self._transposed = _aligned_zeros(self._d_feed.shape[1], 4 * hidden_size)
        self._factors = _aligned_zeros(_STRIDE, 5, hidden_size, batch_size)
        self._strides = [
            self._stride_of(max(0, end - _STRIDE), end)
            for end in range(lookback, 0, -_STRIDE)
        ]

    def _stride_of(self, start: int, end: int) -> tuple:
        """Build the chunk-level and per-step views for backpropagating from ``end`` to ``start``."""
        blocks = self.blocks[start:end]
        local_grads = self._factors[: end - start]
        acts = blocks.swapaxes(0, 1)
        grads = local_grads.swapaxes(0, 1)
        saved_acts = (
            acts[_O],
            acts[_I],
            acts[_G],
            acts[_WRITTEN],
            acts[_SQUASHED],
            acts[:_G],
            acts[_WRITTEN:_SQUASHED],
        )
        operands = (
            self.h[start + 1 : end + 1],
            *saved_acts,
            grads[0],
            grads[1],
            grads[4],
            grads[1:4],
            grads[2:4],
        )
        steps = []
        for t, step_grads, forget, d_inputs in zip(
            range(start, end), local_grads, acts[_F], self._d_feed[start:end]
        ):
            d_step_gates = step_grads[1:].reshape(len(self.matrix), -1)
            row_blocks = _split_row_blocks(
                *d_step_gates.shape, self._transposed, d_inputs
            )
            steps.append(
                (
                    t,
                    *step_grads,
                    d_step_gates,
                    forget,
                    row_blocks,
                    d_inputs[-len(forget) :],
                )
            )
        return (
            operands,
            steps[::-1],
            local_grads[:, 1:].transpose(1, 2, 0, 3),
            self.feed[start:end].transpose(1, 0, 2),
        )

    def forward(self, inputs: np.ndarray) -> np.ndarray:
        """Run the forward pass and return the hidden states of all time steps."""
        self.reload()
        self.x[:-1] = inputs
        for slot in range(len(inputs)):
            self.advance(slot)
        return self.h[1:]

    def backward(self, d_outputs: np.ndarray, d_matrix: np.ndarray) -> np.ndarray:
        """Backpropagate the gradients of the last hidden states into ``d_matrix`` and return the input gradients."""
        (lookback, n_grad_rows, _), hidden_size = (
            self._d_feed.shape,
            len(self.matrix) // 4,
        )
        first_output_step = lookback - len(d_outputs)
        self._transposed[:] = self.matrix[:, -n_grad_rows - 2 : -2].T
        d_hidden = np.zeros_like(d_outputs[-1])
        d_cell = np.zeros_like(d_outputs[-1])
        d_matrix[:] = 0
        for operands, steps, d_gates, inputs in self._strides:
            _fill_local_gradients(operands)
            for (
                t,
                cell_grad,
                d_o,
                d_i,
                d_f,
                d_g,
                d_step_gates,
                forget,
                row_blocks,
                d_prev_hidden,
            ) in steps:
                if t >= first_output_step:
                    d_hidden += d_outputs[t - first_output_step]
                cell_grad *= d_hidden
                d_o *= d_hidden
                d_cell += cell_grad
                d_i *= d_cell
                d_f *= d_cell
                d_g *= d_cell
                d_cell *= forget
                for block, out in row_blocks:
                    block.dot(d_step_gates, out=out)
                d_hidden = d_prev_hidden
            d_matrix += (
                d_gates.reshape(4 * hidden_size, -1) @ inputs.reshape(len(inputs), -1).T
            )
        return self._d_feed[:, :-hidden_size]


def _fill_local_gradients(operands: tuple[np.ndarray, ...]) -> None:
    """Compute each step's local derivatives in place: of h with respect to c and o, and of c to i, f and g."""
    (
        hidden,
        o,
        i,
        g,
        i_times_g,
        tanh_c,
        sigmoids,
        products,
        cell_grad,
        o_grad,
        g_grad,
        sigmoid_grads,
        i_and_f_grads,
    ) = operands
    np.subtract(o, hidden * tanh_c, out=cell_grad)
    np.subtract(_ONE, sigmoids, out=sigmoid_grads)
    o_grad *= hidden
    i_and_f_grads *= products
    np.subtract(i, i_times_g * g, out=g_grad)


class MSELoss:
    """Mean squared error for fixed-shape batches, with its gradient with respect to the network's parameters."""

    def __init__(self, network: Network, lookback: int, batch_size: int):
        self._network = network
        self._layers = [
            _TrainableLayer(matrix, batch_size, lookback, i == 0)
            for i, matrix in enumerate(network.matrices)
        ]
        self._gradient = np.zeros_like(network.parameters)
        *self._d_matrices, self._d_head = network.split(self._gradient)

    def __call__(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        activations = windows
        for layer in self._layers:
            activations = layer.forward(activations)
        errors = self._network.read_out(activations[-1]) - labels
        d_output = errors * (2 / len(labels))
        self._d_head[:-1], self._d_head[-1] = activations[-1] @ d_output, d_output.sum()
        d_hidden = np.outer(self._network.head[:-1], d_output)[None]
        with np.errstate():
            np.setbufsize(_BUFFER_SIZE)
            for layer, d_matrix in zip(self._layers[::-1], self._d_matrices[::-1]):
                d_hidden = layer.backward(d_hidden, d_matrix)
        return float(errors @ errors) / len(labels), self._gradient


def train_epochs(
    network: Network,
    windows: np.ndarray,
    labels: np.ndarray,
    lr: float,
    batch_size: int,
    shuffle_rng: np.random.Generator | None,
    moments: np.ndarray | None = None,
    start_epoch: int = 0,
) -> Iterator[float]:
    """Train the network in place with Adam, one epoch per iteration, yielding each epoch's mean batch loss.

    Adam's two ``moments``, if given, are also updated in place, so that training can resume from ``start_epoch``.
    """
    loss_fn_by_size: dict[int, MSELoss] = {}
    exp_avg, exp_avg_sq = (
        _aligned_zeros(2, len(network.parameters)) if moments is None else moments
    )
    n_updates = start_epoch * len(range(0, len(labels), batch_size))
    epoch_indices = (
        (
            np.arange(len(labels))
            if shuffle_rng is None
            else shuffle_rng.permutation(len(labels))
        )
        for _ in count()
    )
    for indices in islice(epoch_indices, start_epoch, None):
        batch_losses = []
        for batch in np.split(indices, range(batch_size, len(indices), batch_size)):
            if len(batch) not in loss_fn_by_size:
                loss_fn_by_size[len(batch)] = MSELoss(network, len(windows), len(batch))
            loss, gradient = loss_fn_by_size[len(batch)](
                windows[:, :, batch], labels[batch]
            )
            batch_losses.append(loss)
            n_updates += 1
            exp_avg += (1 - _MEAN_DECAY) * (gradient - exp_avg)
            exp_avg_sq += (1 - _SQUARE_DECAY) * (gradient * gradient - exp_avg_sq)
            denom = np.sqrt(exp_avg_sq / (1 - _SQUARE_DECAY**n_updates)) + _EPSILON
            network.parameters -= lr / (1 - _MEAN_DECAY**n_updates) * exp_avg / denom
        yield float(np.mean(batch_losses))
